"""Distributed running totals and salted top-k against plain Python."""

import random

from pyspark.sql import functions as F

from stockpulse.operators.ranking import global_top_k, running_total, top_k_per_group


def test_running_total_matches_python(spark):
    rnd = random.Random(7)
    # values repeat on purpose so the order needs its tie-break column
    data = [(f"e{i:04d}", float(rnd.choice([0, 1, 2, 5, 5, 9]))) for i in range(500)]
    df = spark.createDataFrame(data, "element string, v double").repartition(7)
    out = running_total(df, [F.col("v").desc(), F.col("element").asc()], "v", out="cum", position="pos").collect()
    got = {r.element: (r.pos, r.cum) for r in out}
    ordered = sorted(data, key=lambda x: (-x[1], x[0]))
    total = 0.0
    for i, (e, v) in enumerate(ordered, start=1):
        total += v
        assert got[e] == (i, total)


def test_running_total_of_many_rows(spark):
    n = 200_000
    df = spark.range(n).select(F.concat(F.lit("e"), F.lpad(F.col("id").cast("string"), 7, "0")).alias("element"),
                               (F.pmod(F.xxhash64("id"), F.lit(50)) + 1).cast("double").alias("v")).repartition(8)
    got = running_total(df, [F.col("v").desc(), F.col("element").asc()], "v", out="cum", position="pos").toPandas()
    got = got.sort_values(["v", "element"], ascending=[False, True])
    assert (got["pos"].to_numpy() == range(1, n + 1)).all()
    assert (got["cum"].to_numpy() == got["v"].cumsum().to_numpy()).all()


def test_salted_top_k_matches_python(spark):
    rnd = random.Random(11)
    data = [("hot" if i % 3 else f"g{i % 17}", f"c{rnd.randrange(400):03d}", rnd.randrange(50)) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, c string, u int").distinct()
    top = top_k_per_group(df, ["g"], [F.col("u").desc(), F.col("c").asc()], 5, salt_col="c").collect()
    got = {}
    for r in top:
        got.setdefault(r.g, []).append((r.rank, r.c, r.u))
    rows = sorted(set(data))
    for g in {x[0] for x in rows}:
        exp = sorted([x for x in rows if x[0] == g], key=lambda x: (-x[2], x[1]))[:5]
        assert sorted(got[g]) == [(i + 1, c, u) for i, (_, c, u) in enumerate(exp)]


def test_global_top_k(spark):
    df = spark.createDataFrame([(f"e{i}", i % 7) for i in range(100)], "e string, u int").repartition(5)
    got = [(r.rank, r.e) for r in global_top_k(df, [F.col("u").desc(), F.col("e")], 3).orderBy("rank").collect()]
    assert got == [(1, "e13"), (2, "e20"), (3, "e27")]
