"""Non-default parameters checked against brute-force pandas over the
window rows, and the sketch quartiles against their promise."""

import math

import pandas as pd

from stockpulse.plans import queries


def window_pdf(spark, data):
    return queries.sales_window(spark, data).toPandas()


def test_daily_units_for_one_branch_without_outliers(spark, sf001):
    w = window_pdf(spark, sf001)
    branch = w["branch"].dropna().value_counts().index[0]
    got = queries.daily_units_by_element(spark, sf001, level="category", branch=branch,
                                         include_outliers=False).toPandas()
    sub = w[(w["branch"] == branch) & (~w["is_outlier"])]
    exp = sub.groupby(["category", "date"])["quantity"].sum()
    assert len(got) == len(exp)
    for r in got.itertuples():
        assert exp[(r.element, r.date)] == r.units


def test_worst_pairs(spark, sf001):
    w = window_pdf(spark, sf001)
    daily = w.groupby(["product_id", "date"])["quantity"].sum().reset_index()
    pairs = daily[["product_id", "quantity"]].drop_duplicates().sort_values(["quantity", "product_id"])
    got = queries.top_n_daily_pairs(spark, sf001, n=-4).orderBy("rank").toPandas()
    assert list(got["element"]) == list(pairs["product_id"].head(4))
    assert list(got["units"]) == list(pairs["quantity"].head(4))
    assert list(got["rank"]) == [1, 2, 3, 4]


def test_kpis_for_one_branch(spark, sf001):
    mart = queries.sales_mart_build(spark, sf001).toPandas()
    branch = mart["branch"].dropna().value_counts().index[0]
    got = {r.metric: r for r in queries.sales_kpis(spark, sf001, start="2025-10-15", branch=branch).collect()}
    m = mart[mart["branch"] == branch]
    cur = m[(m["date"] >= pd.Timestamp("2025-10-15").date()) & (m["date"] <= pd.Timestamp("2025-11-14").date())]
    assert got["units"].current == float(cur["quantity"].sum())
    assert math.isclose(got["total_cost"].current, round(cur["cost"].sum(), 2), abs_tol=0.011)


def test_abc_by_category_ends_at_one(spark, sf001):
    rows = queries.abc_classes(spark, sf001, level="category").orderBy("rank").collect()
    assert math.isclose(rows[-1].cumulative_share, 1.0)
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    shares = [r.cumulative_share for r in rows]
    assert shares == sorted(shares)


def test_approx_quartiles_keep_their_promise(spark, sf001):
    w = window_pdf(spark, sf001)
    approx = {r.product_id: r for r in queries.approx_iqr_outliers(spark, sf001).collect()}
    for pid, g in w.groupby("product_id"):
        q = sorted(g["quantity"])
        n = len(q)
        r = approx[pid]
        assert r.n_rows == n
        for value, p in ((r.q1, 0.25), (r.q3, 0.75)):
            exact = p * (n - 1)
            ranks = [i for i, v in enumerate(q) if v == value]
            assert ranks and min(abs(i - exact) for i in ranks) <= max(0.01 * n, 1)
        outside = sum(1 for v in q if v < r.lower or v > r.upper)
        assert outside == r.n_outliers


def test_inventory_window_elements(spark, sf001):
    full = queries.inventory_window(spark, sf001).toPandas()
    product = full["product_id"].iloc[0]
    category = full["category"].iloc[-1]
    got = queries.inventory_window(spark, sf001, elements=[product, category]).toPandas()
    exp = full[(full["product_id"] == product) | (full["category"] == category)]
    assert len(got) == len(exp)
    assert queries.inventory_window(spark, sf001, elements=[]).count() == 0


def test_weekly_period_target_sums(spark, sf001):
    dense = queries.dense_daily_series(spark, sf001).toPandas()
    weekly = queries.period_target_series(spark, sf001, frequency="weekly").toPandas()
    merged = dense.merge(weekly, on=["branch", "product_id", "date"], suffixes=("_d", "_w"))
    assert len(merged) == len(dense)
    assert ((merged["y_d"] > 0) == (merged["y_w"] > 0)).all()
    assert (merged["y_w"] >= merged["y_d"]).all()
