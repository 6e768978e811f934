"""Sampling documents so that sources, languages and topics get the shares wanted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import read_table, stored

# Words that speak for a topic, in English, German, French and Spanish.
TOPICS = {
    "law": ["license", "court", "contract", "statute", "gericht", "vertrag", "gesetz", "tribunal", "contrat", "loi", "contrato", "ley"],
    "science": ["theorem", "experiment", "species", "molecule", "versuch", "molekül", "théorème", "expérience", "teorema", "experimento", "especie"],
    "health": ["patient", "disease", "therapy", "symptom", "krankheit", "therapie", "maladie", "thérapie", "paciente", "enfermedad", "terapia"],
    "business": ["market", "revenue", "investor", "customer", "markt", "umsatz", "kunde", "marché", "client", "mercado", "ingresos", "cliente"],
    "computing": ["software", "server", "password", "database", "token", "datenbank", "passwort", "logiciel", "serveur", "servidor", "contraseña"],
}
OTHER = "other"

# A share s of the corpus becomes s ** power, scaled to a sum of 1: below 1,
# small groups gain.
POWERS = {"source": 0.7, "lang": 0.7, "topic": 0.9}
KEPT = 0.6
# Raking ends when so little of the mix is in the wrong group, or when a round
# brings it less than a tenth nearer: then a group has too few tokens.
TOLERANCE = 0.005
LEAST_PROGRESS = 0.1


def topic_of(text: Column, topics: dict[str, list[str]] | None = None) -> Column:
    """The topic of which a text has the most different words; the first of equals, ``other`` without any."""
    topics = topics or TOPICS
    every = F.array(*[F.lit(w) for w in sorted({w for words in topics.values() for w in words})])
    found = F.array_intersect(F.split(F.lower(text), r"[^\p{L}]+"), every)
    scores = F.transform(found, lambda w: F.struct(*[F.array_contains(F.array(*[F.lit(x) for x in words]), w).cast("int").alias(f"t{i}")
                                                     for i, words in enumerate(topics.values())]))
    none = F.array(*[F.struct(F.lit(0).alias("n"), F.lit(-i).alias("first"), F.lit(name).alias("name")) for i, name in enumerate(topics)])
    counted = F.aggregate(scores, none, lambda done, w: F.array(*[
        F.struct((done[i]["n"] + w[f"t{i}"]).alias("n"), done[i]["first"].alias("first"), done[i]["name"].alias("name")) for i in range(len(topics))]))
    best = F.array_max(counted)
    return F.when(best["n"] > 0, best["name"]).otherwise(OTHER)


def wanted_tokens(cells: DataFrame, column: str, power: float, target: dict[str, float], kept: float) -> DataFrame:
    """``wanted`` tokens of each ``value`` of a column of ``cells``.

    Values in ``target`` get the share given there, the others divide the rest
    by their damped shares.  Shares of values that don't occur go to all others.
    """
    if min(target.values(), default=0) < 0 or sum(target.values()) > 1 + 1e-9:
        raise ValueError(f"target shares of {column} must be 0 or more and sum to 1 at most")
    groups = cells.groupBy(F.col(column).alias("value")).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    total = groups.agg(F.sum("tokens")).first()[0] or 1.0
    given = F.lit(None).cast("double")
    for value, share in target.items():
        given = F.when(F.col("value") == value, F.lit(float(share))).otherwise(given)
    groups = groups.select("value", given.alias("given"), F.when(given.isNull(), F.pow(F.col("tokens") / total, F.lit(power))).alias("damped"))
    others = groups.agg(F.sum("damped")).first()[0] or 1.0
    shares = groups.select("value", F.coalesce("given", F.col("damped") / others * max(0.0, 1 - sum(target.values()))).alias("share"))
    scale = shares.agg(F.sum("share")).first()[0] or 1.0
    return stored(shares.select("value", (F.col("share") / scale * total * kept).alias("wanted")), "wanted")


def raked(cells: DataFrame, powers: dict[str, float], kept: float, targets: dict[str, dict[str, float]] | None = None) -> tuple[DataFrame, DataFrame]:
    """``cells`` with ``weight``, how many of its ``tokens`` to take, and what that gives.

    Iterative proportional fitting: the weights are scaled to the wanted total of
    each value of each column in turn, and never above the tokens there are.
    The second table holds the tokens ``wanted`` and ``taken`` of each ``value``
    of each ``column``; they differ where a group has too few tokens.
    """
    wanted = {column: wanted_tokens(cells, column, power, (targets or {}).get(column, {}), kept) for column, power in powers.items()}
    cells = cells.withColumn("weight", F.col("tokens") * kept)
    last = float("inf")
    while True:
        for column in powers:
            now = cells.groupBy(F.col(column).alias("v")).agg(F.sum("weight").alias("now")).where("now > 0")
            factor = now.join(wanted[column], F.col("value").eqNullSafe(F.col("v"))).select("value", (F.col("wanted") / F.col("now")).alias("factor"))
            cells = (cells.join(factor, F.col(column).eqNullSafe(F.col("value")), "left")
                     .withColumn("weight", F.least(F.col("weight") * F.coalesce("factor", F.lit(1.0)), F.col("tokens"))).drop("value", "factor"))
        cells = stored(cells, "cells")
        taken = [cells.groupBy(F.col(column).alias("v")).agg(F.sum("weight").alias("taken")).join(wanted[column], F.col("value").eqNullSafe(F.col("v")))
                 .select(F.lit(column).alias("column"), "value", "wanted", "taken") for column in powers]
        report = stored(reduce(DataFrame.unionByName, taken), "shares")
        wrong = report.groupBy("column").agg((F.sum(F.abs(F.col("taken") - F.col("wanted"))) / F.sum("wanted")).alias("wrong")).agg(F.max("wrong")).first()[0] or 0.0
        if wrong <= TOLERANCE or wrong > last * (1 - LEAST_PROGRESS):
            return cells, report
        last = wrong


def _described(source: str, lang: str, text: str, topic: str | None) -> Column:
    """Source, language, topic and number of tokens of a document."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return F.struct(F.col(source).cast("string").alias("source"), F.col(lang).cast("string").alias("lang"),
                    (F.col(topic).cast("string") if topic else topic_of(value)).alias("topic"),
                    F.regexp_count(value, F.lit(r"\S++")).cast("double").alias("tokens"))


def mix_weights(docs: DataFrame, text: str = "text", source: str = "source", lang: str = "lang", topic: str | None = None,
                targets: dict[str, dict[str, float]] | None = None, powers: dict[str, float] | None = None, kept: float = KEPT) -> tuple[DataFrame, DataFrame]:
    """Tokens to take from each source, language and topic together, and the shares this reaches; see :func:`raked`."""
    cells = docs.select(_described(source, lang, text, topic).alias("d")).select("d.*").groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens"))
    return raked(stored(cells, "cells"), powers or POWERS, kept, targets)


def mixed_sample(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang", topic: str | None = None,
                 targets: dict[str, dict[str, float]] | None = None, powers: dict[str, float] | None = None, kept: float = KEPT, seed: int = 7) -> DataFrame:
    """Documents of ``docs`` drawn so that the tokens of each source, language and
    topic come near their wanted shares.

    ``targets`` gives such shares, as in ``{"lang": {"de": 0.3}}``; what it doesn't
    name follows ``powers``.  ``topic`` names a column of topics; without it they
    are told by words.  ``mix`` says the ``topic``, ``tokens`` (words between
    blanks) and ``probability`` with which a document like this is kept; it
    replaces an input column of that name.  A null source or language is a group
    of its own; null and empty texts have no tokens and are kept.  The draw
    depends on a document's id, text and ``seed`` only.
    """
    cells, _ = mix_weights(docs, text, source, lang, topic, targets, powers, kept)
    # Longer than every input name, so that none clashes.
    own = "_" * (1 + max(map(len, docs.columns)))
    rates = cells.select(F.struct("source", "lang", "topic").alias(f"{own}cell"), F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(1.0).alias(f"{own}rate"))
    named = docs.withColumn(f"{own}is", _described(source, lang, text, topic))
    keys = F.struct(f"{own}is.source", f"{own}is.lang", f"{own}is.topic")
    drawn = F.pmod(F.xxhash64(F.col(doc_id), F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    found = named.join(rates, keys.eqNullSafe(F.col(f"{own}cell")))
    return (found.where((F.col(f"{own}is.tokens") == 0) | (drawn < F.col(f"{own}rate")))
            .withColumn("mix", F.struct(f"{own}is.topic", f"{own}is.tokens", F.col(f"{own}rate").alias("probability"))).drop(f"{own}is", f"{own}cell", f"{own}rate"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a balanced mix, with the probability they were drawn with."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixed_sample(docs).select("doc_id", "source", "lang", "mix.topic", F.col("mix.tokens").cast("long").alias("tokens"), "mix.probability")
