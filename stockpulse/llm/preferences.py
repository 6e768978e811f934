"""Pairs of a preferred and a rejected conversation as texts for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|{role}|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def _turn(turn: Column) -> tuple[Column, Column, Column]:
    """Opening mark, content and closing mark of a turn."""
    before, after = START.split("{role}")
    return (F.concat(F.lit(before), F.coalesce(turn["role"], F.lit("")), F.lit(after)), F.coalesce(turn["text"], F.lit("")), F.lit(END))


def _rendered(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(*_turn(t))), "")


def _trained_spans(turns: Column) -> Column:
    """Places (code points) in the rendered turns that count in training: what the
    assistant says, with the closing mark that it has to learn to write."""
    spans = "array<struct<start:bigint,end:bigint>>"
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(spans).alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        opening, text, closing = _turn(turn)
        start = done["at"] + F.length(opening)
        end = start + F.length(text) + F.length(closing)
        own = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(spans)
        return F.struct(end.alias("at"), F.when(turn["role"] == TRAINED_ROLE, F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, none, add, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """``pairs`` with the conversations ``chosen`` and ``rejected`` (arrays of role and
    text) replaced by training texts.

    The turns both begin with are rendered once, as ``prompt``; ``chosen`` and
    ``rejected`` become the texts of the turns after them, ``chosen_mask`` and
    ``rejected_mask`` the places in those that count in training.  ``shared_turns``
    is the length of the prompt.  Null conversations have no turns, null roles and
    texts equal each other and render as empty; equal conversations leave both
    completions empty.  A column with the name of an output is replaced.
    """
    turns = "array<struct<role:string,text:string>>"
    a, b = (F.coalesce(F.transform(F.col(c), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))), F.array().cast(turns)) for c in (chosen, rejected))
    pairs = pairs.withColumns({"_a": a, "_b": b})
    both = F.arrays_zip("_a", "_b")
    differ = F.array_position(F.transform(both, lambda t: ~t["_a"].eqNullSafe(t["_b"])), True)
    shared = F.when(differ > 0, differ - 1).otherwise(F.size(both)).cast("int")
    pairs = pairs.withColumn("shared_turns", shared)
    rest = {c: F.slice(c, F.col("shared_turns") + 1, F.size(c)) for c in ("_a", "_b")}
    pairs = pairs.withColumns({"prompt": _rendered(F.slice("_a", F.lit(1), F.col("shared_turns"))), **rest})
    return pairs.withColumns({chosen: _rendered(F.col("_a")), "chosen_mask": _trained_spans(F.col("_a")),
                              rejected: _rendered(F.col("_b")), "rejected_mask": _trained_spans(F.col("_b"))}).drop("_a", "_b")
