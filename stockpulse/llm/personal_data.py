"""Personal data in texts: known formats, and identifiers that stand where those stand.

Formats find e-mail and IP addresses, payment cards and phone numbers.  With
long keys of letters and digits they seed a search by context: words and signs
that nearly always stand beside such data, as in ``token = "..."``, mark other
identifiers there as personal too.  All steps are DataFrame functions; places
are code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import read_table, stored

# A context is up to so many words and signs on one side of an identifier.
CONTEXT_TOKENS = 3
# It needs so many different pieces of personal data, and they must stand at this
# share of all its occurrences (lower end of a 95 % interval).
LEAST_SEEDS = 5
LEAST_CONFIDENCE = 0.8
ROUNDS = 3
# So many contexts are looked up without a shuffle of the words.
MAX_BROADCAST_WORDS = 500_000

# Possessive quantifiers and the look-behinds keep the time linear in long runs
# of letters or digits; they find what the plain patterns find from left to right.
_NAME = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){11,18}+(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# An identifier has four digits or more and ends with a letter or digit.
_PART = r"[\p{L}\p{N}_./+-]"
IDENTIFIER = rf"(?<!{_PART})(?=(?:[\p{{L}}_./+-]*+[0-9]){{4}}){_PART}*[\p{{L}}\p{{N}}]"
# Keys are seeds, but personal only in a telling context.
KEY = "^(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{20,}$"
TOKEN = r"[\p{L}\p{N}]++|[^\s\p{L}\p{N}]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

KINDS = ["email", "ip", "card", "phone"]
SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string,before:string,after:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether the digits of a number agree with their check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(_digits(value), -i, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(i % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(_digits(value))), F.lit(0), add) % 10 == 0


def _found(text: Column, pattern: str, kind: str, valid) -> Column:
    """Spans of the matches of a pattern, with the words and signs on both sides of each.

    Splitting at the matches gives the lengths between them, and so their places.
    """
    gaps = F.split(text, pattern, -1)
    pieces = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                          F.slice(gaps, 2, F.size(gaps)).alias("next"))
    nearest = rf"^(?:\s*+(?:{TOKEN})){{1,{CONTEXT_TOKENS}}}"
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        gap, hit = piece["gap"], piece["hit"]
        start = done["at"] + F.length(gap)
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind) if kind in KINDS else len(KINDS)).alias("rank"),
                        (start + F.length(hit)).alias("end"), F.lit(kind).alias("kind"), hit.alias("value"),
                        F.reverse(F.regexp_extract(F.reverse(gap), nearest, 0)).alias("before"),
                        F.regexp_extract(piece["next"], nearest, 0).alias("after"))
        return F.when(hit.isNull(), done).otherwise(F.struct((start + F.length(hit)).alias("at"), F.concat(done["spans"], F.array(span).cast(SPAN)).alias("spans")))

    return F.filter(F.aggregate(pieces, none, add, lambda done: done["spans"]), lambda s: valid(s["value"]))


def known_formats(text: Column) -> Column:
    """Spans of e-mail and IP addresses, card and phone numbers, by start and then kind."""
    none = F.array().cast(SPAN)
    digit = text.rlike("[0-9]")
    return F.array_sort(F.concat(
        F.when(text.contains("@"), _found(text, EMAIL, "email", lambda v: F.lit(True))).otherwise(none),
        F.when(digit, _found(text, IP, "ip", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))).otherwise(none),
        F.when(digit, _found(text, CARD, "card", _passes_luhn)).otherwise(none),
        F.when(text.contains("+"), _found(text, PHONE, "phone", lambda v: F.length(_digits(v)).between(9, 15))).otherwise(none)))


def _other_identifiers(text: Column, known: Column) -> Column:
    """Identifiers that are no part of a known format."""
    words = _found(text, IDENTIFIER, "context", lambda v: F.lit(True))
    apart = F.filter(words, lambda w: ~F.exists(known, lambda s: (s["start"] < w["end"]) & (s["end"] > w["start"])))
    return F.when(text.rlike("[0-9]"), apart).otherwise(F.array().cast(SPAN))


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))


def _contexts(span: Column) -> Column:
    """Contexts of an identifier, which ``_`` stands for: ``= " _``, ``token = " _``, ``_ is``, ...

    Signs alone are no context.
    """
    before, after = _tokens(span["before"]), _tokens(span["after"])
    sides = [F.when(F.size(before) >= n, F.concat(F.array_join(F.slice(before, -n, n), " "), F.lit(" _"))) for n in range(1, CONTEXT_TOKENS + 1)]
    sides += [F.when(F.size(after) >= n, F.concat(F.lit("_ "), F.array_join(F.slice(after, 1, n), " "))) for n in range(1, CONTEXT_TOKENS + 1)]
    return F.transform(F.filter(F.array(*sides), lambda c: c.rlike(r"\p{L}")), F.lower)


def _occurrences(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often the words and signs ``wanted`` stand in a row anywhere in ``texts``."""
    tokens = texts.select(_tokens(F.col("text")).alias("t"))
    rows = tokens.select(F.inline(F.arrays_zip(*[F.slice("t", F.lit(n + 1), F.greatest(F.size("t"), F.lit(1))).alias(f"t{n}") for n in range(CONTEXT_TOKENS)])))
    runs = [F.when(F.col(f"t{n}").isNotNull(), F.lower(F.concat_ws(" ", *[f"t{i}" for i in range(n + 1)]))) for n in range(CONTEXT_TOKENS)]
    # A semi-join moves below the counts: good if it is a broadcast, else it would shuffle every word of every text.
    small = wanted.count() <= MAX_BROADCAST_WORDS
    if small:
        firsts = wanted.select(F.substring_index("run", " ", 1).alias("first")).distinct()
        rows = rows.join(F.broadcast(firsts), F.lower("t0") == F.col("first"), "left_semi")
    counts = rows.select(F.explode(F.array(*runs)).alias("run")).where("run is not null").groupBy("run").agg(F.count("*").alias("occurrences"))
    return counts.join(F.broadcast(wanted), "run", "left_semi") if small else counts.join(wanted, "run")


def telling_contexts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Contexts (``context``, with ``_`` for the identifier) that nearly always hold personal data.

    Scores contexts and identifiers in turns: a context is as good as what
    stands at all its occurrences, an identifier as the best telling context it
    stands in.  So what was found leads to further contexts.  Seeds stay
    certain, and what is no identifier counts as 0.
    """
    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    known = texts.where("text rlike '[0-9@]'").withColumn("known", known_formats(F.col("text")))
    spans = known.select(F.explode(F.concat("known", _other_identifiers(F.col("text"), F.col("known")))).alias("s"))
    seed = (F.col("s.kind") != "context") | F.col("s.value").rlike(KEY)
    edges = (spans.select(F.explode(_contexts(F.col("s"))).alias("context"), F.xxhash64("s.value").alias("value"), seed.cast("double").alias("seed"))
             .groupBy("context", "value").agg(F.max("seed").alias("seed"), F.count("*").alias("times")))
    edges = stored(edges, "edges")
    # With fewer different identifiers a context can never have seeds enough.
    often = edges.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_SEEDS).select("context")
    graph = stored(edges.join(often, "context"), "contexts")
    run = F.regexp_replace("context", "^_ | _$", "").alias("run")
    runs = stored(_occurrences(texts, stored(graph.select(run).distinct(), "runs")), "occurrences")
    scored = graph.withColumn("score", F.col("seed"))
    for _ in range(ROUNDS):
        beside = scored.groupBy("context").agg(F.sum("times").alias("times"), F.sum(F.col("times") * F.col("score")).alias("personal"),
                                               F.sum((F.col("score") >= LEAST_CONFIDENCE).cast("int")).alias("seeds"))
        n = F.greatest("occurrences", "times")
        p = F.least(F.col("personal") / n, F.lit(1.0))
        # Wilson's lower bound, so that few occurrences don't make a context certain.
        bound = (p + 1.92 / n - 1.96 * F.sqrt(p * (1 - p) / n + 0.96 / (n * n))) / (1 + 3.84 / n)
        contexts = (beside.where(F.col("seeds") >= LEAST_SEEDS).withColumn("run", run).join(runs, "run")
                    .select("context", bound.alias("confidence")).where(F.col("confidence") >= LEAST_CONFIDENCE))
        contexts = stored(contexts, "telling")
        found = graph.where("seed = 0").join(contexts, "context").groupBy("value").agg(F.max("confidence").alias("found"))
        scored = graph.join(found, "value", "left").withColumn("score", F.greatest("seed", F.coalesce("found", F.lit(0.0))))
    return contexts


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``known``, the spans of known formats in its text, and ``personal``,
    those and the identifiers that stand in telling contexts.

    Both are sorted by start, then by kind.  Null and empty texts have none.
    """
    every = F.broadcast(telling_contexts(docs, text).agg(F.collect_set(F.xxhash64("context")).alias("_contexts")))  # one row of eight bytes a context
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = docs.join(every).withColumn("known", known_formats(value))
    others = F.when(F.size("_contexts") > 0, F.filter(_other_identifiers(value, F.col("known")),
                                                      lambda s: F.arrays_overlap("_contexts", F.transform(_contexts(s), lambda c: F.xxhash64(c)))))
    return found.withColumn("personal", F.array_sort(F.concat("known", F.coalesce(others, F.array().cast(SPAN))))).drop("_contexts")


def without_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in its text replaced by its kind in brackets.

    Of overlapping spans the first names the kind.
    """
    # The other columns stay together in one, so that their names don't matter.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = with_personal_data(docs.select(row, F.col(text).cast("string").alias("_text")), "_text")
    none = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    whole = F.col("_text")

    def add(done: Column, span: Column) -> Column:
        gap = F.substring(whole, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        name = F.concat(done["text"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return (F.when(span["start"] >= done["at"], F.struct(span["end"].alias("at"), name.alias("text")))
                .otherwise(F.struct(F.greatest(done["at"], span["end"]).alias("at"), done["text"].alias("text"))))

    clean = F.aggregate("personal", none, add, lambda done: F.concat(done["text"], F.substring(whole, (done["at"] + 1).cast("int"), F.length(whole))))
    masked = F.when(F.size("personal") > 0, clean).otherwise(whole)
    return found.select(*[masked.alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = with_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def places(spans: str) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    kinds = F.transform("known", lambda s: s["kind"])
    return found.select(
        "doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(places("known").cast("binary"), 256).alias("base_sha256"), places("personal").alias("spans"))
