"""Licence wordings in documents, found with one suffix automaton over all of them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import read_table, split_words
from stockpulse.llm.licence_texts import PHRASES, TEMPLATES

# A match of fewer words is chance; a chain of matches may skip so many words
# and names a licence when it covers this share of a template.
LEAST_MATCH = 4
MOST_SKIPPED = 12
LEAST_COVERED = 0.6


class LicenceAutomaton:
    """Generalised suffix automaton of word sequences.

    ``length``, ``link`` and ``step`` describe its states.  ``ends`` has, of each
    state, the place in every template where its words end first; ``phrases``
    the phrases that end wherever the state is reached.
    """

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]):
        self.length, self.link, self.step = [0], [-1], [{}]
        self.templates = [(label, split_words(text.encode())) for label, text in templates]
        named = [(split_words(text.encode()), label) for text, label in phrases.items()]
        for words in [words for _, words in self.templates] + [words for words, _ in named]:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.ends: list[dict[int, int]] = [{} for _ in self.length]
        for t, (_, words) in enumerate(self.templates):
            state = 0
            for end, word in enumerate(words, 1):
                state = above = self.step[state][word]
                while above > 0:
                    self.ends[above].setdefault(t, end)
                    above = self.link[above]
        self.phrases: list[tuple] = [() for _ in self.length]
        for words, label in named:
            state = 0
            for word in words:
                state = self.step[state][word]
            self.phrases[state] += ((len(words), label),)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.phrases[state] += self.phrases[self.link[state]]

    def _add(self, length: int, link: int, step: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.length) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the words of ``state`` and ``word``."""
        to = self.step[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        new = self._add(self.length[state] + 1, self.link[to], dict(self.step[to]))
        self.link[to] = new
        while state >= 0 and self.step[state].get(word) == to:
            self.step[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Phrases (first word, label) and matches (state, length, end) that cannot be longer."""
        phrases, matches = [], []
        step, link, length, named = self.step, self.link, self.length, self.phrases
        state = matched = 0
        start = step[0]
        for i, word in enumerate(words):
            if not state and word not in start:
                continue
            if state and word not in step[state] and matched >= LEAST_MATCH:
                matches.append((state, matched, i))
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            to = step[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            if named[state]:
                phrases += [(i + 1 - size, label) for size, label in named[state] if size <= matched]
        if matched >= LEAST_MATCH:
            matches.append((state, matched, len(words)))
        return phrases, matches

    def chained(self, matches: list[tuple[int, int, int]]) -> list[tuple[str, float, int, int]]:
        """Spans (label, covered share of the template, first word, end) of matches that follow each other."""
        open_, spans = {}, []
        for state, size, end in matches:
            for t, place in self.ends[state].items():
                chain = open_.get(t)
                if chain and place > chain[1] and end - size - chain[3] <= MOST_SKIPPED:
                    open_[t] = (chain[0] + min(size, place - chain[1]), place, chain[2], end)
                    continue
                if chain:
                    spans.append((t, *chain))
                open_[t] = (size, place, end - size, end)
        spans += [(t, *chain) for t, chain in open_.items()]
        return [(self.templates[t][0], covered / len(self.templates[t][1]), first, end) for t, covered, _, first, end in spans]


def with_licences(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``docs`` with a struct ``licences``: what its text says about its licence.

    ``named`` are the places of phrases (first word, label), ``spans`` the runs of
    words taken from a template (label, covered share, first word, end), which
    may skip a few words.  Words are counted from 0; null and empty texts have none.
    """
    phrases, templates = PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates
    named = pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("covered", pa.float64()), ("word", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("n_words long, named array<struct<word long, label string>>, "
                 "spans array<struct<label string, covered double, word long, end long>>")
    def licences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = LicenceAutomaton(phrases, templates)
        for texts in batches:
            sizes, names, spans = [], [], []
            for value in texts.cast(pa.binary()):
                words = split_words(value.as_py())
                found, matches = automaton.scan(words)
                sizes.append(len(words))
                names.append([{"word": word, "label": label} for word, label in found])
                spans.append([dict(zip(("label", "covered", "word", "end"), s)) for s in automaton.chained(matches)])
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(names, named), pa.array(spans, span)],
                                             names=["n_words", "named", "spans"])

    return docs.withColumn("licences", licences(F.col(text).cast("string")))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes, and where."""
    found = with_licences(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    quoted = F.filter("licences.spans", lambda s: s["covered"] >= LEAST_COVERED)
    labels = F.array_sort(F.array_distinct(F.col("licences.named.label")))
    both = F.array_sort(F.array_union("licences.named.label", F.transform(quoted, lambda s: s["label"])))
    return found.select(
        "doc_id", "licences.n_words", F.size("licences.named").cast("long").alias("n_base"),
        F.array_min("licences.named.word").alias("first_word"), F.array_max("licences.named.word").alias("last_word"),
        F.concat_ws(",", labels).alias("base_labels"), F.concat_ws(",", both).alias("labels"),
        F.when(F.size("licences.named") > 0, 1.0).otherwise(
            F.least(F.coalesce(F.array_max("licences.spans.covered"), F.lit(0.0)), F.lit(1.0))).alias("score"),
        quoted.alias("spans"))
