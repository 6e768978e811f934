"""Byte-level BPE: texts to token ids and back, from a public table of ranks.

Merging the pair of lowest rank again and again costs more than linear time.
But a row of tokens is what the merges give exactly if each two neighbours are:
if merging their joint bytes ends at that border again.  So a piece of text is
read from its start, always taking the longest token that fits the one before it,
with a step back where none does.  Whether two tokens fit is remembered, and so
is every place from which no token leads on, so that none is tried twice.
"""

from __future__ import annotations

import os
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.common import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The published split pattern of the rank files; each match is encoded on its own.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Pieces and token pairs that a Python worker remembers, and the longest piece among them.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 64
# Texts whose ids a Python worker holds before it hands them on.
TEXTS_AT_ONCE = 500


class ByteTokens(dict):
    """Token ids (32 bits each) of pieces of text, found when first asked for.

    ``table`` has a line for each token: its bytes in base64 and its rank, which
    is above the ranks of the tokens that it is merged from.
    """

    def __init__(self, table: bytes):
        super().__init__()
        self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, table.splitlines())}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.size = {rank: len(token) for token, rank in self.ranks.items()}
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ranks.items():
            # Latin-1 has one character for each byte.  Read backwards, tokens end where they start.
            self.trie.add_word(token[::-1].decode("latin-1"), rank)
        self.trie.make_automaton()
        self.fitting = lru_cache(REMEMBERED)(self._fitting)
        self.halves = lru_cache(None)(self._halves)
        self.shorter = lru_cache(None)(self._shorter)

    def _halves(self, token: int) -> list[bytes]:
        """The last two parts that merging makes of a token before it is whole."""
        raw = self.bytes_of[token]
        parts = [raw[i:i + 1] for i in range(len(raw))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == token:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _shorter(self, token: int) -> int | None:
        """The longest other token that starts like this one."""
        raw = self.bytes_of[token]
        return next((self.ranks[raw[:i]] for i in range(len(raw) - 1, 0, -1) if raw[:i] in self.ranks), None)

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens gives the two again.

        The merges are undone, last one first.  At no time may the parts beside
        the border have been the pair to merge next.
        """
        a, b, following, leftmost = self.bytes_of[left], self.bytes_of[right], len(self.ranks), False
        while True:
            joint = self.ranks.get(a + b, len(self.ranks))
            if joint < following or joint == following and not leftmost and following < len(self.ranks):
                return False
            if len(a) == len(b) == 1:
                return True
            # Of equal merges, the one further left comes first.
            leftmost = len(b) == 1 or len(a) > 1 and self.ranks[a] > self.ranks[b]
            following = self.ranks[a if leftmost else b]
            halves = self.halves(following)
            if len(halves) != 2:
                return False  # no merge makes this token
            a, b = (halves[1], b) if leftmost else (a, halves[0])

    def _fitting(self, left: int, right: int | None) -> int | None:
        """The longest token that fits behind ``left``: ``right``, or one that ``right`` starts with."""
        while right is not None and not self.fits(left, right):
            right = self.shorter(right)
        return right

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        ids = (array("I", [self.ranks[raw]]) if raw in self.ranks else self.backtracked(raw)).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def backtracked(self, piece: bytes) -> array:
        """Tokens of ``piece`` from left to right: the longest that fits, else a step back."""
        whole, before = len(piece), -1
        longest = array("I", bytes(4 * whole))
        for last, token in self.trie.iter(piece[::-1].decode("latin-1")):
            if last != before:  # of those that start here, the longest comes first
                longest[-1 - last] = token
                before = last
        size, shorter, fitting = self.size, self.shorter, self.fitting
        dead = bytearray(whole + 1)
        chosen, start, token, last = array("I"), 0, longest[0], None
        while start < whole:
            if last is not None:
                token = fitting(last, token)
            while token is not None and dead[start + size[token]]:
                token = shorter(token) if last is None else fitting(last, shorter(token))
            if token is not None:
                chosen.append(token)
                start += size[token]
                last, token = token, longest[start] if start < whole else None
            elif last is None:
                raise ValueError("the ranks do not cover every byte")
            else:
                dead[start] = 1
                token = chosen.pop()
                start -= size[token]
                last = chosen[-1] if chosen else None
        return chosen

    def encode(self, text: str) -> np.ndarray:
        """The token ids of a text."""
        return np.frombuffer(b"".join(map(self.__getitem__, SPLIT.findall(text))), np.uint32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def _tokens(table: bytes) -> ByteTokens:
    """One vocabulary for all tasks of a Python worker."""
    return ByteTokens(table)


@lru_cache(maxsize=2)
def _bytes_of(table: bytes) -> dict[int, bytes]:
    """The bytes of each token id: all that decoding needs."""
    return {int(rank): b64decode(token) for token, rank in map(bytes.split, table.splitlines())}


def rank_table(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A rank file of the tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def with_token_ids(docs: DataFrame, table: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text, as ``array<int>``.

    Null and empty texts have none.  Special tokens in a text are ordinary text.
    A column named ``into`` is replaced.
    """
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _tokens(table)
        for texts in (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, len(batch), TEXTS_AT_ONCE)):
            found = [tokens.encode(value.as_py() or "") for value in texts]
            ends = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.empty(0, np.uint32)]).view(np.int32)))

    return docs.withColumn(into, ids(F.col(text).cast("string")))


def with_decoded(docs: DataFrame, table: bytes, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that token ids stand for.

    Null gives no bytes.  A cut row of ids may end within a character, hence bytes.
    A column named ``into`` is replaced.
    """
    @F.arrow_udf("binary")
    def decoded(rows: pa.Array) -> pa.Array:
        token = _bytes_of(table).__getitem__
        return pa.array([b"".join(map(token, row.values.to_numpy().tolist())) if row.is_valid else b"" for row in rows], pa.binary())

    return docs.withColumn(into, decoded(F.col(ids)))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's tokens, and the digest of the text they decode to."""
    table = rank_table()
    docs = with_token_ids(read_table(spark, data_dir, "documents").select("doc_id", "text"), table)
    docs = with_decoded(docs.drop("text"), table)

    @F.arrow_udf("binary")
    def little_endian(rows: pa.Array) -> pa.Array:
        # The ids of all rows lie in one buffer already; only the borders are counted in bytes.
        ends = np.append(0, np.cumsum(rows.value_lengths().to_numpy() * 4)).astype(np.int32)
        ids = rows.flatten().to_numpy().astype("<i4", copy=False)
        return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(little_endian("token_ids"), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
