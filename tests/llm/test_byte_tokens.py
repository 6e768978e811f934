"""Token ids equal those of plain merging and decode to the text they came from."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from stockpulse.llm import byte_tokens
from stockpulse.llm.byte_tokens import SPLIT, ByteTokens, rank_table, with_decoded, with_token_ids


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def table(request):
    return rank_table(os.environ["TOKENIZER_DIR"], request.param)


def by_merging(tokens):
    return tiktoken.Encoding("plain", pat_str=SPLIT.pattern, mergeable_ranks=tokens.ranks, special_tokens={})


def test_random_texts_equal_plain_merging(table):
    tokens = ByteTokens(table)
    plain, draw = by_merging(tokens), random.Random(3)
    for alphabet in ["ab", "aaeeiinnrrsttt", "aä　😀n  \n\n't1,9é́", "=-_*# ", "一二三的是"]:
        for _ in range(1000):
            text = "".join(draw.choice(alphabet) for _ in range(draw.randrange(60)))
            assert tokens.encode(text).tolist() == plain.encode_ordinary(text)
    for text in ["a" * 100_000, "ab" * 50_000, " " * 100_000, "<|endoftext|>", "".join(draw.choice("etaoinshr") for _ in range(50_000))]:
        assert tokens.encode(text).tolist() == plain.encode_ordinary(text)


def test_documents_come_back_whole(spark, sf0001, table):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-1, None), (-2, ""), (-3, "\x00�")], "doc_id long, text string"))
    plain = by_merging(ByteTokens(table))
    for row in with_decoded(with_token_ids(docs, table), table).collect():
        assert row.token_ids == plain.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    ids = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert [bytes(r.decoded) for r in with_decoded(ids, table).collect()] == [b"", b""]
    assert with_token_ids(docs.where(F.lit(False)), table).collect() == []


def test_ids_are_handed_on_a_few_texts_at_a_time(spark, table):
    sizes = []

    @F.arrow_udf("array<int>")
    def unused(rows):
        return rows

    texts = pa.array([f"text {i}" for i in range(1201)])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_tokens.F, "arrow_udf", lambda kind: lambda function: sizes.append([len(ids) for ids in function(iter([texts]))]) or unused)
        with_token_ids(spark.createDataFrame([("a",)], "text string"), table)
    assert sizes == [[500, 500, 201]]
    many = with_token_ids(spark.range(1201).selectExpr("id", "concat('text ', id) as text").coalesce(1), table)
    tokens = ByteTokens(table)
    assert all(r.token_ids == tokens.encode(r.text).tolist() for r in many.collect())
