"""The pipeline from start to end on small tables, with odd rows and with none."""

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    words = " ".join(f"w{i}" for i in range(40))
    # Made-up documents: copies, a benchmark passage, an address, toxic lines, and texts without content.
    rows = [(1, f"First {words}"), (2, f"first {words}"), (3, "one two three four five six seven eight nine ten eleven"), (4, "Write to me@mail.example.com"),
            (5, None), (6, "")]
    rows += [(i, f"You are a vile{' vile' * (i % 3)} fool number n{i}") for i in range(100, 160)] + [(i, f"A kind word for n{i} and all") for i in range(200, 300)]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars int")
    labels = spark.createDataFrame([(i, 1, int(i < 200)) for i, _ in rows if i >= 100], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "One two three four five six seven eight nine ten")], "item_id long, text string")
    for name, df in {"documents": docs, "labels": labels, "benchmark": items}.items():
        df.write.parquet(f"{tmp_path}/full/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/empty/{name}.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{tmp_path}/full")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) & {1, 2, 3, 4, 5, 6} == {1, 4, 5, 6} and kept[4] == "Write to [EMAIL]"
    assert all(i not in kept for i in range(100, 160)) and all(i in kept for i in range(200, 300))
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
