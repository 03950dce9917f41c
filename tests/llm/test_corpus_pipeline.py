import corpus_pipeline
from corpus_pipeline import drop_near_copies


def test_near_copies_agree_to_four_fifths(spark):
    words = [f"w{i}" for i in range(50)]
    # The second text shares 42 of 50 runs of five words with the first, the third 35 of 57.
    texts = [(1, " ".join(words)), (2, " ".join(words[:46] + list("abcd"))), (3, " ".join(words[:39] + list("abcdefghijk")))]
    kept = drop_near_copies(spark, spark.createDataFrame(texts, "doc_id long, text string"), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 3}


def test_stages_keep_columns_that_operators_also_use(spark, tmp_path):
    # The key in the second text is made up.
    docs = spark.createDataFrame([(1, "one two three", "a", 7), (2, "secret=abcdef123 x", "b", 8)], "doc_id long, text string, secrets string, n_words int")
    spark.createDataFrame([(1, "one two three")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [tuple(r) for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()] == [(2, "secret=abcdef123 x", "b", 8)]
    clean = {r["doc_id"]: r for r in corpus_pipeline.redact_secrets(spark, docs, str(tmp_path)).collect()}
    assert clean[1] == (1, "one two three", "a", 7) and clean[2]["secrets"] == "b" and "abcdef123" not in clean[2]["text"]
    coded = corpus_pipeline.encode(spark, docs.withColumnRenamed("secrets", "ids"), str(tmp_path))
    assert coded.columns == ["doc_id", "text", "n_words", "ids", "starts", "ends"] and coded.count() == 2
