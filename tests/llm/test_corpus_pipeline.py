import corpus_pipeline as pipeline


def test_stages_keep_clean_documents(spark, data_root, vocabulary):
    root = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    # Rows added for the test: a copy, a text without letters, a null, a made-up credential.
    first = docs.filter("text is not null").orderBy("doc_id").first()
    docs = docs.unionByName(spark.createDataFrame(
        [(9001, first.text, first.lang, "t", 1), (9002, "12 + 3", "en", "t", 1), (9003, None, "en", "t", 1),
         (9004, first.text[:200] + " unlike the other token=abcdefghijkl " + first.text[-150:], first.lang, "t", 1)],
        docs.schema))
    kept = {}
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, root).checkpoint()
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        if name != "tokens":
            assert docs.columns == pipeline.COLUMNS
        if name == "secrets":
            assert "[SECRET]" in docs.filter("doc_id = 9004").first().text
    assert not kept["language"] & {9002, 9003} and 9001 in kept["language"]
    assert 9001 not in kept["near_copies"] and {first.doc_id, 9004} <= kept["near_copies"]
    assert kept["decontamination"] == kept["secrets"] == kept["tokens"]
    assert len(kept["tokens"]) > 0.5 * len(kept["language"])
