import corpus_pipeline


def test_each_stage_acts_on_what_is_left(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        after = docs.count()
        assert 0 < after <= before
        assert (after == before) == (name == "secrets")
        before = after
    tokens = corpus_pipeline.run(spark, folder)
    assert tokens.count() == before
    assert tokens.filter("not restored or n_tokens = 0").count() == 0


def test_empty_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
