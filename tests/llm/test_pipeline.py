from tests.conftest import sf_dir


def test_stages_keep_columns_and_reach_token_ids(spark):
    import corpus_pipeline
    docs = spark.read.parquet(sf_dir("sf0.001") + "/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf_dir("sf0.001"))
        assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), docs.schema)
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] >= sizes[2] >= sizes[3] > 0
    assert corpus_pipeline.run(spark, sf_dir("sf0.001")).count() > 0
