import corpus_pipeline

from .data import odd_documents


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.columns == docs.columns, name
        assert kept.count() <= docs.count()
    secret = odd_documents(spark).selectExpr("doc_id", "concat(text, ' token = abcdef0123') text", "lang", "source",
                                             "n_chars")
    assert corpus_pipeline.redact_secrets(spark, secret, small).filter("text like '%abcdef0123%'").count() == 0


def test_stages_on_odd_and_empty_tables(spark, small):
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            docs = spark.createDataFrame(stage(spark, docs, small).collect(), docs.schema) if name != "packing" \
                else stage(spark, docs, small)
        assert docs.count() >= 0
