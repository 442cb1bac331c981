"""The whole pipeline over a small corpus."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf001).cache()
        assert kept.columns == docs.columns
        sizes.append(kept.count())
        docs = kept
    assert sizes == sorted(sizes, reverse=True) and len(set(sizes)) > 2 and sizes[-1] > 0.6 * sizes[0]


def test_run(spark, sf001):
    result = corpus_pipeline.run(spark, sf001)
    assert result.count() > 0 and result.where("not lossless").count() == 0
