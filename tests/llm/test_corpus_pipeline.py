"""The corpus pipeline as a whole: what each stage takes out, and that columns stay."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001).cache()
        left = docs.count()
        assert 0 < left <= n, name
        n = left
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
    assert docs.columns == [*columns, "token_ids"]


def test_run(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    assert 0 < out.count() < spark.read.parquet(f"{sf001}/documents.parquet").count()
