"""The corpus pipeline on the smallest tables: what each stage keeps."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf_small}/labels.parquet").collect()}
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf_small)
        rows = out.cache().collect()
        counts.append(len(rows))
        if name == "quality classifier":
            kept = {r.doc_id for r in rows}
            assert all(i in kept for i, good in quality.items() if good)
        if name == "piece encoding":
            assert out.columns == [*docs.columns, "pieces"]
            assert all(r.pieces for r in rows)
        else:
            assert out.columns == docs.columns and out.schema.names == docs.schema.names
        docs = out
    assert counts[0] >= counts[1] >= counts[2] == counts[3] and counts[4] == counts[5] > 0


def test_run(spark, sf_small):
    assert corpus_pipeline.run(spark, sf_small).count() > 0
