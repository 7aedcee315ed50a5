"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_only_remove(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, sf0001)
        assert rows.schema.names == docs.schema.names
    tokens = corpus_pipeline.run(spark, sf0001).collect()
    kept = [r.doc_id for r in tokens]
    assert len(kept) == len(set(kept)) and set(kept) < ids and len(kept) > 0.6 * len(ids)
    assert all(len(r.ids) == r.n_tokens for r in tokens)
