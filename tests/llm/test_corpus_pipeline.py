"""Stages of the corpus pipeline. All texts are made up for the tests."""

import base64

import corpus_pipeline
from hatloom.llm import byte_bpe


def test_plans_that_run_later_take_few_texts_at_a_time(spark, monkeypatch, tmp_path):
    def strict(batches, chars):
        for batch in batches:
            assert len(batch) <= 1000
            if len(batch):
                yield batch

    ranks = tmp_path / "ranks"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([i])) + b" %d" % i for i in range(256)))
    monkeypatch.setattr(byte_bpe, "ranks_file", lambda: str(ranks))
    monkeypatch.setattr(byte_bpe, "small_batches", strict)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    docs = spark.range(1200).selectExpr("id AS doc_id", "'few words' AS text").coalesce(1)
    try:
        found = corpus_pipeline.token_ids(spark, docs, "").collect()
    finally:
        spark.conf.set(name, before)
    assert len(found) == 1200 and all(bytes(r.ids) == b"few words" for r in found)
