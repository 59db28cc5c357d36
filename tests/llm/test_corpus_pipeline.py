"""Token ids come out in the order in which the sources were mixed."""

from __future__ import annotations

import corpus_pipeline
from marginlens.llm import source_mix


def test_token_ids_keep_the_mixed_order(spark, documents, tmp_path):
    docs = documents.select("doc_id", "text", "lang", "source")
    corpus_pipeline.mix_sources(spark, docs, "").repartition(6).write.parquet(f"{tmp_path}/mixed")
    got = corpus_pipeline.encode_texts(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").collect()
    mixed = source_mix.mix(docs, source_mix.tempered(source_mix.volumes(docs)))
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in mixed.orderBy("mix.slot", "mix.start").collect()]
