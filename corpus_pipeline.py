"""From raw documents to token ids: filter, deduplicate, hide personal data, mix, encode.

Every stage is a function of (spark, docs, sf_dir) over all that the one before it
kept.  ``run`` writes each stage's rows as Parquet to the session's shared folder
and reads them back for the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm import byte_pairs, near_duplicates, quality_rules, source_mix, surrogates
from marginlens.llm.queries import SURROGATE_KEY
from marginlens.session import work_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs the labels of ``sf_dir`` set."""
    measured = quality_rules.measures(F.col("text"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", (F.col("quality") == 1).alias("good"))
    labelled = docs.select("doc_id", "lang", measured.alias("m")).join(labels, "doc_id").select("lang", "good", "m.*")
    cutoffs = quality_rules.fit_cutoffs(labelled)
    return docs.where(quality_rules.bind(measured, lambda m: quality_rules.verdict(m, F.col("lang"), cutoffs)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.keep_first(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with surrogates for personal data."""
    attempt = surrogates.settle(docs, SURROGATE_KEY)
    hidden = docs.withColumn("text", surrogates.replace(F.col("text"), SURROGATE_KEY, attempt))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the slot and start by which training reads them, sources at their target weights."""
    weights = source_mix.tempered(source_mix.volumes(docs))
    return source_mix.mix(docs, weights).select(*docs.columns, "mix.slot", "mix.start")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in the order of slot and start."""
    ranks = byte_pairs.read_ranks(byte_pairs.default_rank_file())
    # Files are not read back in the order in which they were written, so each row carries its place.
    placed = docs.select(F.struct("doc_id", "slot", "start").alias("place"), "text")
    encoded = byte_pairs.encode(placed, ranks, "place").select("place.*", "token_ids", F.size("token_ids").alias("n_tokens"))
    return encoded.orderBy("slot", "start")


STAGES = [
    ("keep_good", keep_good),
    ("drop_near_duplicates", drop_near_duplicates),
    ("hide_personal_data", hide_personal_data),
    ("mix_sources", mix_sources),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``sf_dir``; the last one's rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
