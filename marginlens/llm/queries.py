"""The corpus operators applied to a folder of tables, one function a query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm import (
    byte_pairs,
    collocations,
    merkle,
    near_duplicates,
    quality_rules,
    repeated_lines,
    repeated_passages,
    source_mix,
    subword_lm,
    surrogates,
    syncmers,
    toxicity,
    warc_records,
)
from marginlens.session import materialize

#: Key of the surrogates in these queries; a real run brings its own secret one.
SURROGATE_KEY = "corpus"
#: Archiving time written to derived records.
ARCHIVED = "2025-01-01T00:00:00Z"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(folds: int) -> Column:
    """The fold of a document, from the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages that recur anywhere are gone."""
    documents = _table(spark, folder, "documents")
    digest = lambda name: (F.octet_length(name).cast("long").alias("size"), F.sha2(name, 256).alias("sha256"))
    cut = repeated_passages.shortened(documents).select("key", "n_spans", F.struct(*digest("kept")).alias("rest"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents.select("doc_id", repeated_passages.row_key().alias("key"), text.alias("text")).select("doc_id", "key", F.struct(*digest("text")).alias("all"))
    rest = F.coalesce("rest", "all")
    return rows.join(cut, "key", "left").select(
        "doc_id",
        F.col("all.size").alias("n_bytes"),
        (F.col("all.size") - rest["size"]).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        rest["sha256"].alias("kept_sha256"),
    )


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learnt from nine tenths of them."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", (_remainder(10) != 0).alias("trains"))
    scored = subword_lm.score(documents, byte_pairs.read_ranks(byte_pairs.default_rank_file()), "trains", "lang")
    return scored.withColumn("held_out", _remainder(10) == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = byte_pairs.read_ranks(byte_pairs.default_rank_file())
    decoded = byte_pairs.decode(byte_pairs.encode(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learnt from three quarters of the labelled ones."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit(documents, labels.where(_remainder(4) != 2))
    scored = toxicity.score(documents, model)
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint against those of the next one and of a text that is half of each."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select("doc_id", text.alias("text")).withColumn("mark", syncmers.sketch(F.col("text")))
    rows = syncmers.with_next(rows, "doc_id", F.struct("text", "mark"), "next").withColumn("n_chars", F.length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("next.text", F.lit(1), half))
    rows = rows.select("doc_id", "n_chars", "mark", F.col("next.mark").alias("next_mark"), edited.alias("edited"))
    rows = rows.withColumn("edited_mark", syncmers.sketch(F.col("edited")))
    return rows.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        syncmers.as_text(F.col("mark")).alias("fingerprint"),
        syncmers.as_text(F.col("edited_mark")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("mark"), F.col("edited_mark")).alias("near_edited"),
        syncmers.likeness(F.col("mark"), F.col("next_mark")).alias("near_next"),
    )


def page_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """The text and metadata records of every archived page."""
    return warc_records.derivatives(_table(spark, folder, "pages"), ARCHIVED)


def source_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix that lifts small sources."""
    documents = _table(spark, folder, "documents")
    weights = source_mix.tempered(source_mix.volumes(documents))
    mixed = source_mix.mix(documents, weights)
    return mixed.select("doc_id", F.col("source").alias("doc_source"), "mix.*")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced."""
    documents = _table(spark, folder, "documents")
    attempt = surrogates.settle(documents, SURROGATE_KEY)
    return documents.select(
        "doc_id", surrogates.replace(F.col("text"), SURROGATE_KEY, attempt).alias("text"), F.size(surrogates.entities(F.col("text"))).alias("n_entities")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the quality rules and whether each document stays."""
    documents = _table(spark, folder, "documents").select("doc_id", "lang", quality_rules.measures(F.col("text")).alias("measured"))
    documents = materialize(documents)
    labels = _table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    cutoffs = quality_rules.fit_cutoffs(documents.join(labels, "doc_id").select("lang", "good", "measured.*"))
    return documents.select("doc_id", "measured.*", quality_rules.verdict(F.col("measured"), F.col("lang"), cutoffs).alias("kept"))


def merkle_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a tree over all, tried on a copy in which every third text lost its capitals."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = [*columns[:-1], F.translate("text", capitals, capitals.lower())]
    leaves = _table(spark, folder, "documents").select(
        "doc_id", "lang", merkle.leaf(columns).alias("leaf"), F.when(_remainder(3) == 0, merkle.leaf(altered)).alias("altered")
    )
    proved = merkle.prove(leaves, "leaf", "lang", "doc_id").select("row.*", "subroot", "root", "path")
    folded = merkle.fold(F.coalesce("altered", "leaf"), F.col("path"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", merkle.siblings_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once lines that others share are gone."""
    rest = repeated_lines.remove_shared_lines(_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations.mine(_table(spark, folder, "documents"))
