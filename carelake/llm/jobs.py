"""The operators applied to the whole tables of a source folder, with production settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import (byte_bpe, chat, collocations, decontamination, jaccard_join, licenses, packing, perplexity, resampling, secrets, token_files,
                          top_k, toxicity)
from carelake.session import shared_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents linked by near-equal sets of five-word shingles."""
    return jaccard_join.jaccard_components(table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents by a model fitted on a sample of the labelled ones."""
    return toxicity.toxicity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the tokens of all documents lie in sequences of 2048, with checksums instead of the ids."""
    return packing.packed(table(spark, source_dir, "documents")).drop("ids")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find licence notices in all documents."""
    return licenses.license_notices(table(spark, source_dir, "documents"))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure all documents and judge them by their perplexity."""
    return perplexity.quality(table(spark, source_dir, "documents"))


def token_file_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to flat token files and count each one's tokens from the files alone."""
    listed = token_files.write_token_files(table(spark, source_dir, "documents"), f"{shared_dir(spark)}/tokens/{uuid.uuid4().hex}")
    return listed.join(token_files.document_lengths(listed).hint("merge"), ["path", "document"]).select("doc_id", "n_tokens", "path", "document", "start")


def rendered_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Render all conversations that no longer one repeats."""
    return chat.maximal_conversations(table(spark, source_dir, "conversations"))


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode all documents with the byte-level vocabulary."""
    return byte_bpe.token_digests(table(spark, source_dir, "documents"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find credentials in all documents."""
    return secrets.secret_report(table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all vectors."""
    vectors = table(spark, source_dir, "embeddings")
    return top_k.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most, counted over all documents."""
    return collocations.collocations(table(spark, source_dir, "documents"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, with a digest of the items."""
    found = decontamination.contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, preferring those that resemble the benchmark."""
    return resampling.resample(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
