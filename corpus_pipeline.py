"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. All but the last return documents
with the same columns. Rows whose ``doc_id`` is null pass the filters, as no verdict names
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import jaccard_join, packing, perplexity, secrets, toxicity
from carelake.llm.common import stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the model fitted on ``labels`` calls toxic."""
    scores = toxicity.toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(scores.where("predicted = 1").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or have an odd perplexity."""
    verdicts = perplexity.quality(docs)
    return docs.join(verdicts.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, told apart by row, as ids may be null or repeat."""
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = jaccard_join.jaccard_components(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; documents without any stay as they are."""
    clean = secrets.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences; each row has the ids of its piece."""
    return packing.packed(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_poor),
    ("n-gram Jaccard join", without_copies),
    ("secret scans", without_secrets),
    ("best-fit packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``, writing and rereading each stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
