"""Batch reports over the observation topic: value quantiles and heavy senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.merge import pick_one
from carelake.session import checkpoint
from carelake.sources.tables import read_table
from carelake.streaming.observations import parse_observations


def approx_observation_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """5th, 50th and 95th percentiles of current observation values per code and unit.

    ``percentile_approx`` keeps a bounded sketch per group, with rank error about
    1/accuracy of the group size, whatever the group size.
    """
    p = parse_observations(read_table(spark, source_dir, "obs_stream")) \
        .where(F.col("valid") & F.col("value").isNotNull()) \
        .select("observation_id", "version", "code", "unit", "value")
    cur = pick_one(p, ["observation_id"], [F.col("version")], "max")
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return cur.groupBy("code", "unit").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "code", "unit", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"))


def heavy_hitter_patients(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Senders of more than ``share`` of all keyed messages, with their counts.

    Counting per key aggregates partially on the map side, so even a key holding a
    third of the stream is reduced to one partial count per task before the shuffle;
    the counts are exact, which is within any sketch error bound.
    """
    msgs = read_table(spark, source_dir, "obs_stream").where(F.col("msg_key").isNotNull())
    counts = checkpoint(msgs.groupBy("msg_key").agg(F.count(F.lit(1)).alias("messages_estimate")))
    total = counts.agg(F.sum("messages_estimate")).first()[0] or 0
    return counts.where(F.col("messages_estimate") > F.lit(share * total)).select(
        F.col("msg_key").alias("patient_id"), "messages_estimate",
        (F.col("messages_estimate") / F.lit(float(total) if total else 1.0)).alias("share"))
