"""Render logged conversations for training, without the snapshots that longer ones repeat.

Chat logs often hold a conversation again after every turn. Rolling hashes name every prefix of
every conversation; one whose whole text is a proper prefix of another is dropped by an
anti-join, and of equal conversations the one with the least id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm.common import stored


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no other one continues: ``conv_id``, ``n_turns``, ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Repeated rows count once; turns
    of one number are ordered by role and text. A null role is rendered as "unknown" and a null
    text as empty. Rows without ``conv_id`` are left out. Two prefixes are equal when their
    turns have the same roles and texts, whatever their turn numbers.
    """
    rows = (turns.where("conv_id is not null")
            .select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    fresh = F.struct("turn", "role", "text")
    rows = (rows.withColumn("first", F.coalesce(fresh != F.lag(fresh).over(order), F.lit(True))).where("first")
            .withColumn("k", F.row_number().over(order)))
    # Every hash covers the turn's place, so the running XOR names the prefix up to that turn.
    for lane in ("h1", "h2"):
        rows = rows.withColumn(lane, F.bit_xor(F.xxhash64(F.lit(lane), "k", "role", "text")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    turn = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("<|end|>\n"))
    whole = stored(rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("k", "h1", "h2", turn.alias("turn")))).alias("turns"))
                   .withColumn("n_turns", F.size("turns")))
    prefix = ["n_turns", "h1", "h2"]
    ends = whole.select("conv_id", "n_turns", F.element_at("turns", -1).alias("end")).select("conv_id", "n_turns", "end.h1", "end.h2")
    continued = (whole.where("n_turns > 1").select(F.explode(F.expr("slice(turns, 1, n_turns - 1)")).alias("t"))
                 .select(F.col("t.k").alias("n_turns"), "t.h1", "t.h2").distinct())
    kept = ends.groupBy(prefix).agg(F.min("conv_id").alias("conv_id")).join(continued, prefix, "left_anti").select("conv_id")
    return (whole.join(kept, "conv_id").select("conv_id", "n_turns", F.array_join(F.transform("turns", lambda t: t["turn"]), "").alias("text")))
