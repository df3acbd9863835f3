"""Exact top-k search by inner product over blocks of vectors, with a uniform threshold.

The dimensions are cut into slices, each of which ranks the vectors by its part of the score:

1. Every block lists its best vectors of each slice. Their full scores give a cutoff that at
   least k vectors of that block reach; the greatest cutoff of all blocks is safe for the query.
2. A vector whose score reaches the cutoff has at least one slice that reaches an equal share
   of it. Only vectors with such a slice are collected.
3. Their full scores are computed, and the best k of all blocks are returned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm.common import bounded_batches, stored

SLICES = 4
BLOCK_ROWS, BLOCK_QUERIES = 4096, 512
LOWEST = -(2**62)


def blocks(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Pack (vec_id, vector, cutoff) rows of equal dimension into rows of binary columns."""
    def pack(batches):
        for batch in batches:
            size = np.asarray(batch.column(1).value_lengths())
            for d in np.unique(size):
                own = batch.filter(pa.array(size == d))
                for k in range(0, len(own), rows):
                    part = own.slice(k, rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(d)], pa.int32()), *(pa.array([np.asarray(c).tobytes()], pa.binary()) for c in (part.column(0), part.column(1).flatten(), part.column(2)))],
                        ["dims", "ids", "vectors", "cutoffs"])

    packed = vectors.mapInArrow(pack, "dims int, ids binary, vectors binary, cutoffs binary")
    return packed.select(*(F.col(c).alias(f"{name}_{c}") for c in packed.columns))


def scanned(pairs: DataFrame, k: int, final: bool) -> DataFrame:
    """For each query of each pair of blocks: the block's best vectors as far as they are needed."""
    def scan(batches):
        for batch in batches:
            for row in batch.to_pylist():
                d = row["v_dims"]
                if d != row["q_dims"]:
                    continue
                ids, queries, cutoffs = (np.frombuffer(row[c], np.int64) for c in ("v_ids", "q_ids", "q_cutoffs"))
                v, q = (np.frombuffer(row[c], np.float64).reshape(-1, d) for c in ("v_vectors", "q_vectors"))
                cuts = np.linspace(0, d, SLICES + 1).astype(int)
                parts = [q[:, a:b] @ v[:, a:b].T for a, b in zip(cuts, cuts[1:])]
                if final:
                    some = np.logical_or.reduce([p * SLICES >= cutoffs[:, None] for p in parts])
                else:
                    some = np.zeros((len(q), len(v)), bool)
                    best = min(k + 1, len(v))
                    for p in parts:
                        np.put_along_axis(some, np.argpartition(-p, best - 1, axis=1)[:, :best], True, axis=1)
                some &= ids != queries[:, None]
                at, of = np.nonzero(some)
                score = np.einsum("ij,ij->i", q[at], v[of]).astype(np.int64)
                order = np.lexsort((ids[of], -score, at))
                at, of, score = at[order], of[order], score[order]
                rank = np.arange(len(at)) - np.searchsorted(at, at)
                keep = (rank < k) & (score >= cutoffs[at]) if final else rank == k - 1
                yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (queries[at], ids[of], score)], ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(scan, "query_id long, vec_id long, score long")


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest scores of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. Components x become floor(scale * x), and the
    score is their inner product, exact while it stays below 2**53. Ties go to the smaller
    ``vec_id``. A query is not compared with rows of its own id, nor with vectors of another
    length. Rows with a null id, a null, empty or non-finite vector take no part. Repeated
    queries count once, repeated vectors as often as they occur.
    """
    bounded_batches(embeddings.sparkSession)
    spark = embeddings.sparkSession

    def whole(rows: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        sound = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
        return (rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
                .select("vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("vector")))

    asked = stored(whole(queries).dropDuplicates(["vec_id"]))
    rows = stored(blocks(whole(embeddings).withColumn("cutoff", F.lit(0).cast("long")), BLOCK_ROWS, "v").drop("v_cutoffs"))

    def against(cutoffs: DataFrame, final: bool) -> DataFrame:
        own = blocks(cutoffs.select("vec_id", "vector", F.coalesce("cutoff", F.lit(LOWEST)).alias("cutoff")), BLOCK_QUERIES, "q")
        # Lengths are compared in the tasks: as a join key, the length that all vectors have would be one task.
        return scanned(rows.crossJoin(own), k, final)

    first = against(asked.withColumn("cutoff", F.lit(None).cast("long")), False).groupBy("query_id").agg(F.max("score").alias("cutoff"))
    found = against(asked.join(stored(first), F.col("vec_id") == F.col("query_id"), "left"), True)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
