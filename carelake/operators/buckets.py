"""Keyed tables in buckets: a merge rewrites only the buckets whose keys it touches.

Rows lie in the bucket that their key hashes to. A merge writes new files for the buckets it
touches and then publishes a list of where every bucket is now. Readers follow the newest list,
so they see the whole table before or after a merge, and untouched buckets are never copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.merge import committed_versions, pick_one, read_current, write_version

#: Buckets of a new table. Each is rewritten by one task, so large tables need thousands.
BUCKETS = 16
PLACES = "bucket int, path string"


def bucket_places(spark: SparkSession, root: str) -> dict[int, str | None]:
    """Where each bucket of the table at ``root`` lies; None for an empty bucket, {} for no table."""
    places = read_current(spark, f"{root}/_places", PLACES)
    return {} if places is None else {r.bucket: r.path for r in places.collect()}


def read_buckets(spark: SparkSession, root: str, schema, buckets: list[int] | None = None) -> DataFrame:
    """The rows of the table at ``root``, or of some of its ``buckets``; no rows if there is no table."""
    places = bucket_places(spark, root)
    paths = sorted(f"{root}/{path}" for b, path in places.items() if path and (buckets is None or b in buckets))
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_buckets(spark: SparkSession, root: str, updates: DataFrame, keys: list[str], ranking: list[Column],
                  prefer: str = "max", buckets: int = BUCKETS) -> DataFrame:
    """Upsert ``updates`` into the table at ``root`` and return the whole table.

    Per key the best row by ``ranking`` stays, so replays and the order of merges change nothing.
    ``buckets`` counts only for a new table. One merge may run at a time.
    """
    places = bucket_places(spark, root) or dict.fromkeys(range(buckets))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(len(places))).cast("int")
    touched = [r[0] for r in updates.select(bucket).distinct().collect()]
    if touched or not committed_versions(spark, f"{root}/_places"):
        rows = read_buckets(spark, root, updates.schema, touched).unionByName(updates)
        # Rows move once: a bucket holds all rows of its keys, so the best ones are found where it is written.
        merged = pick_one(rows.withColumn("_bucket", bucket).repartition("_bucket"), ["_bucket", *keys], ranking, prefer)
        written = write_version(merged, f"{root}/rows", partition_by=("_bucket",)).removeprefix(f"{root}/")
        places |= {b: f"{written}/_bucket={b}" for b in touched}
        write_version(spark.createDataFrame(sorted(places.items()), PLACES).coalesce(1), f"{root}/_places")
    return read_buckets(spark, root, updates.schema)
