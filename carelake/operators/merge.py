"""Keyed winner selection, upserts and versioned table writes.

Winners are chosen with ``max``/``min`` over a struct of ranking columns followed by
the row itself. Unlike a ``row_number`` window this aggregates partially on the map
side, so a key holding a third of all rows is reduced to one candidate per task
before the shuffle. Parquet has no MERGE, so a merged table is written as a new
complete version directory; readers take the newest committed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def pick_one(df: DataFrame, keys: list[str], ranking: list[Column], prefer: str = "max") -> DataFrame:
    """One row per key: the row whose ranking tuple is greatest (``max``) or least (``min``).

    Remaining ties are broken by the other columns in order, so the choice is
    deterministic whatever the input order. Null ranks lowest.
    """
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[r.alias(f"_rank{i}") for i, r in enumerate(ranking)],
                      *[F.col(f"`{c}`") for c in rest])
    agg = F.max(packed) if prefer == "max" else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_win"))
    return out.select(*keys, *[F.col(f"_win.`{c}`").alias(c) for c in rest]).select(*df.columns)


def desc_ts(c: Column) -> Column:
    """Ascending rank for 'latest first' on a timestamp."""
    return -F.unix_micros(c)


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], ranking: list[Column],
           prefer: str = "max") -> DataFrame:
    """Merge updates into target: per key the best row of both wins.

    Replaying updates or applying them in another order gives the same result, since
    the winner depends only on the set of rows.
    """
    return pick_one(target.unionByName(updates), keys, ranking, prefer)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(version number, committed) for every version directory under ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            out.append((int(name[2:]), bool(fs.exists(marker))))
    return sorted(out)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write committed (have ``_SUCCESS``)."""
    return [n for n, ok in _versions(spark, root) if ok]


def is_committed(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(p))


def current_version_path(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return f"{root}/v={versions[-1]:08d}" if versions else None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version of a versioned table, or None when there is none."""
    path = current_version_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the next complete version of the table at ``root``.

    The number follows every existing version directory, committed or not, so a new
    version never lands on top of earlier output; nothing is deleted.
    """
    spark = df.sparkSession
    versions = _versions(spark, root)
    nxt = (versions[-1][0] + 1) if versions else 1
    path = f"{root}/v={nxt:08d}"
    df.write.mode("errorifexists").parquet(path, partitionBy=list(partition_by) or None)
    return path


def merge_into(spark: SparkSession, root: str, updates: DataFrame, keys: list[str],
               ranking: list[Column], prefer: str = "max") -> DataFrame:
    """Upsert ``updates`` into the versioned table at ``root`` and return the new version."""
    current = read_current(spark, root, updates.schema)
    merged = pick_one(updates if current is None else current.unionByName(updates), keys, ranking, prefer)
    path = write_version(merged, root)
    return spark.read.schema(updates.schema).parquet(path)
