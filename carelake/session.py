"""Session and lake-location helpers.

Library functions never create a SparkSession; ``build_session`` exists for the
command line and tests.  Locations where jobs write (raw, clean and analytics zones,
stream checkpoints) live under the shared folder the cluster names in
``spark.checkpoint.dir``; a local folder is created only when nothing is configured
and the session runs in local mode.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

KEY_CONF = "spark.carelake.masking.key"
KEY_ENV = "CARELAKE_MASKING_KEY"
NEW_KEY_CONF = "spark.carelake.masking.newKey"
NEW_KEY_ENV = "CARELAKE_MASKING_NEW_KEY"
LAKE_CONF = "spark.carelake.lake.root"
TAG_CONF = "spark.carelake.lake.tag"
TAG_ENV = "CARELAKE_LAKE_TAG"


def build_session(master: str = "local[*]", app_name: str = "carelake",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a session with the settings every job assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Masking literals (HMAC pads) are hidden from plan strings.
        .config("spark.sql.redaction.string.regex", "(?i)[0-9a-f]{128}")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Read from the session; only when it is unset and the master is local is a fresh
    local folder created and registered as the checkpoint directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="carelake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession, source_dir: str) -> str:
    """Lake root for jobs run over ``source_dir``.

    ``spark.carelake.lake.root`` wins when set; otherwise a folder under the shared
    checkpoint folder. Within it, the lake tag (``spark.carelake.lake.tag`` or
    ``CARELAKE_LAKE_TAG``, default ``default``) names the environment, and a hash of the
    source folder keeps sources apart; both are stable, so reruns replace earlier output
    and streams resume from their checkpoints.
    """
    configured = spark.conf.get(LAKE_CONF, None)
    env = spark.conf.get(TAG_CONF, None) or os.environ.get(TAG_ENV, "default")
    src = hashlib.sha1((source_dir if "://" in source_dir else os.path.abspath(source_dir)).encode("utf-8")).hexdigest()[:12]
    base = configured.rstrip("/") if configured else f"{shared_dir(spark)}/carelake-lake"
    return f"{base}/{env}/{src}"


def resolve_key(spark: SparkSession, key: str | bytes | None = None) -> bytes:
    """Masking key: argument, then session conf, then environment. Empty is an error."""
    if key is None:
        key = spark.conf.get(KEY_CONF, None) or os.environ.get(KEY_ENV, "")
    if isinstance(key, str):
        key = key.encode("utf-8")
    if not key:
        raise ValueError(
            f"a non-empty masking key is required (argument, {KEY_CONF} or {KEY_ENV})")
    return key


def resolve_new_key(spark: SparkSession, key: str | bytes | None = None) -> bytes:
    """Replacement key for a token rotation: argument, session conf, then environment."""
    if key is None:
        key = spark.conf.get(NEW_KEY_CONF, None) or os.environ.get(NEW_KEY_ENV, "")
    if isinstance(key, str):
        key = key.encode("utf-8")
    if not key:
        raise ValueError(
            f"a non-empty new key is required (argument, {NEW_KEY_CONF} or {NEW_KEY_ENV})")
    return key


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` for the steps in the block that read it: computed by the first and kept on disk until the block ends.

    Other queries in the block that hold the same plan read the kept rows too.
    """
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder, cutting the lineage.

    Unlike a local checkpoint the data survives the loss of the executor that wrote it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
