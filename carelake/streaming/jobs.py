"""Observation stream jobs.

Each job reads the observation topic as a file stream, runs with ``trigger(availableNow=True)`` and a checkpoint under the lake
root, and returns the table it maintains. Stateless jobs use the exactly-once file
sink. Stateful jobs use ``foreachBatch``: every micro-batch writes into a folder
named by its batch id with overwrite, so a replayed batch replaces its own output,
and state is read only from earlier batches. A restart resumes from the checkpoint
without loss or duplicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import parse_instant
from carelake.functions.text import is_blank
from carelake.functions.tokens import token
from carelake.operators.buckets import merge_buckets, read_buckets
from carelake.operators.merge import is_committed, merge_into, pick_one, read_current, write_version
from carelake.session import computed_once, lake_root, resolve_key
from carelake.sources.tables import TOPIC_FILES, read_table, stream_table
from carelake.streaming.observations import (OBS_COLUMNS, alert_level, compared_value,
                                             current_ranking, parse_observations)

RAW_COLUMNS = ["event_seq", "partition_no", "arrived_at", "msg_key", "payload"]
OBS_SCHEMA = ("observation_id string, patient_id string, code string, value double, unit string, "
              "effective_at timestamp, version int, last_updated timestamp")


def _paths(spark: SparkSession, source_dir: str, name: str) -> tuple[str, str]:
    base = f"{lake_root(spark, source_dir)}/stream/{name}"
    return base, f"{base}/_checkpoint"


#: Most files of the topic in one micro-batch, which bounds what a batch merges at once.
FILES_PER_BATCH = 1000


def _source(spark: SparkSession, source_dir: str) -> DataFrame:
    return stream_table(spark, source_dir, "obs_stream", max_files_per_trigger=FILES_PER_BATCH)


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> None:
    w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.trigger(availableNow=True).start().awaitTermination()


def _each_batch(df: DataFrame, fn, checkpoint: str) -> None:
    (df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id:012d}"


def _write_batch(df: DataFrame, path: str) -> None:
    """Write one micro-batch's output once: a replayed batch whose output already
    committed is skipped; an uncommitted attempt of the same batch is replaced."""
    if not is_committed(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)


def _read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All batch folders of a per-batch table (empty when nothing ran yet)."""
    try:
        return spark.read.schema(schema).parquet(table).drop("batch_id")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def stream_raw_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every message unchanged in a raw table partitioned by arrival date, exactly once."""
    base, ckpt = _paths(spark, source_dir, "raw_landing")
    src = _source(spark, source_dir).withColumn("arrival_date", F.to_date("arrived_at"))
    _file_sink(src, f"{base}/table", ckpt, ("arrival_date",))
    out = spark.read.parquet(f"{base}/table")
    return out.select(*RAW_COLUMNS, F.col("arrival_date").cast("date"))


def stream_dead_letter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages that cannot be parsed or validated, with the first failing reason."""
    base, ckpt = _paths(spark, source_dir, "dead_letter")
    rej = parse_observations(_source(spark, source_dir)).where(F.col("reason").isNotNull()) \
        .select("event_seq", "arrived_at", "msg_key", "payload", "reason")
    _file_sink(rej, f"{base}/table", ckpt)
    return spark.read.parquet(f"{base}/table")


MASKED_SCHEMA = ("event_seq bigint, arrived_at timestamp, observation_id string, patient_token string, "
                 "code string, value double, unit string, effective_at timestamp, version int, "
                 "last_updated timestamp, batch_id bigint")


def masked_observations(parsed: DataFrame, key: bytes) -> DataFrame:
    """Valid messages with the patient id replaced by its token (batch or stream)."""
    return parsed.where(F.col("valid")).select(
        "event_seq", "arrived_at", "observation_id", token(F.col("patient_id"), key).alias("patient_token"),
        "code", "value", "unit", "effective_at", "version", "last_updated")


def stream_mask(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """Parse and mask messages as they arrive; rejects go to the dead-letter table."""
    k = resolve_key(spark, key)
    base, ckpt = _paths(spark, source_dir, "mask")

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_observations(df).persist()
        _write_batch(masked_observations(parsed, k), _batch_path(f"{base}/clean", batch_id))
        rejects = parsed.where(F.col("reason").isNotNull()).select(
            "event_seq", "arrived_at", "msg_key", "payload", "reason")
        _write_batch(rejects, _batch_path(f"{base}/dead_letter", batch_id))
        parsed.unpersist()

    _each_batch(_source(spark, source_dir), batch, ckpt)
    return _read_batches(spark, f"{base}/clean", MASKED_SCHEMA)


def stream_mask_restart(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """Mask the topic in one run per landed file, each resuming from the checkpoint of the last.

    ``run_no`` is the run that first saw a message's file. The job fails when the rows differ
    from those of one batch run over all files.
    """
    k = resolve_key(spark, key)
    base, ckpt = _paths(spark, source_dir, "mask_restart")
    table = f"{base}/clean"
    for run in range(1, len(TOPIC_FILES) + 1):
        def batch(df: DataFrame, batch_id: int, run: int = run) -> None:
            rows = masked_observations(parse_observations(df, "bigint"), k).withColumn("run_no", F.lit(run))
            _write_batch(rows, _batch_path(table, batch_id))

        _each_batch(stream_table(spark, source_dir, ",".join(TOPIC_FILES[:run]), max_files_per_trigger=FILES_PER_BATCH), batch, ckpt)
    masked = _read_batches(spark, table, MASKED_SCHEMA.replace("version int", "version bigint") + ", run_no int")
    masked = masked.select("run_no", *masked.columns[:-1])

    def digest(df: DataFrame) -> tuple:
        key_ = F.xxhash64(*(F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in masked.columns)).cast("decimal(38,0)")
        return tuple(df.agg(F.count("*"), F.sum(key_)).first())

    whole = [masked_observations(parse_observations(read_table(spark, source_dir, name), "bigint"), k).withColumn("run_no", F.lit(n))
             for n, name in enumerate(TOPIC_FILES, 1)]
    if digest(masked) != digest(reduce(DataFrame.unionByName, whole)):
        raise RuntimeError("the masked stream differs from a batch run over the same files")
    return masked


def _current_table(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    valid = parse_observations(batch).where(F.col("valid")).select(*OBS_COLUMNS, "event_seq")
    return merge_buckets(spark, root, valid, ["observation_id"], current_ranking())


def stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert each micro-batch into the observation table by observation_id."""
    base, ckpt = _paths(spark, source_dir, "merge")
    root = f"{base}/observations"

    def batch(df: DataFrame, batch_id: int) -> None:
        _current_table(spark, root, df)

    _each_batch(_source(spark, source_dir), batch, ckpt)
    return read_buckets(spark, root, OBS_SCHEMA + ", event_seq bigint").select(*OBS_COLUMNS)


SHARED_SCHEMA = ("observation_id string, patient_token string, code string, value double, unit string, effective_at timestamp, "
                 "version bigint, layer string, last_updated timestamp, part bigint, place bigint")


def shared_rows(rows: DataFrame, key: bytes, layer: str) -> DataFrame:
    """Rows for the table that the batch and the real-time layer share; ``part`` and ``place`` order a layer's input."""
    return rows.where(~is_blank(F.col("observation_id"))).select(
        "observation_id", token(F.col("patient_id"), key).alias("patient_token"), "code", "value", "unit", "effective_at",
        F.col("version").cast("bigint").alias("version"), F.lit(layer).alias("layer"), "last_updated", F.col("part").cast("bigint"), F.col("place").cast("bigint"))


def merge_shared(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Per observation: highest version, batch before stream, latest update, then the latest input."""
    return merge_buckets(spark, root, rows, ["observation_id"], [F.col("version"), F.col("layer") == "batch", *map(F.col, ("last_updated", "part", "place"))])


def stream_shared_observations(spark: SparkSession, source_dir: str, root: str, key: bytes, lateness_seconds: int = 3600) -> None:
    """Merge new messages of the topic into the shared table at ``root``, and divert late ones.

    Messages that arrive later than ``lateness_seconds`` after their effective time wait in a table
    beside it, which the batch layer merges (``late_observations``).
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        part = F.coalesce(*(F.when(F.col("file").contains(f"/{name}.parquet"), n) for n, name in enumerate(TOPIC_FILES)))
        parsed = parse_observations(df, "bigint", parse_instant).where("valid").select("arrived_at", *OBS_COLUMNS, part.alias("part"), F.col("event_seq").alias("place"))
        late = F.coalesce(F.unix_micros("arrived_at") - F.unix_micros("effective_at") > lateness_seconds * 1_000_000, F.lit(False))
        with computed_once(parsed) as rows:
            _write_batch(shared_rows(rows.where(late), key, "stream"), _batch_path(f"{root}_late", batch_id))
            merge_shared(spark, root, shared_rows(rows.where(~late), key, "stream"))

    topic = stream_table(spark, source_dir, ",".join(TOPIC_FILES), max_files_per_trigger=FILES_PER_BATCH).select("*", F.col("_metadata.file_path").alias("file"))
    _each_batch(topic, batch, f"{root}_checkpoint")


def late_observations(spark: SparkSession, root: str) -> DataFrame:
    return _read_batches(spark, f"{root}_late", SHARED_SCHEMA + ", batch_id bigint")


def _derived_from_current(spark: SparkSession, source_dir: str, name: str, derive) -> DataFrame:
    base, ckpt = _paths(spark, source_dir, name)
    root, out_root = f"{base}/observations", f"{base}/result"

    def batch(df: DataFrame, batch_id: int) -> None:
        cur = _current_table(spark, root, df)
        write_version(derive(cur), out_root)

    _each_batch(_source(spark, source_dir), batch, ckpt)
    out = read_current(spark, out_root)
    if out is None:
        raise RuntimeError(f"stream {name} produced no batch")
    return out


def latest_vitals(current: DataFrame) -> DataFrame:
    kept = current.where(F.col("patient_id").isNotNull() & F.col("code").isNotNull()
                         & F.col("value").isNotNull() & F.col("effective_at").isNotNull())
    best = pick_one(kept.select("patient_id", "code", "effective_at", "observation_id", "value", "unit",
                                "version"),
                    ["patient_id", "code"], [F.col("effective_at"), F.col("observation_id")], "max")
    return best.select("patient_id", "code", "value", "unit", "effective_at", "observation_id", "version")


def vitals_hourly(current: DataFrame) -> DataFrame:
    kept = current.where(F.col("patient_id").isNotNull() & F.col("code").isNotNull()
                         & F.col("value").isNotNull() & F.col("effective_at").isNotNull())
    return kept.groupBy("patient_id", "code", F.date_trunc("hour", "effective_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("avg_value"))


def stream_latest_vitals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's latest value per vital-sign code, kept as a keyed state table."""
    return _derived_from_current(spark, source_dir, "latest_vitals", latest_vitals)


def stream_vitals_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient, code and effective hour: readings and value range, current versions only."""
    return _derived_from_current(spark, source_dir, "vitals_hourly", vitals_hourly)


def stream_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (msg_key, payload) passes once: the copy with the least event_seq."""
    base, ckpt = _paths(spark, source_dir, "dedupe")
    out_t, seen_t = f"{base}/table", f"{base}/seen"

    def batch(df: DataFrame, batch_id: int) -> None:
        keyed = df.withColumn("_k", F.sha2(F.to_json(F.struct("msg_key", "payload")), 256))
        first = pick_one(keyed, ["_k"], [F.col("event_seq")], "min")
        if batch_id > 0:
            older = spark.read.schema("_k string, batch_id bigint").parquet(seen_t) \
                .where(F.col("batch_id") < F.lit(batch_id)).select("_k")
            first = first.join(older, "_k", "left_anti")
        first = first.persist()
        _write_batch(first.select(*RAW_COLUMNS), _batch_path(out_t, batch_id))
        _write_batch(first.select("_k"), _batch_path(seen_t, batch_id))
        first.unpersist()

    _each_batch(_source(spark, source_dir), batch, ckpt)
    return _read_batches(spark, out_t, "event_seq bigint, partition_no int, arrived_at timestamp, "
                                       "msg_key string, payload string, batch_id bigint")


def stream_ingest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages and distinct patients per arrival hour and outcome.

    Each micro-batch stores (hour, outcome, key, count) partials; the final table sums
    the counts and counts distinct keys over all partials.
    """
    base, ckpt = _paths(spark, source_dir, "ingest_counts")
    parts = f"{base}/partials"

    def batch(df: DataFrame, batch_id: int) -> None:
        p = parse_observations(df).select(
            F.date_trunc("hour", "arrived_at").alias("arrival_hour"),
            F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome"), "msg_key")
        counts = p.groupBy("arrival_hour", "outcome", "msg_key").agg(F.count(F.lit(1)).alias("n"))
        _write_batch(counts, _batch_path(parts, batch_id))

    _each_batch(_source(spark, source_dir), batch, ckpt)
    allp = _read_batches(spark, parts, "arrival_hour timestamp, outcome string, msg_key string, n bigint, "
                                       "batch_id bigint")
    return allp.groupBy("arrival_hour", "outcome").agg(
        F.sum("n").cast("bigint").alias("messages"), F.count_distinct("msg_key").alias("patients"))


def approx_daily_stream_patients(spark: SparkSession, source_dir: str, lg_k: int = 16) -> DataFrame:
    """Messages and estimated distinct patients per arrival day.

    Each micro-batch stores a mergeable HyperLogLog sketch per day; the final estimate
    is the union of a day's sketches, so state stays a few KB per day.
    """
    base, ckpt = _paths(spark, source_dir, "daily_patients")
    parts = f"{base}/partials"

    def batch(df: DataFrame, batch_id: int) -> None:
        daily = df.groupBy(F.to_date("arrived_at").alias("arrival_date")).agg(
            F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg("msg_key", lg_k).alias("sketch"))
        _write_batch(daily, _batch_path(parts, batch_id))

    _each_batch(_source(spark, source_dir), batch, ckpt)
    allp = _read_batches(spark, parts, "arrival_date date, messages bigint, sketch binary, batch_id bigint")
    return allp.groupBy("arrival_date").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients_estimate"))


ALERT_SCHEMA = ("observation_id string, version int, patient_id string, code string, "
                "compared_value double, level string, effective_at timestamp, "
                "first_arrived_at timestamp, event_seq bigint")


def stream_clinical_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One alert per observation version whose value crosses a critical threshold."""
    base, ckpt = _paths(spark, source_dir, "alerts")
    root, sink = f"{base}/alerts", f"{base}/published"

    def batch(df: DataFrame, batch_id: int) -> None:
        p = parse_observations(df).where(F.col("valid") & F.col("patient_id").isNotNull()) \
            .withColumn("compared_value", compared_value()).withColumn("level", alert_level()) \
            .where(F.col("level").isNotNull())
        alerts = pick_one(p.select("observation_id", "version", "patient_id", "code", "compared_value",
                                   "level", "effective_at", F.col("arrived_at").alias("first_arrived_at"),
                                   "event_seq"),
                          ["observation_id", "version"], [F.col("first_arrived_at"), F.col("event_seq")],
                          "min").persist()
        before = read_current(spark, root)
        new = alerts if before is None else alerts.join(
            before.select("observation_id", "version"), ["observation_id", "version"], "left_anti")
        _write_batch(new, _batch_path(sink, batch_id))
        merge_into(spark, root, alerts, ["observation_id", "version"],
                   [F.col("first_arrived_at"), F.col("event_seq")], "min")
        alerts.unpersist()

    _each_batch(_source(spark, source_dir), batch, ckpt)
    cur = read_current(spark, root)
    if cur is None:
        cur = spark.createDataFrame([], ALERT_SCHEMA)
    return cur.drop("event_seq")


def stream_late_events(spark: SparkSession, source_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    """Valid observations arriving more than the lateness after their effective time."""
    base, ckpt = _paths(spark, source_dir, "late_events")
    p = parse_observations(_source(spark, source_dir)).where(F.col("valid") & F.col("effective_at").isNotNull())
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("effective_at")
    late = p.where(delay_us > F.lit(lateness_seconds * 1_000_000)).select(
        "event_seq", "observation_id", "patient_id", "code", "effective_at", "arrived_at",
        F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))
    _file_sink(late, f"{base}/table", ckpt)
    return spark.read.parquet(f"{base}/table")

