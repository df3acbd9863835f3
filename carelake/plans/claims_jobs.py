"""Claims jobs: typed load with quarantine, merges into the claims table, lookback,
full refresh and the claims mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.operators.claims import (CLAIM_COLUMNS, LINEAGE_COLUMNS, claim_ranking,
                                       load_claims, merge_claims)
from carelake.operators.buckets import merge_buckets, read_buckets
from carelake.operators.merge import merge_into, pick_one, read_current, write_version
from carelake.plans import defaults as D
from carelake.session import checkpoint, lake_root
from carelake.sources.tables import read_table


def _loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_claims(read_table(spark, source_dir, "claim_extracts"))


def _valid(spark: SparkSession, source_dir: str) -> DataFrame:
    return _loaded(spark, source_dir).where(F.col("reject_reason").isNull())


def claims_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every claim line typed, rejects tagged; rejects also land in the quarantine."""
    rows = _loaded(spark, source_dir)
    q = f"{lake_root(spark, source_dir)}/quarantine/claims"
    write_version(rows.where(F.col("reject_reason").isNotNull()), q)
    return rows


def claims_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """All valid lines merged by claim id (in memory; nothing written)."""
    return merge_claims(_valid(spark, source_dir)).select(*CLAIM_COLUMNS)


def claims_etl_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load all claim files, quarantine bad lines and merge the rest into the claims table."""
    rows = _loaded(spark, source_dir)
    root = lake_root(spark, source_dir)
    write_version(rows.where(F.col("reject_reason").isNotNull()), f"{root}/quarantine/claims")
    valid = rows.where(F.col("reject_reason").isNull()).select(*CLAIM_COLUMNS, *LINEAGE_COLUMNS)
    merged = merge_into(spark, f"{root}/tables/claims", valid, ["claim_id"], claim_ranking(), "max")
    return merged.select(*CLAIM_COLUMNS)


def _incremental(valid: DataFrame, last_run: str, days: int) -> tuple[DataFrame, DataFrame]:
    cut = F.to_timestamp(F.lit(last_run))
    target = valid.where(F.col("loaded_at") < cut)
    inc = valid.where((F.col("loaded_at") >= cut)
                      & (F.col("service_date") >= F.date_sub(F.to_date(F.lit(last_run)), days)))
    return target, inc


def incremental_lookback(spark: SparkSession, source_dir: str, last_run: str = D.CLAIMS_LAST_RUN,
                         days: int = D.LOOKBACK_DAYS) -> DataFrame:
    """Merge lines loaded since the last run whose service date is within the lookback.

    The target is the claims table as of the last run; lines loaded since then with an
    older service date are skipped until a full refresh. The stored table takes in the result
    and loses no claim that it already has.
    """
    valid = _valid(spark, source_dir).select(*CLAIM_COLUMNS, *LINEAGE_COLUMNS)
    target, inc = _incremental(valid, last_run, days)
    merged = checkpoint(merge_claims(target.unionByName(inc)))
    merge_into(spark, f"{lake_root(spark, source_dir)}/tables/claims", merged, ["claim_id"], claim_ranking())
    return merged.select(*CLAIM_COLUMNS)


def claims_full_refresh(spark: SparkSession, source_dir: str, last_run: str = D.CLAIMS_LAST_RUN,
                        days: int = D.LOOKBACK_DAYS) -> DataFrame:
    """Rebuild the claims table from all lines and report what the incremental runs missed."""
    valid = _valid(spark, source_dir).select(*CLAIM_COLUMNS, *LINEAGE_COLUMNS)
    target, inc = _incremental(valid, last_run, days)
    incr = merge_claims(target.unionByName(inc)).select(*CLAIM_COLUMNS)
    full = merge_claims(valid)
    root = lake_root(spark, source_dir)
    path = write_version(full, f"{root}/tables/claims")
    full = spark.read.schema(full.schema).parquet(path).select(*CLAIM_COLUMNS)
    i, f = incr.alias("i"), full.alias("f")
    same = F.lit(True)
    for c in CLAIM_COLUMNS[1:]:
        same = same & F.col(f"i.{c}").eqNullSafe(F.col(f"f.{c}"))
    j = f.join(i, F.col("i.claim_id") == F.col("f.claim_id"), "left")
    change = F.when(F.col("i.claim_id").isNull(), F.lit("added")).when(~same, F.lit("updated"))
    return j.select(F.col("f.claim_id").alias("claim_id"), change.alias("change"),
                    F.col("i.version").alias("incremental_version"),
                    F.col("f.version").alias("full_version")).where(F.col("change").isNotNull())


def claims_late_arrivals(spark: SparkSession, source_dir: str, days: int = D.LOOKBACK_DAYS) -> DataFrame:
    """Arrival lag distribution of valid claim lines against the lookback window."""
    v = _valid(spark, source_dir)
    lag = F.datediff(F.col("received_date"), F.col("service_date")).cast("int")
    return v.groupBy(lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("claim_id").alias("claims")) \
        .withColumn("beyond_lookback", F.col("lag_days") > F.lit(days))


def mart_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims, patients, billed and paid totals and denial rate by service year and plan."""
    c = claims_table(spark, source_dir)
    zero = F.lit(0).cast("decimal(38,2)")
    return c.groupBy(F.year("service_date").alias("service_year"), "plan_type").agg(
        F.count(F.lit(1)).alias("claims"), F.count_distinct("patient_id").alias("patients"),
        F.coalesce(F.sum("billed").cast("decimal(38,2)"), zero).alias("billed"),
        F.coalesce(F.sum("paid").cast("decimal(38,2)"), zero).alias("paid"),
        (F.count_if(F.col("status") == F.lit("denied")) / F.count(F.lit(1))).cast("double")
        .alias("denial_rate"))


LEDGER_SCHEMA = ("file_name string, first_loaded_at timestamp, lines bigint, rejected bigint, inserted bigint, "
                 "updated bigint, unchanged bigint")


def claims_file_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the claim files that are not in the ledger yet, merge them, and add what each one changed.

    Files count in the order of their first load, then by name. Per claim, the best line of each
    file meets the best of all earlier ones (and of the stored table), which gives every file's
    effect in one pass instead of one merge per file. Copies of a line count once. Rejected lines
    go to the quarantine. The ledger is written last: a run that failed before is repeated, and
    judges the files against the lines that the ledger knows.
    """
    root = f"{lake_root(spark, source_dir)}/ledger/claims"
    ledger = read_current(spark, f"{root}/files", LEDGER_SCHEMA)
    known = ledger if ledger is not None else spark.createDataFrame([], LEDGER_SCHEMA)
    lines = (read_table(spark, source_dir, "claim_extracts").join(known.select("file_name"), "file_name", "left_anti"))
    files = checkpoint(lines.groupBy("file_name").agg(F.min("loaded_at").alias("first_loaded_at")))
    if files.isEmpty():
        return known
    loaded = checkpoint(load_claims(lines.dropDuplicates(["file_name", "line_no"])))
    rejects = loaded.where("reject_reason is not null")
    write_version(rejects, f"{root}/quarantine")
    columns = [*CLAIM_COLUMNS, *LINEAGE_COLUMNS]
    valid = loaded.where("reject_reason is null").select(*columns)

    # Of the stored table only claims that the new files name are needed, as they stood when the ledger was written.
    stored = read_buckets(spark, f"{root}/table", valid.schema).join(known.select("file_name"), "file_name", "left_semi")
    before = stored.join(valid.select("claim_id").distinct(), "claim_id", "left_semi").withColumn("first_loaded_at", F.lit(None).cast("timestamp"))
    best = pick_one(valid, ["claim_id", "file_name"], claim_ranking()).join(files, "file_name").select(*before.columns)
    rank = F.struct(*(c.alias(f"r{k}") for k, c in enumerate(claim_ranking())), F.struct(*CLAIM_COLUMNS[1:]).alias("row"))
    earlier = Window.partitionBy("claim_id").orderBy(F.asc_nulls_first("first_loaded_at"), "file_name").rowsBetween(Window.unboundedPreceding, -1)
    judged = (best.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
              .select("file_name", "new", rank.alias("own"), F.max(rank).over(earlier).alias("old")).where("new"))
    changed = (F.col("own") > F.col("old")) & ~F.col("own.row").eqNullSafe(F.col("old.row"))
    effect = judged.groupBy("file_name").agg(F.count_if(F.col("old").isNull()).alias("inserted"), F.count_if(F.col("old").isNotNull() & changed).alias("updated"),
                                             F.count_if(F.col("old").isNotNull() & ~changed).alias("unchanged"))
    counts = loaded.groupBy("file_name").agg(F.count("*").alias("lines"), F.count("reject_reason").alias("rejected"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    added = checkpoint(files.join(counts, "file_name").join(effect, "file_name", "left")
                       .select("file_name", "first_loaded_at", "lines", "rejected", zero("inserted"), zero("updated"), zero("unchanged")))
    merge_buckets(spark, f"{root}/table", valid, ["claim_id"], claim_ranking())
    return spark.read.schema(LEDGER_SCHEMA).parquet(write_version(known.unionByName(added), f"{root}/files"))


def claims_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every period in which a claim's current line kept its values, with the instants it began and ended.

    At each load a claim's current line is the best of all valid lines loaded so far. A period
    begins where that line's values differ from those before. The history and the rejected lines
    are written to the lake.
    """
    loaded = _loaded(spark, source_dir)
    root = lake_root(spark, source_dir)
    write_version(loaded.where("reject_reason is not null"), f"{root}/quarantine/claims")
    # One line per claim and instant, so a claim's window holds no more rows than it had loads.
    lines = pick_one(loaded.where("reject_reason is null").select(*CLAIM_COLUMNS, *LINEAGE_COLUMNS), ["claim_id", "loaded_at"], claim_ranking())
    rank = F.struct(*(c.alias(f"r{k}") for k, c in enumerate(claim_ranking())), F.struct(*CLAIM_COLUMNS[1:]).alias("row"))
    by_load = Window.partitionBy("claim_id").orderBy("loaded_at")
    current = lines.select("claim_id", "loaded_at", F.max(rank).over(by_load)["row"].alias("row"), F.row_number().over(by_load).alias("n"))
    begins = current.withColumn("last", F.lag("row").over(by_load)).where((F.col("n") == 1) | ~F.col("row").eqNullSafe(F.col("last")))
    history = begins.select("claim_id", "row.*", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(by_load).alias("valid_to"))
    return spark.read.schema(history.schema).parquet(write_version(history, f"{root}/tables/claims_history"))
