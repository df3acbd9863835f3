"""FHIR ingestion jobs over saved search pages.

Pages land as rows (one per API response). Ingestion explodes them into raw
envelope rows and writes the raw zone once per run, partitioned by lower-case type
and run date with dynamic overwrite, so a rerun of a date replaces only that date.
Staging, validation and reports read the same exploded resources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import json as J
from carelake.functions.dates import iso_date, parse_instant
from carelake.functions.text import is_blank
from carelake.operators import fhir as FH
from carelake.operators.merge import pick_one, write_version
from carelake.plans import defaults as D
from carelake.session import checkpoint, lake_root
from carelake.sources.fhir_api import DEFAULT_TYPES
from carelake.sources.tables import read_table

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("resource_type", T.StringType()), T.StructField("resource_id", T.StringType()),
    T.StructField("payload", T.StringType()), T.StructField("ingested_at", T.StringType()),
    T.StructField("resource", T.StringType()), T.StructField("run_date", T.DateType())])


def _pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fhir_pages")


def bundle_explode(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per non-null resource of every page, whatever its status."""
    return FH.page_resources(_pages(spark, source_dir), ok_only=False).select(
        "page_id", F.col("position").cast("int").alias("position"), "requested_type", "resource")


def bundle_next_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each saved page's search continues (null at the end of a chain)."""
    nxt = FH.next_url(F.col("link"))
    return _pages(spark, source_dir).select("page_id", nxt.alias("next_url"),
                                            nxt.isNull().alias("is_last"))


def updated_since(spark: SparkSession, source_dir: str, cutoff: str | None = D.INCREMENTAL_CUTOFF) -> DataFrame:
    """Resources of all pages updated strictly after ``cutoff`` (all when None)."""
    r = FH.with_parsed(FH.page_resources(_pages(spark, source_dir), ok_only=False))
    lu = F.when(F.col("_obj"), FH.last_updated_of(F.col("_v")))
    out = r.select("page_id", F.col("position").cast("int").alias("position"),
                   FH.string_id(F.col("_v"), F.col("_obj")).alias("resource_id"),
                   lu.alias("last_updated"))
    if cutoff is not None:
        out = out.where(F.col("last_updated") > parse_instant(F.lit(cutoff)))
    return out


def raw_envelope(spark: SparkSession, source_dir: str, run_time: str = D.RUN_TIME) -> DataFrame:
    """Every non-null resource wrapped in the four-column raw envelope."""
    res = FH.page_resources(_pages(spark, source_dir), ok_only=False)
    env = FH.envelope(res, D.iso_seconds(run_time))
    return env.withColumn("position", F.col("position").cast("int"))


def _ingest_rows(pages: DataFrame, run_time: str, run_date: str, cutoff: str | None) -> DataFrame:
    res = FH.page_resources(pages, ok_only=True)
    env = FH.with_parsed(res)
    if cutoff is not None:
        lu = F.when(F.col("_obj"), FH.last_updated_of(F.col("_v")))
        env = env.where(lu > parse_instant(F.lit(cutoff)))
    return env.select(
        F.col("requested_type").alias("resource_type"),
        FH.string_id(F.col("_v"), F.col("_obj")).alias("resource_id"),
        F.col("resource").alias("payload"),
        F.lit(D.iso_seconds(run_time)).alias("ingested_at"),
        F.lower(F.col("requested_type")).alias("resource"),
        F.to_date(F.lit(run_date)).alias("run_date"))


def write_raw_zone(rows: DataFrame, raw_root: str, run_date: str) -> DataFrame:
    """Write one run's envelope rows, in a folder per resource type, and read them back.

    A rerun of the date adds a complete new version that replaces the earlier one, also when
    it holds no rows. Each task writes its own files, however large a type is.
    """
    path = write_version(rows, f"{raw_root}/{run_date}", partition_by=("resource",))
    return rows.sparkSession.read.schema(ENVELOPE_SCHEMA).parquet(path)


def _record_run(spark: SparkSession, root: str, rows: DataFrame, run_time: str, run_date: str,
                cutoff: str | None) -> None:
    """Write the run's per-type and total counts, with its cutoff, next to the raw zone."""
    counts = type_counts(rows.select(F.col("resource_type").alias("requested_type")))
    (counts.withColumn("run_date", F.to_date(F.lit(run_date)))
     .withColumn("run_time", F.lit(D.iso_seconds(run_time)))
     .withColumn("cutoff", F.lit(cutoff).cast("string"))
     .coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(f"{root}/raw/_runs"))


def _ingest(spark: SparkSession, source_dir: str, run_time: str, run_date: str,
            cutoff: str | None) -> DataFrame:
    root = lake_root(spark, source_dir)
    raw_root = f"{root}/raw/fhir"
    rows = _ingest_rows(_pages(spark, source_dir), run_time, run_date, cutoff)
    stored = write_raw_zone(rows, raw_root, run_date)
    _record_run(spark, root, stored, run_time, run_date, cutoff)
    return stored.select("resource_type", "resource_id", "payload", "ingested_at", "run_date")


def fhir_ingest_run(spark: SparkSession, source_dir: str, run_time: str = D.RUN_TIME,
                    run_date: str = D.RUN_DATE) -> DataFrame:
    """Full ingest of every successful page into the raw zone for one run date."""
    return _ingest(spark, source_dir, run_time, run_date, None)


def fhir_incremental_ingest(spark: SparkSession, source_dir: str,
                            cutoff: str | None = D.INCREMENTAL_CUTOFF,
                            run_time: str = D.INCREMENTAL_RUN_TIME,
                            run_date: str = D.INCREMENTAL_RUN_DATE) -> DataFrame:
    """Incremental ingest: only resources updated strictly after ``cutoff``."""
    return _ingest(spark, source_dir, run_time, run_date, cutoff)


def raw_zone_write(spark: SparkSession, source_dir: str, run_time: str = D.RUN_TIME,
                   run_date: str = D.RUN_DATE) -> DataFrame:
    """Write the raw zone for one run date and report what each partition holds."""
    root = lake_root(spark, source_dir)
    raw_root = f"{root}/raw/fhir"
    stored = write_raw_zone(_ingest_rows(_pages(spark, source_dir), run_time, run_date, None), raw_root, run_date)
    return stored.groupBy("resource", "run_date").agg(F.count(F.lit(1)).alias("row_count"))


def type_counts(rows: DataFrame) -> DataFrame:
    """Records per requested type for the five types (zeros included) plus TOTAL."""
    per = rows.groupBy("requested_type").agg(F.count(F.lit(1)).alias("n"))
    spark = rows.sparkSession
    types = spark.createDataFrame([(t, i) for i, t in enumerate(FH.RESOURCE_TYPES)],
                                  "resource_type string, _ord int")
    five = (types.join(F.broadcast(per), types["resource_type"] == per["requested_type"], "left")
            .select("resource_type", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("records")))
    total = per.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records")) \
        .select(F.lit("TOTAL").alias("resource_type"), "records")
    return five.unionByName(total)


def ingest_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingested records per requested type and in total."""
    return type_counts(FH.page_resources(_pages(spark, source_dir), ok_only=True))


def dead_letter_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every resource of successful pages with its first failing reason (null if valid)."""
    out = FH.dead_letter_split(FH.page_resources(_pages(spark, source_dir), ok_only=True))
    return out.withColumn("position", F.col("position").cast("int"))


def staged(spark: SparkSession, source_dir: str, rtype: str) -> DataFrame:
    """Flattened resources of one type from all successful pages, with versions as 64-bit integers."""
    return FH.STAGERS[rtype](FH.page_resources(_pages(spark, source_dir), ok_only=True))


def _stage(spark: SparkSession, source_dir: str, rtype: str) -> DataFrame:
    return staged(spark, source_dir, rtype).withColumn("version", F.col("version").try_cast("int"))


def stage_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "Patient")


def stage_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "Encounter")


def stage_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "Condition")


def stage_observation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "Observation")


def stage_medication_request(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stage(spark, source_dir, "MedicationRequest")


def resource_latest_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of every (resourceType, id) across all saved pages."""
    r = FH.with_parsed(FH.page_resources(_pages(spark, source_dir), ok_only=True))
    v = F.col("_v")
    rid = J.as_string(v, "$.id")
    keyed = r.select(
        J.as_string(v, "$.resourceType").alias("resource_type"), rid.alias("resource_id"),
        FH.version_of(v).alias("version"), FH.last_updated_of(v).alias("last_updated"),
        F.col("resource").alias("payload"), F.col("_obj"))
    keyed = keyed.where(F.col("_obj") & F.col("resource_type").isNotNull()
                        & ~is_blank(F.col("resource_id"))).drop("_obj")
    return pick_one(keyed, ["resource_type", "resource_id"],
                    [F.col("version"), F.col("last_updated"), F.col("payload")], prefer="max")


def run_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw records per type against staged and rejected rows, in one aggregate pass."""
    r = FH.with_parsed(FH.page_resources(_pages(spark, source_dir), ok_only=True))
    v, obj = F.col("_v"), F.col("_obj")
    staged = obj & (J.as_text(v, "$.resourceType") == F.col("requested_type"))
    reason = FH.reject_reason(F.col("resource"), v, obj, F.col("requested_type"))
    per = r.groupBy("requested_type").agg(
        F.count(F.lit(1)).alias("raw_records"), F.count_if(staged).alias("staged"),
        F.count_if(reason.isNotNull()).alias("rejected"))
    types = spark.createDataFrame([(t,) for t in FH.RESOURCE_TYPES], "resource_type string")
    out = types.join(F.broadcast(per), types["resource_type"] == per["requested_type"], "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select("resource_type", z("raw_records").alias("raw_records"),
                      z("staged").alias("staged"), z("rejected").alias("rejected"),
                      (z("raw_records") == z("staged") + z("rejected")).alias("balanced"))


def json_kind(type_name):
    """JSON type name of a Variant schema."""
    return (F.when(type_name == F.lit("STRING"), F.lit("string"))
            .when(type_name == F.lit("BOOLEAN"), F.lit("boolean"))
            .when(type_name == F.lit("VOID"), F.lit("null"))
            .when(type_name.startswith("OBJECT"), F.lit("object"))
            .when(type_name.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lit("number")))


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level payload fields compared with the expected schema, counted per difference.

    Added fields are compatible; changed types and missing required fields are breaking.
    Missing-required counts come from per-type totals minus present counts, so no
    resource is paired with the list of required fields.
    """
    expected = read_table(spark, source_dir, "fhir_schema").select(
        "resource_type", "field_name", "json_type", "required")
    exp_b = expected
    types = expected.select("resource_type").distinct()
    r = FH.with_parsed(FH.page_resources(_pages(spark, source_dir), ok_only=True))
    r = r.where(F.col("_obj")).select(J.as_text(F.col("_v"), "$.resourceType").alias("resource_type"),
                                      "_v")
    r = r.join(types, "resource_type", "left_semi")
    fields = r.select("resource_type", F.explode(
        F.try_variant_get(F.col("_v"), "$", "map<string,variant>")).alias("field_name", "_val"))
    fields = fields.select("resource_type", "field_name",
                           json_kind(F.schema_of_variant(F.col("_val"))).alias("kind"))
    per_field = fields.groupBy("resource_type", "field_name", "kind").agg(F.count(F.lit(1)).alias("n"))
    per_field = per_field.join(exp_b, ["resource_type", "field_name"], "left")
    added = per_field.where(F.col("json_type").isNull()).groupBy("resource_type", "field_name") \
        .agg(F.sum("n").alias("resources")).withColumn("difference", F.lit("added"))
    changed = per_field.where(F.col("json_type").isNotNull() & (F.col("kind") != F.col("json_type"))) \
        .groupBy("resource_type", "field_name").agg(F.sum("n").alias("resources")) \
        .withColumn("difference", F.lit("type_changed"))
    totals = r.groupBy("resource_type").agg(F.count(F.lit(1)).alias("total"))
    present = per_field.where(F.col("kind") != F.lit("null")).groupBy("resource_type", "field_name") \
        .agg(F.sum("n").alias("present"))
    required = exp_b.where(F.col("required")).select("resource_type", "field_name")
    missing = (required.join(totals, "resource_type")
               .join(present, ["resource_type", "field_name"], "left")
               .select("resource_type", "field_name",
                       (F.col("total") - F.coalesce(F.col("present"), F.lit(0))).alias("resources"))
               .where(F.col("resources") > 0).withColumn("difference", F.lit("missing_required")))
    cols = ["resource_type", "field_name", "difference", "resources"]
    out = added.select(*cols).unionByName(changed.select(*cols)).unionByName(missing.select(*cols))
    return out.select(*cols[:3], F.col("resources").cast("bigint").alias("resources"),
                      (F.col("difference") != F.lit("added")).alias("breaking"))


def _origin(url):
    return F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1))


def _walked(start: DataFrame, jump: DataFrame, pages: int) -> DataFrame:
    """(chain, node, t): every node reached from each chain's first node, and after how many hops.

    ``jump`` has the next ``hop`` of each ``node``. It doubles in each of log2(pages) rounds,
    and so does the part of the chains that is known.
    """
    visited = start.select("chain", "node", F.lit(0).cast("bigint").alias("t"))
    for k in range(max(1, int(pages).bit_length()) + 1):
        moved = (visited.join(jump, "node").where(F.col("hop").isNotNull())
                 .select("chain", F.col("hop").alias("node"), (F.col("t") + F.lit(1 << k)).alias("t")))
        visited = visited.unionByName(moved).groupBy("chain", "node").agg(F.min("t").alias("t"))
        nxt = jump.alias("a").join(jump.alias("b"), F.col("a.hop") == F.col("b.node"), "left") \
            .select(F.col("a.node").alias("node"), F.col("b.hop").alias("hop"))
        visited, jump = checkpoint(visited), checkpoint(nxt)
    return visited


def page_chain_walk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Follow next links through each extract and report how far the chain reaches.

    Each successful page has at most one successor, so an extract is a functional
    graph. The walk from the extract's first page is computed by pointer doubling:
    after iteration k every page knows the page 2^k steps ahead, and the set of visited
    pages (with their first-visit step) doubles its reach. log2(pages) iterations of joins
    replace a page-by-page loop, and no extract is gathered into one task.
    """
    pages = _pages(spark, source_dir).where(F.col("http_status") == F.lit(200))
    nodes = pages.select("extract_id", "page_id", "fetched_at", "request_url",
                         FH.next_url(F.col("link")).alias("next_url"),
                         F.coalesce(F.size(F.filter("entry", lambda e: e["resource"].isNotNull())),
                                    F.lit(0)).cast("bigint").alias("n_res"))
    start = nodes.groupBy("extract_id").agg(
        F.min(F.struct("fetched_at", "page_id", "request_url")).alias("_s")).select(
        "extract_id", F.col("_s.page_id").alias("start_page"),
        _origin(F.col("_s.request_url")).alias("origin"))
    # Target of a URL within an extract: the latest fetched page with that request URL.
    target = pick_one(nodes.select("extract_id", "request_url", "fetched_at", "page_id"),
                      ["extract_id", "request_url"],
                      [F.col("fetched_at"), -F.col("page_id")], prefer="max") \
        .select("extract_id", F.col("request_url").alias("next_url"), F.col("page_id").alias("target"))
    edges = (nodes.join(start, "extract_id").join(target, ["extract_id", "next_url"], "left")
             .select("extract_id", "page_id", "n_res",
                     F.when(F.col("next_url").isNull(), F.lit("complete"))
                     .when(_origin(F.col("next_url")) != F.col("origin"), F.lit("foreign_origin"))
                     .when(F.col("target").isNull(), F.lit("missing"))
                     .alias("stop"),
                     F.when(F.col("next_url").isNotNull() & F.col("target").isNotNull()
                            & (_origin(F.col("next_url")) == F.col("origin")), F.col("target"))
                     .alias("succ")))
    edges = checkpoint(edges)
    max_pages = nodes.groupBy("extract_id").count().agg(F.max("count")).first()[0] or 0
    jump = edges.select(F.col("page_id").alias("node"), F.col("succ").alias("hop"))
    visited = _walked(start.select(F.col("extract_id").alias("chain"), F.col("start_page").alias("node")), jump, max_pages) \
        .withColumnRenamed("chain", "extract_id")
    walked = visited.join(edges.select(F.col("page_id").alias("node"), "n_res", "stop"), "node")
    summary = walked.groupBy("extract_id").agg(
        F.count(F.lit(1)).alias("pages_walked"), F.sum("n_res").alias("resources"),
        F.max(F.struct("t", "node", "stop")).alias("_last"))
    extracts = _pages(spark, source_dir).select("extract_id").distinct()
    out = extracts.join(summary, "extract_id", "left")
    return out.select(
        "extract_id", F.coalesce(F.col("pages_walked"), F.lit(0)).cast("bigint").alias("pages_walked"),
        F.coalesce(F.col("resources"), F.lit(0)).cast("bigint").alias("resources"),
        F.when(F.col("_last").isNotNull(), F.coalesce(F.col("_last.stop"), F.lit("loop"))).alias("end_reason"),
        F.col("_last.node").alias("last_page_id"))


def _current(spark: SparkSession, source_dir: str, rtype: str) -> DataFrame:
    return FH.current_staged(staged(spark, source_dir, rtype), FH.STAGED_ID[rtype])


def condition_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current conditions and affected patients per diagnosis code."""
    cur = _current(spark, source_dir, "Condition").where(F.col("code").isNotNull())
    y4 = F.substring(F.col("onset_date"), 1, 4)
    year = F.when(y4.rlike("^[0-9]{4}$"), y4.cast("int"))
    return cur.groupBy("code").agg(F.count(F.lit(1)).alias("conditions"),
                                   F.count_distinct("patient_id").alias("patients"),
                                   F.min(year).alias("first_onset_year"))


def medication_request_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current medication requests, active ones and patients per code and authored month."""
    cur = _current(spark, source_dir, "MedicationRequest")
    month = F.trunc(iso_date(F.col("authored_date")), "month")
    return cur.groupBy("code", month.alias("authored_month")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == F.lit("active")).alias("active"),
        F.count_distinct("patient_id").alias("patients"))


def observation_code_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, spread and range of current observation values per code and unit."""
    cur = _current(spark, source_dir, "Observation").where(F.col("value").isNotNull())
    return cur.groupBy("code", "unit").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"))


# Server and first-request bound of the saved search pages.
SAVED_BASE_URL = "https://fhir.example.test/r4"
SAVED_SINCE = "2024-01-01T00:00:00Z"


def fhir_search_scan(spark: SparkSession, source_dir: str, base_url: str = SAVED_BASE_URL,
                     since: str | None = SAVED_SINCE, run_time: str = D.RUN_TIME) -> DataFrame:
    """Replay a search for the five types from the saved pages and wrap resources in raw envelopes.

    Of each URL the latest successful page counts. Next links are followed from the first
    request of each type while they stay on its server; what comes before a broken link is
    kept, but a page that was never saved is an error. A live server is read with
    ``format("fhir_search")`` instead, one partition per type and time slice.
    """
    bounds = f"_count=200&_lastUpdated=gt{since}" if since else "_count=200"
    start = spark.createDataFrame([(t, f"{base_url.rstrip('/')}/{t}?{bounds}") for t in DEFAULT_TYPES.split(",")], "chain string, node string")
    pages = _pages(spark, source_dir).where(F.col("http_status") == F.lit(200))
    latest = checkpoint(pick_one(pages.select("request_url", "fetched_at", "page_id", FH.next_url(F.col("link")).alias("next_url")),
                                 ["request_url"], [F.col("fetched_at"), -F.col("page_id")]))
    home = _origin(F.lit(base_url))
    jump = latest.select(F.col("request_url").alias("node"), F.when(_origin(F.col("next_url")) == home, F.col("next_url")).alias("hop"))
    reached = _walked(start, jump, latest.count()).select(F.col("chain").alias("requested_type"), F.col("node").alias("request_url"))
    missing = reached.join(latest, "request_url", "left_anti").first()
    if missing:
        raise FileNotFoundError(f"no saved page for {missing.request_url}")
    found = reached.join(latest.select("request_url", "page_id"), "request_url")
    resources = FH.page_resources(pages.drop("requested_type").join(found, ["request_url", "page_id"]), extra=("request_url",))
    return FH.envelope(resources.withColumnRenamed("request_url", "page_url"), D.iso_seconds(run_time), keep=("page_url", "position"))
