"""The daily batch job: ingest, stage, mask and publish, models, checks.

Steps run in order and stop at the first failure; later steps are reported as
skipped. Every step writes with overwrite semantics keyed by the run date or a new
table version, so a rerun with the same parameters replaces rather than appends.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import date_prefix
from carelake.functions.text import is_blank, py_strip
from carelake.operators import fhir as FH
from carelake.operators.checks import phi_leak_check
from carelake.operators.claims import load_claims
from carelake.operators.zone import fingerprint, zone_folder
from carelake.plans import claims_jobs, defaults as D, fhir_jobs, patient_jobs
from carelake.plans.clinical_jobs import breaking_differences
from carelake.operators.merge import pick_one, read_current, write_version
from carelake.session import checkpoint, lake_root, resolve_key
from carelake.sources.tables import read_table

log = logging.getLogger(__name__)

STEPS = ("ingest", "stage", "mask", "models", "checks")


def _stage(spark: SparkSession, source_dir: str, run_date: str) -> int:
    """Split raw resources into valid and quarantined rows; stage the valid ones."""
    root = lake_root(spark, source_dir)
    res = FH.page_resources(read_table(spark, source_dir, "fhir_pages"), ok_only=True)
    judged = checkpoint(FH.with_reject_reason(res))
    write_version(judged.where("reason is not null"), f"{root}/raw/quarantine/fhir/{run_date}")
    valid = judged.where("reason is null").drop("reason")
    for rtype, stager in FH.STAGERS.items():
        write_version(stager(valid), f"{root}/staged/fhir/{rtype.lower()}/{run_date}")
    return valid.count()


def _models(spark: SparkSession, source_dir: str, key, root: str | None = None) -> int:
    """Build the marts from the tables in ``source_dir`` and write them to the analytics zone."""
    root = root or lake_root(spark, source_dir)
    marts = {
        "population_health": patient_jobs.mart_population_health(spark, source_dir, key),
        "claims": claims_jobs.mart_claims(spark, source_dir),
        "compliance": patient_jobs.mart_compliance(spark, source_dir, key),
    }
    total = 0
    for name, df in marts.items():
        written = write_version(df, f"{root}/analytics/{name}")
        total += spark.read.parquet(written).count()
    return total


def _checks(spark: SparkSession, source_dir: str, published: DataFrame) -> int:
    """How many rules fail: quality rules over the sources, leak rules over what was published."""
    failing = patient_jobs.quality_checks(spark, source_dir).where(~F.col("passed")).count()
    return failing + phi_leak_check(published, patient_jobs.strict_check_policy(), case_insensitive=True).where(~F.col("passed")).count()


def daily_batch_run(spark: SparkSession, source_dir: str, run_time: str = D.RUN_TIME,
                    run_date: str = D.RUN_DATE, key=None, as_of: str = D.AS_OF) -> DataFrame:
    """Run the five steps and return one status row per step."""
    published = []

    def mask() -> int:
        published.append(patient_jobs.clean_zone_publish(spark, source_dir, key, as_of))
        return published[0].count()

    actions = {
        "ingest": lambda: fhir_jobs.fhir_ingest_run(spark, source_dir, run_time, run_date).count(),
        "stage": lambda: _stage(spark, source_dir, run_date),
        "mask": mask,
        "models": lambda: _models(spark, source_dir, key),
        "checks": lambda: _checks(spark, source_dir, published[0]),
    }
    rows, failed = [], False
    for pos, step in enumerate(STEPS, start=1):
        if failed:
            rows.append((pos, step, "skipped", None))
            continue
        try:
            n = int(actions[step]())
            status = "failed" if step == "checks" and n > 0 else "success"
        except Exception:
            log.exception("daily run step %s failed", step)
            n, status = None, "failed"
        failed = status == "failed"
        rows.append((pos, step, status, n))
    return spark.createDataFrame(rows, "position int, step string, status string, rows bigint")


def judged_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The rows of the four source tables, each with the ``reason`` to hold it back (null if it passes)."""
    resources = FH.with_reject_reason(FH.page_resources(read_table(spark, source_dir, "fhir_pages"), ok_only=True))
    broken = (breaking_differences(resources.select("page_id", "position", "resource"), read_table(spark, source_dir, "fhir_schema"))
              .where(F.size("differences") > 0).select("page_id", "position", F.lit("schema").alias("schema")))
    pages = (resources.join(broken, ["page_id", "position"], "left").withColumn("reason", F.coalesce("reason", "schema")).drop("schema"))

    patients = read_table(spark, source_dir, "ehr_patients").withColumn("reason", F.when(is_blank(F.col("patient_id")), "blank_id"))
    lines = read_table(spark, source_dir, "claim_extracts")
    claims = load_claims(lines.withColumn("line", F.struct(*lines.columns)), keep=("line",)).select("line.*", F.col("reject_reason").alias("reason"))

    stays = read_table(spark, source_dir, "ehr_encounters")
    known = patients.where("reason is null").select(py_strip(F.col("patient_id")).alias("_known")).distinct()
    ruled = (stays.join(known, py_strip(F.col("patient_id")) == F.col("_known"), "left")
             .withColumn("reason", F.when(is_blank(F.col("patient_id")), "blank_id").when(F.col("_known").isNull(), "unknown_patient")
                         .when(F.col("encounter_class").isNull() | ~F.col("encounter_class").isin(*patient_jobs.ENCOUNTER_CLASSES), "bad_class")
                         .when(date_prefix(F.col("discharge_date")) < date_prefix(F.col("admission_date")), "ends_before_start")))
    ruled = checkpoint(ruled.select(*stays.columns, "reason"))
    sound = ruled.where("reason is null").drop("reason")
    single = pick_one(sound, ["encounter_id", "record_version"], [F.col("extracted_at")])
    encounters = (single.withColumn("reason", F.lit(None).cast("string")).unionByName(sound.exceptAll(single).withColumn("reason", F.lit("repeated")))
                  .unionByName(ruled.where("reason is not null")))
    return {"fhir_pages": pages, "ehr_patients": patients, "ehr_encounters": encounters, "claim_extracts": claims}


RUN_STEPS = "step string, position int, folder string"


def daily_gated_run(spark: SparkSession, source_dir: str, run_time: str = D.RUN_TIME, run_date: str = D.RUN_DATE,
                    key=None, as_of: str = D.AS_OF) -> DataFrame:
    """Run the daily batch on what passes the gates, so that every check passes, and report what was held back.

    Rows with a breaking schema difference or a failing rule go to the quarantine with their
    reason; only the others are staged, published and counted in the marts. Each finished step is
    noted, so a run that failed resumes at the failed step, while a rerun of a finished run
    starts anew and replaces its outputs. A check that finds anything fails the run.
    """
    k, root = resolve_key(spark, key), lake_root(spark, source_dir)
    run = hashlib.sha256(repr((run_time, as_of, fingerprint(k))).encode()).hexdigest()[:12]
    notes = f"{root}/runs/{run_date}/{run}"
    noted = read_current(spark, notes, RUN_STEPS)
    done = sorted(map(tuple, noted.collect()), key=lambda s: s[1]) if noted is not None else []
    if done and done[-1][0] == "checks":
        done = []
    # The passed rows form a landing folder of their own, which the usual jobs read.
    landing = done[0][2] if done else f"{notes}/landing-{uuid.uuid4().hex}"
    clean = zone_folder(spark, f"{root}/clean", k)

    def gate() -> None:
        for name, rows in judged_sources(spark, source_dir).items():
            rows = checkpoint(rows)
            write_version(rows.where("reason is not null"), f"{root}/raw/quarantine/{name}/{run_date}")
            rows.where("reason is null").drop("reason").write.parquet(f"{landing}/{name}.parquet")
            counts = rows.agg(F.count("*").alias("rows_in"), F.count("reason").alias("held_back")).select(F.lit(name).alias("source"), "*")
            counts.write.parquet(f"{landing}/counts/source_name={name}")
        read_table(spark, source_dir, "zip_populations").write.parquet(f"{landing}/zip_populations.parquet")

    def stage() -> None:
        resources = spark.read.parquet(f"{landing}/fhir_pages.parquet")
        for rtype, stager in FH.STAGERS.items():
            write_version(stager(resources), f"{root}/staged/fhir/{rtype.lower()}/{run_date}")

    def publish() -> None:
        patient_jobs.clean_zone_publish(spark, landing, k, as_of, clean_path=f"{clean}/patients")
        patient_jobs.clean_encounters_publish(spark, landing, k, clean_path=f"{clean}/encounters")

    def checks() -> None:
        published = read_current(spark, f"{clean}/patients")
        failing = _checks(spark, landing, published)
        if failing:
            raise RuntimeError(f"{failing} checks fail on rows that passed the gates")

    steps = {"gate": gate, "stage": stage, "publish": publish, "models": lambda: _models(spark, landing, k, root), "checks": checks}
    for position, (step, action) in enumerate(steps.items()):
        if position >= len(done):
            action()
            done.append((step, position, landing))
            write_version(spark.createDataFrame(done, RUN_STEPS).coalesce(1), notes)
    counts = spark.read.schema("source string, rows_in bigint, held_back bigint").parquet(f"{landing}/counts")
    return counts.select("source", "rows_in", "held_back", (F.col("rows_in") - F.col("held_back")).alias("rows_passed"))
