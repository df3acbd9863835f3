"""Encounter jobs: keyed merge, stay summary, readmissions and patient timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.tokens import token
from carelake.operators.ehr import current_encounters
from carelake.operators.merge import pick_one, upsert, write_version
from carelake.plans import defaults as D
from carelake.plans.claims_jobs import claims_table
from carelake.session import lake_root, resolve_key
from carelake.sources.tables import read_table


def _encounters(spark, source_dir):
    return read_table(spark, source_dir, "ehr_encounters")


MERGE_RANKING_COLS = ["record_version", "extracted_at", "patient_id", "admission_date",
                      "discharge_date"]


def merge_by_key(spark: SparkSession, source_dir: str, split: str = D.ENCOUNTER_SPLIT) -> DataFrame:
    """Upsert encounter updates (extracted at or after ``split``) into the encounters
    extracted before it; the result is written as a new complete table version."""
    enc = _encounters(spark, source_dir)
    cut = F.to_timestamp(F.lit(split))
    target, updates = enc.where(F.col("extracted_at") < cut), enc.where(F.col("extracted_at") >= cut)
    root = f"{lake_root(spark, source_dir)}/tables/encounters"
    ranking = [F.col(c) for c in MERGE_RANKING_COLS]
    path = write_version(upsert(target, updates, ["encounter_id"], ranking, "max"), root)
    return spark.read.schema(enc.schema).parquet(path)


def encounter_stay_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Volume and length of stay by class and admission month; negative stays flagged."""
    cur = current_encounters(_encounters(spark, source_dir)).where(F.col("admit_date").isNotNull())
    stay = F.datediff(F.col("discharge_day"), F.col("admit_date"))
    return cur.groupBy("encounter_class", F.trunc("admit_date", "month").alias("admission_month")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.count_if(F.col("discharge_day").isNull()).alias("open_stays"),
        F.count_if(stay < 0).alias("bad_stays"),
        F.avg(F.when(stay >= 0, stay)).cast("double").alias("avg_stay_days"),
        F.sum("charge").cast("decimal(28,2)").alias("total_charge"))


def readmission_30d(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Inpatient stays followed by another inpatient admission within ``days`` of discharge.

    Discharges and admissions of a patient are merged into one time-ordered sequence;
    for each discharge the first later admission is found with a running ``last``
    over the reversed order (linear, no pairing of stays).
    """
    cur = current_encounters(_encounters(spark, source_dir))
    idx = cur.where((F.col("encounter_class") == F.lit("inpatient")) & F.col("patient_id").isNotNull()
                    & F.col("admit_date").isNotNull() & F.col("discharge_day").isNotNull()
                    & (F.col("discharge_day") >= F.col("admit_date"))) \
        .select("encounter_id", "patient_id", "admit_date", "discharge_day")
    admits = idx.select("patient_id", F.col("admit_date").alias("d"), F.lit(1).alias("kind"),
                        "encounter_id")
    discharges = idx.select("patient_id", F.col("discharge_day").alias("d"), F.lit(0).alias("kind"),
                            "encounter_id")
    ev = admits.unionByName(discharges)
    w = (Window.partitionBy("patient_id").orderBy(F.col("d").desc(), F.col("kind").desc(),
                                                  F.col("encounter_id").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    cand = F.when(F.col("kind") == 1, F.struct(F.col("d").alias("d"), F.col("encounter_id").alias("id")))
    ev = ev.withColumn("nxt", F.last(cand, ignorenulls=True).over(w))
    after_admit = ev.where(F.col("kind") == 1).select(F.col("encounter_id").alias("self_id"),
                                                       F.col("nxt").alias("after_self"))
    q = ev.where(F.col("kind") == 0).join(after_admit, F.col("encounter_id") == F.col("self_id"), "left")
    chosen = F.when(F.col("nxt.id") == F.col("encounter_id"), F.col("after_self")).otherwise(F.col("nxt"))
    q = q.withColumn("c", chosen)
    gap = F.datediff(F.col("c.d"), F.col("d"))
    hit = F.col("c").isNotNull() & (gap <= days)
    return q.select("encounter_id", "patient_id", F.col("d").alias("discharge_date"),
                    hit.alias("readmitted"), F.when(hit, F.col("c.id")).alias("next_encounter_id"),
                    F.when(hit, gap).cast("int").alias("days_to_readmit"))


def patient_event_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's encounters and claims in date order with the gap between events."""
    enc = current_encounters(_encounters(spark, source_dir)) \
        .where(F.col("patient_id").isNotNull() & F.col("admit_date").isNotNull()) \
        .select("patient_id", F.col("admit_date").alias("event_date"), F.lit("encounter").alias("source"),
                F.col("encounter_id").alias("event_id"))
    clm = claims_table(spark, source_dir).where(F.col("patient_id").isNotNull()) \
        .select("patient_id", F.col("service_date").alias("event_date"), F.lit("claim").alias("source"),
                F.col("claim_id").alias("event_id"))
    ev = enc.unionByName(clm)
    w = Window.partitionBy("patient_id").orderBy("event_date", "source", "event_id")
    return ev.select("patient_id", F.row_number().over(w).cast("int").alias("seq"), "event_date", "source",
                     "event_id",
                     F.datediff(F.col("event_date"), F.lag("event_date").over(w)).cast("int").alias("gap_days"))


def encounter_claim_reconciliation(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """Encounters without a claim, and claims without an encounter, per masked patient and month."""
    k = resolve_key(spark, key)

    def monthly(df: DataFrame, date: str, name: str, other: str) -> DataFrame:
        return df.select(token(F.col("patient_id"), k).alias("patient_token"), F.trunc(date, "month").alias("month"),
                         F.lit(1).alias(name), F.lit(0).alias(other))

    both = monthly(current_encounters(_encounters(spark, source_dir)), "admit_date", "encounters", "claims").unionByName(
        monthly(claims_table(spark, source_dir), "service_date", "claims", "encounters"))
    counts = both.groupBy("patient_token", "month").agg(F.sum("encounters").alias("encounters_without_claim"),
                                                        F.sum("claims").alias("claims_without_encounter"))
    known = (F.col("patient_token") != "") & F.col("month").isNotNull()
    return counts.where(~known | (F.col("encounters_without_claim") == 0) | (F.col("claims_without_encounter") == 0))


def patient_year_utilisation(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """Encounters, inpatient days, claims and their cost per masked patient and year."""
    k = resolve_key(spark, key)
    money = "decimal(18,2)"

    def yearly(df: DataFrame, date: str, **measures) -> DataFrame:
        own = {"encounters": F.lit(0), "emergency_visits": F.lit(0), "inpatient_days": F.lit(0), "claims": F.lit(0),
               "denied_claims": F.lit(0), "billed": F.lit(0).cast(money), "paid": F.lit(0).cast(money)} | measures
        return df.select(token(F.col("patient_id"), k).alias("patient_token"), F.year(date).alias("year"), *(c.alias(n) for n, c in own.items()))

    kind, stay = F.col("encounter_class"), F.datediff("discharge_day", "admit_date")
    encounters = yearly(current_encounters(_encounters(spark, source_dir)), "admit_date", encounters=F.lit(1),
                        emergency_visits=(kind == "emergency").cast("int"), inpatient_days=F.when((kind == "inpatient") & (stay >= 0), stay))
    claims = yearly(claims_table(spark, source_dir), "service_date", claims=F.lit(1),
                    denied_claims=(F.col("status") == "denied").cast("int"), billed=F.col("billed"), paid=F.col("paid"))
    both = encounters.unionByName(claims).where("patient_token <> '' and year is not null")
    return both.groupBy("patient_token", "year").agg(
        *(F.coalesce(F.sum(n), F.lit(0)).cast("decimal(28,2)" if n in ("billed", "paid") else "bigint").alias(n) for n in both.columns[2:]))
