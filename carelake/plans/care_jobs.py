"""Jobs for care teams: bed census, readmission risk, alert worklists, restated vitals, one record per person."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import masking as M
from carelake.functions.dates import parse_instant
from carelake.functions.text import is_blank, stripped_or_null
from carelake.functions.tokens import token
from carelake.operators import hl7 as HO
from carelake.operators.ehr import current_encounters
from carelake.operators.identity import connected_ids
from carelake.operators.merge import committed_versions, pick_one, write_version
from carelake.operators.zone import zone_folder
from carelake.plans import defaults as D
from carelake.plans.encounter_jobs import readmission_30d
from carelake.plans.fhir_jobs import staged
from carelake.plans.patient_jobs import clean_zone
from carelake.session import checkpoint, lake_root, resolve_key
from carelake.sources.tables import TOPIC_FILES, read_table
from carelake.streaming.jobs import vitals_hourly
from carelake.streaming.observations import alert_level, compared_value, current_ranking, parse_observations

#: Weight of the squared coefficients against the mean log loss of the readmission model.
PENALTY = 0.005
RISK_FEATURES = ["stay_days", "prior_stays", "prior_emergencies"]


def _encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return current_encounters(read_table(spark, source_dir, "ehr_encounters"))


def daily_bed_census(spark: SparkSession, source_dir: str, first_day: str = D.CENSUS_FIRST_DAY, last_day: str = D.CENSUS_LAST_DAY) -> DataFrame:
    """Inpatients overnight, admissions and discharges per facility and day, days without any included.

    Stays are first counted per facility and day, so the running total reads one row a day
    however large a facility is. Stays begun earlier count from the first day on.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    stays = _encounters(spark, source_dir).where(
        (F.col("encounter_class") == "inpatient") & F.col("admit_date").isNotNull()
        & (F.col("discharge_day").isNull() | (F.col("discharge_day") >= F.col("admit_date"))))
    event = lambda day, admitted: F.struct(day.alias("day"), F.lit(admitted).alias("admitted"), F.lit(1 - admitted).alias("discharged"))
    events = stays.select("facility", F.explode(F.array(event(F.col("admit_date"), 1), event(F.col("discharge_day"), 0))).alias("e")).select("facility", "e.*").where("day is not null")
    # Everything before the first day is one opening row.
    counts = (events.withColumn("day", F.greatest("day", F.date_sub(first, 1)))
              .where(F.col("day") <= last).unionByName(
                  stays.select("facility").distinct().select("facility", F.explode(F.sequence(first, last)).alias("day"), F.lit(0).alias("admitted"), F.lit(0).alias("discharged")))
              .groupBy("facility", "day").agg(F.sum("admitted").alias("admissions"), F.sum("discharged").alias("discharges")))
    so_far = Window.partitionBy("facility").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("occupied", F.sum(F.col("admissions") - F.col("discharges")).over(so_far))
            .where(F.col("day") >= first).select("facility", "day", "occupied", "admissions", "discharges"))


def stay_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each inpatient stay with its length and the patient's stays and emergencies in the year before."""
    current = _encounters(spark, source_dir)
    stays = (readmission_30d(spark, source_dir).select("encounter_id", "patient_id", "discharge_date", "readmitted")
             .join(current.select("encounter_id", "admit_date"), "encounter_id"))
    stays = checkpoint(stays.withColumn("stay_days", F.datediff("discharge_date", "admit_date")))
    emergencies = current.where("encounter_class = 'emergency' and patient_id is not null and admit_date is not null")
    # One row per patient and day, so a patient's window is bounded by the calendar.
    days = (stays.select("patient_id", "admit_date", F.lit(1).alias("stays"), F.lit(0).alias("emergencies"))
            .unionByName(emergencies.select("patient_id", "admit_date", F.lit(0).alias("stays"), F.lit(1).alias("emergencies")))
            .groupBy("patient_id", "admit_date").agg(F.sum("stays").alias("stays"), F.sum("emergencies").alias("emergencies")))
    year = Window.partitionBy("patient_id").orderBy(F.unix_date("admit_date")).rangeBetween(-365, -1)
    before = days.select("patient_id", "admit_date", *(F.coalesce(F.sum(c).over(year), F.lit(0)).alias(f"prior_{c}") for c in ("stays", "emergencies")))
    return stays.join(before, ["patient_id", "admit_date"])


def fitted_risk(training: DataFrame) -> tuple[float | None, list[tuple[str, float, float, float]]]:
    """Intercept, and (feature, mean, deviation, weight), of a logistic model of ``readmitted``.

    The intercept is infinite when all labels are equal and None without rows.
    """
    seen = training.agg(F.count("*").alias("n"), F.count_if("readmitted").alias("hits"),
                        *(F.avg(c).alias(f"mean_{c}") for c in RISK_FEATURES), *(F.stddev_pop(c).alias(f"dev_{c}") for c in RISK_FEATURES)).first()
    if not seen.n:
        return None, []
    if seen.hits in (0, seen.n):
        return float("inf") if seen.hits else float("-inf"), []
    used = [(c, seen[f"mean_{c}"], seen[f"dev_{c}"]) for c in RISK_FEATURES if seen[f"dev_{c}"] > 0]
    if not used:
        return log(seen.hits / (seen.n - seen.hits)), []
    rows = training.select(F.col("readmitted").cast("double").alias("label"), *(((F.col(c) - mean) / dev).alias(c) for c, mean, dev in used))
    rows = VectorAssembler(inputCols=[c for c, _, _ in used], outputCol="features").transform(rows)
    # Spark halves the squared weights.
    model = LogisticRegression(regParam=2 * PENALTY, standardization=False, maxIter=500, tol=1e-10).fit(rows)
    return model.intercept, [(c, mean, dev, float(w)) for (c, mean, dev), w in zip(used, model.coefficients)]


def readmission_risk(spark: SparkSession, source_dir: str, data_end: str = D.DATA_END) -> DataFrame:
    """Risk of readmission within 30 days of every inpatient stay, from a model fitted on past stays.

    Stays whose 30 days had passed at ``data_end`` are learnt from. The model is one small table
    in the lake (``models/readmission``) and is applied as a column expression.
    """
    stays = checkpoint(stay_features(spark, source_dir))
    intercept, weights = fitted_risk(stays.where(F.col("discharge_date") <= F.lit(str(date.fromisoformat(data_end) - timedelta(days=30))).cast("date")))
    model = [("intercept", 0.0, 1.0, intercept), *weights]
    write_version(spark.createDataFrame(model, "feature string, mean double, deviation double, weight double").coalesce(1), f"{lake_root(spark, source_dir)}/models/readmission")
    score = reduce(lambda a, b: a + b, (F.lit(w) * (F.col(c) - mean) / dev for c, mean, dev, w in weights), F.lit(intercept).cast("double"))
    return stays.select("encounter_id", "stay_days", "prior_stays", "prior_emergencies", (1 / (1 + F.exp(-score))).alias("risk"))


def alert_episodes(spark: SparkSession, source_dir: str, gap_hours: int = 24) -> DataFrame:
    """Critical readings of a patient and vital sign that follow each other within ``gap_hours``, as one row each.

    Only the current version of an observation counts, so a correction back to normal removes
    its reading. ``encounter_id`` is the latest encounter under way when the episode began.
    """
    parsed = parse_observations(read_table(spark, source_dir, "obs_stream")).where("valid")
    current = pick_one(parsed.select("observation_id", "patient_id", "code", "value", "unit", "effective_at", "version", "last_updated", "event_seq"), ["observation_id"], current_ranking())
    own = ["patient_id", "code", "level"]
    readings = (current.where("patient_id is not null and effective_at is not null").withColumn("compared_value", compared_value()).withColumn("level", alert_level())
                .where("level is not null").groupBy(*own, "effective_at")
                .agg(F.count("*").alias("n"), F.min("compared_value").alias("least"), F.max("compared_value").alias("most")))
    order = Window.partitionBy(*own).orderBy("effective_at")
    apart = F.unix_micros("effective_at") - F.unix_micros(F.lag("effective_at").over(order)) > gap_hours * 3_600_000_000
    episodes = checkpoint(readings.withColumn("new", F.coalesce(apart.cast("int"), F.lit(1))).withColumn("episode", F.sum("new").over(order)).groupBy(*own, "episode").agg(
        F.min("effective_at").alias("started_at"), F.max("effective_at").alias("ended_at"), F.sum("n").alias("readings"),
        F.when(F.col("level") == "low", F.min("least")).otherwise(F.max("most")).alias("worst_value"))
        .withColumns({"day": F.to_date("started_at"), "patient": stripped_or_null("patient_id")}))
    # Days and stays are made distinct first, so a patient's pairs are bounded by the calendar.
    days = episodes.select("patient", "day").distinct()
    stays = (_encounters(spark, source_dir).where("patient_id is not null and admit_date is not null").groupBy(F.col("patient_id").alias("patient"), "admit_date", "discharge_day")
             .agg(F.max("encounter_id").alias("encounter_id")))
    under_way = (days.join(stays, "patient").where("admit_date <= day and (discharge_day is null or discharge_day >= day)")
                 .groupBy("patient", "day").agg(F.max(F.struct("admit_date", "encounter_id"))["encounter_id"].alias("encounter_id")))
    return episodes.join(under_way, ["patient", "day"], "left").select(*own, "started_at", "ended_at", "readings", "worst_value", "encounter_id")


def _hourly(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> DataFrame:
    """Hourly vitals from the current version of every observation in the topic files ``names``."""
    rows = reduce(DataFrame.unionByName, (read_table(spark, source_dir, name).withColumn("file", F.lit(n)) for n, name in enumerate(names)))
    parsed = parse_observations(rows, "bigint", parse_instant).where("valid")
    columns = ["observation_id", "patient_id", "code", "value", "effective_at", "version", "last_updated", "file", "event_seq"]
    return vitals_hourly(pick_one(parsed.select(columns), ["observation_id"], [F.col(c) for c in columns[5:]]))


def vitals_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published hourly vitals that later files of the topic removed or changed, with both figures.

    Each file that lands adds a corrected version of the hourly table to the lake. A run without
    new files publishes nothing, so the report stays as it is.
    """
    root = f"{lake_root(spark, source_dir)}/tables/restated_vitals"
    for n in range(len(committed_versions(spark, root)), len(TOPIC_FILES)):
        write_version(_hourly(spark, source_dir, TOPIC_FILES[:n + 1]), root)
    tables = [spark.read.parquet(f"{root}/v={n:08d}") for n in committed_versions(spark, root)]
    key, figures = ["patient_id", "code", "hour"], {"readings": "readings", "min": "min_value", "max": "max_value", "avg": "avg_value"}

    def compared(run: int, older: DataFrame, newer: DataFrame) -> DataFrame:
        side = lambda df, name: df.select(*key, *(F.col(c).alias(f"{short}_{name}") for short, c in figures.items()))
        both = side(older, "before").join(side(newer, "after"), key, "left")
        moved = reduce(lambda a, b: a | b, (F.col(f"{c}_before") != F.col(f"{c}_after") for c in ("readings", "min", "max")))
        # Sums in another order may differ in their last digits.
        moved |= F.abs(F.col("avg_before") - F.col("avg_after")) > 1e-9 * F.abs("avg_before")
        change = F.when(F.col("readings_after").isNull(), "removed").when(moved, "changed")
        return both.select(F.lit(run).alias("run_no"), *key, change.alias("change"), *(f"{c}_{s}" for c in figures for s in ("before", "after"))).where("change is not null")

    return reduce(DataFrame.unionByName, (compared(n + 2, *tables[n:n + 2]) for n in range(len(tables) - 1)))


def _person_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every source says about a patient, with the time of saying it; ``source`` is a bit per source."""
    messages = HO.stage_patients(HO.with_segments(HO.winning_messages(read_table(spark, source_dir, "hl7_messages"))))
    names = {"F": "female", "M": "male", "O": "other", "U": "unknown"}
    gender = reduce(lambda e, k: e.when(F.col("gender") == k, names[k]), list(names)[1:], F.when(F.col("gender") == "F", names["F"])).otherwise(F.col("gender"))
    sources = [(read_table(spark, source_dir, "ehr_patients"), "extracted_at"), (staged(spark, source_dir, "Patient"), "last_updated"),
               (messages.withColumns({"gender": gender, "mrn": F.lit(None).cast("string")}), "received_at")]
    return reduce(DataFrame.unionByName, (
        df.select(stripped_or_null("patient_id").alias("id"), stripped_or_null("mrn").alias("mrn"), F.regexp_replace("ssn", "[^0-9]", "").alias("ssn"),
                  M.generalize_date("date_of_birth").alias("birth_year"), M.zip3("zip_code").alias("zip3"), "gender",
                  F.col(time).cast("timestamp").alias("time"), F.lit(1 << bit).alias("source"))
        for bit, (df, time) in enumerate(sources))).where("id is not null")


def golden_patient_records(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """One masked record per person, each field from the newest record that knows it.

    Records that share a patient id, a record number or a full social security number are one
    person, transitively. The table is written to the clean zone.
    """
    k = resolve_key(spark, key)
    records = checkpoint(_person_records(spark, source_dir))
    links = (records.where(F.length("ssn") == 9).select("id", F.concat(F.lit("S:"), "ssn").alias("link_key"))
             .unionByName(records.where("mrn is not null").select("id", F.concat(F.lit("M:"), "mrn").alias("link_key")))).distinct()
    fields = ["birth_year", "zip3", "gender"]

    def newest(c: str) -> Column:
        return F.max(F.when(~is_blank(c) & (F.col(c) != M.DATE_REDACTED), F.struct("time", F.col(c).alias("value")))).alias(c)

    ids = records.groupBy("id").agg(F.bit_or("source").alias("source"), *map(newest, fields))
    people = ids.join(connected_ids(links, ids), "id").groupBy("cluster_id").agg(
        F.count("*").alias("patient_ids"), F.bit_count(F.bit_or("source")).cast("int").alias("sources"), *(F.max(c)["value"].alias(c) for c in fields))
    table = people.select(token("cluster_id", k).alias("person_token"), "patient_ids", "sources", *(F.coalesce(c, F.lit("")).alias(c) for c in fields))
    return spark.read.schema(table.schema).parquet(write_version(table, f"{zone_folder(spark, clean_zone(spark, source_dir), k)}/people"))
