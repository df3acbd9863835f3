"""Approximate and stream-derived results checked against exact batch computations."""

from pyspark.sql import functions as F

from carelake.functions.masking import zip3
from carelake.functions.text import stripped_or_null
from carelake.plans import observation_jobs, patient_jobs
from carelake.sources.tables import read_table
from carelake.streaming import jobs as SJ


def test_distinct_patients_by_zip3_within_5_percent(spark, sf001):
    est = {r["zip3"]: r["patients_estimate"] for r in patient_jobs.approx_distinct_patients_by_zip3(spark, sf001).collect()}
    p = read_table(spark, sf001, "ehr_patients").select(zip3(F.col("zip_code")).alias("z"),
                                                        stripped_or_null(F.col("patient_id")).alias("p"))
    exact = {r["z"]: r["n"] for r in p.where("p IS NOT NULL").groupBy("z").agg(F.count_distinct("p").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_daily_stream_patients_within_5_percent(spark, sf001):
    got = {r["arrival_date"]: (r["messages"], r["patients_estimate"])
           for r in SJ.approx_daily_stream_patients(spark, sf001).collect()}
    src = read_table(spark, sf001, "obs_stream")
    exact = {r["d"]: (r["m"], r["p"]) for r in src.groupBy(F.to_date("arrived_at").alias("d"))
             .agg(F.count(F.lit(1)).alias("m"), F.count_distinct("msg_key").alias("p")).collect()}
    assert got.keys() == exact.keys()
    for d, (m, p) in exact.items():
        assert got[d][0] == m and abs(got[d][1] - p) <= 0.05 * p


def test_heavy_hitters(spark, sf001):
    got = {r["patient_id"]: r["messages_estimate"] for r in observation_jobs.heavy_hitter_patients(spark, sf001).collect()}
    src = read_table(spark, sf001, "obs_stream").where("msg_key IS NOT NULL")
    counts = {r["msg_key"]: r["count"] for r in src.groupBy("msg_key").count().collect()}
    m = sum(counts.values())
    assert {k for k, c in counts.items() if c > 0.01 * m} <= set(got)
    assert all(counts[k] >= 0.005 * m and abs(got[k] - counts[k]) <= 0.001 * m for k in got)


def test_ingest_counts_add_up(spark, sf001):
    out = SJ.stream_ingest_counts(spark, sf001)
    total = out.agg(F.sum("messages")).first()[0]
    assert total == read_table(spark, sf001, "obs_stream").count()
    dead = SJ.stream_dead_letter(spark, sf001).count()
    assert out.where("outcome <> 'valid'").agg(F.sum("messages")).first()[0] == dead
