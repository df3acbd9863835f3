"""Reruns, replays, order independence, stream-equals-batch and publication guards."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carelake.operators import masking as MO
from carelake.operators.merge import merge_into, read_current
from carelake.plans import claims_jobs, fhir_jobs, patient_jobs
from carelake.plans.patient_jobs import PublicationBlocked, publish_checked
from carelake.sources.tables import read_table
from carelake.streaming import jobs as SJ
from tests.conftest import KEY
from tests.helpers import rows_of_spark


def test_merge_ignores_replay_and_order(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    rows = [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z"), ("a", 2, "y")]
    df = spark.createDataFrame(rows, "k string, v int, payload string")
    first, second = df.limit(2), df.subtract(df.limit(2))
    ranking = [F.col("v"), F.col("payload")]
    merge_into(spark, f"{root}/t1", first, ["k"], ranking)
    merge_into(spark, f"{root}/t1", second, ["k"], ranking)
    merge_into(spark, f"{root}/t1", second, ["k"], ranking)
    merge_into(spark, f"{root}/t2", df.orderBy(F.desc("v")), ["k"], ranking)
    a, b = read_current(spark, f"{root}/t1"), read_current(spark, f"{root}/t2")
    assert rows_of_spark(a) == rows_of_spark(b)
    assert sorted(tuple(r) for r in a.collect()) == [("a", 2, "y"), ("b", 1, "z")]


def test_claims_etl_rerun_is_stable(spark, sf001):
    one = rows_of_spark(claims_jobs.claims_etl_run(spark, sf001))
    two = rows_of_spark(claims_jobs.claims_etl_run(spark, sf001))
    assert one == two
    assert sum(one.values()) == len(one)


def test_raw_zone_rerun_does_not_double(spark, sf001):
    first = {r["resource"]: r["row_count"] for r in fhir_jobs.raw_zone_write(spark, sf001).collect()}
    again = {r["resource"]: r["row_count"] for r in fhir_jobs.raw_zone_write(spark, sf001).collect()}
    assert first == again
    total = fhir_jobs.ingest_counts(spark, sf001).where("resource_type = 'TOTAL'").first()["records"]
    assert sum(first.values()) == total


def test_claims_load_valid_plus_rejected_is_input(spark, sf001):
    loaded = claims_jobs.claims_load(spark, sf001)
    assert loaded.count() == read_table(spark, sf001, "claim_extracts").count()


def test_mask_table_keeps_order_and_drops_suppressed(spark):
    df = spark.createDataFrame([(" PAT-1 ", "x", None, 0)], "patient_id string, notes string, SSN string, zip_code int")
    out = MO.mask_table(df, KEY, {**MO.DEFAULT_POLICY, "notes": MO.Strategy.SUPPRESS})
    assert out.columns == ["patient_id", "SSN", "zip_code"]
    row = out.first()
    assert len(row["patient_id"]) == 64 and row["SSN"] is None and row["zip_code"] == ""


def test_mask_table_has_no_python_and_no_exchange(spark, sf001):
    plan = patient_jobs.mask_table(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_leak_blocks_publication(spark):
    path = tempfile.mkdtemp(prefix="clean-")
    # Made-up identifiers planted to trip the check.
    bad = spark.createDataFrame([("a" * 64, "call 206-555-0100")], "patient_id string, gender string")
    with pytest.raises(PublicationBlocked):
        publish_checked(bad, f"{path}/t", {"patient_id": MO.Strategy.TOKEN})
    assert not os.path.exists(f"{path}/t")
    good = spark.createDataFrame([("a" * 64, "female")], "patient_id string, gender string")
    assert publish_checked(good, f"{path}/t", {"patient_id": MO.Strategy.TOKEN}).count() == 1


def test_strict_publication_passes_leak_check(spark, sf001):
    assert patient_jobs.clean_zone_publish(spark, sf001).count() == \
        read_table(spark, sf001, "ehr_patients").count()


def test_stream_landing_exactly_once_across_restart(spark, sf001):
    n = read_table(spark, sf001, "obs_stream").count()
    assert SJ.stream_raw_landing(spark, sf001).count() == n
    assert SJ.stream_raw_landing(spark, sf001).count() == n


def test_stream_dedupe_keeps_least_event_seq(spark, sf001):
    out = SJ.stream_dedupe(spark, sf001)
    src = read_table(spark, sf001, "obs_stream")
    want = src.groupBy("msg_key", "payload").agg(F.min("event_seq").alias("event_seq"))
    assert rows_of_spark(out.select("event_seq")) == rows_of_spark(want.select("event_seq"))


def test_run_time_format(spark, sf001):
    row = fhir_jobs.raw_envelope(spark, sf001, run_time="2024-02-01T02:00:00Z").first()
    assert row["ingested_at"] == "2024-02-01T02:00:00"
    assert dt.datetime.fromisoformat(row["ingested_at"])


def test_payload_is_parsed_once(spark, sf001):
    plan = fhir_jobs.stage_patient(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
