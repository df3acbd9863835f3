"""Publishing, gating and joining ingested resources, on small made-up rows and the given tables."""

import datetime
import hashlib
import hmac
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.operators.buckets import read_buckets
from carelake.plans import clinical_jobs, encounter_jobs, fhir_jobs
from carelake.sources.tables import SCHEMAS, TOPIC_FILES
from carelake.streaming import jobs as stream_jobs

BIG = "1706752800000"
NOW = datetime.datetime(2024, 1, 5)


def tok(value):
    return hmac.new(b"fixture-key", value.encode(), hashlib.sha256).hexdigest() if value else ""


def save(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A landing folder whose patients, readings and claims are made up for these tests."""
    folder = str(tmp_path_factory.mktemp("landing"))

    def resource(kind, id_, version, **fields):
        return {"resourceType": kind, "id": id_, "meta": {"versionId": version}} | fields

    def reading(id_, version, value, unit="mmol/L", **fields):
        return resource("Observation", id_, version, subject={"reference": "Patient/p1"}, code={"coding": [{"code": "GLU"}]},
                        valueQuantity={"value": value, "unit": unit}, effectiveDateTime="2024-01-02T03:04:05Z") | fields

    pages = {"Patient": [resource("Patient", "p1", "2", gender="male", birthDate="1980-01-01"), resource("Patient", " p1 ", BIG, gender="female", birthDate="1930-01-01")],
             "Observation": [reading("o1", "1", 5), reading("o2", "3", 90, "mg/dl"), reading(" ", "1", 1)],
             "Encounter": [resource("Encounter", "e1", "1", period={"start": "2024-01-01", "end": "2024-01-04"}, **{"class": {"code": "IMP"}})]}
    save(spark, folder, "fhir_pages", [{"page_id": n, "extract_id": "x", "requested_type": kind, "http_status": 200, "fetched_at": NOW,
                                        "entry": [{"resource": json.dumps(r)} for r in rows], "link": []} for n, (kind, rows) in enumerate(pages.items())])
    messages = [[reading("o1", "2", 6), reading("o2", "3", 7)], [reading("o1", "9" * 30, 8)], [reading("o3", BIG, 9)]]
    for name, rows in zip(TOPIC_FILES, messages):
        save(spark, folder, name, [{"event_seq": n, "partition_no": 0, "arrived_at": NOW, "msg_key": "p1", "payload": json.dumps(r)} for n, r in enumerate(rows)])
    save(spark, folder, "zip_populations", [{"zip3": "981", "population": 50_000}])
    stay = {"encounter_class": "inpatient", "extracted_at": NOW, "record_version": 1, "source_system": "a"}
    save(spark, folder, "ehr_encounters", [
        stay | {"encounter_id": "a", "patient_id": " p1 ", "admission_date": "2024-01-01", "discharge_date": "2024-01-04"},
        stay | {"encounter_id": "b", "patient_id": "p1", "admission_date": "2024-02-01", "discharge_date": "2024-01-04"},
        stay | {"encounter_id": "c", "patient_id": None, "admission_date": "2024-01-01", "encounter_class": "emergency"}])
    claim = {"received_date": "2024-03-09", "plan_type": "x", "version": "1", "file_name": "f", "loaded_at": NOW}
    save(spark, folder, "claim_extracts", [
        claim | {"claim_id": "k1", "patient_id": "p1", "service_date": "2024-01-20", "status": "paid", "billed": "10.50", "paid": "", "line_no": 1},
        claim | {"claim_id": "k2", "patient_id": "p1", "service_date": "2024-03-02", "status": "denied", "billed": "2", "paid": "1", "line_no": 2}])
    return folder


def test_patient_publication(spark, small):
    row, = clinical_jobs.fhir_patients_publish(spark, small).collect()
    assert (row.patient_id, row.gender, row.version, row.date_of_birth, row.age_group) == (tok("p1"), "female", int(BIG), "", "90+")


def test_clinical_facts(spark, small):
    rows = {r.resource_id: r for r in clinical_jobs.fhir_clinical_publish(spark, small).collect()}
    assert set(rows) == {"o1", "o2", "e1"}
    assert (rows["e1"].code, rows["e1"].event_year, rows["e1"].stay_days, rows["e1"].patient_token) == ("IMP", "2024", 3, "")
    assert (rows["o1"].patient_token, rows["o1"].value, rows["o1"].stay_days) == (tok("p1"), 5.0, None)


def test_glucose_units(spark, small):
    rows = clinical_jobs.observation_units_normalised(spark, small).collect()
    assert sorted((r.source, r.value, r.unit) for r in rows) == [
        ("fhir_pages", 18.0, "mg/dL"), ("fhir_pages", 90.0, "mg/dL"), ("fhir_pages", 90.0, "mg/dL"), ("obs_stream", 108.0, "mg/dL"), ("obs_stream", 126.0, "mg/dL")]


def test_one_table_of_observations(spark, small):
    expected = {("o1", 6.0, 2, "stream"), ("o2", 90.0, 3, "batch"), ("o3", 9.0, int(BIG), "stream")}
    for _ in range(2):
        assert {(r.observation_id, r.value, r.version, r.layer) for r in clinical_jobs.shared_observations_merge(spark, small).collect()} == expected


def test_odd_messages_of_the_topic(spark, tmp_path):
    def message(n, id_, effective, **fields):
        payload = json.dumps({"resourceType": "Observation", "id": id_, "meta": {"versionId": "1"}, "effectiveDateTime": effective} | fields)
        return {"event_seq": n, "partition_no": 0, "arrived_at": NOW, "msg_key": None, "payload": payload}

    # Made up for the test: readings in time, late, without a time, without a patient, repeated and broken.
    rows = [message(0, "in time", "2024-01-04T23:30:00Z", subject={"reference": "Patient/p1"}), message(1, "late", "2024-01-04T20:00:00Z"),
            message(2, "no time", None), message(3, "no time", None), message(4, " ", "2024-01-05T00:00:00Z"), message(5, "x", None) | {"payload": None}, message(6, "x", None) | {"payload": "{"}]
    save(spark, tmp_path, "obs_stream", rows)
    root = f"{tmp_path}/shared"
    stream_jobs.stream_shared_observations(spark, str(tmp_path), root, b"fixture-key")
    found = read_buckets(spark, root, stream_jobs.SHARED_SCHEMA).collect()
    assert sorted((r.observation_id, r.patient_token, r.part, r.place) for r in found) == [("in time", tok("p1"), 0, 0), ("no time", "", 0, 3)]
    assert [r.observation_id for r in stream_jobs.late_observations(spark, root).collect()] == ["late"]


def test_restarted_stream(spark, small):
    for _ in range(2):
        rows = stream_jobs.stream_mask_restart(spark, small).collect()
        assert sorted((r.run_no, r.event_seq, r.observation_id, r.version) for r in rows if r.version) == [(1, 0, "o1", 2), (1, 1, "o2", 3), (3, 0, "o3", int(BIG))]
        assert len(rows) == 4 and {r.patient_token for r in rows} == {tok("p1")}


def test_encounters_and_claims(spark, small):
    day = datetime.date
    rows = encounter_jobs.encounter_claim_reconciliation(spark, small).collect()
    assert {tuple(r) for r in rows} == {(tok("p1"), day(2024, 2, 1), 1, 0), (tok("p1"), day(2024, 3, 1), 0, 1), ("", day(2024, 1, 1), 1, 0)}
    row, = encounter_jobs.patient_year_utilisation(spark, small).collect()
    assert tuple(row) == (tok("p1"), 2024, 2, 0, 3, 2, 1, Decimal("12.50"), Decimal("1.00"))


def test_gate_agrees_with_the_drift_report(spark, sf001):
    held = clinical_jobs.schema_gate(spark, sf001).where("source = 'fhir_pages'").groupBy("resource_type", "field_name", "difference").agg(F.count("*"))
    report = fhir_jobs.schema_drift_report(spark, sf001).where("breaking").drop("breaking")
    assert {tuple(r) for r in held.collect()} == {tuple(r) for r in report.collect()} != set()


def test_quarantine_counts(spark, sf001):
    rows = clinical_jobs.quarantine_summary(spark, sf001)
    rejected = fhir_jobs.run_reconciliation(spark, sf001).agg(F.sum("rejected")).first()[0]
    assert rows.where("source = 'fhir_pages'").agg(F.sum("rows")).first()[0] == rejected
