"""Jobs for care teams against plain Python, on small rows made up for these tests."""

import datetime
import hashlib
import hmac
import json
import random

import numpy as np
import pytest

from carelake.plans import care_jobs
from carelake.sources.tables import SCHEMAS, TOPIC_FILES

NOW = datetime.datetime(2024, 3, 31)
START = datetime.date(2023, 1, 1)


def tok(value):
    return hmac.new(b"fixture-key", value.encode(), hashlib.sha256).hexdigest()


def save(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def made_up_encounters():
    rng = random.Random(5)
    rows = []
    for n in range(240):
        admitted = START + datetime.timedelta(days=rng.randrange(440))
        stay = rng.choice([0, 1, 3, 9, None])
        rows.append({"encounter_id": f"e{n:03}", "patient_id": f"p{rng.randrange(12)}", "admission_date": str(admitted),
                     "discharge_date": None if stay is None else str(admitted + datetime.timedelta(days=stay)),
                     "encounter_class": rng.choice(["inpatient", "inpatient", "emergency"]), "source_system": "a", "record_version": 1, "extracted_at": NOW})
    return rows


def reading(id_, version, when, value, patient="p1", code="HR"):
    payload = {"resourceType": "Observation", "id": id_, "meta": {"versionId": version}, "subject": {"reference": f"Patient/{patient}"},
               "code": {"coding": [{"code": code}]}, "valueQuantity": {"value": value, "unit": "x"}, "effectiveDateTime": when}
    return {"partition_no": 0, "arrived_at": NOW, "msg_key": patient, "payload": json.dumps(payload)}


def numbered(rows):
    return [r | {"event_seq": n} for n, r in enumerate(rows)]


def test_readmission_model_minimises_the_penalised_loss(spark, tmp_path):
    rows = made_up_encounters()
    save(spark, tmp_path, "ehr_encounters", rows)
    day = datetime.date.fromisoformat
    stays = [r for r in rows if r["encounter_class"] == "inpatient" and r["discharge_date"]]
    features, labels, past = [], [], []
    for r in stays:
        admitted, left = day(r["admission_date"]), day(r["discharge_date"])
        before = lambda rs: sum(o["patient_id"] == r["patient_id"] and 1 <= (admitted - day(o["admission_date"])).days <= 365 for o in rs)
        features.append((left - admitted).days)
        features += [before(stays), before([o for o in rows if o["encounter_class"] == "emergency"])]
        labels.append(any(o is not r and o["patient_id"] == r["patient_id"] and 0 <= (day(o["admission_date"]) - left).days <= 30 for o in stays))
        past.append((day("2024-03-31") - left).days >= 30)
    x, y, past = np.array(features, float).reshape(-1, 3), np.array(labels, float), np.array(past)
    scaled = np.c_[np.ones(len(x)), (x - x[past].mean(0)) / x[past].std(0)]
    w, penalty = np.zeros(4), np.diag([0, .01, .01, .01])
    for _ in range(50):
        p = 1 / (1 + np.exp(-scaled[past] @ w))
        slope = scaled[past].T @ (p - y[past]) / past.sum() + penalty @ w
        w -= np.linalg.solve((scaled[past].T * (p * (1 - p))) @ scaled[past] / past.sum() + penalty, slope)
    found = {r.encounter_id: r for r in care_jobs.readmission_risk(spark, str(tmp_path)).collect()}
    assert {k: (r.stay_days, r.prior_stays, r.prior_emergencies) for k, r in found.items()} == {r["encounter_id"]: tuple(f) for r, f in zip(stays, x)}
    assert [found[r["encounter_id"]].risk for r in stays] == pytest.approx(list(1 / (1 + np.exp(-scaled @ w))), rel=1e-3)


@pytest.mark.parametrize("data_end, stays, risk", [("2020-01-01", 1, None), ("2024-03-31", 1, 0.0), ("2024-03-31", 2, 1.0)])
def test_risk_without_both_outcomes(spark, tmp_path, data_end, stays, risk):
    """Two stays on one day are each followed by the other."""
    stay = {"patient_id": "p", "encounter_class": "inpatient", "admission_date": "2023-01-04", "discharge_date": "2023-01-04", "source_system": "a", "record_version": 1, "extracted_at": NOW}
    save(spark, tmp_path, "ehr_encounters", [stay | {"encounter_id": str(n)} for n in range(stays)])
    assert [r.risk for r in care_jobs.readmission_risk(spark, str(tmp_path), data_end).collect()] == [risk] * stays


def test_episodes_join_readings_within_the_gap(spark, tmp_path):
    save(spark, tmp_path, "obs_stream", numbered([
        reading("a", "1", "2024-01-01T00:00:00Z", 150), reading("b", "1", "2024-01-02T00:00:00Z", 170), reading("b", "1", "2024-01-02T00:00:00Z", 170),
        reading("c", "1", "2024-01-03T00:00:01Z", 140), reading("d", "1", "2024-01-01T12:00:00Z", 30), reading("f", "1", "2024-01-04T00:00:00Z", 190),
        reading("f", "2", "2024-01-04T00:00:00Z", 80), reading("g", "1", "2024-01-01T00:00:00Z", 999, code="other")]))
    stay = {"encounter_class": "outpatient", "source_system": "a", "record_version": 1, "extracted_at": NOW}
    save(spark, tmp_path, "ehr_encounters", [stay | dict(zip(("encounter_id", "patient_id", "admission_date", "discharge_date"), r)) for r in [
        ("x", " p1", "2023-12-01", None), ("y", "p1", "2024-01-01", "2024-01-01"), ("z", "p1", "2024-01-01", "2024-01-02"), ("q", "p2", "2024-01-01", None)]])
    rows = care_jobs.alert_episodes(spark, str(tmp_path)).collect()
    at = lambda *t: datetime.datetime(2024, 1, *t)
    assert sorted((r.level, r.started_at, r.ended_at, r.readings, r.worst_value, r.encounter_id) for r in rows) == [
        ("high", at(1), at(2), 2, 170.0, "z"), ("high", at(3, 0, 0, 1), at(3, 0, 0, 1), 1, 140.0, "x"), ("low", at(1, 12), at(1, 12), 1, 30.0, "z")]


def test_restated_vitals(spark, tmp_path):
    first = [reading("a", "1", "2024-01-01T00:10:00Z", 60), reading("b", "1", "2024-01-01T01:10:00Z", 61), reading("c", "1", "2024-01-01T02:10:00Z", 62)]
    second = [reading("a", "2", "2024-01-01T05:10:00Z", 60), reading("c", "1", "2024-01-01T02:10:00Z", 62)]
    third = [reading("d", "1", "2024-01-01T01:20:00Z", 71), reading("a", "1", "2024-01-01T00:10:00Z", 99)]
    for name, rows in zip(TOPIC_FILES, (first, second, third)):
        save(spark, tmp_path, name, numbered(rows))
    for _ in range(2):
        rows = care_jobs.vitals_restatement(spark, str(tmp_path)).collect()
        assert sorted((r.run_no, r.hour.hour, r.change, r.readings_before, r.readings_after, r.max_after, r.avg_after) for r in rows) == [
            (2, 0, "removed", 1, None, None, None), (3, 1, "changed", 1, 2, 71.0, 66.0)]


def test_one_record_per_person(spark, tmp_path):
    at = lambda d: datetime.datetime(2024, 1, d)
    patient = {"source_system": "a", "record_version": 1}
    save(spark, tmp_path, "ehr_patients", [
        patient | {"patient_id": " p2 ", "mrn": "m1", "gender": "male", "date_of_birth": "1980-02-03", "zip_code": "98101", "extracted_at": at(1)},
        patient | {"patient_id": "p1", "mrn": " m1", "ssn": "123-45-6789", "gender": " ", "date_of_birth": "unknown", "extracted_at": at(3)},
        patient | {"patient_id": " ", "mrn": "m1", "gender": "other", "extracted_at": at(9)}, patient | {"patient_id": "p4", "ssn": "12", "extracted_at": at(1)}])
    resource = {"resourceType": "Patient", "id": "p2", "meta": {"versionId": "1", "lastUpdated": "2024-01-02T00:00:00Z"}, "birthDate": "1981"}
    save(spark, tmp_path, "fhir_pages", [{"page_id": 1, "extract_id": "x", "requested_type": "Patient", "http_status": 200, "fetched_at": NOW, "entry": [{"resource": json.dumps(resource)}], "link": []}])
    save(spark, tmp_path, "hl7_messages", [{"message_id": "m", "received_at": at(2), "sending_app": "a", "message": "MSH|^~\\&\rPID|1||p3^^^S^MR~123456789^^^S^SS||||19700101|F"}])
    rows = sorted(map(tuple, care_jobs.golden_patient_records(spark, str(tmp_path)).collect()))
    assert rows == sorted([(tok("p1"), 3, 3, "1981", "981", "female"), (tok("p4"), 1, 1, "", "", "")])
