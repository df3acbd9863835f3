"""Jobs without a SQL form compared with plain-Python statements of their semantics."""

import os
from collections import Counter

import pytest

from carelake.plans import encounter_jobs, fhir_jobs, patient_jobs
from tests import bruteforce as B
from tests.helpers import _norm


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def src(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables absent")
    return path


def same(df, expected):
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])


def test_dead_letter_split(spark, src):
    same(fhir_jobs.dead_letter_split(spark, src), B.dead_letter(src))


def test_dead_letter_valid_plus_rejected_is_input(spark, src):
    df = fhir_jobs.dead_letter_split(spark, src)
    total = fhir_jobs.ingest_counts(spark, src).where("resource_type = 'TOTAL'").first()["records"]
    assert df.count() == total


def test_stage_observation(spark, src):
    same(fhir_jobs.stage_observation(spark, src), B.stage_observation(src))


def test_page_chain_walk(spark, src):
    same(fhir_jobs.page_chain_walk(spark, src), B.chain_walk(src))


def test_patient_identity_clusters(spark, src):
    same(patient_jobs.patient_identity_clusters(spark, src), B.identity_clusters(src))


def test_stage_patient(spark, src):
    same(fhir_jobs.stage_patient(spark, src), B.stage_patient(src))


def test_readmission_30d(spark, src):
    same(encounter_jobs.readmission_30d(spark, src), B.readmissions(src))


def test_free_text_scrub(spark, src):
    same(patient_jobs.free_text_scrub(spark, src), B.scrubbed(src))


def test_schema_drift_report(spark, src):
    same(fhir_jobs.schema_drift_report(spark, src), B.schema_drift(src))


def test_resource_latest_versions(spark, src):
    same(fhir_jobs.resource_latest_versions(spark, src), B.latest_versions(src))


def test_duplicate_patients_report(spark, src):
    same(patient_jobs.duplicate_patients_report(spark, src), B.duplicates(src))
