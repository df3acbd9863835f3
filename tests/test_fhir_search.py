"""Searches replayed from saved pages, and the time slices of a live search."""

import datetime

import pytest

from carelake.plans.fhir_jobs import SAVED_BASE_URL, SAVED_SINCE, fhir_search_scan
from carelake.sources.fhir_api import DEFAULT_TYPES, FhirSearchReader


def first_url(rtype):
    return f"{SAVED_BASE_URL}/{rtype}?_count=200&_lastUpdated=gt{SAVED_SINCE}"


def saved(spark, data_dir, folder, pages):
    """Write (url, next url, resource text, status) rows as saved pages; later rows are fetched later."""
    schema = spark.read.parquet(f"{data_dir}/sf0.001/fhir_pages.parquet").schema
    at = datetime.datetime(2024, 2, 1)
    rows = [{"page_id": i, "request_url": url, "fetched_at": at + datetime.timedelta(minutes=i), "http_status": status,
             "entry": [{"resource": text}], "link": [{"rel": "next", "relation": None, "url": after}] if after else []}
            for i, (url, after, text, status) in enumerate(pages)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/fhir_pages.parquet")
    return str(folder)


def test_replay_follows_each_chain(spark, data_dir, tmp_path):
    patient, encounter, condition, *others = map(first_url, DEFAULT_TYPES.split(","))
    more = [f"{SAVED_BASE_URL}/page{k}" for k in range(12)]
    pages = [(patient, more[0], "old", 200), (patient, more[0], "first", 200), (patient, None, "failed", 500),
             *((url, after, f"p{k}", 200) for k, (url, after) in enumerate(zip(more, [*more[1:], None]))),
             (encounter, encounter, "loop", 200), (condition, "https://other.example.test/x", "elsewhere", 200), ("https://other.example.test/x", None, "foreign", 200),
             *((url, None, "only", 200) for url in others), (f"{SAVED_BASE_URL}/unlinked", None, "unlinked", 200)]
    found = fhir_search_scan(spark, saved(spark, data_dir, tmp_path, pages))
    assert sorted(r.payload for r in found.collect()) == sorted(["first", *(f"p{k}" for k in range(12)), "loop", "elsewhere", "only", "only"])
    # Spark reads the pages itself: no task has to hold the whole table.
    assert "fhir_search" not in found._jdf.queryExecution().toString()


def test_page_that_was_never_saved(spark, data_dir, tmp_path):
    pages = [(first_url(t), f"{SAVED_BASE_URL}/gone", "x", 200) for t in DEFAULT_TYPES.split(",")]
    with pytest.raises(FileNotFoundError, match="gone"):
        fhir_search_scan(spark, saved(spark, data_dir, tmp_path, pages))


def test_time_slices_cover_the_range():
    bounds = {"last_updated_since": "2024-01-01T00:00:00Z", "last_updated_until": "2024-01-02T00:00:00Z"}
    parts = FhirSearchReader({"base_url": SAVED_BASE_URL, "types": "Patient", "slices": "5", **bounds}).partitions()
    assert len(parts) == 5 and [p.upper for p in parts[:-1]] == [p.lower for p in parts[1:]]
    assert (parts[0].lower, parts[-1].upper) == tuple(bounds.values())
