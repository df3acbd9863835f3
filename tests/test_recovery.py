"""Topics of many files, extreme values, reruns and broken page chains."""

import json

import pytest
from pyspark.sql import functions as F
from carelake.functions.patterns import ZIP3_SHAPE
from carelake.operators import buckets
from carelake.plans import claims_jobs, encounter_jobs, fhir_jobs
from carelake.operators.merge import committed_versions, write_version
from carelake.session import lake_root
from carelake.sources.fhir_api import FhirSearchReader, SlicePartition
from carelake.sources.tables import read_table


def test_masked_shapes_end_where_the_text_ends(spark):
    assert [r[0] for r in spark.createDataFrame([("981",), ("981\n",)], "z string").select(F.col("z").rlike(ZIP3_SHAPE)).collect()] == [True, False]


def test_raw_zone_holds_only_the_last_run(spark, sf001):
    day = "2031-05-06"
    assert fhir_jobs.fhir_ingest_run(spark, sf001, run_date=day).count() > 0
    assert fhir_jobs.fhir_incremental_ingest(spark, sf001, cutoff="2100-01-01T00:00:00Z", run_date=day).count() == 0


@pytest.mark.parametrize("job, table", [(encounter_jobs.merge_by_key, "encounters"), (claims_jobs.incremental_lookback, "claims")])
def test_merges_publish_once(spark, sf001, job, table):
    root = f"{lake_root(spark, sf001)}/tables/{table}"
    before = len(committed_versions(spark, root))
    job(spark, sf001)
    assert len(committed_versions(spark, root)) == before + 1


@pytest.mark.parametrize("following", ["https://a.test/Patient?p=1", "https://b.test/Patient?p=2"])
def test_broken_page_chains_fail(monkeypatch, following):
    pages = {"get": lambda self, url: {"entry": [], "link": [{"rel": "next", "url": following}]}}
    options = {"base_url": "https://a.test"}
    reader = FhirSearchReader(options)
    monkeypatch.setattr(reader, "_transport", type("Pages", (), pages))
    with pytest.raises(ValueError, match="incomplete"):
        list(reader.read(SlicePartition("Patient", None, None)))


def test_merges_shuffle_rows_once(spark, tmp_path, monkeypatch):
    plans = []

    def write(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_version(df, *args, **options)

    monkeypatch.setattr(buckets, "write_version", write)
    rows = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), (None, 1, "x"), ("b", 1, "y")], "k string, n int, v string")
    for _ in range(2):
        merged = buckets.merge_buckets(spark, str(tmp_path / "t"), rows, ["k"], [F.col("n")])
        assert sorted(r.v for r in merged.collect()) == ["new", "x", "y"]
    assert [p.count("Exchange hashpartitioning") for p in plans if "_bucket" in p] == [1, 1]
