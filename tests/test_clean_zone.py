"""The clean zone under one key, its rotation, and the daily run behind gates."""

import hashlib
import hmac
import json
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from carelake.operators.fhir import STAGERS
from carelake.operators.merge import read_current
from carelake.plans import clinical_jobs, daily, fhir_jobs, patient_jobs
from carelake.session import lake_root
from carelake.sources.tables import SCHEMAS, read_table
from carelake.streaming import jobs as stream_jobs


def tok(value, key):
    return hmac.new(key, value.encode(), hashlib.sha256).hexdigest() if value else ""


def test_rotation_stages_and_parses_once(spark, sf001, monkeypatch):
    def sources(df):
        found = df._jdf.queryExecution().withCachedData().collectLeaves()
        return Counter(found.apply(i).nodeName() for i in range(found.length()))

    merged, mapped = [], []
    merge, mapping = stream_jobs.merge_shared, clinical_jobs.token_mapping
    monkeypatch.setattr(stream_jobs, "merge_shared", lambda spark, root, rows: merged.append(sources(rows)) or merge(spark, root, rows))
    monkeypatch.setattr(clinical_jobs, "token_mapping", lambda values, *keys: mapped.append(sources(values)) or mapping(values, *keys))
    clinical_jobs.clean_zone_rekey(spark, sf001, b"first key", b"second key", zone="once")
    assert merged == [{"InMemoryRelation": 1}]
    assert mapped[0]["InMemoryRelation"] == len(STAGERS)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_gated_run_resumes_and_passes(spark, sf001, monkeypatch):
    steps = []

    def models(*args):
        steps.append("models")
        if len(steps) == 1:
            raise RuntimeError("made up failure")
        return real(*args)

    real, gates = daily._models, []
    monkeypatch.setattr(daily, "_models", models)
    judged = daily.judged_sources
    monkeypatch.setattr(daily, "judged_sources", lambda *a: gates.append(1) or judged(*a))
    with pytest.raises(RuntimeError, match="made up"):
        daily.daily_gated_run(spark, sf001, run_date="2031-01-01")
    rows = {r.source: r for r in daily.daily_gated_run(spark, sf001, run_date="2031-01-01").collect()}
    assert len(gates) == 1 and len(steps) == 2
    assert all(r.rows_in == r.held_back + r.rows_passed for r in rows.values())
    assert rows["fhir_pages"].rows_in == fhir_jobs.fhir_ingest_run(spark, sf001, run_date="2031-01-02").count()
    stays = read_table(spark, sf001, "ehr_encounters").collect()
    known = {r.patient_id.strip() for r in read_table(spark, sf001, "ehr_patients").collect()} - {""}
    sound = {(r.encounter_id, r.record_version) for r in stays if (r.patient_id or "").strip() in known
             and r.encounter_class in patient_jobs.ENCOUNTER_CLASSES and not ((r.discharge_date or "9")[:10] < (r.admission_date or "")[:10])}
    assert rows["ehr_encounters"].rows_passed == len(sound)
    held = read_current(spark, f"{lake_root(spark, sf001)}/raw/quarantine/ehr_encounters/2031-01-01")
    assert held.count() == rows["ehr_encounters"].held_back and held.where("reason is null").count() == 0


def test_daily_run_checks_what_it_published(spark, sf001):
    rows = daily.daily_batch_run(spark, sf001).collect()
    failing = patient_jobs.quality_checks(spark, sf001).where("not passed").count()
    assert [(r.step, r.status) for r in rows] == [(s, "failed" if s == "checks" else "success") for s in daily.STEPS]
    assert rows[-1].rows == failing


def test_nested_fields_match_a_plain_walk(spark, sf001):
    texts = [e.resource for p in read_table(spark, sf001, "fhir_pages").where("http_status = 200").collect() for e in p.entry or [] if e.resource]
    texts += [r.payload for r in read_table(spark, sf001, "obs_stream").where("payload is not null").collect()]
    expected = Counter()

    def walk(path, value):
        name = {"str": "string", "bool": "boolean", "int": "number", "float": "number", "dict": "object", "list": "array", "NoneType": "null"}[type(value).__name__]
        inner = value.items() if isinstance(value, dict) else []
        below = [f for k, v in inner for f in walk(f"{path}.{k}".lstrip("."), v)] + [f for v in (value if isinstance(value, list) else []) for f in walk(f"{path}[]", v)]
        return {(path, name), *below} if path else set(below)

    for text in texts:
        try:
            resource = json.loads(text)
        except ValueError:
            continue
        if isinstance(resource, dict) and isinstance(resource.get("resourceType"), str):
            expected.update((resource["resourceType"], *f) for f in walk("", resource))
    found = clinical_jobs.nested_schema_inventory(spark, sf001)
    assert {(r.resource_type, r.path, r.json_type): r.resources for r in found.collect()} == expected
    assert found.where(F.col("type_varies")).groupBy("resource_type", "path").count().where("count < 2").count() == 0


def test_inventory_reads_each_resource_once(spark, sf001):
    plan = clinical_jobs.nested_schema_inventory(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_fields_of_odd_resources(spark, tmp_path):
    # Made up for the test: types that vary, empty names, empty and mixed arrays, deep nesting and texts that are no resources.
    deep = '{"x":' * 400 + "1" + "}" * 400
    texts = ['{"resourceType":"A","v":1,"l":[1,2.5,"x",null],"":{"in":true},"n":null,"meta":{"lastUpdated":"2024-01-02T00:00:00Z"}}',
             '{"resourceType":"A","v":"1","l":[],"":[0],"n":null,"meta":{"lastUpdated":"2024-01-01T00:00:00Z"}}', '{"resourceType":"A","v":null}', '{"resourceType":"A","v":null}',
             f'{{"resourceType":"B","deep":{deep}}}', '{"resourceType":5}', "[1]", "{", None]
    spark.createDataFrame([{"event_seq": n, "payload": t} for n, t in enumerate(texts)], SCHEMAS["obs_stream"]).coalesce(1).write.parquet(f"{tmp_path}/obs_stream.parquet")
    spark.createDataFrame([], SCHEMAS["fhir_pages"]).write.parquet(f"{tmp_path}/fhir_pages.parquet")
    rows = clinical_jobs.nested_schema_inventory(spark, str(tmp_path)).collect()
    found = {(r.path, r.json_type): (r.resources, r.first_updated and r.first_updated.day, r.type_varies) for r in rows if r.resource_type == "A"}
    assert found == {
        ("resourceType", "string"): (4, 1, False), ("v", "number"): (1, 2, True), ("v", "string"): (1, 1, True), ("v", "null"): (2, None, True),
        ("l", "array"): (2, 1, False), ("l[]", "number"): (1, 2, True), ("l[]", "string"): (1, 2, True), ("l[]", "null"): (1, 2, True), ("in", "boolean"): (1, 2, False),
        ("[]", "number"): (1, 1, False), ("n", "null"): (2, 1, False), ("meta", "object"): (2, 1, False), ("meta.lastUpdated", "string"): (2, 1, False)}
    assert {r.resource_type for r in rows} == {"A", "B"} and max(r.path.count(".") for r in rows) == 400


def test_shapes_are_counted_in_parts(monkeypatch):
    texts = [json.dumps({"resourceType": "A", f"field {n % 7}": n}) for n in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(["A"] * 50), pa.array(texts), pa.array(range(50))], ["resource_type", "resource", "updated"])
    whole, = clinical_jobs.nested_fields([batch])
    monkeypatch.setattr(clinical_jobs, "SHAPES", 3)
    parts, = clinical_jobs.nested_fields([batch])
    rows = lambda found: sorted(map(str, found.to_pylist()))
    assert rows(parts) == rows(whole) and len(whole) == 8
