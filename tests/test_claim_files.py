"""Claim files loaded one by one, compared with a plain simulation on lines made up for these tests."""

import datetime
import random

from pyspark.sql import functions as F

from carelake.operators.buckets import bucket_places, merge_buckets
from carelake.operators.claims import CLAIM_COLUMNS
from carelake.plans import claims_jobs
from carelake.session import lake_root
from carelake.sources.tables import SCHEMAS


def at(hour):
    return datetime.datetime(2024, 1, 1, 0) + datetime.timedelta(hours=hour)


def made_up_lines(files):
    rng = random.Random(8)
    rows = []
    for n in files:
        for line in range(12):
            claim = rng.choice(["a", "b", "c", "d", "e", ""])
            rows.append({"claim_id": claim, "patient_id": rng.choice(["p", None]), "service_date": "2024-01-02", "received_date": "2024-01-03", "status": "paid",
                         "billed": rng.choice(["1.00", "2.00"]), "paid": None, "plan_type": "x", "version": str(rng.randrange(1, 4)),
                         "file_name": f"f{n}", "line_no": line, "loaded_at": at(n // 2)})
    return rows + rows[:5]


def key(r):
    return int(r["version"]), r["loaded_at"], r["file_name"], r["line_no"]


def values(r):
    return r["patient_id"], r["billed"], r["version"]


def save(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["claim_extracts"]).write.mode("append").parquet(f"{folder}/claim_extracts.parquet")


def test_ledger_counts_what_each_file_changed(spark, tmp_path):
    early, late = made_up_lines(range(5)), made_up_lines(range(5, 8))
    table, expected = {}, []
    for name in sorted({r["file_name"] for r in early + late}):
        lines = {r["line_no"]: r for r in early + late if r["file_name"] == name}.values()
        valid = [r for r in lines if r["claim_id"]]
        before = dict(table)
        for r in valid:
            table[r["claim_id"]] = max((table.get(r["claim_id"], r), r), key=key)
        ids = {r["claim_id"] for r in valid}
        new = ids - before.keys()
        updated = {i for i in ids - new if values(table[i]) != values(before[i])}
        expected.append((name, min(r["loaded_at"] for r in lines), len(lines), len(lines) - len(valid), len(new), len(updated), len(ids) - len(new) - len(updated)))
    run = lambda: sorted(map(tuple, claims_jobs.claims_file_ledger(spark, str(tmp_path)).collect()))
    save(spark, tmp_path, early)
    assert run() == expected[:5]
    save(spark, tmp_path, late)
    assert run() == expected
    assert run() == expected


def test_history_gives_the_table_at_any_time(spark, tmp_path):
    rows = made_up_lines(range(8))
    save(spark, tmp_path, rows)
    history = claims_jobs.claims_history(spark, str(tmp_path)).collect()
    for hour in range(4):
        table = {}
        for r in rows:
            if r["claim_id"] and r["loaded_at"] <= at(hour):
                table[r["claim_id"]] = max((table.get(r["claim_id"], r), r), key=key)
        valid = [h for h in history if h.valid_from <= at(hour) and (h.valid_to is None or h.valid_to > at(hour))]
        assert sorted((h.claim_id, h.patient_id or "", f"{h.billed}", h.version) for h in valid) == sorted((i, r["patient_id"] or "", r["billed"], int(r["version"])) for i, r in table.items())
    for a in history:
        follows = [b for b in history if b.claim_id == a.claim_id and b.valid_from == a.valid_to]
        assert all(b[1:9] != a[1:9] for b in follows) and len(follows) == (a.valid_to is not None)


def test_incremental_run_keeps_every_claim(spark, sf001):
    claims_jobs.claims_full_refresh(spark, sf001)
    root = f"{lake_root(spark, sf001)}/tables/claims"
    ids = lambda: {r.claim_id for r in claims_jobs.read_current(spark, root).select("claim_id").collect()}
    before = ids()
    claims_jobs.incremental_lookback(spark, sf001)
    assert ids() == before


def test_merge_rewrites_only_touched_buckets(spark, tmp_path):
    root = str(tmp_path / "table")
    rows = spark.range(200).selectExpr("id", "1 as version", "'old' as value")
    merge_buckets(spark, root, rows, ["id"], [F.col("version")])
    before = bucket_places(spark, root)
    updates = spark.createDataFrame([(7, 2, "new"), (7, 1, "stale"), (500, 1, "added")], rows.schema)
    for _ in range(2):
        table = merge_buckets(spark, root, updates, ["id"], [F.col("version")])
        assert table.count() == 201 and table.where("id = 7").first().value == "new"
    after = bucket_places(spark, root)
    assert 1 <= sum(before[b] != after[b] for b in before) <= 2
    assert merge_buckets(spark, root, updates.limit(0), ["id"], [F.col("version")]).count() == 201 and bucket_places(spark, root) == after
