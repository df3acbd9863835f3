"""Top-k search against a full sort."""

import numpy as np

from carelake.llm import top_k
from carelake.llm.top_k import nearest


def full_sort(rows, k=5):
    sound = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all()]
    out = set()
    for q, x in sound:
        if q % 50 == 0:
            best = sorted((-int(x @ v), i) for i, v in sound if i != q and len(v) == len(x))[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    return out


def check(frame):
    rows = [(r.vec_id, r.embedding) for r in frame.collect()]
    found = nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    assert {tuple(r) for r in found} == full_sort(rows) and len(found) == len(full_sort(rows))


def test_given_vectors(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet"))


def test_ties_small_blocks_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 7)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 2)
    rng = np.random.default_rng(5)
    rows = [(i, rng.integers(-2, 3, 6).astype(float).tolist(), 1) for i in range(220)]
    rows += [(250, None, 1), (300, [1.0, None], 1), (350, [float("nan")] * 6, 1), (400, [float("inf")] * 6, 1), (450, [], 1), (500, [1.0, 2.0], 1), (501, [3.0, 2.0], 1)]
    check(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int").repartition(3))


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest(none, none).count() == 0
