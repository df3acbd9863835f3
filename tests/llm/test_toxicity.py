"""Toxicity scores on held-out labels, and on made-up misspellings."""

import tracemalloc
import zlib

import numpy as np
import pyarrow as pa

from carelake.llm import toxicity as toxicity_module
from carelake.llm.toxicity import toxicity


def test_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    toxic = {r.doc_id: r.toxic for r in labels.collect()}
    rows = toxicity(docs, labels).collect()
    assert len(rows) == docs.count() and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    held = [(toxic[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in toxic]
    assert np.mean([p for t, p in held if t]) > 0.6
    assert np.mean([p for t, p in held if not t]) < 0.04


def test_unseen_misspellings_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    filler = [f"{a}{b}" for a in ("ta", "lo", "mi", "se", "ku") for b in ("ren", "val", "dos", "pit")]
    texts = [" ".join(rng.choice(filler, 40)) for _ in range(400)]
    texts = [t + " blockhead dimwit" if i % 4 == 0 else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(400)] + [(0, None, 1), (None, 1, 1)], "doc_id long, toxic int, score int")
    odd = {1000: "taren loval blockheadd mival dimwitt", 1001: "taren loval mival sedos", 1002: None, 1003: "", 1004: "taren " * 40000}
    docs = spark.createDataFrame([*enumerate(texts), *odd.items()], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity(docs, labels).collect()}
    assert score[1000] > 0.3 > max(score[1001], score[1002], score[1003], score[1004])
    assert toxicity(docs, labels.limit(0)).where("predicted = 1").count() == 0


def test_training_holds_no_array_over_all_ngrams():
    rng = np.random.default_rng(2)
    texts = pa.array([" ".join("".join(w) for w in rng.choice(list("abcdefghijklmnop"), (500, 9))) for _ in range(400)])
    tracemalloc.start()
    toxicity_module.fit(texts, np.arange(400) % 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # 200,000 different words have about 6 million n-grams of 4 bytes each.
    assert peak < 160e6


def test_each_word_is_kept_once_however_long_the_texts():
    rng = np.random.default_rng(3)
    known = ["".join(w) for w in rng.choice(list("abcdefghijklmnop"), (20000, 9))]
    # 4 MB of text, more than is read at a time; one text is empty and one is null.
    texts = [" ".join(rng.permutation(known)) for _ in range(20)] + ["", None, "one more"]
    grams, counts, order, begin, owner = toxicity_module.passages(pa.array(texts))
    assert len(counts) == len(set(known)) + 2 and counts.sum() == len(grams)
    assert np.bincount(owner, minlength=23).tolist() == [20000] * 20 + [0, 0, 2]
    assert (order[:20000][np.argsort(texts[0].split())] == order[20000:40000][np.argsort(texts[1].split())]).all()
    assert np.bincount(owner[begin], minlength=23).tolist() == [3333] * 20 + [0, 0, 1]
