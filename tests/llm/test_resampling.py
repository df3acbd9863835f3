"""The draw compared with a plain sort over features counted in Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from carelake.llm import resampling


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10000 for r in runs)


def expected(docs, target, percent):
    counts = [(d, *buckets(t)) for d, t in docs]
    s, t = Counter(), Counter()
    for _, _, c in counts:
        s.update(c)
    for text in target:
        t.update(buckets(text)[1])
    total, aim = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (total + 10000) / ((s[b] + 1) * (aim + 10000)))) for b in range(10000)]
    rows = []
    for doc_id, n, c in counts:
        weight = sum(gain[b] * k for b, k in c.items())
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n, c.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = Counter()
    drawn = [(r[0], k) for k, r in enumerate(able[:len(able) * percent // 100], 1)]
    return sorted((*r[:1], *r[2:]) for r in rows), drawn


def made_up_documents():
    rng = random.Random(3)
    words = ["Apple", "pear", "PLUM", "ñandú", "x1", "über", "kiwi-fig", "日本", "a" * 70, "b" * 300]
    docs = [(i, " ".join(rng.choice(words) + rng.choice(["", ".", "\n"]) for _ in range(rng.randrange(60)))) for i in range(300)]
    return docs + [(1000, None), (1001, ""), (1002, "."), *[(2000, "plum pear " * 30)] * 20]


def test_draw_matches_a_plain_sort(spark):
    docs, target = made_up_documents(), ["plum pear plum", None, "Apple ñandú"]
    given = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, score int").repartition(7)
    for percent in (5, 60):
        got = resampling.resample(given, spark.createDataFrame([(t,) for t in target], "text string"), percent).collect()
        rows, drawn = expected(docs, target, percent)
        assert sorted(tuple(r)[:4] for r in got) == rows
        assert sorted((r["rank"], r.doc_id) for r in got if r["rank"]) == [(k, d) for d, k in drawn]


def test_joined_checksums():
    rng = np.random.default_rng(1)
    parts = [(rng.bytes(a), rng.bytes(b)) for a, b in ((0, 0), (3, 1), (9, 64), (5, 65), (70, 1000), (1, 0))]
    got = resampling.joined_crc(*(np.array([zlib.crc32(p[k]) for p in parts], np.uint32) for k in (0, 1)), np.array([len(b) for _, b in parts]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_few_or_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []
    one = spark.createDataFrame([(None, None), (7, "one two")], "doc_id long, text string")
    assert sorted((r.n_features, r["rank"]) for r in resampling.resample(one, none).collect()) == [(0, None), (3, None)]
