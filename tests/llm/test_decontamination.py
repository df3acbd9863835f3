"""Contaminated words compared with a plain search of every window."""

import random
import re

import numpy as np
import pytest

from carelake.llm import decontamination
from carelake.llm.common import stored
from carelake.llm.fm_index import FmIndex, suffix_order


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, width=10):
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - width + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + width]), set()).add(item)
    out = []
    for doc_id, text in docs:
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                own = windows.get(tuple(words[i:i + n]))
                if own:
                    hit.update(range(i, i + n))
                    found |= own
        out.append((str(doc_id), len(words), len(hit), [[i, next(j for j in range(i, len(words) + 1) if j not in hit)] for i in sorted(hit) if i - 1 not in hit],
                    sorted(str(i) for i in found if i is not None)))
    return sorted(out)


def made_up_tables():
    rng = random.Random(11)
    words = ["Alpha", "beta", "gamma7", "ñu", "日本", "x"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    items = [(i, text(rng.randrange(9, 30))) for i in range(40)] + [(100, "Beta gamma7"), (101, None), (102, " . "), (103, text(12)), (103, text(12)), (None, text(11))]
    docs = [(i, text(rng.randrange(50)) + (rng.choice(items)[1] or "") + text(rng.randrange(9))) for i in range(200)]
    return docs + [(None, items[0][1]), (7, None), (7, ""), (8, "beta"), *[(300, items[3][1] * 4)] * 30], items


@pytest.mark.parametrize("shard,block", [(1 << 20, 1 << 22), (300, 200)])
def test_spans_match_a_plain_search(spark, monkeypatch, shard, block):
    docs, items = made_up_tables()
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
    given = spark.createDataFrame([(*d, "-") for d in docs], "doc_id long, text string, items string").repartition(3)
    got = decontamination.contamination(given, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, [list(s) for s in r.spans], r["items"]) for r in got) == expected(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in decontamination.contamination(docs, items).collect()] == [(1, 2, 0, [], [])]
    assert decontamination.contamination(docs.limit(0), items).collect() == []


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(2)
    for text in (rng.integers(1, 4, 300), np.tile(rng.integers(1, 5, 40), 9), rng.integers(1, 200, 900)):
        text = np.r_[text, 0]
        order = suffix_order(text)
        assert [tuple(text[i:]) for i in order] == sorted(tuple(text[i:]) for i in range(len(text)))
        index = FmIndex(text)
        for size in (1, 2, 5):
            phrases = np.array([text[i:i + size] for i in rng.integers(0, len(text) - size, 20)])
            for low, high, phrase in zip(*index.search(phrases, np.full(20, size)), phrases):
                assert sorted(index.locate(np.arange(low, high))) == [i for i in range(len(text) - size) if (text[i:i + size] == phrase).all()]


def test_large_values_of_stored_tables_lie_in_small_pages(spark):
    table = stored(spark.range(0, 40, 1, 1).selectExpr("id", "cast(repeat(uuid(), 10000) as binary) as value"))
    hadoop, parquet = spark._jvm.org.apache.hadoop, spark._jvm.org.apache.parquet.hadoop
    reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(hadoop.fs.Path(table.inputFiles()[0]), hadoop.conf.Configuration()))
    pages = reader.readOffsetIndex(reader.getFooter().getBlocks()[0].getColumns()[1]).getPageCount()
    reader.close()
    assert pages >= 8
