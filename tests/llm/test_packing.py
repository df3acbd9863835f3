"""Packing: every token is placed once, and few sequences are used."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from carelake.llm import packing
from carelake.llm.packing import best_fit, packed


def check(docs, spare):
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    library.encode_special_tokens = True
    texts = {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}
    ids = {d: np.array([*library.encode(t, add_special_tokens=False).ids, 0], "<u4") for d, t in texts.items()}
    rows = packed(docs).toPandas()
    assert len(rows) == sum(-(-len(x) // 2048) for x in ids.values())
    for r in rows.itertuples():
        part = ids[r.doc_id][r.piece * 2048:(r.piece + 1) * 2048]
        assert (r.start, r.length, r.ids_crc32) == (r.piece * 2048, len(part), zlib.crc32(part.tobytes()))
        assert list(r.ids) == part.tolist()
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]] and s.length.sum() <= 2048
    least = -(-int(rows.length.sum()) // 2048)
    assert rows.sequence_id.nunique() <= least * (1 + spare) + 1


def test_given_documents(spark, data_dir):
    check(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), 0.01)


def test_many_small_leaves_and_groups(spark, data_dir, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BINS", 8)
    check(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").repartition(20), 0.05)


def test_leaves_end_at_many_ids(spark, data_dir, monkeypatch):
    monkeypatch.setattr(packing, "LEAF_IDS", 1 << 14)
    check(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), 0.05)


def test_odd_rows(spark):
    texts = [None, "", "   ", "word " * 5000, "a", "a", "!"]
    check(spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, bin int"), 0)
    assert packed(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_best_fit():
    bins, offsets, fill = best_fit(np.array([5, 4, 6, 1, 4]), 10)
    assert len(fill) == 2 and fill.sum() == 20 and offsets[2] == 0 and bins[2] != bins[0]
