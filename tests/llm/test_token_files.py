"""Document lengths read back from flat token files."""

import os

import numpy as np
from tokenizers import Tokenizer

from carelake.llm.token_files import END, document_lengths, write_token_files


def test_blocks_are_stitched(spark, tmp_path):
    rng = np.random.default_rng(3)
    expected = set()
    for name, lengths in {"a": rng.integers(0, 90, 300), "b": [0], "c": [1000], "d": [0, 0, 3], "e": []}.items():
        ids = np.concatenate([np.append(rng.integers(0, 9, n), END) for n in lengths] + [np.full(5 * (name == "c"), 7)]).astype("<u2")
        (tmp_path / name).write_bytes(ids.tobytes())
        starts = np.cumsum([0, *(n + 1 for n in lengths)])
        expected |= {(name, i, int(s), int(n)) for i, (s, n) in enumerate(zip(starts, lengths))}
        if name == "c":
            expected.add((name, 1, 1001, 5))
    files = spark.createDataFrame([(f"file://{tmp_path}/{n}",) for n in "abcde"], "path string")
    for block in (2, 64, 1 << 22):
        assert {(r.path[-1], r.document, r.start, r.n_tokens) for r in document_lengths(files, block=block).collect()} == expected


def test_round_trip(spark, data_dir, tmp_path):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet").limit(300)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    listed = write_token_files(docs, f"file://{tmp_path}")
    found = {r.doc_id: r.n_tokens for r in listed.join(document_lengths(listed, block=10_000), ["path", "document"]).collect()}
    library = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    library.encode_special_tokens = True
    assert found == {d: len(library.encode(t, add_special_tokens=False).ids) for d, t in texts.items()}


def test_no_documents(spark, tmp_path):
    listed = write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"file://{tmp_path}")
    assert document_lengths(listed).count() == 0
