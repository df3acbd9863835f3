"""Ids against the tokenizer libraries, and the round trip back to the text."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carelake.llm.byte_bpe import BYTE_PATTERN, decoded, ranked_bytes, token_digests, word_ends

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES = ranked_bytes(f"{FOLDER}/byte_bpe_50k.tiktoken")
WORDS = word_ends(f"{FOLDER}/word_bpe_49k.json")
LIBRARY = tiktoken.Encoding("own", pat_str=BYTE_PATTERN, mergeable_ranks=BYTES.whole, special_tokens={})
WORD_LIBRARY = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
WORD_LIBRARY.encode_special_tokens = True

ODD = ["", None, " ", "\n\n x", "a  b\t c ", "it's  'S 's  x  y", "ΑΣ ΟΔΟΣ İstanbul Straße", "é ½ ⅷ 12345", "日本語 テスト。 ok",
       "x" * 3000, "ab" * 700 + " tail", "　 a", "\x1c a\x1c b", "<|endoftext|> !", "a\u0085 b", "\U0001f600 \U0001f600\n!"]


def split(vocabulary, texts):
    ids, at = vocabulary.encode(pa.array(texts, pa.string()))
    return [ids[a:b] for a, b in zip(at, at[1:])]


def check(texts):
    plain = [t or "" for t in texts]
    found = split(BYTES, texts)
    assert [x.tolist() for x in found] == [LIBRARY.encode_ordinary(t) for t in plain]
    assert [decoded(BYTES, x).decode() for x in found] == plain
    assert [x.tolist() for x in split(WORDS, texts)] == [e.ids for e in WORD_LIBRARY.encode_batch(plain, add_special_tokens=False)]


def test_odd_texts():
    check(ODD)
    check([])


def test_endings_and_accents():
    check(["It's we'll we'LL they've'd o'clock 'tis ''s 's's'r", "'", "'s", "'l", "l'eau É×é÷ß Þÿ Ÿ Łódź DÉJÀ-vu 'é", "a_b 12'd 3's\x1fx\x0by"])


def test_western_texts_are_cut_without_a_call_per_word(monkeypatch):
    vocabulary = word_ends.__wrapped__(f"{FOLDER}/word_bpe_49k.json")
    monkeypatch.setattr(vocabulary, "pieces", None)
    text = "L'été, it's 25 degrees\nin Orléans."
    assert [x.tolist() for x in split(vocabulary, [text])] == [WORD_LIBRARY.encode(text, add_special_tokens=False).ids]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(max_size=40), max_size=6))
def test_any_text(texts):
    check(texts)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_given_documents(spark, data_dir, table):
    check(spark.read.parquet(f"{data_dir}/{table}/documents.parquet").limit(400).toPandas().text.tolist())


def test_digests(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens int")
    for row in token_digests(docs).collect():
        ids = LIBRARY.encode_ordinary(ODD[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((ODD[row.doc_id] or "").encode()).hexdigest()
