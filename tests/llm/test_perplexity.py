"""Text measures against plain Python, and the language model's probabilities."""

import re
from collections import Counter

import numpy as np

from carelake.llm import perplexity
from carelake.llm.perplexity import fitted, quality

ODD = [None, "", "  \n\t", "a", "a a a a", "a b c\na b c\n\na b c ", "é ü# $x\r\né ü# $x\r\n", "x y z x y q x y z", "w " * 60, "same line\nsame line"]


def plain(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def check(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality(docs).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows} == {d: plain(t) for d, t in texts.items()}
    assert len(rows) == len(texts) and not any(r.kept for r in rows if r.base_failed)
    return rows


def test_odd_texts(spark):
    check(spark.createDataFrame([(i, t, "en" if i % 2 else None, 1) for i, t in enumerate(ODD)], "doc_id long, text string, lang string, n_words int"))
    assert quality(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_given_documents(spark, data_dir):
    rows = check(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").collect()}
    judged = [(good[r.doc_id], r.kept) for r in rows if r.doc_id in good and not r.base_failed]
    assert np.mean([k for g, k in judged if g == 1]) > 0.98
    assert np.mean([k for g, k in judged if g == 0]) < 0.3


def test_probabilities_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr(perplexity, "ANY", 1 / 3)  # two letters and the end of a word
    texts = spark.createDataFrame([("abba abab baab ab ba aab", "x")] * 3, "text string, lang string")
    model = fitted(texts)["x"]
    # All words of up to 12 letters over the alphabet, and what longer ones are left.
    total = 0.0
    for n in range(1, 13):
        grid = np.array(np.meshgrid(*[[97, 98]] * n)).reshape(n, -1).T.astype(np.uint8)
        at = np.arange(len(grid)) * n
        total += np.sum(2.0 ** -model.bits(grid.ravel(), at, at + n))
    assert 0.9 < total <= 1.02


def test_shuffled_words_are_rejected(spark):
    """Sentences made up for the test; the last texts have their words in random order."""
    rng = np.random.default_rng(5)
    parts = "ba", "de", "lan", "lo", "mer", "mi", "nis", "ru", "sa", "tor", "vek"
    names = [a + b + c for a in parts for b in parts for c in parts]
    patterns = ["the {} of {} was {} in {} .", "a {} has {} to {} and {} .", "not {} that {} for {} is {} .", "they {} by {} if {} you {} ."]

    def text():
        return " ".join(rng.choice(patterns).format(*rng.choice(names, 4)) for _ in range(30))

    def shuffled():
        return " ".join(rng.permutation(text().split()))

    rows = [(i, shuffled() if i >= 400 else text(), "en") for i in range(410)]
    kept = {r.doc_id: r.kept for r in quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(kept[i] for i in range(400, 410))
    assert sum(kept[i] for i in range(400)) >= 396


def test_rare_ngrams_count_as_frequent_ones(spark, data_dir, monkeypatch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    costs = []
    for share in (0.0, 1e-3, 1.0):
        monkeypatch.setattr(perplexity, "HELD_SHARE", share)
        rows = quality(docs).orderBy("doc_id").collect()
        costs.append(np.array([(r.kept, np.log(r.perplexity or 1), r.order_cost or 0) for r in rows], float))
    np.testing.assert_allclose(costs[1], costs[0], atol=1e-6)
    np.testing.assert_allclose(costs[2], costs[0], atol=1e-6)


def test_common_words_are_counted_in_full(spark):
    """"x" is just common over both texts, but very rare in the first."""
    texts = [" ".join(["a"] * 99_996 + ["x"] * 4), " ".join(["b"] * 902 + ["x"] * 98)]
    first, second = (spark.createDataFrame([(t, "en")], "text string, lang string") for t in texts)
    assert len(perplexity.common_words(first.union(second))["en"]) == 3


def test_texts_without_words_beside_sound_ones(spark):
    """Made-up texts: the language has bounds, which texts without words are held against."""
    sound = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, sound, "en"), (2, None, "en"), (3, " \n", "en")], "doc_id long, text string, lang string")
    rows = {r.doc_id: r for r in check(docs)}
    assert [(rows[i].kept, rows[i].order_cost) for i in (2, 3)] == [(False, None)] * 2 and rows[1].order_cost is not None
