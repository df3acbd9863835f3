"""Phrases compared with counts of every run of words in plain Python."""

import random
import re
from collections import Counter

import pytest

from carelake.llm import collocations


def expected(rows, least, top, within):
    out = []
    counts, total = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                found.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in kept.items():
            longer = [b for q, b in kept.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= within * a for b in longer):
                score, _, l, r = min((2000000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up_texts():
    # Made-up words; some follow each other on purpose, over tabs, double spaces and breaks.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)] + ["É", "Été", "\x0b", "x y"]
    rows = [(None, None), ("en", None), ("en", ""), ("en", " \t\n"), ("de", "einmal")]
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "de", None, "und"]), text + rng.choice(["New York City", "new  york", "new york city hall", ""])))
    return rows + [("en", "aa bb cc dd. " * 400), ("en", "same text here")] + [("en", "same text here")] * 9


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_match_plain_counts(spark, top):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 0, "-") for r in rows], "lang string, text string, phrase int, n string").repartition(5)
    got = collocations.collocations(docs, least=5, top=top)
    assert sorted(map(tuple, got.collect())) == expected(rows, 5, top, 80)


def test_colliding_fingerprints_are_told_apart(spark):
    rows = made_up_texts()[:60]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations.collocations(docs, least=3, bits=5).collect())) == expected(rows, 3, 2000, 80)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
