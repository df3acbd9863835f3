"""The similarity join against a comparison of all pairs."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from carelake.llm import jaccard_join
from carelake.llm.jaccard_join import jaccard_components


def all_pairs(rows):
    sets = {}
    for doc, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
            p, q = sorted((find(a), find(b)))
            root[q] = p
    return {(d, len(s), find(d)) for d, s in sets.items()}


def result(df):
    return {(r.doc_id, r.n_shingles, r.component_id) for r in df.collect()}


def test_given_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert result(jaccard_components(docs)) == all_pairs([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_chains_ties_and_odd_rows(spark):
    w = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(w[2 * i:2 * i + 100])) for i in range(60)]  # made-up chain: only near neighbours are linked
    rows += [(100, None), (101, ""), (102, " \n\t"), (103, "one two"), (104, "ONE\ttwo"), (105, "two one"), (106, "É"), (107, "é")]
    rows += [(200 + i, " ".join(w[:50] + [f"x{i}y{k}" for k in range(8)])) for i in range(40)]  # a shared passage, not enough to link
    rows += [(300, "long " * 30000), (301, "long " * 9)]
    docs = spark.createDataFrame([(d, t, "a", 1) for d, t in rows], "doc_id long, text string, set_key string, n int")
    assert result(jaccard_components(docs)) == all_pairs(rows)


def test_no_rows(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_that_share_an_id(spark):
    a, b = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    docs = spark.createDataFrame([(1, a), (1, b), (2, b + " end"), (2, b + " end"), (3, a + " end")], "doc_id long, text string")
    assert {r.component_id for r in jaccard_components(docs).collect()} == {1}


def test_no_pair_is_compared_twice(spark, sf001, monkeypatch):
    pairs = []
    compared = jaccard_join.compared

    def listed(found, *rest):
        pairs.extend(frozenset((r.a, r.b)) for r in found.collect())
        return compared(found, *rest)

    monkeypatch.setattr(jaccard_join, "compared", listed)
    jaccard_components(spark.read.parquet(f"{sf001}/documents.parquet")).count()
    assert pairs and len(pairs) == len(set(pairs))


def edited_copies(n, most):
    """Made-up texts: copies of one text, each with up to ``most`` words replaced, and every fourth with words left out."""
    rng = random.Random(7)
    rows = []
    for i in range(n):
        words = [f"w{k}" for k in range(150)]
        for k in rng.sample(range(150), rng.randint(1, most)):
            words[k] = f"x{rng.randrange(40)}"
        rows.append((i, " ".join(words[rng.randrange(12) if i % 4 == 0 else 0:])))
    return rows


def test_edited_copies_are_not_all_paired(spark, monkeypatch):
    opened = []
    tree_pairs = jaccard_join.tree_pairs

    def counted(groups, families, *rest):
        member = groups.select("shingle", "set_key").join(families, "set_key", "left")
        size = member.groupBy("shingle").agg(F.count_distinct(F.coalesce("family", "set_key")).alias("n"))
        opened.append((groups.count(), size.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0))
        return tree_pairs(groups, families, *rest)

    monkeypatch.setattr(jaccard_join, "tree_pairs", counted)
    rows = edited_copies(600, 12)
    assert result(jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"))) == all_pairs(rows)
    (members, pairs), = opened
    assert pairs <= 2 * members


def test_groups_split_by_their_smallest_set_lose_no_link(spark):
    rows = edited_copies(120, 8)
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    counts = spark.sparkContext.broadcast(jaccard_join.shingle_counts(texts, 5))
    sketched = jaccard_join.sketches(texts, counts, 5, 80)
    group = sketched.select(F.lit(0).cast("long").alias("shingle"), "set_key")
    found, parts = jaccard_join.parted(group, jaccard_join.leaves_of(sketched, group), texts, counts, 5, 80)
    doc = {r.set_key: r.doc_id for r in sketched.select("set_key", "doc_id").collect()}
    linked = {frozenset((doc[r.a], doc[r.b])) for r in found.collect()}
    smallest = min(all_pairs(rows), key=lambda r: (r[1], next(k for k, d in doc.items() if d == r[0])))[0]
    held = {}
    for r in parts.collect():
        held.setdefault(doc[r.set_key], set()).add(r.shingle)
    for x, y in combinations(rows, 2):
        pair = frozenset((x[0], y[0]))
        if len({c for _, _, c in all_pairs([x, y])}) == 1:
            by_smallest = all(d == smallest or frozenset((d, smallest)) in linked for d in pair)
            assert by_smallest or held[x[0]] & held[y[0]]
        else:
            assert pair not in linked
