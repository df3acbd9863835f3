"""Link texts whose sets of word shingles have a Jaccard similarity above a threshold.

The join is exact and never pairs all texts. It has four steps:

1. *Candidates.* Two sets can only reach the threshold when they share one of each set's
   first few shingles in any common order. Shingles are ordered from rare to frequent,
   so a passage that many texts quote brings nothing together. Texts that share no such
   shingle with another text drop out here.
2. *First links.* In each group that shares a shingle, every set is compared with the group's
   first set. Linked sets form families, whatever their number, without comparing all pairs.
   Families that still share a shingle are then compared by a few of their sets.
3. *Crowds.* Where a shingle is still shared by many families, as among edited copies of one
   text, all sets are compared with the smallest of them. If two linked sets have nothing in
   common beyond that set, it is linked with both. Other links need a shared shingle that it
   lacks, so only sets that share such a one stay together.
4. *Signature tree.* Families, their size bands and their sets are the levels of a tree. A
   node holds the OR of its sets' bitmaps and the range of their sizes, which bound the
   overlap that any two sets below two nodes can have. Pairs of families that still share a
   candidate shingle are opened level by level while the bound allows a link. The pairs of
   sets that are left are compared in full.

Equal sets count as one set throughout, so exact copies cost no comparisons.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import LOWER, bounded_batches, chunks, mixed, span_hashes, stored, tidied, words
from carelake.operators.identity import connected_components

#: Counters of how many texts hold a shingle (4 MB), sent in parts.
COUNTERS, COUNTER_PARTS = 1 << 20, 64
#: How many different members of a large family another family of the same shingles is compared with.
TRIES = 8
#: More families than this that share a shingle are a crowd.
CROWD = 16
PART_SHINGLES = 1 << 19
PROFILE = 2048
LANES = 32
BITMAP = [f"b{k}" for k in range(LANES)]
#: Ids of texts to compare are sent to every task up to this number (16 MB); more are joined by a shuffle.
SENT_IDS = 1_000_000
STEPS = mixed(np.arange(77, 141, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, width: int):
    """Yield the row number and the sorted array of distinct 56-bit shingle hashes of each text."""
    for row, data, at in chunks(column):
        data = LOWER[data]
        start, end, text = words(data, at)
        word = span_hashes(data, start, end)
        n = np.bincount(text, minlength=len(at) - 1)
        first = np.cumsum(n) - n
        whole = max(0, len(word) - width + 1)
        rolled = reduce(np.add, (word[k:k + whole] * STEPS[k] for k in range(width)), np.zeros(whole, np.uint64))
        same = text[:whole] == text[width - 1:width - 1 + whole]
        rolled, owner = rolled[same], text[:whole][same]
        short = np.flatnonzero((n > 0) & (n < width))
        tails = [np.sum(word[first[i]:first[i] + n[i]] * STEPS[:n[i]] + np.uint64(n[i]), dtype=np.uint64) for i in short]
        keys = np.r_[mixed(rolled), mixed(np.array(tails, np.uint64))] >> np.uint64(8)
        keys = np.sort(keys | (np.r_[owner, short].astype(np.uint64) << np.uint64(56)))
        keys = keys[np.r_[True, keys[1:] != keys[:-1]][:len(keys)]]
        cut = np.searchsorted(keys >> np.uint64(56), np.arange(len(at)))
        keys = (keys & np.uint64((1 << 56) - 1)).astype(np.int64)
        for i in range(len(at) - 1):
            yield row + i, keys[cut[i]:cut[i + 1]]


def key_of(shingles: np.ndarray) -> int:
    """The same 64-bit number for equal sets."""
    total = np.sum(mixed(shingles.astype(np.uint64)), dtype=np.uint64, keepdims=True)
    return int(mixed(total + np.uint64(len(shingles))).view(np.int64)[0])


def shingle_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many texts hold a shingle of each of ``COUNTERS`` classes.

    It only decides the order of shingles, never whether two texts are compared, so shingles
    may share a counter. Every task sends its counters once.
    """
    def count(batches):
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for k in range(0, len(batch), 4096):
                sets = [s & (COUNTERS - 1) for _, s in shingle_sets(batch.column(0).slice(k, 4096), width)]
                total += np.bincount(np.concatenate(sets), minlength=COUNTERS)
        parts = total.clip(max=65535).astype(np.uint16).reshape(COUNTER_PARTS, -1)
        some = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([parts[k].tobytes() for k in some], pa.binary())], ["part", "counts"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.uint16).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int64()), pa.array([n.clip(max=2**32 - 1).astype(np.uint32).tobytes() for n in total.values()], pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    found = np.zeros((COUNTER_PARTS, COUNTERS // COUNTER_PARTS), np.uint32)
    for row in texts.select("text").mapInArrow(tidied(count), schema).repartition("part").mapInArrow(tidied(add), schema).collect():
        found[row.part] = np.frombuffer(row.counts, np.uint32)
    return found.ravel()


def rarest(shingles: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` of a sorted array of shingles in the order from rare to frequent that all sets share."""
    return shingles[np.argsort(counts[shingles & (COUNTERS - 1)], kind="stable")[:n]]


def sketches(texts: DataFrame, counts: Broadcast, width: int, percent: int) -> DataFrame:
    """Per text: its id, number of shingles, a key equal for equal sets, candidate shingles and a bitmap.

    ``hidden`` is how many shingles share a bit of the bitmap with another.
    """
    def sketch(batches):
        for batch in batches:
            size, key, heads, bits = [], [], [], np.zeros((len(batch), LANES * 64), bool)
            for i, s in shingle_sets(batch.column(1), width):
                n = len(s)
                size.append(n)
                bits[i, s & (LANES * 64 - 1)] = True
                key.append(key_of(s) if n else None)
                keep = n - -(-percent * n // 100) + 1
                heads.append(rarest(s, counts.value, keep) if n else s)
            lengths = np.cumsum([0, *map(len, heads)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate([*heads, np.zeros(0, np.int64)])))
            lanes = np.packbits(bits, axis=1, bitorder="little").view(np.int64)
            size = np.array(size, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size), pa.array(key, pa.int64()), lists, pa.array(size - bits.sum(axis=1)), *(pa.array(np.ascontiguousarray(lanes[:, k])) for k in range(LANES))],
                ["doc_id", "n_shingles", "set_key", "heads", "hidden", *BITMAP])

    schema = "doc_id long, n_shingles long, set_key long, heads array<long>, hidden long, " + ", ".join(f"{b} long" for b in BITMAP)
    return stored(texts.select("doc_id", "text").mapInArrow(tidied(sketch), schema))


def grouped(shingles: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort (shingle, key) pairs; also return each pair's number of group and the groups' first pairs."""
    order = np.lexsort((keys, shingles))
    shingles, keys = shingles[order], keys[order]
    new = np.r_[True, (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])][:len(keys)]
    shingles, keys = shingles[new], keys[new]
    first = np.r_[True, shingles[1:] != shingles[:-1]][:len(keys)]
    return shingles, keys, np.cumsum(first) - 1, np.flatnonzero(first)


def shared(shingles: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Rows (shingle, set_key, root) of the shingles that several keys hold."""
    shingles, keys, group, first = grouped(shingles, keys)
    several = np.bincount(group, minlength=len(first))[group] > 1
    return pa.RecordBatch.from_arrays([pa.array(x[several]) for x in (shingles, keys, keys[first[group]])], ["shingle", "set_key", "root"])


def candidate_groups(sketched: DataFrame) -> DataFrame:
    """(shingle, set_key, root): sets that share a candidate shingle, each with a lesser key of its group.

    Groups within a batch are returned at once. Only the least key of each goes on to meet
    those of other batches, so a shingle that very many sets share stays small. What goes on is
    packed into binary columns by ranges of shingles.
    """
    heads = sketched.where("set_key is not null").select("set_key", "heads")
    parts = 1 + (heads.agg(F.sum(F.size("heads"))).first()[0] or 0) // PART_SHINGLES

    def pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch.column(1).flatten().to_numpy(), np.repeat(batch.column(0).to_numpy(), batch.column(1).value_lengths().to_numpy())

    def within(batches):
        for batch in batches:
            yield shared(*pairs(batch))

    def least(batches):
        for batch in batches:
            shingles, keys, _, first = grouped(*pairs(batch))
            shingles, keys = shingles[first], keys[first]
            part = ((shingles >> 32) * parts) >> 24
            cut = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True][:len(part) + 1]) if len(part) else np.zeros(0, int)
            ends = [*cut[1:]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[cut[:-1]]), *(pa.array([x[a:b].tobytes() for a, b in zip(cut, ends)], pa.binary()) for x in (shingles, keys))], ["part", "shingles", "keys"])

    def between(table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([shared(*(np.frombuffer(b"".join(table.column(c).to_pylist()), np.int64) for c in ("shingles", "keys")))])

    schema = "shingle long, set_key long, root long"
    met = heads.mapInArrow(tidied(least), "part long, shingles binary, keys binary").groupBy("part").applyInArrow(between, schema)
    return stored(heads.mapInArrow(tidied(within), schema).unionByName(met))


def leaves_of(sketched: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per candidate set: its key, size and bitmap, and the least document that has it."""
    sets = sketched.where("set_key is not null").select("set_key", "doc_id", F.col("n_shingles").alias("n"), "hidden", *BITMAP)
    alike = sets.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), *(F.min(c).alias(c) for c in ("n", "hidden", *BITMAP)))
    return stored(alike.join(groups.select("set_key").distinct(), "set_key"))


def sets_of(pairs: DataFrame, leaves: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The shingles of all sets in ``pairs`` (a, b), from their texts, and for long sets how many fall into each class."""
    def build(batches):
        for batch in batches:
            sets = [s for _, s in shingle_sets(batch.column(1), width)]
            # Another text may have the same id.
            own = pa.array([key == key_of(s) for key, s in zip(batch.column(0).to_pylist(), sets)], pa.bool_())
            profile = [np.bincount(s % PROFILE, minlength=PROFILE).clip(max=65535).astype(np.uint16).tobytes() if LANES * 64 < len(s) < 65535 else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(profile, pa.binary())], ["set_key", "shingles", "profile"]).filter(own)

    used = pairs.select(F.col("a").alias("set_key")).unionByName(pairs.select(F.col("b").alias("set_key"))).distinct()
    ids = stored(leaves.select("set_key", "doc_id").join(used, "set_key"))
    few = ids.count() <= SENT_IDS
    return stored(texts.join(F.broadcast(ids) if few else ids, "doc_id").select("set_key", "text")
                  .mapInArrow(tidied(build), "set_key long, shingles binary, profile binary"))


def with_both(pairs: DataFrame, sets: DataFrame, value: str) -> DataFrame:
    """``pairs`` (a, b) of sets with a column of ``sets`` for each side."""
    side = lambda name: sets.select(F.col("set_key").alias(name), F.col(value).alias(f"{value}_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", f"{value}_a", f"{value}_b")


def compared(pairs: DataFrame, leaves: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of sets that reach the threshold, from their texts."""
    def possible(batches):
        for batch in batches:
            ok = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint16) for v in (x, y))
                ok.append((100 + percent) * int(np.minimum(x, y).sum()) >= percent * (int(x.sum()) + int(y.sum())))
            yield batch.select([0, 1]).filter(pa.array(ok, pa.bool_()))

    def similar(batches):
        for batch in batches:
            ok = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                ok.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(ok, pa.bool_()))

    if pairs.isEmpty():
        return pairs
    sets = sets_of(pairs, leaves, texts, width)
    # The bitmaps of long sets are full. How many shingles fall into each class bounds their overlap instead.
    long = sets.where("profile is not null").select("set_key", "profile")
    if not long.isEmpty():
        far = with_both(pairs, long, "profile")
        near = far.mapInArrow(tidied(possible), "a long, b long")
        pairs = stored(pairs.join(far.select("a", "b"), ["a", "b"], "left_anti").unionByName(near))
    return stored(with_both(pairs, sets, "shingles").mapInArrow(tidied(similar), "a long, b long"))


def first_pairs(groups: DataFrame) -> DataFrame:
    """Each set with the least of each of its groups."""
    return groups.where("set_key <> root").select(F.col("set_key").alias("a"), F.col("root").alias("b")).distinct()


def possible_pairs(pairs: DataFrame, leaves: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of sets whose bitmaps allow a link."""
    node = leaves.withColumns({"least": F.col("n"), "most": F.col("n")})
    x, y = node.alias("x"), node.alias("y")
    return stored(pairs.join(x, F.col("a") == F.col("x.set_key")).join(y, F.col("b") == F.col("y.set_key")).where(can_link(percent)).select("a", "b"))


def can_link(percent: int):
    """Condition that sets below nodes ``x`` and ``y`` may reach the threshold.

    A set's overlap with another is at most the bits they share plus the shingles that its
    own bitmap hides behind others.
    """
    shared = reduce(lambda p, q: p + q, (F.bit_count(F.col(f"x.b{k}").bitwiseAND(F.col(f"y.b{k}"))) for k in range(LANES)))
    most = F.least(shared + F.least("x.hidden", "y.hidden"), F.col("x.most"), F.col("y.most"))
    return ((F.col("x.most") * 100 >= F.col("y.least") * percent) & (F.col("y.most") * 100 >= F.col("x.least") * percent)
            & (most * (100 + percent) >= (F.col("x.least") + F.col("y.least")) * percent))


def between_families(groups: DataFrame, families: DataFrame) -> DataFrame:
    """(shingle, set_key, family) of the candidate shingles that several families hold."""
    member = groups.select("shingle", "set_key").join(families, "set_key", "left").withColumn("family", F.coalesce("family", "set_key"))
    several = member.groupBy("shingle").agg(F.min("family").alias("p"), F.max("family").alias("q")).where("p < q").select("shingle")
    return stored(member.join(several, "shingle").select("shingle", "set_key", "family"))


def next_pairs(member: DataFrame) -> DataFrame:
    """For each shingle, a set of every family with one of the shingle's largest family.

    The sets differ between shingles, so a family that missed the first set of a large group
    meets several others of it, without meeting all.
    """
    pick = F.struct(F.xxhash64("set_key", F.pmod("shingle", F.lit(TRIES))), "set_key")
    one = member.groupBy("shingle", "family").agg(F.count("*").alias("n"), F.min(pick)["set_key"].alias("a"))
    largest = one.groupBy("shingle").agg(F.max(F.struct("n", "family", "a"))["a"].alias("b"))
    return one.join(largest, "shingle").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def crowds(member: DataFrame) -> tuple[DataFrame, int]:
    """The shingles that more than ``CROWD`` families share, and how many pairs these families make."""
    size = member.select("shingle", "family").distinct().groupBy("shingle").agg(F.count("*").alias("n"))
    large = stored(size.where(F.col("n") > CROWD))
    return large.select("shingle"), large.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0


def parted(crowded: DataFrame, leaves: DataFrame, texts: DataFrame, counts: Broadcast, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Compare the sets of each group with its smallest, and group them anew by what they hold beyond it.

    Returns the links (a, b) found and the new groups (shingle, set_key), whose ``shingle`` is a
    hash of the smallest set and a shingle that it lacks. Any link between two sets of a group is
    found, follows from two links found, or is one between sets of a new group.
    """
    def part(batches):
        for batch in batches:
            linked, beyond = [], []
            for key, x, y in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (x, y))
                known = np.isin(x, y, assume_unique=True)
                both = int(known.sum())
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
                # No set of the group is smaller than y, and none below this size can be linked with x.
                least = max(len(y), -(-percent * len(x) // 100))
                overlap = -(-percent * (len(x) + least) // (100 + percent))
                rest = rarest(x[~known], counts.value, max(0, len(x) - max(both + 1, overlap) + 1))
                beyond.append(mixed(rest.astype(np.uint64) ^ mixed(np.array([key]).astype(np.uint64))).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), pa.array(beyond, pa.list_(pa.int64()))], ["a", "b", "linked", "beyond"])

    sized = crowded.select("shingle", "set_key").join(leaves.select("set_key", "n"), "set_key")
    smallest = sized.groupBy("shingle").agg(F.min(F.struct("n", "set_key"))["set_key"].alias("b"))
    pairs = stored(sized.join(smallest, "shingle").where("set_key <> b").select(F.col("set_key").alias("a"), "b").distinct())
    sets = sets_of(pairs, leaves, texts, width)
    found = stored(with_both(pairs, sets, "shingles").mapInArrow(tidied(part), "a long, b long, linked boolean, beyond array<long>"))
    return found.where("linked").select("a", "b"), found.select(F.explode("beyond").alias("shingle"), F.col("a").alias("set_key"))


def tree_pairs(groups: DataFrame, families: DataFrame, leaves: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different families that the signature tree cannot rule out."""
    leaves = (leaves.join(families, "set_key", "left")
              .withColumns({"family": F.coalesce("family", "set_key"), "band": F.floor(F.log2("n") * 4)}))
    levels = [["family"], ["family", "band"], ["family", "band", "set_key"]]

    def nodes(by: list[str]) -> DataFrame:
        return leaves.groupBy(by).agg(F.min("n").alias("least"), F.max("n").alias("most"), F.max("hidden").alias("hidden"),
                                      *(F.bit_or(f"b{k}").alias(f"b{k}") for k in range(LANES)))

    sizes = leaves.groupBy("family").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    member = stored(groups.select("shingle", "family").distinct().join(sizes, "family"))
    x, y = member.alias("x"), member.alias("y")
    alike = (F.col("x.most") * 100 >= F.col("y.least") * percent) & (F.col("y.most") * 100 >= F.col("x.least") * percent)
    pairs = (x.join(y, F.col("x.shingle") == F.col("y.shingle")).where((F.col("x.family") < F.col("y.family")) & alike)
             .select(F.col("x.family").alias("x_family"), F.col("y.family").alias("y_family")).distinct())

    def opened(pairs: DataFrame, side: str, by: dict[str, list[str]], to: list[str]) -> DataFrame:
        """Replace the nodes of one ``side`` by those of their children that may link with the other side's node."""
        other = "y" if side == "x" else "x"
        same = lambda s: reduce(lambda p, q: p & q, (F.col(f"{s}_{c}") == F.col(f"{s}.{c}") for c in by[s]))
        found = pairs.join(nodes(by[other]).alias(other), same(other)).join(nodes(to).alias(side), same(side)).where(can_link(percent))
        return found.select(*(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in to), *(f"{other}_{c}" for c in by[other]))

    by = {"x": levels[0], "y": levels[0]}
    for side, to in (("x", levels[0]), *((side, to) for to in levels[1:] for side in "xy")):
        pairs = stored(opened(pairs, side, by, to))
        by[side] = to
        if pairs.isEmpty():
            return pairs.select(F.col("x_family").alias("a"), F.col("y_family").alias("b"))
    return pairs.select(F.greatest("x_set_key", "y_set_key").alias("a"), F.least("x_set_key", "y_set_key").alias("b"))


def families_of(links: DataFrame) -> DataFrame:
    """(set_key, family) of all sets that ``links`` (a, b) join."""
    return connected_components(links).select(F.col("id").alias("set_key"), F.col("component").alias("family"))


def merged(families: DataFrame, links: DataFrame) -> DataFrame:
    """``families`` with those joined that new ``links`` (a, b) connect, from links between families only."""
    if links.isEmpty():
        return families
    side = lambda name: families.select(F.col("set_key").alias(name), F.col("family").alias(f"{name}_family"))
    between = stored(links.join(side("a"), "a", "left").join(side("b"), "b", "left")
                     .select(F.coalesce("a_family", "a").alias("a"), F.coalesce("b_family", "b").alias("b")).where("a <> b").distinct())
    if between.isEmpty():
        return families
    # The first set of a family has no row of its own, so no set gets two.
    moved = families_of(between)
    kept = families.join(moved.select(F.col("set_key").alias("family"), F.col("family").alias("into")), "family", "left")
    return stored(kept.select("set_key", F.coalesce("into", "family").alias("family")).unionByName(moved))


def jaccard_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Texts are lower-cased (A-Z) and cut at ASCII white space. A text's set holds its distinct
    runs of ``width`` words, or all its words as one run when it has fewer. Two documents are
    linked when the intersection of their sets is at least ``percent`` hundredths of the
    union; ``component_id`` is the least ``doc_id`` that links reach. A null or blank text has
    no shingles and is linked with nothing. Columns other than ``doc_id`` and ``text`` are
    ignored. Repeated ids keep a row each. Shingles are compared by 56-bit hashes.
    """
    bounded_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    counts = documents.sparkSession.sparkContext.broadcast(shingle_counts(texts, width))
    sketched = sketches(texts, counts, width, percent)
    groups = candidate_groups(sketched)
    leaves = leaves_of(sketched, groups)

    done = possible_pairs(first_pairs(groups), leaves, percent)
    families = families_of(compared(done, leaves, texts, width, percent))
    member = between_families(groups, families)
    # No pair is compared twice.
    pairs = possible_pairs(next_pairs(member).join(done, ["a", "b"], "left_anti"), leaves, percent)
    done = done.unionByName(pairs)
    families = merged(families, compared(pairs, leaves, texts, width, percent))
    member = between_families(member, families)
    large, pairs = crowds(member)
    enough = member.count()
    while pairs > enough:
        found, parts = parted(member.join(large, "shingle", "left_semi"), leaves, texts, counts, width, percent)
        families = merged(families, found)
        others = member.join(large, "shingle", "left_anti").select("shingle", "set_key")
        split = between_families(others.unionByName(parts), families)
        large, left = crowds(split)
        if left > max(enough, pairs // 2):
            # Grouping these sets anew hardly tells them apart; the tree compares them.
            member = between_families(member, families)
            break
        member, pairs = split, left
    rest = stored(tree_pairs(member, families, leaves, percent).join(done, ["a", "b"], "left_anti"))
    final = merged(families, compared(rest, leaves, texts, width, percent))
    least = (sketched.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("least"))
             .join(final, "set_key", "left").withColumn("family", F.coalesce("family", "set_key")))
    named = (least.join(least.groupBy("family").agg(F.min("least").alias("component_id")), "family")
             .select("set_key", "component_id"))
    return (sketched.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
