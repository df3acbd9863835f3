"""Mine phrases whose words occur together far more often than apart.

Counting every run of words by its text would shuffle the corpus several times over. Instead:

1. *Fingerprints.* Prefix polynomials over the words of a batch give the Rabin-Karp hash of every
   run of up to four words. Runs are counted by fingerprint, shorter ones first: a run can only
   be frequent if both runs that are one word shorter are, so rare words end most runs early.
2. *Pointers.* The fingerprints that stay are counted once more, now with a second hash that tells
   colliding runs apart and a pointer to one occurrence of each.
3. *Texts.* Only frequent runs are read from the texts that their pointers name, and what is
   read must have both hashes again. Scores are then plain joins of phrases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm.common import LOWER, bounded_batches, chunks, mixed, numbered, prefix_polynomials, span_hashes, stored, text_bytes, words

LONGEST = 4
BREAKS = np.zeros(256, bool)
BREAKS[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = True
GAPS = BREAKS.copy()
GAPS[[0x20, 0x09]] = True
#: Size of the filters of frequent fingerprints sent to all tasks, 32 MB at most. A fuller filter
#: lets more rare runs through to the exact counts, which drop them.
FILTER_BITS = 28


class Filter:
    """One bit per fingerprint; ``has`` is never wrong about one that was put in."""

    def __init__(self, prints: DataFrame):
        self.bits = min(FILTER_BITS, max(16, (16 * prints.count()).bit_length()))
        at = F.shiftrightunsigned("print", 64 - self.bits)
        found = (prints.select(F.shiftrightunsigned(at, 6).alias("word"), at.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
                 .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("flags")).toArrow())
        self.flags = np.zeros(1 << (self.bits - 6), np.int64)
        self.flags[found["word"].to_numpy()] = found["flags"].to_numpy()
        self.flags = self.flags.view(np.uint64)

    def has(self, prints: np.ndarray) -> np.ndarray:
        at = prints >> np.uint64(64 - self.bits)
        return (self.flags[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def runs(column: pa.Array, languages: np.ndarray, filters: dict[int, Filter], bits: int, longest: int = LONGEST):
    """Yield (size, text, start, fingerprint, second hash) of the runs of words that can be frequent.

    ``languages`` has a number per text, so that equal runs of two languages differ. ``filters``
    holds the frequent runs of the sizes that are known already, fingerprints have ``bits`` bits.
    """
    for row, data, at in chunks(column, rows=1 << 16):
        data = LOWER[data]
        start, end, text = words(data, at, GAPS)
        piece = np.cumsum(BREAKS[data])[start] + text
        word = span_hashes(data, start, end)
        print_of, check_of = prefix_polynomials(word), prefix_polynomials(mixed(word + np.uint64(1)))
        own = languages[row + text]
        possible = np.ones(len(word) + 1, bool)
        for size in range(1, longest + 1):
            n = max(0, len(word) - size + 1)
            i = np.flatnonzero(possible[:n] & possible[1:n + 1] & (piece[:n] == piece[size - 1:size - 1 + n]))
            prints = shortened(mixed(print_of(i, i + size) + own[i] + np.uint64(size)), bits)
            if size in filters:
                known = filters[size].has(prints)
                i, prints = i[known], prints[known]
            possible = np.zeros(len(word) + 1, bool)
            possible[i] = True
            yield size, row + text[i], start[i] - at[text[i]], prints, mixed(check_of(i, i + size) + own[i])


def shortened(prints: np.ndarray, bits: int) -> np.ndarray:
    return prints >> np.uint64(64 - bits) << np.uint64(64 - bits)


def language_numbers(column: pa.Array) -> np.ndarray:
    """A number per text that is the same in all tasks for the same language."""
    data, at = text_bytes(column)
    return span_hashes(data, at[:-1], at[1:], seed=3)


def counted(texts: DataFrame, sizes: tuple[int, ...], filters: dict[int, Filter], bits: int) -> DataFrame:
    """(size, lang, print, n) of all runs of ``sizes`` words; only single words have a language."""
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def count(batches):
        for batch in batches:
            languages, found = language_numbers(batch.column(1)), {size: [] for size in sizes}
            for size, text, _, prints, _ in runs(batch.column(0), languages, shared.value, bits, max(sizes)):
                if size in sizes:
                    found[size].append((prints, text))
            for size, parts in found.items():
                prints, text = map(np.concatenate, zip(*parts))
                first, index = numbered(mixed(prints) + languages[text] if size == 1 else prints)
                lang = batch.column(1).take(pa.array(text[first])) if size == 1 else pa.nulls(len(first), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), size, np.int32)), lang, pa.array(prints[first].view(np.int64)), pa.array(np.bincount(index, minlength=len(first)))],
                    ["size", "lang", "print", "n"])

    return stored(texts.select("text", "lang").mapInArrow(count, "size int, lang string, print long, n long")
                  .groupBy("size", "lang", "print").agg(F.sum("n").alias("n")))


def pointed(texts: DataFrame, filters: dict[int, Filter], bits: int, least: int) -> DataFrame:
    """(size, print, check, n, key, start): frequent runs, and the text and byte where each occurs."""
    shared = texts.sparkSession.sparkContext.broadcast(filters)
    names = ["size", "print", "check", "n", "key", "start"]

    def point(batches):
        for batch in batches:
            keys, found = batch.column(2).to_numpy(), {}
            for size, *run in runs(batch.column(0), language_numbers(batch.column(1)), shared.value, bits):
                found.setdefault(size, []).append(run)
            for size, parts in found.items():
                text, start, prints, checks = map(np.concatenate, zip(*parts))
                first, index = numbered(mixed(prints) + checks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), size, np.int32)), *(pa.array(x[first].view(np.int64)) for x in (prints, checks)),
                     pa.array(np.bincount(index, minlength=len(first))), pa.array(keys[text[first]]), pa.array(start[first])], names)

    return stored(texts.select("text", "lang", "key").mapInArrow(point, "size int, print long, check long, n long, key long, start long")
                  .groupBy("size", "print", "check").agg(F.sum("n").alias("n"), F.min_by("start", "key").alias("start"), F.min("key").alias("key"))
                  .where(F.col("n") >= least))


def phrases(texts: DataFrame, least: int, bits: int) -> DataFrame:
    """(lang, size, phrase, n) of all runs of up to ``LONGEST`` words that occur ``least`` times, with each language's ``total`` of words."""
    filters: dict[int, Filter] = {}
    total = None
    for sizes in ((1,), (2,), tuple(range(3, LONGEST + 1))):
        found = counted(texts, sizes, filters, bits)
        total = total or found.groupBy("lang").agg(F.sum("n").alias("total"))
        for size in sizes:
            filters[size] = Filter(found.where((F.col("size") == size) & (F.col("n") >= least)).select("print"))
    found = pointed(texts, filters, bits, least)

    def read(batches):
        for batch in batches:
            column, languages, wanted = batch.column(0), batch.column(1), batch.column(2)
            sizes, starts, prints, checks = (wanted.flatten().field(k).to_numpy() for k in range(4))
            asked = np.repeat(np.arange(len(batch)), np.asarray(wanted.value_lengths()))
            number = language_numbers(languages)
            for row, data, at in chunks(column, rows=1 << 16):
                own = np.flatnonzero((asked >= row) & (asked < row + len(at) - 1))
                data = LOWER[data]
                start, end, _ = words(data, at, GAPS)
                word, text, size = span_hashes(data, start, end), asked[own], sizes[own].astype(np.int64)
                i = np.searchsorted(start, starts[own] + at[text - row])
                right = i + size <= len(word)
                i, text, size, own = i[right], text[right], size[right], own[right]
                same = ((shortened(mixed(prefix_polynomials(word)(i, i + size) + number[text] + size.astype(np.uint64)), bits).view(np.int64) == prints[own])
                        & (mixed(prefix_polynomials(mixed(word + np.uint64(1)))(i, i + size) + number[text]).view(np.int64) == checks[own]))
                raw = data.tobytes()
                texts_ = [b" ".join(raw[a:b].split()).decode() for a, b in zip(start[i[same]].tolist(), end[i[same] + size[same] - 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [languages.take(pa.array(text[same])), pa.array(texts_, pa.string()), pa.array(prints[own[same]]), pa.array(checks[own[same]])], ["lang", "phrase", "print", "check"])

    # Of equal texts one is read. Copies meet before the shuffle, and a text's pointers are fewer than its runs.
    wanted = found.groupBy("key").agg(F.collect_list(F.struct("size", "start", "print", "check")).alias("wanted"))
    named = (texts.dropDuplicates(["key"]).join(wanted, "key").select("text", "lang", "wanted")
             .mapInArrow(read, "lang string, phrase string, print long, check long"))
    return stored(found.join(named, ["print", "check"]).join(F.broadcast(total), "lang").select("lang", "size", "phrase", "n", "total"))


def collocations(documents: DataFrame, least: int = 30, top: int = 2000, within: int = 80, bits: int = 64) -> DataFrame:
    """The best phrases of two to four words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z), cut into pieces at ``.,;:!?`` and line ends, and those into words
    at spaces and tabs. ``a`` is how often a phrase occurs, at least ``least`` times; ``l`` and
    ``r`` are the counts of its two parts where it holds together worst, ``n`` that of all words of
    the language, and ``score`` is 2,000,000 * a / (l + r), rounded down. A phrase is left out if a
    longer one that contains it has at least ``within`` hundredths of its occurrences. Null texts
    are empty, a null language is ``und``, repeated rows count each time, and columns other than
    ``text`` and ``lang`` are ignored. Fingerprints of fewer ``bits`` collide more often, which costs
    time but changes no count.
    """
    bounded_batches(documents.sparkSession)
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.where("text is not null").select("text", lang.alias("lang"), F.xxhash64("text", lang).alias("key"))
    found = phrases(texts, least, bits)
    several = found.where("size > 1").withColumn("words", F.split("phrase", " "))

    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    known = lambda side, n: found.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = (several.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .select("lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n"), "k",
                    part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
            .join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"])
            .withColumn("score", F.expr("cast(2000000 as decimal(18,0)) * cast(a as decimal(19,0)) div cast(l + r as decimal(20,0))")))
    scored = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.min("a").alias("a"), F.min("n").alias("n")))

    shorter = (several.where("size > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("m"))
               .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("m") + 1)).alias("at"))
               .groupBy("lang", part(F.col("at"), F.col("m")).alias("phrase")).agg(F.max("n").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(shorter, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (F.col("longer").cast("decimal(19,0)") * 100 < F.col("a").cast("decimal(19,0)") * within))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
