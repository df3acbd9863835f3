"""Draw documents that resemble a target corpus, by importance weights of hashed n-grams.

Words and runs of two and three words fall into a fixed number of buckets. How much more common
a bucket is in the target than in the documents is its gain, and a document weighs the sum of its
features' gains. Gumbel noise, fixed by the document's id, turns "the highest scores" into a
weighted draw without replacement. The cutoff is found by counting: the range of scores is cut
again and again until as many documents as wanted lie above.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import BATCH_BYTES, LOWER, NOT_ALNUM, bounded_batches, chunks, numbered, span_hashes, stored, words

BUCKETS = 10_000
LONGEST = 3
#: Texts with fewer words are weighed but never drawn.
LEAST_WORDS = 20
#: Bounds counted in one job; each job narrows the range to one of the parts between them.
PROBES = 63
#: Words up to this many bytes are appended to a checksum by one table lookup per byte of the checksum.
STEP = 64


def _append_tables() -> np.ndarray:
    """``[n, k, b]``: what byte ``k`` of a CRC-32 with value ``b`` becomes when ``n`` more zero bytes follow."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, np.uint32(0xEDB88320) ^ (byte >> 1), byte >> 1).astype(np.uint32)
    tables = [np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(STEP):
        tables.append(byte[tables[-1] & 255] ^ (tables[-1] >> 8))
    return np.stack(tables)


APPEND = _append_tables()


def joined_crc(left: np.ndarray, right: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings one after the other, from those of each and the ``size`` of the right one."""
    size = size.copy()
    while True:
        n = np.minimum(size, STEP)
        left = APPEND[n, 0, left & 255] ^ APPEND[n, 1, left >> 8 & 255] ^ APPEND[n, 2, left >> 16 & 255] ^ APPEND[n, 3, left >> 24]
        size -= n
        if not size.any():
            return left ^ right


def features(column: pa.Array):
    """Yield the first row, the number of words of each text, and the text and bucket of every feature."""
    for row, data, at in chunks(column, rows=1 << 16, size=BATCH_BYTES):
        data = LOWER[data]
        start, end, text = words(data, at, NOT_ALNUM)
        first, index = numbered(span_hashes(data, start, end))
        raw = data.tobytes()
        different = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
        alone, after = (np.array([zlib.crc32(w, seed) for w in different], np.uint32)[index] for seed in (0, zlib.crc32(b" ")))
        # A word after a space, whose checksum is then that of the space and the word.
        size, crc, texts, buckets = end - start + 1, alone, [text], [alone % BUCKETS]
        for k in range(1, LONGEST):
            n = max(0, len(text) - k)
            crc = joined_crc(crc[:n], after[k:], size[k:])
            same = text[:n] == text[k:]
            texts.append(text[:n][same])
            buckets.append(crc[same] % BUCKETS)
        yield row, np.bincount(text, minlength=len(at) - 1), np.concatenate(texts), np.concatenate(buckets)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, _, buckets in features(batch.column(0)):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    found = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket] = row.n
    return found


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more common each bucket is in the target, one count added to each."""
    s, t = documents.astype(np.float64), target.astype(np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))))


def weighed(documents: DataFrame, gain: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of each document."""
    shared = documents.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches):
        for batch in batches:
            for row, n_words, text, buckets in features(batch.column(1)):
                n = len(n_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, n), pa.array(n_words), pa.array(np.bincount(text, minlength=n)),
                     pa.array(np.bincount(text, shared.value[buckets], n).astype(np.int64))], ["doc_id", "n_words", "n_features", "weight"])

    return documents.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on the seed and the document's id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0)))


def cutoff(rows: DataFrame, column: str, wanted: int) -> tuple[int, int]:
    """The greatest value that at least ``wanted`` rows reach in ``column``, and how many rows lie above it."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0  # rows beyond ``high``
    while low < high:
        probes = sorted({low + 1 + (high - low - 1) * k // PROBES for k in range(PROBES + 1)})
        counts = rows.agg(*(F.count_if(F.col(column) >= p) for p in probes)).first()
        reached = sum(n >= wanted for n in counts)
        if reached < len(probes):
            high, above = probes[reached] - 1, counts[reached]
        if reached:
            low = probes[reached - 1]
    return low, above


def highest(rows: DataFrame, columns: list[str], wanted: int) -> DataFrame:
    """The ``wanted`` rows with the greatest ``columns``, compared in that order; no two rows have all of them equal."""
    chosen, tied = None, F.lit(True)
    for column in columns:
        value, above = cutoff(rows.where(tied), column, wanted)
        better = tied & (F.col(column) > value)
        chosen = better if chosen is None else chosen | better
        tied, wanted = tied & (F.col(column) == value), wanted - above
        if rows.where(tied).count() == wanted:
            break
    return rows.where(chosen | tied)


def ranks(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(row, rank): places of ``rows`` by descending ``columns``, from 1. Each task sorts one range of them."""
    order = [F.desc(c) for c in columns]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select("row", F.monotonically_increasing_id().alias("place")))
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    offsets = rows.sparkSession.createDataFrame([(r.part, n) for r, n in zip(sizes, before)], "part long, before long")
    return placed.join(F.broadcast(offsets), part == F.col("part")).select("row", (F.col("before") + within + 1).alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and its ``rank`` in the draw, null if not drawn.

    Texts are lower-cased (A-Z), and words are runs of ASCII letters, digits and other characters
    beyond ASCII. Of the documents with at least ``LEAST_WORDS`` words, ``percent`` hundredths
    (rounded down) are drawn: those with the highest scores, ties to the smaller ``doc_id``. A null
    text has no words. Repeated rows are drawn one by one, a null id comes last among ties, and
    columns other than ``doc_id`` and ``text`` are ignored. An empty target gives every bucket the
    gain of what the documents lack.
    """
    bounded_batches(documents.sparkSession)
    gain = gains(bucket_counts(documents), bucket_counts(target))
    rows = stored(weighed(documents, gain).withColumns({
        "score": F.col("weight") + noise(F.col("doc_id"), seed), "row": F.monotonically_increasing_id(),
        # Smaller ids and earlier rows rank higher.
        "by_id": F.coalesce(F.bitwise_not("doc_id"), F.lit(-(1 << 63))), "by_row": F.bitwise_not(F.monotonically_increasing_id())}))
    able = rows.where(F.col("n_words") >= LEAST_WORDS)
    wanted = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    order = ["score", "by_id", "by_row"]
    return rows.join(ranks(highest(able, order, wanted), order), "row", "left").select(*columns, "rank")
