"""Find passages of test items in training texts with an FM-index per shard of texts.

Each task indexes its texts, some ten thousand words at a time, and the indexes are kept as a
table. Test items are cut into windows of a few words; blocks of them are searched in every
shard, all windows of a block at once. The words that windows cover merge into spans to remove.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import LOWER, NOT_ALNUM, bounded_batches, chunks, span_hashes, stored, words
from carelake.llm.fm_index import FmIndex

#: A shard ends with the text that takes it over so many words. Its index then has about 400 kB, which
#: the Java heap still holds like any small object.
SHARD_WORDS = 1 << 16
#: Characters of test items in a block, which bounds what is sent to every shard at once.
BLOCK_CHARS = 1 << 22


def word_hashes(column: pa.Array):
    """Yield the hashes of the words of a run of texts, and how many each text has."""
    for _, data, at in chunks(column, rows=1 << 16):
        data = LOWER[data]
        start, end, text = words(data, at, NOT_ALNUM)
        yield span_hashes(data, start, end), np.bincount(text, minlength=len(at) - 1)


def indexed(documents: DataFrame) -> DataFrame:
    """One row per shard: its FM-index, the hashes of its different words, and its documents in order."""
    names = ["shard", "index", "alphabet", "doc_ids", "sizes"]

    def shard(number: int, hashes: list, sizes: list, ids: list) -> pa.RecordBatch:
        size, word = np.concatenate(sizes), np.concatenate(hashes)
        alphabet, symbol = np.unique(word, return_inverse=True)
        # Every text ends with a symbol of its own, so no passage reaches across texts.
        text = np.insert(symbol + len(size), np.cumsum(size), np.arange(len(size)))
        row = [(TaskContext.get().partitionId() << 32) + number, pickle.dumps(FmIndex(text)), alphabet.tobytes(), pa.concat_arrays(ids).to_pylist(), size.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.binary()))], names)

    def build(batches):
        hashes, sizes, ids, n, number = [], [], [], 0, 0
        for batch in batches:
            row = 0
            for word, size in word_hashes(batch.column(1)):
                hashes.append(word)
                sizes.append(size)
                ids.append(batch.column(0).slice(row, len(size)).cast(pa.int64()))
                row, n = row + len(size), n + len(word)
                if n >= SHARD_WORDS:
                    yield shard(number, hashes, sizes, ids)
                    hashes, sizes, ids, n, number = [], [], [], 0, number + 1
        if ids:
            yield shard(number, hashes, sizes, ids)

    return stored(documents.select("doc_id", "text").mapInArrow(build, "shard long, index binary, alphabet binary, doc_ids array<long>, sizes binary"))


def windows(items: DataFrame, width: int) -> DataFrame:
    """Blocks of the different windows of all items, with the items that hold each."""
    def block(table: pa.Table) -> pa.Table:
        names, item = np.unique(table.column("item_id").fill_null("").to_numpy(), return_inverse=True)
        found = list(word_hashes(table.column("text").combine_chunks()))
        word, size = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        first = np.cumsum(size) - size
        n = np.where(size > 0, np.maximum(size - width + 1, 1), 0)
        of = np.repeat(np.arange(len(size)), n)
        start = first[of] + np.arange(len(of)) - (np.cumsum(n) - n)[of]
        length = np.minimum(size[of], width)
        # Aligned to the right, after zeros.
        place = start[:, None] + np.arange(width) - (width - length)[:, None]
        phrases = np.where(np.arange(width) >= (width - length)[:, None], np.r_[word, np.uint64(0)][np.maximum(place, 0)], np.uint64(0))
        phrases, at, window = np.unique(np.c_[length.astype(np.uint64), phrases], axis=0, return_index=True, return_inverse=True)
        held = np.unique(np.c_[window.ravel(), item[of]], axis=0)
        packed = pickle.dumps((phrases[:, 1:], length[at], held[:, 0], held[:, 1], names.astype(str)))
        return pa.table({"windows": pa.array([packed], pa.binary())})

    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    # An empty item makes sure that there is a block.
    some = items.select(F.col("item_id").cast("string").alias("item_id"), "text").union(items.sparkSession.createDataFrame([(None, None)], "item_id string, text string"))
    return some.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks))).applyInArrow(block, "windows binary")


def searched(shards: DataFrame, blocks: DataFrame) -> DataFrame:
    """For each shard and block: a bit per symbol that a window covers, and the items found in each document."""
    names = ["shard", "doc_ids", "sizes", "hits", "doc", "item"]

    def search(batches):
        for batch in batches:
            for k in range(len(batch)):
                index, alphabet, sizes, packed = (batch.column(c)[k].as_py() for c in ("index", "alphabet", "sizes", "windows"))
                index, alphabet, sizes = pickle.loads(index), np.frombuffer(alphabet, np.uint64), np.frombuffer(sizes, np.int64)
                phrases, length, holds, items, names_ = pickle.loads(packed)
                at = np.searchsorted(alphabet, phrases)
                known = np.r_[alphabet, np.uint64(0)][at] == phrases if len(alphabet) else np.zeros(phrases.shape, bool)
                low, high = index.search(np.where(known & (at < len(alphabet)), at + len(sizes), -1), length)
                n = high - low
                window = np.repeat(np.arange(len(n)), n)
                place = index.locate(low[window] + np.arange(len(window)) - (np.cumsum(n) - n)[window])
                edge = np.bincount(place, minlength=index.size + 1) - np.bincount(place + length[window], minlength=index.size + 1)
                doc = np.searchsorted(np.cumsum(sizes + 1), place, "right")
                # Each window once per document, then all items that hold it.
                doc, window = np.divmod(np.unique(doc * len(n) + window), max(1, len(n)))
                first, last = np.searchsorted(holds, window), np.searchsorted(holds, window, "right")
                m = last - first
                item = items[np.repeat(first - np.cumsum(m) + m, m) + np.arange(m.sum())]
                doc, item = np.divmod(np.unique(np.repeat(doc, m) * len(names_) + item), len(names_))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("shard").slice(k, 1), batch.column("doc_ids").slice(k, 1), batch.column("sizes").slice(k, 1),
                     pa.array([np.packbits(np.cumsum(edge)[:-1] > 0).tobytes()], pa.binary()),
                     pa.array([doc], pa.list_(pa.int64())), pa.array([names_[item].tolist()], pa.list_(pa.string()))], names)

    return shards.crossJoin(blocks).mapInArrow(search, "shard long, doc_ids array<long>, sizes binary, hits binary, doc array<long>, item array<string>")


def merged(table: pa.Table) -> pa.Table:
    """The documents of one shard, with what all blocks found in them."""
    ids, sizes = table.column("doc_ids")[0].values, np.frombuffer(table.column("sizes")[0].as_py(), np.int64)
    last = np.cumsum(sizes + 1)
    hits = np.bitwise_or.reduce([np.frombuffer(h.as_py(), np.uint8) for h in table.column("hits")])
    hit = np.unpackbits(hits)[:last[-1]].astype(np.int8)
    edge = np.diff(np.r_[0, hit, 0])
    start, end = np.flatnonzero(edge > 0), np.flatnonzero(edge < 0)
    doc = np.searchsorted(last, start, "right")
    first = last - sizes - 1
    spans = pa.StructArray.from_arrays([pa.array(start - first[doc]), pa.array(end - first[doc])], ["start", "end"])
    found = sorted(zip(*(table.column(c).combine_chunks().flatten().to_pylist() for c in ("doc", "item"))))
    found = [f for f in found if f[1]]
    offsets = lambda docs: pa.array(np.searchsorted(docs, np.arange(len(sizes) + 1)), pa.int32())
    return pa.table({"doc_id": ids, "n_words": pa.array(sizes), "n_hit": pa.array(np.bincount(doc, end - start, len(sizes)).astype(np.int64)),
                     "spans": pa.ListArray.from_arrays(offsets(doc), spans),
                     "items": pa.ListArray.from_arrays(offsets(np.array([d for d, _ in found], np.int64)), pa.array([i for _, i in found], pa.string()))})


def contamination(documents: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items``.

    Texts are lower-cased (A-Z), and words are runs of ASCII letters, digits and other characters
    beyond ASCII. A window is ``width`` words in a row of an item, or all words of a shorter item.
    ``spans`` are the runs of words (numbered from 0, end exclusive) that windows cover, ``n_hit`` is
    how many words they hold, and ``items`` are the ids of the items whose windows occur, as sorted
    strings. A null text has no words; repeated documents keep a row each, and items of one id count
    as one. An item without an id marks words but is not listed. Other columns are ignored.
    """
    bounded_batches(documents.sparkSession)
    return (searched(indexed(documents), windows(items, width)).groupBy("shard")
            .applyInArrow(merged, "doc_id long, n_words long, n_hit long, spans array<struct<start:long,end:long>>, items array<string>"))
