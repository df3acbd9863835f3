"""Pack tokenised documents into as few training sequences as possible.

Packing is a tree of best-fit rounds. A leaf is a window of documents inside one task: its
pieces are packed largest first into the fullest sequence with room. Nearly full sequences
are final. The others become items themselves and meet those of other leaves in the next
round, where the bar for "nearly full" is lower, until one group is left.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.byte_bpe import word_ends
from carelake.llm.common import bounded_batches, stored, tidied, tokenizer_file

#: A leaf is packed when it has so many pieces or token ids.
LEAF_PIECES, LEAF_IDS = 1 << 16, 1 << 24
BATCH_PIECES = 1000
GROUP_BINS = 50_000
SLACK = 128


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack ``sizes``, largest first, each into the fullest bin that has room.

    Returns the bin and the offset of each item, and how full each bin is.
    """
    bins, offsets, fill = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has room for exactly r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = b, capacity - room
        fill[b] += size
        if room > size:
            with_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins, offsets, np.array(fill, np.int64)


def packed_leaves(documents: DataFrame, path: str, capacity: int, separator: int) -> DataFrame:
    """Pieces of all documents, packed within each task. ``bin`` is unique in the table."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "bin", "offset", "fill"]

    def leaf(rows: list[pa.RecordBatch], number: int) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(rows).combine_chunks()
        bins, offsets, fill = best_fit(table.column("length").to_numpy(), capacity)
        unique = (((TaskContext.get().partitionId() << 20) + number) << 20) + bins
        for name, values in (("bin", unique), ("offset", offsets), ("fill", fill[bins])):
            table = table.append_column(name, pa.array(values))
        return table.to_batches(BATCH_PIECES)

    def pack(batches):
        vocabulary, held, pieces, size, number = word_ends(path), [], 0, 0, 0
        for batch in batches:
            ids, at = vocabulary.encode(batch.column(1))
            doc, piece, start, length, crc, parts = [], [], [], [], [], []
            for row, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist())):
                own = np.append(ids[a:b], separator).astype("<u4")
                for k in range(0, len(own), capacity):
                    part = own[k:k + capacity]
                    doc.append(row)
                    piece.append(k // capacity)
                    start.append(k)
                    length.append(len(part))
                    crc.append(zlib.crc32(part.tobytes()))
                    parts.append(part)
            if doc:
                tokens = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(length)], pa.int32()), pa.array(np.concatenate(parts).view(np.int32)))
                held.append(pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc)), tokens], names[:6]))
                pieces, size = pieces + len(doc), size + sum(length)
            if pieces >= LEAF_PIECES or size >= LEAF_IDS:
                yield from leaf(held, number)
                held, pieces, size, number = [], 0, 0, number + 1
        if held:
            yield from leaf(held, number)
        vocabulary.forget()

    return stored(documents.select("doc_id", "text").mapInArrow(
        tidied(pack), "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, bin long, offset long, fill long"))


def packed(documents: DataFrame, capacity: int = 2048, separator: int = 0, vocabulary_file: str | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    A document is its token ids and then ``separator``; only documents longer than
    ``capacity`` are cut. Returns ``doc_id``, ``piece``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, ``ids``, ``sequence_id`` and ``offset``. The ``ids`` of a
    sequence's pieces, by ``offset``, are the sequence. A null or empty text is the separator alone. Repeated rows are packed as often as they occur; other columns than
    ``doc_id`` and ``text`` are ignored.
    """
    bounded_batches(documents.sparkSession)
    pieces = packed_leaves(documents, vocabulary_file or tokenizer_file("word_bpe_49k.json"), capacity, separator)

    def merge(bins):
        own, offset, fill = best_fit(bins["fill"].to_numpy(), capacity)
        first = bins["bin"].groupby(own).transform("min")
        return bins.assign(root=first, shift=offset, fill=fill[own])[["bin", "root", "shift", "fill"]]

    slack = capacity // SLACK
    waiting = pieces.where(F.col("fill") < capacity - slack).select("bin", "fill").distinct()
    places = None
    while True:
        waiting = stored(waiting)
        groups = -(-waiting.count() // GROUP_BINS)
        if not groups:
            break
        round_ = stored(waiting.groupBy(F.pmod(F.xxhash64("bin"), F.lit(groups)).alias("group")).applyInPandas(merge, "bin long, root long, shift long, fill long"))
        moved = round_.select(F.col("bin").alias("root"), F.col("root").alias("next"), F.col("shift").alias("more"))
        places = round_.select("bin", "root", "shift") if places is None else stored(
            places.join(moved, "root", "left").select("bin", F.coalesce("next", "root").alias("root"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")))
        slack = min(capacity // 2, slack * 4)
        if groups == 1:
            break
        waiting = round_.where(F.col("fill") < capacity - slack).select(F.col("root").alias("bin"), "fill").distinct()
    if places is not None:
        pieces = pieces.join(places, "bin", "left")
        pieces = pieces.withColumns({"bin": F.coalesce("root", "bin"), "offset": F.col("offset") + F.coalesce("shift", F.lit(0))})
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", F.col("bin").alias("sequence_id"), "offset")
