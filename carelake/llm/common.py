"""Shared helpers: Arrow batches as flat byte arrays, word hashes and intermediate tables."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from carelake.session import shared_dir

BATCH_BYTES = 4 << 20
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
SHIFTS = (np.uint64(30), np.uint64(27), np.uint64(31))
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All ASCII characters but letters and digits.
NOT_ALNUM = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

KEPT_POWERS = 1 << 20
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def bounded_batches(spark: SparkSession) -> None:
    """Limit what one Arrow batch holds by bytes, so that very long texts fit as well."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back, which cuts the lineage.

    The size of a page is checked from its first row on, not its hundredth. Pages of large binary values
    else grow to many megabytes, and so do the buffers outside the heap that compress and expand them.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.option("parquet.page.size.row.check.min", 1).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tidied(work: Callable) -> Callable:
    """``work`` on Arrow batches, which returns free memory to the system before and after, as Python workers live on."""

    def run(batches):
        release_memory()
        yield from work(batches)
        release_memory()

    return run


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this call.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every output bit depends on all input bits."""
    x = (x ^ (x >> SHIFTS[0])) * MIX[0]
    x = (x ^ (x >> SHIFTS[1])) * MIX[1]
    return x ^ (x >> SHIFTS[2])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a string column, and the offset of each text; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return flat, at - at[0]


def chunks(column: pa.Array, rows: int = 256, size: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of at most ``rows`` texts and about ``size`` bytes.

    Yields the first row, the bytes and the offsets of each run. A longer text is a run of
    its own.
    """
    data, at = text_bytes(column)
    row = 0
    while row < len(column):
        end = min(row + rows, max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1))
        yield row, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def words(data: np.ndarray, at: np.ndarray, gaps: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: a run of bytes other than ``gaps``, by default ASCII white space."""
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return start, end, np.searchsorted(at, start, "right") - 1


def _powers_of(n: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)], dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))


def prefix_polynomials(values: np.ndarray):
    """A function from starts and ends of runs of ``values`` to their polynomial hashes, from one running sum.

    Powers for runs of up to ``KEPT_POWERS`` values are kept in the process, more are dropped after use.
    """
    global _powers
    if len(values) <= KEPT_POWERS and len(_powers[0]) <= KEPT_POWERS:
        _powers = _powers_of(KEPT_POWERS)
    up, down = _powers if len(values) <= KEPT_POWERS else _powers_of(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return lambda start, end: (total[end] - total[start]) * down[start]


def span_sums(data: np.ndarray, seed: int = 0):
    """A function from starts and ends of spans of bytes to their 64-bit hashes, random in the upper bits only."""
    return prefix_polynomials(mixed(np.arange(1, 257, dtype=np.uint64) + np.uint64(1000 * seed))[data])


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each span of bytes, from one running sum over all bytes."""
    return mixed(span_sums(data, seed)(start, end))


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key first occurs, and the number of each key among the different ones."""
    found = pa.array(keys).dictionary_encode()
    index = found.indices.to_numpy()
    first = np.zeros(len(found.dictionary), np.int64)
    first[index[::-1]] = np.arange(len(index))[::-1]
    return first, index
