"""Byte-pair encoding of whole text columns with numpy, and decoding.

Texts are cut into units at white space where no token can cross; each different unit of a
batch is encoded once, and common ones are remembered. Its pieces go, by length, into padded matrices of symbol ids. In each
round every row merges its leftmost pair of least rank, found through a hash table of pairs,
and the matrix closes up by one column; finished rows leave it. The ids equal those of the
tokenizer libraries that read the same vocabulary files.
"""

from __future__ import annotations

import base64
import heapq
import json
import re
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from carelake.llm.common import LOWER, bounded_batches, text_bytes, tokenizer_file

#: Splits a text into the pieces that are encoded separately.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
LAST_LATIN = "\u024f"
NEVER = np.int32(2**31 - 1)
LONGEST_ROW = 256
#: Units and pieces remembered at a time; those used since the last change of generation stay.
REMEMBERED = 200_000
BUCKETS = np.array([*range(2, 17), 20, 24, 32, 48, 64, 128, LONGEST_ROW])
GOLD = np.uint64(0x9E3779B97F4A7C15)

# What the word pattern takes each ASCII character for, and the endings it leaves with an apostrophe.
SPACE, DIGIT, LETTER, OTHER = range(4)
KIND = np.array([SPACE if regex.match(r"\s", chr(b)) else DIGIT if 0x30 <= b <= 0x39 else LETTER if chr(b).isalpha() or b >= 0x80 else OTHER for b in range(256)], np.uint8)
ENDINGS = [ord(c) for c in "stmd"], [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]
#: Matches bytes of ASCII and of the letters from U+00C0 to U+00FF alone.
WESTERN = re.compile(rb"(?:[\x00-\x7f]|\xc3[^\x97\xb7])*").fullmatch

# Bytes that end or begin a character which is certainly no white space.
PLAIN = np.zeros(256, bool)
PLAIN[0x21:0x7F] = True
LEAD = PLAIN.copy()
LEAD[0xC3:0xE1] = LEAD[0xE4:0xF5] = True


class PairTable:
    """Open-addressed hash table from a pair of symbol ids to its rank and merged symbol."""

    def __init__(self, left, right, rank, merged):
        keys = (np.asarray(left, np.uint64) << np.uint64(32)) | np.asarray(right, np.uint64)
        self.bits = int(4 * len(keys) + 16).bit_length()
        self.keys = np.full(1 << self.bits, ~np.uint64(0))
        self.rank = np.full(1 << self.bits, NEVER, np.int32)
        self.merged = np.zeros(1 << self.bits, np.int32)
        slot, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = self.keys[slot[todo]] == ~np.uint64(0)
            _, one = np.unique(slot[todo[free]], return_index=True)
            put = todo[free][one]
            self.keys[slot[put]], self.rank[slot[put]], self.merged[slot[put]] = keys[put], np.asarray(rank)[put], np.asarray(merged)[put]
            todo = todo[~np.isin(todo, put, assume_unique=True)]
            slot[todo] = (slot[todo] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys):
        return ((keys * GOLD) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (``NEVER`` if they do not merge) and merged symbol of each pair; -1 is padding."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | (right.astype(np.int64).astype(np.uint64) & np.uint64(0xFFFFFFFF))
        slot = self._slot(keys)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != ~np.uint64(0)))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            at = slot[open_]
            open_ = open_[(self.keys[at] != keys[open_]) & (self.keys[at] != ~np.uint64(0))]
        hit = self.keys[slot] == keys
        return np.where(hit, self.rank[slot], NEVER), self.merged[slot]


class Remembered:
    """Ids of texts seen lately, in two generations, so that common texts stay when the rest is dropped."""

    def __init__(self):
        self.young: dict[bytes, bytes] = {}
        self.old: dict[bytes, bytes] = {}

    def find(self, texts: list[bytes]) -> list[bytes | None]:
        out = list(map(self.young.get, texts))
        for i, ids in enumerate(out):
            if ids is None:
                ids = self.old.get(texts[i])
                if ids is not None:
                    out[i] = self.young[texts[i]] = ids
        return out

    def add(self, found: dict[bytes, bytes]) -> None:
        self.young |= found
        if len(self.young) > REMEMBERED:
            self.young, self.old = {}, self.young


class Vocabulary:
    """Symbols of single bytes, mergeable pairs, and how a text is cut before merging.

    ``last`` are the symbols of a piece's last byte; ``whole`` holds pieces with an id of
    their own, whatever their pairs.
    """

    def __init__(self, pattern, first, last, pairs, whole, texts):
        self.pattern, self.first, self.last, self.whole, self.texts = regex.compile(pattern), first, last, whole, texts
        self.pairs = PairTable(*pairs)
        self.known, self.merged = Remembered(), Remembered()

    def forget(self) -> None:
        """Drop what was remembered but not seen lately."""
        self.known.old, self.merged.old = {}, {}

    def pieces(self, unit: bytes) -> list[bytes]:
        return [p.encode() for p in self.pattern.findall(unit.decode("utf-8", "replace"))]

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Ids of each piece."""
        out: list = [None] * len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        todo = []
        for i, piece in enumerate(pieces):
            if piece in self.whole:
                out[i] = np.array([self.whole[piece]], np.int32)
            elif size[i] == 1:
                out[i] = self.last[[piece[0]]]
            elif size[i] > LONGEST_ROW:
                out[i] = self._merge_long(piece)
            else:
                todo.append(i)
        todo = np.array(todo, np.int64)
        bucket = np.searchsorted(BUCKETS, size[todo])
        for b in np.unique(bucket):
            rows = todo[bucket == b]
            for k in range(0, len(rows), 1 << 16):
                self._merge_rows(pieces, rows[k:k + (1 << 16)], size, int(BUCKETS[b]), out)
        return out

    def _merge_rows(self, pieces, rows, size, width, out) -> None:
        data = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(-1, width)
        n = size[rows]
        ids = self.first[data]
        ids[np.arange(len(rows)), n - 1] = self.last[data[np.arange(len(rows)), n - 1]]
        ids[np.arange(width) >= n[:, None]] = -1
        rank, into = (x.reshape(len(rows), -1) for x in self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()))
        rank[ids[:, 1:] < 0] = NEVER
        while len(rows):
            at = rank.argmin(axis=1)
            every = np.arange(len(rows))
            done = rank[every, at] == NEVER
            if done.any():
                for i, row in zip(rows[done], ids[done]):
                    out[i] = row[row >= 0]
                go = ~done
                rows, ids, rank, into, at = rows[go], ids[go], rank[go], into[go], at[go]
                every = np.arange(len(rows))
                if not len(rows):
                    return
            ids[every, at] = into[every, at]
            keep = np.ones(ids.shape, bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            keep = np.ones(rank.shape, bool)
            keep[every, at] = False
            rank, into = rank[keep].reshape(len(rows), -1), into[keep].reshape(len(rows), -1)
            for left in (at - 1, at):
                ok = np.flatnonzero((left >= 0) & (left < rank.shape[1]))
                a, b = ids[ok, left[ok]], ids[ok, np.minimum(left[ok] + 1, ids.shape[1] - 1)]
                r, m = self.pairs.find(a, b)
                rank[ok, left[ok]], into[ok, left[ok]] = np.where(b < 0, NEVER, r), m
            if not rank.shape[1]:
                for i, row in zip(rows, ids):
                    out[i] = row[row >= 0]
                return

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with a heap of pairs instead of a matrix row."""
        ids = self.first[np.frombuffer(piece, np.uint8)]
        ids[-1] = self.last[piece[-1]]
        rank, into = self.pairs.find(ids[:-1], ids[1:])
        ids, n = ids.tolist(), len(ids)
        heap = [(r, i, ids[i], ids[i + 1], m) for i, (r, m) in enumerate(zip(rank.tolist(), into.tolist())) if r != NEVER]
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        known: dict = {}
        while heap:
            _, i, a, b, m = heapq.heappop(heap)
            j = after[i] if ids[i] == a else n
            if j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = m, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n:
                    pair = ids[left], ids[right]
                    if pair not in known:
                        r, x = self.pairs.find(np.array(pair[:1]), np.array(pair[1:]))
                        known[pair] = int(r[0]), int(x[0])
                    if known[pair][0] != NEVER:
                        heapq.heappush(heap, (known[pair][0], left, *pair, known[pair][1]))
        return np.array([x for x in ids if x >= 0], np.int32)

    def unit_ids(self, units: list[bytes]) -> list[bytes]:
        """Ids of each unit as bytes. Common units and pieces are remembered from batch to batch."""
        out = self.known.find(units)
        new = [i for i, ids in enumerate(out) if ids is None]
        split = [self.pieces(units[i]) for i in new]
        pieces = list({p for s in split for p in s})
        ids = dict(zip(pieces, self.merged.find(pieces)))
        missing = [p for p in pieces if ids[p] is None]
        found = dict(zip(missing, (x.tobytes() for x in self.merge(missing))))
        ids |= found
        self.merged.add(found)
        found = {units[i]: b"".join([ids[p] for p in s]) for i, s in zip(new, split)}
        self.known.add(found)
        for i in new:
            out[i] = found[units[i]]
        return out

    def units(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes to encode, the offset of each text in them, and where units begin and the last one ends."""
        gap = (data == 0x20) | (data == 0x0A)
        solid = PLAIN[data]
        solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-2] = gap[1:-1] & solid[:-2] & LEAD[data[2:]]
        cut[at] = True
        return data, at, np.flatnonzero(cut)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a string column one after another, and the offset of each text."""
        data, at = text_bytes(column)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        data, at, edge = self.units(data, at)
        units = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edge) - 1, [None, pa.py_buffer(edge.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        own = self.unit_ids(units.dictionary.to_pylist())
        ids, n = np.frombuffer(b"".join(own), np.int32), np.fromiter(map(len, own), np.int64, len(own)) // 4
        index = units.indices.to_numpy()
        return spread(ids, n, index), np.r_[0, np.cumsum(n[index])][np.searchsorted(edge, at)]


class LowerCaseVocabulary(Vocabulary):
    """A vocabulary whose texts are normalised to lower case first.

    Units of ASCII and Western European letters are cut into pieces for all texts at once. Other
    Latin letters are handled one unit at a time; units with other characters, whose classes depend on the library's Unicode
    version, are cut by the library's own rules.
    """

    def __init__(self, path, byte_of, *rest):
        super().__init__(*rest)
        self.library, self.byte_of = Tokenizer.from_file(path), byte_of

    def units(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces in lower case and without white space, and units with rarer characters as they are."""
        _, _, edge = super().units(data, at)
        kind, low = KIND[data], LOWER[data]
        begins = np.ones(len(data), bool)
        begins[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        begins[edge[:-1]] = True
        # An apostrophe by itself takes one of a few endings with it.
        quote = np.flatnonzero((data == 0x27) & begins)
        ahead = np.r_[low, np.zeros(2, np.uint8)].astype(np.int32) if len(quote) else np.zeros(2, np.int32)
        size = np.where(np.isin(ahead[quote + 1], ENDINGS[0]), 1, np.where(np.isin(ahead[quote + 1] << 8 | ahead[quote + 2], ENDINGS[1]), 2, 0))
        whole = (size > 0) & (quote + size < edge[np.searchsorted(edge, quote, "right")])
        after = (quote + size + 1)[whole]
        begins[quote[whole] + 1] = False
        begins[after[after < len(data)]] = True
        keep = kind != SPACE
        other = data >= 0x80
        accent = np.flatnonzero(data[:-1] == 0xC3) + 1
        accent = accent[(data[accent] != 0x97) & (data[accent] != 0xB7)]
        other[accent] = other[accent - 1] = False
        low[accent[data[accent] < 0x9F]] += 32
        wide = np.flatnonzero(np.logical_or.reduceat(other, edge[:-1]))
        if len(wide):
            n = edge[wide + 1] - edge[wide]
            inside = np.repeat(edge[wide] - np.cumsum(n) + n, n) + np.arange(n.sum())
            low[inside], begins[inside], keep[inside] = data[inside], False, True
            begins[edge[wide]] = True
        at = np.r_[0, np.cumsum(keep, dtype=np.int64)][at]
        return low[keep], at, np.r_[np.flatnonzero(begins[keep]), at[-1]]

    def pieces(self, unit: bytes) -> list[bytes]:
        text = unit.decode("utf-8", "replace")
        if max(text) <= LAST_LATIN:
            return [p.encode() for p in self.pattern.findall(text.lower())]
        found = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(text))
        return [bytes(map(self.byte_of.__getitem__, p)) for p, _ in found]

    def unit_ids(self, units: list[bytes]) -> list[bytes]:
        out = self.merged.find(units)
        new = [i for i, ids in enumerate(out) if ids is None]
        cut = [i for i in new if units[i].isascii() or WESTERN(units[i])]
        found = [x.tobytes() for x in self.merge([units[i] for i in cut])]
        self.merged.add({units[i]: ids for i, ids in zip(cut, found)})
        for i, ids in zip(cut, found):
            out[i] = ids
        rest = [i for i in new if out[i] is None]
        for i, ids in zip(rest, super().unit_ids([units[i] for i in rest])):
            out[i] = ids
        return out


def spread(values: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that ``index`` names, one after another."""
    n = sizes[index]
    end = np.cumsum(n)
    shift = ((np.cumsum(sizes) - sizes)[index] - (end - n)).astype(np.int32)
    at = np.repeat(shift, n)
    at += np.arange(len(at), dtype=np.int32)
    return values[at]


@cache
def ranked_bytes(path: str, pattern: str = BYTE_PATTERN) -> Vocabulary:
    """Vocabulary of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    pairs = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
    left, right, rank = np.array(pairs, np.int64).T
    single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    return Vocabulary(pattern, single, single, (left, right, rank, rank), ranks, {r: t for t, r in ranks.items()})


@cache
def word_ends(path: str) -> Vocabulary:
    """Vocabulary of a JSON file whose tokens mark word ends; texts are lower-cased first."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    vocabulary, end = model["vocab"], model["end_of_word_suffix"]
    # Bytes that print stand for themselves, the others for characters from 256 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    names = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in shown)}
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, merged = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges], np.int64).T
    first = np.array([vocabulary[names[b]] for b in range(256)], np.int32)
    last = np.array([vocabulary[names[b] + end] for b in range(256)], np.int32)
    return LowerCaseVocabulary(path, {c: b for b, c in names.items()}, WORD_PATTERN, first, last, (left, right, np.arange(len(merges)), merged), {}, None)


def token_digests(documents: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Encode every text, decode the ids again, and return counts and digests of both.

    Per document: ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256``. A null text is empty. Only ``doc_id`` and
    ``text`` are read; repeated rows stay. The vocabulary file must be readable on every
    executor.
    """
    bounded_batches(documents.sparkSession)
    path = vocabulary_file or tokenizer_file("byte_bpe_50k.tiktoken")

    def digest(batches):
        vocabulary = ranked_bytes(path)
        for batch in batches:
            ids, at = vocabulary.encode(batch.column(1))
            own = [ids[a:b] for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(at)), pa.array([sha256(x.astype("<u4").tobytes()).hexdigest() for x in own], pa.string()),
                 pa.array([sha256(decoded(vocabulary, x)).hexdigest() for x in own], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def decoded(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    return b"".join([vocabulary.texts[i] for i in ids.tolist()])
