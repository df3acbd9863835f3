"""Score texts for toxicity with subword embeddings and a linear softmax.

A word's vector is the mean of the vectors of its character n-grams, so that a misspelt or
unseen word still shares most of them. A passage of a few words is the mean of its words, and
a softmax over it gives the probability that the passage is toxic; a text scores as its worst
passage. Vectors and softmax are trained together on a bounded sample of labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import LOWER, bounded_batches, chunks, span_hashes, stored, tidied, words

#: Most labelled texts of each class that the model is fitted on.
SAMPLE = {1: 1500, 0: 3000}
GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18
SIZE = 4
PASSAGE = 12
#: Words whose n-grams are looked up at a time, words of texts that are summed up at a time, and texts whose words are counted at a time.
BLOCK_WORDS, BLOCK_SUMS, BLOCK_TEXTS = 1 << 14, 1 << 16, 256
PRIOR = 10
ROUNDS, STEPS, RATE, DECAY = 10, 10, 4.0, 1e-4
THRESHOLD = 0.3

# Lower case, and punctuation as white space.
LETTERS = LOWER.copy()
LETTERS[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different words of a column as n-gram buckets, and the words of each passage.

    Returns the buckets word by word, how many each word has, the words in order, where each
    passage begins and the text of each word. Passages overlap by half.
    """
    grams, counts, order, owner = ([np.zeros(0, np.int32)] for _ in range(4))
    # Hashes of the words so far in order, and the number of each.
    known, number = np.zeros(0, np.uint64), np.zeros(0, np.int32)
    for row, data, at in chunks(column, rows=4096):
        data = LETTERS[data]
        start, end, text = words(data, at)
        key, first, index = np.unique(span_hashes(data, start, end), return_index=True, return_inverse=True)
        place = np.searchsorted(known, key)
        new = np.searchsorted(known, key, "right") == place
        own = np.zeros(len(key), np.int32)
        own[~new], own[new] = number[place[~new]], len(known) + np.arange(new.sum())
        order.append(own[index])
        owner.append((text + row).astype(np.int32))
        known, number = np.insert(known, place[new], key[new]), np.insert(number, place[new], own[new])
        start, end = start[first[new]], end[first[new]]
        n = end - start
        # Each new word once, between boundary marks.
        edge = np.r_[0, np.cumsum(n + 2)]
        line = np.full(edge[-1], 0x20, np.uint8)
        inner = np.arange(n.sum()) + np.repeat(1 + 2 * np.arange(len(n)), n)
        line[inner] = data[np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)]
        word = np.repeat(np.arange(len(n)), n + 2)
        own = [(span_hashes(line, edge[:-1], edge[1:], 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)]
        holders = [np.arange(len(n), dtype=np.int32)]
        for g in GRAMS:
            a = np.flatnonzero(word[:len(line) - g + 1] == word[g - 1:]) if len(line) >= g else np.zeros(0, np.int64)
            a = a[n[word[a]] + 2 > g]
            own.append((span_hashes(line, a, a + g, 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
            holders.append(word[a].astype(np.int32))
        holders = np.concatenate(holders)
        grams.append(np.concatenate(own)[np.argsort(holders, kind="stable")])
        counts.append(np.bincount(holders, minlength=len(n)).astype(np.int32))
    order, owner = np.concatenate(order), np.concatenate(owner)
    size = np.bincount(owner, minlength=len(column))
    n = np.where(size > 0, np.maximum(-(-size // (PASSAGE // 2)) - 1, 1), 0)
    begin = np.repeat(np.cumsum(size) - size - PASSAGE // 2 * (np.cumsum(n) - n), n) + PASSAGE // 2 * np.arange(n.sum())
    return np.concatenate(grams), np.concatenate(counts), order, begin, owner


def passage_means(values: np.ndarray, order: np.ndarray, begin: np.ndarray, owner: np.ndarray) -> np.ndarray:
    end = np.minimum(begin + PASSAGE, np.searchsorted(owner, owner[begin], "right"))
    total = np.zeros(len(order) + 1)
    for k in range(0, len(order), BLOCK_SUMS):
        np.cumsum(np.r_[total[k], values[order[k:k + BLOCK_SUMS]]], out=total[k:k + BLOCK_SUMS + 1])
    return (total[end] - total[begin]) / (end - begin)


def word_blocks(grams: np.ndarray, counts: np.ndarray):
    """Yield runs of words as a slice, with their n-grams, so that no array over all n-grams is made."""
    edge = np.r_[0, np.cumsum(counts)]
    for k in range(0, len(counts), BLOCK_WORDS):
        block = slice(k, min(k + BLOCK_WORDS, len(counts)))
        yield block, grams[edge[block.start]:edge[block.stop]]


def word_means(weights: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    means = np.zeros(len(counts))
    for block, own in word_blocks(grams, counts):
        n = counts[block]
        means[block] = np.bincount(np.repeat(np.arange(len(n)), n), weights[own], len(n)) / np.maximum(n, 1)
    return means


def fit(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Train on whole texts. Returns each bucket's share of the softmax's log-odds, and its bias.

    The vectors start from how much more often toxic texts hold an n-gram. Each round picks the
    worst passage of every text by the model so far and trains vectors and softmax on them.
    """
    rng = np.random.default_rng(seed)
    grams, counts, order, begin, owner = passages(texts)
    first = np.cumsum(counts) - counts
    # How many texts of each class hold each word, and from that each n-gram.
    texts_with = np.zeros((2, len(counts)))
    for k in range(0, len(texts), BLOCK_TEXTS):
        a, b = np.searchsorted(owner, np.array([k, k + BLOCK_TEXTS], np.int32))
        text, word = np.divmod(np.unique(owner[a:b].astype(np.int64) * len(counts) + order[a:b]), max(1, len(counts)))
        for y in (0, 1):
            texts_with[y] += np.bincount(word[toxic[text] == y], minlength=len(counts))
    n = [max(1, int((toxic == y).sum())) for y in (0, 1)]
    seen = np.zeros((2, 1 << BUCKET_BITS))
    for block, own in word_blocks(grams, counts):
        for y in (0, 1):
            seen[y] += np.bincount(own, np.repeat(texts_with[y, block], counts[block]), 1 << BUCKET_BITS)
    odds = np.log((seen[1] + PRIOR * n[1] / sum(n)) / n[1]) - np.log((seen[0] + PRIOR * n[0] / sum(n)) / n[0])
    vectors = rng.normal(0, 0.01, (1 << BUCKET_BITS, SIZE))
    vectors[:, 0] += odds
    softmax = np.zeros((SIZE, 2))
    softmax[0] = -1, 1
    bias = np.array([1.0, -1.0])
    labels = np.eye(2)[toxic]
    # Both classes weigh the same, however rare toxic texts are.
    weight = np.where(toxic == 1, sum(n) / (2 * n[1]), sum(n) / (2 * n[0]))[:, None]
    for _ in range(ROUNDS):
        score = passage_means(word_means(vectors @ (softmax[:, 1] - softmax[:, 0]), grams, counts), order, begin, owner)
        if not len(score):
            break
        rank = np.lexsort((-score, owner[begin]))
        worst = begin[rank[np.r_[True, np.diff(owner[begin][rank]) > 0]]]
        size = np.minimum(worst + PASSAGE, np.searchsorted(owner, owner[worst], "right")) - worst
        passage = np.repeat(np.arange(len(worst)), size)
        used = order[np.repeat(worst - np.cumsum(size) + size, size) + np.arange(size.sum())]
        m = counts[used]
        at = np.repeat(first[used] - np.cumsum(m) + m, m) + np.arange(m.sum())
        gram, of = grams[at], np.repeat(passage, m)
        share = np.repeat(1 / (m * size[passage]), m)
        buckets, gram = np.unique(gram, return_inverse=True)
        y = labels[owner[worst]]
        for _ in range(STEPS):
            own = vectors[buckets]
            mean = np.stack([np.bincount(of, own[gram, k] * share, len(worst)) for k in range(SIZE)], axis=1)
            z = mean @ softmax + bias
            p = np.exp(z - z.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - y) * weight[owner[worst]] / len(y)
            back = error @ softmax.T
            slope = np.stack([np.bincount(gram, back[of, k] * share, len(buckets)) for k in range(SIZE)], axis=1)
            vectors[buckets] -= RATE * 50 * slope + DECAY * own
            softmax -= RATE * 0.1 * mean.T @ error
            bias -= RATE * error.sum(axis=0)
    return (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def calibrated(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit on four fifths of the texts, and set the bias so that ``THRESHOLD`` parts the others best."""
    own = np.arange(len(toxic)) % 5 > 0
    weights, bias = fit(texts.filter(pa.array(own)), toxic[own])
    rest = scores(texts.filter(pa.array(~own)), weights, bias)
    rest = np.clip(rest, 1e-9, 1 - 1e-9)
    rest, truth = np.log(rest / (1 - rest)), toxic[~own]
    if 0 < truth.sum() < len(truth):
        order = np.argsort(-rest, kind="stable")
        right = np.cumsum(truth[order])
        # Precision counts more than recall, so that a weak model rejects little.
        quality = 1.25 * right / (np.arange(1, len(truth) + 1) + 0.25 * truth.sum())
        best = int(np.argmax(quality))
        cut = (rest[order][best] + rest[order][min(best + 1, len(truth) - 1)]) / 2
        bias += np.log(THRESHOLD / (1 - THRESHOLD)) - cut
    return weights, float(bias)


def scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """Probability that a text's worst passage is toxic; 0 for a text without words."""
    worst = np.full(len(texts), -np.inf)
    for row in range(0, len(texts), 256):
        grams, counts, order, begin, owner = passages(texts.slice(row, 256))
        np.maximum.at(worst, owner[begin] + row, passage_means(word_means(weights, grams, counts), order, begin, owner))
    return np.where(np.isfinite(worst), 1 / (1 + np.exp(-np.clip(worst + bias, -50, 50))), 0)


def held_out(doc_id: str = "doc_id"):
    """Documents never learned from: a fixed quarter, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``labels`` has ``doc_id`` and ``toxic``; a document with several labels is toxic if one
    says so, and null labels are ignored. At most ``SAMPLE`` texts of each class, those with
    the least hash of their id, are learned from. Only texts are inputs of a score. Null texts
    score 0; repeated rows stay; without labels every text gets the same low score.
    """
    bounded_batches(documents.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = None
    for value, most in SAMPLE.items():
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"))

    def train(batches):
        held = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if held is not None and len(held):
            weights, bias = calibrated(held.column(0).combine_chunks(), held.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([bias])], ["weights", "bias"])

    model = sample.orderBy("doc_id", "text").select("text", "toxic").coalesce(1).mapInArrow(tidied(train), "weights binary, bias double").first()
    weights = np.frombuffer(model.weights, np.float32) if model else np.zeros(1 << BUCKET_BITS, np.float32)
    shared = documents.sparkSession.sparkContext.broadcast((weights, model.bias if model else -4.0))

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(1), *shared.value))], ["doc_id", "score"])

    return (documents.select("doc_id", "text").mapInArrow(tidied(score), "doc_id long, score double")
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
