"""Keep texts whose letters and word order are as probable as usual for their language.

Two interpolated modified Kneser-Ney models per language judge a text. One predicts the characters
of its words. The other predicts each common word, or that a rare one follows, from the two words
before it. Spark counts the n-grams of all texts, told apart by 64-bit hashes, and computes the
probability of each. Tasks hold the frequent ones as sorted arrays; the others found in a text are
joined with the table of all. Each language has its own lower and upper bound of perplexity, set
around the middle of its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.common import BATCH_BYTES, bounded_batches, chunks, mixed, numbered, span_hashes, span_sums, stored, tidied, words

LETTER_ORDER, WORD_ORDER = 4, 3
#: Words that are at least this share of their language's are told apart in the model of word order.
COMMON_SHARE = 1e-3
#: Tasks hold the n-grams that are at least this share of all, so at most 4,194,304 of an order. Others are joined.
HELD_SHARE = 2.0**-22
#: Below the unigrams every character, or common word, is as likely.
ANY = 2.0**-12
#: Bounds lie this many spreads (distance from the median to the quartiles) from the median.
#: Tables of words are only a little more predictable than prose; the other side has a longer tail of good texts.
LOWER_SPREADS, UPPER_SPREADS = 3.5, 8.0
LEAST_SPREAD = 0.1
#: As above, for what word order costs beyond the same words in any order, scaled by the root of the text's length.
ORDER_SPREADS, LEAST_ORDER_SPREAD = 8.0, 0.5
REMEMBERED = 1_000_000
NO_GRAMS = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0)
JUNK = np.zeros(256, bool)
JUNK[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


def grams(symbols: np.ndarray, place: np.ndarray, highest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed n-grams that end at each of the ``symbols``, for orders up to ``highest``.

    ``place`` counts the symbols before each one in its word or text. Yields the order, each
    symbol's n-gram, its context, and whether the beginning cuts it short.
    """
    key, context = mixed(symbols), np.zeros(len(symbols), np.uint64)
    for order in range(1, highest + 1):
        if order > 1:
            # What precedes a symbol is the shorter n-gram that ends at the one before.
            context = np.where(place > 0, np.r_[np.uint64(0), key[:-1]], np.uint64(1))
            key = mixed(context + symbols)
        yield order, key.view(np.int64), context.view(np.int64), place < order - 1


def letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each character of the given words, whose end counts as one, its place in its word, and its word."""
    n = end - start + 1
    edge = np.cumsum(n) - n
    line = np.full(int(n.sum()), 0x20, np.uint8)
    word = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(line)) - edge[word]
    inner = place < n[word] - 1
    line[inner] = data[(start[word] + place)[inner]]
    # A character begins at every byte that does not continue another.
    at = np.flatnonzero((line & 0xC0) != 0x80)
    word = word[at]
    size = np.bincount(word, minlength=len(n))
    return span_sums(line, 2)(at, np.r_[at[1:], len(line)]), np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size), word


def in_order(word: np.ndarray, text: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each common word, one number for all rare ones, and each word's place in its text."""
    known = common[np.minimum(np.searchsorted(common, word), len(common) - 1)] == word if len(common) else np.zeros(len(word), bool)
    return np.where(known, word, np.uint64(0)), np.arange(len(word)) - np.searchsorted(text, text)


def distinct(data: np.ndarray, start: np.ndarray, end: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, start and end of each different word, by hash, and which of them each word is."""
    first, index = numbered(word)
    first = first[np.argsort(word[first])]
    place = np.empty(len(first), np.int64)
    place[index[first]] = np.arange(len(first))
    return word[first], start[first], end[first], place[index]


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Array]]:
    """The texts of each language of a batch of ``text`` and ``lang``."""
    languages = batch.column(1).fill_null("").dictionary_encode()
    for number, language in enumerate(languages.dictionary.to_pylist()):
        yield language, batch.column(0).filter(pa.array(languages.indices.to_numpy() == number))


def common_words(texts: DataFrame) -> dict[str, np.ndarray]:
    """Sorted hashes of the common words of each language, at most ``1 / COMMON_SHARE`` of each."""

    def count(batches):
        for batch in batches:
            for language, own in by_language(batch):
                found = [span_hashes(data, *words(data, at)[:2]) for _, data, at in chunks(own, rows=1 << 16, size=BATCH_BYTES)]
                word = np.concatenate(found)
                first, index = numbered(word)
                keys = np.r_[np.int64(0), word[first].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(keys), pa.string()), pa.array(keys, mask=np.arange(len(keys)) == 0),
                                                  pa.array(np.r_[len(word), np.bincount(index, minlength=len(first))])], ["lang", "word", "n"])

    # The row without a word has the number of all words.
    seen = stored(texts.select("text", "lang").mapInArrow(tidied(count), "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    total = seen.where("word is null").select("lang", F.col("n").alias("total"))
    rows = seen.where("word is not null").join(F.broadcast(total), "lang").where(F.col("n") >= COMMON_SHARE * F.col("total"))
    found: dict[str, list[int]] = {}
    for row in rows.select("lang", "word").collect():
        found.setdefault(row.lang, []).append(row.word)
    return {language: np.sort(np.array(own, np.int64).view(np.uint64)) for language, own in found.items()}


def letter_symbols(language: str, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of each different word, their places, and how often the word occurs."""
    start, end, _ = words(data, at)
    _, start, end, index = distinct(data, start, end, span_hashes(data, start, end))
    symbols, place, word = letters(data, start, end)
    return symbols, place, np.bincount(index, minlength=len(start))[word]


def counts(texts: DataFrame, symbols_of: Callable, highest: int) -> DataFrame:
    """(lang, order, key, context, ending, times, n): how often each n-gram occurs in all texts of a language, and its Kneser-Ney count.

    That is the same for n-grams of the highest order and those at a beginning. All others count
    the different n-grams that they end. ``ending`` is the n-gram without its first symbol.
    ``symbols_of`` gives the symbols of some texts, their places and how often each counts.
    """
    names = ["lang", "order", "key", "context", "ending", "short", "times"]

    def count(batches):
        for batch in batches:
            for language, own in by_language(batch):
                found: dict[int, list] = {}
                for _, data, at in chunks(own, rows=1 << 16, size=BATCH_BYTES):
                    symbols, place, often = symbols_of(language, data, at)
                    ending = None
                    for order, key, context, short in grams(symbols, place, highest):
                        first, inverse = numbered(key)
                        found.setdefault(order, []).append(np.stack([
                            key[first], context[first], (key if ending is None else ending)[first], short[first],
                            np.bincount(inverse, often, len(first)).astype(np.int64)]))
                        ending = key
                for order, parts in found.items():
                    rows = np.concatenate(parts, axis=1)
                    first, inverse = numbered(rows[0])
                    n = np.bincount(inverse, rows[4], len(first)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(first), pa.string()), pa.array(np.full(len(first), order)), *(pa.array(rows[k, first]) for k in range(4)), pa.array(n)], names)

    seen = stored(texts.select("text", "lang").mapInArrow(tidied(count), "lang string, order long, key long, context long, ending long, short long, times long")
                  .groupBy("lang", "order", "key").agg(*(F.max(c).alias(c) for c in ("context", "ending", "short")), F.sum("times").alias("times")))
    endings = seen.where("order > 1").groupBy("lang", (F.col("order") - 1).alias("order"), F.col("ending").alias("key")).agg(F.count("*").alias("endings"))
    n = F.when((F.col("order") == highest) | (F.col("short") == 1), F.col("times")).otherwise(F.coalesce("endings", F.lit(1)))
    return seen.join(endings, ["lang", "order", "key"], "left").select("lang", "order", "key", "context", "ending", "times", n.alias("n"))


def probabilities(texts: DataFrame, symbols_of: Callable = letter_symbols, highest: int = LETTER_ORDER) -> list[DataFrame]:
    """Per order, (lang, key, context, times, p, rest, alone) of every n-gram.

    ``p`` is the probability of its last symbol after the others, and ``alone`` after none. It is
    the discounted share of the n-gram in its context, and of what the discounts leave (``rest``)
    the probability by the next lower order. Discounts differ for counts of one, two and more.
    """
    table = stored(counts(texts, symbols_of, highest))
    of = [F.greatest(F.lit(1), F.count_if(F.col("n") == k)) for k in (1, 2, 3, 4)]
    y = of[0] / (of[0] + 2 * of[1])
    discounts = [F.least(F.greatest(k - (k + 1) * y * of[k] / of[k - 1], F.lit(0.1)), F.lit(most)).alias(f"d{k}") for k, most in ((1, 0.9), (2, 1.8), (3, 2.7))]
    found: list[DataFrame] = []
    for order in range(1, highest + 1):
        own = table.where(F.col("order") == order)
        own = own.join(F.broadcast(own.groupBy("lang").agg(*discounts)), "lang").withColumn("discount", F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")))
        contexts = own.groupBy("lang", "context").agg(F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("rest"))
        own = own.join(contexts, ["lang", "context"])
        if found:
            own = own.join(found[-1].select("lang", F.col("key").alias("ending"), F.col("p").alias("lower"), "alone"), ["lang", "ending"])
        p = (F.col("n") - F.col("discount")) / F.col("total") + F.col("rest") * (F.col("lower") if found else F.lit(ANY))
        found.append(stored(own.select("lang", "key", "context", "times", p.alias("p"), "rest", (F.col("alone") if found else p).alias("alone"))))
    return found


def places(keys: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``key`` are among the sorted ``keys``, and where those are."""
    at = np.searchsorted(keys, key)
    held = np.flatnonzero(at < len(keys))
    held = held[keys[at[held]] == key[held]]
    return held, at[held]


class Model:
    """One language's frequent n-grams as sorted arrays of hashes, with their probabilities and what each context leaves to others."""

    def __init__(self, orders: dict[int, tuple[np.ndarray, ...]]):
        self.levels = {}
        self.known = np.zeros(0, np.uint64), np.zeros(0)
        for order, (keys, contexts, p, rest) in orders.items():
            sort = np.argsort(keys)
            contexts, first = np.unique(contexts, return_index=True)
            self.levels[order] = keys[sort], p[sort], contexts, rest[first]

    def costs(self, symbols: np.ndarray, place: np.ndarray, highest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Negative log2 probability of each symbol after those before it, from n-grams up to ``highest``.

        Also each symbol's longest n-gram, and whether the model lacks it.
        """
        found = {order: (key, context) for order, key, context, _ in grams(symbols, place, highest)}
        p, rare = np.ones(len(symbols)), np.zeros(len(symbols), bool)
        todo = np.arange(len(symbols))
        for order in sorted(self.levels, reverse=True):
            keys, shares, contexts, rest = self.levels[order]
            held, at = places(keys, found[order][0][todo])
            p[todo[held]] *= shares[at]
            todo = np.delete(todo, held)
            if order == highest:
                rare[todo] = True
            # What the context leaves goes to the next lower order.
            of, at = places(contexts, found[order][1][todo])
            p[todo[of]] *= rest[at]
        p[todo] *= ANY
        return -np.log2(p), found[highest][0], rare

    def bits(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Negative log2 probability of each word, from the probabilities of its characters."""
        symbols, place, word = letters(data, start, end)
        return np.bincount(word, self.costs(symbols, place, LETTER_ORDER)[0], len(start))

    def known_bits(self, key: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """As ``bits``, for words with sorted hashes ``key``, but NaN for words with n-grams that the model lacks.

        Up to ``REMEMBERED`` words are computed once.
        """
        keys, bits = self.known if len(self.known[0]) < REMEMBERED else (key[:0], np.zeros(0))
        at = np.searchsorted(keys, key)
        new = np.flatnonzero(np.r_[keys, np.uint64(0)][at] != key) if len(keys) else np.arange(len(key))
        if len(new):
            symbols, place, word = letters(data, start[new], end[new])
            cost, _, rare = self.costs(symbols, place, LETTER_ORDER)
            keys, bits = np.insert(keys, at[new], key[new]), np.insert(bits, at[new], np.bincount(word, np.where(rare, np.nan, cost), len(new)))
            self.known = keys, bits
        return bits[np.searchsorted(keys, key)]


def held(levels: dict[int, DataFrame]) -> tuple[dict[str, Model], float]:
    """A model per language of the n-grams that occur often enough, and how often that is. One order is gathered at a time."""
    found: dict[str, dict] = {}
    for order, level in levels.items():
        # Each symbol ends one n-gram of every order, so this is the same for all orders.
        least = HELD_SHARE * (level.agg(F.sum("times")).first()[0] or 0)
        rows = level.where(F.col("times") >= least).select("lang", "key", "context", "p", "rest").toArrow()
        spoken = rows.column(0).combine_chunks().dictionary_encode()
        number, columns = spoken.indices.to_numpy(), [rows.column(k).to_numpy() for k in range(1, 5)]
        for n, language in enumerate(spoken.dictionary.to_pylist()):
            found.setdefault(language, {})[order] = tuple(c[number == n] for c in columns)
    return {language: Model(orders) for language, orders in found.items()}, least


def fitted(texts: DataFrame) -> dict[str, Model]:
    """A model of the characters of words per language."""
    return held(dict(enumerate(probabilities(texts), 1)))[0]


def order_probabilities(texts: DataFrame, common: dict[str, np.ndarray]) -> DataFrame:
    """The longest n-grams of common words, as in ``probabilities``, but ``p`` is relative to the last word's probability in any order."""

    def symbols_of(language, data, at):
        start, end, text = words(data, at)
        return *in_order(span_hashes(data, start, end), text, common.get(language, np.zeros(0, np.uint64))), np.ones(len(start))

    return probabilities(texts, symbols_of, WORD_ORDER)[-1].withColumn("p", F.col("p") / F.col("alone"))


def per_text(values: np.ndarray, text: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(text, values, rows).astype(np.int64)


def measures(data: np.ndarray, at: np.ndarray, start: np.ndarray, end: np.ndarray, text: np.ndarray, word: np.ndarray) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and repeated words of each text.

    Words are given by their start, end, text and hash.
    """
    rows = len(at) - 1
    letters = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    symbols = np.r_[0, np.cumsum(JUNK[data])]

    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    edge[1:] |= data == 0x0A
    edge = np.flatnonzero(edge)
    begin, stop = edge[:-1], edge[1:]
    stop = stop - (data[stop - 1] == 0x0A) if len(stop) else stop
    line_text = np.searchsorted(at, begin, "right") - 1
    filled = np.searchsorted(start, stop) > np.searchsorted(start, begin)
    lines = np.flatnonzero(filled)
    key = mixed(span_hashes(data, begin[lines], stop[lines]) + line_text[lines].astype(np.uint64))
    again = np.ones(len(lines), bool)
    again[numbered(key)[0]] = False

    n = max(0, len(word) - 2)
    same = text[:n] == text[2:2 + n]
    three = mixed(mixed(mixed(word[:n]) + word[1:1 + n]) + word[2:2 + n] + text[:n].astype(np.uint64))[same]
    number = numbered(three)[1]
    repeated = np.zeros(len(word), bool)
    twice = np.flatnonzero(same)[np.bincount(number)[number] > 1]
    for k in range(3):
        repeated[twice + k] = True
    return [np.bincount(text, minlength=rows), per_text(letters[end] - letters[start], text, rows), symbols[at[1:]] - symbols[at[:-1]],
            per_text(again, line_text[lines], rows), per_text(repeated, text, rows)]


def quality(documents: DataFrame) -> DataFrame:
    """Per document: simple measures, whether they fail it, its perplexity per word and the verdict ``kept``.

    Words are runs of characters other than ASCII white space. ``base_failed`` marks texts of
    under 50 words, or where over half of the words are in repeated runs of three. All other
    texts are kept if the perplexity of their words lies within their language's bounds, and
    the order of the words (``order_cost``) is not less probable than ``order_upper`` allows.
    A null text is empty and a null language is a language of its own. Repeated rows stay.
    """
    bounded_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text", "lang")
    common = common_words(texts)
    # Every n-gram of the texts is in these tables, so shorter ones are not needed.
    tables = {LETTER_ORDER: probabilities(texts)[-1], WORD_ORDER: order_probabilities(texts, common)}
    (spellings, least), (orders, least_order) = (held({order: table}) for order, table in tables.items())
    shared = documents.sparkSession.sparkContext.broadcast((spellings, orders, common))
    names = ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "bits", "order_bits", "rare"]

    def measure(batches):
        for batch in batches:
            spelling, order, often = shared.value
            none = Model({LETTER_ORDER: NO_GRAMS}), Model({WORD_ORDER: NO_GRAMS})
            languages = batch.column(2).fill_null("").to_numpy(zero_copy_only=False)
            for row, data, at in chunks(batch.column(1), rows=4096):
                own = batch.slice(row, len(at) - 1)
                start, end, text = words(data, at)
                word = span_hashes(data, start, end)
                bits, order_bits = np.zeros(len(own)), np.zeros(len(own))
                spoken = languages[row:row + len(own)]
                rare_text, rare_key = [text[:0]], [np.zeros(0, np.int64)]
                for language in set(spoken):
                    of = np.flatnonzero((spoken == language)[text])
                    if len(of):
                        key, first, last, index = distinct(data, start[of], end[of], word[of])
                        letter_model, order_model = spelling.get(language, none[0]), order.get(language, none[1])
                        cost = letter_model.known_bits(key, data, first, last)[index]
                        bits += np.bincount(text[of], np.nan_to_num(cost), len(own))
                        # Words with rare n-grams are taken apart at each place.
                        odd = of[np.isnan(cost)]
                        symbols, place, at_word = letters(data, start[odd], end[odd])
                        line = in_order(word[of], text[of], often.get(language, word[:0]))
                        for total, of_text, (cost, key, rare) in ((bits, text[odd][at_word], letter_model.costs(symbols, place, LETTER_ORDER)),
                                                                  (order_bits, text[of], order_model.costs(*line, WORD_ORDER))):
                            total += np.bincount(of_text, np.where(rare, 0, cost), len(own))
                            rare_text.append(of_text[rare])
                            rare_key.append(key[rare])
                rare_text, rare_key = np.concatenate(rare_text), np.concatenate(rare_key)
                rare = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(rare_text, minlength=len(own)))], pa.int32()), pa.array(rare_key[np.argsort(rare_text, kind="stable")]))
                yield pa.RecordBatch.from_arrays([own.column(0), pa.array(spoken, pa.string()), *(pa.array(m) for m in measures(data, at, start, end, text, word)),
                                                  pa.array(bits), pa.array(order_bits), rare], names)

    found = stored(texts.mapInArrow(tidied(measure), "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                                             "bits double, order_bits double, rare array<long>")
                   .withColumn("row", F.monotonically_increasing_id())
                   .withColumn("base_failed", (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)))
    # Hashes of both models differ, so one join finds the rare n-grams of both.
    costs = (tables[LETTER_ORDER].where(F.col("times") < least).select("lang", "key", (-F.log2("p")).alias("b"), F.lit(0.0).alias("o"))
             .unionByName(tables[WORD_ORDER].where(F.col("times") < least_order).select("lang", "key", F.lit(0.0).alias("b"), (-F.log2("p")).alias("o"))))
    rest = found.select("row", "lang", F.explode("rare").alias("key")).join(costs, ["lang", "key"]).groupBy("row").agg(F.sum("b").alias("b"), F.sum("o").alias("o"))
    found = stored(found.drop("rare").join(rest, "row", "left").withColumns({
        "bits": F.try_divide(F.col("bits") + F.coalesce("b", F.lit(0.0)), "n_words"), "order_bits": F.col("order_bits") + F.coalesce("o", F.lit(0.0))}))
    sound = found.where("not base_failed")
    usual = sound.groupBy("lang").agg(F.percentile_approx(F.col("order_bits") / F.col("n_words"), 0.5, 10_000).alias("usual"))
    order_cost = F.try_divide(F.col("order_bits") - F.col("usual") * F.col("n_words"), F.sqrt("n_words"))
    quartile = (sound.join(F.broadcast(usual), "lang").groupBy("lang", "usual")
                .agg(F.percentile_approx("bits", [0.25, 0.5, 0.75], 10_000).alias("q"), F.percentile_approx(order_cost, [0.5, 0.75], 10_000).alias("o")))
    middle, low, high = F.col("q")[1], F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_SPREAD)), F.greatest(F.col("q")[2] - F.col("q")[1], F.lit(LEAST_SPREAD))
    bounds = quartile.select("lang", "usual", (middle - LOWER_SPREADS * low).alias("lower"), (middle + UPPER_SPREADS * high).alias("upper"),
                             (F.col("o")[0] + ORDER_SPREADS * F.greatest(F.col("o")[1] - F.col("o")[0], F.lit(LEAST_ORDER_SPREAD))).alias("order_upper"))
    inside = F.coalesce(F.col("bits").between(F.col("lower"), F.col("upper")) & (order_cost <= F.col("order_upper")), F.lit(False))
    return (found.join(F.broadcast(bounds), "lang", "left")
            .select("doc_id", *names[2:7], "base_failed", (~F.col("base_failed") & inside).alias("kept"), F.pow(F.lit(2.0), "bits").alias("perplexity"),
                    F.pow(F.lit(2.0), "lower").alias("lower"), F.pow(F.lit(2.0), "upper").alias("upper"), order_cost.alias("order_cost"), "order_upper"))
