"""Find credentials in texts with Spark's own functions.

Three patterns find assignments, access keys and long hexadecimal strings. Other long
strings that mix letters and digits are candidates: a window slides over each one and keeps
the count of every character up to date. The string is a secret when the Shannon entropy of
some window reaches the bar of its character class and no allow-list pattern matches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, the group that must be long enough, and its least length.
BASE = [("assign", ASSIGN, 1, 8), ("access", r"AKIA[A-Z0-9]{12,}", 0, 16), ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32)]
WINDOW = 20
CANDIDATE = (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Bits per character that a window must reach, for hexadecimal strings and for all others.
HEX_BITS, MIXED_BITS = 3.0, 3.8
#: Strings that look random but are public by nature: UUIDs, alphabets, and texts that say they are examples.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|0123456789|abcdefgh|example|sample|placeholder"
SPAN = "array<struct<start:int,rank:int,end:int,kind:string>>"


def located(text: Column, pattern: str, group: int, least: int, kind: str, rank: int) -> Column:
    """Spans of the matches of ``pattern``: what lies between them gives their positions."""
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))

    def step(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        end = start + F.coalesce(F.length(m["all"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))).cast(SPAN)
        return F.struct(end.alias("at"), F.when(F.length(m["part"]) >= least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(SPAN)
    return F.when(text.rlike(pattern), F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])).otherwise(none)


def reaches_entropy(string: Column, bar: Column) -> Column:
    """Whether the Shannon entropy of some window of ``string`` is at least ``bar`` bits per character."""
    def of(v: Column) -> Column:
        letters, alphabet, least = v["letters"], v["alphabet"], v["least"]

        def slide(state: Column, i: Column) -> Column:
            enters, leaves = F.get(letters, i), F.get(letters, i - WINDOW)
            counts = F.zip_with(state["counts"], alphabet, lambda n, c: n + (c == enters).cast("int") - F.coalesce(c == leaves, F.lit(False)).cast("int"))
            total = F.aggregate(counts, F.lit(0.0), lambda s, n: s + F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0))
            bits = F.when(i >= WINDOW - 1, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
            moved = F.struct(counts.alias("counts"), F.greatest(state["most"], bits).alias("most"))
            return F.when(state["most"] >= least, state).otherwise(moved)

        start = F.struct(F.transform(alphabet, lambda c: F.lit(0)).alias("counts"), F.lit(0.0).alias("most"))
        return F.aggregate(F.sequence(F.lit(0), F.size(letters) - 1), start, slide, lambda s: s["most"] >= least)

    # As variables of a lambda, the letters are split once and not again for every place of the window.
    split = F.transform(F.array(F.split(string, "")), lambda s: F.struct(s.alias("letters"), F.array_distinct(s).alias("alphabet"), bar.alias("least")))
    return F.transform(split, of)[0]


def random_strings(text: Column, base: Column) -> Column:
    """Candidate strings that reach the entropy bar, are not allowed, and overlap no span of ``base``."""
    def kept(s: Column) -> Column:
        string = F.substring(text, s["start"] + 1, s["end"] - s["start"])
        bar = F.when(string.rlike("^[0-9A-Fa-f]+$"), HEX_BITS).otherwise(MIXED_BITS)
        free = ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return free & ~string.rlike(ALLOWED) & F.when(free, reaches_entropy(string, bar)).otherwise(False)

    return F.filter(located(text, CANDIDATE, 0, WINDOW, "entropy", len(BASE)), kept)


def with_spans(documents: DataFrame) -> DataFrame:
    """Add ``base_spans`` and ``secret_spans`` (those and the random strings), by start and kind."""
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(*(located(text, pattern, group, least, kind, k) for k, (kind, pattern, group, least) in enumerate(BASE))))
    return (documents.withColumn("base_spans", base)
            .withColumn("secret_spans", F.array_sort(F.concat("base_spans", random_strings(text, F.col("base_spans"))))))


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document: counts by kind, a digest of the pattern matches and all spans.

    A span is ``kind:start:end`` in code points, the end exclusive; spans are ordered by start
    and joined by commas. A null text is empty. Repeated rows stay. Only ``doc_id`` and
    ``text`` are read.
    """
    joined = lambda name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return with_spans(documents.select("doc_id", "text")).select(
        "doc_id", *(count(kind) for kind, *_ in BASE), F.sha2(joined("base_spans"), 256).alias("base_sha256"), joined("secret_spans").alias("spans"))


def redacted(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; other texts stay as they are."""
    def step(state: Column, s: Column) -> Column:
        before = F.substring(F.col("text"), state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("secret_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    marked = with_spans(documents.select("*"))
    return marked.withColumn("text", F.when(F.size("secret_spans") > 0, clean).otherwise(F.col("text"))).select(*documents.columns)
