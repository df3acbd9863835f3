"""Maximal conversations against a comparison of all pairs. The chat turns here are made up for the test."""

from collections import defaultdict

from carelake.llm.chat import maximal_conversations


def compared(rows):
    turns = defaultdict(set)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].add((turn is not None, turn or 0, role or "unknown", text or ""))
    whole = {c: [t[2:] for t in sorted(s)] for c, s in turns.items()}
    kept = {c: w for c, w in whole.items()
            if not any(w == v[:len(w)] and (len(v) > len(w) or d < c) for d, v in whole.items() if d != c)}
    return {(c, len(w), "".join(f"<|{r}|>\n{t}<|end|>\n" for r, t in w)) for c, w in kept.items()}


def check(frame):
    rows = [(r.conv_id, r.turn, r.role, r.text) for r in frame.collect()]
    found = maximal_conversations(frame).collect()
    assert {tuple(r) for r in found} == compared(rows) and len(found) == len(compared(rows))


def test_given_conversations(spark, data_dir):
    for table in ("sf0.01", "odd"):
        check(spark.read.parquet(f"{data_dir}/{table}/conversations.parquet"))


def test_snapshots_and_odd_rows(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "bye")]
    rows = [(c, k, *talk[k], 0) for c, n in enumerate([1, 2, 4, 4, 3]) for k in range(n)]
    rows += [(9, 0, "user", "hi", 0), (9, 1, "assistant", "other", 0), (9, 1, "assistant", "other", 1), (None, 0, "user", "x", 0), (10, None, None, None, 0), (11, 5, "user", "hi", 0)]
    check(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n_turns int"))
    check(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
