"""Column functions checked against worked vectors and the standard library."""

import hashlib
import hmac

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from carelake.functions import masking as M
from carelake.functions.patterns import scrub
from carelake.functions.text import PY_WHITESPACE, py_strip
from carelake.functions.tokens import hmac_pads, token
from tests.conftest import KEY


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


TOKENS = [
    ("PAT-00291847", "808746ba02800d27a946cc288b64dcbb4bb859e784b7caf6a874cf573ccc85ff"),
    ("\t PAT-00291847 ", "808746ba02800d27a946cc288b64dcbb4bb859e784b7caf6a874cf573ccc85ff"),
    ("900-12-3456", "059a50c7320979c05b6492da919f2cd6cac109d45718517ac39006700c4f20a9"),
    ("900123456", "43d92b73ee17929371b099b18aa96f992a8e7c3a0fcbb1e3450b35c4bcf52bbf"),
    ("0", "97022a9a3eaca5d08d7051d5ce1b4d9e7cffdf4209a485758256888ea40ecd3a"),
    ("Zoë", "f7491371d20b8d1f513f229d16dd0b68806e750078406784fbd709a61ea7456c"),
    ("  ", ""),
    (None, ""),
]


def test_token_vectors(spark):
    got = one_col(spark, [v for v, _ in TOKENS], lambda c: token(c, KEY))
    assert got == [t for _, t in TOKENS]


def test_python_whitespace_set():
    assert len(PY_WHITESPACE) == 29
    assert all(ch.strip() == "" for ch in PY_WHITESPACE)
    assert "".join(chr(c) for c in range(0x3001) if chr(c).isspace()) == PY_WHITESPACE


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet=st.characters(codec="utf-8"), max_size=12), min_size=1, max_size=8))
def test_token_equals_stdlib_hmac(spark, values):
    got = one_col(spark, values, lambda c: token(c, KEY))
    want = ["" if not v.strip() else hmac.new(KEY, v.strip().encode(), hashlib.sha256).hexdigest()
            for v in values]
    assert got == want


def test_long_key_is_hashed_first(spark):
    key = b"k" * 100
    got = one_col(spark, ["abc"], lambda c: token(c, key))
    assert got == [hmac.new(key, b"abc", hashlib.sha256).hexdigest()]


def test_empty_key_is_an_error():
    with pytest.raises(ValueError):
        hmac_pads(b"")


def test_strip_matches_python(spark):
    values = ["　x ", "\x1c y \x85", "​z", None]
    assert one_col(spark, values, py_strip) == [None if v is None else v.strip() for v in values]


def test_redact_vectors(spark):
    assert one_col(spark, ["Jane", "206-555-0192", "\t\n", None], M.redact) == ["[REDACTED]", "[REDACTED]", "", ""]


def test_zip_vectors(spark):
    vals = ["98101", "02134-1234", "K1A 0B1", "12", None, " 98101 ", "2134", "１２３"]
    assert one_col(spark, vals, M.zip3) == ["981", "021", "101", "", "", "981", "213", ""]


DATES = [("1985-04-12", "1985"), ("04/12/1985", "1985"), ("2024-01-02T03:04:05Z", "2024"),
         ("12 Apr 85 at 2030", "2030"), ("19850412", "[DATE_REDACTED]"), ("1899-01-01", "[DATE_REDACTED]"),
         ("2100-01-01", "[DATE_REDACTED]"), ("DOB_1985", "[DATE_REDACTED]"), ("  ", "[DATE_REDACTED]"),
         ("", ""), (None, ""), ("unknown", "[DATE_REDACTED]"), ("é1985", "[DATE_REDACTED]")]


def test_date_vectors(spark):
    assert one_col(spark, [v for v, _ in DATES], M.generalize_date) == [w for _, w in DATES]


def test_date_without_year_keeping(spark):
    got = one_col(spark, ["1985-04-12", "unknown"], lambda c: M.generalize_date(c, keep_year=False))
    assert got == ["[YEAR_REDACTED]", "[DATE_REDACTED]"]


def test_age_group_pools_over_89(spark):
    vals = ["1930-01-01", "1934-02-01", "1934-02-02", "1990", "1990-06", "2030-01-01", "junk", None]
    got = one_col(spark, vals, lambda c: M.age_group(M.birth_date(c), F.to_date(F.lit("2024-02-01"))))
    assert got == ["90+", "90+", "89", "34", "33", None, None, None]


def test_scrub_leftmost_and_counts(spark):
    # Made-up contact details for the test.
    df = spark.createDataFrame([("Call (206) 555-0142, a.b@ex.org, 123-45-6789 or 10.0.0.1",),
                                ("1234-56-7890 1.2.3.4.5",), (None,), ("plain",)], "v string")
    text, n = scrub(F.col("v"))
    got = [tuple(r) for r in df.select(text, n).collect()]
    assert got == [("Call [PHONE], [EMAIL], [SSN] or [IP]", 4), ("1234-56-7890 [IP].5", 1),
                   (None, 0), ("plain", 0)]
