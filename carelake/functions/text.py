"""Whitespace and blank handling with Python ``str.strip`` semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
_WS_RANGES = [(0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
              (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
              (0x3000, 0x3000)]
PY_WHITESPACE = "".join(chr(c) for lo, hi in _WS_RANGES for c in range(lo, hi + 1))


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace as Python's ``str.strip`` does."""
    return F.btrim(col_of(c), F.lit(PY_WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text."""
    c = col_of(c)
    return c.isNull() | (py_strip(c) == F.lit(""))


def stripped_or_null(c: Column | str) -> Column:
    """Stripped text, or null when blank."""
    s = py_strip(c)
    return F.when(s != F.lit(""), s)
