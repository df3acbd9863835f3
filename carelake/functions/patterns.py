"""Identifier patterns for leak checks and free-text scrubbing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import col_of

# Identifier patterns, as the leak check and the scrubber define them.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
PHONE = r"(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}"
SSN = r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
IPV4 = r"(?<![0-9])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9])"

# Rule name -> pattern, in the order the scrubber prefers them at one start position.
IDENTIFIER_PATTERNS = {"email": EMAIL, "ssn": SSN, "phone": PHONE, "ipv4": IPV4}
PLACEHOLDERS = {"email": "[EMAIL]", "ssn": "[SSN]", "phone": "[PHONE]", "ipv4": "[IP]"}

# Masked shapes a clean-zone value may take besides "".
TOKEN_SHAPE = r"^[0-9a-f]{64}\z"
ZIP3_SHAPE = r"^[0-9]{3}\z"
YEAR_SHAPE = r"^((19|20)[0-9]{2}|\[DATE_REDACTED\]|\[YEAR_REDACTED\])\z"

_COMBINED = "|".join(f"({p})" for p in IDENTIFIER_PATTERNS.values())


def scrub(text: Column | str) -> tuple[Column, Column]:
    """Replace identifiers left to right; returns (scrubbed text, replacement count).

    One combined alternation finds each leftmost match (ties resolved by the order of
    IDENTIFIER_PATTERNS); the capture group that took part names the kind, and the
    text between matches comes from splitting on the same pattern.
    """
    t = col_of(text)
    names = list(IDENTIFIER_PATTERNS)
    groups = [F.regexp_extract_all(t, F.lit(_COMBINED), i + 1) for i in range(len(names) - 1)]
    first = groups[0]

    def kind(x, i):
        expr = F.when(x != F.lit(""), F.lit(PLACEHOLDERS[names[0]]))
        for n, g in zip(names[1:-1], groups[1:]):
            expr = expr.when(F.get(g, i) != F.lit(""), F.lit(PLACEHOLDERS[n]))
        return expr.otherwise(F.lit(PLACEHOLDERS[names[-1]]))

    reps = F.transform(first, kind)
    pieces = F.split(t, _COMBINED, -1)
    tail = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(1)))
    body = F.array_join(F.zip_with(reps, tail, lambda r, p: F.concat(r, p)), "")
    scrubbed = F.when(F.size(reps) == 0, t).otherwise(F.concat(F.get(pieces, 0), body))
    count = F.when(t.isNull(), F.lit(0)).otherwise(F.size(reps))
    return scrubbed, count.cast("int")
