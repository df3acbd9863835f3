"""Per-column masking rules (redact, ZIP and date generalisation, age pooling)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import col_of, is_blank, py_strip

REDACTED = "[REDACTED]"
DATE_REDACTED = "[DATE_REDACTED]"
YEAR_REDACTED = "[YEAR_REDACTED]"

# A year 1900-2099 standing alone: not preceded or followed by a letter, digit or
# underscore of any script (Python's Unicode \b around (19|20)\d{2}).
STANDALONE_YEAR = r"(?<![\p{L}\p{N}_])(?:19|20)\p{Nd}{2}(?![\p{L}\p{N}_])"


def redact(c: Column | str, placeholder: str = REDACTED) -> Column:
    """"" when blank, else the placeholder, whatever the content. Never null."""
    return F.when(is_blank(c), F.lit("")).otherwise(F.lit(placeholder))


def zip3(c: Column | str) -> Column:
    """First three ASCII digits of a ZIP code, "" when null or fewer than three."""
    digits = F.regexp_replace(col_of(c), "[^0-9]", "")
    return F.when(F.length(digits) >= 3, F.substring(digits, 1, 3)).otherwise(F.lit(""))


def first_year(c: Column | str) -> Column:
    """The first stand-alone year 1900-2099 in the text, or null."""
    y = F.regexp_extract(col_of(c), STANDALONE_YEAR, 0)
    return F.when(y != F.lit(""), y)


def generalize_date(c: Column | str, keep_year: bool = True) -> Column:
    """"" for null or empty; the first stand-alone year (or a year marker); else a date marker."""
    c = col_of(c)
    y = first_year(c)
    found = F.lit(YEAR_REDACTED) if not keep_year else y
    return (F.when(c.isNull() | (c == F.lit("")), F.lit(""))
            .when(y.isNotNull(), found)
            .otherwise(F.lit(DATE_REDACTED)))


def birth_date(c: Column | str) -> Column:
    """Birth date from stripped text YYYY-MM-DD, YYYY-MM or YYYY; partial dates take
    their earliest day. Other forms and impossible dates give null."""
    s = py_strip(c)
    full = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    month = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}$"),
                   F.try_to_date(F.concat(s, F.lit("-01")), "yyyy-MM-dd"))
    year = F.when(s.rlike(r"^[0-9]{4}$"),
                  F.try_to_date(F.concat(s, F.lit("-01-01")), "yyyy-MM-dd"))
    return F.coalesce(full, month, year)


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of``; null when unknown or birth is after as_of."""
    years = F.year(as_of) - F.year(birth)
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth)))
    age = years - F.when(before_birthday, F.lit(1)).otherwise(F.lit(0))
    return F.when(birth.isNotNull() & (birth <= as_of), age)


def age_group(birth: Column, as_of: Column, cap: int = 90) -> Column:
    """'90+' from the cap, the age as text below it, null when unknown."""
    age = completed_years(birth, as_of)
    return F.when(age >= cap, F.lit(f"{cap}+")).otherwise(age.cast("string"))
