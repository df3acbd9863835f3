"""Date and instant parsing shared by staging, claims and HL7 jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import col_of

# ISO 8601 date-time with seconds, optional fraction and optional offset (Z or numeric).
ISO_DATETIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
                r"(Z|[+-][0-9]{2}:?[0-9]{2})?$")
# The same, with the offset required: an instant.
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
               r"(Z|[+-][0-9]{2}:?[0-9]{2})$")


def parse_instant(c: Column | str) -> Column:
    """ISO 8601 instant to TIMESTAMP (UTC session), null when not one."""
    c = col_of(c)
    return F.when(c.rlike(ISO_INSTANT), F.try_to_timestamp(c))


def parse_datetime(c: Column | str) -> Column:
    """ISO 8601 date-time (offset optional, UTC when absent) to TIMESTAMP, else null."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATETIME), F.try_to_timestamp(c))


def iso_date(c: Column | str) -> Column:
    """Text that is exactly YYYY-MM-DD and a real calendar date, else null."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def date_prefix(c: Column | str) -> Column:
    """The first ten characters read as YYYY-MM-DD, null if unreadable."""
    return iso_date(F.substring(col_of(c), 1, 10))


def us_or_iso_date(c: Column | str) -> Column:
    """YYYY-MM-DD or MM/DD/YYYY that is a real calendar date, else null."""
    c = col_of(c)
    us = F.when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "MM/dd/yyyy"))
    return F.coalesce(iso_date(c), us)


def iso_date_or_datetime(c: Column | str) -> Column:
    """Calendar date (UTC) of an ISO date or date-time text, else null."""
    c = col_of(c)
    return F.coalesce(iso_date(c), F.to_date(parse_datetime(c)))


def compact_timestamp(c: Column | str) -> Column:
    """HL7 YYYYMMDDHHMMSS read in UTC, null otherwise."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{14}$"), F.try_to_timestamp(c, F.lit("yyyyMMddHHmmss")))


def compact_date(c: Column | str) -> Column:
    """YYYY-MM-DD from text starting with eight digits that form a valid date, else null."""
    c = col_of(c)
    d8 = F.substring(c, 1, 8)
    return F.when(c.rlike(r"^[0-9]{8}"),
                  F.date_format(F.try_to_date(d8, "yyyyMMdd"), "yyyy-MM-dd"))
