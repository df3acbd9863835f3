"""Claim file lines: typing, rejection reasons and the claim-id merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import us_or_iso_date
from carelake.functions.text import py_strip
from carelake.operators.merge import pick_one

CLAIM_COLUMNS = ["claim_id", "patient_id", "service_date", "received_date", "status", "billed",
                 "paid", "plan_type", "version"]
# Columns a stored claims table keeps beyond the claim itself, to rank later merges.
LINEAGE_COLUMNS = ["loaded_at", "file_name", "line_no"]
STATUSES = ("paid", "open", "denied")

# Money as sent: optional '$', digits with optional thousands commas, up to two decimals.
AMOUNT = r"^\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?$"


def _blank_null(c: Column) -> Column:
    s = py_strip(c)
    return F.when(s != F.lit(""), s)


def amount(c: Column) -> Column:
    """Decimal(18,2) of a stripped amount text; null when blank or unreadable."""
    s = _blank_null(c)
    clean = F.regexp_replace(s, r"[$,]", "")
    return F.when(s.rlike(AMOUNT), F.try_to_number(clean, F.lit("999999999999999990.99")).try_cast("decimal(18,2)"))


def load_claims(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed claim rows with the first failing reason (null when the line is valid), and the columns in ``keep``."""
    cid = _blank_null(F.col("claim_id"))
    svc, rcv = us_or_iso_date(py_strip(F.col("service_date"))), us_or_iso_date(py_strip(F.col("received_date")))
    billed_txt, paid_txt = _blank_null(F.col("billed")), _blank_null(F.col("paid"))
    billed, paid = amount(F.col("billed")), amount(F.col("paid"))
    status = F.lower(py_strip(F.col("status")))
    version_txt = py_strip(F.col("version"))
    version = F.when(version_txt.rlike(r"^[0-9]+\z"), version_txt.try_cast("int"))
    version = F.when(version > 0, version)
    reason = (F.when(cid.isNull(), F.lit("missing_key"))
              .when(svc.isNull() | rcv.isNull(), F.lit("bad_date"))
              .when((billed_txt.isNotNull() & billed.isNull()) | (paid_txt.isNotNull() & paid.isNull()),
                    F.lit("bad_amount"))
              .when(F.col("status").isNull() | ~status.isin(*STATUSES), F.lit("bad_status"))
              .when(version.isNull(), F.lit("bad_version")))
    return lines.select(
        cid.alias("claim_id"), _blank_null(F.col("patient_id")).alias("patient_id"),
        svc.alias("service_date"), rcv.alias("received_date"),
        F.when(status.isin(*STATUSES), status).alias("status"),
        billed.alias("billed"), paid.alias("paid"), F.col("plan_type"), version.alias("version"),
        "file_name", "line_no", "loaded_at", reason.alias("reject_reason"), *keep)


def claim_ranking() -> list[Column]:
    """Highest version, then latest loaded_at, then greatest file name and line number."""
    return [F.col("version"), F.col("loaded_at"), F.col("file_name"), F.col("line_no")]


def merge_claims(valid: DataFrame) -> DataFrame:
    """One row per claim_id: highest version, then latest loaded_at, then greatest file
    and line. Exact repeats, replayed files and stale versions change nothing."""
    return pick_one(valid.select(*CLAIM_COLUMNS, *LINEAGE_COLUMNS), ["claim_id"], claim_ranking(), "max")
