"""Masking policies applied as a single projection.

A policy maps column names to strategies. ``mask_table`` resolves it against the
schema once on the driver and hands Catalyst one ``select``: no shuffle, no Python
evaluation, and the HMAC pads appear only as literals.
"""

from __future__ import annotations

import logging
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import masking as M
from carelake.functions.tokens import token

log = logging.getLogger(__name__)


class Strategy(str, Enum):
    TOKEN = "token"
    REDACT = "redact"
    GENERALIZE = "generalize"
    SUPPRESS = "suppress"


# The default policy: the thirteen identifier fields and how each is masked.
DEFAULT_POLICY: dict[str, Strategy] = {
    "patient_id": Strategy.TOKEN,
    "mrn": Strategy.TOKEN,
    "ssn": Strategy.TOKEN,
    "first_name": Strategy.REDACT,
    "last_name": Strategy.REDACT,
    "date_of_birth": Strategy.GENERALIZE,
    "admission_date": Strategy.GENERALIZE,
    "discharge_date": Strategy.GENERALIZE,
    "zip_code": Strategy.GENERALIZE,
    "address": Strategy.REDACT,
    "phone": Strategy.REDACT,
    "email": Strategy.REDACT,
    "insurance_id": Strategy.TOKEN,
}

# The strict policy covers all eighteen identifier classes; names match case-insensitively.
STRICT_TOKEN = ("patient_id", "mrn", "ssn", "insurance_id", "account_number", "device_id")
STRICT_REDACT = ("first_name", "last_name", "address", "phone", "email", "fax",
                 "certificate_number", "vehicle_id", "url", "ip_address")
STRICT_KEEP = ("gender", "plan_type", "source_system", "record_version")


def generalize_rule(field: str) -> str:
    """GENERALIZE picks its rule from the lower-cased name: date/birth, then zip, else redact."""
    low = field.lower()
    if "date" in low or "birth" in low:
        return "date"
    if "zip" in low:
        return "zip"
    return "redact"


def _text_and_falsy(c: Column, dtype: T.DataType, strategy: Strategy, name: str):
    """Text form of a value and whether it is 'falsy' (masks to "")."""
    if isinstance(dtype, T.StringType):
        return c, c.isNull() | (c == F.lit(""))
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return c.cast("string"), c.isNull() | (c == F.lit(0))
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")), c.isNull() | ~c
    if isinstance(dtype, T.DateType) and strategy != Strategy.TOKEN:
        return c.cast("string"), c.isNull()
    raise TypeError(f"column {name!r} of type {dtype.simpleString()} cannot take {strategy.value}")


def mask_column(c: Column, dtype: T.DataType, strategy: Strategy, name: str, key: bytes | None,
                keep_year: bool = True, placeholder: str = M.REDACTED) -> Column:
    """Masked value of one column under one strategy. Never null."""
    text, falsy = _text_and_falsy(c, dtype, strategy, name)
    if strategy == Strategy.TOKEN:
        if key is None:
            raise ValueError("TOKEN needs a masking key")
        masked = token(text, key)
    elif strategy == Strategy.REDACT:
        masked = M.redact(text, placeholder)
    elif strategy == Strategy.GENERALIZE:
        rule = generalize_rule(name)
        if rule == "date":
            masked = M.generalize_date(text, keep_year)
        elif rule == "zip":
            masked = M.zip3(text)
        else:
            masked = M.redact(text, placeholder)
    else:
        raise ValueError(f"no masked value for {strategy}")
    return F.when(falsy, F.lit("")).otherwise(masked)


def mask_table(df: DataFrame, key: bytes | None, policy: dict[str, Strategy] | None = None,
               keep_year: bool = True) -> DataFrame:
    """Apply a policy by exact, case-sensitive column name; other columns pass through.

    Column order is kept, absent policy fields are not added and SUPPRESS columns are
    left out.
    """
    policy = DEFAULT_POLICY if policy is None else policy
    lowered = {k.lower(): k for k in policy}
    cols = []
    for f in df.schema.fields:
        strategy = policy.get(f.name)
        if strategy is None:
            if f.name.lower() in lowered:
                log.warning("column %r is not masked: the policy names %r", f.name,
                            lowered[f.name.lower()])
            cols.append(F.col(f"`{f.name}`"))
        elif strategy == Strategy.SUPPRESS:
            continue
        else:
            cols.append(mask_column(F.col(f"`{f.name}`"), f.dataType, strategy, f.name, key,
                                    keep_year).alias(f.name))
    return df.select(*cols)


def tokenize_columns(df: DataFrame, key: bytes, columns=("patient_id", "mrn", "ssn", "insurance_id")) -> DataFrame:
    return mask_table(df, key, {c: Strategy.TOKEN for c in columns})


def redact_columns(df: DataFrame, columns=("first_name", "last_name", "address", "phone", "email"),
                   placeholder: str = M.REDACTED) -> DataFrame:
    names = set(columns)
    return df.select(*[
        (M.redact(F.col(f"`{c}`"), placeholder).alias(c) if c in names else F.col(f"`{c}`"))
        for c in df.columns])


def generalize_zip_column(df: DataFrame, column: str = "zip_code") -> DataFrame:
    return mask_table(df, None, {column: Strategy.GENERALIZE})


def generalize_date_column(df: DataFrame, column: str = "date_of_birth", keep_year: bool = True) -> DataFrame:
    return mask_table(df, None, {column: Strategy.GENERALIZE}, keep_year=keep_year)


def suppress_columns(df: DataFrame, columns=("photo", "biometric_id")) -> DataFrame:
    """Drop the named columns (exact, case-sensitive); unknown names are ignored."""
    names = set(columns)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in names])


def small_area_prefixes(populations: DataFrame, threshold: int = 20000) -> DataFrame:
    """ZIP prefixes whose total population is above the threshold (safe to publish).

    A prefix is three digits, so this table holds at most 1,000 rows whatever the
    input size, which makes it safe to broadcast.
    """
    return (populations.where(F.col("zip3").rlike("^[0-9]{3}$"))
            .groupBy("zip3").agg(F.sum("population").alias("population"))
            .where(F.col("population") > F.lit(threshold))
            .select(F.col("zip3").alias("_safe_zip3")))


def apply_zip_population_rule(df: DataFrame, populations: DataFrame, column: str = "zip_code",
                              threshold: int = 20000, out: str | None = None) -> DataFrame:
    """Replace a ZIP by its prefix, or '000' where the prefix's population is at most the
    threshold, unknown or null; "" stays "" when fewer than three digits."""
    out = out or column
    safe = F.broadcast(small_area_prefixes(populations, threshold))
    z = "_zip3"
    joined = df.withColumn(z, M.zip3(F.col(f"`{column}`"))).join(
        safe, F.col(z) == F.col("_safe_zip3"), "left")
    rule = (F.when(F.col(z) == F.lit(""), F.lit(""))
            .when(F.col("_safe_zip3").isNull(), F.lit("000"))
            .otherwise(F.col(z)))
    cols = [rule.alias(out) if c == out else F.col(f"`{c}`") for c in df.columns]
    if out not in df.columns:
        cols.append(rule.alias(out))
    return joined.select(*cols)


def age_cap(df: DataFrame, as_of: str, birth_column: str = "date_of_birth") -> DataFrame:
    """Adds ``age_group`` ('90+', the age as text, or null) and ``birth_year`` ("" for 90+)."""
    b = F.col(f"`{birth_column}`")
    group = M.age_group(M.birth_date(b), F.to_date(F.lit(as_of)))
    return (df.withColumn("age_group", group)
            .withColumn("birth_year", F.when(F.col("age_group") == F.lit("90+"), F.lit(""))
                        .otherwise(M.generalize_date(b))))


def strict_policy(df: DataFrame, key: bytes, populations: DataFrame, as_of: str,
                  threshold: int = 20000, keep: tuple[str, ...] = STRICT_KEEP) -> DataFrame:
    """Mask under the eighteen-identifier policy and drop everything but the columns in ``keep``.

    Names match case-insensitively. ZIPs become small-area-safe prefixes, birth dates
    become years (blank for ages 90 and over) and ``age_group`` is appended.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    zip_f = by_lower.get("zip_code")
    dob_f = by_lower.get("date_of_birth")
    base = df
    if zip_f is not None:
        base = apply_zip_population_rule(base, populations, zip_f.name, threshold, out="_strict_zip")
    if dob_f is not None:
        dob = F.col(f"`{dob_f.name}`")
        text, falsy = _text_and_falsy(dob, dob_f.dataType, Strategy.GENERALIZE, dob_f.name)
        group = M.age_group(M.birth_date(text), F.to_date(F.lit(as_of)))
    else:
        group = F.lit(None).cast("string")
    cols = []
    for f in df.schema.fields:
        low, c = f.name.lower(), F.col(f"`{f.name}`")
        if low in STRICT_TOKEN:
            cols.append(mask_column(c, f.dataType, Strategy.TOKEN, f.name, key).alias(f.name))
        elif low in STRICT_REDACT:
            cols.append(mask_column(c, f.dataType, Strategy.REDACT, f.name, key).alias(f.name))
        elif low == "zip_code":
            text, falsy = _text_and_falsy(c, f.dataType, Strategy.GENERALIZE, f.name)
            cols.append(F.when(falsy, F.lit("")).otherwise(F.col("_strict_zip")).alias(f.name))
        elif low == "date_of_birth":
            year = mask_column(c, f.dataType, Strategy.GENERALIZE, "date_of_birth", key)
            cols.append(F.when(group == F.lit("90+"), F.lit("")).otherwise(year).alias(f.name))
        elif low in keep:
            cols.append(c)
    return base.select(*cols, group.alias("age_group"))


def masking_audit(df: DataFrame, key: bytes, policy: dict[str, Strategy] | None = None,
                  id_column: str = "patient_id") -> DataFrame:
    """One row per input row and column: which strategy applied and the masked value.

    Raw values never appear: policy columns carry their masked value, other columns
    null. The unpivot is a Generate, so there is no shuffle.
    """
    policy = DEFAULT_POLICY if policy is None else policy
    entries = []
    for f in df.schema.fields:
        strategy = policy.get(f.name)
        if strategy is None or strategy == Strategy.SUPPRESS:
            masked, strat, phi = F.lit(None).cast("string"), F.lit("pass"), F.lit(False)
            if strategy == Strategy.SUPPRESS:
                strat, phi = F.lit("suppress"), F.lit(True)
        else:
            masked = mask_column(F.col(f"`{f.name}`"), f.dataType, strategy, f.name, key)
            strat, phi = F.lit(strategy.value), F.lit(True)
        entries.append(F.struct(F.lit(f.name).alias("original_field"), masked.alias("masked_value"),
                                strat.alias("strategy_applied"), phi.alias("was_phi")))
    rec = token(F.col(f"`{id_column}`"), key) if id_column in df.columns else F.lit("")
    return (df.select(rec.alias("record_token"), F.explode(F.array(*entries)).alias("_a"))
            .select("record_token", "_a.*"))


def compliance_counts(df: DataFrame, key: bytes, policy: dict[str, Strategy] | None = None) -> DataFrame:
    """Masked, empty and unparseable counts per policy field and strategy.

    Equivalent to grouping the masking audit, but computed in one aggregate pass over
    the source rows without materialising the per-field unpivot.
    """
    policy = DEFAULT_POLICY if policy is None else policy
    present = [f for f in df.schema.fields
               if f.name in policy and policy[f.name] != Strategy.SUPPRESS]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(present):
        m = mask_column(F.col(f"`{f.name}`"), f.dataType, policy[f.name], f.name, key)
        aggs.append(F.count_if(m == F.lit("")).alias(f"_e{i}"))
        aggs.append(F.count_if(m == F.lit(M.DATE_REDACTED)).alias(f"_u{i}"))
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("original_field"),
                     F.lit(policy[f.name].value).alias("strategy_applied"),
                     F.col("_n").alias("values"),
                     (F.col("_n") - F.col(f"_e{i}")).alias("masked"),
                     F.col(f"_e{i}").alias("empty"),
                     F.col(f"_u{i}").alias("unparseable")) for i, f in enumerate(present)]
    return totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")

