"""Data checks that report counts, never values.

Each check is one aggregate pass of ``count_if`` expressions whose results are
unpivoted into rule rows, so the cost is one scan however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.patterns import IDENTIFIER_PATTERNS, TOKEN_SHAPE, YEAR_SHAPE, ZIP3_SHAPE
from carelake.functions.masking import REDACTED
from carelake.operators.masking import DEFAULT_POLICY, Strategy, generalize_rule


def shape_violation(c: Column, name: str, strategy: Strategy) -> Column:
    """A masked value must be "" or the strategy's shape, and never null."""
    if strategy == Strategy.TOKEN:
        ok = c.rlike(TOKEN_SHAPE)
    elif strategy == Strategy.REDACT:
        ok = c == F.lit(REDACTED)
    else:
        rule = generalize_rule(name)
        ok = (c.rlike(YEAR_SHAPE) if rule == "date" else c.rlike(ZIP3_SHAPE) if rule == "zip"
              else c == F.lit(REDACTED))
    return c.isNull() | ~((c == F.lit("")) | ok)


def rule_report(df: DataFrame, rules: list[tuple[str, str, Column]],
                name_cols: tuple[str, str] = ("column_name", "rule"), count_col: str = "violations",
                passed_col: str = "passed") -> DataFrame:
    """Evaluate (name, rule, violation) triples in one pass: one row per rule."""
    aggs = [F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(rules)]
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(n).alias(name_cols[0]), F.lit(r).alias(name_cols[1]),
                     F.col(f"_c{i}").cast("bigint").alias(count_col))
            for i, (n, r, _) in enumerate(rules)]
    return (totals.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
            .withColumn(passed_col, F.col(count_col) == F.lit(0)))


def phi_leak_rules(df: DataFrame, policy: dict[str, Strategy] | None = None,
                   case_insensitive: bool = False) -> list[tuple[str, str, Column]]:
    """Shape rules for policy columns, identifier-pattern rules for other text columns."""
    policy = DEFAULT_POLICY if policy is None else policy
    lookup = {(k.lower() if case_insensitive else k): v for k, v in policy.items()}
    rules = []
    for f in df.schema.fields:
        key = f.name.lower() if case_insensitive else f.name
        c = F.col(f"`{f.name}`")
        strategy = lookup.get(key)
        if strategy is not None and strategy != Strategy.SUPPRESS:
            rules.append((f.name, "shape", shape_violation(c, key, strategy)))
        elif isinstance(f.dataType, T.StringType):
            for rule, pattern in IDENTIFIER_PATTERNS.items():
                rules.append((f.name, rule, c.isNotNull() & c.rlike(pattern)))
    return rules


def phi_leak_check(df: DataFrame, policy: dict[str, Strategy] | None = None,
                   case_insensitive: bool = False) -> DataFrame:
    """Violations per (column_name, rule); zero everywhere passes."""
    return rule_report(df, phi_leak_rules(df, policy, case_insensitive))


def total_violations(report: DataFrame) -> int:
    return int(report.agg(F.coalesce(F.sum("violations"), F.lit(0))).first()[0])
