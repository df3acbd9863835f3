"""Joins on masked tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def token_join(left: DataFrame, right: DataFrame, on: str, how: str = "inner",
               right_on: str | None = None) -> DataFrame:
    """Equi-join two separately masked tables on a token; "" (a blank id) never matches."""
    right_on = right_on or on
    lkey, rkey = F.nullif(left[on], F.lit("")), F.nullif(right[right_on], F.lit(""))
    return left.join(right, lkey == rkey, how)
