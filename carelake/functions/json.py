"""JSON helpers over Spark's Variant type.

A payload is parsed once with ``try_parse_json`` (null when it is not valid JSON) and
fields are read with ``try_variant_get``. Where a job distinguishes JSON types
(an id must be a string, a value must be a number) the type comes from
``schema_of_variant`` of the single field, which is cheap for scalars.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import col_of

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse(text: Column | str) -> Column:
    """Variant of the text, null when the text is not JSON."""
    return F.try_parse_json(col_of(text))


def with_variant(df, text: str, name: str = "_v"):
    """Adds the parsed Variant of column ``text`` as ``name``, computed once per row.

    The parse is produced by a one-row generator: filters on it cannot be pushed below a
    generator, so the optimizer cannot copy the parse into pushed-down predicates, which
    would parse every payload twice.
    """
    return df.select("*", F.inline(F.array(F.struct(parse(F.col(text)).alias(name)))))


def is_object(text: Column | str, parsed: Column) -> Column:
    """True when the text parses and its top-level value is an object."""
    return parsed.isNotNull() & col_of(text).rlike(r"^[ \t\n\r]*\{")


def node(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str) -> Column:
    """Spark type name of the value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID'...)."""
    return F.schema_of_variant(node(v, path))


def as_text(v: Column, path: str) -> Column:
    """Scalar at ``path`` as text (numbers as their digits), null when absent."""
    return F.try_variant_get(v, path, "string")


def as_string(v: Column, path: str) -> Column:
    """Value at ``path`` only when it is a JSON string."""
    return F.when(json_type(v, path) == F.lit("STRING"), as_text(v, path))


def as_number(v: Column, path: str) -> Column:
    """Value at ``path`` as double only when it is a JSON number."""
    return F.when(json_type(v, path).rlike(_NUMBER_TYPES), F.try_variant_get(v, path, "double"))


def is_integer(c: Column) -> Column:
    """Whether the text is an optional sign and digits, of any length."""
    return c.rlike(r"^[+-]?[0-9]+\z")


def integer_text(c: Column) -> Column:
    """Integer value of text made of an optional sign and digits, null if it is none or too large."""
    return F.when(is_integer(c), c.try_cast("bigint"))


def patient_ref_id(ref: Column) -> Column:
    """Bare patient id: text after the last 'Patient/' up to the next '/'."""
    return F.when(ref.contains("Patient/"), F.regexp_extract(ref, r"(?s)^.*Patient/([^/]*)", 1))
