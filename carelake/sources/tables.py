"""Typed readers for the landed source tables.

Every table is read with an explicit schema (no inference) so that column pruning
and filter pushdown reach the Parquet scan. ``source_dir`` is the folder holding one
``<name>.parquet`` per table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)

S, L, I, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampType(), T.BooleanType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "fhir_pages": _schema(
        ("page_id", L), ("extract_id", S), ("requested_type", S), ("request_url", S),
        ("fetched_at", TS), ("http_status", I),
        ("entry", T.ArrayType(_schema(("resource", S)))),
        ("link", T.ArrayType(_schema(("rel", S), ("relation", S), ("url", S))))),
    "obs_stream": _schema(
        ("event_seq", L), ("partition_no", I), ("arrived_at", TS), ("msg_key", S), ("payload", S)),
    "hl7_messages": _schema(
        ("message_id", S), ("received_at", TS), ("sending_app", S), ("message", S)),
    "claim_extracts": _schema(
        ("claim_id", S), ("patient_id", S), ("service_date", S), ("received_date", S),
        ("status", S), ("billed", S), ("paid", S), ("plan_type", S), ("version", S),
        ("file_name", S), ("line_no", L), ("loaded_at", TS)),
    "ehr_patients": _schema(
        ("patient_id", S), ("mrn", S), ("ssn", S), ("first_name", S), ("last_name", S),
        ("gender", S), ("date_of_birth", S), ("zip_code", S), ("address", S), ("phone", S),
        ("email", S), ("insurance_id", S), ("plan_type", S), ("fax", S), ("account_number", S),
        ("certificate_number", S), ("vehicle_id", S), ("device_id", S), ("url", S),
        ("ip_address", S), ("biometric_id", S), ("photo", T.BinaryType()), ("notes", S),
        ("source_system", S), ("record_version", L), ("extracted_at", TS)),
    "ehr_encounters": _schema(
        ("encounter_id", S), ("patient_id", S), ("admission_date", S), ("discharge_date", S),
        ("encounter_class", S), ("facility", S), ("charge", T.DecimalType(18, 2)),
        ("source_system", S), ("record_version", L), ("extracted_at", TS)),
    "zip_populations": _schema(("zip3", S), ("population", L)),
    "fhir_schema": _schema(
        ("field_key", S), ("resource_type", S), ("field_name", S), ("json_type", S),
        ("required", B)),
}

#: Files of the observation topic in the order in which they land.
TOPIC_FILES = ("obs_stream", "obs_landing_2", "obs_landing_3")
SCHEMAS |= {name: SCHEMAS["obs_stream"] for name in TOPIC_FILES}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def require_utc(spark: SparkSession) -> None:
    """Jobs read and write instants in UTC (dates of timestamps, hours, zone-less text)."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        log.warning("setting spark.sql.session.timeZone to UTC for carelake jobs")
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    require_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


def stream_table(spark: SparkSession, source_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a source table, one file or a folder to which files are added, as a file stream.

    ``name`` may be a comma-separated list of tables of the same shape.
    """
    require_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name.split(",")[0]])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a single file as well as a folder of files.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{name}}}.parque[t]")
