"""Jobs that publish and join the ingested FHIR resources and observation messages.

They mask what was ingested, hold back resources of an unexpected shape, and keep one table of
observations for the batch and the real-time layer.
"""

from __future__ import annotations

import json
import uuid
from contextlib import ExitStack
from functools import reduce
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.functions import json as J
from carelake.functions import masking as M
from carelake.functions.dates import parse_instant
from carelake.functions.text import is_blank, stripped_or_null
from carelake.functions.tokens import token
from carelake.operators import fhir as FH
from carelake.operators import masking as MO
from carelake.operators.buckets import read_buckets
from carelake.operators.merge import read_current, write_version
from carelake.operators.zone import holds_key, move_zone, rekeyed, token_mapping, zone_folder
from carelake.plans import defaults as D
from carelake.plans.claims_jobs import claims_load
from carelake.plans.fhir_jobs import dead_letter_split, json_kind, staged
from carelake.plans.patient_jobs import clean_encounters_publish, clean_zone, clean_zone_publish, publish_checked, strict_check_policy
from carelake.session import checkpoint, computed_once, lake_root, resolve_key, resolve_new_key
from carelake.sources.tables import TOPIC_FILES, read_table
from carelake.streaming.jobs import SHARED_SCHEMA, late_observations, merge_shared, shared_rows, stream_shared_observations
from carelake.streaming.observations import MMOL_TO_MGDL, parse_observations

#: The code and date columns of the staged resources that describe a clinical event.
CLINICAL = {"Encounter": ("class_code", "admission_date"), "Condition": ("code", "onset_date"),
            "Observation": ("code", "effective_date"), "MedicationRequest": ("code", "authored_date")}


def fhir_patients_publish(spark: SparkSession, source_dir: str, key=None, as_of: str = D.AS_OF,
                          clean_path: str | None = None) -> DataFrame:
    """Mask the current row of every ingested patient and publish it once the leak check passes."""
    patients = staged(spark, source_dir, "Patient").withColumn("patient_id", stripped_or_null(F.col("patient_id")))
    k = resolve_key(spark, key)
    masked = MO.strict_policy(FH.current_staged(patients, "patient_id"), k,
                              read_table(spark, source_dir, "zip_populations"), as_of, D.ZIP_THRESHOLD,
                              keep=("gender", "plan_type", "version"))
    return publish_checked(masked, clean_path or f"{zone_folder(spark, clean_zone(spark, source_dir), k)}/fhir_patients", strict_check_policy())


def fhir_clinical_publish(spark: SparkSession, source_dir: str, key=None, clean_path: str | None = None) -> DataFrame:
    """Publish current encounters, conditions, observations and medication requests as one masked table."""
    k = resolve_key(spark, key)

    def facts(rtype: str) -> DataFrame:
        id_col, (code, date) = FH.STAGED_ID[rtype], CLINICAL[rtype]
        rows = FH.current_staged(staged(spark, source_dir, rtype).where(~is_blank(F.col(id_col))), id_col)
        optional = [(F.col(name) if name in rows.columns else F.lit(None)).cast(kind).alias(name)
                    for name, kind in (("stay_days", "int"), ("value", "double"), ("unit", "string"))]
        return rows.select(F.lit(rtype).alias("resource_type"), F.col(id_col).alias("resource_id"), token(F.col("patient_id"), k).alias("patient_token"),
                           F.col(code).alias("code"), M.generalize_date(F.col(date)).alias("event_year"), *optional, "version")

    path = clean_path or f"{zone_folder(spark, clean_zone(spark, source_dir), k)}/fhir_clinical"
    policy = {"patient_token": MO.Strategy.TOKEN, "event_year": MO.Strategy.GENERALIZE}
    return publish_checked(reduce(DataFrame.unionByName, map(facts, CLINICAL)), path, policy, patterns=False, rules={"event_year": "date"})


def observation_units_normalised(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observations of saved pages and of the topic, with glucose in mg/dL."""
    names = ["observation_id", "patient_id", "code", "value", "unit", "version"]
    pages = staged(spark, source_dir, "Observation").select(F.lit("fhir_pages").alias("source"), F.col("page_id").alias("record_key"), "position", *names)
    stream = parse_observations(read_table(spark, source_dir, "obs_stream"), "bigint").where("valid").select(
        F.lit("obs_stream").alias("source"), F.col("event_seq").alias("record_key"), F.lit(0).alias("position"), *names)
    glucose = F.col("code") == "GLU"
    molar = glucose & F.col("unit").isin("mmol/L", "mmol/l")
    return pages.unionByName(stream).withColumns({
        "value": F.when(molar, F.col("value") * MMOL_TO_MGDL).otherwise(F.col("value")),
        "unit": F.when(molar | (glucose & (F.col("unit") == "mg/dl")), F.lit("mg/dL")).otherwise(F.col("unit"))})


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows of saved pages and claim files per reason."""
    pages = dead_letter_split(spark, source_dir).select(F.lit("fhir_pages").alias("source"), "reason")
    claims = claims_load(spark, source_dir).select(F.lit("claim_extracts").alias("source"), F.col("reject_reason").alias("reason"))
    return pages.unionByName(claims).where("reason is not null").groupBy("source", "reason").agg(F.count("*").alias("rows"))


def breaking_differences(resources: DataFrame, expected: DataFrame) -> DataFrame:
    """Add ``resource_type`` and ``differences`` (field, kind of difference) to resources of expected types.

    A field breaks the schema when its JSON type changed, or when it is required and absent or null.
    """
    fields = expected.groupBy("resource_type").agg(F.collect_list(F.struct("field_name", "json_type", "required")).alias("fields"))
    parsed = FH.with_parsed(resources).where("_obj").withColumns({
        "resource_type": J.as_text(F.col("_v"), "$.resourceType"),
        "_kinds": F.transform_values(F.try_variant_get("_v", "$", "map<string,variant>"), lambda _, v: json_kind(F.schema_of_variant(v)))})

    def differences(field):
        kind = F.try_element_at("_kinds", field["field_name"])
        changed = F.when(kind != field["json_type"], F.lit("type_changed"))
        missing = F.when(field["required"] & (kind.isNull() | (kind == "null")), F.lit("missing_required"))
        found = F.array_compact(F.array(changed, missing))
        return F.transform(found, lambda d: F.struct(field["field_name"].alias("field_name"), d.alias("difference")))

    return (parsed.join(fields, "resource_type").withColumn("differences", F.flatten(F.transform("fields", differences)))
            .drop("fields", "_kinds", "_v", "_obj"))


def schema_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hold back resources with breaking schema differences and name the fields at fault.

    All judged resources are written in one pass, those held back into a folder of their own;
    staging takes only the others.
    """
    pages = FH.page_resources(read_table(spark, source_dir, "fhir_pages"), ok_only=True).select(
        F.lit("fhir_pages").alias("source"), F.col("page_id").alias("record_key"), "position", "resource")
    stream = read_table(spark, source_dir, "obs_stream").where("payload is not null").select(
        F.lit("obs_stream").alias("source"), F.col("event_seq").alias("record_key"), F.lit(0).alias("position"), F.col("payload").alias("resource"))
    judged = breaking_differences(pages.unionByName(stream), read_table(spark, source_dir, "fhir_schema"))
    judged = judged.withColumn("held_back", F.size("differences") > 0)
    path = write_version(judged, f"{lake_root(spark, source_dir)}/raw/gate", partition_by=("held_back",))
    held = spark.read.schema(judged.schema).parquet(path).where("held_back")
    return held.select("source", "record_key", "position", "resource_type", F.inline("differences"))


def shared_observations_merge(spark: SparkSession, source_dir: str, key=None, root: str | None = None) -> DataFrame:
    """Merge observations of saved pages and of the topic into the one masked table both layers keep.

    The real-time layer merges messages as they arrive and diverts late ones. The batch layer merges
    those with the ingested observations. Either can run again, in any order, as the newest
    version of an observation wins.
    """
    k = resolve_key(spark, key)
    root = root or f"{zone_folder(spark, clean_zone(spark, source_dir), k)}/observations"
    stream_shared_observations(spark, source_dir, root, k)
    pages = staged(spark, source_dir, "Observation").withColumns({
        "effective_at": parse_instant(F.col("effective_date")), "part": F.col("page_id"), "place": F.col("position")})
    table = merge_shared(spark, root, shared_rows(pages, k, "batch").unionByName(late_observations(spark, root)))
    return table.drop("last_updated", "part", "place")


#: Columns of clean tables that hold tokens.
TOKENS = (*MO.STRICT_TOKEN, "patient_token")


def _raw_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw value that a token of the clean zone stands for, as one column."""
    def values(rows: DataFrame) -> DataFrame:
        columns = [F.col(c).cast("string") for c in MO.STRICT_TOKEN if c in rows.columns]
        return rows.select(F.explode(F.array(*columns)).alias("value"))

    tables = [read_table(spark, source_dir, name) for name in ("ehr_patients", "ehr_encounters")]
    tables += [staged(spark, source_dir, rtype) for rtype in FH.STAGERS]
    tables += [parse_observations(read_table(spark, source_dir, name)) for name in TOPIC_FILES]
    return reduce(DataFrame.unionByName, map(values, tables))


def clean_zone_rekey(spark: SparkSession, source_dir: str, old_key=None, new_key=None, zone: str = "rekeyed") -> DataFrame:
    """Replace every token of a clean zone by the one under the new key, and count the tokens after.

    ``zone`` names the zone in the lake; ``clean`` is the one that the publishing jobs write, which
    must then run under the new key. A zone that does not exist yet is published under the old
    key first. All tables are written anew before the zone moves to them at once. A zone that is
    under the new key already stays as it is.
    """
    k1, k2 = resolve_key(spark, old_key), resolve_new_key(spark, new_key)
    if k1 == k2:
        raise ValueError("the new key must differ from the old key")
    place = f"{lake_root(spark, source_dir)}/{zone}"
    names = {"patients": clean_zone_publish, "encounters": clean_encounters_publish, "fhir_patients": fhir_patients_publish, "fhir_clinical": fhir_clinical_publish}
    if not holds_key(spark, place, k2):
        old = zone_folder(spark, place, k1)
        with ExitStack() as block:
            # The publishing jobs and the mapping stage the same resources.
            for rtype in FH.STAGERS:
                block.enter_context(computed_once(staged(spark, source_dir, rtype)))
            for name, publish in names.items():
                if read_current(spark, f"{old}/{name}") is None:
                    publish(spark, source_dir, k1, clean_path=f"{old}/{name}")
            shared_observations_merge(spark, source_dir, k1, f"{old}/observations")
            mapping = checkpoint(token_mapping(_raw_identifiers(spark, source_dir), k1, k2))
        folder = uuid.uuid4().hex
        for name in names:
            table = read_current(spark, f"{old}/{name}")
            write_version(rekeyed(table, mapping, [c for c in TOKENS if c in table.columns]), f"{place}/{folder}/{name}")
        merge_shared(spark, f"{place}/{folder}/observations", rekeyed(read_buckets(spark, f"{old}/observations", SHARED_SCHEMA), mapping, ["patient_token"]))
        move_zone(spark, place, k2, folder)
    now = zone_folder(spark, place, k2)
    tables = {name: read_current(spark, f"{now}/{name}") for name in names} | {"observations": read_buckets(spark, f"{now}/observations", SHARED_SCHEMA)}

    def counts(name: str, table: DataFrame) -> DataFrame:
        tokens = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in TOKENS if c in table.columns))
        return table.select(F.lit(name).alias("clean_table"), F.inline(tokens)).groupBy("clean_table", "column_name", "token").agg(F.count("*").alias("rows"))

    return reduce(DataFrame.unionByName, (counts(*t) for t in tables.items()))


INVENTORY = "resource_type string, path string, json_type string, resources long, first long"
JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
#: Most shapes of resources that are held before their fields are counted.
SHAPES = 1000


def shape(resource: dict) -> frozenset:
    """Path and Python type of every field at any depth."""
    todo, found = [("", resource)], []
    for path, value in todo:
        start, below = (f"{path}." if path else "", value.items()) if isinstance(value, dict) else (path, zip(repeat("[]"), value))
        for name, v in below:
            kind = type(v)
            found.append((start + name, kind))
            if kind is dict or kind is list:
                todo.append((start + name, v))
    return frozenset(found)


def tally(counts: dict, key: tuple, resources: int, first: int | None) -> None:
    own = counts.setdefault(key, [0, None])
    own[0] += resources
    if first is not None:
        own[1] = first if own[1] is None else min(own[1], first)


def nested_fields(batches):
    """Count, per batch, the resources that hold each field at any depth with each JSON type.

    Most resources have the same fields as others, so shapes are counted first and then their fields.
    """
    for batch in batches:
        found: dict[tuple, list] = {}
        shapes: dict[tuple, list] = {}

        def count_fields():
            for (kind, fields), own in shapes.items():
                for field in {(path, JSON_TYPES[type_]) for path, type_ in fields if path}:
                    tally(found, (kind, *field), *own)
            shapes.clear()

        for kind, text, updated in zip(*(c.to_pylist() for c in batch.columns)):
            tally(shapes, (kind, shape(json.loads(text))), 1, updated)
            if len(shapes) == SHAPES:
                count_fields()
        count_fields()
        # A name may hold half of a surrogate pair, which no column can.
        rows = [(kind, path.encode("utf-8", "replace").decode(), type_, *own) for (kind, path, type_), own in found.items()]
        columns = list(zip(*rows)) if rows else [[]] * 5
        types = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["resource_type", "path", "json_type", "resources", "first"])


def nested_schema_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every field of saved and streamed resources at any depth, with its JSON types and first appearance.

    One scan counts fields within each batch, so only counts are shuffled. Elements of an array share
    the path of the array and ``[]``. No field value is reported.
    """
    pages = FH.page_resources(read_table(spark, source_dir, "fhir_pages"), ok_only=True).select("resource")
    stream = read_table(spark, source_dir, "obs_stream").where("payload is not null").select(F.col("payload").alias("resource"))
    parsed = FH.with_parsed(pages.unionByName(stream)).where("_obj")
    typed = parsed.select(J.as_string(F.col("_v"), "$.resourceType").alias("resource_type"), "resource", F.unix_micros(FH.last_updated_of(F.col("_v"))).alias("updated"))
    found = (typed.where("resource_type is not null").mapInArrow(nested_fields, INVENTORY)
             .groupBy("resource_type", "path", "json_type").agg(F.sum("resources").alias("resources"), F.min("first").alias("first")))
    types = F.count(F.nullif("json_type", F.lit("null"))).over(Window.partitionBy("resource_type", "path"))
    return found.select("resource_type", "path", "json_type", "resources", F.timestamp_micros("first").alias("first_updated"), (types > 1).alias("type_varies"))
