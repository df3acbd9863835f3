"""Saved FHIR search pages: resources, next links, envelopes, validation and staging.

A page row holds ``entry ARRAY<STRUCT<resource STRING>>`` and
``link ARRAY<STRUCT<rel, relation, url>>``. Resources are exploded with their 0-based
position, parsed once into a Variant, validated, and flattened per resource type with
explicit output columns. All of it is projection and ``explode``: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import json as J
from carelake.functions.dates import iso_date_or_datetime, parse_instant
from carelake.functions.text import is_blank
from carelake.operators.merge import pick_one

RESOURCE_TYPES = ("Patient", "Encounter", "Condition", "Observation", "MedicationRequest")


def is_next(link: Column) -> Column:
    """A link element naming the next page: rel 'next', or rel null and relation 'next'."""
    return (link["rel"] == F.lit("next")) | (link["rel"].isNull() & (link["relation"] == F.lit("next")))


def next_url(links: Column) -> Column:
    """URL of the first next link in array order, or null."""
    return F.get(F.filter(links, is_next), 0)["url"]


def page_resources(pages: DataFrame, ok_only: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per non-null ``entry.resource``: page_id, position, requested_type, resource."""
    if ok_only:
        pages = pages.where(F.col("http_status") == F.lit(200))
    return (pages.select("page_id", "requested_type", *extra,
                         F.posexplode("entry").alias("position", "_e"))
            .where(F.col("_e.resource").isNotNull())
            .select("page_id", "position", "requested_type", *extra,
                    F.col("_e.resource").alias("resource")))


def with_parsed(df: DataFrame, text: str = "resource") -> DataFrame:
    """Adds ``_v`` (Variant, null when not JSON) and ``_obj`` (text is a JSON object)."""
    return J.with_variant(df, text).withColumn("_obj", J.is_object(F.col(text), F.col("_v")))


def string_id(v: Column, obj: Column) -> Column:
    """Top-level id when the text is an object and id is a string, else ""."""
    return F.coalesce(F.when(obj, J.as_string(v, "$.id")), F.lit(""))


def version_of(v: Column) -> Column:
    return J.integer_text(J.as_text(v, "$.meta.versionId"))


def last_updated_of(v: Column) -> Column:
    return parse_instant(J.as_text(v, "$.meta.lastUpdated"))


def envelope(resources: DataFrame, run_time: str, keep: tuple[str, ...] = ("page_id", "position")) -> DataFrame:
    """The raw envelope: requested type, string id or "", the text unchanged, the run time."""
    p = with_parsed(resources)
    return p.select(*keep,
                    F.col("requested_type").alias("resource_type"),
                    string_id(F.col("_v"), F.col("_obj")).alias("resource_id"),
                    F.col("resource").alias("payload"),
                    F.lit(run_time).alias("ingested_at"))


def reject_reason(text: Column, v: Column, obj: Column, requested_type: Column) -> Column:
    """First failing rule: bad_json, missing_id, wrong_type, bad_cast; null when valid."""
    id_ok = (J.json_type(v, "$.id") == F.lit("STRING")) & ~is_blank(J.as_text(v, "$.id"))
    ver_txt = J.as_text(v, "$.meta.versionId")
    upd_txt = J.as_text(v, "$.meta.lastUpdated")
    bad_cast = ((ver_txt.isNotNull() & ~J.is_integer(ver_txt))
                | (upd_txt.isNotNull() & parse_instant(upd_txt).isNull()))
    return (F.when(~obj, F.lit("bad_json"))
            .when(~id_ok, F.lit("missing_id"))
            .when(J.as_text(v, "$.resourceType").isNull()
                  | (J.as_text(v, "$.resourceType") != requested_type), F.lit("wrong_type"))
            .when(bad_cast, F.lit("bad_cast")))


def with_reject_reason(resources: DataFrame) -> DataFrame:
    """``resources`` with the first failing ``reason`` (null when valid)."""
    reason = reject_reason(F.col("resource"), F.col("_v"), F.col("_obj"), F.col("requested_type"))
    return with_parsed(resources).select(*resources.columns, reason.alias("reason"))


def dead_letter_split(resources: DataFrame) -> DataFrame:
    """Every resource with its first failing reason (null when valid); valid plus
    rejected is the input."""
    p = with_parsed(resources)
    return p.select("page_id", "position",
                    F.col("requested_type").alias("resource_type"),
                    string_id(F.col("_v"), F.col("_obj")).alias("resource_id"),
                    reject_reason(F.col("resource"), F.col("_v"), F.col("_obj"),
                                  F.col("requested_type")).alias("reason"))


def _typed(resources: DataFrame, rtype: str) -> DataFrame:
    """Resources requested as ``rtype`` that parse as objects of that resourceType."""
    p = with_parsed(resources.where(F.col("requested_type") == F.lit(rtype)))
    return p.where(F.col("_obj") & (J.as_text(F.col("_v"), "$.resourceType") == F.lit(rtype)))


def _common(v: Column) -> list[Column]:
    return [version_of(v).alias("version"), last_updated_of(v).alias("last_updated")]


def _patient_ref(v: Column) -> Column:
    return J.patient_ref_id(J.as_text(v, "$.subject.reference"))


_IDENT = "array<struct<type: struct<coding: array<struct<code: string>>>, value: string>>"
_TELECOM = "array<struct<system: string, value: string>>"
_EXT = "array<struct<url: string, valueString: string>>"


def stage_patient(resources: DataFrame) -> DataFrame:
    """Patient resources flattened into the columns the masking policy binds to."""
    p = _typed(resources, "Patient")
    v = F.col("_v")
    ident = F.try_variant_get(v, "$.identifier", _IDENT)

    def ident_of(code: str) -> Column:
        hit = F.filter(ident, lambda i: F.get(i["type"]["coding"], 0)["code"] == F.lit(code))
        return F.get(hit, 0)["value"]

    telecom = F.try_variant_get(v, "$.telecom", _TELECOM)

    def tel(system: str) -> Column:
        return F.get(F.filter(telecom, lambda t: t["system"] == F.lit(system)), 0)["value"]

    ext = F.try_variant_get(v, "$.extension", _EXT)
    plan = F.get(F.filter(ext, lambda e: e["url"] == F.lit("urn:example:plan-type")), 0)["valueString"]
    lines = F.try_variant_get(v, "$.address[0].line", "array<string>")
    address = F.when(F.size(lines) > 0, F.array_join(lines, ", "))
    return p.select(
        "page_id", "position",
        J.as_text(v, "$.id").alias("patient_id"),
        ident_of("MR").alias("mrn"), ident_of("SS").alias("ssn"), ident_of("MB").alias("insurance_id"),
        J.as_text(v, "$.name[0].given[0]").alias("first_name"),
        J.as_text(v, "$.name[0].family").alias("last_name"),
        J.as_text(v, "$.gender").alias("gender"),
        J.as_text(v, "$.birthDate").alias("date_of_birth"),
        address.alias("address"),
        J.as_text(v, "$.address[0].postalCode").alias("zip_code"),
        tel("phone").alias("phone"), tel("email").alias("email"),
        plan.alias("plan_type"),
        *_common(v))


def stage_encounter(resources: DataFrame) -> DataFrame:
    """Encounter resources with bare patient ids and length of stay in calendar days."""
    p = _typed(resources, "Encounter")
    v = F.col("_v")
    start, end = J.as_text(v, "$.period.start"), J.as_text(v, "$.period.end")
    stay = F.datediff(iso_date_or_datetime(end), iso_date_or_datetime(start))
    return p.select(
        "page_id", "position",
        J.as_text(v, "$.id").alias("encounter_id"), _patient_ref(v).alias("patient_id"),
        J.as_text(v, "$.status").alias("status"), J.as_text(v, "$.class.code").alias("class_code"),
        start.alias("admission_date"), end.alias("discharge_date"),
        stay.cast("int").alias("stay_days"), *_common(v))


def stage_condition(resources: DataFrame) -> DataFrame:
    p = _typed(resources, "Condition")
    v = F.col("_v")
    return p.select(
        "page_id", "position",
        J.as_text(v, "$.id").alias("condition_id"), _patient_ref(v).alias("patient_id"),
        J.as_text(v, "$.code.coding[0].code").alias("code"),
        J.as_text(v, "$.onsetDateTime").alias("onset_date"), *_common(v))


def stage_observation(resources: DataFrame) -> DataFrame:
    p = _typed(resources, "Observation")
    v = F.col("_v")
    return p.select(
        "page_id", "position",
        J.as_text(v, "$.id").alias("observation_id"), _patient_ref(v).alias("patient_id"),
        J.as_text(v, "$.code.coding[0].code").alias("code"),
        J.as_number(v, "$.valueQuantity.value").alias("value"),
        J.as_text(v, "$.valueQuantity.unit").alias("unit"),
        J.as_text(v, "$.valueString").alias("value_string"),
        J.as_text(v, "$.effectiveDateTime").alias("effective_date"), *_common(v))


def stage_medication_request(resources: DataFrame) -> DataFrame:
    p = _typed(resources, "MedicationRequest")
    v = F.col("_v")
    return p.select(
        "page_id", "position",
        J.as_text(v, "$.id").alias("request_id"), _patient_ref(v).alias("patient_id"),
        J.as_text(v, "$.status").alias("status"), J.as_text(v, "$.intent").alias("intent"),
        J.as_text(v, "$.medicationCodeableConcept.coding[0].code").alias("code"),
        J.as_text(v, "$.authoredOn").alias("authored_date"), *_common(v))


STAGERS = {"Patient": stage_patient, "Encounter": stage_encounter, "Condition": stage_condition,
           "Observation": stage_observation, "MedicationRequest": stage_medication_request}
STAGED_ID = {"Patient": "patient_id", "Encounter": "encounter_id", "Condition": "condition_id",
             "Observation": "observation_id", "MedicationRequest": "request_id"}


def current_staged(staged: DataFrame, id_col: str) -> DataFrame:
    """Per id, the staged row with the highest version, then latest last_updated, then
    greatest page_id and position; null ids are dropped."""
    ranked = staged.where(F.col(id_col).isNotNull())
    return pick_one(ranked, [id_col], [F.col("version"), F.col("last_updated"),
                                       F.col("page_id"), F.col("position")], prefer="max")
