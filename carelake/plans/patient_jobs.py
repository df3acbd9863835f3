"""Masking, publication and reporting jobs over the flat EHR extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import hl7 as H
from carelake.functions import masking as M
from carelake.functions.dates import date_prefix
from carelake.functions.patterns import scrub
from carelake.functions.text import is_blank, py_strip, stripped_or_null
from carelake.functions.tokens import hmac_sha256_hex, join_token, token
from carelake.operators import masking as MO
from carelake.operators.checks import phi_leak_check as leak_report
from carelake.operators.checks import shape_violation, total_violations
from carelake.operators.ehr import current_encounters, current_patients
from carelake.operators.identity import connected_ids
from carelake.operators.merge import desc_ts, merge_into, read_current, write_version
from carelake.operators.zone import holds_key, rekeyed, zone_folder
from carelake.plans import defaults as D
from carelake.plans.fhir_jobs import stage_patient
from carelake.session import lake_root, resolve_key, resolve_new_key
from carelake.sources.tables import read_table

TOKEN_FIELDS = ("patient_id", "mrn", "ssn", "insurance_id")
ENCOUNTER_CLASSES = ("inpatient", "outpatient", "emergency", "virtual")


def _patients(spark, source_dir):
    return read_table(spark, source_dir, "ehr_patients")


def _encounters(spark, source_dir):
    return read_table(spark, source_dir, "ehr_encounters")


def _populations(spark, source_dir):
    return read_table(spark, source_dir, "zip_populations")


def tokenize_columns(spark: SparkSession, source_dir: str, key=None, columns=TOKEN_FIELDS) -> DataFrame:
    """Identifier columns replaced by keyed tokens; other columns unchanged."""
    return MO.tokenize_columns(_patients(spark, source_dir), resolve_key(spark, key), columns)


def redact_columns(spark: SparkSession, source_dir: str,
                   columns=("first_name", "last_name", "address", "phone", "email"),
                   placeholder: str = M.REDACTED) -> DataFrame:
    """Direct identifiers replaced by a placeholder ("" when blank)."""
    return MO.redact_columns(_patients(spark, source_dir), columns, placeholder)


def generalize_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """ZIP codes reduced to their first three ASCII digits."""
    return MO.generalize_zip_column(_patients(spark, source_dir))


def generalize_date(spark: SparkSession, source_dir: str, keep_year: bool = True) -> DataFrame:
    """Birth dates reduced to their first stand-alone year or a redaction marker."""
    return MO.generalize_date_column(_patients(spark, source_dir), keep_year=keep_year)


def mask_ssn_mrn(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """SSNs and MRNs tokenized without format validation."""
    return MO.tokenize_columns(_patients(spark, source_dir), resolve_key(spark, key), ("mrn", "ssn"))


def mask_phone_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone numbers and email addresses redacted."""
    return MO.redact_columns(_patients(spark, source_dir), ("phone", "email"))


def suppress_columns(spark: SparkSession, source_dir: str, columns=("photo", "biometric_id")) -> DataFrame:
    """The chosen columns left out entirely."""
    return MO.suppress_columns(_patients(spark, source_dir), columns)


def mask_table(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """The default policy applied by exact column name; unknown columns pass through."""
    return MO.mask_table(_patients(spark, source_dir), resolve_key(spark, key))


def zip_population_rule(spark: SparkSession, source_dir: str, threshold: int = D.ZIP_THRESHOLD) -> DataFrame:
    """ZIP prefixes of sparsely populated or unknown areas replaced by '000'."""
    return MO.apply_zip_population_rule(_patients(spark, source_dir), _populations(spark, source_dir),
                                        "zip_code", threshold)


def age_cap(spark: SparkSession, source_dir: str, as_of: str = D.AS_OF) -> DataFrame:
    """Ages over 89 pooled as '90+' with the revealing birth year blanked."""
    out = MO.age_cap(_patients(spark, source_dir), as_of)
    return out.select("patient_id", "source_system", "record_version", "age_group", "birth_year")


def strict_policy(spark: SparkSession, source_dir: str, key=None, as_of: str = D.AS_OF,
                  threshold: int = D.ZIP_THRESHOLD) -> DataFrame:
    """Eighteen-identifier masking with small-area ZIPs, capped ages and an allow list."""
    return MO.strict_policy(_patients(spark, source_dir), resolve_key(spark, key),
                            _populations(spark, source_dir), as_of, threshold)


def masking_audit(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """Per row and column: the strategy that applied and the masked value, never raw."""
    return MO.masking_audit(_patients(spark, source_dir), resolve_key(spark, key))


def mart_compliance(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """Masked, empty and unparseable values per policy field and strategy."""
    return MO.compliance_counts(_patients(spark, source_dir), resolve_key(spark, key))


def phi_leak_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leak report of the patient table as given (a masked table is checked the same way)."""
    return leak_report(_patients(spark, source_dir))


def free_text_scrub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails, phone numbers, SSN-like numbers and IP addresses replaced in notes."""
    p = _patients(spark, source_dir)
    text, count = scrub(F.col("notes"))
    return p.select("patient_id", "record_version", "source_system",
                    text.alias("notes_scrubbed"), count.alias("replaced"))


def token_key_rotation(spark: SparkSession, source_dir: str, old_key=None, new_key=None) -> DataFrame:
    """Old token to new token for every distinct identifier value; no raw value is kept.

    The mapping is written to the lake, and the patient master is copied under the new key.
    ``clean_zone_rekey`` rotates a whole zone.
    """
    k1 = resolve_key(spark, old_key)
    k2 = resolve_new_key(spark, new_key)
    if k1 == k2:
        raise ValueError("the new key must differ from the old key")
    p = _patients(spark, source_dir)
    pairs = p.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), py_strip(F.col(c)).alias("value")) for c in TOKEN_FIELDS
    ])).alias("_p")).select("_p.*").where(F.col("value") != F.lit("")).distinct()
    mapping = pairs.select("field", hmac_sha256_hex(F.col("value"), k1).alias("old_token"),
                           hmac_sha256_hex(F.col("value"), k2).alias("new_token"))
    mapping = spark.read.parquet(write_version(mapping, f"{lake_root(spark, source_dir)}/token_rotation"))
    clean = clean_zone(spark, source_dir)
    if holds_key(spark, clean, k1):
        master = read_current(spark, f"{zone_folder(spark, clean, k1)}/patient_master")
        if master is not None:
            # The copy waits in a zone of its own until all jobs run under the new key.
            rotated = f"{lake_root(spark, source_dir)}/rotated"
            write_version(rekeyed(master, mapping.select("old_token", "new_token").distinct(), list(TOKEN_FIELDS)), f"{zone_folder(spark, rotated, k2)}/patient_master")
    return mapping


def clean_zone(spark: SparkSession, source_dir: str) -> str:
    """The zone that the publishing jobs write, all under one key."""
    return f"{lake_root(spark, source_dir)}/clean"


def _winner_tokens(patients: DataFrame, key: bytes) -> DataFrame:
    win = current_patients(patients)
    return win.select(token(F.col("patient_id"), key).alias("patient_token"), "gender", "plan_type")


def token_join(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """Encounters linked to current patients by token only; blank tokens never match."""
    k = resolve_key(spark, key)
    pats = _winner_tokens(_patients(spark, source_dir), k)
    enc = _encounters(spark, source_dir).select(
        join_token(F.col("patient_id"), k).alias("_tok"), "encounter_id", "encounter_class")
    j = enc.join(pats, enc["_tok"] == pats["patient_token"], "inner")
    return j.select("patient_token", "encounter_id", "encounter_class", "gender", "plan_type")


def patient_master_upsert(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """Upsert the current masked row of every patient into the clean patient master."""
    k = resolve_key(spark, key)
    p = _patients(spark, source_dir)
    win = current_patients(p).drop("patient_id").withColumnRenamed("raw_patient_id", "patient_id")
    masked = MO.mask_table(win.select(*p.columns), k)
    root = f"{zone_folder(spark, clean_zone(spark, source_dir), k)}/patient_master"
    ranking = [-F.col("record_version"), desc_ts(F.col("extracted_at")), F.col("source_system")]
    return merge_into(spark, root, masked, ["patient_id"], ranking, prefer="min")


def duplicate_patients_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients whose distinct extract rows disagree, naming the fields in conflict."""
    fields = ("mrn", "ssn", "first_name", "last_name", "date_of_birth", "zip_code", "address",
              "phone", "email", "insurance_id")
    p = _patients(spark, source_dir)
    d = p.withColumn("_pid", stripped_or_null(F.col("patient_id"))).where(F.col("_pid").isNotNull()).distinct()
    # Two or more distinct non-null values exactly when the least and greatest differ,
    # which needs no distinct aggregation per field.
    agg = d.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_system").alias("sources"),
        *[F.min(f).alias(f"_lo_{f}") for f in fields], *[F.max(f).alias(f"_hi_{f}") for f in fields])
    names = F.filter(F.array(*[F.when(F.col(f"_lo_{f}") != F.col(f"_hi_{f}"), F.lit(f)) for f in sorted(fields)]),
                     lambda x: x.isNotNull())
    return agg.where(F.col("rows") >= 2).select(
        F.col("_pid").alias("patient_id"), "rows", "sources", names.alias("conflicting_fields"))


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient ids grouped transitively by shared SSN digits or MRN."""
    p = _patients(spark, source_dir).select(
        stripped_or_null(F.col("patient_id")).alias("id"),
        F.regexp_replace(F.col("ssn"), "[^0-9]", "").alias("_ssn"),
        stripped_or_null(F.col("mrn")).alias("_mrn")).where(F.col("id").isNotNull())
    ssn_links = p.where(F.length("_ssn") == 9).select("id", F.concat(F.lit("S:"), "_ssn").alias("link_key"))
    mrn_links = p.where(F.col("_mrn").isNotNull()).select("id", F.concat(F.lit("M:"), "_mrn").alias("link_key"))
    labels = connected_ids(ssn_links.unionByName(mrn_links), p.select("id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select(
        F.col("id").alias("patient_id"), "cluster_id", F.col("cluster_size").cast("bigint"))


def approx_distinct_patients_by_zip3(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per ZIP prefix (HyperLogLog++, ~1% error)."""
    p = _patients(spark, source_dir).select(M.zip3(F.col("zip_code")).alias("zip3"),
                                            stripped_or_null(F.col("patient_id")).alias("pid"))
    return p.where(F.col("pid").isNotNull()).groupBy("zip3").agg(
        F.approx_count_distinct("pid", rsd).alias("patients_estimate"))


_BANDS = [(0, 17, "0-17"), (18, 34, "18-34"), (35, 49, "35-49"), (50, 64, "50-64"), (65, 89, "65-89")]


def patient_age_bands(spark: SparkSession, source_dir: str, as_of: str = D.AS_OF) -> DataFrame:
    """Current patients by age band and gender, everyone over 89 pooled."""
    win = current_patients(_patients(spark, source_dir))
    age = M.completed_years(M.birth_date(F.col("date_of_birth")), F.to_date(F.lit(as_of)))
    band = F.when(age.isNull(), F.lit("unknown"))
    for lo, hi, name in _BANDS:
        band = band.when(age.between(lo, hi), F.lit(name))
    band = band.otherwise(F.lit("90+"))
    return win.groupBy(band.alias("band"), "gender").agg(F.count(F.lit(1)).alias("patients"))


def quasi_identifier_groups(spark: SparkSession, source_dir: str, k: int = D.K_ANONYMITY,
                            as_of: str = D.AS_OF, threshold: int = D.ZIP_THRESHOLD) -> DataFrame:
    """(ZIP prefix, birth year, gender) combinations shared by fewer than k patients."""
    p = _patients(spark, source_dir)
    win = current_patients(p, tie_break=[F.col("zip_code"), F.col("date_of_birth")])
    z = MO.apply_zip_population_rule(win, _populations(spark, source_dir), "zip_code", threshold, out="_zip3")
    group = M.age_group(M.birth_date(F.col("date_of_birth")), F.to_date(F.lit(as_of)))
    year = F.when(group == F.lit("90+"), F.lit("")).otherwise(M.generalize_date(F.col("date_of_birth")))
    out = z.groupBy(F.col("_zip3").alias("zip3"), year.alias("birth_year"), "gender") \
        .agg(F.count(F.lit(1)).alias("patients"))
    return out.withColumn("small", F.col("patients") < F.lit(k))


def strict_check_policy() -> dict:
    pol = {c: MO.Strategy.TOKEN for c in MO.STRICT_TOKEN}
    pol.update({c: MO.Strategy.REDACT for c in MO.STRICT_REDACT})
    pol.update({"zip_code": MO.Strategy.GENERALIZE, "date_of_birth": MO.Strategy.GENERALIZE})
    return pol


class PublicationBlocked(RuntimeError):
    """Raised when masked rows fail the leak check; nothing was written."""


def publish_checked(masked: DataFrame, path: str, policy: dict, patterns: bool = True, rules: dict | None = None) -> DataFrame:
    """Write ``masked`` as a new version at ``path`` only if the leak check finds nothing.

    Masking is a cheap projection, so the write computes it again rather than caching the whole
    table. ``rules`` names the generalisation of columns whose name does not tell it.
    """
    spark = masked.sparkSession
    if patterns:
        report = leak_report(masked, policy, case_insensitive=True)
    else:
        cols = [f.name for f in masked.schema.fields if f.name in policy]
        report = masked.agg(*[F.count_if(shape_violation(F.col(c), (rules or {}).get(c, c), policy[c])).alias(c) for c in cols]) \
            .select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                 F.col(c).alias("violations")) for c in cols])).alias("r")) \
            .select("r.*")
    bad = total_violations(report)
    if bad:
        raise PublicationBlocked(f"{bad} masked values break their shape or show identifiers")
    written = write_version(masked, path)
    return spark.read.schema(masked.schema).parquet(written)


def clean_zone_publish(spark: SparkSession, source_dir: str, key=None, as_of: str = D.AS_OF,
                       clean_path: str | None = None) -> DataFrame:
    """Strict-policy patients, leak-checked, then written to the clean zone."""
    k = resolve_key(spark, key)
    masked = strict_policy(spark, source_dir, k, as_of)
    path = clean_path or f"{zone_folder(spark, clean_zone(spark, source_dir), k)}/patients"
    return publish_checked(masked, path, strict_check_policy())


def clean_encounters_publish(spark: SparkSession, source_dir: str, key=None,
                             clean_path: str | None = None) -> DataFrame:
    """Encounters masked with the default policy and linked to patients by token only."""
    k = resolve_key(spark, key)
    masked = MO.mask_table(_encounters(spark, source_dir), k)
    path = clean_path or f"{zone_folder(spark, clean_zone(spark, source_dir), k)}/encounters"
    pol = {c: s for c, s in MO.DEFAULT_POLICY.items() if c in masked.columns}
    return publish_checked(masked, path, pol, patterns=False)


def mart_population_health(spark: SparkSession, source_dir: str, key=None) -> DataFrame:
    """Distinct patients and encounters by ZIP prefix and admission year.

    Patients and encounters are masked separately and joined on the patient token, so
    the mart is built from de-identified data only.
    """
    k = resolve_key(spark, key)
    pats = current_patients(_patients(spark, source_dir)).select(
        join_token(F.col("patient_id"), k).alias("ptok"), M.zip3(F.col("zip_code")).alias("zip3"))
    enc = current_encounters(_encounters(spark, source_dir)).where(F.col("admit_date").isNotNull()) \
        .select("encounter_id", join_token(F.col("patient_id"), k).alias("etok"),
                F.year("admit_date").alias("admission_year"))
    j = enc.join(pats, enc["etok"] == pats["ptok"], "left")
    return j.groupBy("zip3", "admission_year").agg(
        F.count_distinct("etok").alias("patients"), F.count_distinct("encounter_id").alias("encounters"))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient ids referenced by encounters or claims that no patient extract holds."""
    known = _patients(spark, source_dir).select(py_strip(F.col("patient_id")).alias("pid")).distinct()

    def refs(df, name):
        return df.select(F.lit(name).alias("source"), py_strip(F.col("patient_id")).alias("pid")) \
            .where(F.col("pid") != F.lit(""))

    both = refs(_encounters(spark, source_dir), "ehr_encounters").unionByName(
        refs(read_table(spark, source_dir, "claim_extracts"), "claim_extracts"))
    return both.join(known, "pid", "left_anti").groupBy("source", F.col("pid").alias("patient_id")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Not-null, unique, accepted-value and relationship rules with failing row counts."""
    pats = _patients(spark, source_dir)
    enc = _encounters(spark, source_dir)
    claims = read_table(spark, source_dir, "claim_extracts")
    p_rules = pats.agg(F.count_if(is_blank(F.col("patient_id"))).alias("patients_id_not_blank"))
    e_rules = enc.agg(
        F.count_if(is_blank(F.col("patient_id"))).alias("encounters_id_not_blank"),
        F.count_if(F.col("encounter_class").isNull() | ~F.col("encounter_class").isin(*ENCOUNTER_CLASSES))
        .alias("encounter_class_accepted"),
        F.count_if(date_prefix(F.col("discharge_date")) < date_prefix(F.col("admission_date")))
        .alias("discharge_after_admission"))
    dup = enc.groupBy("encounter_id", "record_version").count() \
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("encounters_unique"))
    known = pats.select(py_strip(F.col("patient_id")).alias("pid")).distinct()
    missing = enc.select(py_strip(F.col("patient_id")).alias("pid")).where(F.col("pid") != F.lit("")) \
        .join(known, "pid", "left_anti").agg(F.count(F.lit(1)).alias("encounters_patient_exists"))
    status = F.lower(py_strip(F.col("status")))
    c_rules = claims.agg(
        F.count_if(is_blank(F.col("claim_id"))).alias("claims_id_not_blank"),
        F.count_if(F.col("status").isNull() | ~status.isin("paid", "open", "denied"))
        .alias("claim_status_accepted"))
    parts = [p_rules, e_rules, dup, missing, c_rules]
    rows = []
    for part in parts:
        names = part.columns
        rows.append(part.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("rule_name"), F.col(n).cast("bigint").alias("failures"))
            for n in names])).alias("r")).select("r.*"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.withColumn("passed", F.col("failures") == F.lit(0))


def cross_source_patient_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every patient id, which sources know it (presence only)."""
    sources = ["ehr", "fhir", "hl7", "encounters", "claims"]
    hl7 = read_table(spark, source_dir, "hl7_messages").select(
        F.explode(H.all_segments(H.segments(F.col("message")), "PID")).alias("seg")) \
        .select(F.explode(H.repetitions(H.field(H.fields(F.col("seg")), 3))).alias("rep")) \
        .where(H.component(F.col("rep"), 5) == F.lit("MR")).select(H.component(F.col("rep"), 1).alias("pid"))
    parts = {
        "ehr": _patients(spark, source_dir).select(F.col("patient_id").alias("pid")),
        "fhir": stage_patient(spark, source_dir).select(F.col("patient_id").alias("pid")),
        "hl7": hl7,
        "encounters": _encounters(spark, source_dir).select(F.col("patient_id").alias("pid")),
        "claims": read_table(spark, source_dir, "claim_extracts").select(F.col("patient_id").alias("pid")),
    }
    union = None
    for i, name in enumerate(sources):
        part = parts[name].select(py_strip(F.col("pid")).alias("patient_id")) \
            .where(F.col("patient_id") != F.lit("")).distinct() \
            .select("patient_id", F.lit(1 << i).alias("bit"))
        union = part if union is None else union.unionByName(part)
    agg = union.groupBy("patient_id").agg(F.bit_or("bit").alias("bits"))
    flags = [((F.col("bits").bitwiseAND(F.lit(1 << i))) != 0).alias(f"in_{n}") for i, n in enumerate(sources)]
    return agg.select("patient_id", *flags, F.bit_count("bits").cast("int").alias("sources"))
