"""Bulk registration of encounters from intake requests.

A request carries the encounter header and a JSON list of procedures. Each
request is assessed as a whole: it is accepted with all its procedure rows or
rejected with the first failing rule. All per-line checks except the catalog
lookup run inside the request row with higher-order array functions, so the
only shuffles are the key lookups and the dense numbering of accepted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.procedure_json import parse_lines
from wardline.operators.blocks import key_flags
from wardline.operators.keys import dense_rank_keys
from wardline.plans.changes import audit_rows
from wardline.plans.results import WriteResult
from wardline.plans.writes import distinct_requests, max_key, procedure_observed_mean
from wardline.session import scratch_root
from wardline.sources.schemas import ENCOUNTER_FIELDS, PROCEDURE_ROW_COLUMNS

# Rejection reasons in the order they are checked; the first failing one wins.
REASONS = [
    "arrival_null", "bad_duration", "unknown_patient", "unknown_resident", "unknown_preceptor",
    "unknown_unit", "not_array", "empty_list", "bad_element", "unknown_procedure",
    "duplicate_procedure", "started_before_arrival", "bad_quantity", "bad_value",
]


def intake_procedure_lines(intake: DataFrame) -> DataFrame:
    """One typed row per element of every request's JSON procedure array."""
    req = distinct_requests(intake).select("request_id", parse_lines(F.col("procedures_json")).alias("__l"))
    # posexplode_outer keeps Spark from inferring a size() filter that would
    # evaluate the whole parse a second time; rows without elements drop here.
    exploded = req.select("request_id", F.posexplode_outer("__l").alias("__p", "__e")).where(
        F.col("__p").isNotNull())
    return exploded.select(
        "request_id", (F.col("__p") + 1).cast("int").alias("position"),
        "__e.procedure_id", "__e.quantity", "__e.actual_min", "__e.started_at", "__e.note", "__e.billed",
        "__e.element_ok")


def _assess(intake: DataFrame, patient: DataFrame, resident: DataFrame, preceptor: DataFrame,
           care_unit: DataFrame, med_procedure: DataFrame) -> DataFrame:
    """Requests with parsed lines, the first failing reason and its detail."""
    req = distinct_requests(intake).withColumn("__lines", parse_lines(F.col("procedures_json")))
    req = key_flags(req, "request_id", {
        "__pat": ("patient_id", patient, "person_id"),
        "__res": ("resident_id", resident, "professional_id"),
        "__pre": ("preceptor_id", preceptor, "professional_id"),
        "__unit": ("unit_id", care_unit, "unit_id")})

    # Catalog check: distinct (request, procedure id) pairs against the catalog.
    ids = req.select("request_id", F.explode("__lines.procedure_id").alias("procedure_id")).where(
        F.col("procedure_id").isNotNull()).distinct()
    unknown = (ids.join(med_procedure.select("procedure_id"), "procedure_id", "left_anti")
               .groupBy("request_id").agg(F.array_sort(F.collect_list("procedure_id")).alias("__unknown")))
    req = req.join(unknown, "request_id", "left")

    lines = F.col("__lines")
    pids = F.transform(lines, lambda e: e["procedure_id"])
    dup_ids = F.array_sort(F.array_distinct(F.filter(
        pids, lambda p: F.size(F.filter(pids, lambda q: q == p)) > 1)))
    early = F.size(F.filter(lines, lambda e: e["started_at"] < F.col("arrived_at")))
    checks = [
        ("arrival_null", F.col("arrived_at").isNull(), F.lit("arrival time missing")),
        ("bad_duration", F.col("duration_min").isNotNull() & (F.col("duration_min") <= 0),
         F.format_string("duration %d is not positive", F.col("duration_min"))),
        ("unknown_patient", ~F.col("__pat"), F.format_string("patient %s not found", F.col("patient_id").cast("string"))),
        ("unknown_resident", ~F.col("__res"), F.format_string("resident %s not found", F.col("resident_id").cast("string"))),
        ("unknown_preceptor", ~F.col("__pre"),
         F.format_string("preceptor %s not found", F.col("preceptor_id").cast("string"))),
        ("unknown_unit", ~F.col("__unit"), F.format_string("unit %s not found", F.col("unit_id").cast("string"))),
        ("not_array", lines.isNull(), F.lit("procedure list is not a JSON array")),
        ("empty_list", F.size(lines) == 0, F.lit("procedure list is empty")),
        ("bad_element", F.exists(lines, lambda e: ~e["id_ok"]),
         F.format_string("%d element(s) without an integer procedure_id",
                         F.size(F.filter(lines, lambda e: ~e["id_ok"])))),
        ("unknown_procedure", F.col("__unknown").isNotNull(),
         F.concat(F.lit("unknown procedure ids: "), F.array_join(F.col("__unknown").cast("array<string>"), ", "))),
        ("duplicate_procedure", F.size(F.array_distinct(pids)) < F.size(pids),
         F.concat(F.lit("repeated procedure ids: "), F.array_join(dup_ids.cast("array<string>"), ", "))),
        ("started_before_arrival", early > 0, F.format_string("%d procedure(s) start before arrival", early)),
        ("bad_quantity", F.exists(lines, lambda e: e["quantity"] <= 0), F.lit("quantity must be positive")),
        ("bad_value", F.exists(lines, lambda e: ~e["converted"]), F.lit("a procedure field does not convert")),
    ]
    reason, detail = None, None
    for name, cond, text in checks:
        c = F.coalesce(cond, F.lit(False))
        reason = F.when(c, F.lit(name)) if reason is None else reason.when(c, F.lit(name))
        detail = F.when(c, text) if detail is None else detail.when(c, text)
    return req.withColumn("reason", reason).withColumn("detail", detail)


def register_encounters(intake: DataFrame, encounter: DataFrame, patient: DataFrame,
                        resident: DataFrame, preceptor: DataFrame, care_unit: DataFrame,
                        med_procedure: DataFrame, procedure_rows: DataFrame | None = None,
                        actor: str = "register_encounters", key_base: DataFrame | None = None) -> WriteResult:
    """Register each request with all its procedure rows, or reject it.

    Accepted requests get encounter ids after the current maximum (or after
    ``key_base``, a one-row DataFrame with column ``base``), dense in
    request_id order. Tables returned: the encounter table with the new rows, the
    new encounters and procedure rows by themselves (quantity default 1, billed
    default false), rejections with a readable detail and one INSERT audit row per
    accepted encounter. With ``procedure_rows``, also that table with the new rows
    and the catalog with observed means recomputed for the procedures they touch.

    The assessed requests (with their parsed lines) feed five outputs, so they
    are checkpointed once to the shared scratch folder: each JSON list is
    parsed exactly once and a lost executor never forces a re-parse.
    """
    scratch_root(intake.sparkSession)
    assessed = _assess(intake, patient, resident, preceptor, care_unit, med_procedure).checkpoint(eager=True)
    accepted = assessed.where(F.col("reason").isNull())
    base = key_base if key_base is not None else max_key(encounter, "encounter_id")
    keys = dense_rank_keys(accepted.select("request_id"), "request_id", "encounter_id", base=base)
    report = (assessed.join(keys, "request_id", "left").select(
        "request_id", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"),
        "reason", "encounter_id",
        F.when(F.col("reason").isNull(), F.size("__lines")).otherwise(F.lit(0)).cast("int").alias("n_procedures")))

    acc = accepted.join(keys, "request_id")
    new_encounters = acc.select(
        "encounter_id", "arrived_at", "duration_min", "patient_id", "resident_id", "preceptor_id", "unit_id",
        F.lit(None).cast("timestamp_ntz").alias("admitted_at"),
        F.lit(None).cast("timestamp_ntz").alias("discharged_at"))
    new_rows = acc.select("encounter_id", F.explode("__lines").alias("__e")).select(
        "encounter_id", "__e.procedure_id", "__e.quantity", "__e.actual_min", "__e.started_at", "__e.note",
        "__e.billed")
    rejections = assessed.where(F.col("reason").isNotNull()).select("request_id", "reason", "detail")
    image = F.struct(*[F.col(f) for f in ENCOUNTER_FIELDS])
    audit = audit_rows(new_encounters.select(
        F.xxhash64(F.lit("register_encounters"), F.col("encounter_id")).alias("change_id"), "encounter_id",
        F.lit("INSERT").alias("op"), F.lit(actor).alias("actor"), F.localtimestamp().alias("changed_at"),
        F.lit(None).cast(new_encounters.select(image.alias("i")).schema["i"].dataType).alias("before"),
        image.alias("after")))
    tables = {"encounter": encounter.select(*ENCOUNTER_FIELDS).unionByName(new_encounters), "encounter_appended": new_encounters, "encounter_procedure_appended": new_rows,
              "registration_rejections": rejections, "encounter_audit_appended": audit}
    if procedure_rows is not None:
        all_rows = procedure_rows.select(*PROCEDURE_ROW_COLUMNS).unionByName(new_rows)
        tables["encounter_procedure"] = all_rows
        tables["med_procedure"] = procedure_observed_mean(
            med_procedure, all_rows, touched=new_rows.select("procedure_id")).tables["med_procedure"]
    return WriteResult(report, tables)
