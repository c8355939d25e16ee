"""The nightly encounter load: change feed, new requests and retention in one version.

Each step works on the tables that the one before left. All of them are written as
one version, so readers see last night's tables until the whole load is done, and a
load that stopped can be run again from the same inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import ntz_literal
from wardline.operators.blocks import union_all
from wardline.plans.changes import image_json, latest_changes
from wardline.plans.registration import register_encounters
from wardline.plans.results import WriteResult
from wardline.plans.writes import max_key, procedure_observed_mean
from wardline.session import scratch_root
from wardline.sources.schemas import ENCOUNTER_FIELDS, PROCEDURE_ROW_COLUMNS


def nightly_encounter_load(encounter: DataFrame, procedure_rows: DataFrame, changes: DataFrame, intake: DataFrame, patient: DataFrame,
                           resident: DataFrame, preceptor: DataFrame, care_unit: DataFrame, med_procedure: DataFrame,
                           cutoff: dt.datetime = dt.datetime(2024, 1, 1)) -> WriteResult:
    """Apply the feed, register the requests, then purge encounters that arrived before ``cutoff``.

    The report is the audit: one row per step ('feed', 'register', 'purge') and
    encounter that the step wrote or removed, with its state before and after as JSON.
    Replaying these rows on ``encounter`` gives the new encounter table. New encounters
    are numbered after every id of the table and the feed, so that an id which the feed
    deleted is never used again.

    Tables: encounter, encounter_procedure, the procedure rows that were added and
    removed by themselves, the catalog with the means of procedures that gained rows,
    rejected requests with their reason, and the audit.
    """
    scratch_root(encounter.sparkSession)
    image = F.struct(*[F.col(f) for f in ENCOUNTER_FIELDS])
    old = encounter.select(F.col("encounter_id").alias("__id"), image.alias("before"))
    fed = old.join(latest_changes(changes), F.col("__id") == F.col("__eid"), "full_outer")
    touched = F.col("__l").isNotNull()
    # the image's own id may differ from the row's; the change names the encounter
    written = F.struct(F.col("__eid").alias("encounter_id"), *[F.col(f"__l.after.{f}").alias(f) for f in ENCOUNTER_FIELDS[1:]])
    fed = fed.select(F.coalesce("__id", "__eid").alias("encounter_id"), "before", touched.alias("touched"),
                     F.when(~touched, F.col("before")).when(F.col("__l.op") != "DELETE", written).alias("after")).checkpoint()

    ids = union_all([max_key(encounter, "encounter_id"), max_key(changes, "encounter_id")])
    registered = register_encounters(intake, encounter, patient, resident, preceptor, care_unit, med_procedure,
                                     key_base=ids.agg(F.max("base").alias("base"))).tables
    new = registered["encounter_appended"].select("encounter_id", image.alias("after"))
    current = fed.where("after IS NOT NULL").select("encounter_id", "after").unionByName(new)
    old_enough = F.coalesce(F.col("after.arrived_at") < ntz_literal(cutoff), F.lit(False))

    none = F.lit(None).cast("string")
    audit = union_all([
        fed.where("touched AND (before IS NOT NULL OR after IS NOT NULL)").select(
            F.lit("feed").alias("step"), "encounter_id", F.when(F.col("before").isNull(), "INSERT").when(F.col("after").isNull(), "DELETE")
            .otherwise("UPDATE").alias("op"), image_json(F.col("before")).alias("before_json"), image_json(F.col("after")).alias("after_json")),
        new.select(F.lit("register").alias("step"), "encounter_id", F.lit("INSERT").alias("op"), none.alias("before_json"),
                   image_json(F.col("after")).alias("after_json")),
        current.where(old_enough).select(F.lit("purge").alias("step"), "encounter_id", F.lit("DELETE").alias("op"),
                                         image_json(F.col("after")).alias("before_json"), none.alias("after_json"))])

    gone = fed.where("before IS NOT NULL AND after IS NULL").select("encounter_id").unionByName(current.where(old_enough).select("encounter_id"))
    rows = procedure_rows.select(*PROCEDURE_ROW_COLUMNS)
    added = registered["encounter_procedure_appended"].join(gone, "encounter_id", "left_anti").select(*PROCEDURE_ROW_COLUMNS)
    kept = rows.join(gone, "encounter_id", "left_anti").select(*PROCEDURE_ROW_COLUMNS).unionByName(added)
    means = procedure_observed_mean(med_procedure, kept, touched=added.select("procedure_id"))
    return WriteResult(audit, {
        "encounter": current.where(~old_enough).select("after.*"), "encounter_procedure": kept, "encounter_procedure_added": added,
        "encounter_procedure_removed": rows.join(gone, "encounter_id", "left_semi").select(*PROCEDURE_ROW_COLUMNS),
        "med_procedure": means.tables["med_procedure"], "registration_rejections": registered["registration_rejections"],
        "encounter_audit": audit})
