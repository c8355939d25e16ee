"""Merging person records that stand for the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import trim_space
from wardline.plans.constraints import normalized_national_id
from wardline.plans.results import WriteResult
from wardline.session import scratch_root

_PATIENT_VALUES = ["insurer_no", "allergies", "blood_type"]


def merged_records(person: DataFrame) -> DataFrame:
    """(merged_id, kept_id) for every person whose national id a smaller person_id holds too."""
    ids = (person.select("person_id", normalized_national_id(F.col("national_id")).alias("national_id"))
           .where(F.col("national_id") != ""))
    shared = ids.groupBy("national_id").agg(F.min("person_id").alias("kept_id"), F.max("person_id").alias("__last"))
    return (ids.join(shared.where("kept_id < __last"), "national_id").where("person_id > kept_id")
            .select(F.col("person_id").alias("merged_id"), "kept_id"))


def repointed(rows: DataFrame, merged: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with merged ids in ``columns`` replaced by the kept ones."""
    for name in columns:
        rows = rows.join(merged.select(F.col("merged_id").alias(name), "kept_id"), name, "left").withColumn(
            name, F.coalesce("kept_id", name)).drop("kept_id")
    return rows


def _first_value(name: str) -> Column:
    """The value of the smallest record id that has one; blank text is none."""
    has = trim_space(name) != ""
    return F.min(F.when(has, F.struct("record_id", name))).getField(name).alias(name)


def _one_role(rows: DataFrame, merged: DataFrame, key: str) -> DataFrame:
    """One row per kept person: that of the smallest record id."""
    rest = [c for c in rows.columns if c != key]
    return (repointed(rows.withColumn("record_id", F.col(key)), merged, key)
            .groupBy(key).agg(F.min(F.struct("record_id", *rest)).alias("row")).select(key, *[f"row.{c}" for c in rest]))


def unify_person_records(person: DataFrame, patient: DataFrame, professional: DataFrame, preceptor: DataFrame,
                         resident: DataFrame, encounter: DataFrame, roster: DataFrame) -> WriteResult:
    """Merge persons with one national id into the record with the smallest person_id.

    Ids are compared without punctuation and blanks; persons without one stay
    apart. Phone and patient data come, each on its own, from the smallest record
    that has a value. The report has one row per kept person. The tables hold one
    row per kept person and role, and encounters and roster rows that point to
    kept persons, so a second run on them merges nothing.
    """
    scratch_root(person.sparkSession)
    merged = merged_records(person).checkpoint()
    people = repointed(person.withColumn("record_id", F.col("person_id")), merged, "person_id")
    kept = people.groupBy("person_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("record_id") != F.col("person_id"), F.col("record_id")))).alias("merged_ids"),
        F.min(F.when(F.col("record_id") == F.col("person_id"), F.col("name"))).alias("name"), _first_value("phone"))
    patients = (repointed(patient.withColumn("record_id", F.col("person_id")), merged, "person_id")
                .groupBy("person_id").agg(*map(_first_value, _PATIENT_VALUES)))
    encounters = repointed(encounter.groupBy(F.col("patient_id").alias("person_id")).agg(F.count(F.lit(1)).alias("n")),
                           merged, "person_id").groupBy("person_id").agg(F.sum("n").alias("n_encounters"))
    report = (kept.join(patients, "person_id", "left").join(encounters, "person_id", "left")
              .select("person_id", "merged_ids", "name", "phone", *_PATIENT_VALUES,
                      F.coalesce("n_encounters", F.lit(0)).alias("n_encounters")))
    persons = (person.drop("phone").join(kept.select("person_id", "phone"), "person_id").select(*person.columns))
    return WriteResult(report, {
        "person": persons, "patient": patients.select(*patient.columns),
        "professional": _one_role(professional, merged, "person_id"),
        "preceptor": _one_role(preceptor, merged, "professional_id"),
        "resident": _one_role(resident, merged, "professional_id"),
        "encounter": repointed(encounter, merged, "patient_id", "resident_id", "preceptor_id").select(*encounter.columns),
        "roster": repointed(roster, merged, "resident_id", "preceptor_id").select(*roster.columns)})
