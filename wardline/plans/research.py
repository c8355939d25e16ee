"""De-identified extracts for research."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.plans.activity import encounter_fact
from wardline.plans.results import WriteResult


def keyed_code(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a value's text in hex: stable under one secret, not computable without it.

    A Python function holds the secret. As part of an expression it would stand in
    the query plan, and plans are kept in event logs.
    """
    key = secret.encode()

    @F.pandas_udf("string")
    def code(values: pd.Series) -> pd.Series:
        codes = {v: hmac.new(key, v.encode(), "sha256").hexdigest() for v in values.dropna().unique()}
        return pd.Series([codes.get(v) for v in values], dtype=object)

    return code(value.cast("string"))


def completed_years(birth: str, day: Column) -> Column:
    """Age in completed years; a birthday on 29 February falls on 1 March in other years."""
    later = F.month(day) * 100 + F.dayofmonth(day) < F.month(birth) * 100 + F.dayofmonth(birth)
    return F.year(day) - F.year(birth) - later.cast("int")


def research_extract(encounter: DataFrame, person: DataFrame, care_unit: DataFrame, procedure_rows: DataFrame,
                     med_procedure: DataFrame, secret: str, least_patients: int = 5) -> WriteResult:
    """Encounters with patients under codes and ages in bands of ten years (90 is the last).

    Encounters need a person row, a known unit and an arrival not before birth.
    Groups of age band, unit kind and year with fewer than ``least_patients``
    distinct patients are withheld; the table research_withheld tells how many
    encounters that were. Days count from the patient's first arrival of all.
    """
    day = F.to_date("arrived_at")
    group = ["age_band", "unit_kind", "year"]
    first = encounter.groupBy("patient_id").agg(F.to_date(F.min("arrived_at")).alias("first_day"))
    known = (encounter_fact(encounter.join(care_unit, "unit_id", "left_semi"), care_unit, procedure_rows, med_procedure)
             .join(person.select(F.col("person_id").alias("patient_id"), "birth_date"), "patient_id")
             .where(day >= F.col("birth_date"))
             .join(first, "patient_id")
             .select("patient_id", F.least(F.floor(completed_years("birth_date", day) / 10) * 10, F.lit(90)).cast("int").alias("age_band"),
                     "unit_kind", F.year("arrived_at").alias("year"), F.date_diff(day, "first_day").alias("day_no"),
                     "duration_min", "n_procedures", "max_risk"))
    # few rows: bands, kinds and years
    sizes = (known.groupBy(*group, "patient_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(*group).agg(F.count(F.lit(1)).alias("patients"), F.sum("n").alias("encounters")))
    large = sizes.where(F.col("patients") >= least_patients).select(group)
    extract = known.join(large, group, "left_semi").select(
        keyed_code(F.col("patient_id"), secret).alias("patient_code"), *group, "day_no", "duration_min", "n_procedures", "max_risk")
    withheld = sizes.where(F.col("patients") < least_patients).agg(
        F.coalesce(F.sum("encounters"), F.lit(0)).alias("encounters_withheld"), F.count(F.lit(1)).alias("groups_withheld"))
    return WriteResult(extract, {"research_extract": extract, "research_withheld": withheld})
