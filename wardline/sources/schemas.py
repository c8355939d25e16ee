"""Declared schemas of the clinical tables. Tables are always read with these,
never with an inferred schema, so a drifted file fails loudly instead of
silently changing types."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ENCOUNTER_FIELDS = [
    "encounter_id", "arrived_at", "duration_min", "patient_id", "resident_id",
    "preceptor_id", "unit_id", "admitted_at", "discharged_at",
]

ENCOUNTER_STRUCT = _struct(
    ("encounter_id", LongType()), ("arrived_at", TimestampNTZType()),
    ("duration_min", IntegerType()), ("patient_id", LongType()),
    ("resident_id", LongType()), ("preceptor_id", LongType()),
    ("unit_id", LongType()), ("admitted_at", TimestampNTZType()),
    ("discharged_at", TimestampNTZType()),
)

SCHEMAS: dict[str, StructType] = {
    "care_unit": _struct(("unit_id", LongType()), ("name", StringType()),
                         ("kind", StringType()), ("bed_capacity", IntegerType())),
    "med_procedure": _struct(("procedure_id", LongType()), ("code", StringType()),
                             ("name", StringType()), ("typical_min", IntegerType()),
                             ("risk", StringType()),
                             ("observed_mean_min", DecimalType(20, 4))),
    "person": _struct(("person_id", LongType()), ("name", StringType()),
                      ("national_id", StringType()), ("birth_date", DateType()),
                      ("club_fan", BooleanType()), ("phone", StringType())),
    "patient": _struct(("person_id", LongType()), ("insurer_no", StringType()),
                       ("allergies", StringType()), ("blood_type", StringType())),
    "professional": _struct(("person_id", LongType()), ("license_no", StringType()),
                            ("hired_on", DateType()), ("specialty", StringType())),
    "preceptor": _struct(("professional_id", LongType()), ("degree", StringType())),
    "resident": _struct(("professional_id", LongType()),
                        ("residency_year", StringType())),
    "encounter": ENCOUNTER_STRUCT,
    "encounter_procedure": _struct(
        ("encounter_id", LongType()), ("procedure_id", LongType()),
        ("quantity", IntegerType()), ("actual_min", IntegerType()),
        ("started_at", TimestampNTZType()), ("note", StringType()),
        ("billed", BooleanType())),
    "roster": _struct(("roster_id", LongType()), ("weekday", StringType()),
                      ("shift", StringType()), ("unit_id", LongType()),
                      ("resident_id", LongType()), ("preceptor_id", LongType()),
                      ("version", IntegerType())),
    "encounter_intake": _struct(
        ("request_id", LongType()), ("received_at", TimestampNTZType()),
        ("arrived_at", TimestampNTZType()), ("duration_min", IntegerType()),
        ("patient_id", LongType()), ("resident_id", LongType()),
        ("preceptor_id", LongType()), ("unit_id", LongType()),
        ("procedures_json", StringType())),
    "encounter_change": _struct(
        ("change_id", LongType()), ("changed_at", TimestampNTZType()),
        ("op", StringType()), ("actor", StringType()), ("encounter_id", LongType()),
        ("before", ENCOUNTER_STRUCT), ("after", ENCOUNTER_STRUCT)),
    "shift_hours": _struct(("shift_id", LongType()), ("shift", StringType()), ("starts_min", IntegerType()),
                           ("ends_min", IntegerType())),
    "roster_request": _struct(
        ("request_id", LongType()), ("requested_at", TimestampNTZType()), ("op", StringType()),
        ("roster_id", LongType()), ("expected_version", IntegerType()), ("weekday", StringType()),
        ("shift", StringType()), ("unit_id", LongType()), ("resident_id", LongType()),
        ("preceptor_id", LongType())),
}

# Columns of every procedure row, the natural identity of a row that has no key.
PROCEDURE_ROW_COLUMNS = [f.name for f in SCHEMAS["encounter_procedure"].fields]
