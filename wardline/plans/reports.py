"""End-user reports over encounters, staff, patients, units and the roster.

Every report is one lazy DataFrame plan. Large facts (encounters, procedure
rows) are aggregated before they meet a dimension, so joins see one row per
key; dimension sizes are left to Spark's size checks (static statistics and
AQE runtime statistics) to decide between broadcast and shuffle joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wardline.functions.columns import (
    blank_to_null, like_contains, micros_between, minutes_between, month_text,
    ntz_literal, ratio_half_away,
)
from wardline.operators.blocks import distinct_procedure_rows, latest_rows_per_key, top_one


def _named_residents(t) -> DataFrame:
    return (t.resident.join(t.person, t.resident.professional_id == t.person.person_id)
            .select(F.col("professional_id").alias("resident_id"), "name", "residency_year"))


def _named_preceptors(t) -> DataFrame:
    return (t.preceptor.join(t.person, t.preceptor.professional_id == t.person.person_id)
            .select(F.col("professional_id").alias("preceptor_id"), "name", "degree"))


def _person_names(t, id_col: str, name_col: str) -> DataFrame:
    return t.person.select(F.col("person_id").alias(id_col), F.col("name").alias(name_col))


# --------------------------------------------------------------------------- staff
def resident_ranking(t, ordered: bool = False) -> DataFrame:
    """Encounters per resident; residents without encounters count zero.

    ``ordered`` sorts for display: most encounters first, then by name.
    """
    per_resident = t.encounter.groupBy("resident_id").agg(F.count(F.lit(1)).alias("n"))
    out = (_named_residents(t).join(per_resident, "resident_id", "left")
           .select("resident_id", "name", F.coalesce("n", F.lit(0)).alias("n")))
    return out.orderBy(F.desc("n"), F.asc("name"), F.asc("resident_id")) if ordered else out


RESIDENT_RANKING_SQL = """
SELECT r.professional_id AS resident_id, p.name, count(e.encounter_id) AS n
FROM resident r JOIN person p ON p.person_id = r.professional_id
LEFT JOIN encounter e ON e.resident_id = r.professional_id
GROUP BY 1, 2
"""


def resident_mean_duration(t, ordered: bool = False) -> DataFrame:
    """Encounters and mean duration (1 decimal, half away from zero) per resident.

    ``ordered`` sorts for display: longest mean first, residents without a
    mean last.
    """
    per_resident = t.encounter.groupBy("resident_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_min").alias("s"),
        F.count("duration_min").alias("c"))
    out = (_named_residents(t).join(per_resident, "resident_id", "left")
           .select("resident_id", "name", F.coalesce("n", F.lit(0)).alias("n"),
                   ratio_half_away("s", "c", 1).alias("mean_duration")))
    return out.orderBy(F.desc_nulls_last("mean_duration"), F.asc("resident_id")) if ordered else out


RESIDENT_MEAN_DURATION_SQL = """
SELECT r.professional_id AS resident_id, p.name, count(e.encounter_id) AS n,
       CASE WHEN count(e.duration_min) = 0 THEN NULL ELSE
         sign(sum(e.duration_min)) * floor((abs(sum(e.duration_min)) * 20 + count(e.duration_min))
                                          / (2 * count(e.duration_min))) / 10 END AS mean_duration
FROM resident r JOIN person p ON p.person_id = r.professional_id
LEFT JOIN encounter e ON e.resident_id = r.professional_id
GROUP BY 1, 2
"""


def busy_preceptors(t, year: int = 2025, month: int = 3, k: int = 5) -> DataFrame:
    """Preceptors with more than ``k`` encounters in one calendar month.

    The month is a half-open timestamp range, so it reaches the Parquet scan
    as pushed filters (a ``month() =`` test would not).
    """
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    in_month = t.encounter.where((F.col("arrived_at") >= ntz_literal(start))
                                 & (F.col("arrived_at") < ntz_literal(end)))
    counts = (in_month.groupBy("preceptor_id").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > k))
    return _named_preceptors(t).join(counts, "preceptor_id").select("preceptor_id", "name", "n")


BUSY_PRECEPTORS_SQL = """
SELECT pr.professional_id AS preceptor_id, p.name, count(*) AS n
FROM preceptor pr JOIN person p ON p.person_id = pr.professional_id
JOIN encounter e ON e.preceptor_id = pr.professional_id
WHERE e.arrived_at >= TIMESTAMP '2025-03-01' AND e.arrived_at < TIMESTAMP '2025-04-01'
GROUP BY 1, 2 HAVING count(*) > 5
"""


def roster_load(t, ordered: bool = False) -> DataFrame:
    """Weekly roster slots per (unit, resident), whatever the slot text.

    ``ordered`` sorts for display by unit name, then resident name.
    """
    per_pair = t.roster.groupBy("unit_id", "resident_id").agg(F.count(F.lit(1)).alias("n"))
    units = t.care_unit.select("unit_id", F.col("name").alias("unit_name"))
    residents = _named_residents(t).select("resident_id", F.col("name").alias("resident_name"))
    out = (per_pair.join(units, "unit_id").join(residents, "resident_id")
           .select("unit_id", "unit_name", "resident_id", "resident_name", "n"))
    return out.orderBy("unit_name", "resident_name", "unit_id", "resident_id") if ordered else out


ROSTER_LOAD_SQL = """
SELECT ro.unit_id, u.name AS unit_name, ro.resident_id, p.name AS resident_name, count(*) AS n
FROM roster ro JOIN care_unit u ON u.unit_id = ro.unit_id
JOIN resident r ON r.professional_id = ro.resident_id
JOIN person p ON p.person_id = r.professional_id
GROUP BY 1, 2, 3, 4
"""


def residents_without_doctor(t) -> DataFrame:
    """Rostered residents whose roster preceptor is missing or not a doctor/postdoc."""
    pairs = t.roster.select("resident_id", "preceptor_id").distinct()
    residents = (t.resident.join(t.professional, t.resident.professional_id == t.professional.person_id)
                 .join(t.person, t.resident.professional_id == t.person.person_id)
                 .select(F.col("professional_id").alias("resident_id"),
                         F.col("name").alias("resident_name"), "residency_year", "specialty"))
    preceptors = (t.preceptor.join(_person_names(t, "professional_id", "preceptor_name"),
                                   "professional_id", "left")
                  .select(F.col("professional_id").alias("preceptor_id"), "preceptor_name", "degree",
                          F.lit(True).alias("__known")))
    rows = pairs.join(residents, "resident_id").join(preceptors, "preceptor_id", "left")
    keep = F.col("__known").isNull() | ~F.col("degree").isin("Doctor", "Postdoc")
    return rows.where(keep).select("resident_id", "resident_name", "residency_year", "specialty",
                                   "preceptor_id", "preceptor_name", "degree")


RESIDENTS_WITHOUT_DOCTOR_SQL = """
SELECT DISTINCT ro.resident_id, p.name AS resident_name, r.residency_year, pf.specialty,
       ro.preceptor_id, pp.name AS preceptor_name, pr.degree
FROM roster ro JOIN resident r ON r.professional_id = ro.resident_id
JOIN professional pf ON pf.person_id = ro.resident_id
JOIN person p ON p.person_id = ro.resident_id
LEFT JOIN preceptor pr ON pr.professional_id = ro.preceptor_id
LEFT JOIN person pp ON pp.person_id = pr.professional_id
WHERE pr.professional_id IS NULL OR pr.degree NOT IN ('Doctor', 'Postdoc')
"""


def preceptors_of_fans(t) -> DataFrame:
    """Preceptors who supervised at least one encounter of a club-fan person.

    Encounters are first reduced to distinct (patient, preceptor) pairs with
    map-side partial aggregation, so a very frequent patient costs one row per
    map task before the semi join.
    """
    pairs = t.encounter.select("patient_id", "preceptor_id").distinct()
    fans = t.person.where(F.col("club_fan")).select(F.col("person_id").alias("patient_id"))
    fan_preceptors = pairs.join(fans, "patient_id", "left_semi").select("preceptor_id").distinct()
    return _named_preceptors(t).join(fan_preceptors, "preceptor_id", "left_semi").select("preceptor_id", "name")


PRECEPTORS_OF_FANS_SQL = """
SELECT pr.professional_id AS preceptor_id, p.name
FROM preceptor pr JOIN person p ON p.person_id = pr.professional_id
WHERE EXISTS (SELECT 1 FROM encounter e JOIN person f ON f.person_id = e.patient_id
              WHERE f.club_fan AND e.preceptor_id = pr.professional_id)
"""


def high_risk_share(t) -> DataFrame:
    """Per resident: distinct procedure rows and percent of them with HIGH risk."""
    rows = distinct_procedure_rows(t.encounter_procedure).select("encounter_id", "procedure_id")
    risk = t.med_procedure.select("procedure_id", "risk")
    per_resident = (rows.join(t.encounter.select("encounter_id", "resident_id"), "encounter_id")
                    .join(risk, "procedure_id")
                    .groupBy("resident_id")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col("risk") == "HIGH").alias("h")))
    return (_named_residents(t).join(per_resident, "resident_id")
            .select("resident_id", "name", "n",
                    ratio_half_away(F.col("h") * F.lit(100), F.col("n"), 1).alias("pct_high")))


HIGH_RISK_SHARE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM encounter_procedure),
agg AS (
  SELECT e.resident_id, count(*) AS n, count(*) FILTER (WHERE m.risk = 'HIGH') AS h
  FROM rows r JOIN encounter e ON e.encounter_id = r.encounter_id
  JOIN med_procedure m ON m.procedure_id = r.procedure_id GROUP BY 1)
SELECT a.resident_id, p.name, a.n, floor((a.h * 2000 + a.n) / (2 * a.n)) / 10 AS pct_high
FROM agg a JOIN resident r ON r.professional_id = a.resident_id
JOIN person p ON p.person_id = a.resident_id
"""


def directory_residents(t) -> DataFrame:
    """Residents with professional and person rows: name, year, specialty."""
    return (t.resident.join(t.professional, t.resident.professional_id == t.professional.person_id)
            .join(t.person, t.resident.professional_id == t.person.person_id)
            .select(F.col("professional_id").alias("resident_id"), "name", "residency_year", "specialty"))


DIRECTORY_RESIDENTS_SQL = """
SELECT r.professional_id AS resident_id, p.name, r.residency_year, pf.specialty
FROM resident r JOIN professional pf ON pf.person_id = r.professional_id
JOIN person p ON p.person_id = r.professional_id
"""


def directory_preceptors(t) -> DataFrame:
    """Preceptors with professional and person rows: name, degree, specialty."""
    return (t.preceptor.join(t.professional, t.preceptor.professional_id == t.professional.person_id)
            .join(t.person, t.preceptor.professional_id == t.person.person_id)
            .select(F.col("professional_id").alias("preceptor_id"), "name", "degree", "specialty"))


DIRECTORY_PRECEPTORS_SQL = """
SELECT r.professional_id AS preceptor_id, p.name, r.degree, pf.specialty
FROM preceptor r JOIN professional pf ON pf.person_id = r.professional_id
JOIN person p ON p.person_id = r.professional_id
"""


def directory_units(t) -> DataFrame:
    """Care units as stored."""
    return t.care_unit.select("unit_id", "name", "kind", "bed_capacity")


DIRECTORY_UNITS_SQL = "SELECT unit_id, name, kind, bed_capacity FROM care_unit"


def directory_procedures(t) -> DataFrame:
    """Catalog procedures as stored."""
    return t.med_procedure.select("procedure_id", "code", "name", "typical_min", "risk")


DIRECTORY_PROCEDURES_SQL = "SELECT procedure_id, code, name, typical_min, risk FROM med_procedure"


def roster_listing(t, resident_id: int | None = None,
                   weekdays: list[str] | None = None) -> DataFrame:
    """Roster rows with unit and resident names, optionally filtered (exact text)."""
    roster = t.roster
    if resident_id is not None:
        roster = roster.where(F.col("resident_id") == F.lit(resident_id))
    if weekdays:
        roster = roster.where(F.col("weekday").isin(list(weekdays)))
    units = t.care_unit.select("unit_id", F.col("name").alias("unit_name"))
    return (roster.join(units, "unit_id", "left")
            .join(_person_names(t, "resident_id", "resident_name"), "resident_id", "left")
            .select("roster_id", "weekday", "shift", "unit_id", "unit_name", "resident_id",
                    "resident_name", "preceptor_id"))


ROSTER_LISTING_SQL = """
SELECT ro.roster_id, ro.weekday, ro.shift, ro.unit_id, u.name AS unit_name, ro.resident_id,
       p.name AS resident_name, ro.preceptor_id
FROM roster ro LEFT JOIN care_unit u ON u.unit_id = ro.unit_id
LEFT JOIN person p ON p.person_id = ro.resident_id
"""


# --------------------------------------------------------------------------- patients
def _named_patients(t) -> DataFrame:
    return (t.patient.join(t.person, "person_id")
            .select("person_id", "name", "insurer_no", "allergies", "blood_type", "national_id", "phone"))


def patients_without_high_risk(t) -> DataFrame:
    """Patients (with a person row) never treated with a HIGH-risk procedure."""
    high = t.med_procedure.where(F.col("risk") == "HIGH").select("procedure_id")
    high_encounters = (t.encounter_procedure.select("encounter_id", "procedure_id")
                       .join(high, "procedure_id", "left_semi").select("encounter_id"))
    treated = (t.encounter.select("encounter_id", "patient_id")
               .join(high_encounters, "encounter_id", "left_semi")
               .select(F.col("patient_id").alias("person_id")).distinct())
    return (_named_patients(t).join(treated, "person_id", "left_anti")
            .select("person_id", "name", "insurer_no"))


PATIENTS_WITHOUT_HIGH_RISK_SQL = """
SELECT pa.person_id, p.name, pa.insurer_no
FROM patient pa JOIN person p ON p.person_id = pa.person_id
WHERE NOT EXISTS (SELECT 1 FROM encounter e
                  JOIN encounter_procedure ep ON ep.encounter_id = e.encounter_id
                  JOIN med_procedure m ON m.procedure_id = ep.procedure_id
                  WHERE m.risk = 'HIGH' AND e.patient_id = pa.person_id)
"""


def current_inpatients_from(encounter: DataFrame, t) -> DataFrame:
    """Patients whose newest admission is still open, for a given encounter table."""
    latest = latest_rows_per_key(encounter, "patient_id", "admitted_at")
    open_rows = latest.where(F.col("discharged_at").isNull())
    units = t.care_unit.select("unit_id", F.col("name").alias("unit_name"))
    return (open_rows.join(_named_patients(t), open_rows.patient_id == F.col("person_id"))
            .join(units, "unit_id")
            .select("encounter_id", "patient_id", "name", "insurer_no", "blood_type", "allergies",
                    "unit_name", "admitted_at"))


def current_inpatients(t) -> DataFrame:
    """Patients whose most recent admission has no discharge (ties kept)."""
    return current_inpatients_from(t.encounter, t)


CURRENT_INPATIENTS_SQL = """
WITH latest AS (SELECT patient_id, max(admitted_at) AS m FROM encounter
                WHERE admitted_at IS NOT NULL GROUP BY 1)
SELECT e.encounter_id, e.patient_id, p.name, pa.insurer_no, pa.blood_type, pa.allergies,
       u.name AS unit_name, e.admitted_at
FROM encounter e JOIN latest l ON l.patient_id = e.patient_id AND l.m = e.admitted_at
JOIN patient pa ON pa.person_id = e.patient_id JOIN person p ON p.person_id = e.patient_id
JOIN care_unit u ON u.unit_id = e.unit_id
WHERE e.discharged_at IS NULL
"""


def last_encounter(t) -> DataFrame:
    """Each patient's latest encounter(s) with staff names and procedure names."""
    latest = latest_rows_per_key(t.encounter, "patient_id", "arrived_at")
    latest = latest.join(t.patient.select(F.col("person_id").alias("patient_id")), "patient_id", "left_semi")
    ids = latest.select("encounter_id")
    names = (t.encounter_procedure.select("encounter_id", "procedure_id")
             .join(ids, "encounter_id", "left_semi").distinct()
             .join(t.med_procedure.select("procedure_id", "name"), "procedure_id")
             .groupBy("encounter_id")
             .agg(F.array_join(F.array_sort(F.collect_list("name")), ", ").alias("procedures")))
    return (latest.join(_person_names(t, "patient_id", "patient_name"), "patient_id")
            .join(_person_names(t, "resident_id", "resident_name"), "resident_id", "left")
            .join(_person_names(t, "preceptor_id", "preceptor_name"), "preceptor_id", "left")
            .join(names, "encounter_id", "left")
            .select("patient_id", "patient_name", "encounter_id", "arrived_at", "resident_name",
                    "preceptor_name", F.coalesce("procedures", F.lit("-")).alias("procedures")))


LAST_ENCOUNTER_SQL = """
WITH latest AS (SELECT e.* FROM encounter e
                WHERE e.arrived_at = (SELECT max(arrived_at) FROM encounter x WHERE x.patient_id = e.patient_id)),
names AS (SELECT d.encounter_id, string_agg(m.name, ', ' ORDER BY m.name COLLATE "C") AS procedures
          FROM (SELECT DISTINCT encounter_id, procedure_id FROM encounter_procedure) d
          JOIN med_procedure m ON m.procedure_id = d.procedure_id GROUP BY 1)
SELECT l.patient_id, p.name AS patient_name, l.encounter_id, l.arrived_at, r.name AS resident_name,
       pr.name AS preceptor_name, coalesce(n.procedures, '-') AS procedures
FROM latest l JOIN patient pa ON pa.person_id = l.patient_id JOIN person p ON p.person_id = l.patient_id
LEFT JOIN person r ON r.person_id = l.resident_id LEFT JOIN person pr ON pr.person_id = l.preceptor_id
LEFT JOIN names n ON n.encounter_id = l.encounter_id
"""


def patient_history(t, patient_id: int | None = None, ascending: bool = True) -> DataFrame:
    """All encounters of one patient with resident and preceptor names.

    Without ``patient_id`` the patient with the most encounters (ties: the
    smallest id) is taken, found by a grouped count and a top-1, as a one-row
    DataFrame joined in (never collected). ``ascending`` sets display order.
    """
    enc = t.encounter
    if patient_id is None:
        counts = enc.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
        chosen = top_one(counts, [F.desc("n"), F.asc("patient_id")]).select("patient_id")
        enc = enc.join(F.broadcast(chosen), "patient_id", "left_semi")
    else:
        enc = enc.where(F.col("patient_id") == F.lit(patient_id))
    order = F.asc("arrived_at") if ascending else F.desc("arrived_at")
    return (enc.join(_person_names(t, "resident_id", "resident_name"), "resident_id", "left")
            .join(_person_names(t, "preceptor_id", "preceptor_name"), "preceptor_id", "left")
            .select("encounter_id", "arrived_at", "duration_min", "unit_id", "resident_name",
                    "preceptor_name")
            .orderBy(order, F.asc("encounter_id")))


PATIENT_HISTORY_SQL = """
WITH chosen AS (SELECT patient_id FROM encounter GROUP BY 1 ORDER BY count(*) DESC, patient_id LIMIT 1)
SELECT e.encounter_id, e.arrived_at, e.duration_min, e.unit_id, r.name AS resident_name,
       pr.name AS preceptor_name
FROM encounter e JOIN chosen c ON c.patient_id = e.patient_id
LEFT JOIN person r ON r.person_id = e.resident_id LEFT JOIN person pr ON pr.person_id = e.preceptor_id
"""


def patient_search(t, text: str = "Sali", raw_pattern: bool = False) -> DataFrame:
    """Patients whose name contains ``text`` ignoring case.

    The text is literal by default; ``raw_pattern=True`` passes it on as a
    LIKE pattern so '%' and '_' act as wildcards.
    """
    pattern = f"%{text}%" if raw_pattern else like_contains(text)
    return (_named_patients(t).where(F.col("name").ilike(pattern))
            .select("person_id", "name", "insurer_no"))


PATIENT_SEARCH_SQL = """
SELECT pa.person_id, p.name, pa.insurer_no FROM patient pa JOIN person p ON p.person_id = pa.person_id
WHERE contains(lower(p.name), lower('Sali'))
"""


def patient_card(t) -> DataFrame:
    """Display card per patient: label with insurer, masked national id, defaults."""
    p = _named_patients(t)
    insurer = F.coalesce(blank_to_null("insurer_no"), F.lit("Private"))
    return p.select(
        "person_id",
        F.concat(F.col("name"), F.lit(" (Insurer: "), insurer, F.lit(")")).alias("label"),
        F.concat(F.substring("national_id", 1, 3), F.lit(".***.***-"),
                 F.expr("right(national_id, 2)")).alias("masked_id"),
        F.coalesce(blank_to_null("phone"), F.lit("N/A")).alias("phone"),
        F.coalesce(blank_to_null("blood_type"), F.lit("N/A")).alias("blood_type"),
        F.coalesce(blank_to_null("allergies"), F.lit("None")).alias("allergies"))


PATIENT_CARD_SQL = """
SELECT pa.person_id,
  p.name || ' (Insurer: ' || coalesce(nullif(trim(pa.insurer_no), ''), 'Private') || ')' AS label,
  substr(p.national_id, 1, 3) || '.***.***-' || right(p.national_id, 2) AS masked_id,
  CASE WHEN nullif(trim(p.phone), '') IS NULL THEN 'N/A' ELSE p.phone END AS phone,
  CASE WHEN nullif(trim(pa.blood_type), '') IS NULL THEN 'N/A' ELSE pa.blood_type END AS blood_type,
  CASE WHEN nullif(trim(pa.allergies), '') IS NULL THEN 'None' ELSE pa.allergies END AS allergies
FROM patient pa JOIN person p ON p.person_id = pa.person_id
"""


# --------------------------------------------------------------------------- encounters
def encounter_procedures(t, encounter_id: int | None = None) -> DataFrame:
    """Distinct procedure rows of one encounter with catalog code and name.

    Without ``encounter_id`` the encounter with the most distinct procedure
    rows (ties: smallest id) is taken.
    """
    rows = distinct_procedure_rows(t.encounter_procedure)
    if encounter_id is None:
        counts = rows.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("n"))
        chosen = top_one(counts, [F.desc("n"), F.asc("encounter_id")]).select("encounter_id")
        rows = rows.join(F.broadcast(chosen), "encounter_id", "left_semi")
    else:
        rows = rows.where(F.col("encounter_id") == F.lit(encounter_id))
    return (rows.join(t.med_procedure.select("procedure_id", "code", "name"), "procedure_id")
            .select("procedure_id", "code", "name", "quantity", "actual_min", "started_at", "note", "billed"))


ENCOUNTER_PROCEDURES_SQL = """
WITH rows AS (SELECT DISTINCT * FROM encounter_procedure),
chosen AS (SELECT encounter_id FROM rows GROUP BY 1 ORDER BY count(*) DESC, encounter_id LIMIT 1)
SELECT r.procedure_id, m.code, m.name, r.quantity, r.actual_min, r.started_at, r.note, r.billed
FROM rows r JOIN chosen c ON c.encounter_id = r.encounter_id
JOIN med_procedure m ON m.procedure_id = r.procedure_id
"""


def encounter_procedure_count(t) -> DataFrame:
    """Per encounter: unit, arrival and number of distinct procedures (0 if none)."""
    per_enc = (t.encounter_procedure.select("encounter_id", "procedure_id")
               .groupBy("encounter_id").agg(F.count_distinct("procedure_id").alias("n")))
    return (t.encounter.join(per_enc, "encounter_id", "left")
            .select("encounter_id", "unit_id", "arrived_at",
                    F.coalesce("n", F.lit(0)).alias("n_procedures")))


ENCOUNTER_PROCEDURE_COUNT_SQL = """
SELECT e.encounter_id, e.unit_id, e.arrived_at, count(DISTINCT ep.procedure_id) AS n_procedures
FROM encounter e LEFT JOIN encounter_procedure ep ON ep.encounter_id = e.encounter_id
GROUP BY 1, 2, 3
"""


def first_starts(procedure_rows: DataFrame) -> DataFrame:
    """Earliest non-NULL procedure start per encounter (partial aggregation)."""
    return (procedure_rows.where(F.col("started_at").isNotNull())
            .groupBy("encounter_id").agg(F.min("started_at").alias("first_start")))


def encounter_wait_detail(t) -> DataFrame:
    """Per encounter with a procedure start: arrival, first start, wait minutes."""
    return (t.encounter.join(first_starts(t.encounter_procedure), "encounter_id")
            .select("encounter_id", "unit_id", "arrived_at", "first_start",
                    minutes_between("arrived_at", "first_start").alias("wait_min")))


ENCOUNTER_WAIT_DETAIL_SQL = """
SELECT e.encounter_id, e.unit_id, e.arrived_at, f.first_start,
       (epoch_us(f.first_start) - epoch_us(e.arrived_at)) / 60e6 AS wait_min
FROM encounter e JOIN (SELECT encounter_id, min(started_at) AS first_start FROM encounter_procedure
                       WHERE started_at IS NOT NULL GROUP BY 1) f ON f.encounter_id = e.encounter_id
"""


def unit_waits(encounter: DataFrame, starts: DataFrame, care_unit: DataFrame, ordered: bool = False) -> DataFrame:
    """Counted encounters and mean wait per care unit from per-encounter first starts.

    ``ordered`` sorts for display by the unrounded mean wait, longest first,
    units without waits last; the unrounded value is dropped after sorting.
    """
    waits = (encounter.select("encounter_id", "unit_id", "arrived_at").join(starts, "encounter_id")
             .where(F.col("first_start") >= F.col("arrived_at"))
             .select("unit_id", micros_between("arrived_at", "first_start").alias("w")))
    per_unit = waits.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("w").cast("decimal(28,0)")).alias("s"))
    out = (care_unit.select("unit_id", "name").join(per_unit, "unit_id", "left")
           .select("unit_id", "name", F.coalesce("n", F.lit(0)).alias("n"),
                   ratio_half_away("s", F.col("n").cast("decimal(20,0)") * F.lit(60_000_000), 1).alias("mean_wait_min"),
                   (F.col("s") / F.col("n")).alias("__raw")))
    if ordered:
        out = out.orderBy(F.desc_nulls_last("__raw"), F.asc("unit_id"))
    return out.drop("__raw")


def unit_mean_wait(t, ordered: bool = False) -> DataFrame:
    """Per unit: counted encounters and mean minutes from arrival to first start.

    Two-level aggregate: first start per encounter, then per unit. Starts
    before arrival are not counted; every care unit is listed.
    """
    return unit_waits(t.encounter, first_starts(t.encounter_procedure), t.care_unit, ordered)


UNIT_MEAN_WAIT_SQL = """
WITH f AS (SELECT encounter_id, min(started_at) AS first_start FROM encounter_procedure
           WHERE started_at IS NOT NULL GROUP BY 1),
w AS (SELECT e.unit_id, epoch_us(f.first_start) - epoch_us(e.arrived_at) AS w
      FROM encounter e JOIN f ON f.encounter_id = e.encounter_id WHERE f.first_start >= e.arrived_at),
a AS (SELECT unit_id, count(*) AS n, sum(w) AS s FROM w GROUP BY 1)
SELECT u.unit_id, u.name, coalesce(a.n, 0) AS n,
       CASE WHEN a.n IS NULL THEN NULL ELSE floor((a.s * 20 + a.n * 60000000) / (2 * a.n * 60000000)) / 10 END AS mean_wait_min
FROM care_unit u LEFT JOIN a ON a.unit_id = u.unit_id
"""


def monthly_unit_stats(t, ordered: bool = False) -> DataFrame:
    """Per (month, unit): encounters, mean duration and the most frequent procedure.

    The top procedure is ranked on an aggregate that is already one row per
    (month, unit, procedure name); Catalyst turns the rank-1 filter into a
    WindowGroupLimit, so nothing per-encounter is sorted.
    """
    units = t.care_unit.select("unit_id", F.col("name").alias("unit_name"))
    enc = (t.encounter.join(units.select("unit_id"), "unit_id", "left_semi")
           .withColumn("month", month_text("arrived_at")))
    stats = enc.groupBy("month", "unit_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_min").alias("s"), F.count("duration_min").alias("c"))
    rows = distinct_procedure_rows(t.encounter_procedure).select("encounter_id", "procedure_id")
    per_name = (rows.join(enc.select("encounter_id", "month", "unit_id"), "encounter_id")
                .join(t.med_procedure.select("procedure_id", "name"), "procedure_id")
                .groupBy("month", "unit_id", "name").agg(F.count(F.lit(1)).alias("k")))
    rank = F.row_number().over(Window.partitionBy("month", "unit_id").orderBy(F.desc("k"), F.asc("name")))
    top = (per_name.withColumn("__r", rank).where(F.col("__r") == 1)
           .select("month", "unit_id", F.col("name").alias("top_procedure")))
    out = (stats.join(top, ["month", "unit_id"], "left").join(units, "unit_id")
           .select("month", "unit_id", "unit_name", "n", ratio_half_away("s", "c", 1).alias("mean_duration"),
                   "top_procedure"))
    return out.orderBy(F.desc("month"), F.asc("unit_name"), F.asc("unit_id")) if ordered else out


MONTHLY_UNIT_STATS_SQL = """
WITH enc AS (SELECT e.*, strftime(e.arrived_at, '%Y-%m') AS month, u.name AS unit_name
             FROM encounter e JOIN care_unit u ON u.unit_id = e.unit_id),
stats AS (SELECT month, unit_id, unit_name, count(*) AS n, sum(duration_min) AS s, count(duration_min) AS c
          FROM enc GROUP BY 1, 2, 3),
per_name AS (SELECT enc.month, enc.unit_id, m.name, count(*) AS k
             FROM (SELECT DISTINCT * FROM encounter_procedure) r JOIN enc ON enc.encounter_id = r.encounter_id
             JOIN med_procedure m ON m.procedure_id = r.procedure_id GROUP BY 1, 2, 3),
top AS (SELECT month, unit_id, name FROM (
          SELECT *, row_number() OVER (PARTITION BY month, unit_id ORDER BY k DESC, name COLLATE "C") AS rn
          FROM per_name) WHERE rn = 1)
SELECT s.month, s.unit_id, s.unit_name, s.n,
       CASE WHEN s.c = 0 THEN NULL ELSE sign(s.s) * floor((abs(s.s) * 20 + s.c) / (2 * s.c)) / 10 END AS mean_duration,
       t.name AS top_procedure
FROM stats s LEFT JOIN top t ON t.month = s.month AND t.unit_id = s.unit_id
"""
