"""Rule-checked bulk writes on encounters, procedure rows, people and the
catalog. Each takes the current tables (and a DataFrame of requests where the
caller supplies one) and returns a :class:`WriteResult`: a per-request report
plus the new table contents. Nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.blocks import distinct_procedure_rows, key_flags, with_flag
from wardline.operators.keys import dense_rank_keys
from wardline.plans.results import WriteResult
from wardline.functions.columns import ntz_literal, ratio_half_away
from wardline.sources.schemas import ENCOUNTER_FIELDS


def max_key(df: DataFrame, col: str) -> DataFrame:
    """One-row DataFrame ``base`` = current maximum of ``col`` (0 when empty)."""
    return df.agg(F.coalesce(F.max(col), F.lit(0)).cast("long").alias("base"))


def distinct_requests(intake: DataFrame) -> DataFrame:
    """Registration requests with delivered copies collapsed (copies share request_id)."""
    return intake.dropDuplicates(["request_id"])


def next_keys(intake: DataFrame, encounter: DataFrame) -> DataFrame:
    """New encounter keys after the current maximum, dense, in request_id order."""
    ids = distinct_requests(intake).select("request_id")
    return dense_rank_keys(ids, "request_id", "new_key", base=max_key(encounter, "encounter_id"))


NEXT_KEYS_SQL = """
SELECT request_id, (SELECT coalesce(max(encounter_id), 0) FROM encounter)
       + row_number() OVER (ORDER BY request_id) AS new_key
FROM (SELECT DISTINCT request_id FROM encounter_intake)
"""


def guarded_insert(intake: DataFrame, encounter: DataFrame, patient: DataFrame,
                   resident: DataFrame, preceptor: DataFrame) -> WriteResult:
    """Insert encounter headers whose patient, resident and preceptor all exist.

    Existence is one tagged lookup against the three distinct key sets;
    inserted rows get dense keys after the current maximum in request order.
    """
    req = key_flags(distinct_requests(intake), "request_id", {
        "__p": ("patient_id", patient, "person_id"),
        "__r": ("resident_id", resident, "professional_id"),
        "__c": ("preceptor_id", preceptor, "professional_id")})
    req = req.withColumn("inserted", F.col("__p") & F.col("__r") & F.col("__c"))
    keyed = dense_rank_keys(req.where("inserted").select("request_id"), "request_id", "encounter_id",
                            base=max_key(encounter, "encounter_id"))
    report = (req.join(keyed, "request_id", "left")
              .select("request_id", "inserted", "encounter_id"))
    new_rows = (req.where("inserted").join(keyed, "request_id")
                .select("encounter_id", "arrived_at", "duration_min", "patient_id", "resident_id",
                        "preceptor_id", "unit_id",
                        F.lit(None).cast("timestamp_ntz").alias("admitted_at"),
                        F.lit(None).cast("timestamp_ntz").alias("discharged_at")))
    return WriteResult(report, {"encounter": encounter.select(*ENCOUNTER_FIELDS).unionByName(new_rows)})


GUARDED_INSERT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM encounter_intake),
f AS (SELECT request_id,
        patient_id IN (SELECT person_id FROM patient) IS TRUE
        AND resident_id IN (SELECT professional_id FROM resident) IS TRUE
        AND preceptor_id IN (SELECT professional_id FROM preceptor) IS TRUE AS inserted FROM r)
SELECT request_id, inserted,
  CASE WHEN inserted THEN (SELECT max(encounter_id) FROM encounter)
       + row_number() OVER (PARTITION BY inserted ORDER BY request_id) END AS encounter_id
FROM f
"""


def update_patient(person: DataFrame, patient: DataFrame, requests: DataFrame) -> WriteResult:
    """Set insurer number and phone for persons who are patients.

    ``requests`` (person_id, insurer_no, phone), one per person. Persons who
    are not patients are refused ('not_patient') and keep their values.
    """
    req = requests.select("person_id", F.col("insurer_no").alias("__ins"), F.col("phone").alias("__phone"))
    req = with_flag(req, patient.select("person_id"), ["person_id"], "__is_patient")
    people = person.select("person_id", F.col("phone").alias("__old_phone"))
    r = req.join(people, "person_id")
    ok = F.col("__is_patient")
    report = r.select("person_id", F.when(ok, "updated").otherwise("not_patient").alias("outcome"),
                      F.when(ok, F.col("__ins")).alias("insurer_no"),
                      F.when(ok, F.col("__phone")).otherwise(F.col("__old_phone")).alias("phone"))
    upd = report.where(F.col("outcome") == "updated")
    new_person = (person.join(upd.select("person_id", F.lit(True).alias("__u"), F.col("phone").alias("__np")),
                              "person_id", "left")
                  .withColumn("phone", F.when(F.col("__u"), F.col("__np")).otherwise(F.col("phone")))
                  .select(*person.columns))
    new_patient = (patient.join(upd.select("person_id", F.lit(True).alias("__u"), F.col("insurer_no").alias("__ni")), "person_id", "left")
                   .withColumn("insurer_no", F.when(F.col("__u"), F.col("__ni")).otherwise(F.col("insurer_no")))
                   .select(*patient.columns))
    return WriteResult(report, {"person": new_person, "patient": new_patient})


def delete_unbilled(procedure_rows: DataFrame, requests: DataFrame) -> WriteResult:
    """Delete unbilled procedure rows of the requested (encounter, procedure) keys.

    Returns per requested key whether anything was deleted and how many rows
    remain (repeats included); billed rows always stay.
    """
    keys = ["encounter_id", "procedure_id"]
    asked = requests.select(*keys)
    # rows and requests meet as counts for each key, which takes neither a join nor a sort
    known = procedure_rows.where(F.col("encounter_id").isNotNull() & F.col("procedure_id").isNotNull())
    counts = known.select(*keys, (~F.col("billed")).alias("doomed"), F.lit(False).alias("asked")).unionByName(
        asked.select(*keys, F.lit(None).cast("boolean").alias("doomed"), F.lit(True).alias("asked")))
    per_key = (counts.groupBy(*keys).agg(F.coalesce(F.max("doomed"), F.lit(False)).alias("deleted"),
                                         F.count_if(~F.col("doomed")).alias("rows_left"), F.max("asked").alias("asked"))
               .where("asked").drop("asked"))
    # billed rows stay whatever is asked, so only the others are looked up
    unbilled = procedure_rows.where(~F.coalesce("billed", F.lit(False)))
    kept = procedure_rows.where("billed").unionByName(unbilled.join(asked, keys, "left_anti").select(*procedure_rows.columns))
    return WriteResult(per_key, {"encounter_procedure": kept})


# Ordered risk patterns of the catalog reclassification: the first pattern
# found (case-insensitive substring) gives the level; no match gives LOW.
RISK_PATTERNS = [
    ("suture", "HIGH"), ("intubat", "HIGH"), ("punctur", "HIGH"), ("resuscit", "HIGH"),
    ("drain", "MEDIUM"),
]


def classify_risk(med_procedure: DataFrame, patterns: list[tuple[str, str]] | None = None,
                  default: str = "LOW") -> WriteResult:
    """Recompute each procedure's risk from its name by ordered patterns."""
    patterns = RISK_PATTERNS if patterns is None else patterns
    lowered = F.lower(F.col("name"))
    expr = None
    for text, level in patterns:
        cond = F.contains(lowered, F.lit(text.lower()))
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    new_risk = expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
    report = med_procedure.select("procedure_id", "name", F.col("risk").alias("old_risk"),
                                  new_risk.alias("new_risk"))
    report = report.withColumn("changed", ~F.col("old_risk").eqNullSafe(F.col("new_risk")))
    catalog = med_procedure.withColumn("risk", new_risk)
    return WriteResult(report, {"med_procedure": catalog})


CLASSIFY_RISK_SQL = """
SELECT procedure_id, name, risk AS old_risk,
  CASE WHEN lower(name) LIKE '%suture%' OR lower(name) LIKE '%intubat%' OR lower(name) LIKE '%punctur%'
            OR lower(name) LIKE '%resuscit%' THEN 'HIGH'
       WHEN lower(name) LIKE '%drain%' THEN 'MEDIUM' ELSE 'LOW' END AS new_risk,
  risk IS DISTINCT FROM (CASE WHEN lower(name) LIKE '%suture%' OR lower(name) LIKE '%intubat%'
            OR lower(name) LIKE '%punctur%' OR lower(name) LIKE '%resuscit%' THEN 'HIGH'
       WHEN lower(name) LIKE '%drain%' THEN 'MEDIUM' ELSE 'LOW' END) AS changed
FROM med_procedure
"""


def procedure_observed_mean(med_procedure: DataFrame, procedure_rows: DataFrame,
                            touched: DataFrame | None = None) -> WriteResult:
    """Recompute the stored mean actual minutes of procedures that have rows.

    ``touched`` (procedure_id) limits the recompute to those procedures (for
    example the ones a batch of inserts hit); by default every procedure with
    rows is recomputed. The mean runs over distinct rows, rounded half away
    from zero to 4 decimals; untouched procedures keep their stored value.
    """
    rows = distinct_procedure_rows(procedure_rows)
    if touched is not None:
        rows = rows.join(touched.select("procedure_id").distinct(), "procedure_id", "left_semi")
    stats = rows.groupBy("procedure_id").agg(F.sum("actual_min").alias("__s"),
                                             F.count("actual_min").alias("__c"))
    j = med_procedure.join(stats, "procedure_id", "left")
    has_rows = F.col("__c").isNotNull()
    mean = ratio_half_away("__s", "__c", 4, as_decimal=(20, 4))
    new_mean = F.when(has_rows, mean).otherwise(F.col("observed_mean_min"))
    report = j.select("procedure_id", new_mean.alias("observed_mean_min"), has_rows.alias("touched"))
    catalog = j.withColumn("observed_mean_min", new_mean).select(*med_procedure.columns)
    return WriteResult(report, {"med_procedure": catalog})


PROCEDURE_OBSERVED_MEAN_SQL = """
WITH s AS (SELECT procedure_id, sum(actual_min) AS s, count(actual_min) AS c
           FROM (SELECT DISTINCT * FROM encounter_procedure) GROUP BY 1)
SELECT m.procedure_id,
  CASE WHEN s.procedure_id IS NULL THEN m.observed_mean_min
       WHEN s.c = 0 THEN NULL
       ELSE (sign(s.s) * floor((abs(s.s) * 20000 + s.c) / (2 * s.c)) / 10000)::DECIMAL(20,4) END AS observed_mean_min,
  s.procedure_id IS NOT NULL AS touched
FROM med_procedure m LEFT JOIN s ON s.procedure_id = m.procedure_id
"""


def cascade_delete(person: DataFrame, patient: DataFrame, professional: DataFrame,
                   preceptor: DataFrame, resident: DataFrame, encounter: DataFrame,
                   roster: DataFrame, requests: DataFrame) -> WriteResult:
    """Delete persons with their role rows unless encounters or roster rows
    still reference them.

    ``requests`` (person_id). References are found by exploding the id
    columns of the referencing tables, pre-aggregated to distinct ids, and
    semi-joined to the requested ids.
    """
    req = requests.select("person_id").distinct()
    enc_refs = (encounter.select(F.explode(F.array("patient_id", "resident_id", "preceptor_id")).alias("person_id"))
                .distinct().join(req, "person_id", "left_semi"))
    ros_refs = (roster.select(F.explode(F.array("resident_id", "preceptor_id")).alias("person_id"))
                .distinct().join(req, "person_id", "left_semi"))
    r = with_flag(req, enc_refs, ["person_id"], "__enc")
    r = with_flag(r, ros_refs, ["person_id"], "__ros")
    reason = F.when(F.col("__enc"), "referenced_by_encounter").when(F.col("__ros"), "referenced_by_roster")
    r = r.withColumn("reason", reason)
    deleted = r.where(F.col("reason").isNull()).select("person_id")
    owned = (person.select("person_id")
             .unionAll(patient.select("person_id"))
             .unionAll(professional.select("person_id"))
             .unionAll(preceptor.select(F.col("professional_id").alias("person_id")))
             .unionAll(resident.select(F.col("professional_id").alias("person_id")))
             .join(req, "person_id", "left_semi")
             .groupBy("person_id").agg(F.count(F.lit(1)).cast("int").alias("__n")))
    report = (r.join(owned, "person_id", "left")
              .select("person_id", F.when(F.col("reason").isNull(), "deleted").otherwise("refused").alias("outcome"),
                      "reason", F.when(F.col("reason").isNull(), F.coalesce("__n", F.lit(0)))
                      .otherwise(F.lit(0)).cast("int").alias("rows_removed")))
    tables = {
        "person": person.join(deleted, "person_id", "left_anti"),
        "patient": patient.join(deleted, "person_id", "left_anti"),
        "professional": professional.join(deleted, "person_id", "left_anti"),
        "preceptor": preceptor.join(deleted.withColumnRenamed("person_id", "professional_id"),
                                    "professional_id", "left_anti"),
        "resident": resident.join(deleted.withColumnRenamed("person_id", "professional_id"),
                                  "professional_id", "left_anti"),
    }
    return WriteResult(report, tables)


def retention_purge(encounter: DataFrame, procedure_rows: DataFrame,
                    cutoff: dt.datetime = dt.datetime(2024, 1, 1)) -> WriteResult:
    """Remove encounters that arrived before ``cutoff`` and their procedure rows.

    Procedure rows of encounter ids absent from the encounter table stay.
    Returns one row of removed/kept counts.
    """
    cut = ntz_literal(cutoff)
    old = F.col("arrived_at") < cut
    enc = encounter.select(F.col("encounter_id").alias("__eid"), F.coalesce(old, F.lit(False)).alias("__old"))
    per_enc = procedure_rows.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("__rows"))
    j = enc.join(per_enc, enc.__eid == per_enc.encounter_id, "full_outer")
    purged = F.coalesce(F.col("__old"), F.lit(False))
    rows = F.coalesce(F.col("__rows"), F.lit(0))
    report = j.agg(
        F.count_if(F.col("__eid").isNotNull() & purged).alias("encounters_removed"),
        F.count_if(F.col("__eid").isNotNull() & ~purged).alias("encounters_kept"),
        F.coalesce(F.sum(F.when(purged, rows)), F.lit(0)).cast("long").alias("procedure_rows_removed"),
        F.coalesce(F.sum(F.when(~purged, rows)), F.lit(0)).cast("long").alias("procedure_rows_kept"))
    removed_ids = encounter.where(old).select("encounter_id")
    return WriteResult(report, {
        "encounter": encounter.where(~old | F.col("arrived_at").isNull()),
        "encounter_procedure": procedure_rows.join(removed_ids, "encounter_id", "left_anti")})


RETENTION_PURGE_SQL = """
SELECT (SELECT count(*) FROM encounter WHERE arrived_at < TIMESTAMP '2024-01-01') AS encounters_removed,
       (SELECT count(*) FROM encounter WHERE NOT (arrived_at < TIMESTAMP '2024-01-01')) AS encounters_kept,
       (SELECT count(*) FROM encounter_procedure WHERE encounter_id IN
          (SELECT encounter_id FROM encounter WHERE arrived_at < TIMESTAMP '2024-01-01')) AS procedure_rows_removed,
       (SELECT count(*) FROM encounter_procedure WHERE encounter_id NOT IN
          (SELECT encounter_id FROM encounter WHERE arrived_at < TIMESTAMP '2024-01-01')) AS procedure_rows_kept
"""
