"""Source-schema rules of the clinical tables, checked set-wise.

One declarative spec per table (key, NOT NULL columns, unique column sets,
closed value lists, ranges, foreign keys) drives both the violation listing
and the quarantining ingest. Row-level rules of a table are evaluated in one
pass that emits an array of failed (rule, column) pairs; key and unique rules
are grouped aggregates; foreign keys are anti joins against distinct parent
keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.blocks import union_all
from wardline.plans.results import WriteResult
from wardline.plans.roster import SHIFTS, WEEKDAYS
from wardline.sources.schemas import SCHEMAS

# Closed value lists of the source schema.
UNIT_KINDS = ["Ward", "ICU", "Emergency", "Outpatient"]
RISK_LEVELS = ["LOW", "MEDIUM", "HIGH"]
BLOOD_TYPES = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
RESIDENCY_YEARS = ["R1", "R2", "R3"]


@dataclass
class TableRules:
    key: list[str]
    not_null: list[str]
    unique: list[list[str]] = field(default_factory=list)
    lists: dict[str, list[str]] = field(default_factory=dict)
    ranges: dict[str, tuple[str, int]] = field(default_factory=dict)  # column -> (op, bound) that must hold
    fks: list[tuple[str, str, str]] = field(default_factory=list)  # (column, parent table, parent column)


RULES: dict[str, TableRules] = {
    "person": TableRules(["person_id"], ["person_id", "name", "national_id", "birth_date", "club_fan"],
                         unique=[["national_id"]]),
    "patient": TableRules(["person_id"], ["person_id"], lists={"blood_type": BLOOD_TYPES},
                          fks=[("person_id", "person", "person_id")]),
    "professional": TableRules(["person_id"], ["person_id", "license_no", "hired_on"], unique=[["license_no"]],
                               fks=[("person_id", "person", "person_id")]),
    "preceptor": TableRules(["professional_id"], ["professional_id", "degree"],
                            fks=[("professional_id", "professional", "person_id")]),
    "resident": TableRules(["professional_id"], ["professional_id", "residency_year"],
                           lists={"residency_year": RESIDENCY_YEARS},
                           fks=[("professional_id", "professional", "person_id")]),
    "care_unit": TableRules(["unit_id"], ["unit_id", "name", "kind"], lists={"kind": UNIT_KINDS},
                            ranges={"bed_capacity": (">=", 0)}),
    "med_procedure": TableRules(["procedure_id"], ["procedure_id", "code", "name", "risk"], unique=[["code"]],
                                lists={"risk": RISK_LEVELS}),
    "encounter": TableRules(["encounter_id"], ["encounter_id", "arrived_at", "patient_id", "resident_id",
                                               "preceptor_id", "unit_id"],
                            ranges={"duration_min": (">", 0)},
                            fks=[("patient_id", "patient", "person_id"),
                                 ("resident_id", "resident", "professional_id"),
                                 ("preceptor_id", "preceptor", "professional_id"),
                                 ("unit_id", "care_unit", "unit_id")]),
    "encounter_procedure": TableRules(["encounter_id", "procedure_id"],
                                      ["encounter_id", "procedure_id", "quantity", "billed"],
                                      ranges={"quantity": (">", 0)},
                                      fks=[("encounter_id", "encounter", "encounter_id"),
                                           ("procedure_id", "med_procedure", "procedure_id")]),
    "roster": TableRules(["roster_id"], ["roster_id", "weekday", "shift", "unit_id", "resident_id",
                                         "preceptor_id", "version"],
                         unique=[["unit_id", "weekday", "shift", "resident_id"]],
                         lists={"weekday": WEEKDAYS, "shift": SHIFTS},
                         fks=[("unit_id", "care_unit", "unit_id"), ("resident_id", "resident", "professional_id"),
                              ("preceptor_id", "preceptor", "professional_id")]),
}

# Parents before children: a foreign key is assessed against rows already kept.
LOAD_ORDER = ["person", "patient", "professional", "preceptor", "resident", "care_unit", "med_procedure",
              "encounter", "encounter_procedure", "roster"]


def _text_key(cols: list[str]) -> Column:
    parts = [F.col(c).cast("string") for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("/", *parts)


def _row_failures(rules: TableRules) -> Column:
    """array<struct<rule, column>> of the row-level rules a row breaks."""
    items = []
    for c in rules.not_null:
        items.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column"))))
    for c, values in rules.lists.items():
        bad = F.col(c).isNotNull() & ~F.col(c).isin(values)
        items.append(F.when(bad, F.struct(F.lit("list").alias("rule"), F.lit(c).alias("column"))))
    for c, (op, bound) in rules.ranges.items():
        ok = F.col(c) > F.lit(bound) if op == ">" else F.col(c) >= F.lit(bound)
        items.append(F.when(F.col(c).isNotNull() & ~ok,
                            F.struct(F.lit("range").alias("rule"), F.lit(c).alias("column"))))
    return F.array_compact(F.array(*items))


def _repeats(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Values of ``cols`` (no NULLs) held by two or more of the given distinct rows."""
    present = None
    for c in cols:
        present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
    return (rows.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") > 1).drop("__n"))


def _repeats_among_distinct(raw: DataFrame, cols: list[str]) -> DataFrame:
    """Values of ``cols`` held by two or more *different* rows of ``raw``.

    Keys seen on two or more rows are found first with a grouped count on the
    key columns only (partial aggregation, narrow); only the rows holding such
    candidate keys are then de-duplicated in full, so exact copies do not
    count and the whole table is never shuffled row-wide.
    """
    present = None
    for c in cols:
        present = F.col(c).isNotNull() if present is None else present & F.col(c).isNotNull()
    candidates = (raw.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
                  .where(F.col("__n") > 1).drop("__n"))
    rows = raw.join(candidates, cols, "left_semi").distinct()
    return _repeats(rows, cols)


def check_constraints(tables) -> DataFrame:
    """Every row or value of the raw tables that breaks a source-schema rule.

    Columns: table_name, rule (pk_repeat, unique_repeat, not_null, list,
    range, fk), column_name, row_key (the row's key as text, or the repeated
    value for pk_repeat and unique_repeat; composite values joined by '/').
    Foreign keys are checked against the parent tables as given. Row rules run
    on the rows as stored (copies give the same output row, removed by the
    final de-duplication of the small violation list).
    """
    parts = []
    for name in LOAD_ORDER:
        rules = RULES[name]
        rows = tables[name]
        key_text = _text_key(rules.key)
        parts.append(rows.select(F.lit(name).alias("table_name"), F.explode(_row_failures(rules)).alias("__f"),
                                 key_text.alias("row_key"))
                     .select("table_name", F.col("__f.rule").alias("rule"), F.col("__f.column").alias("column_name"),
                             "row_key"))
        parts.append(_repeats_among_distinct(rows, rules.key).select(
            F.lit(name).alias("table_name"), F.lit("pk_repeat").alias("rule"),
            F.lit("/".join(rules.key)).alias("column_name"), _text_key(rules.key).alias("row_key")))
        for cols in rules.unique:
            parts.append(_repeats_among_distinct(rows, cols).select(
                F.lit(name).alias("table_name"), F.lit("unique_repeat").alias("rule"),
                F.lit("/".join(cols)).alias("column_name"), _text_key(cols).alias("row_key")))
        for col, parent, pcol in rules.fks:
            parent_keys = tables[parent].select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
            orphans = rows.where(F.col(col).isNotNull()).join(parent_keys, col, "left_anti")
            parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit("fk").alias("rule"),
                                        F.lit(col).alias("column_name"), key_text.alias("row_key")))
    return union_all(parts).distinct()


def ingest_clinical_snapshot(tables) -> WriteResult:
    """Check every source rule, quarantine failing rows, keep the rest.

    Identical repeated rows collapse first. A remaining row is quarantined for
    a row-level rule, a shared primary key (all holders go), a repeated unique
    value (all holders go) or a foreign key without a kept parent; parents are
    assessed first. Each table's assessed rows are checkpointed once, so every
    output and every child table's key check reads them instead of redoing
    the work, and each plan stays short. Returns a per-table tally
    and the clean tables plus a quarantine table (table_name, rules, row_json).
    """
    kept_keys: dict[tuple[str, str], DataFrame] = {}
    tallies, clean, quarantine = [], {}, []
    for name in LOAD_ORDER:
        rules = RULES[name]
        raw = tables[name]
        cols = raw.columns
        # Identical rows collapse into one row carrying its number of copies.
        rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
        flagged = rows
        labels = []
        for i, cols_u in enumerate([rules.key] + rules.unique):
            flagged = flagged.join(_repeats(rows, cols_u).withColumn(f"__rep{i}", F.lit(True)), cols_u, "left")
            labels.append(F.when(F.col(f"__rep{i}"), F.lit("pk_repeat" if i == 0 else "unique_repeat")))
        for j, (col, parent, pcol) in enumerate(rules.fks):
            pk = kept_keys[(parent, pcol)].select(F.col(pcol).alias(col), F.lit(True).alias(f"__ok{j}"))
            flagged = flagged.join(pk, col, "left")
            labels.append(F.when(F.col(col).isNotNull() & F.col(f"__ok{j}").isNull(), F.lit("fk")))
        fails = F.concat(F.transform(_row_failures(rules), lambda f: f["rule"]), F.array_compact(F.array(*labels)))
        # Assessed once: the tally, the kept rows, the quarantine and the keys
        # the child tables check against all read this checkpoint.
        flagged = flagged.select(*cols, "__copies", fails.alias("__fail")).checkpoint(eager=True)
        good = F.size("__fail") == 0
        kept = flagged.where(good).select(*cols)
        clean[name] = kept
        quarantine.append(flagged.where(~good).select(
            F.lit(name).alias("table_name"), F.array_distinct("__fail").alias("rules"),
            F.to_json(F.struct(*cols)).alias("row_json")))
        for child_name in LOAD_ORDER:
            for col, parent, pcol in RULES[child_name].fks:
                if parent == name and (name, pcol) not in kept_keys:
                    kept_keys[(name, pcol)] = kept.select(pcol).distinct()
        tallies.append(flagged.agg(F.sum("__copies").alias("rows_read"), F.count(F.lit(1)).alias("__d"),
                                   F.count_if(good).alias("rows_kept"))
                       .select(F.lit(name).alias("table_name"), F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
                               "rows_kept", (F.col("__d") - F.col("rows_kept")).alias("rows_quarantined")))
    report = union_all(tallies).select("table_name", "rows_read", "rows_kept", "rows_quarantined",
                           (F.col("rows_read") - F.col("rows_kept") - F.col("rows_quarantined")).alias("repeats_dropped"))
    return WriteResult(report, {**clean, "quarantine": union_all(quarantine)})


def dedupe_procedure_rows(procedure_rows: DataFrame) -> DataFrame:
    """Distinct procedure rows with their copy count and a key-conflict flag.

    Copies are counted by a grouped aggregate over all columns (partial
    aggregation collapses copies before the shuffle); distinct rows per
    (encounter, procedure) are a second, much smaller aggregate joined back.
    """
    cols = [f.name for f in SCHEMAS["encounter_procedure"].fields]
    distinct_rows = procedure_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy("encounter_id", "procedure_id").agg(F.count(F.lit(1)).alias("__k"))
    return (distinct_rows.join(per_key, ["encounter_id", "procedure_id"])
            .select(*cols, "copies", (F.col("__k") > 1).alias("key_conflict")))


DEDUPE_PROCEDURE_ROWS_SQL = """
WITH d AS (SELECT encounter_id, procedure_id, quantity, actual_min, started_at, note, billed, count(*) AS copies
           FROM encounter_procedure GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY encounter_id, procedure_id) > 1 AS key_conflict FROM d
"""


def normalized_national_id(col: Column) -> Column:
    """National id without '.', '-' and white space of any kind."""
    return F.regexp_replace(col, r"[.\-\s\u00a0\u2000-\u200b\u3000]", "")


def national_id_conflicts(person: DataFrame) -> DataFrame:
    """Normalised national ids held by two or more distinct persons."""
    return (person.select(normalized_national_id(F.col("national_id")).alias("normalized_id"), "person_id")
            .where(F.col("normalized_id").isNotNull())
            .groupBy("normalized_id").agg(F.array_sort(F.collect_set("person_id")).alias("person_ids"))
            .withColumn("n", F.size("person_ids").cast("long"))
            .where(F.col("n") > 1))


NATIONAL_ID_CONFLICTS_SQL = """
SELECT regexp_replace(national_id, '[.\\-\\s]', '', 'g') AS normalized_id,
       list(DISTINCT person_id ORDER BY person_id) AS person_ids, count(DISTINCT person_id) AS n
FROM person GROUP BY 1 HAVING count(DISTINCT person_id) > 1
"""
