"""Deleting rows of any table together with what depends on them.

The tables are tied by declared links. Over a cascading link the rows of the child
table go with the row they refer to; over any other link they forbid its removal.
Requests are judged together: a reference from a row that goes too is no obstacle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import ntz_literal
from wardline.operators.blocks import union_all
from wardline.plans.changes import image_json
from wardline.plans.results import WriteResult
from wardline.session import scratch_root
from wardline.sources.schemas import ENCOUNTER_FIELDS


@dataclass(frozen=True)
class Link:
    child: str
    column: str
    parent: str
    cascades: bool = False


#: The column that names a row of each table. Procedure rows have none; nothing refers to them.
KEYS = {"person": "person_id", "patient": "person_id", "professional": "person_id", "preceptor": "professional_id", "resident": "professional_id",
        "care_unit": "unit_id", "med_procedure": "procedure_id", "encounter": "encounter_id", "roster": "roster_id"}

LINKS = [
    Link("patient", "person_id", "person", cascades=True),
    Link("professional", "person_id", "person", cascades=True),
    Link("preceptor", "professional_id", "professional", cascades=True),
    Link("resident", "professional_id", "professional", cascades=True),
    Link("encounter_procedure", "encounter_id", "encounter", cascades=True),
    Link("encounter", "patient_id", "patient"),
    *[Link(child, column, parent) for child in ("encounter", "roster")
      for column, parent in (("resident_id", "resident"), ("preceptor_id", "preceptor"), ("unit_id", "care_unit"))],
    Link("encounter_procedure", "procedure_id", "med_procedure"),
]


def clearing_requests(t, arrived_before: dt.datetime, born_before: dt.date, hired_before: dt.date) -> DataFrame:
    """Requests (table_name, row_id) of a clear-out: encounters, persons and professionals from before
    the given dates, and every care unit and catalog entry, of which those still in use will be refused."""
    old = [("encounter", F.col("arrived_at") < ntz_literal(arrived_before)), ("person", F.col("birth_date") < F.lit(born_before)),
           ("professional", F.col("hired_on") < F.lit(hired_before)), ("care_unit", F.lit(True)), ("med_procedure", F.lit(True))]
    return union_all([t[name].where(which).select(F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("row_id")) for name, which in old])


def _owned(tables: dict[str, DataFrame], requests: DataFrame, links: list[Link]) -> DataFrame:
    """What each request would remove: (table_name, row_id, owned, key, n), n rows of table ``owned`` under one key."""
    todo = []
    for name in [n for n in KEYS if n in tables]:
        rows = tables[name].groupBy(F.col(KEYS[name]).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        asked = requests.where(F.col("table_name") == name).select("table_name", "row_id").distinct()
        todo.append((name, asked.join(rows, F.col("row_id") == F.col("key")).select("table_name", "row_id", F.lit(name).alias("owned"), "key", "n")))
    found = []
    while todo:
        name, own = todo.pop()
        found.append(own)
        for link in links:
            if link.cascades and link.parent == name and link.child in tables:
                key = F.col(KEYS.get(link.child, link.column))
                rows = tables[link.child].groupBy(F.col(link.column).alias("__ref"), key.alias("__key")).agg(F.count(F.lit(1)).alias("__n"))
                below = own.join(rows, F.col("key") == F.col("__ref")).select(
                    "table_name", "row_id", F.lit(link.child).alias("owned"), F.col("__key").alias("key"), F.col("__n").alias("n"))
                todo.append((link.child, below))
    return union_all(found)


def delete_with_dependants(tables: dict[str, DataFrame], requests: DataFrame, links: list[Link] | None = None,
                           actor: str = "delete_with_dependants", at: dt.datetime | None = None) -> WriteResult:
    """Delete the requested rows and their dependants, unless a row that stays refers to one of them.

    ``requests`` has table_name and row_id; rows that don't exist give no report. A
    refused request keeps its rows, which may in turn refer to others, so requests are
    judged again until none more is refused. Only links from tables that got rows back
    are looked at again. As many requests are granted as can be together.

    Report: table_name, row_id, outcome, blocked_by (the links that refuse it) and
    rows_removed. Tables: all that lost rows, and a DELETE audit row for each encounter.
    """
    scratch_root(requests.sparkSession)
    links = LINKS if links is None else links
    owned = _owned(tables, requests, links).checkpoint()
    blocked, kept, again = None, None, {x.child for x in links}
    # procedure rows carry no key of their own: they go with their encounter
    parent = {x.child: x for x in links if x.cascades and x.child not in KEYS}

    def going(name: str) -> tuple[str, DataFrame]:
        """The column by which rows of a table are removed, and its values that are."""
        by = parent[name].parent if name in parent else name
        gone = owned.where(F.col("owned") == by)
        if kept is not None:
            gone = gone.join(kept, ["table_name", "row_id"], "left_anti")
        return parent[name].column if name in parent else KEYS[name], gone.select("key").distinct()

    while True:
        refs = []
        for link in links:
            if not link.cascades and link.child in again and {link.child, link.parent} <= set(tables):
                column, gone = going(link.child)
                stay = tables[link.child].select(F.col(column).alias("__own"), F.col(link.column).alias("key"))
                stay = stay.join(gone.select(F.col("key").alias("__own")), "__own", "left_anti")
                refs.append(stay.select(F.lit(link.parent).alias("owned"), "key", F.lit(f"{link.child}.{link.column}").alias("link")).distinct())
        if not refs:
            break
        found = owned.join(union_all(refs), ["owned", "key"]).select("table_name", "row_id", "link").distinct()
        if blocked is not None:
            found = found.join(blocked, ["table_name", "row_id", "link"], "left_anti")
        found = found.checkpoint()
        fresh = found.select("table_name", "row_id").distinct()
        fresh = fresh if kept is None else fresh.join(kept, ["table_name", "row_id"], "left_anti")
        # the names of the tables that got rows back, a handful
        again = {r["owned"] for r in owned.join(fresh, ["table_name", "row_id"]).select("owned").distinct().collect()}
        blocked = found if blocked is None else blocked.unionByName(found).checkpoint()
        kept = blocked.select("table_name", "row_id").distinct()
    per_request = owned.groupBy("table_name", "row_id").agg(F.sum("n").alias("n"))
    why = ["table_name", "row_id"]
    if blocked is not None:
        per_request = per_request.join(blocked.groupBy(*why).agg(F.array_sort(F.collect_set("link")).alias("links")), why, "left")
    else:
        per_request = per_request.withColumn("links", F.lit(None).cast("array<string>"))
    refused = F.col("links").isNotNull()
    report = per_request.select(*why, F.when(refused, "refused").otherwise("deleted").alias("outcome"),
                                F.coalesce("links", F.array().cast("array<string>")).alias("blocked_by"),
                                F.when(refused, 0).otherwise(F.col("n")).cast("long").alias("rows_removed"))
    out, lose = {}, {r["owned"] for r in owned.select("owned").distinct().collect()}
    for name, rows in tables.items():
        if name in lose:
            column, gone = going(name)
            out[name] = rows.join(gone.withColumnRenamed("key", "__gone"), F.col(column) == F.col("__gone"), "left_anti")
    if "encounter" in lose:
        column, gone = going("encounter")
        lost = tables["encounter"].join(gone.withColumnRenamed("key", "__gone"), F.col(column) == F.col("__gone"), "left_semi")
        out["encounter_audit"] = lost.select(
            F.xxhash64(F.lit(actor), F.col("encounter_id")).alias("audit_id"), "encounter_id", F.lit("DELETE").alias("op"), F.lit(actor).alias("actor"),
            (ntz_literal(at) if at else F.localtimestamp()).alias("at"), image_json(F.struct(*ENCOUNTER_FIELDS)).alias("before_json"),
            F.lit(None).cast("string").alias("after_json"))
    return WriteResult(report, out)


DELETE_WITH_DEPENDANTS_SQL = """
WITH gone AS (SELECT encounter_id FROM encounter WHERE arrived_at < TIMESTAMP '2025-01-01'),
kept AS (SELECT * FROM encounter WHERE encounter_id NOT IN (FROM gone)),
refs AS (
  SELECT DISTINCT 'patient' AS owned, patient_id AS key, 'encounter.patient_id' AS link FROM kept UNION
  SELECT 'resident', resident_id, 'encounter.resident_id' FROM kept UNION SELECT 'resident', resident_id, 'roster.resident_id' FROM roster UNION
  SELECT 'preceptor', preceptor_id, 'encounter.preceptor_id' FROM kept UNION SELECT 'preceptor', preceptor_id, 'roster.preceptor_id' FROM roster UNION
  SELECT 'care_unit', unit_id, 'encounter.unit_id' FROM kept UNION SELECT 'care_unit', unit_id, 'roster.unit_id' FROM roster UNION
  SELECT 'med_procedure', procedure_id, 'encounter_procedure.procedure_id' FROM encounter_procedure WHERE encounter_id NOT IN (FROM gone)),
staff AS (SELECT 'professional' AS owned, person_id AS key FROM professional UNION ALL
  SELECT 'preceptor', professional_id FROM preceptor WHERE professional_id IN (SELECT person_id FROM professional) UNION ALL
  SELECT 'resident', professional_id FROM resident WHERE professional_id IN (SELECT person_id FROM professional)),
old AS (SELECT person_id FROM person WHERE birth_date < DATE '1940-01-01'),
owned AS (
  SELECT 'encounter' AS table_name, encounter_id AS row_id, 'encounter' AS owned, encounter_id AS key FROM gone UNION ALL
  SELECT 'encounter', encounter_id, 'encounter_procedure', encounter_id FROM encounter_procedure WHERE encounter_id IN (FROM gone) UNION ALL
  SELECT 'person', person_id, 'person', person_id FROM old UNION ALL
  SELECT 'person', person_id, 'patient', person_id FROM patient WHERE person_id IN (FROM old) UNION ALL
  SELECT 'person', key, owned, key FROM staff WHERE key IN (FROM old) UNION ALL
  SELECT 'professional', key, owned, key FROM staff WHERE key IN (SELECT person_id FROM professional WHERE hired_on < DATE '2023-01-01') UNION ALL
  SELECT 'care_unit', unit_id, 'care_unit', unit_id FROM care_unit UNION ALL
  SELECT 'med_procedure', procedure_id, 'med_procedure', procedure_id FROM med_procedure),
blocked AS (SELECT table_name, row_id, list_sort(list(DISTINCT link)) AS links FROM owned JOIN refs USING (owned, key) GROUP BY ALL),
counted AS (SELECT table_name, row_id, count(*) AS n FROM owned GROUP BY ALL)
SELECT c.table_name, c.row_id, CASE WHEN links IS NULL THEN 'deleted' ELSE 'refused' END AS outcome, coalesce(links, []) AS blocked_by,
  CASE WHEN links IS NULL THEN n ELSE 0 END AS rows_removed
FROM counted c LEFT JOIN blocked b ON b.table_name = c.table_name AND b.row_id = c.row_id
"""
