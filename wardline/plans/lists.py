"""The lists that forms and pages show, in display order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.blocks import union_all
from wardline.operators.keys import dense_rank_keys
from wardline.plans import reports
from wardline.plans.results import WriteResult
from wardline.sources.snapshots import read_snapshot_table


def display_time(ts: Column | str) -> Column:
    """A time as people read it, 'dd/MM/yyyy HH:mm', and '-' for none."""
    return F.coalesce(F.date_format(ts, "dd/MM/yyyy HH:mm"), F.lit("-"))


def display_lists(t) -> WriteResult:
    """One row per list and entry: list_name, item_id, name, position, time_text.

    Positions run from 1 in every list, by name in binary order and then by
    item_id. All lists are numbered together by range partitioning, so a list of
    any length spreads over many tasks. ``read_list`` reads a stored list in display order.
    """
    def entries(list_name: str, rows: DataFrame, item_id: str, name: str = "name", time: str | None = None) -> DataFrame:
        return rows.select(F.lit(list_name).alias("list_name"), F.col(item_id).alias("item_id"), F.col(name).alias("name"),
                           (display_time(time) if time else F.lit("-")).alias("time_text"))

    rows = union_all([
        entries("residents", reports.directory_residents(t), "resident_id"),
        entries("preceptors", reports.directory_preceptors(t), "preceptor_id"),
        entries("units", reports.directory_units(t), "unit_id"),
        entries("procedures", reports.directory_procedures(t), "procedure_id"),
        entries("patients", reports.patient_search(t, ""), "person_id"),
        entries("patients_without_high_risk", reports.patients_without_high_risk(t), "person_id"),
        entries("last_encounters", reports.last_encounter(t), "encounter_id", "patient_name", "arrived_at"),
    ])
    numbered = dense_rank_keys(rows.withColumn("place", F.struct("list_name", "name", "item_id")), "place", "number")
    starts = numbered.groupBy("list_name").agg(F.min("number").alias("start"))  # one row per list
    lists = numbered.join(starts, "list_name").select(
        "list_name", "item_id", "name", (F.col("number") - F.col("start") + 1).alias("position"), "time_text")
    in_order = lists.repartitionByRange("list_name", "position").sortWithinPartitions("list_name", "position")
    return WriteResult(lists, {"display_lists": in_order}, {"display_lists": ["list_name"]})


def read_list(spark: SparkSession, root: str, list_name: str) -> DataFrame:
    """The newest stored version of one list, in display order.

    Only this list's folder is read. A list spreads over sorted files, which Spark
    may read in any order, so the rows are put in order here.
    """
    return read_snapshot_table(spark, root, "display_lists").where(F.col("list_name") == list_name).orderBy("position")
