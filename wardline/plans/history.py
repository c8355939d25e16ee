"""Every state that an encounter has held and when it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.plans.changes import stateful_changes
from wardline.sources.schemas import ENCOUNTER_FIELDS

# An encounter's changes are ordered in buckets of 2^20 change ids, so that one with
# very many changes never fills a task; windows over whole encounters see one row a bucket.
_BUCKET_BITS = 20


def encounter_history(encounter: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per encounter and state: its columns, version_no, valid_from, valid_to.

    The snapshot row is the first state (valid_from NULL); changes follow by
    change_id. A change that leaves the state as it was gives no row, which also
    takes care of changes delivered twice. valid_to is NULL while a state is
    current, so those rows are the merged encounter table.
    """
    in_bucket = Window.partitionBy("encounter_id", "bucket").orderBy("seq")
    over_buckets = Window.partitionBy("encounter_id").orderBy("bucket")
    fields = ENCOUNTER_FIELDS[1:]
    first = encounter.select("encounter_id", F.lit(-1 << 63).alias("seq"), F.lit(None).cast("timestamp_ntz").alias("at"),
                             F.struct(*fields).alias("state"))
    feed = stateful_changes(changes).select(
        "encounter_id", F.col("change_id").alias("seq"), F.col("changed_at").alias("at"),
        F.when(F.col("op") != "DELETE", F.struct(*[F.col(f"after.{f}").alias(f) for f in fields])).alias("state"))
    steps = first.unionByName(feed).withColumn("bucket", F.shiftright("seq", _BUCKET_BITS))

    held = F.struct("state")
    before = (steps.groupBy("encounter_id", "bucket").agg(F.max_by(held, "seq").alias("last"))
              .select("encounter_id", "bucket", F.lag("last").over(over_buckets).alias("earlier")))
    steps = (steps.withColumn("previous", F.lag(held).over(in_bucket)).join(before, ["encounter_id", "bucket"])
             .where(~F.col("state").eqNullSafe(F.coalesce("previous", "earlier").getField("state")))
             .select("encounter_id", "bucket", "seq", "at", "state"))

    after = (steps.groupBy("encounter_id", "bucket").agg(F.min_by("at", "seq").alias("start"), F.count("state").alias("n"))
             .select("encounter_id", "bucket", F.lead("start").over(over_buckets).alias("next_start"),
                     (F.sum("n").over(over_buckets) - F.col("n")).alias("n_before")))
    so_far = F.count("state").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    return (steps.withColumn("next", F.lead("at").over(in_bucket)).withColumn("so_far", so_far)
            .join(after, ["encounter_id", "bucket"]).where(F.col("state").isNotNull())
            .select("encounter_id", (F.col("n_before") + F.col("so_far")).cast("int").alias("version_no"),
                    *[F.col(f"state.{f}").alias(f) for f in fields], F.col("at").alias("valid_from"),
                    F.coalesce("next", "next_start").alias("valid_to")))


ENCOUNTER_HISTORY_SQL = """
WITH s AS (
  SELECT encounter_id, -1 AS seq, NULL::TIMESTAMP AS t, {'a': arrived_at, 'd': duration_min, 'p': patient_id, 'r': resident_id,
    'c': preceptor_id, 'u': unit_id, 'm': admitted_at, 'x': discharged_at} AS state FROM encounter
  UNION ALL
  SELECT DISTINCT encounter_id, change_id, changed_at, CASE WHEN op <> 'DELETE' THEN {'a': after.arrived_at, 'd': after.duration_min,
    'p': after.patient_id, 'r': after.resident_id, 'c': after.preceptor_id, 'u': after.unit_id, 'm': after.admitted_at,
    'x': after.discharged_at} END FROM encounter_change WHERE op = 'DELETE' OR after IS NOT NULL),
k AS (SELECT * FROM s QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY encounter_id ORDER BY seq)),
n AS (SELECT *, lead(t) OVER (PARTITION BY encounter_id ORDER BY seq) AS valid_to FROM k)
SELECT encounter_id, row_number() OVER (PARTITION BY encounter_id ORDER BY seq) AS version_no, state.a AS arrived_at,
  state.d AS duration_min, state.p AS patient_id, state.r AS resident_id, state.c AS preceptor_id, state.u AS unit_id,
  state.m AS admitted_at, state.x AS discharged_at, t AS valid_from, valid_to
FROM n WHERE state IS NOT NULL
"""
