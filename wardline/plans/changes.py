"""Encounter change feed: merging into the snapshot, audit rows, snapshot
differences, feed-chain checks and admission updates.

A change row carries ``op`` and full ``before``/``after`` images of the
encounter. Copies of a change (same ``change_id``) count once, and delivery
order never matters: the greatest ``change_id`` per encounter decides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wardline.functions.columns import iso_text, ntz_literal
from wardline.plans.results import WriteResult
from wardline.sources.schemas import ENCOUNTER_FIELDS

_TIME_FIELDS = {"arrived_at", "admitted_at", "discharged_at"}


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (copies of a change are identical rows)."""
    return changes.dropDuplicates(["change_id"])


def stateful_changes(changes: DataFrame) -> DataFrame:
    """Changes that say what becomes of the encounter: deletions and those with an after image."""
    return changes.where((F.col("op") == "DELETE") | F.col("after").isNotNull())


def image_json(image: Column) -> Column:
    """JSON object of an encounter image with all nine keys; NULL image -> NULL.

    NULL fields are written as ``null`` and timestamps as ISO-8601 local text
    with full microsecond precision.
    """
    fields = [(iso_text(image[f]) if f in _TIME_FIELDS else image[f]).alias(f) for f in ENCOUNTER_FIELDS]
    return F.when(image.isNull(), F.lit(None)).otherwise(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def audit_rows(changes: DataFrame) -> DataFrame:
    """Audit table rows from change rows (columns change_id, encounter_id, op,
    actor, changed_at, before, after)."""
    return changes.select(
        F.col("change_id").alias("audit_id"), "encounter_id", "op", "actor",
        F.col("changed_at").alias("at"),
        image_json(F.col("before")).alias("before_json"),
        image_json(F.col("after")).alias("after_json"))


def encounter_audit(changes: DataFrame) -> WriteResult:
    """One audit row per distinct change, updates that change nothing included."""
    rows = audit_rows(distinct_changes(changes))
    return WriteResult(rows, {"encounter_audit": rows})


def _image(df: DataFrame, prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in ENCOUNTER_FIELDS])


def latest_changes(changes: DataFrame) -> DataFrame:
    """(__eid, __l): the op and after image of the greatest change_id of each encounter."""
    return stateful_changes(changes).groupBy(F.col("encounter_id").alias("__eid")).agg(
        F.max_by(F.struct("op", "after"), "change_id").alias("__l"))


def merge_encounter_changes(encounter: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the change feed into the snapshot: the greatest change_id per
    encounter decides; DELETE removes, INSERT/UPDATE give the after image. An
    INSERT or UPDATE without an after image holds no state and is ignored.

    The latest change per encounter is a ``max_by`` aggregate (partial
    aggregation, no sort per key); the snapshot meets it in one full outer join
    on ``encounter_id``. Running it again on its own output with the same feed
    yields the same table.
    """
    latest = latest_changes(changes)
    joined = encounter.join(latest, encounter.encounter_id == latest.__eid, "full_outer")
    changed = F.col("__l").isNotNull()
    out = joined.where(~changed | (F.col("__l.op") != F.lit("DELETE")))
    cols = [F.coalesce(F.col("__eid"), F.col("encounter_id")).alias("encounter_id")]
    for f in ENCOUNTER_FIELDS[1:]:
        cols.append(F.when(changed, F.col(f"__l.after.{f}")).otherwise(F.col(f)).alias(f))
    return out.select(*cols)


def commit_merged_snapshot(spark, root: str, encounter: DataFrame, changes: DataFrame) -> str:
    """Write the merged encounter table as a new committed snapshot version.

    The previous version stays the current one until the new commit record
    exists, so a stopped run leaves it intact and the merge can be re-run.
    """
    from wardline.sources.snapshots import write_snapshot

    return write_snapshot(spark, root, {"encounter": merge_encounter_changes(encounter, changes)})


def snapshot_diff_audit(old: DataFrame, new: DataFrame) -> DataFrame:
    """INSERT / UPDATE / DELETE events derived by comparing two snapshots.

    A full outer join on the key and a null-safe comparison of the eight other
    columns; unchanged encounters give no row.
    """
    o = old.select(*[F.col(f).alias(f"o_{f}") for f in ENCOUNTER_FIELDS])
    n = new.select(*[F.col(f).alias(f"n_{f}") for f in ENCOUNTER_FIELDS])
    j = o.join(n, o.o_encounter_id == n.n_encounter_id, "full_outer")
    diffs = F.array(*[F.when(~F.col(f"o_{f}").eqNullSafe(F.col(f"n_{f}")), F.lit(f))
                      for f in sorted(ENCOUNTER_FIELDS[1:])])
    changed = F.array_compact(diffs)
    op = (F.when(F.col("o_encounter_id").isNull(), F.lit("INSERT"))
          .when(F.col("n_encounter_id").isNull(), F.lit("DELETE"))
          .when(F.size(changed) > 0, F.lit("UPDATE")))
    return (j.select(F.coalesce("n_encounter_id", "o_encounter_id").alias("encounter_id"), op.alias("op"),
                     F.when(op == "UPDATE", changed).otherwise(F.array().cast("array<string>"))
                     .alias("changed_columns"))
            .where(F.col("op").isNotNull()))


def audit_consistency(encounter: DataFrame, changes: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Changes whose before image is not the previous state of the encounter,
    or whose op does not fit its images (op_mismatch wins).

    The previous state is the prior change's after image within the
    encounter's change_id order, or the snapshot row for the first change. To
    keep an encounter with a huge number of changes out of a single task,
    changes fall into fixed change_id buckets: inside an (encounter, bucket)
    the previous change comes from a window over at most ``bucket_size``
    changes, and the first change of a bucket takes the last after image of
    the encounter's previous bucket from a window over one row per bucket.
    """
    ch = distinct_changes(changes).withColumn("__b", F.floor(F.col("change_id") / F.lit(bucket_size)).cast("long"))
    w_in = Window.partitionBy("encounter_id", "__b").orderBy("change_id")
    ordered = (ch.withColumn("__prev", F.lag("after").over(w_in))
               .withColumn("__first_in_bucket", F.row_number().over(w_in) == 1))
    per_bucket = ch.groupBy(F.col("encounter_id").alias("__eid"), F.col("__b").alias("__bb")).agg(
        F.max_by(F.col("after"), F.col("change_id")).alias("__last_after"))
    w_b = Window.partitionBy("__eid").orderBy("__bb")
    per_bucket = (per_bucket.withColumn("__bucket_prev", F.lag("__last_after").over(w_b))
                  .withColumn("__has_prev_bucket", F.row_number().over(w_b) > 1)
                  .drop("__last_after"))
    snap = encounter.select(F.col("encounter_id").alias("__sid"), _image(encounter).alias("__snap"))
    j = (ordered.join(per_bucket, (F.col("encounter_id") == F.col("__eid")) & (F.col("__b") == F.col("__bb")))
         .join(snap, F.col("encounter_id") == F.col("__sid"), "left"))
    expected = (F.when(~F.col("__first_in_bucket"), F.col("__prev"))
                .when(F.col("__has_prev_bucket"), F.col("__bucket_prev"))
                .otherwise(F.col("__snap")))
    op_bad = (((F.col("op") == "INSERT") & F.col("before").isNotNull())
              | (F.col("op").isin("UPDATE", "DELETE") & F.col("before").isNull()))
    before_bad = ~F.col("before").eqNullSafe(expected)
    problem = F.when(op_bad, F.lit("op_mismatch")).when(before_bad, F.lit("before_mismatch"))
    return (j.select("change_id", "encounter_id", "op", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def set_admission(encounter: DataFrame, changes: DataFrame, actor: str = "set_admission",
                  at: dt.datetime | None = None) -> WriteResult:
    """Set admission and discharge times from the UPDATE requests of the feed.

    The request with the greatest change_id per snapshot encounter wins; NULL
    is written as NULL; requests for unknown encounters are ignored. Also
    returns the updated encounter table and one UPDATE audit row per updated
    encounter (audit ids are 64-bit hashes of the operation name and the
    deciding change id, stable across re-runs and apart from feed audit ids).
    """
    updates = changes.where(F.col("op") == "UPDATE")
    latest = (updates.groupBy(F.col("encounter_id").alias("__eid"))
              .agg(F.max_by(F.struct(F.col("change_id"), F.col("after.admitted_at").alias("a"),
                                     F.col("after.discharged_at").alias("d")), "change_id").alias("__u")))
    j = encounter.join(latest, encounter.encounter_id == latest.__eid, "left")
    updated = F.col("__u").isNotNull()
    new_cols = [F.col(f) for f in ENCOUNTER_FIELDS[:7]] + [
        F.when(updated, F.col("__u.a")).otherwise(F.col("admitted_at")).alias("admitted_at"),
        F.when(updated, F.col("__u.d")).otherwise(F.col("discharged_at")).alias("discharged_at")]
    staged = j.select(*new_cols, updated.alias("updated"), F.col("__u.change_id").alias("__cid"),
                      _image(encounter).alias("__before"))
    report = staged.select("encounter_id", "admitted_at", "discharged_at", "updated")
    when = ntz_literal(at) if at else F.localtimestamp()
    audit = audit_rows(staged.where("updated").select(
        F.xxhash64(F.lit("set_admission"), F.col("__cid")).alias("change_id"), "encounter_id", F.lit("UPDATE").alias("op"),
        F.lit(actor).alias("actor"), when.alias("changed_at"), F.col("__before").alias("before"),
        _image(staged).alias("after")))
    return WriteResult(report, {"encounter": staged.select(*ENCOUNTER_FIELDS), "encounter_audit": audit})


MERGE_ENCOUNTER_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM encounter_change WHERE op = 'DELETE' OR after IS NOT NULL),
latest AS (SELECT encounter_id, {'op': op, 'after': after} AS l FROM (
             SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY change_id DESC) AS rn FROM ch)
           WHERE rn = 1)
SELECT coalesce(l.encounter_id, e.encounter_id) AS encounter_id,
  CASE WHEN l.l IS NULL THEN e.arrived_at ELSE l.l.after.arrived_at END AS arrived_at,
  CASE WHEN l.l IS NULL THEN e.duration_min ELSE l.l.after.duration_min END AS duration_min,
  CASE WHEN l.l IS NULL THEN e.patient_id ELSE l.l.after.patient_id END AS patient_id,
  CASE WHEN l.l IS NULL THEN e.resident_id ELSE l.l.after.resident_id END AS resident_id,
  CASE WHEN l.l IS NULL THEN e.preceptor_id ELSE l.l.after.preceptor_id END AS preceptor_id,
  CASE WHEN l.l IS NULL THEN e.unit_id ELSE l.l.after.unit_id END AS unit_id,
  CASE WHEN l.l IS NULL THEN e.admitted_at ELSE l.l.after.admitted_at END AS admitted_at,
  CASE WHEN l.l IS NULL THEN e.discharged_at ELSE l.l.after.discharged_at END AS discharged_at
FROM encounter e FULL OUTER JOIN latest l ON l.encounter_id = e.encounter_id
WHERE l.l IS NULL OR l.l.op <> 'DELETE'
"""

SET_ADMISSION_SQL = """
WITH u AS (SELECT encounter_id, after AS a FROM (
             SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY change_id DESC) AS rn
             FROM (SELECT DISTINCT ON (change_id) * FROM encounter_change) WHERE op = 'UPDATE')
           WHERE rn = 1)
SELECT e.encounter_id,
  CASE WHEN u.encounter_id IS NULL THEN e.admitted_at ELSE u.a.admitted_at END AS admitted_at,
  CASE WHEN u.encounter_id IS NULL THEN e.discharged_at ELSE u.a.discharged_at END AS discharged_at,
  u.encounter_id IS NOT NULL AS updated
FROM encounter e LEFT JOIN u ON u.encounter_id = e.encounter_id
"""
