"""Approximate summaries and sampling: quantiles, distinct counts, heavy
procedures and a stratified review sample. All are single-pass aggregates
with mergeable partial states, so a hot unit or month is reduced on the map
side before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wardline.functions.columns import month_text, minutes_between
from wardline.plans.reports import first_starts


def approx_wait_quantiles(encounter: DataFrame, procedure_rows: DataFrame,
                          accuracy: int = 10_000, rank_tolerance: float = 0.01) -> DataFrame:
    """Per unit: exact count and approximate median / 90th percentile of waits.

    Waits are minutes from arrival to first procedure start, kept when >= 0.
    ``percentile_approx`` keeps a Greenwald-Khanna summary per unit (rank
    error at most n / ``accuracy``). Waits repeat a lot (minute clocks), so a
    second pass makes the answer tie-aware: for each estimate v it counts
    waits < v and <= v. v is kept when its rank (waits <= v) lies within
    ``rank_tolerance`` x n of the target; otherwise the largest wait below v
    is taken when its rank does; otherwise v stays (a tie group then spans
    the whole band and v's tie interval holds the target). The second pass
    joins the waits with one row per unit, so it is as distributed as the
    first.
    """
    waits = (encounter.select("encounter_id", "unit_id", "arrived_at").join(first_starts(procedure_rows), "encounter_id")
             .where(F.col("first_start") >= F.col("arrived_at"))
             .select("unit_id", minutes_between("arrived_at", "first_start").alias("w")))
    q = F.percentile_approx("w", [0.5, 0.9], accuracy)
    est = (waits.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
           .select("unit_id", "n", F.col("__q")[0].alias("v50"), F.col("__q")[1].alias("v90")))
    j = waits.join(est, "unit_id")
    refined = j.groupBy("unit_id", "n", "v50", "v90").agg(
        *[agg for tag in ("50", "90") for agg in (
            F.count_if(F.col("w") < F.col(f"v{tag}")).alias(f"lt{tag}"),
            F.count_if(F.col("w") <= F.col(f"v{tag}")).alias(f"le{tag}"),
            F.max(F.when(F.col("w") < F.col(f"v{tag}"), F.col("w"))).alias(f"lo{tag}"))])

    def pick(tag: str, frac: float) -> F.Column:
        target = F.col("n") * F.lit(frac)
        tol = F.col("n") * F.lit(rank_tolerance)
        v_ok = F.abs(F.col(f"le{tag}") - target) <= tol
        lo_ok = F.col(f"lo{tag}").isNotNull() & (F.abs(F.col(f"lt{tag}") - target) <= tol)
        return F.when(v_ok, F.col(f"v{tag}")).when(lo_ok, F.col(f"lo{tag}")).otherwise(F.col(f"v{tag}"))

    return refined.select("unit_id", "n", pick("50", 0.5).alias("p50"), pick("90", 0.9).alias("p90"))


def approx_distinct_patients(encounter: DataFrame, lg_k: int = 14, exact_below: int = 120) -> DataFrame:
    """Per (unit, month): approximate distinct patients from HLL sketches.

    A sketch has ~1.04/sqrt(2^lg_k) relative error (about 0.8% for lg_k = 14);
    groups estimated at ``exact_below`` or less are counted exactly. Sketches merge, so partial
    aggregation bounds the shuffle by units x months x partitions.
    """
    rows = encounter.select("unit_id", month_text("arrived_at").alias("month"), "patient_id")
    rough = rows.groupBy("unit_id", "month").agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_k)).alias("rough"))
    exact = (rows.join(rough.where(F.col("rough") <= exact_below), ["unit_id", "month"], "left_semi")
             .distinct().groupBy("unit_id", "month").agg(F.count("patient_id").alias("exact")))
    return rough.join(exact, ["unit_id", "month"], "left").select("unit_id", "month", F.coalesce("exact", "rough").alias("patients"))


APPROX_DISTINCT_PATIENTS_SQL = """
SELECT unit_id, strftime(arrived_at, '%Y-%m') AS month, count(DISTINCT patient_id) AS patients FROM encounter GROUP BY 1, 2
"""


def approx_heavy_procedures(encounter: DataFrame, procedure_rows: DataFrame, share: float = 0.05) -> DataFrame:
    """Per unit: procedures holding at least ``share`` of the unit's procedure rows.

    Counts per (unit, procedure) are bounded by units x catalog size, so they
    are computed exactly with map-side partial aggregation; the unit totals
    are a second aggregate over that small table.
    """
    per = (procedure_rows.select("encounter_id", "procedure_id")
           .join(encounter.select("encounter_id", "unit_id"), "encounter_id")
           .groupBy("unit_id", "procedure_id").agg(F.count(F.lit(1)).alias("n_rows")))
    totals = per.groupBy("unit_id").agg(F.sum("n_rows").alias("__total"))
    return (per.join(totals, "unit_id").where(F.col("n_rows") >= F.lit(share) * F.col("__total"))
            .select("unit_id", "procedure_id", "n_rows"))


APPROX_HEAVY_PROCEDURES_SQL = """
WITH p AS (SELECT e.unit_id, r.procedure_id, count(*) AS n_rows FROM encounter_procedure r
           JOIN encounter e ON e.encounter_id = r.encounter_id GROUP BY 1, 2),
t AS (SELECT unit_id, sum(n_rows) AS total FROM p GROUP BY 1)
SELECT p.unit_id, p.procedure_id, p.n_rows FROM p JOIN t USING (unit_id) WHERE p.n_rows >= 0.05 * t.total
"""


def stratified_review_sample(encounter: DataFrame, per_stratum: int = 5, seed: int = 7) -> DataFrame:
    """Up to ``per_stratum`` encounters per (unit, month), uniformly without replacement.

    Each encounter gets a pseudo-random priority from a hash of its id and
    ``seed`` (repeatable, independent of partitioning); the lowest priorities
    of each stratum are kept. Catalyst plans the rank filter as a
    WindowGroupLimit that keeps only ``per_stratum`` rows per stratum in every
    map task before the shuffle, so a huge stratum ships a handful of rows.
    """
    e = encounter.select("encounter_id", "unit_id", month_text("arrived_at").alias("month"),
                         F.xxhash64(F.col("encounter_id"), F.lit(seed)).alias("__prio"))
    w = Window.partitionBy("unit_id", "month").orderBy("__prio", "encounter_id")
    return (e.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= per_stratum)
            .select("encounter_id", "unit_id", "month"))
