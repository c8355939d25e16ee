"""Stored procedure means kept right by differences.

The sum and the number of actual minutes of each procedure are stored beside its
mean. A load that adds and removes procedure rows corrects them, so that rows which
were there before, and stay, are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.columns import ratio_half_away
from wardline.operators.blocks import distinct_procedure_rows
from wardline.plans.results import WriteResult
from wardline.session import scratch_root

TOTALS = ["n_rows", "minutes", "n_minutes"]


def procedure_totals(procedure_rows: DataFrame) -> DataFrame:
    """(procedure_id, n_rows, minutes, n_minutes) over distinct rows: their number, the sum of known minutes and how many are known."""
    return distinct_procedure_rows(procedure_rows).groupBy("procedure_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("actual_min"), F.lit(0)).alias("minutes"), F.count("actual_min").alias("n_minutes"))


def refresh_procedure_means(med_procedure: DataFrame, totals: DataFrame, added: DataFrame, removed: DataFrame) -> WriteResult:
    """Correct the stored totals and means by the rows that a load added and removed.

    ``totals`` is what ``procedure_totals`` gave for the rows before the load, or what
    the last refresh stored. Rows have to come and go with their whole encounter, as in
    the nightly load: then copies of a row are all on one side, and count once.

    The report has each procedure of the catalog that gained or lost a row, with
    rows_added, rows_removed and the new mean, NULL if no minutes are known. Tables: the
    catalog with these means, and the new ``procedure_totals``.
    """
    scratch_root(med_procedure.sparkSession)

    def signed(rows: DataFrame, name: str, sign: int) -> DataFrame:
        counts = {c: F.lit(0).cast("long") for c in ("rows_added", "rows_removed")} | {name: F.col("n_rows")}
        return rows.select("procedure_id", *[(F.col(c) * sign).alias(c) for c in TOTALS], *[v.alias(k) for k, v in counts.items()])

    parts = (signed(totals, "before", 1).drop("before").unionByName(signed(procedure_totals(added), "rows_added", 1))
             .unionByName(signed(procedure_totals(removed), "rows_removed", -1)))
    # One row per procedure, kept: report, catalog and new totals would each read and compare all procedure rows again.
    sums = parts.groupBy("procedure_id").agg(*[F.sum(c).alias(c) for c in [*TOTALS, "rows_added", "rows_removed"]]).checkpoint()
    changed = (F.col("rows_added") > 0) | (F.col("rows_removed") > 0)
    known = med_procedure.join(sums.withColumnRenamed("procedure_id", "__id"), F.col("procedure_id") == F.col("__id"), "left")
    mean = ratio_half_away("minutes", "n_minutes", 4, as_decimal=(20, 4))
    report = known.where(changed).select("procedure_id", "rows_added", "rows_removed", mean.alias("observed_mean_min"))
    catalog = known.withColumn("observed_mean_min", F.when(changed, mean).otherwise(F.col("observed_mean_min"))).select(*med_procedure.columns)
    return WriteResult(report, {"med_procedure": catalog, "procedure_totals": sums.select("procedure_id", *TOTALS)})
