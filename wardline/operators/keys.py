"""Dense key numbering over a distributed set without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.session import scratch_root

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_rank_keys(df: DataFrame, order_col: str, out_col: str,
                    base: DataFrame | None = None, base_col: str = "base") -> DataFrame:
    """Number the rows of ``df`` 1, 2, ... by ascending ``order_col`` (unique).

    Adds ``out_col`` = rank, plus the value of ``base`` (a one-row DataFrame
    with column ``base_col``) when given. Rows are range-partitioned by
    ``order_col`` and sorted within partitions; each row gets its partition
    index and position; per-partition counts (one row per partition) are
    prefix-summed and joined back. The numbered rows are checkpointed to the
    shared scratch folder first, so recomputing the plan (retry or lost
    executor) can never renumber them differently.
    """
    spark: SparkSession = df.sparkSession
    scratch_root(spark)
    numbered = (df.repartitionByRange(order_col)
                .sortWithinPartitions(order_col)
                .withColumn("__seq", F.monotonically_increasing_id()))
    numbered = numbered.checkpoint(eager=True)
    numbered = (numbered.withColumn("__part", F.shiftright("__seq", _INDEX_BITS))
                .withColumn("__pos", F.col("__seq").bitwiseAND((1 << _INDEX_BITS) - 1)))
    counts = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    if base is not None:
        # The base value enters the prefix sum as a pseudo-partition before all others.
        counts = counts.unionByName(base.select(F.lit(-1).cast("long").alias("__part"),
                                                F.coalesce(F.col(base_col), F.lit(0)).cast("long").alias("__n")))
    # One row per partition: a bounded table, so an unpartitioned window is fine here.
    offsets = counts.withColumn(
        "__offset",
        F.coalesce(F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
    out = numbered.join(F.broadcast(offsets.select("__part", "__offset")), "__part")
    rank = F.col("__offset") + F.col("__pos") + F.lit(1)
    return out.withColumn(out_col, rank.cast("long")).drop("__seq", "__part", "__pos", "__offset")


def place_within(df: DataFrame, group: str, order_col: str, out_col: str) -> DataFrame:
    """Number the rows of each ``group`` value 0, 1, ... by ascending ``order_col`` (unique in the group).

    All rows are numbered at once and the group's first number is taken off, so
    a group that holds most of the rows still spreads over all tasks.
    """
    numbered = dense_rank_keys(df.withColumn("__order", F.struct(group, order_col)), "__order", "__n")
    first = numbered.groupBy(group).agg(F.min("__n").alias("__first"))
    return (numbered.join(first, group).withColumn(out_col, F.col("__n") - F.col("__first"))
            .select(*df.columns, out_col))
