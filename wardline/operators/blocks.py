"""Small, general DataFrame blocks reused by many plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.sources.schemas import PROCEDURE_ROW_COLUMNS


def distinct_procedure_rows(procedure_rows: DataFrame) -> DataFrame:
    """Collapse identical repeated procedure rows (all columns, NULL = NULL).

    Copies collapse in the map-side partial aggregate before the shuffle, and
    the shuffle hashes all seven columns, so even an encounter holding a huge
    share of the rows spreads over many partitions; later joins on
    ``encounter_id`` are left to AQE, which splits skewed partitions.
    """
    return procedure_rows.dropDuplicates(PROCEDURE_ROW_COLUMNS)


def with_flag(df: DataFrame, keys: DataFrame, on: list[str] | dict[str, str],
              flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's key occurs in ``keys`` (NULL keys: false).

    ``on`` maps columns of ``df`` to columns of ``keys`` (a list means same
    names). ``keys`` is reduced to distinct keys first, so the left join never
    multiplies rows.
    """
    mapping = {c: c for c in on} if isinstance(on, list) else dict(on)
    right = keys.select(*[F.col(k).alias(f"__k_{i}") for i, k in enumerate(mapping.values())]).distinct()
    right = right.withColumn(flag, F.lit(True))
    cond = None
    for i, left_col in enumerate(mapping):
        c = df[left_col] == right[f"__k_{i}"]
        cond = c if cond is None else cond & c
    joined = df.join(right, cond, "left")
    out = joined.drop(*[f"__k_{i}" for i in range(len(mapping))])
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def latest_rows_per_key(df: DataFrame, key: str, order_col: str,
                        where: Column | None = None) -> DataFrame:
    """Rows of ``df`` whose ``order_col`` equals the maximum for their ``key``.

    Ties at the maximum are all kept. The maximum is a grouped aggregate with
    map-side partial aggregation, and the join back is on (key, maximum), so
    a key holding a large share of the rows is reduced before any shuffle
    and spread over many join partitions by its distinct values.
    """
    base = df if where is None else df.where(where)
    base = base.where(F.col(order_col).isNotNull())
    top = base.groupBy(F.col(key).alias("__key")).agg(F.max(order_col).alias("__top"))
    return base.join(top, (F.col(key) == F.col("__key")) & (F.col(order_col) == F.col("__top")),
                     "left_semi")


def top_one(df: DataFrame, order: list[Column]) -> DataFrame:
    """The first row of ``df`` by ``order`` as a one-row DataFrame.

    A deliberate top-1 parameter lookup; Spark plans it as TakeOrderedAndProject
    (a per-partition top-1 followed by a merge of one row per partition).
    """
    return df.orderBy(*order).limit(1)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, combined as a balanced tree.

    A left-deep chain of n unions is re-analysed at every step (quadratic
    driver time for long rule lists); a balanced tree keeps it n log n.
    Catalyst flattens the tree into one Union when optimising.
    """
    frames = list(frames)
    while len(frames) > 1:
        frames = [frames[i].unionByName(frames[i + 1]) if i + 1 < len(frames) else frames[i]
                  for i in range(0, len(frames), 2)]
    return frames[0]


def key_flags(df: DataFrame, id_col: str, checks: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """Add one boolean per check: does the row's ``col`` occur in ``keys.key_col``?

    ``checks`` maps flag name -> (column of ``df``, key DataFrame, key column).
    Instead of one left join per check, which would reshuffle the (possibly
    wide) rows each time, every check becomes a narrow probe row
    (id, kind, value); all probes meet a tagged union of the distinct key sets
    in a single join, and the hits fold back into one row of flags per id.
    The rows of ``df`` are joined once, by ``id_col`` (unique in ``df``).
    NULL values never match.
    """
    probes = union_all([df.select(id_col, F.lit(flag).alias("__kind"), F.col(col).cast("long").alias("__v"))
                        for flag, (col, _, _) in checks.items()])
    known = union_all([keys.select(F.lit(flag).alias("__kind"), F.col(key).cast("long").alias("__v")).distinct()
                       for flag, (_, keys, key) in checks.items()]).withColumn("__hit", F.lit(True))
    hits = probes.join(known, ["__kind", "__v"], "left")
    flags = hits.groupBy(id_col).agg(*[
        F.max(F.when(F.col("__kind") == flag, F.coalesce(F.col("__hit"), F.lit(False)))).alias(flag)
        for flag in checks])
    out = df.join(flags, id_col, "left")
    return out.select(*df.columns, *[F.coalesce(F.col(flag), F.lit(False)).alias(flag) for flag in checks])
