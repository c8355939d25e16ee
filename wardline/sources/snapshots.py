"""Versioned snapshots: write a complete new version, then commit it.

Plain Parquet has no transactions, so a snapshot version is a folder of tables
plus a one-row commit record written last. Readers only see committed
versions, so a stopped write leaves the previous snapshot readable and a
re-run simply writes another version. Every step goes through Spark's writers,
so the same code works on any file system the cluster uses.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

_COMMITS = "_commits"
_COMMIT_SCHEMA = StructType([StructField("seq", LongType()), StructField("version", StringType()),
                             StructField("tables", StringType())])


def read_if_there(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Parquet rows under ``path``; none if there is no such path. Other errors are raised."""
    try:
        return spark.read.schema(schema).options(**options).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """All committed versions under ``root`` (empty when there are none)."""
    return read_if_there(spark, f"{root}/{_COMMITS}", _COMMIT_SCHEMA)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Name of the newest committed version (one small row read)."""
    row = committed_versions(spark, root).orderBy(F.desc("seq"), F.desc("version")).limit(1).collect()
    return row[0]["version"] if row else None


def write_snapshot(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                   partition_by: dict[str, list[str]] | None = None) -> str:
    """Write ``tables`` as a new version under ``root`` and commit it.

    Returns the version name. Tables are written first; the commit record is
    written only after all of them succeeded.
    """
    last = committed_versions(spark, root).agg(F.max("seq")).collect()[0][0]
    seq = (last or 0) + 1
    version = f"v{seq:08d}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(f"{root}/{version}/{name}")
    commit = spark.createDataFrame([(seq, version, ",".join(sorted(tables)))], _COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/{_COMMITS}")
    return version


def read_snapshot_table(spark: SparkSession, root: str, name: str,
                        version: str | None = None) -> DataFrame:
    """Read table ``name`` as of a committed version (the newest by default).

    A version holds the tables that it changed; others are read from the last
    version before it that wrote them, as the commit records tell.
    """
    commits = committed_versions(spark, root)
    if version:
        commits = commits.join(commits.where(F.col("version") == version).select(F.col("seq").alias("__to")), F.col("seq") <= F.col("__to"))
    holder = commits.where(F.array_contains(F.split("tables", ","), name)).orderBy(F.desc("seq"), F.desc("version")).limit(1).collect()
    if not holder:
        raise FileNotFoundError(f"no committed table {name} under {root}")
    return spark.read.parquet(f"{root}/{holder[0]['version']}/{name}")
