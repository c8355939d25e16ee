"""Result of a rule-checked write: a report plus the tables to write."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wardline.session import scratch_path
from wardline.sources.snapshots import read_snapshot_table, write_snapshot


@dataclass
class WriteResult:
    """``report``: one row per request with its outcome. ``tables``: new table
    contents and change sets (accepted rows, rejections, audit rows) that a
    caller commits as one new snapshot version with :meth:`write`."""

    report: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    partition_by: dict[str, list[str]] = field(default_factory=dict)

    def write(self, spark: SparkSession, root: str) -> str:
        return write_snapshot(spark, root, self.tables, self.partition_by)

    def stored(self, root: str | None = None) -> DataFrame:
        """Write report and tables as one version under ``root`` (default: a new
        folder in shared scratch) and return the report as it was stored. A report
        that is one of the tables is stored once, under the table's name."""
        spark = self.report.sparkSession
        root = root or scratch_path(spark, "write")
        name = next((n for n, df in self.tables.items() if df is self.report), "report")
        version = write_snapshot(spark, root, {name: self.report, **self.tables}, self.partition_by)
        return read_snapshot_table(spark, root, name, version)
