"""Reading the clinical tables from a folder of Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardline.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_source_path(data_dir: str, name: str) -> str:
    """A path the file stream source accepts for a table that may be one file.

    The file source needs a folder or a glob; a brace glob names exactly the
    table whether it is stored as one file or as a folder of files.
    """
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str, header: bool = False) -> DataFrame:
    """Read CSV rows of table ``name`` with its declared schema; a row that
    does not fit the schema fails the read instead of becoming NULLs."""
    return (spark.read.schema(SCHEMAS[name]).option("header", header).option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path))


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, partition_column: str,
                    lower_bound: int, upper_bound: int, num_partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` from a database in ``num_partitions`` parallel range
    queries over ``partition_column``, cast to the declared schema."""
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions, properties=properties or {})
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


class Tables:
    """Lazy access to every table of one folder: ``Tables(spark, dir).encounter``."""

    def __init__(self, spark: SparkSession, data_dir: str | None):
        self.spark = spark
        self.data_dir = data_dir

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Tables backed by given DataFrames (other names still read from nowhere)."""
        obj = cls(spark, None)
        obj.__dict__.update(frames)
        return obj

    def _read(self, name: str) -> DataFrame:
        if self.data_dir is None:
            raise KeyError(f"table {name} was not given")
        return read_table(self.spark, self.data_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def care_unit(self) -> DataFrame:
        return self._read("care_unit")

    @cached_property
    def med_procedure(self) -> DataFrame:
        return self._read("med_procedure")

    @cached_property
    def person(self) -> DataFrame:
        return self._read("person")

    @cached_property
    def patient(self) -> DataFrame:
        return self._read("patient")

    @cached_property
    def professional(self) -> DataFrame:
        return self._read("professional")

    @cached_property
    def preceptor(self) -> DataFrame:
        return self._read("preceptor")

    @cached_property
    def resident(self) -> DataFrame:
        return self._read("resident")

    @cached_property
    def encounter(self) -> DataFrame:
        return self._read("encounter")

    @cached_property
    def encounter_procedure(self) -> DataFrame:
        return self._read("encounter_procedure")

    @cached_property
    def roster(self) -> DataFrame:
        return self._read("roster")

    @cached_property
    def encounter_intake(self) -> DataFrame:
        return self._read("encounter_intake")

    @cached_property
    def encounter_change(self) -> DataFrame:
        return self._read("encounter_change")

    @cached_property
    def shift_hours(self) -> DataFrame:
        return self._read("shift_hours")

    @cached_property
    def roster_request(self) -> DataFrame:
        return self._read("roster_request")
