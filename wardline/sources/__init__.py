"""Declared schemas, table readers and versioned snapshot writers."""

from wardline.sources.schemas import SCHEMAS, ENCOUNTER_FIELDS, ENCOUNTER_STRUCT
from wardline.sources.tables import (
    Tables, read_csv_table, read_jdbc_table, read_table, stream_source_path, table_path,
)

__all__ = ["SCHEMAS", "ENCOUNTER_FIELDS", "ENCOUNTER_STRUCT", "Tables", "read_csv_table", "read_jdbc_table",
           "read_table", "stream_source_path", "table_path"]
