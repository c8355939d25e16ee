"""Named views for SQL users: every table plus the three standing reports,
registered as temporary views so ``spark.sql`` can query them by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardline.plans import reports
from wardline.sources.schemas import SCHEMAS

VIEWS = {
    "current_inpatients": reports.current_inpatients,
    "residents_without_doctor": reports.residents_without_doctor,
    "monthly_unit_stats": reports.monthly_unit_stats,
}


def register_views(spark: SparkSession, tables) -> list[str]:
    """Create or replace temporary views; returns their names."""
    names = []
    for name in SCHEMAS:
        tables[name].createOrReplaceTempView(name)
        names.append(name)
    for name, build in VIEWS.items():
        build(tables).createOrReplaceTempView(name)
        names.append(name)
    return names
