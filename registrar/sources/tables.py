"""The stored registrar tables, one Parquet dataset per table under a folder.

Jobs read them through ``read_table`` and select only the columns they use,
so Parquet scans prune columns and receive pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "class_schedule",
    "exam_schedule",
    "dept_enrolment",
    "schedule_lines",
    "enrolment_updates",
    "rooms",
    "section_caps",
    "registrations",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One registrar table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))
