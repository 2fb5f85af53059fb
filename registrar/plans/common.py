"""Helpers shared by the jobs: table access and written reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from registrar.session import new_folder
from registrar.sources.reports import write_tsv
from registrar.sources.tables import read_table


def class_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "class_schedule")


def exam_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "exam_schedule")


def dept_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dept_enrolment")


def schedule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "schedule_lines")


def enrolment_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "enrolment_updates")


def rooms_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rooms")


def section_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "section_caps")


def registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "registrations")


def written_report(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` once as Parquet, derive the tab-separated report from it, and return
    the Parquet rows, which are exact.

    The report's folder is new for each run unless ``path`` is given, in which case an
    existing folder is refused. With ``order_by`` the file order and the
    returned rows follow that order.
    """
    spark = df.sparkSession
    typed = new_folder(spark, "report_rows", name)
    df.write.parquet(typed)
    back = spark.read.schema(df.schema).parquet(typed)
    write_tsv(back, path or new_folder(spark, "reports", name), order_by)
    return back.orderBy(*order_by) if order_by else back
