"""Readers for registrar exports kept as delimited text files.

Each reader returns the positions the jobs use as raw text columns, reading
every field as a string with no quoting by default, so a comma inside a title
cuts it, as the exports have always been split. ``clean_records`` then trims,
types and keeps the rows whose required fields are usable; the readers never
drop rows themselves, since each report requires different fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.functions.text import clean_text, int_text

# Positions read from each layout, as (position, column) pairs.
CLASS_FIELDS = (
    (0, "term_id"), (1, "term"), (2, "room"), (3, "days"), (4, "time_slot"),
    (5, "section_no"), (6, "course"), (7, "enrolled"),
)
EXAM_FIELDS = ((0, "term_id"), (3, "term"), (13, "course"))
DEPT_FIELDS = ((0, "class_nbr"), (3, "term"), (4, "dept"), (9, "enrolled"))


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    fields: Sequence[tuple[int, str]],
    sep: str = ",",
    quote: str = "",
) -> DataFrame:
    """Named raw text columns at the given positions of delimited files.

    Missing trailing fields are null and extra fields are ignored. With
    ``quote='"'`` double-quoted fields may hold the separator.
    """
    width = max(p for p, _ in fields) + 1
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    raw = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", quote or "\\")
        .option("mode", "PERMISSIVE")
        .option("nullValue", None)
        .csv(path)
    )
    return raw.select(*[F.col(f"_c{p}").alias(name) for p, name in fields])


def read_class_schedule(spark: SparkSession, path, quote: str = "") -> DataFrame:
    """Comma-separated class schedule exports (sections layout)."""
    return read_delimited(spark, path, CLASS_FIELDS, ",", quote)


def read_exam_schedule(spark: SparkSession, path) -> DataFrame:
    """Tab-separated exam schedule exports (14-field layout)."""
    return read_delimited(spark, path, EXAM_FIELDS, "\t")


def read_dept_sections(spark: SparkSession, path, quote: str = "") -> DataFrame:
    """Comma-separated department enrolment exports (10-field layout)."""
    return read_delimited(spark, path, DEPT_FIELDS, ",", quote)


def clean_records(
    df: DataFrame,
    int_cols: Sequence[str] = ("term_id", "enrolled"),
    required: Sequence[str] = (),
    bigint_cols: Sequence[str] = ("class_nbr",),
) -> DataFrame:
    """Trim text (empty becomes null), parse integer columns strictly and drop
    rows whose required columns are null after that."""
    cols = []
    for name in df.columns:
        if name in int_cols:
            cols.append(int_text(name).alias(name))
        elif name in bigint_cols:
            cols.append(int_text(name, 64).alias(name))
        else:
            cols.append(clean_text(name).alias(name))
    out = df.select(*cols)
    return out.dropna(subset=list(required)) if required else out
