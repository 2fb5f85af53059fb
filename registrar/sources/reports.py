"""Headerless, unquoted tab-separated reports: one line per row, fields joined by a tab.

The writer never overwrites: it fails if the folder exists, so an old report is
never mixed with a new one. Null fields are written as empty text and read back
as null. Text with a tab or line break has no form in such a report, so writing it
fails. The reader takes an explicit schema and never infers one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tsv_line(df: DataFrame) -> Column:
    """Every column of ``df`` as text, joined by tabs; null becomes empty text.

    A value that holds a tab or line break raises an error that names its column.
    """
    fields = []
    for field in df.schema.fields:
        text = F.coalesce(F.col(field.name).cast("string"), F.lit(""))
        if isinstance(field.dataType, T.StringType):
            refusal = F.raise_error(F.lit(f"a tab or line break in column {field.name} does not fit a tab-separated report"))
            text = F.when(text.rlike(r"[\t\n\r]"), refusal.cast("string")).otherwise(text)
        fields.append(text)
    return F.concat_ws("\t", *fields).alias("value")


def write_tsv(
    df: DataFrame, path: str, order_by: Sequence[Column | str] | None = None
) -> None:
    """Write ``df`` as a tab-separated report folder; refuses an existing folder.

    With ``order_by`` the rows are range-partitioned and sorted, so the part
    files read in name order give the rows in that order.
    """
    if order_by:
        df = df.orderBy(*order_by)
    df.select(tsv_line(df)).write.mode("errorifexists").text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a report folder written by ``write_tsv`` back with an explicit schema."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    fields = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(fields, i)
        text = F.when(raw != "", raw)
        if isinstance(field.dataType, T.StringType):
            value = text
        else:
            value = text.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return spark.read.text(path).select(*cols)
