"""Whole-row identity for deduplication state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of an exact text form of every column of the row.

    The text form is the row's JSON, in which nulls and text are unambiguous;
    timestamps enter as whole microseconds since 1970, because the JSON form
    of a timestamp keeps only milliseconds.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.TimestampNTZType):
            c = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH_NTZ}, `{field.name}`)")
        elif isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        parts.append(c.alias(field.name))
    return F.sha2(F.to_json(F.struct(*parts)), 256)
