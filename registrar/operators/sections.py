"""Row selections from the class schedule that several reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import clean_text, int_text


def offering_rows(
    sections: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Rows naming an offering: trimmed term and course non-empty, term_id in an
    inclusive range when bounds are given. Returns term_id, term, course, enrolled.

    ``enrolled``, when the table has it, stays as the raw text; callers decide
    how strict to be.
    """
    df = sections
    if first is not None:
        df = df.where(F.col("term_id") >= first)
    if last is not None:
        df = df.where(F.col("term_id") <= last)
    extra = ["enrolled"] if "enrolled" in df.columns else []
    return df.select(
        "term_id",
        clean_text("term").alias("term"),
        clean_text("course").alias("course"),
        *extra,
    ).where(F.col("term").isNotNull() & F.col("course").isNotNull())


def counted_enrolment(
    sections: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Offering rows whose enrolment is an integer of at least 0, as ``enrolled INT``.

    Negative, unparsable and missing enrolments are dropped.
    """
    return (
        offering_rows(sections, first, last)
        .withColumn("enrolled", int_text("enrolled"))
        .where(F.col("enrolled") >= 0)
    )
