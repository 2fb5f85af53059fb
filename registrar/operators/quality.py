"""Data quality of the class schedule: typed copy, quarantine, repeats and counts.

Two rows are copies when all ten stored columns are equal, a null equalling a
null; text compares exactly, untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import (
    UNSCHEDULED_DAYS,
    UNSCHEDULED_ROOMS,
    UNSCHEDULED_SLOT,
    clean_text,
    int_text,
)

SCHEDULE_COLUMNS = (
    "term_id",
    "term",
    "room",
    "days",
    "time_slot",
    "section_no",
    "course",
    "enrolled",
    "class_nbr",
    "extracted_at",
)
_TEXT_COLUMNS = ("term", "room", "days", "time_slot", "section_no", "course")


def clean_schedule(sections: DataFrame) -> DataFrame:
    """Every row kept; text trimmed with empty as null; enrolled as INT or null."""
    return sections.select(
        "term_id",
        *[clean_text(c).alias(c) for c in _TEXT_COLUMNS],
        int_text("enrolled").alias("enrolled"),
        "class_nbr",
        "extracted_at",
    )


def bad_enrolment(sections: DataFrame) -> DataFrame:
    """Rows whose enrolment is missing, unparsable or negative, with the reason."""
    text = F.trim(F.col("enrolled"))
    value = int_text("enrolled")
    reason = (
        F.when(F.col("enrolled").isNull() | (text == ""), F.lit("missing"))
        .when(value.isNull(), F.lit("unparsable"))
        .when(value < 0, F.lit("negative"))
    )
    return (
        sections.select("term_id", "term", "course", "class_nbr", "enrolled", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def row_copies(sections: DataFrame) -> DataFrame:
    """Each distinct row value with its number of copies."""
    return sections.groupBy(*SCHEDULE_COLUMNS).agg(F.count("*").alias("copies"))


def duplicate_rows(sections: DataFrame) -> DataFrame:
    """Row values occurring at least twice, with their number of copies."""
    return row_copies(sections).where(F.col("copies") >= 2)


def quality_by_term(sections: DataFrame) -> DataFrame:
    """Per term_id: rows, unscheduled, without course, bad or negative enrolment, repeats.

    Rows are first grouped into distinct values (one shuffle with partial
    aggregation); every flag is a function of the row value, so it is
    evaluated once per value and weighted by its number of copies.
    """
    room, days, slot = (clean_text(c) for c in ("room", "days", "time_slot"))
    unscheduled = (
        room.isNull()
        | days.isNull()
        | slot.isNull()
        | room.isin(*UNSCHEDULED_ROOMS)
        | (days == UNSCHEDULED_DAYS)
        | (slot == UNSCHEDULED_SLOT)
    )
    value = int_text("enrolled")

    def weighted(flag: Column) -> Column:
        return F.sum(F.when(flag, F.col("copies")).otherwise(0))

    return (
        row_copies(sections)
        .groupBy("term_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            weighted(unscheduled).alias("n_unscheduled"),
            weighted(clean_text("course").isNull()).alias("n_no_course"),
            weighted(value.isNull()).alias("n_bad_enrolment"),
            weighted(value < 0).alias("n_negative"),
            (F.sum("copies") - F.count("*")).alias("n_repeats"),
        )
    )
