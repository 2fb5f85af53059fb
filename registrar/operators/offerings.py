"""Exam reconciliation: course offerings with classes against those with exams.

An offering is a distinct (trimmed term, trimmed course) pair. Both tables are
tagged and combined in one aggregation keyed by offering, so each side is
deduplicated by the same shuffle (with partial aggregation before it) that
matches them; no separate distinct or join stage is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.sections import offering_rows

# term_id range of the reconciliation, inclusive (Fall 2011 to Spring 2016).
FIRST_TERM_ID = 2119
LAST_TERM_ID = 2161


def distinct_offerings(
    df: DataFrame, first: int | None = FIRST_TERM_ID, last: int | None = LAST_TERM_ID
) -> DataFrame:
    """Distinct (term, course) of a schedule within the term_id range."""
    return offering_rows(df, first, last).select("term", "course").distinct()


def offering_presence(
    classes: DataFrame,
    exams: DataFrame,
    first: int | None = FIRST_TERM_ID,
    last: int | None = LAST_TERM_ID,
) -> DataFrame:
    """(term, course, has_class, has_exam) for every offering of either table."""
    c = offering_rows(classes, first, last).select(
        "term", "course", F.lit(True).alias("c"), F.lit(False).alias("e")
    )
    e = offering_rows(exams, first, last).select(
        "term", "course", F.lit(False).alias("c"), F.lit(True).alias("e")
    )
    return c.unionByName(e).groupBy("term", "course").agg(
        F.bool_or("c").alias("has_class"), F.bool_or("e").alias("has_exam")
    )


def union_offerings(offered: DataFrame, examined: DataFrame) -> DataFrame:
    """Union all of two (term, course) sets, keeping repeats."""
    return offered.select("term", "course").unionByName(examined.select("term", "course"))


def schedule_mismatches(presence: DataFrame) -> DataFrame:
    """Offerings present in exactly one of the two tables (symmetric difference)."""
    return presence.where(F.col("has_class") != F.col("has_exam")).select("term", "course")


def courses_without_exam(presence: DataFrame) -> DataFrame:
    """Offerings with classes but no exam (anti join)."""
    return presence.where(F.col("has_class") & ~F.col("has_exam")).select("term", "course")


def exams_without_class(presence: DataFrame) -> DataFrame:
    """Exam offerings with no class that term."""
    return presence.where(~F.col("has_class") & F.col("has_exam")).select("term", "course")


def exam_coverage(presence: DataFrame) -> DataFrame:
    """Per term with classes: offered, with exam, without exam and the covered share."""
    return (
        presence.where("has_class")
        .groupBy("term")
        .agg(F.count("*").alias("n_offered"), F.count_if("has_exam").alias("n_with_exam"))
        .select(
            "term",
            "n_offered",
            "n_with_exam",
            (F.col("n_offered") - F.col("n_with_exam")).alias("n_without_exam"),
            (F.col("n_with_exam") * 100.0 / F.col("n_offered")).alias("coverage_pct"),
        )
    )
