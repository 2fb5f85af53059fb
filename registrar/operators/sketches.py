"""Approximate per-term statistics with bounded memory per group.

Both aggregates merge partial states from every task before the shuffle, so
their cost per term does not grow with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import clean_text, int_text

# HyperLogLog++ relative standard deviation: 1% keeps every estimate far
# inside a 5% error bound (about 16k registers per group).
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_courses(sections: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(term, approx_courses): HyperLogLog estimate of distinct courses per term."""
    return (
        sections.select(clean_text("term").alias("term"), clean_text("course").alias("course"))
        .where(F.col("term").isNotNull() & F.col("course").isNotNull())
        .groupBy("term")
        .agg(F.approx_count_distinct("course", rsd).cast("double").alias("approx_courses"))
    )


def approx_size_quantiles(
    sections: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """(term, n_values, p50, p90) of non-negative section enrolment per term."""
    return (
        sections.select(clean_text("term").alias("term"), int_text("enrolled").alias("v"))
        .where(F.col("term").isNotNull() & (F.col("v") >= 0))
        .groupBy("term")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "term",
            "n_values",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def frequent_courses(sections: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Courses holding at least ``min_share`` of all rows that name a course.

    Counts come from one grouped aggregation with partial counts per task, so
    they are exact. The row total is a scalar subquery over that small
    per-course result, which Spark evaluates once and inlines as a literal.
    """
    counts = (
        sections.select(clean_text("course").alias("course"))
        .where(F.col("course").isNotNull())
        .groupBy("course")
        .agg(F.count("*").alias("rows"))
    )
    total = counts.select(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= F.lit(min_share) * total).select(
        "course", F.col("rows").cast("double").alias("approx_rows")
    )
