"""Exam timetable checks: room clashes and load per exam sitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import clean_text


def exam_room_conflicts(exams: DataFrame) -> DataFrame:
    """(exam_date, start_time, room) sittings holding exams of two or more courses."""
    return (
        exams.select(
            "exam_date",
            "start_time",
            clean_text("room").alias("room"),
            clean_text("course").alias("course"),
        )
        .where(
            F.col("exam_date").isNotNull()
            & (F.col("start_time") != "TBA")
            & F.col("room").isNotNull()
            & F.col("course").isNotNull()
        )
        .groupBy("exam_date", "start_time", "room")
        .agg(F.array_sort(F.collect_set("course")).alias("courses"))
        .withColumn("n_courses", F.size("courses").cast("bigint"))
        .where(F.col("n_courses") >= 2)
        .select("exam_date", "start_time", "room", "n_courses", "courses")
    )


def exam_day_load(exams: DataFrame) -> DataFrame:
    """Per (exam_date, start_time): distinct exam rows and their total minutes."""
    return (
        exams.where(F.col("exam_date").isNotNull())
        .dropDuplicates()
        .groupBy("exam_date", "start_time")
        .agg(
            F.count("*").alias("n_exams"),
            F.sum(F.col("duration_min").cast("bigint")).alias("total_minutes"),
        )
    )
