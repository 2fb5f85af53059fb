"""Exams of different courses that hold one room at the same time, whenever they start.

Starts and ends of all exams of a room lie in one order by time, in which a running count
tells how many courses hold the room. No two exams are ever compared, so a room with very
many exams costs a sort. Periods are numbered along the way, so each course's exams know
the first and last period that they touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions.text import clean_text


def held_times(exams: DataFrame) -> DataFrame:
    """(room, course, start, end): times in which a course's exams hold a room without a break."""
    start = F.expr("CAST(concat(exam_date, ' ', start_time) AS TIMESTAMP_NTZ)")
    timed = exams.where(
        F.col("exam_date").isNotNull() & F.col("start_time").rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z") & (F.col("duration_min") > 0)
    ).select(clean_text("room").alias("room"), clean_text("course").alias("course"), start.alias("start"), "duration_min")
    timed = timed.where("room IS NOT NULL AND course IS NOT NULL").withColumn("end", F.expr("timestampadd(MINUTE, duration_min, start)"))
    of_course = Window.partitionBy("room", "course").orderBy("start", "end")
    latest = F.max("end").over(of_course.rowsBetween(Window.unboundedPreceding, -1))
    breaks = timed.withColumn("breaks", F.when(F.col("start") <= latest, 0).otherwise(1))
    stay = breaks.withColumn("stay", F.sum("breaks").over(of_course.rowsBetween(Window.unboundedPreceding, 0)))
    return stay.groupBy("room", "course", "stay").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stay")


def room_overlaps(exams: DataFrame) -> DataFrame:
    """(room, clash_start, clash_end, n_courses, courses): unbroken periods in which at least
    two courses hold a room, with every course that does so at some moment of it."""
    held = held_times(exams)
    change = F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("n"))))
    order = Window.partitionBy("room").orderBy("at")
    # A course that ends as another starts leaves the number as it is.
    moments = held.select("room", change).groupBy("room", "at").agg(F.sum("n").alias("n")).withColumn("holding", F.sum("n").over(order))
    before = F.col("holding") - F.col("n")
    moments = moments.withColumn("opens", ((F.col("holding") > 1) & (before < 2)).cast("int")).withColumn("closes", ((F.col("holding") < 2) & (before > 1)).cast("int"))
    moments = moments.withColumn("opened", F.sum("opens").over(order)).withColumn("closed", F.sum("closes").over(order))

    first = moments.select("room", F.col("at").alias("start"), (F.col("closed") + 1).alias("first"))
    last = moments.select("room", F.col("at").alias("end"), (F.col("opened") - F.col("opens")).alias("last"))
    touched = held.join(first, ["room", "start"]).join(last, ["room", "end"]).where("first <= last")
    courses = touched.select("room", "course", F.explode(F.sequence("first", "last")).alias("period"))
    bounds = moments.where("opens + closes > 0").groupBy("room", F.when(F.col("opens") == 1, F.col("opened")).otherwise(F.col("closed")).alias("period"))
    periods = bounds.agg(F.min("at").alias("clash_start"), F.max("at").alias("clash_end"))
    named = courses.groupBy("room", "period").agg(F.array_sort(F.collect_set("course")).alias("courses"))
    return periods.join(named, ["room", "period"]).select("room", "clash_start", "clash_end", F.size("courses").cast("long").alias("n_courses"), "courses")
