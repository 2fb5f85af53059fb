"""Seats for a whole exam plan.

In each slot all seats of all rooms form one row of seats, room after room, and the students
of one course sit side by side. So a course fills every room that it uses but its first and
last, and no seat is given twice. Students are numbered in ``PARTS`` parts of each course
that are then put one after another, so a course with very many students is never sorted
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def seating_plan(taken: DataFrame, slots: DataFrame, seats: DataFrame) -> DataFrame:
    """(term_id, student_id, course, exam_slot, room, seat_no) for distinct rows
    ``taken(term_id, student_id, course)``, with the slots of their courses and the rooms' seats.

    Once every seat of a slot is taken, the students left over have neither room nor seat.
    """
    part = F.pmod(F.xxhash64("student_id"), F.lit(PARTS))
    group = ["term_id", "course", "part"]
    sitting = taken.join(slots.select("term_id", "course", "exam_slot"), ["term_id", "course"]).withColumn("part", part)
    sizes = sitting.groupBy("exam_slot", *group).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("term_id", "exam_slot").orderBy("course", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    placed = sitting.withColumn("own", F.row_number().over(Window.partitionBy(*group).orderBy("student_id"))).join(starts, group)

    # Rooms are an inventory of thousands, so one task can add up their seats.
    before = Window.orderBy("room").rowsBetween(Window.unboundedPreceding, -1)
    rows = seats.withColumn("before", F.coalesce(F.sum("seats").over(before), F.lit(0)))
    each = rows.select("room", "before", F.explode(F.sequence(F.lit(1), F.col("seats"))).alias("seat_no"))
    each = each.select((F.col("before") + F.col("seat_no")).alias("place"), "room", "seat_no")
    return placed.withColumn("place", F.col("start") + F.col("own")).join(each, "place", "left").select(
        "term_id", "student_id", "course", "exam_slot", "room", "seat_no")
