"""Enrolment against seats: how well rooms fit the classes that meet in them.

A section is a class_nbr within a term. Its enrolment is the greatest valid one among its
scheduled rows, and a room has the greatest number of seats that the inventory gives it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions.text import clean_text, int_text

_ROOM_SLOT = ("term", "room", "day", "time_slot")


def room_seats(rooms: DataFrame) -> DataFrame:
    """(room, seats) for rooms with a positive number of seats; names are trimmed."""
    named = rooms.select(clean_text("room").alias("room"), "seats")
    return named.where(F.col("room").isNotNull() & (F.col("seats") > 0)).groupBy("room").agg(F.max("seats").alias("seats"))


def section_enrolment(meetings: DataFrame) -> DataFrame:
    """(term, class_nbr, enrolled): each section's enrolment, null if no row has a valid one."""
    n = int_text("enrolled")
    return meetings.groupBy("term", "class_nbr").agg(F.max(F.when(n >= 0, n)).alias("enrolled"))


def room_use(booked: DataFrame, enrolment: DataFrame, seats: DataFrame) -> DataFrame:
    """Sections, enrolment and seats for every booked (term, room, day, time_slot).

    Rooms that the inventory lacks keep their rows, with unknown seats."""
    held = booked.select(*_ROOM_SLOT, "class_nbr").distinct().join(enrolment, ["term", "class_nbr"])
    use = held.groupBy(*_ROOM_SLOT).agg(F.count("*").alias("n_sections"), F.sum("enrolled").alias("enrolled"))
    return use.join(seats, "room", "left").select(
        *_ROOM_SLOT, "n_sections", "enrolled", "seats",
        (F.col("enrolled") - F.col("seats")).alias("over"),
    ).select(
        *_ROOM_SLOT, "n_sections", "enrolled", "seats", (-F.col("over")).alias("free_seats"),
        F.expr("enrolled * 100 div seats").alias("utilisation_pct"))


def rooms_by_size(booked: DataFrame, enrolment: DataFrame, seats: DataFrame) -> DataFrame:
    """Per term and size: rooms with more seats, and the most classes above it that meet at once.

    Sizes are 0 and every number of seats that some room has. A class above a size counts at
    its hour for this and every smaller size, so classes are first counted between
    neighbouring sizes, and then added up from the largest.
    """
    sizes = seats.groupBy("seats").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("more_than")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(F.col("seats").alias("more_than"), "n").union(sizes.sparkSession.createDataFrame([(0, 0)], "more_than int, n long"))
    sizes = sizes.withColumn("n_rooms", F.coalesce(F.sum("n").over(above), F.lit(0))).drop("n")

    # One row: all sizes, for finding the greatest below an enrolment without a range join.
    ladder = sizes.agg(F.array_sort(F.collect_list("more_than")).alias("sizes"))
    classes = booked.select("term", "day", "time_slot", "class_nbr").distinct().join(enrolment.where("enrolled > 0"), ["term", "class_nbr"])
    below = F.array_max(F.filter("sizes", lambda s: s < F.col("enrolled")))
    counted = classes.groupBy("term", "day", "time_slot", "enrolled").agg(F.count("*").alias("n")).crossJoin(F.broadcast(ladder))
    steps = counted.groupBy("term", "day", "time_slot", below.alias("more_than")).agg(F.sum("n").alias("n"))
    larger = Window.partitionBy("term", "day", "time_slot").orderBy(F.desc("more_than"))
    peaks = steps.withColumn("n", F.sum("n").over(larger)).groupBy("term", "more_than").agg(F.max("n").alias("n"))

    # A size that no class lies just above has the peak of the next larger one.
    rows = booked.select("term").distinct().crossJoin(F.broadcast(ladder)).select("term", F.explode("sizes").alias("more_than"))
    upwards = Window.partitionBy("term").orderBy(F.desc("more_than"))
    peak = F.coalesce(F.max("n").over(upwards), F.lit(0))
    return rows.join(peaks, ["term", "more_than"], "left").withColumn("peak_classes", peak).join(sizes, "more_than").select(
        "term", "more_than", "n_rooms", "peak_classes", (F.col("n_rooms") - F.col("peak_classes")).alias("spare_rooms"))
