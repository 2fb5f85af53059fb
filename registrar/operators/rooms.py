"""Room use on the weekly grid: bookings, occupancy, vacancy and conflicts.

A scheduled meeting is a class schedule row whose trimmed term, room, days and
time_slot are present and not registrar placeholders. It books its room at
its time_slot on each meeting day (see ``registrar.functions.grid``).

Reports that need every grid slot of every room generate the 60 slots per
room from a literal array (``F.inline``) instead of joining against a grid
table, and merge them with booking counts in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.functions.grid import GRID_DAYS, GRID_SLOTS, grid_pairs, is_grid_pair, meeting_days
from registrar.functions.text import (
    UNSCHEDULED_DAYS,
    UNSCHEDULED_ROOMS,
    UNSCHEDULED_SLOT,
    clean_text,
    int_text,
)

GRID_SIZE = len(GRID_DAYS) * len(GRID_SLOTS)
SPRING_2016 = "Spring 2016"

_SLOT_KEYS = ("room", "day", "time_slot")


def scheduled_meetings(sections: DataFrame, term: str | None = None) -> DataFrame:
    """Scheduled rows: term, room, days, time_slot (trimmed), course, and class_nbr
    and enrolled when the input has them.

    With ``term`` only rows whose trimmed term equals it are kept; the raw
    ``contains`` test is implied by that and lets the scan skip data early.
    """
    df = sections
    if term is not None:
        df = df.where(F.col("term").contains(term))
    extra = [c for c in ("class_nbr", "enrolled") if c in df.columns]
    df = df.select(
        clean_text("term").alias("term"),
        clean_text("room").alias("room"),
        clean_text("days").alias("days"),
        clean_text("time_slot").alias("time_slot"),
        clean_text("course").alias("course"),
        *extra,
    )
    keep = (
        F.col("term").isNotNull()
        & F.col("room").isNotNull()
        & F.col("days").isNotNull()
        & F.col("time_slot").isNotNull()
        & ~F.col("room").isin(*UNSCHEDULED_ROOMS)
        & (F.col("days") != UNSCHEDULED_DAYS)
        & (F.col("time_slot") != UNSCHEDULED_SLOT)
    )
    if term is not None:
        keep = keep & (F.col("term") == term)
    return df.where(keep)


def bookings(meetings: DataFrame, as_written: bool = False) -> DataFrame:
    """One row per (meeting, day) booking.

    With ``as_written`` a hyphenated day pattern, or an enrolment that is not
    a 32-bit integer, books nothing; such rows keep a null ``day`` so their
    room is still known.
    """
    days = meeting_days(F.col("days"))
    if not as_written:
        return meetings.withColumn("day", F.explode(days))
    books_nothing = F.col("days").contains("-") | int_text("enrolled").isNull()
    days = F.when(books_nothing, F.array().cast("array<string>")).otherwise(days)
    return meetings.withColumn("day", F.explode_outer(days))


def slot_booking_counts(booked: DataFrame, keys=("term",)) -> DataFrame:
    """(keys..., room, day, time_slot, n_bookings) for booked slots, repeats counted."""
    return booked.groupBy(*keys, *_SLOT_KEYS).agg(F.count("*").alias("n_bookings"))


def room_vacancy(booked: DataFrame, keys=()) -> DataFrame:
    """(keys..., room, vacancy_pct) where busy counts distinct booked (day, time_slot)."""
    return (
        booked.groupBy(*keys, "room")
        .agg(F.count_distinct("day", "time_slot").alias("busy"))
        .select(*keys, "room", F.expr(f"(({GRID_SIZE} - busy) * 100) div {GRID_SIZE}").alias("vacancy_pct"))
    )


def room_slot_grid(booked: DataFrame) -> DataFrame:
    """(room, day, time_slot): the 60 grid slots of every room present, generated
    per distinct room from a literal array rather than joined."""
    return booked.select("room").distinct().select("room", F.inline(grid_pairs()))


def slot_occupancy(booked: DataFrame) -> DataFrame:
    """(room, day, time_slot, n_bookings): all 60 grid slots of every room plus
    its booked off-grid slots; free slots count 0."""
    grid = room_slot_grid(booked).withColumn("b", F.lit(0))
    hits = booked.where(F.col("day").isNotNull()).select(*_SLOT_KEYS, F.lit(1).alias("b"))
    return (
        grid.unionByName(hits)
        .groupBy(*_SLOT_KEYS)
        .agg(F.sum("b").cast("bigint").alias("n_bookings"))
    )


def grid_occupancy(occupancy: DataFrame) -> DataFrame:
    """Occupancy restricted to the 60 grid slots."""
    return occupancy.where(is_grid_pair(F.col("day"), F.col("time_slot")))


def free_slots(occupancy: DataFrame) -> DataFrame:
    """Free (room, day, time_slot) grid slots."""
    return grid_occupancy(occupancy).where(F.col("n_bookings") == 0).select(*_SLOT_KEYS)


def room_day_vacancy(occupancy: DataFrame) -> DataFrame:
    """(room, day, busy_slots, vacancy_pct) over the 12 grid hours of each weekday."""
    per_slot = len(GRID_SLOTS)
    return (
        grid_occupancy(occupancy)
        .groupBy("room", "day")
        .agg(F.count_if(F.col("n_bookings") > 0).alias("busy_slots"))
        .select(
            "room",
            "day",
            "busy_slots",
            F.expr(f"(({per_slot} - busy_slots) * 100) div {per_slot}").alias("vacancy_pct"),
        )
    )


def slot_load(occupancy: DataFrame) -> DataFrame:
    """(day, time_slot, busy_rooms, n_rooms, busy_pct) for each of the 60 grid slots."""
    return (
        grid_occupancy(occupancy)
        .groupBy("day", "time_slot")
        .agg(
            F.count_if(F.col("n_bookings") > 0).alias("busy_rooms"),
            F.count("*").alias("n_rooms"),
        )
        .withColumn("busy_pct", F.col("busy_rooms") * 100.0 / F.col("n_rooms"))
    )


def building_of(room: F.Column) -> F.Column:
    """Room text before its last space, or the whole room when it has no space."""
    return F.when(room.contains(" "), F.regexp_extract(room, r"(?s)\A(.*) ", 1)).otherwise(room)


def building_vacancy(vacancy: DataFrame, keys=()) -> DataFrame:
    """Per (keys..., building): rooms and mean, lowest and highest room vacancy."""
    return (
        vacancy.groupBy(*keys, building_of(F.trim(F.col("room"))).alias("building"))
        .agg(
            F.count("*").alias("n_rooms"),
            F.avg("vacancy_pct").alias("avg_vacancy_pct"),
            F.min("vacancy_pct").alias("min_vacancy_pct"),
            F.max("vacancy_pct").alias("max_vacancy_pct"),
        )
    )


def off_grid_bookings(booked: DataFrame) -> DataFrame:
    """(term, room, day, time_slot, n_bookings) for bookings outside the grid."""
    return slot_booking_counts(
        booked.where(~is_grid_pair(F.col("day"), F.col("time_slot")))
    )


def double_booked_slots(booked: DataFrame) -> DataFrame:
    """Room slots of a term booked by two or more distinct sections, with their courses."""
    return (
        booked.groupBy("term", *_SLOT_KEYS)
        .agg(
            F.count_distinct("class_nbr").alias("n_sections"),
            F.array_sort(F.collect_set("course")).alias("courses"),
        )
        .where(F.col("n_sections") >= 2)
    )


def course_weekly_hours(booked: DataFrame) -> DataFrame:
    """(term, course, n_sections, weekly_hours): distinct sections and distinct
    (section, day, time_slot) meeting hours of each offering."""
    hours = (
        booked.where(F.col("course").isNotNull())
        .select("term", "course", "class_nbr", "day", "time_slot")
        .distinct()
    )
    return hours.groupBy("term", "course").agg(
        F.count_distinct("class_nbr").alias("n_sections"),
        F.count("*").alias("weekly_hours"),
    )
