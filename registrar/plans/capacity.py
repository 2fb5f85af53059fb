"""Room capacity jobs: enrolment against seats, rooms needed by size, and room moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import capacity, room_moves, rooms
from registrar.plans import sql
from registrar.plans.common import class_schedule, rooms_table


def _inputs(spark: SparkSession, tables_dir: str, term: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bookings, section enrolment and room seats, of one term or all."""
    meetings = rooms.scheduled_meetings(class_schedule(spark, tables_dir), term)
    return rooms.bookings(meetings), capacity.section_enrolment(meetings), capacity.room_seats(rooms_table(spark, tables_dir))


_ENROLMENT = f"""(SELECT term, class_nbr, max(CASE WHEN {sql.integer('enrolled')} >= 0 THEN {sql.integer('enrolled')} END) AS enrolled
  FROM {sql.meetings()} AS m GROUP BY ALL)"""
_SEATS = f"(SELECT {sql.trimmed('room')} AS room, max(seats) AS seats FROM rooms WHERE seats > 0 AND {sql.trimmed('room')} IS NOT NULL GROUP BY ALL)"
_HELD = f"(SELECT DISTINCT term, room, day, time_slot, class_nbr FROM {sql.bookings()} AS b)"


def room_capacity_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment, seats and utilisation of every booked room and slot, in every term."""
    return capacity.room_use(*_inputs(spark, tables_dir))


ROOM_CAPACITY_UTILISATION_SQL = f"""
SELECT term, room, day, time_slot, count(*)::BIGINT AS n_sections, sum(enrolled)::BIGINT AS enrolled, any_value(seats) AS seats,
       (any_value(seats) - sum(enrolled))::BIGINT AS free_seats, (sum(enrolled) * 100 // any_value(seats))::BIGINT AS utilisation_pct
FROM {_HELD} AS h JOIN {_ENROLMENT} AS e USING (term, class_nbr) LEFT JOIN {_SEATS} AS s USING (room)
GROUP BY term, room, day, time_slot"""


def rooms_needed_by_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and room size: rooms above it against the most larger classes that meet at once."""
    return capacity.rooms_by_size(*_inputs(spark, tables_dir))


ROOMS_NEEDED_BY_SIZE_SQL = f"""
WITH seats AS {_SEATS}, classes AS (SELECT * FROM {_HELD} AS h JOIN {_ENROLMENT} AS e USING (term, class_nbr)),
sizes AS (SELECT DISTINCT seats AS more_than FROM seats UNION SELECT 0),
counts AS (SELECT term, more_than, count(DISTINCT class_nbr) AS n FROM classes, sizes WHERE enrolled > more_than GROUP BY term, day, time_slot, more_than)
SELECT term, more_than, n_rooms, coalesce(max(n), 0)::BIGINT AS peak_classes, (n_rooms - coalesce(max(n), 0))::BIGINT AS spare_rooms
FROM (SELECT DISTINCT term FROM classes) AS t
CROSS JOIN (SELECT more_than, (SELECT count(*) FROM seats WHERE seats > more_than)::BIGINT AS n_rooms FROM sizes) AS s
LEFT JOIN counts USING (term, more_than) GROUP BY term, more_than, n_rooms"""


def oversized_class_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring 2016 classes with more students than seats, and the free room each can move to."""
    booked, enrolment, seats = _inputs(spark, tables_dir, rooms.SPRING_2016)
    return room_moves.room_moves(room_moves.oversized_classes(booked, enrolment, seats), booked, seats)
