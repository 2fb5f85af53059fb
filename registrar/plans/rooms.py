"""Room jobs: bookings, the Spring 2016 grid, vacancy, conflicts and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import components, rooms
from registrar.plans import sql
from registrar.plans.common import class_schedule, written_report

TERM = rooms.SPRING_2016


def _spring_bookings(spark: SparkSession, tables_dir: str, as_written: bool = False) -> DataFrame:
    meetings = rooms.scheduled_meetings(class_schedule(spark, tables_dir), TERM)
    return rooms.bookings(meetings, as_written)


def room_slot_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings per (term, room, day, time_slot) over every term."""
    meetings = rooms.scheduled_meetings(class_schedule(spark, tables_dir))
    return rooms.slot_booking_counts(rooms.bookings(meetings))


ROOM_SLOT_BOOKINGS_SQL = f"""
SELECT term, room, day, time_slot, count(*)::BIGINT AS n_bookings
FROM {sql.bookings()} GROUP BY ALL"""


def room_slot_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Spring 2016 weekly grid of every room, written as a report ordered by room, day, slot."""
    occupancy = rooms.slot_occupancy(_spring_bookings(spark, tables_dir))
    return written_report(occupancy, "room_slot_occupancy", ["room", "day", "time_slot"])


_SPRING = f"term = '{TERM}'"

ROOM_SLOT_OCCUPANCY_SQL = f"""
WITH b AS {sql.bookings(_SPRING)},
rooms AS (SELECT DISTINCT room FROM b),
hits AS (SELECT room, day, time_slot, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT room, g.day, g.time_slot FROM rooms, {sql.GRID_PAIRS_SQL} AS g)
SELECT COALESCE(g.room, h.room) AS room, COALESCE(g.day, h.day) AS day,
       COALESCE(g.time_slot, h.time_slot) AS time_slot, COALESCE(h.n, 0)::BIGINT AS n_bookings
FROM grid g FULL OUTER JOIN hits h USING (room, day, time_slot)"""


def spring_vacancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring 2016 vacancy per room as a lazy DataFrame, not written."""
    return rooms.room_vacancy(_spring_bookings(spark, tables_dir))


def room_vacancy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring 2016 vacancy per room, hyphenated days meaning Monday to Friday.

    Written as a report ascending by room into a new folder.
    """
    return written_report(spring_vacancy(spark, tables_dir), "room_vacancy_report", ["room"])


def _vacancy_sql(b: str, keys: str = "") -> str:
    return f"""
SELECT {keys} room, ((60 - count(DISTINCT CASE WHEN day IS NOT NULL THEN (day, time_slot) END)) * 100) // 60
       AS vacancy_pct
FROM {b} AS b GROUP BY ALL"""


ROOM_VACANCY_REPORT_SQL = _vacancy_sql(sql.bookings(_SPRING))


def room_vacancy_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring 2016 vacancy where hyphenated days and unparsable enrolment book nothing."""
    return rooms.room_vacancy(_spring_bookings(spark, tables_dir, as_written=True))


ROOM_VACANCY_AS_WRITTEN_SQL = _vacancy_sql(
    f"""(SELECT *, unnest(CASE WHEN contains(days, '-') OR {sql.integer('enrolled')} IS NULL
                             THEN [NULL::VARCHAR] ELSE string_split(days, '') END) AS day
        FROM {sql.meetings(_SPRING)} AS k)"""
)


def room_vacancy_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vacancy per (term, room) for every term."""
    meetings = rooms.scheduled_meetings(class_schedule(spark, tables_dir))
    return rooms.room_vacancy(rooms.bookings(meetings), keys=("term",))


ROOM_VACANCY_BY_TERM_SQL = _vacancy_sql(sql.bookings(), "term,")


def room_day_vacancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring 2016 vacancy per room and weekday over the 12 grid hours."""
    return rooms.room_day_vacancy(rooms.slot_occupancy(_spring_bookings(spark, tables_dir)))


ROOM_DAY_VACANCY_SQL = f"""
WITH b AS {sql.bookings(_SPRING)}
SELECT r.room, d.day, count(DISTINCT b.time_slot)::BIGINT AS busy_slots,
       ((12 - count(DISTINCT b.time_slot)) * 100) // 12 AS vacancy_pct
FROM (SELECT DISTINCT room FROM b) r
CROSS JOIN (SELECT unnest(['M', 'T', 'W', 'R', 'F']) AS day) d
LEFT JOIN b ON b.room = r.room AND b.day = d.day AND b.time_slot IN {sql.GRID_SLOTS_SQL}
GROUP BY r.room, d.day"""


def campus_slot_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each of the 60 Spring 2016 grid slots: busy rooms and their share of all rooms."""
    occupancy = rooms.slot_occupancy(_spring_bookings(spark, tables_dir))
    return rooms.slot_load(occupancy).select("day", "time_slot", "busy_rooms", "n_rooms", "busy_pct")


CAMPUS_SLOT_LOAD_SQL = f"""
WITH b AS {sql.bookings(_SPRING)},
n AS (SELECT count(DISTINCT room) AS n_rooms FROM b)
SELECT g.day, g.time_slot, count(DISTINCT b.room)::BIGINT AS busy_rooms, n.n_rooms::BIGINT AS n_rooms,
       count(DISTINCT b.room) * 100.0 / n.n_rooms AS busy_pct
FROM {sql.GRID_PAIRS_SQL} g CROSS JOIN n
LEFT JOIN b ON b.day = g.day AND b.time_slot = g.time_slot
WHERE n.n_rooms > 0
GROUP BY g.day, g.time_slot, n.n_rooms"""


def building_vacancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring 2016 vacancy summarised per building."""
    return rooms.building_vacancy(spring_vacancy(spark, tables_dir))


BUILDING_VACANCY_SQL = f"""
WITH v AS ({ROOM_VACANCY_REPORT_SQL})
SELECT CASE WHEN contains(room, ' ') THEN regexp_extract(room, '^(.*) ', 1) ELSE room END AS building,
       count(*)::BIGINT AS n_rooms, avg(vacancy_pct) AS avg_vacancy_pct,
       min(vacancy_pct)::BIGINT AS min_vacancy_pct, max(vacancy_pct)::BIGINT AS max_vacancy_pct
FROM v GROUP BY 1"""


def free_room_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every free (room, weekday, hour slot) of the Spring 2016 grid."""
    return rooms.free_slots(rooms.slot_occupancy(_spring_bookings(spark, tables_dir)))


FREE_ROOM_SLOTS_SQL = f"""
WITH b AS {sql.bookings(_SPRING)}
SELECT r.room, g.day, g.time_slot
FROM (SELECT DISTINCT room FROM b) r, {sql.GRID_PAIRS_SQL} g
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.room = r.room AND b.day = g.day AND b.time_slot = g.time_slot)"""


def off_grid_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings outside the weekday 10AM-10PM grid, per term, room, day and slot."""
    meetings = rooms.scheduled_meetings(class_schedule(spark, tables_dir))
    return rooms.off_grid_bookings(rooms.bookings(meetings))


OFF_GRID_BOOKINGS_SQL = f"""
SELECT term, room, day, time_slot, count(*)::BIGINT AS n_bookings
FROM {sql.bookings()} AS b
WHERE NOT (day IN {sql.GRID_DAYS_SQL} AND time_slot IN {sql.GRID_SLOTS_SQL})
GROUP BY ALL"""


def double_booked_room_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room slots where two or more distinct sections meet at once in a term."""
    meetings = rooms.scheduled_meetings(class_schedule(spark, tables_dir))
    return rooms.double_booked_slots(rooms.bookings(meetings))


DOUBLE_BOOKED_ROOM_SLOTS_SQL = f"""
SELECT term, room, day, time_slot, count(DISTINCT class_nbr)::BIGINT AS n_sections,
       list_sort(list_distinct(list(course))) AS courses
FROM {sql.bookings()} AS b GROUP BY ALL HAVING count(DISTINCT class_nbr) >= 2"""


def course_weekly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and course: sections and weekly scheduled meeting hours."""
    meetings = rooms.scheduled_meetings(class_schedule(spark, tables_dir))
    return rooms.course_weekly_hours(rooms.bookings(meetings))


COURSE_WEEKLY_HOURS_SQL = f"""
SELECT term, course, count(DISTINCT class_nbr)::BIGINT AS n_sections,
       count(DISTINCT (class_nbr, day, time_slot))::BIGINT AS weekly_hours
FROM {sql.bookings()} AS b WHERE course IS NOT NULL GROUP BY ALL"""


def cross_listed_course_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses linked by sharing a room slot, grouped into connected components."""
    meetings = rooms.scheduled_meetings(class_schedule(spark, tables_dir))
    members = components.slot_memberships(rooms.bookings(meetings))
    return components.connected_courses(members)
