"""Timetable planning summaries: meeting-pattern mix, term totals and department shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.functions.grid import meeting_days
from registrar.functions.text import clean_text, int_text
from registrar.operators import forecast, rooms
from registrar.plans import sql
from registrar.plans.common import class_schedule, dept_enrolment


def meeting_pattern_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and day pattern (hyphenated patterns as 'MTWRF'): scheduled meeting
    rows, distinct sections and booked meeting days, for balancing MWF against TR."""
    meetings = rooms.scheduled_meetings(class_schedule(spark, tables_dir))
    pattern = F.when(F.col("days").contains("-"), F.lit("MTWRF")).otherwise(F.col("days"))
    return (
        meetings.groupBy("term", pattern.alias("pattern"))
        .agg(
            F.count("*").alias("n_meetings"),
            F.count_distinct("class_nbr").alias("n_sections"),
            F.sum(F.size(meeting_days(F.col("days")))).cast("bigint").alias("n_meeting_days"),
        )
    )


MEETING_PATTERN_MIX_SQL = f"""
SELECT term, CASE WHEN contains(days, '-') THEN 'MTWRF' ELSE days END AS pattern,
       count(*)::BIGINT AS n_meetings, count(DISTINCT class_nbr)::BIGINT AS n_sections,
       sum(CASE WHEN contains(days, '-') THEN 5 ELSE length(days) END)::BIGINT AS n_meeting_days
FROM {sql.meetings()} AS m GROUP BY ALL"""


def term_enrolment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trimmed term: rows, distinct sections and courses, total enrolment and the
    mean section-row enrolment over rows with a non-negative integer enrolment."""
    df = class_schedule(spark, tables_dir).select(
        clean_text("term").alias("term"),
        clean_text("course").alias("course"),
        "class_nbr",
        int_text("enrolled").alias("enrolled"),
    ).where(F.col("term").isNotNull())
    valid = F.when(F.col("enrolled") >= 0, F.col("enrolled"))
    return df.groupBy("term").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("class_nbr").alias("n_sections"),
        F.count_distinct("course").alias("n_courses"),
        F.sum(valid.cast("bigint")).alias("total_enrolled"),
        F.avg(valid).alias("avg_enrolled"),
    )


TERM_ENROLMENT_SUMMARY_SQL = f"""
SELECT {sql.trimmed('term')} AS term, count(*)::BIGINT AS n_rows, count(DISTINCT class_nbr)::BIGINT AS n_sections,
       count(DISTINCT {sql.trimmed('course')})::BIGINT AS n_courses,
       sum(CASE WHEN {sql.integer('enrolled')} >= 0 THEN {sql.integer('enrolled')} END)::BIGINT AS total_enrolled,
       avg(CASE WHEN {sql.integer('enrolled')} >= 0 THEN {sql.integer('enrolled')} END) AS avg_enrolled
FROM class_schedule WHERE {sql.trimmed('term')} IS NOT NULL GROUP BY 1"""


def dept_enrolment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year 2006-2015 and department: its total, the year's total over all
    departments and its share of that in percent."""
    totals = forecast.year_totals(dept_enrolment(spark, tables_dir), "dept")
    year_total = F.sum("total").over(Window.partitionBy("year"))
    return totals.select(
        "year",
        "dept",
        "total",
        year_total.alias("year_total"),
        (F.col("total") * 100.0 / year_total).alias("share_pct"),
    )


DEPT_ENROLMENT_SHARE_SQL = f"""
WITH t AS (SELECT year, dept, sum(enrolled)::BIGINT AS total
           FROM {sql.year_rows('dept_enrolment', 'dept')} AS r GROUP BY ALL)
SELECT year, dept, total, (sum(total) OVER (PARTITION BY year))::BIGINT AS year_total,
       total * 100.0 / sum(total) OVER (PARTITION BY year) AS share_pct
FROM t"""


def building_vacancy_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term and building: rooms and the mean, lowest and highest room vacancy
    on the 60-slot grid, for comparing how full each building is term by term."""
    meetings = rooms.scheduled_meetings(class_schedule(spark, tables_dir))
    vacancy = rooms.room_vacancy(rooms.bookings(meetings), keys=("term",))
    return rooms.building_vacancy(vacancy, keys=("term",))


BUILDING_VACANCY_BY_TERM_SQL = f"""
WITH v AS (
  SELECT term, room, ((60 - count(DISTINCT (day, time_slot))) * 100) // 60 AS vacancy_pct
  FROM {sql.bookings()} AS b GROUP BY ALL)
SELECT term, CASE WHEN contains(room, ' ') THEN regexp_extract(room, '^(.*) ', 1) ELSE room END AS building,
       count(*)::BIGINT AS n_rooms, avg(vacancy_pct) AS avg_vacancy_pct,
       min(vacancy_pct)::BIGINT AS min_vacancy_pct, max(vacancy_pct)::BIGINT AS max_vacancy_pct
FROM v GROUP BY 1, 2"""
