"""Raw export line jobs: parsing, quarantine and the reports run from raw lines.

The ``*_from_lines`` jobs run a report end to end from the raw export lines:
parse, set rejected lines aside in a quarantine table, compute, and write the
report as tab-separated text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import class_size, enrolment, forecast, offerings, rooms
from registrar.operators.sections import counted_enrolment, offering_rows
from registrar.plans import sql
from registrar.plans.common import schedule_lines, written_report
from registrar.plans.courses import ranking_order
from registrar.session import shared_root
from registrar.sources import lines as parse
from registrar.sources.versioned import read_current, write_version


def _layout_lines(layouts: tuple[str, ...]) -> str:
    """Reference SQL: lines of the given layouts with the CR-stripped body and fields."""
    names = ", ".join(f"'{x}'" for x in layouts)
    return f"""(SELECT file, line_no, text, layout, body,
        CASE WHEN layout = 'exam' THEN string_split(body, chr(9)) ELSE string_split(body, ',') END AS f
      FROM (SELECT *, split_part(file, '/', 2) AS layout, regexp_replace(text, '\\r$', '') AS body
            FROM schedule_lines) AS s
      WHERE layout IN ({names}))"""


def _reason_sql() -> str:
    need = "CASE layout WHEN 'class' THEN 8 WHEN 'exam' THEN 14 ELSE 10 END"
    ok_id = (
        f"CASE WHEN layout = 'dept' THEN {sql.integer('f[1]', 'BIGINT')} IS NOT NULL "
        f"ELSE {sql.integer('f[1]')} IS NOT NULL END"
    )
    return f"""CASE WHEN trim(body) = '' THEN 'blank' WHEN len(f) < {need} THEN 'short'
                WHEN NOT ({ok_id}) THEN 'bad_id' END"""


_CLASSIFIED = f"(SELECT *, {_reason_sql()} AS reason FROM {_layout_lines(('class', 'exam', 'dept'))} AS l)"


def quarantine_rejects(
    spark: SparkSession,
    lines: DataFrame,
    layouts: tuple[str, ...] = tuple(parse.LAYOUTS),
    name: str = "quarantine_schedule_lines",
) -> str:
    """Write the rejected lines of ``layouts`` as a new version of the quarantine
    table ``name``; returns the version path."""
    rejected = parse.rejected_lines(lines).where(
        F.split_part("file", F.lit("/"), F.lit(2)).isin(*layouts)
    )
    return write_version(rejected, f"{shared_root(spark)}/tables/{name}")


def parse_class_schedule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class export lines split on every comma into typed section rows;
    rejected lines go to the quarantine table."""
    lines = schedule_lines(spark, tables_dir)
    quarantine_rejects(spark, lines)
    return parse.parse_class_lines(lines)


PARSE_CLASS_SCHEDULE_LINES_SQL = f"""
SELECT file, line_no, {sql.integer('f[1]')} AS term_id, {sql.trimmed('f[2]')} AS term,
       {sql.trimmed('f[3]')} AS room, {sql.trimmed('f[4]')} AS days, {sql.trimmed('f[5]')} AS time_slot,
       {sql.trimmed('f[6]')} AS section_no, {sql.trimmed('f[7]')} AS course, {sql.integer('f[8]')} AS enrolled
FROM {_CLASSIFIED} AS c WHERE layout = 'class' AND reason IS NULL"""


def parse_class_schedule_lines_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class export lines read as quoted CSV, so double-quoted titles may hold commas."""
    return parse.parse_class_lines_quoted(schedule_lines(spark, tables_dir))


def parse_exam_schedule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam export lines split on every tab into (term_id, term, course);
    rejected lines go to the quarantine table."""
    lines = schedule_lines(spark, tables_dir)
    quarantine_rejects(spark, lines)
    return parse.parse_exam_lines(lines)


PARSE_EXAM_SCHEDULE_LINES_SQL = f"""
SELECT file, line_no, {sql.integer('f[1]')} AS term_id, {sql.trimmed('f[4]')} AS term,
       {sql.trimmed('f[14]')} AS course
FROM {_CLASSIFIED} AS c WHERE layout = 'exam' AND reason IS NULL"""


def parse_dept_enrolment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department export lines split on every comma into (class_nbr, term, dept,
    enrolled); rejected lines go to the quarantine table."""
    lines = schedule_lines(spark, tables_dir)
    quarantine_rejects(spark, lines)
    return parse.parse_dept_lines(lines)


PARSE_DEPT_ENROLMENT_LINES_SQL = f"""
SELECT file, line_no, {sql.integer('f[1]', 'BIGINT')} AS class_nbr, trim(f[4]) AS term,
       {sql.trimmed('f[5]')} AS dept, {sql.integer('f[10]')} AS enrolled
FROM {_CLASSIFIED} AS c WHERE layout = 'dept' AND reason IS NULL"""


def quarantine_schedule_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line its layout's parser rejects, with the reason, written to its own table."""
    path = quarantine_rejects(spark, schedule_lines(spark, tables_dir))
    return spark.read.parquet(path)


QUARANTINE_SCHEDULE_LINES_SQL = f"""
SELECT file, line_no, reason, text FROM {_CLASSIFIED} AS c WHERE reason IS NOT NULL"""


def schedule_lines_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, parsed lines and rejected lines by reason."""
    classified = parse.classify_lines(schedule_lines(spark, tables_dir))
    reason = F.col("reason")
    return classified.groupBy("file", "layout").agg(
        F.count("*").alias("n_lines"),
        F.count_if(reason.isNull()).alias("n_parsed"),
        F.count_if(reason == "blank").alias("n_blank"),
        F.count_if(reason == "short").alias("n_short"),
        F.count_if(reason == "bad_id").alias("n_bad_id"),
    )


SCHEDULE_LINES_SUMMARY_SQL = f"""
SELECT file, layout, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_parsed,
       count(*) FILTER (WHERE reason = 'blank')::BIGINT AS n_blank,
       count(*) FILTER (WHERE reason = 'short')::BIGINT AS n_short,
       count(*) FILTER (WHERE reason = 'bad_id')::BIGINT AS n_bad_id
FROM {_CLASSIFIED} AS c GROUP BY ALL"""


def vacancy_of(lines: DataFrame) -> DataFrame:
    meetings = rooms.scheduled_meetings(parse.parse_class_lines(lines), rooms.SPRING_2016)
    return rooms.room_vacancy(rooms.bookings(meetings))


def room_vacancy_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spring 2016 room vacancy run end to end from raw class export lines."""
    lines = schedule_lines(spark, tables_dir)
    quarantine_rejects(spark, lines, ("class",), "room_vacancy_from_lines_quarantine")
    return written_report(vacancy_of(lines), "room_vacancy_from_lines", ["room"])


ROOM_VACANCY_FROM_LINES_SQL = f"""
WITH p AS ({PARSE_CLASS_SCHEDULE_LINES_SQL}),
b AS (SELECT *, unnest(CASE WHEN contains(days, '-') THEN ['M', 'T', 'W', 'R', 'F']
                          ELSE string_split(days, '') END) AS day
      FROM p WHERE term = 'Spring 2016' AND room IS NOT NULL AND days IS NOT NULL AND time_slot IS NOT NULL
        AND room NOT IN ('Unknown', 'Arr Arr') AND days <> 'UNKWN' AND time_slot <> 'Unknown')
SELECT room, ((60 - count(DISTINCT (day, time_slot))) * 100) // 60 AS vacancy_pct FROM b GROUP BY room"""


def mismatches_of(lines: DataFrame) -> DataFrame:
    presence = offerings.offering_presence(
        parse.parse_class_lines(lines), parse.parse_exam_lines(lines)
    )
    return offerings.schedule_mismatches(presence)


def exam_schedule_mismatches_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offerings of terms 2119-2161 on exactly one side, from raw class and exam lines."""
    lines = schedule_lines(spark, tables_dir)
    quarantine_rejects(spark, lines, ("class", "exam"), "exam_schedule_mismatches_from_lines_quarantine")
    return written_report(mismatches_of(lines), "exam_schedule_mismatches_from_lines")


_LINE_CLASS_OFFERINGS = f"""(SELECT DISTINCT term, course FROM ({PARSE_CLASS_SCHEDULE_LINES_SQL}) AS p
  WHERE term_id BETWEEN 2119 AND 2161 AND term IS NOT NULL AND course IS NOT NULL)"""
_LINE_EXAM_OFFERINGS = f"""(SELECT DISTINCT term, course FROM ({PARSE_EXAM_SCHEDULE_LINES_SQL}) AS p
  WHERE term_id BETWEEN 2119 AND 2161 AND term IS NOT NULL AND course IS NOT NULL)"""

EXAM_SCHEDULE_MISMATCHES_FROM_LINES_SQL = f"""
(SELECT * FROM {_LINE_CLASS_OFFERINGS} AS c EXCEPT SELECT * FROM {_LINE_EXAM_OFFERINGS} AS e)
UNION ALL
(SELECT * FROM {_LINE_EXAM_OFFERINGS} AS e EXCEPT SELECT * FROM {_LINE_CLASS_OFFERINGS} AS c)"""


def ranking_of(lines: DataFrame) -> DataFrame:
    rows = counted_enrolment(parse.parse_class_lines(lines), last=2168)
    return enrolment.course_averages(enrolment.offering_totals(rows)).select("avg_enrolled", "course")


def course_enrolment_ranking_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All courses by average enrolment per offering, terms up to 2168, from raw class lines."""
    lines = schedule_lines(spark, tables_dir)
    quarantine_rejects(spark, lines, ("class",), "course_enrolment_ranking_from_lines_quarantine")
    return written_report(ranking_of(lines), "course_enrolment_ranking_from_lines", ranking_order())


COURSE_ENROLMENT_RANKING_FROM_LINES_SQL = f"""
WITH t AS (SELECT term, course, sum(enrolled)::BIGINT AS total FROM ({PARSE_CLASS_SCHEDULE_LINES_SQL}) AS p
           WHERE term_id <= 2168 AND term IS NOT NULL AND course IS NOT NULL AND enrolled >= 0 GROUP BY ALL)
SELECT (sum(total) // count(*))::BIGINT AS avg_enrolled, course FROM t GROUP BY course
ORDER BY avg_enrolled DESC, course"""


def large_courses_of(lines: DataFrame) -> DataFrame:
    rows = offering_rows(parse.parse_class_lines(lines), first=1951)
    return class_size.large_course_report(class_size.section_counts(rows))


def large_course_report_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term from 1951 on: courses and courses with a section of 30 or more, from raw lines."""
    lines = schedule_lines(spark, tables_dir)
    quarantine_rejects(spark, lines, ("class",), "large_course_report_from_lines_quarantine")
    return written_report(large_courses_of(lines), "large_course_report_from_lines", ["term"])


LARGE_COURSE_REPORT_FROM_LINES_SQL = f"""
WITH c AS (SELECT term, course, count(*) FILTER (WHERE enrolled >= 30) AS n_large
           FROM ({PARSE_CLASS_SCHEDULE_LINES_SQL}) AS p
           WHERE term_id >= 1951 AND term IS NOT NULL AND course IS NOT NULL GROUP BY ALL)
SELECT term, count(*)::BIGINT AS n_courses, count(*) FILTER (WHERE n_large > 0)::BIGINT AS n_large_courses
FROM c GROUP BY term"""


def forecast_of(lines: DataFrame) -> DataFrame:
    totals = forecast.year_totals(parse.parse_dept_lines(lines), "dept")
    series = forecast.complete_histories(totals, "dept", 10)
    return forecast.mean_last_point_forecast(forecast.line_sums(series, "dept"), "dept")


def dept_enrolment_forecast_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department forecast (line through mean and latest point) from raw department lines."""
    lines = schedule_lines(spark, tables_dir)
    quarantine_rejects(spark, lines, ("dept",), "dept_enrolment_forecast_from_lines_quarantine")
    return written_report(forecast_of(lines), "dept_enrolment_forecast_from_lines", ["dept", "year"])


_DEPT_LINE_ROWS = (
    f"(SELECT term, dept, enrolled::VARCHAR AS enrolled FROM ({PARSE_DEPT_ENROLMENT_LINES_SQL}) AS p)"
)

DEPT_ENROLMENT_FORECAST_FROM_LINES_SQL = sql.line_forecast(
    f"""(SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY dept) AS k FROM (
          SELECT year, dept, sum(enrolled)::BIGINT AS total
          FROM {sql.year_rows(_DEPT_LINE_ROWS, 'dept')} AS r GROUP BY ALL) AS t)
        WHERE k >= 10)""",
    "dept",
    "last_point",
)


def current_quarantine(spark: SparkSession, name: str = "quarantine_schedule_lines") -> DataFrame:
    """The newest published version of a quarantine table written by the line jobs."""
    return read_current(spark, f"{shared_root(spark)}/tables/{name}")
