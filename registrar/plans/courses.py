"""Course jobs: offering totals, averages, rankings, class sizes and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import class_size, enrolment, forecast, sketches
from registrar.operators.sections import counted_enrolment, offering_rows
from registrar.plans import sql
from registrar.plans.common import class_schedule, written_report
from registrar.session import new_folder
from registrar.sources.reports import read_tsv, write_tsv

# Ranking covers terms up to Fall 2016; class-size reports start at Spring 1995.
RANKING_LAST_TERM_ID = 2168
CLASS_SIZE_FIRST_TERM_ID = 1951


def _totals(spark: SparkSession, tables_dir: str, last: int | None = RANKING_LAST_TERM_ID) -> DataFrame:
    rows = counted_enrolment(class_schedule(spark, tables_dir), last=last)
    return enrolment.offering_totals(rows)


_COUNTED = f"""(SELECT term, course, {sql.integer('enrolled')} AS enrolled
  FROM {sql.offerings('class_schedule', None, RANKING_LAST_TERM_ID)} AS o
  WHERE {sql.integer('enrolled')} >= 0)"""


def course_term_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total enrolment per (term, course) offering, terms up to 2168, negatives excluded."""
    return _totals(spark, tables_dir)


COURSE_TERM_ENROLMENT_SQL = f"""
SELECT term, course, sum(enrolled)::BIGINT AS total FROM {_COUNTED} AS c GROUP BY ALL"""


def course_average_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: truncated average of its offering totals, written as a report."""
    averages = enrolment.course_averages(_totals(spark, tables_dir))
    return written_report(averages, "course_average_enrolment")


COURSE_AVERAGE_ENROLMENT_SQL = f"""
WITH t AS ({COURSE_TERM_ENROLMENT_SQL})
SELECT course, (sum(total) // count(*))::BIGINT AS avg_enrolled, count(*)::BIGINT AS n_offerings
FROM t GROUP BY course"""


def ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(avg_enrolled, course) of every course as a lazy DataFrame, not written or sorted."""
    return enrolment.course_averages(_totals(spark, tables_dir)).select("avg_enrolled", "course")


def ranking_order() -> list:
    """Descending average enrolment, ties by course in binary order."""
    return [F.desc("avg_enrolled"), F.asc("course")]


def course_enrolment_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All courses by descending average enrolment, written as an ordered report."""
    return written_report(ranking(spark, tables_dir), "course_enrolment_ranking", ranking_order())


COURSE_ENROLMENT_RANKING_SQL = f"""
SELECT avg_enrolled, course FROM ({COURSE_AVERAGE_ENROLMENT_SQL}) AS a
ORDER BY avg_enrolled DESC, course"""


def top_courses_by_enrolment(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` courses with the highest average enrolment, in ranking order."""
    return enrolment.top_courses(enrolment.course_averages(_totals(spark, tables_dir)), k)


TOP_COURSES_BY_ENROLMENT_SQL = f"""
SELECT course, avg_enrolled FROM ({COURSE_AVERAGE_ENROLMENT_SQL}) AS a
ORDER BY avg_enrolled DESC, course LIMIT 20"""


def top_courses_per_term(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest offerings of each term, over all terms, with their rank."""
    return enrolment.top_offerings_per_term(_totals(spark, tables_dir, last=None), k)


TOP_COURSES_PER_TERM_SQL = f"""
WITH t AS (SELECT term, course, sum({sql.integer('enrolled')})::BIGINT AS total
           FROM {sql.offerings('class_schedule', None, None)} AS o
           WHERE {sql.integer('enrolled')} >= 0 GROUP BY ALL)
SELECT term, rank::INTEGER AS rank, course, total FROM (
  SELECT *, row_number() OVER (PARTITION BY term ORDER BY total DESC, course) AS rank FROM t)
WHERE rank <= 10"""


def course_enrolment_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course and calendar year: total enrolment and the change from the year before."""
    return enrolment.year_over_year(enrolment.course_year_totals(class_schedule(spark, tables_dir)))


COURSE_ENROLMENT_YOY_SQL = f"""
WITH t AS (SELECT {sql.trimmed('course')} AS course, {sql.year('term')} AS year,
                  sum({sql.integer('enrolled')})::BIGINT AS total
           FROM class_schedule
           WHERE {sql.trimmed('course')} IS NOT NULL AND {sql.year('term')} IS NOT NULL
             AND {sql.integer('enrolled')} >= 0
           GROUP BY ALL)
SELECT t.course, t.year, t.total, p.total AS prev_total, t.total - p.total AS change
FROM t LEFT JOIN t AS p ON p.course = t.course AND p.year = t.year - 1"""


def course_offering_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: first and last term_id offered and the number of distinct terms."""
    return enrolment.offering_span(class_schedule(spark, tables_dir))


COURSE_OFFERING_SPAN_SQL = f"""
SELECT {sql.trimmed('course')} AS course, min(term_id) AS first_term_id, max(term_id) AS last_term_id,
       count(DISTINCT term_id)::BIGINT AS n_terms
FROM class_schedule WHERE term_id IS NOT NULL AND {sql.trimmed('course')} IS NOT NULL GROUP BY 1"""


def case_variant_course_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course titles that differ from another only in letter case."""
    return enrolment.case_variant_titles(class_schedule(spark, tables_dir))


CASE_VARIANT_COURSE_TITLES_SQL = f"""
WITH t AS (SELECT {sql.trimmed('course')} AS title, count(*)::BIGINT AS n_rows FROM class_schedule
           WHERE {sql.trimmed('course')} IS NOT NULL GROUP BY 1),
f AS (SELECT lower(title) AS folded, title, n_rows, count(*) OVER (PARTITION BY lower(title)) AS n FROM t)
SELECT folded, title, n::BIGINT AS n_variants, n_rows FROM f WHERE n >= 2"""


def section_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: section rows in each enrolment size band."""
    return enrolment.size_histogram(class_schedule(spark, tables_dir))


SECTION_SIZE_HISTOGRAM_SQL = f"""
SELECT {sql.trimmed('term')} AS term,
       CASE WHEN v >= 100 THEN '100+' WHEN v >= 50 THEN '50-99' WHEN v >= 30 THEN '30-49'
            WHEN v >= 20 THEN '20-29' WHEN v >= 10 THEN '10-19' WHEN v >= 1 THEN '1-9' ELSE '0' END AS band,
       count(*)::BIGINT AS n_rows
FROM (SELECT *, {sql.integer('enrolled')} AS v FROM class_schedule) AS c
WHERE {sql.trimmed('term')} IS NOT NULL AND v >= 0 GROUP BY ALL"""


def course_enrolment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares forecast 2016-2020 per course with a total in every year 2006-2015."""
    totals = forecast.year_totals(
        class_schedule(spark, tables_dir), "course", non_negative=True
    )
    series = forecast.complete_histories(totals, "course", 10)
    return forecast.least_squares_forecast(forecast.line_sums(series, "course"), "course")


COURSE_ENROLMENT_FORECAST_SQL = sql.line_forecast(
    f"""(SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY course) AS k FROM (
          SELECT year, course, sum(enrolled)::BIGINT AS total
          FROM {sql.year_rows('class_schedule', 'course', non_negative=True)} AS r GROUP BY ALL) AS t)
        WHERE k >= 10)""",
    "course",
    "least_squares",
)


def _class_size_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offering_rows(class_schedule(spark, tables_dir), first=CLASS_SIZE_FIRST_TERM_ID)


def course_section_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per offering from term 1951 on: section rows and rows with 30 or more students."""
    return class_size.section_counts(_class_size_rows(spark, tables_dir))


COURSE_SECTION_COUNTS_SQL = f"""
SELECT term, course, count(*)::BIGINT AS n_sections,
       count(*) FILTER (WHERE {sql.integer('enrolled')} >= 30)::BIGINT AS n_large_sections
FROM {sql.offerings('class_schedule', CLASS_SIZE_FIRST_TERM_ID, None)} AS o GROUP BY ALL"""


def term_course_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses offered and courses with a large section per term, in long form."""
    return class_size.term_metrics(class_size.section_counts(_class_size_rows(spark, tables_dir)))


LARGE_COURSE_REPORT_SQL = f"""
SELECT term, count(*)::BIGINT AS n_courses,
       count(*) FILTER (WHERE n_large_sections > 0)::BIGINT AS n_large_courses
FROM ({COURSE_SECTION_COUNTS_SQL}) AS c GROUP BY term"""

TERM_COURSE_METRICS_SQL = f"""
UNPIVOT ({LARGE_COURSE_REPORT_SQL}) ON n_courses, n_large_courses INTO NAME metric VALUE n"""

REPORT_TSV_ROUND_TRIP_SQL = LARGE_COURSE_REPORT_SQL


def large_course_report_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The large-course report as a lazy DataFrame, not written."""
    return class_size.large_course_report(
        class_size.section_counts(_class_size_rows(spark, tables_dir))
    )


def large_course_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term from 1951 on: courses offered and courses with a section of 30 or more,
    written as a report ordered by term."""
    return written_report(
        large_course_report_frame(spark, tables_dir), "large_course_report", ["term"]
    )


def report_tsv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the large-course report as tab-separated text and read it back typed."""
    report = large_course_report_frame(spark, tables_dir)
    path = new_folder(spark, "reports", "report_tsv_round_trip")
    write_tsv(report, path)
    return read_tsv(spark, path, "term string, n_courses bigint, n_large_courses bigint")


def approx_distinct_courses_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct courses per term."""
    return sketches.approx_distinct_courses(class_schedule(spark, tables_dir))


def approx_section_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of section enrolment per term."""
    return sketches.approx_size_quantiles(class_schedule(spark, tables_dir))


def frequent_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Courses holding at least 1% of all section rows that name a course."""
    return sketches.frequent_courses(class_schedule(spark, tables_dir))
