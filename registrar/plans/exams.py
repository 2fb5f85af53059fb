"""Exam jobs: reconciliation of class offerings with exams, clashes and load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registrar.operators import exams, offerings, room_overlaps
from registrar.plans import sql
from registrar.plans.common import class_schedule, exam_schedule, written_report

FIRST, LAST = offerings.FIRST_TERM_ID, offerings.LAST_TERM_ID


def _presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offerings.offering_presence(
        class_schedule(spark, tables_dir), exam_schedule(spark, tables_dir)
    )


_CLASS_OFFERINGS = f"(SELECT DISTINCT term, course FROM {sql.offerings('class_schedule', FIRST, LAST)} AS o)"
_EXAM_OFFERINGS = f"(SELECT DISTINCT term, course FROM {sql.offerings('exam_schedule', FIRST, LAST)} AS o)"


def distinct_term_offerings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (term, course) offerings with classes in terms 2119-2161."""
    return offerings.distinct_offerings(class_schedule(spark, tables_dir))


DISTINCT_TERM_OFFERINGS_SQL = f"SELECT * FROM {_CLASS_OFFERINGS} AS c"


def distinct_exam_offerings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (term, course) pairs with an exam in terms 2119-2161, written as a report."""
    return written_report(
        offerings.distinct_offerings(exam_schedule(spark, tables_dir)), "distinct_exam_offerings"
    )


DISTINCT_EXAM_OFFERINGS_SQL = f"SELECT * FROM {_EXAM_OFFERINGS} AS e"


def mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offerings in exactly one of the two schedules as a lazy DataFrame, not written."""
    return offerings.schedule_mismatches(_presence(spark, tables_dir))


def exam_schedule_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offerings in exactly one of class schedule and exam schedule, written as a report."""
    return written_report(mismatches(spark, tables_dir), "exam_schedule_mismatches")


EXAM_SCHEDULE_MISMATCHES_SQL = f"""
(SELECT * FROM {_CLASS_OFFERINGS} AS c EXCEPT SELECT * FROM {_EXAM_OFFERINGS} AS e)
UNION ALL
(SELECT * FROM {_EXAM_OFFERINGS} AS e EXCEPT SELECT * FROM {_CLASS_OFFERINGS} AS c)"""


def courses_without_exam(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offerings with classes but no exam, written as a report."""
    return written_report(
        offerings.courses_without_exam(_presence(spark, tables_dir)), "courses_without_exam"
    )


COURSES_WITHOUT_EXAM_SQL = f"SELECT * FROM {_CLASS_OFFERINGS} AS c EXCEPT SELECT * FROM {_EXAM_OFFERINGS} AS e"


def exams_without_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam offerings naming a course with no class that term."""
    return offerings.exams_without_class(_presence(spark, tables_dir))


EXAMS_WITHOUT_CLASS_SQL = f"SELECT * FROM {_EXAM_OFFERINGS} AS e EXCEPT SELECT * FROM {_CLASS_OFFERINGS} AS c"


def exam_coverage_by_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: offered courses, those with and without an exam, and the covered share."""
    return offerings.exam_coverage(_presence(spark, tables_dir))


EXAM_COVERAGE_BY_TERM_SQL = f"""
SELECT c.term, count(*)::BIGINT AS n_offered, count(e.course)::BIGINT AS n_with_exam,
       (count(*) - count(e.course))::BIGINT AS n_without_exam,
       count(e.course) * 100.0 / count(*) AS coverage_pct
FROM {_CLASS_OFFERINGS} AS c LEFT JOIN {_EXAM_OFFERINGS} AS e USING (term, course)
GROUP BY c.term"""


def exam_room_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sittings where one room holds exams of two or more courses."""
    return exams.exam_room_conflicts(exam_schedule(spark, tables_dir))


EXAM_ROOM_CONFLICTS_SQL = f"""
SELECT exam_date, start_time, {sql.trimmed('room')} AS room,
       count(DISTINCT {sql.trimmed('course')})::BIGINT AS n_courses,
       list_sort(list_distinct(list({sql.trimmed('course')}))) AS courses
FROM exam_schedule
WHERE exam_date IS NOT NULL AND start_time <> 'TBA'
  AND {sql.trimmed('room')} IS NOT NULL AND {sql.trimmed('course')} IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT {sql.trimmed('course')}) >= 2"""


def exam_day_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exam date and start time: distinct exams and total minutes."""
    return exams.exam_day_load(exam_schedule(spark, tables_dir))


EXAM_DAY_LOAD_SQL = """
SELECT exam_date, start_time, count(*)::BIGINT AS n_exams, sum(duration_min)::BIGINT AS total_minutes
FROM (SELECT DISTINCT * FROM exam_schedule) AS e WHERE exam_date IS NOT NULL GROUP BY ALL"""


def exam_room_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which exams of two or more courses hold the same room at once."""
    return room_overlaps.room_overlaps(exam_schedule(spark, tables_dir))
