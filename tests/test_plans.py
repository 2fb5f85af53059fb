"""Physical plans: built-in expressions only, pruned and filtered scans, partial
aggregation before shuffles and a per-term limit before the shuffle."""

from __future__ import annotations


from registrar.operators import rooms
from registrar.plans import common, courses, exams, rooms as room_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_plan(spark, small_dir):
    from registrar.jobs import JOBS

    lazy = ("room_slot_bookings", "room_vacancy_as_written", "course_term_enrolment",
            "top_courses_per_term", "exam_coverage_by_term", "dept_trend_fit",
            "parse_class_schedule_lines_quoted", "schedule_quality_by_term",
            "late_updates_report", "frequent_courses", "course_enrolment_forecast")
    for name in lazy:
        text = plan(JOBS[name](spark, small_dir))
        assert "PythonUDF" not in text and "EvalPython" not in text, name


def test_vacancy_scan_reads_four_columns(spark, small_dir):
    text = plan(room_jobs.spring_vacancy(spark, small_dir))
    assert "ReadSchema: struct<term:string,room:string,days:string,time_slot:string>" in text
    assert "StringContains(term,Spring 2016)" in text


def test_term_bounds_reach_the_scan(spark, small_dir):
    text = plan(courses.course_term_enrolment(spark, small_dir))
    assert "LessThanOrEqual(term_id,2168)" in text
    text = plan(exams.exams_without_class(spark, small_dir))
    assert "GreaterThanOrEqual(term_id,2119)" in text


def test_aggregations_combine_before_the_shuffle(spark, small_dir):
    text = plan(courses.course_term_enrolment(spark, small_dir))
    assert "partial_sum" in text


def test_reconciliation_needs_one_shuffle(spark, small_dir):
    text = plan(exams.exams_without_class(spark, small_dir))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Join" not in text


def test_top_offerings_are_limited_before_the_shuffle(spark, small_dir):
    text = plan(courses.top_courses_per_term(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_grid_is_generated_without_a_join(spark, small_dir):
    booked = rooms.bookings(rooms.scheduled_meetings(common.class_schedule(spark, small_dir), "Spring 2016"))
    text = plan(rooms.slot_occupancy(booked))
    assert "Join" not in text and "Generate inline" in text
