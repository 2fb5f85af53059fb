"""Laws that tie the jobs together, checked on the small and odd table sets."""

from __future__ import annotations

import datetime

import pytest
from comparing import rows, same_rows
from pyspark.sql import functions as F

from registrar.operators import rooms
from registrar.plans import common, courses, departments, exams, feed, lines
from registrar.plans import rooms as room_jobs


@pytest.fixture(params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def test_mismatches_split_into_two_disjoint_halves(spark, tables):
    both = set(rows(exams.exam_schedule_mismatches(spark, tables)))
    without_exam = set(rows(exams.courses_without_exam(spark, tables)))
    without_class = set(rows(exams.exams_without_class(spark, tables)))
    assert not (without_exam & without_class)
    assert both == without_exam | without_class


def test_top_courses_are_a_prefix_of_the_ranking(spark, tables):
    ranking = [(c, a) for a, c in rows(courses.course_enrolment_ranking(spark, tables))]
    top = rows(courses.top_courses_by_enrolment(spark, tables))
    assert top == ranking[: len(top)] and len(top) == min(20, len(ranking))
    assert [a for _, a in ranking] == sorted((a for _, a in ranking), reverse=True)


def test_repeated_and_repartitioned_rows_change_no_vacancy(spark, tables):
    sections = common.class_schedule(spark, tables)

    def vacancy(df):
        return rows(rooms.room_vacancy(rooms.bookings(rooms.scheduled_meetings(df, "Spring 2016"))))

    base = vacancy(sections)
    assert same_rows(base, vacancy(sections.unionByName(sections)))
    assert same_rows(base, vacancy(sections.repartition(13, "course")))


def test_free_slots_are_the_zero_rows_of_the_grid(spark, tables):
    occupancy = rows(room_jobs.room_slot_occupancy(spark, tables))
    free = set(rows(room_jobs.free_room_slots(spark, tables)))
    from registrar.functions.grid import GRID_DAYS, GRID_SLOTS

    zero = {(r, d, s) for r, d, s, n in occupancy if n == 0 and d in GRID_DAYS and s in GRID_SLOTS}
    assert free == zero
    per_room = {}
    for r, d, s, n in occupancy:
        per_room.setdefault(r, set()).add((d, s))
    assert all({(d, s) for d in GRID_DAYS for s in GRID_SLOTS} <= v for v in per_room.values())


def test_vacancy_by_term_contains_the_spring_report(spark, tables):
    spring = set(rows(room_jobs.room_vacancy_report(spark, tables)))
    by_term = {(r, v) for t, r, v in rows(room_jobs.room_vacancy_by_term(spark, tables))
               if t == "Spring 2016"}
    assert by_term == spring


def test_campus_breakdown_sums_to_department_totals(spark, tables):
    by_campus = departments.dept_year_enrolment_by_campus(spark, tables)
    summed = by_campus.groupBy("year", "dept").agg(F.sum("total").alias("total"))
    assert same_rows(rows(summed), rows(departments.dept_year_enrolment(spark, tables)))


def test_every_line_is_parsed_or_quarantined(spark, tables):
    raw = common.schedule_lines(spark, tables)
    known = raw.where(F.split_part("file", F.lit("/"), F.lit(2)).isin("class", "exam", "dept"))
    parsed = set()
    for job in (lines.parse_class_schedule_lines, lines.parse_exam_schedule_lines,
                lines.parse_dept_enrolment_lines):
        parsed |= {(r[0], r[1]) for r in rows(job(spark, tables).select("file", "line_no"))}
    rejected = {(r[0], r[1]) for r in rows(lines.quarantine_schedule_lines(spark, tables))}
    assert not (parsed & rejected)
    assert parsed | rejected == {(r[0], r[1]) for r in rows(known.select("file", "line_no"))}
    for _, _, n_lines, n_parsed, n_blank, n_short, n_bad in rows(lines.schedule_lines_summary(spark, tables)):
        assert n_lines == n_parsed + n_blank + n_short + n_bad


def test_state_as_of_the_end_is_the_current_state(spark, tables):
    end = datetime.datetime(2100, 1, 1)
    as_of = rows(feed.section_enrolment_as_of(spark, tables, end))
    current = rows(feed.current_section_enrolment(spark, tables).drop("n_updates"))
    assert same_rows(as_of, current)


def test_live_report_covers_registration_terms(spark, tables):
    live = rows(feed.live_large_course_report(spark, tables))
    applied = feed.apply_updates_to_schedule(spark, tables)
    terms = {r[0] for r in rows(applied.where("term_id >= 2159").select(F.trim("term")).distinct())}
    assert {t for t, *_ in live} <= terms


def test_union_of_distinct_offerings_counts_mismatches_once(spark, tables):
    from registrar.operators import offerings

    offered = offerings.distinct_offerings(common.class_schedule(spark, tables))
    examined = offerings.distinct_offerings(common.exam_schedule(spark, tables))
    union = offerings.union_offerings(offered, examined)
    once = union.groupBy("term", "course").count().where("count = 1").drop("count")
    assert same_rows(rows(once), rows(exams.exam_schedule_mismatches(spark, tables)))


def test_streamed_results_equal_batch_results(spark, tables):
    from registrar.operators import changes

    updates = common.enrolment_updates(spark, tables)
    assert same_rows(rows(feed.hourly_update_counts(spark, tables)), rows(changes.hourly_counts(updates)))
    assert same_rows(rows(feed.section_enrolment_sessions(spark, tables)),
                     rows(changes.activity_sessions(updates)))
    assert same_rows(rows(feed.current_section_enrolment(spark, tables)),
                     rows(changes.section_state(changes.valid_changes(updates))))
