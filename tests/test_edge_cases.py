"""Edge cases of parsing, trimming, case, overflow and bounds, on made-up rows."""

from __future__ import annotations

import pytest
from comparing import rows
from tables import section, write_tables

from registrar.functions.grid import GRID_DAYS, GRID_SLOTS, hour_label
from registrar.plans import courses, exams, rooms

S16 = "Spring 2016"
TEN = "10:00AM - 10:59AM"


def test_hour_labels():
    assert hour_label(10) == "10:00AM - 10:59AM"
    assert hour_label(12) == "12:00PM - 12:59PM"
    assert hour_label(13) == "1:00PM - 1:59PM"
    assert GRID_SLOTS[-1] == "9:00PM - 9:59PM" and len(GRID_SLOTS) == 12
    assert GRID_DAYS == ("M", "T", "W", "R", "F")


def test_sixty_one_busy_slots_give_minus_one(spark, tmp_path):
    recs = [section(2161, S16, "Hall 9", d, s, "Busy", "1", i)
            for i, (d, s) in enumerate((d, s) for d in GRID_DAYS for s in GRID_SLOTS)]
    recs.append(section(2161, S16, "Hall 9", "S", TEN, "Busy", "1", 99))
    # a repeated row and a double booking change nothing
    recs += [recs[0], section(2161, S16, "Hall 9", "M", TEN, "Other", "1", 100)]
    tables = write_tables(tmp_path, class_schedule=recs)
    assert rows(rooms.room_vacancy_report(spark, tables)) == [("Hall 9", -1)]


def test_titles_stay_whole_and_case_sensitive(spark, tmp_path):
    recs = [
        section(2161, S16, "Hall 1", "M", TEN, "A_B", "10", 1),
        section(2161, S16, "Hall 1", "M", TEN, "A_C", "20", 2),
        section(2161, S16, "Hall 1", "M", TEN, "C# Basics", "30", 3),
        section(2161, S16, "Hall 1", "M", TEN, "  Padded  ", "40", 4),
        section(2161, S16, "Hall 1", "M", TEN, "Padded", "2", 5),
        section(2161, S16, "Hall 1", "M", TEN, "LAB-REC", "7", 6),
        section(2161, S16, "Hall 1", "M", TEN, "Lab-Rec", "8", 7),
        section(2161, S16, "Hall 1", "M", TEN, "", "50", 8),
        section(2161, S16, "Hall 1", "M", TEN, None, "50", 9),
        section(2161, None, "Hall 1", "M", TEN, "No term", "50", 10),
    ]
    tables = write_tables(tmp_path, class_schedule=recs)
    got = dict(rows(courses.course_term_enrolment(spark, tables).select("course", "total")))
    assert got == {"A_B": 10, "A_C": 20, "C# Basics": 30, "Padded": 42, "LAB-REC": 7, "Lab-Rec": 8}
    variants = rows(courses.case_variant_course_titles(spark, tables))
    assert sorted(variants) == [("lab-rec", "LAB-REC", 2, 1), ("lab-rec", "Lab-Rec", 2, 1)]


def test_sums_are_64_bit(spark, tmp_path):
    recs = [section(2161, S16, "Hall 1", "M", TEN, "Huge", "2000000000", i) for i in (1, 2)]
    recs.append(section(2161, S16, "Hall 1", "M", TEN, "Huge", "99999999999", 3))
    tables = write_tables(tmp_path, class_schedule=recs)
    assert rows(courses.course_term_enrolment(spark, tables)) == [(S16, "Huge", 4_000_000_000)]


@pytest.mark.parametrize(
    "text,valid",
    [(" 25", True), ("25 ", True), ("-3", True), ("007", True), ("+5", False), ("1.5", False),
     ("TBA", False), ("", False), ("2147483648", False), ("2147483647", True), ("1 2", False),
     ("12\n", False)],
)
def test_integer_text(spark, text, valid):
    from pyspark.sql import functions as F

    from registrar.functions.text import int_text

    got = spark.createDataFrame([(text,)], "v string").select(int_text(F.col("v"))).first()[0]
    assert (got is not None) == valid


def test_term_id_bounds(spark, tmp_path):
    recs = [section(t, f"Term {t}", "Hall 1", "M", TEN, "X", "40", t)
            for t in (1950, 1951, 2118, 2119, 2161, 2162, 2168, 2169)]
    tables = write_tables(tmp_path, class_schedule=recs)
    ranked = {t for t, _ in rows(courses.course_term_enrolment(spark, tables).select("term", "course"))}
    assert ranked == {f"Term {t}" for t in (1950, 1951, 2118, 2119, 2161, 2162, 2168)}
    sized = {t for t, *_ in rows(courses.course_section_counts(spark, tables))}
    assert sized == {f"Term {t}" for t in (1951, 2118, 2119, 2161, 2162, 2168, 2169)}
    offered = {t for t, _ in rows(exams.distinct_term_offerings(spark, tables))}
    assert offered == {f"Term {t}" for t in (2119, 2161)}


def test_empty_input_gives_empty_results(spark, tmp_path):
    tables = write_tables(tmp_path)
    for job in (courses.course_enrolment_ranking, courses.large_course_report,
                rooms.room_vacancy_report, exams.exam_schedule_mismatches):
        df = job(spark, tables)
        assert df.count() == 0
    assert courses.large_course_report(spark, tables).columns == ["term", "n_courses", "n_large_courses"]
