"""The five main reports on a small hand-built timetable with the awkward cases:
hyphenated days, off-grid and weekend bookings, double bookings, placeholders,
a title with a comma, unparsable and negative enrolment, and term-range bounds."""

from __future__ import annotations

import pytest
from comparing import rows
from tables import exam, section, write_tables

from registrar.plans import courses, exams, lines, rooms

S16, F15, F16, S11, F94 = "Spring 2016", "Fall 2015", "Fall 2016", "Spring 2011", "Fall 1994"
TEN = "10:00AM - 10:59AM"

SECTIONS = [
    section(2161, S16, "Hall 101", "MWF", TEN, "Algebra", "30", 1),
    section(2161, S16, "Hall 101", "MW", TEN, "Algebra", "5", 2),
    section(2161, S16, "Hall 101", "TR", "9:00AM - 9:59AM", "Biology", "20", 3),
    section(2161, S16, "Hall 102", "S", "1:00PM - 1:59PM", "Biology", "29", 4),
    section(2161, S16, "Hall 103", "M-F", "2:00PM - 2:59PM", "Chemistry", "49", 5),
    section(2161, S16, "Hall 104", "T", "3:00PM - 3:59PM", "Art, Modern", "TBA", 6),
    section(2161, S16, "Arr Arr", "UNKWN", "Unknown", "Thesis", "0", 7),
    section(2159, F15, "Hall 101", "MWF", TEN, "Algebra", "10", 8),
    section(2159, F15, "Unknown", "M", TEN, "Drama", "-1", 9),
    section(2169, F16, "Hall 101", "M", TEN, "Algebra", "0", 10),
    section(2111, S11, "Hall 101", "M", TEN, "Latin", "31", 11),
    section(1949, F94, "Hall 101", "M", TEN, "Latin", "8", 12),
]

EXAMS = [
    exam(2161, S16, "Algebra"),
    exam(2161, S16, "Algebra"),
    exam(2161, S16, "Art, Modern"),
    exam(2159, F15, "Biology"),
    exam(2169, F16, "Physics"),
]


def _class_line(r):
    fields = [str(r["term_id"]), r["term"], r["room"], r["days"], r["time_slot"], "x",
              r["course"], r["enrolled"]]
    return ",".join(fields)


def _exam_line(r):
    fields = [str(r["term_id"]), "x", "x", r["term"], *["x"] * 9, r["course"]]
    return "\t".join(fields)


LINES = (
    [{"file": "extract/class/a.csv", "line_no": 1,
      "text": "term_id,term,room,days,time_slot,c5,course,enrolled"}]
    + [{"file": "extract/class/a.csv", "line_no": i + 2, "text": _class_line(r)}
       for i, r in enumerate(SECTIONS)]
    + [{"file": "extract/exam/b.tsv", "line_no": i + 1, "text": _exam_line(r)}
       for i, r in enumerate(EXAMS)]
)


@pytest.fixture(scope="module")
def timetable(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("timetable"),
        class_schedule=SECTIONS, exam_schedule=EXAMS, schedule_lines=LINES,
    )


def test_room_vacancy(spark, timetable):
    got = rows(rooms.room_vacancy_report(spark, timetable))
    assert got == [("Hall 101", 91), ("Hall 102", 98), ("Hall 103", 91), ("Hall 104", 98)]


def test_room_vacancy_as_written(spark, timetable):
    got = dict(rows(rooms.room_vacancy_as_written(spark, timetable)))
    assert got == {"Hall 101": 91, "Hall 102": 98, "Hall 103": 100, "Hall 104": 100}


def test_room_vacancy_from_lines_cuts_comma_title(spark, timetable):
    # The comma in 'Art, Modern' shifts the enrolment field, which the default
    # rule ignores, so the result equals the stored-table report.
    got = rows(lines.room_vacancy_from_lines(spark, timetable))
    assert got == [("Hall 101", 91), ("Hall 102", 98), ("Hall 103", 91), ("Hall 104", 98)]


def test_occupancy_grid_shape(spark, timetable):
    occ = rows(rooms.room_slot_occupancy(spark, timetable))
    per_room = {}
    for room, day, slot, n in occ:
        per_room.setdefault(room, []).append((day, slot, n))
    assert {r: len(v) for r, v in per_room.items()} == {
        "Hall 101": 62, "Hall 102": 61, "Hall 103": 60, "Hall 104": 60
    }
    hall101 = {(d, s): n for d, s, n in per_room["Hall 101"]}
    assert hall101[("M", TEN)] == 2 and hall101[("F", TEN)] == 1
    assert hall101[("T", "9:00AM - 9:59AM")] == 1
    assert occ == sorted(occ, key=lambda r: (r[0], r[1], r[2]))


def test_exam_reconciliation(spark, timetable):
    without = set(rows(exams.courses_without_exam(spark, timetable)))
    assert without == {(F15, "Algebra"), (F15, "Drama"), (S16, "Biology"), (S16, "Chemistry"),
                       (S16, "Thesis")}
    mismatches = set(rows(exams.exam_schedule_mismatches(spark, timetable)))
    assert mismatches == without | {(F15, "Biology")}


def test_exam_reconciliation_from_lines_splits_comma_title(spark, timetable):
    got = set(rows(lines.exam_schedule_mismatches_from_lines(spark, timetable)))
    assert got == {(F15, "Algebra"), (F15, "Drama"), (F15, "Biology"), (S16, "Biology"),
                   (S16, "Chemistry"), (S16, "Thesis"), (S16, "Art"), (S16, "Art, Modern")}


def test_course_ranking(spark, timetable):
    got = rows(courses.course_enrolment_ranking(spark, timetable))
    assert got == [(49, "Biology"), (49, "Chemistry"), (22, "Algebra"), (19, "Latin"),
                   (0, "Thesis")]


def test_top_courses(spark, timetable):
    assert rows(courses.top_courses_by_enrolment(spark, timetable, k=1)) == [("Biology", 49)]
    ranking = [(c, a) for a, c in rows(courses.course_enrolment_ranking(spark, timetable))]
    assert rows(courses.top_courses_by_enrolment(spark, timetable)) == ranking[:20]


def test_large_course_report(spark, timetable):
    got = rows(courses.large_course_report(spark, timetable))
    assert got == [(F15, 2, 0), (F16, 1, 0), (S11, 1, 1), (S16, 5, 2)]


def test_large_course_report_from_lines(spark, timetable):
    # From raw lines 'Art, Modern' is cut to 'Art' with a shifted, unparsable enrolment.
    got = rows(lines.large_course_report_from_lines(spark, timetable))
    assert got == [(F15, 2, 0), (F16, 1, 0), (S11, 1, 1), (S16, 5, 2)]


def test_header_line_is_quarantined(spark, timetable):
    got = rows(lines.quarantine_schedule_lines(spark, timetable))
    assert [(f, n, reason) for f, n, reason, _ in got] == [("extract/class/a.csv", 1, "bad_id")]


def test_line_jobs_quarantine_their_rejected_lines(spark, timetable):
    lines.large_course_report_from_lines(spark, timetable)
    got = rows(lines.current_quarantine(spark, "large_course_report_from_lines_quarantine"))
    assert [(f, n, reason) for f, n, reason, _ in got] == [("extract/class/a.csv", 1, "bad_id")]
