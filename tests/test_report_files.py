"""Reports made from export files alone. The lines are made up for the tests."""

from __future__ import annotations

import pytest

from registrar.plans.lines import current_quarantine
from registrar.plans.reports_run import reports_from_files

CLASSES = [
    "2161,Spring 2016,Hall 1,MWF,10:00AM - 10:59AM,001,Logic,30\r", "2161,Spring 2016,Hall 1,M-F,11:00AM - 11:59AM,002,Sets,x",
    "term_id,term,room,days,time_slot,section,course,enrolled", "", "2161,Spring 2016", "2161,Spring 2016,Hall\r2,T,10:00AM - 10:59AM,003,Logic,4",
]
EXAMS = ["\t".join(["2161", "", "", "Spring 2016", *[""] * 9, "Sets"]), "short"]
DEPTS = [f"1,MAIN,UGRD,Fall {year},MATH,101,001,LEC,P,{10 * (year - 2005)}" for year in range(2006, 2016)]


@pytest.fixture
def exports(tmp_path):
    paths = {}
    for layout, rows in (("class", CLASSES), ("exam", EXAMS), ("dept", DEPTS)):
        (tmp_path / layout).mkdir()
        for i in range(2):
            (tmp_path / layout / f"{i}.txt").write_bytes("".join(f"{line}\n" for line in rows[i::2]).encode())
        paths[layout] = str(tmp_path / layout)
    return paths


def test_five_reports_come_from_the_files_alone(spark, exports, tmp_path):
    exports["class"] = [f"{exports['class']}/0.txt", f"{exports['class']}/1.txt"]
    (tmp_path / "class" / "1.txt").write_bytes(b"".join(f"{line}\n".encode() for line in CLASSES[1::2][:-1]))
    got = {tuple(r) for r in reports_from_files(spark, exports["class"], exports["exam"], exports["dept"], str(tmp_path / "out")).collect()}
    assert {r for r in got if r[0] != "dept_enrolment_forecast"} == {
        ("room_vacancy", "Hall 1\t86"), ("exam_schedule_mismatches", "Spring 2016\tLogic"),
        ("course_enrolment_ranking", "30\tLogic"), ("large_course_report", "Spring 2016\t2\t1")}
    assert sorted(x for name, x in got if name == "dept_enrolment_forecast")[0].startswith("MATH\t2016\t")
    assert {(r.reason, r.text) for r in current_quarantine(spark, "timetable_files_quarantine").collect()} == {
        ("bad_id", CLASSES[2]), ("blank", ""), ("short", "2161,Spring 2016"), ("short", "short")}


def test_existing_output_and_failing_reports_stop_the_run(spark, exports, tmp_path):
    # The room name with a carriage return has no form in a report.
    with pytest.raises(Exception, match="does not fit a tab-separated report"):
        reports_from_files(spark, exports["class"], exports["exam"], exports["dept"], str(tmp_path / "out"))
    with pytest.raises(FileExistsError):
        reports_from_files(spark, exports["class"], exports["exam"], exports["dept"], str(tmp_path / "out"))
