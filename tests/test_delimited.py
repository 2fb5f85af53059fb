"""Delimited export files read directly agree with the raw-line parser, and the
record cleaner drops only rows missing a required field. The export lines are
made up for the test."""

from __future__ import annotations

from comparing import rows

from registrar.sources.delimited import clean_records, read_class_schedule, read_exam_schedule
from registrar.sources.lines import parse_class_lines

CLASS_LINES = [
    "term_id,term,room,days,time_slot,c5,course,enrolled",
    "2161,Spring 2016,Hall 101,MWF,10:00AM - 10:59AM,001,Algebra,30",
    "2161, Spring 2016 ,Hall 104,T,3:00PM - 3:59PM,002,Art, Modern,40",
    '2161,Spring 2016,Hall 104,T,3:00PM - 3:59PM,003,"Art, Modern",41',
    "2159,Fall 2015,Unknown,M,10:00AM - 10:59AM,001,Drama, -1 ",
    "2159,Fall 2015",
    "",
]


def test_class_file_matches_line_parser(spark, tmp_path):
    path = tmp_path / "class.csv"
    path.write_text("\n".join(CLASS_LINES) + "\n", encoding="utf-8")
    typed = clean_records(read_class_schedule(spark, str(path)), required=["term_id", "term", "course"])
    got = sorted(rows(typed), key=repr)
    lines = spark.createDataFrame(
        [("extract/class/a.csv", i + 1, t) for i, t in enumerate(CLASS_LINES)],
        "file string, line_no bigint, text string",
    )
    want = sorted(rows(parse_class_lines(lines).drop("file", "line_no")), key=repr)
    assert got == want
    assert ("Art", " Modern") not in {(r[6], r[7]) for r in got}
    assert {r[6] for r in got} == {"Algebra", "Art", '"Art', "Drama"}


def test_quoted_class_file_keeps_comma_titles(spark, tmp_path):
    path = tmp_path / "class.csv"
    path.write_text("\n".join(CLASS_LINES) + "\n", encoding="utf-8")
    typed = clean_records(read_class_schedule(spark, str(path), quote='"'), required=["term_id", "course"])
    assert {r[6] for r in rows(typed)} == {"Algebra", "Art", "Art, Modern", "Drama"}


def test_exam_file_keeps_commas(spark, tmp_path):
    fields = ["2161", "x", "x", "Spring 2016", *["x"] * 9, "Art, Modern"]
    path = tmp_path / "exam.tsv"
    path.write_text("\t".join(fields) + "\n" + "\t".join(fields[:5]) + "\n", encoding="utf-8")
    typed = clean_records(read_exam_schedule(spark, str(path)), required=["term_id", "term", "course"])
    assert rows(typed) == [(2161, "Spring 2016", "Art, Modern")]
