"""Reports and tables written by the jobs: exact round trips, refusal to overwrite,
versioned replacement and the five-report run."""

from __future__ import annotations

from pathlib import Path

import pytest
from comparing import rows, same_rows
from pyspark.sql.utils import AnalysisException

from registrar.plans import courses, quality, reports_run
from registrar.plans.common import written_report
from registrar.session import shared_root
from registrar.sources.reports import read_tsv, write_tsv
from registrar.sources.versioned import current_version, write_version


def test_tsv_round_trip_keeps_text_and_nulls(spark, tmp_path):
    data = [("Spring 2016", 3, None), ("Été  2016 ünï", None, 7), ("", 0, -5)]
    df = spark.createDataFrame(data, "term string, a bigint, b int")
    path = str(tmp_path / "out")
    write_tsv(df, path)
    back = rows(read_tsv(spark, path, df.schema))
    assert same_rows(back, [("Spring 2016", 3, None), ("Été  2016 ünï", None, 7), (None, 0, -5)])
    text = "".join(p.read_text(encoding="utf-8") for p in sorted(Path(path).glob("part-*")))
    assert sorted(text.splitlines()) == sorted(["Spring 2016\t3\t", "Été  2016 ünï\t\t7", "\t0\t-5"])


def test_writer_refuses_text_that_would_split_a_line(spark, tmp_path):
    for i, title in enumerate(("A\tB", "C\nD", "E\rF")):
        df = spark.createDataFrame([(title, 1)], "course string, n int")
        with pytest.raises(Exception, match="column course does not fit"):
            write_tsv(df, str(tmp_path / str(i)))


def test_written_reports_return_the_exact_rows(spark):
    data = [("a", 0.1 + 0.2, None), ("", 1e-300, 4), (None, None, 5)]
    df = spark.createDataFrame(data, "k string, x double, n int")
    assert {tuple(r) for r in written_report(df, "exact_rows", ["n"]).collect()} == set(data)


def test_writer_refuses_an_existing_folder(spark, tmp_path):
    df = spark.createDataFrame([("x", 1)], "k string, v int")
    path = str(tmp_path / "out")
    write_tsv(df, path)
    with pytest.raises(AnalysisException):
        write_tsv(df, path)


def test_report_round_trip_equals_the_report(spark, small_dir):
    assert same_rows(rows(courses.report_tsv_round_trip(spark, small_dir)),
                     rows(courses.large_course_report_frame(spark, small_dir)))


def test_ordered_report_files_follow_the_order(spark, small_dir):
    ranked = courses.course_enrolment_ranking(spark, small_dir)
    got = rows(ranked)
    assert got == sorted(got, key=lambda r: (-r[0], r[1].encode("utf-8")))


def test_clean_schedule_keeps_every_row_and_partitions_by_term(spark, odd_dir):
    from registrar.plans.common import class_schedule

    first = quality.clean_class_schedule(spark, odd_dir)
    assert first.count() == class_schedule(spark, odd_dir).count()
    root = f"{shared_root(spark)}/tables/clean_class_schedule"
    v1 = current_version(spark, root)
    assert any(p.name == "term_id=__HIVE_DEFAULT_PARTITION__" for p in Path(v1.removeprefix("file:")).iterdir())
    second = quality.clean_class_schedule(spark, odd_dir)
    v2 = current_version(spark, root)
    assert v2 != v1 and v2 > v1
    assert same_rows(rows(first), rows(second))
    assert first.schema.simpleString() == (
        "struct<term_id:int,term:string,room:string,days:string,time_slot:string,section_no:string,"
        "course:string,enrolled:int,class_nbr:bigint,extracted_at:timestamp_ntz>"
    )


def test_versions_are_published_in_order(spark, tmp_path):
    root = str(tmp_path / "t")
    a = write_version(spark.createDataFrame([(1,)], "v int"), root)
    b = write_version(spark.createDataFrame([(2,)], "v int"), root)
    assert current_version(spark, root) == b != a
    assert rows(spark.read.parquet(current_version(spark, root))) == [(2,)]


def test_reports_run_writes_five_folders_and_refuses_reuse(spark, small_dir, tmp_path):
    out = str(tmp_path / "run")
    summary = {r[0]: (r[1], r[2]) for r in rows(reports_run.run_reports(spark, small_dir, out))}
    assert set(summary) == {name for name, _, _ in reports_run.REPORTS}
    for name, frame, _ in reports_run.REPORTS:
        n, path = summary[name]
        assert n == frame(spark, small_dir).count()
        assert spark.read.text(path).count() == n
    with pytest.raises(FileExistsError):
        reports_run.run_reports(spark, small_dir, out)


def test_reports_run_fails_when_a_report_fails(spark, tmp_path):
    from tables import write_table

    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ("class_schedule", "exam_schedule"):
        write_table(tables, name, [])
    with pytest.raises(Exception):
        reports_run.run_reports(spark, str(tables), str(tmp_path / "run"))
