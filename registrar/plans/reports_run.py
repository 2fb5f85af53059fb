"""Entry points that run the five timetable reports, from the raw tables or from export files.

Each report is written as headerless tab-separated text to its own folder
under one run folder; the run returns (report, rows_written, path). The run
refuses output folders that already exist, so old and new output never mix,
and any failing report fails the whole run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from registrar.plans import courses, departments, exams, lines, rooms
from registrar.session import new_folder
from registrar.sources.lines import read_lines
from registrar.sources.reports import write_tsv

Report = tuple[str, Callable[[SparkSession, str], DataFrame], Callable[[], list[Column | str]]]

REPORTS: tuple[Report, ...] = (
    ("room_vacancy_report", rooms.spring_vacancy, lambda: ["room"]),
    ("exam_schedule_mismatches", exams.mismatches, lambda: []),
    ("course_enrolment_ranking", courses.ranking, courses.ranking_order),
    ("dept_enrolment_forecast", departments.last_point_forecast, lambda: ["dept", "year"]),
    ("large_course_report", courses.large_course_report_frame, lambda: ["term"]),
)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException:
        return False
    return True


def write_reports(
    spark: SparkSession, out_dir: str, reports: Sequence[tuple[str, DataFrame, Sequence[Column | str]]]
) -> list[tuple[str, str]]:
    """Write each report (name, rows, order) to a folder of its name under ``out_dir``;
    returns (name, path) pairs. Nothing is written if any of the folders exists."""
    targets = [(name, f"{out_dir}/{name}", frame, order) for name, frame, order in reports]
    taken = [path for _, path, _, _ in targets if _exists(spark, path)]
    if taken:
        raise FileExistsError(f"output folders already exist: {taken}")

    # The reports are independent, so their Spark jobs are submitted from
    # separate threads and share the cluster; the first failure fails the run.
    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        list(pool.map(lambda t: write_tsv(t[2], t[1], t[3] or None), targets))
    return [(name, path) for name, path, _, _ in targets]


def run_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five reports under ``out_dir`` (a new folder by default) and
    return one summary row per report."""
    out_dir = out_dir or new_folder(spark, "runs", "timetable_reports")
    written = write_reports(spark, out_dir, [(name, frame(spark, tables_dir), order()) for name, frame, order in REPORTS])
    summary = [(name, spark.read.text(path).count(), path) for name, path in written]
    return spark.createDataFrame(summary, "report string, rows_written bigint, path string")


def reports_from_files(
    spark: SparkSession, class_path: str, exam_path: str, dept_path: str, out_dir: str | None = None
) -> DataFrame:
    """The five reports made from export files alone: (report, line) for every line written.

    Each path names a file or folder of text files of one layout; how lines are spread over
    them, and their order, changes nothing. Each report is written to its own folder under
    ``out_dir`` (a new one by default), and existing ones are refused. Rejected lines go to
    the quarantine table ``timetable_files_quarantine``. If any report fails, the run fails.
    """
    out_dir = out_dir or new_folder(spark, "runs", "timetable_files")
    classes = read_lines(spark, "class", class_path)
    exams_too = classes.union(read_lines(spark, "exam", exam_path))
    departments_only = read_lines(spark, "dept", dept_path)
    written = write_reports(spark, out_dir, [
        ("room_vacancy", lines.vacancy_of(classes), ["room"]),
        ("exam_schedule_mismatches", lines.mismatches_of(exams_too), []),
        ("course_enrolment_ranking", lines.ranking_of(classes), courses.ranking_order()),
        ("dept_enrolment_forecast", lines.forecast_of(departments_only), ["dept", "year"]),
        ("large_course_report", lines.large_courses_of(classes), ["term"]),
    ])
    lines.quarantine_rejects(spark, exams_too.union(departments_only), name="timetable_files_quarantine")
    made = [spark.read.text(path, lineSep="\n").select(F.lit(name).alias("report"), F.col("value").alias("line")) for name, path in written]
    return reduce(DataFrame.union, made)


def timetable_reports_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the five timetable reports into a new run folder; returns the summary."""
    return run_reports(spark, tables_dir)
