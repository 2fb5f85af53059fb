"""Parsers for raw delimited export lines, and the quarantine of rejected lines.

``schedule_lines`` holds the lines of three export layouts, told apart by the
second '/'-separated part of the file path:

* ``class`` - comma-separated sections layout, at least 8 fields:
  term_id, term, room, days, time_slot, section_no, course, enrolled.
* ``exam`` - tab-separated, at least 14 fields: term_id at 0, term at 3,
  course at 13.
* ``dept`` - comma-separated, at least 10 fields: class_nbr at 0, term at 3,
  dept at 4, enrolled at 9.

One trailing carriage return is dropped before splitting. By default fields
are split on every delimiter with no quote handling, as the exports have
always been split, so a comma inside a class title cuts the title and shifts the
later fields. ``parse_class_lines_quoted`` reads double-quoted fields instead.

Every line of a known layout is either parsed or rejected with a reason
(``blank``, ``short`` or ``bad_id``), never both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.functions.text import clean_text, int_text

# layout -> (field delimiter, minimum field count, bits of the integer in field 0)
LAYOUTS = {
    "class": (",", 8, 32),
    "exam": ("\t", 14, 32),
    "dept": (",", 10, 64),
}

# One CSV field after the line start or a comma: a double-quoted run in which
# a doubled quote stands for one quote, or plain text up to the next comma.
# Possessive runs keep the match from recursing once per character.
_QUOTED_FIELD = r'(?:^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def read_lines(spark: SparkSession, layout: str, path: str | Sequence[str]) -> DataFrame:
    """(file, line_no, text) for every line of the text files of one layout at ``path``.

    Only a line feed ends a line, and a large file is read by many tasks. ``file`` is the
    file's path after ``export/`` and the layout. Lines of a file read in parts have no
    number, so ``line_no`` is null.
    """
    text = spark.read.text(path, lineSep="\n")
    return text.select(
        F.concat(F.lit(f"export/{layout}/"), F.col("_metadata.file_path")).alias("file"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("value").alias("text"),
    )


def _layout(file: Column) -> Column:
    return F.split_part(file, F.lit("/"), F.lit(2))


def _body(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Each line of a known layout with ``layout``, ``fields`` and ``reason``.

    ``reason`` is null for a line its parser accepts. Lines of other files are
    dropped.
    """
    layout = _layout(F.col("file"))
    body = _body(F.col("text"))
    fields = F.when(layout == "exam", F.split(body, "\t", -1)).otherwise(
        F.split(body, ",", -1)
    )
    need = F.when(layout == "class", 8).when(layout == "exam", 14).otherwise(10)
    first = F.get(F.col("fields"), 0)
    id_ok = F.when(F.col("layout") == "dept", int_text(first, 64).isNotNull()).otherwise(
        int_text(first, 32).isNotNull()
    )
    return (
        lines.select("file", "line_no", "text", layout.alias("layout"), body.alias("body"))
        .where(F.col("layout").isin(*LAYOUTS))
        .withColumn("fields", fields.alias("fields"))
        .withColumn("need", need)
        .withColumn(
            "reason",
            F.when(F.trim(F.col("body")) == "", F.lit("blank"))
            .when(F.size("fields") < F.col("need"), F.lit("short"))
            .when(~id_ok, F.lit("bad_id")),
        )
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that their layout's parser rejects: file, line_no, reason, text."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file", "line_no", "reason", "text")
    )


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _class_rows(accepted: DataFrame) -> DataFrame:
    f = _field
    return accepted.select(
        "file",
        "line_no",
        int_text(f(0)).alias("term_id"),
        clean_text(f(1)).alias("term"),
        clean_text(f(2)).alias("room"),
        clean_text(f(3)).alias("days"),
        clean_text(f(4)).alias("time_slot"),
        clean_text(f(5)).alias("section_no"),
        clean_text(f(6)).alias("course"),
        int_text(f(7)).alias("enrolled"),
    )


def _accepted(lines: DataFrame, layout: str) -> DataFrame:
    return classify_lines(lines).where((F.col("layout") == layout) & F.col("reason").isNull())


def parse_class_lines(lines: DataFrame) -> DataFrame:
    """Class export lines split on every comma into typed section rows."""
    return _class_rows(_accepted(lines, "class"))


def parse_class_lines_quoted(lines: DataFrame) -> DataFrame:
    """Class export lines read as quoted CSV: a field that starts with a double
    quote runs to its closing quote, may hold commas and loses its quotes."""
    body = _body(F.col("text"))
    tokens = F.regexp_extract_all(F.col("body"), F.lit(_QUOTED_FIELD), 1)
    unquoted = F.transform(
        tokens,
        lambda x: F.when(
            x.rlike(r'(?s)\A".*"\z'),
            F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), '""', '"'),
        ).otherwise(x),
    )
    parsed = (
        lines.select("file", "line_no", _layout(F.col("file")).alias("layout"), body.alias("body"))
        .where(F.col("layout") == "class")
        .withColumn("fields", unquoted)
        .where(
            (F.trim(F.col("body")) != "")
            & (F.size("fields") >= 8)
            & int_text(F.get(F.col("fields"), 0)).isNotNull()
        )
    )
    return _class_rows(parsed)


def parse_exam_lines(lines: DataFrame) -> DataFrame:
    """Exam export lines split on every tab into (term_id, term, course) rows."""
    f = _field
    return _accepted(lines, "exam").select(
        "file",
        "line_no",
        int_text(f(0)).alias("term_id"),
        clean_text(f(3)).alias("term"),
        clean_text(f(13)).alias("course"),
    )


def parse_dept_lines(lines: DataFrame) -> DataFrame:
    """Department export lines split on every comma into (class_nbr, term, dept, enrolled)."""
    f = _field
    return _accepted(lines, "dept").select(
        "file",
        "line_no",
        int_text(f(0), 64).alias("class_nbr"),
        F.trim(f(3)).alias("term"),
        clean_text(f(4)).alias("dept"),
        int_text(f(9)).alias("enrolled"),
    )
