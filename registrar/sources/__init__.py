"""Readers and writers: stored tables, raw export lines and tab-separated reports."""

from registrar.sources.lines import (
    classify_lines,
    parse_class_lines,
    parse_class_lines_quoted,
    parse_dept_lines,
    parse_exam_lines,
    rejected_lines,
)
from registrar.sources.reports import read_tsv, write_tsv
from registrar.sources.tables import read_table

__all__ = [
    "classify_lines",
    "parse_class_lines",
    "parse_class_lines_quoted",
    "parse_dept_lines",
    "parse_exam_lines",
    "read_table",
    "read_tsv",
    "rejected_lines",
    "write_tsv",
]
