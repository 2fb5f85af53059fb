"""Build small registrar tables for tests, one Parquet file per table, with the
stored column types. All rows the tests pass in are made up for the tests."""

from __future__ import annotations

import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TS = pa.timestamp("us")

SCHEMAS = {
    "class_schedule": pa.schema(
        [
            ("term_id", pa.int32()),
            ("term", pa.string()),
            ("room", pa.string()),
            ("days", pa.string()),
            ("time_slot", pa.string()),
            ("section_no", pa.string()),
            ("course", pa.string()),
            ("enrolled", pa.string()),
            ("class_nbr", pa.int64()),
            ("extracted_at", TS),
        ]
    ),
    "exam_schedule": pa.schema(
        [
            ("term_id", pa.int32()),
            ("exam_date", pa.date32()),
            ("start_time", pa.string()),
            ("term", pa.string()),
            ("duration_min", pa.int32()),
            ("room", pa.string()),
            ("exam_kind", pa.string()),
            ("course", pa.string()),
        ]
    ),
    "dept_enrolment": pa.schema(
        [
            ("class_nbr", pa.int64()),
            ("campus", pa.string()),
            ("career", pa.string()),
            ("term", pa.string()),
            ("dept", pa.string()),
            ("catalog_nbr", pa.string()),
            ("section_no", pa.string()),
            ("component", pa.string()),
            ("mode", pa.string()),
            ("enrolled", pa.string()),
        ]
    ),
    "schedule_lines": pa.schema(
        [("file", pa.string()), ("line_no", pa.int64()), ("text", pa.string())]
    ),
    "enrolment_updates": pa.schema(
        [
            ("update_id", pa.int64()),
            ("term_id", pa.int32()),
            ("class_nbr", pa.int64()),
            ("course", pa.string()),
            ("op", pa.string()),
            ("enrolled", pa.int32()),
            ("event_time", TS),
            ("received_at", TS),
        ]
    ),
    "rooms": pa.schema(
        [("room", pa.string()), ("building", pa.string()), ("seats", pa.int32()), ("room_type", pa.string())]
    ),
    "section_caps": pa.schema(
        [("term_id", pa.int32()), ("class_nbr", pa.int64()), ("enrol_cap", pa.int32())]
    ),
    "registrations": pa.schema(
        [("term_id", pa.int32()), ("class_nbr", pa.int64()), ("student_id", pa.int64())]
    ),
}

EXTRACTED = datetime.datetime(2016, 1, 5, 9, 0)


def section(term_id, term, room, days, slot, course, enrolled, class_nbr, section_no="001",
            extracted_at=EXTRACTED):
    """One class schedule row as a dict."""
    return {
        "term_id": term_id, "term": term, "room": room, "days": days, "time_slot": slot,
        "section_no": section_no, "course": course, "enrolled": enrolled,
        "class_nbr": class_nbr, "extracted_at": extracted_at,
    }


def exam(term_id, term, course, room="Exam Hall 1", date=datetime.date(2016, 5, 2),
         start="09:00", minutes=120, kind="Final"):
    return {
        "term_id": term_id, "exam_date": date, "start_time": start, "term": term,
        "duration_min": minutes, "room": room, "exam_kind": kind, "course": course,
    }


def dept_row(term, dept, enrolled, class_nbr=1, campus="MAIN", career="UGRD"):
    return {
        "class_nbr": class_nbr, "campus": campus, "career": career, "term": term, "dept": dept,
        "catalog_nbr": "101", "section_no": "001", "component": "LEC", "mode": "P",
        "enrolled": enrolled,
    }


def write_table(folder: Path, name: str, records: list[dict], file_name: str | None = None) -> None:
    table = pa.Table.from_pylist(records, schema=SCHEMAS[name])
    pq.write_table(table, folder / (file_name or f"{name}.parquet"))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every registrar table into ``folder``; tables not given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(folder, name, tables.get(name, []))
    return str(folder)


def frame(spark, folder: Path, name: str, records: list[dict]):
    """``records`` as a Spark DataFrame with the stored types of table ``name``."""
    folder.mkdir(parents=True, exist_ok=True)
    write_table(folder, name, records)
    return spark.read.parquet(str(folder / f"{name}.parquet"))
