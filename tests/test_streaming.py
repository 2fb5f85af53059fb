"""Streaming jobs: restarts resume without loss or double counting, replayed changes
change nothing, and the final tables equal the same logic run in batch."""

from __future__ import annotations

import datetime

from comparing import rows, same_rows
from tables import frame, section, write_table, write_tables

from registrar.operators import changes
from registrar.plans import feed

T0 = datetime.datetime(2016, 1, 10, 9, 0)


def change(uid, class_nbr, op, enrolled, minutes, late_minutes=0, term_id=2161):
    event = T0 + datetime.timedelta(minutes=minutes)
    return {
        "update_id": uid, "term_id": term_id, "class_nbr": class_nbr, "course": "Algebra",
        "op": op, "enrolled": enrolled, "event_time": event,
        "received_at": event + datetime.timedelta(seconds=5, minutes=late_minutes),
    }


FIRST = [
    change(1, 10, "add", 5, 0),
    change(2, 10, "change", 8, 10),
    change(3, 11, "add", 20, 0),
    change(4, 12, "add", 3, 0),
    change(4, 12, "add", 3, 0),  # delivered twice
    change(5, 13, None, 7, 1),
]
SECOND = [
    change(6, 10, "change", 12, 45),
    change(7, 11, "change", 15, -30, late_minutes=600),  # late, older than the add
    change(8, 12, "drop", None, 70),
    change(2, 10, "change", 8, 10),  # redelivered from the first batch
    change(9, 12, "change", 4, 70),  # same event time as the drop, greater id
]


def started(folder, name, records):
    """Tables of which ``name`` is a folder, so that more files can arrive in it."""
    tables = write_tables(folder)
    (folder / f"{name}.parquet").unlink(missing_ok=True)
    (folder / f"{name}.parquet").mkdir()
    write_table(folder / f"{name}.parquet", name, records, "part-1.parquet")
    return tables


def _batch_state(spark, folder, records):
    df = frame(spark, folder, "enrolment_updates", records)
    return changes.section_state(changes.valid_changes(df))


def test_section_state_resumes_and_ignores_replays(spark, tmp_path):
    tables = started(tmp_path, "enrolment_updates", FIRST)
    first = rows(feed.current_section_enrolment(spark, tables))
    assert {(r[1], r[2], r[3], r[5]) for r in first} == {(10, 8, False, 2), (11, 20, False, 1),
                                                          (12, 3, False, 1)}
    write_table(tmp_path / "enrolment_updates.parquet", "enrolment_updates", SECOND, "part-2.parquet")
    second = rows(feed.current_section_enrolment(spark, tables))
    assert same_rows(second, rows(_batch_state(spark, tmp_path / "batch", FIRST + SECOND)))
    state = {r[1]: (r[2], r[3], r[5]) for r in second}
    assert state == {10: (12, False, 3), 11: (20, False, 2), 12: (4, False, 3)}
    write_table(tmp_path / "enrolment_updates.parquet", "enrolment_updates", FIRST + SECOND, "part-3.parquet")
    assert same_rows(rows(feed.current_section_enrolment(spark, tables)), second)


def test_dedupe_hourly_counts_and_sessions_resume(spark, tmp_path):
    tables = started(tmp_path, "enrolment_updates", FIRST)
    feed.dedupe_enrolment_updates(spark, tables)
    feed.hourly_update_counts(spark, tables)
    feed.section_enrolment_sessions(spark, tables)
    write_table(tmp_path / "enrolment_updates.parquet", "enrolment_updates", SECOND, "part-2.parquet")
    deduped = rows(feed.dedupe_enrolment_updates(spark, tables))
    assert sorted(r[0] for r in deduped) == list(range(1, 10))
    hourly = {(r[0], r[1]): r[2] for r in rows(feed.hourly_update_counts(spark, tables))}
    assert hourly == {(T0, "add"): 3, (T0, "change"): 2, (T0 - datetime.timedelta(hours=1), "change"): 1,
                      (T0 + datetime.timedelta(hours=1), "drop"): 1,
                      (T0 + datetime.timedelta(hours=1), "change"): 1}
    sessions = {(r[1], r[2]): (r[3], r[4]) for r in rows(feed.section_enrolment_sessions(spark, tables))}
    minute = datetime.timedelta(minutes=1)
    assert sessions == {
        (10, T0): (T0 + 10 * minute, 2),
        (10, T0 + 45 * minute): (T0 + 45 * minute, 1),
        (11, T0 - 30 * minute): (T0, 2),
        (12, T0): (T0, 1),
        (12, T0 + 70 * minute): (T0 + 70 * minute, 2),
    }


def test_sessions_break_only_beyond_the_gap(spark, tmp_path):
    gap = datetime.timedelta(minutes=30)
    micro = datetime.timedelta(microseconds=1)
    times = [T0, T0 + gap, T0 + 2 * gap + micro, T0 + 2 * gap + micro]
    records = [change(i + 1, 1, "change", 1, 0) | {"event_time": t} for i, t in enumerate(times)]
    df = frame(spark, tmp_path, "enrolment_updates", records)
    got = sorted(rows(changes.activity_sessions(df)))
    assert got == [(2161, 1, T0, T0 + gap, 2), (2161, 1, T0 + 2 * gap + micro, T0 + 2 * gap + micro, 2)]


def test_incremental_schedule_load_appends_each_row_once(spark, tmp_path):
    a = section(2161, "Spring 2016", "Hall 1", "M", "10:00AM - 10:59AM", "Algebra", "5", 1)
    b = section(2161, "Spring 2016 ", "Hall 1", "M", "10:00AM - 10:59AM", "Algebra", "5", 1)
    c = section(None, None, None, None, None, None, None, 2)
    tables = started(tmp_path, "class_schedule", [a, a, c])
    assert len(rows(feed.incremental_schedule_load(spark, tables))) == 2
    late = section(2111, "Spring 2011", "Hall 2", "T", "1:00PM - 1:59PM", "Latin", "9", 3,
                   extracted_at=datetime.datetime(2012, 1, 1))
    write_table(tmp_path / "class_schedule.parquet", "class_schedule", [a, b, c, late], "part-2.parquet")
    got = rows(feed.incremental_schedule_load(spark, tables))
    assert len(got) == 4


def test_followed_state_refreshes_while_running(spark, tmp_path):
    from registrar.streaming import feed as streams

    tables = started(tmp_path, "enrolment_updates", FIRST)
    query = streams.follow_section_state(spark, tables, every="1 second")
    try:
        query.processAllAvailable()
        write_table(tmp_path / "enrolment_updates.parquet", "enrolment_updates", SECOND, "part-2.parquet")
        query.processAllAvailable()
        following = rows(streams.read_section_state(spark, tables))
    finally:
        query.stop()
    assert {r[1]: r[2] for r in following} == {10: 12, 11: 20, 12: 4}
    state = {r[1]: (r[2], r[3], r[5]) for r in rows(feed.current_section_enrolment(spark, tables))}
    assert state == {10: (12, False, 3), 11: (20, False, 2), 12: (4, False, 3)}
    live = rows(feed.live_large_course_report(spark, tables))
    assert live == []


def test_compacted_state_reads_the_same(spark, tmp_path):
    from registrar.streaming import feed as streams
    from registrar.streaming.sinks import compact_upserted

    tables = started(tmp_path, "enrolment_updates", FIRST)
    feed.current_section_enrolment(spark, tables)
    table, _ = streams._folders(spark, "section_state", streams.FEED, tables)
    schema = feed.current_section_enrolment(spark, tables).schema
    assert compact_upserted(spark, table, schema, changes.SECTION, min_batches=1)
    assert not compact_upserted(spark, table, schema, changes.SECTION, min_batches=1)
    write_table(tmp_path / "enrolment_updates.parquet", "enrolment_updates", SECOND, "part-2.parquet")
    after = rows(feed.current_section_enrolment(spark, tables))
    assert same_rows(after, rows(_batch_state(spark, tmp_path / "batch", FIRST + SECOND)))
    from pathlib import Path

    generations = sorted(p.name for p in Path(table.removeprefix("file:")).iterdir() if p.name.startswith("from-"))
    assert generations == ["from-0", "from-1"]
    assert compact_upserted(spark, table, schema, changes.SECTION, min_batches=1)
    assert same_rows(rows(feed.current_section_enrolment(spark, tables)), after)


def test_incremental_load_tells_apart_rows_a_microsecond_apart(spark, tmp_path):
    base = section(2161, "Spring 2016", "Hall 1", "M", "10:00AM - 10:59AM", "Algebra", "5", 1,
                   extracted_at=datetime.datetime(2016, 1, 5, 9, 0, 0, 123456))
    near = dict(base, extracted_at=datetime.datetime(2016, 1, 5, 9, 0, 0, 123457))
    tables = started(tmp_path, "class_schedule", [base, near, base])
    got = rows(feed.incremental_schedule_load(spark, tables))
    assert sorted(r[9] for r in got) == [base["extracted_at"], near["extracted_at"]]


def test_a_folder_of_files_gives_the_rows_of_a_single_file(spark, tmp_path):
    (tmp_path / "one").mkdir()
    (tmp_path / "many").mkdir()
    one = write_tables(tmp_path / "one", enrolment_updates=FIRST + SECOND)
    many = started(tmp_path / "many", "enrolment_updates", FIRST)
    write_table(tmp_path / "many" / "enrolment_updates.parquet", "enrolment_updates", SECOND, "part-2.parquet")
    for job in (feed.dedupe_enrolment_updates, feed.current_section_enrolment, feed.hourly_update_counts,
                feed.section_enrolment_sessions):
        got = rows(job(spark, many))
        assert got and same_rows(got, rows(job(spark, one)))


def test_a_replaced_file_is_read_anew(spark, tmp_path):
    tables = write_tables(tmp_path, enrolment_updates=FIRST)
    assert len(rows(feed.dedupe_enrolment_updates(spark, tables))) == 5
    write_tables(tmp_path, enrolment_updates=SECOND)
    assert sorted(r[0] for r in rows(feed.dedupe_enrolment_updates(spark, tables))) == [2, 6, 7, 8, 9]
