"""Approximate jobs stay inside their error bounds, and course groups equal the
connected components found by a brute-force union-find."""

from __future__ import annotations

import math

import pytest
from comparing import duck, rows, sql_rows
from tables import section, write_tables

from registrar.operators.graph import connected_components
from registrar.plans import courses, rooms
from registrar.plans import sql as ref


@pytest.fixture(scope="module")
def mid_dir():
    import os
    from pathlib import Path

    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(params=["mid", "odd"])
def tables(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def test_distinct_course_estimates_within_five_percent(spark, tables):
    exact = dict(sql_rows(duck(tables), f"""
        SELECT {ref.trimmed('term')}, count(DISTINCT {ref.trimmed('course')}) FROM class_schedule
        WHERE {ref.trimmed('term')} IS NOT NULL AND {ref.trimmed('course')} IS NOT NULL GROUP BY 1"""))
    got = dict(rows(courses.approx_distinct_courses_by_term(spark, tables)))
    assert set(got) == set(exact)
    assert all(abs(got[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_size_quantiles_within_one_percent_of_rank(spark, tables):
    values = {}
    for term, v in sql_rows(duck(tables), f"""
            SELECT {ref.trimmed('term')}, {ref.integer('enrolled')} AS v FROM class_schedule
            WHERE {ref.trimmed('term')} IS NOT NULL AND {ref.integer('enrolled')} >= 0"""):
        values.setdefault(term, []).append(v)
    got = {t: (n, p50, p90) for t, n, p50, p90 in rows(courses.approx_section_size_quantiles(spark, tables))}
    assert set(got) == set(values)
    for term, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[term][0] == n
        for q, v in ((0.5, got[term][1]), (0.9, got[term][2])):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] <= v <= vs[hi - 1]


def test_frequent_courses_bounds(spark, tables):
    counts = dict(sql_rows(duck(tables), f"""
        SELECT {ref.trimmed('course')}, count(*) FROM class_schedule
        WHERE {ref.trimmed('course')} IS NOT NULL GROUP BY 1"""))
    total = sum(counts.values())
    got = dict(rows(courses.frequent_courses(spark, tables)))
    assert {c for c, k in counts.items() if k >= 0.01 * total} <= set(got)
    assert all(counts[c] >= 0.009 * total for c in got)
    assert all(abs(got[c] - counts[c]) <= 0.01 * counts[c] for c in got)


def _components(spark, tables_dir):
    """Brute force: union-find over courses booked in the same (term, room, day, slot)."""
    from registrar.operators import rooms as room_ops
    from registrar.plans.common import class_schedule

    booked = room_ops.bookings(room_ops.scheduled_meetings(class_schedule(spark, tables_dir)))
    slots = {}
    for term, room, day, slot, course in rows(
        booked.where("course IS NOT NULL").select("term", "room", "day", "time_slot", "course")
    ):
        slots.setdefault((term, room, day, slot), set()).add(course)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in slots.values():
        if len(members) < 2:
            continue
        first, *rest = sorted(members)
        for other in rest:
            a, b = find(first), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() for c in g}


def test_course_groups_match_union_find(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        got = {c: (g, n) for c, g, n in rows(rooms.cross_listed_course_groups(spark, tables_dir))}
        assert got == _components(spark, tables_dir)


def test_course_groups_follow_links_transitively(spark, tmp_path):
    ten, one = "10:00AM - 10:59AM", "1:00PM - 1:59PM"
    recs = [
        section(2161, "Spring 2016", "Hall 1", "M", ten, "Beta", "5", 1),
        section(2161, "Spring 2016", "Hall 1", "M", ten, "Alpha", "5", 2),
        section(2161, "Spring 2016", "Hall 2", "MW", one, "Beta", "5", 3),
        section(2161, "Spring 2016", "Hall 2", "W", one, "Gamma", "5", 4),
        section(2161, "Spring 2016", "Hall 3", "T", one, "Delta", "5", 5),
        section(2159, "Fall 2015", "Hall 3", "T", one, "Eps", "5", 6),
        section(2159, "Fall 2015", "Hall 3", "T", one, "Zeta", "5", 7),
        section(2159, "Fall 2015", "Hall 3", "T", one, "Zeta", "5", 8),
    ]
    got = sorted(rows(rooms.cross_listed_course_groups(spark, write_tables(tmp_path, class_schedule=recs))))
    assert got == [("Alpha", "Alpha", 3), ("Beta", "Alpha", 3), ("Eps", "Eps", 2),
                   ("Gamma", "Alpha", 3), ("Zeta", "Eps", 2)]


def test_a_long_chain_of_links_is_one_component(spark):
    n = 400  # the smallest node is at the far end of the chain
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(None, 3), (n + 9, n + 9)], "a long, b long")
    groups = dict(connected_components(edges).collect())
    assert groups == {i: 0 for i in range(n + 1)} | {n + 9: n + 9}
