"""Exam slots, seats, room moves, overlapping exams and course sets: the laws of each result,
on random made-up rows where students, courses and rooms are scarce."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter, defaultdict

import pytest
from tables import exam, frame, section, write_table

from registrar.operators import capacity, changes, course_sets, exam_slots, recommendations, room_moves, room_overlaps, rooms, seating

TAKEN = "term_id int, student_id long, course string"


def random_loads(seed: int, students: int = 120, courses: int = 30) -> list[tuple]:
    rng = random.Random(seed)
    names = [f"Course {i:02}" for i in range(courses)]
    rows = {(t, s, c) for t in (2159, 2161) for s in range(students) for c in rng.choices(names[: 8 + s % (courses - 8)], k=rng.randrange(1, 7))}
    return sorted(rows | {(2159, -1, c) for c in names[:12]} | {(2161, -2, "Alone")})


def slots_keep_the_laws(taken: list[tuple], slots: list) -> None:
    slot = {(r.term_id, r.course): r.exam_slot for r in slots}
    assert len(slot) == len(slots)
    assert {(r.term_id, r.course): r.n_students for r in slots} == Counter((t, c) for t, _, c in taken)
    loads, met = defaultdict(list), defaultdict(set)
    for t, s, c in taken:
        loads[t, s].append(c)
    for (t, _), courses in loads.items():
        own = [slot[t, c] for c in courses]
        assert len(set(own)) == len(own)
        for c in courses:
            met[t, c].update(own)
    assert all(set(range(1, n)) <= met[key] for key, n in slot.items())


@pytest.mark.parametrize("block", [exam_slots.BLOCK, 7])
def test_no_student_has_two_exams_at_once_and_no_exam_could_be_earlier(spark, monkeypatch, block):
    monkeypatch.setattr(exam_slots, "BLOCK", block)
    for seed in (1, 2):
        taken = random_loads(seed)
        slots_keep_the_laws(taken, exam_slots.exam_slots(spark.createDataFrame(taken, TAKEN)).collect())
    assert exam_slots.exam_slots(spark.createDataFrame([], TAKEN)).count() == 0


@pytest.mark.parametrize("seats", [[("A", 10), ("B", 1), ("C", 25), ("D", 7)], [("A", 200), ("B", 90)]])
def test_every_seat_is_given_once_and_courses_fill_their_rooms(spark, seats):
    taken = random_loads(3)
    rows = spark.createDataFrame(taken, TAKEN)
    plan = seating.seating_plan(rows, exam_slots.exam_slots(rows), spark.createDataFrame(seats, "room string, seats int")).collect()
    assert sorted((r.term_id, r.student_id, r.course) for r in plan) == taken
    size, filled = dict(seats), defaultdict(Counter)
    given = [(r.term_id, r.exam_slot, r.room, r.seat_no) for r in plan if r.room]
    assert len(set(given)) == len(given) and all(1 <= n <= size[room] for *_, room, n in given)
    full = Counter(g[:2] for g in given)
    assert all(full[r.term_id, r.exam_slot] == sum(size.values()) and r.seat_no is None for r in plan if r.room is None)
    for r in plan:
        if r.room:
            filled[r.term_id, r.course][r.room] += 1
    assert all(sum(n < size[room] for room, n in used.items()) <= 2 for used in filled.values())


@pytest.mark.parametrize("n_rooms", [6, 25])
def test_classes_move_as_long_as_any_room_is_left(spark, n_rooms):
    rng = random.Random(n_rooms)
    seats = {f"R{i}": rng.choice([5, 20, 40, 60]) for i in range(n_rooms)}
    days = ["M", "MWF", "TR", "T", "MT", "WF", "M-F", "S"]
    meetings = [("t", f"R{rng.randrange(n_rooms)}", rng.choice(days), rng.choice(["9", "10"]), "c", i // 2, str(rng.randrange(70))) for i in range(60)]
    rows = spark.createDataFrame(meetings * 2, "term string, room string, days string, time_slot string, course string, class_nbr long, enrolled string")
    booked, enrolment = rooms.bookings(rows), capacity.section_enrolment(rows)
    known = spark.createDataFrame(list(seats.items()), "room string, seats int")
    moves = room_moves.room_moves(room_moves.oversized_classes(booked, enrolment, known), booked, known).collect()

    held, meets, size = set(), defaultdict(set), defaultdict(int)
    for _, room, pattern, slot, _, nbr, n in meetings:
        size[nbr] = max(size[nbr], int(n))
        for day in "MTWRF" if "-" in pattern else pattern:
            held.add((room, slot, day))
            meets[nbr, room, slot].add(day)
    assert sorted((m.class_nbr, m.room, m.time_slot) for m in moves) == sorted(k for k in meets if size[k[0]] > seats[k[1]])
    taken = [(m.new_room, m.time_slot, d) for m in moves if m.new_room for d in meets[m.class_nbr, m.room, m.time_slot]]
    assert len(set(taken)) == len(taken) and not held & set(taken)
    for m in moves:
        fits = [r for r, n in seats.items() if n >= m.enrolled and not {(r, m.time_slot, d) for d in meets[m.class_nbr, m.room, m.time_slot]} & (held | set(taken))]
        assert seats[m.new_room] >= m.enrolled if m.new_room else not fits
    assert any(m.new_room for m in moves) and (n_rooms > 6 or any(m.new_room is None for m in moves))


def test_a_plan_without_oversized_classes_needs_no_move(spark):
    none = spark.createDataFrame([], "term string, room string, days string, time_slot string, course string, class_nbr long, enrolled string")
    known = spark.createDataFrame([("R", 5)], "room string, seats int")
    oversized = room_moves.oversized_classes(rooms.bookings(none), capacity.section_enrolment(none), known)
    assert room_moves.room_moves(oversized, rooms.bookings(none), known).count() == 0


def test_overlaps_equal_a_minute_by_minute_search(spark, tmp_path):
    rng = random.Random(8)
    made_up = [
        exam(2161, "Spring 2016", rng.choice("ABC"), room=rng.choice(["X", " X", "Y"]), date=datetime.date(2016, 5, rng.choice([2, 3])),
             start=rng.choice(["08:00", "08:30", "10:00", "23:30", "TBA", "8:00"]), minutes=rng.choice([30, 60, 90, 700, 0, None]))
        for _ in range(60)
    ]
    got = room_overlaps.room_overlaps(frame(spark, tmp_path, "exam_schedule", made_up)).collect()
    holding = defaultdict(set)
    for e in made_up:
        if len(e["start_time"]) == 5 and e["duration_min"]:
            start = datetime.datetime.combine(e["exam_date"], datetime.time.fromisoformat(e["start_time"]))
            for minute in range(e["duration_min"]):
                holding[e["room"].strip(), start + datetime.timedelta(minutes=minute)].add(e["course"])
    clashes = {k: c for k, c in holding.items() if len(c) > 1}
    covered = {}
    for r in got:
        minutes = [(r.room, r.clash_start + datetime.timedelta(minutes=i)) for i in range(int((r.clash_end - r.clash_start).total_seconds()) // 60)]
        assert set().union(*(clashes[m] for m in minutes)) == set(r.courses) and r.n_courses == len(r.courses) and r.courses == sorted(r.courses)
        assert (r.room, r.clash_end) not in clashes
        covered.update(dict.fromkeys(minutes))
    assert covered.keys() == clashes.keys() and len(got) > 3


def test_course_sets_equal_a_count_of_all_subsets(spark):
    taken = random_loads(5, students=90, courses=14)
    loads = defaultdict(list)
    for t, s, c in taken:
        loads[t, s].append(c)
    counts = Counter(x for own in loads.values() for k in range(2, len(own) + 1) for x in itertools.combinations(sorted(own), k))
    for share, fewest in ((0.001, 8), (0.02, 2)):
        got = course_sets.courses_together(spark.createDataFrame(taken, TAKEN), share, fewest).collect()
        want = {x: n for x, n in counts.items() if n >= max(fewest, share * len(loads))}
        assert {tuple(r.courses): r.n_loads for r in got} == want and len(got) == len(want) > 5
    assert course_sets.courses_together(spark.createDataFrame([], TAKEN)).count() == 0


def change(update_id, op, enrolled, hour, class_nbr=1, arrives=None):
    moment = datetime.datetime(2016, 1, 4, hour)
    return {"update_id": update_id, "term_id": 2161, "class_nbr": class_nbr, "course": "C", "op": op, "enrolled": enrolled,
            "event_time": moment, "received_at": arrives or moment}


def test_openings_equal_a_walk_through_each_section(spark, tmp_path):
    rng = random.Random(4)
    start = datetime.datetime(2016, 1, 4, 9)
    made_up = [{**change(i, rng.choice(["add", "change", "change", "drop", None]), rng.choice([3, 4, 5, 6, None]), 9, rng.randrange(3)),
                "event_time": start + datetime.timedelta(minutes=rng.randrange(0, 900, 10))} for i in range(600)]
    caps = [{"term_id": 2161, "class_nbr": c, "enrol_cap": n} for c, n in ((0, 5), (1, 4), (1, 4), (2, None))]
    want, full_since = set(), {}
    for u in sorted(made_up, key=lambda u: (u["event_time"], u["update_id"])):
        cap, n, section_no = {0: 5, 1: 4}.get(u["class_nbr"]), u["enrolled"], u["class_nbr"]
        if cap is None or u["op"] is None or (u["op"] != "drop" and n is None):
            continue
        if u["op"] != "drop" and n >= cap:
            full_since.setdefault(section_no, u["event_time"])
            continue
        since = full_since.pop(section_no, None)
        if since and u["op"] != "drop":
            want.add((u["update_id"], 2161, section_no, u["event_time"], cap - n, since))
    feed, known = frame(spark, tmp_path, "enrolment_updates", made_up), frame(spark, tmp_path, "section_caps", caps)
    for minutes in (20, 60, 100_000):
        got = changes.seat_openings(feed, known, minutes).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want) > 20


def test_recommended_courses_are_new_to_the_student_and_ten_where_so_many_exist(spark):
    taken = {(s, c) for t, s, c in random_loads(6, courses=16) if t == 2159}
    courses = {c for _, c in taken}
    got = recommendations.recommended_courses(spark.createDataFrame(sorted(taken), "student_id long, course string")).collect()
    given = defaultdict(list)
    for r in sorted(got, key=lambda r: r.rank):
        given[r.student_id].append(r.course)
    for student in {s for s, _ in taken}:
        own = {c for s, c in taken if s == student}
        assert len(set(given[student])) == len(given[student]) == min(10, len(courses - own)) and not own & set(given[student])
    assert recommendations.recommended_courses(spark.createDataFrame([], "student_id long, course string")).count() == 0


def test_recommendations_add_up_likeness_within_blocks_of_students(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK", 40)
    own, takers = defaultdict(set), defaultdict(set)
    for t, s, c in random_loads(12, courses=24):
        if t == 2159:
            own[s].add(c)
            takers[c].add(s)
    like = {(a, b): len(takers[a] & takers[b]) / (len(takers[a]) * len(takers[b])) ** 0.5 for a in takers for b in takers}
    popular = {c: -i for i, c in enumerate(sorted(takers, key=lambda c: (-len(takers[c]), c)), 1)}
    rows = [(s, c) for s, courses in own.items() for c in courses]
    best = recommendations.recommended_courses(spark.createDataFrame(rows, "student_id long, course string"))
    given = defaultdict(list)
    for r in sorted(best.collect(), key=lambda r: r.rank):
        given[r.student_id].append(r.course)
    for s, courses in own.items():
        score = {c: sum(like[a, c] for a in courses) or popular[c] for c in takers.keys() - courses}
        assert [score[c] for c in given[s]] == pytest.approx(sorted(score.values(), reverse=True)[:10])
    dealt = [line for line in best._jdf.queryExecution().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not any("hashpartitioning(student_id" in line and "course" in line.split("),")[0] for line in dealt)


def moves_keep_the_laws(moves, registered, caps, titles, meets) -> None:
    """``registered`` maps (term, section) to students, ``titles`` and ``meets`` to sets."""
    spare = {s: caps[s] - len(who) for s, who in registered.items() if caps.get(s) is not None}
    left, after, held = dict(spare), {s: set(who) for s, who in registered.items()}, defaultdict(set)
    same_course = defaultdict(set)
    for s in spare:
        for title in titles.get(s, ()):
            same_course[s[0], title].add(s)
    for m in moves:
        old, new = (m.term_id, m.from_class_nbr), (m.term_id, m.to_class_nbr)
        assert spare[old] < 0 < spare[new] and titles[old] & titles[new]
        assert m.student_id in registered[old] and m.student_id not in registered[new]
        assert m.student_id in after[old] and m.student_id not in after[new]
        after[old].remove(m.student_id)
        after[new].add(m.student_id)
        left[old] += 1
        left[new] -= 1
    assert all(left[s] <= 0 if n < 0 else left[s] >= 0 for s, n in spare.items() if n)
    for s, who in after.items():
        for student in who:
            held[s[0], student].add(s)

    def fits(student, new, old):
        return not any(meets.get(s, set()) & meets.get(new, set()) for s in held[new[0], student] - {new, old})

    assert all(fits(m.student_id, (m.term_id, m.to_class_nbr), None) for m in moves)
    for old in (s for s, n in left.items() if n < 0):
        for new in {s for title in titles.get(old, ()) for s in same_course[old[0], title] if spare[s] > 0 and left[s] > 0}:
            assert not any(student not in after[new] and fits(student, new, old) for student in after[old])
