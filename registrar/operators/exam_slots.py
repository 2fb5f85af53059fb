"""Exam slots without clashes: colouring the graph of courses that share students.

Courses take the lowest slot that none of their students needs, those with most students
first. One course after another would be as many Spark jobs as courses, and colouring at
once all that wait for no other still takes hundreds of rounds, since the courses of one
programme all clash. So courses go in blocks of at most ``BLOCK``: Spark reduces all
registrations to what matters within the block, which pairs of its courses clash and which
slots earlier courses hold, and one task a term then deals with its courses in order. That
is at most BLOCK * BLOCK / 2 pairs, however many students there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.session import stored

BLOCK = 2000


def lowest_slots(block: pa.Table) -> pa.Table:
    """Slots for the courses of one term's block, from rows (term_id, place, rival, taken):
    ``rival`` is the place of a clashing course before it, ``taken`` a slot it can't have."""
    place, rival, taken = (block.column(c).to_numpy(zero_copy_only=False) for c in ("place", "rival", "taken"))
    order = np.argsort(place, kind="stable")
    place, rival, taken = place[order], rival[order], taken[order]
    courses, starts = np.unique(place, return_index=True)
    slots = {}
    for course, start, end in zip(courses.tolist(), starts, [*starts[1:], len(place)]):
        used = {slots[r] for r in rival[start:end].tolist() if r >= 0} | set(taken[start:end].tolist())
        slots[course] = next(s for s in range(1, len(used) + 2) if s not in used)
    return pa.table({
        "term_id": pa.array([block.column("term_id")[0].as_py()] * len(courses), pa.int32()),
        "place": pa.array(courses, pa.int32()), "exam_slot": pa.array(slots.values(), pa.int32())})


def exam_slots(taken: DataFrame) -> DataFrame:
    """(term_id, course, n_students, exam_slot) for the distinct rows ``taken(term_id, student_id, course)``.

    No student has two exams in one slot, and every slot before a course's own holds a
    course that clashes with it, so no exam could move forward.
    """
    popular = Window.partitionBy("term_id").orderBy(F.desc("n_students"), "course")
    courses = taken.groupBy("term_id", "course").agg(F.count("*").alias("n_students"))
    courses = stored(courses.withColumn("place", F.row_number().over(popular) - 1), "courses")
    places = taken.join(courses.select("term_id", "course", "place"), ["term_id", "course"])
    loads = stored(places.groupBy("term_id", "student_id").agg(F.collect_list("place").alias("load")).select("term_id", "load").distinct(), "loads")

    n_courses = (courses.agg(F.max("place")).first()[0] or 0) + 1
    found = None
    for start in range(0, n_courses, BLOCK):
        inside = F.col("place").between(start, start + BLOCK - 1)
        own = F.filter("load", lambda p: p.between(start, start + BLOCK - 1))
        none = F.lit(-1)
        needs = courses.where(inside).select("term_id", "place", none.alias("rival"), none.alias("taken"))
        here = loads.select("term_id", "load", F.explode(own).alias("place"))
        rivals = here.select("term_id", "place", F.explode(F.filter("load", lambda p: (p >= start) & (p < F.col("place")))).alias("rival")).distinct()
        needs = needs.unionByName(rivals.withColumn("taken", none))
        if found is not None:
            earlier = here.select("term_id", "place", F.explode(F.filter("load", lambda p: p < start)).alias("other")).distinct()
            held = earlier.join(found.select("term_id", F.col("place").alias("other"), F.col("exam_slot").alias("taken")), ["term_id", "other"])
            needs = needs.unionByName(held.select("term_id", "place", none.alias("rival"), "taken").distinct())
        block = stored(needs.groupBy("term_id").applyInArrow(lowest_slots, "term_id int, place int, exam_slot int"), "exam_slots")
        found = block if found is None else found.unionByName(block)
    return courses.join(found, ["term_id", "place"]).select("term_id", "course", "n_students", "exam_slot")
