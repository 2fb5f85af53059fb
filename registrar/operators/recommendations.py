"""Further courses for each student, learned from what students take together.

Two courses are alike when many students take both, measured against how many take each. A
student is recommended the courses most like their own. Only the closest courses of each
course are kept, so a student's candidates are few however many courses there are.

Candidates never travel: students are dealt into blocks, a block gets the closest courses of
each course that its students take once, and scores are added up within the block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.session import stored

#: Courses kept as the closest ones of each course.
CLOSEST = 50
#: Students of a block, about. One task holds their courses and the closest courses of those.
BLOCK = 200_000
#: Students of a block whose candidates are scored at once.
CHUNK = 5_000


def numbered_courses(taken: DataFrame) -> DataFrame:
    """(course, number, place, n): courses numbered by title, their place by number of
    students from 1, ties by title, and that number. There is a row per course, so one task
    orders them."""
    number = F.row_number().over(Window.orderBy("course"))
    place = F.row_number().over(Window.orderBy(F.desc("n"), "course"))
    return taken.groupBy("course").agg(F.count("*").alias("n")).select("course", number.alias("number"), place.alias("place"), "n")


def alike_courses(taken: DataFrame, closest: int = CLOSEST) -> DataFrame:
    """(course, other, likeness): for each course the ``closest`` ones that its students take too.

    Students with the same courses count as one row with a number before pairs are formed.
    """
    loads = taken.groupBy("student_id").agg(F.array_sort(F.collect_list("course")).alias("courses"))
    loads = loads.groupBy("courses").agg(F.count("*").alias("n"))
    pairs = loads.select("courses", "n", F.explode("courses").alias("course")).select("course", "n", F.explode("courses").alias("other"))
    both = pairs.where("course <> other").groupBy("course", "other").agg(F.sum("n").alias("both"))
    students = taken.groupBy("course").agg(F.count("*").alias("n"))
    likeness = F.col("both") / F.sqrt(F.col("n") * F.col("n_other"))
    scored = both.join(students, "course").join(students.select(F.col("course").alias("other"), F.col("n").alias("n_other")), "other")
    place = F.row_number().over(Window.partitionBy("course").orderBy(F.desc("likeness"), "other"))
    return scored.select("course", "other", likeness.alias("likeness")).withColumn("place", place).where(F.col("place") <= closest).drop("place")


def best_of_block(popular: np.ndarray, courses: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that ranks the candidates of a block's students, from its rows
    (student_id, course) and (known, others, likeness).

    ``popular`` holds the courses with most students, best first: ``courses`` more than any
    student takes, unless fewer exist.
    """

    def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The positions start, start + 1, ... of every run, one run after another."""
        return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)

    def best(taken: pa.Table, alike: pa.Table) -> pa.Table:
        taken, alike = taken.sort_by([("student_id", "ascending"), ("course", "ascending")]), alike.sort_by("known")
        student, own = taken["student_id"].to_numpy(), taken["course"].to_numpy().astype(np.int64)
        known, lengths = alike["known"].to_numpy(), np.diff(alike["others"].combine_chunks().offsets.to_numpy())
        others, likeness = (pa.concat_arrays(x.flatten() for x in alike[c].chunks).to_numpy() if len(known) else np.empty(0) for c in ("others", "likeness"))
        starts = np.cumsum(lengths) - lengths
        firsts = np.append(np.flatnonzero(np.diff(student, prepend=student[0] - 1)), len(student))
        width = 1 + max(own.max(), others.max(initial=0), popular.max(initial=0))
        parts = []
        for k in range(0, len(firsts) - 1, CHUNK):
            first = firsts[k : k + CHUNK + 1]
            load = np.diff(first)
            who, course = np.repeat(np.arange(len(load)), load), own[first[0] : first[-1]]
            at = np.searchsorted(known, course)
            listed = at < len(known)
            listed[listed] = known[at[listed]] == course[listed]
            at = at[listed]
            rows = runs(starts[at], lengths[at])
            near, where = np.unique(np.repeat(who[listed], lengths[at]) * width + others[rows].astype(np.int64), return_inverse=True)
            score = np.bincount(where, likeness[rows], len(near))
            # Of so many popular courses, a student takes all but ``courses`` at most.
            reach = np.minimum(load + courses, len(popular))
            place = runs(np.zeros_like(reach), reach)
            plain = np.repeat(np.arange(len(load)), reach) * width + popular[place]
            new = ~np.isin(plain, near)
            offered, score = np.concatenate([near, plain[new]]), np.concatenate([score, -1.0 - place[new]])
            free = ~np.isin(offered, who * width + course)
            offered, score = offered[free], score[free]
            order = np.lexsort((offered, -score, offered // width))
            row, number = np.divmod(offered[order], width)
            rank = 1 + np.arange(len(row)) - np.searchsorted(row, row)
            top = rank <= courses
            parts.append(pa.table({"student_id": student[first[row[top]]], "rank": rank[top].astype(np.int32), "number": number[top].astype(np.int32)}))
        return pa.concat_tables(parts)

    return best


def recommended_courses(taken: DataFrame, courses: int = 10) -> DataFrame:
    """(student_id, rank, course) from distinct rows ``taken(student_id, course)``.

    The courses most like a student's own come first, then those with most students. Nobody
    is given a course that they take, or fewer than ``courses`` unless no others exist.
    """
    titles = stored(numbered_courses(taken), "numbered_courses")
    taken = stored(taken.join(titles, "course").select("student_id", F.col("number").alias("course")), "numbered_taken")
    students, most = taken.groupBy("student_id").agg(F.count("*").alias("n")).agg(F.count("*"), F.max("n")).first()
    popular = np.array([r.number for r in titles.orderBy("place").limit((most or 0) + courses).collect()], np.int64)

    alike = alike_courses(taken).groupBy("course").agg(F.collect_list(F.struct("other", "likeness")).alias("alike"))
    alike = alike.select("course", F.col("alike.other").alias("others"), F.col("alike.likeness").alias("likeness"))
    dealt = taken.withColumn("block", F.pmod(F.xxhash64("student_id"), F.lit(1 + students // BLOCK)))
    needed = dealt.select(F.col("block").alias("needed_by"), "course").distinct().join(alike, "course").select("needed_by", F.col("course").alias("known"), "others", "likeness")
    best = dealt.groupBy("block").cogroup(needed.groupBy("needed_by")).applyInArrow(
        best_of_block(popular, courses), "student_id long, rank int, number int")
    return best.join(titles, "number").select("student_id", "rank", "course")
