"""Courses often taken together: frequent sets, grown one course at a time.

A set is frequent only if all smaller sets within it are. So rare courses go before any pair
is formed, and only frequent sets grow further. Equal study loads count as one row with a
number, and so do all loads that look alike after the courses of a set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.session import stored


def courses_together(taken: DataFrame, share: float = 0.001, fewest: int = 10) -> DataFrame:
    """(courses, n_loads): sets of two or more courses within at least ``share`` of all study
    loads and ``fewest`` of them, with the exact number of loads that hold them.

    A study load is what a student takes in a term, from distinct rows
    ``taken(term_id, student_id, course)``.
    """
    loads = taken.select("term_id", "student_id").distinct().count()
    often = F.col("n_loads") >= F.greatest(F.lit(fewest), F.lit(share * loads))

    common = taken.groupBy("course").agg(F.count("*").alias("n_loads")).where(often).select("course")
    own = taken.join(common, "course").groupBy("term_id", "student_id").agg(F.array_sort(F.collect_list("course")).alias("more"))
    # ``more`` holds the courses of a load that come after those of the set.
    growing = own.groupBy("more").agg(F.count("*").alias("n")).select(F.array().cast("array<string>").alias("courses"), "more", "n")
    found = []
    while True:
        grown = growing.select("courses", "more", "n", F.posexplode("more").alias("at", "course")).select(
            F.concat("courses", F.array("course")).alias("courses"), F.slice("more", F.col("at") + 2, F.size("more")).alias("more"), "n")
        grown = stored(grown.groupBy("courses", "more").agg(F.sum("n").alias("n")), "grown_sets")
        frequent = stored(grown.groupBy("courses").agg(F.sum("n").alias("n_loads")).where(often), "frequent_sets")
        found.append(frequent.where(F.size("courses") > 1))
        growing = grown.where(F.size("more") > 0).join(frequent.select("courses"), "courses")
        if frequent.isEmpty():
            break
    result = found[0]
    for level in found[1:]:
        result = result.union(level)
    return result
