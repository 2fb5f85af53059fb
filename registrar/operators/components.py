"""Cross-listed course groups: connected components of courses sharing a room slot.

Two courses are linked when rows of each book the same (term, room, day,
time_slot). No pairs of courses are ever generated: each slot shared by two or
more courses contributes star edges from every member to the slot's smallest
title, one edge per member, which links the same courses as all pairs would.

Their connected components are the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.operators.graph import connected_components

_SLOT = ("term", "room", "day", "time_slot")


def slot_memberships(booked: DataFrame) -> DataFrame:
    """Distinct (term, room, day, time_slot, course) rows of booked slots."""
    return booked.where(F.col("course").isNotNull()).select(*_SLOT, "course").distinct()


def star_edges(members: DataFrame) -> DataFrame:
    """Edges (a, b) from each member of a multi-course slot to its smallest title."""
    heads = (
        members.groupBy(*_SLOT)
        .agg(F.min("course").alias("head"), F.count("*").alias("n"))
        .where(F.col("n") >= 2)
        .drop("n")
    )
    return (
        members.join(heads, list(_SLOT))
        .where(F.col("course") != F.col("head"))
        .select(F.col("course").alias("a"), F.col("head").alias("b"))
    )


def connected_courses(members: DataFrame) -> DataFrame:
    """(course, group_id, group_size) for courses linked to at least one other course;
    group_id is the smallest title of the group in binary order."""
    groups = connected_components(star_edges(members))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("course"), F.col("component").alias("group_id"), "group_size"
    )
