"""Moving classes that outgrow their room to free rooms with enough seats.

Classes ask for rooms in rounds. All that meet at one time_slot on the same days want the
same rooms, so they are served together: from the largest class down, each gets the largest
room left if it fits. That is a running minimum over classes and rooms sorted by size, so
one window serves any number of classes. Classes with other days may ask for the same room;
where days overlap, one set of days goes first and the others ask again in the next round.
At every time_slot the first set is always served, so there are at most as many rounds as
sets of days, and the last round leaves no class that could still move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.session import stored

_CLASS = ("class_nbr", "room", "time_slot")
#: Classes that meet on the same days at the same hour.
_ALIKE = ("time_slot", "days")


def oversized_classes(booked: DataFrame, enrolment: DataFrame, seats: DataFrame) -> DataFrame:
    """(class_nbr, room, time_slot, days, enrolled, seats) of one term's classes with more
    students than their room has seats; ``days`` are all that the class books there."""
    classes = booked.groupBy(*_CLASS).agg(F.array_sort(F.collect_set("day")).alias("days"))
    return classes.join(enrolment.select("class_nbr", "enrolled"), "class_nbr").join(seats, "room").where("enrolled > seats")


def asked_rooms(waiting: DataFrame, seats: DataFrame, busy: DataFrame) -> DataFrame:
    """``waiting`` classes with the free room that each gets among those with the same days.

    As many classes of each set of days get a room as can. ``busy(room, time_slot, held)``
    lists the days on which rooms are not free."""
    wanted = waiting.agg(F.collect_set(F.struct(*_ALIKE)).alias("wanted"))  # one row
    choice = seats.crossJoin(F.broadcast(wanted)).select("room", "seats", F.inline("wanted"))
    free = choice.join(busy, ["room", "time_slot"], "left").where("held IS NULL OR NOT arrays_overlap(held, days)")

    rooms = free.select(*_ALIKE, F.col("seats").alias("size"), F.lit(0).alias("asks"), F.col("room").alias("offer"), F.lit(None).cast("struct<class_nbr:bigint,room:string>").alias("class"))
    asking = waiting.select(*_ALIKE, F.col("enrolled").alias("size"), F.lit(1).alias("asks"), F.lit(None).cast("string").alias("offer"), F.struct("class_nbr", "room").alias("class"))
    # Rooms come before classes of their size, so those above a class all fit it.
    by_size = Window.partitionBy(*_ALIKE).orderBy(F.desc("size"), "asks", "offer", "class")
    line = rooms.union(asking).withColumn("fitting", F.sum(1 - F.col("asks")).over(by_size)).withColumn("turn", F.sum("asks").over(by_size))
    # Of the first ``turn`` classes, so many have a room: all, or fewer where rooms ran out.
    short = F.min(F.when(F.col("asks") == 1, F.col("fitting") - F.col("turn"))).over(by_size)
    served = line.withColumn("served", F.col("turn") + F.least(F.lit(0), short))
    before = F.lag("served", 1, 0).over(Window.partitionBy(*_ALIKE).orderBy("turn"))
    given = served.where("asks = 1").withColumn("before", before).where("served > before")
    offers = served.where("asks = 0").select(*_ALIKE, F.col("fitting").alias("served"), F.col("offer").alias("new_room"))
    return given.join(offers, [*_ALIKE, "served"]).select("class.*", *_ALIKE, "new_room")


def room_moves(oversized: DataFrame, booked: DataFrame, seats: DataFrame) -> DataFrame:
    """(class_nbr, room, time_slot, enrolled, seats, new_room) for every oversized class.

    ``new_room`` has enough seats and no booking on any of the class's days at its time_slot,
    neither in the plan ``booked``, even by a class that moves away, nor by another move. It
    is null only where no room is left for which all this holds.
    """
    oversized = stored(oversized, "oversized")
    taken = booked.select("room", "time_slot", "day")
    moves = None
    while True:
        busy = taken.groupBy("room", "time_slot").agg(F.collect_set("day").alias("held"))
        waiting = oversized if moves is None else oversized.join(moves, list(_CLASS), "left_anti")
        asked = asked_rooms(waiting, seats, busy)
        # The sets of days that ask for one room at one hour are few.
        rivals = F.collect_list(F.struct(F.xxhash64("days").alias("turn"), "days")).over(Window.partitionBy("new_room", "time_slot"))
        first = ~F.exists("rivals", lambda r: (r["turn"] < F.xxhash64("days")) & F.arrays_overlap(r["days"], F.col("days")))
        asked = stored(asked.withColumn("rivals", rivals).withColumn("moves", first).drop("rivals"), "asked_rooms")
        won = asked.where("moves").select(*_CLASS, "days", "new_room")
        moves = won.drop("days") if moves is None else moves.unionByName(won.drop("days"))
        if asked.where("NOT moves").isEmpty():
            break
        taken = taken.union(won.select(F.col("new_room").alias("room"), "time_slot", F.explode("days").alias("day")))
    return oversized.join(moves, list(_CLASS), "left").select(*_CLASS, "enrolled", "seats", "new_room")
