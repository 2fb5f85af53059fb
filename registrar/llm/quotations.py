"""Conversations from messages that quote one another.

A line that starts with ``>`` quotes an earlier message, and each further ``>`` goes one
message deeper. What a message quotes at a level is normalised, hashed and matched with what
earlier messages wrote: as a whole, together with the deeper levels beneath it as far as both
have them, and line by line for quotes that were cut. Of several messages that wrote the
same, the latest one before the reply counts. Replies then form conversations, told in order
and without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registrar.llm.common import ranked, stored, unused_name
from registrar.operators.graph import connected_components

MARKS = r"^[ \t]*((?:>[ \t]?)*)"


def quoted_lines(text: Column) -> Column:
    """Array of (level, line) of a text; level 0 lines are the message's own."""
    marks = lambda line: F.regexp_extract(line, MARKS, 1)
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.translate(marks(line), " \t", "")).alias("level"), F.regexp_replace(line, MARKS, "").alias("line")))


def normalised(line: Column) -> Column:
    """Lower case with single spaces, as quoting often changes the space between words."""
    return F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))


def passages(messages: DataFrame) -> DataFrame:
    """(key, sent, level, context, n, total, passage) of ``messages(key, sent, text)``.

    Each level gives a passage by itself (context 0) and one with each number of deeper levels
    beneath it; a level of several lines also gives each line (context -1). ``n`` is the
    length of what is hashed at the level, out of ``total``. Line breaks within a level don't
    count, as quoting often moves them.
    """
    digest = lambda said: F.xxhash64(said, F.md5(said))
    said = F.transform(quoted_lines(F.col("text")), lambda x: F.struct(x["level"].alias("level"), normalised(x["line"]).alias("line")))
    found = messages.select("key", "sent", F.filter(said, lambda x: x["line"] != "").alias("said"))
    found = found.withColumn("levels", F.array_sort(F.array_distinct(F.col("said.level"))))
    lines = lambda level: F.filter("said", lambda x: x["level"] == level)["line"]
    found = found.select("key", "sent", "levels", F.transform("levels", lines).alias("lines"))
    found = found.withColumn("digests", F.transform("lines", lambda x: digest(F.array_join(x, " "))))
    found = found.select("key", "sent", "levels", "digests", F.posexplode("lines").alias("at", "lines"))
    total = F.aggregate("lines", F.lit(0), lambda n, x: n + F.length(x))
    found = found.select("key", "sent", F.get("levels", F.col("at")).alias("level"), total.alias("total"), "lines",
                         F.slice("digests", F.col("at") + 1, F.size("digests")).alias("digests"))
    row = lambda context, n, passage: F.struct(context.cast("int").alias("context"), n.alias("n"), passage.alias("passage"))
    beneath = lambda _, i: row(i, F.col("total"), F.when(i == 0, F.get("digests", F.lit(0))).otherwise(F.xxhash64(F.slice("digests", F.lit(1), i + 1))))
    single = F.transform(F.filter("lines", lambda _: F.size("lines") > 1), lambda x: row(F.lit(-1), F.length(x), digest(x)))
    return found.select("key", "sent", "level", "total", F.inline(F.concat(F.transform("digests", beneath), single)))


def with_sources(found: DataFrame) -> DataFrame:
    """The quotes among ``found`` passages with ``source``, the latest earlier message that wrote the same.

    Passages are laid out in order over all tasks, so that one which very many messages share
    spreads over several. Each task looks back within its own rows; only a task's first
    passage can have begun in tasks before it, which hand on their latest writer.
    """
    tasks = int(found.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = F.col("level") == 0
    order = ["sent", own, "key"]
    laid = stored(found.repartitionByRange(tasks, "passage", *order).withColumn("task", F.spark_partition_id()), "ordered_passages")
    writer = F.when(own, F.struct("sent", "key"))
    firsts = stored(laid.groupBy("task").agg(F.min("passage").alias("passage")), "first_passages")  # a row per task
    ends = laid.where(own).join(F.broadcast(firsts.select("passage").distinct()), "passage").groupBy("passage", "task").agg(F.max(writer).alias("before"))
    ends = ends.unionByName(firsts, allowMissingColumns=True).groupBy("passage", "task").agg(F.max("before").alias("before"))
    earlier = Window.partitionBy("passage").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.withColumn("before", F.max("before").over(earlier)).where("before is not null")
    # Among messages sent at once, quotes come first and so don't see the others.
    back = Window.partitionBy("passage", "task").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = laid.withColumn("source", F.last(writer, ignorenulls=True).over(back)).where(~own)
    seen = seen.join(F.broadcast(handed), ["passage", "task"], "left").withColumn("source", F.coalesce("source", "before"))
    return seen.where("source is not null").drop("before", "task")


def linked_conversations(messages: DataFrame, key: str, sent: str, text: str = "text") -> DataFrame:
    """``messages`` with replies_to, conversation, position (from 0) and own_text.

    ``key`` tells messages apart and ``sent`` orders them; both should be filled. A message
    replies to an earlier one only: to the writer of the quoted passage, best with the same
    quotes beneath it, or else of most of its lines. Where the message quoted first isn't
    there, the next deeper one that is counts. Conversations are named by their smallest key.
    Messages that quote nothing known begin a conversation; a null or empty text has an empty
    own_text. Repeated rows share a conversation. Other columns are kept.
    """
    names = {c: unused_name(messages, c) for c in ("replies_to", "conversation", "position", "own_text")}
    given = messages.select(F.col(key).alias("key"), F.col(sent).alias("sent"), F.col(text).alias("text"))
    found = stored(passages(given.where("sent is not null")), "quoted_passages")
    votes = with_sources(found).groupBy("key", "level", "context", "source").agg(F.sum("n").alias("n"), F.max("total").alias("total"))
    # A few common lines of a longer quote say less than a deeper quote found whole.
    mostly = (F.col("context") >= 0) | (2 * F.col("n") >= F.col("total"))
    best = F.struct(mostly.alias("mostly"), (-F.col("level")).alias("near"), "context", "n", "source")
    replies = stored(votes.groupBy("key").agg(F.max_by("source.key", best).alias("to")), "replies")
    groups = connected_components(replies.select(F.col("key").alias("a"), F.col("to").alias("b")))
    told = replies.join(groups, replies.key == groups.node, "full").select(F.coalesce("key", "node").alias("_message"), F.col("to").alias("_to"), F.col("component").alias("_group"))
    own = F.array_join(F.transform(F.filter(quoted_lines(F.col(text)), lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    whole = messages.join(told, F.col(key) == F.col("_message"), "left").select(
        *messages.columns, F.col("_to").alias(names["replies_to"]), F.coalesce("_group", F.col(key)).alias(names["conversation"]), F.trim(own).alias(names["own_text"]))
    return ranked(whole, [names["conversation"]], [sent, key], names["position"])
