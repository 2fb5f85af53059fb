"""Shards of nearly equal size by a k-d tree over document metadata.

Documents are split again and again at the weighted median of the metadata dimension along
which they spread widest, until every leaf has about the target bytes. Each level is a few
aggregations over all documents: the median is found from sums per value range, first
coarse and then fine, so no task and no driver ever sorts a dimension.

Equal texts stay together. Groups of them that fill a good part of a shard would tip any cut,
so they are placed first, the largest on the emptiest shard, and the tree then fills what room
each shard has left. Only a group larger than a whole shard is divided.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.common import corpus_table, ranked, stored

#: A dimension's value and the tie-breaker after it have 2^DIGIT steps each.
DIGIT = 14
#: Groups of equal texts above this share of a shard are placed before the others.
LARGE = 0.05


def coordinate(df: DataFrame, name: str) -> Column:
    """The column as a whole number below 2^DIGIT, null as 0: numbers by their logarithm, which
    keeps their order, and other values by a hash, which keeps equal ones together."""
    if df.schema[name].dataType.simpleString() in ("tinyint", "smallint", "int", "bigint", "float", "double"):
        value = F.log2(1 + F.greatest(F.col(name).cast("double"), F.lit(0.0))) * ((1 << DIGIT) / 64)
    else:
        value = F.when(F.col(name).isNotNull(), F.pmod(F.xxhash64(name), F.lit(1 << DIGIT)))
    return F.coalesce(value, F.lit(0)).cast("long")


def _cut(points: DataFrame) -> DataFrame:
    """(first, cut): keys below the cut hold as near as can be ``left`` of the node's weight."""
    node = Window.partitionBy("first")
    upto = node.orderBy("digit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("weight").over(upto) - F.col("weight") / 2
    coarse = (
        points.groupBy("first", "left", F.shiftright("key", DIGIT).alias("digit")).agg(F.sum("weight").alias("weight"))
        .withColumns({"upto": F.sum("weight").over(upto), "wanted": F.sum("weight").over(node) * F.col("left")})
        .where("upto >= wanted")
        .groupBy("first").agg(F.min_by(F.struct("digit", (F.col("upto") - F.col("weight")).alias("before"), "wanted"), "digit").alias("at"))
        .select("first", F.col("at.digit").alias("high"), "at.before", "at.wanted")
    )
    within = points.join(coarse, "first").where(F.shiftright("key", DIGIT) == F.col("high"))
    step = F.lit(1 << DIGIT)
    return (
        within.groupBy("first", "high", "before", "wanted", F.pmod("key", step).alias("digit")).agg(F.sum("weight").alias("weight"))
        .withColumn("middle", middle)
        .groupBy("first", "high").agg(F.min(F.when(F.col("middle") >= F.col("wanted"), F.col("digit"))).alias("low"))
        .select("first", (F.col("high") * step + F.coalesce("low", step)).alias("cut"))
    )


def kd_tree_leaves(points: DataFrame, dimensions: Sequence[str], room: Sequence[float]) -> DataFrame:
    """``points`` with a column ``shard``, whose weights are in proportion to ``room``, one number per shard.

    ``points`` has whole-number ``dimensions`` below 2^DIGIT, a ``weight`` and a long ``tie``
    that orders points equal on a dimension."""
    spread = lambda d: F.sqrt(F.greatest(
        F.sum(F.col("weight") * F.col(d) * F.col(d)) / F.sum("weight") - F.pow(F.sum(F.col("weight") * F.col(d)) / F.sum("weight"), 2), F.lit(0.0)))
    whole = points.agg(*(spread(d).alias(d) for d in dimensions)).first()
    level = points.withColumns({"first": F.lit(0), "shards": F.lit(len(room))})
    nodes = [(0, len(room))]
    for depth in range((len(room) - 1).bit_length()):
        # The share of a node's room that lies in the first half of its shards.
        halves = [(first, sum(room[first:first + n // 2]), sum(room[first:first + n])) for first, n in nodes if n > 1]
        shares = points.sparkSession.createDataFrame([(first, half / both if both else 0.5) for first, half, both in halves], "first int, left double")
        nodes = [half for first, n in nodes if n > 1 for half in ((first, n // 2), (first + n // 2, n - n // 2))]
        # Widths are relative to the whole table's, so that dimensions of any scale compare.
        width = lambda i, d: F.struct((spread(d) / F.lit(whole[d] or 1.0)).alias("width"), F.lit(-i).alias("i"))
        widest = level.where("shards > 1").groupBy("first").agg(F.greatest(*(width(i, d) for i, d in enumerate(dimensions)), *([width(0, dimensions[0])] if len(dimensions) < 2 else [])).alias("w")).select("first", (-F.col("w.i")).alias("along"))
        chosen = F.element_at(F.array(*dimensions), F.col("along") + 1)
        keyed = level.join(widest.join(shares, "first"), "first", "left").withColumn("key", chosen * (1 << DIGIT) + F.pmod("tie", F.lit(1 << DIGIT)))
        keyed = stored(keyed, f"shard_level_{depth}")
        half = F.floor(F.col("shards") / 2).cast("int")
        right = F.col("key") >= F.col("cut")
        level = keyed.join(_cut(keyed.where("shards > 1")), "first", "left").select(
            *points.columns,
            F.when(right, F.col("first") + half).otherwise(F.col("first")).alias("first"),
            F.when(F.col("cut").isNull(), F.col("shards")).when(right, F.col("shards") - half).otherwise(half).alias("shards"),
        )
    return level.select(*points.columns, F.col("first").alias("shard"))


def _on_emptiest(sizes: Sequence[int], shards: int) -> tuple[list[int], list[int]]:
    """A shard for each of ``sizes``, in the order given, and what every shard then holds."""
    filled = [(0, shard) for shard in range(shards)]
    chosen = []
    for size in sizes:
        held, shard = filled[0]
        heapq.heapreplace(filled, (held + size, shard))
        chosen.append(shard)
    return chosen, [held for held, _ in sorted(filled, key=lambda f: f[1])]


def sharded(docs: DataFrame, dimensions: Sequence[str], size: str, group: str, key: str,
            target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """``docs`` with its ``shard``, in place of any column of that name; give the bytes a shard
    should reach, or the number of shards.

    ``size`` is a positive column, ``group`` a long equal for rows to keep together, and
    ``key`` tells rows apart when a group larger than a shard is divided, into as few portions
    as fit one. ``docs`` is read several times, so pass stored rows without texts. Nulls count
    as a value of their own in every dimension. Repeated rows share a group and so a shard. An
    empty table stays empty.
    """
    total = docs.agg(F.sum(size)).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(group).alias("group"), F.col(size).alias("size"), F.xxhash64(key).alias("key"),
        *(coordinate(docs, d).alias(f"at_{i}") for i, d in enumerate(dimensions)))
    # At most shards / LARGE groups are this large.
    large = rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > LARGE * total / shards)
    large = large.select(F.col("group").alias("of"), F.ceil(F.col("bytes") * shards / total).alias("portions") if total else F.lit(1).alias("portions"))
    rows = stored(rows.join(F.broadcast(large), F.col("group").eqNullSafe(F.col("of")), "left").drop("of")
                  .withColumn("portion", F.pmod("key", "portions")), "rows_to_shard")
    portions = rows.where("portions IS NOT NULL").groupBy("group", "portion").agg(F.sum("size").alias("bytes")).orderBy(F.desc("bytes"), "group", "portion").collect()
    chosen, held = _on_emptiest([p.bytes for p in portions], shards)
    placed = rows.sparkSession.createDataFrame([(p.group, p.portion, shard) for p, shard in zip(portions, chosen, strict=True)], "of long, part long, shard int")

    others = rows.where("portions IS NULL")
    at = [f"at_{i}" for i in range(len(dimensions))]
    points = others.groupBy(F.xxhash64("group").alias("tie")).agg(F.sum("size").cast("double").alias("weight"), *(F.min(a).alias(a) for a in at))
    room = [max(0.0, total / shards - n) for n in held]
    leaves = kd_tree_leaves(stored(points, "shard_points"), at, room).select("tie", "shard")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "shard"]
    first = rows.join(F.broadcast(placed), F.col("group").eqNullSafe(F.col("of")) & (F.col("portion") == F.col("part")))
    return first.select(*kept, "shard").unionByName(others.join(leaves, F.xxhash64("group") == F.col("tie")).select(*kept, "shard"))


def sharded_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, each with its place in the shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = stored(corpus_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same_text"), "source", "lang"), "documents_to_shard")
    placed = sharded(docs, ["source", "lang", "size"], "size", "same_text", "doc_id", shards=8)
    return ranked(placed, ["shard"], ["doc_id"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
