"""Helpers shared by the corpus jobs: table access, lineage cuts and global ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.session import new_folder

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared folder and read back, which cuts its
    lineage: a lost executor costs no recomputation of what came before."""
    path = new_folder(df.sparkSession, "work", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def ranked(df: DataFrame, groups: Sequence[str], order: Sequence[str], rank: str) -> DataFrame:
    """``df`` with the gapless 0-based position of each row within its group.

    Rows are range-partitioned by group and order, so a group of any size spreads over
    many tasks; each task numbers its own rows, and the row counts of the tasks before it
    are added. Nulls come first and form a group. Rows equal in all of ``order`` take
    neighbouring positions in no fixed order.
    """
    spark = df.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at, task, first, before = (unused_name(df, c) for c in ("_at", "_task", "_first", "_before"))
    keys = [*groups, *order]
    laid = stored(
        df.repartitionByRange(tasks, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(at, F.monotonically_increasing_id()),
        "ranked",
    ).withColumn(task, F.shiftright(at, 33))
    # One row per task and group that meet: at most the tasks plus the groups.
    runs = laid.groupBy(*groups, task).agg(F.min(at).alias(first), F.count("*").alias(before))
    from pyspark.sql import Window

    earlier = Window.partitionBy(*groups).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    runs = runs.select(*(F.col(g).alias(f"_run_{i}") for i, g in enumerate(groups)), F.col(task).alias("_run"), first, before)
    same = F.col(task) == F.col("_run")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_run_{i}"))
    return laid.join(runs, same).select(
        *df.columns, (F.col(before) + F.col(at) - F.col(first)).alias(rank)
    )


def with_group(rows: DataFrame, groups: DataFrame, on: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group, where ``groups`` has one row per value of
    ``on`` and ``size`` tells how many rows it has.

    Groups of more than one row in 10,000 are fewer than 10,000, so they are broadcast, and
    their rows stay where they are. The others join by a shuffle that none of them crowds.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    crowded = F.col(size) * 10_000 > total
    large = F.broadcast(groups.where(crowded))
    few = rows.join(large, on, "left_anti").join(groups.where(~crowded), on)
    return rows.join(large, on).unionByName(few)
