"""Streaming jobs over the enrolment change feed and the class schedule extracts.

Deduplication by update_id (or by whole row) keeps every id seen in the
stream state, because changes are accepted however late they arrive; on a
cluster the state store should be the RocksDB provider, which spills to disk
and checkpoints incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registrar.functions.rows import row_digest
from registrar.operators import changes
from registrar.session import stable_folder
from registrar.streaming.sinks import (
    append_table,
    compact_upserted,
    read_appended,
    read_upserted,
    source_version,
    stream_table,
    upsert_table,
)

# Micro-batches written since the last snapshot before a run compacts its table.
COMPACT_AFTER = 16

FEED = "enrolment_updates"
SCHEDULE = "class_schedule"


def _folders(spark: SparkSession, job: str, table: str, tables_dir: str) -> tuple[str, str]:
    """Output table and checkpoint of a streaming job, fixed by the job and its source."""
    base = stable_folder(spark, "streams", job, source_version(spark, tables_dir, table))
    return f"{base}/table", f"{base}/checkpoint"


def deduplicated_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed with redelivered copies removed, one row per update_id."""
    table, checkpoint = _folders(spark, "deduplicated", FEED, tables_dir)
    stream = stream_table(spark, tables_dir, FEED)
    append_table(stream.dropDuplicates(["update_id"]), table, checkpoint)
    return read_appended(spark, table, stream.schema)


def _section_state_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = changes.valid_changes(stream_table(spark, tables_dir, FEED)).dropDuplicates(
        ["update_id"]
    )
    order = F.struct("event_time", "update_id")
    return valid.groupBy(*changes.SECTION).agg(
        F.max_by(F.struct("enrolled", "op", "event_time"), order).alias("s"),
        F.count("*").alias("n_updates"),
    ).select(
        *changes.SECTION,
        F.when(F.col("s.op") != "drop", F.col("s.enrolled")).alias("enrolled"),
        (F.col("s.op") == "drop").alias("dropped"),
        F.col("s.event_time").alias("last_event_time"),
        "n_updates",
    )


def section_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every section in the feed, kept as an upserted table.

    Brings the table up to date with the changes that have arrived, then
    returns it.
    """
    table, checkpoint = _folders(spark, "section_state", FEED, tables_dir)
    state = _section_state_stream(spark, tables_dir)
    upsert_table(state, table, checkpoint)
    compact_upserted(spark, table, state.schema, changes.SECTION, COMPACT_AFTER)
    return read_upserted(spark, table, state.schema, changes.SECTION)


def read_section_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The section state table as it stands, without running the stream; use it
    while ``follow_section_state`` keeps the table current."""
    table, _ = _folders(spark, "section_state", FEED, tables_dir)
    return read_upserted(spark, table, _section_state_stream(spark, tables_dir).schema, changes.SECTION)


def follow_section_state(spark: SparkSession, tables_dir: str, every: str = "1 minute") -> StreamingQuery:
    """Keep the section state table current as changes arrive, on a processing-time
    trigger. It shares its checkpoint and table with ``section_state``; while it
    runs, read the table with ``read_section_state``."""
    table, checkpoint = _folders(spark, "section_state", FEED, tables_dir)
    return upsert_table(_section_state_stream(spark, tables_dir), table, checkpoint, every)


def hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct changes per event-time hour and op, late changes counted in their hour."""
    table, checkpoint = _folders(spark, "hourly_counts", FEED, tables_dir)
    feed = stream_table(spark, tables_dir, FEED)
    counts = (
        feed.where(F.col("op").isNotNull())
        .dropDuplicates(["update_id"])
        .groupBy(F.window("event_time", "1 hour").alias("w"), "op")
        .agg(F.count("*").alias("n_updates"))
        .select(F.col("w.start").alias("window_start"), "op", "n_updates")
    )
    upsert_table(counts, table, checkpoint)
    compact_upserted(spark, table, counts.schema, ("window_start", "op"), COMPACT_AFTER)
    return read_upserted(spark, table, counts.schema, ("window_start", "op"))


def session_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per section and 30-minute event-time bucket: first and last change and count,
    maintained from the stream; ``changes.sessions_from_buckets`` joins them."""
    table, checkpoint = _folders(spark, "session_buckets", FEED, tables_dir)
    feed = stream_table(spark, tables_dir, FEED)
    buckets = changes.bucket_summaries(
        feed.where(F.col("op").isNotNull()).dropDuplicates(["update_id"]), distinct=False
    )
    upsert_table(buckets, table, checkpoint)
    keys = (*changes.SECTION, "bucket")
    compact_upserted(spark, table, buckets.schema, keys, COMPACT_AFTER)
    return read_upserted(spark, table, buckets.schema, keys)


def incremental_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class schedule extracts appended as they arrive, each distinct row value once."""
    table, checkpoint = _folders(spark, "incremental", SCHEDULE, tables_dir)
    stream = stream_table(spark, tables_dir, SCHEDULE)
    # The state keeps one 32-byte digest per distinct row instead of the row.
    distinct = stream.withColumn("_row", row_digest(stream)).dropDuplicates(["_row"]).drop("_row")
    append_table(distinct, table, checkpoint)
    return read_appended(spark, table, stream.schema)
