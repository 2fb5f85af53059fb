"""Stream sources and sinks shared by the streaming jobs.

``append_table`` lands an append-only stream in a Parquet file sink, whose
commit log makes each micro-batch appear exactly once.

``upsert_table`` keeps the output of an update-mode aggregation as a table
keyed by the grouping columns: every micro-batch holds the current values of
the keys it changed and is written to its own ``batch_id=N`` folder
(re-running a batch after a failure rewrites the same folder), and
``read_upserted`` takes each key's row from its newest batch.
``compact_upserted`` publishes the current table as a snapshot, and later
batches go to a new generation folder; reads then list and read only the
newest snapshot and the batches written after it, so read cost stays bounded
while a stream runs for a long time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from registrar.sources.tables import table_path
from registrar.sources.versioned import current_version, write_version

_BATCH = re.compile(r"/batch_id=(\d+)/")


def _single_file(spark: SparkSession, path: str) -> bool:
    """Whether a table is one Parquet file rather than a folder of them."""
    return [f.rstrip("/").rsplit("/", 1)[-1] for f in spark.read.parquet(path).inputFiles()] == [path.rsplit("/", 1)[-1]]


def source_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Text that changes when a table's single file is replaced, so that state built from the
    old file isn't continued. The files of a table folder are never changed, only added to."""
    path = table_path(tables_dir, name)
    if not _single_file(spark, path):
        return path
    file = spark.read.parquet(path).select("_metadata.file_modification_time", "_metadata.file_size").first()
    return path if file is None else f"{path}|{file[0]}|{file[1]}"


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream all rows of table ``name``, and later those of files added to its folder.

    A table that is a single file is streamed by that exact name, since Spark only streams
    from folders."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if _single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def append_table(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run an append-mode stream into a Parquet file sink until the input is drained."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Committed rows of a file sink; empty with ``schema`` before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def upsert_table(
    stream: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Run an update-mode aggregation, writing each micro-batch to its own folder.

    Batches go to the generation folder that follows the newest snapshot (see
    ``compact_upserted``). Without ``every`` the query processes what has
    arrived and returns when done; with ``every`` (such as ``"1 minute"``) it
    keeps running on that trigger and the returned query is still active.
    """
    generation = _generation(path, _snapshot_upto(stream.sparkSession, path))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{generation}/batch_id={batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _snapshot_root(path: str) -> str:
    return f"{path}/_compacted"


def _generation(path: str, upto: int | None) -> str:
    """Folder of the micro-batches written after the snapshot covering ``upto``."""
    return f"{path}/from-{0 if upto is None else upto + 1}"


def _batch_ids(batches: DataFrame) -> set[int]:
    """Micro-batch ids present in a generation folder, from its file listing only."""
    return {int(m.group(1)) for f in batches.inputFiles() if (m := _BATCH.search(f))}


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def _latest_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        version = current_version(spark, _snapshot_root(path))
    except (FileNotFoundError, AnalysisException):
        return None
    return spark.read.schema(_with_batch(schema)).parquet(version)


def _snapshot_upto(spark: SparkSession, path: str) -> int | None:
    """Highest micro-batch id the newest snapshot covers, or None without one."""
    try:
        version = current_version(spark, _snapshot_root(path))
    except (FileNotFoundError, AnalysisException):
        return None
    return spark.read.parquet(version).agg(F.max("batch_id")).first()[0]


def _batches(
    spark: SparkSession, path: str, schema: T.StructType, upto: int | None
) -> DataFrame | None:
    try:
        return spark.read.schema(_with_batch(schema)).parquet(_generation(path, upto))
    except AnalysisException:
        return None


def _rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The newest snapshot plus the micro-batches written after it."""
    upto = _snapshot_upto(spark, path)
    batches = _batches(spark, path, schema, upto)
    snapshot = _latest_snapshot(spark, path, schema) if upto is not None else None
    if snapshot is None:
        return batches
    if batches is None:
        return snapshot
    return snapshot.unionByName(batches.where(F.col("batch_id") > upto))


def read_upserted(
    spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]
) -> DataFrame:
    """Current table of an upsert sink: each key's row from its newest batch."""
    values = [f.name for f in schema.fields if f.name not in keys]
    rows = _rows(spark, path, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(
        *schema.fieldNames()
    )


def compact_upserted(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    keys: Sequence[str],
    min_batches: int = 1,
) -> bool:
    """Publish the current table as a snapshot when at least ``min_batches``
    micro-batches were written since the last one. Later batches go to a new
    generation folder, so reads list only the snapshot and the batches written
    after it. Returns whether it compacted."""
    upto = _snapshot_upto(spark, path)
    batches = _batches(spark, path, schema, upto)
    if batches is None:
        return False
    newer = sorted(i for i in _batch_ids(batches) if upto is None or i > upto)
    if len(newer) < min_batches:
        return False
    current = read_upserted(spark, path, schema, keys).withColumn(
        "batch_id", F.lit(newer[-1]).cast("bigint")
    )
    write_version(current, _snapshot_root(path))
    return True
