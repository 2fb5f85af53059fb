"""Tables replaced atomically: each run writes a new version folder, then publishes it.

A version becomes visible only after Spark has committed every file of it,
when its path is appended to the table's publish log. Readers take the
newest published version, so they see the old table or the new one, never a
mix or a half-written folder. Old versions stay for readers still using them.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def _log(table_root: str) -> str:
    return f"{table_root}/_published"


def write_version(
    df: DataFrame,
    table_root: str,
    write: Callable[[DataFrameWriter, str], None] | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``table_root`` and publish it.

    ``write`` receives the writer and the version path; the default writes
    Parquet. Returns the published version path.
    """
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{table_root}/v-{stamp}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if write is None:
        writer.parquet(version)
    else:
        write(writer, version)
    spark = df.sparkSession
    entry = spark.createDataFrame([(stamp, version)], "stamp string, version string")
    entry.coalesce(1).write.mode("append").json(_log(table_root))
    return version


def current_version(spark: SparkSession, table_root: str) -> str:
    """Path of the newest published version of a table."""
    row = (
        spark.read.schema("stamp string, version string")
        .json(_log(table_root))
        .agg(F.max_by("version", "stamp").alias("version"))
        .first()
    )
    if row is None or row.version is None:
        raise FileNotFoundError(f"no published version under {table_root}")
    return row.version


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest published version of a Parquet table."""
    return spark.read.parquet(current_version(spark, table_root))
