"""Where jobs keep the files they write: checkpoints, stream state and report folders.

Everything lives under the folder named by ``spark.checkpoint.dir``. On a
cluster that setting must point at storage every executor can reach, so
written tables and stream checkpoints survive the loss of any executor.
Only a session with a local master, which runs on one machine, falls back
to a scratch folder when the setting is unset.
"""

from __future__ import annotations

import datetime
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``.

    On a cluster the setting is required. A session with a local master runs
    on one machine, so when the setting is unset there it gets a scratch
    folder of its own, kept for the rest of the session.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="registrar-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, kind: str, name: str) -> str:
    """A path under the shared root that no earlier run has used.

    Jobs write with the ``errorifexists`` mode, so each run gets its own
    folder and an old result is never mixed with a new one.
    """
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{kind}/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, kind: str, name: str, *inputs: str) -> str:
    """A path fixed by the job name and its inputs, for state that a rerun must resume."""
    key = uuid.uuid5(uuid.NAMESPACE_URL, "|".join(inputs)).hex[:16]
    return f"{shared_root(spark)}/{kind}/{name}-{key}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared root and read back, which cuts its lineage:
    a lost executor costs no recomputation of what came before."""
    path = new_folder(df.sparkSession, "work", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
