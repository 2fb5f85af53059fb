"""From raw documents to packed training sequences.

``STAGES`` run in order, each over all that the one before it kept: documents that fail
the quality rules go, one document of each near-duplicate group stays, sources are mixed to
their target weights, and the result is packed into sequences. Each stage's output is
written under ``spark.checkpoint.dir`` and read back, so a lost executor never costs more
than the stage it worked on. Every stage accepts nulls in any column, empty and very long
texts, repeated rows and an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import stored, unused_name
from registrar.llm.mixing import mixed, word_count
from registrar.llm.near_dedup import without_near_duplicates
from registrar.llm.packing import pack_documents, tokenizer_definition
from registrar.llm.quality import judged


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules for their language and source."""
    verdicts, quality = judged(docs, docs.columns)
    return verdicts.where(F.col(f"{quality}.kept")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose 3-word SimHash fingerprints link within 3 bits."""
    return without_near_duplicates(docs, shingle=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source's words reach its target."""
    size, mix = unused_name(docs, "_size"), unused_name(docs, "mix")
    taken = mixed(docs.withColumn(size, word_count(F.col("text"))), size)
    return taken.withColumn(mix, F.explode(F.array_repeat(F.lit(0), F.col(f"{mix}.copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of at most 2,048 tokens."""
    return pack_documents(docs, tokenizer_definition(), end_id=1)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of the ``documents`` table after all stages."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
