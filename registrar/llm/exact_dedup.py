"""Exact duplicates by an exchange of compressed fingerprints.

Most texts of a corpus have no copy, so most need not travel to find that out:

1. Each partition sends the sorted fingerprints of its texts, Golomb-coded, to the owners
   of the fingerprint ranges they fall in. A text sent twice from one partition goes once.
2. An owner answers every partition with a bitmap of the fingerprints that others sent too.
3. Only texts with such a fingerprint, the suspects, are shuffled and compared byte by byte.

Texts are laid out once in the cluster's shared folder, without white space, so that a
bitmap always meets the rows it was made for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.common import corpus_table, stored, with_group
from registrar.llm.golomb import decoded, encoded

#: Texts are equal when they are after these are deleted.
WHITE_SPACE = b" \t\n\v\f\r"
#: Bits of a text's digest that are sent. Chance matches only cost a comparison.
FINGERPRINT_BITS = 48
#: Fingerprints that one owner compares at a time.
PER_OWNER = 4_000_000

EXACT_DUPLICATES_SQL = r"""
WITH d AS (SELECT doc_id, length(coalesce(text, '')) AS n_chars,
                  sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, first_value(doc_id) OVER w AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER w = 1 AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id)"""


def laid_out(docs: DataFrame, key: str, text: str, owners: int) -> DataFrame:
    """Every row's place (portion, at), key, length, digest and text without white space; and
    one row per portion, which is a task's rows, with ``codes`` for each owner and ``sent``,
    which tells for each row which of the portion's fingerprints is its own."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion, prints = TaskContext.get().partitionId(), []
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            bare = [t.as_buffer().to_pybytes().translate(None, WHITE_SPACE) for t in texts]
            digests = [hashlib.sha256(t).digest() for t in bare]
            first = sum(map(len, prints))
            prints.append(np.frombuffer(b"".join(d[:8] for d in digests), ">u8") >> np.uint64(64 - FINGERPRINT_BITS))
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                pa.array([portion] * n, pa.int64()), pa.array(range(first, first + n), pa.int64()), batch.column(0), pc.utf8_length(texts).cast(pa.int64()),
                pa.array(digests, pa.binary()), pa.array(bare, pa.binary()), pa.nulls(n, pa.list_(pa.binary())), pa.nulls(n, pa.binary()),
            ], names)
        if prints:
            distinct, sent = np.unique(np.concatenate(prints), return_inverse=True)
            cuts = np.searchsorted(distinct, [-(-(i << FINGERPRINT_BITS) // owners) for i in range(1, owners)])
            codes = [encoded(part) for part in np.split(distinct, cuts)]
            yield pa.RecordBatch.from_arrays([
                pa.array([portion], pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, batch.column(0).type), *(pa.nulls(1, t) for t in (pa.int64(), pa.binary(), pa.binary())),
                pa.array([codes], pa.list_(pa.binary())), pa.array([sent.astype(np.uint32).tobytes()], pa.binary()),
            ], names)

    out = T.StructType().add("portion", "long").add("at", "long").add("key", docs.schema[key].dataType).add("n_chars", "long")
    out = out.add("digest", "binary").add("bare", "binary").add("codes", T.ArrayType(T.BinaryType())).add("sent", "binary")
    names = out.names
    return docs.select(F.col(key), F.col(text)).mapInArrow(read, out)


def shared_fingerprints(owned: pa.Table) -> pa.Table:
    """For each portion, which of the fingerprints it sent to this owner others sent too."""
    lists = [decoded(code) for code in owned.column("code").to_pylist()]
    _, at, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split(times[at] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return pa.table({
        "portion": owned.column("portion"), "owner": owned.column("owner"), "distinct": pa.array([len(s) for s in shared], pa.int64()),
        "shared": pa.array([np.packbits(s).tobytes() for s in shared], pa.binary()),
    })


def suspects_of(portion: pa.Table, answers: pa.Table) -> pa.Table:
    """The portion's rows, as bits of 64-bit words, whose fingerprint occurs more than once."""
    sent = np.frombuffer(portion.column("sent")[0].as_py(), np.uint32)
    answers = answers.sort_by("owner")
    shared = np.concatenate([
        np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
        for n, bits in zip(answers.column("distinct").to_pylist(), answers.column("shared").to_pylist(), strict=True)
    ])
    suspect = (shared | (np.bincount(sent) > 1))[sent]
    words = np.packbits(np.pad(suspect, (0, -len(suspect) % 64)), bitorder="little").view(np.int64)
    return pa.table({"portion": portion.column("portion"), "suspects": pa.array([words.tolist()], pa.list_(pa.int64()))})


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256), one row for each of ``docs``.

    Texts are equal when they are byte for byte after deleting ASCII white space; a null
    counts as empty. Of equal texts the one with the most characters stays, white space
    included, and of these the one with the smallest key, a null before any other. Of rows
    that repeat a key and text exactly one stays. An empty table has no rows in the result,
    and other columns of ``docs`` don't matter.
    """
    owners = 1 + docs.count() // PER_OWNER
    laid = stored(laid_out(docs, key, text, owners), "laid_out")
    portions = laid.where("sent IS NOT NULL")
    codes = portions.select("portion", F.posexplode("codes").alias("owner", "code"))
    answers = codes.groupBy("owner").applyInArrow(shared_fingerprints, "portion long, owner int, distinct long, shared binary")
    marks = portions.select("portion", "sent").groupBy("portion").cogroup(answers.groupBy("portion")).applyInArrow(suspects_of, "portion long, suspects array<long>")
    # Written, so that Spark knows the size of the bitmaps and need not shuffle texts to meet small ones.
    rows = laid.where("at IS NOT NULL").join(stored(marks, "suspects"), "portion")
    suspect = F.getbit(F.get("suspects", (F.col("at") / 64).cast("int")), (F.col("at") % 64).cast("int")) == 1

    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "key", "portion", "at")).alias("best")
    compared = rows.where(suspect).groupBy("digest", "bare").agg(F.count("*").alias("size"), best)
    one_text = F.when(F.count("*") == 1, F.first("size")).otherwise(F.raise_error(F.lit("different texts have one SHA-256 digest")).cast("long"))
    groups = stored(compared.groupBy("digest").agg(one_text.alias("size"), F.first("best").alias("best")), "groups")

    stays = (F.col("portion") == F.col("best.portion")) & (F.col("at") == F.col("best.at"))
    copies = with_group(rows.where(suspect).select("digest", "key", "portion", "at"), groups, "digest", "size")
    copies = copies.select("key", F.col("best.key").alias("keep_id"), "size", stays.alias("kept"), "digest")
    single = rows.where(~suspect).select("key", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("size"), F.lit(True).alias("kept"), "digest")
    return single.union(copies).select(
        F.col("key").alias(key), "keep_id", F.col("size").alias("group_size"), "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicated_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of all with its text."""
    return exact_duplicates(corpus_table(spark, tables_dir, "documents"))
