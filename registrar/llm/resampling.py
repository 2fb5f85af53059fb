"""Drawing documents that look like a target text collection.

A document's weight says how much likelier its words and phrases are in the target than in
the documents. All runs of up to LONGEST words are counted in BUCKETS buckets by a checksum,
so the model is an array of fixed size, however large the corpus. Adding noise drawn from
the Gumbel distribution to each weight and taking the highest sums draws documents in
proportion to their likelihood, without replacement.

Only the scores near the cutoff are sorted to find it: a quantile sketch gives a bracket
around it, and exact counts of the scores outside show whether it holds the cutoff.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.llm.common import corpus_table, ranked, stored

BUCKETS = 10_000
#: Words in the longest run that is counted.
LONGEST = 3
#: Bytes of text whose words are worked on at once.
SLICE = 4_000_000
#: Part of the scores on either side of the cutoff that a first bracket holds.
MARGIN = 0.001

# ASCII letters and digits and all other characters make words; ASCII letters lose their case.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _shifts() -> list[np.ndarray]:
    """What 1, 2, 4 ... zero bytes after a text do to its CRC-32, as tables for each of its bytes."""
    rest = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        rest = (rest >> 1) ^ np.where(rest & 1, np.uint32(0xEDB88320), np.uint32(0))
    bytes_of = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [rest[bytes_of & 255] ^ (bytes_of >> 8)]
    while len(tables) < 32:
        tables.append(_shifted(tables[-1], tables[-1]))
    return tables


def _shifted(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


SHIFTS = _shifts()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts joined in pairs, from those of both and the second one's length."""
    crc = first.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        longer = np.flatnonzero(length >> bit & 1)
        crc[longer] = _shifted(SHIFTS[bit], crc[longer])
    return crc ^ second


def word_slices(texts: list[str | None]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Words, their text's place in ``texts``, and whether each is new, in slices of about
    SLICE bytes. A text cut between slices repeats its latest words, which aren't new then."""
    words, runs, size = [], [], 0

    def taken() -> tuple[list[bytes], np.ndarray, np.ndarray]:
        of, old, new = np.array(runs, np.int64).reshape(-1, 3).T
        return words, np.repeat(of, old + new), np.repeat(np.tile([False, True], len(runs)), np.column_stack([old, new]).ravel())

    for at, text in enumerate(texts):
        body, start, latest = (text or "").encode().translate(_WORD_BYTES), 0, []
        while start < len(body):
            end = body.find(b" ", start + SLICE - size)
            end = len(body) if end < 0 else end
            new = body[start:end].split()
            words += latest + new
            runs.append((at, len(latest), len(new)))
            latest, size, start = (latest + new)[1 - LONGEST :], size + end - start, end
            if size >= SLICE:
                yield taken()
                words, runs, size = [], [], 0
    yield taken()


def features(words: list[bytes], of: np.ndarray, new: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one word, two words and so on: the text and the bucket of each run that
    ends in a new word."""
    crc = np.fromiter(map(crc32, words), np.uint32, len(words))
    length = np.fromiter(map(len, words), np.int64, len(words))
    spaced = joined_crc(np.full(len(words), crc32(b" "), np.uint32), crc, length)
    for more in range(LONGEST):
        if more:
            crc = joined_crc(crc[:-1], spaced[more:], length[more:] + 1)
        whole = new[more:] & (of[: len(of) - more] == of[more:])
        yield of[more:][whole], crc[whole] % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words of the only column fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in word_slices(batch.column(0).to_pylist()):
                for _, buckets in features(*part):
                    n += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(n)], ["bucket", "n"])

    # At most one row per bucket.
    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(BUCKETS, np.int64)
    n[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return n


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the target, with one
    added to each count, rounded down."""
    here, there = documents.astype(float), target.astype(float)
    return np.floor(1000 * np.log((there + 1) * (here.sum() + BUCKETS) / ((here + 1) * (there.sum() + BUCKETS)))).astype(np.int64)


def weighed(docs: DataFrame, key: str, text: str, gains: np.ndarray) -> DataFrame:
    """(key, n_words, n_features, weight) for each row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sums = np.zeros((LONGEST, batch.num_rows), np.int64), np.zeros(batch.num_rows, np.int64)
            for part in word_slices(batch.column(1).to_pylist()):
                for longer, (of, buckets) in enumerate(features(*part)):
                    n[longer] += np.bincount(of, minlength=batch.num_rows)
                    # Doubles hold these sums exactly.
                    sums += np.bincount(of, gains[buckets], batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n[0]), pa.array(n.sum(axis=0)), pa.array(sums)], out.names)

    out = T.StructType().add("key", docs.schema[key].dataType).add("n_words", "long").add("n_features", "long").add("weight", "long")
    return docs.select(F.col(key), F.col(text)).mapInArrow(weigh, out)


def cutoff_bracket(scores: DataFrame, rows: int, take: int) -> tuple[int, int, int]:
    """(low, high, above): the ``take``-th highest of ``rows`` scores lies from low to high,
    and ``above`` scores are higher than high. ``take`` is from 1 to ``rows``."""
    margin = MARGIN
    while True:
        shares = [max(0.0, 1 - take / rows - margin), min(1.0, 1 - take / rows + margin)]
        low, high = scores.agg(F.percentile_approx("score", shares, round(10 / MARGIN))).first()[0]
        above, reaching = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < take <= reaching:
            return low, high, above
        margin *= 4


def resampled(docs: DataFrame, target: DataFrame, percent: int = 5, shortest: int = 20, seed: int = 42, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_features, weight, score, rank), one row for each of ``docs``.

    Of the documents with at least ``shortest`` words, ``percent`` in a hundred, rounded down,
    are drawn: those with the highest scores, of equal scores those with smaller keys. They
    have ranks from 1, the others a null. ``target`` is any table with the column ``text``.
    A null text counts as empty and has no features and weight 0; a null key goes before others
    and shares one draw of noise. Repeated rows have equal scores and ranks of their own. If
    ``docs`` is empty, so is the result; with an empty target all its buckets count as equal.
    """
    here, there = bucket_counts(docs.select(text)), bucket_counts(target.select(text))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 4294967296)))
    scored = stored(weighed(docs, key, text, bucket_gains(here, there)).withColumn("score", score), "scored")
    scored = scored.withColumn("behind", -F.col("score"))
    long_enough = F.col("n_words") >= shortest
    rows = scored.where(long_enough).count()
    take = rows * percent // 100
    if take:
        low, high, above = cutoff_bracket(scored.where(long_enough), rows, take)
        first = ranked(scored.where(long_enough & (F.col("score") > high)), [], ["behind", "key"], "rank")
        near = ranked(scored.where(long_enough & F.col("score").between(low, high)), [], ["behind", "key"], "rank").withColumn("rank", F.col("rank") + above)
        others = scored.where(~long_enough | (F.col("score") < low)).withColumn("rank", F.lit(None).cast("long"))
        result = first.unionByName(near).unionByName(others)
    else:
        result = scored.withColumn("rank", F.lit(None).cast("long"))
    drawn = F.when(F.col("rank") < take, F.col("rank") + 1)
    return result.select(F.col("key").alias(key), "n_features", "weight", "score", drawn.alias("rank"))


def resampled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the 5% drawn in proportion to it."""
    return resampled(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
