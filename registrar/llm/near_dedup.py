"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

A document's fingerprint has 64 bits, each the majority vote of its word shingles' hashes.
Two fingerprints are linked when they differ in at most ``distance`` bits. To find the
links, the bits are grouped into parts and each part gets a threshold; when the thresholds
plus one add up to ``distance`` + 1, a linked pair is within the threshold on some part.
Bits that vary together share a part, since splitting them would give two weak parts, and
a dynamic programme picks the number of parts and their unequal thresholds from the pairs
that every part would bring together, counted over all fingerprints.

Fingerprints that agree on a part but for at most its threshold of bits meet in a bucket.
There every pair is verified, but only enough links to connect the bucket are returned, so
a group of any size yields fewer links than members.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import corpus_table, stored
from registrar.operators.graph import connected_components

BITS = 64
PART_COUNTS = (2, 3, 4)
#: A row sent to a bucket costs about as much as this many comparisons within one.
COMPARISONS_PER_ROW = 200
#: Buckets with more fingerprints are divided by further bits.
CROWD = 20_000


def simhash(text: str, shingle: int = 3, seed: int = 42) -> int:
    """Unsigned 64-bit fingerprint: a bit is set if over half the shingles' XXH64 set it.

    ASCII letters are lower-cased and words split at ASCII white space. Fewer words than a
    shingle make one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    hashed = xxhash.xxh64_intdigest
    votes = [hashed(joined[a : b - 1], seed) for a, b in zip(starts, ends[shingle - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(votes, "<u8").view(np.uint8)).reshape(-1, BITS)
    return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(votes)).view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """(key, fp): the fingerprint of each text as a signed long; a null text counts as empty."""
    whole = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t, shingle, seed) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [key, "fp"])

    return whole.mapInArrow(vote, docs.select(F.col(key)).schema.add("fp", "long"))


def _as_bits(fps: np.ndarray) -> np.ndarray:
    return np.unpackbits(fps.astype("<i8").view(np.uint8), bitorder="little").reshape(-1, BITS)


def bit_correlations(distinct: DataFrame) -> np.ndarray:
    """How strongly each two bits vary together over all fingerprints, 0 to 1."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            rows = np.pad(_as_bits(batch.column(0).to_numpy()), ((0, 0), (0, 1)), constant_values=1).astype(float)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "n"])

    cells = distinct.select("fp").mapInArrow(add, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()
    both = np.zeros((BITS + 1) ** 2)
    for cell, n in cells:
        both[cell] = n
    both = both.reshape(BITS + 1, BITS + 1) / max(1.0, both[-1] if len(cells) else 1.0)
    mean = both[-1, :BITS]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    return np.abs(both[:BITS, :BITS] - np.outer(mean, mean)) / np.outer(spread, spread)


def grouped_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """The bits in ``parts`` groups of nearly equal size, each grown by the bit that varies most with it."""
    left, groups = set(range(BITS)), []
    for i in range(parts, 0, -1):
        group = [min(left, key=lambda b: (-correlation[b, sorted(left)].sum(), b))]
        left.remove(group[0])
        for _ in range(round((len(left) + 1) / i) - 1):
            best = min(left, key=lambda b: (-correlation[b, group].sum(), b))
            left.remove(best)
            group.append(best)
        groups.append(sorted(group))
    return groups


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def mask_of(bits: Sequence[int]) -> int:
    return signed(sum(1 << b for b in bits))


def masked(masks: Sequence[int]) -> Column:
    """A row for each mask: its place and the bits of ``fp`` under it."""
    return F.posexplode(F.transform(F.array(*map(F.lit, masks)), lambda m: F.col("fp").bitwiseAND(m)))


def allot(parts: Sequence[Sequence[int]], pairs: Sequence[float], total: int, distance: int) -> tuple[float, list[int]]:
    """Least cost and each part's threshold (-1: unused), the thresholds plus one adding up to ``distance`` + 1.

    ``pairs`` has, per part, the pairs of fingerprints equal on it, of ``total``."""

    def cost(i: int, threshold: int) -> float:
        if threshold < 0:
            return 0.0
        buckets = comb(len(parts[i]), threshold)
        return buckets * (COMPARISONS_PER_ROW * max(1, total) + pairs[i] * 2**threshold)

    best = {0: (0.0, [])}
    for i in range(len(parts)):
        options = [(spent + t + 1, c + cost(i, t), [*chosen, t]) for spent, (c, chosen) in best.items() for t in range(-1, distance + 1 - spent)]
        best = {}
        for spent, c, chosen in options:
            best[spent] = min(best.get(spent, (c, chosen)), (c, chosen))
    return best[distance + 1]


def bucket_masks(distinct: DataFrame, distance: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``distance`` agree on all bits of one of them."""
    correlation = bit_correlations(distinct)
    layouts = [grouped_bits(correlation, n) for n in PART_COUNTS]
    masks = [mask_of(p) for parts in layouts for p in parts]
    equal = (
        distinct.select(masked(masks).alias("part", "value"))
        .groupBy("part", "value").agg(F.count("*").alias("n"))
        .groupBy("part").agg(F.sum(F.col("n") * (F.col("n") - 1.0) / 2).alias("pairs"), F.sum("n").alias("n"))
    )
    met = {r.part: r for r in equal.collect()}
    pairs = iter([met[i].pairs if met else 0.0 for i in range(len(masks))])
    total = met[0].n if met else 0
    plans = [(*allot(parts, [next(pairs) for _ in parts], total, distance), parts) for parts in layouts]
    _, thresholds, parts = min(plans, key=lambda p: p[0])
    return [
        mask_of(sorted(set(bits) - set(free)))
        for bits, t in zip(parts, thresholds, strict=True) if t >= 0
        for free in combinations(bits, t)
    ]


def connect(fps: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links from the first of each group to its others; a group is what pairs within ``distance`` connect.

    Each fingerprint is compared with those not yet reached, which shrink as groups are found."""
    left = fps
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= distance
            if near.any():
                found, left = left[near], left[~near]
                yield from ((first, x) for x in found)
                reached.extend(found)


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """(a, b): links between distinct fingerprints ``fp`` that connect exactly what verified pairs do."""
    masks = bucket_masks(distinct, distance)
    rows = distinct.select("fp", masked(masks).alias("mask", "value"))
    crowded = stored(rows.groupBy("mask", "value").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).drop("n"), "crowded_buckets")
    if not crowded.isEmpty():
        # Members agree on the mask, so linked ones also agree on one of distance + 1 shares of the other bits.
        finer = []
        for m in masks:
            free = [b for b in range(BITS) if not m >> b & 1]
            finer.append(F.array(*(F.lit(signed((m | mask_of(free[i :: distance + 1])) % (1 << BITS))) for i in range(distance + 1))))
        shares = F.posexplode(F.element_at(F.array(*finer), F.col("mask") + 1)).alias("share", "finer")
        dense = rows.join(crowded, ["mask", "value"], "left_semi").select("fp", "mask", shares)
        dense = dense.select("fp", (F.lit(len(masks)) + F.col("mask") * (distance + 1) + F.col("share")).alias("mask"), F.col("fp").bitwiseAND(F.col("finer")).alias("value"))
        rows = rows.join(crowded, ["mask", "value"], "left_anti").select("fp", "mask", "value").union(dense)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((0, 3), np.int64)
        for batch in batches:
            new = np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            table = np.concatenate([rest, new])
            cuts = np.flatnonzero((np.diff(table[:, :2], axis=0) != 0).any(axis=1)) + 1
            last = cuts[-1] if len(cuts) else 0
            yield linked(table[:last], cuts[:-1])
            rest = table[last:]
        yield linked(rest, np.empty(0, int))

    def linked(table: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        starts, ends = np.r_[0, cuts], np.r_[cuts, len(table)]
        several = ends - starts > 1
        found = [x for a, b in zip(starts[several], ends[several]) for x in connect(table[a:b, 2], distance)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    buckets = rows.select("mask", "value", "fp").repartition("mask", "value").sortWithinPartitions("mask", "value", "fp")
    return buckets.mapInArrow(verify, "a long, b long")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """(key, fp, component): each document's fingerprint and the smallest key it is linked to, through others too.

    Texts without words share fingerprint 0 and are linked like any other. Equal texts and
    repeated rows fall into one group. A null key is used only where a group has no other.
    """
    marked = stored(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min(key).alias("first")), "distinct_fingerprints")
    groups = connected_components(links(distinct, distance)).withColumnRenamed("node", "fp")
    first = groups.join(distinct, "fp").groupBy("component").agg(F.min("first").alias("lowest"))
    named = groups.join(first, "component").select("fp", "lowest")
    names = distinct.join(named, "fp", "left").select("fp", F.coalesce("lowest", "first").alias("component"))
    return marked.join(names, "fp").select(key, "fp", "component")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest ``key``, nulls last.

    Of rows that also share the key and the text, one stays."""
    row = "_row_to_keep"
    told = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    keyed = docs.withColumn(row, told)
    groups = near_duplicate_groups(keyed.select(row, text), row, text, shingle, distance)
    kept = groups.where(F.col(row) == F.col("component")).select(row).distinct()
    return keyed.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)


def near_duplicate_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(corpus_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
