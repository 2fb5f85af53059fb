"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words, and so each of its documents an expected number
of copies: target over size of the source. The expected copies are summed along the
source's documents, shifted by one random offset per source, and a document is taken once
for every whole number that the running sum passes within it. Documents are laid out by
size, so every stretch of similar sizes is sampled at the same rate. Of a few random offsets,
each source uses the one that takes nearest its target of words, which brings most sources
within about one document of it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import WORD, corpus_table, ranked, unused_name

MOST_REPEATS = 3
CYCLED_WEIGHTS = (5, 2, 1)
#: Random offsets that each source chooses from.
OFFSETS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, most: float = MOST_REPEATS
) -> dict[str | None, float]:
    """Share ``total`` among the sources by weight, none above ``most`` times its size.

    What a capped source can't use is shared again among the others by weight, until none
    is above its cap. If all are capped, less than ``total`` is given out.
    """
    targets: dict[str | None, float] = {}
    free = dict(sizes)
    while free:
        left, weight = total - sum(targets.values()), sum(weights[s] for s in free)
        full = {s for s, n in free.items() if left * weights[s] / weight >= most * n}
        if not full:
            return targets | {s: left * weights[s] / weight for s in free}
        for s in full:
            targets[s] = float(most * free.pop(s))
    return targets


def mixed(docs: DataFrame, size: str, weights: Mapping[str | None, float] | None = None, source: str = "source",
          order: tuple[str, ...] = ("doc_id",), seed: int = 42) -> DataFrame:
    """``docs`` with a struct column ``mix``: source_size, target and copies to take.

    ``size`` names a column of non-negative integers. Without ``weights``, sources in code
    point order, null last, weigh 5, 2 and 1 by turns. The total is that of all sizes.
    Copies depend on the rows, ``order`` and ``seed`` alone, so reruns agree; rows equal in
    size and ``order`` are interchangeable. A null source is a source of its own. In a
    source whose sizes are all 0, no document is taken. An empty table stays empty.
    """
    spark = docs.sparkSession
    # One row per source. Sources carry hand-set weights, so there are few of them.
    totals = {r[0]: r[1] or 0 for r in docs.groupBy(source).agg(F.sum(size)).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = weights or {s: CYCLED_WEIGHTS[i % len(CYCLED_WEIGHTS)] for i, s in enumerate(names)}
    targets = capped_targets(totals, weights, sum(totals.values()))
    kind = docs.schema[source].dataType.simpleString()
    plan = spark.createDataFrame(
        [(s, totals[s], targets[s], targets[s] / max(1, totals[s])) for s in names],
        f"_for {kind}, source_size long, target double, _rate double",
    )
    place, mix, own, choice = (unused_name(docs, c) for c in ("_place", "mix", "_plan", "_choice"))
    plan = plan.select(F.struct("*").alias(own))  # one column, so that none of ``docs`` can clash
    laid = ranked(docs, [source], [size, *order], place)
    planned = laid.join(F.broadcast(plan), F.col(source).eqNullSafe(F.col(f"{own}._for")))

    def copies(nth: Column) -> Column:
        # Multiples of 2^-20 keep the sums exact for whole rates.
        offset = F.pmod(F.xxhash64(F.col(source), F.lit(seed), nth), F.lit(1 << 20)) / F.lit(float(1 << 20))
        passed = lambda n: F.floor(F.col(f"{own}._rate") * n + offset)
        return (passed(F.col(place) + 1) - passed(F.col(place))).cast("long")

    taken = planned.groupBy(source).agg(*(F.sum(F.col(size) * copies(F.lit(i))).alias(f"taken_{i}") for i in range(OFFSETS)))
    best = {r[0]: min(range(OFFSETS), key=lambda i: abs((r[1 + i] or 0) - targets[r[0]])) for r in taken.collect()}
    choices = spark.createDataFrame(list(best.items()), f"_of {kind}, _choice int").select(F.struct("*").alias(choice))
    return (
        planned.join(F.broadcast(choices), F.col(source).eqNullSafe(F.col(f"{choice}._of")))
        .withColumn(mix, F.struct(f"{own}.source_size", f"{own}.target", copies(F.col(f"{choice}._choice")).alias("copies")))
        .select(*docs.columns, mix)
    )


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, sources weighing 5, 2 and 1 by turns."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixed(docs, "size").select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("size") * F.col("mix.copies")).alias("taken")
    )
