"""Finding fixed phrases by partitioned frequent-set mining.

A phrase found SUPPORT times in all texts of a language is found at least SUPPORT / SHARDS
times in one of SHARDS parts of them. So each part is mined completely at that lower
support, by hashes of word runs, and only what is frequent in some part is then counted
exactly in all texts. What is frequent somewhere is known to every task as a table of
SLOTS bits, whose size does not grow: a chance match costs a count and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.llm.common import corpus_table, stored
from registrar.llm.golomb import decoded, encoded

LONGEST = 4
SHARDS = 10
#: Bits of a hash, and of its place in the table of phrases that are frequent somewhere.
HASH_BITS, SLOT_BITS = 48, 27
#: Bytes of text mined at once, and hashes that one task merges.
PORTION_BYTES, MERGED_HASHES = 4_000_000, 4_000_000

# A byte that UTF-8 never uses stands for the end of a piece. Only spaces and tabs part words.
_END = b"\xff"
_BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", _END * 10)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """(language, words) of about PORTION_BYTES of text, with _END between pieces. Long texts
    are cut where a piece ends."""
    waiting, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            body, start = (text or "").encode().lower().translate(_BREAKS), 0
            while start < len(body):
                end = body.find(_END, start + PORTION_BYTES)
                end = len(body) if end < 0 else end
                waiting.setdefault(lang, []).append(body[start:end])
                size, start = size + end - start, end
                if size >= PORTION_BYTES:
                    yield from _split(waiting)
                    waiting, size = {}, 0
    yield from _split(waiting)


def _split(waiting: dict[str, list[bytes]]) -> Iterator[tuple[str, list[bytes]]]:
    for lang, bodies in waiting.items():
        yield lang, _END.join(bodies).replace(_END, b" " + _END + b" ").split()


class Runs:
    """The words of a portion as numbers, and hashes of the runs that start at each of them."""

    def __init__(self, lang: str, words: list[bytes]):
        distinct = {w: i for i, w in enumerate({_END, *words})}
        self.ids = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
        self.inside = self.ids != distinct[_END]
        self.kinds = len(distinct)
        self._words = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)[self.ids]
        self._lang = np.uint64(xxhash.xxh64_intdigest(lang))

    def hashes(self) -> Iterator[np.ndarray]:
        """For runs of one word, of two and so on, a hash for each place where one fits."""
        found = np.full(len(self.ids), self._lang)
        for more in range(min(LONGEST, len(self.ids))):
            found = (found[: len(self.ids) - more] + self._words[more:]) * _SPREAD
            yield found >> np.uint64(64 - HASH_BITS)


def frequent_somewhere(docs: DataFrame, support: int) -> np.ndarray:
    """A table of 2**SLOT_BITS bits in which every phrase has its bit set that is frequent,
    in proportion, in at least one shard of ``docs(lang, text)``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = 1 + size // (SHARDS * MERGED_HASHES)  # a text has fewer runs than bytes
    bounds = np.array([-(-(i << HASH_BITS) // owners) for i in range(owners)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        for lang, words in portions(batches):
            runs, whole, found = Runs(lang, words), None, []
            for more, hashes in enumerate(runs.hashes()):
                whole = runs.inside if whole is None else whole[:-1] & runs.inside[more:]
                found.append(hashes[whole])
            if found:
                hashes, times = np.unique(np.concatenate(found), return_counts=True)
                cuts = [*np.searchsorted(hashes, bounds), len(hashes)]
                parts = [(o, a, z) for o, (a, z) in enumerate(zip(cuts, cuts[1:])) if a < z]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard % SHARDS] * len(parts), pa.int32()), pa.array([o for o, _, _ in parts], pa.int32()),
                    pa.array([encoded(hashes[a:z]) for _, a, z in parts], pa.binary()),
                    pa.array([zstandard.compress(np.minimum(times[a:z], 255).astype(np.uint8).tobytes(), 1) for _, a, z in parts], pa.binary()),
                ], ["shard", "owner", "hashes", "times"])
            shard += 1

    def mine(part: pa.Table) -> pa.Table:
        hashes = np.concatenate([decoded(b) for b in part.column("hashes").to_pylist()])
        times = np.concatenate([np.frombuffer(zstandard.decompress(b), np.uint8) for b in part.column("times").to_pylist()])
        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
        often = np.add.reduceat(times[order], starts, dtype=np.int64) * SHARDS >= support
        slots = np.unique(hashes[starts][often] >> np.uint64(HASH_BITS - SLOT_BITS))
        return pa.table({"owner": part.column("owner")[:1], "slots": pa.array([encoded(slots)], pa.binary())})

    def unite(owned: pa.Table) -> pa.Table:
        slots = np.unique(np.concatenate([decoded(b) for b in owned.column("slots").to_pylist()]))
        return pa.table({"slots": pa.array([encoded(slots)], pa.binary())})

    sent = docs.mapInArrow(send, "shard int, owner int, hashes binary, times binary")
    local = sent.groupBy("shard", "owner").applyInArrow(mine, "owner int, slots binary")
    # A slot is named by one owner, or two neighbours, so this is bounded by the table's size.
    table = np.zeros(1 << SLOT_BITS, bool)
    for code in local.groupBy("owner").applyInArrow(unite, "slots binary").toArrow().column("slots").to_pylist():
        table[decoded(code).astype(np.int64)] = True
    return np.packbits(table)


def phrase_counts(docs: DataFrame, support: int) -> DataFrame:
    """(lang, phrase, n): every word and phrase of up to LONGEST words found at least
    ``support`` times in a language, and with a null phrase the number of its words."""
    table = docs.sparkSession.sparkContext.broadcast(frequent_somewhere(docs, support))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in portions(batches):
            runs = Runs(lang, words)
            phrases, n = [None], [int(runs.inside.sum())]
            names, known = None, runs.inside
            for more, hashes in enumerate(runs.hashes()):
                if more:
                    # A phrase is as frequent as all its parts.
                    known = known[:-1] & known[1:]
                slot = hashes >> np.uint64(HASH_BITS - SLOT_BITS)
                known = known & (table.value[slot >> np.uint64(3)] >> (np.uint64(7) - (slot & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(known)
                pairs = runs.ids[at + more] if names is None else names[at] * runs.kinds + runs.ids[at + more]
                _, first, same, times = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                names = np.zeros(len(hashes), np.int64)
                names[at] = same
                phrases += [b" ".join(words[i : i + more + 1]).decode() for i in at[first].tolist()]
                n += times.tolist()
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(phrases, pa.string()), pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    found = docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return found.where(F.col("phrase").isNull() | (F.col("n") >= support))


def exact(count: Column) -> Column:
    return count.cast("decimal(20,0)")


def collocations(docs: DataFrame, support: int = 30, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's best phrases of two to LONGEST words.

    ASCII letters lose their case, and phrases end at ``.,;:!?`` and line breaks. ``a`` is how
    often a phrase is found, overlaps included. Cut in two after some word, its parts are found
    ``l`` and ``r`` times; the cut that scores lowest by 2,000,000 * a / (l + r), rounded down,
    counts, the earliest of equal ones. ``n`` is the number of words in the language. A phrase
    gives way to a longer one around it that is found at least 80% as often. Equal scores rank by
    ``a``, then by phrase. A null language is ``und``, a null text empty; empty tables give no rows.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = stored(phrase_counts(docs, support), "phrase_counts")
    known = counts.where("phrase IS NOT NULL")
    phrases = known.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"), F.size(F.split("phrase", " ")).alias("size")).where("size > 1")

    run = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    part = lambda name, n: known.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "cut", run(F.lit(1), F.col("cut")).alias("left"), run(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.call_function("div", exact(F.col("a")) * 2_000_000, exact(F.col("l")) + exact(F.col("r")))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    around = inner.groupBy("lang", run(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(exact(F.col("longer")) * 100 < exact(F.col("a")) * 80, F.lit(True)))

    # The best of 64 parts of a language first, so that no task sorts all its phrases.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for groups in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase IS NULL").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest fixed phrases of each language in the documents."""
    return collocations(corpus_table(spark, tables_dir, "documents"))
