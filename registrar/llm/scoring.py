"""Scoring texts with a byte model by context-tree weighting.

A text is a sequence of lower-case words, a space between them and an end. Each byte is
eight binary decisions, and each decision keeps a Krichevsky-Trofimov estimate for every
context of up to ``DEPTH`` bytes before it. The tree's weights, found from the leaves up,
mix the estimates of all depths, so a context counts as far as it tells more than a shorter one.

The tree has every context of the training texts and stays distributed:

1. Texts are read in portions. A portion sends its distinct byte sequences, sorted and
   compressed, to the branches of the tree that they belong to, and its distinct words along.
2. A branch adds up the training counts of all portions, weighs its contexts, and returns
   to each portion the score of each of its sequences.
3. A portion adds up the scores of its texts.

Only the contexts of no or one byte are known to all tasks: two tables of fixed size. Their
weights count contexts of two bytes as leaves.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.common import corpus_table

DEPTH = 7
#: A portion of texts, and what a branch of the tree gets of all texts. A context of two
#: bytes is never split, so the branch of a very common one is larger.
BYTES_AT_ONCE = 8_000_000
#: Bytes whose scores a portion looks up at once.
GRAMS_AT_ONCE = 500_000
END = b"\n"
#: Counts below this have their logarithms looked up.
TABLED = 4096

SENT = "portion long, branch int, grams binary, times binary, words binary, word_times binary, texts binary"
RETURNED = "portion long, branch int, scores binary, word_counts binary, tokens long, kinds long, texts binary"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def unpacked(body: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(body), kind)


def byte_grams(texts: list[bytes], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of each text and its end: the ``depth`` bytes before it, the latest
    highest, and itself lowest, in one number; and the text's place in ``texts``.
    Before a text, all bytes are zero."""
    joined = np.frombuffer(b"".join(bytes(depth) + t + END for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    size = max(0, len(joined) - depth)
    grams = np.zeros(size, np.uint64)
    for back in [*range(1, depth + 1), 0]:
        grams <<= np.uint64(8)
        grams |= joined[depth - back :][:size]
    real = np.ones(size, bool)
    ends = np.cumsum(sizes + depth)[:-1] - depth
    for i in range(depth):
        real[ends + i] = False
    return grams[real], np.repeat(np.arange(len(texts), dtype=np.int32), sizes)


def shorter(grams: np.ndarray) -> np.ndarray:
    """Each gram without the earliest byte of its context."""
    return (grams >> np.uint64(16) << np.uint64(8)) | (grams & np.uint64(255))


def in_portions(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about BYTES_AT_ONCE of the column ``text``, or one longer text."""
    for batch in batches:
        sizes = np.cumsum([0, *(len(t or "") for t in batch.column(text).to_pylist())])
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, sizes[start] + BYTES_AT_ONCE, "right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument up by eight."""
    up = x + 8
    series = (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up**3)
    return series - sum(np.log(x + i) for i in range(8))


def one_sided(n: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of n equal bits. Half of it is the
    Krichevsky-Trofimov estimate, and a quarter each goes to sources that only ever give
    zeros or ones, as most contexts leave no choice for most bits."""
    kt = log_gamma(n + 0.5) - log_gamma(n + 1.0) - np.log(np.pi) / 2
    return np.where(n == 0, 0.0, np.log(np.exp(kt) / 2 + 0.25))


def surprise(n: np.ndarray) -> np.ndarray:
    """The probability that another bit follows n equal ones."""
    kt = log_gamma(n + 0.5) - log_gamma(n + 1.0) - np.log(np.pi) / 2
    return np.where(n == 0, 0.5, np.exp(kt - one_sided(n)) / (4 * (n + 1.0)))


FUNCTIONS = {"half": lambda n: log_gamma(n + 0.5), "whole": lambda n: log_gamma(n + 1.0), "one_sided": one_sided, "surprise": surprise}
TABLES = {name: f(np.arange(TABLED)) for name, f in FUNCTIONS.items()}


def looked_up(name: str, n: np.ndarray) -> np.ndarray:
    found = TABLES[name][np.minimum(n, TABLED - 1)]
    large = np.flatnonzero(n >= TABLED)
    found[large] = FUNCTIONS[name](n[large])
    return found


def block_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of so many zeros and ones."""
    result = looked_up("one_sided", zeros + ones)
    both = np.flatnonzero((zeros > 0) & (ones > 0))
    z, o = zeros[both], ones[both]
    result[both] = looked_up("half", z) + looked_up("half", o) - looked_up("whole", z + o) - np.log(2 * np.pi)
    return result


def chance_of_one(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The probability that a one follows so many zeros and ones."""
    rare = looked_up("surprise", zeros + ones)
    return np.where((zeros > 0) & (ones > 0), (ones + 0.5) / (zeros + ones + 1.0), np.where(ones > 0, 1 - rare, rare))


class Level:
    """The distinct grams of one context length, sorted, with their training counts."""

    def __init__(self, grams: np.ndarray, n: np.ndarray):
        self.grams, self.n = grams, n

    def above(self) -> Level:
        """The level of contexts with one byte less; ``up`` tells where each gram goes."""
        grams, self.up = np.unique(shorter(self.grams), return_inverse=True)
        return Level(grams, np.bincount(self.up, self.n, len(grams)).astype(np.int64))

    def decide(self, bit: int, longer: Level | None) -> None:
        """Weigh this level's nodes, a context with the first bits of the next byte each,
        against those of the ``longer`` contexts, which are weighed already."""
        nodes = self.grams >> np.uint64(8 - bit)
        new = np.r_[True, nodes[1:] != nodes[:-1]]
        self.starts, self.at = np.flatnonzero(new), np.cumsum(new) - 1
        self.count = np.add.reduceat(self.n, self.starts)
        ones = np.add.reduceat(self.n * (self.grams >> np.uint64(7 - bit) & np.uint64(1)).astype(np.int64), self.starts)
        self.one = chance_of_one(self.count - ones, ones)
        self.total = block_log(self.count - ones, ones)
        self.weight = np.ones(len(self.starts))
        if longer:
            longer.parent = self.at[longer.up[longer.starts]]
            own = self.total
            self.total = np.logaddexp(own, np.bincount(longer.parent, longer.total, len(own))) - np.log(2)
            self.weight = np.exp(own - np.log(2) - self.total)


def top_of_tree(grams: np.ndarray, n: np.ndarray) -> np.ndarray:
    """[context length 0 or 1][chance of a one, weight, count][context byte][node], from the
    training counts of all grams with two bytes of context. A node is the first bits of
    the next byte after a leading one."""
    top = np.zeros((2, 3, 256, 256))
    top[:, 0], top[:, 1] = 0.5, 1
    if len(grams):
        two = Level(grams, n)
        one = two.above()
        none = one.above()
        for bit in range(8):
            two.decide(bit, None)
            one.decide(bit, two)
            none.decide(bit, one)
            for length, level in enumerate((none, one)):
                first = level.grams[level.starts].astype(np.int64)
                top[length, :, first >> 8, 1 << bit | (first & 255) >> 8 - bit] = np.column_stack([level.one, level.weight, level.count])
    return top


def gram_scores(grams: np.ndarray, n: np.ndarray, top: np.ndarray) -> np.ndarray:
    """log10 of the probability of each gram's last byte after the others.

    ``grams`` are sorted, with all those of the training texts that share their two latest
    bytes of context. A context without training bytes has no say."""
    levels = [Level(grams, n)]
    while len(levels) < DEPTH - 1:
        levels.append(levels[-1].above())
    result = np.zeros(len(grams))
    for bit in range(8):
        longer = None
        for level in levels:
            level.decide(bit, longer)
            longer = level
        first = longer.grams[longer.starts].astype(np.int64)
        node = 1 << bit | (first & 255) >> 8 - bit
        none, one = top[0, :, 0, node].T, top[1, :, first >> 16, node].T
        # What shorter contexts have said so far, and the weight left for longer ones.
        said, left = np.zeros(len(first)), np.ones(len(first))
        for (chance, weight, _), known in ((none, one[2] > 0), (one, longer.count > 0)):
            said, left = said + left * np.where(known, weight, 1) * chance, left * np.where(known, 1 - weight, 0)
        for level, below in zip(levels[:0:-1], levels[-2::-1], strict=True):
            known, up = below.count > 0, below.parent
            said = said[up] + left[up] * np.where(known, level.weight[up], 1) * level.one[up]
            left = left[up] * np.where(known, 1 - level.weight[up], 0)
        chance = (said + left * levels[0].one)[levels[0].at]
        result += np.log10(np.where(grams >> np.uint64(7 - bit) & np.uint64(1), chance, 1 - chance))
    return result


def short_gram_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The grams with two bytes of context in ``docs(text, trains)``, 2**24 at most, with
    their counts in training texts and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_portions(batches, 0):
            grams, of = byte_grams([b" ".join(words_of(t)) for t in part.column(0).to_pylist()], 2)
            grams = grams.astype(np.int64)
            every = np.bincount(grams)
            n = np.bincount(grams[np.array(part.column(1).to_pylist())[of]], minlength=len(every))
            found = np.flatnonzero(every)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, n[found], every[found])], ["gram", "n", "everywhere"])

    found = docs.mapInArrow(count, "gram long, n long, everywhere long").groupBy("gram").agg(F.sum("n").alias("n"), F.sum("everywhere").alias("everywhere")).orderBy("gram").toArrow()
    gram, n, everywhere = (found.column(c).to_numpy() for c in ("gram", "n", "everywhere"))
    return gram.astype(np.uint64), n, everywhere


def branch_starts(grams: np.ndarray, n: np.ndarray, branches: int) -> np.ndarray:
    """The first gram of each branch but the first: branches hold whole contexts of two
    bytes, neighbours together, and about equally many bytes of text."""
    place = (np.cumsum(n) - n) * branches // max(1, n.sum())
    contexts = grams >> np.uint64(8)
    whole = np.r_[True, contexts[1:] != contexts[:-1]][: len(grams)]
    at = np.searchsorted(place[whole], np.arange(1, branches))
    return np.r_[contexts[whole], np.uint64(0xFFFF)][at] << np.uint64(48)


def words_by_branch(words: set[bytes], branches: int) -> list[list[bytes]]:
    dealt = [[] for _ in range(branches)]
    for word in sorted(words):
        dealt[crc32(word) % branches].append(word)
    return dealt


def scored(docs: DataFrame, key: str, text: str, trains: str) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    The boolean ``trains`` marks the rows to learn from; a null counts as false. ``score`` is
    the tree's log10 probability of the text and ``base_score`` that of single words with
    one added to each count. A null or empty text is an end alone. Without training rows,
    every bit has probability one half. Repeated rows and null keys keep their own rows.
    A recomputed task must meet its rows in the same order, as it does on a written table.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"), F.coalesce(F.col(trains), F.lit(False)).alias("_trains"))
    short, n, everywhere = short_gram_counts(docs.select("_text", "_trains"))
    branches = 1 + int(everywhere.sum()) // BYTES_AT_ONCE
    top, starts = spark.sparkContext.broadcast(top_of_tree(short, n)), branch_starts(short, everywhere, branches)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        portion = TaskContext.get().partitionId() << 32
        for part in in_portions(batches, 1):
            words, learnt = [words_of(t) for t in part.column(1).to_pylist()], part.column(2).to_pylist()
            grams, of = byte_grams([b" ".join(w) for w in words])
            seen, n = np.unique(grams[np.array(learnt)[of]], return_counts=True)
            grams, _ = np.unique(grams, return_counts=True)  # with counts it sorts, which is faster here
            times = np.zeros(len(grams), np.uint32)
            times[np.searchsorted(grams, seen)] = n
            word_times = Counter()
            for here, learn in zip(words, learnt, strict=True):
                if learn:
                    word_times.update([*here, END])
            dealt = words_by_branch({END}.union(*words), branches)
            cuts = [0, *np.searchsorted(grams, starts), len(grams)]
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(part)
            rows = [
                (portion, b, packed(np.diff(grams[a:z], prepend=np.uint64(0))), packed(times[a:z]), zstandard.compress(b" ".join(dealt[b])),
                 packed(np.array([word_times[w] for w in dealt[b]], np.uint32)), sink.getvalue().to_pybytes() if b == portion % branches else None)
                for b, (a, z) in enumerate(zip(cuts, cuts[1:]))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int32(), *[pa.binary()] * 5])], [f.split()[0] for f in SENT.split(", ")])
            portion += 1

    def weigh(branch: pa.Table) -> pa.Table:
        """Scores and word counts for each portion, in the order in which it sent them."""
        grams = [np.cumsum(unpacked(b, np.uint64), dtype=np.uint64) for b in branch.column("grams").to_pylist()]
        ends = np.cumsum([len(g) for g in grams])[:-1]
        grams = np.concatenate(grams)
        every, where = np.unique(grams, return_inverse=True)
        del grams
        n = np.bincount(where, np.concatenate([unpacked(b, np.uint32) for b in branch.column("times").to_pylist()]), len(every)).astype(np.int64)
        scores = gram_scores(every, n, top.value).astype(np.float16) if len(every) else np.zeros(0, np.float16)
        words = [[w for w in zstandard.decompress(b).split(b" ") if w] for b in branch.column("words").to_pylist()]
        counts = Counter()
        for here, times in zip(words, branch.column("word_times").to_pylist(), strict=True):
            for word, more in zip(here, unpacked(times, np.uint32).tolist(), strict=True):
                counts[word] += more
        rows = len(words)
        return pa.table({
            "portion": branch.column("portion"), "branch": branch.column("branch"),
            "scores": pa.array([packed(s) for s in np.split(scores[where], ends)], pa.binary()),
            "word_counts": pa.array([packed(np.array([counts[w] for w in here], np.int64)) for here in words], pa.binary()),
            "tokens": pa.array([sum(counts.values())] * rows, pa.int64()),
            "kinds": pa.array([sum(c > 0 for c in counts.values())] * rows, pa.int64()),
            "texts": branch.column("texts"),
        })

    out = docs.select(F.col(key)).schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double")):
        out = out.add(name, kind)

    def add_up(portion: pa.Table) -> pa.Table:
        portion = portion.sort_by("branch")
        part = pa.ipc.open_stream(next(t for t in portion.column("texts").to_pylist() if t is not None)).read_all()
        words = [words_of(t) for t in part.column(1).to_pylist()]
        grams, of = byte_grams([b" ".join(w) for w in words])
        scores = np.concatenate([unpacked(s, np.float16) for s in portion.column("scores").to_pylist()])
        distinct = np.sort(grams)
        distinct = distinct[np.r_[True, distinct[1:] != distinct[:-1]]]
        sums = np.zeros(len(words))
        # Finding each gram's score sorts the grams again, so a slice of them at a time.
        for start in range(0, len(grams), GRAMS_AT_ONCE):
            part_of = slice(start, start + GRAMS_AT_ONCE)
            here, at = np.unique(grams[part_of], return_inverse=True)
            sums += np.bincount(of[part_of], scores[np.searchsorted(distinct, here)][at], len(words))
        counts = {}
        for here, n in zip(words_by_branch({END}.union(*words), branches), portion.column("word_counts").to_pylist(), strict=True):
            counts.update(zip(here, unpacked(n, np.int64).tolist(), strict=True))
        tokens, kinds = (sum(portion.column(c).to_pylist()) for c in ("tokens", "kinds"))
        base = {w: log10((n + 1) / (tokens + kinds + 1)) for w, n in counts.items()}
        known = {w: int(n > 0) for w, n in counts.items()}
        return pa.Table.from_arrays([
            part.column(0),
            pa.array([len(w) + 1 for w in words], pa.int64()),
            pa.array([sum(map(known.get, w), known[END]) for w in words], pa.int64()),
            pa.array([tokens] * len(words), pa.int64()),
            pa.array([sum(map(base.get, w), base[END]) for w in words], pa.float64()),
            pa.array(sums, pa.float64()),
        ], [f.name for f in out])

    sent = docs.mapInArrow(send, SENT)
    return sent.groupBy("branch").applyInArrow(weigh, RETURNED).groupBy("portion").applyInArrow(add_up, out)


def scored_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score by a model of six sevenths of the corpus, told by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text", (~held_out).alias("trains"))
    return scored(docs, "doc_id", "text", "trains").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
