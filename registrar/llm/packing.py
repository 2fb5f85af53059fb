"""Packing token sequences into training windows by best-fit decreasing.

A document longer than a window is first cut into full windows. What remains of each
document is placed whole, longest first, into the open window with the least room that
still holds it; a segment tree indexed by remaining capacity finds that window.

Each task packs the documents it reads, so token ids never leave the task that made them.
It packs at most ``PIECES_AT_ONCE`` remainders together, which bounds its memory. Every
such group leaves at most a few windows partly filled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from registrar.llm.common import corpus_table

PIECES_AT_ONCE = 16_384
CACHED_WORDS = 400_000
#: How byte-level BPE splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Unicode white space other than the space itself, which the pattern's ``\\s`` matches.
WHITE = "\t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Merge ranks by token bytes. A byte-level vocabulary writes each printable byte as
    itself and the others as the characters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items()}


class CachedEncoder:
    """Token ids of texts as little-endian 32-bit bytes, by a byte-level BPE tokenizer.

    A text is cut before its spaces, where no token reaches across, and the ids of each
    word are kept, so a word that recurs is encoded once. Texts with runs of white space
    that end in a space, or with the tokenizer's special tokens, are encoded in one piece.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = [t.content for t in special.values()]
        ranks = byte_ranks({t: i for t, i in self.tokenizer.get_vocab().items() if i not in special})
        self.bpe = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.runs = [f"{c} " for c in f" {WHITE}"]
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if any(x in text for x in self.runs) or any(s in text for s in self.special):
            return self._whole(text)
        known, first, *words = self.known, *text.split(" ")
        try:
            return self._whole(first) + b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in set(words).difference(known):
                known[word] = self._whole(f" {word}")
            return self._whole(first) + b"".join([known[w] for w in words])


class OpenWindows:
    """Open windows by remaining capacity; each tree node tells whether any lies below it."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, window: int, room: int) -> None:
        self.at[room].append(window)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (window, room) with the least room of at least ``need``."""
        node = need + self.leaves
        while not self.any[node]:
            while node & 1:  # the last child: look to the right of its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        window = self.at[room].pop()
        while node and not (self.at[room] if node >= self.leaves else self.any[2 * node] or self.any[2 * node + 1]):
            self.any[node] = 0
            node >>= 1
        return window, room


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """(window, offset) for each length; lengths run from 1 to ``capacity``."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    free, windows = OpenWindows(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        window, room = free.take(lengths[i]) or (windows, capacity)
        windows += window == windows
        placed[i] = (window, capacity - room)
        if room > lengths[i]:
            free.add(window, room - lengths[i])
    return placed


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pieces of documents with their place in a training sequence.

    ``tokenizer`` is the definition (JSON) of a byte-level BPE tokenizer; ``end_id`` follows
    each document's ids. Returns, per piece, the document's ``key``, ``start`` (its ids
    before the piece), ``length``, ``ids`` (little-endian 32-bit, as ``numpy.frombuffer``
    reads them), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence, gapless
    from 0. A null text counts as empty, and an empty one yields its end id alone. Repeated
    rows and rows with a null key are packed like any other. Sequence ids are unique, not
    consecutive. Other columns of ``docs`` are ignored.
    """
    kind = docs.schema[key].dataType
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    out = docs.select(F.col(key)).schema
    for name in ("start", "length", "doc_tokens", "sequence_id", "offset"):
        out = out.add(name, "long")
    out = out.add("ids", "binary")
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        encode = CachedEncoder(shared.value)
        names = [f.name for f in out]
        key_type = to_arrow_type(kind)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []
        full: list[tuple] = []

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            types = [key_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        def place() -> list[tuple]:
            nonlocal sequence
            spots = best_fit_decreasing([r[2] for r in waiting], window)
            rows = [(*r[:4], sequence + w, at, r[4]) for r, (w, at) in zip(waiting, spots, strict=True)]
            sequence += 1 + max((w for w, _ in spots), default=-1)
            waiting.clear()
            return rows

        for batch in batches:
            keys, texts = (c.to_pylist() for c in batch.columns)
            for k, value in zip(keys, texts, strict=True):
                ids = encode(value) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    if len(piece) == 4 * window:
                        full.append((k, start, window, total, sequence, 0, piece))
                        sequence += 1
                    else:
                        waiting.append((k, start, len(piece) // 4, total, piece))
                if len(waiting) >= PIECES_AT_ONCE:
                    yield table(place())
                if len(full) >= 1000:
                    yield table(full)
                    full.clear()
        if rows := full + place():
            yield table(rows)

    pieces = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text))
    return pieces.mapInArrow(pack, out)


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's content; ``folder`` defaults to the TOKENIZER_DIR variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens, with a checksum of each
    piece's ids in place of the ids."""
    pieces = pack_documents(corpus_table(spark, tables_dir, "documents"), tokenizer_definition(), end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
