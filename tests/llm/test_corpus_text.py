"""Scoring, packing, quality rules and fingerprints against brute force on small made-up texts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from registrar.llm import fingerprint, packing, quality, scoring

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
# Invented texts, among them nulls, an empty one, repeats and one word of great length.
ODD = [
    (1, "The cat sat on the mat near the door", "en", "a", "x"), (1, "The cat sat on the mat near the door", "en", "a", "x"),
    (2, None, None, None, None), (3, "", "en", None, "y"), (None, "the end\n\n of\tit", None, "a", None),
    (4, "word " * 3000, "en", "b", None), (5, "x" * 30_000, "de", "b", None), (6, "café <|endoftext|>  ÜBER", "de", "b", None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


def test_pieces_hold_every_token_once_without_gaps(spark, odd):
    definition = packing.tokenizer_definition()
    rows = packing.pack_documents(odd, definition, end_id=1, window=64).collect()
    tokenizer = packing.Tokenizer.from_str(definition)
    want = Counter((k, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (1,)) for k, t, *_ in ODD)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.length for r in pieces) <= 64
    single = {k for k, n in Counter(k for k, *_ in ODD).items() if n == 1}
    for key, ids in want:
        if key in single:
            own = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start)
            assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in own]).tolist() == list(ids)
            assert {r.doc_tokens for r in own} == {len(ids)}
    assert sum(r.length for r in rows) == sum(n * len(ids) for (_, ids), n in want.items())


def test_best_fit_takes_the_tightest_window():
    lengths = [7, 5, 5, 4, 3, 3, 2, 1]
    placed = packing.best_fit_decreasing(lengths, 10)
    rooms, want = [], []
    for n in lengths:  # already in decreasing order
        fitting = [i for i, room in enumerate(rooms) if room >= n]
        at = min(fitting, key=lambda i: rooms[i]) if fitting else len(rooms)
        rooms += [10] * (at == len(rooms))
        rooms[at] -= n
        want.append(10 - rooms[at] - n)
    assert [offset for _, offset in placed] == want
    assert max(w for w, _ in placed) + 1 == len(rooms) == 3


def test_base_scores_match_word_counts_and_bits_add_up(spark, odd):
    rows = scoring.scored(odd.selectExpr("*", "doc_id % 2 = 1 AS trains"), "doc_id", "text", "trains").collect()
    learnt = [t or "" for k, t, *_ in ODD if k is not None and k % 2 == 1]
    counts = Counter(w for t in learnt for w in t.encode().lower().split()) + Counter({b"\n": len(learnt)})
    n, kinds = sum(counts.values()), len(counts)
    base = lambda t: sum(math.log10((counts[w] + 1) / (n + kinds + 1)) for w in [*(t or "").encode().lower().split(), b"\n"])
    assert sorted(round(r.base_score, 6) for r in rows) == sorted(round(base(t), 6) for _, t, *_ in ODD)
    assert {r.train_tokens for r in rows} == {n} and all(r.score < 0 for r in rows)


def tree_scores(texts, asked):
    """log10 of the probability of each gram ``asked`` for, by a tree of ``texts``."""
    top = scoring.top_of_tree(*np.unique(scoring.byte_grams(texts, 2)[0], return_counts=True))
    learnt = scoring.byte_grams(texts)[0]
    every, n = np.unique(np.concatenate([learnt, asked]), return_counts=True)
    n = n - np.isin(every, asked)
    return scoring.gram_scores(every, n, top)[np.searchsorted(every, asked)]


def plain_chance(texts, before, byte):
    """The same probability, by plain recursion over all contexts and bits."""
    seen = Counter()
    for text in texts:
        padded = bytes(7) + text + b"\n"
        for at in range(7, len(padded)):
            for depth in range(8):
                for bit in range(9):
                    seen[padded[at - depth:at], bit, padded[at] >> 8 - bit] += 1
    contexts = {c for c, _, _ in seen}

    def block(z, o):
        kt = math.lgamma(z + 0.5) + math.lgamma(o + 0.5) - math.lgamma(z + o + 1) - math.log(math.pi)
        return math.exp(kt) / 2 + ((z == 0) + (o == 0)) / 4

    def split(context, bit, node):
        return seen[context, bit + 1, 2 * node], seen[context, bit + 1, 2 * node + 1]

    def total(context, bit, node, leaf):
        own = block(*split(context, bit, node))
        if len(context) == leaf:
            return own
        return own / 2 + math.prod(total(c, bit, node, leaf) for c in contexts if len(c) == len(context) + 1 and c.endswith(context)) / 2

    chance = 1.0
    for bit in range(8):
        node, one, left = byte >> 8 - bit, 0.0, 1.0
        for depth in range(8):
            context = before[len(before) - depth:]
            z, o = split(context, bit, node)
            longer = depth < 7 and seen[before[len(before) - depth - 1:], bit, node]
            # Two-byte contexts count as leaves for the weights above them.
            weight = block(z, o) / 2 / total(context, bit, node, 2 if depth < 2 else 7) if longer else 1.0
            one += left * weight * block(z, o + 1) / block(z, o)
            left *= 1 - weight
        chance *= one if byte >> 7 - bit & 1 else 1 - one
    return chance


def test_the_tree_equals_a_plain_recursion_and_shares_out_all_probability():
    texts = [b"the cat and the hat", b"then the end", b"that"]
    for before in (bytes(7), b"and the", b"zzzzzzz", b"xxx the"):
        asked = (np.uint64(int.from_bytes(before[::-1], "big")) << np.uint64(8)) + np.arange(256, dtype=np.uint64)
        got = 10 ** tree_scores(texts, asked)
        assert got.sum() == pytest.approx(1)
        for byte in b" ct\n\xff":
            assert got[byte] == pytest.approx(plain_chance(texts, before, byte))


def test_a_text_like_the_training_texts_scores_higher(spark):
    rows = [(0, "the cat and the dog sat by the door", True)] * 20 + [(1, "the dog sat by the cat", False), (2, "xq zvk jjw pf qq zxkkv", None)]
    scores = {r.k: r.score for r in scoring.scored(spark.createDataFrame(rows, "k int, t string, trains boolean"), "k", "t", "trains").collect()}
    assert scores[1] > scores[2] / 4


def test_scoring_works_without_rows_or_training_rows(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "k int, t string").selectExpr("*", "false AS trains")
    scores = {r.k: (r.n_known, r.train_tokens, r.score) for r in scoring.scored(docs, "k", "t", "trains").collect()}
    assert scores == {1: (0, 0, pytest.approx(-24 * math.log10(2), rel=1e-3)), 2: (0, 0, pytest.approx(-8 * math.log10(2), rel=1e-3))}
    assert scoring.scored(docs.limit(0), "k", "t", "trains").count() == 0


def test_text_counts_match_a_plain_count():
    text = "a b c d e f a b c d e\nx #1\n\nx #1\nx #1"
    assert quality.text_counts(text) == (17, 20, 3, 4, 2, 10)
    assert quality.text_counts("") == (0,) * 6


def test_documents_far_above_their_group_are_rejected(spark, odd):
    clean = [(i, f"plain words of text number {i} that say nothing at all but differ", "en", "a", None) for i in range(150)]
    noisy = (900, "### *** $$$ words ### *** $$$ with ### *** $$$ symbols ### *** |||", "en", "a", None)
    docs = spark.createDataFrame([*clean, noisy], SCHEMA).union(odd)
    verdicts, q = quality.judged(docs, docs.columns)
    kept = {r.doc_id for r in verdicts.where(f"{q}.kept").collect()}
    assert set(range(7, 150)) <= kept and 900 not in kept
    assert verdicts.count() == docs.count()
    assert quality.judged(docs.limit(0), docs.columns)[0].count() == 0


def test_equal_texts_share_a_fingerprint_and_edits_stay_near(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i : i + 60]) for i in range(0, 340, 5)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0], None, ""])), "doc_id long, text string")
    band = fingerprint.lexicon(docs)
    marks = {r.doc_id: r.fingerprint for r in fingerprint.fingerprinted(docs, band, ["doc_id"]).collect()}
    assert len(marks) == docs.count() and marks[0] == marks[len(texts)] and marks[len(texts) + 1] == marks[len(texts) + 2] == ""
    pairs = spark.createDataFrame([(marks[0], marks[1]), (marks[0], marks[30]), (marks[0], marks[0])], "a string, b string")
    near, far, same = (r[0] for r in pairs.select(fingerprint.likeness(pairs.a, pairs.b)).collect())
    assert same == 1 and near > far


def test_different_texts_of_rare_terms_are_not_alike(spark):
    # Invented texts; a term needs two of the 1500 documents to be in the band.
    texts = ["Rare words", "other  ones", "rare\n WORDS", ""] + ["common text"] * 1496
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marked = fingerprint.fingerprinted(docs.where("doc_id < 4"), fingerprint.lexicon(docs.where("doc_id <> 2")), ["doc_id"])
    a, b = marked.toDF("a", "fa"), marked.toDF("b", "fb")
    alike = {(r.a, r.b): r.like for r in a.join(b, a.a < b.b).select("a", "b", fingerprint.likeness(a.fa, b.fb).alias("like")).collect()}
    assert alike == {(x, y): float((x, y) == (0, 2)) for x in range(4) for y in range(x + 1, 4)}
