"""Exact duplicates, target-like documents and fixed phrases against plain Python versions,
on small invented texts with nulls, repeats, ties and columns of clashing names."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from registrar.llm import exact_dedup, phrases, resampling
from registrar.llm.golomb import decoded, encoded

SCHEMA = "doc_id long, text string, lang string, at long, portion string, score string, size string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[tuple]:
    rng = random.Random(4)
    words = ["red", "Apple", "pie", "é", "of", "the", "day,", "x9", "New", "York", "one.", " "]
    texts = [rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.randrange(60))) for _ in range(300)]
    texts += ["New York  City of the red Apple pie"] * 40 + ["New YorkCity of the red Apple pie\n"] * 3 + [None, None, "", " \n", "one " * 5000]
    return [(i, t, rng.choice(["en", "de", None, "und"])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "p", "s", "z") for r in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize("values", [[], [0], [0, 0, 7], [2**62], sorted(random.Random(1).choices(range(2**48), k=999))])
def test_codes_give_back_their_numbers(values):
    assert decoded(encoded(np.array(values, np.uint64))).tolist() == values


def test_one_of_all_equal_texts_stays(docs, rows):
    bare = {k: re.sub(r"[\x20\x09-\x0D]", "", t or "") for k, t, _ in rows}
    groups = defaultdict(list)
    for k, t, _ in rows:
        groups[bare[k]].append((-len(t or ""), k))
    want = {(k, min(groups[b])[1], len(groups[b]), min(groups[b])[1] == k, hashlib.sha256(b.encode()).hexdigest()) for k, b in bare.items()}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs).collect()} == want


def test_more_owners_find_the_same_duplicates(docs, monkeypatch):
    want = sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect()))
    monkeypatch.setattr(exact_dedup, "PER_OWNER", 50)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want


def test_repeated_rows_keep_one(spark):
    twice = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "ab"), (3, "ab"), (4, None)], "k long, body string").repartition(4)
    found = exact_dedup.exact_duplicates(twice, "k", "body").collect()
    assert sorted((str(r.k), r.group_size, r.kept) for r in found) == [("3", 4, False), ("3", 4, False), ("4", 1, True), ("None", 4, False), ("None", 4, True)]
    assert exact_dedup.exact_duplicates(twice.limit(0), "k", "body").count() == 0


def drawn_by_hand(rows, target, percent, shortest):
    def buckets(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(w), [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    found = [(k, *buckets(t)) for k, t, _ in rows]
    here, there = Counter(b for *_, f in found for b in f), Counter(b for t in target for b in buckets(t)[1])
    sizes = sum(here.values()) + 10000, sum(there.values()) + 10000
    gain = [math.floor(1000 * math.log((there[b] + 1.0) * sizes[0] / ((here[b] + 1.0) * sizes[1]))) for b in range(10000)]
    out = []
    for k, n, f in found:
        h = int(hashlib.sha256(f"42:{k}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out.append([k, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    order = sorted((r for r in out if r[5] >= shortest), key=lambda r: (-r[3], r[0]))
    for i, r in enumerate(order[: len(order) * percent // 100]):
        r[4] = i + 1
    return sorted(tuple(r[:5]) for r in out)


def test_slices_lose_no_run_of_words(rows, monkeypatch):
    def runs() -> list[tuple[int, int]]:
        parts = list(resampling.word_slices([t for _, t, _ in rows]))
        sizes.append(len(parts))
        return sorted((int(a), int(b)) for part in parts for of, buckets in resampling.features(*part) for a, b in zip(of, buckets, strict=True))

    sizes = []
    want = runs()
    monkeypatch.setattr(resampling, "SLICE", 40)
    assert runs() == want and sizes[0] == 1 and sizes[1] > 500


def test_the_likeliest_documents_are_drawn(spark, docs, rows):
    target = ["red apple pie of New York", None, "the day"]
    got = resampling.resampled(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, shortest=10)
    assert sorted(map(tuple, got.collect())) == drawn_by_hand(rows, target, 30, 10)


def test_the_bracket_widens_until_it_holds_the_cutoff(spark, monkeypatch):
    monkeypatch.setattr(resampling, "MARGIN", 1e-6)
    values = [random.Random(3).randrange(400) for _ in range(5000)] + [7] * 3000
    scores = spark.createDataFrame([(v,) for v in values], "score long")
    for take in (1, 400, 6000, 8000):
        low, high, above = resampling.cutoff_bracket(scores, 8000, take)
        assert low <= sorted(values, reverse=True)[take - 1] <= high and above == sum(v > high for v in values)


def test_no_document_is_drawn_from_few(spark, docs):
    few = docs.limit(3)
    assert {r["rank"] for r in resampling.resampled(few, few).collect()} == {None}
    assert resampling.resampled(docs.limit(0), docs).count() == 0
    twice = spark.createDataFrame([(None, "a b c")] * 4, "doc_id long, text string")
    assert sorted(r["rank"] or 0 for r in resampling.resampled(twice, twice.limit(0), percent=50, shortest=1).collect()) == [0, 0, 1, 2]


def phrases_by_hand(rows, support, top):
    found, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(w)
            found[lang or "und"].update(tuple(w[i : i + k]) for k in (1, 2, 3, 4) for i in range(len(w) - k + 1))
    out = []
    for lang, times in found.items():
        often = {p: a for p, a in times.items() if len(p) > 1 and a >= support}
        inner = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * times[p[i : i + k]]}
        scored = []
        for p in often.keys() - inner:
            score, k = min((2_000_000 * often[p] // (times[p[:k]] + times[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), times[p[:k]], times[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_portions_cut_between_pieces(rows, monkeypatch):
    def pieces() -> Counter:
        parts = list(phrases.portions([pa.record_batch({"lang": ["en"] * len(rows), "text": [t for _, t, _ in rows]})]))
        sizes.append(len(parts))
        return Counter(p.strip() for _, words in parts for p in b" ".join(words).split(b"\xff") if p.strip())

    sizes = []
    want = pieces()
    monkeypatch.setattr(phrases, "PORTION_BYTES", 300)
    assert pieces() == want and sizes[0] == 1 and sizes[1] > 20


def test_the_strongest_phrases_are_found(docs, rows, monkeypatch):
    monkeypatch.setattr(phrases, "MERGED_HASHES", 700)
    got = phrases.collocations(docs, support=12, top=25)
    want = phrases_by_hand(rows, 12, 25)
    assert len(want) > 60 and sorted(map(tuple, got.collect())) == want
    assert phrases.collocations(docs.limit(0)).count() == 0
