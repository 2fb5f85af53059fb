"""Deduplication, mixing, sharding, url judging, archives and quotations on small made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from registrar.llm import mixing, near_dedup, quotations, sharding, url_templates, warc
from registrar.llm.common import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _size string, kept string"


def test_masks_bring_all_near_fingerprints_together(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(150)]
    near = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randrange(5))) for b in base]
    fps = sorted({near_dedup.signed(x) for x in [*base, *near, 0]})
    distinct = spark.createDataFrame([(x,) for x in fps], "fp long")
    masks = near_dedup.bucket_masks(distinct, 3)
    want = {(a, b) for a, b in itertools.combinations(fps, 2) if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert all(any((a ^ b) & m == 0 for m in masks) for a, b in want)
    assert {tuple(sorted(r)) for r in near_dedup.links(distinct, 3).collect()} == want


def test_thresholds_cover_the_distance():
    parts = [range(0, 20), range(20, 40), range(40, 64)]
    _, thresholds = near_dedup.allot(parts, [1e9, 10.0, 10.0], 1000, 3)
    assert sum(t + 1 for t in thresholds) == 4 and thresholds[0] <= min(thresholds[1:])


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"term{i}" for i in range(300))
    rows = [(3, text, "en", "a"), (2, text, "en", "b"), (2, text, "en", "b"), (None, text, None, None), (7, None, None, None), (8, " ", "en", "a"), (9, "other words here", "en", "a")]
    docs = spark.createDataFrame([(*r, 1, "s", "k") for r in rows], SCHEMA)
    kept = near_dedup.without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 7, 9]
    assert near_dedup.without_near_duplicates(docs.limit(0)).count() == 0


def test_targets_stop_at_their_caps():
    targets = mixing.capped_targets({"a": 10, "b": 100, None: 100}, {"a": 5, "b": 2, None: 1}, 210)
    assert targets == {"a": 30.0, "b": 120.0, None: 60.0}


def test_each_source_comes_near_its_target(spark):
    rng = random.Random(1)
    rows = [(i, "abc"[i % 3], rng.randrange(50)) for i in range(600)] + [(5, None, 9)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    taken = mixing.mixed(docs, "size")
    sums = taken.groupBy("source").agg(F.sum(F.col("size") * F.col("mix.copies")).alias("n"), F.first("mix.target").alias("t")).collect()
    assert len(sums) == 4 and all(abs(r.n - r.t) <= 100 for r in sums)
    assert taken.agg(F.max("mix.copies")).first()[0] <= 3
    assert sorted(taken.collect(), key=repr) == sorted(mixing.mixed(docs.repartition(7), "size").collect(), key=repr)
    assert mixing.mixed(docs.limit(0), "size").count() == 0


def test_columns_named_like_the_plan_of_a_mix_do_not_clash(spark):
    rows = [(i, "ab"[i % 2], 10, "t", 5, "r", "p") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, target string, source_size long, _rate string, _plan string")
    taken = mixing.mixed(docs, "size")
    assert taken.columns == [*docs.columns, "mix"] and taken.where("target = 't' AND source_size = 5 AND mix.source_size = 200").count() == 40


def test_shards_are_nearly_equal_and_keep_equal_texts(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice("xyz"), rng.randrange(1, 200), rng.randrange(900)) for i in range(3000)]
    rows = [(i, s, x, 1 + g % 97, g) for i, s, x, n, g in rows]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, size long, same long")
    out = sharding.sharded(docs, ["source", "lang", "size"], "size", "same", "doc_id", shards=6).collect()
    sums = np.bincount([r.shard for r in out], [r.size for r in out])
    assert len(out) == 3000 and len(sums) == 6 and sums.max() < 1.1 * sums.min()
    assert len({(r.same, r.shard) for r in out}) == len({r.same for r in out})
    assert sharding.sharded(docs.limit(0), ["lang"], "size", "same", "doc_id", target_bytes=10).count() == 0


@pytest.mark.parametrize("copies", [38, 150, 900])
def test_a_large_group_of_equal_texts_is_divided_only_above_a_whole_shard(spark, copies):
    rng = random.Random(copies)
    rows = [(i, rng.choice(["a", None]), 10, -1) for i in range(copies)] + [(i, rng.choice(["a", "b"]), 1 + i % 19, i) for i in range(copies, copies + 800)]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], "doc_id long, source string, size long, same long, shard string, `group` string, portion int")
    out = sharding.sharded(docs, ["source", "size"], "size", "same", "doc_id", shards=8)
    assert out.columns == [c for c in docs.columns if c != "shard"] + ["shard"]
    out = out.collect()
    sums = np.bincount([r.shard for r in out], [r.size for r in out])
    used = len({r.shard for r in out if r.same == -1})
    assert len(out) == len(rows) and used == -(-copies * 10 * 8 // sum(r[2] for r in rows)) and sums.max() < 1.1 * sums.min()


def test_the_longest_rule_decides_and_others_follow_their_template(spark):
    urls = ["http://A.Example.org/es/1?q", "https://x.example.org/en/17", "http://x.org", "ftp://b.com/de/5#z", None, "no scheme", "http://notorg/es/"]
    urls += [f"http://site.com/de/{i}" for i in range(40)] + [f"http://site.net/de/{i}" for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "host long, url string")
    rows = {r.row.host: r for r in url_templates.judged_urls(pages).collect()}
    assert [rows[i].rule for i in range(7)] == ["example.org/es/", "example.org/en/1", None, "com/de/", None, None, None]
    assert (rows[0].host, rows[0].path, rows[4].host, rows[5].path) == ("a.example.org", "/es/1", "", "")
    assert rows[60].template == "/de/*" and rows[60].rule is None and rows[60].verdict == "block"


def test_every_section_of_a_large_host_keeps_its_template(spark):
    paths = [f"/s{i % 40}/{i}" for i in range(1600)] + [f"/title-{i}" for i in range(300)]
    pages = spark.createDataFrame([("site.com", p) for p in paths], "host string, path string")
    assert {r.template for r in url_templates.with_templates(pages).collect()} == {"/*", *(f"/s{i}/*" for i in range(40))}


def test_sections_deep_in_a_path_keep_their_templates(spark):
    paths = [f"/blog/2024/05/01/{s}/{i}" for s in ("news", "spam") for i in range(30)] + ["", "/blog/" + "x/" * 500]
    pages = spark.createDataFrame([("site.com", p) for p in paths], "host string, path string")
    got = {r.path: (r.template, r.parent) for r in url_templates.with_templates(pages).collect()}
    assert len(got) == len(paths) and got[""] == ("", "") and got[paths[-1]] == ("/blog" + "/*" * 500, "/blog" + "/*" * 499)
    assert got["/blog/2024/05/01/spam/3"] == ("/blog/2024/05/01/spam/*", "/blog/2024/05/01/spam")


def test_copies_of_a_long_path_take_no_more_passes_than_a_short_one(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(url_templates, "stored", lambda df, name: passes.append(name) or stored(df, name))
    long = "/trap" * 300
    paths = [long, long, f"{long}/a", f"{long}/b", "/x/1"]
    pages = spark.createDataFrame([(h, p) for h, p in zip("aabbc", paths)] + [("d", long), ("d", long + "/1")], "host string, path string")
    got = sorted((r.host, r.template, r.parent) for r in url_templates.with_templates(pages).collect())
    up = "/trap" * 299
    assert got == [("a", long, up)] * 2 + [("b", f"{long}/*", long)] * 2 + [("c", "/*/*", "/*"), ("d", long, up), ("d", f"{long}/*", long)]
    assert len(passes) == 3


def test_archives_are_closed_by_their_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 5000)
    rng = random.Random(3)
    rows = [(i, "u", "".join(rng.choices("abcdefghij", k=3000))) for i in range(40)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"{tmp_path}/w")
    sizes = [f.stat().st_size for f in (tmp_path / "w").glob("part-*")]
    assert len(sizes) > 5 and max(sizes) < 5000 + 3000
    assert sorted(bytes(r.payload).decode() for r in warc.read_archives(spark, f"{tmp_path}/w").collect()) == sorted(r[2] for r in rows)


def test_archives_give_back_every_page(spark, tmp_path):
    page = "<p>" + "text é " * 40
    rows = [(1, "http://a/\r\nb", page), (2, None, page), (3, "http://c", None), (4, "", "short"), (5, "u", "short"), (6, "u", "WARC/1.1\r\n" * 20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/w")
    found = {r.headers["warc-record-id"]: r for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert len(found) == 6 and all(r.problem is None for r in found.values())
    assert found["<urn:page:2>"].headers["warc-refers-to"] == "<urn:page:1>" and not found["<urn:page:2>"].payload
    assert all(bytes(found[f"<urn:page:{k}>"].payload).decode() == (html or "") for k, _, html in rows if k != 2)


@pytest.mark.parametrize("squeeze", ["plain", "gzip", "zstd"])
def test_damage_costs_only_the_records_it_touches(squeeze):
    import gzip

    import zstandard

    pack = {"plain": bytes, "gzip": gzip.compress, "zstd": zstandard.ZstdCompressor().compress}[squeeze]
    members = [pack(warc.record_bytes(i, "u", bytes([65 + i]) * 500, None)) for i in range(5)]
    # Deliberately corrupted for the test: bytes within record 1 change and record 4 is cut off.
    broken = bytearray(members[1])
    broken[len(broken) // 2] ^= 255
    data = members[0] + bytes(broken) + b"junk" + members[2] + members[3] + members[4][:-9]
    found = list(warc.salvage(data))
    assert [f[4][:1] if f[4] else None for f in found] == [b"A", None, b"C", b"D", None]
    assert sum(f[1] for f in found) == len(data) and found[1][1] == len(members[1]) + 4


def test_an_archive_compressed_in_one_piece_gives_all_its_records():
    import gzip

    records = [warc.record_bytes(i, "u", bytes([65 + i]) * 500, None) for i in range(4)]
    # Deliberately corrupted for the test: a byte of record 1 changes before compression.
    records[1] = records[1].replace(b"BBB", b"BXB", 1)
    data = gzip.compress(b"".join(records)) + records[0]
    found = list(warc.salvage(data))
    assert [f[4][:1] if f[4] else None for f in found] == [b"A", None, b"C", b"D", b"A"]
    assert sum(f[1] for f in found) == len(data)


def test_sha1_digests_are_checked():
    import base64
    import hashlib

    own = f"sha256:{hashlib.sha256(b'page').hexdigest()}".encode()
    sha1 = b"sha1:" + base64.b32encode(hashlib.sha1(b"page").digest())
    record = warc.record_bytes(1, "u", b"page", None).replace(own, sha1)
    # Deliberately corrupted for the test: the payload changes but not its digest.
    assert [[f[2] for f in warc.salvage(r)] for r in (record, record.replace(b"page\r\n", b"pale\r\n"))] == [[None], ["wrong payload digest"]]


def test_replies_follow_what_they_quote(spark):
    # Invented messages.
    rows = [(1, "Shall we meet?\nOn Monday"), (2, "> Shall we  MEET?\nYes"), (3, ">> Shall we meet?\n> Yes\nFine"), (4, "Unrelated"), (5, None), (6, "> never said\nHm")]
    messages = spark.createDataFrame(rows, "id long, text string")
    got = {r.id: (r.replies_to, r.conversation, r.position, r.own_text) for r in quotations.linked_conversations(messages, "id", "id").collect()}
    assert got[2] == (1, 1, 1, "Yes") and got[3] == (2, 1, 2, "Fine") and got[4] == (None, 4, 0, "Unrelated")
    assert got[5] == (None, 5, 0, "") and got[6] == (None, 6, 0, "Hm")


def replies_to(spark, rows):
    messages = spark.createDataFrame(rows, "id long, text string")
    return {r.id: r.replies_to for r in quotations.linked_conversations(messages, "id", "id").collect()}


def test_a_reply_follows_the_latest_of_equal_messages(spark):
    # Invented messages: a greeting that hundreds write, each quoted at once or a little later.
    rows = [(i, "> Good  morning\nAnd to you %d" % i if i % 3 == 2 else "Good morning") for i in range(900)]
    assert replies_to(spark, rows) == {i: i - 1 if i % 3 == 2 else None for i in range(900)}


def test_deeper_quotes_tell_equal_answers_apart(spark):
    # Invented messages.
    rows = [(1, "Lunch?"), (2, "Dinner?"), (3, "> Lunch?\nYes"), (4, "> Dinner?\nYes"), (5, ">> Lunch?\n> Yes\nGood"),
            (6, "One thing\nAnother thing\nA third"), (7, "> Another thing\nWhy?"), (8, "> One thing Another\n> thing A third\nNo")]
    assert replies_to(spark, rows) == {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: None, 7: 6, 8: 6}


def test_a_reply_to_a_missing_message_follows_what_that_one_quoted(spark):
    # Invented messages.
    rows = [(1, "Shall we meet?"), (2, None), (3, ">> Shall we meet?\nI would"), (4, "Thanks"),
            (5, ">>> Shall we meet?\n>> I would\n> Thanks\n> But a message that was never kept\nPity")]
    assert replies_to(spark, rows) == {1: None, 2: None, 3: 1, 4: None, 5: 3}


def test_stages_accept_odd_rows_and_an_empty_table(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(i, f"{text} {i}" * (i % 3 + 1), "en", "a", None, "s", None) for i in range(20)]
    rows += [(1, None, None, None, None, None, None), (2, "", None, "b", 0, "", ""), (3, "z" * 50_000, "en", None, 1, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for given in (docs, docs.limit(0)):
        at = given
        for _, stage in corpus_pipeline.STAGES:
            assert at.columns == given.columns
            at = stage(spark, at, "")
        assert (at.count() > 0) == (given is docs)
