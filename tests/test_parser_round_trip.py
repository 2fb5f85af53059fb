"""Raw-line parsers against brute force on generated lines: quoted CSV written from
random field lists parses back to those fields, and unquoted lines split exactly
as Python splits them. All lines are made up for the test."""

from __future__ import annotations

import random

from comparing import rows

from registrar.sources.lines import parse_class_lines_quoted
from registrar.sources.lines import parse_class_lines, parse_class_lines_quoted

ALPHABET = ["a", "Z", "é", "中", " ", ",", '"', "-", "1", "0", "\t", "_", "#"]


def _text(rng: random.Random, max_len: int = 8) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, max_len)))


def _quote(field: str, rng: random.Random) -> str:
    if "," in field or '"' in field or rng.random() < 0.2:
        return '"' + field.replace('"', '""') + '"'
    return field


def _clean(x: str | None) -> str | None:
    if x is None:
        return None
    x = x.strip(" ")
    return x or None


def _int(x: str | None) -> int | None:
    if x is None:
        return None
    t = x.strip(" ")
    body = t[1:] if t.startswith("-") else t
    if body and all(c in "0123456789" for c in body) and -(2**31) <= int(t) < 2**31:
        return int(t)
    return None


def _lines(seed: int, n: int = 400):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        fields = [str(rng.randint(-5, 3000)) if rng.random() < 0.9 else _text(rng)]
        fields += [_text(rng) for _ in range(rng.randint(5, 9))]
        if rng.random() < 0.5:
            fields[-1] = f" {rng.randint(0, 500)} "
        out.append((i + 1, fields))
    return out


def _expected(fields: list[str]):
    if len(fields) < 8 or _int(fields[0]) is None:
        return None
    return (_int(fields[0]), *[_clean(f) for f in fields[1:7]], _int(fields[7]))


def test_quoted_lines_round_trip(spark):
    generated = _lines(11)
    rng = random.Random(5)
    data = [("extract/class/gen.csv", n, ",".join(_quote(f, rng) for f in fields)) for n, fields in generated]
    lines = spark.createDataFrame(data, "file string, line_no bigint, text string")
    got = {r[1]: r[2:] for r in rows(parse_class_lines_quoted(lines))}
    want = {n: e for n, fields in generated if (e := _expected(fields)) is not None}
    assert len(want) > 200
    assert got == want


def test_unquoted_lines_split_on_every_comma(spark):
    generated = _lines(23)
    data = [("extract/class/gen.csv", n, ",".join(fields) + ("\r" if n % 3 == 0 else ""))
            for n, fields in generated]
    lines = spark.createDataFrame(data, "file string, line_no bigint, text string")
    got = {r[1]: r[2:] for r in rows(parse_class_lines(lines))}
    want = {}
    for n, fields in generated:
        split = ",".join(fields).split(",")
        if ",".join(fields).strip(" ") == "":
            continue
        if (e := _expected(split)) is not None:
            want[n] = e
    assert len(want) > 100
    assert got == want


def test_a_very_long_quoted_title_is_read_whole(spark):
    title = "Long, " * 8000 + 'and ""quoted""'
    line = f'2161,Spring 2016,Hall 1,M,10:00AM - 10:59AM,001,"{title}",5'
    lines = spark.createDataFrame([("extract/class/a.csv", 1, line)], "file string, line_no long, text string")
    assert parse_class_lines_quoted(lines).first().course == title.replace('""', '"')
