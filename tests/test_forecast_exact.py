"""Forecasts on random yearly series equal exact rational arithmetic truncated
toward zero, including large, negative and integer-valued results. The series
are made up for the test."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from comparing import rows
from tables import dept_row, write_tables

from registrar.plans import departments

YEARS = list(range(2006, 2016))
TARGETS = list(range(2016, 2021))


def _series(seed: int, n: int = 60):
    rng = random.Random(seed)
    out = {}
    for i in range(n):
        kind = i % 3
        if kind == 0:
            a, b = rng.randint(-500, 500), rng.randint(-50, 50)
            totals = [a + b * k for k in range(10)]
        elif kind == 1:
            totals = [rng.randint(-2_000_000_000, 2_000_000_000) for _ in YEARS]
        else:
            totals = [rng.randint(0, 300) for _ in YEARS]
        out[f"D{i:03d}"] = totals
    return out


def _trunc(q: Fraction) -> int:
    """Exact truncation toward zero."""
    n, d = q.numerator, q.denominator
    return n // d if n >= 0 else -((-n) // d)


def _least_squares(totals):
    n = len(YEARS)
    mx = Fraction(sum(YEARS), n)
    my = Fraction(sum(totals), n)
    slope = sum((x - mx) * (y - my) for x, y in zip(YEARS, totals)) / sum((x - mx) ** 2 for x in YEARS)
    return [_trunc(my + slope * (t - mx)) for t in TARGETS]


def _last_point(totals):
    n = len(YEARS)
    mx = Fraction(sum(YEARS), n)
    my = Fraction(sum(totals), n)
    slope = (totals[-1] - my) / (YEARS[-1] - mx)
    return [_trunc(my + slope * (t - mx)) for t in TARGETS]


@pytest.fixture(scope="module")
def series_tables(tmp_path_factory):
    series = _series(3)
    records = [dept_row(f"Fall {y}", d, str(v)) for d, totals in series.items() for y, v in zip(YEARS, totals)]
    return series, write_tables(tmp_path_factory.mktemp("series"), dept_enrolment=records)


def _by_dept(result):
    out = {}
    for dept, year, value in rows(result):
        out.setdefault(dept, {})[year] = value
    return {d: [v[t] for t in TARGETS] for d, v in out.items()}


def test_least_squares_is_exact(spark, series_tables):
    series, tables = series_tables
    got = _by_dept(departments.dept_enrolment_forecast_least_squares(spark, tables))
    assert got == {d: _least_squares(t) for d, t in series.items()}


def test_last_point_is_exact(spark, series_tables):
    series, tables = series_tables
    got = _by_dept(departments.dept_enrolment_forecast(spark, tables))
    assert got == {d: _last_point(t) for d, t in series.items()}


def test_trend_fit_matches_exact_slope(spark, series_tables):
    series, tables = series_tables
    fit = {r[0]: r for r in rows(departments.dept_trend_fit(spark, tables))}
    for dept, totals in series.items():
        n = len(YEARS)
        mx, my = Fraction(sum(YEARS), n), Fraction(sum(totals), n)
        slope = sum((x - mx) * (y - my) for x, y in zip(YEARS, totals)) / sum((x - mx) ** 2 for x in YEARS)
        assert fit[dept][4] == pytest.approx(float(slope), rel=1e-6, abs=1e-6)
