"""Department forecasts on hand-built series: a straight line, a late spike, a falling
series that ends off the line, and a department with a gap year."""

from __future__ import annotations

import pytest
from comparing import rows
from tables import dept_row, write_tables

from registrar.plans import departments

YEARS = range(2006, 2016)
SERIES = {
    "LIN": [100, 110, 120, 130, 140, 150, 160, 170, 180, 190],
    "SPIKE": [10] * 9 + [100],
    "DOWN": [95, 85, 75, 65, 55, 45, 35, 25, 15, 6],
}


def _records():
    out = []
    for dept, totals in SERIES.items():
        for year, total in zip(YEARS, totals):
            if dept == "SPIKE" and year == 2015:
                # the same year split between two terms and two rows
                out += [dept_row("Spring 2015", dept, "60"), dept_row("Fall 2015", dept, " 40 ")]
            else:
                out.append(dept_row(f"Fall {year}", dept, str(total)))
    out += [dept_row(f"Fall {y}", "GAP", "50") for y in YEARS if y != 2010]
    # rows outside the window or without a usable year change nothing
    out += [dept_row("Fall 2005", "LIN", "999"), dept_row("Fall 2016", "LIN", "999"),
            dept_row("TBA", "LIN", "999"), dept_row("Fall  2012", "LIN", "999"),
            dept_row("Fall 2012", "LIN", "n/a"), dept_row("Fall 2012", " ", "5")]
    return out


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("forecast"), dept_enrolment=_records())


def _by_dept(result):
    out = {}
    for dept, year, value in rows(result):
        out.setdefault(dept, []).append((year, value))
    return {d: [v for _, v in sorted(vs)] for d, vs in out.items()}


def test_mean_last_point_forecast(spark, tables):
    got = _by_dept(departments.dept_enrolment_forecast(spark, tables))
    assert got == {
        "LIN": [200, 210, 220, 230, 240],
        "SPIKE": [118, 136, 154, 172, 190],
        "DOWN": [-3, -13, -23, -33, -43],
    }


def test_least_squares_forecast(spark, tables):
    got = _by_dept(departments.dept_enrolment_forecast_least_squares(spark, tables))
    assert got == {
        "LIN": [200, 210, 220, 230, 240],
        "SPIKE": [46, 50, 55, 60, 65],
        "DOWN": [-4, -14, -24, -34, -44],
    }


def test_trend_fit(spark, tables):
    fit = {r[0]: r[1:] for r in rows(departments.dept_trend_fit(spark, tables))}
    assert set(fit) == {"LIN", "SPIKE", "DOWN"}
    n, mean_year, mean_total, slope, intercept = fit["SPIKE"]
    assert (n, mean_year, mean_total) == (10, 2010.5, 19.0)
    assert slope == pytest.approx(4.909091, abs=1e-6)
    assert intercept + slope * 2016 == pytest.approx(46.0, abs=1e-2)
    assert fit["LIN"][3] == pytest.approx(10.0)


def test_complete_histories_drop_gap(spark, tables):
    got = rows(departments.dept_complete_histories(spark, tables))
    assert {d for _, d, _ in got} == {"LIN", "SPIKE", "DOWN"}
    assert len(got) == 30


def test_yearly_totals_keep_all_departments(spark, tables):
    got = {(y, d): t for y, d, t in rows(departments.dept_year_enrolment(spark, tables))}
    assert got[(2015, "SPIKE")] == 100
    assert got[(2012, "LIN")] == 160
    assert (2010, "GAP") not in got and got[(2011, "GAP")] == 50


def test_backtest(spark, tables):
    got = {(d, y): (f, a, e) for d, y, f, a, e in rows(departments.dept_forecast_backtest(spark, tables))}
    assert got[("LIN", 2013)] == (170, 170, 0)
    assert got[("SPIKE", 2015)] == (10, 100, -90)
    assert len(got) == 9
