"""Yearly enrolment series and straight-line forecasts.

A series is one total per (key, calendar year). Each key's line is fitted
from five integer sums (n, Sx, Sy, Sxx, Sxy) built in one grouped
aggregation, so no key's points are ever collected in one place, and
forecasts are computed exactly in DECIMAL(38,0) and truncated toward zero:

    forecast(t) = (Sy * D + N * (n * t - Sx)) div (n * D)

with x and t measured from a fixed origin year. For the least-squares line
``D = n*Sxx - Sx^2`` and ``N = n*Sxy - Sx*Sy``; for the line through the
series mean and its latest point (xl, yl), ``D = n*xl - Sx`` and
``N = n*yl - Sy``. Exact integers keep values that fall on a whole number
from flipping through floating-point noise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registrar.functions.text import clean_text, int_text, term_year

FIRST_YEAR = 2006
LAST_YEAR = 2015
FORECAST_YEARS = tuple(range(2016, 2021))

_EXACT = "decimal(38,0)"


def year_totals(
    rows: DataFrame,
    key: str,
    first: int = FIRST_YEAR,
    last: int = LAST_YEAR,
    extra_keys: Sequence[str] = (),
    non_negative: bool = False,
    with_rows: bool = False,
) -> DataFrame:
    """(year, key, extra_keys..., total) from rows of (term, key, enrolled text).

    year is the all-digit second word of the trimmed term; the key must be
    non-empty after trimming and enrolled a 32-bit integer (non-negative when
    asked). Totals are 64-bit sums with repeated rows counted.
    """
    df = rows.select(
        term_year("term").alias("year"),
        clean_text(key).alias(key),
        *extra_keys,
        int_text("enrolled").alias("enrolled"),
    ).where(
        F.col("year").between(first, last)
        & F.col(key).isNotNull()
        & F.col("enrolled").isNotNull()
    )
    if non_negative:
        df = df.where(F.col("enrolled") >= 0)
    aggs = [F.sum(F.col("enrolled").cast("bigint")).alias("total")]
    if with_rows:
        aggs.append(F.count("*").alias("n_rows"))
    return df.groupBy("year", key, *extra_keys).agg(*aggs)


def complete_histories(totals: DataFrame, key: str, min_points: int = 10) -> DataFrame:
    """Rows of the keys having at least ``min_points`` yearly rows; gaps are not filled."""
    w = Window.partitionBy(key)
    return (
        totals.withColumn("_points", F.count("*").over(w))
        .where(F.col("_points") >= min_points)
        .drop("_points")
    )


def line_sums(series: DataFrame, key: str, origin: int = FIRST_YEAR) -> DataFrame:
    """Per key: n, Sx, Sy, Sxx, Sxy and the latest point (xl, yl), x = year - origin."""
    x = (F.col("year") - origin).cast("bigint")
    y = F.col("total").cast("bigint")
    return series.groupBy(key).agg(
        F.count("*").alias("n"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x.cast(_EXACT) * y.cast(_EXACT)).alias("sxy"),
        F.max(x).alias("xl"),
        F.max_by(y, x).alias("yl"),
    )


def _exact(name: str) -> F.Column:
    return F.col(name).cast(_EXACT)


def _forecast(sums: DataFrame, key: str, d: F.Column, nn: F.Column,
              years: Sequence[int], origin: int) -> DataFrame:
    n, sx, sy = _exact("n"), _exact("sx"), _exact("sy")
    t = (F.col("year") - origin).cast(_EXACT)
    numerator = sy * d + nn * (n * t - sx)
    return (
        sums.where(d != 0)
        .withColumn("year", F.explode(F.array(*[F.lit(y) for y in years])))
        .select(key, F.col("year").cast("int").alias("year"),
                numerator.alias("_num"), (n * d).alias("_den"))
        .select(key, "year", F.expr("_num div _den").cast("bigint").alias("forecast"))
    )


def least_squares_forecast(
    sums: DataFrame, key: str, years: Sequence[int] = FORECAST_YEARS, origin: int = FIRST_YEAR
) -> DataFrame:
    """(key, year, forecast) on the least-squares line, exact then truncated."""
    n, sx, sy, sxx, sxy = (_exact(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    return _forecast(sums, key, n * sxx - sx * sx, n * sxy - sx * sy, years, origin)


def mean_last_point_forecast(
    sums: DataFrame, key: str, years: Sequence[int] = FORECAST_YEARS, origin: int = FIRST_YEAR
) -> DataFrame:
    """(key, year, forecast) on the line through the series mean and its latest point."""
    n, sx, sy, xl, yl = (_exact(c) for c in ("n", "sx", "sy", "xl", "yl"))
    return _forecast(sums, key, n * xl - sx, n * yl - sy, years, origin)


def trend_fit(sums: DataFrame, key: str, origin: int = FIRST_YEAR) -> DataFrame:
    """(key, n, mean_year, mean_total, slope, intercept) of the least-squares line,
    with total modelled as intercept + slope * year."""
    n, sx, sy, sxx, sxy = (_exact(c) for c in ("n", "sx", "sy", "sxx", "sxy"))
    d = n * sxx - sx * sx
    nn = n * sxy - sx * sy
    slope = nn.cast("double") / d.cast("double")
    mean_x = F.col("sx") / F.col("n")
    mean_year = mean_x + origin
    mean_total = F.col("sy") / F.col("n")
    return sums.where(d != 0).select(
        key,
        F.col("n").cast("bigint").alias("n"),
        mean_year.alias("mean_year"),
        mean_total.alias("mean_total"),
        slope.alias("slope"),
        (mean_total - slope * mean_year).alias("intercept"),
    )
