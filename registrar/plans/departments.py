"""Department jobs: yearly enrolment series, trend lines and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.operators import forecast
from registrar.plans import sql
from registrar.plans.common import dept_enrolment, written_report

DEPT = "dept"
BACKTEST_FIT_LAST = 2012
BACKTEST_YEARS = (2013, 2014, 2015)


def _totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.year_totals(dept_enrolment(spark, tables_dir), DEPT)


def _complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.complete_histories(_totals(spark, tables_dir), DEPT, 10)


def dept_year_enrolment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total enrolment per department and year 2006-2015, written ordered by dept, year."""
    return written_report(
        _totals(spark, tables_dir).select("year", DEPT, "total"),
        "dept_year_enrolment",
        [DEPT, "year"],
    )


DEPT_YEAR_ENROLMENT_SQL = f"""
SELECT year, dept, sum(enrolled)::BIGINT AS total FROM {sql.year_rows('dept_enrolment', 'dept')} AS r
GROUP BY ALL"""


def dept_year_enrolment_by_campus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department yearly enrolment 2006-2015 by campus and career level."""
    return forecast.year_totals(
        dept_enrolment(spark, tables_dir), DEPT, extra_keys=("campus", "career"), with_rows=True
    ).select("year", DEPT, "campus", "career", "total", "n_rows")


DEPT_YEAR_ENROLMENT_BY_CAMPUS_SQL = f"""
SELECT year, dept, campus, career, sum(enrolled)::BIGINT AS total, count(*)::BIGINT AS n_rows
FROM {sql.year_rows('dept_enrolment', 'dept', 'campus, career,')} AS r GROUP BY ALL"""


def dept_complete_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department yearly totals of departments present in at least ten years of 2006-2015."""
    return _complete(spark, tables_dir).select("year", DEPT, "total")


DEPT_COMPLETE_HISTORIES_SQL = f"""
SELECT year, dept, total FROM (
  SELECT *, count(*) OVER (PARTITION BY dept) AS k FROM ({DEPT_YEAR_ENROLMENT_SQL}) AS t) AS c
WHERE k >= 10"""


def dept_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend line per department with a complete history."""
    return forecast.trend_fit(forecast.line_sums(_complete(spark, tables_dir), DEPT), DEPT)


DEPT_TREND_FIT_SQL = f"""
SELECT dept, count(*)::BIGINT AS n, avg(year) AS mean_year, avg(total) AS mean_total,
       regr_slope(total, year) AS slope, regr_intercept(total, year) AS intercept
FROM ({DEPT_COMPLETE_HISTORIES_SQL}) AS h GROUP BY dept"""


def last_point_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mean-and-latest-point department forecast as a lazy DataFrame, not written."""
    sums = forecast.line_sums(_complete(spark, tables_dir), DEPT)
    return forecast.mean_last_point_forecast(sums, DEPT)


def dept_enrolment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast 2016-2020 per department from the line through the series mean and its
    latest point, written as a report ordered by dept, year."""
    return written_report(
        last_point_forecast(spark, tables_dir), "dept_enrolment_forecast", [DEPT, "year"]
    )


DEPT_ENROLMENT_FORECAST_SQL = sql.line_forecast(f"({DEPT_COMPLETE_HISTORIES_SQL})", "dept", "last_point")


def dept_enrolment_forecast_least_squares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast 2016-2020 per department from the least-squares line of yearly totals."""
    sums = forecast.line_sums(_complete(spark, tables_dir), DEPT)
    return forecast.least_squares_forecast(sums, DEPT)


DEPT_ENROLMENT_FORECAST_LEAST_SQUARES_SQL = sql.line_forecast(
    f"({DEPT_COMPLETE_HISTORIES_SQL})", "dept", "least_squares"
)


def dept_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on 2006-2012, forecast 2013-2015 and compare with the actual totals."""
    complete = _complete(spark, tables_dir)
    sums = forecast.line_sums(complete.where(F.col("year") <= BACKTEST_FIT_LAST), DEPT)
    predicted = forecast.least_squares_forecast(sums, DEPT, BACKTEST_YEARS)
    actual = complete.where(F.col("year").isin(*BACKTEST_YEARS)).select(
        DEPT, "year", F.col("total").alias("actual")
    )
    return predicted.join(actual, [DEPT, "year"]).select(
        DEPT, "year", "forecast", "actual", (F.col("forecast") - F.col("actual")).alias("error")
    )


DEPT_FORECAST_BACKTEST_SQL = f"""
WITH p AS ({sql.line_forecast(f"(SELECT * FROM ({DEPT_COMPLETE_HISTORIES_SQL}) AS c WHERE year <= 2012)",
                          "dept", "least_squares", BACKTEST_YEARS)}),
a AS ({DEPT_COMPLETE_HISTORIES_SQL})
SELECT p.dept, p.year, p.forecast, a.total AS actual, p.forecast - a.total AS error
FROM p JOIN a ON a.dept = p.dept AND a.year = p.year"""
