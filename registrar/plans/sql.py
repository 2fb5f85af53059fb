"""SQL fragments for the reference queries that state, in plain SQL over the
stored tables, what each job returns. Tests run them on an independent engine
and compare. They mirror the definitions in ``registrar.functions``.
"""

from __future__ import annotations

from registrar.functions.grid import GRID_DAYS, GRID_SLOTS


def trimmed(c: str) -> str:
    """Text trimmed of spaces, empty as null."""
    return f"NULLIF(trim({c}), '')"


def integer(c: str, kind: str = "INTEGER") -> str:
    """Trimmed text as an integer when it is an optional '-' and digits that fit."""
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') "
        f"THEN TRY_CAST(trim({c}) AS {kind}) END)"
    )


def year(term: str) -> str:
    """All-digit second word of the trimmed term."""
    word = f"split_part(trim({term}), ' ', 2)"
    return f"(CASE WHEN regexp_full_match({word}, '[0-9]+') THEN TRY_CAST({word} AS INTEGER) END)"


GRID_DAYS_SQL = "(" + ", ".join(f"'{d}'" for d in GRID_DAYS) + ")"
GRID_SLOTS_SQL = "(" + ", ".join(f"'{s}'" for s in GRID_SLOTS) + ")"
GRID_PAIRS_SQL = (
    "(SELECT d AS day, s AS time_slot FROM unnest(["
    + ", ".join(f"'{d}'" for d in GRID_DAYS)
    + "]) AS g1(d), unnest(["
    + ", ".join(f"'{s}'" for s in GRID_SLOTS)
    + "]) AS g2(s))"
)


def meetings(where: str = "TRUE") -> str:
    """Scheduled class rows, trimmed, as a subquery."""
    return f"""(SELECT * FROM (
        SELECT {trimmed('term')} AS term, {trimmed('room')} AS room, {trimmed('days')} AS days,
               {trimmed('time_slot')} AS time_slot, {trimmed('course')} AS course,
               class_nbr, enrolled
        FROM class_schedule) AS m
      WHERE term IS NOT NULL AND room IS NOT NULL AND days IS NOT NULL AND time_slot IS NOT NULL
        AND room NOT IN ('Unknown', 'Arr Arr') AND days <> 'UNKWN' AND time_slot <> 'Unknown'
        AND {where})"""


def bookings(where: str = "TRUE") -> str:
    """One row per meeting and day, as a subquery."""
    return f"""(SELECT *, unnest(CASE WHEN contains(days, '-') THEN ['M', 'T', 'W', 'R', 'F']
                                   ELSE string_split(days, '') END) AS day
      FROM {meetings(where)} AS k)"""


def offerings(table: str, first: int | None, last: int | None) -> str:
    """Trimmed (term, course) rows of a schedule within an inclusive term_id range."""
    cond = ["TRUE"]
    if first is not None:
        cond.append(f"term_id >= {first}")
    if last is not None:
        cond.append(f"term_id <= {last}")
    return f"""(SELECT * FROM (
        SELECT term_id, {trimmed('term')} AS term, {trimmed('course')} AS course, *
               EXCLUDE (term_id, term, course)
        FROM {table} WHERE {' AND '.join(cond)}) AS o
      WHERE term IS NOT NULL AND course IS NOT NULL)"""


def year_rows(table: str, key: str, extra: str = "", non_negative: bool = False) -> str:
    """(year, key, extra..., enrolled) rows of 2006-2015 with a key and an integer enrolment."""
    cond = f"{integer('enrolled')} >= 0" if non_negative else f"{integer('enrolled')} IS NOT NULL"
    return f"""(SELECT {year('term')} AS year, {trimmed(key)} AS {key}, {extra}
           {integer('enrolled')} AS enrolled
    FROM {table}
    WHERE {year('term')} BETWEEN 2006 AND 2015 AND {trimmed(key)} IS NOT NULL AND {cond})"""


def line_forecast(series: str, key: str, kind: str, years=tuple(range(2016, 2021))) -> str:
    """Exact forecast SQL in HUGEINT over a (year, key, total) series subquery."""
    if kind == "least_squares":
        d, nn = "n * sxx - sx * sx", "n * sxy - sx * sy"
    else:
        d, nn = "n * xl - sx", "n * yl - sy"
    year_list = ", ".join(str(y) for y in years)
    return f"""
WITH s AS (SELECT {key}, count(*)::HUGEINT AS n, sum(year - 2006)::HUGEINT AS sx,
                  sum(total)::HUGEINT AS sy, sum((year - 2006) * (year - 2006))::HUGEINT AS sxx,
                  sum((year - 2006)::HUGEINT * total)::HUGEINT AS sxy,
                  max(year - 2006)::HUGEINT AS xl, arg_max(total, year)::HUGEINT AS yl
           FROM {series} AS z GROUP BY {key}),
f AS (SELECT *, {d} AS d, {nn} AS nn FROM s)
SELECT {key}, t AS year, ((sy * d + nn * (n * (t - 2006) - sx)) // (n * d))::BIGINT AS forecast
FROM f, unnest([{year_list}]) AS u(t) WHERE d <> 0"""
