"""The weekly room grid: five weekdays times twelve one-hour slots, 10AM to 10PM.

Time slots are opaque labels such as ``'10:00AM - 10:59AM'`` and are compared
as text, never parsed as times. A day pattern is one letter per meeting day
(``R`` is Thursday); a pattern with a hyphen, such as ``'M-F'``, means Monday
to Friday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday letters of the grid, Monday to Friday; R stands for Thursday.
GRID_DAYS = ("M", "T", "W", "R", "F")
_GRID_HOURS = range(10, 22)


def hour_label(hour: int) -> str:
    """Label of the one-hour slot starting at ``hour`` (0-23), e.g. ``'1:00PM - 1:59PM'``."""
    suffix = "AM" if hour < 12 else "PM"
    h = hour % 12 or 12
    return f"{h}:00{suffix} - {h}:59{suffix}"


GRID_SLOTS = tuple(hour_label(h) for h in _GRID_HOURS)


def meeting_days(days: Column) -> Column:
    """Array of day letters booked by a day pattern: M..F for a hyphenated pattern,
    otherwise each character as written (weekend letters included)."""
    return F.when(days.contains("-"), F.array(*[F.lit(d) for d in GRID_DAYS])).otherwise(
        F.regexp_extract_all(days, F.lit("(?s)."), 0)
    )


def is_grid_pair(day: Column, time_slot: Column) -> Column:
    """True when (day, time_slot) is one of the 60 grid slots."""
    return day.isin(*GRID_DAYS) & time_slot.isin(*GRID_SLOTS)


def grid_pairs() -> Column:
    """A literal array of the 60 (day, time_slot) grid structs, for ``F.inline``."""
    return F.array(
        *[
            F.struct(F.lit(d).alias("day"), F.lit(s).alias("time_slot"))
            for d in GRID_DAYS
            for s in GRID_SLOTS
        ]
    )
