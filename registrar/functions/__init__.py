"""Column expressions shared by the jobs; all are Spark built-ins and run inside codegen."""

from registrar.functions.grid import (
    GRID_DAYS,
    GRID_SLOTS,
    grid_pairs,
    hour_label,
    is_grid_pair,
    meeting_days,
)
from registrar.functions.text import (
    UNSCHEDULED_DAYS,
    UNSCHEDULED_ROOMS,
    UNSCHEDULED_SLOT,
    clean_text,
    int_text,
    term_year,
)

__all__ = [
    "GRID_DAYS",
    "GRID_SLOTS",
    "UNSCHEDULED_DAYS",
    "UNSCHEDULED_ROOMS",
    "UNSCHEDULED_SLOT",
    "clean_text",
    "grid_pairs",
    "hour_label",
    "int_text",
    "is_grid_pair",
    "meeting_days",
    "term_year",
]
