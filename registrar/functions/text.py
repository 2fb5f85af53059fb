"""Text cleaning and strict number parsing for registrar extracts.

Extracts carry padded text, empty strings and numbers such as ``' 25'``,
``'TBA'`` or ``'2000000000'`` stored as text. These helpers give every job one
definition of "trimmed", "empty" and "an integer".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registrar placeholders for a section without a room, day pattern or hour.
UNSCHEDULED_ROOMS = ("Unknown", "Arr Arr")
UNSCHEDULED_DAYS = "UNKWN"
UNSCHEDULED_SLOT = "Unknown"

# An optional minus sign and ASCII digits, nothing else (\A and \z so that a
# trailing newline does not pass as the end of the text).
_INTEGER_TEXT = r"\A-?[0-9]+\z"
_DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Text trimmed of leading and trailing spaces, with the empty string as null."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def int_text(c: Column | str, bits: int = 32) -> Column:
    """The trimmed text as an integer when it is an optional '-' and digits that fit.

    Anything else (empty, ``'TBA'``, ``'+5'``, ``'1.5'``, out of range) is null.
    """
    t = F.trim(_col(c))
    kind = {32: "int", 64: "bigint"}[bits]
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast(kind))


def term_year(term: Column | str) -> Column:
    """Calendar year of a term label such as ``'Fall 2015'``.

    The second word of the trimmed label, split on single spaces, when it is
    all digits; null for ``'TBA'``, ``'Fall'`` or a doubled inner space.
    """
    word = F.split_part(F.trim(_col(term)), F.lit(" "), F.lit(2))
    return F.when(word.rlike(_DIGITS), word.try_cast("int"))
