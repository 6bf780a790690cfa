"""Typing of raw text cells, with the semantics of a CSV reader.

Bar files arrive as text.  A cell becomes a double when it is a decimal
number; ``NaN`` and (optionally signed) ``Inf``/``Infinity`` map to the IEEE
special values; everything else (empty, junk such as ``n/a`` or ``#N/A``,
missing cells) becomes NULL.  Dates are read strictly as
``dd-MM-yyyy``.  All of it is built-in expressions, so it stays inside
whole-stage codegen and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of the IEEE special values a bar cell may hold: exactly NaN, and
# Inf or Infinity with an optional sign.
NAN_TEXT = "NaN"
INF_PATTERN = r"^[+-]?Inf(inity)?$"
# Strict day-month-year text: two digits, hyphen, two digits, hyphen, four digits.
DMY_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
DMY_FORMAT = "dd-MM-yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_cell(cell: str | Column) -> Column:
    """Double value of a text cell, or NULL when it is not a number.

    One ``try_cast`` per cell does the parsing; only its special results are
    checked against the accepted spellings, so ``nan`` or ``inf`` in other
    cases give NULL.  (The cast also reads hexadecimal, type-suffixed and
    space-padded numbers, which bar files do not use.)
    """
    c = _col(cell)
    v = c.try_cast("double")
    return (
        F.when(F.isnan(v), F.when(c == F.lit(NAN_TEXT), F.lit(float("nan"))))
        .when(F.abs(v) == F.lit(float("inf")), F.when(c.rlike(INF_PATTERN), v))
        .otherwise(v)
    )


def is_number_cell(cell: str | Column) -> Column:
    """True when ``decimal_cell`` gives a non-NULL value (NaN included)."""
    return decimal_cell(cell).isNotNull()


def dmy_date(cell: str | Column) -> Column:
    """Date of ``dd-MM-yyyy`` text; NULL for any other text or an impossible day."""
    c = _col(cell)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, DMY_FORMAT)).otherwise(
        F.lit(None).cast("date")
    )


def iso_date(cell: str | Column) -> Column:
    """Date of ``yyyy-MM-dd`` text; NULL when it does not parse."""
    c = _col(cell)
    return F.try_to_date(c, "yyyy-MM-dd")
