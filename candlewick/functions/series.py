"""The series window specification every indicator shares.

A series is all rows of one instrument.  Rows are ordered by date (NULL
dates first), then by ``file_path`` and ``line_no`` so that rows sharing a
date (repeated lines, the same instrument delivered in two folders) still
have a fixed order.  All indicator windows partition by the same keys and
order by the same columns, so Spark plans a single exchange and a single sort
for the whole feature table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeriesSpec:
    """Keys that split rows into series and columns that order a series."""

    keys: tuple[str, ...] = ("symbol",)
    order: tuple[str, ...] = ("date", "file_path", "line_no")

    def _order_cols(self) -> list[Column]:
        return [F.col(c).asc_nulls_first() for c in self.order]

    def ordered(self) -> WindowSpec:
        """Row order of the series, for ``lag``/``lead``/``row_number``."""
        return Window.partitionBy(*self.keys).orderBy(*self._order_cols())

    def last_rows(self, n: int) -> WindowSpec:
        """The current row and up to ``n - 1`` rows before it (no minimum period)."""
        check_period(n)
        return self.ordered().rowsBetween(-(n - 1), Window.currentRow)

    def up_to_date(self) -> WindowSpec:
        """Every row whose first order column is not after this row's.

        A RANGE frame over the leading order column only, so rows that share
        a date (and all NULL dates) see the same value.
        """
        lead = F.col(self.order[0]).asc_nulls_first()
        return (
            Window.partitionBy(*self.keys)
            .orderBy(lead)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def whole(self) -> WindowSpec:
        return Window.partitionBy(*self.keys)


DAILY = SeriesSpec()
"""Daily bars: one instrument per series, ordered by date, file and line."""


def check_period(n: int) -> int:
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"period must be a positive integer, got {n!r}")
    return n
