"""Cleaning loaded bars and setting aside the lines cleaning loses.

Cleaning is three steps, in this order:

1. drop a row with NULL or NaN in any of its eight value columns (even the
   unused ``open`` and ``adj_close``); infinities and the empty symbol pass;
2. type the date strictly as ``dd-MM-yyyy``; other text becomes NULL and the
   row stays, because nulls were already checked;
3. trim spaces around the symbol.

No de-duplication and no range checks happen here; the quality reports in
:mod:`candlewick.operators.quality` look for those problems.  Every step is a
narrow transformation (filter/project), so cleaning never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.cells import dmy_date, is_number_cell
from candlewick.sources.bar_files import BAR_NUMBERS, LOADED_COLUMNS, symbol_from_path

VALUE_COLUMNS = ("symbol", "date") + BAR_NUMBERS


def is_complete() -> Column:
    """No NULL in the value columns and no NaN in the numbers."""
    cond = F.lit(True)
    for c in VALUE_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    for c in BAR_NUMBERS:
        cond = cond & ~F.isnan(c)
    return cond


def drop_incomplete(loaded: DataFrame) -> DataFrame:
    """Rows of ``loaded`` with every value present and no NaN, unchanged."""
    return loaded.filter(is_complete())


def parse_dates(df: DataFrame, text_col: str = "date", out_col: str = "date") -> DataFrame:
    return df.withColumn(out_col, dmy_date(F.col(text_col)))


def trim_symbol(df: DataFrame) -> DataFrame:
    return df.withColumn("symbol", F.trim(F.col("symbol")))


def clean_bars(loaded: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Drop incomplete rows, type the date, trim the symbol (``carry`` columns pass through)."""
    return (
        loaded.filter(is_complete())
        .withColumns({"date": dmy_date(F.col("date")), "symbol": F.trim(F.col("symbol"))})
        .select(*LOADED_COLUMNS, *carry)
    )


def drop_bad_dates(clean: DataFrame) -> DataFrame:
    """Clean bars without the rows whose date did not parse."""
    return clean.filter(F.col("date").isNotNull())


def quarantine_reason() -> Column:
    """Why cleaning drops or damages a loaded row, or NULL when it does not."""
    return (
        F.when(~is_complete(), F.lit("incomplete"))
        .when(dmy_date(F.col("date")).isNull(), F.lit("bad_date"))
        .when(F.trim(F.col("symbol")) == F.lit(""), F.lit("no_symbol"))
    )


def quarantined_lines(loaded: DataFrame) -> DataFrame:
    """Loaded rows that cleaning drops (``incomplete``) or damages (``bad_date``, ``no_symbol``)."""
    return (
        loaded.select(
            "file_path",
            "line_no",
            F.trim(F.col("symbol")).alias("symbol"),
            F.col("date").alias("date_text"),
            quarantine_reason().alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def strict_reason(lines: DataFrame) -> Column:
    """First reason a raw line cannot be a bar, else ``ok``.

    Checked in order: file name, header line, short line, bad number, bad date.
    ``lines`` holds the raw text cells.
    """
    short = F.lit(False)
    bad_number = F.lit(False)
    for c in BAR_NUMBERS:
        cell = F.col(c)
        short = short | cell.isNull()
        bad_number = bad_number | ~is_number_cell(cell) | (cell == F.lit("NaN"))
    return (
        F.when(symbol_from_path("file_path") == F.lit(""), F.lit("bad_file_name"))
        .when(F.col("date") == F.lit("Date"), F.lit("header_line"))
        .when(short, F.lit("short_line"))
        .when(bad_number, F.lit("bad_number"))
        .when(dmy_date(F.col("date")).isNull(), F.lit("bad_date"))
        .otherwise(F.lit("ok"))
    )
