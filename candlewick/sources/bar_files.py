"""Daily-bar files: one CSV file per instrument, one bar per line.

The layout is positional and fixed: ``Date,Low,Open,Volume,High,Close,
Adjusted Close``.  Header names are never matched; the first line of every
file is skipped.  The instrument symbol comes from the file name.

Lines reach the library in one of two ways, and both end in the same typed
table:

* as CSV files (:func:`read_bar_csv_lines`), read with a declared all-text
  schema so that no inference pass runs and every cell keeps its raw text;
* as a table of already-split lines (``file_path``, ``line_no`` and the seven
  text cells), the form in which files are staged in the warehouse.

:func:`load_bar_lines` then types the cells with :mod:`candlewick.functions.cells`
and tags each row with its symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.cells import decimal_cell

# Numeric cells 2-7 of a bar line, in file order.
BAR_NUMBERS = ("low", "open", "volume", "high", "close", "adj_close")

# Positional schema of a bar file: all text, so typing is done by our own rules.
BAR_CSV_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ("date",) + BAR_NUMBERS]
)

# Symbol of a bar file: the file name before ".csv", matched case-sensitively
# on the file's URI path (a space there is written %20).
SYMBOL_PATTERN = r".*/([^/]+)\.csv"
# Characters that the dot of the pattern does not match.
LINE_ENDS = ("\n", "\r", "\u0085", "\u2028", "\u2029")

LOADED_COLUMNS = ("symbol", "date") + BAR_NUMBERS + ("file_path", "line_no")


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uri_path(path: str | Column) -> Column:
    """A file path written as a URI path: a space becomes ``%20``."""
    return F.replace(_c(path), F.lit(" "), F.lit("%20"))


def symbol_from_path(path: str | Column) -> Column:
    """Symbol the loader tags a file's rows with; ``""`` when the name does not match.

    Every line of a file asks for it, so plain names are cut at the last slash
    and only other paths are matched with the pattern, which gives the same.
    """
    uri = uri_path(path)
    name = F.substring_index(uri, "/", -1)
    plain = uri.contains("/") & name.endswith(".csv") & (name != ".csv")
    for end in LINE_ENDS:
        plain = plain & ~uri.contains(end)
    return F.when(plain, F.substring(name, F.lit(1), F.length(name) - 4)).otherwise(F.regexp_extract(uri, SYMBOL_PATTERN, 1))


def decoded_symbol(path: str | Column) -> Column:
    """Symbol from the plain file name, with spaces kept and surrounding spaces trimmed.

    ``/x/ AB CD.csv`` gives ``AB CD``; a name without a final ``.csv`` gives ``""``.
    """
    name = F.regexp_extract(_c(path), r"([^/]*)$", 1)
    stem = F.regexp_extract(name, r"^(.*)\.csv$", 1)
    return F.trim(stem)


def load_bar_lines(lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed bars from raw lines: one row per line, none dropped.

    ``lines`` has ``file_path``, ``line_no``, ``date`` and the six numeric
    cells as text.  ``date`` stays text; numbers become doubles (NULL for
    anything that is not a number).  Columns named in ``carry`` (such as
    ``file_mtime``) are passed through after the bar columns.

    Symbol and numbers leave a generator, so filters on them test finished
    values.  On plain columns, every filter would work them out again.  The
    symbol has its own, so that a filter on it spares the numbers of other lines.
    """
    numbers = [decimal_cell(F.col(c).cast("string")).alias(c) for c in BAR_NUMBERS]
    tagged = lines.select("*", F.inline(F.array(F.struct(symbol_from_path("file_path").alias("_symbol")))))
    typed = tagged.select(
        F.col("_symbol").alias("symbol"),
        F.col("date").cast("string").alias("date"),
        F.inline(F.array(F.struct(*numbers))),
        F.col("file_path"),
        F.col("line_no").cast("int").alias("line_no"),
        *[F.col(c) for c in carry],
    )
    return typed.select(*LOADED_COLUMNS, *carry)


def read_bar_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of bar CSV files under ``path`` (a file, folder with its subfolders, or glob).

    The header line of every file is skipped; cells bind by position and
    surplus cells are ignored.  ``file_path`` is the file's URI as Spark
    reports it and ``line_no`` its 1-based line number (data starts at 2).

    Line numbers are recovered without reading a file in one task: within a
    scan split, rows keep file order, so ordering a file's rows by
    (split start, row id) and numbering them gives the line numbers.  This
    assumes files without blank lines or quoted line breaks, which holds for
    bar files.
    """
    raw = (
        spark.read.schema(BAR_CSV_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("recursiveFileLookup", True)
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    in_file = Window.partitionBy("file_path").orderBy("_split", "_row")
    return raw.select(
        "file_path",
        (F.row_number().over(in_file) + F.lit(1)).cast("int").alias("line_no"),
        *BAR_CSV_SCHEMA.fieldNames(),
    )


def read_bar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed bars from CSV files, as :func:`load_bar_lines` gives them."""
    return load_bar_lines(read_bar_csv_lines(spark, path))
