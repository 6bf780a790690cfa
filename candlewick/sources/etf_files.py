"""Fund text files: ``<symbol>.us.txt`` in the layout ``Date,Open,High,Low,Close,Volume,OpenInt``.

Dates are ISO ``yyyy-MM-dd`` and cells are clean numbers.  The loader maps
them onto the bar columns the feature jobs use, so fund files feed the same
indicator code as the daily-bar CSV files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.functions.cells import iso_date
from candlewick.sources.bar_files import LOADED_COLUMNS

ETF_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType(), True),
        T.StructField("open", T.DoubleType(), True),
        T.StructField("high", T.DoubleType(), True),
        T.StructField("low", T.DoubleType(), True),
        T.StructField("close", T.DoubleType(), True),
        T.StructField("volume", T.LongType(), True),
        T.StructField("open_int", T.LongType(), True),
    ]
)

# Symbol of a fund file: the name before ".us.txt", upper-cased.
ETF_SYMBOL_PATTERN = r"([^/]+)\.us\.txt$"

ETF_NUMBERS = ("low", "open", "volume", "high", "close")


def etf_symbol(path: str | Column) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.upper(F.regexp_extract(p, ETF_SYMBOL_PATTERN, 1))


def load_etf_lines(lines: DataFrame) -> DataFrame:
    """Fund lines as bars: ISO dates typed, volume as double, adj_close = close.

    Rows with a NULL or NaN price or volume are dropped; repeated lines stay.
    """
    typed = lines.select(
        etf_symbol("file_path").alias("symbol"),
        iso_date(F.col("date")).alias("date"),
        F.col("low").cast("double").alias("low"),
        F.col("open").cast("double").alias("open"),
        F.col("volume").cast("double").alias("volume"),
        F.col("high").cast("double").alias("high"),
        F.col("close").cast("double").alias("close"),
        F.col("close").cast("double").alias("adj_close"),
        F.col("file_path"),
        F.col("line_no").cast("int").alias("line_no"),
    )
    complete = F.lit(True)
    for c in ETF_NUMBERS:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return typed.filter(complete).select(*LOADED_COLUMNS)


def read_etf_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of fund text files, numbered as :func:`read_bar_csv_lines` numbers bar lines."""
    raw = (
        spark.read.schema(ETF_TEXT_SCHEMA)
        .option("header", True)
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
        *ETF_TEXT_SCHEMA.fieldNames(),
    )
