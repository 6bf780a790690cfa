"""candlewick: daily and intraday market-bar analytics on Spark.

The library loads per-instrument price files, cleans them, labels price
direction, derives technical indicators with window functions, builds bars
from trade prints, and trains, tunes, evaluates and persists a linear SVM on
the resulting feature table.  Everything is expressed with the DataFrame API,
``pyspark.sql.functions`` and ``pyspark.ml`` so that Catalyst plans the work;
Python runs inside tasks only where a recurrence or a per-group model fit has
no built-in equivalent.

Sub-packages:

* ``sources``   - readers for bar lines, CSV bar files, fund text files,
  trade prints and the symbol master.
* ``functions`` - Column builders: cell parsing, the series window spec and
  the indicator formulas.
* ``operators`` - DataFrame -> DataFrame transformations (cleaning, features,
  quality reports, print bars, model preparation and evaluation).
* ``plans``     - end-to-end jobs that take ``(spark, tables_dir)`` and
  return a DataFrame, plus persistence jobs (tables, models, upserts).
* ``streaming`` - Structured Streaming versions of the bar jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
