"""Replaying history: models that know only the past, judged by what came next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import session
from candlewick.operators import features
from candlewick.operators import model as M
from candlewick.operators.shared_fits import Model, fit_together
from candlewick.plans.bars import clean_bars

#: Training sets that are fitted together.
MOST_SETS = 60


def forecasting_rows(clean: DataFrame) -> DataFrame:
    """Assembled feature rows with the next bar's move as ``label``, the years of the row and of its outcome, and ``gain``."""
    known = features.bar_features(clean, following=True).where("next_close is not null and date is not null")
    gain = F.when(F.col("close") != 0, (F.col("next_close") - F.col("close")) / F.col("close"))
    outcome = {
        "label": (F.col("next_close") > F.col("close")).cast("int"),
        "year": F.year("date"),
        "outcome_year": F.year("next_date"),
        "gain": gain,
    }
    rows = M.assemble(known.withColumns(outcome), carry=("year", "outcome_year", "gain"))
    return rows.select("file_path", "line_no", "features", *outcome)


def backtest(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """Per calendar year: fit the base SVM on all rows whose outcome was known before it, and score the year's rows.

    The rows are stored once.  The models of all years are fitted together, so
    no year's training reads the earlier years again on its own.
    """
    path = session.run_dir(spark, "backtest")
    forecasting_rows(clean).write.parquet(path)
    rows = spark.read.parquet(path)
    labels = rows.groupBy("outcome_year", "label").count().collect()
    years = sorted(r.year for r in rows.select("year").distinct().collect())
    known = {y: [sum(r["count"] for r in labels if r.outcome_year < y and r.label == k) for k in (0, 1)] for y in years}
    fitted, base = [y for y in years if all(known[y])], M.svm()
    weights = []
    for start in range(0, len(fitted), MOST_SETS):
        some = fitted[start : start + MOST_SETS]
        sets = sum((F.when(F.col("outcome_year") < y, 1 << k).otherwise(0).cast("long") for k, y in enumerate(some)), F.lit(0))
        models = [Model(k, base.getRegParam(), base.getFitIntercept()) for k in range(len(some))]
        weights += fit_together(rows.withColumn("sets", sets), models, scaled=False).tolist()
    # one row per year
    table = [(y, sum(known[y]), dict(zip(fitted, weights)).get(y)) for y in years]
    table = spark.createDataFrame(table, "year int, n_train bigint, weights array<double>")
    margin = F.aggregate(F.zip_with("weights", F.concat("features", F.array(F.lit(1.0))), lambda w, x: w * x), F.lit(0.0), lambda a, b: a + b)
    scored = rows.join(F.broadcast(table), "year").withColumn("prediction", (margin > 0).cast("double"))
    picked, judged = F.col("prediction") == 1.0, F.first(F.col("weights").isNotNull())
    return scored.groupBy("year", "n_train").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.when(judged, F.count_if(picked)).alias("n_picked"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.when(judged, M.hard_auc_column()).alias("auc_hard"),
        F.avg("gain").alias("market_return"),
        F.avg(F.when(picked, F.col("gain"))).alias("pick_return"),
    )


def backtest_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest(spark, clean_bars(spark, tables_dir))
