"""Preparing feature rows for the direction model, and scoring and evaluating it.

* The train/test split and the cross-validation folds come from a 64-bit hash
  of a seed and the row key, so they are fixed by the seed and the data alone,
  independent of partitioning and of task retries.
* Assembly keeps rows whose ten features are all present and not NaN
  (infinities pass), as ``VectorAssembler(handleInvalid="skip")`` does.
* Scaling divides by the sample standard deviation without centring
  (``StandardScaler(withMean=False)``); a constant feature scales to 0.
* The metric the model is tuned on is the ROC area of the 0/1 prediction,
  which equals balanced accuracy; it is computed here from four counts in one
  aggregation.
"""

from __future__ import annotations

from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators.features import MODEL_FEATURES

# Base settings of the direction model's linear SVM.
BASE_SVM = {"maxIter": 100, "regParam": 0.01, "tol": 1e-6, "fitIntercept": True}

# The tuning grid: regParam x maxIter x tol x fitIntercept, 54 settings.
GRID_REG_PARAM = (0.01, 0.1, 1.0)
GRID_MAX_ITER = (50, 100, 200)
GRID_TOL = (1e-6, 1e-5, 1e-4)
GRID_FIT_INTERCEPT = (True, False)

ROW_KEY = ("file_path", "line_no")
_UNIT = 2**53


def row_uniform(seed: int, key: tuple[str, ...] = ROW_KEY) -> Column:
    """A number in [0, 1) fixed by the seed and the row key."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key])
    return h.bitwiseAND(F.lit(_UNIT - 1)).cast("double") / F.lit(float(_UNIT))


def split_side(ratio: float = 0.7, seed: int = 42, key: tuple[str, ...] = ROW_KEY) -> Column:
    """``'train'`` with probability ``ratio``, else ``'test'``, per row."""
    if not 0.0 <= ratio <= 1.0:
        raise ValueError("ratio must lie in [0, 1]")
    return F.when(row_uniform(seed, key) < F.lit(ratio), F.lit("train")).otherwise(F.lit("test"))


def fold_id(k: int, seed: int, key: tuple[str, ...] = ROW_KEY) -> Column:
    """Fold number in ``0 .. k-1`` per row, near-equal fold sizes."""
    return F.floor(row_uniform(seed + 1, key) * F.lit(k)).cast("int")


def is_assemblable(cols: tuple[str, ...] = MODEL_FEATURES) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return cond


def assemble(features: DataFrame, cols: tuple[str, ...] = MODEL_FEATURES, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows with all model features present, and the features packed in order into an array (``carry`` columns pass through)."""
    return features.filter(is_assemblable(cols)).select(
        "file_path", "line_no", "symbol", "date", "label", F.array(*[F.col(c) for c in cols]).alias("features"), *carry
    )


def with_vector(df: DataFrame, array_col: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def scaler(input_col: str = "vec", output_col: str = "scaled_vec") -> StandardScaler:
    return StandardScaler(inputCol=input_col, outputCol=output_col, withStd=True, withMean=False)


def scale_by_own_stddev(assembled: DataFrame) -> DataFrame:
    """Scale rows by the sample standard deviations of these same rows (one aggregation job)."""
    vec = with_vector(assembled)
    return scaler().fit(vec).transform(vec)


def svm(**settings) -> LinearSVC:
    params = dict(BASE_SVM)
    params.update(settings)
    return LinearSVC(featuresCol="scaled_vec", labelCol="label", **params)


def coefficient_rows(spark: SparkSession, model: LinearSVCModel, names: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """One row per weight, named by feature, plus ``intercept``."""
    weights = [float(w) for w in model.coefficients.toArray()]
    rows = list(zip(names, weights)) + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, weight double")


def score(model, scaled: DataFrame) -> DataFrame:
    """Margin ``w . x + b`` and the 0/1 prediction (1.0 only for a positive margin)."""
    out = model.transform(scaled)
    return out.withColumn("raw_margin", vector_to_array(F.col("rawPrediction"))[1])


def hard_auc_column(pred: str = "prediction", label: str = "label") -> Column:
    """ROC area of a 0/1 prediction as an aggregate: ``(TPR + TNR) / 2``.

    0.0 when every label is 0 and 1.0 when every label is 1.
    """
    p = F.col(pred) == F.lit(1.0)
    y = F.col(label) == F.lit(1)
    tp = F.count_if(p & y)
    fn = F.count_if(~p & y)
    tn = F.count_if(~p & ~y)
    fp = F.count_if(p & ~y)
    pos, neg = tp + fn, tn + fp
    return (
        F.when(pos == 0, F.lit(0.0))
        .when(neg == 0, F.lit(1.0))
        .otherwise((tp / pos + tn / neg) / F.lit(2.0))
    )


def hard_auc(scored: DataFrame, pred: str = "prediction", label: str = "label") -> DataFrame:
    return scored.agg(hard_auc_column(pred, label).alias("auc_hard"), F.count(F.lit(1)).alias("n_rows"))


def confusion(scored: DataFrame) -> DataFrame:
    """Confusion counts, plain accuracy and balanced accuracy in one aggregation."""
    p = F.col("prediction") == F.lit(1.0)
    y = F.col("label") == F.lit(1)
    out = scored.agg(
        F.count_if(p & y).alias("tp"),
        F.count_if(p & ~y).alias("fp"),
        F.count_if(~p & ~y).alias("tn"),
        F.count_if(~p & y).alias("fn"),
        hard_auc_column().alias("balanced"),
    )
    total = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return out.select(
        "tp", "fp", "tn", "fn", F.try_divide((F.col("tp") + F.col("tn")).cast("double"), total).alias("accuracy"), "balanced"
    )


def margin_auc(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """ROC area of the raw margin (ties count one half); NULL when a label is absent.

    Uses the evaluator without binning (``numBins=0``), which sorts the
    distinct margins in a distributed sort and integrates exactly.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    counts = scored.agg(
        F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") == 0).alias("n_neg")
    ).first()
    n_pos, n_neg = int(counts["n_pos"]), int(counts["n_neg"])
    value = None
    if n_pos > 0 and n_neg > 0:
        ev = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
        )
        value = float(ev.evaluate(scored.withColumn("label", F.col("label").cast("double"))))
    return spark.createDataFrame([(value, n_pos, n_neg)], "margin_auc double, n_pos bigint, n_neg bigint")
