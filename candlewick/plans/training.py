"""Direction-model jobs: split, assemble, scale, fit, tune, score, evaluate and persist.

The end-to-end job (:func:`train_direction_model`) runs the direction-model
workflow step by step:

1. load, clean, label and featurize the bars;
2. split rows 0.7/0.3 by a seeded per-row hash;
3. assemble the ten features (rows with a missing feature are in neither side);
4. scale the training rows by their own standard deviations;
5. tune a linear SVM over 54 settings by 5-fold cross-validation, scored by
   the ROC area of the 0/1 prediction, and refit the best on all training rows;
6. scale the test rows by *their own* standard deviations, score and evaluate;
7. save the SVM to ``<output>/svmModel``, failing if that folder exists.

:func:`leak_free_training` is the corrected variant: the scaler is fitted
inside each fold and on the training rows only, and saved with the SVM.

The assembled rows are written once to the shared checkpoint folder before
tuning, so the hundreds of fits read a stored table instead of re-running
the window pipeline, and a lost executor does not send the job back to the
raw files.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC, LinearSVCModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import session
from candlewick.functions import indicators as ind
from candlewick.operators import features, per_symbol
from candlewick.operators import model as M
from candlewick.operators.cleaning import clean_bars
from candlewick.operators.features import MODEL_FEATURES
from candlewick.operators.shared_fits import Model, fit_together, hard_aucs
from candlewick.plans import bars as bar_jobs
from candlewick.plans.bars import bar_features
from candlewick.sources.bar_files import read_bar_csv
from candlewick.sources.etf_files import load_etf_lines, read_etf_text_lines

SEED = 42
TRAIN_RATIO = 0.7
FOLDS = 5


def stored(df: DataFrame) -> DataFrame:
    """Cut lineage: write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Reading the written files back lets the scan size its partitions by
    ``spark.sql.files.maxPartitionBytes``, so iterative fits run as many
    tasks as the data needs, whatever the partitioning that produced it.
    """
    path = session.run_dir(df.sparkSession, "stored")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- building blocks ----------------------------------------------------------


def split_train_test(spark: SparkSession, tables_dir: str, ratio: float = TRAIN_RATIO, seed: int = SEED) -> DataFrame:
    """Every feature row with its side, ``train`` or ``test``."""
    return bar_features(spark, tables_dir).select("file_path", "line_no", M.split_side(ratio, seed).alias("side"))


def assembled_with_side(spark: SparkSession, tables_dir: str, ratio: float = TRAIN_RATIO, seed: int = SEED) -> DataFrame:
    feats = bar_features(spark, tables_dir)
    return M.assemble(feats).withColumn("side", M.split_side(ratio, seed))


def assembled_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled rows labelled by the next bar's move; the label is NULL on a series' last bar."""
    feats = features.bar_features(bar_jobs.clean_bars(spark, tables_dir), following=True)
    return M.assemble(feats.withColumn("label", ind.forward_label("close", "next_close")))


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.assemble(bar_features(spark, tables_dir))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All assembled rows scaled by the sample standard deviations over all of them."""
    scaled = M.scale_by_own_stddev(assemble_features(spark, tables_dir))
    return scaled.select("file_path", "line_no", "label", "features", vector_to_array("scaled_vec").alias("scaled"))


def scaled_side(spark: SparkSession, tables_dir: str, side: str, seed: int = SEED) -> DataFrame:
    rows = assembled_with_side(spark, tables_dir, seed=seed).filter(F.col("side") == side)
    return M.scale_by_own_stddev(rows)


def fit_base_svm(train_scaled: DataFrame) -> LinearSVCModel:
    return M.svm().fit(train_scaled)


def fit_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the SVM fitted with the base settings on the scaled training side."""
    rows = stored(assembled_with_side(spark, tables_dir).filter(F.col("side") == "train"))
    train = M.scale_by_own_stddev(rows)
    return M.coefficient_rows(spark, fit_base_svm(train))


# --- tuning -------------------------------------------------------------------


def svm_grid(est: LinearSVC) -> list:
    return (
        ParamGridBuilder()
        .addGrid(est.regParam, list(M.GRID_REG_PARAM))
        .addGrid(est.maxIter, list(M.GRID_MAX_ITER))
        .addGrid(est.tol, list(M.GRID_TOL))
        .addGrid(est.fitIntercept, list(M.GRID_FIT_INTERCEPT))
        .build()
    )


def _grid_rows(spark: SparkSession, est: LinearSVC, grid: list, metrics: list[float]) -> DataFrame:
    best = max(range(len(metrics)), key=lambda i: metrics[i])

    def value(pm, param):
        return pm.get(param, est.getOrDefault(param))

    rows = [
        (
            float(value(pm, est.regParam)),
            int(value(pm, est.maxIter)),
            float(value(pm, est.tol)),
            bool(value(pm, est.fitIntercept)),
            float(metrics[i]),
            i == best,
        )
        for i, pm in enumerate(grid)
    ]
    return spark.createDataFrame(
        rows,
        "reg_param double, max_iter int, tol double, fit_intercept boolean, mean_metric double, is_best boolean",
    )


def grid_search(spark: SparkSession, rows: DataFrame, vector: str, scaled: bool, grid_builder=svm_grid):
    """Mean metric of every grid setting over the folds; returns (per-setting rows, best setting).

    ``rows`` has the features in ``vector``, ``label``, and the bit sets
    ``fits`` and ``checks``: which folds a row trains and which it judges.
    All folds and settings are fitted together, to the optimum.  ``maxIter``
    and ``tol`` only say when to stop before it, so settings that differ in
    these alone get the same metric.
    """
    est = M.svm()
    grid = grid_builder(est)
    settings = [est.copy(pm) for pm in grid]
    rows = stored(rows.select(vector_to_array(vector).alias("features"), "label", "fits", "checks"))
    used = rows.agg(F.bit_or("fits"), F.bit_or("checks")).first()
    folds = [k for k in range(63) if (used[0] or 0) & (used[1] or 0) >> k & 1]
    kinds = sorted({(s.getRegParam(), s.getFitIntercept()) for s in settings})
    models = [Model(k, *kind) for kind in kinds for k in folds]
    weights = fit_together(rows.withColumn("sets", F.col("fits")), models, scaled)
    aucs = hard_aucs(rows.withColumn("sets", F.col("checks")), models, weights).reshape(len(kinds), -1).mean(axis=1)
    metrics = [float(aucs[kinds.index((s.getRegParam(), s.getFitIntercept()))]) for s in settings]
    best = max(range(len(grid)), key=lambda i: metrics[i])
    return _grid_rows(spark, est, grid, metrics), settings[best]


def cross_validate(
    spark: SparkSession,
    train: DataFrame,
    stages_before: list | None = None,
    folds: int = FOLDS,
    seed: int = SEED,
    grid_builder=svm_grid,
):
    """Tune the SVM over the grid with seeded hash folds; returns (per-setting rows, best model).

    Folds come from the row hash, so they do not depend on partitioning.
    With ``stages_before`` (the scaler) each fold is scaled by its own training
    rows.  The best setting is fitted again on all of ``train``.
    """
    own = F.expr("shiftleft(1L, fold)")
    data = train.withColumn("fold", M.fold_id(folds, seed).cast("int"))
    data = data.withColumns({"checks": own, "fits": F.lit((1 << folds) - 1).cast("long").bitwiseXOR(own)})
    vector = "vec" if stages_before else "scaled_vec"
    rows, best = grid_search(spark, data, vector, not stages_before, grid_builder)
    return rows, Pipeline(stages=[*(stages_before or []), best]).fit(train)


def tune_svm_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean 5-fold metric of each of the 54 settings, with the best one marked."""
    rows = stored(assembled_with_side(spark, tables_dir).filter(F.col("side") == "train"))
    train = M.scale_by_own_stddev(rows)
    rows, _best = cross_validate(spark, train)
    return rows


def walk_forward_folds(train: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``train`` with time-ordered folds: fold ``i`` trains on dates before cut ``i`` and validates up to cut ``i + 1``.

    The cuts are date quantiles of the training rows (one approximate
    quantile job), so every validation block follows all of its training rows.
    Rows without a date are left out.
    """
    dated = train.filter(F.col("date").isNotNull()).withColumn("_day", F.unix_date("date"))
    probs = [i / (folds + 1) for i in range(1, folds + 1)]
    # with few distinct dates some cuts coincide, or fall on the first date
    first = dated.agg(F.min("_day")).first()[0]
    cuts = sorted({c for c in dated.approxQuantile("_day", probs, 1e-4) if c > first})
    if not cuts:
        raise ValueError("walk-forward folds need rows of at least two dates")
    bits = {"fits": F.lit(0), "checks": F.lit(0)}
    for i, (start, end) in enumerate(zip(cuts, [*cuts[1:], float("inf")])):
        bits["fits"] += F.when(F.col("_day") < start, 1 << i).otherwise(0)
        bits["checks"] += F.when((F.col("_day") >= start) & (F.col("_day") < end), 1 << i).otherwise(0)
    return dated.withColumns({name: bit.cast("long") for name, bit in bits.items()}).drop("_day")


def walk_forward_tune(spark: SparkSession, train: DataFrame, folds: int = FOLDS, grid_builder=svm_grid):
    """Grid search scored on walk-forward folds; returns (per-setting rows, best model refitted on all rows).

    ``train`` has unscaled vectors (``vec``): each fold is scaled by the rows
    before its validation block.
    """
    rows, best = grid_search(spark, walk_forward_folds(train, folds), "vec", False, grid_builder)
    return rows, Pipeline(stages=[M.scaler(), best]).fit(train)


def walk_forward_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean walk-forward metric of each of the 54 settings, with the best one marked."""
    rows = assembled_with_side(spark, tables_dir).filter(F.col("side") == "train")
    metrics, _best = walk_forward_tune(spark, stored(M.with_vector(rows)))
    return metrics


def per_symbol_direction_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tuned and evaluated linear SVM per instrument, fitted inside Spark tasks."""
    rows = assembled_with_side(spark, tables_dir)
    return per_symbol.per_symbol_models(rows)


# --- end-to-end ---------------------------------------------------------------


def _setting_row(spark: SparkSession, svm_model: LinearSVCModel, n_train: int, n_test: int, auc: float) -> DataFrame:
    return spark.createDataFrame(
        [
            (
                n_train,
                n_test,
                float(svm_model.getRegParam()),
                int(svm_model.getMaxIter()),
                float(svm_model.getTol()),
                bool(svm_model.getFitIntercept()),
                float(auc),
            )
        ],
        "n_train bigint, n_test bigint, reg_param double, max_iter int, tol double, fit_intercept boolean, auc_hard double",
    )


def train_on_rows(
    spark: SparkSession, rows: DataFrame, output_dir: str, seed: int = SEED, grid_builder=svm_grid
) -> DataFrame:
    """Tune, evaluate and save a model on assembled rows with a ``side``, whatever they were loaded from.

    The SVM goes to ``<output_dir>/svmModel``, which must not exist.
    """
    rows = stored(rows)
    train = M.scale_by_own_stddev(rows.filter(F.col("side") == "train"))
    test = M.scale_by_own_stddev(rows.filter(F.col("side") == "test"))
    _grid, best = cross_validate(spark, train, seed=seed, grid_builder=grid_builder)
    svm_model = best.stages[-1]
    auc = M.hard_auc(M.score(svm_model, test)).first()["auc_hard"]
    counts = rows.groupBy("side").count().collect()
    n = {r["side"]: int(r["count"]) for r in counts}
    svm_model.save(os.path.join(output_dir, "svmModel"))
    return _setting_row(spark, svm_model, n.get("train", 0), n.get("test", 0), auc)


def train_direction_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Run the whole workflow and save the SVM to ``<output_dir>/svmModel`` (must not exist)."""
    output_dir = output_dir or session.run_dir(spark, "train_direction_model")
    return train_on_rows(spark, assembled_with_side(spark, tables_dir, seed=seed), output_dir, seed)


def train_from_bar_files(
    spark: SparkSession, path: str, output_dir: str, seed: int = SEED, grid_builder=svm_grid
) -> DataFrame:
    """The whole workflow on bar CSV files under ``path`` (a file, folder with its subfolders, or glob).

    An empty date counts as missing, so cleaning drops its line.  Besides the
    chosen setting and its metric, the result counts the files, their data
    lines and the lines left after cleaning.
    """
    loaded = read_bar_csv(spark, path)
    files = F.lit(len(loaded.inputFiles())).cast("bigint")
    loaded = stored(loaded.withColumn("date", F.nullif("date", F.lit(""))))
    clean = clean_bars(loaded)
    counts = [files.alias("n_files"), *(F.lit(df.count()).cast("bigint").alias(n) for n, df in (("n_lines", loaded), ("n_clean", clean)))]
    rows = M.assemble(features.bar_features(clean)).withColumn("side", M.split_side(TRAIN_RATIO, seed))
    return train_on_rows(spark, rows, output_dir, seed, grid_builder).select(*counts, "*")


def train_forward_direction_model(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, seed: int = SEED, grid_builder=svm_grid
) -> DataFrame:
    """The forecasting form of the workflow: the label is the next bar's move.

    The last row of each series has no next bar.  Such rows are in neither
    side; ``n_unlabelled`` counts them.
    """
    output_dir = output_dir or session.run_dir(spark, "train_forward_direction_model")
    rows = stored(assembled_forward(spark, tables_dir).withColumn("side", M.split_side(TRAIN_RATIO, seed)))
    result = train_on_rows(spark, rows.filter("label IS NOT NULL"), output_dir, seed, grid_builder)
    unlabelled = F.lit(rows.filter("label IS NULL").count()).cast("bigint")
    return result.select("n_train", "n_test", unlabelled.alias("n_unlabelled"), *result.columns[2:])


def leak_free_training(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """As the end-to-end job, but the scaler is fitted on training rows only and saved with the SVM."""
    output_dir = output_dir or session.run_dir(spark, "leak_free_training")
    rows = stored(M.with_vector(assembled_with_side(spark, tables_dir, seed=seed)))
    train = rows.filter(F.col("side") == "train")
    test = rows.filter(F.col("side") == "test")
    _grid, best = cross_validate(spark, train, stages_before=[M.scaler()], seed=seed)
    auc = M.hard_auc(best.transform(test)).first()["auc_hard"]
    counts = {r["side"]: int(r["count"]) for r in rows.groupBy("side").count().collect()}
    best.save(os.path.join(output_dir, "directionModel"))
    return _setting_row(spark, best.stages[-1], counts.get("train", 0), counts.get("test", 0), auc)


# --- scoring and metrics --------------------------------------------------------


def _base_model_and_test(spark: SparkSession, tables_dir: str):
    return _base_model_and_test_of(stored(assembled_with_side(spark, tables_dir)))


def _base_model_and_test_of(rows: DataFrame):
    train = M.scale_by_own_stddev(rows.filter(F.col("side") == "train"))
    test = M.scale_by_own_stddev(rows.filter(F.col("side") == "test"))
    return fit_base_svm(train), test


SCORE_COLUMNS = ("file_path", "line_no", "symbol", "date", "label", "raw_margin", "prediction")


def score_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows scored by the base-setting SVM fitted on the training side."""
    svm_model, test = _base_model_and_test(spark, tables_dir)
    return M.score(svm_model, test).select(*SCORE_COLUMNS)


def accuracy_and_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    svm_model, test = _base_model_and_test(spark, tables_dir)
    return M.confusion(M.score(svm_model, test))


def margin_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    svm_model, test = _base_model_and_test(spark, tables_dir)
    return M.margin_auc(spark, M.score(svm_model, test))


def auc_hard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model metric for the fixed rule ``close > sma_15`` over all assembled rows."""
    feats = bar_features(spark, tables_dir).filter(M.is_assemblable())
    pred = F.when(F.col("close") > F.col("sma_15"), F.lit(1.0)).otherwise(F.lit(0.0))
    return M.hard_auc(feats.withColumn("prediction", pred))


# --- persistence ----------------------------------------------------------------


def save_svm(svm_model: LinearSVCModel, path: str, overwrite: bool = False) -> None:
    """Write the SVM to ``path``; without ``overwrite`` an existing folder is an error."""
    (svm_model.write().overwrite() if overwrite else svm_model.write()).save(path)


def load_svm(path: str) -> LinearSVCModel:
    """Read an SVM saved by :func:`save_svm`; a missing folder raises ``FileNotFoundError``."""
    try:
        return LinearSVCModel.load(path)
    except Exception as exc:
        if "does not exist" in str(exc) or "Path does not exist" in str(exc) or "FileNotFound" in str(exc):
            raise FileNotFoundError(f"no saved model at {path}") from exc
        raise


def save_direction_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Fit the SVM, save it to a new ``<output>/svmModel`` and return the weights read back."""
    output_dir = output_dir or session.run_dir(spark, "save_direction_model")
    svm_model, _test = _base_model_and_test(spark, tables_dir)
    path = os.path.join(output_dir, "svmModel")
    save_svm(svm_model, path, overwrite=False)
    return M.coefficient_rows(spark, load_svm(path))


def overwrite_direction_model(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Save the SVM over whatever is in ``<output>/svmModel`` and return the weights read back."""
    output_dir = output_dir or session.run_dir(spark, "overwrite_direction_model")
    svm_model, _test = _base_model_and_test(spark, tables_dir)
    path = os.path.join(output_dir, "svmModel")
    save_svm(svm_model, path, overwrite=True)
    return M.coefficient_rows(spark, load_svm(path))


def score_with_saved_model(model_path: str, assembled: DataFrame) -> DataFrame:
    """Score assembled rows with a saved SVM, scaling them by their own standard deviations."""
    svm_model = load_svm(model_path)
    return M.score(svm_model, M.scale_by_own_stddev(assembled)).select(*SCORE_COLUMNS)


def score_fund_files(spark: SparkSession, path: str, model_path: str) -> DataFrame:
    """Whether a saved model holds for funds: its accuracy per fund over the text files under ``path``.

    The usable rows of all funds are scaled together.  A fund with too few
    lines for the indicators keeps its row, without an accuracy.
    """
    funds = stored(load_etf_lines(read_etf_text_lines(spark, path)))
    rows = stored(M.assemble(features.bar_features(funds)))
    loaded = funds.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_lines"))
    if rows.isEmpty():  # nothing to take standard deviations from
        scored = rows.withColumn("prediction", F.lit(0.0))
    else:
        scored = score_with_saved_model(model_path, rows)
    hits = scored.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.col("label") == 1).alias("n_up"),
        F.count_if(F.col("prediction") == 1.0).alias("n_up_predicted"),
        F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("accuracy"),
    )
    return loaded.join(hits, "symbol", "left").na.fill(0, ["n_scored", "n_up", "n_up_predicted"])


def latest_assembled(assembled: DataFrame) -> DataFrame:
    """Each symbol's last assembled row in series order.

    ``max_by`` over the series-order key has a partial aggregate, so a symbol
    with many rows still ships one row per task.
    """
    order_key = F.struct(F.col("date"), F.col("file_path"), F.col("line_no"))
    cols = [c for c in assembled.columns if c != "symbol"]
    last = assembled.groupBy("symbol").agg(F.max_by(F.struct(*cols), order_key).alias("_last"))
    return last.select("symbol", *[F.col(f"_last.{c}").alias(c) for c in cols])


def load_saved_model_and_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a fitted SVM, then score all assembled rows with the model loaded from its folder."""
    folder = session.run_dir(spark, "load_saved_model_and_score")
    save_direction_model(spark, tables_dir, folder)
    return score_with_saved_model(os.path.join(folder, "svmModel"), assemble_features(spark, tables_dir))


def score_latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily prediction run: each symbol's latest assembled bar scored by a saved model."""
    path = os.path.join(session.run_dir(spark, "score_latest_bars"), "svmModel")
    rows = stored(assembled_with_side(spark, tables_dir))
    svm_model, _test = _base_model_and_test_of(rows)
    save_svm(svm_model, path)
    scored = score_with_saved_model(path, stored(latest_assembled(rows.drop("side"))))
    return scored.select("symbol", "date", "file_path", "line_no", "raw_margin", "prediction")


def feature_summary_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each model feature over assembled rows."""
    feats = bar_features(spark, tables_dir).filter(M.is_assemblable())
    aggs = []
    for c in MODEL_FEATURES:
        aggs += [
            F.count(c).alias(f"{c}__n"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__sd"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    wide = feats.agg(*aggs)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"{c}__n").alias("n"),
                    F.col(f"{c}__mean").alias("mean"),
                    F.col(f"{c}__sd").alias("stddev"),
                    F.col(f"{c}__min").alias("min"),
                    F.col(f"{c}__max").alias("max"),
                )
                for i, c in enumerate(MODEL_FEATURES)
            ]
        )
    )
    return wide.select(stacked)


def approx_feature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of each model feature (mergeable sketches)."""
    feats = bar_features(spark, tables_dir).filter(M.is_assemblable())
    probs = [0.25, 0.5, 0.75, 0.99]
    wide = feats.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in MODEL_FEATURES])
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.col(c)[0].alias("q25"),
                    F.col(c)[1].alias("q50"),
                    F.col(c)[2].alias("q75"),
                    F.col(c)[3].alias("q99"),
                )
                for c in MODEL_FEATURES
            ]
        )
    )
    return wide.select(stacked)

