"""Direction-model preparation, metrics, fitting, tuning and persistence on small inputs."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import functions as F

from candlewick.operators import cleaning, features
from candlewick.operators import model as M
from candlewick.plans import training
from candlewick.sources.bar_files import read_bar_csv
from candlewick.sources.etf_files import load_etf_lines, read_etf_text_lines


def test_assembly_skips_null_and_nan_but_keeps_infinity(spark):
    df = spark.createDataFrame(
        [("f", i, "S", None, 1, v) for i, v in enumerate([1.0, None, float("nan"), float("inf")])],
        "file_path string, line_no int, symbol string, date date, label int, x double",
    )
    out = M.assemble(df, cols=("x",)).orderBy("line_no").collect()
    assert [r["features"][0] for r in out] == [1.0, math.inf]


def test_scaling_divides_by_sample_stddev(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],), ([5.0, 5.0],)], "features array<double>")
    out = M.scale_by_own_stddev(df).select(vector_to_array("scaled_vec").alias("s")).collect()
    assert sorted(tuple(r["s"]) for r in out) == [(0.5, 0.0), (1.5, 0.0), (2.5, 0.0)]


def test_hard_auc_is_balanced_accuracy(spark):
    rows = [(1.0, 1)] * 3 + [(0.0, 1), (1.0, 0), (0.0, 0)]
    df = spark.createDataFrame(rows, "prediction double, label int")
    assert M.hard_auc(df).first()["auc_hard"] == pytest.approx(0.625)
    conf = M.confusion(df).first()
    assert (conf["tp"], conf["fp"], conf["tn"], conf["fn"]) == (3, 1, 1, 1)
    assert conf["accuracy"] == pytest.approx(4 / 6)
    only0 = spark.createDataFrame([(p, 0) for p, _ in rows], "prediction double, label int")
    only1 = spark.createDataFrame([(p, 1) for p, _ in rows], "prediction double, label int")
    assert M.hard_auc(only0).first()["auc_hard"] == 0.0
    assert M.hard_auc(only1).first()["auc_hard"] == 1.0


def test_margin_auc_counts_ties_as_half(spark):
    from pyspark.ml.linalg import Vectors

    rows = [(Vectors.dense([-m, m]), y) for m, y in [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (-0.3, 0), (0.5, 1)]]
    df = spark.createDataFrame(rows, ["rawPrediction", "label"])
    out = M.margin_auc(spark, df).first()
    # Positives 0.9, 0.5, 0.5 against negatives 0.5, 0.1, -0.3: 7 wins and 2 ties out of 9 pairs.
    assert out["margin_auc"] == pytest.approx(8 / 9)
    assert (out["n_pos"], out["n_neg"]) == (3, 3)


def test_split_is_seeded_disjoint_and_independent_of_partitioning(spark, sf_small):
    a = training.split_train_test(spark, sf_small)
    b = training.split_train_test(spark, sf_small)
    assert a.exceptAll(b).count() == 0
    rows = a.collect()
    n = len(rows)
    n_train = sum(r["side"] == "train" for r in rows)
    assert abs(n_train - 0.7 * n) <= 4 * math.sqrt(n * 0.7 * 0.3)
    assert len({(r["file_path"], r["line_no"]) for r in rows}) == n
    c = a.repartition(5).select("file_path", "line_no", M.split_side().alias("side"))
    assert c.exceptAll(a).count() == 0


def _separable(spark):
    rows = []
    for i in range(200):
        x = (i % 20) / 10.0 - 1.0
        y = 1 if x + 0.05 * ((i * 7) % 5 - 2) > 0 else 0
        rows.append((f"p{i}", i, [x, 0.3 * ((i * 13) % 7 - 3)], y))
    df = spark.createDataFrame(rows, "file_path string, line_no int, features array<double>, label int")
    return M.scale_by_own_stddev(df)


def test_svm_prediction_follows_margin_sign(spark):
    data = _separable(spark)
    svm = M.svm(maxIter=50).fit(data)
    scored = M.score(svm, data)
    bad = scored.filter((F.col("prediction") == 1.0) != (F.col("raw_margin") > 0)).count()
    assert bad == 0
    assert M.hard_auc(scored).first()["auc_hard"] > 0.9


def test_small_grid_picks_best_mean_metric(spark):
    data = _separable(spark)

    def small_grid(est):
        return ParamGridBuilder().addGrid(est.regParam, [0.01, 1.0]).addGrid(est.maxIter, [10]).build()

    rows, best = training.cross_validate(spark, data, folds=2, grid_builder=small_grid)
    out = rows.collect()
    assert len(out) == 2 and sum(r["is_best"] for r in out) == 1
    top = max(out, key=lambda r: r["mean_metric"])
    assert top["is_best"] and 0 <= top["mean_metric"] <= 1
    assert best.stages[-1].getRegParam() == top["reg_param"]


def _one_setting(est):
    return ParamGridBuilder().addGrid(est.maxIter, [5]).build()


def test_walk_forward_folds_follow_their_training_rows(spark):
    rows = M.with_vector(_separable(spark).drop("vec", "scaled_vec")).withColumn("date", F.expr("date_add(date'2020-01-01', int(line_no div 50))"))
    folded = training.walk_forward_folds(rows).cache()
    for k in range(folded.agg(F.max("checks")).first()[0].bit_length()):
        fit_rows, check_rows = (folded.where(F.col(side).bitwiseAND(1 << k) > 0) for side in ("fits", "checks"))
        assert fit_rows.agg(F.max("date")).first()[0] < check_rows.agg(F.min("date")).first()[0]
    metrics, best = training.walk_forward_tune(spark, rows, grid_builder=_one_setting)
    assert metrics.count() == 1 and len(best.stages) == 2


def test_forward_training_counts_every_assembled_row(spark, sf_small):
    out = tempfile.mkdtemp(prefix="forward-")
    r = training.train_forward_direction_model(spark, sf_small, out, grid_builder=_one_setting).first()
    assert r["n_train"] + r["n_test"] + r["n_unlabelled"] == training.assemble_features(spark, sf_small).count()
    assert r["n_unlabelled"] > 0 and 0 <= r["auc_hard"] <= 1 and os.path.isdir(os.path.join(out, "svmModel"))


def test_save_fails_on_existing_folder_and_overwrite_replaces(spark):
    data = _separable(spark)
    first = M.svm(maxIter=20, regParam=0.01).fit(data)
    second = M.svm(maxIter=20, regParam=1.0).fit(data)
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "svmModel")
    training.save_svm(first, path)
    with pytest.raises(Exception):
        training.save_svm(second, path)
    assert list(training.load_svm(path).coefficients) == list(first.coefficients)
    training.save_svm(second, path, overwrite=True)
    loaded = training.load_svm(path)
    assert list(loaded.coefficients) == list(second.coefficients) and loaded.intercept == second.intercept
    same = M.score(loaded, data).select("prediction").collect() == M.score(second, data).select("prediction").collect()
    assert same


def test_loading_a_missing_model_fails_clearly():
    with pytest.raises(FileNotFoundError):
        training.load_svm(os.path.join(tempfile.mkdtemp(prefix="none-"), "svmModel"))


def test_latest_assembled_row_per_symbol(spark):
    rows = [("A", None, "f", 1), ("A", "2020-01-02", "f", 3), ("A", "2020-01-02", "g", 2), ("B", "2020-01-01", "h", 9)]
    df = spark.createDataFrame(rows, "symbol string, date string, file_path string, line_no int").withColumn(
        "date", F.to_date("date")
    )
    out = {r["symbol"]: (r["file_path"], r["line_no"]) for r in training.latest_assembled(df).collect()}
    assert out == {"A": ("g", 2), "B": ("h", 9)}


def test_the_latest_bars_and_their_model_share_one_feature_table(spark, sf_small, monkeypatch):
    built, whole = [], training.bar_features
    monkeypatch.setattr(training, "bar_features", lambda *args: built.append(1) or whole(*args))
    assert training.score_latest_bars(spark, sf_small).count() > 0
    assert len(built) == 1


def test_a_folder_of_csv_files_is_enough_to_train_save_and_score(spark):
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    day = datetime.date(2020, 1, 1)
    for symbol, step in (("AA", 37), ("nyse/BB", 41)):
        os.makedirs(os.path.dirname(os.path.join(folder, symbol)), exist_ok=True)
        with open(os.path.join(folder, f"{symbol}.csv"), "w") as f:
            f.write("Date,Low,Open,Volume,High,Close,Adjusted Close\n")
            for i in range(150):
                close = 50 + (i * step) % 23
                date = (day + datetime.timedelta(i)).strftime("%d-%m-%Y")
                f.write(f"{date},{close - 1},{close},{100 + i % 5},{close + 2},{close},{close}\n")
            f.write("Date,Low,Open,Volume,High,Close,Adjusted Close\n,1,1,1,1,1,1\n\"\",1,1,1,1,1,1\n")
    r = training.train_from_bar_files(spark, folder, out, grid_builder=_one_setting).first()
    assert (r["n_files"], r["n_lines"], r["n_clean"]) == (2, 306, 300)
    assert 200 < r["n_train"] + r["n_test"] <= 300
    rows = M.assemble(features.bar_features(cleaning.clean_bars(read_bar_csv(spark, folder))))
    scored = training.score_with_saved_model(os.path.join(out, "svmModel"), rows)
    assert scored.count() == r["n_train"] + r["n_test"]


def test_a_saved_model_scores_a_folder_of_fund_files(spark):
    folder, model = tempfile.mkdtemp(), os.path.join(tempfile.mkdtemp(), "svmModel")
    day = datetime.date(2020, 1, 1)
    for symbol, days in (("xa", 120), ("xb", 90), ("short", 3)):
        with open(os.path.join(folder, f"{symbol}.us.txt"), "w") as f:
            f.write("Date,Open,High,Low,Close,Volume,OpenInt\n")
            for i in range(days):
                close = 20 + (i * 7) % 11
                f.write(f"{day + datetime.timedelta(i)},{close},{close + 1.5},{close - 1},{close},{100 + i % 3},0\n")
    rows = M.assemble(features.bar_features(load_etf_lines(read_etf_text_lines(spark, folder)))).coalesce(1).cache()
    scaled = M.scale_by_own_stddev(rows)
    training.save_svm(M.svm(maxIter=5).fit(scaled), model)
    judged = M.score(training.load_svm(model), scaled).collect()
    got = {r["symbol"]: r for r in training.score_fund_files(spark, folder, model).collect()}
    assert {s: r["n_lines"] for s, r in got.items()} == {"XA": 120, "XB": 90, "SHORT": 3}
    assert (got["SHORT"]["n_scored"], got["SHORT"]["n_up"], got["SHORT"]["accuracy"]) == (0, 0, None)
    for symbol in ("XA", "XB"):
        scored = [r for r in judged if r["symbol"] == symbol]
        assert got[symbol]["n_scored"] == len(scored) > 50
        assert got[symbol]["accuracy"] == pytest.approx(sum(r["label"] == r["prediction"] for r in scored) / len(scored))
    none = training.score_fund_files(spark, os.path.join(folder, "short.us.txt"), model).first()
    assert (none["n_lines"], none["n_scored"], none["accuracy"]) == (3, 0, None)
