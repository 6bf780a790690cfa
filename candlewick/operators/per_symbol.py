"""One linear SVM per instrument, trained, tuned and evaluated inside Spark tasks.

Spark ML fits one model per job, which does not scale to thousands of
instruments.  Here Spark shuffles the assembled rows by symbol and each
group's rows reach a Python worker through Arrow (``applyInPandas``); the
worker fits a small linear SVM with NumPy for every candidate ``regParam``,
picks the one with the best hard-prediction ROC area on a time-ordered
validation slice, and scores the held-out rows.  Many symbols share a task,
and a symbol's rows are bounded by its trading calendar.

The solver minimizes the same objective as Spark's ``LinearSVC``: mean hinge
loss plus ``regParam / 2 * |w|^2`` with an unpenalized intercept.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_SCHEMA = (
    "symbol string, n_train bigint, n_test bigint, reg_param double, "
    "validation_auc double, auc_hard double, accuracy double"
)


def fit_hinge(x: np.ndarray, y01: np.ndarray, reg: float, widths: tuple[float, ...] = (1.0, 0.3, 0.1, 0.03, 0.01, 0.003)):
    """Linear SVM weights and intercept by Newton steps on a smoothed hinge loss.

    The corner of the loss is replaced by a parabola of the given width, made
    narrower in turn, each fit starting from the last.  At the final width
    the smoothed loss differs from the hinge by 0.0015 at most.
    """
    n, d = x.shape
    signs = np.where(y01 > 0, 1.0, -1.0)
    rows = np.column_stack((x, np.ones(n))) * signs[:, None]
    penalty = np.append(np.full(d, reg), 1e-8)
    theta = np.zeros(d + 1)

    def value(t: np.ndarray, h: float) -> float:
        z = 1 - rows @ t
        return np.where(z > h, z - h / 2, np.maximum(z, 0) ** 2 / (2 * h)).mean() + (penalty * t * t).sum() / 2

    for h in widths:
        for _ in range(50):
            z = 1 - rows @ theta
            slope = penalty * theta - np.clip(z / h, 0, 1) @ rows / n
            bent = rows[(z > 0) & (z < h)]
            curve = bent.T @ bent / (n * h) + np.diag(penalty + 1e-10)
            move = np.linalg.solve(curve, slope)
            step, now = 1.0, value(theta, h)
            while step > 1e-8 and value(theta - step * move, h) > now - 1e-4 * step * (slope @ move):
                step /= 2
            if step <= 1e-8 or slope @ move < 1e-9:
                break
            theta = theta - step * move
    return theta[:d], float(theta[d])


def hard_auc(pred: np.ndarray, label: np.ndarray) -> float:
    pos = label == 1
    neg = ~pos
    if pos.sum() == 0:
        return 0.0
    if neg.sum() == 0:
        return 1.0
    tpr = (pred[pos] == 1).mean()
    tnr = (pred[neg] == 0).mean()
    return float((tpr + tnr) / 2.0)


def _scale(train: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    sd = train.std(axis=0, ddof=1) if len(train) > 1 else np.ones(train.shape[1])
    sd = np.where(np.isfinite(sd) & (sd > 0), sd, np.inf)
    return [a / sd for a in (train, *others)]


def per_symbol_models(
    rows: DataFrame, reg_params: tuple[float, ...] = (0.01, 0.1, 1.0), validation_share: float = 0.2, min_rows: int = 10
) -> DataFrame:
    """Per symbol: tune ``regParam`` on the latest training rows, refit, and evaluate on test rows.

    ``rows`` has ``symbol``, ``date``, ``file_path``, ``line_no``, ``label``,
    ``features`` (array of doubles) and ``side`` (``train``/``test``).
    An infinite feature counts as 0.  A symbol with fewer than ``min_rows``
    training rows, or without a test row, keeps its row but gets no model.
    """
    regs = tuple(float(r) for r in reg_params)

    def per_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        symbol = pdf["symbol"].iloc[0]
        pdf = pdf.sort_values(["date", "file_path", "line_no"], na_position="first", kind="mergesort")
        x_all = np.vstack(pdf["features"].to_numpy()).astype("float64")
        x_all = np.where(np.isfinite(x_all), x_all, 0.0)
        y_all = pdf["label"].to_numpy().astype("int64")
        is_train = (pdf["side"] == "train").to_numpy()
        xtr, ytr = x_all[is_train], y_all[is_train]
        xte, yte = x_all[~is_train], y_all[~is_train]
        empty = pd.DataFrame(
            [(symbol, len(ytr), len(yte), None, None, None, None)],
            columns=["symbol", "n_train", "n_test", "reg_param", "validation_auc", "auc_hard", "accuracy"],
        )
        if len(ytr) < min_rows or len(yte) == 0:
            return empty
        cut = int(len(ytr) * (1 - validation_share))
        fit_x, val_x = _scale(xtr[:cut], xtr[cut:])
        best_reg, best_auc = regs[0], -1.0
        for reg in regs:
            w, b = fit_hinge(fit_x, ytr[:cut], reg)
            auc = hard_auc((val_x @ w + b > 0).astype(int), ytr[cut:])
            if auc > best_auc:
                best_reg, best_auc = reg, auc
        train_x, test_x = _scale(xtr, xte)
        w, b = fit_hinge(train_x, ytr, best_reg)
        pred = (test_x @ w + b > 0).astype(int)
        return pd.DataFrame(
            [(symbol, len(ytr), len(yte), best_reg, best_auc, hard_auc(pred, yte), float((pred == yte).mean()))],
            columns=empty.columns,
        )

    cols = ["symbol", "date", "file_path", "line_no", "label", "features", "side"]
    return rows.select(*cols).groupBy("symbol").applyInPandas(per_symbol, RESULT_SCHEMA)
