"""The per-symbol SVM solver and job on small made-up data."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from candlewick.operators import per_symbol


def _objective(x, y01, w, b, reg):
    y = np.where(y01 > 0, 1.0, -1.0)
    return np.maximum(0.0, 1.0 - y * (x @ w + b)).mean() + reg / 2 * (w @ w)


def _best_by_descent(x, y01, reg):
    """The lowest objective that plain subgradient descent finds in many steps."""
    y, w, b, best = np.where(y01 > 0, 1.0, -1.0), np.zeros(x.shape[1]), 0.0, np.inf
    for t in range(1, 40_001):
        active = y * (x @ w + b) < 1
        step = 1 / (reg * (t + 100))
        w = w - step * (reg * w - y[active] @ x[active] / len(y))
        b = b + min(step, 0.5 / t**0.5) * y[active].sum() / len(y)
        if t % 20 == 0:
            best = min(best, _objective(x, y01, w, b, reg))
    return best


@pytest.mark.parametrize("reg", [0.01, 0.1, 1.0])
def test_solver_reaches_the_optimum(reg):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3)) + [5, 0, 0]
    y = (x[:, 0] - 5 - 0.5 * x[:, 1] + 0.3 * rng.normal(size=400) > 0).astype(int)
    w, b = per_symbol.fit_hinge(x, y, reg)
    assert _objective(x, y, w, b, reg) <= _best_by_descent(x, y, reg) * 1.01


def test_solver_separates():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    y = (x[:, 0] - 0.5 * x[:, 1] > 0).astype(int)
    w, b = per_symbol.fit_hinge(x, y, reg=0.01)
    pred = (x @ w + b > 0).astype(int)
    assert (pred == y).mean() > 0.95 and per_symbol.hard_auc(pred, y) > 0.95


def test_job_returns_one_row_per_symbol(spark):
    rows = []
    for s, n in (("A", 60), ("B", 5)):
        for i in range(n):
            f = [float(i % 7), float((i * 3) % 5)]
            rows.append((s, dt.date(2020, 1, 1) + dt.timedelta(days=i), f"/x/{s}.csv", i + 2, int(i % 7 > 3), f,
                         "train" if i % 10 < 7 else "test"))
    df = spark.createDataFrame(
        rows, "symbol string, date date, file_path string, line_no int, label int, features array<double>, side string"
    )
    out = {r["symbol"]: r for r in per_symbol.per_symbol_models(df).collect()}
    assert set(out) == {"A", "B"}
    assert out["A"]["n_train"] + out["A"]["n_test"] == 60 and out["A"]["auc_hard"] is not None
    assert out["B"]["reg_param"] is None
