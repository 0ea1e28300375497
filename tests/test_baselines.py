"""Baseline models: the logistic fit equals an exact Newton solve; held-out quality is real."""

from __future__ import annotations

import numpy as np
import pytest

from churnwise.operators import encode as E
from churnwise.operators.clean import clean_labelled
from churnwise.plans import baselines as J


def _newton(X: np.ndarray, y: np.ndarray, c: float = 1.0) -> np.ndarray:
    Xb = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1]) / c
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = Xb.T @ (p - y) + reg @ w
        h = Xb.T @ (Xb * (p * (1 - p))[:, None]) + reg
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_fit_matches_newton(spark, sf001):
    got = {r.feature: r.coefficient for r in J.logistic_regression_fit(spark, sf001).collect()}
    rows = clean_labelled(spark.read.parquet(f"{sf001}/customer_base.parquet"))
    fitted = E.BASELINE.fit(rows)
    data = fitted.transform(rows, ["label"]).collect()
    X = np.array([r.features for r in data], dtype=float)
    y = np.array([r.label for r in data], dtype=float)
    w = _newton(X, y)
    names = [c[0] for c in fitted.columns] + ["intercept"]
    assert list(got) == names
    for name, ref in zip(names, w):
        assert abs(got[name] - ref) <= max(1e-5, 1e-3 * abs(ref)), (name, got[name], ref)


def test_comparison_shapes(spark, sf001):
    rows = {r.model: r for r in J.baseline_model_comparison(spark, sf001).collect()}
    assert rows["majority"].precision == 0 and rows["majority"].recall == 0 and rows["majority"].roc_auc is None
    assert 0.6 < rows["logistic"].roc_auc <= 1


def test_cross_validation(spark, sf001, tmp_path):
    out = {r.metric: r for r in J.cross_validation_report(spark, sf001, out_dir=str(tmp_path)).collect()}
    assert set(out) == set(J.METRICS)
    assert all(0 <= r.mean <= 1 and r.folds == 5 for r in out.values())
    assert out["roc_auc"].mean > 0.6
    assert spark.read.parquet(str(tmp_path / "per_fold")).count() == 5


def test_trees(spark, sf001):
    rows = {r.model: r for r in J.tree_baselines(spark, sf001).collect()}
    assert set(rows) == {"decision_tree", "random_forest", "gradient_boosting"}
    for r in rows.values():
        assert 0.55 < r.roc_auc <= 1 and 0 <= r.recall <= 1 and 0 <= r.precision <= 1


def test_folds_fitted_together_equal_single_fits(spark, sf001, tmp_path):
    """Each fold's model scores its held-out rows as one that was fitted alone on the other folds."""
    J.cross_validation_report(spark, sf001, k=3, out_dir=str(tmp_path))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    together = {r.fold: r for r in spark.read.parquet(str(tmp_path / "per_fold")).collect()}
    alone = J.Md.scored_metrics(J.logistic_test_scores(rows.where("fold <> 1"), rows.where("fold = 1"))).first()
    assert all(together[1][m] == pytest.approx(alone[m], abs=1e-9) for m in J.METRICS)


def test_no_training_rows_are_named(spark):
    with pytest.raises(ValueError, match="no training rows"):
        J.Md.fit_logistic(spark.createDataFrame([], "features array<double>, label int"))
