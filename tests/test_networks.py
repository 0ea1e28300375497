"""Network jobs: held-out quality, early-stopping laws and an exact save / reload round trip."""

from __future__ import annotations

import pytest

from churnwise.plans import networks as J


def test_deployed_network(spark, sf001, tmp_path):
    out = {r.split: r for r in J.train_churn_network(spark, sf001, model_dir=str(tmp_path / "m")).collect()}
    assert set(out) == {"train", "validation", "test"}
    assert out["test"].roc_auc > 0.6
    fitted, state = J.load_model(spark, str(tmp_path / "m"))
    assert fitted.width == state.width == 30


def test_roundtrip_is_exact(spark, sf001, tmp_path):
    rows = J.model_roundtrip(spark, sf001, model_dir=str(tmp_path / "rt")).collect()
    assert rows
    assert all(0 <= r.score_before <= 1 and abs(r.score_before - r.score_after) <= 1e-12 for r in rows)
    import shutil
    shutil.rmtree(tmp_path / "rt" / "weights")
    with pytest.raises(FileNotFoundError, match="weights"):
        J.load_model(spark, str(tmp_path / "rt"))


def test_notebook_curve_laws(spark, sf001, tmp_path):
    rows = J.mlp_notebook_training(spark, sf001, out_dir=str(tmp_path)).orderBy("epoch").collect()
    epochs = [r.epoch for r in rows]
    assert epochs == list(range(1, len(rows) + 1))
    best = [r for r in rows if r.is_best]
    assert len(best) == 1
    least = min(r.val_loss for r in rows)
    assert best[0].val_loss == least and all(r.val_loss > least for r in rows if r.epoch < best[0].epoch)
    assert len(rows) == 100 or len(rows) == best[0].epoch + 10
    assert all(r.train_loss > 0 and r.val_loss > 0 for r in rows)
    comp = {r.model for r in spark.read.parquet(str(tmp_path / "comparison")).collect()}
    assert comp == {"majority", "logistic", "mlp"}


def test_small_network(spark, sf001, tmp_path):
    out = {r.split: r for r in J.small_mlp_training(spark, sf001, out_dir=str(tmp_path)).collect()}
    assert set(out) == {"train", "validation", "test"}
    # Predicting the share of customers who leave for everyone errs by share * (1 - share).
    share = spark.read.parquet(f"{sf001}/customer_base.parquet").selectExpr("avg(int(Churn = 'Yes'))").first()[0]
    assert out["test"].mse < share * (1 - share)


def test_learning_curve_marks_the_kept_epoch(spark, sf001, tmp_path):
    rows = J.network_learning_curve(spark, sf001, model_dir=str(tmp_path)).orderBy("epoch").collect()
    assert [r.epoch for r in rows] == list(range(1, len(rows) + 1))
    best = min(rows, key=lambda r: (r.val_loss, r.epoch))
    assert [r.epoch for r in rows if r.is_best] == [best.epoch]


def test_evaluation_judges_every_model_on_the_same_rows(spark, sf001, tmp_path):
    rows = {r.model: r for r in J.model_evaluation(spark, sf001, model_dir=str(tmp_path)).collect()}
    assert set(rows) == {"network", "majority", "logistic", "decision_tree", "random_forest", "gradient_boosting"}
    assert len({(r.tp + r.fn, r.fp + r.tn) for r in rows.values()}) == 1
    assert all(r.cost == 50 * r.fp + 500 * r.fn for r in rows.values())
    assert rows["majority"].roc_auc is None and not rows["majority"].meets_slo
    assert all(0.5 < r.roc_auc <= 1 for m, r in rows.items() if m != "majority")
