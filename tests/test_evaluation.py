"""Model-quality jobs against their SQL statement, plus the model card's golden figures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise.operators import metrics as M
from churnwise.plans import evaluation as E
from tests.compare import assert_same_rows

CASES = [
    (E.roc_auc, E.ROC_AUC_SQL, ["segment"]),
    (E.average_precision, E.AVERAGE_PRECISION_SQL, ["segment"]),
    (E.confusion_matrix, E.CONFUSION_MATRIX_SQL, None),
    (E.binary_metrics, E.BINARY_METRICS_SQL, None),
    (E.classification_report, E.CLASSIFICATION_REPORT_SQL, ["row"]),
    (E.business_cost, E.BUSINESS_COST_SQL, None),
    (E.weighted_log_loss, E.WEIGHTED_LOG_LOSS_SQL, None),
    (E.squared_error, E.SQUARED_ERROR_SQL, None),
    (E.threshold_sweep, E.THRESHOLD_SWEEP_SQL, ["threshold"]),
    (E.acceptance_gates, E.ACCEPTANCE_GATES_SQL, ["gate", "metric"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql, key):
    actual = job(spark, sf001)
    expected = duck.sql(sql)
    assert_same_rows(actual, expected, key)


def test_model_card_counts(spark):
    counts = spark.createDataFrame([(936, 99, 185, 189)], "tn long, fp long, fn long, tp long")
    r = M.with_rates(counts).first()
    assert r.accuracy == pytest.approx(0.7984, abs=5e-5) and r.precision == pytest.approx(0.6563, abs=5e-5)
    assert r.recall == pytest.approx(0.5053, abs=5e-5) and r.f1 == pytest.approx(0.5710, abs=5e-5)
    c = M.business_cost(counts).first()
    assert c.cost == 97450 and c.always_no_cost == 187000 and round(c.saving_share, 2) == 0.48


def test_average_precision_is_a_step_sum(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double")
    assert round(M.average_precision(df).first().ap, 4) == 0.8333


def test_auc_ties_and_one_class(spark):
    df = spark.createDataFrame([(1, 0.5), (0, 0.5), (1, 0.9), (0, 0.1)], "label int, score double")
    assert M.roc_auc(df).first().auc == pytest.approx((1 + 0.5 + 1 + 1) / 4)
    one = spark.createDataFrame([(1, 0.5), (1, 0.7)], "label int, score double")
    assert M.roc_auc(one).first().auc is None


def test_auc_invariant_under_monotone_transform(spark, sf001):
    scored = E.scored_customers(spark, sf001)
    a = M.roc_auc(scored).first().auc
    b = M.roc_auc(scored.withColumn("score", F.exp(F.col("score") * 3))).first().auc
    assert a == pytest.approx(b, abs=1e-12)
