"""Monitoring jobs against their SQL statements and known p-values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnwise.functions.mathx import _upper_gamma_half_integer
from churnwise.plans import monitoring as J
from tests.compare import assert_same_rows

CASES = [
    (J.weekly_risk_trend, J.WEEKLY_RISK_TREND_SQL, ["week_start"]),
    (J.ks_feature_drift, J.KS_FEATURE_DRIFT_SQL, ["week_start", "feature"]),
    (J.chi2_feature_drift, J.CHI2_FEATURE_DRIFT_SQL, ["week_start", "feature"]),
    (J.score_drift, J.SCORE_DRIFT_SQL, ["week_start"]),
    (J.score_ks_drift, J.SCORE_KS_DRIFT_SQL, ["month"]),
    (J.positive_rate_drift, J.POSITIVE_RATE_DRIFT_SQL, ["week_start"]),
    (J.latency_p95, J.LATENCY_P95_SQL, ["day"]),
    (J.error_rate, J.ERROR_RATE_SQL, ["day"]),
    (J.volume_drop, J.VOLUME_DROP_SQL, ["day"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql, key):
    assert_same_rows(job(spark, sf001), duck.sql(sql), key, rel=1e-7, abs_=1e-9)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck_odd.sql(sql), key, rel=1e-7, abs_=1e-9)


def test_chi2_upper_tail_known_values():
    # Q(dof/2, x/2) for the chi-square distribution: known critical values.
    assert _upper_gamma_half_integer(1, 3.841458820694124 / 2) == pytest.approx(0.05, abs=1e-9)
    assert _upper_gamma_half_integer(2, 5.991464547107979 / 2) == pytest.approx(0.05, abs=1e-9)
    assert _upper_gamma_half_integer(5, 11.070497693516351 / 2) == pytest.approx(0.05, abs=1e-9)
    assert _upper_gamma_half_integer(2, 0.0) == 1.0


def test_approx_p95_rank_error(spark, sf001):
    got = {r.day: r for r in J.approx_latency_p95(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/request_log.parquet")
    req = (log.where(F.col("event").isin("request_finished", "request_failed")).dropDuplicates(["log_id"])
           .where((F.col("path") == "/predict") & F.col("duration_ms").isNotNull())
           .select(F.to_date("ts").alias("day"), "duration_ms").collect())
    by_day: dict = {}
    for r in req:
        by_day.setdefault(r.day, []).append(r.duration_ms)
    assert set(by_day) == set(got)
    for day, vals in by_day.items():
        p = got[day].p95
        assert got[day].requests == len(vals)
        assert sum(v <= p for v in vals) / len(vals) >= 0.94
        assert sum(v < p for v in vals) / len(vals) <= 0.96
        assert (got[day].level == "critical") == (p > 2000)
