"""Weekly job and follow-up jobs against their SQL statements, plus rerun behaviour."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from churnwise.plans import weekly as J
from tests.compare import assert_same_rows

CASES = [
    (J.validate_customer_records, J.VALIDATE_CUSTOMER_RECORDS_SQL, ["snapshot_id"]),
    (J.strict_charge_parse, J.STRICT_CHARGE_PARSE_SQL, ["snapshot_id"]),
    (J.quarantine_report, J.QUARANTINE_REPORT_SQL, ["report_week", "field"]),
    (J.weekly_churn_scoring, J.WEEKLY_CHURN_SCORING_SQL, ["customerID"]),
    (J.label_window_join, J.LABEL_WINDOW_JOIN_SQL, ["snapshot_id"]),
    (J.eligible_population, J.ELIGIBLE_POPULATION_SQL, ["customerID"]),
    (J.cancellation_kpis, J.CANCELLATION_KPIS_SQL, ["quarter", "month"]),
    (J.top_risk_list, J.TOP_RISK_LIST_SQL, ["run_id", "rank"]),
    (J.risk_flag_upsert, J.RISK_FLAG_UPSERT_SQL, ["customerID"]),
    (J.prediction_export, J.PREDICTION_EXPORT_SQL, ["customerID"]),
    (J.inference_log_append, J.INFERENCE_LOG_APPEND_SQL, ["prediction_id"]),
    (J.monthly_performance_review, J.MONTHLY_PERFORMANCE_REVIEW_SQL, ["month"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql, key):
    assert_same_rows(job(spark, sf001), duck.sql(sql), key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck_odd.sql(sql), key)


def test_audit_log_rerun_replaces_partitions(spark, sf001):
    out = tempfile.mkdtemp(prefix="audit-")
    first = J.inference_log_append(spark, sf001, out_dir=out).count()
    again = J.inference_log_append(spark, sf001, out_dir=out).count()
    assert first == again == spark.read.parquet(out).count()


def test_weekly_rerun_is_stable(spark, sf001):
    out = tempfile.mkdtemp(prefix="weekly-")
    a = J.weekly_churn_scoring(spark, sf001, out_dir=out).orderBy("customerID").collect()
    b = J.weekly_churn_scoring(spark, sf001, out_dir=out).orderBy("customerID").collect()
    assert a == b
    export = spark.read.option("header", True).csv(f"{out}/export")
    assert export.columns == ["customerID", "churn", "timestamp"] and export.count() == len(a)
    assert spark.read.parquet(f"{out}/inference_log").count() == len(a)
    assert spark.read.parquet(f"{out}/risk_flags").select("version").distinct().count() == 1
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.where(F.size("errors") == 0).count() == 0


def test_risk_flag_merge_is_idempotent(spark, sf001):
    from churnwise.operators.retention import merge_risk_flags
    from churnwise.plans.weekly import _newest_predictions
    log = spark.read.parquet(f"{sf001}/inference_log.parquet")
    flags = spark.read.parquet(f"{sf001}/risk_flags.parquet")
    once = merge_risk_flags(flags, _newest_predictions(log))
    twice = merge_risk_flags(once, _newest_predictions(log))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_flag_versions_build_on_each_other(spark, sf001, tmp_path):
    root = str(tmp_path / "flags")
    first = sorted(J.risk_flag_upsert(spark, sf001, out_dir=root, version="a").collect())
    again = sorted(J.risk_flag_upsert(spark, sf001, out_dir=root, version="a").collect())
    later = sorted(J.risk_flag_upsert(spark, sf001, out_dir=root, version="b").collect())
    assert first == again == later


def test_performance_history_appends_once(spark, sf001, tmp_path):
    path = str(tmp_path / "perf")
    n = J.monthly_performance_review(spark, sf001, history_path=path).count()
    J.monthly_performance_review(spark, sf001, history_path=path)
    assert spark.read.parquet(path).count() == n


def test_empty_tables(spark, sf001, tmp_path):
    """Without a run there is nothing to export; without a report the scoring job says so."""
    for name in ("inference_log", "weekly_snapshots"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert J.prediction_export(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="weekly_snapshots is empty"):
        J.weekly_churn_scoring(spark, str(tmp_path))


@pytest.mark.parametrize("job", [J.label_window_join, J.monthly_performance_review])
def test_cancellations_are_not_broadcast(spark, sf001, job, monkeypatch):
    """The driver and each task would hold all of them, which small compressed files don't show."""
    plans, within = [], J.R.cancelled_within

    def watched(*args):
        plans.append(within(*args))
        return plans[-1]

    monkeypatch.setattr(J.R, "cancelled_within", watched)
    job(spark, sf001)
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
