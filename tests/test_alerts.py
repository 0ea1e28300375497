"""Alert jobs: triggers, routing and the monitoring record follow from the monitoring jobs."""

from __future__ import annotations

import datetime

import pytest

from churnwise.plans import alerts as A
from churnwise.plans import monitoring as Mon
from tests.compare import assert_same_rows


def test_retrain_triggers_follow_drift_counts(spark, sf001):
    trig = {(r.trigger, r.period): r for r in A.retrain_triggers(spark, sf001).collect()}
    ks = Mon.ks_feature_drift(spark, sf001).toPandas()
    chi = Mon.chi2_feature_drift(spark, sf001).toPandas()
    counts = {}
    for df in (ks, chi):
        for w, d in zip(df.week_start, df.drift):
            counts[str(w)] = counts.get(str(w), 0) + int(bool(d))
    drift_rows = {p: r for (t, p), r in trig.items() if t == "drift"}
    assert set(drift_rows) == set(counts)
    for p, r in drift_rows.items():
        prev = str(datetime.date.fromisoformat(p) - datetime.timedelta(days=7))
        assert r.value == counts[p]
        assert r.fired == (counts[p] >= 2 and counts.get(prev, 0) >= 2)


def test_incident_routing_due_times(spark, sf001):
    rows = A.incident_routing(spark, sf001).collect()
    assert rows, "the tables hold fixed incidents, so some alert must be raised"
    play = {(r.alert_kind, r.level): r for r in spark.read.parquet(f"{sf001}/alert_playbook.parquet").collect()}
    for r in rows:
        p = play.get((r.alert_kind, r.level))
        if p is None:
            assert r.action is None and r.due_at is None
        else:
            assert r.action == p.action and r.due_at == r.start + datetime.timedelta(hours=p.deadline_hours)
    keys = [(r.alert_kind, r.level, r.start) for r in rows]
    assert len(keys) == len(set(keys))


def test_monitoring_record(spark, sf001, tmp_path):
    """Every monitored metric has a baseline, alerts name owner and due time, and a rerun adds nothing."""
    path = str(tmp_path / "history")
    rows = A.monitoring_record(spark, sf001, history_path=path).collect()
    assert {r.metric for r in rows} == {
        "latency_p95_ms", "error_rate", "requests", "positive_rate", "mean_score", "confident_share", "uncertain_share",
        "score_ks_p_value", "recall", "accuracy", "precision", "f1", "drifting_features",
        *(f"drift_p_value_{f}" for f in A.DRIFT_FEATURES)}
    # The first day has no days before it to compare its volume with.
    assert all(r.baseline is not None for r in rows if r.metric != "requests")
    assert sum(r.baseline is None for r in rows) <= 1
    assert {r.baseline for r in rows if r.metric == "recall"} == {0.53}
    scores = {r.period: r for r in rows if r.metric == "mean_score"}
    assert {r.baseline for r in scores.values()} == {scores[min(scores)].value}
    planned = {r.level for r in spark.read.parquet(f"{sf001}/alert_playbook.parquet").where("alert_kind = 'latency_p95'").collect()}
    latency = [r for r in rows if r.metric == "latency_p95_ms" and r.level in planned]
    assert latency and all(r.owner and str(r.due_at)[:10] >= r.period for r in latency)
    A.monitoring_record(spark, sf001, history_path=path)
    assert spark.read.parquet(path).count() == len(rows)


@pytest.mark.parametrize("job,sql,key", [
    (A.retrain_triggers, A.RETRAIN_TRIGGERS_SQL, ["trigger", "period"]),
    (A.incident_routing, A.INCIDENT_ROUTING_SQL, ["alert_kind", "level", "start"]),
    (A.drift_summary, A.DRIFT_SUMMARY_SQL, ["week_start"]),
    (A.alert_escalation, A.ALERT_ESCALATION_SQL, ["alert_kind", "started_at"]),
    (A.model_age_trigger, A.MODEL_AGE_TRIGGER_SQL, ["week_start"]),
], ids=["retrain_triggers", "incident_routing", "drift_summary", "alert_escalation", "model_age_trigger"])
def test_matches_sql(spark, sf001, duck, job, sql, key):
    assert_same_rows(job(spark, sf001), duck.sql(sql), key, rel=1e-7)


def test_episodes_escalate_after_two_weeks(spark):
    """Alerts made up for the test: a lasting warning, one that turns critical earlier, and one with a gap."""
    day = lambda n: datetime.datetime(2026, 1, 5) + datetime.timedelta(days=n)
    rows = [("volume", "warning", day(i)) for i in range(20)]
    rows += [("latency_p95", "critical" if i == 3 else "warning", day(i)) for i in range(16)]
    rows += [("positive_rate", "warning", day(i)) for i in (0, 7, 21)] + [("recall", "warning", datetime.datetime(2026, m, 1)) for m in (1, 2)]
    got = {(r.alert_kind, r.started_at): tuple(r)[2:] for r in A.alert_episodes(
        spark.createDataFrame(rows, "alert_kind string, level string, start timestamp_ntz")).collect()}
    assert got == {
        ("volume", day(0)): (day(20), 20, "critical", True, day(14)),
        ("latency_p95", day(0)): (day(16), 16, "critical", False, day(3)),
        ("positive_rate", day(0)): (day(14), 2, "warning", False, day(0)),
        ("positive_rate", day(21)): (day(28), 1, "warning", False, day(21)),
        ("recall", datetime.datetime(2026, 1, 1)): (datetime.datetime(2026, 3, 1), 2, "critical", True, datetime.datetime(2026, 2, 1))}


def test_a_model_ages_until_a_new_one_is_used(spark):
    """Predictions made up for the test: a return to the first version doesn't renew it, and a week may have none."""
    rows = [("v1", datetime.datetime(2026, 1, 7, 6)), ("v2", datetime.datetime(2026, 2, 9)), ("v1", datetime.datetime(2026, 2, 20)),
            ("v1", datetime.datetime(2026, 3, 17))]
    got = A.model_ages(spark.createDataFrame(rows, "model_version string, scored_at timestamp_ntz")).orderBy("week_start").collect()
    assert [(r.model_version, r.age_days, r.fired) for r in got] == [
        ("v1", 4, False), ("v1", 11, False), ("v1", 18, False), ("v1", 25, False), ("v1", 32, True),
        ("v2", 7, False), ("v2", 14, False), ("v2", 21, False), ("v2", 28, False), ("v2", 35, True), ("v2", 42, True)]
