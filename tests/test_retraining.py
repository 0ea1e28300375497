"""Retraining sets against plain labelling in SQL; past months against single fits."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from churnwise.operators import encode as E
from churnwise.operators import models as Md
from churnwise.plans import retraining as R
from churnwise.plans.sql_forms import errors_array, trimmed

_ROWS = f"""s AS (SELECT DISTINCT ON (snapshot_id) * FROM weekly_snapshots),
v AS (SELECT *, {trimmed('customerID')} AS c, CAST(report_week AS TIMESTAMP) AS t FROM s WHERE len({errors_array()}) = 0),
g AS (SELECT {trimmed('customerID')} AS c, cancelled_at, recorded_at FROM cancellations),
h AS (SELECT max(recorded_at) AS hz FROM cancellations)"""


def test_monthly_retraining_splits_by_customer(spark, sf001, duck, tmp_path):
    rows = {r.split: r for r in R.monthly_retraining(spark, sf001, model_dir=str(tmp_path)).collect()}
    total, positives = duck.sql(f"""WITH {_ROWS} SELECT count(*), count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM g WHERE g.c = v.c AND g.cancelled_at > t AND g.cancelled_at <= t + INTERVAL 30 DAY))
        FROM v, h WHERE t > hz - INTERVAL 12 MONTH AND t + INTERVAL 30 DAY <= hz""").fetchall()[0]
    assert (sum(r.rows for r in rows.values()), sum(r.positives for r in rows.values())) == (total, positives)
    used = spark.read.parquet(*[str(p) for p in tmp_path.glob("version=*/rows")])
    customers = used.select("customerID").distinct().count()
    assert sum(r.customers for r in rows.values()) == customers  # no customer is in two splits
    assert rows["test"].customers == -(-customers // 5)
    assert rows["test"].positives < 40 or rows["test"].roc_auc > 0.5
    assert all(list(tmp_path.glob(f"version=*/{part}")) for part in ("weights", "features", "quarantine"))


def test_backtest_learns_only_what_was_known(spark, sf001, duck, tmp_path):
    got = {r.month: r for r in R.retraining_backtest(spark, sf001, str(tmp_path)).collect()}
    want = duck.sql(f"""WITH {_ROWS}, m AS (SELECT DISTINCT date_trunc('month', t) AS s FROM v),
        n AS (SELECT s, count(*) AS n, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM g WHERE g.c = v.c AND g.cancelled_at > t
                AND g.cancelled_at <= t + INTERVAL 30 DAY AND g.recorded_at < s)) AS p
              FROM m JOIN v ON t > s - INTERVAL 12 MONTH AND t + INTERVAL 30 DAY <= s GROUP BY s),
        e AS (SELECT date_trunc('month', t) AS s, count(*) AS n, count(*) FILTER (WHERE EXISTS (SELECT 1 FROM g WHERE g.c = v.c
                AND g.cancelled_at > t AND g.cancelled_at <= t + INTERVAL 30 DAY)) AS p
              FROM v, h WHERE t + INTERVAL 30 DAY <= hz GROUP BY ALL)
        SELECT strftime(s, '%Y-%m'), n.n, n.p, e.n, e.p FROM n JOIN e USING (s) WHERE n.p > 0 AND n.p < n.n""").fetchall()
    assert {(r.month, r.train_rows, r.train_positives, r.rows, r.positives) for r in got.values()} == set(want)
    first = min(got)
    assert all(r.kept_auc == r.refit_auc for r in got.values() if r.month == first)

    # The last month's model, fitted alone.
    last, week = max(got), F.col("report_week").cast("timestamp_ntz")
    start, month = F.lit(last + "-01").cast("timestamp_ntz"), F.date_format("report_week", "yyyy-MM")
    closes = week + F.expr("INTERVAL 30 DAYS")
    rows = R.known_outcomes(R.valid_report_rows(spark.read.parquet(f"{sf001}/weekly_snapshots.parquet")),
                            spark.read.parquet(f"{sf001}/cancellations.parquet"))
    train = rows.where((week > start - F.expr("INTERVAL 12 MONTHS")) & (closes <= start)).withColumn(
        "label", F.coalesce(F.col("known_at") < start, F.lit(False)).cast("int"))
    horizon = spark.read.parquet(f"{sf001}/cancellations.parquet").agg(F.max("recorded_at")).first()[0]
    test = rows.where((month == last) & (closes <= R.wall_clock(horizon))).withColumn("label", F.col("known_at").isNotNull().cast("int"))
    fitted = E.BASELINE.fit(train)
    model = Md.fit_logistic(fitted.transform(train, ["label"]))
    alone = R.M.roc_auc(fitted.transform(test, ["label"]).select("label", model.score().alias("score"))).first().auc
    assert got[last].refit_auc == (None if alone is None else pytest.approx(alone, abs=1e-9))


def test_outcomes_at_the_edges_of_the_window(spark):
    """Cancellations made up for the test, at and around both ends of the 30 days after a report."""
    week, day = datetime.date(2026, 1, 5), lambda n, s=0: datetime.datetime(2026, 1, 5) + datetime.timedelta(days=n, seconds=s)
    times = {"a": day(0), "b": day(0, 1), "c": day(30), "d": day(30, 1), "e": day(12)}
    reports = spark.createDataFrame([(c + " ", week) for c in times], "customerID string, report_week date")
    gone = spark.createDataFrame([(c, t, day(40)) for c, t in times.items()] + [("e", day(13), day(20))],
                                 "customerID string, cancelled_at timestamp_ntz, recorded_at timestamp_ntz")
    assert {r.customerID: r.known_at for r in R.known_outcomes(reports, gone).collect()} == {
        "a": None, "b": day(40), "c": day(40), "d": None, "e": day(20)}


def test_outcomes_are_not_broadcast(spark, sf001):
    """The driver would hold every cancellation once for each day it can belong to."""
    reports, gone = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("weekly_snapshots", "cancellations"))
    plan = R.known_outcomes(reports, gone)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
