"""Reviews that judge the retention work by what customers did: risk lists and whole quarters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.functions.numbers import wall_clock
from churnwise.operators import retention as R
from churnwise.operators.history import append_new_records
from churnwise.operators.metrics import with_rates
from churnwise.plans import alerts
from churnwise.plans import weekly as W
from churnwise.session import materialise, source_dir
from churnwise.sources.tables import read_table


def risk_list_outcomes(spark: SparkSession, data_dir: str, fraction: float = 0.10, horizon_days: int = 30) -> DataFrame:
    """Per weekly risk list: listed customers who did cancel within 30 days, and the money at stake.

    ``capture`` is the share of all cancelling customers that the list held,
    ``lift`` how much likelier a listed customer was to cancel than a scored
    one.  A run is reported once all its customers' outcomes are known.
    """
    scores = materialise(W.newest_batch_scores(spark, data_dir), "risk_list_scores")
    cancellations = read_table(spark, data_dir, "cancellations")
    known_until = wall_clock(cancellations.agg(F.max("recorded_at")).first()[0])
    dates = cancellations.select(F.col(spec.KEY).alias("__ckey"), "cancelled_at")
    gone = materialise(R.cancelled_within(scores, F.col(spec.KEY), "scored_at", dates, horizon_days).select(
        "run_id", spec.KEY, F.lit(1).alias("gone")), "risk_list_cancelled")
    runs = scores.groupBy("run_id").agg(F.count(F.lit(1)).alias("scored"), F.max("scored_at").alias("last"))
    # One row per cancelling customer and run, in few bytes of a file: sorted on both sides, no task holds them all.
    lists = R.top_fraction(scores, "run_id", fraction).join(gone.hint("merge"), ["run_id", spec.KEY], "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("listed"), F.count("gone").alias("hits"))
    cancelled = gone.groupBy("run_id").agg(F.count(F.lit(1)).alias("cancelled"))
    rows = runs.where(F.col("last") + F.expr(f"INTERVAL {horizon_days} DAYS") <= known_until).join(lists, "run_id").join(
        cancelled, "run_id", "left").fillna(0, ["cancelled"])
    precision, any_gone = F.col("hits") / F.col("listed"), F.col("cancelled") > 0
    return rows.select(
        "run_id", "scored", "listed", "cancelled", "hits", precision.alias("precision"),
        F.when(any_gone, F.col("hits") / F.col("cancelled")).alias("capture"),
        F.when(any_gone, precision / (F.col("cancelled") / F.col("scored"))).alias("lift"),
        (spec.COST_FALSE_NEGATIVE * F.col("hits")).alias("avoidable_loss"),
        (spec.COST_FALSE_POSITIVE * (F.col("listed") - F.col("hits"))).alias("wasted_cost"))


def _quarter(day):
    return F.concat(F.year(day).cast("string"), F.lit("-Q"), F.quarter(day).cast("string"))


def quarterly_model_review(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Per quarter: quality of the judged predictions, months of degradation, weeks of drift, and whether to retrain.

    A month is degraded when recall, accuracy or precision lies more than 5%
    below the model card's figure.  Retraining is due when every month of the
    quarter is degraded, or any month is critical, or input drift lasts.
    Reviews are appended to a history; a quarter is added again only when its
    figures have changed.
    """
    months = W.monthly_performance_review(spark, data_dir)
    degraded = (F.col("recall") < 0.5035) | (F.col("accuracy") < 0.779) | (F.col("precision") < 0.665)
    sums = [F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")]
    quarters = months.groupBy(_quarter(F.to_date(F.concat("month", F.lit("-01")))).alias("quarter")).agg(
        *sums, F.count(F.lit(1)).cast("int").alias("months"), F.count_if(degraded).cast("int").alias("degraded_months"),
        F.count_if(alerts.critical_performance()).cast("int").alias("critical_months"))
    drift = alerts.lasting_drift(spark, data_dir).where("fired").groupBy(_quarter(F.col("week_start")).alias("quarter")).agg(
        F.count(F.lit(1)).cast("int").alias("drift_weeks"))
    rows = with_rates(quarters).join(drift, "quarter", "left").fillna(0, ["drift_weeks"])
    review = materialise(rows.select(
        "quarter", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"), "recall", "accuracy", "precision",
        "f1", "months", "degraded_months", "critical_months", "drift_weeks",
        ((F.col("degraded_months") == F.col("months")) | (F.col("critical_months") > 0) | (F.col("drift_weeks") > 0))
        .alias("retrain")), "quarterly_review")
    append_new_records(review, history_path or source_dir(spark, data_dir, "quarterly_reviews"), review.columns)
    return review


# ---- statements of the same results in SQL ----

RISK_LIST_OUTCOMES_SQL = f"""WITH top AS ({W.TOP_RISK_LIST_SQL}),
b AS (SELECT DISTINCT ON (prediction_id) * FROM inference_log
      WHERE source = 'batch' AND run_id IS NOT NULL AND score IS NOT NULL),
n AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY run_id, customerID ORDER BY scored_at DESC, prediction_id DESC) = 1),
o AS (SELECT run_id, customerID, scored_at, EXISTS (SELECT 1 FROM cancellations c WHERE c.customerID = n.customerID
        AND c.cancelled_at > n.scored_at AND c.cancelled_at <= n.scored_at + INTERVAL 30 DAY) AS gone FROM n),
r AS (SELECT o.run_id, count(*) AS scored, count(top.customerID) AS listed, count(*) FILTER (WHERE gone) AS cancelled,
        count(top.customerID) FILTER (WHERE gone) AS hits, max(scored_at) AS last
      FROM o LEFT JOIN top ON top.run_id = o.run_id AND top.customerID = o.customerID GROUP BY o.run_id)
SELECT run_id, scored, listed, cancelled, hits, hits / listed AS precision,
  CASE WHEN cancelled > 0 THEN hits / cancelled END AS capture,
  CASE WHEN cancelled > 0 THEN (hits / listed) / (cancelled / scored) END AS lift,
  500.0 * hits AS avoidable_loss, 50.0 * (listed - hits) AS wasted_cost
FROM r WHERE last + INTERVAL 30 DAY <= (SELECT max(recorded_at) FROM cancellations)"""

QUARTERLY_MODEL_REVIEW_SQL = f"""WITH perf AS ({W.MONTHLY_PERFORMANCE_REVIEW_SQL}),
trig AS ({alerts.RETRAIN_TRIGGERS_SQL}),
d AS (SELECT year(w) || '-Q' || quarter(w) AS quarter, count(*) AS drift_weeks
      FROM (SELECT CAST(period AS DATE) AS w FROM trig WHERE trigger = 'drift' AND fired) GROUP BY 1),
c AS (SELECT period AS month FROM trig WHERE trigger = 'performance' AND fired),
q AS (SELECT year(CAST(month || '-01' AS DATE)) || '-Q' || quarter(CAST(month || '-01' AS DATE)) AS quarter,
        sum(tp)::DOUBLE AS tp, sum(fp) AS fp, sum(fn) AS fn, sum(tn) AS tn, count(*) AS months,
        count(*) FILTER (WHERE recall < 0.5035 OR accuracy < 0.779 OR precision < 0.665) AS degraded_months,
        count(*) FILTER (WHERE month IN (SELECT month FROM c)) AS critical_months
      FROM perf GROUP BY 1)
SELECT q.quarter, CAST(tp + fp + fn + tn AS BIGINT) AS rows,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
  months, degraded_months, critical_months, coalesce(drift_weeks, 0) AS drift_weeks,
  degraded_months = months OR critical_months > 0 OR coalesce(drift_weeks, 0) > 0 AS retrain
FROM q LEFT JOIN d USING (quarter)"""
