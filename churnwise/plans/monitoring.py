"""Monitoring jobs: prediction drift from the inference log, service health from the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import monitor as Mo
from churnwise.session import materialise
from churnwise.sources.tables import read_table

KS_FEATURES = ["tenure", "MonthlyCharges", "TotalCharges"]
CHI2_FEATURES = ["Contract", "InternetService", "PaymentMethod"]


def _batch(spark: SparkSession, data_dir: str, written: DataFrame | None = None) -> DataFrame:
    return Mo.batch_predictions(read_table(spark, data_dir, "inference_log")) if written is None else written


def written_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Batch predictions and finished requests without repeats, each written once for all metrics of a cycle.

    The metrics below take them as ``predictions`` and ``requests``.
    """
    predictions = _batch(spark, data_dir).select(
        "prediction_id", "run_id", "customerID", "source", "scored_at", "week_start", "score", "churn", *KS_FEATURES, *CHI2_FEATURES)
    requests = _requests(spark, data_dir).select("log_id", "ts", "day", "event", "path", "status_code", "duration_ms")
    return materialise(predictions, "cycle_predictions"), materialise(requests, "cycle_requests")


def _first(df: DataFrame, col: str):
    """The earliest value of a period column (one scalar aggregate)."""
    return df.agg(F.min(col)).first()[0]


def weekly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean score and positive rate of batch predictions and their week-over-week change."""
    rows = _batch(spark, data_dir).where(F.col("score").isNotNull())
    weekly = rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean_score"),
        F.avg("churn").alias("positive_rate"))
    prev = weekly.select(F.date_add("week_start", 7).alias("week_start"),
                         F.col("mean_score").alias("__pm"), F.col("positive_rate").alias("__pr"))
    return weekly.join(prev, "week_start", "left").select(
        "week_start", "rows", "mean_score", "positive_rate",
        (F.col("mean_score") - F.col("__pm")).alias("mean_change"),
        (F.col("positive_rate") - F.col("__pr")).alias("rate_change"))


def ks_feature_drift(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Weekly two-sample KS test of each numeric input against the first week."""
    counts = Mo.value_counts(_batch(spark, data_dir, predictions), "week_start", KS_FEATURES, "double")
    rep = Mo.ks_report(counts, KS_FEATURES, Mo.baseline_period(counts))
    return rep.select(F.col("period").alias("week_start"), "feature", "n_base", "n_current", "d", "p_value",
                      F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("drift"))


def chi2_feature_drift(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Weekly chi-square test of each categorical input against the first week, with Cramer's V."""
    counts = Mo.value_counts(_batch(spark, data_dir, predictions), "week_start", CHI2_FEATURES, "string")
    rep = Mo.chi2_report(counts, CHI2_FEATURES, Mo.baseline_period(counts))
    return rep.withColumnRenamed("period", "week_start")


def score_drift(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Weekly mean, confident and uncertain score shares against the first week, with alert levels."""
    rows = _batch(spark, data_dir, predictions).where(F.col("score").isNotNull())
    s = F.col("score")
    weekly = materialise(rows.groupBy("week_start").agg(
        F.avg(s).alias("mean_score"),
        F.avg(F.when(s > 0.8, 1.0).otherwise(0.0)).alias("high_share"),
        F.avg(F.when((s >= 0.4) & (s <= 0.6), 1.0).otherwise(0.0)).alias("uncertain_share")), "weekly_scores")
    base_week = _first(weekly, "week_start")
    base = weekly.where(F.col("week_start") == F.lit(base_week)).select(
        F.col("mean_score").alias("__bm"), F.col("high_share").alias("__bh"), F.col("uncertain_share").alias("__bu"))
    # The baseline is exactly one row.
    j = weekly.withColumn("__k", F.lit(0)).join(F.broadcast(base.withColumn("__k", F.lit(0))), "__k")
    high_rel = F.when(F.col("__bh") == 0, F.lit(None).cast("double")).otherwise(
        F.abs(F.col("high_share") - F.col("__bh")) / F.col("__bh"))
    return j.select(
        "week_start", "mean_score", "high_share", "uncertain_share",
        Mo.level(F.abs(F.col("mean_score") - F.col("__bm")), 0.10, 0.05).alias("mean_level"),
        Mo.level(high_rel, 0.5, 0.3).alias("high_level"),
        Mo.level(F.col("uncertain_share") - F.col("__bu"), 0.20, 0.10).alias("uncertain_level"))


def score_ks_drift(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Monthly KS test of scores against the first month, with alert level."""
    rows = _batch(spark, data_dir, predictions).where(F.col("score").isNotNull()).withColumn(
        "month", F.date_format("scored_at", "yyyy-MM"))
    counts = Mo.value_counts(rows, "month", ["score"], "double")
    rep = Mo.ks_report(counts, ["score"], Mo.baseline_period(counts))
    return rep.select(F.col("period").alias("month"), "n_base", "n_current", "d", "p_value",
                      F.when(F.col("p_value") < 0.01, F.lit("critical")).when(F.col("p_value") < 0.05, F.lit("warning")).alias("level"))


def positive_rate_drift(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Weekly predicted-positive rate against the first week, with alert level."""
    rows = _batch(spark, data_dir, predictions).where(F.col("churn").isNotNull())
    weekly = materialise(rows.groupBy("week_start").agg(F.avg("churn").alias("positive_rate")), "weekly_rates")
    base_week = _first(weekly, "week_start")
    base = weekly.where(F.col("week_start") == F.lit(base_week)).select(F.col("positive_rate").alias("__b"), F.lit(0).alias("__k"))
    j = weekly.withColumn("__k", F.lit(0)).join(F.broadcast(base), "__k")
    dev = 100 * F.abs(F.col("positive_rate") - F.col("__b"))
    return j.select("week_start", "positive_rate", dev.alias("deviation_pp"), Mo.level(dev, 20, 10).alias("level"))


def _requests(spark: SparkSession, data_dir: str, written: DataFrame | None = None) -> DataFrame:
    return Mo.requests_of(read_table(spark, data_dir, "request_log")) if written is None else written


def latency_p95(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Exact daily p95 latency of the prediction endpoint, with alert level."""
    d = Mo.daily_latency_p95(_requests(spark, data_dir, requests))
    return d.withColumn("level", Mo.level(F.col("p95"), 2000, 800))


def approx_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched daily p95 latency of the prediction endpoint, with alert level."""
    d = Mo.daily_approx_latency_p95(_requests(spark, data_dir))
    return d.withColumn("level", Mo.level(F.col("p95"), 2000, 800))


def error_rate(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Daily share of failed and 4xx/5xx requests, with alert level."""
    d = Mo.daily_error_rate(_requests(spark, data_dir, requests))
    return d.withColumn("level", Mo.level(F.col("error_rate"), 0.05, 0.01))


def volume_drop(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Daily prediction requests against the previous seven days' mean, with alert level."""
    d = Mo.daily_volume(_requests(spark, data_dir, requests))
    return d.withColumn("level", Mo.level(F.col("ratio"), 0.2, 0.5, above=False))


# ---- statements of the same results in SQL ----

BATCH_CTE = """b AS (SELECT DISTINCT ON (prediction_id) *, CAST(date_trunc('week', scored_at) AS DATE) AS week_start
          FROM inference_log WHERE source = 'batch')"""

WEEKLY_RISK_TREND_SQL = f"""WITH {BATCH_CTE},
w AS (SELECT week_start, count(*) AS rows, avg(score) AS mean_score, avg(churn) AS positive_rate
      FROM b WHERE score IS NOT NULL GROUP BY week_start)
SELECT w.week_start, w.rows, w.mean_score, w.positive_rate, w.mean_score - p.mean_score AS mean_change,
       w.positive_rate - p.positive_rate AS rate_change
FROM w LEFT JOIN w p ON p.week_start = w.week_start - INTERVAL 7 DAY"""


def _ks_pvalue_sql(d: str, n: str, m: str) -> str:
    lam = f"({d} * sqrt({n}::DOUBLE * {m} / ({n} + {m})))"
    return (f"CASE WHEN {d} IS NULL THEN NULL WHEN {lam} < 0.2 THEN 1.0 ELSE least(greatest(2 * "
            f"(SELECT sum(pow(-1, k - 1) * exp(-2 * k * k * {lam} * {lam})) FROM range(1, 101) t(k)), 0.0), 1.0) END")


def _ks_sql(period_expr: str, features: list[str], extra_filter: str) -> str:
    unions = " UNION ALL ".join(
        f"SELECT period, '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM r WHERE {f} IS NOT NULL AND NOT isnan({f})"
        for f in features)
    feats = ", ".join(f"('{f}')" for f in features)
    return f"""{BATCH_CTE},
r AS (SELECT *, {period_expr} AS period FROM b WHERE {extra_filter}),
base AS (SELECT min(period) AS p0 FROM r),
long AS ({unions}),
later AS (SELECT DISTINCT period FROM r WHERE period > (SELECT p0 FROM base)),
feats(feature) AS (VALUES {feats}),
pairs AS (SELECT period, feature FROM later, feats),
samp AS (SELECT p.period, p.feature, l.value, 1 AS is_base FROM pairs p JOIN long l
           ON l.feature = p.feature AND l.period = (SELECT p0 FROM base)
         UNION ALL
         SELECT p.period, p.feature, l.value, 0 FROM pairs p JOIN long l ON l.feature = p.feature AND l.period = p.period),
cnt AS (SELECT period, feature, count(*) FILTER (WHERE is_base = 1) AS n, count(*) FILTER (WHERE is_base = 0) AS m
        FROM samp GROUP BY ALL),
cum AS (SELECT period, feature, value,
          count(*) FILTER (WHERE is_base = 1) OVER w AS cb, count(*) FILTER (WHERE is_base = 0) OVER w AS cc
        FROM samp WINDOW w AS (PARTITION BY period, feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dd AS (SELECT period, feature, max(abs(cb::DOUBLE / n - cc::DOUBLE / m)) AS d FROM cum JOIN cnt USING (period, feature)
       WHERE n > 0 AND m > 0 GROUP BY ALL),
res AS (SELECT p.period, p.feature, coalesce(n, 0) AS n_base, coalesce(m, 0) AS n_current, d
        FROM pairs p LEFT JOIN cnt USING (period, feature) LEFT JOIN dd USING (period, feature))"""


KS_FEATURE_DRIFT_SQL = "WITH " + _ks_sql("week_start", KS_FEATURES, "true") + f"""
SELECT period AS week_start, feature, n_base, n_current, d, {_ks_pvalue_sql('d', 'n_base', 'n_current')} AS p_value,
       coalesce({_ks_pvalue_sql('d', 'n_base', 'n_current')} < 0.05, false) AS drift FROM res"""

SCORE_KS_DRIFT_SQL = "WITH " + _ks_sql("strftime(scored_at, '%Y-%m')", ["score"], "score IS NOT NULL") + f"""
SELECT period AS month, n_base, n_current, d, {_ks_pvalue_sql('d', 'n_base', 'n_current')} AS p_value,
  CASE WHEN {_ks_pvalue_sql('d', 'n_base', 'n_current')} < 0.01 THEN 'critical'
       WHEN {_ks_pvalue_sql('d', 'n_base', 'n_current')} < 0.05 THEN 'warning' END AS level FROM res"""


def _chi2_pvalue_sql(chi2: str, dof: str) -> str:
    # Q(a, x) = 1 - P(a, x), with P's power series summed in log space.
    a, x = f"({dof} / 2.0)", f"({chi2} / 2.0)"
    series = (f"(SELECT sum(exp({a} * ln({x}) - {x} + j * ln({x}) - lgamma({a} + j + 1))) "
              f"FROM range(0, 4000) t(j))")
    return (f"CASE WHEN {chi2} IS NULL THEN NULL WHEN {dof} = 0 THEN 1.0 WHEN {chi2} <= 0 THEN 1.0 "
            f"ELSE greatest(1.0 - {series}, 0.0) END")


CHI2_FEATURE_DRIFT_SQL = f"""WITH {BATCH_CTE},
base AS (SELECT min(week_start) AS w0 FROM b),
long AS ({" UNION ALL ".join(f"SELECT week_start, '{f}' AS feature, {f} AS value FROM b WHERE {f} IS NOT NULL" for f in CHI2_FEATURES)}),
later AS (SELECT DISTINCT week_start FROM b WHERE week_start > (SELECT w0 FROM base)),
feats(feature) AS (VALUES {", ".join(f"('{f}')" for f in CHI2_FEATURES)}),
pairs AS (SELECT week_start, feature FROM later, feats),
cats AS (SELECT DISTINCT p.week_start, p.feature, l.value FROM pairs p JOIN long l ON l.feature = p.feature
           AND (l.week_start = p.week_start OR l.week_start = (SELECT w0 FROM base))),
obs AS (SELECT c.week_start, c.feature, c.value,
          (SELECT count(*) FROM long l WHERE l.feature = c.feature AND l.value = c.value AND l.week_start = (SELECT w0 FROM base)) AS ob,
          (SELECT count(*) FROM long l WHERE l.feature = c.feature AND l.value = c.value AND l.week_start = c.week_start) AS oa
        FROM cats c),
tot AS (SELECT week_start, feature, sum(ob) AS n, sum(oa) AS m, count(*) AS k FROM obs GROUP BY ALL),
chi AS (SELECT o.week_start, o.feature, any_value(k) AS k, any_value(n + m) AS big_n,
          CASE WHEN any_value(n) > 0 AND any_value(m) > 0 THEN
            sum(pow(ob - n * (ob + oa) / (n + m), 2) / (n * (ob + oa) / (n + m))
              + pow(oa - m * (ob + oa) / (n + m), 2) / (m * (ob + oa) / (n + m))) END AS chi2
        FROM obs o JOIN tot USING (week_start, feature) GROUP BY ALL)
SELECT p.week_start, p.feature, CAST(coalesce(k, 0) AS INTEGER) AS categories, chi2,
       CAST(greatest(coalesce(k, 0) - 1, 0) AS INTEGER) AS dof,
       {_chi2_pvalue_sql('chi2', 'greatest(coalesce(k, 0) - 1, 0)')} AS p_value,
       sqrt(chi2 / big_n) AS cramers_v,
       coalesce({_chi2_pvalue_sql('chi2', 'greatest(coalesce(k, 0) - 1, 0)')} < 0.05, false) AS drift
FROM pairs p LEFT JOIN chi USING (week_start, feature)"""

SCORE_DRIFT_SQL = f"""WITH {BATCH_CTE},
w AS (SELECT week_start, avg(score) AS mean_score, avg(CASE WHEN score > 0.8 THEN 1.0 ELSE 0.0 END) AS high_share,
        avg(CASE WHEN score BETWEEN 0.4 AND 0.6 THEN 1.0 ELSE 0.0 END) AS uncertain_share
      FROM b WHERE score IS NOT NULL GROUP BY week_start),
base AS (SELECT * FROM w ORDER BY week_start LIMIT 1)
SELECT w.week_start, w.mean_score, w.high_share, w.uncertain_share,
  CASE WHEN abs(w.mean_score - base.mean_score) > 0.10 THEN 'critical'
       WHEN abs(w.mean_score - base.mean_score) > 0.05 THEN 'warning' END AS mean_level,
  CASE WHEN base.high_share = 0 THEN NULL
       WHEN abs(w.high_share - base.high_share) / base.high_share > 0.5 THEN 'critical'
       WHEN abs(w.high_share - base.high_share) / base.high_share > 0.3 THEN 'warning' END AS high_level,
  CASE WHEN w.uncertain_share - base.uncertain_share > 0.20 THEN 'critical'
       WHEN w.uncertain_share - base.uncertain_share > 0.10 THEN 'warning' END AS uncertain_level
FROM w, base"""

POSITIVE_RATE_DRIFT_SQL = f"""WITH {BATCH_CTE},
w AS (SELECT week_start, avg(churn) AS positive_rate FROM b WHERE churn IS NOT NULL GROUP BY week_start),
base AS (SELECT positive_rate AS r0 FROM w ORDER BY week_start LIMIT 1)
SELECT week_start, positive_rate, 100 * abs(positive_rate - r0) AS deviation_pp,
  CASE WHEN 100 * abs(positive_rate - r0) > 20 THEN 'critical' WHEN 100 * abs(positive_rate - r0) > 10 THEN 'warning' END AS level
FROM w, base"""

REQUESTS_CTE = """q AS (SELECT DISTINCT ON (log_id) *, CAST(ts AS DATE) AS day FROM request_log
          WHERE event IN ('request_finished', 'request_failed'))"""

LATENCY_P95_SQL = f"""WITH {REQUESTS_CTE}
SELECT day, count(*) AS requests, quantile_cont(duration_ms, 0.95) AS p95,
  CASE WHEN quantile_cont(duration_ms, 0.95) > 2000 THEN 'critical'
       WHEN quantile_cont(duration_ms, 0.95) > 800 THEN 'warning' END AS level
FROM q WHERE path = '/predict' AND duration_ms IS NOT NULL GROUP BY day"""

ERROR_RATE_SQL = f"""WITH {REQUESTS_CTE},
d AS (SELECT day, count(*) AS requests,
        count(*) FILTER (WHERE coalesce(status_code >= 400, false) OR event = 'request_failed') AS errors FROM q GROUP BY day)
SELECT day, requests, errors, errors::DOUBLE / requests AS error_rate,
  CASE WHEN errors::DOUBLE / requests > 0.05 THEN 'critical' WHEN errors::DOUBLE / requests > 0.01 THEN 'warning' END AS level
FROM d"""

VOLUME_DROP_SQL = f"""WITH {REQUESTS_CTE},
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM q),
c AS (SELECT day, count(*) AS n FROM q WHERE path = '/predict' GROUP BY day),
d AS (SELECT cal.day, coalesce(n, 0) AS requests FROM cal LEFT JOIN c USING (day)),
b AS (SELECT day, requests, avg(requests) OVER (ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline FROM d)
SELECT day, requests, baseline,
  CASE WHEN baseline IS NULL OR baseline = 0 THEN NULL ELSE requests / baseline END AS ratio,
  CASE WHEN baseline IS NULL OR baseline = 0 THEN NULL WHEN requests / baseline < 0.2 THEN 'critical'
       WHEN requests / baseline < 0.5 THEN 'warning' END AS level
FROM b"""
