"""The weekly retention jobs: validation, scoring, export, audit log, flags and follow-up.

Parameters (week, run time, run id, as-of date) default to the latest
period found in the tables, so every job also runs without arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.functions.numbers import strict_number, wall_clock
from churnwise.operators import metrics as M
from churnwise.operators import retention as R
from churnwise.operators.clean import drop_exact_repeats, field_errors
from churnwise.operators.history import append_new_records
from churnwise.operators.monitor import level
from churnwise.operators.scoring import fixed_network_score, threshold_labels
from churnwise.plans.sql_forms import NETWORK_SCORE, errors_array
from churnwise.plans.sql_forms import strict_number as sql_strict
from churnwise.plans.sql_forms import trimmed as sql_trimmed
from churnwise.session import materialise, source_dir
from churnwise.sources.sinks import read_current_version, write_export, write_partitions, write_table, write_version
from churnwise.sources.tables import read_table

INFERENCE_LOG_COLUMNS = [
    "prediction_id", "run_date", "scored_at", "logged_at", "source", "run_id", "request_id", "model_version",
    "customerID", "score", "churn", "tenure", "MonthlyCharges", "TotalCharges", "Contract", "InternetService",
    "PaymentMethod",
]


def _out(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return source_dir(spark, data_dir, *parts)


def validated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report rows, one per snapshot id, with ``errors`` and ``valid``."""
    rows = drop_exact_repeats(read_table(spark, data_dir, "weekly_snapshots"), ["snapshot_id"])
    return rows.withColumn("errors", field_errors(rows)).withColumn("valid", F.size("errors") == 0)


def validate_customer_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the weekly report into valid rows and quarantined rows with the failing fields.

    Both outputs are written (under ``out_dir``, by default the shared
    folder); the returned frame is the per-snapshot verdict.
    """
    checked = validated_report(spark, data_dir)
    out_dir = out_dir or _out(spark, data_dir, "validation")
    write_table(checked.where("valid").drop("errors", "valid"), f"{out_dir}/valid")
    write_table(checked.where(~F.col("valid")), f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/valid").select("snapshot_id", F.lit(True).alias("valid"),
                                                          F.array().cast("array<string>").alias("errors")).unionByName(
        spark.read.parquet(f"{out_dir}/quarantine").select("snapshot_id", "valid", "errors"))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report week and field: the report rows failing that field's rule, and their share.

    Shows which source fields break the weekly job's input, week by week.
    One row per week and failing field (fields without failures are absent).
    """
    checked = validated_report(spark, data_dir)
    per_week = checked.groupBy("report_week").agg(F.count(F.lit(1)).alias("__rows"))
    fails = checked.select("report_week", F.explode("errors").alias("field")).groupBy("report_week", "field").agg(
        F.count(F.lit(1)).alias("failing"))
    return fails.join(per_week, "report_week").select(
        "report_week", "field", "failing", F.col("__rows").alias("rows"),
        (F.col("failing") / F.col("__rows")).alias("share"))


def strict_charge_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report's text charges by the strict rule: blank is 0, junk is a violation."""
    rows = drop_exact_repeats(read_table(spark, data_dir, "weekly_snapshots"), ["snapshot_id"])
    v = strict_number(F.col("TotalCharges"))
    return rows.select("snapshot_id", v.alias("total_charges"), v.isNotNull().alias("parse_ok"))


def _latest_week(snapshots: DataFrame) -> dt.date:
    return snapshots.agg(F.max("report_week")).first()[0]


def score_week(snapshots: DataFrame, week, run_time) -> tuple[DataFrame, DataFrame]:
    """(scored customers, quarantined rows) of one report week."""
    rows = drop_exact_repeats(snapshots.where(F.col("report_week") == F.lit(week)), ["snapshot_id"])
    checked = rows.withColumn("errors", field_errors(rows))
    valid = checked.where(F.size("errors") == 0).drop("errors")
    quarantine = checked.where(F.size("errors") > 0)
    one = R.newest_per(valid, [spec.KEY], when="extracted_at", tiebreak="snapshot_id")
    score = fixed_network_score()
    churn, prediction = threshold_labels(score)
    scored = one.select(spec.KEY, "snapshot_id", score.alias("score"), churn.alias("churn"),
                        prediction.alias("prediction"), wall_clock(run_time).alias("scored_at"),
                        "tenure", "MonthlyCharges", strict_number(F.col("TotalCharges")).alias("TotalCharges"),
                        "Contract", "InternetService", "PaymentMethod")
    return scored, quarantine


def weekly_churn_scoring(spark: SparkSession, data_dir: str, week=None, run_time=None,
                         out_dir: str | None = None, export_format: str = "csv") -> DataFrame:
    """The weekly batch run for report week ``week`` at ``run_time``.

    Validates the week's report (quarantining invalid rows with their
    failing fields), scores each customer's newest valid record, exports
    customerID / churn / timestamp, writes the run date's partition of
    the source's audit log of weekly predictions (replacing it on rerun)
    and upserts the CRM risk flags.  The same week and run time always give
    the same outputs.
    """
    snapshots = read_table(spark, data_dir, "weekly_snapshots")
    week = week or _latest_week(snapshots)
    if week is None:
        raise ValueError("weekly_snapshots is empty: there is no week to score")
    if isinstance(week, str):
        week = dt.date.fromisoformat(week)
    run_time = run_time or dt.datetime.combine(week, dt.time(6, 0))
    if isinstance(run_time, str):
        run_time = dt.datetime.fromisoformat(run_time)
    out_given = out_dir is not None
    log_path = f"{out_dir}/inference_log" if out_dir else _out(spark, data_dir, "weekly_inference_log")
    out_dir = out_dir or _out(spark, data_dir, "weekly", week.isoformat())
    scored, quarantine = score_week(snapshots, week, run_time)
    write_table(quarantine, f"{out_dir}/quarantine")
    write_table(scored, f"{out_dir}/scored")
    scored = spark.read.parquet(f"{out_dir}/scored")
    write_export(scored.select(spec.KEY, "churn", F.col("scored_at").alias("timestamp")), f"{out_dir}/export", export_format)
    run_id = f"weekly-{week.isoformat()}"
    log_rows = scored.select(
        F.xxhash64(F.lit(run_id), F.col(spec.KEY)).alias("prediction_id"),
        F.to_date("scored_at").alias("run_date"), "scored_at", F.col("scored_at").alias("logged_at"),
        F.lit("batch").alias("source"), F.lit(run_id).alias("run_id"), F.lit(None).cast("long").alias("request_id"),
        F.lit("fixed-test-network").alias("model_version"), spec.KEY, "score", "churn", "tenure",
        "MonthlyCharges", "TotalCharges", "Contract", "InternetService", "PaymentMethod")
    write_partitions(log_rows, log_path, "run_date")
    flags_root = f"{out_dir}/risk_flags" if out_given else _out(spark, data_dir, "crm_risk_flags")
    version = run_time.isoformat()
    current = read_current_version(spark, flags_root, version, read_table(spark, data_dir, "risk_flags"))
    write_version(R.merge_risk_flags(current, scored), flags_root, version)
    return scored.select(spec.KEY, "snapshot_id", "score", "churn", "prediction", "scored_at")


def label_window_join(spark: SparkSession, data_dir: str, horizon=None) -> DataFrame:
    """Label each weekly snapshot by a cancellation within the next 30 days (null while open)."""
    cancellations = read_table(spark, data_dir, "cancellations")
    h = wall_clock(horizon) if horizon is not None else None
    return R.label_by_window(read_table(spark, data_dir, "weekly_snapshots"), cancellations, h)


def eligible_population(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Customers reported in the 12 months before a date and not known to have cancelled by then."""
    snapshots = read_table(spark, data_dir, "weekly_snapshots")
    as_of = as_of or _latest_week(snapshots)
    return R.eligible_customers(snapshots, read_table(spark, data_dir, "cancellations"), as_of)


def cancellation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly, quarterly and total cancellations and lifetimes; quarters against a year earlier."""
    return R.cancellation_kpis(read_table(spark, data_dir, "cancellations"))


def newest_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "inference_log")
    rows = log.where((F.col("source") == "batch") & F.col("run_id").isNotNull() & F.col("score").isNotNull())
    rows = rows.dropDuplicates(["prediction_id"]).select("run_id", spec.KEY, "score", "scored_at", "prediction_id")
    return R.newest_per(rows, ["run_id", spec.KEY])


def top_risk_list(spark: SparkSession, data_dir: str, fraction: float = 0.10) -> DataFrame:
    """Per weekly run, the riskiest tenth of customers, ranked."""
    return R.top_fraction(newest_batch_scores(spark, data_dir), "run_id", fraction)


def _newest_predictions(log: DataFrame) -> DataFrame:
    rows = log.where(F.col("churn").isNotNull()).dropDuplicates(["prediction_id"]).select(
        spec.KEY, "churn", "scored_at", "prediction_id")
    return R.newest_per(rows, [spec.KEY])


def risk_flag_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     version: str = "inference-log") -> DataFrame:
    """Merge the newest logged prediction of each customer into the CRM's risk flags.

    The merged flags are written as a version of the source's flag table,
    built on the newest earlier version (or the CRM's table); merging the
    same predictions again changes nothing.
    """
    root = out_dir or _out(spark, data_dir, "risk_flags_from_log")
    current = read_current_version(spark, root, version, read_table(spark, data_dir, "risk_flags"))
    merged = R.merge_risk_flags(current, _newest_predictions(read_table(spark, data_dir, "inference_log")))
    return write_version(materialise(merged, "risk_flag_merge"), root, version)


def prediction_export(spark: SparkSession, data_dir: str, run_id: str | None = None, fmt: str = "csv",
                      out_dir: str | None = None) -> DataFrame:
    """One run's CRM file: customerID, churn and timestamp of its newest prediction per customer."""
    log = read_table(spark, data_dir, "inference_log")
    if run_id is None:
        run_id = log.where(F.col("source") == "batch").agg(F.max("run_id")).first()[0]
    rows = log.where((F.col("run_id") == run_id) & F.col("churn").isNotNull()).dropDuplicates(["prediction_id"])
    newest = R.newest_per(rows.select(spec.KEY, "churn", "scored_at", "prediction_id"), [spec.KEY])
    export = newest.select(spec.KEY, F.col("churn").cast("int").alias("churn"), F.col("scored_at").alias("timestamp"))
    path = out_dir or _out(spark, data_dir, "exports", run_id or "no-run")
    write_export(export, path, fmt)
    return export


def inference_log_append(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every prediction once into a run_date-partitioned audit table and read it back."""
    rows = read_table(spark, data_dir, "inference_log").dropDuplicates(["prediction_id"])
    rows = rows.withColumn("run_date", F.to_date("scored_at"))
    path = out_dir or _out(spark, data_dir, "audit", "inference_log")
    write_partitions(rows, path, "run_date")
    back = spark.read.option("basePath", path).parquet(path)
    return back.select(*[F.col(c).cast("date") if c == "run_date" else F.col(c) for c in INFERENCE_LOG_COLUMNS])


def judged_predictions(log: DataFrame, cancellations: DataFrame, horizon_days: int = 30,
                       keep: list[str] | None = None) -> DataFrame:
    """Batch predictions whose 30-day outcome is known, with ``label`` from later cancellations and the columns ``keep``."""
    keep = keep or []
    rows = log.where((F.col("source") == "batch") & F.col("churn").isNotNull()).dropDuplicates(["prediction_id"])
    newest = R.newest_per(rows.select("run_id", spec.KEY, "churn", "scored_at", "prediction_id", *keep), ["run_id", spec.KEY])
    horizon = cancellations.agg(F.max("recorded_at")).first()[0]
    known = cancellations.select(F.col(spec.KEY).alias("__ckey"), "cancelled_at")
    hits = R.cancelled_within(newest, F.col(spec.KEY), "scored_at", known, horizon_days).select(
        "run_id", spec.KEY, F.lit(1).alias("__hit")).hint("merge")
    j = newest.join(hits, ["run_id", spec.KEY], "left")
    closed = F.col("scored_at") + F.expr(f"INTERVAL {horizon_days} DAYS") <= wall_clock(horizon)
    return j.where(F.col("__hit").isNotNull() | closed).select(
        "run_id", spec.KEY, "scored_at", F.col("churn").alias("pred"),
        F.coalesce(F.col("__hit"), F.lit(0)).alias("label"), *keep)


def monthly_performance_review(spark: SparkSession, data_dir: str, history_path: str | None = None,
                               predictions: DataFrame | None = None) -> DataFrame:
    """Monthly quality of judged batch predictions, with alert levels and error cost.

    The months are appended to the source's performance history with the time
    up to which cancellations were known.  A month is recorded again only when
    later cancellations have changed its counts.
    """
    review = materialise(_monthly_review(spark, data_dir, predictions), "monthly_review")
    known = read_table(spark, data_dir, "cancellations").agg(F.max("recorded_at")).first()[0]
    append_new_records(review.withColumn("judged_until", wall_clock(known)),
                       history_path or _out(spark, data_dir, "performance_reviews"), ["month", "tp", "fp", "fn", "tn"])
    return review


def _monthly_review(spark: SparkSession, data_dir: str, predictions: DataFrame | None) -> DataFrame:
    log = read_table(spark, data_dir, "inference_log") if predictions is None else predictions
    judged = judged_predictions(log, read_table(spark, data_dir, "cancellations"))
    judged = judged.withColumn("month", F.date_format("scored_at", "yyyy-MM"))
    counts = M.with_rates(M.confusion_counts(judged, by=["month"]))
    return counts.select(
        "month", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"), "tp", "fp", "fn", "tn",
        "accuracy", "precision", "recall",
        (F.lit(spec.COST_FALSE_POSITIVE) * F.col("fp") + F.lit(spec.COST_FALSE_NEGATIVE) * F.col("fn")).alias("cost"),
        level(F.col("recall"), 0.43, 0.48, above=False).alias("recall_level"),
        level(F.col("accuracy"), 0.72, 0.77, above=False).alias("accuracy_level"),
        level(F.col("precision"), 0.56, 0.63, above=False).alias("precision_level"))


# ---- statements of the same results in SQL ----


VALIDATE_CUSTOMER_RECORDS_SQL = f"""SELECT snapshot_id, len(errs) = 0 AS valid, errs AS errors
FROM (SELECT DISTINCT ON (snapshot_id) snapshot_id, {errors_array()} AS errs FROM weekly_snapshots)"""

QUARANTINE_REPORT_SQL = f"""WITH s AS (SELECT DISTINCT ON (snapshot_id) report_week, {errors_array()} AS errs FROM weekly_snapshots),
w AS (SELECT report_week, count(*) AS rows FROM s GROUP BY report_week),
f AS (SELECT report_week, unnest(errs) AS field FROM s)
SELECT f.report_week, field, count(*) AS failing, any_value(rows) AS rows, count(*) / any_value(rows) AS share
FROM f JOIN w USING (report_week) GROUP BY f.report_week, field"""

STRICT_CHARGE_PARSE_SQL = f"""SELECT DISTINCT ON (snapshot_id) snapshot_id, {sql_strict('TotalCharges')} AS total_charges,
  {sql_strict('TotalCharges')} IS NOT NULL AS parse_ok FROM weekly_snapshots"""

WEEKLY_CHURN_SCORING_SQL = f"""WITH w AS (SELECT max(report_week) AS wk FROM weekly_snapshots),
r AS (SELECT DISTINCT ON (snapshot_id) * FROM weekly_snapshots WHERE report_week = (SELECT wk FROM w)),
v AS (SELECT * FROM r WHERE len({errors_array()}) = 0),
k AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY extracted_at DESC, snapshot_id DESC) = 1)
SELECT customerID, snapshot_id, {NETWORK_SCORE} AS score,
  CASE WHEN {NETWORK_SCORE} >= 0.5 THEN 1 ELSE 0 END AS churn,
  CASE WHEN {NETWORK_SCORE} >= 0.5 THEN 'Yes' ELSE 'No' END AS prediction,
  CAST((SELECT wk FROM w) AS TIMESTAMP) + INTERVAL 6 HOUR AS scored_at FROM k"""

LABEL_WINDOW_JOIN_SQL = f"""WITH h AS (SELECT max(recorded_at) AS hz FROM cancellations),
s AS (SELECT DISTINCT ON (snapshot_id) snapshot_id, {sql_trimmed('customerID')} AS customerID,
        CAST(report_week AS TIMESTAMP) AS observed_at FROM weekly_snapshots),
c AS (SELECT {sql_trimmed('customerID')} AS customerID, cancelled_at FROM cancellations
      WHERE recorded_at <= (SELECT hz FROM h))
SELECT snapshot_id, customerID, observed_at,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM c WHERE c.customerID = s.customerID AND c.cancelled_at > s.observed_at
                    AND c.cancelled_at <= s.observed_at + INTERVAL 30 DAY) THEN 1
       WHEN s.observed_at + INTERVAL 30 DAY <= (SELECT hz FROM h) THEN 0 END AS INTEGER) AS label
FROM s"""

ELIGIBLE_POPULATION_SQL = f"""WITH a AS (SELECT max(report_week) AS d FROM weekly_snapshots),
s AS (SELECT {sql_trimmed('customerID')} AS customerID, report_week FROM weekly_snapshots
      WHERE report_week > (SELECT d FROM a) - INTERVAL 12 MONTH AND report_week <= (SELECT d FROM a)),
g AS (SELECT DISTINCT {sql_trimmed('customerID')} AS customerID FROM cancellations
      WHERE cancelled_at < CAST((SELECT d FROM a) + INTERVAL 1 DAY AS TIMESTAMP)
        AND recorded_at < CAST((SELECT d FROM a) + INTERVAL 1 DAY AS TIMESTAMP))
SELECT customerID, max(report_week) AS last_report_week, CAST(count(DISTINCT report_week) AS INTEGER) AS reports
FROM s WHERE customerID NOT IN (SELECT customerID FROM g) GROUP BY customerID"""

CANCELLATION_KPIS_SQL = """WITH one AS (SELECT DISTINCT ON (customerID, cancelled_at) * FROM cancellations
             ORDER BY customerID, cancelled_at, cancellation_id),
t AS (SELECT year(cancelled_at) || '-Q' || quarter(cancelled_at) AS quarter, strftime(cancelled_at, '%Y-%m') AS month,
        tenure_months FROM one),
r AS (SELECT quarter, month, count(*) AS cancellations, avg(tenure_months) AS mean_tenure FROM t GROUP BY ROLLUP (quarter, month)),
qq AS (SELECT quarter, cancellations FROM r WHERE quarter IS NOT NULL AND month IS NULL),
j AS (SELECT r.*, CASE WHEN r.quarter IS NOT NULL AND r.month IS NULL THEN p.cancellations END AS prior_year
      FROM r LEFT JOIN qq p ON p.quarter = CAST(CAST(split_part(r.quarter, '-Q', 1) AS INTEGER) - 1 AS VARCHAR)
                                            || '-Q' || split_part(r.quarter, '-Q', 2))
SELECT quarter, month, cancellations, mean_tenure, prior_year,
  (cancellations - prior_year)::DOUBLE / prior_year AS change,
  (cancellations - prior_year)::DOUBLE / prior_year <= -0.25 AS goal_met FROM j"""

TOP_RISK_LIST_SQL = """WITH b AS (SELECT DISTINCT ON (prediction_id) * FROM inference_log
           WHERE source = 'batch' AND run_id IS NOT NULL AND score IS NOT NULL),
n AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY run_id, customerID ORDER BY scored_at DESC, prediction_id DESC) = 1),
r AS (SELECT run_id, customerID, score, row_number() OVER (PARTITION BY run_id ORDER BY score DESC, customerID) AS rank,
        count(*) OVER (PARTITION BY run_id) AS n FROM n)
SELECT run_id, CAST(rank AS INTEGER) AS rank, customerID, score FROM r WHERE rank <= (n + 9) // 10"""

_NEWEST_PREDICTION = """p AS (SELECT * FROM (SELECT DISTINCT ON (prediction_id) * FROM inference_log WHERE churn IS NOT NULL)
       QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, prediction_id DESC) = 1)"""

RISK_FLAG_UPSERT_SQL = f"""WITH {_NEWEST_PREDICTION},
m AS (SELECT f.*, p.customerID AS pk, p.churn, p.scored_at,
        p.customerID IS NOT NULL AND (f.flag_updated_at IS NULL OR f.flag_updated_at < p.scored_at) AS take
      FROM risk_flags f FULL OUTER JOIN p ON f.customerID = p.customerID)
SELECT coalesce(customerID, pk) AS customerID, CAST(CASE WHEN take THEN churn ELSE risk_flag END AS INTEGER) AS risk_flag,
  CASE WHEN take THEN scored_at ELSE flag_updated_at END AS flag_updated_at,
  CASE WHEN take THEN 'churn-batch' ELSE updated_by END AS updated_by FROM m"""

PREDICTION_EXPORT_SQL = """WITH r AS (SELECT max(run_id) AS rid FROM inference_log WHERE source = 'batch'),
b AS (SELECT DISTINCT ON (prediction_id) * FROM inference_log WHERE run_id = (SELECT rid FROM r) AND churn IS NOT NULL)
SELECT customerID, churn, scored_at AS timestamp FROM b
QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY scored_at DESC, prediction_id DESC) = 1"""

INFERENCE_LOG_APPEND_SQL = f"""SELECT DISTINCT ON (prediction_id) prediction_id, CAST(scored_at AS DATE) AS run_date,
  {", ".join(c for c in INFERENCE_LOG_COLUMNS if c not in ("prediction_id", "run_date"))} FROM inference_log"""

MONTHLY_PERFORMANCE_REVIEW_SQL = """WITH h AS (SELECT max(recorded_at) AS hz FROM cancellations),
b AS (SELECT DISTINCT ON (prediction_id) * FROM inference_log WHERE source = 'batch' AND churn IS NOT NULL),
n AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY run_id, customerID ORDER BY scored_at DESC, prediction_id DESC) = 1),
o AS (SELECT n.*, EXISTS (SELECT 1 FROM cancellations c WHERE c.customerID = n.customerID AND c.cancelled_at > n.scored_at
                          AND c.cancelled_at <= n.scored_at + INTERVAL 30 DAY) AS hit FROM n),
j AS (SELECT strftime(scored_at, '%Y-%m') AS month, churn AS pred, CASE WHEN hit THEN 1 ELSE 0 END AS label
      FROM o WHERE hit OR scored_at + INTERVAL 30 DAY <= (SELECT hz FROM h)),
c AS (SELECT month, count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
        count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn
      FROM j GROUP BY month),
m AS (SELECT *, CASE WHEN tp+tn+fp+fn = 0 THEN 0.0 ELSE (tp+tn)::DOUBLE/(tp+tn+fp+fn) END AS accuracy,
        CASE WHEN tp+fp = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fp) END AS precision,
        CASE WHEN tp+fn = 0 THEN 0.0 ELSE tp::DOUBLE/(tp+fn) END AS recall FROM c)
SELECT month, tp+fp+fn+tn AS rows, tp, fp, fn, tn, accuracy, precision, recall, 50.0*fp + 500.0*fn AS cost,
  CASE WHEN recall < 0.43 THEN 'critical' WHEN recall < 0.48 THEN 'warning' END AS recall_level,
  CASE WHEN accuracy < 0.72 THEN 'critical' WHEN accuracy < 0.77 THEN 'warning' END AS accuracy_level,
  CASE WHEN precision < 0.56 THEN 'critical' WHEN precision < 0.63 THEN 'warning' END AS precision_level FROM m"""
