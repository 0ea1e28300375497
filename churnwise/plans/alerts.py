"""Alerting jobs: retraining triggers, incident routing and the monitoring record.

They combine the drift, performance and service-health jobs, so one
monitoring cycle yields decisions, owners and due times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators.history import append_new_records
from churnwise.plans import monitoring as Mon
from churnwise.plans import weekly as W
from churnwise.session import materialise, source_dir
from churnwise.sources.tables import read_table


DRIFT_FEATURES = Mon.KS_FEATURES + Mon.CHI2_FEATURES


def input_drift(spark: SparkSession, data_dir: str, predictions: DataFrame | None = None) -> DataFrame:
    """Drift test of every monitored input and later week, written once: (week_start, feature, p_value, drift)."""
    columns = ["week_start", "feature", "p_value", "drift"]
    return materialise(Mon.ks_feature_drift(spark, data_dir, predictions).select(*columns).unionByName(
        Mon.chi2_feature_drift(spark, data_dir, predictions).select(*columns)), "input_drift")


def drifting_features(tests: DataFrame) -> DataFrame:
    """Per later week, the number of monitored inputs whose drift test alerts."""
    return tests.groupBy("week_start").agg(F.count_if("drift").cast("int").alias("drifting"))


def drift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per later week: how many monitored inputs drift, and which (in monitoring order)."""
    order = F.array_position(F.array(*[F.lit(f) for f in DRIFT_FEATURES]), F.col("feature"))
    rows = input_drift(spark, data_dir).withColumn("__pos", order)
    return rows.groupBy("week_start").agg(
        F.count_if("drift").cast("int").alias("drifting_features"),
        F.transform(F.array_sort(F.filter(F.collect_list(F.struct("__pos", "feature", "drift")), lambda x: x["drift"])),
                    lambda x: x["feature"]).alias("features"))


def lasting_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per later week, ``drifting`` inputs and ``fired``: at least two of them, as 7 days before."""
    d = drifting_features(input_drift(spark, data_dir))
    prev = d.select(F.date_add("week_start", 7).alias("week_start"), F.col("drifting").alias("__prev"))
    return d.join(prev, "week_start", "left").select(
        "week_start", "drifting", ((F.col("drifting") >= 2) & F.coalesce(F.col("__prev") >= 2, F.lit(False))).alias("fired"))


def critical_performance() -> Column:
    """Whether a reviewed month's recall or accuracy is critical."""
    return F.coalesce(F.col("recall_level") == "critical", F.lit(False)) | F.coalesce(
        F.col("accuracy_level") == "critical", F.lit(False))


def retrain_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift fires when a week and the week 7 days earlier each have >= 2 drifting inputs;
    performance fires when a month's recall or accuracy level is critical."""
    drift = lasting_drift(spark, data_dir).select(
        F.lit("drift").alias("trigger"), F.date_format("week_start", "yyyy-MM-dd").alias("period"),
        F.col("drifting").alias("value"), "fired")
    crit = critical_performance()
    performance = W.monthly_performance_review(spark, data_dir).select(
        F.lit("performance").alias("trigger"), F.col("month").alias("period"),
        F.when(crit, 1).otherwise(0).alias("value"), crit.alias("fired"))
    return drift.unionByName(performance)


def raised_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(alert_kind, level, start) of every raised alert of one monitoring cycle."""
    def pick(df: DataFrame, kind: str, start, lvl: str = "level") -> DataFrame:
        return df.where(F.col(lvl).isNotNull()).select(
            F.lit(kind).alias("alert_kind"), F.col(lvl).alias("level"), start.cast("timestamp_ntz").alias("start"))

    month_start = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    predictions, requests = Mon.written_logs(spark, data_dir)
    perf = W.monthly_performance_review(spark, data_dir, predictions=predictions)
    parts = [
        pick(Mon.latency_p95(spark, data_dir, requests), "latency_p95", F.col("day")),
        pick(Mon.volume_drop(spark, data_dir, requests), "volume", F.col("day")),
        pick(Mon.positive_rate_drift(spark, data_dir, predictions), "positive_rate", F.col("week_start")),
        pick(Mon.score_ks_drift(spark, data_dir, predictions), "score_ks", month_start),
        pick(perf, "recall", month_start, "recall_level"),
        pick(perf, "accuracy", month_start, "accuracy_level"),
        drifting_features(input_drift(spark, data_dir, predictions)).where(F.col("drifting") >= 2).select(
            F.lit("feature_drift").alias("alert_kind"), F.lit("warning").alias("level"),
            F.col("week_start").cast("timestamp_ntz").alias("start")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incident_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raised alert with the playbook's action, audience and due time."""
    playbook = read_table(spark, data_dir, "alert_playbook").dropDuplicates(["alert_kind", "level"])
    alerts = raised_alerts(spark, data_dir)
    # The playbook is a fixed rule table of a handful of rows.
    j = alerts.join(F.broadcast(playbook), ["alert_kind", "level"], "left")
    due = F.col("start") + F.make_dt_interval(F.lit(0), F.col("deadline_hours"))
    return j.select("alert_kind", "level", "start", "action", "notify", due.alias("due_at"))


# Days after which a lasting warning counts as unexplained and becomes critical.
UNEXPLAINED_DAYS = 14
_DAILY, _WEEKLY = ["latency_p95", "volume"], ["positive_rate", "feature_drift"]


def alert_episodes(alerts: DataFrame, unexplained_days: int = UNEXPLAINED_DAYS) -> DataFrame:
    """Runs of adjacent alerts (alert_kind, level, start) of one kind, and when each became critical.

    An episode becomes critical with its first critical alert, or with the
    first one that starts ``unexplained_days`` or more after the episode did.
    Columns: alert_kind, started_at, ended_at, alerts, level, escalated, since.
    """
    kind, start = F.col("alert_kind"), F.col("start")
    end = F.when(kind.isin(_DAILY), start + F.expr("INTERVAL 1 DAY")).when(
        kind.isin(_WEEKLY), start + F.expr("INTERVAL 7 DAYS")).otherwise(start + F.expr("INTERVAL 1 MONTH"))
    # At most one alert a day and kind: a few thousand rows at any size of the logs.
    in_time = Window.partitionBy("alert_kind").orderBy("start")
    rows = alerts.withColumn("end", end)
    rows = rows.withColumn("first", F.when(F.lag("end").over(in_time).eqNullSafe(start), 0).otherwise(1))
    rows = rows.withColumn("episode", F.sum("first").over(in_time))
    rows = rows.withColumn("started_at", F.min("start").over(Window.partitionBy("alert_kind", "episode")))
    late = start >= F.col("started_at") + F.make_dt_interval(F.lit(unexplained_days))
    turned = F.when((F.col("level") == "critical") | late, F.struct("start", "level"))
    found = rows.groupBy("alert_kind", "started_at").agg(
        F.max("end").alias("ended_at"), F.count("*").cast("int").alias("alerts"), F.min(turned).alias("turned"))
    return found.select(
        "alert_kind", "started_at", "ended_at", "alerts",
        F.when(F.col("turned").isNotNull(), "critical").otherwise("warning").alias("level"),
        F.coalesce(F.col("turned.level") == "warning", F.lit(False)).alias("escalated"),
        F.coalesce("turned.start", "started_at").alias("since"))


def alert_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasting alerts as episodes, with the playbook's action and a due time from when each became critical.

    A kind without a critical row in the playbook takes its warning's.
    """
    plan = read_table(spark, data_dir, "alert_playbook").dropDuplicates(["alert_kind", "level"]).select(
        "alert_kind", F.col("level").alias("planned"), F.struct("action", "notify", "deadline_hours").alias("plan"))
    plans = F.broadcast(plan.groupBy("alert_kind").agg(F.map_from_entries(F.collect_list(F.struct("planned", "plan"))).alias("plans")))
    rows = alert_episodes(raised_alerts(spark, data_dir)).join(plans, "alert_kind", "left").withColumn(
        "plan", F.coalesce(F.try_element_at("plans", F.col("level")), F.try_element_at("plans", F.lit("warning"))))
    due = F.col("since") + F.make_dt_interval(F.lit(0), F.col("plan.deadline_hours"))
    return rows.select("alert_kind", "started_at", "ended_at", "alerts", "level", "escalated", "since",
                       "plan.action", "plan.notify", due.alias("due_at"))


def model_ages(predictions: DataFrame) -> DataFrame:
    """Age of the newest model at the end of every week from the first prediction to the last.

    A version is in use from its first prediction on; returning to an older
    one doesn't make it new.  An as-of join: versions and weeks are put in one
    order of time, and each week takes the last version before its end.
    """
    versions = predictions.groupBy("model_version").agg(F.min("scored_at").alias("since"), F.max("scored_at").alias("last"))
    versions = materialise(versions, "model_versions")
    monday = lambda time: F.to_date(F.date_trunc("week", time))
    weeks = versions.agg(monday(F.min("since")).alias("a"), monday(F.max("last")).alias("b")).select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    none = F.lit(None)
    events = weeks.select(F.date_add("week_start", 7).cast("timestamp_ntz").alias("time"), "week_start",
                          none.cast("struct<since:timestamp_ntz,model_version:string>").alias("model")).unionByName(
        versions.select(F.col("since").alias("time"), none.cast("date").alias("week_start"),
                        F.struct("since", "model_version").alias("model")))
    # One row for each week and model version.  A version that starts as a week ends comes after it.
    before = Window.partitionBy(F.lit(0)).orderBy("time", F.col("week_start").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    end, since = F.col("time"), F.col("model.since")
    return events.withColumn("model", F.max("model").over(before)).where("week_start is not null").select(
        "week_start", "model.model_version", since.alias("in_use_since"),
        F.floor((F.unix_micros(end.cast("timestamp")) - F.unix_micros(since.cast("timestamp"))) / 86_400_000_000).cast("int").alias("age_days"),
        (since + F.expr("INTERVAL 1 MONTH") < end).alias("fired"))


def model_age_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks whose model is over a month old, which calls for the planned monthly retraining."""
    return model_ages(read_table(spark, data_dir, "inference_log"))


RECORD_VERSION = "2"


def monitoring_record(spark: SparkSession, data_dir: str, history_path: str | None = None,
                      cycle: str | None = None) -> DataFrame:
    """One versioned record per monitored metric and period of this monitoring cycle.

    Columns: cycle, record_version, metric, period, value, baseline, limit_on,
    warning_limit, critical_limit, level, action, owner, due_at.  The
    baseline is the model card's figure for recall, accuracy and precision,
    the mean of the seven days before for request volume, what equal samples
    would give for drift tests, and the first period's value elsewhere.
    ``limit_on`` says what the limits hold for: the value, its change from the
    baseline, that change relative to the baseline, or the value's share of it.

    A cycle is named by the newest day with a prediction or a recorded
    cancellation.  Its records are appended to the monitoring history;
    rerunning it adds nothing twice.
    """
    if cycle is None:
        newest = [read_table(spark, data_dir, table).agg(F.date_format(F.max(column), "yyyy-MM-dd")).first()[0]
                  for table, column in (("inference_log", "scored_at"), ("cancellations", "recorded_at"))]
        cycle = max(filter(None, newest), default="none")
    none = F.lit(None)

    def records(df: DataFrame, kind: str | None, period: str, metric: str, value, limit_on: str | None = "value",
                warning: float | None = None, critical: float | None = None, level=none, baseline=none) -> DataFrame:
        return df.select(
            (F.lit(metric) if isinstance(metric, str) else metric).alias("metric"), F.lit(kind).cast("string").alias("alert_kind"),
            F.col(period).cast("string").alias("period"), value.cast("double").alias("value"),
            baseline.cast("double").alias("baseline"), F.lit(limit_on).cast("string").alias("limit_on"),
            F.lit(warning).cast("double").alias("warning_limit"), F.lit(critical).cast("double").alias("critical_limit"),
            level.cast("string").alias("level"))

    predictions, requests = Mon.written_logs(spark, data_dir)
    months = W.monthly_performance_review(spark, data_dir, predictions=predictions)
    both = F.col("precision") + F.col("recall")
    f1 = F.when(both == 0, F.lit(0.0)).otherwise(2 * F.col("precision") * F.col("recall") / both)
    scores = materialise(Mon.score_drift(spark, data_dir, predictions), "score_drift")
    tests = input_drift(spark, data_dir, predictions)
    counts = drifting_features(tests)
    c = F.col
    parts = [
        records(Mon.latency_p95(spark, data_dir, requests), "latency_p95", "day", "latency_p95_ms", c("p95"), "value", 800, 2000, c("level")),
        records(Mon.error_rate(spark, data_dir, requests), "error_rate", "day", "error_rate", c("error_rate"), "value", 0.01, 0.05, c("level")),
        records(Mon.volume_drop(spark, data_dir, requests), "volume", "day", "requests", c("requests"), "share of baseline", 0.5, 0.2,
                c("level"), c("baseline")),
        records(Mon.positive_rate_drift(spark, data_dir, predictions), "positive_rate", "week_start", "positive_rate", c("positive_rate"),
                "change", 0.1, 0.2, c("level")),
        records(scores, None, "week_start", "mean_score", c("mean_score"), "change", 0.05, 0.1, c("mean_level")),
        records(scores, None, "week_start", "confident_share", c("high_share"), "relative change", 0.3, 0.5, c("high_level")),
        records(scores, None, "week_start", "uncertain_share", c("uncertain_share"), "change", 0.1, 0.2, c("uncertain_level")),
        records(Mon.score_ks_drift(spark, data_dir, predictions), "score_ks", "month", "score_ks_p_value", c("p_value"), "value", 0.05, 0.01,
                c("level"), F.lit(1)),
        records(months, "recall", "month", "recall", c("recall"), "value", 0.48, 0.43, c("recall_level"), F.lit(0.53)),
        records(months, "accuracy", "month", "accuracy", c("accuracy"), "value", 0.77, 0.72, c("accuracy_level"), F.lit(0.82)),
        records(months, "precision", "month", "precision", c("precision"), "value", 0.63, 0.56, c("precision_level"), F.lit(0.7)),
        records(months, None, "month", "f1", f1, None),
        records(tests, None, "week_start", F.concat(F.lit("drift_p_value_"), "feature"), c("p_value"), "value", 0.05, None,
                F.when(c("drift"), "warning"), F.lit(1)),
        records(counts, "feature_drift", "week_start", "drifting_features", c("drifting"), "value", 2, None,
                F.when(c("drifting") >= 2, "warning"), F.lit(0)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    # One row per metric and period: a few thousand rows at any size of the logs.
    first = F.first("value", ignorenulls=True).over(Window.partitionBy("metric").orderBy("period"))
    baseline = F.when(c("metric") == "requests", c("baseline")).otherwise(F.coalesce("baseline", first))
    playbook = read_table(spark, data_dir, "alert_playbook").dropDuplicates(["alert_kind", "level"])
    start = F.to_date(F.rpad("period", 10, "-01")).cast("timestamp_ntz")
    out = materialise(out.withColumn("baseline", baseline).join(F.broadcast(playbook), ["alert_kind", "level"], "left").select(
        F.lit(cycle).alias("cycle"), F.lit(RECORD_VERSION).alias("record_version"), "metric", "period", "value", "baseline",
        "limit_on", "warning_limit", "critical_limit", "level", "action", c("notify").alias("owner"),
        (start + F.make_dt_interval(F.lit(0), c("deadline_hours"))).alias("due_at")), "monitoring_record")
    append_new_records(out, history_path or source_dir(spark, data_dir, "monitoring_records"),
                       ["cycle", "record_version", "metric", "period"])
    return out


# ---- statements of the same results in SQL ----

_DRIFT_COUNTS = f"""ks AS ({Mon.KS_FEATURE_DRIFT_SQL}),
chi AS ({Mon.CHI2_FEATURE_DRIFT_SQL}),
dc AS (SELECT week_start, CAST(count(*) FILTER (WHERE drift) AS INTEGER) AS drifting
       FROM (SELECT week_start, drift FROM ks UNION ALL SELECT week_start, drift FROM chi) GROUP BY week_start),
perf AS ({W.MONTHLY_PERFORMANCE_REVIEW_SQL})"""

DRIFT_SUMMARY_SQL = f"""WITH ks AS ({Mon.KS_FEATURE_DRIFT_SQL}),
chi AS ({Mon.CHI2_FEATURE_DRIFT_SQL}),
u AS (SELECT week_start, feature, drift FROM ks UNION ALL SELECT week_start, feature, drift FROM chi),
o(feature, pos) AS (VALUES {", ".join(f"('{f}', {i})" for i, f in enumerate(DRIFT_FEATURES))})
SELECT week_start, CAST(count(*) FILTER (WHERE drift) AS INTEGER) AS drifting_features,
       coalesce(list(feature ORDER BY pos) FILTER (WHERE drift), []) AS features
FROM u JOIN o USING (feature) GROUP BY week_start"""

RETRAIN_TRIGGERS_SQL = f"""WITH {_DRIFT_COUNTS}
SELECT 'drift' AS trigger, strftime(d.week_start, '%Y-%m-%d') AS period, d.drifting AS value,
       d.drifting >= 2 AND coalesce(p.drifting >= 2, false) AS fired
FROM dc d LEFT JOIN dc p ON p.week_start = d.week_start - INTERVAL 7 DAY
UNION ALL
SELECT 'performance', month, CASE WHEN recall_level = 'critical' OR accuracy_level = 'critical' THEN 1 ELSE 0 END,
       coalesce(recall_level = 'critical', false) OR coalesce(accuracy_level = 'critical', false) FROM perf"""

INCIDENT_ROUTING_SQL = f"""WITH {_DRIFT_COUNTS},
lat AS ({Mon.LATENCY_P95_SQL}),
vol AS ({Mon.VOLUME_DROP_SQL}),
pos AS ({Mon.POSITIVE_RATE_DRIFT_SQL}),
sks AS ({Mon.SCORE_KS_DRIFT_SQL}),
alerts AS (
  SELECT 'latency_p95' AS alert_kind, level, CAST(day AS TIMESTAMP) AS start FROM lat WHERE level IS NOT NULL
  UNION ALL SELECT 'volume', level, CAST(day AS TIMESTAMP) FROM vol WHERE level IS NOT NULL
  UNION ALL SELECT 'positive_rate', level, CAST(week_start AS TIMESTAMP) FROM pos WHERE level IS NOT NULL
  UNION ALL SELECT 'score_ks', level, CAST(month || '-01' AS TIMESTAMP) FROM sks WHERE level IS NOT NULL
  UNION ALL SELECT 'recall', recall_level, CAST(month || '-01' AS TIMESTAMP) FROM perf WHERE recall_level IS NOT NULL
  UNION ALL SELECT 'accuracy', accuracy_level, CAST(month || '-01' AS TIMESTAMP) FROM perf WHERE accuracy_level IS NOT NULL
  UNION ALL SELECT 'feature_drift', 'warning', CAST(week_start AS TIMESTAMP) FROM dc WHERE drifting >= 2),
pb AS (SELECT DISTINCT ON (alert_kind, level) * FROM alert_playbook)
SELECT a.alert_kind, a.level, a.start, pb.action, pb.notify, a.start + to_hours(pb.deadline_hours) AS due_at
FROM alerts a LEFT JOIN pb ON a.alert_kind = pb.alert_kind AND a.level = pb.level"""

ALERT_ESCALATION_SQL = f"""WITH alerts AS (SELECT DISTINCT alert_kind, level, start FROM ({INCIDENT_ROUTING_SQL})),
a AS (SELECT *, CASE WHEN alert_kind IN ('latency_p95', 'volume') THEN start + INTERVAL 1 DAY
                     WHEN alert_kind IN ('positive_rate', 'feature_drift') THEN start + INTERVAL 7 DAY
                     ELSE start + INTERVAL 1 MONTH END AS stop FROM alerts),
l AS (SELECT *, lag(stop) OVER (PARTITION BY alert_kind ORDER BY start) IS DISTINCT FROM start AS first FROM a),
e AS (SELECT *, sum(CAST(first AS INTEGER)) OVER (PARTITION BY alert_kind ORDER BY start) AS episode FROM l),
s AS (SELECT *, min(start) OVER (PARTITION BY alert_kind, episode) AS started_at FROM e),
t AS (SELECT alert_kind, started_at, max(stop) AS ended_at, CAST(count(*) AS INTEGER) AS alerts,
        min(start) FILTER (WHERE level = 'critical' OR start >= started_at + INTERVAL {UNEXPLAINED_DAYS} DAY) AS turned,
        min(start) FILTER (WHERE level = 'critical') AS critical
      FROM s GROUP BY alert_kind, started_at),
r AS (SELECT alert_kind, started_at, ended_at, alerts, CASE WHEN turned IS NULL THEN 'warning' ELSE 'critical' END AS level,
        turned IS NOT NULL AND turned IS DISTINCT FROM critical AS escalated, coalesce(turned, started_at) AS since FROM t),
pb AS (SELECT DISTINCT ON (alert_kind, level) * FROM alert_playbook),
p AS (SELECT r.*, CASE WHEN x.alert_kind IS NOT NULL THEN x.action ELSE w.action END AS action,
        CASE WHEN x.alert_kind IS NOT NULL THEN x.notify ELSE w.notify END AS notify,
        CASE WHEN x.alert_kind IS NOT NULL THEN x.deadline_hours ELSE w.deadline_hours END AS hours
      FROM r LEFT JOIN pb x ON x.alert_kind = r.alert_kind AND x.level = r.level
             LEFT JOIN pb w ON w.alert_kind = r.alert_kind AND w.level = 'warning')
SELECT alert_kind, started_at, ended_at, alerts, level, escalated, since, action, notify,
       since + to_hours(hours) AS due_at FROM p"""

MODEL_AGE_TRIGGER_SQL = """WITH v AS (SELECT model_version, min(scored_at) AS since FROM inference_log GROUP BY model_version),
w AS (SELECT unnest(generate_series(date_trunc('week', (SELECT min(scored_at) FROM inference_log)),
                                    date_trunc('week', (SELECT max(scored_at) FROM inference_log)), INTERVAL 7 DAY)) AS week)
SELECT CAST(week AS DATE) AS week_start, arg_max(model_version, (since, model_version)) AS model_version, max(since) AS in_use_since,
  CAST(floor((epoch_us(week + INTERVAL 7 DAY) - epoch_us(max(since))) / 86400000000) AS INTEGER) AS age_days,
  max(since) + INTERVAL 1 MONTH < week + INTERVAL 7 DAY AS fired
FROM w JOIN v ON v.since < week + INTERVAL 7 DAY GROUP BY week"""
