"""Monthly retraining on the last year of weekly reports, and its replay over past months."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.functions.numbers import trim_space, wall_clock
from churnwise.operators import encode as E
from churnwise.operators import metrics as M
from churnwise.operators import network as N
from churnwise.operators import split as S
from churnwise.operators.clean import drop_exact_repeats, field_errors, valid_report_rows
from churnwise.operators.history import append_new_records
from churnwise.plans.baselines import fit_on_targets, score_by
from churnwise.plans.networks import B_FRACTIONS, SPLITS
from churnwise.session import materialise, source_dir
from churnwise.sources.tables import read_table

OUTCOME_DAYS = 30


def known_outcomes(reports: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Add ``known_at``: when it was first recorded that the customer cancelled within 30 days after the report.

    Null means no such cancellation.  Each cancellation is spread over the
    report days it can belong to, so the join is one on equal keys.
    """
    gone = F.col("cancelled_at")
    # A report at midnight of day d sees cancellations after d, up to 30 days later.
    first = F.to_date(gone - F.expr(f"INTERVAL {OUTCOME_DAYS} DAYS") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND"))
    last = F.to_date(gone - F.expr("INTERVAL 1 MICROSECOND"))
    days = cancellations.where("cancelled_at is not null").select(
        trim_space(F.col(spec.KEY)).alias(spec.KEY), "recorded_at", F.explode(F.sequence(first, last)).alias("report_week"))
    known = days.groupBy(spec.KEY, "report_week").agg(F.min("recorded_at").alias("known_at"))
    # The spread rows are many times their file's size, by which Spark would gather them on the driver to broadcast them.
    known = known.hint("merge")
    return reports.withColumn(spec.KEY, trim_space(F.col(spec.KEY))).join(known, [spec.KEY, "report_week"], "left")


def split_customers(rows: DataFrame, fractions: list[float]) -> DataFrame:
    """Add ``split`` so that all rows of a customer share one, stratified by whether any of them has label 1."""
    customers = rows.groupBy(spec.KEY).agg(F.max("label").alias("label"))
    split = S.stratified_split(customers, spec.KEY, fractions, ["test", "validation", "train"])
    return rows.join(split.select(spec.KEY, "split").hint("merge"), spec.KEY)


def monthly_retraining(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, model_dir: str | None = None) -> DataFrame:
    """Retrain the deployed network on the reports of the 12 months before ``as_of`` whose outcome is known.

    Invalid rows are quarantined with their failing fields.  Weights and
    features are stored as a new version beside the earlier ones, and the run's
    parameters and losses are recorded.  Returns customers, rows, positives
    and ROC AUC per split.
    """
    snapshots, cancellations = read_table(spark, data_dir, "weekly_snapshots"), read_table(spark, data_dir, "cancellations")
    as_of = as_of or cancellations.agg(F.max("recorded_at")).first()[0]
    if as_of is None:
        raise ValueError("there are no cancellations to learn from")
    run_id, until, week = uuid.uuid4().hex, wall_clock(as_of), F.col("report_week").cast("timestamp_ntz")
    home = f"{model_dir or source_dir(spark, data_dir, 'models', 'monthly')}/version={as_of:%Y%m%dT%H%M%S}-{run_id[:8]}"
    recent = snapshots.where((week > until - F.expr("INTERVAL 12 MONTHS")) & (week + F.expr(f"INTERVAL {OUTCOME_DAYS} DAYS") <= until))
    once = drop_exact_repeats(recent, ["snapshot_id"])
    once.withColumn("errors", field_errors(once)).where(F.size("errors") > 0).write.parquet(f"{home}/quarantine")
    labelled = known_outcomes(valid_report_rows(recent), cancellations.where(F.col("recorded_at") <= until)).withColumn(
        "label", F.col("known_at").isNotNull().cast("int"))
    split_customers(materialise(labelled, "retraining"), B_FRACTIONS).write.parquet(f"{home}/rows")
    rows = spark.read.parquet(f"{home}/rows")
    fitted = E.SERVING.fit(rows.where("split = 'train'"))
    encoded = materialise(fitted.transform(rows, ["snapshot_id", spec.KEY, "label", "split"]), "retraining")
    parts = {s: encoded.where(F.col("split") == s) for s in SPLITS}
    result = N.fit_network(parts["train"], parts["validation"], "snapshot_id", N.DEEP, fitted.width)
    fitted.save(spark, f"{home}/features")
    N.save_state(spark, result.state, f"{home}/weights")

    scored = materialise(encoded.select("split", spec.KEY, "label", N.score_column(spark, result.state).alias("score")), "retraining")
    sizes = scored.groupBy("split").agg(F.count_distinct(spec.KEY).alias("customers"), F.count("*").alias("rows"),
                                        F.sum("label").cast("long").alias("positives"))
    report = materialise(sizes.join(M.roc_auc(scored, by=["split"]).select("split", F.col("auc").alias("roc_auc")), "split"), "retraining")
    figures = {r.split: r.asDict() for r in report.collect()}
    losses = [(run_id, name, h["epoch"], h[name]) for h in result.history for name in ("train_loss", "val_loss")]
    append_new_records(spark.createDataFrame(losses, "run_id string, key string, step int, value double"),
                       source_dir(spark, data_dir, "run_metrics"), ["run_id", "key", "step"])
    params = {"preset": "deep", "as_of": as_of.isoformat(), "version": home.rpartition("=")[2], "splits": figures,
              "best_epoch": result.best_epoch, "pos_weight": result.state.pos_weight}
    spark.createDataFrame([(run_id, json.dumps(params))], "run_id string, params string").write.mode("append").parquet(
        source_dir(spark, data_dir, "run_params"))
    return report


def retraining_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each past month, the ROC AUC of a model refitted on the 12 months before it, and of the first month's model.

    A month's model learns only what was recorded before the month began.  All
    months' logistic models are fitted in the same jobs.  A month counts when
    it has judged rows and both labels to learn from.  Each month's weights are
    stored with its figures.
    """
    cancellations = read_table(spark, data_dir, "cancellations")
    horizon = wall_clock(cancellations.agg(F.max("recorded_at")).first()[0])
    reports = valid_report_rows(read_table(spark, data_dir, "weekly_snapshots"))
    week = F.col("report_week").cast("timestamp_ntz")
    closes = week + F.expr(f"INTERVAL {OUTCOME_DAYS} DAYS")
    rows = known_outcomes(reports, cancellations).withColumns({
        "month": F.date_format("report_week", "yyyy-MM"), "judged": closes <= horizon})
    rows = materialise(rows, "backtest")
    months = [r.month for r in rows.where("judged").select("month").distinct().orderBy("month").collect()]

    def target(month: str):
        start = F.lit(f"{month}-01").cast("timestamp_ntz")
        known = F.coalesce(F.col("known_at") < start, F.lit(False))
        return F.when((week > start - F.expr("INTERVAL 12 MONTHS")) & (closes <= start), known.cast("double"))

    schema = "month string, train_rows long, train_positives long, rows long, positives long, refit_auc double, kept_auc double"
    seen = rows.agg(*[F.struct(F.count(target(m)), F.sum(target(m))).alias(m) for m in months]).first() if months else {}
    months = [m for m in months if seen[m][1] and seen[m][1] < seen[m][0]]
    if not months:
        return spark.createDataFrame([], schema)
    rows = rows.withColumn("targets", F.array(*map(target, months)))
    fitted, models, sizes = fit_on_targets(rows, len(months))
    number = F.create_map(*[F.lit(x) for i, m in enumerate(months) for x in (m, i)])[F.col("month")]
    test = fitted.transform(rows.where(F.col("judged") & F.col("month").isin(months)), ["month", "known_at"])
    scored = test.select("month", F.col("known_at").isNotNull().cast("int").alias("label"), F.inline(F.array(
        F.struct(F.lit("refit").alias("model"), score_by(models, number).alias("score")),
        F.struct(F.lit("kept").alias("model"), score_by(models, F.lit(0)).alias("score")))))
    auc = M.roc_auc(scored, by=["month", "model"]).groupBy("month").agg(
        F.max("positives").alias("positives"), F.max(F.col("positives") + F.col("negatives")).alias("rows"),
        *[F.max(F.when(F.col("model") == m, F.col("auc"))).alias(f"{m}_auc") for m in ("refit", "kept")])
    trained = spark.createDataFrame(
        [(m, *sizes[i], [*map(float, models[i].coefficients), models[i].intercept]) for i, m in enumerate(months)],
        "month string, train_rows long, train_positives long, weights array<double>")
    path = out_dir or source_dir(spark, data_dir, "backtest")
    trained.join(auc, "month").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*[part.split()[0] for part in schema.split(", ")])
