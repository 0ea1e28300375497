"""History of the monitored distributions: one small quantile sketch for each week and measure.

Drift and quantiles of any week come from the stored sketches.  A run reads
only the log rows of new weeks, and of the last few stored ones, whose rows may
still have been arriving.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.operators.monitor import PREDICT_PATH, REQUEST_EVENTS
from churnwise.session import source_dir
from churnwise.sources.sinks import write_partitions
from churnwise.sources.tables import read_if_present, read_table

# Sketch size: ranks are off by about 0.2 %; a sketch takes up to 30 kB.
SKETCH_SIZE = 2000
# Stored weeks that a run summarises again: predictions are logged up to nine days late.
OPEN_WEEKS = 3
PREDICTION_MEASURES = ["tenure", "MonthlyCharges", "TotalCharges", "score"]
# Ranks at which two distributions are compared.
RANKS = [(i + 0.5) / 400 for i in range(400)]


def _week(time: str) -> Column:
    return F.to_date(F.date_trunc("week", F.col(time)))


def _quantiles(sketch: str | Column, ranks: list[float]) -> Column:
    return F.call_function("kll_sketch_get_quantile_double", sketch, F.array(*map(F.lit, ranks)))


def measured_values(predictions: DataFrame, requests: DataFrame, since: datetime.date | None = None) -> DataFrame:
    """(week_start, measure, value) of the batch predictions and prediction requests from week ``since`` on."""
    if since:  # on the plain time columns, so that the scan can skip older rows
        start = F.lit(since).cast("timestamp_ntz")
        predictions, requests = predictions.where(F.col("scored_at") >= start), requests.where(F.col("ts") >= start)
    rows = predictions.where("source = 'batch'").dropDuplicates(["prediction_id"]).select(
        _week("scored_at").alias("week_start"), F.inline(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in PREDICTION_MEASURES])))
    durations = requests.where(F.col("event").isin(*REQUEST_EVENTS) & (F.col("path") == PREDICT_PATH)).dropDuplicates(
        ["log_id"]).select(_week("ts").alias("week_start"), F.lit("duration_ms").alias("measure"),
                           F.col("duration_ms").alias("value"))
    return rows.unionByName(durations).where(F.col("value").isNotNull() & ~F.isnan("value"))


def summarise(values: DataFrame) -> DataFrame:
    """One sketch for each week and measure; partial sketches are built before the shuffle."""
    return values.groupBy("week_start", "measure").agg(
        F.call_function("kll_sketch_agg_double", F.col("value"), F.lit(SKETCH_SIZE)).alias("sketch"))


def merged(summaries: DataFrame, by: list[str]) -> DataFrame:
    """One sketch for each group of weeks, for example a quarter's, without reading any log."""
    return summaries.groupBy(*by).agg(F.call_function("kll_merge_agg_double", F.col("sketch")).alias("sketch"))


def update_summaries(predictions: DataFrame, requests: DataFrame, path: str, open_weeks: int = OPEN_WEEKS) -> DataFrame:
    """Summarise the weeks that ``path`` lacks and its last ``open_weeks``; return all stored summaries.

    Each week is a partition that is replaced as a whole, so a repeated run changes nothing.
    """
    spark = predictions.sparkSession
    stored, since = read_if_present(spark, path), None
    if stored is not None:
        last = stored.agg(F.max("week_start").cast("date")).first()[0]
        since = last - datetime.timedelta(days=7 * (open_weeks - 1)) if last else None
    write_partitions(summarise(measured_values(predictions, requests, since)), path, "week_start")
    return spark.read.schema("measure string, sketch binary, week_start date").parquet(path)


def distribution_report(summaries: DataFrame) -> DataFrame:
    """Count, three quantiles and the distance from the measure's first week, for each summary.

    The distance is that of two samples of equal size, the quantiles of both
    weeks at the same ranks: each value moves the difference of their counts
    up or down by one.
    """
    first = summaries.groupBy("measure").agg(F.min("week_start").alias("first_week"), F.min_by("sketch", "week_start").alias("base"))
    rows = summaries.join(F.broadcast(first), "measure").withColumn("q", _quantiles("sketch", [0.05, 0.5, 0.95]))
    steps = lambda sketch, by: F.transform(_quantiles(sketch, RANKS), lambda v: F.struct(v.alias("value"), F.lit(by).alias("step")))
    week = ["measure", "week_start"]
    moves = rows.where("week_start > first_week").select(*week, F.inline(F.concat(steps("sketch", 1), steps("base", -1))))
    up_to = Window.partitionBy(*week).orderBy("value")
    gaps = moves.groupBy(*week, "value").agg(F.sum("step").alias("step")).withColumn("gap", F.abs(F.sum("step").over(up_to)))
    ks = gaps.groupBy(*week).agg((F.max("gap") / len(RANKS)).alias("ks"))
    return rows.select(
        *week, F.call_function("kll_sketch_get_n_double", F.col("sketch")).alias("n"),
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p95")).join(
        ks, week, "left").select("week_start", "measure", "n", "p05", "median", "p95", "ks")


def distribution_history(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Weekly quantiles and drift of the model's inputs, scores and latency, from the stored summaries."""
    return distribution_report(update_summaries(
        read_table(spark, data_dir, "inference_log"), read_table(spark, data_dir, "request_log"),
        history_path or source_dir(spark, data_dir, "distributions")))
