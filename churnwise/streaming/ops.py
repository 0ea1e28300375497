"""Hourly operational metrics of the prediction service from its log stream.

Request lines are deduplicated by log id within the watermark, grouped
into one-hour event-time windows, and each micro-batch's updated windows
are written to ``sink/batch_id=b``; the newest version of each window is
its current value.  Lines later than the watermark delay behind the
newest event time may be dropped, so a window that ends before the watermark
is final: each run adds those to a table of closed windows, once.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from churnwise.operators.monitor import PREDICT_PATH, REQUEST_EVENTS, is_error
from churnwise.session import run_dir
from churnwise.sources.sinks import write_partitions
from churnwise.sources.tables import read_if_present, stream_table

METRIC_COLUMNS = ["window_start", "window_end", "requests", "errors", "error_rate", "predict_requests", "p95_ms"]


def hourly_metrics(lines: DataFrame, delay: str = "1 day", accuracy: int = 10000) -> DataFrame:
    req = (lines.where(F.col("event").isin(*REQUEST_EVENTS)).withColumn("ts", F.col("ts").cast("timestamp"))
           .withWatermark("ts", delay).dropDuplicatesWithinWatermark(["log_id"]))
    predict = F.col("path") == PREDICT_PATH
    agg = req.groupBy(F.window("ts", "1 hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors"),
        F.count_if(predict).alias("predict_requests"),
        F.percentile_approx(F.when(predict, F.col("duration_ms")), 0.95, accuracy).alias("p95_ms"))
    return agg.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                      F.col("window.end").cast("timestamp_ntz").alias("window_end"),
                      "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_rate"),
                      "predict_requests", "p95_ms")


def final_watermark(query: StreamingQuery) -> datetime.datetime | None:
    """The watermark (UTC) that a stopped stream reached in this run, or None if it had nothing to do."""
    marks = [p["eventTime"]["watermark"] for p in query.recentProgress if "watermark" in p["eventTime"]]
    return max((datetime.datetime.fromisoformat(m).replace(tzinfo=None) for m in marks), default=None)


def close_windows(spark: SparkSession, sink: str, closed: str, watermark: datetime.datetime) -> None:
    """Add the windows that have ended since the last run's watermark to the table of closed ones.

    A run writes the partition of its own watermark with overwrite, so one
    that is repeated after a failure replaces what it wrote.
    """
    mark = watermark.isoformat()
    before = read_if_present(spark, closed)
    last = before.where(F.col("until") < mark).agg(F.max("until")).first()[0] if before else None
    ended = read_metrics(spark, sink).where(F.col("window_end") <= F.lit(mark).cast("timestamp_ntz"))
    if last:
        ended = ended.where(F.col("window_end") > F.lit(last).cast("timestamp_ntz"))
    write_partitions(ended.withColumn("until", F.lit(mark)), closed, "until")


def read_closed_windows(spark: SparkSession, closed: str) -> DataFrame:
    """The final metrics of every closed window."""
    return spark.read.parquet(closed).select(*METRIC_COLUMNS)


def run_ops_stream(spark: SparkSession, source_path: str, checkpoint: str, sink: str, delay: str = "1 day",
                   closed: str | None = None) -> None:
    """Process all lines available and stop (restartable); then write the windows that have closed to ``closed``."""
    metrics = hourly_metrics(stream_table(spark, source_path), delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    query = (metrics.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    watermark = final_watermark(query)
    if closed and watermark:
        close_windows(spark, sink, closed, watermark)


def read_metrics(spark: SparkSession, sink: str) -> DataFrame:
    """Current value of every window: its row from the newest micro-batch."""
    rows = spark.read.parquet(sink)
    newest = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    return rows.withColumn("__rn", F.row_number().over(newest)).where("__rn = 1").select(*METRIC_COLUMNS)


def stream_ops_metrics(spark: SparkSession, data_dir: str, work_dir: str | None = None, delay: str = "1 day") -> DataFrame:
    """Run the request-log stream and return hourly counts, error rate and sketched p95 latency."""
    work = work_dir or run_dir(spark, "ops_stream")
    source = f"{data_dir.rstrip('/')}/request_log.parquet"
    run_ops_stream(spark, source, f"{work}/checkpoint", f"{work}/metrics", delay, f"{work}/closed")
    return read_metrics(spark, f"{work}/metrics")


STREAM_OPS_METRICS_EXACT_SQL = """WITH q AS (SELECT DISTINCT ON (log_id) * FROM request_log
           WHERE event IN ('request_finished', 'request_failed'))
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
  count(*) AS requests,
  count(*) FILTER (WHERE coalesce(status_code >= 400, false) OR event = 'request_failed') AS errors,
  count(*) FILTER (WHERE coalesce(status_code >= 400, false) OR event = 'request_failed')::DOUBLE / count(*) AS error_rate,
  count(*) FILTER (WHERE path = '/predict') AS predict_requests
FROM q GROUP BY ALL"""
