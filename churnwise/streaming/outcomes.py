"""True outcomes of logged predictions, matched with cancellations while both arrive.

A stream-stream join keeps each prediction until no cancellation that still may
arrive can fall into its 30 days, and each cancellation until no prediction
can precede it.  A match is written in the micro-batch that completes it, a
prediction without one when its state is dropped.  Predictions whose 30 days
are over, but whose cancellation may still be on its way, count as kept for
now; each run settles them anew.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.numbers import wall_clock
from churnwise.operators.retention import cancellation_days
from churnwise.session import run_dir
from churnwise.sources.tables import read_if_present, stream_table
from churnwise.streaming.ops import final_watermark

HORIZON_DAYS = 30
# Cancellations are recorded up to ten weeks late.
DELAY = "90 days"
_PREDICTION = ["prediction_id", "customerID", "scored_at", "churn"]


def _judgeable(log: DataFrame) -> DataFrame:
    return log.where("source = 'batch' and churn is not null").select(*_PREDICTION)


def matched_outcomes(log: DataFrame, cancellations: DataFrame, delay: str = DELAY) -> DataFrame:
    """Join two streams: each prediction with its cancellations in the 30 days after it, or once with none.

    Both sides are also joined by day, so that a customer with very many
    predictions is spread over many tasks.
    """
    made = _judgeable(log).withColumn("day", F.to_date("scored_at")).withColumn(
        "made", F.col("scored_at").cast("timestamp")).withWatermark("made", delay)
    gone = cancellation_days(cancellations, "customerID", HORIZON_DAYS).withColumn(
        "gone", F.col("cancelled_at").cast("timestamp")).withWatermark("gone", delay)
    return made.join(gone, F.expr(
        f"customerID = __key and day = __day and gone > made and gone <= made + interval {HORIZON_DAYS} days"),
        "left_outer").select(*_PREDICTION, "cancelled_at")


def run_outcome_stream(spark: SparkSession, log_path: str, cancellations_path: str, work: str, delay: str = DELAY) -> None:
    """Match everything that has arrived and stop (restartable); results go to tables under ``work``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/matched/batch_id={batch_id}")

    query = (matched_outcomes(stream_table(spark, log_path), stream_table(spark, cancellations_path), delay).writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    watermark = final_watermark(query)
    if watermark:
        settle(spark.read.parquet(log_path), spark.read.parquet(cancellations_path), watermark).write.mode("overwrite").parquet(
            f"{work}/settled")


def settle(log: DataFrame, cancellations: DataFrame, watermark: datetime.datetime) -> DataFrame:
    """Predictions that the join still holds although their 30 days are over by the newest recorded cancellation."""
    newest = cancellations.agg(F.max("recorded_at")).first()[0]
    held = watermark - datetime.timedelta(days=HORIZON_DAYS + 1) if watermark.year > 1970 else datetime.datetime(1, 1, 1)
    return _judgeable(log.where(F.col("scored_at") >= wall_clock(held))).where(
        F.col("scored_at") + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS") <= wall_clock(newest))


def read_outcomes(spark: SparkSession, work: str) -> DataFrame:
    """The outcome known so far of each prediction; a match found later replaces an earlier 'none'."""
    rows = spark.read.parquet(f"{work}/matched").select(*_PREDICTION, "cancelled_at")
    settled = read_if_present(spark, f"{work}/settled")
    if settled is not None:
        rows = rows.unionByName(settled, allowMissingColumns=True)
    found = rows.groupBy(*_PREDICTION).agg(F.min("cancelled_at").alias("cancelled_at"))
    return found.select(*_PREDICTION, F.when(F.col("cancelled_at").isNull(), 0).otherwise(1).alias("outcome"), "cancelled_at")


def stream_prediction_outcomes(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Read the prediction log and the cancellations as streams and return every outcome known."""
    work, folder = work_dir or run_dir(spark, "outcome_stream"), data_dir.rstrip("/")
    run_outcome_stream(spark, f"{folder}/inference_log.parquet", f"{folder}/cancellations.parquet", work)
    return read_outcomes(spark, work)


STREAM_PREDICTION_OUTCOMES_SQL = f"""WITH h AS (SELECT max(recorded_at) AS hz FROM cancellations),
p AS (SELECT DISTINCT ON (prediction_id) * FROM inference_log WHERE source = 'batch' AND churn IS NOT NULL),
j AS (SELECT prediction_id, p.customerID, scored_at, churn, min(cancelled_at) AS cancelled_at
      FROM p LEFT JOIN cancellations c ON c.customerID = p.customerID AND c.cancelled_at > p.scored_at
                                      AND c.cancelled_at <= p.scored_at + INTERVAL {HORIZON_DAYS} DAY GROUP BY ALL)
SELECT prediction_id, customerID, scored_at, churn, CAST(cancelled_at IS NOT NULL AS INTEGER) AS outcome, cancelled_at
FROM j WHERE cancelled_at IS NOT NULL OR scored_at + INTERVAL {HORIZON_DAYS} DAY <= (SELECT hz FROM h)"""
