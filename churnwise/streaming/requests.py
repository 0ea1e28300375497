"""Score prediction requests continuously as they arrive.

The stream answers every request, however late it arrives, with the same plan
as the batch job.  Repeated deliveries of a request id are dropped within a
micro-batch and, across micro-batches, when the answers are read.  It writes the answers of micro-batch ``b`` to
``sink/batch_id=b`` with overwrite: a batch replayed after a failure
replaces its own output, and the checkpoint makes a restart resume where
the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.requests import score_requests
from churnwise.session import run_dir
from churnwise.sources.requests import parse_request_bodies
from churnwise.sources.tables import stream_table

ANSWER_COLUMNS = ["request_id", "accepted", "error_field", "error", "predictions"]


def answer_batch(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["request_id"]).persist()
        parsed = parse_request_bodies(batch).persist()
        answers = score_requests(batch, parsed)
        answers.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        parsed.unpersist()
        batch.unpersist()
    return write


def run_request_stream(spark: SparkSession, source_path: str, checkpoint: str, sink: str,
                       files_per_trigger: int | None = None) -> None:
    """Process every request available under ``source_path`` and stop (restartable)."""
    limit = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    stream = stream_table(spark, source_path, **limit).withColumn("received_at", F.col("received_at").cast("timestamp"))
    query = (stream.writeStream.foreachBatch(answer_batch(sink))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    """The answers table: one row per request id (the first batch that answered it)."""
    rows = spark.read.parquet(sink)
    first = rows.groupBy("request_id").agg(F.min_by(F.struct(*ANSWER_COLUMNS[1:]), F.col("batch_id")).alias("a"))
    return first.select("request_id", *[F.col(f"a.{c}").alias(c) for c in ANSWER_COLUMNS[1:]])


def stream_request_scoring(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the request stream over the request table and return its final answers."""
    work = work_dir or run_dir(spark, "request_stream")
    source = f"{data_dir.rstrip('/')}/predict_requests.parquet"
    run_request_stream(spark, source, f"{work}/checkpoint", f"{work}/answers")
    return read_answers(spark, f"{work}/answers")


