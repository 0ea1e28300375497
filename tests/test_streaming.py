"""Streaming jobs: final results equal the batch results and survive a restart."""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from churnwise.plans.requests import request_batch_scoring
from churnwise.streaming import ops, outcomes, requests
from tests.compare import assert_same_rows


def test_request_stream_equals_batch_and_restarts(spark, sf001):
    work = tempfile.mkdtemp(prefix="req-stream-")
    first = requests.stream_request_scoring(spark, sf001, work_dir=work)
    assert first.count() == first.select("request_id").distinct().count()
    assert_same_rows(first, request_batch_scoring(spark, sf001), ["request_id"])
    again = requests.stream_request_scoring(spark, sf001, work_dir=work)
    assert sorted(again.collect()) == sorted(first.collect())


def test_ops_stream_counts_and_p95(spark, sf001, duck):
    work = tempfile.mkdtemp(prefix="ops-stream-")
    got = ops.stream_ops_metrics(spark, sf001, work_dir=work)
    exact = duck.sql(ops.STREAM_OPS_METRICS_EXACT_SQL)
    assert_same_rows(got.select(*exact.columns), exact, ["window_start"])
    lines = (spark.read.parquet(f"{sf001}/request_log.parquet")
             .where(F.col("event").isin("request_finished", "request_failed")).dropDuplicates(["log_id"])
             .where((F.col("path") == "/predict") & F.col("duration_ms").isNotNull())
             .select(F.date_trunc("hour", "ts").alias("w"), "duration_ms").collect())
    by: dict = {}
    for r in lines:
        by.setdefault(r.w, []).append(r.duration_ms)
    for r in got.collect():
        vals = by.get(r.window_start)
        if not vals:
            assert r.p95_ms is None
            continue
        assert sum(v <= r.p95_ms for v in vals) / len(vals) >= 0.94
        assert sum(v < r.p95_ms for v in vals) / len(vals) <= 0.96
    again = ops.stream_ops_metrics(spark, sf001, work_dir=work)
    assert sorted(again.collect()) == sorted(got.collect())


def test_late_and_repeated_requests_are_answered_once(spark, sf001, tmp_path):
    """A request that arrives 30 days late, after newer ones, gets its answer too; so does one added before a restart."""
    rows = spark.read.parquet(f"{sf001}/predict_requests.parquet").dropDuplicates(["request_id"]).limit(5).collect()
    schema = spark.read.parquet(f"{sf001}/predict_requests.parquet").schema
    source = tmp_path / "in"

    def arrive(number, days):
        row = rows[number].asDict() | {"received_at": datetime.datetime(2026, 3, 1) + datetime.timedelta(days=days)}
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(str(source / "requests"))

    def run():
        requests.run_request_stream(spark, str(source / "requests" / "*.parquet"), str(tmp_path / "c"),
                                    str(tmp_path / "out"), files_per_trigger=1)
        return sorted(r.request_id for r in requests.read_answers(spark, str(tmp_path / "out")).collect())

    for number, days in ((0, 0), (1, 10), (2, -30), (0, 1)):
        arrive(number, days)
        run()
    assert run() == sorted(r.request_id for r in rows[:3])


def test_windows_close_once_as_new_lines_arrive(spark, tmp_path):
    """Log lines made up for the test arrive between runs; each window is written when it can't change any more."""
    schema = "log_id long, ts timestamp_ntz, event string, path string, status_code int, duration_ms double"
    start, source, closed = datetime.datetime(2026, 1, 1), tmp_path / "in", str(tmp_path / "closed")

    def run(*lines):
        rows = [(i, start + datetime.timedelta(hours=h), "request_finished", "/predict", 200, float(h)) for i, h in lines]
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(source / "lines"))
        ops.run_ops_stream(spark, str(source / "lines" / "*.parquet"), str(tmp_path / "c"), str(tmp_path / "out"),
                           delay="2 hours", closed=closed)
        return sorted((int((r.window_start - start).total_seconds() // 3600), r.requests)
                      for r in ops.read_closed_windows(spark, closed).collect())

    assert run((1, 0.5), (2, 0.6), (3, 1.5), (4, 3.5)) == [(0, 2)]
    assert run() == [(0, 2)]
    # A line for an open window counts, a repeated one doesn't, and one for a closed window comes too late.
    assert run((5, 1.7), (3, 1.5), (6, 0.7), (7, 6.1)) == [(0, 2), (1, 2), (3, 1)]
    assert run() == run() == [(0, 2), (1, 2), (3, 1)]


def test_outcomes_equal_one_match_over_complete_tables(spark, sf001, duck, tmp_path):
    got = outcomes.stream_prediction_outcomes(spark, sf001, str(tmp_path))
    assert_same_rows(got, duck.sql(outcomes.STREAM_PREDICTION_OUTCOMES_SQL), ["prediction_id"])
    again = outcomes.stream_prediction_outcomes(spark, sf001, str(tmp_path))
    assert again.count() == got.count()


def test_outcomes_as_predictions_and_cancellations_arrive(spark, tmp_path):
    """Rows made up for the test: a cancellation recorded seven weeks late changes an outcome; state is dropped in time."""
    day = lambda n: datetime.datetime(2026, 1, 1) + datetime.timedelta(days=n)
    log = "prediction_id long, customerID string, scored_at timestamp_ntz, churn int, source string"
    gone = "customerID string, cancelled_at timestamp_ntz, recorded_at timestamp_ntz"

    def run(predictions, cancellations):
        for name, schema, rows in (("log", log, [(i, c, day(n), 1, "batch") for i, c, n in predictions]),
                                   ("gone", gone, [(c, day(n), day(m)) for c, n, m in cancellations])):
            if rows:
                spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "in" / name))
        outcomes.run_outcome_stream(spark, str(tmp_path / "in" / "log" / "*.parquet"), str(tmp_path / "in" / "gone" / "*.parquet"),
                                    str(tmp_path / "work"))
        return {r.prediction_id: r.outcome for r in outcomes.read_outcomes(spark, str(tmp_path / "work")).collect()}

    assert run([(1, "a", 0), (2, "b", 0), (2, "b", 0), (3, "a", 20)], [("a", 10, 12), ("z", 30, 31)]) == {1: 1, 2: 0}
    assert run([(4, "c", 60)], [("b", 25, 74), ("a", 51, 75), ("a", 49, 76)]) == {1: 1, 2: 1, 3: 1}
    assert run([(5, "c", 300)], [("c", 91, 300)]) == {1: 1, 2: 1, 3: 1, 4: 0}
    assert run([], []) == {1: 1, 2: 1, 3: 1, 4: 0}


def in_folders(spark, source: str, target, *tables: str) -> str:
    """Copies of tables that each are a folder of several files."""
    for table in tables:
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{target}/{table}.parquet")
    return str(target)


def test_log_lines_stream_from_a_folder_of_files(spark, sf001, tmp_path):
    folder = in_folders(spark, sf001, tmp_path / "in", "request_log")
    lines = spark.read.parquet(f"{sf001}/request_log.parquet").where("event in ('request_finished', 'request_failed')")
    got = ops.stream_ops_metrics(spark, folder, work_dir=str(tmp_path / "work"))
    assert got.agg(F.sum("requests")).first()[0] == lines.select("log_id").distinct().count()


def test_outcomes_stream_from_folders_of_files(spark, sf001, tmp_path):
    folder = in_folders(spark, sf001, tmp_path / "in", "inference_log", "cancellations")
    got = outcomes.stream_prediction_outcomes(spark, folder, str(tmp_path / "folders"))
    assert_same_rows(got, outcomes.stream_prediction_outcomes(spark, sf001, str(tmp_path / "files")), ["prediction_id"])


def test_requests_stream_from_a_folder_of_files(spark, sf001, tmp_path):
    folder = in_folders(spark, sf001, tmp_path / "in", "predict_requests")
    got = requests.stream_request_scoring(spark, folder, work_dir=str(tmp_path / "work"))
    assert_same_rows(got, request_batch_scoring(spark, sf001), ["request_id"])
