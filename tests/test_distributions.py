"""Weekly summaries against the exact distributions, built at once and as the logs grow."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import functions as F

from churnwise.plans import distributions as D


def check(rows, values):
    """Each row's figures lie within the stated bounds of the exact ones."""
    exact = {}
    for r in values.collect():
        exact.setdefault((r.week_start, r.measure), []).append(r.value)
    assert {(r.week_start, r.measure) for r in rows} == set(exact) and len(rows) == len(exact)
    first = {}
    for week, measure in sorted(exact):
        first.setdefault(measure, week)
    for r in rows:
        v = np.sort(exact[r.week_start, r.measure])
        assert r.n == len(v)
        for q, found in ((0.05, r.p05), (0.5, r.median), (0.95, r.p95)):
            assert found in v and np.mean(v <= found) >= q - 0.01 and np.mean(v < found) <= q + 0.01
        if r.week_start == first[r.measure]:
            assert r.ks is None
            continue
        base = np.sort(exact[first[r.measure], r.measure])
        at = np.concatenate([v, base])
        gap = np.abs(np.searchsorted(v, at, "right") / len(v) - np.searchsorted(base, at, "right") / len(base)).max()
        assert abs(r.ks - gap) <= 0.02


def test_history_keeps_its_bounds_as_it_grows(spark, sf001, tmp_path):
    predictions = spark.read.parquet(f"{sf001}/inference_log.parquet")
    requests = spark.read.parquet(f"{sf001}/request_log.parquet")
    values = D.measured_values(predictions, requests)
    check(D.distribution_history(spark, sf001, str(tmp_path / "once")).collect(), values)
    path = str(tmp_path / "steps")
    for day in (datetime.date(2025, 8, 13), datetime.date(2026, 2, 2), datetime.date(2027, 1, 1)):
        until = F.lit(day).cast("timestamp_ntz")
        stored = D.update_summaries(predictions.where(F.col("scored_at") < until), requests.where(F.col("ts") < until), path)
    check(D.distribution_report(stored).collect(), values)


def test_a_later_run_reads_only_new_weeks(spark, sf001, tmp_path):
    path = str(tmp_path / "h")
    predictions = spark.read.parquet(f"{sf001}/inference_log.parquet")
    requests = spark.read.parquet(f"{sf001}/request_log.parquet")
    before = D.distribution_report(D.update_summaries(predictions, requests, path)).collect()
    # Rows of old weeks are gone; what is stored of them stays.
    recent = F.lit(datetime.date(2026, 6, 1)).cast("timestamp_ntz")
    after = D.distribution_report(D.update_summaries(
        predictions.where(F.col("scored_at") >= recent), requests.where(F.col("ts") >= recent), path)).collect()
    assert {(r.week_start, r.measure, r.n) for r in before} == {(r.week_start, r.measure, r.n) for r in after}


def test_weeks_merge(spark, sf001, tmp_path):
    stored = D.update_summaries(spark.read.parquet(f"{sf001}/inference_log.parquet"),
                                spark.read.parquet(f"{sf001}/request_log.parquet"), str(tmp_path / "h"))
    total = {r.measure: r.n for r in D.distribution_report(stored).groupBy("measure").agg(F.sum("n").alias("n")).collect()}
    whole = D.merged(stored, ["measure"]).select("measure", F.expr("kll_sketch_get_n_double(sketch)").alias("n")).collect()
    assert {r.measure: r.n for r in whole} == total
