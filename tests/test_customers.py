"""Customer lifetime and error segments against SQL and hand-made cases."""

from __future__ import annotations

import pytest

from churnwise.plans import customers as C
from tests.compare import assert_same_rows

CASES = [(C.customer_survival, C.CUSTOMER_SURVIVAL_SQL, ["Contract", "month"]),
         (C.missed_churn_segments, C.MISSED_CHURN_SEGMENTS_SQL, C.SEGMENTS)]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, odd_dir, duck_odd, job, sql, key):
    assert_same_rows(job(spark, sf001), duck.sql(sql), key)
    assert_same_rows(job(spark, odd_dir), duck_odd.sql(sql), key)


def test_customers_still_there_count_as_long_as_they_were(spark):
    """Six customers made up for the test; the one who stayed three months is at risk until then only."""
    rows = [("One year", 1, True), ("One year", 3, False), ("One year", 4, True), ("One year", 4, True), ("One year", 9, False),
            ("Two year", 2, True)]
    got = C.survival(spark.createDataFrame(rows, "Contract string, month int, left boolean")).orderBy("Contract", "month").collect()
    assert [tuple(r) for r in got] == [
        ("One year", 1, 5, 1, pytest.approx(0.8), 4), ("One year", 4, 3, 2, pytest.approx(0.8 / 3), 4), ("Two year", 2, 1, 1, 0.0, 2)]


def test_segments_add_up(spark, sf001):
    rows = C.missed_churn_segments(spark, sf001).collect()
    whole = next(r for r in rows if [r[c] for c in C.SEGMENTS] == ["all"] * 3)
    for column in C.SEGMENTS:
        parts = [r for r in rows if r[column] != "all" and all(r[c] == "all" for c in C.SEGMENTS if c != column)]
        assert [sum(r[n] for r in parts) for n in ("rows", "cancelled", "missed", "wasted", "cost")] == [
            whole[n] for n in ("rows", "cancelled", "missed", "wasted", "cost")]
