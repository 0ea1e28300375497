"""Reviews of risk lists and quarters, compared with SQL."""

from __future__ import annotations

import re

import pytest

from churnwise.plans import reviews
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job,sql,key", [
    (reviews.risk_list_outcomes, reviews.RISK_LIST_OUTCOMES_SQL, ["run_id"]),
    (reviews.quarterly_model_review, reviews.QUARTERLY_MODEL_REVIEW_SQL, ["quarter"]),
], ids=["risk_list_outcomes", "quarterly_model_review"])
def test_matches_sql(spark, sf001, duck, job, sql, key):
    got = job(spark, sf001)
    assert got.count() > 0
    assert_same_rows(got, duck.sql(sql), key, rel=1e-9)


def test_odd_rows(spark, odd_dir, duck_odd):
    assert_same_rows(reviews.risk_list_outcomes(spark, odd_dir), duck_odd.sql(reviews.RISK_LIST_OUTCOMES_SQL), ["run_id"])


def test_cancelling_customers_are_not_broadcast(spark, sf001):
    """The driver and each task would hold all of them, which small compressed files don't show."""
    plan = reviews.risk_list_outcomes(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"(\w+Join) \[run_id#\d+, customerID#\d+\]", plan)
    assert joins and set(joins) == {"SortMergeJoin"}
