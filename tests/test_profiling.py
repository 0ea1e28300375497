"""Profiling jobs against their SQL statements and hand-checked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnwise.operators import profile as P
from churnwise.plans import profiling as J
from tests.compare import assert_same_rows

CASES = [
    (J.table_profile, J.TABLE_PROFILE_SQL, ["column"]),
    (J.describe_numeric, J.DESCRIBE_NUMERIC_SQL, ["column"]),
    (J.describe_categorical, J.DESCRIBE_CATEGORICAL_SQL, ["column"]),
    (J.duplicate_rows, J.DUPLICATE_ROWS_SQL, ["table_name"]),
    (J.duplicate_keys, J.DUPLICATE_KEYS_SQL, None),
    (J.class_distribution, J.CLASS_DISTRIBUTION_SQL, ["churn"]),
    (J.label_crosstab, J.LABEL_CROSSTAB_SQL, ["feature", "value", "churn"]),
    (J.box_stats, J.BOX_STATS_SQL, ["feature", "churn"]),
    (J.coerce_numeric, J.COERCE_NUMERIC_SQL, None),
    (J.coercion_failures, J.COERCION_FAILURES_SQL, None),
    (J.feature_role_catalog, J.FEATURE_ROLE_CATALOG_SQL, ["column"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql, key):
    assert_same_rows(job(spark, sf001), duck.sql(sql), key)


@pytest.mark.parametrize("job,sql,key", CASES[:9], ids=[c[0].__name__ for c in CASES[:9]])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql, key):
    assert_same_rows(job(spark, odd_dir), duck_odd.sql(sql), key)


def test_approx_quartiles_within_rank_error(spark, sf001):
    out = {r.column: r for r in J.approx_describe_numeric(spark, sf001).collect()}
    log = spark.read.parquet(f"{sf001}/inference_log.parquet")
    for col, r in out.items():
        vals = [x[0] for x in log.where(F.col(col).isNotNull() & ~F.isnan(col)).select(col).collect()]
        n = len(vals)
        assert r["count"] == n
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert got in set(vals)
            assert sum(v <= got for v in vals) / n >= q - 0.01
            assert sum(v < got for v in vals) / n <= q + 0.01


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = P.describe_numeric(df, ["x"]).first()
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 4.75)


def test_lenient_examples(spark):
    from churnwise.functions.numbers import lenient_number, strict_number
    df = spark.createDataFrame([("10.5",), (" ",), ("invalid",), ("1.234,50",), ("NaN",), ("inf",), (None,), (" 7 ",)], "t string")
    got = [r[0] for r in df.select(lenient_number(F.col("t"))).collect()]
    assert got == [10.5, 0.0, 0.0, 0.0, 0.0, float("inf"), 0.0, 7.0]
    strict = [r[0] for r in df.select(strict_number(F.col("t"))).collect()]
    assert strict[:4] == [10.5, 0.0, None, None] and strict[5] == float("inf") and strict[6] is None
