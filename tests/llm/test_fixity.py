"""The replica audit against a comparison of all columns in SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from churnwise.llm import fixity
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archive_damage_equals_sql(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    for name in ("archive_records", "archive_replica"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data}/{name}.parquet')")
    want = con.sql(fixity.ARCHIVE_FIXITY_SQL)
    assert len(want) > 0
    assert_same_rows(fixity.archive_fixity(spark, data), want, ["record_id"])


def test_exchanged_replicas_and_repeated_records(spark):
    rows = [("f", i, f"record {i}") for i in range(50)]
    schema = "file string, offset long, record string"
    whole = spark.createDataFrame(rows + rows[:1], schema)
    part = spark.createDataFrame(rows[1:] + [("f", 99, "x"), (None, 1, "no file")], schema)
    got = lambda a, b: {(r.offset, r.damage) for r in fixity.damaged_records(a, b, width=8).collect()}
    assert got(whole, part) == {(0, "missing"), (99, "extra")}
    assert got(part, whole) == {(0, "extra"), (99, "missing")}
    assert got(whole, spark.createDataFrame(rows, schema)) == {(0, "changed")}
    assert got(whole.limit(0), whole.limit(0)) == set()
