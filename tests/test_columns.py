"""Column-shaping operators and the processed-table sink."""

from __future__ import annotations

from churnwise import spec
from churnwise.operators import columns as C
from churnwise.sources.sinks import write_processed


def test_roles_and_drop(spark):
    df = spark.createDataFrame([(1, 2.5, "a")], "int_col int, float_col double, str_col string")
    assert C.select_by_role(df, "inferred_numeric").columns == ["int_col", "float_col"]
    full = spark.createDataFrame([("k", "Male", "Yes")], "customerID string, gender string, Churn string")
    assert C.drop_non_features(full).columns == ["gender"]
    assert C.drop_non_features(df).columns == df.columns


def test_conform_columns(spark):
    df = spark.createDataFrame([("Male", 3, "x")], "gender string, tenure int, extra string")
    out = C.conform_columns(df)
    assert out.columns == spec.FIELDS
    row = out.first()
    assert row.gender == "Male" and row.tenure == 3 and row.Contract is None
    assert dict(out.dtypes)["MonthlyCharges"] == "double"


def test_bool_and_truncate(spark):
    df = spark.createDataFrame([(True, 2.0, "Yes", -1.7), (False, 0.0, "yes", 1.7)],
                               "b boolean, n double, s string, f double")
    got = C.bool_to_int(df, ["b", "n", "s"]).collect()
    assert [(r.b, r.n, r.s) for r in got] == [(1, 1, 1), (0, 0, 0)]
    assert [r.f for r in C.truncate_floats(df.select("f")).collect()] == [-1, 1]


def test_processed_sink(spark, tmp_path):
    df = spark.createDataFrame([("a", [1.0, 2.0])], "k string, features array<double>")
    path = write_processed(df, ["x", "y"], str(tmp_path / "p"), fmt="csv", keep=["k"])
    back = spark.read.option("header", True).csv(path)
    assert back.columns == ["k", "x", "y"] and back.first().y == "2.0"
