"""Ranks and quantiles of values that repeat: a value shared by most rows is one row when ranked."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators.clean import clean_labelled
from churnwise.operators.ranking import exact_quantiles, row_numbers, running_totals


def test_quantiles_of_a_hot_value(spark):
    values = [0.0] * 900 + [float(i) for i in range(1, 101)]
    rows = spark.createDataFrame([(g, v * (1 + i)) for i, g in enumerate("ab") for v in values] + [("a", None), ("a", float("nan"))],
                                 "g string, v double")
    probs = [0.0, 0.5, 0.95, 0.999, 1.0]
    got = {r.g: r for r in exact_quantiles(rows, ["g"], "v", probs).collect()}
    for i, g in enumerate("ab"):
        assert got[g].n == len(values)
        assert [got[g][f"q{k}"] for k in range(len(probs))] == pytest.approx(np.quantile(np.array(values) * (1 + i), probs))
    whole = exact_quantiles(rows, [], "v", [0.5]).collect()
    assert [(r.n, r.q0) for r in whole] == [(2 * len(values), 0.0)]
    assert exact_quantiles(rows.where("g = 'c'"), ["g"], "v", [0.5]).count() == 0


def test_running_totals_include_ties(spark):
    rows = spark.createDataFrame([(1.0, 1), (1.0, 2), (2.0, 4), (0.5, 8)], "v double, n int")
    assert sorted((r.v, r.cum_n) for r in running_totals(rows, [], "v", ["n"]).collect()) == [
        (0.5, 8), (1.0, 11), (1.0, 11), (2.0, 15)]


def test_labelled_extract_is_cleaned_in_one_pass(spark, sf001):
    one = spark.read.parquet(f"{sf001}/customer_base.parquet").dropDuplicates(["customerID"]).where(
        "MonthlyCharges > 0 and tenure > 0")
    some = clean_labelled(one).select("customerID").limit(5).collect()
    keep, repeated, conflicting, endless, dear = [r.customerID for r in some]
    rows = one.where(F.col("customerID").isin([r.customerID for r in some]))

    def of(key):
        return rows.where(F.col("customerID") == key)

    dirty = of(keep).unionByName(of(repeated)).unionByName(of(repeated)).unionByName(of(conflicting)).unionByName(
        of(conflicting).withColumn("tenure", F.col("tenure") + 1)).unionByName(
        of(endless).withColumn("TotalCharges", F.lit("inf"))).unionByName(
        of(dear).withColumn("MonthlyCharges", F.lit(float("inf"))))
    assert sorted(r.customerID for r in clean_labelled(dirty).collect()) == sorted([keep, repeated])


def test_row_numbers_split_equal_values_over_tasks(spark):
    """One value holds most rows of a group, and a null group counts as one."""
    rows = spark.range(0, 4000).select(
        F.when(F.col("id") % 4 > 0, F.lit("a")).alias("g"), F.when(F.col("id") < 3900, 0).otherwise(1).alias("v"), "id")
    got = row_numbers(rows, ["g"], ["v", "id"]).collect()
    want = {}
    for g, kept in (("a", lambda i: i % 4 > 0), (None, lambda i: i % 4 == 0)):
        want.update({i: n for n, i in enumerate(filter(kept, range(4000)), 1)})
    assert {r.id: r.row_number for r in got} == want
