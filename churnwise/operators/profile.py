"""Profiling operators: shape, summaries, duplicates, class balance and plot data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators.ranking import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _present(c: str, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return F.col(c).isNotNull()


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark type name, non-null (and non-NaN) count, rows."""
    fields = df.schema.fields
    one = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(_present(f.name, f.dataType)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    recs = F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"__nn{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    return one.select(F.inline(recs), F.col("__rows").alias("rows"))


def unpivot_values(df: DataFrame, columns: list[str], cast: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Long (column, value) rows for the given columns, plus any ``keep`` columns."""
    keep = keep or []
    vals = [F.col(c).cast(cast) if cast else F.col(c) for c in columns]
    recs = F.array(*[F.struct(F.lit(c).alias("column"), v.alias("value")) for c, v in zip(columns, vals)])
    return df.select(*keep, F.inline(recs))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    long = unpivot_values(df, columns, "double").where(F.col("value").isNotNull())
    basic = long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    qs = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75]).select(
        "column", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))
    return basic.join(qs, "column", "left").select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def approx_describe_numeric(df: DataFrame, columns: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, mean, min, max and approximate quartiles (rank error about 1/accuracy).

    One streaming aggregate with bounded memory per column (a quantile sketch),
    however large the table.
    """
    long = unpivot_values(df, columns, "double").where(F.col("value").isNotNull() & ~F.isnan("value"))
    return long.groupBy("column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("__q"),
        F.max("value").alias("max"),
    ).select("column", "count", "mean", "min", F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"),
             F.col("__q")[2].alias("p75"), "max")


def describe_categorical(df: DataFrame, columns: list[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties to the smallest) and its count."""
    long = unpivot_values(df, columns, "string").where(F.col("value").isNotNull())
    freq = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    return freq.groupBy("column").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).cast("long").alias("distinct"),
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("top"),
        F.max("n").cast("long").alias("freq"),
    )


def duplicate_row_counts(df: DataFrame, name: str) -> DataFrame:
    """rows, distinct rows (null equals null, NaN equals NaN) and the repeats beyond the first."""
    rows = df.agg(F.count(F.lit(1)).alias("rows")).withColumn("__k", F.lit(0))
    distinct = df.dropDuplicates().agg(F.count(F.lit(1)).alias("distinct_rows")).withColumn("__k", F.lit(0))
    return rows.join(distinct, "__k").select(
        F.lit(name).alias("table_name"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def duplicate_key_counts(df: DataFrame, key: str) -> DataFrame:
    """rows, distinct keys, repeats beyond the first, and keys whose rows disagree.

    Two aggregations (all rows; distinct rows per key) each reduce to one
    row, so no per-key join is needed.
    """
    rows = df.agg(F.count(F.lit(1)).alias("rows")).withColumn("__k", F.lit(0))
    per_key = df.dropDuplicates().groupBy(key).agg(F.count(F.lit(1)).alias("d"))
    keys = per_key.agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("d") > 1).alias("conflicting_keys"),
    ).withColumn("__k", F.lit(0))
    return rows.join(keys, "__k").select(
        "rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias("duplicate_keys"), "conflicting_keys")


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Count, share and percent (2 places, halves to even) of each non-null label value."""
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count").alias("__total")).withColumn("__k", F.lit(0))
    share = F.col("count") / F.col("__total")
    return counts.withColumn("__k", F.lit(0)).join(F.broadcast(total), "__k").select(
        F.col("value"), "count", share.alias("share"), F.bround(share * 100, 2).alias("percent"))


def label_crosstab(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Row counts per feature value and label value; nulls and absent combinations left out."""
    long = unpivot_values(df, features, "string", keep=[label])
    return (long.where(F.col("value").isNotNull() & F.col(label).isNotNull())
            .groupBy(F.col("column").alias("feature"), "value", F.col(label).alias("churn"))
            .agg(F.count(F.lit(1)).alias("count")))


def box_stats(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts per feature and label value."""
    long = unpivot_values(df, features, "double", keep=[label]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    long = long.select(F.col("column").alias("feature"), F.col(label).alias("churn"), "value")
    qs = exact_quantiles(long, ["feature", "churn"], "value", [0.25, 0.5, 0.75]).select(
        "feature", "churn", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    qs = qs.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One stats row per (feature, label value): bounded by the plotted features and labels.
    j = long.join(F.broadcast(qs), ["feature", "churn"])
    lo_lim = F.col("q1") - 1.5 * F.col("iqr")
    hi_lim = F.col("q3") + 1.5 * F.col("iqr")
    agg = j.groupBy("feature", "churn", "q1", "median", "q3").agg(
        F.min(F.when(F.col("value") >= lo_lim, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_lim, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo_lim) | (F.col("value") > hi_lim)).alias("outliers"),
    )
    return agg.select("feature", "churn", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")
