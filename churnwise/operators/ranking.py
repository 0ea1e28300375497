"""Exact running totals, row numbers and quantiles without sorting a whole group in one task.

A window partitioned only by a low-cardinality column (a label, a week, or
nothing) sorts a whole group in one task.  These helpers range-partition the
rows by group and order instead, so that a group of any size is spread over
consecutive partitions; each partition's totals are a few rows, and their
prefix sums tell every partition what lies before it.  Each row is shuffled
into order once, and the ordered rows are written: a range partitioning is
sampled, so a second evaluation could cut the ranges elsewhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.session import materialise

# Bits of a generated row id below the partition's number.
_ROW_BITS = 33


def _before(parts: DataFrame, by: list[str], counted: list[str]) -> DataFrame:
    """Replace each partition's totals ``counted`` by ``before_<c>`` and ``all_<c>``: the sums over the group's
    earlier partitions and over all of them."""
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(*[c for c in parts.columns if c not in counted],
                        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in counted],
                        *[F.sum(c).over(group).alias(f"all_{c}") for c in counted])


def _with_parts(rows: DataFrame, parts: DataFrame, by: list[str]) -> DataFrame:
    """Join the small table of partitions; a null group is a group of its own."""
    parts = parts.select(*[F.col(c).alias(f"__by{i}") for i, c in enumerate(by)], F.col("__part").alias("__p"),
                         *[c for c in parts.columns if c not in (*by, "__part")])
    same = [rows[c].eqNullSafe(parts[f"__by{i}"]) for i, c in enumerate(by)]
    return rows.join(parts, reduce(lambda a, b: a & b, same, rows["__part"] == parts["__p"]))


def running_totals(
    df: DataFrame,
    by: list[str],
    order: str,
    sums: list[str],
    descending: bool = False,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the same ``by`` group whose
    ``order`` value is <= this row's (>= when ``descending``), ties included,
    and ``all_<c>``, the sum over the whole group.

    Rows that are equal in ``order`` share a partition: count repeated values first.
    """
    cols = df.columns
    key = F.col(order).desc() if descending else F.col(order).asc()
    placed = materialise(df.repartitionByRange(*by, key).withColumn("__part", F.spark_partition_id()), "running_totals")
    parts = _before(placed.groupBy(*by, "__part").agg(*[F.sum(c).alias(c) for c in sums]), by, sums)
    inside = Window.partitionBy(*by, "__part").orderBy(key).rangeBetween(Window.unboundedPreceding, 0)
    within = placed.select("*", *[F.sum(c).over(inside).alias(f"__in_{c}") for c in sums])
    return _with_parts(within, parts, by).select(
        *[within[c] for c in cols], *[(F.col(f"before_{c}") + F.col(f"__in_{c}")).alias(f"{prefix}{c}") for c in sums],
        *[f"all_{c}" for c in sums])


def row_numbers(df: DataFrame, by: list[str], order: list[str], name: str = "row_number") -> DataFrame:
    """Add a 1-based row number within ``by``, ascending by the columns ``order``.

    Rows are numbered as they lie in their sorted partitions.  The last
    columns of ``order`` should make it total: they also spread rows that are
    equal in the first ones.  Rows with a null group are numbered together.
    """
    cols = df.columns
    placed = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order).withColumn(
        "__id", F.monotonically_increasing_id())
    placed = materialise(placed, "row_numbers").withColumn("__part", F.shiftright("__id", _ROW_BITS))
    parts = _before(placed.groupBy(*by, "__part").agg(F.min("__id").alias("__first"), F.count("*").alias("n")), by, ["n"])
    number = F.col("before_n") + F.col("__id") - F.col("__first") + 1
    return _with_parts(placed, parts, by).select(*[placed[c] for c in cols], number.cast("long").alias(name))


def exact_quantiles(df: DataFrame, by: list[str], value: str, probs: list[float]) -> DataFrame:
    """Exact quantiles by linear interpolation at position (n - 1) q, per group.

    Equal values are counted first, so however often a value occurs it is one
    row from then on; the value at a rank is the smallest one whose running
    count reaches it.  Output: ``by`` columns, ``n`` and ``q0, q1, ...`` in
    the order of ``probs``.  Null and NaN values are ignored.
    """
    values = df.where(F.col(value).isNotNull() & ~F.isnan(F.col(value))).select(*by, F.col(value).cast("double").alias("__v"))
    counts = values.groupBy(*by, "__v").agg(F.count(F.lit(1)).alias("__c"))
    ranked = running_totals(counts, by, "__v", ["__c"]).withColumnRenamed("all___c", "n")
    places = [(F.col("n") - 1) * F.lit(p) for p in probs]

    def at(rank):
        return F.min(F.when(F.col("cum___c") > rank, F.col("__v")))

    found = ranked.groupBy(*by, "n").agg(
        *[at(F.floor(place)).alias(f"__lo{i}") for i, place in enumerate(places)],
        *[at(F.ceil(place)).alias(f"__hi{i}") for i, place in enumerate(places)])
    between = [F.col(f"__lo{i}") + (F.col(f"__hi{i}") - F.col(f"__lo{i}")) * (place - F.floor(place))
               for i, place in enumerate(places)]
    return found.select(*by, "n", *[q.alias(f"q{i}") for i, q in enumerate(between)])
