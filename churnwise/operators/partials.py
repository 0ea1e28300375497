"""Summing per-partition partial results without gathering them on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _merge(a: dict, b: dict) -> dict:
    if not a:
        return b
    if not b:
        return a
    return {k: a.get(k, 0) + b.get(k, 0) for k in set(a) | set(b)}


def tree_sum(rows: DataFrame, decode) -> dict:
    """Sum the dicts of arrays that ``decode`` makes of each row, on the executors.

    A tree aggregation: partial sums are combined on executors level by
    level, and the driver receives one dict, however many shards or
    partitions produced rows.
    """
    return rows.rdd.treeAggregate({}, lambda acc, row: _merge(acc, decode(row)), _merge, depth=2)
