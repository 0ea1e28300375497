"""Reproducible stratified splits, folds and mini-batch layouts.

Membership is a function of (seed, key) only: rows are ordered inside each
label by a seeded hash of the key, and exact per-label quotas decide the
cut points.  Quotas come from the label counts (a two-row aggregate) with
exact rational arithmetic, so ceil(0.2 n) is never off by floating error.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil, floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.hashing import seeded_hash
from churnwise.operators.ranking import row_numbers
from churnwise.session import materialise

DEFAULT_SEED = 42


def allocate(total: int, counts: dict[int, int]) -> dict[int, int]:
    """Share ``total`` rows among labels in proportion to ``counts``.

    Each label gets the floor of its share; leftover rows go to the labels
    with the larger fractional parts, ties to the smaller label.
    """
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    shares = {k: Fraction(total * c, n) for k, c in counts.items()}
    out = {k: floor(s) for k, s in shares.items()}
    left = total - sum(out.values())
    for k in sorted(counts, key=lambda k: (-(shares[k] - floor(shares[k])), k))[:left]:
        out[k] += 1
    return out


def split_quotas(counts: dict[int, int], fractions: list[float]) -> list[dict[int, int]]:
    """Per-label row quotas of successive splits, each taking ceil(f m) of the m rows left."""
    remaining = dict(counts)
    quotas = []
    for f in fractions:
        m = sum(remaining.values())
        take = ceil(Fraction(str(f)) * m)
        q = allocate(take, remaining)
        quotas.append(q)
        remaining = {k: remaining[k] - q[k] for k in remaining}
    return quotas


def label_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    counts = {0: 0, 1: 0}
    for r in df.groupBy(label).count().collect():
        counts[int(r[0])] = int(r[1])
    return counts


def ranked_within_label(df: DataFrame, key: str, label: str = "label", seed: int | str = DEFAULT_SEED) -> DataFrame:
    """Add ``__rank``: 1-based position inside the label by seeded hash of the key, ties by key."""
    hashed = df.withColumn("__h", seeded_hash(F.col(key), seed))
    return row_numbers(hashed, [label], ["__h", key], name="__rank").drop("__h")


def stratified_split(df: DataFrame, key: str, fractions: list[float], names: list[str],
                     label: str = "label", seed: int | str = DEFAULT_SEED) -> DataFrame:
    """Add ``split``: the first name takes ceil(f1 n) rows, the next ceil(f2 m) of the rest,
    ..., and the last name the remainder; every split keeps the label shares."""
    df = materialise(df, "split_rows")
    counts = label_counts(df, label)
    quotas = split_quotas(counts, fractions)
    ranked = ranked_within_label(df, key, label, seed)
    expr = None
    cum = {k: 0 for k in counts}
    for name, q in zip(names, quotas):
        cum = {k: cum[k] + q[k] for k in counts}
        cond = F.lit(False)
        for k, c in cum.items():
            cond = cond | ((F.col(label) == k) & (F.col("__rank") <= c))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.otherwise(F.lit(names[len(fractions)]))
    return ranked.withColumn("split", expr).drop("__rank")


def stratified_folds(df: DataFrame, key: str, k: int = 5, label: str = "label",
                     seed: int | str = DEFAULT_SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1, dealt round-robin through label 0 then label 1."""
    df = materialise(df, "fold_rows")
    counts = label_counts(df, label)
    offset = F.when(F.col(label) == 1, F.lit(counts[0] % k)).otherwise(F.lit(0))
    ranked = ranked_within_label(df, key, label, seed)
    return ranked.withColumn("fold", ((offset + F.col("__rank") - 1) % k).cast("int")).drop("__rank")


def minibatches(df: DataFrame, key: str, epochs: int = 2, batch_size: int = 64, shards: int = 1,
                seed: int | str = DEFAULT_SEED) -> DataFrame:
    """(key, epoch, shard, batch): every epoch reshuffles rows into fixed-size batches per shard.

    The shard depends on (seed, key) only; the order within an epoch on
    (seed, epoch, key).  Each shard's last batch holds the remainder.
    """
    rows = df.select(key).withColumn("shard", F.pmod(seeded_hash(F.col(key), f"{seed}:shard"), F.lit(shards)).cast("int"))
    per_epoch = rows.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    per_epoch = per_epoch.withColumn("__h", seeded_hash(F.col(key), F.concat(F.lit(f"{seed}:"), F.col("epoch").cast("string"))))
    ranked = row_numbers(per_epoch, ["epoch", "shard"], ["__h", key], name="__rn")
    return ranked.select(key, F.col("epoch").cast("int").alias("epoch"), "shard",
                         F.floor((F.col("__rn") - 1) / batch_size).cast("int").alias("batch"))
