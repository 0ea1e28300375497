"""Operators of the weekly retention job: labels from later cancellations,
eligibility, the newest prediction per customer, ranking and flag merges.

Interval conditions ("cancelled within 30 days after t") are turned into
equi-joins by expanding each cancellation into the days or spans of days that
can match it, so no join emits every pair of a customer's rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.numbers import trim_space, wall_clock
from churnwise.operators.ranking import row_numbers
from churnwise.session import materialise


def newest_per(df: DataFrame, keys: list[str], when: str = "scored_at", tiebreak: str = "prediction_id") -> DataFrame:
    """The row with the latest ``when`` (ties: largest ``tiebreak``) per key, by one aggregation."""
    cols = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(when, tiebreak)).alias("__r"))
    return best.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in cols])


def cancellation_days(cancellations: DataFrame, key: str, horizon_days: int = 30) -> DataFrame:
    """(key, day) for every calendar day d whose midnight-to-midnight span can hold an
    observation time t with c - horizon <= t < c, c the cancellation time."""
    c = F.col("cancelled_at")
    first = F.to_date(c - F.expr(f"INTERVAL {horizon_days} DAYS"))
    last = F.to_date(c)
    days = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    return cancellations.select(F.col(key).alias("__key"), "cancelled_at", F.explode(days).alias("__day"))


def cancelled_within(observations: DataFrame, obs_key: Column, obs_time: str, cancellations: DataFrame,
                     horizon_days: int = 30) -> DataFrame:
    """Observations that have a cancellation in (t, t + horizon] for their key (a semi join)."""
    # Both times lie in one span of days or in two consecutive ones, so a cancellation is joined twice, not once a day.
    span = lambda time: F.floor(F.unix_date(F.to_date(time)) / (horizon_days + 1))
    own = span(F.col("cancelled_at"))
    # Few bytes of a compressed file can be many rows: sorted on both sides, no task and no driver holds them all.
    spans = cancellations.select("__ckey", "cancelled_at", F.explode(F.array(own - 1, own)).alias("__span")).hint("merge")
    obs = observations.withColumn("__okey", obs_key).withColumn("__ospan", span(F.col(obs_time)))
    cond = ((obs["__okey"] == spans["__ckey"]) & (obs["__ospan"] == spans["__span"])
            & (spans["cancelled_at"] > obs[obs_time])
            & (spans["cancelled_at"] <= obs[obs_time] + F.expr(f"INTERVAL {horizon_days} DAYS")))
    return obs.join(spans, cond, "left_semi").drop("__okey", "__ospan")


def label_by_window(snapshots: DataFrame, cancellations: DataFrame, horizon: Column | None = None,
                    horizon_days: int = 30) -> DataFrame:
    """Label each snapshot 1 if its customer cancels within ``horizon_days`` after the
    observation, 0 if the window closed without one, null while it is still open."""
    if horizon is None:
        horizon = wall_clock(cancellations.agg(F.max("recorded_at")).first()[0])
    known = cancellations.where(F.col("recorded_at") <= horizon).select(
        trim_space(F.col("customerID")).alias("__ckey"), "cancelled_at").dropDuplicates()
    obs = snapshots.dropDuplicates(["snapshot_id"]).select(
        "snapshot_id", trim_space(F.col("customerID")).alias("customerID"),
        F.col("report_week").cast("timestamp_ntz").alias("observed_at"))
    hits = cancelled_within(obs, F.col("customerID"), "observed_at", known, horizon_days).select(
        "snapshot_id", F.lit(1).alias("__hit")).hint("merge")
    closed = F.col("observed_at") + F.expr(f"INTERVAL {horizon_days} DAYS") <= horizon
    return obs.join(hits, "snapshot_id", "left").select(
        "snapshot_id", "customerID", "observed_at",
        F.when(F.col("__hit") == 1, F.lit(1)).when(closed, F.lit(0)).otherwise(F.lit(None)).cast("int").alias("label"))


def eligible_customers(snapshots: DataFrame, cancellations: DataFrame, as_of) -> DataFrame:
    """Customers reported in (as_of - 12 months, as_of] and not known to have cancelled by then."""
    a = F.lit(as_of).cast("date")
    recent = snapshots.where((F.col("report_week") > F.add_months(a, -12)) & (F.col("report_week") <= a)).select(
        trim_space(F.col("customerID")).alias("customerID"), "report_week")
    next_day = F.date_add(a, 1).cast("timestamp_ntz")
    gone = cancellations.where((F.col("cancelled_at") < next_day) & (F.col("recorded_at") < next_day)).select(
        trim_space(F.col("customerID")).alias("customerID"))
    per = recent.groupBy("customerID").agg(
        F.max("report_week").alias("last_report_week"),
        F.count_distinct("report_week").cast("int").alias("reports"))
    return per.join(gone, "customerID", "left_anti")


def cancellation_kpis(cancellations: DataFrame) -> DataFrame:
    """Monthly, quarterly and total cancellations and mean tenure; quarters against a year earlier."""
    one = cancellations.groupBy("customerID", "cancelled_at").agg(
        F.min_by("tenure_months", "cancellation_id").alias("tenure_months"))
    one = one.select(
        F.concat(F.year("cancelled_at").cast("string"), F.lit("-Q"), F.quarter("cancelled_at").cast("string")).alias("quarter"),
        F.date_format("cancelled_at", "yyyy-MM").alias("month"), "tenure_months",
        F.year("cancelled_at").alias("__y"), F.quarter("cancelled_at").alias("__q"))
    rolled = one.rollup("quarter", "month").agg(
        F.count(F.lit(1)).alias("cancellations"), F.avg("tenure_months").alias("mean_tenure"),
        F.first("__y").alias("__y"), F.first("__q").alias("__q"))
    quarters = rolled.where(F.col("quarter").isNotNull() & F.col("month").isNull()).select(
        F.concat((F.col("__y") + 1).cast("string"), F.lit("-Q"), F.col("__q").cast("string")).alias("quarter"),
        F.col("cancellations").alias("__prior"), F.lit(True).alias("__qrow"))
    out = rolled.join(quarters, ["quarter"], "left")
    is_q = F.col("quarter").isNotNull() & F.col("month").isNull()
    prior = F.when(is_q, F.col("__prior"))
    change = F.when(is_q & prior.isNotNull(), (F.col("cancellations") - prior) / prior)
    return out.select("quarter", "month", F.col("cancellations").cast("long").alias("cancellations"), "mean_tenure",
                      prior.cast("long").alias("prior_year"), change.alias("change"),
                      F.when(change.isNotNull(), change <= -0.25).alias("goal_met"))


def top_fraction(scored: DataFrame, by: str, fraction: float, key: str = "customerID", score: str = "score") -> DataFrame:
    """The ceil(fraction n) highest scores per group, ranked 1.. with ties by key ascending.

    An approximate quantile, moved by its own error, drops most of the rows
    that can't be among them before the rest is ranked exactly.
    """
    scored, accuracy = materialise(scored, "scores"), 1000
    cuts = scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx(score, max(0.0, 1 - fraction - 2 / accuracy), accuracy).alias("__cut"))
    high = scored.join(cuts, by).where(F.col(score) >= F.col("__cut")).withColumn("__neg", -F.col(score))
    # Decimal arithmetic: ceil(0.1 * 70) must be 7, not 8.
    quota = F.ceil(F.col("__n").cast("decimal(20,0)") * F.lit(Decimal(str(fraction))))
    return row_numbers(high, [by], ["__neg", key], name="rank").where(F.col("rank") <= quota).select(
        by, F.col("rank").cast("int").alias("rank"), key, score)


def merge_risk_flags(flags: DataFrame, newest: DataFrame, author: str = "churn-batch") -> DataFrame:
    """Upsert: a customer's flag takes its newest prediction unless the flag is newer."""
    p = newest.select(F.col("customerID").alias("__pk"), F.col("churn").alias("__churn"), F.col("scored_at").alias("__ts"))
    j = flags.join(p, flags["customerID"] == p["__pk"], "full_outer")
    take = F.col("__pk").isNotNull() & (F.col("flag_updated_at").isNull() | (F.col("flag_updated_at") < F.col("__ts")))
    return j.select(
        F.coalesce(F.col("customerID"), F.col("__pk")).alias("customerID"),
        F.when(take, F.col("__churn")).otherwise(F.col("risk_flag")).cast("int").alias("risk_flag"),
        F.when(take, F.col("__ts")).otherwise(F.col("flag_updated_at")).alias("flag_updated_at"),
        F.when(take, F.lit(author)).otherwise(F.col("updated_by")).alias("updated_by"))
