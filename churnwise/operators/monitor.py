"""Monitoring operators: drift tests against a baseline period and service health.

Drift tests compare each period with the earliest one.  The baseline's
distribution is computed once and joined by value, never copied per
period, so the cost grows with the data, not with data x periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.mathx import chi2_pvalue, ks_pvalue
from churnwise.operators.ranking import exact_quantiles, running_totals
from churnwise.session import materialise

REQUEST_EVENTS = ["request_finished", "request_failed"]
PREDICT_PATH = "/predict"


def level(value: Column, critical: float, warning: float, above: bool = True) -> Column:
    """'critical' / 'warning' / null for strict limits, critical checked first."""
    if above:
        return F.when(value > critical, F.lit("critical")).when(value > warning, F.lit("warning"))
    return F.when(value < critical, F.lit("critical")).when(value < warning, F.lit("warning"))


def batch_predictions(log: DataFrame) -> DataFrame:
    """Weekly-job predictions, one row per prediction id, with their Monday week."""
    return (log.where(F.col("source") == "batch").dropDuplicates(["prediction_id"])
            .withColumn("week_start", F.to_date(F.date_trunc("week", F.col("scored_at")))))


def long_values(df: DataFrame, period: str, features: list[str], cast: str) -> DataFrame:
    recs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast(cast).alias("value")) for f in features])
    return df.select(F.col(period).alias("period"), F.inline(recs))


def value_counts(df: DataFrame, period: str, features: list[str], cast: str) -> DataFrame:
    """(period, feature, value, n) with nulls (and NaN) kept as a null value, written once.

    The only scan of the input; everything else in a drift test reads this
    small table.  Null-value rows keep periods whose feature is all null.
    """
    long = long_values(df, period, features, cast)
    if cast == "double":
        long = long.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    return materialise(long.groupBy("period", "feature", "value").agg(F.count(F.lit(1)).alias("n")), "drift_counts")


def baseline_period(counts: DataFrame):
    return counts.agg(F.min("period")).first()[0]


def _later_grid(counts: DataFrame, features: list[str], base_period) -> DataFrame:
    periods = counts.select("period").distinct().where(F.col("period") != F.lit(base_period))
    return periods.select("period", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))


def ks_report(counts: DataFrame, features: list[str], base_period) -> DataFrame:
    """Two-sample KS statistic and p-value of each later period against ``base_period``.

    For every distinct value v of a period, with CB / CC the baseline and
    current cumulative counts, D is the largest of |CB(v)/n - CC(v)/m| and
    |CB(v-)/n - CC(v-)/m|; both cumulative counts come from range-partitioned
    running totals, so no group is sorted in one task and the baseline is never
    replicated per period.  A side without values gives null d and p-value.
    """
    vals = counts.where(F.col("value").isNotNull()).select("period", "feature", "value", F.col("n").alias("cc"))
    base = vals.where(F.col("period") == F.lit(base_period)).select("feature", "value", F.col("cc").alias("bc"))
    universe = vals.select("feature", "value").distinct().join(base, ["feature", "value"], "left").fillna(0, ["bc"])
    cb = running_totals(universe, ["feature"], "value", ["bc"])
    cur = vals.where(F.col("period") != F.lit(base_period)).join(cb, ["feature", "value"], "inner")
    cur = running_totals(cur, ["period", "feature"], "value", ["cc"])
    sizes = vals.groupBy("period", "feature").agg(F.sum("cc").alias("n"))
    base_n = sizes.where(F.col("period") == F.lit(base_period)).select("feature", F.col("n").alias("n_base"))
    cur = cur.join(sizes.withColumnRenamed("n", "n_current"), ["period", "feature"]).join(base_n, "feature")
    n, mm = F.col("n_base").cast("double"), F.col("n_current").cast("double")
    gap_at = F.abs(F.col("cum_bc") / n - F.col("cum_cc") / mm)
    gap_below = F.abs((F.col("cum_bc") - F.col("bc")) / n - (F.col("cum_cc") - F.col("cc")) / mm)
    d = cur.groupBy("period", "feature").agg(F.max(F.greatest(gap_at, gap_below)).alias("d"))
    out = (_later_grid(counts, features, base_period).join(base_n, "feature", "left")
           .join(sizes.withColumnRenamed("n", "n_current"), ["period", "feature"], "left")
           .join(d, ["period", "feature"], "left").fillna(0, ["n_base", "n_current"]))
    both = (F.col("n_base") > 0) & (F.col("n_current") > 0)
    dd = F.when(both, F.col("d"))
    return out.select(
        "period", "feature", F.col("n_base").cast("long").alias("n_base"),
        F.col("n_current").cast("long").alias("n_current"), dd.alias("d"),
        ks_pvalue(dd, F.col("n_base").cast("double"), F.col("n_current").cast("double")).alias("p_value"),
    )


def chi2_report(counts: DataFrame, features: list[str], base_period) -> DataFrame:
    """2 x k chi-square homogeneity test of each later period against ``base_period``.

    Cells of categories seen only in the baseline contribute m b_j / n in
    closed form, so only the current period's categories are joined.
    """
    vals = counts.where(F.col("value").isNotNull()).select("period", "feature", "value", F.col("n").alias("a"))
    base = vals.where(F.col("period") == F.lit(base_period)).select("feature", "value", F.col("a").alias("b"))
    base_tot = base.groupBy("feature").agg(F.sum("b").alias("n"), F.count(F.lit(1)).alias("k_base"))
    cur = vals.where(F.col("period") != F.lit(base_period)).join(base, ["feature", "value"], "left").fillna(0, ["b"])
    m_tot = cur.groupBy("period", "feature").agg(F.sum("a").alias("m"))
    cur = cur.join(m_tot, ["period", "feature"]).join(base_tot, "feature", "left").fillna(0, ["n", "k_base"])
    n, m, a, b = (F.col(c).cast("double") for c in ("n", "m", "a", "b"))
    big_n = n + m
    t = a + b
    e_b, e_a = n * t / big_n, m * t / big_n
    cell = F.when(n > 0, F.pow(b - e_b, 2) / e_b + F.pow(a - e_a, 2) / e_a)
    agg = cur.groupBy("period", "feature", "n", "m", "k_base").agg(
        F.sum(cell).alias("__present"),
        F.sum("b").alias("__b_shared"),
        F.count(F.lit(1)).alias("__k_cur"),
        F.count_if(F.col("b") > 0).alias("__k_shared"),
    )
    chi2 = F.when(F.col("n") > 0, F.col("__present") + F.col("m") / F.col("n") * (F.col("n") - F.col("__b_shared")))
    k = F.col("__k_cur") + F.col("k_base") - F.col("__k_shared")
    res = agg.select("period", "feature", k.cast("int").alias("categories"),
                     F.when((F.col("n") > 0) & (F.col("m") > 0), chi2).alias("chi2"),
                     (F.col("n") + F.col("m")).alias("__N"))
    out = _later_grid(counts, features, base_period).join(res, ["period", "feature"], "left").join(
        base_tot.select("feature", "k_base"), "feature", "left")
    categories = F.coalesce(F.col("categories"), F.col("k_base"), F.lit(0)).cast("int")
    dof = F.greatest(categories - 1, F.lit(0)).cast("int")
    p = F.when(F.col("chi2").isNull(), F.lit(None).cast("double")).when(dof == 0, F.lit(1.0)).otherwise(
        chi2_pvalue(F.col("chi2"), dof))
    return out.select(
        "period", "feature", categories.alias("categories"), F.col("chi2"), dof.alias("dof"), p.alias("p_value"),
        F.sqrt(F.col("chi2") / F.col("__N")).alias("cramers_v"),
        F.coalesce(p < 0.05, F.lit(False)).alias("drift"),
    )


def requests_of(log: DataFrame) -> DataFrame:
    """Finished or failed request lines, one per log id, with their calendar day."""
    return (log.where(F.col("event").isin(*REQUEST_EVENTS)).dropDuplicates(["log_id"])
            .withColumn("day", F.to_date("ts")))


def daily_latency_p95(requests: DataFrame) -> DataFrame:
    """Exact daily p95 (linear interpolation) of '/predict' durations."""
    pred = requests.where((F.col("path") == PREDICT_PATH) & F.col("duration_ms").isNotNull())
    q = exact_quantiles(pred, ["day"], "duration_ms", [0.95])
    return q.select("day", F.col("n").cast("long").alias("requests"), F.col("q0").alias("p95"))


def daily_approx_latency_p95(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily p95 from a quantile sketch: rank error about 1/accuracy, bounded memory per day."""
    pred = requests.where((F.col("path") == PREDICT_PATH) & F.col("duration_ms").isNotNull())
    return pred.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_ms", 0.95, accuracy).alias("p95"))


def is_error() -> Column:
    return F.coalesce(F.col("status_code") >= 400, F.lit(False)) | (F.col("event") == "request_failed")


def daily_error_rate(requests: DataFrame) -> DataFrame:
    agg = requests.groupBy("day").agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error()).alias("errors"))
    return agg.withColumn("error_rate", F.col("errors") / F.col("requests"))


def daily_volume(requests: DataFrame, window_days: int = 7) -> DataFrame:
    """'/predict' requests per calendar day (empty days are 0) against the mean of the previous days."""
    span = requests.agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    calendar = span.select(F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("day"))
    counts = requests.where(F.col("path") == PREDICT_PATH).groupBy("day").agg(F.count(F.lit(1)).alias("requests"))
    daily = calendar.join(counts, "day", "left").fillna(0, ["requests"])
    # The calendar holds one row per day of the span: a small, bounded table.
    w = daily.withColumn("__all", F.lit(0))
    prev = Window.partitionBy("__all").orderBy("day").rowsBetween(-window_days, -1)
    out = w.withColumn("baseline", F.avg(F.col("requests").cast("double")).over(prev))
    ratio = F.when(F.col("baseline").isNull() | (F.col("baseline") == 0), F.lit(None).cast("double")).otherwise(
        F.col("requests") / F.col("baseline"))
    return out.select("day", F.col("requests").cast("long").alias("requests"), "baseline", ratio.alias("ratio"))
