"""Quality metrics of binary churn predictions, as aggregations.

Every function takes a DataFrame of (label, prediction or score) rows and
optional group columns (model, fold, month, segment), and returns one row
per group.  Counts are partial aggregates, so rows never leave their
executor before being summed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.functions.mathx import softplus
from churnwise.operators.ranking import running_totals


def _safe_div(num: Column, den: Column) -> Column:
    """num / den, and 0 when the denominator is 0 (the reporting convention)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, label: str = "label", pred: str = "pred", by: list[str] | None = None) -> DataFrame:
    by = by or []
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 for the positive class from the counts."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return counts.select(
        "*",
        _safe_div(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        _safe_div(tp, tp + fp).alias("precision"),
        _safe_div(tp, tp + fn).alias("recall"),
        _safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def binary_metrics(df: DataFrame, label: str = "label", pred: str = "pred", by: list[str] | None = None) -> DataFrame:
    return with_rates(confusion_counts(df, label, pred, by))


def business_cost(counts: DataFrame, fp_cost: float = spec.COST_FALSE_POSITIVE, fn_cost: float = spec.COST_FALSE_NEGATIVE) -> DataFrame:
    """Cost of errors against flagging nobody (which misses every positive)."""
    fp, fn = F.col("fp"), F.col("fn")
    positives = F.col("tp") + fn
    cost = F.lit(fp_cost) * fp + F.lit(fn_cost) * fn
    always_no = F.lit(fn_cost) * positives
    return counts.select(
        "fp", "fn", positives.cast("long").alias("positives"),
        cost.cast("double").alias("cost"),
        always_no.cast("double").alias("always_no_cost"),
        (always_no - cost).cast("double").alias("saving"),
        F.when(always_no == 0, F.lit(None).cast("double")).otherwise((always_no - cost) / always_no).alias("saving_share"),
    )


def classification_report(df: DataFrame, label: str = "label", pred: str = "pred") -> DataFrame:
    """Per-class precision, recall, F1 and support, with accuracy and averages."""
    c = binary_metrics(df, label, pred)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    per = c.select(
        _safe_div(tn, tn + fn).alias("p0"), _safe_div(tn, tn + fp).alias("r0"),
        _safe_div(2 * tn, 2 * tn + fp + fn).alias("f0"), (tn + fp).alias("s0"),
        F.col("precision").alias("p1"), F.col("recall").alias("r1"), F.col("f1").alias("f1_"),
        (tp + fn).alias("s1"), F.col("accuracy"), n.alias("n"),
    )
    def wavg(a: str, b: str) -> Column:
        return _safe_div(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))
    names = ["row", "precision", "recall", "f1", "support"]
    def rec(*cols: Column) -> Column:
        return F.struct(*[c.alias(n) for c, n in zip(cols, names)])
    null = F.lit(None).cast("double")
    rows = F.array(
        rec(F.lit("No"), F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        rec(F.lit("Yes"), F.col("p1"), F.col("r1"), F.col("f1_"), F.col("s1")),
        rec(F.lit("accuracy"), null, null, F.col("accuracy"), F.col("n")),
        rec(F.lit("macro avg"), (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1_")) / 2, F.col("n")),
        rec(F.lit("weighted avg"), wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1_"), F.col("n")),
    )
    return per.select(F.inline(rows)).select(
        "row", "precision", "recall", "f1", F.col("support").cast("long").alias("support")
    )


def _score_table(df: DataFrame, label: str, score: str, by: list[str]) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    y = F.col(label)
    return (
        df.where(F.col(score).isNotNull() & ~F.isnan(score))
        .groupBy(*by, F.col(score).alias("__s"))
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "score", by: list[str] | None = None) -> DataFrame:
    """Exact ROC AUC per group; tied scores count one half; null without both classes."""
    by = by or []
    t = running_totals(_score_table(df, label, score, by), by, "__s", ["neg"])
    contrib = F.col("pos") * ((F.col("cum_neg") - F.col("neg")) + F.col("neg") * 0.5)
    agg = t.groupBy(*by).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(contrib).alias("__u"),
    )
    pn = F.col("positives") * F.col("negatives")
    return agg.select(*by, "positives", "negatives",
                      F.when(pn == 0, F.lit(None).cast("double")).otherwise(F.col("__u") / pn).alias("auc"))


def average_precision(df: DataFrame, label: str = "label", score: str = "score", by: list[str] | None = None) -> DataFrame:
    """Step-wise area under the precision-recall curve per group; null without positives."""
    by = by or []
    t = running_totals(_score_table(df, label, score, by), by, "__s", ["pos", "neg"], descending=True)
    contrib = F.col("pos") * F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    agg = t.groupBy(*by).agg(F.sum("pos").cast("long").alias("positives"), F.sum(contrib).alias("__s"))
    return agg.select(*by, "positives",
                      F.when(F.col("positives") == 0, F.lit(None).cast("double")).otherwise(F.col("__s") / F.col("positives")).alias("ap"))


def weighted_log_loss(df: DataFrame, label: str = "label", logit: str = "logit", pos_weight: Column | None = None) -> DataFrame:
    """Mean binary cross-entropy on logits; the positive class weighted by ``pos_weight``.

    Without an explicit weight it is negatives per positive over the same rows.
    """
    y, z = F.col(label).cast("double"), F.col(logit)
    sums = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("__p"),
        F.count_if(F.col(label) == 0).alias("__n"),
        F.sum(y * softplus(-z)).alias("__pos_term"),
        F.sum((1 - y) * softplus(z)).alias("__neg_term"),
    )
    w = pos_weight if pos_weight is not None else F.when(F.col("__p") == 0, F.lit(None).cast("double")).otherwise(F.col("__n") / F.col("__p"))
    return sums.select(
        F.col("rows"),
        w.alias("pos_weight"),
        ((w * F.col("__pos_term") + F.col("__neg_term")) / F.col("rows")).alias("loss"),
        ((F.col("__pos_term") + F.col("__neg_term")) / F.col("rows")).alias("unweighted_loss"),
    )


def mean_squared_error(df: DataFrame, label: str = "label", output: str = "score", by: list[str] | None = None) -> DataFrame:
    by = by or []
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col(output) - F.col(label).cast("double"), 2)).alias("mse"),
    )


def threshold_sweep(df: DataFrame, thresholds: list[float], label: str = "label", score: str = "score",
                    fp_cost: float = spec.COST_FALSE_POSITIVE, fn_cost: float = spec.COST_FALSE_NEGATIVE) -> DataFrame:
    """Confusion counts, rates and cost at each threshold, from a single pass.

    Every threshold's counts are conditional counts of one aggregation, so
    the data is read once whatever the number of thresholds.
    """
    y, s = F.col(label), F.col(score)
    aggs = [F.count_if(y == 1).alias("P"), F.count_if(y == 0).alias("N")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if((y == 1) & (s >= t)).alias(f"tp{i}"))
        aggs.append(F.count_if((y == 0) & (s >= t)).alias(f"fp{i}"))
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"))
        for i, t in enumerate(thresholds)
    ])
    long = one.select("P", "N", F.inline(rows))
    tp, fp = F.col("tp"), F.col("fp")
    fn, tn = F.col("P") - tp, F.col("N") - fp
    return long.select(
        "threshold", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn"),
        _safe_div(tp, tp + fp).alias("precision"),
        _safe_div(tp, tp + fn).alias("recall"),
        _safe_div(2 * tp, 2 * tp + fp + fn).alias("f1"),
        (F.lit(fp_cost) * fp + F.lit(fn_cost) * fn).cast("double").alias("cost"),
    )


# Project targets: technical targets and the initial service objective.
ACCEPTANCE_TARGETS = [
    ("technical", "accuracy", 0.80),
    ("technical", "recall", 0.50),
    ("technical", "precision", 0.50),
    ("technical", "f1", 0.60),
    ("slo", "recall", 0.70),
    ("slo", "precision", 0.45),
    ("slo", "roc_auc", 0.78),
]


def acceptance_gates(metrics_row: DataFrame, targets: list[tuple[str, str, float]] | None = None) -> DataFrame:
    """Pass or fail each (gate, metric) of a one-row metrics table against its target."""
    targets = targets or ACCEPTANCE_TARGETS
    rows = F.array(*[
        F.struct(F.lit(g).alias("gate"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.lit(float(t)).alias("target"))
        for g, m, t in targets
    ])
    return metrics_row.select(F.inline(rows)).withColumn("passed", F.col("value") >= F.col("target"))
