"""Baseline model jobs: the L2 logistic fit, its comparison with the majority class,
five-fold cross-validation, and tree baselines."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.operators import encode as E
from churnwise.operators import models as Md
from churnwise.operators import split as S
from churnwise.operators.clean import clean_labelled
from churnwise.operators.metrics import binary_metrics
from churnwise.session import source_dir
from churnwise.sources.tables import read_table

METRICS = ["accuracy", "precision", "recall", "f1", "roc_auc", "average_precision"]


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_labelled(read_table(spark, data_dir, "customer_base"))


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 logistic baseline fitted on all cleaned customers' baseline features."""
    rows = _clean(spark, data_dir)
    fitted = E.BASELINE.fit(rows)
    model = Md.fit_logistic(fitted.transform(rows, ["label"]))
    names = [c[0] for c in fitted.columns]
    coef = [float(x) for x in model.coefficients]
    out = list(zip(names, coef)) + [("intercept", float(model.intercept))]
    return spark.createDataFrame(out, "feature string, coefficient double")


def _split(rows: DataFrame, seed: int = S.DEFAULT_SEED) -> DataFrame:
    return S.stratified_split(rows, spec.KEY, [0.2], ["test", "train"], seed=seed)


def logistic_test_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows scored by the logistic baseline, its features and weights fitted on the train rows."""
    fitted = E.BASELINE.fit(train)
    model = Md.fit_logistic(fitted.transform(train, ["label"]))
    return Md.logistic_scores(model, fitted.transform(test, [spec.KEY, "label"]), [spec.KEY, "label"])


def tree_test_scores(train: DataFrame, test: DataFrame) -> dict[str, DataFrame]:
    """Test rows scored by each tree model, fitted on the train rows' unscaled serving features."""
    fitted = E.SERVING_UNSCALED.fit(train)
    tr, te = fitted.transform(train, ["label"]), fitted.transform(test, [spec.KEY, "label"])
    return {name: Md.logistic_scores(Md.fit_tree(name, tr), te, [spec.KEY, "label"]) for name in Md.TREE_MODELS}


def compare_on_split(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Majority and logistic baselines fitted on train, measured on test."""
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    scored = logistic_test_scores(train, test)
    logistic = Md.scored_metrics(scored).select(F.lit("logistic").alias("model"), *METRICS)
    majority = Md.majority_label(train)
    maj = test.select("label", F.lit(majority).alias("pred"))
    maj_rates = binary_metrics(maj).select(
        F.lit("majority").alias("model"), "accuracy", "precision", "recall", "f1",
        F.lit(None).cast("double").alias("roc_auc"), F.lit(None).cast("double").alias("average_precision"))
    return maj_rates.unionByName(logistic)


def baseline_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority and L2 logistic baselines on a stratified 80/20 split: six test metrics each."""
    return compare_on_split(spark, _split(_clean(spark, data_dir)))


def fit_on_targets(rows: DataFrame, models: int) -> tuple[E.FittedFeatures, list[Md.LogisticModel], dict[int, tuple[int, int]]]:
    """The logistic baseline fitted several times over ``rows``, with their unscaled features and each fit's rows and positives.

    ``targets`` of a row has its label for each model, or null where the model
    must not see it.  Numbers are standardised over each model's own rows.  A
    category that those rows lack keeps the weight 0, as if it had no column.
    """
    fitted = E.BASELINE_UNSCALED.fit(rows)
    seen = rows.select(F.posexplode("targets").alias("model", "target"), *spec.NUMERIC).where("target is not null")
    stats = {r.model: r for r in seen.groupBy("model").agg(
        F.count("*").alias("rows"), F.sum("target").alias("positives"), *[F.avg(c).alias(f"mean_{c}") for c in spec.NUMERIC],
        *[F.stddev_pop(c).alias(f"std_{c}") for c in spec.NUMERIC]).collect()}
    center, scale = np.zeros((models, fitted.width)), np.ones((models, fitted.width))
    for m, r in stats.items():  # the numbers come first
        center[m, :len(spec.NUMERIC)] = [r[f"mean_{c}"] for c in spec.NUMERIC]
        scale[m, :len(spec.NUMERIC)] = [r[f"std_{c}"] or 1.0 for c in spec.NUMERIC]
    return fitted, Md.fit_logistics(fitted.transform(rows, ["targets"]), center, scale), {
        m: (r["rows"], int(r.positives)) for m, r in stats.items()}


def score_by(models: list[Md.LogisticModel], which: Column) -> Column:
    """Score of a row's ``features`` by the model with the number ``which``."""
    weights = F.array(*[F.array(*map(F.lit, [*map(float, m.coefficients), m.intercept])) for m in models])[which]
    inputs = F.concat("features", F.array(F.lit(1.0)))
    logit = F.aggregate(F.zip_with(inputs, weights, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
    return 1 / (1 + F.exp(-logit))


def cross_validation_report(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Refit scaling and the logistic model on k-1 folds, score the held-out fold, summarise.

    All folds are fitted in the same jobs and scored in one.  Per-fold metrics
    are stored beside the summary.
    """
    rows = S.stratified_folds(_clean(spark, data_dir), spec.KEY, k)
    path = out_dir or source_dir(spark, data_dir, "cross_validation")
    rows = rows.withColumn("targets", F.array(*[F.when(F.col("fold") != i, F.col("label").cast("double")) for i in range(k)]))
    rows.write.mode("overwrite").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    fitted, models, _ = fit_on_targets(rows, k)
    scored = fitted.transform(rows, ["fold", "label"]).select("fold", "label", score_by(models, F.col("fold")).alias("score"))
    Md.scored_metrics(scored, by=["fold"]).select("fold", *METRICS).write.mode("overwrite").parquet(f"{path}/per_fold")
    stored = spark.read.parquet(f"{path}/per_fold")
    recs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])
    long = stored.select("fold", F.inline(recs))
    return long.groupBy("metric").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
                                      F.count_distinct("fold").cast("int").alias("folds"))


def tree_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision tree, random forest and gradient boosting on the unscaled serving features."""
    rows = _split(_clean(spark, data_dir))
    out = None
    for name, scored in tree_test_scores(rows.where("split = 'train'"), rows.where("split = 'test'")).items():
        m = Md.scored_metrics(scored).select(F.lit(name).alias("model"), "roc_auc", "recall", "precision")
        out = m if out is None else out.unionByName(m)
    return out
