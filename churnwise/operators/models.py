"""Baseline classifiers: majority class, L2 logistic regression (Newton on Spark aggregates)
and MLlib trees."""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators import metrics as M
from churnwise.operators.partials import tree_sum
from churnwise.session import materialise


def as_vectors(df: DataFrame, features: str = "features") -> DataFrame:
    return df.withColumn("__vec", array_to_vector(F.col(features).cast("array<double>")))


@dataclass
class LogisticModel:
    """Weights and intercept of a fitted logistic model; scores are JVM-side expressions."""

    coefficients: np.ndarray
    intercept: float
    iterations: int

    def logit(self, features: str = "features") -> Column:
        w = F.array(*[F.lit(float(x)) for x in self.coefficients])
        dot = F.aggregate(F.zip_with(F.col(features).cast("array<double>"), w, lambda a, b: a * b),
                          F.lit(0.0), lambda acc, x: acc + x)
        return dot + F.lit(float(self.intercept))

    def score(self, features: str = "features") -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit(features)))


def _newton_sums(rows: DataFrame, weights: dict[int, np.ndarray], center: np.ndarray, scale: np.ndarray) -> dict:
    """Gradient, Hessian and log-loss sums of several models' training rows, one partial per partition."""
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def run(it):
        sums = {}
        for pdf in it:
            if len(pdf) == 0:
                continue
            raw, targets = (np.vstack([np.asarray(v, dtype=np.float64) for v in pdf[c]]) for c in ("features", "targets"))
            for m, w in shared.value.items():
                own = ~np.isnan(targets[:, m])
                x = np.hstack([(raw[own] - center[m]) / scale[m], np.ones((own.sum(), 1))])
                y, z = targets[own, m], x @ w
                p = 1.0 / (1.0 + np.exp(-z))
                loss = np.sum(np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z))))
                for name, value in (("g", x.T @ (p - y)), ("h", x.T @ (x * (p * (1 - p))[:, None])), ("loss", loss)):
                    sums[f"{name}{m}"] = sums.get(f"{name}{m}", 0) + value
        buf = io.BytesIO()
        np.savez(buf, **sums)
        yield pd.DataFrame({"sums": [buf.getvalue()]})

    total = tree_sum(rows.select("features", "targets").mapInPandas(run, "sums binary"),
                     lambda row: dict(np.load(io.BytesIO(bytes(row["sums"])))))
    shared.unpersist()
    return total


def fit_logistics(rows: DataFrame, center: np.ndarray, scale: np.ndarray, c: float = 1.0, tol: float = 1e-10,
                  max_iter: int = 50) -> list[LogisticModel]:
    """Fit several L2 logistic regressions on one table, all in the same Spark jobs.

    ``targets`` of a row (features, targets) holds its label for each model,
    and null for a model that must not see the row.  Model m learns from the
    features less ``center[m]`` and divided by ``scale[m]``, and returns
    weights for the features as they are.  Each minimises 0.5 |w|^2 +
    C sum(log loss), intercept unpenalised.

    Newton's method with step halving: each job sums the gradient and the
    (d+1) x (d+1) Hessian of every unfinished model, so only those sums reach
    the driver.  It reaches the unique optimum to machine precision in a few
    iterations, where first-order solvers stall on the nearly collinear
    one-hot blocks.
    """
    # Every iteration re-reads the rows: read them from a written table, not their lineage.
    rows = materialise(rows.select(F.col("features").cast("array<double>").alias("features"),
                                   F.col("targets").cast("array<double>").alias("targets")), "logistic_rows")
    models, width = center.shape
    reg = np.eye(width + 1) / c
    reg[-1, -1] = 0.0
    penalised = lambda w, loss: c * loss + 0.5 * float(w[:-1] @ w[:-1])
    trial = {m: np.zeros(width + 1) for m in range(models)}  # the weights that the next job tries
    done, step, part = {}, {}, dict.fromkeys(trial, 1.0)
    reached, rounds = dict.fromkeys(trial, np.inf), dict.fromkeys(trial, 0)
    while trial:
        sums = _newton_sums(rows, trial, center, scale)
        for m, w in list(trial.items()):
            objective = penalised(w, float(sums.get(f"loss{m}", 0.0)))
            if objective > reached[m] + 1e-12 * abs(reached[m]) and part[m] >= 1e-6:
                trial[m] = w + part[m] / 2 * step[m]  # from w - part * step back to half the way
                part[m] /= 2
                continue
            small = m in step and np.max(np.abs(part[m] * step[m])) < tol * max(1.0, np.max(np.abs(w)))
            if small or rounds[m] == max_iter or f"g{m}" not in sums:
                done[m] = trial.pop(m)
                continue
            reached[m], part[m], rounds[m] = objective, 1.0, rounds[m] + 1
            step[m] = np.linalg.solve(c * sums[f"h{m}"] + reg, c * sums[f"g{m}"] + reg @ w)
            trial[m] = w - step[m]
    raw = {m: w[:-1] / scale[m] for m, w in done.items()}
    return [LogisticModel(raw[m], float(done[m][-1] - raw[m] @ center[m]), rounds[m]) for m in range(models)]


def fit_logistic(train: DataFrame, c: float = 1.0, tol: float = 1e-10, max_iter: int = 50) -> LogisticModel:
    """L2 logistic regression on the rows (features, label) of ``train``; see :func:`fit_logistics`."""
    first = train.select("features").first()
    if first is None:
        raise ValueError("there are no training rows to fit a logistic regression on")
    width = len(first[0])
    rows = train.select("features", F.array(F.col("label").cast("double")).alias("targets"))
    return fit_logistics(rows, np.zeros((1, width)), np.ones((1, width)), c, tol, max_iter)[0]


def logistic_scores(model, df: DataFrame, keep: list[str]) -> DataFrame:
    if isinstance(model, LogisticModel):
        return df.select(*keep, model.score().alias("score"))
    out = model.transform(as_vectors(df))
    return out.select(*keep, vector_to_array("probability")[1].alias("score"))


def majority_label(train: DataFrame) -> int:
    """The most frequent training label; ties go to the smaller label."""
    counts = {int(r[0]): int(r[1]) for r in train.groupBy("label").count().collect()}
    return max(sorted(counts), key=lambda k: counts[k]) if counts else 0


TREE_MODELS = {
    "decision_tree": lambda: DecisionTreeClassifier(featuresCol="__vec", labelCol="label", maxDepth=5, seed=42),
    "random_forest": lambda: RandomForestClassifier(featuresCol="__vec", labelCol="label", numTrees=100,
                                                    maxDepth=6, seed=42),
    "gradient_boosting": lambda: GBTClassifier(featuresCol="__vec", labelCol="label", maxIter=50, maxDepth=3,
                                               seed=42),
}


def fit_tree(name: str, train: DataFrame):
    return TREE_MODELS[name]().fit(as_vectors(train).withColumn("label", F.col("label").cast("double")))


def scored_metrics(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    """accuracy, precision, recall, f1 at 0.5 and roc_auc, average_precision per group."""
    by = by or []
    s = scored.withColumn("pred", (F.col("score") >= 0.5).cast("int"))
    rates = M.binary_metrics(s, by=by)
    auc = M.roc_auc(s, by=by).select(*by, F.col("auc").alias("roc_auc"))
    ap = M.average_precision(s, by=by).select(*by, F.col("ap").alias("average_precision"))
    if by:
        return rates.join(auc, by, "left").join(ap, by, "left")
    k = F.lit(0)
    return (rates.withColumn("__k", k).join(auc.withColumn("__k", k), "__k")
            .join(ap.withColumn("__k", k), "__k").drop("__k"))
