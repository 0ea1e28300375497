"""Network training jobs: the deployed deep network, the notebook networks, and the
save / reload round trip of a trained model with its fitted features."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.operators import encode as E
from churnwise.operators import metrics as M
from churnwise.operators import network as N
from churnwise.operators import split as S
from churnwise.operators.clean import (
    clean_labelled, one_row_per_key, training_errors, valid_report_rows,
)
from churnwise.operators.history import append_new_records
from churnwise.plans import baselines as B
from churnwise.session import materialise, source_dir
from churnwise.sources.fallback import read_first_available
from churnwise.sources.tables import read_table

SPLITS = ["train", "validation", "test"]
# The training script's split: test 20%, then validation 15% of the rest.
B_FRACTIONS = [0.2, 0.15]


def _home(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return source_dir(spark, data_dir, *parts)


def _materialise(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back: later epochs re-read it instead of recomputing its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def prepare_training_data(spark: SparkSession, data_dir: str, work: str, fractions: list[float],
                          preset: E.FeatureSpec) -> tuple[E.FittedFeatures, dict[str, DataFrame]]:
    """Clean, quarantine, split and encode the labelled extract; features fitted on train rows only."""
    source, _ = read_first_available(spark, [f"{data_dir.rstrip('/')}/customer_base.parquet"],
                                     _home(spark, data_dir, "cache", "customer_base"))
    deduped = one_row_per_key(source)
    checked = deduped.withColumn("errors", training_errors(deduped))
    checked.where(F.size("errors") > 0).write.mode("overwrite").parquet(f"{work}/quarantine")
    rows = clean_labelled(source)
    split = _materialise(S.stratified_split(rows, spec.KEY, fractions, ["test", "validation", "train"]),
                         f"{work}/split_rows")
    fitted = preset.fit(split.where(F.col("split") == "train"))
    encoded = _materialise(fitted.transform(split, [spec.KEY, "label", "split"]), f"{work}/features")
    return fitted, {s: encoded.where(F.col("split") == s) for s in SPLITS}


def split_quality(spark: SparkSession, parts: dict[str, DataFrame], state: N.NetworkState) -> DataFrame:
    scored = None
    for name, df in parts.items():
        s = df.select(F.lit(name).alias("split"), "label", N.score_column(spark, state).alias("score"))
        scored = s if scored is None else scored.unionByName(s)
    auc = M.roc_auc(scored, by=["split"])
    return auc.select("split", (F.col("positives") + F.col("negatives")).alias("rows"), "positives",
                      F.col("auc").alias("roc_auc"))


def train_deployed_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> dict:
    """Train the deep network on the labelled extract and store everything under ``model_dir``."""
    model_dir = model_dir or _home(spark, data_dir, "models", "deep")
    work = f"{model_dir}/work"
    fitted, parts = prepare_training_data(spark, data_dir, work, B_FRACTIONS, E.SERVING)
    result = N.fit_network(parts["train"], parts["validation"], spec.KEY, N.DEEP, fitted.width)
    fitted.save(spark, f"{model_dir}/features")
    N.save_state(spark, result.state, f"{model_dir}/weights")
    run_id = uuid.uuid4().hex
    counts = {r.split: (r["count"], r.pos) for r in spark.read.parquet(f"{work}/split_rows").groupBy("split").agg(
        F.count(F.lit(1)).alias("count"), F.sum("label").alias("pos")).collect()}
    params = {"preset": "deep", "spec": json.loads(N.DEEP.to_json()), "width": fitted.width,
              "rows": {k: v[0] for k, v in counts.items()},
              "positive_rate": {k: (v[1] / v[0] if v[0] else None) for k, v in counts.items()},
              "best_epoch": result.best_epoch, "pos_weight": result.state.pos_weight}
    records = [(run_id, "train_loss", h["epoch"], h["train_loss"]) for h in result.history]
    records += [(run_id, "val_loss", h["epoch"], h["val_loss"]) for h in result.history]
    records += [(run_id, "best_epoch", None, float(result.best_epoch))]
    append_new_records(spark.createDataFrame(records, "run_id string, key string, step int, value double"),
                       _home(spark, data_dir, "run_metrics"), ["run_id", "key", "step"])
    spark.createDataFrame([(run_id, json.dumps(params))], "run_id string, params string").write.mode(
        "append").parquet(_home(spark, data_dir, "run_params"))
    return {"fitted": fitted, "state": result.state, "parts": parts, "model_dir": model_dir, "result": result,
            "run_id": run_id}


def train_churn_network(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train, store and evaluate the deployed network: rows, positives and ROC AUC per split."""
    trained = train_deployed_model(spark, data_dir, model_dir)
    return split_quality(spark, trained["parts"], trained["state"])


def loss_curve(spark: SparkSession, result: N.TrainingResult) -> DataFrame:
    """Losses of each epoch of a training run, and which epoch's weights were kept."""
    curve = [(h["epoch"], h["train_loss"], h["val_loss"], h["epoch"] == result.best_epoch) for h in result.history]
    return spark.createDataFrame(curve, "epoch int, train_loss double, val_loss double, is_best boolean")


def network_learning_curve(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and validation loss per epoch of the deployed network's training run."""
    model_dir = model_dir or _home(spark, data_dir, "models", "learning_curve")
    return loss_curve(spark, train_deployed_model(spark, data_dir, model_dir)["result"])


def model_evaluation(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The deployed network beside every baseline on the same held-out customers, in quality and in money.

    Baselines learn from all rows outside the test split.  ``meets_slo`` tells
    whether a model reaches the service objective: recall 0.70, precision 0.45
    and ROC AUC 0.78.  Each model's figures are added to the run-metrics table.
    """
    model_dir = model_dir or _home(spark, data_dir, "models", "evaluation")
    trained = train_deployed_model(spark, data_dir, model_dir)
    rows = spark.read.parquet(f"{model_dir}/work/split_rows")
    train, test = rows.where("split != 'test'"), rows.where("split = 'test'")
    scores = {"network": trained["parts"]["test"].select("label", N.score_column(spark, trained["state"]).alias("score")),
              "majority": test.select("label", F.lit(float(B.Md.majority_label(train))).alias("score")),
              "logistic": B.logistic_test_scores(train, test), **B.tree_test_scores(train, test)}
    scored = None
    for model, df in scores.items():
        part = df.select(F.lit(model).alias("model"), "label", "score")
        scored = part if scored is None else scored.unionByName(part)
    ranks = F.col("model") != "majority"
    out = B.Md.scored_metrics(materialise(scored, "model_scores"), by=["model"])
    out = materialise(out.withColumns({m: F.when(ranks, F.col(m)) for m in ("roc_auc", "average_precision")}).select(
        "model", "tn", "fp", "fn", "tp", *B.METRICS,
        (spec.COST_FALSE_POSITIVE * F.col("fp") + spec.COST_FALSE_NEGATIVE * F.col("fn")).alias("cost"),
        (ranks & F.coalesce((F.col("recall") >= 0.70) & (F.col("precision") >= 0.45) & (F.col("roc_auc") >= 0.78), F.lit(False)))
        .alias("meets_slo")), "model_evaluation")
    figures = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in [*B.METRICS, "cost"]])
    records = out.select("model", F.inline(figures)).where("value is not null").select(
        F.lit(trained["run_id"]).alias("run_id"), F.concat_ws("_", "model", "metric").alias("key"),
        F.lit(None).cast("int").alias("step"), "value")
    append_new_records(records, _home(spark, data_dir, "run_metrics"), ["run_id", "key", "step"])
    return out


def load_model(spark: SparkSession, model_dir: str) -> tuple[E.FittedFeatures, N.NetworkState]:
    """Reload fitted features and weights; a missing part fails, naming it."""
    fitted = E.FittedFeatures.load(spark, f"{model_dir}/features")
    state = N.load_state(spark, f"{model_dir}/weights")
    if state.width != fitted.width:
        raise ValueError(f"weights expect {state.width} inputs but the features give {fitted.width}")
    return fitted, state


def model_roundtrip(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the valid weekly report with the model in memory and with its reloaded copy."""
    model_dir = model_dir or _home(spark, data_dir, "models", "roundtrip")
    trained = train_deployed_model(spark, data_dir, model_dir)
    report = valid_report_rows(read_table(spark, data_dir, "weekly_snapshots"))
    before = trained["fitted"].transform(report, ["snapshot_id"]).select(
        "snapshot_id", N.score_column(spark, trained["state"]).alias("score_before"))
    fitted, state = load_model(spark, model_dir)
    after = fitted.transform(report, ["snapshot_id"]).select(
        "snapshot_id", N.score_column(spark, state).alias("score_after"))
    return before.join(after, "snapshot_id")


def mlp_notebook_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The notebook network on a 64/16/20 split: its per-epoch learning curve.

    The restored model's test metrics are stored beside the majority and
    logistic baselines measured on the same test rows.
    """
    work = out_dir or _home(spark, data_dir, "notebook_mlp")
    fitted, parts = prepare_training_data(spark, data_dir, f"{work}/data", [0.2, 0.2], E.BASELINE)
    result = N.fit_network(parts["train"], parts["validation"], spec.KEY, N.PLAIN, fitted.width)
    test = parts["test"].select(spec.KEY, "label", N.score_column(spark, result.state).alias("score"))
    mlp = B.Md.scored_metrics(test).select(F.lit("mlp").alias("model"), *B.METRICS)
    rows = spark.read.parquet(f"{work}/data/split_rows").withColumn(
        "split", F.when(F.col("split") == "test", "test").otherwise("train"))
    B.compare_on_split(spark, rows).unionByName(mlp).write.mode("overwrite").parquet(f"{work}/comparison")
    return loss_curve(spark, result)


def small_mlp_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The draft network on integer features: full-batch Adam with early stopping, then
    ten mini-batch epochs; mean squared error per split."""
    work = out_dir or _home(spark, data_dir, "small_mlp")
    fitted, parts = prepare_training_data(spark, data_dir, f"{work}/data", [0.2, 0.2], E.INTEGER)
    parts = {k: v.withColumn("features", F.col("features").cast("array<double>")) for k, v in parts.items()}
    result = N.fit_full_batch(parts["train"], parts["validation"], N.SMALL, fitted.width)
    state = result.state
    train = parts["train"].select(spec.KEY, "features", "label", F.lit(False).alias("__is_val"))
    sharded = N.sharded(train, spec.KEY, state.spec)
    state.spec = N.NetworkSpec(**{**json.loads(state.spec.to_json()), "batch_size": 64})
    for epoch in range(1, 11):
        state, _, _, _, _ = N.train_epoch(sharded, spec.KEY, state, 1000 + epoch)
    out = None
    for name, df in parts.items():
        s = df.select(F.lit(name).alias("split"), "label", N.score_column(spark, state).alias("score"))
        out = s if out is None else out.unionByName(s)
    return M.mean_squared_error(out, by=["split"]).select("split", "rows", "mse")
