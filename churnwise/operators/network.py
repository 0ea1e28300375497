"""Feed-forward churn networks trained data-parallel on Spark.

The network itself is a few NumPy arrays: linear layers, optional batch
normalisation, ReLU, optional inverted dropout and one output unit.  Each
epoch, every shard of the training rows runs one epoch of mini-batch Adam
from the broadcast weights, streaming its rows in batches; weights, Adam
moments and batch-norm statistics are then averaged by row count (local
updates with parameter averaging).  The number of shards is a setting of
the preset and doesn't depend on the number of rows.  Validation losses and scores are Spark jobs over
the broadcast weights; training rows never reach the driver.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from churnwise.functions.hashing import seeded_hash
from churnwise.operators.partials import tree_sum
from churnwise.sources.tables import read_if_present

BN_EPS = 1e-5
BN_MOMENTUM = 0.1
ADAM_BETAS = (0.9, 0.999)
ADAM_EPS = 1e-8


@dataclass
class NetworkSpec:
    """Architecture and optimiser of a network preset."""

    hidden: list[int]
    batchnorm: bool = False
    dropout: float = 0.0
    loss: str = "bce"  # 'bce' on the logit, or 'mse' on the raw output
    weighted: bool = False  # weight positives by negatives per positive
    lr: float = 1e-3
    weight_decay: float = 0.0
    clip_norm: float | None = None
    batch_size: int = 64
    max_epochs: int = 100
    patience: int = 10
    seed: int = 42
    shards: int = 4  # trained side by side, weights averaged each epoch; raise it with the cluster's cores

    def to_json(self) -> str:
        return json.dumps(asdict(self))


# The deployed network: 256-128-64 with batch norm, ReLU and dropout 0.3, weighted loss.
DEEP = NetworkSpec(hidden=[256, 128, 64], batchnorm=True, dropout=0.3, weighted=True, lr=1e-3,
                   weight_decay=1e-4, clip_norm=1.0)
# The notebook's network: 64-32 with ReLU, unweighted loss.
PLAIN = NetworkSpec(hidden=[64, 32])
# The draft notebook's network: one hidden layer of 32, squared error on the raw output.
SMALL = NetworkSpec(hidden=[32], loss="mse", lr=0.01, max_epochs=200, patience=5)


@dataclass
class NetworkState:
    """Weights (and optimiser state) of a network, as plain arrays."""

    spec: NetworkSpec
    width: int
    params: dict[str, np.ndarray]
    adam_m: dict[str, np.ndarray] = field(default_factory=dict)
    adam_v: dict[str, np.ndarray] = field(default_factory=dict)
    step: int = 0
    pos_weight: float = 1.0

    def to_bytes(self) -> bytes:
        buf = io.BytesIO()
        arrays = {f"p.{k}": v for k, v in self.params.items()}
        arrays.update({f"m.{k}": v for k, v in self.adam_m.items()})
        arrays.update({f"v.{k}": v for k, v in self.adam_v.items()})
        meta = json.dumps({"spec": asdict(self.spec), "width": self.width, "step": self.step, "pos_weight": self.pos_weight})
        np.savez(buf, __meta=np.frombuffer(meta.encode(), dtype=np.uint8), **arrays)
        return buf.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> NetworkState:
        z = np.load(io.BytesIO(data))
        meta = json.loads(bytes(z["__meta"]).decode())
        def get(prefix: str) -> dict[str, np.ndarray]:
            return {k[len(prefix):]: z[k] for k in z.files if k.startswith(prefix)}
        return cls(NetworkSpec(**meta["spec"]), meta["width"], get("p."), get("m."), get("v."), meta["step"],
                   meta["pos_weight"])

    def copy(self) -> NetworkState:
        return NetworkState.from_bytes(self.to_bytes())


def init_state(spec: NetworkSpec, width: int, pos_weight: float = 1.0) -> NetworkState:
    """Uniform +-1/sqrt(fan_in) weights and biases; batch norm at gamma 1, beta 0, stats (0, 1)."""
    rng = np.random.default_rng(spec.seed)
    params: dict[str, np.ndarray] = {}
    sizes = [width, *spec.hidden, 1]
    for i, (a, b) in enumerate(zip(sizes[:-1], sizes[1:])):
        bound = 1.0 / math.sqrt(a)
        params[f"W{i}"] = rng.uniform(-bound, bound, size=(a, b))
        params[f"b{i}"] = rng.uniform(-bound, bound, size=(b,))
        if spec.batchnorm and i < len(spec.hidden):
            params[f"g{i}"] = np.ones(b)
            params[f"be{i}"] = np.zeros(b)
            params[f"rm{i}"] = np.zeros(b)
            params[f"rv{i}"] = np.ones(b)
    trainable = [k for k in params if not k.startswith("r")]
    return NetworkState(spec, width, params, {k: np.zeros_like(params[k]) for k in trainable},
                        {k: np.zeros_like(params[k]) for k in trainable}, 0, pos_weight)


def forward(state: NetworkState, x: np.ndarray, train: bool = False, rng: np.random.Generator | None = None):
    """Output per row (the logit, or the raw output for squared error) and a cache for backward."""
    spec, p = state.spec, state.params
    a = x
    cache = []
    n_hidden = len(spec.hidden)
    for i in range(n_hidden):
        z = a @ p[f"W{i}"]
        z += p[f"b{i}"]
        layer = {"a_in": a}
        if spec.batchnorm:
            mu = z.mean(0) if train else p[f"rm{i}"]
            z -= mu
            if train:
                var = (z * z).mean(0)
                layer.update(mu=mu, var=var)
            else:
                var = p[f"rv{i}"]
            inv = 1.0 / np.sqrt(var + BN_EPS)
            z *= inv
            layer.update(zhat=z, inv=inv)
            z = z * p[f"g{i}"]
            z += p[f"be{i}"]
        layer["relu"] = z > 0
        h = np.maximum(z, 0.0, out=z)
        if train and spec.dropout > 0:
            mask = (rng.random(h.shape) >= spec.dropout) * (1.0 / (1.0 - spec.dropout))
            h *= mask
            layer["mask"] = mask
        cache.append(layer)
        a = h
    out = (a @ p[f"W{n_hidden}"] + p[f"b{n_hidden}"])[:, 0]
    return out, (cache, a)


def _softplus(z: np.ndarray) -> np.ndarray:
    return np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z)))


def loss_terms(spec: NetworkSpec, out: np.ndarray, y: np.ndarray, pos_weight: float) -> np.ndarray:
    """Per-row loss: weighted binary cross-entropy on logits, or squared error."""
    if spec.loss == "mse":
        return (out - y) ** 2
    w = pos_weight if spec.weighted else 1.0
    return w * y * _softplus(-out) + (1 - y) * _softplus(out)


def _dloss(spec: NetworkSpec, out: np.ndarray, y: np.ndarray, pos_weight: float) -> np.ndarray:
    n = len(y)
    if spec.loss == "mse":
        return 2.0 * (out - y) / n
    w = pos_weight if spec.weighted else 1.0
    s = 1.0 / (1.0 + np.exp(-out))
    return (w * y * (s - 1.0) + (1 - y) * s) / n


def gradients(state: NetworkState, x: np.ndarray, y: np.ndarray, rng: np.random.Generator | None,
              train: bool = True) -> tuple[float, dict[str, np.ndarray], dict[str, tuple]]:
    """Mean loss of the batch, gradients of every trainable array, and batch-norm batch stats."""
    spec, p = state.spec, state.params
    out, (cache, last) = forward(state, x, train=train, rng=rng)
    loss = float(loss_terms(spec, out, y, state.pos_weight).mean())
    n_hidden = len(spec.hidden)
    grads: dict[str, np.ndarray] = {}
    d = _dloss(spec, out, y, state.pos_weight)[:, None]
    grads[f"W{n_hidden}"] = last.T @ d
    grads[f"b{n_hidden}"] = d.sum(0)
    da = d @ p[f"W{n_hidden}"].T
    stats = {}
    for i in reversed(range(n_hidden)):
        layer = cache[i]
        if "mask" in layer:
            da *= layer["mask"]
        dz = da * layer["relu"]
        if spec.batchnorm:
            zhat, inv = layer["zhat"], layer["inv"]
            grads[f"g{i}"] = (dz * zhat).sum(0)
            grads[f"be{i}"] = dz.sum(0)
            # inv / m * (m * dzhat - sum(dzhat) - zhat * sum(dzhat * zhat)), with dz as dzhat
            dz *= p[f"g{i}"]
            m = len(zhat)
            along, total = dz * zhat, dz.sum(0)
            np.multiply(zhat, along.sum(0), out=along)
            dz *= m
            dz -= total
            dz -= along
            dz *= inv / m
            stats[i] = (layer["mu"], layer["var"], m)
        grads[f"W{i}"] = layer["a_in"].T @ dz
        grads[f"b{i}"] = dz.sum(0)
        if i:
            da = dz @ p[f"W{i}"].T
    return loss, grads, stats


def adam_update(state: NetworkState, grads: dict[str, np.ndarray]) -> None:
    """Clip the global gradient norm, add weight decay, and take one Adam step, which changes the state's arrays in place."""
    spec = state.spec
    if spec.clip_norm is not None:
        norm = math.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
        coef = spec.clip_norm / (norm + 1e-6)
        if coef < 1.0:
            grads = {k: g * coef for k, g in grads.items()}
    state.step += 1
    b1, b2 = ADAM_BETAS
    for k, g in grads.items():
        p, m, v = state.params[k], state.adam_m[k], state.adam_v[k]
        if spec.weight_decay:
            decay = spec.weight_decay * p
            decay += g
            g = decay
        part = (1 - b1) * g
        m *= b1
        m += part
        np.multiply(g, 1 - b2, out=part)
        part *= g
        v *= b2
        v += part
        scale = np.divide(v, 1 - b2 ** state.step, out=part)
        np.sqrt(scale, out=scale)
        scale += ADAM_EPS
        move = m / (1 - b1 ** state.step)
        move *= spec.lr
        move /= scale
        p -= move


def batches(frames: Iterable[pd.DataFrame], size: int, least: int = 1) -> Iterator[pd.DataFrame]:
    """Consecutive batches of ``size`` rows of a stream of frames; a last one under ``least`` rows joins the one before."""
    rest = None
    for frame in frames:
        rest = frame if rest is None else pd.concat([rest, frame])
        while len(rest) >= size + least:
            yield rest.iloc[:size]
            rest = rest.iloc[size:]
    if rest is not None and len(rest):
        yield rest


def local_epoch(state: NetworkState, frames: Iterable[pd.DataFrame], rng: np.random.Generator) -> tuple[float, int]:
    """One epoch of mini-batch Adam over rows (features, label) in the given order; returns (row-weighted loss sum, rows)."""
    total, rows = 0.0, 0
    # Batch norm needs two rows.
    for batch in batches(frames, state.spec.batch_size, 2 if state.spec.batchnorm else 1):
        x, y = _matrix(batch["features"]), batch["label"].to_numpy(dtype=np.float64)
        loss, grads, stats = gradients(state, x, y, rng)
        for i, (mu, var, m) in stats.items():
            unbiased = var * m / max(m - 1, 1)
            state.params[f"rm{i}"] = (1 - BN_MOMENTUM) * state.params[f"rm{i}"] + BN_MOMENTUM * mu
            state.params[f"rv{i}"] = (1 - BN_MOMENTUM) * state.params[f"rv{i}"] + BN_MOMENTUM * unbiased
        adam_update(state, grads)
        total += loss * len(y)
        rows += len(y)
    return total, rows


def _weighted_state(row) -> dict:
    """A shard's state scaled by its row count, plus the counters of its epoch."""
    out = {"__rows": float(row["rows"]), "__loss": float(row["loss_sum"]),
           "__val": float(row["val_sum"]), "__val_rows": float(row["val_rows"])}
    if row["rows"] and len(row["state"]):
        st = NetworkState.from_bytes(bytes(row["state"]))
        w = float(row["rows"])
        out.update({f"p.{k}": v * w for k, v in st.params.items()})
        out.update({f"m.{k}": v * w for k, v in st.adam_m.items()})
        out.update({f"v.{k}": v * w for k, v in st.adam_v.items()})
        out["__step"] = float(st.step) * w
        out["__trained"] = w
    return out


def _matrix(features: pd.Series) -> np.ndarray:
    if not len(features):
        return np.zeros((0, 0))
    return np.concatenate(features.to_numpy()).reshape(len(features), -1).astype(np.float64, copy=False)


def sharded(df: DataFrame, key: str, spec: NetworkSpec) -> DataFrame:
    """Assign rows to the preset's shards by a seeded hash of the key."""
    return df.withColumn("__shard", F.pmod(seeded_hash(F.col(key), f"{spec.seed}:shard"), F.lit(spec.shards)).cast("int"))


def train_epoch(rows: DataFrame, key: str, state: NetworkState, epoch: int,
                train: bool = True) -> tuple[NetworkState, float, int, float, int]:
    """One data-parallel epoch over ``rows`` (training rows and, flagged by
    ``__is_val``, validation rows, both sharded by ``__shard``).

    Each shard first measures the incoming weights' loss on its validation
    rows (evaluation mode), then trains one epoch on its training rows.
    Returns (averaged state, train loss sum, train rows, validation loss sum
    of the incoming weights, validation rows): one Spark job per epoch.
    """
    spark = rows.sparkSession
    blob = spark.sparkContext.broadcast(state.to_bytes())
    seed = state.spec.seed

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local = NetworkState.from_bytes(blob.value)
        val_sum, val_rows = 0.0, 0

        def training_rows() -> Iterator[pd.DataFrame]:
            # Validation rows come first, while the weights are still the incoming ones.
            nonlocal val_sum, val_rows
            for frame in frames:
                is_val = frame["__is_val"].to_numpy(dtype=bool)
                if is_val.any():
                    val = frame[is_val]
                    out, _ = forward(local, _matrix(val["features"]))
                    val_sum += float(loss_terms(local.spec, out, val["label"].to_numpy(dtype=np.float64), local.pos_weight).sum())
                    val_rows += len(val)
                if train and not is_val.all():
                    yield frame[~is_val]

        rng = np.random.default_rng([seed, epoch, TaskContext.get().partitionId()])
        loss_sum, n = local_epoch(local, training_rows(), rng)
        yield pd.DataFrame({"rows": [n], "loss_sum": [loss_sum], "val_rows": [val_rows], "val_sum": [val_sum],
                            "state": [local.to_bytes() if n else b""]})

    # One partition for each shard; its rows are streamed in this epoch's order.
    ordered = rows.withColumn("__order", seeded_hash(F.col(key), f"{seed}:{epoch}")).repartitionById(
        state.spec.shards, F.col("__shard")).sortWithinPartitions(F.desc("__is_val"), "__order", key)
    parts = ordered.select("features", "label", "__is_val").mapInPandas(
        run, "rows long, loss_sum double, val_rows long, val_sum double, state binary")
    total = tree_sum(parts, _weighted_state)
    blob.unpersist()
    avg = state.copy()
    trained = total.get("__trained", 0.0)
    if trained:
        for k in avg.params:
            avg.params[k] = total[f"p.{k}"] / trained
        for k in avg.adam_m:
            avg.adam_m[k] = total[f"m.{k}"] / trained
            avg.adam_v[k] = total[f"v.{k}"] / trained
        avg.step = int(round(total["__step"] / trained))
    return (avg, float(total.get("__loss", 0.0)), int(total.get("__rows", 0)),
            float(total.get("__val", 0.0)), int(total.get("__val_rows", 0)))


def score_column(spark, state: NetworkState, features: str = "features"):
    """A column scoring each row's feature array with weights broadcast once:
    the sigmoid of the logit, or the raw output for squared-error networks."""
    blob = spark.sparkContext.broadcast(state.to_bytes())

    @pandas_udf(DoubleType())
    def score(f: pd.Series) -> pd.Series:
        local = NetworkState.from_bytes(blob.value)
        if len(f) == 0:
            return pd.Series([], dtype="float64")
        out, _ = forward(local, _matrix(f))
        if local.spec.loss == "mse":
            return pd.Series(out)
        return pd.Series(1.0 / (1.0 + np.exp(-out)))

    return score(F.col(features))


def full_batch_gradient(rows: DataFrame, state: NetworkState) -> tuple[dict[str, np.ndarray], float, int, float, int]:
    """Exact full-batch gradient over training rows plus the validation loss, in one Spark job.

    ``rows`` holds ``features``, ``label`` and ``__is_val``.  Each partition
    returns gradient sums; only those partial sums reach the driver.
    """
    spark = rows.sparkSession
    blob = spark.sparkContext.broadcast(state.to_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local = NetworkState.from_bytes(blob.value)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            features, y, val = (c.to_numpy(zero_copy_only=False) for c in (batch.column(0).flatten(), *batch.columns[1:]))
            x, y = features.reshape(len(y), -1).astype(np.float64), y.astype(np.float64)
            out = {"n_train": int((~val).sum()), "n_val": int(val.sum()), "train_sum": 0.0, "val_sum": 0.0, "grad": b""}
            if (~val).any():
                xt, yt = x[~val], y[~val]
                loss, grads, _ = gradients(local, xt, yt, None, train=True)
                # gradients() averages over its rows: scale back to sums.
                out["train_sum"] = loss * len(yt)
                buf = io.BytesIO()
                np.savez(buf, **{k: g * len(yt) for k, g in grads.items()})
                out["grad"] = buf.getvalue()
            if val.any():
                o, _ = forward(local, x[val])
                out["val_sum"] = float(loss_terms(local.spec, o, y[val], local.pos_weight).sum())
            yield pa.record_batch([pa.array([v]) for v in out.values()], names=list(out))

    def decode(row) -> dict:
        out = {"__n_train": float(row["n_train"]), "__n_val": float(row["n_val"]),
               "__train": float(row["train_sum"]), "__val": float(row["val_sum"])}
        if row["n_train"]:
            z = np.load(io.BytesIO(bytes(row["grad"])))
            out.update({k: z[k] for k in z.files})
        return out

    parts = rows.select("features", "label", "__is_val").mapInArrow(
        run, "n_train long, n_val long, train_sum double, val_sum double, grad binary")
    total = tree_sum(parts, decode)
    blob.unpersist()
    n_train = int(total.get("__n_train", 0))
    grads = {k: v / n_train for k, v in total.items() if not k.startswith("__")}
    return grads, total.get("__train", 0.0), n_train, total.get("__val", 0.0), int(total.get("__n_val", 0))


def fit_full_batch(train: DataFrame, val: DataFrame, spec: NetworkSpec, width: int) -> TrainingResult:
    """Early-stopped full-batch Adam: one Spark job per epoch gives the gradient and validation loss."""
    rows = train.select("features", "label", F.lit(False).alias("__is_val")).unionByName(
        val.select("features", "label", F.lit(True).alias("__is_val")))
    state = init_state(spec, width)
    grads, train_sum, n_train, val_sum, n_val = full_batch_gradient(rows, state)
    best, best_loss, best_epoch, stale, history = state.copy(), math.inf, 0, 0, []
    for epoch in range(1, spec.max_epochs + 1):
        adam_update(state, grads)
        train_loss = train_sum / n_train
        grads, train_sum, n_train, val_sum, n_val = full_batch_gradient(rows, state)
        val_loss = val_sum / n_val if n_val else float("nan")
        history.append({"epoch": epoch, "train_loss": train_loss, "val_loss": val_loss})
        if val_loss < best_loss:
            best, best_loss, best_epoch, stale = state.copy(), val_loss, epoch, 0
        else:
            stale += 1
            if stale >= spec.patience:
                break
    return TrainingResult(best, history, best_epoch)


@dataclass
class TrainingResult:
    state: NetworkState
    history: list[dict]
    best_epoch: int


def fit_network(train: DataFrame, val: DataFrame, key: str, spec: NetworkSpec, width: int) -> TrainingResult:
    """Early-stopped data-parallel training; the best epoch's weights are restored.

    ``train`` and ``val`` hold ``key``, ``features`` (array of ``width``
    doubles) and ``label``; they should be materialised (a written table)
    because every epoch reads them again.  Epoch e's job trains epoch e and
    measures epoch e - 1's weights on the validation rows, so training
    costs one Spark job per epoch plus one.
    """
    counts = {int(r[0]): int(r[1]) for r in train.groupBy("label").count().collect()}
    pos_weight = counts.get(0, 0) / counts[1] if counts.get(1) else 1.0
    state = init_state(spec, width, pos_weight)
    rows = train.select(key, "features", "label", F.lit(False).alias("__is_val")).unionByName(
        val.select(key, "features", "label", F.lit(True).alias("__is_val")))
    rows = sharded(rows, key, spec)
    best, best_loss, best_epoch, stale, history = state.copy(), math.inf, 0, 0, []
    pending = None  # (epoch, train loss) of the weights held in `state`, awaiting validation
    for epoch in range(1, spec.max_epochs + 2):
        train_now = epoch <= spec.max_epochs
        new_state, loss_sum, n, val_sum, n_val = train_epoch(rows, key, state, epoch, train=train_now)
        if pending is not None:
            done_epoch, train_loss = pending
            val_loss = val_sum / n_val if n_val else float("nan")
            history.append({"epoch": done_epoch, "train_loss": train_loss, "val_loss": val_loss})
            if val_loss < best_loss:
                best, best_loss, best_epoch, stale = state.copy(), val_loss, done_epoch, 0
            else:
                stale += 1
                if stale >= spec.patience:
                    break
        if not train_now:
            break
        state, pending = new_state, (epoch, loss_sum / n if n else float("nan"))
    return TrainingResult(best, history, best_epoch)


def save_state(spark, state: NetworkState, path: str) -> str:
    """Store weights as a one-row Parquet table of named arrays (an open format)."""
    rows = [(k, v.shape[0], v.shape[1] if v.ndim == 2 else 1, v.ravel().tolist()) for k, v in state.params.items()]
    meta = json.dumps({"spec": asdict(state.spec), "width": state.width, "pos_weight": state.pos_weight})
    df = spark.createDataFrame(rows, "name string, rows int, cols int, values array<double>")
    df.withColumn("meta", F.lit(meta)).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_state(spark, path: str) -> NetworkState:
    stored = read_if_present(spark, path)
    if stored is None:
        raise FileNotFoundError(f"network weights are missing: {path}")
    rows = stored.collect()
    meta = json.loads(rows[0].meta)
    params = {}
    for r in rows:
        arr = np.asarray(r["values"], dtype=np.float64)
        params[r["name"]] = arr.reshape(r["rows"], r["cols"]) if r["name"].startswith("W") else arr
    spec = NetworkSpec(**meta["spec"])
    width = params["W0"].shape[0]
    if width != meta["width"]:
        raise ValueError("stored input width disagrees with the first weight matrix")
    return NetworkState(spec, width, params, {}, {}, 0, meta["pos_weight"])
