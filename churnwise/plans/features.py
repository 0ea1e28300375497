"""Splitting and feature jobs: stratified splits, folds, mini-batches, encoders and scalers.

Fitting always uses labelled training rows; the weekly report is only
ever transformed with that fitted state, never refitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.operators import encode as E
from churnwise.operators import split as S
from churnwise.operators.clean import clean_labelled, drop_exact_repeats, one_row_per_key, valid_report_rows
from churnwise.operators.columns import bool_to_int, drop_non_features
from churnwise.plans.sql_forms import CLEAN_LABELLED_CTE, errors_array, strict_number
from churnwise.session import source_dir
from churnwise.sources.sinks import write_table
from churnwise.sources.tables import read_table

SCRIPT_FRACTIONS = [0.2, 0.15]
NOTEBOOK_FRACTIONS = [0.2, 0.2]
SPLIT_NAMES = ["test", "validation", "train"]


def one_row_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled extract with repeats once and conflicting customerIDs dropped, plus ``label``."""
    rows = one_row_per_key(read_table(spark, data_dir, "customer_base"))
    return rows.select(spec.KEY, F.col(spec.LABEL).eqNullSafe(spec.POSITIVE).cast("int").alias("label"))


def stratified_split(spark: SparkSession, data_dir: str, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Reproducible stratified 80/20 train / test split of the customers."""
    rows = one_row_per_customer(spark, data_dir)
    return S.stratified_split(rows, spec.KEY, [0.2], ["test", "train"], seed=seed).select(spec.KEY, "label", "split")


def train_val_test_split(spark: SparkSession, data_dir: str, preset: str = "script", seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Reproducible stratified train / validation / test split (script or notebook proportions)."""
    fractions = {"script": SCRIPT_FRACTIONS, "notebook": NOTEBOOK_FRACTIONS}[preset]
    rows = one_row_per_customer(spark, data_dir)
    return S.stratified_split(rows, spec.KEY, fractions, SPLIT_NAMES, seed=seed).select(spec.KEY, "label", "split")


def stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5, seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Five stratified cross-validation folds."""
    return S.stratified_folds(one_row_per_customer(spark, data_dir), spec.KEY, k, seed=seed).select(spec.KEY, "label", "fold")


def minibatch_assign(spark: SparkSession, data_dir: str, epochs: int = 2, batch_size: int = 64, shards: int = 1,
                     seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Shard and mini-batch of every customer in each epoch."""
    return S.minibatches(one_row_per_customer(spark, data_dir), spec.KEY, epochs, batch_size, shards, seed)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and positive share of each split of the notebook preset."""
    split = train_val_test_split(spark, data_dir, "notebook")
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("long").alias("positives")
    ).withColumn("positive_share", F.col("positives") / F.col("rows"))


def training_rows(spark: SparkSession, data_dir: str, fractions: list[float] | None = None,
                  seed: int = S.DEFAULT_SEED) -> DataFrame:
    """Cleaned labelled rows with their split (the training script's proportions by default)."""
    rows = clean_labelled(read_table(spark, data_dir, "customer_base"))
    return S.stratified_split(rows, spec.KEY, fractions or SCRIPT_FRACTIONS, SPLIT_NAMES, seed=seed)


def positive_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training negatives per training positive after the script's split."""
    train = training_rows(spark, data_dir).where(F.col("split") == "train")
    agg = train.agg(F.count(F.lit(1)).alias("train_rows"), F.count_if(F.col("label") == 0).alias("negatives"),
                    F.count_if(F.col("label") == 1).alias("positives"))
    return agg.withColumn("pos_weight", F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")))


def binary_encode(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """The five two-valued fields as 0/1 by fixed word lists, with unrecognised fields listed."""
    return E.binary_encode(read_table(spark, data_dir, "customer_base"), strict=strict, keep=[spec.KEY])


def _report(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_exact_repeats(read_table(spark, data_dir, "weekly_snapshots"), ["snapshot_id"])


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report one-hot encoded with categories of the extract, first dropped (long form)."""
    cats = E.fit_categories(read_table(spark, data_dir, "customer_base"), spec.CATEGORICAL, null_as_category=True)
    return E.one_hot_long(_report(spark, data_dir), "snapshot_id", cats, drop_first=True)


def one_hot_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly report one-hot encoded with every category of the extract (long form)."""
    cats = E.fit_categories(read_table(spark, data_dir, "customer_base"), spec.STRING_FIELDS, null_as_category=True)
    return E.one_hot_long(_report(spark, data_dir), "snapshot_id", cats, drop_first=False)


def strict_one_hot(spark: SparkSession, data_dir: str, fieldname: str = "Contract", target: str | None = None,
                   drop_first: bool = True) -> DataFrame:
    """Text-rendered categories minus an optional target, optionally minus the first.

    Without ``drop_first`` an unseen value fails the job, naming the value.
    """
    cats = E.fit_categories(read_table(spark, data_dir, "customer_base"), [fieldname], as_text=True)[fieldname]
    if target is not None and target in cats:
        cats.remove(target)
    report = _report(spark, data_dir)
    if not drop_first:
        text = F.coalesce(F.col(fieldname).cast("string"), F.lit("None"))
        report = report.withColumn(fieldname, F.when(~text.isin(*cats), F.raise_error(
            F.concat(F.lit(f"{fieldname}: unseen value '"), text, F.lit("'"))).cast("string")).otherwise(F.col(fieldname)))
    return E.one_hot_long(report, "snapshot_id", {fieldname: cats}, drop_first=drop_first, as_int=True, as_text=True)


def dummy_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of each extract row's true dummies, first category of each field dropped."""
    df = read_table(spark, data_dir, "customer_base")
    cats = E.fit_categories(df, spec.STRING_FIELDS)
    names = [F.when(F.col(f).isin(*cats[f][1:]), F.concat(F.lit(f + "_"), F.col(f))) if len(cats[f]) > 1
             else F.lit(None).cast("string") for f in spec.STRING_FIELDS]
    return df.select(spec.KEY, F.array_compact(F.array(*names)).alias("true_dummies"))


def processed_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaned extract without id and label, its flags as 0/1 and its text fields as dummies, written for the next stage.

    Two-valued answers become one 0/1 column each; the other text fields one
    column for each category but the first.
    """
    rows = fit_rows(spark, data_dir)
    flags = [f for f in spec.BINARY if spec.DOMAINS[f] == spec.YES_NO]
    fields = [f for f in spec.STRING_FIELDS if f not in flags]
    dummies = [E.indicator(F.col(f), c).alias(E.category_name(f, c))
               for f, found in E.fit_categories(rows, fields).items() for c in found[1:]]
    features = drop_non_features(rows, [spec.KEY, spec.LABEL, "label"])
    wide = bool_to_int(bool_to_int(features, flags).select(*spec.NUMERIC, *flags, *dummies))
    return spark.read.parquet(write_table(wide, out_dir or source_dir(spark, data_dir, "processed", "customer_base")))


def fit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_labelled(read_table(spark, data_dir, "customer_base"))


def apply_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_report_rows(read_table(spark, data_dir, "weekly_snapshots"))


def _scaled_numerics(spark: SparkSession, data_dir: str, scale: str) -> DataFrame:
    fs = E.FeatureSpec([], [], spec.NUMERIC, drop_first=False, scale=scale, scale_all=False, numeric_first=True)
    fitted = fs.fit(fit_rows(spark, data_dir))
    exprs = fitted.expressions()
    return apply_rows(spark, data_dir).select("snapshot_id", *[e.alias(n) for e, (n, *_) in zip(exprs, fitted.columns)])


def scale_unit_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly numerics divided by the extract's population standard deviations."""
    return _scaled_numerics(spark, data_dir, "unit_variance")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly numerics as z-scores with the extract's means and standard deviations."""
    return _scaled_numerics(spark, data_dir, "standard")


def serving_feature_matrix(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Fit the 30 serving columns on the labelled rows, persist the state, apply it to the report."""
    fitted = E.SERVING.fit(fit_rows(spark, data_dir))
    path = state_path or source_dir(spark, data_dir, "features", "serving")
    fitted.save(spark, path)
    reloaded = E.FittedFeatures.load(spark, path)
    return reloaded.transform(apply_rows(spark, data_dir), ["snapshot_id"])


def baseline_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 45-column baseline features fitted on the extract, applied to the weekly report."""
    fitted = E.BASELINE.fit(fit_rows(spark, data_dir))
    return fitted.transform(apply_rows(spark, data_dir), ["snapshot_id"])


def integer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated z-scores and dummies of the extract as integer features."""
    rows = fit_rows(spark, data_dir)
    return E.INTEGER.fit(rows).transform(rows, [spec.KEY])


# ---- statements of the same results in SQL ----

def _hash_sql(key: str, seed: str) -> str:
    return f"('0x' || substr(md5({seed} || ':' || {key}), 1, 15))::BIGINT"


_ONE_PER_CUSTOMER = """d AS (SELECT DISTINCT * FROM customer_base),
rows AS (SELECT customerID, CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label FROM d
         WHERE customerID IN (SELECT customerID FROM d GROUP BY customerID HAVING count(*) = 1))"""


def _quota_step(name: str, src: str, num: int, den: int) -> str:
    """Per-label quotas q0, q1 of ceil(num/den m) rows among m0 + m1 remaining rows."""
    t = f"(((m0 + m1) * {num} + {den - 1}) // {den})"
    return f"""{name} AS (SELECT *, {t} AS t,
      CASE WHEN {t} - ({t} * m0) // greatest(m0 + m1, 1) - ({t} * m1) // greatest(m0 + m1, 1) = 1
                AND ({t} * m0) % greatest(m0 + m1, 1) >= ({t} * m1) % greatest(m0 + m1, 1)
           THEN ({t} * m0) // greatest(m0 + m1, 1) + 1 ELSE ({t} * m0) // greatest(m0 + m1, 1) END AS q0 FROM {src})"""


def _split_sql(steps: list[tuple[int, int]], names: list[str], source_cte: str) -> str:
    parts = [source_cte,
             f"h AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY {_hash_sql('customerID', chr(39) + '42' + chr(39))}, customerID) AS rk FROM rows)",
             "c0 AS (SELECT count(*) FILTER (WHERE label = 0) AS m0, count(*) FILTER (WHERE label = 1) AS m1 FROM rows)"]
    prev = "c0"
    for i, (num, den) in enumerate(steps):
        parts.append(_quota_step(f"s{i}", prev, num, den))
        parts.append(f"r{i} AS (SELECT m0 - q0 AS m0, m1 - (t - q0) AS m1, q0 AS a{i}, t - q0 AS b{i} FROM s{i})")
        prev = f"r{i}"
    quota_cols = ", ".join(f"s{i}.q0 AS a{i}, s{i}.t - s{i}.q0 AS b{i}" for i in range(len(steps)))
    joins = ", ".join(f"s{i}" for i in range(len(steps)))
    parts.append(f"q AS (SELECT {quota_cols} FROM {joins})")
    cases = []
    for i, name in enumerate(names[:-1]):
        a = " + ".join(f"a{j}" for j in range(i + 1))
        b = " + ".join(f"b{j}" for j in range(i + 1))
        cases.append(f"WHEN (label = 0 AND rk <= {a}) OR (label = 1 AND rk <= {b}) THEN '{name}'")
    return ("WITH " + ",\n".join(parts) +
            f"\nSELECT customerID, label, CASE {' '.join(cases)} ELSE '{names[-1]}' END AS split FROM h, q")


STRATIFIED_SPLIT_SQL = _split_sql([(1, 5)], ["test", "train"], _ONE_PER_CUSTOMER)
TRAIN_VAL_TEST_SPLIT_SQL = _split_sql([(1, 5), (3, 20)], SPLIT_NAMES, _ONE_PER_CUSTOMER)
_NOTEBOOK_SPLIT_SQL = _split_sql([(1, 5), (1, 5)], SPLIT_NAMES, _ONE_PER_CUSTOMER)

SPLIT_BALANCE_SQL = f"""WITH sp AS ({_NOTEBOOK_SPLIT_SQL})
SELECT split, count(*) AS rows, sum(label) AS positives, sum(label) / count(*) AS positive_share FROM sp GROUP BY split"""

_CLEAN_ROWS = CLEAN_LABELLED_CTE.strip() + ",\nrows AS (SELECT customerID, label FROM clean)"
POSITIVE_WEIGHT_SQL = f"""WITH sp AS ({_split_sql([(1, 5), (3, 20)], SPLIT_NAMES, _CLEAN_ROWS)})
SELECT count(*) AS train_rows, count(*) FILTER (WHERE label = 0) AS negatives, count(*) FILTER (WHERE label = 1) AS positives,
  CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE label = 0)::DOUBLE / count(*) FILTER (WHERE label = 1) END AS pos_weight
FROM sp WHERE split = 'train'"""

STRATIFIED_KFOLD_SQL = f"""WITH {_ONE_PER_CUSTOMER},
h AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY {_hash_sql('customerID', "'42'")}, customerID) AS rk FROM rows),
c AS (SELECT count(*) FILTER (WHERE label = 0) AS n0 FROM rows)
SELECT customerID, label, CAST(((CASE WHEN label = 1 THEN n0 % 5 ELSE 0 END) + rk - 1) % 5 AS INTEGER) AS fold FROM h, c"""

MINIBATCH_ASSIGN_SQL = f"""WITH {_ONE_PER_CUSTOMER},
e AS (SELECT customerID, CAST(epoch AS INTEGER) AS epoch,
        CAST((({_hash_sql('customerID', "'42:shard'")} % 1) + 1) % 1 AS INTEGER) AS shard FROM rows, range(1, 3) t(epoch)),
r AS (SELECT *, row_number() OVER (PARTITION BY epoch, shard
        ORDER BY {_hash_sql('customerID', "'42:' || epoch")}, customerID) AS rn FROM e)
SELECT customerID, epoch, shard, CAST((rn - 1) // 64 AS INTEGER) AS batch FROM r"""

BINARY_ENCODE_SQL = "SELECT customerID, " + ", ".join(
    f"CASE WHEN lower({f}) IN ('male', 'yes') THEN 1 WHEN lower({f}) IN ('female', 'no') THEN 0 END AS {f}"
    for f in spec.BINARY) + ", list_filter([" + ", ".join(
    f"CASE WHEN lower({f}) IN ('male', 'yes', 'female', 'no') THEN NULL ELSE '{f}' END" for f in spec.BINARY
) + "], lambda x: x IS NOT NULL) AS unrecognised FROM customer_base"


def _one_hot_sql(fields: list[str], drop_first: bool) -> str:
    fit = " UNION ".join(f"SELECT DISTINCT '{f}' AS field, {f} AS value FROM customer_base" for f in fields)
    app = " UNION ALL ".join(f"SELECT snapshot_id, '{f}' AS field, {f} AS value FROM s" for f in fields)
    return f"""WITH cats AS (SELECT field, value, row_number() OVER (PARTITION BY field ORDER BY value NULLS LAST) AS pos
              FROM ({fit})),
kept AS (SELECT * FROM cats WHERE pos > {1 if drop_first else 0}),
s AS (SELECT DISTINCT ON (snapshot_id) * FROM weekly_snapshots),
l AS ({app})
SELECT l.snapshot_id, k.field || '_' || coalesce(k.value, 'None') AS feature,
       CASE WHEN l.value IS NOT DISTINCT FROM k.value THEN 1.0 ELSE 0.0 END AS value
FROM l JOIN kept k ON l.field = k.field"""


ONE_HOT_DROP_FIRST_SQL = _one_hot_sql(spec.CATEGORICAL, True)
ONE_HOT_FULL_SQL = _one_hot_sql(spec.STRING_FIELDS, False)

STRICT_ONE_HOT_SQL = """WITH cats AS (SELECT value, row_number() OVER (ORDER BY value) AS pos
              FROM (SELECT DISTINCT coalesce(CAST(Contract AS VARCHAR), 'None') AS value FROM customer_base)),
s AS (SELECT DISTINCT ON (snapshot_id) snapshot_id, coalesce(CAST(Contract AS VARCHAR), 'None') AS value FROM weekly_snapshots)
SELECT s.snapshot_id, 'Contract_' || c.value AS feature, CASE WHEN s.value = c.value THEN 1 ELSE 0 END AS value
FROM s JOIN cats c ON c.pos > 1"""

DUMMY_ENCODE_SQL = "WITH cats AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS field, value, row_number() OVER (ORDER BY value) AS pos FROM "
    f"(SELECT DISTINCT {f} AS value FROM customer_base WHERE {f} IS NOT NULL)" for f in spec.STRING_FIELDS
) + ")\nSELECT customerID, list_filter([" + ", ".join(
    f"CASE WHEN {f} IN (SELECT value FROM cats WHERE field = '{f}' AND pos > 1) THEN '{f}_' || {f} END"
    for f in spec.STRING_FIELDS) + "], lambda x: x IS NOT NULL) AS true_dummies FROM customer_base"

_APPLY_ROWS = f"""app AS (SELECT * REPLACE ({strict_number('TotalCharges')} AS TotalCharges)
        FROM (SELECT DISTINCT ON (snapshot_id) * FROM weekly_snapshots) WHERE len({errors_array()}) = 0)"""


def _scaled_sql(standard: bool) -> str:
    stats = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m_{c}, CASE WHEN coalesce(stddev_pop(CAST({c} AS DOUBLE)), 0) = 0 "
                      f"THEN 1.0 ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS s_{c}" for c in spec.NUMERIC)
    cols = ", ".join(f"({'CAST(' + c + ' AS DOUBLE) - m_' + c if standard else 'CAST(' + c + ' AS DOUBLE)'}) / s_{c} AS {c}"
                     for c in spec.NUMERIC)
    return f"WITH {CLEAN_LABELLED_CTE}, {_APPLY_ROWS}, st AS (SELECT {stats} FROM clean)\nSELECT snapshot_id, {cols} FROM app, st"


SCALE_UNIT_VARIANCE_SQL = _scaled_sql(False)
STANDARDIZE_SQL = _scaled_sql(True)


def _matrix_sql(fs: E.FeatureSpec, apply_cte: str, apply_from: str, key: str) -> str:
    """A feature matrix in SQL: fitted columns and scaling from the cleaned rows, applied by key."""
    order = (fs.numeric + fs.binary + fs.one_hot) if fs.numeric_first else (fs.binary + fs.one_hot + fs.numeric)
    kinds = {**{f: "binary" for f in fs.binary}, **{f: "onehot" for f in fs.one_hot}, **{f: "numeric" for f in fs.numeric}}
    fieldidx = ", ".join(f"('{f}', {i}, '{kinds[f]}')" for i, f in enumerate(order))

    def unpivot(src: str, k: str) -> str:
        return " UNION ALL ".join(
            f"SELECT {k} AS k, '{f}' AS field, " +
            (f"NULL::VARCHAR AS t, CAST({f} AS DOUBLE) AS x" if kinds[f] == "numeric" else f"{f} AS t, NULL::DOUBLE AS x") +
            f" FROM {src}" for f in order)

    value = ("CASE c.kind WHEN 'binary' THEN (CASE WHEN l.t IN ('Male', 'Yes') THEN 1.0 ELSE 0.0 END) "
             "WHEN 'indicator' THEN (CASE WHEN l.t = c.value THEN 1.0 ELSE 0.0 END) ELSE l.x END")
    scaled = "TRUE" if fs.scale_all else "c.kind = 'numeric'"
    center = "st.m" if fs.scale == "standard" else "0.0"
    out = f"(av.v - CASE WHEN {scaled} THEN {center} ELSE 0.0 END) / CASE WHEN {scaled} THEN st.sc ELSE 1.0 END"
    if fs.scale == "none":
        out = "av.v"
    if fs.truncate:
        out = f"CAST(trunc({out}) AS BIGINT)"
    return f"""WITH {CLEAN_LABELLED_CTE}, {apply_cte},
fieldidx(field, idx, kind) AS (VALUES {fieldidx}),
fl AS ({unpivot('clean', 'customerID')}),
cats AS (SELECT field, t AS value, row_number() OVER (PARTITION BY field ORDER BY t) AS rk
         FROM (SELECT DISTINCT field, t FROM fl JOIN fieldidx USING (field) WHERE kind = 'onehot' AND t IS NOT NULL)),
cols0 AS (SELECT idx, 0 AS rk, field, kind, NULL::VARCHAR AS value FROM fieldidx WHERE kind <> 'onehot'
          UNION ALL SELECT f.idx, c.rk, f.field, 'indicator', c.value FROM fieldidx f JOIN cats c USING (field)
          WHERE c.rk > {1 if fs.drop_first else 0}),
cols AS (SELECT row_number() OVER (ORDER BY idx, rk) AS pos, * FROM cols0),
fv AS (SELECT c.pos, {value} AS v FROM fl l JOIN cols c USING (field)),
st AS (SELECT pos, avg(v) AS m, CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN 1.0 ELSE stddev_pop(v) END AS sc
       FROM fv GROUP BY pos),
al AS ({unpivot(apply_from, key)}),
av AS (SELECT l.k, c.pos, c.kind, {value} AS v FROM al l JOIN cols c USING (field))
SELECT av.k AS {key}, list({out} ORDER BY av.pos) AS features
FROM av JOIN st USING (pos) JOIN cols c USING (pos) GROUP BY av.k"""


SERVING_FEATURE_MATRIX_SQL = _matrix_sql(E.SERVING, _APPLY_ROWS, "app", "snapshot_id")
BASELINE_FEATURE_MATRIX_SQL = _matrix_sql(E.BASELINE, _APPLY_ROWS, "app", "snapshot_id")
INTEGER_FEATURES_SQL = _matrix_sql(E.INTEGER, "app AS (SELECT * FROM clean)", "app", "customerID")
