"""Profiling jobs over the labelled extract, the weekly report and the inference log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise import spec
from churnwise.functions.numbers import lenient_number, lenient_parse_fails
from churnwise.operators import profile as P
from churnwise.plans.sql_forms import lenient_number as sql_lenient, trimmed
from churnwise.sources.tables import read_table


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_base")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and each column's type and non-null count."""
    return P.table_profile(_customers(spark, data_dir))


DESCRIBED_NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges"]


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of the numeric columns."""
    return P.describe_numeric(_customers(spark, data_dir), DESCRIBED_NUMERIC)


LOGGED_NUMERIC = ["score", "tenure", "MonthlyCharges", "TotalCharges"]


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, mean, min, max and sketched quartiles of the inference log's numbers."""
    return P.approx_describe_numeric(read_table(spark, data_dir, "inference_log"), LOGGED_NUMERIC)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, distinct count, most frequent value and its count per text column."""
    df = _customers(spark, data_dir)
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return P.describe_categorical(df, text_cols)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and repeats of the extract and the weekly report."""
    a = P.duplicate_row_counts(_customers(spark, data_dir), "customer_base")
    b = P.duplicate_row_counts(read_table(spark, data_dir, "weekly_snapshots"), "weekly_snapshots")
    return a.unionByName(b)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated and conflicting customer ids of the extract."""
    return P.duplicate_key_counts(_customers(spark, data_dir), spec.KEY)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and percentage of each label value."""
    return P.class_distribution(_customers(spark, data_dir), spec.LABEL).withColumnRenamed("value", "churn")


CROSSTAB_FEATURES = ["Contract", "TechSupport"]


def label_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per contract / tech-support value and label."""
    return P.label_crosstab(_customers(spark, data_dir), CROSSTAB_FEATURES, spec.LABEL)


BOX_FEATURES = ["tenure", "MonthlyCharges"]


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outliers of tenure and monthly charges by label."""
    df = _customers(spark, data_dir).where(F.col(spec.LABEL).isin("Yes", "No"))
    return P.box_stats(df, BOX_FEATURES, spec.LABEL)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text charges as numbers by the lenient rule (blank and junk are 0)."""
    df = _customers(spark, data_dir)
    return df.select("customerID", F.col("TotalCharges").alias("TotalCharges_text"),
                     lenient_number(F.col("TotalCharges")).alias("TotalCharges"))


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose charges the lenient rule would set to 0."""
    df = _customers(spark, data_dir)
    return df.where(lenient_parse_fails(F.col("TotalCharges"))).select("customerID", "TotalCharges", "tenure")


def _role(column: str) -> str:
    if column == spec.KEY:
        return "id"
    if column == spec.LABEL:
        return "label"
    if column in spec.BINARY:
        return "binary"
    if column in spec.CATEGORICAL:
        return "categorical"
    if column in spec.NUMERIC:
        return "numeric"
    return "other"


def feature_role_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling role of each column from the fixed role lists; numeric-ness from the stored type."""
    schema = _customers(spark, data_dir).schema
    rows = [(f.name, i + 1, _role(f.name), isinstance(f.dataType, P.NUMERIC_TYPES))
            for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "column string, position int, role string, inferred_numeric boolean")


# ---- statements of the same results in SQL ----

_QUARTILES = "quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75"

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, "
    f"{_QUARTILES}, max(v) AS max FROM (SELECT CAST({c} AS DOUBLE) AS v FROM customer_base)"
    for c in DESCRIBED_NUMERIC)

APPROX_DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(v) AS count, avg(v) AS mean, min(v) AS min, "
    f"{_QUARTILES}, max(v) AS max FROM (SELECT CAST({c} AS DOUBLE) AS v FROM inference_log WHERE NOT isnan({c}))"
    for c in LOGGED_NUMERIC)

_TEXT_COLUMNS = ["customerID", *spec.STRING_FIELDS, "TotalCharges", "Churn"]

DESCRIBE_CATEGORICAL_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS col, {c} AS value FROM customer_base WHERE {c} IS NOT NULL" for c in _TEXT_COLUMNS) + """),
f AS (SELECT col, value, count(*) AS n FROM long GROUP BY col, value),
r AS (SELECT *, row_number() OVER (PARTITION BY col ORDER BY n DESC, value) AS rk FROM f)
SELECT col AS "column", sum(n) AS count, count(*) AS "distinct",
       max(CASE WHEN rk = 1 THEN value END) AS top, max(n) AS freq FROM r GROUP BY col"""

DUPLICATE_ROWS_SQL = """
SELECT 'customer_base' AS table_name, (SELECT count(*) FROM customer_base) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_base)) AS distinct_rows,
       (SELECT count(*) FROM customer_base) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_base)) AS duplicate_rows
UNION ALL
SELECT 'weekly_snapshots', (SELECT count(*) FROM weekly_snapshots),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM weekly_snapshots)),
       (SELECT count(*) FROM weekly_snapshots) - (SELECT count(*) FROM (SELECT DISTINCT * FROM weekly_snapshots))"""

DUPLICATE_KEYS_SQL = """
WITH d AS (SELECT customerID, count(*) AS n FROM (SELECT DISTINCT * FROM customer_base) GROUP BY customerID)
SELECT (SELECT count(*) FROM customer_base) AS rows, (SELECT count(*) FROM d) AS distinct_keys,
       (SELECT count(*) FROM customer_base) - (SELECT count(*) FROM d) AS duplicate_keys,
       (SELECT count(*) FROM d WHERE n > 1) AS conflicting_keys"""

CLASS_DISTRIBUTION_SQL = """
SELECT Churn AS churn, count(*) AS count, count(*) / sum(count(*)) OVER () AS share,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS percent
FROM customer_base WHERE Churn IS NOT NULL GROUP BY Churn"""

LABEL_CROSSTAB_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value, Churn AS churn, count(*) AS count FROM customer_base "
    f"WHERE {c} IS NOT NULL AND Churn IS NOT NULL GROUP BY {c}, Churn" for c in CROSSTAB_FEATURES)

BOX_STATS_SQL = "WITH long AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, Churn AS churn, CAST({c} AS DOUBLE) AS v FROM customer_base "
    f"WHERE Churn IN ('Yes', 'No') AND {c} IS NOT NULL" for c in BOX_FEATURES) + """),
q AS (SELECT feature, churn, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM long GROUP BY feature, churn),
w AS (SELECT l.feature, l.churn, q1, median, q3,
             min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
      FROM long l JOIN q USING (feature, churn) GROUP BY ALL)
SELECT w.feature, w.churn, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM long l WHERE l.feature = w.feature AND l.churn = w.churn
          AND (v < lower_whisker OR v > upper_whisker)) AS outliers FROM w"""

COERCE_NUMERIC_SQL = f"""SELECT customerID, TotalCharges AS TotalCharges_text,
  {sql_lenient('TotalCharges')} AS TotalCharges FROM customer_base"""

COERCION_FAILURES_SQL = f"""SELECT customerID, TotalCharges, tenure FROM customer_base
WHERE NOT COALESCE(regexp_matches({trimmed('TotalCharges')}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
   OR regexp_matches(lower({trimmed('TotalCharges')}), '^[+-]?(inf|infinity)$'), false)"""

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if t == 'double' else ''}) AS non_null, "
    f"count(*) AS rows FROM customer_base"
    for i, (c, t) in enumerate([("customerID", "string")] + [
        (f, "int" if f in spec.INTEGER_FIELDS else "double" if f == "MonthlyCharges" else "string")
        for f in spec.FIELDS] + [("Churn", "string")]))

_ROLE_VALUES = ", ".join(
    f"('{c}', {i + 1}, '{_role(c)}', {'true' if c in ('SeniorCitizen', 'tenure', 'MonthlyCharges') else 'false'})"
    for i, c in enumerate(["customerID", *spec.FIELDS, "Churn"]))
FEATURE_ROLE_CATALOG_SQL = f"SELECT * FROM (VALUES {_ROLE_VALUES}) t(\"column\", position, role, inferred_numeric)"


