"""Cleaning and record validation.

* exact repeats are dropped, and with them keys that hold several distinct
  rows, using one aggregation per key (no self-join, no per-key window);
* each record is checked against the closed request schema, giving the
  failing field names in record order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.functions.numbers import DECIMAL_PATTERN, lenient_number, strict_number, trim_space


def drop_exact_repeats(df: DataFrame, copy_key: list[str] | None = None) -> DataFrame:
    """Keep one row of each group of identical rows.

    When the table promises that rows equal in ``copy_key`` are copies,
    deduplicate on that key only, which hashes far less per row.
    """
    return df.dropDuplicates(copy_key) if copy_key else df.dropDuplicates()


def one_row_per_key(df: DataFrame, key: str = spec.KEY) -> DataFrame:
    """Exact repeats once; every row of a key that holds several distinct rows dropped.

    A key's rows are all equal when its smallest equals its largest, so one
    aggregation with partial (map-side) combining does both: a hot key costs
    one small partial row per map task.
    """
    row = F.struct(*[F.col(c) for c in df.columns if c != key])
    kept = df.groupBy(key).agg(F.min(row).alias("__row"), F.max(row).alias("__last")).where("__row <=> __last")
    return kept.select(*[F.col(key) if c == key else F.col(f"__row.{c}").alias(c) for c in df.columns])


def _text_field_ok(field: str) -> Column:
    return F.col(field).isin(*spec.DOMAINS[field])


def total_charges_text_ok(col: Column) -> Column:
    """Serving rule for text charges: blank after trimming (means 0) or a decimal >= 0."""
    t = trim_space(col)
    return (t == "") | (t.rlike(DECIMAL_PATTERN) & (t.try_cast("double") >= 0))


def field_checks(df: DataFrame, fields: list[str] | None = None) -> dict[str, Column]:
    """Per-field validity of the closed request schema (null is invalid)."""
    fields = fields or spec.FIELDS
    text_charges = dict(df.dtypes).get("TotalCharges") == "string"
    checks: dict[str, Column] = {}
    for f in fields:
        c = F.col(f)
        if f in spec.DOMAINS:
            ok = _text_field_ok(f)
        elif f == "SeniorCitizen":
            ok = c.isin(0, 1)
        elif f == "tenure":
            ok = c >= 0
        elif f == "MonthlyCharges":
            ok = (c >= 0) & ~F.isnan(c)
        elif f == "TotalCharges":
            ok = total_charges_text_ok(c) if text_charges else ((c >= 0) & ~F.isnan(c))
        else:
            raise ValueError(f"unknown field {f}")
        checks[f] = F.coalesce(c.isNotNull() & ok, F.lit(False))
    return checks


def field_errors(df: DataFrame, fields: list[str] | None = None) -> Column:
    """Array of the failing field names in record order; empty when valid."""
    checks = field_checks(df, fields)
    return F.array_compact(F.array(*[F.when(~ok, F.lit(f)) for f, ok in checks.items()]))


def validate_records(df: DataFrame) -> DataFrame:
    """Add ``errors`` (failing fields in order) and ``valid``."""
    return df.withColumn("errors", field_errors(df)).withColumn("valid", F.size("errors") == 0)


def training_errors(df: DataFrame) -> Column:
    """Array of the fields that keep a labelled row out of training; empty when it may be learnt from.

    These are the fields that fail the request schema, and infinite charges,
    to which nothing can be fitted.  Other text in ``TotalCharges`` is parsed
    leniently and never fails.
    """
    charges = {"MonthlyCharges": F.col("MonthlyCharges"), "TotalCharges": lenient_number(F.col("TotalCharges"))}
    infinite = [F.when(F.abs(c) == float("inf"), F.lit(name)) for name, c in charges.items()]
    return F.array_union(field_errors(df, [f for f in spec.FIELDS if f != "TotalCharges"]), F.array_compact(F.array(*infinite)))


def clean_labelled(customers: DataFrame) -> DataFrame:
    """Rows of a labelled extract that a model may learn from.

    Exact repeats once; keys with several distinct rows dropped; rows with
    :func:`training_errors` dropped; ``TotalCharges`` as a number; ``label``
    1 exactly when ``Churn`` is 'Yes'.
    """
    rows = one_row_per_key(customers)
    return (
        rows.where(F.size(training_errors(rows)) == 0)
        .withColumn("TotalCharges", lenient_number(F.col("TotalCharges")))
        .withColumn("label", F.col(spec.LABEL).eqNullSafe(spec.POSITIVE).cast("int"))
    )


def valid_report_rows(snapshots: DataFrame) -> DataFrame:
    """Weekly report rows, copies once, that pass the serving schema; charges as numbers."""
    rows = drop_exact_repeats(snapshots, ["snapshot_id"])
    return rows.where(F.size(field_errors(rows)) == 0).withColumn(
        "TotalCharges", strict_number(F.col("TotalCharges"))
    )
