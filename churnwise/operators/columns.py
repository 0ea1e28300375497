"""Column-shaping operators: projections by role, conforming records, simple type changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise import spec

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TYPES = {**{f: "int" for f in spec.INTEGER_FIELDS}, **{f: "double" for f in spec.FLOAT_FIELDS}}


def drop_non_features(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop the identifier and the label (or ``columns``); absent names are ignored."""
    return df.drop(*(columns or [spec.KEY, spec.LABEL]))


def select_by_role(df: DataFrame, role: str) -> DataFrame:
    """Columns of one modelling role: 'binary', 'categorical', 'numeric' from the fixed lists,
    or 'inferred_numeric' from the stored types."""
    if role == "inferred_numeric":
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    else:
        wanted = {"binary": spec.BINARY, "categorical": spec.CATEGORICAL, "numeric": spec.NUMERIC}[role]
        names = [c for c in wanted if c in df.columns]
    return df.select(*names)


def conform_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 19 record fields in order: absent ones become typed nulls, extra columns are dropped."""
    keep = [c for c in (keep or []) if c in df.columns]
    cols = [F.col(f) if f in df.columns else F.lit(None).cast(_TYPES.get(f, "string")).alias(f) for f in spec.FIELDS]
    return df.select(*keep, *cols)


def bool_to_int(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Named (or all boolean) columns to 0/1 by truthiness: booleans as is, numbers by != 0,
    text 1 exactly when it is 'Yes'."""
    types = dict(df.dtypes)
    columns = columns or [c for c, t in types.items() if t == "boolean"]
    out = []
    for c in df.columns:
        if c not in columns:
            out.append(F.col(c))
        elif types[c] == "boolean":
            out.append(F.col(c).cast("int").alias(c))
        elif types[c] == "string":
            out.append(F.col(c).eqNullSafe(spec.POSITIVE).cast("int").alias(c))
        else:
            out.append((F.col(c) != 0).cast("int").alias(c))
    return df.select(*out)


def truncate_floats(df: DataFrame) -> DataFrame:
    """Every float or double column truncated toward zero (-1.7 becomes -1)."""
    types = dict(df.dtypes)
    return df.select(*[F.col(c).cast("long").alias(c) if types[c] in ("float", "double") else F.col(c)
                       for c in df.columns])
