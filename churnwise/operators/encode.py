"""Feature encoders and scalers, fitted on training rows and applied anywhere.

A fit is a small aggregation (category counts and numeric moments)
whose result, the fitted state, is a plain JSON document.  Applying it is
a single projection of column expressions: no join, no Python per row.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import spec
from churnwise.session import materialise
from churnwise.sources.tables import read_if_present


# A field with more distinct values is no category, and would fill the driver.
MOST_CATEGORIES = 10_000


def binary_words(col: Column) -> Column:
    """Two-valued text to 0/1 by the fixed word lists after lower-casing (no trimming); else null."""
    low = F.lower(col)
    return F.when(low.isin(*spec.BINARY_TRUE_WORDS), F.lit(1)).when(low.isin(*spec.BINARY_FALSE_WORDS), F.lit(0))


def binary_encode(df: DataFrame, fields: list[str] | None = None, strict: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Encode two-valued fields; ``unrecognised`` lists fields whose value is not a known word.

    In strict mode the job fails on the first unrecognised value, naming it.
    """
    fields = fields or spec.BINARY
    keep = keep or []
    enc = {f: binary_words(F.col(f)) for f in fields}
    unrec = F.array_compact(F.array(*[F.when(enc[f].isNull(), F.lit(f)) for f in fields]))
    if strict:
        # The check is part of an output column, so column pruning cannot drop it.
        first_bad = F.coalesce(*[F.when(enc[f].isNull(), F.concat(F.lit(f"{f}: unrecognised value '"),
                                                                    F.coalesce(F.col(f), F.lit("None")), F.lit("'")))
                                 for f in fields])
        unrec = F.when(first_bad.isNotNull(), F.raise_error(first_bad).cast("array<string>")).otherwise(unrec)
    out = df.select(*keep, *[enc[f].alias(f) for f in fields], unrec.alias("unrecognised"))
    return out


def fit_categories(df: DataFrame, fields: list[str], null_as_category: bool = False, as_text: bool = False) -> dict[str, list]:
    """Distinct values per field, sorted by code point; null is last when kept as a category.

    One aggregation over a long (field, value) view; only the distinct
    values, a small set per field, reach the driver.
    """
    recs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
    long = df.select(F.inline(recs))
    if as_text:
        long = long.withColumn("value", F.coalesce(F.col("value"), F.lit("None")))
    elif not null_as_category:
        long = long.where(F.col("value").isNotNull())
    found: dict[str, list] = {f: [] for f in fields}
    for r in long.distinct().limit(MOST_CATEGORIES * len(fields) + 1).collect():
        found[r.field].append(r.value)
    widest = max(found, key=lambda f: len(found[f]), default=None)
    if widest and len(found[widest]) > MOST_CATEGORIES:
        raise ValueError(f"{widest} has over {MOST_CATEGORIES} distinct values: clean it before encoding it")
    return {f: sorted(v for v in vals if v is not None) + ([None] if None in vals else []) for f, vals in found.items()}


def category_name(fieldname: str, value) -> str:
    return f"{fieldname}_{'None' if value is None else value}"


def indicator(col: Column, value) -> Column:
    return col.isNull() if value is None else F.coalesce(col == F.lit(value), F.lit(False))


def one_hot_long(df: DataFrame, key: str, categories: dict[str, list], drop_first: bool, as_int: bool = False,
                 as_text: bool = False) -> DataFrame:
    """(key, feature, value) rows: one per output column of the one-hot encoding."""
    recs = []
    for f, cats in categories.items():
        kept = cats[1:] if drop_first else cats
        col = F.coalesce(F.col(f).cast("string"), F.lit("None")) if as_text else F.col(f).cast("string")
        for c in kept:
            v = indicator(col, c)
            recs.append(F.struct(F.lit(category_name(f, c)).alias("feature"),
                                 (v.cast("int") if as_int else v.cast("double")).alias("value")))
    return df.select(key, F.inline(F.array(*recs)))


@dataclass
class FittedFeatures:
    """Fitted state of a feature matrix: ordered output columns and their scaling.

    ``columns`` holds (name, kind, source, value) with kind 'binary',
    'indicator' or 'numeric'; ``center`` and ``scale`` are per column.
    """

    columns: list[tuple[str, str, str, object]]
    center: list[float]
    scale: list[float]
    truncate: bool = False
    meta: dict = field(default_factory=dict)

    @property
    def width(self) -> int:
        return len(self.columns)

    def raw_column(self, name: str, kind: str, source: str, value) -> Column:
        if kind == "binary":
            return F.when(F.col(source).isin(*spec.BINARY_TRUE_WORDS_CASED), F.lit(1.0)).otherwise(F.lit(0.0))
        if kind == "indicator":
            return indicator(F.col(source), value).cast("double")
        return F.col(source).cast("double")

    def expressions(self) -> list[Column]:
        out = []
        for (name, kind, source, value), c, s in zip(self.columns, self.center, self.scale):
            e = self.raw_column(name, kind, source, value)
            if c != 0.0:
                e = e - F.lit(c)
            if s != 1.0:
                e = e / F.lit(s)
            if self.truncate:
                e = e.cast("long")
            out.append(e)
        return out

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``features``, an array in column order."""
        return df.select(*keep, F.array(*self.expressions()).alias("features"))

    def to_json(self) -> str:
        return json.dumps({"columns": self.columns, "center": self.center, "scale": self.scale,
                           "truncate": self.truncate, "meta": self.meta})

    @classmethod
    def from_json(cls, text: str) -> FittedFeatures:
        d = json.loads(text)
        return cls([tuple(c) for c in d["columns"]], d["center"], d["scale"], d["truncate"], d.get("meta", {}))

    def save(self, spark, path: str) -> str:
        """Persist as a one-row JSON table (an open format) at ``path``."""
        spark.createDataFrame([(self.to_json(),)], "state string").coalesce(1).write.mode("overwrite").parquet(path)
        return path

    @classmethod
    def load(cls, spark, path: str) -> FittedFeatures:
        stored = read_if_present(spark, path)
        if stored is None:
            raise FileNotFoundError(f"fitted feature state is missing: {path}")
        return cls.from_json(stored.first().state)


class FeatureSpec:
    """Which columns a feature matrix has and how they are scaled.

    * ``binary``: two-valued fields as 1 for 'Male' / 'Yes', else 0;
    * ``one_hot``: fields encoded one column per category seen when fitting,
      ``drop_first`` removing the first sorted one;
    * ``numeric``: numeric fields as doubles;
    * ``scale``: 'none', 'unit_variance' (divide by population std) or
      'standard' (subtract the mean, divide by population std); a std of 0
      is replaced by 1;  ``scale_all`` also scales the 0/1 columns;
    * ``numeric_first`` puts the numerics before the text encodings;
    * ``truncate`` truncates every value toward zero (integer features).
    """

    def __init__(self, binary: list[str], one_hot: list[str], numeric: list[str], drop_first: bool,
                 scale: str, scale_all: bool, numeric_first: bool, truncate: bool = False):
        self.binary, self.one_hot, self.numeric = binary, one_hot, numeric
        self.drop_first, self.scale, self.scale_all = drop_first, scale, scale_all
        self.numeric_first, self.truncate = numeric_first, truncate

    def fit(self, rows: DataFrame) -> FittedFeatures:
        """Categories and moments from ``rows`` (read twice, so written once first)."""
        rows = materialise(rows.select(*dict.fromkeys(self.binary + self.one_hot + self.numeric)), "fit_rows")
        cats = fit_categories(rows, self.one_hot) if self.one_hot else {}
        cols: list[tuple[str, str, str, object]] = []
        text_cols = [(f, "binary", f, None) for f in self.binary]
        for f in self.one_hot:
            kept = cats[f][1:] if self.drop_first else cats[f]
            text_cols += [(category_name(f, c), "indicator", f, c) for c in kept]
        num_cols = [(f, "numeric", f, None) for f in self.numeric]
        cols = num_cols + text_cols if self.numeric_first else text_cols + num_cols
        fitted = FittedFeatures(cols, [0.0] * len(cols), [1.0] * len(cols), self.truncate)
        if self.scale == "none":
            return fitted
        # Statistics of the raw (untruncated, unscaled) columns.
        raw = FittedFeatures(cols, [0.0] * len(cols), [1.0] * len(cols), False).expressions()
        stats = rows.agg(*[F.avg(e).alias(f"m{i}") for i, e in enumerate(raw)],
                         *[F.stddev_pop(e).alias(f"s{i}") for i, e in enumerate(raw)]).first()
        center, scale = [], []
        for i, (name, kind, _, _) in enumerate(cols):
            scaled = self.scale_all or kind == "numeric"
            m, s = stats[f"m{i}"], stats[f"s{i}"]
            s = 1.0 if (s is None or s == 0 or math.isnan(s)) else float(s)
            center.append(float(m) if scaled and self.scale == "standard" and m is not None else 0.0)
            scale.append(s if scaled else 1.0)
        fitted.center, fitted.scale = center, scale
        fitted.meta = {"fit_rows": None}
        return fitted


# The deployed network's 30 inputs: binary 0/1, one-hot minus the first
# category, four numerics, every column divided by its population std.
SERVING = FeatureSpec(spec.BINARY, spec.CATEGORICAL, spec.NUMERIC, drop_first=True,
                      scale="unit_variance", scale_all=True, numeric_first=False)
# The notebooks' 45 inputs: standardised numerics, then full one-hot of the 15 text fields.
BASELINE = FeatureSpec([], spec.STRING_FIELDS, spec.NUMERIC, drop_first=False,
                       scale="standard", scale_all=False, numeric_first=True)
# The draft notebook's integer inputs: z-scores truncated toward zero, then dummies minus the first.
INTEGER = FeatureSpec([], spec.STRING_FIELDS, spec.NUMERIC, drop_first=True,
                      scale="standard", scale_all=False, numeric_first=True, truncate=True)
# The tree baselines' inputs: the serving columns without scaling.
SERVING_UNSCALED = FeatureSpec(spec.BINARY, spec.CATEGORICAL, spec.NUMERIC, drop_first=True,
                               scale="none", scale_all=False, numeric_first=False)
# The notebooks' inputs without scaling, for models that are scaled each on its own rows.
BASELINE_UNSCALED = FeatureSpec([], spec.STRING_FIELDS, spec.NUMERIC, drop_first=False,
                                scale="none", scale_all=False, numeric_first=True)
