"""Numeric helpers: stable softplus, sigmoid and the p-values of two tests."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def softplus(x: Column) -> Column:
    """log(1 + exp(x)) without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def ks_pvalue(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value.

    lambda = D sqrt(nm/(n+m)); p = 2 sum_{k>=1} (-1)^(k-1) exp(-2 k^2 lambda^2),
    clamped to [0, 1], and 1 when lambda < 0.2 where the series is unstable.
    """
    lam = d * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * lam * lam),
    )
    p = F.least(F.greatest(2.0 * series, F.lit(0.0)), F.lit(1.0))
    return F.when(d.isNull() | n.isNull() | m.isNull(), F.lit(None).cast("double")).when(
        lam < 0.2, F.lit(1.0)
    ).otherwise(p)


def _upper_gamma_half_integer(dof: int, x: float) -> float:
    """Q(dof/2, x): regularised upper incomplete gamma for a whole dof >= 1."""
    if x <= 0:
        return 1.0
    if dof % 2 == 0:
        # Q(a, x) = exp(-x) sum_{k<a} x^k / k!, summed in log space.
        a = dof // 2
        total = 0.0
        for k in range(a):
            total += math.exp(-x + k * math.log(x) - math.lgamma(k + 1))
        return min(total, 1.0)
    # Q(1/2, x) = erfc(sqrt x); Q(a+1, x) = Q(a, x) + x^a exp(-x) / Gamma(a+1).
    q = math.erfc(math.sqrt(x))
    a = 0.5
    while a + 1 <= dof / 2 + 1e-9:
        q += math.exp(a * math.log(x) - x - math.lgamma(a + 1))
        a += 1
    return min(q, 1.0)


@pandas_udf(DoubleType())
def chi2_pvalue(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution, Q(dof/2, stat/2); 1 when dof = 0."""
    out = []
    for s, k in zip(stat, dof):
        if s is None or k is None or pd.isna(s) or pd.isna(k):
            out.append(None)
        elif int(k) <= 0:
            out.append(1.0)
        else:
            out.append(_upper_gamma_half_integer(int(k), float(s) / 2.0))
    return pd.Series(out, dtype="float64")
