"""Scoring customers with a churn network and turning scores into labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.mathx import sigmoid

# Scale of the fixed test network's three batch-norm layers at their initial
# statistics: (1 + eps)^(-3/2) with eps = 1e-5.
BATCHNORM_FACTOR = (1 + 1e-5) ** -1.5


def _indicator(cond: Column) -> Column:
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def fixed_network_strength(
    contract: Column | None = None, payment: Column | None = None, senior: Column | None = None,
    tenure: Column | None = None, monthly: Column | None = None, security: Column | None = None,
) -> Column:
    """Pre-activation of the fixed test network, one live neuron per layer.

    s = 1.2[month-to-month] + 1.0[electronic check] + 0.9 senior
        + 0.8 max(0, 72 - tenure)/72 + 0.7 monthly/100 + 0.6[no online security]
    """
    contract = F.col("Contract") if contract is None else contract
    payment = F.col("PaymentMethod") if payment is None else payment
    senior = F.col("SeniorCitizen") if senior is None else senior
    tenure = F.col("tenure") if tenure is None else tenure
    monthly = F.col("MonthlyCharges") if monthly is None else monthly
    security = F.col("OnlineSecurity") if security is None else security
    return (
        F.lit(1.2) * _indicator(contract == "Month-to-month")
        + F.lit(1.0) * _indicator(payment == "Electronic check")
        + F.lit(0.9) * senior.cast("double")
        + F.lit(0.8) * F.greatest(F.lit(0.0), F.lit(72.0) - tenure.cast("double")) / F.lit(72.0)
        + F.lit(0.7) * monthly.cast("double") / F.lit(100.0)
        + F.lit(0.6) * _indicator(security == "No")
    )


def fixed_network_logit(**cols: Column) -> Column:
    return fixed_network_strength(**cols) * F.lit(BATCHNORM_FACTOR) - F.lit(2.0)


def fixed_network_score(**cols: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(2.0) - fixed_network_strength(**cols) * F.lit(BATCHNORM_FACTOR)))


def score_with_fixed_network(df: DataFrame) -> DataFrame:
    """Add ``logit`` and ``score`` from the fixed test network."""
    return df.withColumn("logit", fixed_network_logit()).withColumn("score", fixed_network_score())


def threshold_labels(score: Column, threshold: float = 0.5) -> tuple[Column, Column]:
    """(churn 0/1, prediction 'Yes'/'No'); the threshold is inclusive."""
    churn = F.when(score >= threshold, F.lit(1)).otherwise(F.lit(0))
    return churn, F.when(churn == 1, F.lit("Yes")).otherwise(F.lit("No"))


__all__ = [
    "BATCHNORM_FACTOR", "fixed_network_logit", "fixed_network_score",
    "score_with_fixed_network", "threshold_labels", "sigmoid",
]
