"""SQL fragments for stating, in plain SQL, what the jobs compute.

The jobs never run this SQL; tests run it in an embedded engine over the
same Parquet tables (registered as views under their table names) and
compare results with the Spark jobs.
"""

from __future__ import annotations

from churnwise import spec
from churnwise.operators.scoring import BATCHNORM_FACTOR

WS = "[ \\t\\n\\r\\f\\x0B\\x{00A0}]"
DECIMAL = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def trimmed(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def lenient_number(col: str) -> str:
    t = trimmed(col)
    return (
        f"(CASE WHEN regexp_matches({t}, '{DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_matches(lower({t}), '^[+-]?(inf|infinity)$') THEN "
        f"(CASE WHEN {t} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) ELSE 0.0 END)"
    )


def strict_number(col: str) -> str:
    t = trimmed(col)
    return (
        f"(CASE WHEN {t} = '' THEN 0.0 WHEN regexp_matches({t}, '{DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) "
        f"WHEN regexp_matches(lower({t}), '^[+-]?(inf|infinity)$') THEN "
        f"(CASE WHEN {t} LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) "
        f"WHEN regexp_matches(lower({t}), '^[+-]?nan$') THEN 'nan'::DOUBLE END)"
    )


def _in(values: list[str]) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def field_ok(field: str, text_charges: bool = True) -> str:
    if field in spec.DOMAINS:
        cond = f"{field} IN {_in(spec.DOMAINS[field])}"
    elif field == "SeniorCitizen":
        cond = "SeniorCitizen IN (0, 1)"
    elif field == "tenure":
        cond = "tenure >= 0"
    elif field == "MonthlyCharges":
        cond = "MonthlyCharges >= 0 AND NOT isnan(MonthlyCharges)"
    else:
        t = trimmed("TotalCharges")
        cond = (f"({t} = '' OR (regexp_matches({t}, '{DECIMAL}') AND TRY_CAST({t} AS DOUBLE) >= 0))"
                if text_charges else "TotalCharges >= 0 AND NOT isnan(TotalCharges)")
    return f"COALESCE({field} IS NOT NULL AND {cond}, false)"


def errors_array(fields: list[str] | None = None) -> str:
    fields = fields or spec.FIELDS
    parts = ", ".join(f"CASE WHEN NOT {field_ok(f)} THEN '{f}' END" for f in fields)
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


# Cleaned labelled rows: repeats once, conflicting keys dropped, invalid rows out.
CLEAN_LABELLED_CTE = f"""
clean_d AS (SELECT DISTINCT * FROM customer_base),
clean_k AS (SELECT * FROM clean_d WHERE customerID IN
            (SELECT customerID FROM clean_d GROUP BY customerID HAVING count(*) = 1)),
clean AS (
  SELECT * REPLACE ({lenient_number('TotalCharges')} AS TotalCharges),
         CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS label
  FROM clean_k
  WHERE {' AND '.join(field_ok(f) for f in spec.FIELDS if f != 'TotalCharges')}
)"""

NETWORK_STRENGTH = (
    "(1.2 * (CASE WHEN Contract = 'Month-to-month' THEN 1.0 ELSE 0.0 END)"
    " + 1.0 * (CASE WHEN PaymentMethod = 'Electronic check' THEN 1.0 ELSE 0.0 END)"
    " + 0.9 * CAST(SeniorCitizen AS DOUBLE)"
    " + 0.8 * greatest(0.0, 72.0 - CAST(tenure AS DOUBLE)) / 72.0"
    " + 0.7 * CAST(MonthlyCharges AS DOUBLE) / 100.0"
    " + 0.6 * (CASE WHEN OnlineSecurity = 'No' THEN 1.0 ELSE 0.0 END))"
)
NETWORK_LOGIT = f"({NETWORK_STRENGTH} * {BATCHNORM_FACTOR!r} - 2.0)"
NETWORK_SCORE = f"(1.0 / (1.0 + exp(2.0 - {NETWORK_STRENGTH} * {BATCHNORM_FACTOR!r})))"

# Cleaned labelled rows scored by the fixed test network.
STANDIN_SCORES_CTE = CLEAN_LABELLED_CTE + f""",
scored AS (
  SELECT customerID, Contract, label, {NETWORK_LOGIT} AS logit, {NETWORK_SCORE} AS score,
         CASE WHEN {NETWORK_SCORE} >= 0.5 THEN 1 ELSE 0 END AS pred
  FROM clean
)"""
