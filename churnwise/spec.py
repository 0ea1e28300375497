"""The customer record: field order, closed value domains and modelling roles.

One declarative description drives validation, encoding and scoring, so
the rules live in one place.
"""

from __future__ import annotations

KEY = "customerID"
LABEL = "Churn"
POSITIVE = "Yes"

# The 19 request fields in record order.
FIELDS = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges",
]

# Modelling roles of the fields (fixed lists, not inferred from values).
BINARY = ["gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling"]
CATEGORICAL = [
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup",
    "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
    "Contract", "PaymentMethod",
]
NUMERIC = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
INTEGER_FIELDS = ["SeniorCitizen", "tenure"]
FLOAT_FIELDS = ["MonthlyCharges", "TotalCharges"]

# The 15 text fields in table order.
STRING_FIELDS = [f for f in FIELDS if f not in NUMERIC]

ADDONS = [
    "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies",
]

# Allowed values of each text field; matches are exact (case and spaces count).
YES_NO = ["Yes", "No"]
DOMAINS: dict[str, list[str]] = {
    "gender": ["Female", "Male"],
    "Partner": YES_NO,
    "Dependents": YES_NO,
    "PhoneService": YES_NO,
    "PaperlessBilling": YES_NO,
    "MultipleLines": ["Yes", "No", "No phone service"],
    "InternetService": ["DSL", "Fiber optic", "No"],
    **{a: ["Yes", "No", "No internet service"] for a in ADDONS},
    "Contract": ["Month-to-month", "One year", "Two year"],
    "PaymentMethod": [
        "Electronic check", "Mailed check",
        "Bank transfer (automatic)", "Credit card (automatic)",
    ],
}

# Words of the stateless two-valued encoder, compared after lower-casing.
BINARY_TRUE_WORDS = ["male", "yes"]
BINARY_FALSE_WORDS = ["female", "no"]

# Values the serving pipeline maps to 1 for two-valued fields (exact case).
BINARY_TRUE_WORDS_CASED = ["Male", "Yes"]

# Error texts of request validation, as the prediction service reports them.
MSG_BODY_REQUIRED = "Request body is required"
MSG_MALFORMED = "Malformed JSON:"
MSG_NOT_OBJECT = "JSON body must be an object or a list of objects"
MSG_FIELD_REQUIRED = "Field required"
MSG_EXTRA = "Extra inputs are not permitted"


def literal_error_message(field: str) -> str:
    """Message for a text value outside its domain, e.g. "Input should be 'Female' or 'Male'"."""
    quoted = [f"'{v}'" for v in DOMAINS[field]]
    if len(quoted) == 2:
        return f"Input should be {quoted[0]} or {quoted[1]}"
    return "Input should be " + ", ".join(quoted[:-1]) + f" or {quoted[-1]}"


# Unit costs of errors from the model card, in the card's currency.
COST_FALSE_POSITIVE = 50.0
COST_FALSE_NEGATIVE = 500.0
