"""Declared schemas of every table the jobs read or write.

Reading with a declared schema avoids schema inference on large inputs and
makes a drifting upstream file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D, L = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw extract as delivered: mixed-case names, TotalCharges still text.
EXTRACT = _struct(
    ("customerID", S), ("gender", S), ("SeniorCitizen", I), ("Partner", S),
    ("Dependents", S), ("tenure", I), ("PhoneService", S), ("MultipleLines", S),
    ("InternetService", S), ("OnlineSecurity", S), ("OnlineBackup", S),
    ("DeviceProtection", S), ("TechSupport", S), ("StreamingTV", S),
    ("StreamingMovies", S), ("Contract", S), ("PaperlessBilling", S),
    ("PaymentMethod", S), ("MonthlyCharges", D), ("TotalCharges", S), ("Churn", S),
)

SUBSCRIBERS = _struct(
    ("customer_id", S), ("gender", S), ("senior_citizen", I), ("partner", S),
    ("dependents", S), ("tenure", I),
)

ACCOUNTS = _struct(
    ("customer_id", S), ("contract", S), ("paperless_billing", S),
    ("payment_method", S), ("monthly_charges", D), ("total_charges", D),
)

SERVICE_COLUMNS = [
    "phone_service", "multiple_lines", "internet_service", "online_security",
    "online_backup", "device_protection", "tech_support", "streaming_tv",
    "streaming_movies",
]
SERVICES = _struct(("customer_id", S), *[(c, S) for c in SERVICE_COLUMNS])

CHURN_STATUS = _struct(("customer_id", S), ("churn", S))

SCORE_REQUESTS = _struct(
    ("request_id", L), ("customer_id", S), ("channel", S),
    ("sent_at", T.TimestampType()), ("received_at", T.TimestampType()), ("payload", S),
)

HOLDOUT_PREDICTIONS = _struct(
    ("customer_id", S), ("model", S), ("churn_binary", I), ("churn_probability", D),
)

MODEL_WEIGHTS = _struct(
    ("feature", S), ("position", I), ("train_mean", D), ("train_std", D),
    ("coefficient", D), ("background_mean", D),
)

TABLES: dict[str, T.StructType] = {
    "subscriber_extract": EXTRACT,
    "subscribers": SUBSCRIBERS,
    "accounts": ACCOUNTS,
    "services": SERVICES,
    "churn_status": CHURN_STATUS,
    "score_requests": SCORE_REQUESTS,
    "holdout_predictions": HOLDOUT_PREDICTIONS,
    "model_weights": MODEL_WEIGHTS,
}

# Raw extract column -> stored table column, per stored table, in stored order.
EXTRACT_RENAMES: dict[str, list[tuple[str, str]]] = {
    "subscribers": [
        ("customerID", "customer_id"), ("gender", "gender"),
        ("SeniorCitizen", "senior_citizen"), ("Partner", "partner"),
        ("Dependents", "dependents"), ("tenure", "tenure"),
    ],
    "accounts": [
        ("customerID", "customer_id"), ("Contract", "contract"),
        ("PaperlessBilling", "paperless_billing"), ("PaymentMethod", "payment_method"),
        ("MonthlyCharges", "monthly_charges"), ("TotalCharges", "total_charges"),
    ],
    "services": [
        ("customerID", "customer_id"), ("PhoneService", "phone_service"),
        ("MultipleLines", "multiple_lines"), ("InternetService", "internet_service"),
        ("OnlineSecurity", "online_security"), ("OnlineBackup", "online_backup"),
        ("DeviceProtection", "device_protection"), ("TechSupport", "tech_support"),
        ("StreamingTV", "streaming_tv"), ("StreamingMovies", "streaming_movies"),
    ],
    "churn_status": [("customerID", "customer_id"), ("Churn", "churn")],
}

# Column order of the 21-column wide view.
WIDE_COLUMNS = (
    [f.name for f in SUBSCRIBERS.fields]
    + [f.name for f in ACCOUNTS.fields[1:]]
    + SERVICE_COLUMNS
    + ["churn"]
)
