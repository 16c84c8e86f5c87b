"""Feature rules of the training flow, as column expressions.

Text matches are exact: other spellings, padding and NULL never count as a
match.  The serving rules, which are looser, live in ``functions.requests``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six add-on services counted by total_services, in stored order.
ADDON_COLUMNS = [
    "online_security", "online_backup", "device_protection",
    "tech_support", "streaming_tv", "streaming_movies",
]

# The four yes/no columns encoded as 0/1 in place.
BINARY_COLUMNS = ["partner", "dependents", "phone_service", "paperless_billing"]

# Nominal columns dummy-encoded, in model order.
ONE_HOT_COLUMNS = [
    "gender", "multiple_lines", "internet_service", "online_security",
    "online_backup", "device_protection", "tech_support", "streaming_tv",
    "streaming_movies", "payment_method", "tenure_group",
]

# Contract length codes.
CONTRACT_CODES = {"Month-to-month": 0, "One year": 1, "Two year": 2}

# Payment methods flagged as risky.
RISKY_PAYMENTS = ["Electronic check", "Mailed check"]

# Tenure bucket labels and their right-closed upper edges; the lower edge of
# the first bucket is -1 (exclusive) and the last edge is 1000.
TENURE_BUCKETS = [("0-12", 12), ("13-24", 24), ("25-48", 48), ("49+", 1000)]
TENURE_LOW_EDGE = -1


def tenure_group(tenure: Column, clamp: bool = False) -> Column:
    """Right-closed tenure bucket.

    Without ``clamp`` a value outside (-1, 1000] or NULL gives NULL.  With
    ``clamp`` (the serving rule) anything up to 12 is '0-12' and anything
    above 48 is '49+'.
    """
    if clamp:
        return (
            F.when(tenure <= 12, "0-12").when(tenure <= 24, "13-24")
            .when(tenure <= 48, "25-48").when(tenure.isNotNull(), "49+")
        )
    expr = None
    for label, upper in TENURE_BUCKETS:
        cond = (tenure > TENURE_LOW_EDGE) & (tenure <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def yes_count(columns: list[str], value: Callable[[str], Column] = F.col) -> Column:
    """How many of ``columns`` are exactly 'Yes'."""
    total = F.lit(0)
    for c in columns:
        total = total + F.when(value(c) == "Yes", 1).otherwise(0)
    return total.cast("int")


def total_services(value: Callable[[str], Column] = F.col) -> Column:
    return yes_count(ADDON_COLUMNS, value)


def spend_ratio(tenure: Column, monthly: Column, total_filled: Column) -> Column:
    """Total over tenure when tenure > 0, else the monthly charge."""
    return F.when(tenure > 0, total_filled / tenure).otherwise(monthly)


def combined_risk_flag(tenure: Column, contract: Column, tech_support: Column) -> Column:
    cond = (tenure < 12) & (contract == "Month-to-month") & (tech_support == "No")
    return F.when(cond, 1).otherwise(0)


def payment_risk_flag(payment_method: Column) -> Column:
    return F.when(payment_method.isin(*RISKY_PAYMENTS), 1).otherwise(0)


def contract_ordinal(contract: Column) -> Column:
    expr = None
    for label, code in CONTRACT_CODES.items():
        expr = F.when(contract == label, code) if expr is None else expr.when(contract == label, code)
    return expr.cast("int")


def binary(c: Column) -> Column:
    return F.when(c == "Yes", 1).otherwise(0)
