"""Model features of the training flow.

The wide view becomes 13 scalar features plus the dummies of a fitted
vocabulary.  ``total_charges`` is filled with 0 first (whatever the tenure);
``senior_citizen``, ``tenure`` and ``monthly_charges`` stay as stored and may
be NULL; ``contract_ordinal`` is NULL for an unknown contract.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions import features as fx
from churnwise.operators.encoding import OneHotVocabulary, fit_one_hot

# The 13 scalar features, in model order.
SCALAR_FEATURES = [
    "senior_citizen", "partner", "dependents", "tenure", "paperless_billing",
    "monthly_charges", "total_charges", "phone_service", "total_services",
    "avg_monthly_spend_ratio", "combined_risk_flag", "payment_risk_flag",
    "contract_ordinal",
]


def fill_missing(accounts: DataFrame) -> DataFrame:
    """Every NULL ``total_charges`` becomes 0.0; nothing else changes."""
    return accounts.withColumn("total_charges", F.coalesce(F.col("total_charges"), F.lit(0.0)))


def with_tenure_group(df: DataFrame) -> DataFrame:
    return df.withColumn("tenure_group", fx.tenure_group(F.col("tenure")))


def scalar_features(value: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """The scalar features of a row whose columns ``value`` looks up by name."""
    total = F.coalesce(value("total_charges"), F.lit(0.0))
    return {
        "senior_citizen": value("senior_citizen").cast("double"),
        "partner": fx.binary(value("partner")).cast("double"),
        "dependents": fx.binary(value("dependents")).cast("double"),
        "tenure": value("tenure").cast("double"),
        "paperless_billing": fx.binary(value("paperless_billing")).cast("double"),
        "monthly_charges": value("monthly_charges").cast("double"),
        "total_charges": total,
        "phone_service": fx.binary(value("phone_service")).cast("double"),
        "total_services": fx.total_services(value).cast("double"),
        "avg_monthly_spend_ratio": fx.spend_ratio(value("tenure"), value("monthly_charges"), total),
        "combined_risk_flag": fx.combined_risk_flag(
            value("tenure"), value("contract"), value("tech_support")).cast("double"),
        "payment_risk_flag": fx.payment_risk_flag(value("payment_method")).cast("double"),
        "contract_ordinal": fx.contract_ordinal(value("contract")).cast("double"),
    }


def dummies(vocab: OneHotVocabulary, value: Callable[[str], Column] = F.col) -> list[Column]:
    return [F.when(value(col) == lv, 1.0).otherwise(0.0) for col, kept in vocab.levels for lv in kept]


def fit_vocabulary(wide: DataFrame) -> OneHotVocabulary:
    """Levels of the eleven nominal columns over every wide-view row."""
    return fit_one_hot(with_tenure_group(wide), fx.ONE_HOT_COLUMNS)


def feature_names(vocab: OneHotVocabulary) -> list[str]:
    return SCALAR_FEATURES + vocab.names


def feature_values(wide: DataFrame, vocab: OneHotVocabulary,
                   keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """``keep`` columns, ``values`` (array<double> in :func:`feature_names`
    order) and ``churn_binary``.

    Features travel as one array rather than named columns: dummy names of
    re-cased levels ('gender_Male', 'gender_MALE') differ only in case, which
    column resolution would treat as the same name.
    """
    df = with_tenure_group(wide)
    return df.select(*[F.col(k) for k in keep], F.array(*scalar_features().values(), *dummies(vocab)).alias("values"),
                     fx.binary(F.col("churn")).alias("churn_binary"))


def as_map(values: Column, names: Sequence[str]) -> Column:
    """Feature values as ``map<string, double>`` keyed by name."""
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]), values)


def pick(values: Column, all_names: Sequence[str], wanted: Sequence[str]) -> Column:
    """The ``wanted`` features (absent or NULL as 0) from a value array, in order.

    Names are matched exactly, case included.
    """
    index = {n: i for i, n in enumerate(all_names)}
    return F.array(*[F.coalesce(values[index[n]], F.lit(0.0)) if n in index else F.lit(0.0)
                     for n in wanted])
