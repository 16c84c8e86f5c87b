"""Find the one change of a customer's plan that lowers the predicted churn most.

Every change a customer could be offered is tried within the row: features are
worked out again from the changed values by the rules of the feature table, and
the model scores them.  That needs neither a shuffle nor a copy of the row for
each offer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.features import ADDON_COLUMNS
from churnwise.operators import features as ft
from churnwise.operators.encoding import OneHotVocabulary
from churnwise.operators.linear_model import LinearModel

#: Each offer: the column it changes, the values it replaces, and the new value.  Earlier offers win ties.
OFFERS = [
    ("contract", ["Month-to-month"], "One year"),
    ("contract", ["Month-to-month", "One year"], "Two year"),
    ("payment_method", ["Electronic check", "Mailed check"], "Bank transfer (automatic)"),
    ("payment_method", ["Electronic check", "Mailed check"], "Credit card (automatic)"),
    *[(addon, ["No"], "Yes") for addon in ADDON_COLUMNS],
]
CHANGED_COLUMNS = list(dict.fromkeys(column for column, _, _ in OFFERS))


def probability(model: LinearModel, vocab: OneHotVocabulary, value: Callable[[str], Column] = F.col) -> Column:
    """The churn probability of a row whose columns ``value`` looks up by name."""
    known = dict(zip(ft.feature_names(vocab), [*ft.scalar_features(value).values(), *ft.dummies(vocab, value)]))
    x = [F.coalesce(known[name], F.lit(0.0)) if name in known else F.lit(0.0) for name in model.features]
    return model.probability(model.scaled(x))


def with_best_offer(wide: DataFrame, vocab: OneHotVocabulary, model: LinearModel) -> DataFrame:
    """Adds ``churn_probability``, ``offer_column``, ``offer_value`` and ``offered_probability`` to wide rows.

    Values must match an offer exactly.  Where no offer lowers the probability
    the offer is NULL and both probabilities are equal.
    """
    def changed(number: int, column: str, replaced: list[str], new: str) -> Column:
        row = F.struct(F.lit(number).alias("number"), F.lit(column).alias("column"), F.lit(new).alias("value"),
                       *[(F.lit(new) if c == column else F.col(c)).alias(c) for c in CHANGED_COLUMNS])
        return F.when(F.col(column).isin(*replaced), row)

    def scored(row: Column) -> Column:
        p = probability(model, vocab, lambda name: row[name] if name in CHANGED_COLUMNS else F.col(name))
        return F.struct(p.alias("probability"), row["number"].alias("number"), row["column"].alias("column"), row["value"].alias("value"))

    possible = F.array_compact(F.array(*[changed(number, *offer) for number, offer in enumerate(OFFERS)]))
    rows = ft.with_tenure_group(wide).select(*wide.columns, probability(model, vocab).alias("churn_probability"),
                                             F.array_min(F.transform(possible, scored)).alias("_best"))
    better = F.col("_best.probability") < F.col("churn_probability")
    return rows.select(*wide.columns, "churn_probability", F.when(better, F.col("_best.column")).alias("offer_column"),
                       F.when(better, F.col("_best.value")).alias("offer_value"),
                       F.when(better, F.col("_best.probability")).otherwise(F.col("churn_probability")).alias("offered_probability"))
