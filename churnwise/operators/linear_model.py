"""A fitted logistic model with its scaler and explanation background.

The model state is a small table (one row per feature plus the intercept):
``feature, position, train_mean, train_std, coefficient, background_mean``.
It is read once per job and baked into the plan as literals, so scoring is a
pure projection: no join, no broadcast variable, no Python, and the same
expression serves batch and streaming plans.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators.metrics import risk_level

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """Ordered features with scaler statistics, coefficients and background."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    coefficients: tuple[float, ...]
    background: tuple[float, ...]
    intercept: float
    name: str = "Logistic Regression"

    @classmethod
    def from_weights(cls, weights: DataFrame, name: str = "Logistic Regression") -> "LinearModel":
        rows = weights.orderBy("position").collect()
        inter = [r for r in rows if r["feature"] == INTERCEPT]
        feats = [r for r in rows if r["feature"] != INTERCEPT]
        return cls(
            features=tuple(r["feature"] for r in feats),
            means=tuple(float(r["train_mean"]) for r in feats),
            stds=tuple(float(r["train_std"]) for r in feats),
            coefficients=tuple(float(r["coefficient"]) for r in feats),
            background=tuple(float(r["background_mean"]) for r in feats),
            intercept=float(inter[0]["coefficient"]) if inter else 0.0,
            name=name,
        )

    # -- persistence -------------------------------------------------------
    def to_rows(self) -> list[tuple]:
        rows = [(INTERCEPT, 0, 0.0, 1.0, self.intercept, 0.0)]
        for i, f in enumerate(self.features):
            rows.append((f, i + 1, self.means[i], self.stds[i], self.coefficients[i], self.background[i]))
        return rows

    def save(self, spark: SparkSession, path: str) -> None:
        """Write scaler, feature order, coefficients, background and name together.

        Two small tables under one folder, each replaced on a rerun.
        """
        from churnwise.sources.schemas import MODEL_WEIGHTS
        spark.createDataFrame(self.to_rows(), MODEL_WEIGHTS).coalesce(1).write.mode(
            "overwrite").parquet(f"{path}/weights")
        spark.createDataFrame([(self.name, json.dumps(list(self.features)))],
                              "model_name string, feature_order string").coalesce(1).write.mode(
            "overwrite").parquet(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        from churnwise.sources.schemas import MODEL_WEIGHTS
        meta = spark.read.parquet(f"{path}/meta").collect()[0]
        model = cls.from_weights(spark.read.schema(MODEL_WEIGHTS).parquet(f"{path}/weights"),
                                 name=meta["model_name"])
        if list(model.features) != json.loads(meta["feature_order"]):
            raise ValueError("saved feature order does not match the saved weights")
        return model

    # -- expressions -------------------------------------------------------
    def scaled(self, x: Sequence[Column]) -> list[Column]:
        return [(x[j] - self.means[j]) / self.stds[j] for j in range(len(self.features))]

    def logit(self, z: Sequence[Column]) -> Column:
        total = F.lit(self.intercept)
        for j, c in enumerate(self.coefficients):
            if c != 0.0:
                total = total + z[j] * c
        return total

    def probability(self, z: Sequence[Column]) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit(z)))

    def attributions(self, z: Sequence[Column]) -> list[Column]:
        """Exact Shapley values of the linear logit against the background means."""
        return [(z[j] - self.background[j]) * self.coefficients[j] for j in range(len(self.features))]

    def base_value(self) -> float:
        return self.intercept + sum(c * b for c, b in zip(self.coefficients, self.background))



def top_reasons(attributions: Column, names: Sequence[str], k: int = 3,
                wording: str = "serving") -> Column:
    """The ``k`` features with the largest absolute attribution, worded.

    Ties go to the lower position.  ``serving`` wording reads
    '<feature, underscores as spaces> increases risk'; ``offline`` reads
    '<feature> increases churn risk'.  Exactly 0 reads 'decreases'.  The
    sort is of a fixed-size array inside each row, so it needs no shuffle.
    """
    tagged = F.transform(attributions, lambda a, i: F.struct(
        (-F.abs(a)).alias("key"), i.alias("pos"), a.alias("value")))
    best = F.slice(F.array_sort(tagged), 1, k)
    name_arr = F.array(*[F.lit(n) for n in names])
    if wording == "serving":
        def text(s):
            label = F.regexp_replace(F.element_at(name_arr, s["pos"] + 1), "_", " ")
            return F.concat(label, F.when(s["value"] > 0, F.lit(" increases risk"))
                            .otherwise(F.lit(" decreases risk")))
    else:
        def text(s):
            label = F.element_at(name_arr, s["pos"] + 1)
            return F.concat(label, F.when(s["value"] > 0, F.lit(" increases churn risk"))
                            .otherwise(F.lit(" decreases churn risk")))
    return F.transform(best, text)


def score_columns(model: LinearModel, x: Sequence[Column]) -> dict[str, Column]:
    """Probability (4 decimals), risk band of the unrounded value, three reasons."""
    z = model.scaled(x)
    p = model.probability(z)
    a = F.array(*model.attributions(z))
    return {
        "churn_probability": F.round(p, 4),
        "risk_level": risk_level(p),
        "top_reasons": top_reasons(a, model.features),
    }
