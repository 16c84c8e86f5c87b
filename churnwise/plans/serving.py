"""Score with whichever model won the selection.

The model is loaded from the folder that ``training.select_model`` wrote:
the fitted model, its scaler, feature order, name, and background rows.
Customers and requests get the same kind of answer from any of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.requests import parse_frame, serving_feature_frame
from churnwise.operators import models as md
from churnwise.operators.linear_model import top_reasons
from churnwise.operators.metrics import risk_level
from churnwise.plans.explaining import explain
from churnwise.plans.scoring import model_inputs
from churnwise.plans.training import load_selected, select_model
from churnwise.session import job_dir, spread, staged
from churnwise.sources import tables as tb


#: What an answer to a request holds.
ANSWER = ["request_id", "customer_id", "model", "churn_probability", "risk_level", "top_reasons", "error"]


@dataclass(frozen=True)
class SavedModel:
    """A selected model as a later job loads it."""

    name: str
    fitted: object
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    background: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedModel":
        fitted, scaler, name, features = load_selected(spark, path)
        by_name = {r["feature"]: r for r in scaler.collect()}
        return cls(name, fitted, tuple(features), tuple(by_name[f]["mean"] for f in features),
                   tuple(by_name[f]["scale"] for f in features), spark.read.parquet(f"{path}/background"))

    def scored(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``churn_probability``, unrounded, and the scaled features ``vec`` of rows with features ``x``."""
        vec = F.array(*[(F.col("x")[j] - mean) / scale for j, (mean, scale) in enumerate(zip(self.means, self.scales))])
        return md.positive_probability(self.fitted, rows.select(*keep, vec.alias("vec")))

    def answers(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Probability, risk level and three reasons for rows with features ``x``; ``keep`` columns pass through."""
        scored = self.scored(rows, keep)
        explained = explain(rows.sparkSession, self.fitted, scored, keep=[*keep, "churn_probability"], background=self.background)
        p = F.col("churn_probability")
        return explained.select(*keep, F.lit(self.name).alias("model"), F.round(p, 4).alias("churn_probability"),
                                risk_level(p).alias("risk_level"), top_reasons(F.col("shapley_values"), self.features).alias("top_reasons"))


def answer_customers(spark: SparkSession, data_dir: str, model: SavedModel) -> DataFrame:
    """An answer for every row of the feature table."""
    return model.answers(model_inputs(spark, data_dir, model), ["customer_id"])


def answer_requests(requests: DataFrame, model: SavedModel) -> DataFrame:
    """An answer for every request; bad ones keep their error and get neither score nor reasons."""
    parsed = staged(serving_feature_frame(parse_frame(requests), list(model.features)).select(
        "request_id", "customer_id", "error", F.col("features").alias("x")), "parsed_requests")
    good = model.answers(parsed.where("error is null"), ["request_id", "customer_id", "error"])
    bad = parsed.where("error is not null").drop("x").withColumns({"model": F.lit(model.name), "top_reasons": F.array().cast("array<string>")})
    return good.unionByName(bad, allowMissingColumns=True).select(*ANSWER)


def serve_selected_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Select the best model, save it, load it afresh, and score all customers and requests with it.

    Both sets of answers are written; the customers' are returned.
    """
    out = out_dir or job_dir(spark, "served_model")
    select_model(spark, data_dir, f"{out}/model")
    model = SavedModel.load(spark, f"{out}/model")
    answer_requests(spread(tb.score_requests(spark, data_dir)), model).write.mode("overwrite").parquet(f"{out}/request_answers")
    answer_customers(spark, data_dir, model).write.mode("overwrite").parquet(f"{out}/customer_answers")
    return spark.read.parquet(f"{out}/customer_answers")
