"""Scoring and explanation jobs with a fixed logistic model.

The model state (``model_weights``: scaler statistics, feature order,
coefficients and background means) is read once per job and inlined into the
plan.  Customers are scored from the feature table (training rules);
requests are scored from their JSON payloads (serving rules).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.requests import NUMERIC_FIELDS, parse_frame, serving_feature_frame
from churnwise.operators import features as ft
from churnwise.operators import wide as wide_ops
from churnwise.operators.linear_model import LinearModel, score_columns, top_reasons
from churnwise.operators.offers import with_best_offer
from churnwise.operators.ranking import repeat_rows
from churnwise.session import job_dir, spread, staged
from churnwise.sources import tables as tb


def load_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return LinearModel.from_weights(tb.model_weights(spark, data_dir))


def weighted_inputs(spark: SparkSession, data_dir: str, features: Sequence[str],
                    keep: Sequence[str] = ("customer_id", "copies")) -> DataFrame:
    """The named features (absent or NULL as 0) as ``x``, one row for each ``copies`` equal wide rows.

    The joined tables are written once; the levels to encode and the features
    are both read from there.
    """
    wide = staged(wide_ops.from_tables(spark, data_dir), "wide")
    vocab = ft.fit_vocabulary(wide)
    x = ft.pick(F.col("values"), ft.feature_names(vocab), features)
    return ft.feature_values(wide, vocab, keep).select(*keep, x.alias("x"))


def model_inputs(spark: SparkSession, data_dir: str, model: LinearModel) -> DataFrame:
    """``customer_id`` and the model's features (absent or NULL as 0) per wide row."""
    return repeat_rows(weighted_inputs(spark, data_dir, model.features), "copies")


def _x(model: LinearModel):
    return [F.col("x")[j] for j in range(len(model.features))]


def model_probability(model: LinearModel) -> Column:
    """The unrounded churn probability of a row with features ``x``."""
    return model.probability(model.scaled(_x(model)))


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability, risk band and three reasons for every feature-table row."""
    model = load_model(spark, data_dir)
    s = score_columns(model, _x(model))
    return model_inputs(spark, data_dir, model).select(
        "customer_id", s["churn_probability"].alias("churn_probability"),
        s["risk_level"].alias("risk_level"), s["top_reasons"].alias("top_reasons"))


def retention_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who have not churned, by the monthly revenue their churn would be expected to cost.

    A customer with several rows is listed once, by the costliest.
    """
    model = load_model(spark, data_dir)
    rows = weighted_inputs(spark, data_dir, model.features, keep=("customer_id", "monthly_charges", "churned")).where("churned = 0")
    p, answer = model_probability(model), score_columns(model, _x(model))
    scored = rows.select("customer_id", F.struct(
        (p * F.coalesce("monthly_charges", F.lit(0.0))).alias("expected_monthly_loss"), p.alias("p"),
        *[answer[c].alias(c) for c in ("churn_probability", "risk_level", "top_reasons")]).alias("row"))
    return (scored.groupBy("customer_id").agg(F.max("row").alias("row"))
            .select("customer_id", *[f"row.{c}" for c in ("expected_monthly_loss", "churn_probability", "risk_level", "top_reasons")])
            .orderBy(F.col("expected_monthly_loss").desc()))


def retention_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every customer row without churn, the one change of contract, payment or add-on that lowers the predicted churn most."""
    wide = staged(wide_ops.counted_wide_view(*wide_ops.stored_tables(spark, data_dir)), "wide")
    remaining = wide.where(~F.col("churn").eqNullSafe("Yes"))
    offers = with_best_offer(remaining, ft.fit_vocabulary(wide), load_model(spark, data_dir))
    return repeat_rows(offers.select("customer_id", "churn_probability", "offer_column", "offer_value", "offered_probability", "copies"), "copies")


def linear_shapley(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley values of the logit for every feature-table row."""
    model = load_model(spark, data_dir)
    a = model.attributions(model.scaled(_x(model)))
    return model_inputs(spark, data_dir, model).select(
        "customer_id", F.array(*a).alias("shapley_values"))


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution over all rows.

    One aggregate over all rows (36 partial sums per task), then a ranking of
    36 rows.
    """
    model = load_model(spark, data_dir)
    a = model.attributions(model.scaled(_x(model)))
    inputs = model_inputs(spark, data_dir, model)
    sums = inputs.agg(*[F.avg(F.abs(c)).alias(f"m{j}") for j, c in enumerate(a)])
    long = sums.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.lit(j + 1).alias("position"),
                 F.col(f"m{j}").alias("mean_abs_shapley"))
        for j, n in enumerate(model.features)])).alias("s")).select("s.*")
    from pyspark.sql import Window
    w = Window.orderBy(F.col("mean_abs_shapley").desc(), "position")
    return long.withColumn("rank", F.row_number().over(w))


def top_reasons_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three strongest attributions per row, in the offline wording."""
    model = load_model(spark, data_dir)
    a = F.array(*model.attributions(model.scaled(_x(model))))
    return model_inputs(spark, data_dir, model).select(
        "customer_id", top_reasons(a, model.features, wording="offline").alias("top_reasons"))


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine numeric fields of every request, or an error."""
    parsed = parse_frame(spread(tb.score_requests(spark, data_dir)))
    return parsed.select("request_id", "customer_id", *NUMERIC_FIELDS, "error")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's features in model order for every request (NULL on error)."""
    model = load_model(spark, data_dir)
    parsed = parse_frame(spread(tb.score_requests(spark, data_dir)))
    return serving_feature_frame(parsed, list(model.features)).select(
        "request_id", "features", "error")


def score_requests_frame(requests: DataFrame, model: LinearModel,
                         keep: Sequence[str] = ("request_id", "customer_id")) -> DataFrame:
    """Answers for a frame of requests; the projection used by batch and stream."""
    parsed = parse_frame(requests)
    inputs = serving_feature_frame(parsed, list(model.features)).select(
        *keep, F.col("features").alias("x"), "error")
    s = score_columns(model, _x(model))
    return inputs.select(
        *keep,
        s["churn_probability"].alias("churn_probability"),
        s["risk_level"].alias("risk_level"),
        F.when(F.col("error").isNull(), s["top_reasons"])
        .otherwise(F.array().cast("array<string>")).alias("top_reasons"),
        "error")


def stream_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: requests, those received over an hour after they were sent, and redeliveries.

    Deliveries are first counted per request, so late ones count once.
    """
    late = F.unix_micros("received_at") - F.unix_micros("sent_at") > 3600 * 1_000_000
    requests = tb.score_requests(spark, data_dir).groupBy("channel", "request_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.coalesce(F.bool_or(late), F.lit(False)).alias("late"))
    return requests.groupBy("channel").agg(F.count(F.lit(1)).alias("requests"), F.count_if("late").alias("late_requests"),
                                           (F.sum("deliveries") - F.count(F.lit(1))).alias("redeliveries"))


def score_request_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every request as the prediction endpoint would; write JSON records."""
    model = load_model(spark, data_dir)
    answers = score_requests_frame(spread(tb.score_requests(spark, data_dir)), model)
    out = out_dir or job_dir(spark, "score_request_batch")
    answers.write.mode("overwrite").json(out)
    return spark.read.schema(answers.schema).json(out)


def score_request_folder(spark: SparkSession, requests_path: str, model: LinearModel,
                         out_dir: str, fmt: str = "json") -> DataFrame:
    """Answer a folder of request records and write the answers as JSON records.

    Records carry the request columns (``request_id``, ``customer_id``,
    ``channel``, ``sent_at``, ``received_at``, ``payload``) and are read with
    that declared schema; ``fmt`` is ``json`` (JSON lines) or ``parquet``.
    """
    from churnwise.sources.schemas import SCORE_REQUESTS
    reader = spark.read.schema(SCORE_REQUESTS)
    requests = reader.json(requests_path) if fmt == "json" else reader.parquet(requests_path)
    answers = score_requests_frame(spread(requests), model)
    answers.write.mode("overwrite").json(out_dir)
    return spark.read.schema(answers.schema).json(out_dir)


def model_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the model state, load it back as a new job would, and score every row."""
    path = path or job_dir(spark, "model")
    load_model(spark, data_dir).save(spark, path)
    loaded = LinearModel.load(spark, path)
    s = score_columns(loaded, _x(loaded))
    return model_inputs(spark, data_dir, loaded).select(
        "customer_id", s["churn_probability"].alias("churn_probability"),
        s["risk_level"].alias("risk_level"))


JOBS = {
    "score_customers": score_customers,
    "linear_shapley": linear_shapley,
    "shapley_importance": shapley_importance,
    "top_reasons": top_reasons_offline,
    "parse_requests": parse_requests,
    "align_features": align_features,
    "score_request_batch": score_request_batch,
    "model_roundtrip": model_roundtrip,
}
