"""Jobs that watch the deployed model: do requests still look like the data it knows?

Each request counts once, however often it was delivered.  Payloads are parsed
before deliveries are matched up, so only the features of each are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.requests import parse_frame, serving_feature_frame
from churnwise.operators.linear_model import LinearModel
from churnwise.operators.metrics import risk_level
from churnwise.plans.scoring import load_model, model_probability, weighted_inputs
from churnwise.session import spread
from churnwise.sources import tables as tb

MICROS_PER_DAY = 86_400_000_000


def _sound_requests(spark: SparkSession, data_dir: str, model: LinearModel) -> DataFrame:
    """Requests that parse, each once, with their model features as ``x``.

    The filter follows the grouping, since it would otherwise be merged into
    the parsing, whose code then grows too large to compile.
    """
    parsed = parse_frame(spread(tb.score_requests(spark, data_dir)))
    return (serving_feature_frame(parsed, list(model.features))
            .select("request_id", "customer_id", "channel", "received_at", "error", F.col("features").alias("x"))
            .dropDuplicates(["request_id"]).where("error is null").drop("error"))


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, how far the scores of requests lie from those of the same customers' stored data.

    Equal scores of a customer are counted before the join, on both sides, so
    an account that sends a large share of all requests joins as a few rows.
    """
    model = load_model(spark, data_dir)
    p = model_probability(model)
    asked = (_sound_requests(spark, data_dir, model).where("customer_id is not null")
             .select("customer_id", "channel", p.alias("asked"))
             .groupBy("customer_id", "channel", "asked").agg(F.count(F.lit(1)).alias("requests")))
    stored = (weighted_inputs(spark, data_dir, model.features).select("customer_id", "copies", p.alias("stored"))
              .groupBy("customer_id", "stored").agg(F.sum("copies").alias("rows")))
    pairs = asked.join(stored, "customer_id").withColumn("pairs", F.col("requests") * F.col("rows"))

    def mean(value):
        return F.sum(F.col("pairs") * value) / F.sum("pairs")

    moved = risk_level(F.col("asked")) != risk_level(F.col("stored"))
    return pairs.groupBy("channel").agg(
        F.sum("pairs").alias("pairs"), mean(F.col("asked")).alias("mean_request_probability"),
        mean(F.col("stored")).alias("mean_stored_probability"),
        mean(F.abs(F.col("asked") - F.col("stored"))).alias("mean_absolute_gap"),
        F.sum(F.when(moved, F.col("pairs")).otherwise(0)).alias("level_changes"))


def weekly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and model feature, the mean over requests and its distance from the training mean.

    Weeks start on Monday in UTC.  ``shift`` counts training standard
    deviations; it is NULL for a feature that did not vary in training.
    """
    model = load_model(spark, data_dir)
    day = F.floor(F.unix_micros("received_at") / MICROS_PER_DAY).cast("int")
    # Day 0, 1 January 1970, was a Thursday.
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))
    requests = _sound_requests(spark, data_dir, model).select(monday.alias("week_start"), "x")
    weekly = requests.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("requests"), *[F.avg(F.col("x")[j]).alias(f"m{j}") for j in range(len(model.features))])
    features = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.col(f"m{j}").alias("request_mean"),
                 ((F.col(f"m{j}") - mean) / std if std else F.lit(None).cast("double")).alias("shift"))
        for j, (name, mean, std) in enumerate(zip(model.features, model.means, model.stds))])
    return weekly.select("week_start", "requests", F.inline(features)).select(
        "week_start", "feature", "requests", "request_mean", "shift")
