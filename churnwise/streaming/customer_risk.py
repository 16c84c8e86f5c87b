"""Keep each customer's current churn risk up to date from arriving requests.

The stream appends the answer to every request to a log; its checkpoint and the file sink's own log make each answer appear once,
whatever restarts.  The current table is the newest answer of each customer in
that log, by the time of the request and not of its arrival, so late and
repeated deliveries need no watermark and lose nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.operators.linear_model import LinearModel
from churnwise.plans.scoring import load_model, score_requests_frame
from churnwise.session import job_dir
from churnwise.streaming.scoring_stream import request_stream

ANSWER = ["requested_at", "request_id", "churn_probability", "risk_level"]


def customer_answers(requests: DataFrame, model: LinearModel) -> DataFrame:
    """Answers to requests, with the time each was made."""
    answers = score_requests_frame(requests, model, keep=("request_id", "customer_id", "sent_at", "received_at"))
    return answers.withColumn("requested_at", F.coalesce("sent_at", "received_at")).select("customer_id", *ANSWER, "error")


def newest_answers(answers: DataFrame) -> DataFrame:
    """One row per customer: the answer to the latest sound request, on a tie the one with the larger id."""
    return (answers.where("error is null and customer_id is not null").groupBy("customer_id").agg(F.max(F.struct(*ANSWER)).alias("newest"))
            .select("customer_id", "newest.request_id", "newest.requested_at", "newest.churn_probability", "newest.risk_level"))


def start(spark: SparkSession, source_dir: str, model: LinearModel, log_dir: str, checkpoint_dir: str,
          files_per_batch: int | None = None) -> StreamingQuery:
    """Append the answers to all requests that have landed since the last run, then stop."""
    answers = customer_answers(request_stream(spark, source_dir, files_per_batch=files_per_batch), model)
    return (answers.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start(log_dir))


def refresh(spark: SparkSession, source_dir: str, model: LinearModel, out_dir: str,
            files_per_batch: int | None = None) -> DataFrame:
    """Take in what has landed in ``source_dir`` and rewrite the current table; to be run on a schedule."""
    query = start(spark, source_dir, model, f"{out_dir}/answers", f"{out_dir}/checkpoint", files_per_batch)
    query.awaitTermination()
    newest_answers(spark.read.parquet(f"{out_dir}/answers")).write.mode("overwrite").parquet(f"{out_dir}/current")
    return spark.read.parquet(f"{out_dir}/current")


def current_customer_risk(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every customer's current risk after all stored requests have streamed through."""
    # A pattern matches the table both as a single file and as a folder of part files.
    return refresh(spark, f"{data_dir.rstrip('/')}/score_requests.parque[t]", load_model(spark, data_dir),
                   out_dir or job_dir(spark, "customer_risk"))
