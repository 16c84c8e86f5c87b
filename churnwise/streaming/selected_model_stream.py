"""Answer requests as they arrive with whichever model won the selection.

The model is loaded once, when the stream starts.  Every micro-batch is answered
by the code that answers requests in batch jobs, and goes to a folder named for
its number.  Spark repeats the last batch after a restart if it was not recorded
as done; a folder that is complete is then left as it is, and any other is written
again.  So each request is answered once, whatever kind of model it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnwise.plans.serving import SavedModel, answer_requests
from churnwise.plans.training import select_model
from churnwise.session import is_complete, job_dir, spread
from churnwise.streaming.scoring_stream import request_stream


def start(spark: SparkSession, source_dir: str, model_dir: str, out_dir: str, files_per_batch: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start answering the requests in ``source_dir`` with the model saved in ``model_dir``.

    ``out_dir`` holds the answers and the progress of the stream, which belong
    together.  With ``available_now`` the stream ends when it has caught up.
    """
    model = SavedModel.load(spark, model_dir)

    def answer(requests: DataFrame, number: int) -> None:
        folder = f"{out_dir}/answers/batch={number}"
        if not is_complete(spark, folder):
            answer_requests(spread(requests), model).write.mode("overwrite").parquet(folder)

    writer = request_stream(spark, source_dir, files_per_batch=files_per_batch).writeStream.foreachBatch(answer)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.option("checkpointLocation", f"{out_dir}/progress").start()


def answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """All answers so far."""
    return spark.read.parquet(f"{out_dir}/answers").drop("batch")


def stream_selected_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Select and save the best model, then answer the stored requests with it as a stream."""
    out = out_dir or job_dir(spark, "selected_model_stream")
    select_model(spark, data_dir, f"{out}/model")
    # A pattern matches the table both as a single file and as a folder of part files.
    start(spark, f"{data_dir.rstrip('/')}/score_requests.parque[t]", f"{out}/model", out).awaitTermination()
    return answers(spark, out)
