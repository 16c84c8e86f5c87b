"""Score requests continuously as files of requests land in a folder.

The job is stateless: each request is answered by the same projection the
batch job uses (``plans.scoring.score_requests_frame``) with the model state
read once when the query starts and inlined as literals, so there is no
aggregation, window or watermark and late or repeated deliveries are simply
answered.  Output goes to a Parquet folder through the file sink, whose
metadata log and the checkpoint make every micro-batch exactly-once:
stopping and restarting the job at any point neither loses nor repeats
answers.  Bad requests are answered with an error instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnwise.operators.linear_model import LinearModel
from churnwise.plans.scoring import load_model, score_requests_frame
from churnwise.session import job_dir
from churnwise.sources.schemas import SCORE_REQUESTS


def request_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Requests as a stream of new files in ``source_dir`` (oldest first)."""
    reader = spark.readStream.schema(SCORE_REQUESTS).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir)


def start(spark: SparkSession, source_dir: str, model: LinearModel, out_dir: str,
          checkpoint_dir: str, file_glob: str | None = None, files_per_batch: int | None = None,
          available_now: bool = True) -> StreamingQuery:
    """Start the scoring stream; answers are appended to ``out_dir``.

    With ``available_now`` the query processes what has landed and stops
    (a scheduled incremental run); otherwise it runs until stopped.
    """
    answers = score_requests_frame(request_stream(spark, source_dir, file_glob, files_per_batch),
                                   model)
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="10 seconds")
    return writer.start(out_dir)


def score_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the stored requests until caught up; return all answers."""
    base = out_dir or job_dir(spark, "score_stream")
    # A pattern matches the table both as a single file and as a folder of part files.
    query = start(spark, f"{data_dir.rstrip('/')}/score_requests.parque[t]", load_model(spark, data_dir),
                  f"{base}/answers", f"{base}/checkpoint")
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(f"{base}/answers")
