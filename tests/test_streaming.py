import os

from pyspark.sql import functions as F

from churnwise.plans.scoring import load_model, score_requests_frame
from churnwise.streaming import scoring_stream


def test_stream_restart_neither_loses_nor_repeats(spark, data_dir, tmp_path):
    reqs = spark.read.parquet(os.path.join(data_dir, "score_requests.parquet"))
    src = tmp_path / "landing"
    parts = reqs.withColumn("_p", F.pmod(F.col("request_id"), F.lit(3)))
    model = load_model(spark, data_dir)
    out, ck = str(tmp_path / "answers"), str(tmp_path / "checkpoint")
    for i in range(3):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(str(src / f"batch{i}"))
        # each landing folder is a new set of files; the stream watches their parent via a glob
        q = scoring_stream.start(spark, str(src / "*"), model, out, ck, files_per_batch=1)
        q.awaitTermination()
    streamed = spark.read.parquet(out)
    batch = score_requests_frame(reqs, model)
    assert streamed.count() == reqs.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
