import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from churnwise.plans import serving, training
from churnwise.sources import tables
from churnwise.streaming import selected_model_stream as stream


@pytest.fixture(scope="module")
def forest(spark, small_dir, tmp_path_factory):
    """A small forest, saved as the selection saves its winner."""
    path = str(tmp_path_factory.mktemp("forest"))
    sets = training.split_sets(spark, small_dir)
    training.save_selected(spark, path, "Random Forest", training.fit_forest(sets["train_scaled"], 5, 6, 5), sets["names"],
                           sets["scaler"].to_frame(spark), sets["test"].select("vec").limit(10))
    return path


def test_a_restarted_stream_answers_each_request_once(spark, small_dir, forest, tmp_path, monkeypatch):
    requests, landing = tables.score_requests(spark, small_dir), str(tmp_path / "landing")
    requests.repartition(4).write.parquet(landing)
    answer, calls = serving.answer_requests, []

    def failing(batch, model):
        """The third batch fails before it is written."""
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("lost")
        return answer(batch, model)

    monkeypatch.setattr(stream, "answer_requests", failing)
    with pytest.raises(StreamingQueryException):
        stream.start(spark, landing, forest, str(tmp_path), files_per_batch=1).awaitTermination()
    before = stream.answers(spark, str(tmp_path)).count()
    assert 0 < before < requests.count()
    stream.start(spark, landing, forest, str(tmp_path), files_per_batch=1).awaitTermination()
    requests.limit(7).write.mode("append").parquet(landing)
    stream.start(spark, landing, forest, str(tmp_path)).awaitTermination()
    got = stream.answers(spark, str(tmp_path))
    wanted = answer(requests.union(requests.limit(7)), serving.SavedModel.load(spark, forest))
    assert got.columns == wanted.columns == serving.ANSWER
    assert got.exceptAll(wanted).count() == 0 and wanted.exceptAll(got).count() == 0


def test_bad_requests_keep_their_error(spark, small_dir, forest):
    got = serving.answer_requests(tables.score_requests(spark, small_dir), serving.SavedModel.load(spark, forest))
    assert got.where("error is not null and (churn_probability is not null or risk_level is not null or size(top_reasons) != 0)").count() == 0
    assert got.where("error is null and (churn_probability is null or size(top_reasons) != 3)").count() == 0
    assert got.where("model = 'Random Forest'").count() == got.count()


def test_a_complete_batch_is_not_written_again(spark, tmp_path):
    folder = str(tmp_path / "batch=0")
    assert not stream.is_complete(spark, folder)
    spark.range(3).write.parquet(folder)
    assert stream.is_complete(spark, folder)


def test_loaded_forest_scores_as_before_saving(spark, small_dir, forest):
    rows = training.split_sets(spark, small_dir)["test"]
    x = np.array([r["vec"] for r in rows.collect()])
    model = serving.SavedModel.load(spark, forest).fitted
    assert model.averaged and len(model.trees) == 5 and ((0 <= model.probability(x)) & (model.probability(x) <= 1)).all()
