import json
import os

from churnwise.plans import reports, training


def test_business_report_saves_every_answer(spark, data_dir, tmp_path):
    out = reports.business_report(spark, data_dir, str(tmp_path / "report")).collect()
    assert [r["question"] for r in out] == list(reports.BUSINESS_QUESTIONS)
    for r in out:
        direct = reports.BUSINESS_QUESTIONS[r["question"]](spark, data_dir).count()
        assert r["rows"] == direct
        assert len(json.loads(r["answer"])) == direct
        assert os.path.isdir(tmp_path / "report" / r["question"])


def test_prepared_sets_are_written_and_balanced(spark, data_dir, tmp_path):
    out = {r["table_name"]: r["rows"] for r in
           training.prepare_training_sets(spark, data_dir, str(tmp_path / "prep")).collect()}
    balance = {(r["stage"], r["churn_binary"]): r["rows"] for r in training.class_balance(spark, data_dir).collect()}
    assert out["train_balanced"] == 2 * balance[("after_oversampling", 0)]
    assert out["scaler"] == 36
    n_train = sum(v for (stage, _), v in balance.items() if stage == "before_oversampling")
    assert out["test_scaled"] == out["test_unscaled"]
    n = n_train + out["test_scaled"]
    assert out["test_scaled"] == -(-n // 5)


def test_roundtrip_rereads_and_overwrites(spark, data_dir, tmp_path):
    first = training.dataset_roundtrip(spark, data_dir, str(tmp_path / "rt")).count()
    again = training.dataset_roundtrip(spark, data_dir, str(tmp_path / "rt"))
    assert again.count() == first
    from churnwise.plans.features import feature_table
    direct = feature_table(spark, data_dir, str(tmp_path / "ft"))
    assert direct.schema == again.schema
    from pyspark.sql import functions as F

    def flat(df):
        return df.select("customer_id", F.array_sort(F.map_entries("features")).alias("f"), "churn_binary")
    assert flat(again).exceptAll(flat(direct)).count() == 0
    assert flat(direct).exceptAll(flat(again)).count() == 0
