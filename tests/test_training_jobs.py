import numpy as np
import pytest

from churnwise.plans import training


def test_class_balance_agrees_with_split(spark, data_dir):
    split = training.stratified_split(spark, data_dir)
    train = {r["churn_binary"]: r["count"] for r in
             split.where("split = 'train'").groupBy("churn_binary").count().collect()}
    bal = {(r["stage"], r["churn_binary"]): r for r in training.class_balance(spark, data_dir).collect()}
    n_train = sum(train.values())
    for c, n in train.items():
        assert bal[("before_oversampling", c)]["rows"] == n
        assert bal[("before_oversampling", c)]["share"] == pytest.approx(round(n / n_train, 3))
        assert bal[("after_oversampling", c)]["rows"] == max(train.values())
    total = split.count()
    assert split.where("split = 'test'").count() == -(-total // 5)


def test_standard_scale_matches_numpy(spark, data_dir):
    rows, names = training.feature_rows(spark, data_dir)
    vals = np.array([[np.nan if v is None else v for v in r["values"]] for r in rows.collect()])
    got = {r["feature"]: r for r in training.standard_scale(spark, data_dir).collect()}
    for j, n in enumerate(names):
        col = vals[:, j][~np.isnan(vals[:, j])]
        sd = col.std()
        assert got[n]["count"] == len(col)
        assert got[n]["mean"] == pytest.approx(col.mean(), rel=1e-9, abs=1e-12)
        assert got[n]["scale"] == pytest.approx(sd if sd > 0 else 1.0, rel=1e-9, abs=1e-12)


def test_trained_models_score_the_same_rows(spark, small_dir, tmp_path):
    rows = training.evaluate_trained_models(spark, small_dir, str(tmp_path / "trained")).collect()
    by_model = {}
    for r in rows:
        assert 0 <= r["churn_probability"] <= 1
        by_model.setdefault(r["model"], []).append((r["customer_id"], r["churn_binary"]))
    assert set(by_model) == {"Logistic Regression", "Random Forest", "KNN", "Gradient Boosting"}
    assert len({tuple(sorted(of)) for of in by_model.values()}) == 1
    counts = spark.read.parquet(str(tmp_path / "trained" / "confusion_matrix")).collect()
    assert all(r["tn"] + r["fp"] + r["fn"] + r["tp"] == len(by_model[r["model"]]) for r in counts)
    assert spark.read.parquet(str(tmp_path / "trained" / "roc_curve")).select("model").distinct().count() == 4
