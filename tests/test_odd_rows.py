"""Features, scaling and scores over tables with nulls, repeated rows and repeated keys, recomputed row by row."""

import os
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from churnwise.functions.features import ADDON_COLUMNS
from churnwise.plans import features, scoring, training


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_feature_table_has_each_combination_of_rows(spark, odd):
    tables = []
    for name in ("subscribers", "accounts", "services", "churn_status"):
        rows = defaultdict(list)
        for r in spark.read.parquet(f"{odd}/{name}.parquet").collect():
            rows[r["customer_id"]].append(r.asDict())
        tables.append(rows)
    wanted = Counter()
    for key in tables[0]:
        for parts in product(*[t.get(key, []) for t in tables]) if key is not None else []:
            row = {k: v for part in parts for k, v in part.items()}
            wanted[key, row["tenure"], row["monthly_charges"], row["total_charges"] or 0.0,
                   float(sum(row[c] == "Yes" for c in ADDON_COLUMNS)), int(row["churn"] == "Yes")] += 1
    names = ("tenure", "monthly_charges", "total_charges", "total_services")
    got = Counter((r["customer_id"], *[r["features"][n] for n in names], r["churn_binary"])
                  for r in features.feature_table(spark, odd).collect())
    assert got == wanted


def test_scaler_matches_numpy(spark, odd):
    rows, names = training.feature_rows(spark, odd)
    values = np.array([r["values"] for r in rows.select("values").collect()], float)
    got = {r["feature"]: r for r in training.standard_scale(spark, odd).collect()}
    for name, column in zip(names, values.T):
        known = column[~np.isnan(column)]
        assert (got[name]["count"], got[name]["mean"], got[name]["scale"]) == pytest.approx(
            (len(known), known.mean(), known.std() or 1.0), rel=1e-9, abs=1e-12)


def test_scores_and_importance_match_numpy(spark, odd):
    model = scoring.load_model(spark, odd)
    rows = scoring.model_inputs(spark, odd, model).collect()
    z = (np.array([r["x"] for r in rows]) - model.means) / model.stds
    p = 1 / (1 + np.exp(-(model.intercept + z @ model.coefficients)))
    got = sorted((r["customer_id"], r["churn_probability"]) for r in scoring.score_customers(spark, odd).collect())
    wanted = sorted(zip([r["customer_id"] for r in rows], p))
    assert [g[0] for g in got] == [w[0] for w in wanted]
    assert np.allclose([g[1] for g in got], [w[1] for w in wanted], atol=5.1e-5)
    importance = np.abs((z - model.background) * model.coefficients).mean(axis=0)
    found = {r["feature"]: r["mean_abs_shapley"] for r in scoring.shapley_importance(spark, odd).collect()}
    assert np.allclose([found[f] for f in model.features], importance)
