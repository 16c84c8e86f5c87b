import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.plans import evaluation, scoring


def _parse_expected(payload):
    """Reference semantics of request parsing, written out in plain Python."""
    dbl = ["tenure", "monthly_charges", "total_charges"]
    ints = ["contract_ordinal", "senior_citizen", "partner", "dependents", "phone_service",
            "paperless_billing"]
    import re
    if payload is None:
        return None
    try:
        obj = json.loads(payload)
    except Exception:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for f in dbl + ints:
        v = obj.get(f)
        if v is None:
            out[f] = 0
        elif isinstance(v, bool):
            out[f] = int(v)
        elif isinstance(v, (int, float)):
            out[f] = float(v) if f in dbl else int(v)
        elif isinstance(v, str):
            t = v.strip()
            if f in dbl and re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
                out[f] = float(t)
                if not math.isfinite(out[f]):
                    return None
            elif f in ints and re.fullmatch(r"[+-]?[0-9]+", t):
                out[f] = int(t)
            else:
                return None
        else:
            return None
    return out


def test_parse_requests_match_plain_python(spark, data_dir):
    got = scoring.parse_requests(spark, data_dir).join(
        spark.read.parquet(os.path.join(data_dir, "score_requests.parquet")).select("request_id", "payload"),
        "request_id").collect()
    bad = 0
    for r in got:
        exp = _parse_expected(r["payload"])
        if exp is None:
            assert r["error"] is not None, r["payload"]
            assert r["tenure"] is None
            bad += 1
        else:
            assert r["error"] is None, (r["payload"], r["error"])
            for k, v in exp.items():
                assert r[k] == pytest.approx(v), (k, r["payload"])
    assert bad > 0


def test_serving_edge_cases(spark):
    from churnwise.functions.requests import parse_frame, serving_feature_frame
    names = ["tenure", "total_services", "combined_risk_flag", "payment_risk_flag",
             "avg_monthly_spend_ratio", "tech_support_Yes", "tenure_group_13-24", "tenure_group_49+"]
    reqs = [
        (1, "{}"),
        (2, '{"tech_support": "yes"}'),
        (3, '{"tenure": 12, "monthly_charges": 70, "total_charges": 840, "tech_support": "Yes",'
            ' "payment_method": "Electronic check"}'),
        (4, '{"tenure": -5}'), (5, '{"tenure": 12.5}'), (6, '{"tenure": 1001}'),
        (7, '{"tenure": "twelve"}'), (8, '{"tenure": 5'), (9, None),
    ]
    df = spark.createDataFrame(reqs, "request_id long, payload string")
    out = {r["request_id"]: r for r in serving_feature_frame(parse_frame(df), names).collect()}
    assert out[1]["features"] == [0.0, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert out[2]["features"][1] == 1.0 and out[2]["features"][5] == 0.0
    assert out[3]["features"][1:5] == [1.0, 0.0, 1.0, 70.0]
    assert out[4]["features"][6:] == [0.0, 0.0]
    assert out[5]["features"][6:] == [1.0, 0.0]
    assert out[6]["features"][6:] == [0.0, 1.0]
    for i in (7, 8, 9):
        assert out[i]["error"] is not None and out[i]["features"] is None


def test_risk_level_edges(spark):
    from churnwise.operators.metrics import risk_level
    df = spark.createDataFrame([(0.3299,), (0.33,), (0.65996,), (0.66,), (None,)], "p double")
    assert [r[0] for r in df.select(risk_level(F.col("p"))).collect()] == \
        ["Low", "Medium", "Medium", "High", None]


def test_reasons_wording_and_ties(spark):
    from churnwise.operators.linear_model import top_reasons
    df = spark.createDataFrame([([0.2, -0.2, 0.0, 0.0],)], "a array<double>")
    names = ["a_x", "b", "c", "d"]
    off = df.select(top_reasons(F.col("a"), names, wording="offline")).collect()[0][0]
    assert off == ["a_x increases churn risk", "b decreases churn risk", "c decreases churn risk"]
    srv = df.select(top_reasons(F.col("a"), names)).collect()[0][0]
    assert srv[0] == "a x increases risk"


def test_shapley_additivity(spark, data_dir):
    model = scoring.load_model(spark, data_dir)
    shap = {r["customer_id"]: r["shapley_values"] for r in scoring.linear_shapley(spark, data_dir).limit(200).collect()}
    x = {r["customer_id"]: r["x"] for r in scoring.model_inputs(spark, data_dir, model).collect()}
    for cid, a in shap.items():
        z = (np.array(x[cid]) - np.array(model.means)) / np.array(model.stds)
        logit = model.intercept + float(np.dot(model.coefficients, z))
        assert model.base_value() + sum(a) == pytest.approx(logit, abs=1e-9)


def test_binary_metrics_golden(spark):
    from churnwise.operators.metrics import binary_metrics
    df = spark.createDataFrame([("m", 745, 290, 77, 297)], "model string, tn long, fp long, fn long, tp long")
    assert binary_metrics(df).collect()[0]["f1"] == pytest.approx(0.6181061394380853, abs=1e-15)


def test_roc_area_law(spark, data_dir):
    auc = {r["model"]: r["roc_auc"] for r in evaluation.roc_auc(spark, data_dir).collect()}
    pts = {}
    for r in evaluation.roc_curve(spark, data_dir).collect():
        pts.setdefault(r["model"], []).append((r["fpr"], r["tpr"]))
    for m, p in pts.items():
        p = [(0.0, 0.0)] + sorted(p)
        area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(p, p[1:]))
        assert area == pytest.approx(auc[m], abs=1e-9)


def test_model_roundtrip_scores_equal(spark, data_dir, tmp_path):
    a = scoring.score_customers(spark, data_dir).select("customer_id", "churn_probability", "risk_level")
    b = scoring.model_roundtrip(spark, data_dir, str(tmp_path / "model"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_json_request_folder_scores_like_the_table(spark, data_dir, tmp_path):
    reqs = spark.read.parquet(os.path.join(data_dir, "score_requests.parquet"))
    reqs.write.json(str(tmp_path / "requests"))
    model = scoring.load_model(spark, data_dir)
    got = scoring.score_request_folder(spark, str(tmp_path / "requests"), model, str(tmp_path / "answers"))
    want = scoring.score_requests_frame(reqs, model)
    assert got.count() == reqs.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
