"""Serving rules and training rules agree on complete, canonical customers."""

import numpy as np
from pyspark.sql import functions as F

from churnwise.functions.requests import parse_frame, serving_feature_frame
from churnwise.operators import wide as wide_ops
from churnwise.plans import scoring

CANON = {
    "gender": ["Female", "Male"], "partner": ["Yes", "No"], "dependents": ["Yes", "No"],
    "phone_service": ["Yes", "No"], "paperless_billing": ["Yes", "No"],
    "multiple_lines": ["Yes", "No", "No phone service"],
    "internet_service": ["DSL", "Fiber optic", "No"],
    "contract": ["Month-to-month", "One year", "Two year"],
    "payment_method": ["Electronic check", "Mailed check", "Bank transfer (automatic)",
                       "Credit card (automatic)"],
    **{c: ["Yes", "No", "No internet service"] for c in
       ["online_security", "online_backup", "device_protection", "tech_support", "streaming_tv",
        "streaming_movies"]},
}


def test_request_features_equal_feature_table(spark, data_dir):
    model = scoring.load_model(spark, data_dir)
    wide = wide_ops.from_tables(spark, data_dir, weighted=False)
    clean = wide.where(F.col("tenure").between(1, 72) & F.col("monthly_charges").isNotNull()
                       & F.col("total_charges").isNotNull() & F.col("senior_citizen").isNotNull())
    for c, allowed in CANON.items():
        clean = clean.where(F.col(c).isin(*allowed))
    keys = clean.groupBy("customer_id").count().where("count = 1").select("customer_id")
    clean = clean.join(keys, "customer_id")
    def flag(c):
        return F.when(F.col(c) == "Yes", 1).otherwise(0)
    payload = F.to_json(F.struct(
        F.col("tenure"), F.col("monthly_charges"), F.col("total_charges"),
        F.when(F.col("contract") == "Month-to-month", 0).when(F.col("contract") == "One year", 1)
        .otherwise(2).alias("contract_ordinal"),
        F.col("senior_citizen"), flag("partner").alias("partner"),
        flag("dependents").alias("dependents"), flag("phone_service").alias("phone_service"),
        flag("paperless_billing").alias("paperless_billing"),
        *[F.col(c) for c in ["gender", "multiple_lines", "internet_service", "payment_method",
                             "online_security", "online_backup", "device_protection",
                             "tech_support", "streaming_tv", "streaming_movies"]]))
    requests = clean.select("customer_id", F.lit(1).cast("long").alias("request_id"),
                            payload.alias("payload"))
    served = serving_feature_frame(parse_frame(requests), list(model.features)) \
        .select("customer_id", "features", "error")
    trained = scoring.model_inputs(spark, data_dir, model)
    got = served.join(trained, "customer_id").collect()
    assert len(got) > 100
    for r in got:
        assert r["error"] is None
        assert np.allclose(r["features"], r["x"], atol=1e-12), r["customer_id"]
