from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnwise.operators import wide
from churnwise.plans import features
from churnwise.sources.schemas import TABLES


def tables(spark, copies):
    """Three customers made up for the test; the label of the first is stored many times."""
    ids = spark.createDataFrame([("a",), ("b",), ("c",)], "customer_id string")
    subscribers, accounts, services = ({"gender": "x", "senior_citizen": 0, "partner": "No", "dependents": "No", "tenure": 1},
                                       dict.fromkeys(["contract", "paperless_billing", "payment_method", "monthly_charges", "total_charges"], 1),
                                       dict.fromkeys(["phone_service", "multiple_lines", "internet_service", "online_security", "online_backup",
                                                      "device_protection", "tech_support", "streaming_tv", "streaming_movies"], "No"))
    dims = [ids.select("*", *[F.lit(v).alias(k) for k, v in t.items()]) for t in (subscribers, accounts, services)]
    labels = (spark.range(copies).selectExpr("'a' customer_id", "'Yes' churn")
              .union(spark.createDataFrame([("b", "No"), ("b", None), ("c", "No"), (None, "No")], "customer_id string, churn string")))
    return *dims, labels


def test_copies_of_a_label_are_spread_over_tasks(spark):
    rows = wide.wide_view(*tables(spark, 1_000_000)).withColumn("task", F.spark_partition_id())
    counts = {(r["customer_id"], r["churn"]): r["count"] for r in rows.groupBy("customer_id", "churn").count().collect()}
    assert counts == {("a", "Yes"): 1_000_000, ("b", "No"): 1, ("b", None): 1, ("c", "No"): 1}
    tasks = Counter({r["task"]: r["count"] for r in rows.where("customer_id = 'a'").groupBy("task").count().collect()})
    assert len(tasks) > 4 and max(tasks.values()) < 400_000


@pytest.mark.parametrize("job, rows", [(features.combined_risk_flag, 3), (features.spend_ratio, 3)])
def test_stored_tables_are_joined_by_sorting(spark, tmp_path, job, rows):
    for name, table in zip(("subscribers", "accounts", "services", "churn_status"), tables(spark, 10)):
        table.select(*[F.col(c.name).cast(c.dataType) for c in TABLES[name]]).write.parquet(f"{tmp_path}/{name}.parquet")
    found = job(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert found.count() == rows
