"""Jobs over a few rows made up for these tests, with answers worked out by hand."""

import datetime as dt

import pytest

from churnwise.functions.requests import parse_payload
from churnwise.plans import evaluation, features, loading, reports, scoring
from churnwise.sources.schemas import TABLES
from churnwise.sources.store import current_tables, load_tables
from churnwise.streaming import scoring_stream

NO_ADDONS = ("No",) * 6


def store(spark, folder, name, rows):
    fields = TABLES[name].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], TABLES[name]).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def add_ons(spark, tmp_path):
    """Customers a to d with 0, 2, 2 and 6 add-ons; b and d churned."""
    addons = ["online_security", "online_backup", "device_protection", "tech_support", "streaming_tv", "streaming_movies"]
    held = {"a": NO_ADDONS, "b": ("Yes", "No", "yes", "Yes", "No", "No internet service"),
            "c": ("No", "Yes", "No", "No", "Yes", None), "d": ("Yes",) * 6}
    store(spark, tmp_path, "services", [{"customer_id": c, **dict(zip(addons, v))} for c, v in held.items()])
    store(spark, tmp_path, "churn_status", [{"customer_id": c, "churn": "Yes" if c in "bd" else "No"} for c in held])
    return str(tmp_path)


def test_add_ons_are_counted_by_exact_yes(spark, add_ons):
    assert {r["customer_id"]: r["total_services"] for r in features.total_services(spark, add_ons).collect()} == {
        "a": 0, "b": 2, "c": 2, "d": 6}


def test_churn_by_number_of_add_ons(spark, add_ons):
    rows = [tuple(r) for r in reports.churn_by_addon_count(spark, add_ons).collect()]
    assert [(r[0], r[1], float(r[2])) for r in rows] == [(0, 1, 0.0), (2, 2, 50.0), (6, 1, 100.0)]


def extract(spark, rows):
    fields = [f.name for f in TABLES["subscriber_extract"]]
    schema = "customerID string, tenure int, MonthlyCharges double"
    base = spark.createDataFrame(rows, schema)
    from pyspark.sql import functions as F
    kinds = {f.name: f.dataType for f in TABLES["subscriber_extract"]} | {"TotalCharges": "double"}
    return base.select(*[F.col(c) if c in base.columns else F.lit(None).cast(kinds[c]).alias(c) for c in fields])


def test_load_refuses_doubtful_rows_and_keeps_them(spark, tmp_path):
    rows = [("a", 1, 5.0), ("b", 2, 6.0), ("b", 2, 6.0), ("b", 2, 6.0), ("c", 3, 7.0), ("c", 4, 7.0), (None, 5, 8.0)]
    target = str(tmp_path)
    for _ in range(2):
        written = {r["table_name"]: r["rows_written"] for r in load_tables(spark, extract(spark, rows), target).collect()}
        assert written == {"subscribers": 2, "accounts": 2, "services": 2, "churn_status": 2, "refused_rows": 5}
    folder = current_tables(spark, target)
    assert {r["customer_id"] for r in spark.read.parquet(f"{folder}/subscribers.parquet").collect()} == {"a", "b"}
    refused = spark.read.parquet(f"{folder}/refused_rows.parquet").groupBy("reason").count().collect()
    assert sorted(r["count"] for r in refused) == [1, 2, 2]


def test_a_failed_load_leaves_the_earlier_tables(spark, tmp_path):
    target = str(tmp_path)
    load_tables(spark, extract(spark, [("a", 1, 5.0)]), target)
    before = current_tables(spark, target)
    with pytest.raises(Exception):
        load_tables(spark, extract(spark, [("b", 1, 5.0)]).selectExpr("*", "raise_error('lost') lost"), target)
    assert current_tables(spark, target) == before


def test_load_accounts_for_every_row_of_the_extract(spark, data_dir):
    written = {r["table_name"]: r["rows_written"] for r in loading.load_subscriber_tables(spark, data_dir).collect()}
    assert written["subscribers"] + written["refused_rows"] == loading.ingest_csv(spark, data_dir).count()
    with pytest.raises(FileNotFoundError, match="extract not found"):
        loading.load_subscriber_tables(spark, f"{data_dir}/absent")


def test_a_repeated_key_is_valid_json(spark):
    row = spark.createDataFrame([('{"tenure": 5, "tenure": 7}',), ("{",)], "p string")
    from pyspark.sql import functions as F
    got = row.select(F.try_variant_get(parse_payload(F.col("p")), "$.tenure", "int").alias("t")).collect()
    assert [r["t"] for r in got] == [7, None]


def test_the_stream_reads_a_table_of_part_files(spark, small_dir, tmp_path):
    for name, parts in (("score_requests", 3), ("model_weights", 1)):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(parts).write.parquet(f"{tmp_path}/{name}.parquet")
    assert (scoring_stream.score_stream(spark, str(tmp_path)).count()
            == spark.read.parquet(f"{small_dir}/score_requests.parquet").count())


def test_late_requests_count_once(spark, tmp_path):
    noon = dt.datetime(2026, 3, 2, 12)
    def delivery(i, sent, hours):
        return {"request_id": i, "channel": "web_form", "sent_at": sent, "received_at": noon + dt.timedelta(hours=hours)}
    store(spark, tmp_path, "score_requests", [delivery(1, noon, 2)] * 3 + [delivery(2, noon, 1), delivery(3, None, 5)])
    assert [tuple(r) for r in scoring.stream_lateness_report(spark, str(tmp_path)).collect()] == [("web_form", 3, 1, 2)]


def test_calibration_by_risk_level(spark, tmp_path):
    rows = [("a", 1, 0.9), ("b", 0, 0.8), ("c", 0, 0.1), ("d", 0, None)]
    store(spark, tmp_path, "holdout_predictions",
          [{"customer_id": c, "model": "m", "churn_binary": y, "churn_probability": p} for c, y, p in rows])
    got = {r["risk_level"]: (r["customers"], r["mean_probability_pct"], r["churn_rate_pct"])
           for r in evaluation.risk_level_calibration(spark, str(tmp_path)).collect()}
    assert got == {"High": (2, pytest.approx(85.0), 50.0), "Low": (1, pytest.approx(10.0), 0.0)}
