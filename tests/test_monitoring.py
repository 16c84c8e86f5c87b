import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from churnwise.operators.changes import table_changes
from churnwise.operators.metrics import roc_auc
from churnwise.plans import loading, monitoring, scoring
from churnwise.streaming import customer_risk


def test_table_changes_by_hand(spark):
    schema = "id string, a int, b string"
    old = spark.createDataFrame([("same", 1, None), ("same", 1, None), ("moved", 1, "x"), ("gone", 1, "x"),
                                 ("torn", 1, "x"), ("torn", 2, "x"), (None, 1, "x")], schema)
    new = spark.createDataFrame([("same", 1, None), ("moved", None, "X"), ("fresh", 1, "x"), ("torn", 1, "x")], schema)

    def by_id(a, b):
        return {r["id"]: (r["change"], r["changed_columns"]) for r in table_changes(a, b, "id", ["a", "b"]).collect()}

    assert by_id(old, new) == {"same": ("unchanged", []), "moved": ("changed", ["a", "b"]), "gone": ("missing", []),
                               "fresh": ("new", []), "torn": ("ambiguous", [])}
    assert by_id(new, old) == {"same": ("unchanged", []), "moved": ("changed", ["a", "b"]), "gone": ("new", []),
                               "fresh": ("missing", []), "torn": ("ambiguous", [])}


def test_extract_changes_lists_every_customer_once(spark, small_dir):
    changes = loading.extract_changes(spark, small_dir)
    ids = loading.customer_wide(spark, small_dir).select("customer_id").union(loading.ingest_csv(spark, small_dir).select("customerID"))
    assert changes.count() == ids.distinct().count() == changes.select("customer_id").distinct().count()


def test_worklist_has_each_remaining_customer_once(spark, small_dir):
    rows = scoring.retention_worklist(spark, small_dir).collect()
    wide = loading.customer_wide(spark, small_dir)
    remaining = {r[0] for r in wide.where("coalesce(churn, '') != 'Yes'").select("customer_id").collect()}
    assert len(rows) == len(remaining) and {r["customer_id"] for r in rows} == remaining
    losses = [r["expected_monthly_loss"] for r in rows]
    assert losses == sorted(losses, reverse=True)
    charges = {}
    for r in wide.select("customer_id", "monthly_charges").collect():
        charges.setdefault(r[0], []).append(r[1] or 0.0)
    assert all(any(abs(r["expected_monthly_loss"] - r["churn_probability"] * c) <= 5.1e-5 * abs(c) + 1e-9
                   for c in charges[r["customer_id"]]) for r in rows)


def test_skew_equals_all_pairs_one_by_one(spark, small_dir):
    model = scoring.load_model(spark, small_dir)
    p = scoring.model_probability(model)
    stored = {}
    for r in scoring.model_inputs(spark, small_dir, model).select("customer_id", p.alias("p")).collect():
        stored.setdefault(r["customer_id"], []).append(r["p"])
    channels = {r["request_id"]: r["channel"] for r in
                spark.read.parquet(f"{small_dir}/score_requests.parquet").select("request_id", "channel").collect()}
    asked = {r["request_id"]: r for r in scoring.align_features(spark, small_dir).where("error is null")
             .select("request_id", F.col("features").alias("x")).select("request_id", p.alias("p")).collect()}
    owner = {r["request_id"]: r["customer_id"] for r in
             spark.read.parquet(f"{small_dir}/score_requests.parquet").select("request_id", "customer_id").collect()}
    pairs = {}
    for request, r in asked.items():
        for s in stored.get(owner[request], []):
            pairs.setdefault(channels[request], []).append((r["p"], s))
    got = {r["channel"]: r for r in monitoring.serving_skew(spark, small_dir).collect()}
    assert set(got) == set(pairs)
    for channel, of in pairs.items():
        assert got[channel]["pairs"] == len(of)
        assert abs(got[channel]["mean_absolute_gap"] - sum(abs(a - b) for a, b in of) / len(of)) < 1e-9


def test_drift_weeks_start_on_monday_in_any_time_zone(spark, small_dir):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = sorted(monitoring.weekly_feature_drift(spark, small_dir).collect())
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        again = sorted(monitoring.weekly_feature_drift(spark, small_dir).select("week_start", "feature", "requests").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r)[:3] for r in rows] == [tuple(r) for r in again]
    assert all(r["week_start"].weekday() == 0 for r in rows)
    weeks = {}
    for r in rows:
        weeks.setdefault(r["week_start"], []).append(r["requests"])
    assert all(len(n) == 36 and len(set(n)) == 1 for n in weeks.values())


def test_current_risk_follows_request_time_across_restarts(spark, small_dir, tmp_path):
    day = dt.datetime(2026, 3, 2)
    # Made-up requests; the second one arrives late and the third lacks its sending time.
    old, late, unsent = (Row(request_id=i, customer_id=c, channel="crm_batch", sent_at=s, received_at=r, payload=p) for i, c, s, r, p in [
        (1, "a", day + dt.timedelta(days=2), day + dt.timedelta(days=2), '{"tenure": 5}'),
        (2, "a", day, day + dt.timedelta(days=3), '{"tenure": 50}'),
        (3, "b", None, day, "{}")])
    bad = Row(request_id=4, customer_id="a", channel="crm_batch", sent_at=day + dt.timedelta(days=9),
              received_at=day + dt.timedelta(days=9), payload="{")
    schema = "request_id long, customer_id string, channel string, sent_at timestamp, received_at timestamp, payload string"
    model = scoring.load_model(spark, small_dir)
    for name, rows in [("one", [old]), ("two", [late, unsent, bad, old])]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "landing" / name))
        current = customer_risk.refresh(spark, str(tmp_path / "landing" / "*"), model, str(tmp_path / "risk"))
    assert {r["customer_id"]: (r["request_id"], r["requested_at"]) for r in current.collect()} == {
        "a": (1, day + dt.timedelta(days=2)), "b": (3, day)}


def test_area_is_exact_when_scores_crowd_near_zero(spark):
    rows = [("m", i % 3 % 2, (i + 1) * 1e-6) for i in range(300)]
    pos, neg = [s for _, y, s in rows if y], [s for _, y, s in rows if not y]
    wanted = sum(a > b for a in pos for b in neg) / len(pos) / len(neg)
    got = roc_auc(spark.createDataFrame(rows, "model string, churn_binary int, churn_probability double")).first()["roc_auc"]
    assert abs(got - wanted) < 1e-12
