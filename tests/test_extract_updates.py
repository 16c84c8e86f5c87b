import pytest
from pyspark.sql import functions as F

from churnwise.plans import loading
from churnwise.sources.cleaning import CATEGORIES, clean_categories
from churnwise.sources.extract import repair_extract
from churnwise.sources.schemas import EXTRACT
from churnwise.sources.store import STORED_TABLES, current_tables, merge_tables


def extract_rows(spark, rows):
    """Extract rows made up for the test; columns that a row leaves out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in EXTRACT.names) for r in rows], EXTRACT)


def test_spellings_are_cleaned_and_unknown_values_listed(spark):
    rows = extract_rows(spark, [
        {"customerID": " A ", "gender": " feMALE\n", "Contract": "TWO YEAR", "PaymentMethod": "\tmailed check ", "Churn": "yes"},
        {"customerID": "b", "gender": "", "MultipleLines": "no phone service", "Partner": "No phone service", "Churn": "Yes!"},
        # A Kelvin sign looks like a K, and a hard space like a space.
        {"customerID": "c", "PaymentMethod": "Mailed checK", "InternetService": " DSL", "TechSupport": "NO INTERNET SERVICE"}])
    cleaned = clean_categories(rows)
    got = {r["customerID"]: r for r in cleaned.collect()}
    assert [got[" A "][c] for c in ("gender", "Contract", "PaymentMethod", "Churn")] == ["Female", "Two year", "Mailed check", "Yes"]
    assert got[" A "]["unknown_columns"] == []
    assert got["b"]["unknown_columns"] == ["gender", "Partner", "Churn"]
    assert got["b"]["MultipleLines"] == "No phone service" and got["b"]["gender"] is None
    assert got["c"]["unknown_columns"] == ["InternetService", "PaymentMethod"] and got["c"]["TechSupport"] == "No internet service"
    again = clean_categories(cleaned.drop("unknown_columns"))
    assert again.where(F.size("unknown_columns") > 0).count() == 0
    assert again.drop("unknown_columns").exceptAll(cleaned.drop("unknown_columns")).count() == 0


def test_cleaning_keeps_every_row_and_sets_unknown_ones_apart(spark, data_dir, tmp_path):
    cleaned = loading.clean_extract(spark, data_dir, str(tmp_path / "out"))
    raw = spark.read.parquet(f"{data_dir}/subscriber_extract.parquet")
    others = [c for c in EXTRACT.names if c not in CATEGORIES]
    assert cleaned.select(others).exceptAll(repair_extract(raw).select(others)).count() == 0
    assert cleaned.count() == raw.count()
    apart = spark.read.parquet(str(tmp_path / "out" / "unknown_values"))
    assert apart.count() == cleaned.where(F.size("unknown_columns") > 0).count()
    assert apart.drop("unknown_columns").exceptAll(raw).count() == 0


def stored(spark, folder):
    return {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in STORED_TABLES}


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_replaces_known_customers_and_keeps_the_others(spark, tmp_path):
    target = str(tmp_path / "store")
    old = {
        "subscribers": spark.createDataFrame([("a", "Male", 0, "No", "No", 5), ("old", "Male", 0, "No", "No", 5), (None, "Male", 0, "No", "No", 1)],
                                             "customer_id string, gender string, senior_citizen int, partner string, dependents string, tenure int"),
        "accounts": spark.createDataFrame([("a", "x", "x", "x", 1.0, 2.0), ("a", "y", "y", "y", 1.0, 2.0), ("orphan", "x", "x", "x", 1.0, 2.0)],
                                          "customer_id string, contract string, paperless_billing string, payment_method string, monthly_charges double, total_charges double"),
        "services": spark.createDataFrame([("A", *["No"] * 9)], ", ".join(["customer_id string"] + [f"{c} string" for c in (
            "phone_service", "multiple_lines", "internet_service", "online_security", "online_backup", "device_protection",
            "tech_support", "streaming_tv", "streaming_movies")])),
        "churn_status": spark.createDataFrame([("a", "No")] * 3 + [("old", "No")] * 2, "customer_id string, churn string")}
    new = repair_extract(extract_rows(spark, [
        {"customerID": "a", "tenure": 6, "TotalCharges": "7.5", "Churn": "Yes"}, {"customerID": "new", "tenure": 1},
        {"customerID": "old", "tenure": 1}, {"customerID": "old", "tenure": 2}, {"customerID": None}]))
    merge_tables(spark, new, old, target)
    first = current_tables(spark, target)
    now = stored(spark, first)
    assert sorted((r["customer_id"] or "", r["tenure"], r["gender"]) for r in now["subscribers"].collect()) == [
        ("", 1, "Male"), ("a", 6, None), ("new", 1, None), ("old", 5, "Male")]
    assert sorted((r["customer_id"], r["contract"], r["total_charges"]) for r in now["accounts"].collect()) == [
        ("a", None, 7.5), ("new", None, None), ("orphan", "x", 2.0)]
    assert sorted(r["customer_id"] for r in now["services"].collect()) == ["A", "a", "new"]
    assert sorted((r["customer_id"], r["churn"] or "") for r in now["churn_status"].collect()) == [
        ("a", "Yes"), ("new", ""), ("old", "No"), ("old", "No")]
    assert spark.read.parquet(f"{first}/refused_rows.parquet").count() == 3

    merge_tables(spark, new, now, target)
    second = current_tables(spark, target)
    assert second != first and all(same(stored(spark, second)[t], now[t]) for t in STORED_TABLES)
    with pytest.raises(Exception, match="lost"):
        merge_tables(spark, new, now | {"churn_status": now["churn_status"].withColumn("churn", F.expr("raise_error('lost')").cast("string"))}, target)
    assert current_tables(spark, target) == second


def test_merged_wide_view_holds_each_loaded_customer_once(spark, small_dir, tmp_path):
    merged = loading.merge_extract(spark, small_dir, str(tmp_path / "store"))
    folder = current_tables(spark, str(tmp_path / "store"))
    loaded = (spark.read.parquet(f"{small_dir}/subscriber_extract.parquet").distinct().where("customerID is not null")
              .groupBy(F.col("customerID").alias("customer_id")).count().where("count = 1").select("customer_id"))
    counts = merged.join(loaded, "customer_id").groupBy("customer_id").count()
    assert counts.count() == loaded.count() and counts.where("count > 1").count() == 0
    assert same(merged.join(loaded, "customer_id", "left_anti"), loading.customer_wide(spark, small_dir).join(loaded, "customer_id", "left_anti"))
    assert same(merged, loading.customer_wide(spark, folder))
