import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnwise.plans import reports
from churnwise.sources.schemas import TABLES

# Six customers made up for this test: a to d are stored in full, the label of d is there twice, e has no account
# and f no label.
SUBSCRIBERS = [("a", 0, 2), ("b", 0, 5), ("c", 1, 40), ("d", 1, 3), ("e", 0, 7), ("f", 0, 1)]
ACCOUNTS = [("a", "One year", "Yes", "Mailed check", 20.05), ("b", "Month-to-month", "No", "Mailed check", 70.1),
            ("c", "One year", "No", "Electronic check", 50.0), ("d", "Month-to-month", "Yes", "Electronic check", 99.99),
            ("f", "One year", "Yes", "Mailed check", 1.0)]
SERVICES = [("a", "DSL", "No"), ("b", "No", "No"), ("c", "DSL", "Yes"), ("d", "DSL", "No"), ("e", "DSL", "no"), ("f", "No", "No")]
LABELS = [("a", "No"), ("b", "Yes"), ("c", "No"), ("d", "Yes"), ("d", "Yes"), ("e", None)]

ANSWERS = {
    "churn_rate": [(50.0,)],
    "churn_by_contract": [("Month-to-month", 3, 100.0), ("One year", 2, 0.0)],
    "churn_by_internet": [("No", 1, 100.0), ("DSL", 5, 40.0)],
    "tenure_by_churn": [(None, 7.0), ("No", 21.0), ("Yes", 3.7)],
    "charges_by_churn": [("No", 35.03), ("Yes", 90.03)],
    "revenue_at_risk": [(270.08,)],
    "new_unsupported_churn": [(4, 75.0)],
    "churn_by_paperless": [("No", 2, 50.0), ("Yes", 3, 66.67)],
    "churn_by_tech_support": [("No", 4, 75.0), ("Yes", 1, 0.0), ("no", 1, 0.0)],
    "churn_by_senior": [(0, 3, 33.33), (1, 3, 66.67)],
    "churn_by_payment": [("Electronic check", 3, 66.67), ("Mailed check", 2, 50.0)],
}


def store(spark, folder, name, columns, rows):
    frame = spark.createDataFrame(rows, StructType([TABLES[name][c] for c in columns.split()]))
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES[name] if f.name not in frame.columns]
    frame.select("*", *others).select(*TABLES[name].names).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def customers(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("customers")
    store(spark, folder, "subscribers", "customer_id senior_citizen tenure", SUBSCRIBERS)
    store(spark, folder, "accounts", "customer_id contract paperless_billing payment_method monthly_charges", ACCOUNTS)
    store(spark, folder, "services", "customer_id internet_service tech_support", SERVICES)
    store(spark, folder, "churn_status", "customer_id churn", LABELS)
    return str(folder)


@pytest.mark.parametrize("name", ANSWERS)
def test_question_by_hand(spark, customers, name):
    rows = reports.BUSINESS_QUESTIONS[name](spark, customers).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(ANSWERS[name], key=str)


def test_riskiest_segments_come_first_and_small_ones_are_left_out(spark, tmp_path):
    sizes = {("One year", "Mailed check"): (40, 10), ("Two year", "Mailed check"): (29, 29), ("One year", "Electronic check"): (30, 15)}
    ids = [(f"{contract} {payment} {i}", contract, payment, "Yes" if i < churned else "No")
           for (contract, payment), (n, churned) in sizes.items() for i in range(n)]
    store(spark, tmp_path, "accounts", "customer_id contract payment_method", [r[:3] for r in ids])
    store(spark, tmp_path, "churn_status", "customer_id churn", [(r[0], r[3]) for r in ids])
    assert [tuple(r) for r in reports.top_risk_segments(spark, str(tmp_path)).collect()] == [
        ("One year", "Electronic check", 30, 50.0), ("One year", "Mailed check", 40, 25.0)]


def test_survival_counts_customers_who_stay_as_still_running(spark, tmp_path):
    # Customers made up for the test: c has two equal accounts, d no tenure, e a negative one, f is the only one without a contract.
    tenures = {"a": 1, "b": 2, "c": 2, "d": None, "e": -5, "f": 7, "g": 90}
    contracts = [("a", "One year"), ("b", "One year"), ("c", "One year"), ("c", "One year"), ("d", "One year"), ("e", "One year"), ("f", None),
                 ("g", "one year")]
    store(spark, tmp_path, "subscribers", "customer_id tenure", list(tenures.items()))
    store(spark, tmp_path, "accounts", "customer_id contract", contracts)
    store(spark, tmp_path, "churn_status", "customer_id churn", [(c, "Yes" if c in "acf" else "No") for c in "aabcdefg"])
    rows = {(r["contract"], r["tenure"]): tuple(r)[2:] for r in reports.survival_by_contract(spark, str(tmp_path)).collect()}
    assert rows == {("One year", 1): (3, 1, pytest.approx(2 / 3)), ("One year", 2): (2, 1, pytest.approx(1 / 3)), (None, 7): (1, 1, 0.0),
                    ("one year", 90): (1, 0, 1.0)}


def test_rate_edge_cases(spark):
    from churnwise.operators import segments as seg
    labels = spark.createDataFrame([("a", "Yes"), ("b", "No"), ("c", None)], "customer_id string, churn string")
    assert seg.overall_rate(labels).collect()[0][0] == 33.33


def test_half_away_from_zero(spark):
    from churnwise.functions.numeric import rate_pct, rounded_ratio
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0), (-5, 4)], "k long, n long")
    got = [r[0] for r in df.select(rate_pct(F.col("k"), F.col("n"))).collect()]
    assert got == [12.5, 33.33, 66.67, None, -125.0]
    got = [r[0] for r in df.select(rounded_ratio(F.col("k"), F.col("n"), 10)).collect()]
    assert got == [0.1, 0.3, 0.7, None, -1.3]


def test_min_support_boundary(spark):
    from churnwise.operators import segments as seg
    rows = [(f"a{i}", "X", "P") for i in range(29)] + [(f"b{i}", "Y", "P") for i in range(30)]
    acc = spark.createDataFrame(rows, "customer_id string, contract string, payment_method string")
    labels = spark.createDataFrame([(r[0], "Yes") for r in rows], "customer_id string, churn string")
    out = seg.rate_by(seg.weighted_join(acc, seg.label_counts(labels)), ["contract", "payment_method"],
                      min_support=30, top=5).collect()
    assert [(r.contract, r.total_customers) for r in out] == [("Y", 30)]


def test_repeated_keys_multiply(spark):
    """Two accounts rows and three label copies of one id count six joined rows."""
    from churnwise.operators import segments as seg
    acc = spark.createDataFrame([("a", "M"), ("a", "M"), ("b", "M")], "customer_id string, contract string")
    labels = spark.createDataFrame([("a", "Yes")] * 3 + [("b", "No")], "customer_id string, churn string")
    out = seg.rate_by(seg.weighted_join(acc, seg.label_counts(labels)), ["contract"]).collect()
    assert (out[0].total_customers, out[0].churn_rate_pct) == (7, 85.71)


def test_empty_segment_gives_zero_and_null(spark, tmp_path):

    from churnwise.sources.schemas import TABLES
    d = tmp_path / "t"
    d.mkdir()
    spark.createDataFrame([("a", "F", 0, "No", "No", 10)], TABLES["subscribers"]).write.parquet(str(d / "subscribers.parquet"))
    spark.createDataFrame([("a",) + ("No",) * 9], TABLES["services"]).write.parquet(str(d / "services.parquet"))
    spark.createDataFrame([("a", "Yes")], TABLES["churn_status"]).write.parquet(str(d / "churn_status.parquet"))
    row = reports.new_unsupported_churn(spark, str(d)).collect()
    assert [tuple(r) for r in row] == [(0, None)]
