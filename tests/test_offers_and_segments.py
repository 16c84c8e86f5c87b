import itertools
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from churnwise.operators import features as ft
from churnwise.operators.offers import OFFERS, probability, with_best_offer
from churnwise.operators.segment_search import segment_rates
from churnwise.plans import loading, reports, scoring
from churnwise.sources.schemas import WIDE_COLUMNS


def test_best_offer_equals_scoring_each_changed_row(spark, small_dir):
    model, wide = scoring.load_model(spark, small_dir), loading.customer_wide(spark, small_dir).dropDuplicates(["customer_id"])
    vocab = ft.fit_vocabulary(loading.customer_wide(spark, small_dir))
    rows = [r.asDict() for r in wide.orderBy("customer_id").collect()]
    changed = [(r["customer_id"], n, {**r, column: new}) for r in rows for n, (column, replaced, new) in enumerate(OFFERS) if r[column] in replaced]
    frame = spark.createDataFrame([(n, *[r[c] for c in WIDE_COLUMNS]) for _, n, r in changed], "number int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in wide.schema))
    best = {}
    for r in ft.with_tenure_group(frame).select("customer_id", "number", probability(model, vocab).alias("p")).collect():
        best[r["customer_id"]] = min(best.get(r["customer_id"], (2.0, 0)), (r["p"], r["number"]))
    got = with_best_offer(wide, vocab, model).collect()
    assert len(got) == len(rows) and any(r["offer_column"] for r in got)
    for r in got:
        p, number = best.get(r["customer_id"], (2.0, 0))
        if p < r["churn_probability"]:
            assert (r["offer_column"], r["offer_value"], r["offered_probability"]) == (OFFERS[number][0], OFFERS[number][2], p)
        else:
            assert (r["offer_column"], r["offer_value"], r["offered_probability"]) == (None, None, r["churn_probability"])


def test_offers_go_to_every_row_without_churn(spark, small_dir):
    offers = scoring.retention_offers(spark, small_dir)
    wide = loading.customer_wide(spark, small_dir).where("not churn <=> 'Yes'")
    assert Counter(r[0] for r in offers.select("customer_id").collect()) == Counter(r[0] for r in wide.select("customer_id").collect())
    model = scoring.load_model(spark, small_dir)
    scores = {(r[0], r[1]) for r in scoring.model_inputs(spark, small_dir, model).select("customer_id", scoring.model_probability(model)).collect()}
    assert all((r["customer_id"], r["churn_probability"]) in scores for r in offers.collect())


def counted_by_hand(rows, attributes, least):
    total, churned = Counter(), Counter()
    for r, copies, left in rows:
        held = [f"{a}={r[a]}" for a in attributes if r[a] is not None]
        for k in (1, 2, 3):
            for conditions in itertools.combinations(held, k):
                total[conditions] += copies
                churned[conditions] += left
    return {c: (n, float((Decimal(100 * churned[c]) / n).quantize(Decimal("0.01"), ROUND_HALF_UP))) for c, n in total.items() if n >= least}


def test_segments_of_odd_values_by_hand(spark):
    # Values made up for the test: NULLs, an empty text, one with an equals sign, and spellings that differ in case and space.
    rows = [({"a": a, "b": b, "c": c, "d": d}, 1 + i % 3, i % 2) for i, (a, b, c, d) in enumerate(
        itertools.product(["x", "X", "x ", None], ["", "p=q"], [0, 1, None], ["rare" + str(n) for n in range(4)] + ["u"] * 3))]
    frame = spark.createDataFrame([(r["a"], r["b"], r["c"], r["d"], n, k) for r, n, k in rows], "a string, b string, c int, d string, copies long, churned long")
    got = {tuple(r["conditions"]): (r["total_customers"], r["churn_rate_pct"]) for r in segment_rates(frame, list("abcd"), min_support=30).collect()}
    assert got == counted_by_hand(rows, "abcd", 30)
    assert segment_rates(frame.limit(0), list("abcd")).collect() == []


def test_stored_segments_equal_a_count_of_all_combinations(spark, small_dir):
    attributes = [c for c in WIDE_COLUMNS if c not in ("customer_id", "tenure", "monthly_charges", "total_charges", "churn")] + ["tenure_group"]
    wide = ft.with_tenure_group(loading.customer_wide(spark, small_dir)).collect()
    result = reports.risk_segment_search(spark, small_dir).collect()
    got = {tuple(r["conditions"]): (r["total_customers"], r["churn_rate_pct"]) for r in result}
    assert len(attributes) == 17 and len(got) == len(result)
    assert got == counted_by_hand([(r, 1, int(r["churn"] == "Yes")) for r in wide], attributes, 30)
    rates = [r["churn_rate_pct"] for r in result]
    assert rates == sorted(rates, reverse=True)
