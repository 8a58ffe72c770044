"""Hand-worked examples on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vestis.operators import costs, profit, rfm

SNAP = dt.datetime(2026, 6, 10)
FIVE = [
    ("C1", dt.datetime(2026, 5, 1), 200.0, 0.10, False),
    ("C2", dt.datetime(2026, 3, 1), 150.0, 0.05, False),
    ("C3", dt.datetime(2025, 12, 1), 80.0, 0.20, False),
    ("C4", dt.datetime(2026, 5, 15), 300.0, 0.50, False),
    ("C5", dt.datetime(2026, 4, 1), 120.0, 0.15, True),
]
SCHEMA = "customer_id string, order_date timestamp_ntz, revenue double, discount_rate double, is_drop boolean"


@pytest.fixture()
def five(spark):
    return spark.createDataFrame(FIVE, SCHEMA)


def test_rfm_five_customers(five):
    got = {r["customer_id"]: r for r in rfm.rfm_scores(five, snapshot=SNAP).collect()}
    expected = {
        "C1": (40, 1, 180.0, 2, 2, 5, 2.90, "other"),
        "C2": (0, 1, 142.5, 5, 4, 4, 4.35, "champions"),
        "C3": (0, 1, 64.0, 4, 5, 2, 3.75, "other"),
        "C4": (0, 0, 0.0, 3, 1, 1, 1.70, "outlet_only"),
        "C5": (70, 1, 102.0, 1, 3, 3, 2.30, "at_risk"),
    }
    for cid, (rec, freq, mon, r, f, m, score, seg) in expected.items():
        row = got[cid]
        assert (row["recency_days"], row["frequency"], row["R"], row["F"], row["M"], row["segment"]) == \
            (rec, freq, r, f, m, seg)
        assert row["monetary"] == pytest.approx(mon)
        assert row["rfm_score"] == pytest.approx(score)


def test_rfm_is_stable_under_repartitioning(five):
    a = sorted(rfm.rfm_scores(five, snapshot=SNAP).collect())
    b = sorted(rfm.rfm_scores(five.repartition(3).orderBy(F.rand(7)), snapshot=SNAP).collect())
    assert a == b


def test_single_customer_gets_bucket_one(spark):
    one = spark.createDataFrame([("A", dt.datetime(2026, 6, 1), 10.0, 0.0, False)], SCHEMA)
    row = rfm.rfm_scores(one, snapshot=SNAP).collect()[0]
    assert (row["R"], row["F"], row["M"]) == (5, 1, 1)


def test_lapsed_worst_ranks_inactive_last(five):
    got = {r["customer_id"]: r["R"] for r in rfm.rfm_scores(five, snapshot=SNAP, lapsed_recency="worst").collect()}
    active = [got["C1"], got["C5"]]
    assert min(active) > max(got["C2"], got["C3"], got["C4"])


def test_seasons_from_month(spark):
    df = spark.createDataFrame([(1, "A", dt.datetime(2026, 3, 5)), (2, "A", dt.datetime(2026, 10, 5)),
                                (3, "A", dt.datetime(2026, 1, 5))], "line_id long, customer_id string, order_date timestamp_ntz")
    df = df.withColumn("revenue", F.lit(1.0))
    got = [r["derived_season"] for r in rfm.enrich_lines(df).orderBy("line_id").collect()]
    assert got == ["SS", "AW", "AW"]


def test_cost_to_serve_five_customers(five):
    line_costs = costs.line_costs(five, SNAP)
    pnl = {r["customer_id"]: r for r in costs.customer_pnl(line_costs, None, None).collect()}
    expected = {
        "C1": (8.50, 3.00, 1.950, 31.1673, 20.0, 64.6173, 135.3827),
        "C2": (8.50, 3.00, 1.950, 25.3225, 7.5, 46.2725, 103.7275),
        "C3": (8.50, 3.00, 1.950, 16.6990, 16.0, 46.1490, 33.8510),
        "C4": (5.95, 3.00, 1.950, 32.5088, 150.0, 193.4088, 106.5912),
        "C5": (8.50, 3.00, 4.875, 28.2928, 18.0, 62.6678, 57.3322),
    }
    for cid, vals in expected.items():
        row = pnl[cid]
        got = (row["cost_fulfilment"], row["cost_returns"], row["cost_service"], row["cost_acquisition"],
               row["cost_discounts"], row["total_cost_to_serve"], row["gross_margin"])
        assert got == pytest.approx(vals, abs=1e-4)


def test_return_cost_by_category(spark):
    rows = [("A", dt.datetime(2026, 1, 1), 10.0, "dresses", 1), ("A", dt.datetime(2026, 1, 2), 10.0, "accessories", 1),
            ("B", dt.datetime(2026, 1, 1), 10.0, "tops", 1), ("B", dt.datetime(2026, 1, 3), 10.0, " tops", 1)]
    df = spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz, revenue double, "
                                     "category string, quantity int")
    got = {r["customer_id"]: r["cost_returns"] for r in costs.line_costs(df, SNAP, use_logged_returns=False).collect()}
    # A: 0.38*12*1.2 + 0.10*12*0.7; B: 0.28*12*1.0 + (' tops' is not 'tops') 0.25*12*1.0
    assert got["A"] == pytest.approx(0.38 * 12 * 1.2 + 0.10 * 12 * 0.7)
    assert got["B"] == pytest.approx(0.28 * 12 + 0.25 * 12)


def test_acquisition_fully_amortised_after_a_year(spark):
    rows = [("old", dt.datetime(2025, 5, 1), 10.0, "paid_social"), ("new", dt.datetime(2026, 5, 11), 10.0, "Email")]
    df = spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz, revenue double, channel string")
    got = {r["customer_id"]: r for r in costs.line_costs(df, SNAP).collect()}
    assert got["old"]["cost_acquisition"] == 0.0
    assert got["new"]["cac"] == 35.0
    assert got["new"]["cost_acquisition"] == pytest.approx(35.0 * (12 - 30 / 30.44) / 12)


def test_service_cost_logged_includes_log_only_customers(spark, five):
    contacts = spark.createDataFrame([("C1", 2), ("C1", 1), ("Z9", 4), (None, 3)], "customer_id string, n_contacts int")
    pnl = {r["customer_id"]: r for r in costs.customer_pnl(costs.line_costs(five, SNAP), None, contacts).collect()}
    assert pnl["C1"]["cost_service"] == pytest.approx(3 * 6.5)
    assert pnl["C2"]["cost_service"] == 0.0
    assert pnl["Z9"]["gross_revenue"] is None and pnl["Z9"]["gross_margin"] is None
    assert pnl["Z9"]["cost_service"] == pytest.approx(26.0)


def test_profitability_band_examples(spark):
    base = spark.createDataFrame([(str(i), float(m)) for i, m in enumerate([-10, 50, 100, 200])],
                                 "customer_id string, gross_margin double")
    got = {r["customer_id"]: r["profitability_band"] for r in profit.profitability_band(base).collect()}
    assert [got[str(i)] for i in range(4)] == ["negative", "low", "medium", "high"]


def test_all_sixteen_quadrant_pairs(spark):
    tiers = ["platinum", "gold", "silver", "bronze"]
    bands = ["high", "medium", "low", "negative"]
    rows = [(t, b) for t in tiers for b in bands]
    df = spark.createDataFrame(rows, "ltv_tier string, profitability_band string")
    got = {(r["ltv_tier"], r["profitability_band"]): r["quadrant"] for r in profit.add_quadrants(df).collect()}
    for t in tiers:
        for b in bands:
            high_value, strong = t in ("platinum", "gold"), b in ("high", "medium")
            want = {(True, True): "PROTECT", (True, False): "INVEST",
                    (False, True): "HARVEST", (False, False): "REDUCE"}[(high_value, strong)]
            assert got[(t, b)] == want


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from vestis.plans import costing, segmentation
    before_scores = sorted(segmentation.rfm_scores(spark, sf001).collect())
    before_costs = sorted(costing.acquisition_cost(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert sorted(segmentation.rfm_scores(spark, sf001).collect()) == before_scores
        assert sorted(costing.acquisition_cost(spark, sf001).collect()) == before_costs
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_costs_are_stable_under_repartitioning(five):
    a = sorted(costs.line_costs(five, SNAP).collect())
    b = sorted(costs.line_costs(five.repartition(4).orderBy(F.rand(3)), SNAP).collect())
    assert a == b
