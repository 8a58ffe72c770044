"""Approximate queries against their exact counterparts."""

from __future__ import annotations

import pandas as pd

from conftest import duck
from vestis.plans import ingestion, lifetime, profitmap

ORDER_TIERS = ["bronze", "silver", "gold", "platinum"]
ORDER_BANDS = ["negative", "low", "medium", "high"]


def _monotone(pdf, value, label, order):
    ranked = pdf.sort_values(value)
    codes = [order.index(x) for x in ranked[label]]
    return all(a <= b for a, b in zip(codes, codes[1:]))


def test_active_customers_within_five_percent(spark, sf01):
    got = ingestion.approx_active_customers(spark, sf01).toPandas()
    exact = duck(sf01).execute(
        "SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT customer_id) AS n "
        "FROM purchase_lines WHERE customer_id IS NOT NULL GROUP BY 1").df()
    got["month"] = pd.to_datetime(got["month"])
    exact["month"] = pd.to_datetime(exact["month"])
    merged = got.merge(exact, on="month")
    assert len(merged) == len(exact) == len(got)
    assert ((merged.active_customers - merged.n).abs() <= 0.05 * merged.n).all()


def test_approximate_tiers_are_monotone_and_close(spark, odd):
    approx = lifetime.ltv_tiers_approx(spark, odd).toPandas()
    exact = lifetime.ltv_tiers_standin(spark, odd).toPandas()
    assert _monotone(approx, "predicted_ltv_12m", "ltv_tier", ORDER_TIERS)
    merged = approx.merge(exact, on="customer_id", suffixes=("_a", "_e"))
    assert len(merged) == len(exact)
    assert (merged.predicted_ltv_12m_a == merged.predicted_ltv_12m_e).all()
    assert (merged.ltv_tier_a == merged.ltv_tier_e).mean() > 0.95


def test_approximate_bands_are_monotone_and_close(spark, odd):
    approx = profitmap.profitability_band_approx(spark, odd).toPandas()
    exact = profitmap.profitability_band(spark, odd).toPandas()
    approx["x"] = approx.gross_margin.fillna(0.0)
    assert _monotone(approx, "x", "profitability_band", ORDER_BANDS)
    merged = approx.merge(exact, on="customer_id", suffixes=("_a", "_e"))
    assert ((merged.profitability_band_a == "negative") == (merged.profitability_band_e == "negative")).all()
    assert (merged.profitability_band_a == merged.profitability_band_e).mean() > 0.95
