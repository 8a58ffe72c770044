"""Whole runs with a caller's settings, kept models and backtests, with few trees and factors."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from vestis.operators import ltv
from vestis.plans import lifetime, recommending
from vestis.plans.registry import ModelRegistry
from vestis.plans.settings import RunSettings
from vestis.sources import Tables, write_table

FEW = {"n_trees": 2}
START = dt.datetime(2026, 1, 1)
FIXED = ["customer_id", "rfm_score", "segment", "R", "F", "M", "gross_revenue", "gross_margin", "total_cost_to_serve",
         "cts_pct_revenue", "profitability_band"]


@pytest.fixture(autouse=True)
def small_factorisation(monkeypatch):
    monkeypatch.setitem(recommending.P.ALS_PARAMS, "rank", 4)
    monkeypatch.setitem(recommending.P.ALS_PARAMS, "max_iter", 2)


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    """Lines and catalog; the same with only the lines known at the start of the year; those lines alone."""
    lines = spark.read.parquet(f"{sf001}/purchase_lines.parquet")
    known = lines.where(F.col("order_date") < F.lit(START))
    out = [str(tmp_path_factory.mktemp(name)) for name in ("all", "known", "alone")]
    for folder, own in zip(out, (lines, known, known)):
        write_table(own, f"{folder}/purchase_lines.parquet")
        if folder != out[2]:
            write_table(spark.read.parquet(f"{sf001}/product_catalog.parquet"), f"{folder}/product_catalog.parquet")
    return out


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    (tmp_path / "contact_log.parquet").write_text("made up for the test: no table at all")
    assert Tables(spark, str(tmp_path)).find("revenue_labels") is None
    with pytest.raises(Exception, match="contact_log"):
        Tables(spark, str(tmp_path)).find("contact_log").count()


def test_kept_model_scores_new_lines_without_fitting(spark, folders, tmp_path, monkeypatch):
    with pytest.raises(LookupError, match="run the fitting job first"):
        lifetime.score_with_kept_model(spark, folders[0], "never kept", str(tmp_path))
    lifetime.fit_value_model(spark, folders[1], "shop", cutoff=dt.datetime(2025, 1, 1), horizon_end=START, params=FEW)
    monkeypatch.setattr(ltv, "fit_model", lambda *_: pytest.fail("fitted again"))
    rows = lifetime.score_with_kept_model(spark, folders[0], "shop", str(tmp_path)).collect()
    customers = Tables(spark, folders[0]).lines.select("customer_id").distinct().count()
    assert len({r.customer_id for r in rows}) == len(rows) == customers and min(r.predicted_ltv_12m for r in rows) >= 0
    assert {r.ltv_tier for r in rows} <= {"bronze", "silver", "gold", "platinum"}
    again = lifetime.score_with_kept_model(spark, folders[0], "shop", str(tmp_path / "again")).collect()
    assert sorted(again) == sorted(rows)


def test_features_match_by_name(spark):
    table = spark.createDataFrame([("a", 3, {"tops": 0.25, "TOPS": 0.75})], "customer_id string, R int, cat_shares map<string,double>")
    names = ["cat_share_TOPS", "gone", "R", "cat_share_hats"]
    assert ltv.assemble_by_name(table, names).first().features.toArray().tolist() == [0.75, 0, 3, 0]


def test_a_newer_model_replaces_the_kept_one(spark, tmp_path):
    data = spark.createDataFrame([(str(i), i / 10, [float(i)]) for i in range(40)], "customer_id string, target double, x array<double>")
    from pyspark.ml.functions import array_to_vector
    data = data.select("customer_id", "target", array_to_vector("x").alias("features"))
    registry = ModelRegistry(spark, str(tmp_path))
    for n in (1, 2):
        registry.keep("m", ltv.fit_model(data, {"n_trees": n, "feature_sample": "all"}), [f"feature {n}"])
    model, names = registry.load("m")
    assert (model.getNumTrees, names) == (2, ["feature 2"]) and not registry.has("other")


def test_calibration_covers_every_backtest_customer(spark, sf001):
    rows = lifetime.ltv_calibration(spark, sf001, FEW).collect()
    realised = lifetime.forward_revenue_labels(spark, sf001).agg(F.count(F.lit(1)), F.sum("forward_revenue_12m")).first()
    assert [r.decile for r in rows] == list(range(1, 11)) and sum(r.customers for r in rows) == realised[0]
    assert sum(r.customers * r.avg_realised for r in rows) == pytest.approx(realised[1])
    assert all(a.avg_predicted <= b.avg_predicted for a, b in zip(rows, rows[1:]))


def test_recommender_backtest_counts_hits_on_new_products(spark, sf001):
    rows = recommending.recommender_backtest(spark, sf001).collect()
    cutoff = recommending.BACKTEST_CUTOFF
    before, after = {}, {}
    for r in Tables(spark, sf001).lines.where("product_id IS NOT NULL").collect():
        (before if r.order_date < cutoff else after).setdefault(r.customer_id, set()).add(r.product_id)
    evaluated = {c for c, own in after.items() if c in before and own - before[c]}
    assert sum(r.customers for r in rows) == len(evaluated)
    assert {r.route: r.customers for r in rows}["collaborative"] == sum(len(before[c]) >= 3 for c in evaluated)
    assert all(0 <= x <= 1 for r in rows for x in (r.hit_rate, r.popularity_hit_rate))


def test_hit_rates_count_customers_without_a_list_as_misses(spark):
    routes = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "customer_id string, route string")
    bought = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "1"), ("c", "3")], "customer_id string, product_id string")
    lists = spark.createDataFrame([("a", "1"), ("a", "2"), ("c", "1")], "customer_id string, product_id string")
    got = {r.route: tuple(r)[1:] for r in recommending.hit_rates(routes, bought, lists, bought).collect()}
    assert got == {"x": (2, 0.5, 1.0), "y": (1, 0.0, 1.0)}


def test_default_settings_share_the_store(spark, sf001):
    assert RunSettings().stage_key() is None
    assert lifetime.LtvRun(spark, sf001).store.root == recommending.RecommendRun(spark, sf001).store.root
