"""Shared expressions and exact ranking against brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vestis.functions.expr import round_half_even, score_bucket, whole_days
from vestis.functions.ranking import exact_quantiles, exact_rank, quantile_values


def test_bucket_matches_equal_frequency_bins(spark):
    sizes = list(range(2, 60)) + [97, 250]
    rows = [(n, r) for n in sizes for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, r long").withColumn("b", score_bucket("r", "n", 5))
    got = df.toPandas()
    for n in sizes:
        ranks = np.arange(1, n + 1)
        expected = pd.qcut(ranks, 5, labels=False) + 1
        assert list(got[got.n == n].sort_values("r").b) == list(expected), n


def test_whole_days_floors_elapsed_time(spark):
    rows = [(dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 1, 3, 11)),  # 47 hours
            (dt.datetime(2026, 1, 3, 11), dt.datetime(2026, 1, 1, 12)),  # negative 47 hours
            (dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days("a", "b")).collect()] == [1, -2, 0]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (-1.5,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 0.38, 2.5, -1.5]
    assert [r[0] for r in df.select(round_half_even("x", 0)).collect()] == [0.0, 0.0, 2.0, -2.0]


def test_exact_rank_matches_sort(spark):
    rng = random.Random(3)
    rows = [(f"c{i:04d}", rng.choice([0, 0, 0, 1, 2, 5]), rng.choice(["a", "b", None])) for i in range(700)]
    df = spark.createDataFrame(rows, "id string, v int, g string").repartition(5)
    got = exact_rank(df, [F.col("v").asc(), F.col("id").asc()], "rk").toPandas()
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert list(got.sort_values("rk").id) == [r[0] for r in expected]
    assert list(got.sort_values("rk").rk) == list(range(1, 701))
    grouped = exact_rank(df, [F.col("v").asc(), F.col("id").asc()], "rk", ["g"]).toPandas()
    for g, part in grouped.groupby(grouped.g.fillna("<null>")):
        assert sorted(part.rk) == list(range(1, len(part) + 1))
        ordered = part.sort_values("rk")
        assert list(ordered.id) == list(part.sort_values(["v", "id"]).id)


@pytest.mark.parametrize("n", [1, 2, 7, 300])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    vals = rng.integers(0, 50, n).astype(float)
    df = spark.createDataFrame([(float(v), "x" if i % 3 else "y") for i, v in enumerate(vals)], "v double, g string")
    probs = [0.0, 0.3, 0.4, 0.5, 0.7, 0.9, 1.0]
    got = {r["prob"]: r["quantile"] for r in exact_quantiles(df, "v", probs).collect()}
    for p in probs:
        assert got[p] == pytest.approx(np.quantile(vals, p))
    grouped = exact_quantiles(df, "v", [0.5, 0.9], ["g"]).toPandas()
    pdf = pd.DataFrame({"v": vals, "g": ["x" if i % 3 else "y" for i in range(n)]})
    for _, row in grouped.iterrows():
        assert row["quantile"] == pytest.approx(np.quantile(pdf[pdf.g == row["g"]].v, row["prob"]))


def test_quantile_values_match_numpy(spark):
    from vestis.functions.ranking import quantile_values
    rng = np.random.default_rng(4)
    vals = rng.normal(size=257).round(2)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    got = quantile_values(df, "v", [0.3, 0.4, 0.7, 0.9])
    assert got == pytest.approx([np.quantile(vals, q) for q in (0.3, 0.4, 0.7, 0.9)])


def test_exact_rounding_of_sums_and_means(spark):
    from vestis.functions.expr import rounded_avg, rounded_sum
    # True ties (37.425, 0.125, -0.135) go to the even neighbour whatever the binary noise.
    df = spark.createDataFrame([("a", 37.4), ("a", 37.45), ("b", 0.125), ("b", 0.125), ("c", -0.135),
                                ("d", None)], "g string, x double")
    got = {r["g"]: (r["m"], r["s"]) for r in df.groupBy("g").agg(
        rounded_avg("x", 2).alias("m"), rounded_sum("x", 2).alias("s")).collect()}
    assert got["a"] == (37.42, 74.85)
    assert got["b"] == (0.12, 0.25)
    assert got["c"] == (-0.14, -0.14)
    assert got["d"] == (None, None)


def test_money_sums_past_ten_trillion(spark):
    from vestis.functions.expr import money_sum, rounded_avg, rounded_sum
    df = spark.range(40).select(F.lit(2.5e12).alias("x"))
    got = df.agg(money_sum("x"), rounded_sum("x", 2), rounded_avg("x", 2)).first()
    assert tuple(got) == (1e14, 1e14, 2.5e12)


def test_group_starts_are_broadcast(spark):
    df = spark.range(100).select(F.col("id").alias("v"), (F.col("id") % 3).alias("g"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    try:
        plan = exact_rank(df, [F.col("v").asc()], "r", ["g"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan


def test_feature_table_is_writable_with_categories_that_differ_by_case(spark, sf001, tmp_path):
    from vestis.plans.lifetime import ltv_features
    ltv_features(spark, sf001).write.parquet(str(tmp_path / "features"))
    import pyarrow.dataset as ds
    names = ds.dataset(str(tmp_path / "features"), format="parquet").schema.names
    texts = {r[0] for r in spark.read.parquet(f"{sf001}/purchase_lines.parquet").select("category").distinct().collect()}
    assert {n for n in names if n.startswith("cat_share_")} == {f"cat_share_{t}" for t in texts if t is not None}
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@pytest.mark.parametrize("kind", ["spread", "ties", "heavy tail"])
def test_selected_quantiles_are_exact_without_sorting(spark, kind):
    rng = np.random.default_rng(3)
    values = {"spread": rng.normal(size=30_000), "ties": rng.integers(0, 4, 30_000).astype(float),
              "heavy tail": np.exp(rng.normal(size=30_000) * 6)}[kind]
    table = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double").repartition(5)
    probs = [0.0, 0.001, 0.3, 0.4, 0.7, 0.9, 1.0]
    assert quantile_values(table, "x", probs, most=50) == pytest.approx(np.quantile(values, probs), rel=1e-12)
    assert quantile_values(table, "x", probs) == pytest.approx(np.quantile(values, probs), rel=1e-12)
