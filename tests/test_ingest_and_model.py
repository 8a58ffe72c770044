"""Ingest laws, declared schemas and lifetime-value model properties."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from vestis.operators import ltv
from vestis.sources import MissingColumnError, ingest, read_purchase_lines


def test_missing_required_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="vestis-ingest-")
    path = os.path.join(folder, "lines.parquet")
    spark.createDataFrame([("A", 1.0)], "customer_id string, revenue double").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_purchase_lines(spark, path)


def test_quarantine_law_and_nan_to_null(spark, odd):
    out = tempfile.mkdtemp(prefix="vestis-ingest-out-")
    src = os.path.join(odd, "purchase_lines.parquet")
    clean = ingest.ingest_purchase_lines(spark, src, out)
    quarantined = spark.read.parquet(f"{out}/purchase_lines_quarantine")
    total = spark.read.parquet(src).count()
    assert clean.count() + quarantined.count() == total
    assert clean.where(F.col("customer_id").isNull()).count() == 0
    assert clean.where(F.isnan("revenue") | F.isnan("discount_rate")).count() == 0
    first = sorted(clean.collect(), key=repr)
    again = ingest.ingest_purchase_lines(spark, src, out)
    assert sorted(again.collect(), key=repr) == first


def test_csv_round_trip(spark, five_rows):
    folder = tempfile.mkdtemp(prefix="vestis-csv-")
    five_rows.write.option("header", "true").csv(f"{folder}/lines")
    back = read_purchase_lines(spark, f"{folder}/lines", fmt="csv")
    assert dict(back.dtypes)["order_date"] == "timestamp_ntz"
    assert sorted(back.collect(), key=repr) == sorted(five_rows.collect(), key=repr)


@pytest.fixture()
def five_rows(spark):
    return spark.createDataFrame(
        [("C1", dt.datetime(2026, 5, 1), 200.0), ("C2", dt.datetime(2026, 3, 1, 13, 5), 150.0)],
        "customer_id string, order_date timestamp_ntz, revenue double")


def test_folds_are_near_equal(spark):
    df = spark.createDataFrame([(f"c{i}", float(i)) for i in range(103)], "customer_id string, target double")
    sizes = [r["count"] for r in ltv.fold_column(df, 5).groupBy("fold").count().collect()]
    assert sorted(sizes) == [20, 20, 21, 21, 21]


def test_boosted_trees_beat_the_mean_on_a_planted_signal(spark):
    from pyspark.ml.functions import array_to_vector
    rng = np.random.default_rng(1)
    x = rng.normal(size=(400, 3))
    y = np.log1p(np.exp(1.5 * x[:, 0]) * 20)
    rows = [(f"c{i}", x[i].tolist(), float(y[i])) for i in range(400)]
    df = spark.createDataFrame(rows, "customer_id string, f array<double>, target double").select(
        "customer_id", array_to_vector("f").alias("features"), "target")
    res = ltv.cross_validate(df, {"n_trees": 20}, folds=3, parallelism=3)
    assert 0 <= res["cv_mae_log"] < res["cv_baseline_mae_log"]


def test_ltv_tiers_respect_cuts(spark):
    vals = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([0, 0, 0, 1, 2, 3, 5, 8, 13, 100])],
                                 "customer_id string, predicted_ltv_12m double")
    tiers = {r["customer_id"]: r["ltv_tier"] for r in ltv.assign_tiers(vals).collect()}
    order = ["bronze", "silver", "gold", "platinum"]
    ranked = [order.index(tiers[str(i)]) for i in range(10)]
    assert ranked == sorted(ranked)
    assert tiers["0"] == "bronze" and tiers["9"] == "platinum"


def test_few_rows_are_not_spread_over_all_cores():
    parts = [ltv.training_partitions(rows, 8) for rows in (0, 13_000, 60_000, 400_000, 5_000_000)]
    assert parts == [1, 1, 3, 8, 50]
