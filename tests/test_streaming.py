"""Streaming jobs: the same final tables after a stop and restart as in one
batch over distinct lines."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same
from vestis.sources import read_purchase_lines
from vestis.streaming import lines as streams


def _split_source(spark, folder, parts=4):
    """Copy the lines into ``parts`` files in arrival order (repeats last)."""
    src = tempfile.mkdtemp(prefix="vestis-stream-src-")
    table = pq.read_table(os.path.join(folder, "purchase_lines.parquet"))
    n = table.num_rows
    paths = []
    for i in range(parts):
        path = os.path.join(src, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return src, paths


def test_line_ingest_survives_restart(spark, odd):
    staging, paths = _split_source(spark, odd)
    src = tempfile.mkdtemp(prefix="vestis-stream-live-")
    out = tempfile.mkdtemp(prefix="vestis-stream-out-")
    for p in paths[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    streams.await_all(streams.start_line_ingest(spark, src, out, max_files_per_trigger=1))
    for p in paths[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    streams.await_all(streams.start_line_ingest(spark, src, out, max_files_per_trigger=1))
    got = spark.read.parquet(f"{out}/lines").toPandas()
    batch = read_purchase_lines(spark, os.path.join(odd, "purchase_lines.parquet"))
    expected = batch.where(F.col("customer_id").isNotNull()).distinct().toPandas()
    assert got.line_id.is_unique
    assert_same(got[expected.columns.tolist()], expected, ["line_id"])
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == batch.where(F.col("customer_id").isNull()).count()


def test_customer_totals_and_daily_revenue_match_batch(spark, odd):
    _, paths = _split_source(spark, odd, parts=3)
    src = os.path.dirname(paths[0])
    out = tempfile.mkdtemp(prefix="vestis-stream-agg-")
    streams.await_all(streams.start_customer_totals(spark, src, out, max_files_per_trigger=1))
    streams.await_all(streams.start_daily_revenue(spark, src, out, max_files_per_trigger=1))
    lines = (read_purchase_lines(spark, os.path.join(odd, "purchase_lines.parquet"))
             .where(F.col("customer_id").isNotNull()).distinct())
    net = F.col("revenue") * (1 - F.coalesce("discount_rate", F.lit(0.0)))
    exp_totals = lines.groupBy("customer_id").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("gross_revenue"),
        F.coalesce(F.sum(net), F.lit(0.0)).alias("net_revenue"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date")).toPandas()
    assert_same(streams.read_customer_totals(spark, out).toPandas(), exp_totals, ["customer_id"], rel=1e-9)
    exp_daily = lines.groupBy(F.to_date("order_date").alias("order_day"), "channel").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("gross_revenue"),
        F.coalesce(F.sum(net), F.lit(0.0)).alias("net_revenue"),
        F.count_distinct("customer_id").alias("buyers")).toPandas()
    assert_same(streams.read_daily_revenue(spark, out).toPandas(), exp_daily, ["order_day", "channel"], rel=1e-9)
