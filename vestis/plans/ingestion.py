"""Ingest jobs, streaming jobs and activity counts over a folder of input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.plans.store import lasting_output
from vestis.session import new_run_dir
from vestis.sources import Tables
from vestis.sources import ingest
from vestis.sources.versions import Versions
from vestis.streaming import lines as streams

# --- reference SQL -------------------------------------------------------------

_NAN_FREE_LINES = """
SELECT line_id, customer_id, order_date,
       CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, product_id,
       CASE WHEN isnan(discount_rate) THEN NULL ELSE discount_rate END AS discount_rate,
       quantity, category, is_drop, channel, returns, season, ingested_at
FROM purchase_lines
"""

INGEST_PURCHASE_LINES_SQL = f"SELECT * FROM ({_NAN_FREE_LINES}) WHERE customer_id IS NOT NULL"

INGEST_PRODUCT_CATALOG_SQL = """
SELECT product_id, name, category, season, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       CASE WHEN isnan(discount_rate) THEN NULL ELSE discount_rate END AS discount_rate, is_drop,
       CASE WHEN isnan(margin_pct) THEN NULL ELSE margin_pct END AS margin_pct
FROM product_catalog
"""

INGEST_CONTACT_LOG_SQL = "SELECT * FROM contact_log WHERE customer_id IS NOT NULL"

STREAMING_INGEST_PURCHASE_LINES_SQL = f"""
SELECT DISTINCT * FROM ({_NAN_FREE_LINES}) WHERE customer_id IS NOT NULL
"""

STREAMING_CUSTOMER_TOTALS_SQL = f"""
WITH l AS ({STREAMING_INGEST_PURCHASE_LINES_SQL})
SELECT customer_id, count(*)::BIGINT AS lines, coalesce(sum(revenue), 0.0) AS gross_revenue,
       coalesce(sum(revenue * (1 - coalesce(discount_rate, 0.0))), 0.0) AS net_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM l GROUP BY customer_id
"""

STREAMING_DAILY_REVENUE_SQL = f"""
WITH l AS ({STREAMING_INGEST_PURCHASE_LINES_SQL})
SELECT CAST(order_date AS DATE) AS order_day, channel, count(*)::BIGINT AS lines,
       coalesce(sum(revenue), 0.0) AS gross_revenue,
       coalesce(sum(revenue * (1 - coalesce(discount_rate, 0.0))), 0.0) AS net_revenue,
       count(DISTINCT customer_id)::BIGINT AS buyers
FROM l GROUP BY 1, 2
"""


# --- batch ingest -----------------------------------------------------------------

def _ingest(spark: SparkSession, folder: str, name: str, job: Callable[..., DataFrame]) -> DataFrame:
    """Run an ingest job into a folder of its own, which then replaces the output before it."""
    out = new_run_dir(spark, "ingest")
    job(spark, Tables(spark, folder).path(name), out)
    versions = Versions(spark, lasting_output(spark, folder, name))
    versions.add(f"{out}/{name}")
    return versions.read()


def ingested_table(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table that the latest complete ingest of ``folder`` wrote."""
    return Versions(spark, lasting_output(spark, folder, name)).read()


def ingest_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean purchase-line table, replacing the previous one."""
    return _ingest(spark, folder, "purchase_lines", ingest.ingest_purchase_lines)


def ingest_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalog table, replacing the previous one."""
    return _ingest(spark, folder, "product_catalog", ingest.ingest_product_catalog)


def ingest_contact_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-record contact table, replacing the previous one."""
    return _ingest(spark, folder, "contact_log", ingest.ingest_contact_log)


# --- streaming --------------------------------------------------------------------

def streaming_ingest_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines into a clean line table (each line once) and return it."""
    out = new_run_dir(spark, "stream-lines")
    streams.await_all(streams.start_line_ingest(spark, Tables(spark, folder).path("purchase_lines"), out))
    return spark.read.parquet(f"{out}/lines")


def streaming_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines into running per-customer totals and return them."""
    out = new_run_dir(spark, "stream-totals")
    streams.await_all(streams.start_customer_totals(spark, Tables(spark, folder).path("purchase_lines"), out))
    return streams.read_customer_totals(spark, out)


def streaming_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines into daily revenue by channel and return it."""
    out = new_run_dir(spark, "stream-daily")
    streams.await_all(streams.start_daily_revenue(spark, Tables(spark, folder).path("purchase_lines"), out))
    return streams.read_daily_revenue(spark, out)


# --- activity ---------------------------------------------------------------------

def approx_active_customers(spark: SparkSession, folder: str, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per calendar month (HyperLogLog++,
    one pass, fixed memory per month)."""
    lines = Tables(spark, folder).lines
    return (lines.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"))
            .agg(F.approx_count_distinct("customer_id", relative_error).cast("double").alias("active_customers")))
