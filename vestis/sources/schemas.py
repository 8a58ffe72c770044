"""Declared schemas of the input tables.

Inputs are read with these schemas, never inferred.  ``REQUIRED`` lists the
columns without which a table cannot be used; the other columns are optional
and operators pick formulas by whether they are present.
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASE_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("discount_rate", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("is_drop", T.BooleanType()),
    T.StructField("channel", T.StringType()),
    T.StructField("returns", T.IntegerType()),
    T.StructField("season", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("discount_rate", T.DoubleType()),
    T.StructField("is_drop", T.BooleanType()),
    T.StructField("margin_pct", T.DoubleType()),
])

REVENUE_LABELS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("forward_revenue_12m", T.DoubleType()),
])

CONTACT_LOG = T.StructType([
    T.StructField("contact_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("contacted_at", T.TimestampNTZType()),
    T.StructField("n_contacts", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

CAMPAIGN_AUDIENCE = T.StructType([
    T.StructField("campaign_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "purchase_lines": PURCHASE_LINES,
    "product_catalog": PRODUCT_CATALOG,
    "revenue_labels": REVENUE_LABELS,
    "contact_log": CONTACT_LOG,
    "campaign_audience": CAMPAIGN_AUDIENCE,
}

REQUIRED = {
    "purchase_lines": ("customer_id", "order_date", "revenue"),
    "product_catalog": ("product_id", "price"),
    "revenue_labels": ("customer_id", "forward_revenue_12m"),
    "contact_log": ("customer_id", "n_contacts"),
    "campaign_audience": ("customer_id",),
}
