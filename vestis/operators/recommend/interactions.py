"""Implicit-feedback interaction weights and recommender routing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.operators.rfm import is_outlet


def interaction_weights(lines: DataFrame, outlet_threshold: float = P.OUTLET_DISCOUNT_THRESHOLD,
                        outlet_weight: float = P.INTERACTION_OUTLET_WEIGHT) -> DataFrame:
    """customer_id, product_id, weight: per line ln(1 + quantity x net revenue)
    (null discount as 0), x ``outlet_weight`` for outlet lines, summed per pair.
    A line adds 0 when quantity or revenue is null or quantity x net <= -1."""
    has_discount = "discount_rate" in lines.columns
    net = (F.col("revenue") * (F.lit(1.0) - F.coalesce(F.col("discount_rate"), F.lit(0.0)))
           if has_discount else F.col("revenue"))
    qty = F.col("quantity") if "quantity" in lines.columns else F.lit(1)
    x = qty.cast("double") * net
    base = F.when(x > -1, F.log1p(x)).otherwise(F.lit(0.0))
    outlet = is_outlet(outlet_threshold) if has_discount else F.lit(False)
    line_w = F.when(outlet, base * F.lit(outlet_weight)).otherwise(base)
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy("customer_id", "product_id")
            .agg(F.sum(F.coalesce(line_w, F.lit(0.0))).alias("weight")))


def distinct_products(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("product_id").isNotNull())
            .groupBy("customer_id").agg(F.count_distinct("product_id").alias("distinct_products")))


def route_audience(audience: DataFrame, lines: DataFrame,
                   min_products: int = P.COLLABORATIVE_MIN_PRODUCTS) -> DataFrame:
    """customer_id, distinct_products, route for every audience customer:
    'collaborative' with at least ``min_products`` distinct products bought,
    else 'content_based'."""
    counts = distinct_products(lines)
    joined = audience.select("customer_id").join(counts, "customer_id", "left")
    n = F.coalesce("distinct_products", F.lit(0)).cast("long")
    return joined.select(
        "customer_id", n.alias("distinct_products"),
        F.when(n >= min_products, F.lit("collaborative")).otherwise(F.lit("content_based")).alias("route"))
