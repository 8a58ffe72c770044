"""Acquisition cohorts: how many of each first-purchase month's customers
are still buying in each following month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_index(ts: str | Column) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.year(c) * 12 + F.month(c) - 1


def cohort_retention(lines: DataFrame, horizon_months: int = 12) -> DataFrame:
    """cohort_month, months_since_first (0..horizon), customers, cohort_size,
    retention: customers of the cohort with a line in that month, over the
    cohort's size.  ``lines`` must exclude null customers."""
    active = lines.groupBy("customer_id", month_index("order_date").alias("m")).agg(F.lit(1).alias("_one"))
    first = active.groupBy("customer_id").agg(F.min("m").alias("m0"))
    sizes = first.groupBy("m0").agg(F.count(F.lit(1)).alias("cohort_size"))
    steps = (active.join(first, "customer_id")
             .withColumn("k", F.col("m") - F.col("m0"))
             .where(F.col("k").between(0, horizon_months))
             .groupBy("m0", "k").agg(F.count(F.lit(1)).alias("customers")))
    out = steps.join(sizes, "m0")
    month = F.make_date((F.col("m0") / 12).cast("int"), (F.col("m0") % 12 + 1).cast("int"), F.lit(1))
    return out.select(
        month.alias("cohort_month"), F.col("k").cast("int").alias("months_since_first"),
        F.col("customers").cast("long"), F.col("cohort_size").cast("long"),
        (F.col("customers") / F.col("cohort_size")).cast("double").alias("retention"),
    ).orderBy("cohort_month", "months_since_first")
