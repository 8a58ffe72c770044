"""What customers did after they had been placed in a quadrant or on a campaign list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import money_sum
from vestis.operators.costs import discounts_expr, fulfilment_expr, logged_service, returns_expr
from vestis.operators.rfm import is_outlet

CAMPAIGN_DAYS = 14


def quadrant_kpis(quadrants: DataFrame, lines: DataFrame, contacts: DataFrame) -> DataFrame:
    """The figures that campaign briefs aim at, for each quadrant's customers.

    ``quadrants`` has customer_id and quadrant; ``lines`` and ``contacts`` are what
    followed.  Every quadrant has a row, and a share of nothing is null."""
    outlet = is_outlet()
    both_known = F.col("returns").isNotNull() & F.col("quantity").isNotNull()
    activity = lines.groupBy("customer_id").agg(
        (F.min("order_date") < F.max("order_date")).alias("again"),
        money_sum("revenue").alias("revenue"), money_sum(F.when(outlet, F.col("revenue"))).alias("outlet"),
        F.sum(F.when(both_known, F.col("returns"))).alias("returned"),
        F.sum(F.when(both_known, F.col("quantity"))).alias("sold"),
        (fulfilment_expr(lines) + returns_expr(lines) + discounts_expr(lines)).alias("costs"))
    customers = (quadrants.select("customer_id", "quadrant").join(activity, "customer_id", "left")
                 .join(logged_service(contacts), "customer_id", "left"))
    total = lambda name: F.coalesce(money_sum(name), F.lit(0.0)).alias(name)
    sums = customers.groupBy("quadrant").agg(
        F.count(F.lit(1)).alias("customers"), F.count("again").alias("active"), F.count_if("again").alias("repeated"),
        *map(total, ("revenue", "outlet", "costs", "cost_service")),
        F.sum("returned").alias("returned"), F.sum("sold").alias("sold"))
    every = quadrants.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, P.QUADRANTS))).alias("quadrant"))
    ratio = lambda part, whole, name: F.try_divide(part, F.col(whole)).cast("double").alias(name)
    return every.join(sums, "quadrant", "left").select(
        "quadrant", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        ratio(F.col("active"), "customers", "retention_rate"), ratio(F.col("repeated"), "customers", "repeat_purchase_rate"),
        ratio(F.col("revenue") - F.col("outlet"), "revenue", "full_price_revenue_share"),
        ratio(F.col("returned"), "sold", "return_rate"), F.coalesce("outlet", F.lit(0.0)).alias("outlet_revenue"),
        ratio(F.col("revenue") - F.col("costs") - F.col("cost_service"), "customers", "margin_per_customer"))


def campaign_uplift(lines: DataFrame, audience: DataFrame, segments: DataFrame, days: int = CAMPAIGN_DAYS) -> DataFrame:
    """Net revenue of listed customers beyond what unlisted ones of their segment spent.

    A listed customer is watched for ``days`` whole days from the day after the first
    listing for the campaign.  The unlisted customers' mean over the same days is what
    the customer would have been expected to spend.  Periods are whole days, so the
    comparison needs only the unlisted customers' total per segment and day.

    ``segments`` has customer_id and segment; customers outside it play no part, and
    each ``line_id`` counts once."""
    on_lists = audience.where(F.col("customer_id").isNotNull())
    listed = (on_lists.groupBy("campaign_id", "customer_id").agg(F.min("added_at").alias("first"))
              .select("campaign_id", "customer_id", F.date_add(F.to_date("first"), 1).alias("start"))
              .join(segments.select("customer_id", "segment"), "customer_id"))
    unlisted = segments.select("customer_id", "segment").join(on_lists, "customer_id", "left_anti")
    first, last = listed.agg(F.min("start"), F.max("start")).first()
    in_reach = (F.col("order_date") >= F.lit(first).cast("date")) & (F.col("order_date") < F.date_add(F.lit(last).cast("date"), days))
    net = F.col("revenue") * (1 - F.coalesce("discount_rate", F.lit(0.0)))
    daily = (lines.where(in_reach).select("line_id", "customer_id", F.to_date("order_date").alias("day"), net.alias("net"))
             .join(segments.select("customer_id"), "customer_id", "left_semi").dropDuplicates(["line_id"])
             .groupBy("customer_id", "day").agg(money_sum("net").alias("net")))
    watched = (F.col("day") >= F.col("start")) & (F.col("day") < F.date_add("start", days))
    group = ["campaign_id", "segment"]
    earned = (listed.join(daily, "customer_id").where(watched)
              .groupBy(*group).agg(money_sum("net").alias("net_revenue")))
    others = (unlisted.join(daily, "customer_id", "left").groupBy("segment", "day").agg(money_sum("net").alias("net")))
    sizes = unlisted.groupBy("segment").agg(F.count(F.lit(1)).alias("unlisted_customers"))
    starts = listed.groupBy(*group, "start").agg(F.count(F.lit(1)).alias("n"))
    expected = (starts.join(others, "segment").where(watched)
                .groupBy(*group).agg(F.sum(F.col("n") * F.col("net")).alias("others_net")))
    zero = F.lit(0.0)
    mean = F.try_divide(F.coalesce("others_net", zero), F.col("unlisted_customers")).alias("expected_revenue")
    return (starts.groupBy(*group).agg(F.sum("n").alias("listed_customers"))
            .join(earned, group, "left").join(expected, group, "left").join(sizes, "segment", "left")
            .select(*group, "listed_customers", F.coalesce("unlisted_customers", F.lit(0)).cast("long").alias("unlisted_customers"),
                    F.coalesce("net_revenue", zero).alias("net_revenue"), mean)
            .withColumn("uplift", F.col("net_revenue") - F.col("expected_revenue")))
