"""What customers buy together and what campaigns bring in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vestis.functions.expr import money_sum

ATTRIBUTION_DAYS = 14


def category_affinity(lines: DataFrame) -> DataFrame:
    """How much likelier buyers of one category are to buy another than customers at large.

    ``lift`` is the share of ``category_a``'s buyers who also bought
    ``category_b``, over the share of all customers who did.  Category text is
    compared in lower case without outer spaces; lines without a customer or a
    category are left out.  Customers with the same set of categories are
    counted together before pairs are formed, so the pairs depend on the number
    of distinct sets and not on the number of customers."""
    category = F.trim(F.lower("category"))
    sets = (lines.where(F.col("customer_id").isNotNull() & (category != ""))
            .groupBy("customer_id").agg(F.sort_array(F.collect_set(category)).alias("categories"))
            .groupBy("categories").agg(F.count(F.lit(1)).alias("n")))
    buyers = (sets.select(F.explode("categories").alias("category"), "n")
              .groupBy("category").agg(F.sum("n").alias("buyers")))
    both = (sets.select("categories", F.explode("categories").alias("category_a"), "n")
            .select("category_a", F.explode("categories").alias("category_b"), "n")
            .where("category_a <> category_b")
            .groupBy("category_a", "category_b").agg(F.sum("n").alias("buyers_both")))
    of = lambda side: buyers.select(F.col("category").alias(f"category_{side}"), F.col("buyers").alias(f"buyers_{side}"))
    everyone = sets.agg(F.sum("n").alias("everyone"))
    return (both.join(of("a"), "category_a").join(of("b"), "category_b").crossJoin(F.broadcast(everyone))
            .select("category_a", "category_b", "buyers_a", "buyers_b", "buyers_both",
                    ((F.col("buyers_both") / F.col("buyers_a")) / (F.col("buyers_b") / F.col("everyone"))).alias("lift")))


def campaign_attribution(lines: DataFrame, audience: DataFrame, days: int = ATTRIBUTION_DAYS) -> DataFrame:
    """Customers, purchases and net revenue that each campaign list brought in.

    A line is credited to its customer's latest listing of the ``days`` before
    it (of several at one time, the lowest campaign id), and each ``line_id``
    once.  Every campaign has a row.

    A listing holds until the customer's next one.  It is joined to lines by
    customer and day, so the lines of one large account are dealt by day.  Days make
    many rows of a small list, so both sides are shuffled and none is broadcast."""
    listed = audience.where(F.col("customer_id").isNotNull())
    ends = F.col("added_at") + F.expr(f"INTERVAL {days} DAYS")
    following = F.lead("added_at").over(Window.partitionBy("customer_id").orderBy("added_at"))
    held = (listed.groupBy("customer_id", "added_at").agg(F.min("campaign_id").alias("campaign_id"))
            .select("customer_id", "campaign_id", "added_at", F.least(ends, following).alias("until"))
            .withColumn("day", F.explode(F.sequence(F.to_date("added_at"), F.to_date("until")))))
    net = F.col("revenue") * (1 - F.coalesce("discount_rate", F.lit(0.0)))
    bought = lines.select("line_id", "customer_id", "order_date", net.alias("net"), F.to_date("order_date").alias("day"))
    credited = (bought.join(held.hint("merge"), ["customer_id", "day"])
                .where((F.col("order_date") >= F.col("added_at")) & (F.col("order_date") < F.col("until")))
                .dropDuplicates(["line_id"])
                .groupBy("campaign_id").agg(F.count_distinct("customer_id").alias("buyers"),
                                            F.count(F.lit(1)).alias("lines"), money_sum("net").alias("net_revenue")))
    campaigns = audience.groupBy("campaign_id").agg(F.count_distinct("customer_id").alias("listed_customers"))
    none = F.lit(0).cast("long")
    return campaigns.join(credited, "campaign_id", "left").select(
        "campaign_id", "listed_customers", F.coalesce("buyers", none).alias("buyers"),
        F.coalesce("lines", none).alias("lines"), F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue"))
