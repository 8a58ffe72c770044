"""What each product earns after the costs that its purchases caused."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import flag, money_sum
from vestis.operators.costs import discounts_expr, fulfilment_expr, returns_expr

CONTACT_DAYS = 30


def contacts_by_purchase(lines: DataFrame, contacts: DataFrame, days: int = CONTACT_DAYS) -> DataFrame:
    """customer_id, order_date, n_contacts: each contact with the customer's latest
    purchase at or before it, if less than ``days`` days earlier, else with a null one.

    The latest purchase is sought within the day of the contact and then among the
    last purchases of earlier days.  So an account with a large share of the lines is
    dealt out by day, and no task orders more than the days of a customer."""
    bought = lines.select("customer_id", F.col("order_date").alias("at"), F.col("order_date").alias("bought"),
                          F.lit(None).cast("long").alias("n_contacts")).distinct()
    asked = (contacts.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.col("contacted_at").alias("at"))
             .agg(F.lit(None).cast("timestamp_ntz").alias("bought"), F.coalesce(F.sum("n_contacts"), F.lit(0)).alias("n_contacts")))
    moments = bought.unionByName(asked).withColumn("day", F.to_date("at"))
    by_day = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (moments.groupBy("customer_id", "day").agg(F.max("bought").alias("last"))
               .select("customer_id", "day", F.max("last").over(by_day).alias("earlier")))
    so_far = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.coalesce("same_day", "earlier")
    return (moments.withColumn("same_day", F.max("bought").over(so_far)).where(F.col("n_contacts").isNotNull())
            .join(earlier, ["customer_id", "day"])
            .select("customer_id", F.when(F.col("at") < latest + F.expr(f"INTERVAL {days} DAYS"), latest).alias("order_date"),
                    "n_contacts"))


def contacts_by_product(lines: DataFrame, contacts: DataFrame, days: int = CONTACT_DAYS) -> DataFrame:
    """product_id, contacts: a purchase's contacts are shared equally among its lines.
    Contacts that no purchase caused have a null product."""
    caused = contacts_by_purchase(lines, contacts, days)
    purchases = caused.where(F.col("order_date").isNotNull()).groupBy("customer_id", "order_date").agg(F.sum("n_contacts").alias("n"))
    among = F.count(F.lit(1)).over(Window.partitionBy("customer_id", "order_date"))
    shared = (lines.select("customer_id", "order_date", "product_id").join(purchases, ["customer_id", "order_date"])
              .select("product_id", (F.col("n") / among).alias("share")))
    others = caused.where(F.col("order_date").isNull()).select(
        F.lit(None).cast("string").alias("product_id"), F.col("n_contacts").cast("double").alias("share"))
    return shared.unionByName(others).groupBy("product_id").agg(F.sum("share").alias("contacts"))


def product_pnl(lines: DataFrame, contacts: DataFrame, cost_per_contact: float = P.SERVICE_COST_PER_CONTACT) -> DataFrame:
    """Revenue, costs and margin of every product.

    ``lines`` must exclude null customers.  A row with a null product takes lines
    without one and contacts that belong to no purchase, so revenue and costs add
    up to those of all customers."""
    own = lines.groupBy(F.col("product_id").alias("sold")).agg(
        F.max(flag("is_drop")).alias("is_drop"), F.count(F.lit(1)).alias("lines"), money_sum("revenue").alias("gross_revenue"),
        fulfilment_expr(lines).alias("cost_fulfilment"), returns_expr(lines).alias("cost_returns"),
        discounts_expr(lines).alias("cost_discounts"))
    asked = contacts_by_product(lines, contacts)
    or_zero = lambda name: F.coalesce(name, F.lit(0.0)).alias(name)
    costs = ["cost_fulfilment", "cost_returns", "cost_service", "cost_discounts"]
    total = sum((F.col(c) for c in costs[1:]), F.col(costs[0]))
    return (own.join(asked, F.col("sold").eqNullSafe(F.col("product_id")), "full")
            .select(F.coalesce("sold", "product_id").alias("product_id"), flag("is_drop").alias("is_drop"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), *map(or_zero, ("gross_revenue", "contacts")),
                    *map(or_zero, ("cost_fulfilment", "cost_returns", "cost_discounts")))
            .withColumn("cost_service", F.col("contacts") * F.lit(float(cost_per_contact)))
            .withColumn("total_cost_to_serve", total)
            .select("product_id", "is_drop", "lines", "gross_revenue", "contacts", *costs, "total_cost_to_serve",
                    (F.col("gross_revenue") - F.col("total_cost_to_serve")).alias("gross_margin")))
