"""Cost to serve: what each customer costs beyond the goods they buy.

Five components per customer: fulfilment, returns, customer service,
not-yet-amortised acquisition cost and discounts given away.  Per-order rates
are charged per purchase line.  All line-based components come from one
grouped aggregate over the lines; the contact log is aggregated separately and
joined with a full outer join, so customers who contacted service without
buying still get a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import (
    flag, lookup, money_sum, round_half_even, rounded_avg, rounded_sum, ts_lit, whole_days,
)
from vestis.operators.rfm import is_outlet

COMPONENTS = ["cost_fulfilment", "cost_returns", "cost_service", "cost_acquisition", "cost_discounts"]
PNL_COLUMNS = ["customer_id", *COMPONENTS, "total_cost_to_serve", "gross_revenue", "segment",
               "gross_margin", "cts_pct_revenue"]


def _outlet(lines: DataFrame, threshold: float) -> Column:
    """A supplied is_outlet column wins; otherwise derive it from the discount."""
    if "is_outlet" in lines.columns:
        return flag("is_outlet")
    if "discount_rate" in lines.columns:
        return is_outlet(threshold)
    return F.lit(False)


def _quantity(lines: DataFrame) -> Column:
    return F.col("quantity") if "quantity" in lines.columns else F.lit(1)


def fulfilment_expr(lines: DataFrame, cost_per_line: float = P.FULFILMENT_PER_LINE,
                    outlet_saving: float = P.OUTLET_FULFILMENT_SAVING,
                    threshold: float = P.OUTLET_DISCOUNT_THRESHOLD) -> Column:
    outlet = _outlet(lines, threshold)
    return (F.count_if(~outlet) * F.lit(cost_per_line)
            + F.count_if(outlet) * F.lit(cost_per_line * (1.0 - outlet_saving))).cast("double")


def return_items(lines: DataFrame, use_logged: bool = True,
                 return_rates: Mapping[str, float] = P.CATEGORY_RETURN_RATES,
                 default_rate: float = P.DEFAULT_RETURN_RATE) -> Column:
    """Items returned per line: the logged count when there is a returns column
    (and ``use_logged``), else quantity x the category's return rate."""
    if use_logged and "returns" in lines.columns:
        return F.col("returns").cast("double")
    rate = (lookup(return_rates, "category", default_rate) if "category" in lines.columns
            else F.lit(float(default_rate)))
    return _quantity(lines).cast("double") * rate


def returns_expr(lines: DataFrame, use_logged: bool = True,
                 cost_per_item: float = P.RETURN_COST_PER_ITEM,
                 multipliers: Mapping[str, float] = P.CATEGORY_RETURN_MULTIPLIERS,
                 default_multiplier: float = P.DEFAULT_RETURN_MULTIPLIER, **rate_kw) -> Column:
    mult = (lookup(multipliers, "category", default_multiplier) if "category" in lines.columns
            else F.lit(float(default_multiplier)))
    per_line = return_items(lines, use_logged, **rate_kw) * F.lit(float(cost_per_item)) * mult
    return F.coalesce(money_sum(per_line), F.lit(0.0))


def estimated_service_expr(lines: DataFrame, cost_per_contact: float = P.SERVICE_COST_PER_CONTACT,
                           contacts_per_line: float = P.EXPECTED_CONTACTS_PER_LINE,
                           drop_factor: float = P.DROP_CONTACT_FACTOR) -> Column:
    drop = flag("is_drop") if "is_drop" in lines.columns else F.lit(False)
    contacts = (F.count_if(~drop) * F.lit(contacts_per_line)
                + F.count_if(drop) * F.lit(contacts_per_line * drop_factor))
    return (contacts * F.lit(cost_per_contact)).cast("double")


def discounts_expr(lines: DataFrame) -> Column:
    if "discount_rate" not in lines.columns:
        return F.lit(0.0)
    return F.coalesce(money_sum(F.col("revenue") * F.coalesce(F.col("discount_rate"), F.lit(0.0))), F.lit(0.0))


def first_channel_expr(lines: DataFrame, order_col: str | None = None) -> Column:
    """The channel of the earliest line with a channel, in export order.

    Export order is ``line_id`` when present (or ``order_col``), otherwise
    (order_date, channel).  Null when the customer has no channel at all.
    """
    if "channel" not in lines.columns:
        return F.lit(None).cast("string")
    key = order_col or ("line_id" if "line_id" in lines.columns else "order_date")
    picked = F.min(F.when(F.col("channel").isNotNull(), F.struct(F.col(key).alias("k"), F.col("channel").alias("c"))))
    return picked["c"]


def cac_expr(channel: Column, cac_by_channel: Mapping[str, float] = P.CAC_BY_CHANNEL,
             default_cac: float = P.DEFAULT_CAC) -> Column:
    return lookup(cac_by_channel, channel, default_cac)


def unamortised(cac: Column, first_order: Column, snapshot: dt.datetime,
                months: int = P.CAC_AMORTISATION_MONTHS, days_per_month: float = P.DAYS_PER_MONTH) -> Column:
    """The part of ``cac`` not yet amortised: cac x clip((months - m) / months, 0, 1)
    with m = max(0, whole days since the first order / days_per_month)."""
    m = F.greatest(F.lit(0.0), whole_days(first_order, ts_lit(snapshot)) / F.lit(days_per_month))
    share = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.lit(float(months)) - m) / F.lit(float(months))))
    return (cac * share).cast("double")


def line_costs(lines: DataFrame, snapshot: dt.datetime, use_logged_returns: bool = True,
               threshold: float = P.OUTLET_DISCOUNT_THRESHOLD,
               cac_by_channel: Mapping[str, float] = P.CAC_BY_CHANNEL,
               default_cac: float = P.DEFAULT_CAC, cost_per_line: float = P.FULFILMENT_PER_LINE,
               outlet_saving: float = P.OUTLET_FULFILMENT_SAVING, cost_per_return: float = P.RETURN_COST_PER_ITEM,
               cost_per_contact: float = P.SERVICE_COST_PER_CONTACT) -> DataFrame:
    """Every line-based cost component per customer, in one aggregate.

    Columns: customer_id, cost_fulfilment, cost_returns, cost_service_estimated,
    channel, cac, cost_acquisition, cost_discounts, gross_revenue.
    ``lines`` must exclude null customers.
    """
    agg = lines.groupBy("customer_id").agg(
        fulfilment_expr(lines, cost_per_line, outlet_saving, threshold).alias("cost_fulfilment"),
        returns_expr(lines, use_logged_returns, cost_per_return).alias("cost_returns"),
        estimated_service_expr(lines, cost_per_contact).alias("cost_service_estimated"),
        first_channel_expr(lines).alias("channel"),
        F.min("order_date").alias("_first_order"),
        discounts_expr(lines).alias("cost_discounts"),
        F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("gross_revenue"),
    )
    return agg.select(
        "customer_id", "cost_fulfilment", "cost_returns", "cost_service_estimated", "channel",
        cac_expr(F.col("channel"), cac_by_channel, default_cac).alias("cac"),
        unamortised(cac_expr(F.col("channel"), cac_by_channel, default_cac), F.col("_first_order"), snapshot)
        .alias("cost_acquisition"),
        "cost_discounts", "gross_revenue",
    )


def logged_service(contacts: DataFrame, cost_per_contact: float = P.SERVICE_COST_PER_CONTACT) -> DataFrame:
    """Per customer service cost from the contact log (null customers dropped,
    every record counted)."""
    return (contacts.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg((F.coalesce(F.sum("n_contacts"), F.lit(0)) * F.lit(cost_per_contact)).cast("double")
                 .alias("cost_service")))


def service_cost_logged(lines: DataFrame, contacts: DataFrame, **kw) -> DataFrame:
    """Service cost for every customer of the lines or of the log; 0 without records."""
    buyers = lines.select("customer_id").distinct()
    return (buyers.join(logged_service(contacts, **kw), "customer_id", "full")
            .select("customer_id", F.coalesce("cost_service", F.lit(0.0)).alias("cost_service")))


def customer_pnl(costs: DataFrame, scores: DataFrame | None, contacts: DataFrame | None = None,
                 cost_per_contact: float = P.SERVICE_COST_PER_CONTACT) -> DataFrame:
    """Per customer P&L from :func:`line_costs`, the contact log and RFM scores.

    With a contact log (even an empty one) service cost is logged and
    log-only customers get a row with null revenue, margin and segment;
    without one it is estimated from the lines.
    """
    if contacts is not None:
        base = costs.join(logged_service(contacts, cost_per_contact), "customer_id", "full")
        service = F.coalesce(F.col("cost_service"), F.lit(0.0))
    else:
        base = costs
        service = F.col("cost_service_estimated")
    comps = base.select(
        "customer_id",
        F.coalesce("cost_fulfilment", F.lit(0.0)).alias("cost_fulfilment"),
        F.coalesce("cost_returns", F.lit(0.0)).alias("cost_returns"),
        service.alias("cost_service"),
        F.coalesce("cost_acquisition", F.lit(0.0)).alias("cost_acquisition"),
        F.coalesce("cost_discounts", F.lit(0.0)).alias("cost_discounts"),
        "gross_revenue",
    )
    total = sum((F.col(c) for c in COMPONENTS[1:]), F.col(COMPONENTS[0]))
    comps = comps.withColumn("total_cost_to_serve", total.cast("double"))
    if scores is not None:
        comps = comps.join(scores.select("customer_id", "segment"), "customer_id", "left")
    else:
        comps = comps.withColumn("segment", F.lit(None).cast("string"))
    return comps.select(
        "customer_id", *COMPONENTS, "total_cost_to_serve", "gross_revenue", "segment",
        (F.col("gross_revenue") - F.col("total_cost_to_serve")).alias("gross_margin"),
        F.when(F.col("gross_revenue") != 0,
               round_half_even(F.col("total_cost_to_serve") / F.col("gross_revenue") * F.lit(100.0), 1))
        .alias("cts_pct_revenue"),
    )


def segment_pnl(pnl: DataFrame) -> DataFrame:
    """Cost-to-serve P&L per RFM segment, by total margin descending."""
    out = pnl.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        rounded_sum("gross_revenue", 2).alias("total_revenue"),
        rounded_sum("total_cost_to_serve", 2).alias("total_cts"),
        rounded_sum("gross_margin", 2).alias("total_margin"),
        rounded_avg("total_cost_to_serve", 2).alias("avg_cts_per_customer"),
        rounded_avg("cts_pct_revenue", 2).alias("avg_cts_pct"),
        rounded_avg("cost_fulfilment", 2).alias("avg_cost_fulfilment"),
        rounded_avg("cost_returns", 2).alias("avg_cost_returns"),
        rounded_avg("cost_service", 2).alias("avg_cost_service"),
        rounded_avg("cost_discounts", 2).alias("avg_cost_discounts"),
    )
    out = out.withColumn(
        "margin_pct",
        F.when(F.col("total_revenue") != 0,
               round_half_even(F.col("total_margin") / F.col("total_revenue") * F.lit(100.0), 1)))
    return out.orderBy(F.col("total_margin").desc(), F.col("segment").asc())


def channel_summary(costs: DataFrame, pnl: DataFrame) -> DataFrame:
    """Per acquisition channel (null channel its own group): customers, their
    cac, acquisition cost still carried, revenue, margin and mean cost share."""
    joined = costs.select("customer_id", "channel", "cac", "cost_acquisition").join(
        pnl.select("customer_id", "gross_revenue", "gross_margin", "cts_pct_revenue"), "customer_id", "left")
    return joined.groupBy("channel").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.first("cac", ignorenulls=True).alias("cac"),
        F.coalesce(F.sum("cost_acquisition"), F.lit(0.0)).alias("acquisition_cost_left"),
        money_sum("gross_revenue").alias("gross_revenue"),
        money_sum("gross_margin").alias("gross_margin"),
        F.avg("cts_pct_revenue").alias("avg_cts_pct"),
    )


def campaign_pnl(audience: DataFrame, pnl: DataFrame) -> DataFrame:
    """Per campaign list: distinct listed customers, how many have purchase
    history, and their summed revenue, cost to serve and margin with the
    margin share of revenue (1 decimal, null at zero revenue)."""
    pairs = (audience.where(F.col("customer_id").isNotNull())
             .select("campaign_id", "customer_id").distinct())
    joined = pairs.join(pnl.select("customer_id", "gross_revenue", "total_cost_to_serve", "gross_margin"),
                        "customer_id", "left")
    agg = joined.groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count("gross_revenue").cast("long").alias("customers_with_history"),
        F.coalesce(money_sum("gross_revenue"), F.lit(0.0)).alias("gross_revenue"),
        F.coalesce(money_sum("total_cost_to_serve"), F.lit(0.0)).alias("total_cost_to_serve"),
        F.coalesce(money_sum("gross_margin"), F.lit(0.0)).alias("gross_margin"),
    )
    return agg.withColumn(
        "margin_pct",
        F.when(F.col("gross_revenue") != 0,
               round_half_even(F.col("gross_margin") / F.col("gross_revenue") * F.lit(100.0), 1)))
