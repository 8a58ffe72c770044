"""Cost-to-serve queries and the cost-to-serve job over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.operators import costs, rfm
from vestis.plans.segmentation import LINES_CTE, RFM_SCORES_SQL, sql_rounded_avg, sql_rounded_sum
from vestis.plans.store import StageStore
from vestis.sources import Tables, customer_lines, read_back, read_contacts, read_purchase_lines, write_table

OUTLET_SQL = "coalesce(discount_rate >= 0.4, false)"
MULTIPLIER_SQL = ("CASE category WHEN 'dresses' THEN 1.20 WHEN 'outerwear' THEN 1.15 WHEN 'footwear' THEN 1.10 "
                  "WHEN 'tops' THEN 1.00 WHEN 'bottoms' THEN 1.00 WHEN 'accessories' THEN 0.70 ELSE 1.0 END::DOUBLE")
RETURN_RATE_SQL = ("CASE category WHEN 'dresses' THEN 0.38 WHEN 'footwear' THEN 0.32 WHEN 'tops' THEN 0.28 "
                   "WHEN 'bottoms' THEN 0.25 WHEN 'outerwear' THEN 0.22 WHEN 'accessories' THEN 0.10 "
                   "ELSE 0.25 END::DOUBLE")
CAC_SQL = ("CASE channel WHEN 'paid_social' THEN 45 WHEN 'paid_search' THEN 38 WHEN 'store' THEN 25 "
           "WHEN 'referral' THEN 20 WHEN 'email' THEN 12 WHEN 'organic' THEN 8 ELSE 35 END::DOUBLE")

FULFILMENT_COST_SQL = "WITH" + LINES_CTE + f"""
SELECT customer_id,
       (count(*) FILTER (WHERE NOT {OUTLET_SQL})) * 8.5::DOUBLE
     + (count(*) FILTER (WHERE {OUTLET_SQL})) * (8.5::DOUBLE * (1 - 0.3::DOUBLE)) AS cost_fulfilment
FROM lines GROUP BY customer_id
"""

RETURN_COST_LOGGED_SQL = "WITH" + LINES_CTE + f"""
SELECT customer_id, coalesce(sum(returns * 12.0::DOUBLE * {MULTIPLIER_SQL}), 0.0)::DOUBLE AS cost_returns
FROM lines GROUP BY customer_id
"""

RETURN_COST_ESTIMATED_SQL = "WITH" + LINES_CTE + f"""
SELECT customer_id,
       coalesce(sum(quantity * {RETURN_RATE_SQL} * 12.0::DOUBLE * {MULTIPLIER_SQL}), 0.0)::DOUBLE AS cost_returns
FROM lines GROUP BY customer_id
"""

SERVICE_COST_LOGGED_SQL = "WITH" + LINES_CTE + """,
log AS (SELECT customer_id, sum(n_contacts) AS n FROM contact_log WHERE customer_id IS NOT NULL GROUP BY customer_id),
buyers AS (SELECT DISTINCT customer_id FROM lines)
SELECT coalesce(b.customer_id, log.customer_id) AS customer_id,
       coalesce(log.n * 6.5::DOUBLE, 0.0) AS cost_service
FROM buyers b FULL OUTER JOIN log ON b.customer_id = log.customer_id
"""

SERVICE_COST_ESTIMATED_SQL = "WITH" + LINES_CTE + """
SELECT customer_id,
       ((count(*) FILTER (WHERE NOT coalesce(is_drop, false))) * 0.3::DOUBLE
      + (count(*) FILTER (WHERE coalesce(is_drop, false))) * (0.3::DOUBLE * 2.5::DOUBLE)) * 6.5::DOUBLE
       AS cost_service
FROM lines GROUP BY customer_id
"""

CHANNEL_CTE = LINES_CTE + f""",
firsts AS (
  SELECT customer_id, arg_min(channel, line_id) FILTER (WHERE channel IS NOT NULL) AS channel,
         min(order_date) AS first_order
  FROM lines GROUP BY customer_id
),
acq AS (
  SELECT customer_id, channel, {CAC_SQL} AS cac, first_order,
         {CAC_SQL} * least(1.0, greatest(0.0,
            (12.0 - greatest(0.0, floor((epoch_us(snap.s) - epoch_us(first_order)) / 86400000000.0) / 30.44))
            / 12.0)) AS cost_acquisition
  FROM firsts, snap
)
"""

ACQUISITION_CHANNEL_SQL = "WITH" + CHANNEL_CTE + "SELECT customer_id, channel, cac FROM acq"
ACQUISITION_COST_SQL = "WITH" + CHANNEL_CTE + "SELECT customer_id, cost_acquisition FROM acq"

DISCOUNT_COST_SQL = "WITH" + LINES_CTE + """
SELECT customer_id, coalesce(sum(revenue * coalesce(discount_rate, 0.0)), 0.0)::DOUBLE AS cost_discounts
FROM lines GROUP BY customer_id
"""

PNL_CTE = CHANNEL_CTE + f""",
line_costs AS (
  SELECT customer_id,
         (count(*) FILTER (WHERE NOT {OUTLET_SQL})) * 8.5::DOUBLE
       + (count(*) FILTER (WHERE {OUTLET_SQL})) * (8.5::DOUBLE * (1 - 0.3::DOUBLE)) AS cost_fulfilment,
         coalesce(sum(returns * 12.0::DOUBLE * {MULTIPLIER_SQL}), 0.0)::DOUBLE AS cost_returns,
         coalesce(sum(revenue * coalesce(discount_rate, 0.0)), 0.0)::DOUBLE AS cost_discounts,
         coalesce(sum(round(revenue * 1e6)::BIGINT) / 1e6, 0.0)::DOUBLE AS gross_revenue
  FROM lines GROUP BY customer_id
),
log AS (SELECT customer_id, sum(n_contacts) * 6.5::DOUBLE AS cost_service
        FROM contact_log WHERE customer_id IS NOT NULL GROUP BY customer_id),
scores AS ({RFM_SCORES_SQL}),
comps AS (
  SELECT coalesce(c.customer_id, log.customer_id) AS customer_id,
         coalesce(c.cost_fulfilment, 0.0) AS cost_fulfilment,
         coalesce(c.cost_returns, 0.0) AS cost_returns,
         coalesce(log.cost_service, 0.0) AS cost_service,
         coalesce(a.cost_acquisition, 0.0) AS cost_acquisition,
         coalesce(c.cost_discounts, 0.0) AS cost_discounts,
         c.gross_revenue
  FROM line_costs c
  LEFT JOIN acq a ON a.customer_id = c.customer_id
  FULL OUTER JOIN log ON log.customer_id = c.customer_id
),
pnl AS (
  SELECT comps.customer_id, cost_fulfilment, cost_returns, cost_service, cost_acquisition, cost_discounts,
         cost_fulfilment + cost_returns + cost_service + cost_acquisition + cost_discounts AS total_cost_to_serve,
         gross_revenue, s.segment,
         gross_revenue - (cost_fulfilment + cost_returns + cost_service + cost_acquisition + cost_discounts)
           AS gross_margin,
         CASE WHEN gross_revenue <> 0 THEN round_even(
           (cost_fulfilment + cost_returns + cost_service + cost_acquisition + cost_discounts)
           / gross_revenue * 100, 1) END AS cts_pct_revenue
  FROM comps LEFT JOIN scores s ON s.customer_id = comps.customer_id
)
"""

CUSTOMER_PNL_SQL = "WITH" + PNL_CTE + "SELECT * FROM pnl"

SEGMENT_PNL_SQL = "WITH" + PNL_CTE + f""",
seg AS (
  SELECT segment, count(*)::BIGINT AS customers,
         {sql_rounded_sum("gross_revenue", 2)} AS total_revenue,
         {sql_rounded_sum("total_cost_to_serve", 2)} AS total_cts,
         {sql_rounded_sum("gross_margin", 2)} AS total_margin,
         {sql_rounded_avg("total_cost_to_serve", 2)} AS avg_cts_per_customer,
         {sql_rounded_avg("cts_pct_revenue", 2)} AS avg_cts_pct,
         {sql_rounded_avg("cost_fulfilment", 2)} AS avg_cost_fulfilment,
         {sql_rounded_avg("cost_returns", 2)} AS avg_cost_returns,
         {sql_rounded_avg("cost_service", 2)} AS avg_cost_service,
         {sql_rounded_avg("cost_discounts", 2)} AS avg_cost_discounts
  FROM pnl WHERE segment IS NOT NULL GROUP BY segment
)
SELECT *, CASE WHEN total_revenue <> 0 THEN round_even(total_margin / total_revenue * 100, 1) END AS margin_pct
FROM seg ORDER BY total_margin DESC, segment
"""

ACQUISITION_CHANNEL_SUMMARY_SQL = "WITH" + PNL_CTE + """
SELECT a.channel, count(*)::BIGINT AS customers, any_value(a.cac) AS cac,
       sum(a.cost_acquisition) AS acquisition_cost_left,
       sum(p.gross_revenue) AS gross_revenue, sum(p.gross_margin) AS gross_margin,
       avg(p.cts_pct_revenue) AS avg_cts_pct
FROM acq a LEFT JOIN pnl p ON p.customer_id = a.customer_id
GROUP BY a.channel
"""

CAMPAIGN_PNL_SQL = "WITH" + PNL_CTE + """,
pairs AS (SELECT DISTINCT campaign_id, customer_id FROM campaign_audience WHERE customer_id IS NOT NULL),
agg AS (
  SELECT pr.campaign_id, count(*)::BIGINT AS customers, count(p.gross_revenue)::BIGINT AS customers_with_history,
         coalesce(sum(p.gross_revenue), 0.0) AS gross_revenue,
         coalesce(sum(p.total_cost_to_serve), 0.0) AS total_cost_to_serve,
         coalesce(sum(p.gross_margin), 0.0) AS gross_margin
  FROM pairs pr LEFT JOIN pnl p ON p.customer_id = pr.customer_id GROUP BY pr.campaign_id
)
SELECT *, CASE WHEN gross_revenue <> 0 THEN round_even(gross_margin / gross_revenue * 100, 1) END AS margin_pct
FROM agg
"""


# --- queries --------------------------------------------------------------------

def _line_costs(t: Tables, **kw) -> DataFrame:
    lines = t.lines
    return costs.line_costs(lines, rfm.snapshot_value(lines), **kw)


def fulfilment_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer pick, pack and shipping cost."""
    return _line_costs(Tables(spark, folder)).select("customer_id", "cost_fulfilment")


def return_cost_logged(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer return cost from the recorded returned items."""
    return _line_costs(Tables(spark, folder), use_logged_returns=True).select("customer_id", "cost_returns")


def return_cost_estimated(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer return cost estimated from category return rates."""
    return _line_costs(Tables(spark, folder), use_logged_returns=False).select("customer_id", "cost_returns")


def service_cost_logged(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer service cost from the contact log."""
    t = Tables(spark, folder)
    return costs.service_cost_logged(t.lines, t.contacts)


def service_cost_estimated(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer service cost estimated from the lines, for runs without a log."""
    return _line_costs(Tables(spark, folder)).select(
        "customer_id", F.col("cost_service_estimated").alias("cost_service"))


def acquisition_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first recorded channel in export order and its acquisition cost."""
    return _line_costs(Tables(spark, folder)).select("customer_id", "channel", "cac")


def acquisition_cost(spark: SparkSession, folder: str) -> DataFrame:
    """The acquisition cost each customer still carries."""
    return _line_costs(Tables(spark, folder)).select("customer_id", "cost_acquisition")


def discount_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer margin given away through discounts."""
    return _line_costs(Tables(spark, folder)).select("customer_id", "cost_discounts")


def pnl_frames(t: Tables, scores: DataFrame | None = None):
    """(line costs, customer P&L) for the tables of ``t``."""
    lines = t.lines
    snap = rfm.snapshot_value(lines)
    line_costs = costs.line_costs(lines, snap)
    if scores is None:
        scores = rfm.rfm_scores(lines, snapshot=snap)
    return line_costs, costs.customer_pnl(line_costs, scores, t.contacts)


def customer_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer P&L with logged returns and logged service."""
    return pnl_frames(Tables(spark, folder))[1]


def segment_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Cost-to-serve P&L per RFM segment."""
    return costs.segment_pnl(customer_pnl(spark, folder))


def acquisition_channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, acquisition cost left, revenue and margin per acquisition channel."""
    line_costs, pnl = pnl_frames(Tables(spark, folder))
    return costs.channel_summary(line_costs, pnl)


def campaign_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Cost-to-serve P&L of each campaign list's customers, to price a campaign
    before sending it."""
    t = Tables(spark, folder)
    return costs.campaign_pnl(t.audience, pnl_frames(t)[1])


def run_cost_to_serve_job(spark: SparkSession, lines_path: str, contacts_path: str | None,
                          out_dir: str, scores: DataFrame | None = None) -> DataFrame:
    """The cost-to-serve job: cost every customer of the lines (and of the
    contact log when given), write ``customer_costs`` and ``segment_costs``
    under ``out_dir`` and return the written customer table."""
    lines = customer_lines(read_purchase_lines(spark, lines_path))
    snap = rfm.snapshot_value(lines)
    contacts = read_contacts(spark, contacts_path) if contacts_path else None
    if scores is None:
        scores = rfm.rfm_scores(lines, snapshot=snap)
    pnl = costs.customer_pnl(costs.line_costs(lines, snap), scores, contacts)
    write_table(pnl, f"{out_dir}/customer_costs")
    saved = read_back(spark, f"{out_dir}/customer_costs")
    write_table(costs.segment_pnl(saved), f"{out_dir}/segment_costs")
    return saved


def cost_to_serve_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cost-to-serve job on ``folder`` into the stage store, where the profit map reads it."""
    t = Tables(spark, folder)
    return run_cost_to_serve_job(spark, t.path("purchase_lines"), t.path("contact_log"),
                                 StageStore(spark, t).root)
