"""Jobs that look back on past runs and campaigns: did the customers do what was hoped for?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import ts_lit
from vestis.functions.ranking import materialise
from vestis.operators import effects, rfm
from vestis.plans.costing import MULTIPLIER_SQL, OUTLET_SQL
from vestis.plans.profitmap import PROFIT_QUADRANTS_STANDIN_SQL, StandinRun
from vestis.plans.segmentation import LINES_CTE, RFM_SCORES_LAPSED_WORST_SQL, sql_as_of
from vestis.session import new_run_dir
from vestis.sources import Tables, write_table

PAST_RUN = dt.datetime(2026, 3, 10)
BEFORE_CAMPAIGNS = dt.datetime(2026, 5, 11)

# --- reference SQL -------------------------------------------------------------

_PAST_RUN_SQL = f"TIMESTAMP '{PAST_RUN}'"

CAMPAIGN_KPIS_SQL = f"""
WITH quads AS ({sql_as_of(PROFIT_QUADRANTS_STANDIN_SQL, _PAST_RUN_SQL)}),
{LINES_CTE},
later AS (
  SELECT q.quadrant, l.*, {OUTLET_SQL} AS outlet FROM lines l JOIN quads q ON q.customer_id = l.customer_id
  WHERE l.order_date >= {_PAST_RUN_SQL}
),
by_customer AS (SELECT quadrant, customer_id, count(DISTINCT order_date) AS dates FROM later GROUP BY 1, 2),
loyal AS (SELECT quadrant, count(*) AS active, count(*) FILTER (WHERE dates > 1) AS repeated FROM by_customer GROUP BY 1),
sums AS (
  SELECT quadrant, coalesce(sum(revenue), 0.0) AS revenue, coalesce(sum(revenue) FILTER (WHERE outlet), 0.0) AS outlet_revenue,
         coalesce(sum(revenue) FILTER (WHERE NOT outlet), 0.0) AS full_price,
         sum(returns) FILTER (WHERE quantity IS NOT NULL) AS returned, sum(quantity) FILTER (WHERE returns IS NOT NULL) AS sold,
         sum(CASE WHEN outlet THEN 5.95 ELSE 8.5 END) + coalesce(sum(returns * 12.0 * {MULTIPLIER_SQL}), 0.0)
         + coalesce(sum(revenue * coalesce(discount_rate, 0.0)), 0.0) AS costs
  FROM later GROUP BY 1
),
service AS (
  SELECT q.quadrant, sum(c.n_contacts) * 6.5 AS cost FROM contact_log c JOIN quads q ON q.customer_id = c.customer_id
  WHERE c.contacted_at >= {_PAST_RUN_SQL} GROUP BY 1
),
customers AS (SELECT quadrant, count(*) AS n FROM quads GROUP BY 1)
SELECT e.quadrant, coalesce(n, 0)::BIGINT AS customers, coalesce(active, 0) / n AS retention_rate,
       coalesce(repeated, 0) / n AS repeat_purchase_rate, full_price / nullif(revenue, 0) AS full_price_revenue_share,
       returned / nullif(sold, 0) AS return_rate, coalesce(outlet_revenue, 0.0)::DOUBLE AS outlet_revenue,
       ((coalesce(revenue, 0) - coalesce(costs, 0) - coalesce(cost, 0)) / n)::DOUBLE AS margin_per_customer
FROM (VALUES {", ".join(f"('{q}')" for q in P.QUADRANTS)}) e(quadrant)
LEFT JOIN customers USING (quadrant) LEFT JOIN loyal USING (quadrant) LEFT JOIN sums USING (quadrant) LEFT JOIN service USING (quadrant)
"""

CAMPAIGN_UPLIFT_SQL = f"""
WITH segments AS (
  SELECT customer_id, segment FROM ({sql_as_of(RFM_SCORES_LAPSED_WORST_SQL, f"TIMESTAMP '{BEFORE_CAMPAIGNS}'")})
  WHERE customer_id <> '{P.HOUSE_ACCOUNT}'
),
{LINES_CTE},
once AS (SELECT DISTINCT ON (line_id) customer_id, order_date, revenue * (1 - coalesce(discount_rate, 0.0)) AS net FROM lines),
listed AS (
  SELECT a.campaign_id, a.customer_id, any_value(s.segment) AS segment,
         date_trunc('day', min(a.added_at)) + INTERVAL 1 DAY AS t0
  FROM campaign_audience a JOIN segments s ON s.customer_id = a.customer_id GROUP BY 1, 2
),
unlisted AS (
  SELECT * FROM segments WHERE customer_id NOT IN (SELECT customer_id FROM campaign_audience WHERE customer_id IS NOT NULL)
),
sizes AS (SELECT segment, count(*) AS n FROM unlisted GROUP BY 1),
own AS (
  SELECT l.campaign_id, l.segment, count(DISTINCT l.customer_id) AS listed_customers, coalesce(sum(o.net), 0.0) AS net
  FROM listed l LEFT JOIN once o ON o.customer_id = l.customer_id AND o.order_date >= l.t0 AND o.order_date < l.t0 + INTERVAL 14 DAY
  GROUP BY 1, 2
),
spent AS (SELECT u.segment, o.order_date, o.net FROM once o JOIN unlisted u ON u.customer_id = o.customer_id),
others AS (
  SELECT l.campaign_id, l.segment, coalesce(sum(s.net), 0.0) AS net
  FROM listed l LEFT JOIN spent s ON s.segment = l.segment AND s.order_date >= l.t0 AND s.order_date < l.t0 + INTERVAL 14 DAY
  GROUP BY 1, 2
)
SELECT o.campaign_id, o.segment, o.listed_customers::BIGINT AS listed_customers, coalesce(z.n, 0)::BIGINT AS unlisted_customers,
       o.net::DOUBLE AS net_revenue, (t.net / z.n)::DOUBLE AS expected_revenue, (o.net - t.net / z.n)::DOUBLE AS uplift
FROM own o JOIN others t ON t.campaign_id = o.campaign_id AND t.segment = o.segment LEFT JOIN sizes z ON z.segment = o.segment
"""


# --- queries --------------------------------------------------------------------

def campaign_kpi_job(spark: SparkSession, folder: str, snapshot: dt.datetime = PAST_RUN) -> DataFrame:
    """What each quadrant's customers did since a past run, by the figures its campaign brief names.

    Customers are placed by what was known at ``snapshot``.  Writes ``campaign_kpis``."""
    run = StandinRun(spark, folder, snapshot)
    kpis = effects.quadrant_kpis(run.quadrants(), run.tables.lines.where(F.col("order_date") >= ts_lit(snapshot)),
                                 run.tables.contacts.where(F.col("contacted_at") >= ts_lit(snapshot)))
    return spark.read.parquet(write_table(kpis, f"{new_run_dir(spark, 'campaign_kpis')}/campaign_kpis"))


def campaign_uplift(spark: SparkSession, folder: str, snapshot: dt.datetime = BEFORE_CAMPAIGNS) -> DataFrame:
    """What each campaign list earned beyond what similar customers on no list spent in the same days."""
    t = Tables(spark, folder)
    history = t.lines.where(F.col("order_date") < ts_lit(snapshot))
    scores = rfm.rfm_scores(history, snapshot=snapshot, lapsed_recency="worst")
    segments = materialise(scores.select("customer_id", "segment").where(F.col("customer_id") != P.HOUSE_ACCOUNT))
    return effects.campaign_uplift(t.lines, t.audience, segments)
