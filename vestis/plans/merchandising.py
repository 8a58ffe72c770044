"""Queries about products: what is bought together, what each product earns and whom to
invite to a drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.operators import baskets, product_costs
from vestis.operators.recommend import invitations
from vestis.plans.costing import MULTIPLIER_SQL, OUTLET_SQL
from vestis.plans.profitmap import PROFIT_QUADRANTS_STANDIN_SQL, StandinRun
from vestis.plans.recommending import PROFILES_CTE
from vestis.plans.segmentation import LINES_CTE
from vestis.session import new_run_dir
from vestis.sources import Tables, write_table

# --- reference SQL -------------------------------------------------------------

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, order_date, product_id FROM purchase_lines
           WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id, y.product_id AS companion_id, count(*) AS shared_baskets
  FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.order_date = y.order_date AND x.product_id <> y.product_id
  GROUP BY 1, 2
),
scored AS (
  SELECT p.*, round(p.shared_baskets / sqrt(nx.n::DOUBLE * ny.n::DOUBLE), 9) AS score
  FROM pairs p JOIN n nx ON nx.product_id = p.product_id JOIN n ny ON ny.product_id = p.companion_id
)
SELECT product_id, companion_id, shared_baskets::BIGINT AS shared_baskets, score,
       row_number() OVER (PARTITION BY product_id ORDER BY score DESC, companion_id)::INTEGER AS rank
FROM scored QUALIFY rank <= 10
"""

PRODUCT_PNL_SQL = "WITH" + LINES_CTE + f""",
asked AS (SELECT row_number() OVER () AS id, * FROM contact_log WHERE customer_id IS NOT NULL),
placed AS (
  SELECT a.id, a.customer_id, any_value(a.n_contacts) AS n, max(l.order_date) AS order_date
  FROM asked a LEFT JOIN lines l ON l.customer_id = a.customer_id AND l.order_date <= a.contacted_at
   AND l.order_date > a.contacted_at - INTERVAL 30 DAY
  GROUP BY 1, 2
),
sizes AS (SELECT customer_id, order_date, count(*) AS k FROM lines GROUP BY 1, 2),
shares AS (
  SELECT l.product_id, p.n / s.k AS share
  FROM placed p JOIN sizes s ON s.customer_id = p.customer_id AND s.order_date = p.order_date
  JOIN lines l ON l.customer_id = p.customer_id AND l.order_date = p.order_date
  UNION ALL SELECT NULL, n FROM placed WHERE order_date IS NULL
),
parts AS (
  SELECT product_id, coalesce(is_drop, false) AS is_drop, 1 AS line, revenue, 0.0 AS contacts,
         CASE WHEN {OUTLET_SQL} THEN 5.95 ELSE 8.5 END AS f, returns * 12.0 * {MULTIPLIER_SQL} AS r,
         revenue * coalesce(discount_rate, 0.0) AS d
  FROM lines
  UNION ALL SELECT product_id, false, 0, 0, share, 0, 0, 0 FROM shares
),
sums AS (
  SELECT product_id, bool_or(is_drop) AS is_drop, sum(line)::BIGINT AS lines, coalesce(sum(revenue), 0.0)::DOUBLE AS gross_revenue,
         sum(contacts)::DOUBLE AS contacts, sum(f)::DOUBLE AS cost_fulfilment, coalesce(sum(r), 0.0)::DOUBLE AS cost_returns,
         (6.5 * sum(contacts))::DOUBLE AS cost_service, coalesce(sum(d), 0.0)::DOUBLE AS cost_discounts
  FROM parts GROUP BY 1
)
SELECT *, cost_fulfilment + cost_returns + cost_service + cost_discounts AS total_cost_to_serve,
       gross_revenue - (cost_fulfilment + cost_returns + cost_service + cost_discounts) AS gross_margin
FROM sums
"""

DROP_INVITATIONS_SQL = f"""
WITH eligible AS (
  SELECT customer_id FROM ({PROFIT_QUADRANTS_STANDIN_SQL})
  WHERE quadrant IN ('PROTECT', 'INVEST') AND customer_id <> '{P.HOUSE_ACCOUNT}'
),
{PROFILES_CTE},
tastes AS (SELECT p.* FROM profiles p JOIN eligible e ON e.customer_id = p.customer_id),
tlen AS (SELECT customer_id, sqrt(sum(value * value)) AS len FROM tastes GROUP BY 1),
looks AS (SELECT f.* FROM features f JOIN cat c ON c.product_id = f.product_id WHERE c.is_drop),
llen AS (SELECT product_id, sqrt(sum(value * value)) AS len FROM looks GROUP BY 1),
dots AS (SELECT l.product_id, t.customer_id, sum(l.value * t.value) AS dot FROM looks l JOIN tastes t USING (feature) GROUP BY 1, 2),
scored AS (
  SELECT l.product_id, t.customer_id, round(coalesce(d.dot / nullif(l.len * t.len, 0), 0.0), 9) AS score
  FROM llen l CROSS JOIN tlen t LEFT JOIN dots d ON d.product_id = l.product_id AND d.customer_id = t.customer_id
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.customer_id = t.customer_id AND b.product_id = l.product_id)
)
SELECT product_id, customer_id, score,
       row_number() OVER (PARTITION BY product_id ORDER BY score DESC, customer_id)::INTEGER AS rank
FROM scored QUALIFY rank <= 500
"""


# --- queries --------------------------------------------------------------------

def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products most often bought in the same basket as each product."""
    return baskets.companions(Tables(spark, folder).raw_lines)


def product_pnl_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each product earns after discounts, shipping, returns and the contacts its
    purchases caused.  Writes ``product_pnl``."""
    t = Tables(spark, folder)
    rows = product_costs.product_pnl(t.lines, t.contacts)
    return spark.read.parquet(write_table(rows, f"{new_run_dir(spark, 'product_pnl')}/product_pnl"))


def drop_invitation_job(spark: SparkSession, folder: str, n: int = invitations.N_INVITED) -> DataFrame:
    """The valuable customers whose taste fits each limited drop best, for early access.

    Writes ``drop_invitations``.  The account of guest checkouts is not invited."""
    run = StandinRun(spark, folder)
    valuable = run.quadrants().where(F.col("quadrant").isin("PROTECT", "INVEST") & (F.col("customer_id") != P.HOUSE_ACCOUNT))
    rows = invitations.drop_invitations(valuable, run.tables.lines, run.tables.catalog, n)
    return spark.read.parquet(write_table(rows, f"{new_run_dir(spark, 'drop_invitations')}/drop_invitations"))
