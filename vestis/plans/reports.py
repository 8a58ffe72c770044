"""Marketing and input reports and the segmentation history over a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.functions.ranking import materialise
from vestis.operators import gaps, marketing, rfm
from vestis.plans.segmentation import LINES_CTE
from vestis.plans.store import lasting_output
from vestis.sources import Tables, write_table

LAST_MONTH = dt.date(2026, 6, 1)
HISTORY_COLUMNS = ("customer_id", "R", "F", "M", "rfm_score", "segment")

# --- reference SQL -------------------------------------------------------------

CATEGORY_AFFINITY_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_id, trim(lower(category)) AS c FROM purchase_lines
  WHERE customer_id IS NOT NULL AND trim(lower(category)) <> ''
),
buyers AS (SELECT c, count(*) AS n FROM bought GROUP BY c)
SELECT a.c AS category_a, b.c AS category_b, any_value(x.n)::BIGINT AS buyers_a, any_value(y.n)::BIGINT AS buyers_b,
       count(*)::BIGINT AS buyers_both,
       (count(*) / any_value(x.n)) / (any_value(y.n) / (SELECT count(DISTINCT customer_id) FROM bought)) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.c <> b.c
JOIN buyers x ON x.c = a.c JOIN buyers y ON y.c = b.c
GROUP BY 1, 2
"""

CAMPAIGN_ATTRIBUTION_SQL = "WITH" + LINES_CTE + """,
once AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY order_date) = 1),
credited AS (
  SELECT l.*, c.campaign_id
  FROM once l JOIN campaign_audience c ON c.customer_id = l.customer_id
   AND c.added_at <= l.order_date AND l.order_date < c.added_at + INTERVAL 14 DAY
  QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY c.added_at DESC, c.campaign_id) = 1
),
sums AS (
  SELECT campaign_id, count(DISTINCT customer_id) AS buyers, count(*) AS n,
         sum(revenue * (1 - coalesce(discount_rate, 0.0))) AS net
  FROM credited GROUP BY campaign_id
)
SELECT a.campaign_id, count(DISTINCT a.customer_id)::BIGINT AS listed_customers,
       coalesce(any_value(s.buyers), 0)::BIGINT AS buyers, coalesce(any_value(s.n), 0)::BIGINT AS lines,
       coalesce(any_value(s.net), 0.0) AS net_revenue
FROM campaign_audience a LEFT JOIN sums s ON s.campaign_id = a.campaign_id GROUP BY a.campaign_id
"""


def _gaps_sql() -> str:
    tests = {f"missing_{c}": f"{c} IS NULL" for c in gaps.CHECKED} | {
        "unknown_product": "product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)",
        "unknown_category": "category NOT IN ('dresses', 'outerwear', 'footwear', 'tops', 'bottoms', 'accessories')",
        "unknown_channel": "channel NOT IN ('paid_social', 'paid_search', 'store', 'referral', 'email', 'organic')",
        "repeated_line": "copy > 1"}
    return """
WITH l AS (
  SELECT * REPLACE (CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
                    CASE WHEN isnan(discount_rate) THEN NULL ELSE discount_rate END AS discount_rate),
         row_number() OVER (PARTITION BY line_id) AS copy
  FROM purchase_lines
)
""" + " UNION ALL ".join(
        f"SELECT '{name}' AS problem, count(*)::BIGINT AS lines, count(DISTINCT customer_id)::BIGINT AS customers, "
        f"coalesce(sum(revenue), 0.0) AS gross_revenue FROM l WHERE {test}" for name, test in tests.items())


INPUT_GAPS_SQL = _gaps_sql()


# --- queries --------------------------------------------------------------------

def category_affinity_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Lift of buying one category among buyers of another, for cross-sell briefs."""
    return marketing.category_affinity(Tables(spark, folder).lines)


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """What each campaign list brought in within two weeks."""
    t = Tables(spark, folder)
    return marketing.campaign_attribution(t.lines, t.audience)


def input_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """What a run would replace by defaults or count twice, to be read before it."""
    t = Tables(spark, folder)
    return gaps.input_gaps(t.raw_lines, t.catalog)


def month_starts(last: dt.date = LAST_MONTH, months: int = 12) -> list[dt.date]:
    """The first days of the ``months`` months up to ``last``, earliest first."""
    number = last.year * 12 + last.month - 1
    return [dt.date(m // 12, m % 12 + 1, 1) for m in range(number - months + 1, number + 1)]


def score_month(activity: DataFrame, month: dt.date, out_dir: str) -> None:
    """Score customers as of the start of ``month`` from their ``rfm.monthly_activity``
    before it and write them as that month's part of the history, replacing that part alone."""
    scores = rfm.score_measures(rfm.measures_from_months(activity, month, keep_group=True))
    write_table(scores.select(*HISTORY_COLUMNS), f"{out_dir}/snapshot_date={month.isoformat()}")


def rfm_history_job(spark: SparkSession, folder: str, last: dt.date = LAST_MONTH, months: int = 12) -> DataFrame:
    """Every customer's scores and segment at each of the last month starts.

    The lines are read once, for a table of activity by customer and month that
    gives every month's scores.  The folder's history is kept by month from run to
    run; a run replaces the months it scores and leaves earlier ones as they are."""
    out, scored = lasting_output(spark, folder, "rfm_history"), month_starts(last, months)
    activity = materialise(rfm.monthly_activity(Tables(spark, folder).lines.where(F.col("order_date") < F.lit(last))))
    for month in scored:
        score_month(activity, month, out)
    history = spark.read.parquet(out).withColumn("snapshot_date", F.col("snapshot_date").cast("date"))
    return history.where(F.col("snapshot_date").isin(scored)).select("snapshot_date", *HISTORY_COLUMNS)
