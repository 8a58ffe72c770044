"""Segmentation queries and the RFM job over a folder of input tables.

Each query takes a session and the folder holding the input Parquet tables
(``purchase_lines.parquet`` and friends) and returns a lazy DataFrame.
Reference SQL for DuckDB sits beside the queries it describes; it reads the
same tables registered as views under their table names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.functions.expr import ts_lit
from vestis.operators import cohorts, rfm
from vestis.plans.store import StageStore
from vestis.sources import Tables, read_back, write_table

# Lines with a customer, NaN read as null: the common head of the SQL below.
LINES_CTE = """
lines AS (
  SELECT line_id, customer_id, order_date, product_id, quantity, category, is_drop, channel,
         returns, season, ingested_at,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
         CASE WHEN isnan(discount_rate) THEN NULL ELSE discount_rate END AS discount_rate
  FROM purchase_lines WHERE customer_id IS NOT NULL
),
snap AS (SELECT max(order_date) + INTERVAL 1 DAY AS s FROM lines)
"""


def sql_half_even_div(q: str, d: str) -> str:
    """DuckDB text for integer q / d (d > 0) rounded half to even, exactly."""
    r = f"((({q}) % ({d}) + ({d})) % ({d}))"
    b = f"((({q}) - {r}) // ({d}))"
    return f"({b} + CASE WHEN 2 * {r} > ({d}) THEN 1 WHEN 2 * {r} = ({d}) AND {b} % 2 <> 0 THEN 1 ELSE 0 END)"


def sql_rounded_sum(x: str, digits: int) -> str:
    """DuckDB text: sum of x to 6 decimals, rounded half to even exactly."""
    q = f"sum(round(({x}) * 1e6)::BIGINT)"
    return f"({sql_half_even_div(q, str(10 ** (6 - digits)))}::DOUBLE / {10 ** digits})"


def sql_rounded_avg(x: str, digits: int) -> str:
    """DuckDB text: mean of non-null x to 6 decimals, rounded half to even exactly."""
    q = f"sum(round(({x}) * 1e6)::BIGINT)"
    d = f"count({x}) * {10 ** (6 - digits)}"
    return (f"(CASE WHEN count({x}) > 0 THEN {sql_half_even_div(q, d)}::DOUBLE / {10 ** digits} END)")


SNAPSHOT_DATE_SQL = "WITH" + LINES_CTE + "SELECT s AS snapshot_date FROM snap"

ENRICH_PURCHASE_LINES_SQL = """
SELECT line_id, customer_id, order_date,
       CASE WHEN month(order_date) BETWEEN 2 AND 7 THEN 'SS' ELSE 'AW' END AS derived_season,
       coalesce(CASE WHEN isnan(discount_rate) THEN NULL ELSE discount_rate END >= 0.4, false) AS is_outlet,
       coalesce(is_drop, false) AS is_drop_flag,
       CASE WHEN isnan(revenue) OR isnan(discount_rate) THEN NULL
            ELSE revenue * (1 - discount_rate) END AS net_revenue
FROM purchase_lines
"""

RFM_MEASURES_CTE = LINES_CTE + """,
tagged AS (
  SELECT l.*, coalesce(discount_rate >= 0.4, false) AS outlet, snap.s AS s FROM lines l, snap
),
agg AS (
  SELECT customer_id,
         max(CASE WHEN NOT outlet AND order_date >= s - INTERVAL 90 DAY THEN order_date END) AS last_recent,
         count(DISTINCT CASE WHEN NOT outlet THEN order_date END) AS frequency,
         coalesce(sum(CASE WHEN NOT outlet THEN round(revenue * (1 - discount_rate) * 1e6)::BIGINT END) / 1e6, 0.0)
           AS monetary,
         count(*) AS total_orders,
         count(*) FILTER (WHERE outlet) AS outlet_orders,
         any_value(s) AS s
  FROM tagged GROUP BY customer_id
),
measures AS (
  SELECT customer_id,
         coalesce(floor((epoch_us(s) - epoch_us(last_recent)) / 86400000000.0), 0)::BIGINT AS recency_days,
         frequency::BIGINT AS frequency, monetary::DOUBLE AS monetary,
         total_orders::BIGINT AS total_orders, outlet_orders::BIGINT AS outlet_orders,
         outlet_orders::DOUBLE / total_orders AS outlet_ratio,
         CASE WHEN last_recent IS NOT NULL THEN 1 WHEN frequency > 0 THEN 2 ELSE 3 END AS g
  FROM agg
)
"""

RFM_MEASURES_SQL = ("WITH" + RFM_MEASURES_CTE +
                    "SELECT customer_id, recency_days, frequency, monetary, total_orders, outlet_orders, "
                    "outlet_ratio FROM measures")


def sql_as_of(sql: str, moment: str) -> str:
    """``sql`` as it stood at a timestamp literal: only lines and contacts before it
    count and it is the snapshot."""
    for old, new in (
            ("FROM purchase_lines WHERE customer_id IS NOT NULL",
             f"FROM purchase_lines WHERE customer_id IS NOT NULL AND order_date < {moment}"),
            ("FROM contact_log WHERE customer_id IS NOT NULL",
             f"FROM contact_log WHERE customer_id IS NOT NULL AND contacted_at < {moment}"),
            ("snap AS (SELECT max(order_date) + INTERVAL 1 DAY AS s FROM lines)", f"snap AS (SELECT {moment} AS s)")):
        sql = sql.replace(old, new)
    return sql


def _rfm_scores_sql(recency_order: str) -> str:
    return "WITH" + RFM_MEASURES_CTE + f""",
ranked AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY {recency_order}) AS rr,
         row_number() OVER (ORDER BY frequency, g, customer_id) AS rf,
         row_number() OVER (ORDER BY monetary, g, customer_id) AS rm
  FROM measures
),
scored AS (
  SELECT *,
         (6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rr - 1) * 5 + n - 2) // (n - 1)) END)::INTEGER AS R,
         (CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rf - 1) * 5 + n - 2) // (n - 1)) END)::INTEGER AS F,
         (CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rm - 1) * 5 + n - 2) // (n - 1)) END)::INTEGER AS M
  FROM ranked
)
SELECT customer_id, recency_days, frequency, monetary, total_orders, outlet_orders, outlet_ratio, R, F, M,
       0.35::DOUBLE * R + 0.35::DOUBLE * F + 0.30::DOUBLE * M AS rfm_score,
       CASE WHEN outlet_ratio >= 0.8 THEN 'outlet_only'
            WHEN R BETWEEN 4 AND 5 AND F BETWEEN 4 AND 5 AND M BETWEEN 4 AND 5 THEN 'champions'
            WHEN R BETWEEN 3 AND 5 AND F BETWEEN 3 AND 5 AND M BETWEEN 3 AND 5 THEN 'loyal'
            WHEN R BETWEEN 1 AND 2 AND F BETWEEN 3 AND 5 AND M BETWEEN 3 AND 5 THEN 'at_risk'
            WHEN R BETWEEN 1 AND 2 AND F BETWEEN 1 AND 2 AND M BETWEEN 1 AND 2 THEN 'lost'
            ELSE 'other' END AS segment
FROM scored
"""


RFM_SCORES_SQL = _rfm_scores_sql("recency_days, g, customer_id")
RFM_SCORES_LAPSED_WORST_SQL = _rfm_scores_sql(
    "(g <> 1), CASE WHEN g = 1 THEN recency_days END NULLS LAST, g, customer_id")

RFM_SEGMENT_SUMMARY_SQL = f"""
WITH scores AS ({RFM_SCORES_SQL})
SELECT segment, count(*)::BIGINT AS customers,
       {sql_rounded_avg("rfm_score", 2)} AS avg_rfm_score,
       {sql_rounded_avg("recency_days", 2)} AS avg_recency_days,
       {sql_rounded_avg("frequency", 2)} AS avg_frequency,
       {sql_rounded_avg("monetary", 2)} AS avg_monetary,
       {sql_rounded_sum("monetary", 2)} AS total_revenue
FROM scores GROUP BY segment ORDER BY avg_rfm_score DESC, segment
"""


SEGMENT_MIGRATION_SQL = f"""
WITH before AS ({sql_as_of(RFM_SCORES_SQL, "TIMESTAMP '2025-06-10 00:00:00'")}),
after AS ({RFM_SCORES_SQL})
SELECT coalesce(b.segment, 'new') AS segment_before, a.segment AS segment_after, count(*)::BIGINT AS customers
FROM after a LEFT JOIN before b ON b.customer_id = a.customer_id
GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = "WITH" + LINES_CTE + """,
active AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM lines),
firsts AS (SELECT customer_id, min(m) AS m0 FROM active GROUP BY customer_id),
sizes AS (SELECT m0, count(*) AS cohort_size FROM firsts GROUP BY m0),
steps AS (
  SELECT f.m0, a.m - f.m0 AS k, count(*) AS customers
  FROM active a JOIN firsts f USING (customer_id) WHERE a.m - f.m0 BETWEEN 0 AND 12 GROUP BY 1, 2
)
SELECT make_date((s.m0 // 12)::INTEGER, (s.m0 % 12 + 1)::INTEGER, 1) AS cohort_month,
       s.k::INTEGER AS months_since_first, s.customers::BIGINT AS customers, z.cohort_size::BIGINT AS cohort_size,
       s.customers / z.cohort_size AS retention
FROM steps s JOIN sizes z USING (m0) ORDER BY cohort_month, months_since_first
"""


# --- queries --------------------------------------------------------------------

def snapshot_date(spark: SparkSession, folder: str) -> DataFrame:
    """The run's reference time: latest order_date of the lines plus one day."""
    return rfm.snapshot_frame(Tables(spark, folder).lines)


def enrich_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase line tagged with season, outlet and drop flags and net revenue."""
    return rfm.enrich_lines(Tables(spark, folder).raw_lines)


def rfm_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer recency, frequency, spend and outlet share."""
    lines = Tables(spark, folder).lines
    return rfm.rfm_measures(lines, rfm.snapshot_value(lines))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """R, F and M scores, weighted score and segment for every customer."""
    return rfm.rfm_scores(Tables(spark, folder).lines)


def rfm_scores_lapsed_worst(spark: SparkSession, folder: str) -> DataFrame:
    """RFM scores with customers lapsed from the recency window ranked last on recency."""
    return rfm.rfm_scores(Tables(spark, folder).lines, lapsed_recency="worst")


def rfm_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and value per RFM segment."""
    return rfm.segment_summary(rfm.rfm_scores(Tables(spark, folder).lines))


MIGRATION_CUTOFF = dt.datetime(2025, 6, 10)


def segment_migration(spark: SparkSession, folder: str,
                      cutoff: dt.datetime = MIGRATION_CUTOFF) -> DataFrame:
    """How customers moved between segments from ``cutoff`` to now: the earlier
    scoring uses only lines before the cutoff, with the cutoff as snapshot."""
    lines = Tables(spark, folder).lines
    before = rfm.rfm_scores(lines.where(F.col("order_date") < ts_lit(cutoff)), snapshot=cutoff)
    after = rfm.rfm_scores(lines)
    return rfm.segment_migration(before, after)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-purchase month's customers buying 0..12 months later."""
    return cohorts.cohort_retention(Tables(spark, folder).lines)


def run_rfm_job(spark: SparkSession, lines_path: str, out_dir: str) -> DataFrame:
    """The segmentation job: read lines, score customers, write the score table
    (``rfm_scores``) and the segment summary (``rfm_segment_summary``) under
    ``out_dir``, replacing earlier output.  Returns the written scores."""
    from vestis.sources import customer_lines, read_purchase_lines
    lines = customer_lines(read_purchase_lines(spark, lines_path))
    scores = rfm.rfm_scores(lines)
    write_table(scores, f"{out_dir}/rfm_scores")
    saved = read_back(spark, f"{out_dir}/rfm_scores")
    write_table(rfm.segment_summary(saved), f"{out_dir}/rfm_segment_summary")
    return saved


def rfm_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the segmentation job on ``folder`` into the stage store, where the profit map reads it."""
    tables = Tables(spark, folder)
    return run_rfm_job(spark, tables.path("purchase_lines"), StageStore(spark, tables).root)
