"""Profit-map and targeting queries, the profit-map job and the targeting job.

The ``*_standin`` queries replace the model's predicted value by historical
net revenue (floored at 0), so every column after the model is deterministic
and has reference SQL; the job queries use the fitted model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import ts_lit
from vestis.functions.ranking import materialise
from vestis.operators import costs, ltv, profit, rfm, targeting
from vestis.plans import lifetime
from vestis.plans.costing import PNL_CTE
from vestis.plans.lifetime import LTV_METRICS_STANDIN_SQL, TIERS_TAIL, LtvRun
from vestis.plans.segmentation import sql_rounded_avg, sql_rounded_sum
from vestis.plans.store import StageStore
from vestis.session import new_run_dir
from vestis.sources import Tables, write_table

# --- reference SQL -------------------------------------------------------------

_ACTION_SQL = "CASE quadrant " + " ".join(
    f"WHEN '{q}' THEN '{a}'" for q, a in P.QUADRANT_ACTIONS.items()) + " END"

MASTER_TAIL = f""",
base AS (
  SELECT s.customer_id, s.rfm_score, s.segment, s.R, s.F, s.M, t.predicted_ltv_12m,
         coalesce(t.ltv_tier, 'bronze') AS ltv_tier,
         p.gross_revenue, p.gross_margin, p.total_cost_to_serve, p.cts_pct_revenue
  FROM scores s LEFT JOIN tiers t ON t.customer_id = s.customer_id
  LEFT JOIN pnl p ON p.customer_id = s.customer_id
),
bcuts AS (
  SELECT quantile_cont(coalesce(gross_margin, 0.0), [0.3, 0.7]) FILTER (WHERE coalesce(gross_margin, 0.0) >= 0)
         AS q FROM base
),
banded AS (
  SELECT base.*,
         CASE WHEN coalesce(gross_margin, 0.0) < 0 THEN 'negative'
              WHEN coalesce(gross_margin, 0.0) < q[1] THEN 'low'
              WHEN coalesce(gross_margin, 0.0) < q[2] THEN 'medium' ELSE 'high' END AS profitability_band
  FROM base, bcuts
),
quads AS (
  SELECT *,
         CASE WHEN ltv_tier IN ('platinum', 'gold') AND profitability_band IN ('high', 'medium') THEN 'PROTECT'
              WHEN ltv_tier IN ('platinum', 'gold') AND profitability_band IN ('low', 'negative') THEN 'INVEST'
              WHEN ltv_tier IN ('silver', 'bronze') AND profitability_band IN ('high', 'medium') THEN 'HARVEST'
              ELSE 'REDUCE' END AS quadrant
  FROM banded
),
stats AS (
  SELECT min(coalesce(predicted_ltv_12m, 0.0)) AS vmin, max(coalesce(predicted_ltv_12m, 0.0)) AS vmax,
         min(coalesce(gross_margin, 0.0)) AS mmin, max(coalesce(gross_margin, 0.0)) AS mmax,
         min(rfm_score) AS smin, max(rfm_score) AS smax
  FROM quads
),
master AS (
  SELECT customer_id, rfm_score, segment, R, F, M, predicted_ltv_12m, ltv_tier, gross_revenue, gross_margin,
         total_cost_to_serve, cts_pct_revenue, profitability_band, quadrant, {_ACTION_SQL} AS quadrant_action,
         round_even(least(100.0, greatest(0.0, 100.0 * (
            0.4::DOUBLE * CASE WHEN vmax = vmin THEN 0.5 ELSE (coalesce(predicted_ltv_12m, 0.0) - vmin) / (vmax - vmin) END
          + 0.4::DOUBLE * CASE WHEN mmax = mmin THEN 0.5 ELSE (coalesce(gross_margin, 0.0) - mmin) / (mmax - mmin) END
          + 0.2::DOUBLE * CASE WHEN smax = smin THEN 0.5 ELSE (rfm_score - smin) / (smax - smin) END))), 1)
           AS profit_score
  FROM quads, stats
)
"""

STANDIN_MASTER_CTE = PNL_CTE + "," + TIERS_TAIL + MASTER_TAIL

PROFIT_BASE_STANDIN_SQL = "WITH" + STANDIN_MASTER_CTE + "SELECT * FROM base"
PROFITABILITY_BAND_SQL = ("WITH" + STANDIN_MASTER_CTE +
                          "SELECT customer_id, gross_margin, profitability_band FROM banded")
PROFIT_QUADRANTS_STANDIN_SQL = ("WITH" + STANDIN_MASTER_CTE +
                                "SELECT customer_id, ltv_tier, profitability_band, quadrant, quadrant_action "
                                "FROM master")
PROFIT_SCORE_STANDIN_SQL = "WITH" + STANDIN_MASTER_CTE + "SELECT customer_id, profit_score FROM master"
PROFIT_MAP_STANDIN_SQL = ("WITH" + STANDIN_MASTER_CTE +
                          "SELECT * FROM master ORDER BY profit_score DESC, customer_id")

QUADRANT_SUMMARY_STANDIN_SQL = "WITH" + STANDIN_MASTER_CTE + f"""
SELECT quadrant, count(*)::BIGINT AS customers,
       round_even(count(*) / (SELECT count(*) FROM master) * 100, 1) AS pct_of_base,
       {sql_rounded_avg("predicted_ltv_12m", 2)} AS avg_predicted_ltv,
       {sql_rounded_avg("gross_margin", 2)} AS avg_gross_margin,
       {sql_rounded_sum("gross_margin", 2)} AS total_gross_margin,
       {sql_rounded_avg("profit_score", 2)} AS avg_profit_score,
       {sql_rounded_avg("total_cost_to_serve", 2)} AS avg_cts,
       any_value(quadrant_action) AS action
FROM master GROUP BY quadrant ORDER BY avg_predicted_ltv DESC, quadrant
"""

SEGMENT_QUADRANT_CROSSTAB_STANDIN_SQL = "WITH" + STANDIN_MASTER_CTE + f"""
SELECT segment, quadrant, count(*)::BIGINT AS customers, {sql_rounded_avg("profit_score", 2)} AS avg_profit_score,
       {sql_rounded_sum("gross_margin", 2)} AS total_margin
FROM master GROUP BY segment, quadrant
"""

TOP_TARGETS_STANDIN_SQL = "WITH" + STANDIN_MASTER_CTE + """
SELECT *, row_number() OVER (ORDER BY profit_score DESC, customer_id)::INTEGER AS target_rank
FROM master WHERE quadrant = 'INVEST' ORDER BY profit_score DESC, customer_id LIMIT 100
"""


def _texts_sql() -> str:
    rows = []
    for q, (obj, tactics, kpis) in P.CAMPAIGN_TEXTS.items():
        def lit(s: str) -> str:
            return "'" + s.replace("'", "''") + "'"
        rows.append(f"({lit(q)}, {lit(obj)}, {lit(' | '.join(tactics))}, {lit(' | '.join(kpis))})")
    return "texts(quadrant, campaign_objective, campaign_tactics, campaign_kpis) AS (VALUES " + ", ".join(rows) + ")"


CAMPAIGN_BRIEFS_STANDIN_SQL = "WITH" + STANDIN_MASTER_CTE + ", " + _texts_sql() + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY quadrant ORDER BY profit_score DESC, customer_id) AS rn FROM master
)
SELECT r.customer_id, r.segment, r.quadrant, r.profit_score, r.predicted_ltv_12m, r.ltv_tier, r.gross_revenue,
       r.gross_margin, r.cts_pct_revenue, r.rfm_score, r.R, r.F, r.M, r.profitability_band,
       t.campaign_objective, t.campaign_tactics, t.campaign_kpis
FROM ranked r LEFT JOIN texts t ON t.quadrant = r.quadrant WHERE rn <= 500
"""

SEGMENT_REPORT_STANDIN_SQL = "WITH" + STANDIN_MASTER_CTE + f""",
rep AS (
  SELECT segment, quadrant, count(*)::BIGINT AS customers,
         {sql_rounded_avg("profit_score", 2)} AS avg_profit_score,
         {sql_rounded_avg("predicted_ltv_12m", 2)} AS avg_ltv,
         {sql_rounded_sum("gross_revenue", 2)} AS total_revenue,
         {sql_rounded_sum("gross_margin", 2)} AS total_margin,
         {sql_rounded_avg("cts_pct_revenue", 2)} AS avg_cts_pct
  FROM master GROUP BY segment, quadrant
)
SELECT *, CASE WHEN total_revenue <> 0 THEN round_even(total_margin / total_revenue * 100, 1) END AS margin_pct,
       round_even(total_revenue / sum(total_revenue) OVER () * 100, 1) AS revenue_share_pct
FROM rep ORDER BY avg_profit_score DESC, segment, quadrant
"""

QUADRANT_DISTRIBUTION_STANDIN_SQL = "WITH" + STANDIN_MASTER_CTE + """,
q(o, quadrant) AS (VALUES (0, 'PROTECT'), (1, 'INVEST'), (2, 'HARVEST'), (3, 'REDUCE')),
c AS (SELECT quadrant, count(*) AS n FROM master GROUP BY quadrant)
SELECT q.quadrant, coalesce(c.n, 0)::BIGINT AS customers,
       round_even(coalesce(c.n, 0) / (SELECT count(*) FROM master) * 100, 1) AS pct
FROM q LEFT JOIN c ON c.quadrant = q.quadrant ORDER BY q.o
"""

RUN_METADATA_STANDIN_SQL = "WITH" + STANDIN_MASTER_CTE + f""",
m AS ({LTV_METRICS_STANDIN_SQL})
SELECT CAST((SELECT s FROM snap) AS DATE) AS snapshot_date,
       (SELECT count(*) FROM master)::BIGINT AS n_customers,
       (SELECT count(*) FROM lines)::BIGINT AS n_transactions,
       CASE WHEN (SELECT count(*) FROM revenue_labels) > 0 THEN 'labels' ELSE 'proxy' END AS label_source,
       m.train_r2, m.train_mae_log
FROM m
"""


# --- building blocks --------------------------------------------------------------

class StandinRun:
    """Scores, costs and the stand-in value for one input folder, as of ``snapshot`` if given."""

    def __init__(self, spark: SparkSession, folder: str, snapshot: dt.datetime | None = None):
        self.spark = spark
        self.tables = Tables(spark, folder)
        lines, contacts = self.tables.lines, self.tables.contacts
        if snapshot is not None:
            lines = lines.where(F.col("order_date") < ts_lit(snapshot))
            contacts = contacts.where(F.col("contacted_at") < ts_lit(snapshot))
        self.snapshot = snapshot or rfm.snapshot_value(lines)
        self.scores = rfm.rfm_scores(lines, snapshot=self.snapshot)
        self.line_costs = costs.line_costs(lines, self.snapshot)
        self.pnl = costs.customer_pnl(self.line_costs, self.scores, contacts)
        self.values = ltv.assign_tiers(lifetime.standin_values(lines))
        self._base: DataFrame | None = None

    def base(self) -> DataFrame:
        if self._base is None:
            self._base = materialise(profit.profit_base(self.scores, self.values, self.pnl))
        return self._base

    def quadrants(self) -> DataFrame:
        return profit.add_quadrants(profit.profitability_band(self.base()))

    def master(self, approximate_bands: bool = False) -> DataFrame:
        return profit.profit_map(profit.profit_base(self.scores, self.values, self.pnl), approximate_bands=approximate_bands)


def profit_base_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Scores, stand-in value and costs in one row per scored customer."""
    return StandinRun(spark, folder).base()


def profitability_band(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored customer's margin band from exact percentile cuts."""
    return profit.profitability_band(StandinRun(spark, folder).base()).select(
        "customer_id", "gross_margin", "profitability_band")


def profitability_band_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Margin bands from approximate percentile cuts (one pass, bounded memory)."""
    return profit.profitability_band(StandinRun(spark, folder).base(), approximate=True).select(
        "customer_id", "gross_margin", "profitability_band")


def profit_quadrants_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Quadrant and standing action per customer, with the stand-in value."""
    return StandinRun(spark, folder).quadrants().select(
        "customer_id", "ltv_tier", "profitability_band", "quadrant", "quadrant_action")


def profit_score_standin(spark: SparkSession, folder: str) -> DataFrame:
    """The 0..100 composite profit score, with the stand-in value."""
    return profit.profit_score(StandinRun(spark, folder).base()).select("customer_id", "profit_score")


def profit_map_standin(spark: SparkSession, folder: str) -> DataFrame:
    """The customer master with the stand-in value."""
    return StandinRun(spark, folder).master()


def quadrant_summary_standin(spark: SparkSession, folder: str) -> DataFrame:
    return profit.quadrant_summary(StandinRun(spark, folder).master())


def segment_quadrant_crosstab_standin(spark: SparkSession, folder: str) -> DataFrame:
    return profit.segment_quadrant_crosstab(StandinRun(spark, folder).master())


def top_targets_standin(spark: SparkSession, folder: str) -> DataFrame:
    """The best 100 INVEST customers by profit score."""
    return profit.top_targets(StandinRun(spark, folder).master(), "INVEST", P.TOP_TARGETS)


def write_briefs(master: DataFrame, out_dir: str, n_targets: int = P.BRIEF_SIZE) -> DataFrame:
    """Write ``brief_<quadrant>`` under ``out_dir`` for all four quadrants, even when empty."""
    briefs = materialise(targeting.campaign_briefs(master, n_targets))
    paths = [write_table(targeting.brief_for(briefs, q), f"{out_dir}/brief_{q.lower()}") for q in P.QUADRANTS]
    return master.sparkSession.read.schema(briefs.drop("brief_rank").schema).parquet(*paths)


def campaign_briefs_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Write one brief per quadrant (500 customers at most, none if it is empty) and return them all."""
    return write_briefs(StandinRun(spark, folder).master(), new_run_dir(spark, "campaign_briefs"))


def segment_report_standin(spark: SparkSession, folder: str) -> DataFrame:
    return targeting.segment_report(StandinRun(spark, folder).master())


def quadrant_distribution_standin(spark: SparkSession, folder: str) -> DataFrame:
    return targeting.quadrant_distribution(StandinRun(spark, folder).master())


def run_metadata_standin(spark: SparkSession, folder: str) -> DataFrame:
    """Run record with the stand-in model's fit metrics."""
    run = StandinRun(spark, folder)
    metrics = lifetime.ltv_metrics_standin(spark, folder)
    return targeting.run_metadata(spark, run.snapshot, run.master(), run.tables.lines,
                                  lifetime.label_source(run.tables.labels), metrics)


# --- jobs ------------------------------------------------------------------------

def saved_stages(run: LtvRun) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rfm scores, ltv predictions, customer costs) as saved by their jobs,
    running whichever job has not written its table yet."""
    return run.scores(), run.saved_predictions(), run.customer_costs()


def run_profit_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join the saved stage tables into the customer master and write it with
    the quadrant summary and the segment-quadrant cross-tab."""
    run = LtvRun(spark, folder)
    scores, preds, pnl = saved_stages(run)
    store = run.store
    master = store.write("customer_master", profit.profit_map(profit.profit_base(scores, preds, pnl)))
    store.write("quadrant_summary", profit.quadrant_summary(master))
    store.write("segment_quadrant_crosstab", profit.segment_quadrant_crosstab(master))
    return master.orderBy(F.col("profit_score").desc(), F.col("customer_id").asc())


def profit_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """The profit-map job with model predictions."""
    return run_profit_map_job(spark, folder)


def saved_master(spark: SparkSession, folder: str) -> DataFrame:
    """The customer master written by the profit-map job, running it when absent."""
    saved = StageStore(spark, Tables(spark, folder)).read("customer_master")
    return saved if saved is not None else run_profit_map_job(spark, folder)
