"""Profit map: value tier by profitability band, quadrants, actions and scores.

Each scored customer gets a profitability band from percentile cuts of the
non-negative margins after serving costs, a quadrant from (value tier, band),
the quadrant's standing action and a 0..100 profit score that blends scaled
value, margin and RFM score.  Global statistics (percentile cuts, minima and
maxima) are single rows; they reach the customer rows as literals or through a
one-row broadcast, never by a window over all customers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import min_max, round_half_even, rounded_avg, rounded_sum
from vestis.functions.ranking import approx_quantile_values, materialise, quantile_values

MASTER_COLUMNS = [
    "customer_id", "rfm_score", "segment", "R", "F", "M", "predicted_ltv_12m", "ltv_tier",
    "gross_revenue", "gross_margin", "total_cost_to_serve", "cts_pct_revenue",
    "profitability_band", "quadrant", "quadrant_action", "profit_score",
]
BASE_COLUMNS = MASTER_COLUMNS[:12]


def profit_base(scores: DataFrame, values: DataFrame, pnl: DataFrame, default_tier: str = "bronze") -> DataFrame:
    """One row per scored customer: scores, value and tier ('bronze' when
    missing) and the P&L columns (null when missing)."""
    v = values.select("customer_id", "predicted_ltv_12m", "ltv_tier")
    c = pnl.select("customer_id", "gross_revenue", "gross_margin", "total_cost_to_serve", "cts_pct_revenue")
    joined = (scores.select("customer_id", "rfm_score", "segment", "R", "F", "M")
              .join(v, "customer_id", "left").join(c, "customer_id", "left"))
    return joined.withColumn("ltv_tier", F.coalesce("ltv_tier", F.lit(default_tier))).select(*BASE_COLUMNS)


def band_cuts(base: DataFrame, value: str = "gross_margin", cuts: Sequence[float] = P.BAND_CUTS,
              approximate: bool = False, accuracy: int = 10_000) -> list[float | None]:
    """Percentile cuts of the non-negative values (null treated as 0)."""
    x = base.select(F.coalesce(F.col(value), F.lit(0.0)).alias("_x")).where(F.col("_x") >= 0)
    if approximate:
        return approx_quantile_values(x, "_x", cuts, accuracy)
    return quantile_values(x, "_x", cuts)


def band_expr(value: str, cuts: Sequence[float | None]) -> Column:
    x = F.coalesce(F.col(value), F.lit(0.0))
    low, mid = cuts
    return (F.when(x < 0, F.lit("negative"))
            .when(x < F.lit(low), F.lit("low"))
            .when(x < F.lit(mid), F.lit("medium"))
            .otherwise(F.lit("high")))


def profitability_band(base: DataFrame, value: str = "gross_margin", approximate: bool = False) -> DataFrame:
    """Add ``profitability_band`` from cuts of the non-negative values of
    ``value`` (absolute margin by default): negative, low, medium, high."""
    cuts = band_cuts(base, value, approximate=approximate)
    return base.withColumn("profitability_band", band_expr(value, cuts))


def quadrant_expr(tier: str = "ltv_tier", band: str = "profitability_band") -> Column:
    high_value = F.col(tier).isin(list(P.HIGH_VALUE_TIERS))
    low_value = F.col(tier).isin(list(P.LOW_VALUE_TIERS))
    strong = F.col(band).isin(list(P.STRONG_BANDS))
    weak = F.col(band).isin(list(P.WEAK_BANDS))
    return (F.when(high_value & strong, F.lit("PROTECT"))
            .when(high_value & weak, F.lit("INVEST"))
            .when(low_value & strong, F.lit("HARVEST"))
            .otherwise(F.lit("REDUCE")))


def action_expr(quadrant: str = "quadrant", actions: Mapping[str, str] = P.QUADRANT_ACTIONS) -> Column:
    items: list[Column] = []
    for k, v in actions.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*items), F.col(quadrant))


def add_quadrants(banded: DataFrame) -> DataFrame:
    return (banded.withColumn("quadrant", quadrant_expr())
            .withColumn("quadrant_action", action_expr()))


def profit_score(base: DataFrame, weights: Mapping[str, float] = P.PROFIT_SCORE_WEIGHTS) -> DataFrame:
    """Add ``profit_score`` = 100 x (w_ltv mm(value) + w_margin mm(margin) +
    w_rfm mm(rfm_score)), clipped to 0..100, 1 decimal; mm scales over all
    rows and is 0.5 for a constant column; null value and margin count as 0."""
    v = F.coalesce(F.col("predicted_ltv_12m"), F.lit(0.0))
    m = F.coalesce(F.col("gross_margin"), F.lit(0.0))
    s = F.col("rfm_score")
    stats = base.agg(F.min(v).alias("_vmin"), F.max(v).alias("_vmax"), F.min(m).alias("_mmin"),
                     F.max(m).alias("_mmax"), F.min(s).alias("_smin"), F.max(s).alias("_smax"))
    joined = base.crossJoin(F.broadcast(stats))
    raw = F.lit(100.0) * (F.lit(float(weights["ltv"])) * min_max(v, "_vmin", "_vmax")
                          + F.lit(float(weights["margin"])) * min_max(m, "_mmin", "_mmax")
                          + F.lit(float(weights["rfm"])) * min_max(s, "_smin", "_smax"))
    clipped = F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw))
    return joined.withColumn("profit_score", round_half_even(clipped, 1)).drop(*stats.columns)


def profit_map(base: DataFrame, approximate_bands: bool = False) -> DataFrame:
    """The customer master: base columns, band, quadrant, action and profit
    score, by profit score descending then customer id."""
    base = materialise(base)
    mapped = profit_score(add_quadrants(profitability_band(base, approximate=approximate_bands)))
    return mapped.select(*MASTER_COLUMNS).orderBy(F.col("profit_score").desc(), F.col("customer_id").asc())


def quadrant_summary(master: DataFrame) -> DataFrame:
    """Per quadrant: customers, share of base, means, total margin and action."""
    agg = master.groupBy("quadrant").agg(
        F.count(F.lit(1)).alias("customers"),
        rounded_avg("predicted_ltv_12m", 2).alias("avg_predicted_ltv"),
        rounded_avg("gross_margin", 2).alias("avg_gross_margin"),
        rounded_sum("gross_margin", 2).alias("total_gross_margin"),
        rounded_avg("profit_score", 2).alias("avg_profit_score"),
        rounded_avg("total_cost_to_serve", 2).alias("avg_cts"),
        F.first("quadrant_action").alias("action"),
    )
    # At most four rows: the share of base needs their total.
    everyone = F.sum("customers").over(Window.partitionBy())
    out = agg.select(
        "quadrant", F.col("customers").cast("long").alias("customers"),
        round_half_even(F.col("customers") / everyone * F.lit(100.0), 1).alias("pct_of_base"),
        "avg_predicted_ltv", "avg_gross_margin", "total_gross_margin", "avg_profit_score", "avg_cts",
        "action",
    )
    return out.orderBy(F.col("avg_predicted_ltv").desc(), F.col("quadrant").asc())


def segment_quadrant_crosstab(master: DataFrame) -> DataFrame:
    return master.groupBy("segment", "quadrant").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        rounded_avg("profit_score", 2).alias("avg_profit_score"),
        rounded_sum("gross_margin", 2).alias("total_margin"),
    )


def top_targets(master: DataFrame, quadrant: str = "INVEST", n: int = P.TOP_TARGETS) -> DataFrame:
    """The best ``n`` customers of one quadrant by profit score (ties by id),
    numbered by ``target_rank``."""
    best = (master.where(F.col("quadrant") == F.lit(quadrant))
            .orderBy(F.col("profit_score").desc(), F.col("customer_id").asc()).limit(n))
    # ``best`` holds at most n rows, so numbering them in one task is cheap.
    order = Window.orderBy(F.col("profit_score").desc(), F.col("customer_id").asc())
    return best.withColumn("target_rank", F.row_number().over(order).cast("int")).orderBy("target_rank")
