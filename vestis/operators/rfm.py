"""RFM segmentation: recency, frequency and spend scores and named segments.

Outlet lines (discount at or above the outlet threshold) are kept apart: they
count towards a customer's outlet ratio but not towards recency, frequency or
spend, so that markdown hunting does not look like loyalty.

All per-customer measures come from one grouped aggregate (Spark combines
partial aggregates map-side, so a customer holding a large share of the lines
does not land in one task).  Scores are equal-count buckets of exact global
ranks (``vestis.functions.ranking.exact_rank``), never a single-partition
window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import (
    MONEY_SCALE, fixed_point, flag, money_sum, rounded_avg, rounded_sum, safe_ratio, score_bucket, season_of, ts_lit,
    whole_days,
)
from vestis.functions.ranking import exact_rank

SCORE_COLUMNS = [
    "customer_id", "recency_days", "frequency", "monetary", "total_orders",
    "outlet_orders", "outlet_ratio", "R", "F", "M", "rfm_score", "segment",
]
MEASURE_COLUMNS = SCORE_COLUMNS[:7]


# --- snapshot ---------------------------------------------------------------

def snapshot_frame(lines: DataFrame) -> DataFrame:
    """One row: the latest order_date plus exactly one day (time of day kept)."""
    return lines.agg((F.max("order_date") + F.expr("INTERVAL 1 DAY")).alias("snapshot_date"))


def snapshot_value(lines: DataFrame) -> dt.datetime:
    """The run's reference time as a Python value (one scalar to the driver)."""
    value = snapshot_frame(lines).collect()[0]["snapshot_date"]
    if value is None:
        raise ValueError("no purchase lines: the snapshot is undefined")
    return value


# --- line-level tags --------------------------------------------------------

def is_outlet(threshold: float = P.OUTLET_DISCOUNT_THRESHOLD) -> Column:
    """Outlet line: discount_rate >= threshold; null is not outlet."""
    return F.coalesce(F.col("discount_rate") >= F.lit(threshold), F.lit(False))


def net_revenue() -> Column:
    """revenue x (1 - discount_rate); null when either is null."""
    return F.col("revenue") * (F.lit(1.0) - F.col("discount_rate"))


def enrich_lines(lines: DataFrame, seasons=P.SEASONS,
                 outlet_threshold: float = P.OUTLET_DISCOUNT_THRESHOLD) -> DataFrame:
    """Tag each line with its season (from the month), outlet and drop flags
    and net revenue.  The stored season column is not used."""
    drop = flag("is_drop") if "is_drop" in lines.columns else F.lit(False)
    discount_present = "discount_rate" in lines.columns
    return lines.select(
        "line_id", "customer_id", "order_date",
        season_of("order_date", seasons).alias("derived_season"),
        (is_outlet(outlet_threshold) if discount_present else F.lit(False)).alias("is_outlet"),
        drop.alias("is_drop_flag"),
        (net_revenue() if discount_present else F.col("revenue")).cast("double").alias("net_revenue"),
    )


# --- measures -----------------------------------------------------------------

def rfm_measures(lines: DataFrame, snapshot: dt.datetime,
                 window_days: int = P.RECENCY_WINDOW_DAYS,
                 outlet_threshold: float = P.OUTLET_DISCOUNT_THRESHOLD,
                 keep_group: bool = False) -> DataFrame:
    """Per customer recency, frequency, spend and outlet share.

    ``lines`` must already exclude null customers.  Recency is the whole days
    from the latest core purchase on or after ``snapshot - window_days`` to the
    snapshot, and 0 when there is none.  Frequency counts distinct core
    order_date values (lines of one basket share one); spend sums core net
    revenue.  With ``keep_group`` the ranking group is kept as
    ``recency_group``: 1 with a core line in the window, 2 other core buyers,
    3 no core line.
    """
    outlet, net = _outlet_and_net(lines, outlet_threshold)
    recent_core = ~outlet & (F.col("order_date") >= ts_lit(snapshot - dt.timedelta(days=window_days)))
    agg = lines.groupBy("customer_id").agg(
        F.max(F.when(recent_core, F.col("order_date"))).alias("_last_recent"),
        F.count_distinct(F.when(~outlet, F.col("order_date"))).alias("frequency"),
        F.coalesce(money_sum(F.when(~outlet, net)), F.lit(0.0)).alias("monetary"),
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(outlet).alias("outlet_orders"),
    )
    return _as_measures(agg, snapshot, keep_group)


def _outlet_and_net(lines: DataFrame, outlet_threshold: float) -> tuple[Column, Column]:
    if "discount_rate" in lines.columns:
        return is_outlet(outlet_threshold), net_revenue()
    return F.lit(False), F.col("revenue")


def _as_measures(agg: DataFrame, snapshot: dt.datetime, keep_group: bool) -> DataFrame:
    out = agg.select(
        "customer_id",
        F.coalesce(whole_days("_last_recent", ts_lit(snapshot)), F.lit(0)).cast("long").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("outlet_orders").cast("long").alias("outlet_orders"),
        safe_ratio("outlet_orders", "total_orders").alias("outlet_ratio"),
        F.when(F.col("_last_recent").isNotNull(), F.lit(1))
        .when(F.col("frequency") > 0, F.lit(2)).otherwise(F.lit(3)).alias("recency_group"),
    )
    return out if keep_group else out.drop("recency_group")


def monthly_activity(lines: DataFrame, outlet_threshold: float = P.OUTLET_DISCOUNT_THRESHOLD) -> DataFrame:
    """Per customer and calendar month (``month``, its first day) what
    :func:`measures_from_months` adds up to the measures of any later month start.

    A purchase time lies in one month, so distinct ones may be added; revenue is
    kept in exact millionths."""
    outlet, net = _outlet_and_net(lines, outlet_threshold)
    return lines.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.max(F.when(~outlet, F.col("order_date"))).alias("last_core"),
        F.count_distinct(F.when(~outlet, F.col("order_date"))).alias("core_dates"),
        F.sum(fixed_point(F.when(~outlet, net))).alias("core_millionths"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(outlet).alias("outlet_lines"),
    )


def measures_from_months(months: DataFrame, start: dt.date, window_days: int = P.RECENCY_WINDOW_DAYS,
                         keep_group: bool = False) -> DataFrame:
    """:func:`rfm_measures` as of the month start ``start``, from the :func:`monthly_activity` before it."""
    snapshot = dt.datetime.combine(start, dt.time())
    last = F.max("last_core")
    agg = months.where(F.col("month") < F.lit(start)).groupBy("customer_id").agg(
        F.when(last >= ts_lit(snapshot - dt.timedelta(days=window_days)), last).alias("_last_recent"),
        F.sum("core_dates").alias("frequency"),
        F.coalesce(F.sum("core_millionths").cast("double") / F.lit(float(MONEY_SCALE)), F.lit(0.0)).alias("monetary"),
        F.sum("lines").alias("total_orders"),
        F.sum("outlet_lines").alias("outlet_orders"),
    )
    return _as_measures(agg, snapshot, keep_group)


# --- scores ---------------------------------------------------------------------

def segment_expr(rules: Sequence = P.SEGMENT_RULES, n_buckets: int = P.N_BUCKETS,
                 outlet_only_ratio: float = P.OUTLET_ONLY_RATIO) -> Column:
    """outlet_only first, then the first rule whose inclusive ranges all hold
    (an omitted range is 1..n_buckets), else other."""
    expr = F.when(F.col("outlet_ratio") >= F.lit(outlet_only_ratio), F.lit(P.OUTLET_ONLY_SEGMENT))
    for name, ranges in rules:
        cond = F.lit(True)
        for score in ("R", "F", "M"):
            lo, hi = ranges.get(score, (1, n_buckets))
            cond = cond & F.col(score).between(lo, hi)
        expr = expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(P.OTHER_SEGMENT))


def score_measures(measures: DataFrame, n_buckets: int = P.N_BUCKETS,
                   weights: Mapping[str, float] = P.RFM_WEIGHTS,
                   rules: Sequence = P.SEGMENT_RULES,
                   outlet_only_ratio: float = P.OUTLET_ONLY_RATIO,
                   lapsed_recency: str = "best") -> DataFrame:
    """Bucket exact ranks into R, F and M, weight them and name the segment.

    ``measures`` needs ``recency_group`` (see :func:`rfm_measures`).  Ranks are
    unique: ties on a measure break by the recency group, then customer id.
    R is reversed, so a low recency scores high.  Customers with no core line in
    the window report recency 0; with ``lapsed_recency="best"`` (the default
    behaviour) that ranks them as the most recent, with ``"worst"`` they are
    ranked after every active customer.
    """
    if lapsed_recency not in ("best", "worst"):
        raise ValueError("lapsed_recency must be 'best' or 'worst'")
    ranked = _measure_ranks(measures, lapsed_recency)
    total = ranked.select(F.count(F.lit(1)).alias("n"))
    scored = ranked.crossJoin(F.broadcast(total)).select(
        *MEASURE_COLUMNS,
        (F.lit(n_buckets + 1) - score_bucket("_rank_r", "n", n_buckets)).cast("int").alias("R"),
        score_bucket("_rank_f", "n", n_buckets).alias("F"),
        score_bucket("_rank_m", "n", n_buckets).alias("M"),
    )
    w = {k: float(v) for k, v in weights.items()}
    scored = scored.withColumn(
        "rfm_score",
        (F.col("R") * F.lit(w["recency"]) + F.col("F") * F.lit(w["frequency"])
         + F.col("M") * F.lit(w["monetary"])).cast("double"),
    )
    return scored.withColumn("segment", segment_expr(rules, n_buckets, outlet_only_ratio)).select(*SCORE_COLUMNS)


def _measure_ranks(measures: DataFrame, lapsed_recency: str) -> DataFrame:
    """The measure columns plus ``_rank_r``, ``_rank_f`` and ``_rank_m``.

    The three rankings share one range-partitioned pass: every customer is
    stacked as three rows (one per measure) keyed by (measure, sort key), and
    ranked within each measure.  Only the recency row carries the measure
    values, so the shuffle moves little more than the keys.
    """
    g = F.col("recency_group")
    m = F.col("_m")
    stacked = measures.select("customer_id", *MEASURE_COLUMNS[1:], "recency_group",
                              F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("_m"))
    if lapsed_recency == "best":
        r0, r1 = F.lit(0), F.col("recency_days").cast("double")
    else:
        r0, r1 = (g != 1).cast("int"), F.when(g == 1, F.col("recency_days")).cast("double")
    payload = F.struct(*[F.col(c) for c in MEASURE_COLUMNS[1:]])
    keyed = stacked.select(
        "customer_id", "_m", g.alias("_k2"),
        F.when(m == 0, r0).otherwise(F.lit(0)).alias("_k0"),
        F.when(m == 0, r1).when(m == 1, F.col("frequency").cast("double"))
        .otherwise(F.col("monetary").cast("double")).alias("_k1"),
        F.when(m == 0, payload).alias("_payload"),
    )
    ranked = exact_rank(keyed, [F.col("_k0").asc(), F.col("_k1").asc_nulls_last(), F.col("_k2").asc(),
                                F.col("customer_id").asc()], "_r", group_by=["_m"])
    wide = ranked.groupBy("customer_id").agg(
        F.max(F.when(m == 0, F.col("_r"))).alias("_rank_r"),
        F.max(F.when(m == 1, F.col("_r"))).alias("_rank_f"),
        F.max(F.when(m == 2, F.col("_r"))).alias("_rank_m"),
        F.max("_payload").alias("_payload"),
    )
    return wide.select("customer_id", *[F.col(f"_payload.{c}").alias(c) for c in MEASURE_COLUMNS[1:]],
                       "_rank_r", "_rank_f", "_rank_m")


def rfm_scores(lines: DataFrame, snapshot: dt.datetime | None = None,
               window_days: int = P.RECENCY_WINDOW_DAYS,
               outlet_threshold: float = P.OUTLET_DISCOUNT_THRESHOLD,
               lapsed_recency: str = "best", **score_kw) -> DataFrame:
    """The scoring stage: measures, R/F/M, weighted score and segment.

    ``lines`` must exclude null customers; the snapshot defaults to the latest
    order_date plus one day.
    """
    snap = snapshot if snapshot is not None else snapshot_value(lines)
    measures = rfm_measures(lines, snap, window_days, outlet_threshold, keep_group=True)
    return score_measures(measures, lapsed_recency=lapsed_recency, **score_kw)


def segment_summary(scores: DataFrame) -> DataFrame:
    """Per segment: count, mean score/recency/frequency/spend and total spend,
    2 decimals half to even, by mean score descending then segment."""
    out = scores.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        rounded_avg("rfm_score", 2).alias("avg_rfm_score"),
        rounded_avg("recency_days", 2).alias("avg_recency_days"),
        rounded_avg("frequency", 2).alias("avg_frequency"),
        rounded_avg("monetary", 2).alias("avg_monetary"),
        rounded_sum("monetary", 2).alias("total_revenue"),
    )
    return out.orderBy(F.col("avg_rfm_score").desc(), F.col("segment").asc())


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers per (segment before, segment after) pair; 'new' for customers
    absent from the earlier scoring."""
    b = before.select("customer_id", F.col("segment").alias("segment_before"))
    a = after.select("customer_id", F.col("segment").alias("segment_after"))
    return (
        a.join(b, "customer_id", "left")
        .select(F.coalesce("segment_before", F.lit("new")).alias("segment_before"), "segment_after")
        .groupBy("segment_before", "segment_after")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
