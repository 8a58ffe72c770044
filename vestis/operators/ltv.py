"""Lifetime value: customer features, labels, a boosted-tree model and tiers.

Features use all lines (outlet included) and gross revenue.  The mean gap
between purchases is computed without a per-customer window over raw
timestamps: timestamps are first collapsed to one row per customer and
calendar day (gaps inside a day floor to zero days), and only the day rows are
ordered per customer, so the window size is bounded by the calendar span of
the history, not by how many lines a customer has.

The model is gradient-boosted regression trees (:mod:`vestis.operators.boosting`)
on ``log1p(label)``; predictions are ``max(0, expm1(output))``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.functions.expr import (
    flag, money_sum, round_half_even, rounded_avg, rounded_sum, safe_ratio, ts_lit, whole_days,
)
from vestis.functions.ranking import (
    approx_quantile_values, exact_quantiles, exact_rank, materialise,
    quantile_values,
)
from vestis.operators import boosting
from vestis.operators.boosting import BoostedTrees
from vestis.operators.rfm import is_outlet
from vestis.session import task_slots

RFM_FEATURES = ["R", "F", "M", "rfm_score", "recency_days", "frequency", "monetary", "outlet_ratio"]
BEHAVIOUR_FEATURES = ["tenure_days", "first_season", "outlet_revenue_share", "drop_revenue_share",
                      "avg_order_value", "avg_days_between_orders"]
CATEGORY_PREFIX = "cat_share_"


# --- features ---------------------------------------------------------------------

def behaviour_features(lines: DataFrame, snapshot: dt.datetime,
                       outlet_threshold: float = P.LTV_OUTLET_THRESHOLD,
                       first_season_months: tuple[int, int] = P.LTV_FIRST_SEASON_MONTHS) -> DataFrame:
    """Per customer tenure, first season, outlet and drop revenue shares,
    average basket value and mean whole days between distinct purchase times."""
    outlet = is_outlet(outlet_threshold) if "discount_rate" in lines.columns else F.lit(False)
    drop = flag("is_drop") if "is_drop" in lines.columns else F.lit(False)
    totals = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("total"),
        F.coalesce(money_sum(F.when(outlet, F.col("revenue"))), F.lit(0.0)).alias("outlet_rev"),
        F.coalesce(money_sum(F.when(drop, F.col("revenue"))), F.lit(0.0)).alias("drop_rev"),
    )
    days = (lines.groupBy("customer_id", F.to_date("order_date").alias("day"))
            .agg(F.min("order_date").alias("t_first"), F.max("order_date").alias("t_last"),
                 F.count_distinct("order_date").alias("n_times")))
    by_day = Window.partitionBy("customer_id").orderBy("day")
    gaps = (days.withColumn("gap", whole_days(F.lag("t_last").over(by_day), F.col("t_first")))
            .groupBy("customer_id")
            .agg(F.coalesce(F.sum("gap"), F.lit(0)).alias("gap_days"), F.sum("n_times").alias("n_times")))
    lo, hi = first_season_months
    joined = totals.join(gaps, "customer_id")
    return joined.select(
        "customer_id",
        whole_days("first_order", ts_lit(snapshot)).alias("tenure_days"),
        F.month("first_order").between(lo, hi).cast("int").alias("first_season"),
        safe_ratio("outlet_rev", "total").alias("outlet_revenue_share"),
        safe_ratio("drop_rev", "total").alias("drop_revenue_share"),
        (F.col("total") / F.col("n_times")).cast("double").alias("avg_order_value"),
        F.when(F.col("n_times") >= 2, F.col("gap_days") / (F.col("n_times") - 1))
        .otherwise(F.lit(0.0)).cast("double").alias("avg_days_between_orders"),
    )


def category_shares(lines: DataFrame) -> DataFrame:
    """Long table (customer_id, category, share) of gross revenue by exact
    category text; lines without a category count in neither term."""
    if "category" not in lines.columns:
        return lines.sparkSession.createDataFrame([], "customer_id string, category string, share double")
    per_cat = (lines.where(F.col("category").isNotNull())
               .groupBy("customer_id", "category")
               .agg(F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("rev")))
    # A customer's rows here number at most the distinct categories.
    total = F.sum("rev").over(Window.partitionBy("customer_id"))
    return per_cat.select("customer_id", "category", safe_ratio(F.col("rev"), total).alias("share"))


def category_names(lines: DataFrame) -> list[str]:
    """Distinct non-null category texts, ascending (a small list to the driver)."""
    if "category" not in lines.columns:
        return []
    rows = lines.where(F.col("category").isNotNull()).select("category").distinct().collect()
    return sorted(r["category"] for r in rows)


SHARES_COLUMN = "cat_shares"


def feature_table(scores: DataFrame, behaviour: DataFrame, shares: DataFrame) -> DataFrame:
    """Compact feature table: RFM and behaviour columns (missing values 0) and
    ``cat_shares``, a map from exact category text to revenue share.

    Category texts may differ only by case ('tops', 'TOPS'), which Spark
    column names cannot tell apart, so the shares stay in one map column until
    they are laid out by position (:func:`assemble`) or expanded for output
    (:func:`wide_features`)."""
    per_customer = shares.groupBy("customer_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "share"))).alias(SHARES_COLUMN))
    base = (scores.select("customer_id", *RFM_FEATURES).join(behaviour, "customer_id", "left")
            .join(per_customer, "customer_id", "left"))
    types = dict(base.dtypes)
    cols = [F.col("customer_id")]
    for name in RFM_FEATURES + BEHAVIOUR_FEATURES:
        cols.append(F.coalesce(F.col(name), F.lit(0).cast(types[name])).alias(name))
    empty = F.create_map().cast("map<string,double>")
    cols.append(F.coalesce(F.col(SHARES_COLUMN), empty).alias(SHARES_COLUMN))
    return base.select(*cols)


def feature_names(categories: Sequence[str]) -> list[str]:
    """Model feature order: RFM, behaviour, then one share per category."""
    return RFM_FEATURES + BEHAVIOUR_FEATURES + [CATEGORY_PREFIX + c for c in categories]


def _share(c: str):
    return F.coalesce(F.try_element_at(F.col(SHARES_COLUMN), F.lit(c)), F.lit(0.0))


def wide_features(compact: DataFrame, categories: Sequence[str]) -> DataFrame:
    """The wide table with one ``cat_share_<category>`` column per category,
    in ``categories`` order."""
    return compact.select("customer_id", *RFM_FEATURES, *BEHAVIOUR_FEATURES,
                          *[_share(c).alias(CATEGORY_PREFIX + c) for c in categories])


def assemble(compact: DataFrame, categories: Sequence[str]) -> DataFrame:
    """customer_id and a ``features`` vector in :func:`feature_names` order."""
    from pyspark.ml.functions import array_to_vector
    values = [F.col(c).cast("double") for c in RFM_FEATURES + BEHAVIOUR_FEATURES] + [_share(c) for c in categories]
    return compact.select("customer_id", array_to_vector(F.array(*values)).alias("features"))


# --- labels -------------------------------------------------------------------------

def _net_zero_discount():
    return F.col("revenue") * (F.lit(1.0) - F.coalesce(F.col("discount_rate"), F.lit(0.0)))


def proxy_labels(lines: DataFrame) -> DataFrame:
    """Historical net revenue per customer (null discount as 0, outlet included)."""
    net = _net_zero_discount() if "discount_rate" in lines.columns else F.col("revenue")
    return lines.groupBy("customer_id").agg(
        F.coalesce(money_sum(net), F.lit(0.0)).alias("forward_revenue_12m"))


def forward_labels(lines: DataFrame, cutoff: dt.datetime, horizon_end: dt.datetime) -> DataFrame:
    """Net revenue in [cutoff, horizon_end) for every customer with a line before the cutoff."""
    net = _net_zero_discount() if "discount_rate" in lines.columns else F.col("revenue")
    in_window = (F.col("order_date") >= ts_lit(cutoff)) & (F.col("order_date") < ts_lit(horizon_end))
    agg = lines.groupBy("customer_id").agg(
        F.count_if(F.col("order_date") < ts_lit(cutoff)).alias("_before"),
        F.coalesce(money_sum(F.when(in_window, net)), F.lit(0.0)).alias("forward_revenue_12m"))
    return agg.where(F.col("_before") > 0).select("customer_id", "forward_revenue_12m")


def training_set(features: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Labels aligned to the feature customers (absent = 0, negatives raised to
    0), with target = ln(1 + label)."""
    if labels is None:
        base = features.select("customer_id", F.lit(0.0).alias("label"))
    else:
        lab = labels.select("customer_id", F.col("forward_revenue_12m").cast("double").alias("_l"))
        base = features.select("customer_id").join(lab, "customer_id", "left").select(
            "customer_id", F.greatest(F.coalesce("_l", F.lit(0.0)), F.lit(0.0)).alias("label"))
    return base.withColumn("target", F.log1p("label"))


# --- model ------------------------------------------------------------------------------

def model_frame(assembled: DataFrame, train: DataFrame) -> DataFrame:
    """Assembled features joined to the training target."""
    return assembled.join(train.select("customer_id", "target"), "customer_id")


def training_partitions(rows: int, cores: int) -> int:
    """Every core gets a share of the rows unless that is below 20,000, where starting
    the tasks of each tree level takes longer than their work; no partition holds many
    more than 100,000."""
    return max(min(cores, rows // 20_000), rows // 100_000) or 1


def fit_model(data: DataFrame, params: Mapping | None = None) -> BoostedTrees:
    """Fit on ``data`` (features, target).  Trees are limited by depth: depth 4 keeps
    every tree within 16 leaves (the leaf bound is 31)."""
    slots = task_slots(data.sparkSession)
    return boosting.fit(data, {**P.GBT_PARAMS, **(params or {})}, min(slots, training_partitions(data.count(), slots)))


def assemble_by_name(compact: DataFrame, names: Sequence[str]) -> DataFrame:
    """customer_id and a ``features`` vector for a model that knows ``names``.

    A feature that the table lacks is 0; what the model does not know is left out."""
    from pyspark.ml.functions import array_to_vector

    def value(name: str):
        if name.startswith(CATEGORY_PREFIX):
            return _share(name.removeprefix(CATEGORY_PREFIX))
        return F.col(name).cast("double") if name in compact.columns else F.lit(0.0)

    return compact.select("customer_id", array_to_vector(F.array(*map(value, names))).alias("features"))


def predict_log(model: BoostedTrees, assembled: DataFrame) -> DataFrame:
    return model.transform(assembled).select("customer_id", F.col("prediction_log").cast("double"))


def fold_column(train: DataFrame, folds: int = P.CV_FOLDS) -> DataFrame:
    """Assign each customer one of ``folds`` folds of near-equal size: the
    customers are ranked by a hash of their id and dealt out in turn."""
    ranked = exact_rank(train.withColumn("_h", F.xxhash64("customer_id")),
                        [F.col("_h").asc(), F.col("customer_id").asc()], "_fr")
    return ranked.withColumn("fold", F.pmod(F.col("_fr") - 1, F.lit(folds)).cast("int")).drop("_h", "_fr")


def held_out_predictions(data: DataFrame, params: Mapping | None = None,
                         folds: int = P.CV_FOLDS, parallelism: int = P.CV_FOLDS) -> DataFrame:
    """Each customer's ``prediction_log`` from the model that was fitted without the
    customer's fold, with ``fold``, ``target`` and ``mean_target``, the mean that
    model learned from.  Folds train concurrently."""
    with_folds = fold_column(data, folds).cache()
    with_folds.count()

    def one(k: int) -> DataFrame:
        train = with_folds.where(F.col("fold") != k)
        mean_target = train.agg(F.avg("target")).first()[0]
        return fit_model(train, params).transform(with_folds.where(F.col("fold") == k)).select(
            "customer_id", "fold", "target", F.lit(mean_target).cast("double").alias("mean_target"),
            F.col("prediction_log").cast("double").alias("prediction_log"))

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return materialise(reduce(DataFrame.unionByName, pool.map(one, range(folds))))
    finally:
        with_folds.unpersist()


def fold_errors(held_out: DataFrame) -> dict:
    """Mean absolute error in log space over the folds, and the same error of
    predicting the mean target."""
    error = lambda column: F.avg(F.abs(F.col("target") - F.col(column)))
    row = (held_out.groupBy("fold").agg(error("prediction_log").alias("mae"), error("mean_target").alias("base"))
           .agg(F.avg("mae"), F.avg("base")).first())
    return {"cv_mae_log": row[0], "cv_baseline_mae_log": row[1]}


def cross_validate(data: DataFrame, params: Mapping | None = None,
                   folds: int = P.CV_FOLDS, parallelism: int = P.CV_FOLDS) -> dict:
    """:func:`fold_errors` of a model fitted once for each fold."""
    return fold_errors(held_out_predictions(data, params, folds, parallelism))


def calibration(held_out: DataFrame, realised: DataFrame, buckets: int = 10) -> DataFrame:
    """Mean predicted and realised value per tenth of the customers by prediction.

    ``held_out`` has customer_id and prediction_log, ``realised`` has customer_id
    and forward_revenue_12m.  The highest predictions are in the last bucket;
    equal ones are told apart by customer_id."""
    values = to_money(held_out)
    ranked = exact_rank(values, [F.col("predicted_ltv_12m").asc(), F.col("customer_id").asc()], "rank")
    n = ranked.count()
    return (ranked.join(realised, "customer_id")
            .withColumn("decile", (F.floor((F.col("rank") - 1) * buckets / F.lit(max(n, 1))) + 1).cast("int"))
            .groupBy("decile").agg(F.count(F.lit(1)).alias("customers"), F.avg("predicted_ltv_12m").alias("avg_predicted"),
                                   F.avg("forward_revenue_12m").alias("avg_realised")).orderBy("decile"))


def fit_metrics(target_pred: DataFrame, target: str = "target", pred: str = "prediction_log") -> DataFrame:
    """One row: in-sample R^2 and MAE in log space, 4 decimals half to even."""
    stats = target_pred.agg(
        F.sum((F.col(target) - F.col(pred)) ** 2).alias("sse"),
        F.avg(F.abs(F.col(target) - F.col(pred))).alias("mae"),
        F.avg(target).alias("mean_t"),
    )
    sst = target_pred.crossJoin(F.broadcast(stats.select("mean_t"))).agg(
        F.sum((F.col(target) - F.col("mean_t")) ** 2).alias("sst"))
    out = stats.crossJoin(F.broadcast(sst)).select(
        round_half_even(F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst")), 4).alias("train_r2"),
        round_half_even("mae", 4).alias("train_mae_log"),
    )
    return out


def feature_importance(model: BoostedTrees, feature_cols: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, importance) pairs, largest first, ties by name; all zero when
    the model reports none."""
    raw = model.featureImportances.toArray() if hasattr(model, "featureImportances") else []
    values = [float(raw[i]) if i < len(raw) else 0.0 for i in range(len(feature_cols))]
    pairs = list(zip(feature_cols, values))
    return sorted(pairs, key=lambda kv: (-kv[1], kv[0]))


# --- predictions and tiers -------------------------------------------------------------

def to_money(prediction_log: DataFrame) -> DataFrame:
    return prediction_log.select(
        "customer_id", F.greatest(F.expm1("prediction_log"), F.lit(0.0)).alias("predicted_ltv_12m"))


def tier_expr(value: str, cuts: Sequence[float | None],
              tiers: Sequence = P.LTV_TIER_CUTS, top: str = P.LTV_TOP_TIER):
    """Lowest matching tier wins: value <= cut_1 -> tier_1, ... else top."""
    expr = None
    for (name, _), cut in zip(tiers, cuts):
        cond = F.col(value) <= F.lit(cut)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(top)) if expr is not None else F.lit(top)


def assign_tiers(values: DataFrame, value: str = "predicted_ltv_12m", approximate: bool = False,
                 tiers: Sequence = P.LTV_TIER_CUTS, accuracy: int = 10_000) -> DataFrame:
    """Tier every customer by percentile cuts of ``value`` over all customers
    (exact linear interpolation, or approximate with rank error <= n/accuracy)."""
    probs = [q for _, q in tiers]
    values = materialise(values)
    cuts = (approx_quantile_values(values, value, probs, accuracy) if approximate
            else quantile_values(values, value, probs))
    return values.withColumn("ltv_tier", tier_expr(value, cuts, tiers))


def segment_value(values: DataFrame, scores: DataFrame) -> DataFrame:
    """Per RFM segment: count, mean, median, total and p90 of value, 2 decimals."""
    joined = values.join(scores.select("customer_id", "segment"), "customer_id", "left")
    base = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), rounded_avg("predicted_ltv_12m", 2).alias("avg_ltv"),
        rounded_sum("predicted_ltv_12m", 2).alias("total_ltv"))
    qs = exact_quantiles(joined, "predicted_ltv_12m", [0.5, 0.9], ["segment"])
    wide = qs.groupBy("segment").agg(
        F.first(F.when(F.col("prob") == 0.5, F.col("quantile")), ignorenulls=True).alias("median_ltv"),
        F.first(F.when(F.col("prob") == 0.9, F.col("quantile")), ignorenulls=True).alias("p90_ltv"))
    out = base.join(wide, base["segment"].eqNullSafe(wide["segment"]), "left").select(
        base["segment"], F.col("customers").cast("long").alias("customers"),
        "avg_ltv", round_half_even("median_ltv", 2).alias("median_ltv"),
        "total_ltv", round_half_even("p90_ltv", 2).alias("p90_ltv"))
    return out.orderBy(F.col("avg_ltv").desc(), F.col("segment").asc())
