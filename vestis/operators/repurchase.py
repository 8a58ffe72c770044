"""How likely customers are to buy again soon."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestis.functions.expr import ts_lit

HORIZON_DAYS = 90


def bought_again(lines: DataFrame, cutoff: dt.datetime, days: int = HORIZON_DAYS) -> DataFrame:
    """customer_id, target: 1 if a customer from before ``cutoff`` has a line within
    ``days`` days from it, else 0."""
    at = F.col("order_date")
    return (lines.groupBy("customer_id")
            .agg(F.min(at).alias("first"), F.max(((at >= ts_lit(cutoff)) & (at < ts_lit(cutoff + dt.timedelta(days=days)))).cast("double"))
                 .alias("target"))
            .where(F.col("first") < ts_lit(cutoff)).select("customer_id", "target"))


def fit_forest(data: DataFrame, trees: int = 100, depth: int = 8, leaf: int = 20, seed: int = 42) -> RandomForestRegressionModel:
    """Fit on ``features`` and a 0/1 ``target``.  A leaf predicts the share of its customers
    who bought again, so the mean over the trees is a chance and stays within 0 and 1."""
    return RandomForestRegressor(featuresCol="features", labelCol="target", predictionCol="repurchase_chance", numTrees=trees,
                                 maxDepth=depth, minInstancesPerNode=leaf, maxBins=64, seed=seed).fit(data)


def is_held_out(share: int = 5):
    """One in ``share`` customers, always the same ones."""
    return F.pmod(F.xxhash64("customer_id"), F.lit(share)) == 0


def chance_errors(scored: DataFrame) -> DataFrame:
    """One row: customers, the share that bought again, the mean chance, the mean squared
    error of the chances and that of predicting the share for everyone."""
    t, p = F.col("target"), F.col("repurchase_chance")
    return scored.agg(F.count(F.lit(1)).alias("customers"), F.avg(t).alias("bought_again"), F.avg(p).alias("mean_chance"),
                      F.avg((t - p) ** 2).alias("squared_error"), F.var_pop(t).alias("squared_error_of_share"))
