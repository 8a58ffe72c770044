"""Win-back scoring over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestis.functions.expr import ts_lit, whole_days
from vestis.functions.ranking import materialise
from vestis.operators import ltv, repurchase, rfm
from vestis.plans.lifetime import build_features
from vestis.plans.registry import ModelRegistry
from vestis.plans.store import folder_key
from vestis.session import new_run_dir
from vestis.sources import Tables, write_table

FITTING_CUTOFF = dt.datetime(2026, 3, 12)


def fit_repurchase_model(lines: DataFrame, registry: ModelRegistry, name: str, cutoff: dt.datetime = FITTING_CUTOFF,
                         trees: int = 100) -> DataFrame:
    """Learn from what customers did after ``cutoff``, keep the model under ``name`` and
    return its errors on customers held out of fitting."""
    history = lines.where(F.col("order_date") < ts_lit(cutoff))
    names = ltv.feature_names(ltv.category_names(history))
    features = ltv.assemble_by_name(build_features(history, cutoff), names)
    data = materialise(features.join(repurchase.bought_again(lines, cutoff), "customer_id"))
    model = repurchase.fit_forest(data.where(~repurchase.is_held_out()), trees)
    registry.keep(name, model, names)
    return repurchase.chance_errors(model.transform(data.where(repurchase.is_held_out())))


def repurchase_job(spark: SparkSession, folder: str, cutoff: dt.datetime = FITTING_CUTOFF, trees: int = 100) -> DataFrame:
    """Every customer's chance of buying again within 90 days, for win-back campaigns.

    Writes ``repurchase_chances`` and ``repurchase_errors``, the errors on customers
    that the model did not learn from."""
    out, registry, name = new_run_dir(spark, "repurchase"), ModelRegistry(spark), f"repurchase-{folder_key(folder)}"
    lines = Tables(spark, folder).lines
    write_table(fit_repurchase_model(lines, registry, name, cutoff, trees), f"{out}/repurchase_errors")
    model, names = registry.load(name)
    snapshot = rfm.snapshot_value(lines)
    chances = model.transform(ltv.assemble_by_name(build_features(lines, snapshot), names))
    last = lines.groupBy("customer_id").agg(whole_days(F.max("order_date"), ts_lit(snapshot)).alias("days_since_purchase"))
    rows = chances.join(last, "customer_id").select("customer_id", "days_since_purchase", "repurchase_chance")
    return spark.read.parquet(write_table(rows, f"{out}/repurchase_chances"))
