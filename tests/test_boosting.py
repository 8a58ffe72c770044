"""Boosted trees: the same from one task as from several, in a few Spark jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from vestis.functions import params as P
from vestis.operators import ltv
from vestis.plans.registry import ModelRegistry

ALL_ROWS = {**P.GBT_PARAMS, "n_trees": 30, "row_sample": 1.0, "feature_sample": "all"}


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    x = rng.integers(0, 9, size=(600, 3)).astype(float)
    y = np.where(x[:, 0] > 4, x[:, 1], -x[:, 1]) + rng.normal(scale=0.1, size=600)
    rows = [(i, own.tolist(), float(t)) for i, (own, t) in enumerate(zip(x, y))]
    return (spark.createDataFrame(rows, "id long, x array<double>, target double")
            .select("id", array_to_vector("x").alias("features"), "target").cache())


def outputs(model, table) -> np.ndarray:
    return np.array([r.prediction_log for r in model.transform(table).orderBy("id").collect()])


def test_the_number_of_jobs_does_not_grow_with_the_trees(spark, table):
    context = spark.sparkContext
    context.setJobGroup("fifty trees", "")
    ltv.fit_model(table, {"n_trees": 50})
    context.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(context.statusTracker().getJobIdsForGroup("fifty trees")) < 10
