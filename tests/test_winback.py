"""Chances of buying again, from a model with few trees."""

from __future__ import annotations

from pyspark.sql import functions as F

from vestis.plans import winback
from vestis.sources import Tables


def test_every_customer_gets_a_chance_near_the_share_that_bought_again(spark, sf01):
    t = Tables(spark, sf01)
    rows = winback.repurchase_job(spark, sf01, trees=10)
    again = winback.repurchase.bought_again(t.lines, winback.FITTING_CUTOFF).agg(F.avg("target")).first()[0]
    customers, distinct, known, low, high, mean = rows.agg(
        F.count(F.lit(1)), F.count_distinct("customer_id"), F.count("repurchase_chance"), F.min("repurchase_chance"),
        F.max("repurchase_chance"), F.avg("repurchase_chance")).first()
    assert customers == distinct == known == t.lines.select("customer_id").distinct().count()
    assert 0 <= low <= high <= 1 and abs(mean - again) < 0.1
    by_label = dict(rows.join(t.labels, "customer_id").groupBy((F.col("forward_revenue_12m") > 0).alias("bought"))
                    .agg(F.avg("repurchase_chance")).collect())
    assert by_label[True] > by_label[False]


def test_held_out_customers_are_predicted_better_than_by_the_share(spark, sf01, tmp_path):
    registry = winback.ModelRegistry(spark, str(tmp_path))
    errors = winback.fit_repurchase_model(Tables(spark, sf01).lines, registry, "again", trees=10).first()
    assert errors["customers"] > 100 and errors["squared_error"] < errors["squared_error_of_share"]
