"""The stage store: replaced inputs, later applications and quadrant briefs."""

from __future__ import annotations

from pyspark.sql import functions as F

from vestis.functions import params as P
from vestis.operators import ltv
from vestis.plans import profitmap, segmentation
from vestis.plans.lifetime import LtvRun
from vestis.plans.store import StageStore
from vestis.session import store_dir
from vestis.sources import Tables


def test_store_is_not_in_the_applications_own_folder(spark):
    assert spark.sparkContext.getCheckpointDir() not in store_dir(spark, "x")


def test_replaced_input_gets_a_new_store(spark, sf001, tmp_path):
    lines, path = spark.read.parquet(f"{sf001}/purchase_lines.parquet"), f"{tmp_path}/purchase_lines.parquet"
    lines.limit(50).write.parquet(path)
    first = StageStore(spark, Tables(spark, str(tmp_path))).root
    assert StageStore(spark, Tables(spark, str(tmp_path))).root == first
    lines.limit(60).write.mode("overwrite").parquet(path)
    assert StageStore(spark, Tables(spark, str(tmp_path))).root != first


def test_segmentation_job_writes_what_later_stages_read(spark, sf001):
    written = segmentation.rfm_job(spark, sf001)
    kept = StageStore(spark, Tables(spark, sf001)).read("rfm_scores")
    assert sorted(kept.collect()) == sorted(written.collect())


def test_every_quadrant_has_a_brief_even_if_empty(spark, sf001, tmp_path):
    master = profitmap.profit_map_standin(spark, sf001).where(F.col("quadrant") != "INVEST")
    briefs = profitmap.write_briefs(master, str(tmp_path), 5)
    sizes = {q: spark.read.schema(briefs.schema).parquet(f"{tmp_path}/brief_{q.lower()}").count() for q in P.QUADRANTS}
    assert sizes["INVEST"] == 0 and max(sizes.values()) == 5
    assert briefs.count() == sum(sizes.values())


def test_kept_model_scores_without_fitting_again(spark, sf001, monkeypatch):
    few = {"n_trees": 2}
    first = LtvRun(spark, sf001, few).predictions().collect()
    assert len({r.customer_id for r in first}) == len(first) == LtvRun(spark, sf001).scores().count()
    assert min(r.predicted_ltv_12m for r in first) >= 0

    def refuse(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(ltv, "fit_model", refuse)
    assert sorted(LtvRun(spark, sf001, few).predictions().collect()) == sorted(first)
