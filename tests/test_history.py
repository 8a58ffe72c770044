"""The monthly segmentation history."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vestis.operators import rfm
from vestis.plans import ingestion, reports
from vestis.plans.store import lasting_output
from vestis.sources import Tables


def test_month_starts_cross_a_year():
    assert reports.month_starts(dt.date(2026, 2, 1), 3) == [dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1)]


def test_history_scores_each_month_from_earlier_lines(spark, sf001):
    history = reports.rfm_history_job(spark, sf001, months=2)
    assert history.groupBy("snapshot_date", "customer_id").count().where("count > 1").isEmpty()
    month = dt.datetime(2026, 5, 1)
    earlier = Tables(spark, sf001).lines.where(F.col("order_date") < F.lit("2026-05-01").cast("timestamp_ntz"))
    expected = rfm.rfm_scores(earlier, snapshot=month).select(*reports.HISTORY_COLUMNS)
    actual = history.where(F.col("snapshot_date") == F.lit(month.date())).select(*reports.HISTORY_COLUMNS)
    assert sorted(actual.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("start", [dt.date(2025, 9, 1), dt.date(2026, 6, 1)])
def test_monthly_activity_adds_up_to_the_measures_of_all_lines(spark, odd, start):
    lines = Tables(spark, odd).lines
    earlier = lines.where(F.col("order_date") < F.lit(start))
    expected = rfm.rfm_measures(earlier, dt.datetime.combine(start, dt.time()), keep_group=True)
    actual = rfm.measures_from_months(rfm.monthly_activity(lines), start, keep_group=True)
    assert sorted(actual.collect()) == sorted(expected.collect())
    assert not expected.isEmpty()


def test_redoing_a_month_leaves_the_others(spark, sf001, tmp_path):
    activity = rfm.monthly_activity(Tables(spark, sf001).lines)
    for month in reports.month_starts(months=2):
        reports.score_month(activity, month, str(tmp_path))
    rows = lambda month: sorted(spark.read.parquet(f"{tmp_path}/snapshot_date={month}").collect())
    before = rows("2026-05-01"), rows("2026-06-01")
    reports.score_month(activity.limit(0), dt.date(2026, 5, 1), str(tmp_path))
    assert (rows("2026-05-01"), rows("2026-06-01")) == ([], before[1])
    reports.score_month(activity, dt.date(2026, 5, 1), str(tmp_path))
    assert (rows("2026-05-01"), rows("2026-06-01")) == before


def test_a_later_run_keeps_the_months_before(spark, sf001):
    first = reports.rfm_history_job(spark, sf001, dt.date(2026, 4, 1), 1).count()
    reports.rfm_history_job(spark, sf001, dt.date(2026, 5, 1), 1)
    kept = spark.read.parquet(lasting_output(spark, sf001, "rfm_history"))
    assert kept.where("snapshot_date = DATE'2026-04-01'").count() == first > 0


def test_a_failed_ingest_leaves_the_table_before_it(spark, sf001, monkeypatch):
    before = ingestion.ingest_contact_log(spark, sf001).count()

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(ingestion.ingest, "ingest_contact_log", fail)
    with pytest.raises(OSError):
        ingestion.ingest_contact_log(spark, sf001)
    assert ingestion.ingested_table(spark, sf001, "contact_log").count() == before > 0
