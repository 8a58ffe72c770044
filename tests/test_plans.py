"""Physical plan checks: pruning and pushdown reach the scan, no row-at-a-time
Python, no single-partition window over customer rows."""

from __future__ import annotations

import os

from vestis.operators import costs, marketing, rfm
from vestis.sources import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_measures_read_only_needed_columns(spark, sf001):
    lines = Tables(spark, sf001).lines
    plan = _plan(rfm.rfm_measures(lines, rfm.snapshot_value(lines)))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "channel" not in scan and "product_id" not in scan and "season" not in scan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_costs_are_one_aggregate_without_python(spark, sf001):
    lines = Tables(spark, sf001).lines
    plan = _plan(costs.line_costs(lines, rfm.snapshot_value(lines)))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2
    assert "Python" not in plan


def test_no_single_partition_window_over_customers(spark, sf001):
    """The only windows are the running offsets over one row per range
    partition; customer rows never meet a global window."""
    scores = rfm.rfm_scores(Tables(spark, sf001).lines)
    plan = _plan(scores)
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_vestis_part" in line for line in windows)
    assert os.path.isdir(spark.sparkContext.getCheckpointDir().replace("file:", ""))


def test_listings_by_day_are_not_broadcast(spark, sf001):
    """The file's size says nothing of the rows that a listing's days make."""
    tables = Tables(spark, sf001)
    joins = [line for line in _plan(marketing.campaign_attribution(tables.lines, tables.audience)).splitlines() if "Join [customer_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
