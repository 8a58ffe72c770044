"""Every deterministic query against its reference SQL run by DuckDB.

The queries run on the small table copy with nulls, repeated rows and
repeated keys (``odd``) and on the smallest scale, so NaN handling, null keys,
repeats and ties are all exercised.
"""

from __future__ import annotations

import pytest

from compare import assert_same
from conftest import duck
from vestis.plans import (
    costing, effects, ingestion, lifetime, merchandising, profitmap, recommending, reports, segmentation,
)

CASES = {
    "snapshot_date": (segmentation.snapshot_date, segmentation.SNAPSHOT_DATE_SQL),
    "enrich_purchase_lines": (segmentation.enrich_purchase_lines, segmentation.ENRICH_PURCHASE_LINES_SQL),
    "rfm_measures": (segmentation.rfm_measures, segmentation.RFM_MEASURES_SQL),
    "rfm_scores": (segmentation.rfm_scores, segmentation.RFM_SCORES_SQL),
    "rfm_scores_lapsed_worst": (segmentation.rfm_scores_lapsed_worst, segmentation.RFM_SCORES_LAPSED_WORST_SQL),
    "rfm_segment_summary": (segmentation.rfm_segment_summary, segmentation.RFM_SEGMENT_SUMMARY_SQL),
    "rfm_job": (segmentation.rfm_job, segmentation.RFM_SCORES_SQL),
    "cohort_retention": (segmentation.cohort_retention, segmentation.COHORT_RETENTION_SQL),
    "segment_migration": (segmentation.segment_migration, segmentation.SEGMENT_MIGRATION_SQL),
    "fulfilment_cost": (costing.fulfilment_cost, costing.FULFILMENT_COST_SQL),
    "return_cost_logged": (costing.return_cost_logged, costing.RETURN_COST_LOGGED_SQL),
    "return_cost_estimated": (costing.return_cost_estimated, costing.RETURN_COST_ESTIMATED_SQL),
    "service_cost_logged": (costing.service_cost_logged, costing.SERVICE_COST_LOGGED_SQL),
    "service_cost_estimated": (costing.service_cost_estimated, costing.SERVICE_COST_ESTIMATED_SQL),
    "acquisition_channel": (costing.acquisition_channel, costing.ACQUISITION_CHANNEL_SQL),
    "acquisition_cost": (costing.acquisition_cost, costing.ACQUISITION_COST_SQL),
    "discount_cost": (costing.discount_cost, costing.DISCOUNT_COST_SQL),
    "customer_pnl": (costing.customer_pnl, costing.CUSTOMER_PNL_SQL),
    "segment_pnl": (costing.segment_pnl, costing.SEGMENT_PNL_SQL),
    "acquisition_channel_summary": (costing.acquisition_channel_summary, costing.ACQUISITION_CHANNEL_SUMMARY_SQL),
    "cost_to_serve_job": (costing.cost_to_serve_job, costing.CUSTOMER_PNL_SQL),
    "campaign_pnl": (costing.campaign_pnl, costing.CAMPAIGN_PNL_SQL),
    "customer_behaviour_features": (lifetime.customer_behaviour_features, lifetime.CUSTOMER_BEHAVIOUR_FEATURES_SQL),
    "category_revenue_share": (lifetime.category_revenue_share, lifetime.CATEGORY_REVENUE_SHARE_SQL),
    "proxy_ltv_labels": (lifetime.proxy_ltv_labels, lifetime.PROXY_LTV_LABELS_SQL),
    "forward_revenue_labels": (lifetime.forward_revenue_labels, lifetime.FORWARD_REVENUE_LABELS_SQL),
    "ltv_training_set": (lifetime.ltv_training_set, lifetime.LTV_TRAINING_SET_SQL),
    "ltv_metrics_standin": (lifetime.ltv_metrics_standin, lifetime.LTV_METRICS_STANDIN_SQL),
    "ltv_tiers_standin": (lifetime.ltv_tiers_standin, lifetime.LTV_TIERS_STANDIN_SQL),
    "segment_ltv_standin": (lifetime.segment_ltv_standin, lifetime.SEGMENT_LTV_STANDIN_SQL),
    "profit_base_standin": (profitmap.profit_base_standin, profitmap.PROFIT_BASE_STANDIN_SQL),
    "profitability_band": (profitmap.profitability_band, profitmap.PROFITABILITY_BAND_SQL),
    "profit_quadrants_standin": (profitmap.profit_quadrants_standin, profitmap.PROFIT_QUADRANTS_STANDIN_SQL),
    "profit_score_standin": (profitmap.profit_score_standin, profitmap.PROFIT_SCORE_STANDIN_SQL),
    "profit_map_standin": (profitmap.profit_map_standin, profitmap.PROFIT_MAP_STANDIN_SQL),
    "quadrant_summary_standin": (profitmap.quadrant_summary_standin, profitmap.QUADRANT_SUMMARY_STANDIN_SQL),
    "segment_quadrant_crosstab_standin": (profitmap.segment_quadrant_crosstab_standin,
                                          profitmap.SEGMENT_QUADRANT_CROSSTAB_STANDIN_SQL),
    "top_targets_standin": (profitmap.top_targets_standin, profitmap.TOP_TARGETS_STANDIN_SQL),
    "campaign_briefs_standin": (profitmap.campaign_briefs_standin, profitmap.CAMPAIGN_BRIEFS_STANDIN_SQL),
    "segment_report_standin": (profitmap.segment_report_standin, profitmap.SEGMENT_REPORT_STANDIN_SQL),
    "quadrant_distribution_standin": (profitmap.quadrant_distribution_standin,
                                      profitmap.QUADRANT_DISTRIBUTION_STANDIN_SQL),
    "run_metadata_standin": (profitmap.run_metadata_standin, profitmap.RUN_METADATA_STANDIN_SQL),
    "category_affinity_lift": (reports.category_affinity_lift, reports.CATEGORY_AFFINITY_SQL),
    "campaign_attribution": (reports.campaign_attribution, reports.CAMPAIGN_ATTRIBUTION_SQL),
    "campaign_kpi_job": (effects.campaign_kpi_job, effects.CAMPAIGN_KPIS_SQL),
    "campaign_uplift": (effects.campaign_uplift, effects.CAMPAIGN_UPLIFT_SQL),
    "bought_together": (merchandising.bought_together, merchandising.BOUGHT_TOGETHER_SQL),
    "drop_invitation_job": (merchandising.drop_invitation_job, merchandising.DROP_INVITATIONS_SQL),
    "product_pnl_job": (merchandising.product_pnl_job, merchandising.PRODUCT_PNL_SQL),
    "input_gap_report": (reports.input_gap_report, reports.INPUT_GAPS_SQL),
    "interaction_weights": (recommending.interaction_weights, recommending.INTERACTION_WEIGHTS_SQL),
    "price_tier": (recommending.price_tier, recommending.PRICE_TIER_SQL),
    "product_features": (recommending.product_features, recommending.PRODUCT_FEATURES_SQL),
    "customer_profiles": (recommending.customer_profiles, recommending.CUSTOMER_PROFILES_SQL),
    "content_recommendations": (recommending.content_recommendations, recommending.CONTENT_RECOMMENDATIONS_SQL),
    "content_recommendations_full_price": (recommending.content_recommendations_full_price,
                                           recommending.CONTENT_RECOMMENDATIONS_FULL_PRICE_SQL),
    "quadrant_multiplier": (recommending.quadrant_multiplier, recommending.QUADRANT_MULTIPLIER_SQL),
    "recommender_routing": (recommending.recommender_routing, recommending.RECOMMENDER_ROUTING_SQL),
    "collaborative_candidates_standin": (recommending.collaborative_candidates_standin,
                                         recommending.COLLABORATIVE_CANDIDATES_STANDIN_SQL),
    "rerank_standin": (recommending.rerank_standin, recommending.RERANK_STANDIN_SQL),
    "ingest_purchase_lines": (ingestion.ingest_purchase_lines, ingestion.INGEST_PURCHASE_LINES_SQL),
    "ingest_product_catalog": (ingestion.ingest_product_catalog, ingestion.INGEST_PRODUCT_CATALOG_SQL),
    "ingest_contact_log": (ingestion.ingest_contact_log, ingestion.INGEST_CONTACT_LOG_SQL),
    "streaming_ingest_purchase_lines": (ingestion.streaming_ingest_purchase_lines,
                                        ingestion.STREAMING_INGEST_PURCHASE_LINES_SQL),
    "streaming_customer_totals": (ingestion.streaming_customer_totals, ingestion.STREAMING_CUSTOMER_TOTALS_SQL),
    "streaming_daily_revenue": (ingestion.streaming_daily_revenue, ingestion.STREAMING_DAILY_REVENUE_SQL),
}


def _ordered(sql: str) -> bool:
    """Whether the outermost statement orders its rows."""
    return "ORDER BY" in sql.upper().rsplit(")", 1)[-1]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    query, sql = CASES[name]
    actual = query(spark, odd).toPandas()
    expected = duck(odd).execute(sql).df()
    assert_same(actual, expected, None, rel=1e-6, abs_tol=1e-6, ordered=_ordered(sql))


@pytest.mark.parametrize("name", ["rfm_scores", "customer_pnl", "category_affinity_lift", "campaign_attribution", "profit_map_standin",
                                  "content_recommendations", "rerank_standin", "segment_report_standin", "campaign_kpi_job",
                                  "campaign_uplift", "bought_together", "product_pnl_job", "drop_invitation_job"])
def test_matches_reference_sql_at_smallest_scale(spark, sf001, name):
    query, sql = CASES[name]
    actual = query(spark, sf001).toPandas()
    expected = duck(sf001).execute(sql).df()
    assert_same(actual, expected, None, rel=1e-6, abs_tol=1e-6, ordered=_ordered(sql))
