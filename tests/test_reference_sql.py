"""Every report with reference SQL matches it on the sample tables and on the odd tables."""

import pytest

from lifecart import jobs
from lifecart.plans import campaign
from lifecart.plans import catalog
from lifecart.plans import cohort
from lifecart.plans import customers
from lifecart.plans import delivery
from lifecart.plans import experiment
from lifecart.plans import incremental
from lifecart.plans import insights
from lifecart.plans import logistics
from lifecart.plans import loyalty
from lifecart.plans import orders
from lifecart.plans import quality
from lifecart.plans import repeat
from lifecart.plans import reports
from lifecart.plans import segments
from lifecart.streaming import streams
from tests.compare import assert_same_rows, duck

# report name -> its reference statement, kept beside the report's code
REFERENCE_SQL = {
    "order_item_agg": orders.ORDER_ITEM_AGG_SQL,
    "order_payment_agg": orders.ORDER_PAYMENT_AGG_SQL,
    "order_review_agg": orders.ORDER_REVIEW_AGG_SQL,
    "review_dedup_load": orders.REVIEW_DEDUP_LOAD_SQL,
    "analysis_date": orders.ANALYSIS_DATE_SQL,
    "order_delivery_metrics": orders.ORDER_DELIVERY_METRICS_SQL,
    "order_status_counts": orders.ORDER_STATUS_COUNTS_SQL,
    "monthly_delivered_revenue": orders.MONTHLY_DELIVERED_REVENUE_SQL,
    "customer_base_features": customers.CUSTOMER_BASE_FEATURES_SQL,
    "customer_favorite_category": customers.CUSTOMER_FAVORITE_CATEGORY_SQL,
    "customer_favorite_payment_type": customers.CUSTOMER_FAVORITE_PAYMENT_TYPE_SQL,
    "customer_experience_profile": customers.CUSTOMER_EXPERIENCE_PROFILE_SQL,
    "quantile_thresholds": segments.QUANTILE_THRESHOLDS_SQL,
    "rfm_scores": segments.RFM_SCORES_SQL,
    "value_lifecycle_segments": segments.VALUE_LIFECYCLE_SEGMENTS_SQL,
    "behavior_segment": segments.BEHAVIOR_SEGMENT_SQL,
    "experience_segment": segments.EXPERIENCE_SEGMENT_SQL,
    "customer_segments": segments.CUSTOMER_SEGMENTS_SQL,
    "segment_distribution": segments.SEGMENT_DISTRIBUTION_SQL,
    "segment_summary": reports.SEGMENT_SUMMARY_SQL,
    "one_time_vs_repeat": reports.ONE_TIME_VS_REPEAT_SQL,
    "cohort_retention": cohort.COHORT_RETENTION_SQL,
    "mature_retention": cohort.MATURE_RETENTION_SQL,
    "m1_trend": cohort.M1_TREND_SQL,
    "delivery_sample": delivery.DELIVERY_SAMPLE_SQL,
    "delivery_core_comparison": delivery.DELIVERY_CORE_COMPARISON_SQL,
    "delivery_by_bucket": delivery.DELIVERY_BY_BUCKET_SQL,
    "delivery_by_state": delivery.DELIVERY_BY_STATE_SQL,
    "delivery_by_category": delivery.DELIVERY_BY_CATEGORY_SQL,
    "delivery_contingency": delivery.DELIVERY_CONTINGENCY_SQL,
    "delivery_high_value_comparison": delivery.DELIVERY_HIGH_VALUE_COMPARISON_SQL,
    "delivery_two_grain": delivery.DELIVERY_TWO_GRAIN_SQL,
    "category_performance": delivery.CATEGORY_PERFORMANCE_SQL,
    "campaign_targets": campaign.CAMPAIGN_TARGETS_SQL,
    "first_order_sample": repeat.FIRST_ORDER_SAMPLE_SQL,
    "repeat_overview": repeat.REPEAT_OVERVIEW_SQL,
    "kaplan_meier_second_purchase": experiment.KAPLAN_MEIER_SECOND_PURCHASE_SQL,
    "dq_key_uniqueness": quality.DQ_KEY_UNIQUENESS_SQL,
    "dq_time_inversions": quality.DQ_TIME_INVERSIONS_SQL,
    "dq_orphans": quality.DQ_ORPHANS_SQL,
    "dq_multiplicity_histograms": quality.DQ_MULTIPLICITY_HISTOGRAMS_SQL,
    "dq_value_distribution": quality.DQ_VALUE_DISTRIBUTION_SQL,
    "geolocation_zip_centroids": catalog.GEOLOCATION_ZIP_CENTROIDS_SQL,
    "category_name_translation": catalog.CATEGORY_NAME_TRANSLATION_SQL,
    "order_status_stream_latest": streams.ORDER_STATUS_STREAM_LATEST_SQL,
    "incremental_order_mart_merge": incremental.INCREMENTAL_ORDER_MART_MERGE_SQL,
    "delivery_delay_by_seller_state_pair": logistics.DELAY_BY_ROUTE_SQL,
    "delay_by_seller_handover": logistics.DELAY_BY_HANDOVER_SQL,
    "customer_distance_to_seller": logistics.SELLER_DISTANCES_SQL,
    "cohort_lifetime_value": loyalty.COHORT_LIFETIME_VALUE_SQL,
    "lifecycle_migration": loyalty.LIFECYCLE_MIGRATION_SQL,
    "repeat_rate_by_acquisition_month": loyalty.REPEAT_RATE_BY_MONTH_SQL,
    "category_affinity": insights.CATEGORY_AFFINITY_SQL,
    "low_score_review_terms": insights.LOW_SCORE_REVIEW_TERMS_SQL,
    "local_seller_supply": insights.LOCAL_SELLER_SUPPLY_SQL,
    "review_stream_daily_scores": streams.REVIEW_STREAM_DAILY_SCORES_SQL,
}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, name, folder, request):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    cols, expected = duck(data_dir, REFERENCE_SQL[name])
    got = df.select(*cols).collect()
    assert_same_rows([tuple(r) for r in got], expected, cols)
