"""Every job whose result SQL can state gives the same columns, types and rows as that SQL in DuckDB."""

import pytest

from clicklens.plans import (
    ad_performance,
    ad_performance_sql,
    audiences,
    audiences_sql,
    dashboards,
    dashboards_sql,
    deliveries,
    deliveries_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    extracts,
    extracts_sql,
    features,
    features_sql,
    quality,
    quality_sql,
    samples,
    samples_sql,
    targeting,
    targeting_sql,
)
from clicklens.session import run_concurrently
from tests.support import assert_same_rows, physical_plan

SQL_BY_JOB = {
    ad_performance.click_rate_by_category_position: ad_performance_sql.CLICK_RATE_BY_CATEGORY_POSITION_SQL,
    ad_performance.click_to_phone_funnel: ad_performance_sql.CLICK_TO_PHONE_FUNNEL_SQL,
    ad_performance.search_ad_category_affinity: ad_performance_sql.CATEGORY_AFFINITY_SQL,
    ad_performance.top_ads_per_category: ad_performance_sql.TOP_ADS_SQL,
    audiences.click_rate_by_audience: audiences_sql.CLICK_RATE_BY_AUDIENCE_SQL,
    audiences.click_rate_by_region_hour: audiences_sql.CLICK_RATE_BY_REGION_HOUR_SQL,
    audiences.user_profiles: audiences_sql.USER_PROFILES_SQL,
    dashboards.audience_dashboard: dashboards_sql.AUDIENCE_DASHBOARD_SQL,
    dashboards.click_explorer: dashboards_sql.CLICK_EXPLORER_SQL,
    dashboards.filter_choices: dashboards_sql.FILTER_CHOICES_SQL,
    dashboards.hourly_category_stack: dashboards_sql.HOURLY_CATEGORY_STACK_SQL,
    dashboards.hourly_reference_lines: dashboards_sql.HOURLY_REFERENCE_LINES_SQL,
    deliveries.audit_delivered_lines: deliveries_sql.DELIVERED_LINE_COUNTS_SQL,
    deliveries.click_explorer_choices: deliveries_sql.CLICK_EXPLORER_CHOICES_SQL,
    deliveries.click_explorer_from_file: deliveries_sql.DELIVERED_CLICK_EXPLORER_SQL,
    deliveries.dashboard_from_files: deliveries_sql.DELIVERED_DASHBOARD_SQL,
    deliveries.infer_file_schema: deliveries_sql.INFERRED_COLUMNS_SQL,
    deliveries.join_files_by_row: deliveries_sql.FILES_OUTER_JOIN_SQL,
    deliveries.measures_long: deliveries_sql.MEASURES_LONG_SQL,
    deliveries.position_report_from_file: deliveries_sql.POSITION_REPORT_SQL,
    deliveries.read_device_file: deliveries_sql.DEVICE_CLICKS_SQL,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION_BINS_SQL,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX_SQL,
    evaluation.log_loss: evaluation_sql.LOG_LOSS_SQL,
    evaluation.metrics_by_segment: evaluation_sql.METRICS_BY_SEGMENT_SQL,
    evaluation.regression_metrics: evaluation_sql.REGRESSION_METRICS_SQL,
    evaluation.roc_auc: evaluation_sql.ROC_AUC_SQL,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE_SQL,
    evaluation.targeting_gains: evaluation_sql.TARGETING_GAINS_SQL,
    exploration.click_ratio_by_ad_kind: exploration_sql.CLICK_RATIO_BY_AD_KIND_SQL,
    exploration.clicked_impressions_wide: exploration_sql.WIDE_CLICKS_SQL,
    exploration.frequency_table: exploration_sql.LABEL_FREQUENCIES_SQL,
    exploration.preview_rows: exploration_sql.FIRST_IMPRESSIONS_SQL,
    exploration.profile_tables: exploration_sql.TABLE_PROFILES_SQL,
    exploration.run_sql_statements: exploration_sql.CLICKS_AND_PHONE_REQUESTS_SQL,
    exploration.user_history: exploration_sql.USER_HISTORY_SQL,
    exploration.visits_by_date_parts: exploration_sql.VISITS_BY_DATE_PARTS_SQL,
    extracts.capped_extracts: extracts_sql.CAPPED_EXTRACTS_SQL,
    extracts.export_tables_csv: extracts_sql.DUMPED_COLUMN_COUNTS_SQL,
    extracts.extract_ctr_position: extracts_sql.CTR_POSITION_SQL,
    extracts.merge_extracts_on_ad: extracts_sql.MERGED_EXTRACTS_SQL,
    features.click_history_features: features_sql.CLICK_HISTORY_SQL,
    features.design_matrix: features_sql.DESIGN_MATRIX_SQL,
    features.factor_levels: features_sql.FACTOR_LEVELS_SQL,
    features.feature_drift: features_sql.FEATURE_DRIFT_SQL,
    features.prior_activity_features: features_sql.PRIOR_ACTIVITY_SQL,
    features.scoring_activity_features: features_sql.SCORING_ACTIVITY_FEATURES_SQL,
    features.scoring_features: features_sql.SCORING_FEATURES_SQL,
    features.training_activity_features: features_sql.TRAINING_ACTIVITY_FEATURES_SQL,
    features.training_features: features_sql.TRAINING_FEATURES_SQL,
    features.user_activity_counts: features_sql.USER_ACTIVITY_COUNTS_SQL,
    quality.audit_references: quality_sql.ORPHAN_COUNTS_SQL,
    quality.validate_impressions: quality_sql.REJECTED_IMPRESSIONS_SQL,
    samples.sample_balance: samples_sql.SAMPLE_BALANCE_SQL,
    targeting.target_ads_to_users: targeting_sql.BEST_ADS_PER_USER_SQL,
    targeting.user_sessions: targeting_sql.USER_SESSIONS_SQL,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, typical, awkward, empty, job):
    def check(site):
        result = job(spark, site.folder)
        assert_same_rows(result, site.query(SQL_BY_JOB[job]))
        assert not [
            name for name in UNSCALABLE_OPERATORS if name in physical_plan(result)
        ]

    run_concurrently(spark, check, [typical, awkward, empty])
