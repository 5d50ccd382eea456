"""Compare every job that has a SQL equivalent with its reference query, run by DuckDB on the same tables."""

import pytest

from salescast.plans import (
    audits,
    audits_sql,
    evaluation,
    evaluation_sql,
    extracts,
    extracts_sql,
    features,
    features_sql,
    loads,
    loads_sql,
    maintenance,
    maintenance_sql,
    marts,
    marts_sql,
    model_selection,
    model_selection_sql,
    serving,
    serving_sql,
    warehouse,
    warehouse_sql,
)
from salescast.streaming import final_states_sql
from salescast.streaming.csv_ingest import stream_csv_ingest
from salescast.streaming.daily_features import stream_daily_features
from salescast.streaming.marts import stream_marts_refresh
from salescast.streaming.prediction_errors import stream_prediction_errors
from tests.support import assert_matches_sql

JOBS_AND_SQL = {
    warehouse.warehouse_first_boot: warehouse_sql.MARTS_AFTER_FIRST_BOOT,
    warehouse.warehouse_refresh: warehouse_sql.MARTS_AFTER_REFRESH,
    warehouse.marts_reset_rebuild: warehouse_sql.MART_CONTENTS,
    warehouse.changed_sources: warehouse_sql.SOURCE_CHANGES,
    loads.invoice_csv_bulk_load: loads_sql.BULK_LOADED_SALES,
    loads.invoice_csv_reload: loads_sql.RELOADED_SALES,
    loads.population_csv_bulk_load: loads_sql.BULK_LOADED_POPULATION,
    loads.population_csv_reload: loads_sql.RELOADED_POPULATION,
    loads.csv_header_check: loads_sql.HEADER_FINDINGS,
    loads.csv_record_quarantine: loads_sql.CSV_RULE_VIOLATIONS,
    loads.invoice_append_new: loads_sql.APPENDED_SALES,
    marts.county_sales_mart: marts_sql.COUNTY_SALES,
    marts.store_sales_mart: marts_sql.STORE_SALES,
    marts.county_prices_mart: marts_sql.COUNTY_PRICES,
    marts.store_sales_by_id: marts_sql.STORE_SALES_BY_ID,
    marts.county_sales_per_capita: marts_sql.SALES_PER_CAPITA,
    marts.population_trends: marts_sql.POPULATION_TRENDS,
    marts.store_top_products: marts_sql.TOP_PRODUCTS,
    maintenance.warehouse_ingest_upsert: maintenance_sql.MERGED_SALES,
    maintenance.retention_archive: maintenance_sql.MONTHS_AFTER_RETENTION,
    maintenance.warehouse_maintenance_cycle: maintenance_sql.MARTS_AFTER_MAINTENANCE,
    maintenance.late_rows_mart_update: maintenance_sql.RESTATED_STORE_MONTHS,
    extracts.warehouse_extract: extracts_sql.WAREHOUSE_EXTRACT,
    extracts.base_range_extract: extracts_sql.NUMBERED_TRAINING_LINES,
    extracts.scoring_sample: extracts_sql.SCORING_SAMPLE,
    audits.duplicate_line_report: audits_sql.MONTHLY_DUPLICATES,
    audits.load_delay_report: audits_sql.LOAD_DELAYS,
    audits.dataset_profile: audits_sql.TABLE_PROFILES,
    audits.source_reconciliation: audits_sql.SOURCE_DISAGREEMENTS,
    audits.constraint_check: audits_sql.RULE_VIOLATIONS,
    audits.population_join_audit: audits_sql.POPULATION_MATCHES,
    audits.store_name_collisions: audits_sql.STORE_NAME_CONFLICTS,
    features.supervised_frame: features_sql.SUPERVISED_ROWS,
    features.supervised_frame_same_day: features_sql.SAME_DAY_ROWS,
    features.daily_county_series: features_sql.DAILY_SERIES,
    features.calendar_day_features: features_sql.CALENDAR_DAY_FEATURES,
    features.holiday_features: features_sql.HOLIDAY_FEATURES,
    features.growth_rates: features_sql.GROWTH_RATES,
    features.seasonal_decomposition: features_sql.WEEKLY_DECOMPOSITION,
    features.county_statistics: features_sql.COUNTY_STATISTICS,
    features.geographic_features: features_sql.GEOGRAPHIC_FEATURES,
    features.design_matrix: features_sql.DESIGN_MATRIX,
    features.product_one_hot: features_sql.ONE_HOT_SLOTS,
    features.line_derived_features: features_sql.LINE_FEATURES,
    model_selection.feature_correlation: model_selection_sql.FEATURE_CORRELATIONS,
    model_selection.naive_baseline_metrics: model_selection_sql.NAIVE_METRICS,
    evaluation.forecast_actual_pairs: evaluation_sql.FORECAST_PAIRS,
    evaluation.run_metrics_log: evaluation_sql.RUN_METRICS,
    evaluation.overfit_report: evaluation_sql.OVERFITTING,
    evaluation.pooled_forecast_metrics: evaluation_sql.POOLED_METRICS,
    evaluation.best_run_selection: evaluation_sql.BEST_RUNS,
    evaluation.model_version_history: evaluation_sql.MODEL_VERSIONS,
    evaluation.prediction_errors: evaluation_sql.SCORED_LINES,
    serving.payload_validation: serving_sql.VALIDATED_RECORDS,
    serving.request_intent_parse: serving_sql.COMPLETED_REQUESTS,
    serving.request_feature_payloads: serving_sql.REQUEST_RECORDS,
    stream_marts_refresh: final_states_sql.MARTS_OF_DISTINCT_LINES,
    stream_csv_ingest: final_states_sql.FILE_LEDGER,
    stream_daily_features: final_states_sql.DAILY_FEATURES,
    stream_prediction_errors: final_states_sql.SCORING_METRICS,
}


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), JOBS_AND_SQL[job], data_dir)
