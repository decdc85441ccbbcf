"""Reference SQL of the jobs, for testing them against an independent
engine: DuckDB over the same Parquet feed tables, registered as views under
their table names.  Each statement lives beside the plan it tests; this
module only names them by job."""

from nimbuspark.plans import (
    accuracy, dimensions, facts, feed_analysis, forecast_learning, indices, loads, quality, reconciliation, reports, scd,
    staging,
)
from nimbuspark.streaming import verification

REFERENCE_SQL = {
    **staging.STAGING_SQL,
    "forecast_history_day_latest_issue": staging.FORECAST_HISTORY_DAY_LATEST_ISSUE_SQL,
    "postal_codes_distinct": quality.POSTAL_CODES_DISTINCT_SQL,
    "staging_row_counts": loads.STAGING_ROW_COUNTS_SQL,
    "staging_load": loads.STAGING_ROW_COUNTS_SQL,
    "star_schema_load": loads.STAR_SCHEMA_LOAD_SQL,
    "warehouse_full_load": loads.WAREHOUSE_FULL_LOAD_SQL,
    "dim_location": dimensions.DIM_LOCATION_SQL,
    "dim_date": dimensions.DIM_DATE_SQL,
    "dim_time": dimensions.DIM_TIME_SQL,
    "dim_time_all_hours": dimensions.DIM_TIME_ALL_HOURS_SQL,
    "dim_data_type": dimensions.DIM_DATA_TYPE_SQL,
    "dim_granularity": dimensions.DIM_GRANULARITY_SQL,
    "fact_weather_day": facts.FACT_WEATHER_DAY_SQL,
    "fact_weather_hour": facts.FACT_WEATHER_HOUR_SQL,
    "intraday_change_local_midnight": facts.INTRADAY_CHANGE_LOCAL_MIDNIGHT_SQL,
    "forecast_bias": accuracy.FORECAST_BIAS_SQL,
    "forecast_vs_actual_daily": accuracy.FORECAST_VS_ACTUAL_DAILY_SQL,
    "error_by_precipitation": accuracy.ERROR_BY_PRECIPITATION_SQL,
    "error_by_precipitation_location": accuracy.ERROR_BY_PRECIPITATION_LOCATION_SQL,
    "productivity_index": indices.PRODUCTIVITY_INDEX_SQL,
    "transport_safety_index": indices.TRANSPORT_SAFETY_INDEX_SQL,
    "footfall_index": indices.FOOTFALL_INDEX_SQL,
    "productivity_index_by_month": indices.PRODUCTIVITY_INDEX_BY_MONTH_SQL,
    "productivity_index_as_published": indices.PRODUCTIVITY_INDEX_AS_PUBLISHED_SQL,
    "country_hour_profile": indices.COUNTRY_HOUR_PROFILE_SQL,
    "country_hour_profile_local": indices.COUNTRY_HOUR_PROFILE_LOCAL_SQL,
    "forecast_error_daily_all_locations": feed_analysis.FORECAST_ERROR_DAILY_ALL_LOCATIONS_SQL,
    "forecast_error_by_lead_days": feed_analysis.FORECAST_ERROR_BY_LEAD_DAYS_SQL,
    "forecast_error_by_country_month": feed_analysis.FORECAST_ERROR_BY_COUNTRY_MONTH_SQL,
    "hourly_forecast_error_by_lead_hours": feed_analysis.HOURLY_FORECAST_ERROR_BY_LEAD_HOURS_SQL,
    "forecast_revision_spread": feed_analysis.FORECAST_REVISION_SPREAD_SQL,
    "daily_climate_reports": feed_analysis.DAILY_CLIMATE_REPORTS_SQL,
    "feels_like_gap_by_country_month": feed_analysis.FEELS_LIKE_GAP_BY_COUNTRY_MONTH_SQL,
    "diurnal_temperature_range_by_country": feed_analysis.DIURNAL_TEMPERATURE_RANGE_BY_COUNTRY_SQL,
    "forecast_precipitation_hit_rate": feed_analysis.FORECAST_PRECIPITATION_HIT_RATE_SQL,
    "forecast_accuracy_reports": feed_analysis.FORECAST_ACCURACY_REPORTS_SQL,
    "hourly_forecast_bias_by_local_hour": feed_analysis.HOURLY_FORECAST_BIAS_BY_LOCAL_HOUR_SQL,
    "forecast_error_by_country_lead_days": feed_analysis.FORECAST_ERROR_BY_COUNTRY_LEAD_DAYS_SQL,
    "location_forecast_skill": feed_analysis.LOCATION_FORECAST_SKILL_SQL,
    "forecast_temperature_correction_fit": feed_analysis.FORECAST_TEMPERATURE_CORRECTION_FIT_SQL,
    "top_k_wettest_locations": feed_analysis.TOP_K_WETTEST_LOCATIONS_SQL,
    "wet_day_counts_by_location": feed_analysis.WET_DAY_COUNTS_BY_LOCATION_SQL,
    "freeze_rain_risk_days": feed_analysis.FREEZE_RAIN_RISK_DAYS_SQL,
    "extreme_temperature_days": feed_analysis.EXTREME_TEMPERATURE_DAYS_SQL,
    "country_daily_climate": feed_analysis.COUNTRY_DAILY_CLIMATE_SQL,
    "measurement_coverage_gaps": feed_analysis.MEASUREMENT_COVERAGE_GAPS_SQL,
    "location_daily_summary_from_hourly": feed_analysis.LOCATION_DAILY_SUMMARY_FROM_HOURLY_SQL,
    "daily_hourly_temperature_consistency": feed_analysis.DAILY_HOURLY_TEMPERATURE_CONSISTENCY_SQL,
    "daily_temperature_change_all_locations": feed_analysis.DAILY_TEMPERATURE_CHANGE_ALL_LOCATIONS_SQL,
    "temperature_change_extremes": feed_analysis.TEMPERATURE_CHANGE_EXTREMES_SQL,
    "current_forecast_horizon": feed_analysis.CURRENT_FORECAST_HORIZON_SQL,
    "current_vs_past_forecasts": feed_analysis.CURRENT_VS_PAST_FORECASTS_SQL,
    "current_forecast_latest_hour": feed_analysis.CURRENT_FORECAST_LATEST_HOUR_SQL,
    "hourly_conflicting_readings": feed_analysis.HOURLY_CONFLICTING_READINGS_SQL,
    "source_null_profile": quality.SOURCE_NULL_PROFILE_SQL,
    "source_duplicate_profile": quality.SOURCE_DUPLICATE_PROFILE_SQL,
    "source_row_validation": quality.SOURCE_ROW_VALIDATION_SQL,
    "city_name_variants": quality.CITY_NAME_VARIANTS_SQL,
    "shared_postal_codes": quality.SHARED_POSTAL_CODES_SQL,
    "location_scd1_merge": scd.LOCATION_SCD1_MERGE_SQL,
    "dim_date_scd0_append": scd.DIM_DATE_SCD0_APPEND_SQL,
    "warehouse_reports": reports.WAREHOUSE_REPORTS_SQL,
    "load_reconciliation": reconciliation.LOAD_RECONCILIATION_SQL,
    "corrected_current_forecast": forecast_learning.CORRECTED_CURRENT_FORECAST_SQL,
    "forecast_correction_backtest": forecast_learning.FORECAST_CORRECTION_BACKTEST_SQL,
    "completed_daily_series": forecast_learning.COMPLETED_DAILY_SERIES_SQL,
    "stream_forecast_verification": verification.STREAM_FORECAST_VERIFICATION_SQL,
}
