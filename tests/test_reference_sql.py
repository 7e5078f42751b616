"""Each job against its reference SQL, run in DuckDB over the same tables."""

import pytest

from fleetgauge.plans import checks, forecasting, profiles, reports, research, trips
from fleetgauge.streaming import silver_stream
from tests.oracle import assert_same_rows, duckdb_for, rows_of_duckdb, rows_of_spark

CASES = {
    "land_raw_trips": (trips.land_raw_trips, trips.LAND_RAW_TRIPS_SQL),
    "build_area_dimension": (trips.build_area_dimension, trips.BUILD_AREA_DIMENSION_SQL),
    "land_weather": (trips.land_weather, trips.LAND_WEATHER_SQL),
    "build_weather_dimension": (trips.build_weather_dimension, trips.BUILD_WEATHER_DIMENSION_SQL),
    "land_holidays": (trips.land_holidays, trips.LAND_HOLIDAYS_SQL),
    "build_holiday_dimension": (trips.build_holiday_dimension, trips.BUILD_HOLIDAY_DIMENSION_SQL),
    "build_silver_trips": (trips.build_silver_trips, trips.BUILD_SILVER_TRIPS_SQL),
    "flag_trip_anomalies": (trips.flag_trip_anomalies, trips.FLAG_TRIP_ANOMALIES_SQL),
    "label_vehicles": (trips.label_vehicles, trips.LABEL_VEHICLES_SQL),
    "build_trip_fact": (trips.build_trip_fact, trips.BUILD_TRIP_FACT_SQL),
    "build_forecast_features": (trips.build_forecast_features, trips.BUILD_FORECAST_FEATURES_SQL),
    "build_daily_kpis": (trips.build_daily_kpis, trips.BUILD_DAILY_KPIS_SQL),
    "build_company_daily": (trips.build_company_daily, trips.BUILD_COMPANY_DAILY_SQL),
    "build_vehicle_tips_daily": (trips.build_vehicle_tips_daily, trips.BUILD_VEHICLE_TIPS_DAILY_SQL),
    "build_daily_demand": (trips.build_daily_demand, trips.BUILD_DAILY_DEMAND_SQL),
    "build_demand_factors": (trips.build_demand_factors, trips.BUILD_DEMAND_FACTORS_SQL),
    "build_executive_table": (trips.build_executive_table, trips.BUILD_EXECUTIVE_TABLE_SQL),
    "build_pickup_geospatial": (trips.build_pickup_geospatial, trips.BUILD_PICKUP_GEOSPATIAL_SQL),
    "operating_blocks": (trips.operating_blocks, trips.OPERATING_BLOCKS_SQL),
    "top_long_block_vehicles": (trips.top_long_block_vehicles, trips.TOP_LONG_BLOCK_VEHICLES_SQL),
    "profile_overview": (profiles.profile_overview, profiles.PROFILE_OVERVIEW_SQL),
    "profile_nulls": (profiles.profile_nulls, profiles.PROFILE_NULLS_SQL),
    "profile_statistics": (profiles.profile_statistics, profiles.PROFILE_STATISTICS_SQL),
    "profile_outliers": (profiles.profile_outliers, profiles.PROFILE_OUTLIERS_SQL),
    "profile_validity": (profiles.profile_validity, profiles.PROFILE_VALIDITY_SQL),
    "profile_thresholds": (profiles.profile_thresholds, profiles.PROFILE_THRESHOLDS_SQL),
    "profile_rule_hits": (profiles.profile_rule_hits, profiles.PROFILE_RULE_HITS_SQL),
    "profile_revenue_tail": (profiles.profile_revenue_tail, profiles.PROFILE_REVENUE_TAIL_SQL),
    "profile_long_trips": (profiles.profile_long_trips, profiles.PROFILE_LONG_TRIPS_SQL),
    "duplicate_trip_keys": (profiles.duplicate_trip_keys, profiles.DUPLICATE_TRIP_KEYS_SQL),
    "duplicate_trip_rows": (profiles.duplicate_trip_rows, profiles.DUPLICATE_TRIP_ROWS_SQL),
    "trip_unit_rates": (profiles.trip_unit_rates, profiles.TRIP_UNIT_RATES_SQL),
    "check_trip_key_unique": (checks.check_trip_key_unique, checks.CHECK_TRIP_KEY_UNIQUE_SQL),
    "check_trip_key_not_null": (checks.check_trip_key_not_null, checks.CHECK_TRIP_KEY_NOT_NULL_SQL),
    "check_trip_miles": (checks.check_trip_miles, checks.CHECK_TRIP_MILES_SQL),
    "check_trip_seconds": (checks.check_trip_seconds, checks.CHECK_TRIP_SECONDS_SQL),
    "check_trip_total": (checks.check_trip_total, checks.CHECK_TRIP_TOTAL_SQL),
    "check_trip_timestamps": (checks.check_trip_timestamps, checks.CHECK_TRIP_TIMESTAMPS_SQL),
    "check_weather_date_unique": (checks.check_weather_date_unique, checks.CHECK_WEATHER_DATE_UNIQUE_SQL),
    "check_weather_date_not_null": (checks.check_weather_date_not_null, checks.CHECK_WEATHER_DATE_NOT_NULL_SQL),
    "check_precipitation": (checks.check_precipitation, checks.CHECK_PRECIPITATION_SQL),
    "check_snowfall": (checks.check_snowfall, checks.CHECK_SNOWFALL_SQL),
    "check_temperature": (checks.check_temperature, checks.CHECK_TEMPERATURE_SQL),
    "check_holiday_unique": (checks.check_holiday_unique, checks.CHECK_HOLIDAY_UNIQUE_SQL),
    "check_holiday_date_not_null": (checks.check_holiday_date_not_null, checks.CHECK_HOLIDAY_DATE_NOT_NULL_SQL),
    "stream_silver_trips": (silver_stream.stream_silver_trips, trips.BUILD_SILVER_TRIPS_SQL),
    "holiday_impact": (reports.holiday_impact, reports.HOLIDAY_IMPACT_SQL),
    "weather_impact": (reports.weather_impact, reports.WEATHER_IMPACT_SQL),
    "seasonal_spike": (reports.seasonal_spike, reports.SEASONAL_SPIKE_SQL),
    "top_tip_earners": (reports.top_tip_earners, reports.TOP_TIP_EARNERS_SQL),
    "forecast_training_set": (forecasting.forecast_training_set, forecasting.FORECAST_TRAINING_SET_SQL),
    "forecast_scoring_set": (forecasting.forecast_scoring_set, forecasting.FORECAST_SCORING_SET_SQL),
    "url_fingerprints": (research.url_fingerprints, research.URL_FINGERPRINTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    import os
    d = os.path.join(data_root, request.param)
    return d, duckdb_for(d)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, source, name):
    fn, sql = CASES[name]
    d, con = source
    assert_same_rows(rows_of_spark(fn(spark, d)), rows_of_duckdb(con, sql))
