"""Jobs of the data-quality checks and the gate over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import quality, utilization
from fleetgauge.plans import trips


def check_trip_key_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip keys on more than one silver row."""
    return quality.check_trip_key_unique(trips.build_silver_trips(spark, source_dir))


def check_trip_key_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips without a key."""
    return quality.check_trip_key_not_null(trips.build_silver_trips(spark, source_dir))


def check_trip_miles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips with negative distance."""
    return quality.check_trip_miles(trips.build_silver_trips(spark, source_dir))


def check_trip_seconds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips with negative duration."""
    return quality.check_trip_seconds(trips.build_silver_trips(spark, source_dir))


def check_trip_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips with a negative total."""
    return quality.check_trip_total(trips.build_silver_trips(spark, source_dir))


def check_trip_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips with missing or inverted times or an unflagged 25 h+ span."""
    return quality.check_trip_timestamps(trips.build_silver_trips(spark, source_dir))


def check_vehicle_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle-day rows breaking utilisation invariants or the grain."""
    return quality.check_vehicle_days(trips.build_vehicle_activity_day(spark, source_dir))


def check_weather_date_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather dates on more than one row."""
    return quality.check_weather_date_unique(trips.build_weather_dimension(spark, source_dir))


def check_weather_date_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather rows without a date."""
    return quality.check_weather_date_not_null(trips.build_weather_dimension(spark, source_dir))


def check_precipitation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather rows with negative precipitation."""
    return quality.check_precipitation(trips.build_weather_dimension(spark, source_dir))


def check_snowfall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather rows with negative snowfall."""
    return quality.check_snowfall(trips.build_weather_dimension(spark, source_dir))


def check_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather rows missing a temperature."""
    return quality.check_temperature(trips.build_weather_dimension(spark, source_dir))


def check_holiday_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday (date, name) pairs on more than one row."""
    return quality.check_holiday_unique(trips.build_holiday_dimension(spark, source_dir))


def check_holiday_date_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday rows without a date."""
    return quality.check_holiday_date_not_null(trips.build_holiday_dimension(spark, source_dir))


def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All fourteen checks with their violation counts and pass flags."""
    silver = trips.silver_table(spark, source_dir)
    return quality.quality_results(
        silver, utilization.vehicle_activity_day(silver),
        trips.build_weather_dimension(spark, source_dir),
        trips.build_holiday_dimension(spark, source_dir))


# Reference SQL (DuckDB dialect) over the input tables; see plans/trips.py.

_S = trips.with_ctes
_T = trips.SILVER_TRIPS_CTE
_W = trips.WEATHER_CTE
_H = trips.HOLIDAY_CTE

CHECK_TRIP_KEY_UNIQUE_SQL = _S(_T, select=(
    "SELECT unique_key, count(*)::BIGINT AS duplicate_count FROM silver GROUP BY unique_key HAVING count(*) > 1"))
CHECK_TRIP_KEY_NOT_NULL_SQL = _S(_T, select="SELECT * FROM silver WHERE unique_key IS NULL")
CHECK_TRIP_MILES_SQL = _S(_T, select="SELECT * FROM silver WHERE trip_miles < 0")
CHECK_TRIP_SECONDS_SQL = _S(_T, select="SELECT * FROM silver WHERE trip_seconds < 0")
CHECK_TRIP_TOTAL_SQL = _S(_T, select="SELECT * FROM silver WHERE trip_total < 0")
CHECK_TRIP_TIMESTAMPS_SQL = _S(_T, select="""
SELECT * FROM silver
WHERE trip_start_timestamp IS NULL OR trip_end_timestamp IS NULL OR trip_end_timestamp < trip_start_timestamp
   OR trip_seconds IS NULL
   OR (duration_plausibility_reason IS NULL
       AND epoch_us(trip_end_timestamp) - epoch_us(trip_start_timestamp) >= 25 * 3600 * 1000000::BIGINT)""")
CHECK_WEATHER_DATE_UNIQUE_SQL = _S(_W, select=(
    "SELECT weather_date, count(*)::BIGINT AS duplicate_count FROM weather GROUP BY weather_date HAVING count(*) > 1"))
CHECK_WEATHER_DATE_NOT_NULL_SQL = _S(_W, select="SELECT * FROM weather WHERE weather_date IS NULL")
CHECK_PRECIPITATION_SQL = _S(_W, select="SELECT * FROM weather WHERE precipitation_mm < 0")
CHECK_SNOWFALL_SQL = _S(_W, select="SELECT * FROM weather WHERE snowfall_cm < 0")
CHECK_TEMPERATURE_SQL = _S(_W, select=(
    "SELECT * FROM weather WHERE temperature_max IS NULL OR temperature_min IS NULL OR temperature_mean IS NULL"))
CHECK_HOLIDAY_UNIQUE_SQL = _S(_H, select=(
    "SELECT holiday_date, holiday_name, count(*)::BIGINT AS duplicate_count FROM holidays "
    "GROUP BY holiday_date, holiday_name HAVING count(*) > 1"))
CHECK_HOLIDAY_DATE_NOT_NULL_SQL = _S(_H, select="SELECT * FROM holidays WHERE holiday_date IS NULL")
