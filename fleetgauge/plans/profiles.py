"""Jobs profiling the raw trip table, every delivered row counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import profiling
from fleetgauge.plans.trips import land_raw_trips


def profile_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, exact distinct keys, first and last start."""
    return profiling.profile_overview(land_raw_trips(spark, source_dir))


def profile_overview_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and time range, with sketch-based distinct keys and vehicles."""
    return profiling.profile_overview_approx(land_raw_trips(spark, source_dir))


def profile_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of eleven columns."""
    return profiling.profile_nulls(land_raw_trips(spark, source_dir))


def profile_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum, maximum and mean of five measures."""
    return profiling.profile_statistics(land_raw_trips(spark, source_dir))


def profile_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of zero and extreme measures."""
    return profiling.profile_outliers(land_raw_trips(spark, source_dir))


def profile_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completeness, ranges, negatives and zeros of four measures."""
    return profiling.profile_validity(land_raw_trips(spark, source_dir))


def profile_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate percentiles of amounts, distance, duration and unit rates."""
    return profiling.profile_quantiles(land_raw_trips(spark, source_dir))


def anomaly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity, percentiles, thresholds, rule hits and revenue tail in one scan."""
    return profiling.anomaly_profile(land_raw_trips(spark, source_dir))


def profile_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of fares and totals at each rung of a threshold ladder."""
    return profiling.profile_thresholds(land_raw_trips(spark, source_dir))


def profile_rule_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hit counts of candidate fare-anomaly rules."""
    return profiling.profile_rule_hits(land_raw_trips(spark, source_dir))


def profile_revenue_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of fare revenue from very large fares."""
    return profiling.profile_revenue_tail(land_raw_trips(spark, source_dir))


def profile_long_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips over 12 hours: count, slow share, median miles."""
    return profiling.profile_long_trips(land_raw_trips(spark, source_dir))


def duplicate_trip_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw keys delivered more than once."""
    return profiling.duplicate_trip_keys(land_raw_trips(spark, source_dir))


def duplicate_trip_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """All raw rows of keys delivered more than once, sorted by key."""
    return profiling.duplicate_trip_rows(land_raw_trips(spark, source_dir))


def trip_unit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare per mile and per minute of every raw row."""
    return profiling.trip_unit_rates(land_raw_trips(spark, source_dir))


# Reference SQL (DuckDB dialect) over the input tables; see plans/trips.py.

PROFILE_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS total_rows, count(DISTINCT unique_key)::BIGINT AS unique_trip_ids,
       min(trip_start_timestamp) AS first_trip, max(trip_start_timestamp) AS last_trip
FROM taxi_trips"""

PROFILE_NULLS_SQL = """
SELECT count_if(unique_key IS NULL)::BIGINT AS unique_key_nulls, count_if(taxi_id IS NULL)::BIGINT AS taxi_id_nulls,
       count_if(trip_start_timestamp IS NULL)::BIGINT AS trip_start_nulls,
       count_if(trip_end_timestamp IS NULL)::BIGINT AS trip_end_nulls,
       count_if(trip_seconds IS NULL)::BIGINT AS trip_seconds_nulls, count_if(trip_miles IS NULL)::BIGINT AS trip_miles_nulls,
       count_if(fare IS NULL)::BIGINT AS fare_nulls, count_if(tips IS NULL)::BIGINT AS tips_nulls,
       count_if(trip_total IS NULL)::BIGINT AS trip_total_nulls, count_if(payment_type IS NULL)::BIGINT AS payment_type_nulls,
       count_if(company IS NULL)::BIGINT AS company_nulls
FROM taxi_trips"""

PROFILE_STATISTICS_SQL = """
SELECT min(trip_seconds) AS min_trip_seconds, max(trip_seconds) AS max_trip_seconds, avg(trip_seconds) AS avg_trip_seconds,
       min(trip_miles) AS min_trip_miles, max(trip_miles) AS max_trip_miles, avg(trip_miles) AS avg_trip_miles,
       min(fare) AS min_fare, max(fare) AS max_fare, avg(fare) AS avg_fare,
       min(tips) AS min_tips, max(tips) AS max_tips, avg(tips) AS avg_tips,
       min(trip_total) AS min_trip_total, max(trip_total) AS max_trip_total, avg(trip_total) AS avg_trip_total
FROM taxi_trips"""

PROFILE_OUTLIERS_SQL = """
SELECT count_if(trip_seconds = 0)::BIGINT AS zero_trip_seconds, count_if(trip_miles = 0)::BIGINT AS zero_trip_miles,
       count_if(fare = 0)::BIGINT AS zero_fare, count_if(trip_total = 0)::BIGINT AS zero_trip_total,
       count_if(trip_miles > 100)::BIGINT AS trips_over_100_miles, count_if(fare > 1000)::BIGINT AS fare_over_1000,
       count_if(trip_total > 1000)::BIGINT AS total_over_1000, count_if(trip_seconds > 14400)::BIGINT AS trips_over_4_hours
FROM taxi_trips"""

PROFILE_VALIDITY_SQL = """
SELECT count(*)::BIGINT AS total_rows,
       count_if(fare IS NULL)::BIGINT AS null_fare, count_if(trip_total IS NULL)::BIGINT AS null_trip_total,
       count_if(trip_miles IS NULL)::BIGINT AS null_trip_miles, count_if(trip_seconds IS NULL)::BIGINT AS null_trip_seconds,
       min(fare) AS min_fare, max(fare) AS max_fare, min(trip_total) AS min_trip_total, max(trip_total) AS max_trip_total,
       min(trip_miles) AS min_trip_miles, max(trip_miles) AS max_trip_miles,
       min(trip_seconds) AS min_trip_seconds, max(trip_seconds) AS max_trip_seconds,
       count_if(fare < 0)::BIGINT AS negative_fare, count_if(trip_total < 0)::BIGINT AS negative_trip_total,
       count_if(trip_miles < 0)::BIGINT AS negative_trip_miles, count_if(trip_seconds < 0)::BIGINT AS negative_trip_seconds,
       count_if(trip_miles = 0)::BIGINT AS zero_mile_trips, count_if(trip_seconds = 0)::BIGINT AS zero_second_trips
FROM taxi_trips"""

PROFILE_THRESHOLDS_SQL = """
SELECT count_if(fare >= 100)::BIGINT AS fare_ge_100, count_if(fare >= 500)::BIGINT AS fare_ge_500,
       count_if(fare >= 1000)::BIGINT AS fare_ge_1000, count_if(fare >= 2000)::BIGINT AS fare_ge_2000,
       count_if(fare >= 5000)::BIGINT AS fare_ge_5000, count_if(fare >= 9000)::BIGINT AS fare_ge_9000,
       count_if(trip_total >= 100)::BIGINT AS total_ge_100, count_if(trip_total >= 500)::BIGINT AS total_ge_500,
       count_if(trip_total >= 1000)::BIGINT AS total_ge_1000, count_if(trip_total >= 5000)::BIGINT AS total_ge_5000,
       count_if(trip_total >= 9000)::BIGINT AS total_ge_9000
FROM taxi_trips"""

PROFILE_RULE_HITS_SQL = """
SELECT count_if(fare >= 1000 AND trip_miles < 1 AND trip_seconds < 1800)::BIGINT AS high_fare_short_trip,
       count_if(fare >= 5000 AND trip_miles < 5)::BIGINT AS extreme_fare_short_distance,
       count_if(fare > 0 AND trip_miles > 0 AND fare / trip_miles > 1000)::BIGINT AS extreme_fare_per_mile,
       count_if(fare > 0 AND trip_seconds > 0 AND fare / (trip_seconds / 60.0::DOUBLE) > 100)::BIGINT AS extreme_fare_per_minute,
       count_if(fare IS NULL OR (fare >= 1000 AND trip_miles < 1 AND trip_seconds < 1800)
                OR (fare >= 5000 AND trip_miles < 5))::BIGINT AS unique_candidate_anomalies,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(fare IS NULL OR (fare >= 1000 AND trip_miles < 1
                AND trip_seconds < 1800) OR (fare >= 5000 AND trip_miles < 5)) / count(*) END AS pct_candidate_anomalies
FROM taxi_trips"""

PROFILE_REVENUE_TAIL_SQL = """
SELECT total_fare, f1 AS fare_from_ge_1000, f5 AS fare_from_ge_5000, f9 AS fare_from_ge_9000,
       CASE WHEN total_fare <> 0 THEN 100.0 * f1 / total_fare END AS pct_fare_from_ge_1000,
       CASE WHEN total_fare <> 0 THEN 100.0 * f5 / total_fare END AS pct_fare_from_ge_5000,
       CASE WHEN total_fare <> 0 THEN 100.0 * f9 / total_fare END AS pct_fare_from_ge_9000
FROM (SELECT sum(fare) AS total_fare,
             coalesce(sum(CASE WHEN fare >= 1000 THEN fare ELSE 0 END), 0)::DOUBLE AS f1,
             coalesce(sum(CASE WHEN fare >= 5000 THEN fare ELSE 0 END), 0)::DOUBLE AS f5,
             coalesce(sum(CASE WHEN fare >= 9000 THEN fare ELSE 0 END), 0)::DOUBLE AS f9
      FROM taxi_trips)"""

PROFILE_LONG_TRIPS_SQL = """
SELECT count(*)::BIGINT AS long_trips,
       CASE WHEN count(*) > 0 THEN 100.0::DOUBLE * count_if(trip_miles IS NOT NULL
            AND trip_miles / (trip_seconds / 3600.0::DOUBLE) < 3) / count(*) END AS pct_below_3_mph,
       quantile_cont(trip_miles, 0.5) AS median_miles
FROM taxi_trips WHERE trip_seconds > 43200"""

DUPLICATE_TRIP_KEYS_SQL = """
SELECT unique_key, count(*)::BIGINT AS duplicate_count FROM taxi_trips GROUP BY unique_key HAVING count(*) > 1"""

DUPLICATE_TRIP_ROWS_SQL = """
SELECT * FROM taxi_trips
WHERE unique_key IN (SELECT unique_key FROM taxi_trips WHERE unique_key IS NOT NULL
                     GROUP BY unique_key HAVING count(*) > 1)"""

TRIP_UNIT_RATES_SQL = """
SELECT unique_key, fare, trip_total, trip_miles, trip_seconds,
       CASE WHEN trip_miles <> 0 THEN fare / trip_miles END AS fare_per_mile,
       CASE WHEN trip_seconds <> 0 THEN fare / (trip_seconds / 60.0::DOUBLE) END AS fare_per_minute
FROM taxi_trips"""
