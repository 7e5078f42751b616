"""Jobs of the trip warehouse: bronze, silver, gold marts and utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import areas, cleaning, dimensions, marts, shifts, tariffs, utilization, vehicles
from fleetgauge.session import materialize, scratch_dir
from fleetgauge.sources import landing, store, tables


# Bronze ---------------------------------------------------------------------

def land_raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze trips: every delivered record unchanged, 23 declared columns."""
    return landing.land_trips(tables.raw_trips(spark, source_dir))


def land_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw weather: one row per date from accepted archive responses."""
    return landing.land_weather(tables.weather_payloads(spark, source_dir))


def land_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw holidays: one row per listed holiday of every response."""
    return landing.land_holidays(tables.holiday_payloads(spark, source_dir))


# Dimensions -----------------------------------------------------------------

def build_area_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Community-area dimension naming pickup areas."""
    return landing.area_dimension(tables.community_areas(spark, source_dir))


def build_weather_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily weather dimension with rain, snow and weather type."""
    return dimensions.clean_weather(land_weather(spark, source_dir))


def build_holiday_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday dimension, one row per distinct holiday."""
    return dimensions.clean_holidays(land_holidays(spark, source_dir))


# Silver ---------------------------------------------------------------------

def build_silver_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicated, valid, localised, labelled and flagged trips (37 columns)."""
    return cleaning.clean_trips(land_raw_trips(spark, source_dir))


def flag_trip_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fare and duration flags with reasons for every kept trip."""
    return cleaning.trip_anomaly_flags(land_raw_trips(spark, source_dir))


def label_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readable vehicle labels numbered within each company."""
    return cleaning.label_vehicles(cleaning.kept_trips(land_raw_trips(spark, source_dir)))


def quarantine_rejected_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered trip records that silver drops, unchanged, with the reason."""
    return cleaning.rejected_trips(land_raw_trips(spark, source_dir))


def unlabelled_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips without ``taxi_label``, for jobs that do not return it."""
    return cleaning.clean_trips(land_raw_trips(spark, source_dir), labels=False)


# Gold -----------------------------------------------------------------------

def build_trip_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted trip fact: silver trips without fare or duration anomalies."""
    return cleaning.trusted_trip_fact(build_silver_trips(spark, source_dir))


def unlabelled_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trusted trip fact without ``taxi_label``."""
    return cleaning.trusted_trip_fact(unlabelled_trips(spark, source_dir))


def build_forecast_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trip metrics of the trusted fact."""
    return marts.daily_metrics(unlabelled_fact(spark, source_dir))


def build_daily_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trips, revenue, seconds and miles of trusted trips."""
    return marts.daily_kpis(unlabelled_fact(spark, source_dir))


def build_company_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trusted-trip totals per company."""
    return marts.company_daily(unlabelled_fact(spark, source_dir))


def build_vehicle_tips_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily trusted-trip tips and totals per vehicle, label and company."""
    return marts.vehicle_tips_daily(build_trip_fact(spark, source_dir))


def build_daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand with the day's weather and holidays."""
    return marts.daily_demand(unlabelled_fact(spark, source_dir),
                              build_weather_dimension(spark, source_dir),
                              build_holiday_dimension(spark, source_dir))


def build_demand_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand with weekend flag and weekday number."""
    return marts.demand_factors(build_daily_demand(spark, source_dir))


def build_pickup_geospatial(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and pickup point aggregates for mapping."""
    return marts.pickup_geospatial(unlabelled_trips(spark, source_dir),
                                   build_weather_dimension(spark, source_dir),
                                   build_holiday_dimension(spark, source_dir),
                                   build_area_dimension(spark, source_dir))


def build_executive_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trip-grain wide table for the executive dashboard."""
    return marts.executive_table(unlabelled_fact(spark, source_dir),
                                 build_weather_dimension(spark, source_dir),
                                 build_holiday_dimension(spark, source_dir),
                                 build_area_dimension(spark, source_dir))


def area_fleet_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where and when in the week vehicles pile up or run short."""
    return areas.fleet_balance(unlabelled_trips(spark, source_dir), build_area_dimension(spark, source_dir))


def build_area_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical duration, distance and fare between areas by hour, published."""
    return store.publish_alone(areas.travel_times(unlabelled_trips(spark, source_dir)),
                               scratch_dir(spark, "area-tables"), "gold", "area_travel_times")


def audit_metered_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's metered tariff and what was charged far above it."""
    return tariffs.metered_fare_audit(unlabelled_trips(spark, source_dir))


# Utilisation ----------------------------------------------------------------

def silver_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver trips written once and read back, for jobs that read silver in
    several branches (deduplication and labelling then run once)."""
    return materialize(build_silver_trips(spark, source_dir), "silver-trips")


def build_vehicle_activity_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active time per vehicle and local day from the union of trip intervals."""
    return utilization.vehicle_activity_day(silver_table(spark, source_dir))


def build_utilization_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle-day utilisation report for dashboard roll-ups."""
    return utilization.utilization_report(build_vehicle_activity_day(spark, source_dir))


def vehicle_active_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Disjoint activity segments per vehicle with their concurrency."""
    return utilization.vehicle_segments(unlabelled_trips(spark, source_dir))


def operating_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-vehicle operating blocks separated by rests of at least 8 hours."""
    return utilization.operating_blocks(unlabelled_trips(spark, source_dir))


def build_vehicle_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods in which each vehicle belonged to one company."""
    return vehicles.vehicle_history(unlabelled_trips(spark, source_dir))


def rolling_day_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vehicle's most active 24 hours, wherever they start, against the
    12-hour driving limit."""
    return vehicles.rolling_day_activity(unlabelled_trips(spark, source_dir))


def fleet_supply_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles carrying passengers in every clock hour, on average and at the peak."""
    trips = materialize(unlabelled_trips(spark, source_dir).select(
        "taxi_id", "duration_plausibility_flag", "trip_start_datetime", "trip_end_datetime_exact"), "trip-times")
    return vehicles.fleet_supply_by_hour(trips)


def find_shift_changeovers(spark: SparkSession, source_dir: str) -> DataFrame:
    """At which hours shared vehicles change drivers."""
    return shifts.shift_changeovers(unlabelled_trips(spark, source_dir))


def vehicle_shift_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days worked, operating blocks and night share of each vehicle and month."""
    trips = materialize(unlabelled_trips(spark, source_dir).select(
        "taxi_id", "duration_plausibility_flag", "trip_date", "trip_start_datetime", "trip_end_datetime",
        "trip_end_datetime_exact"), "trip-times")
    return shifts.vehicle_months(trips)


def top_long_block_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 vehicles with the most runs of trips longer than 12 hours
    without an 8-hour rest."""
    return utilization.top_long_block_vehicles(operating_blocks(spark, source_dir))


def company_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly utilisation per company from the per vehicle-day report."""
    return utilization.company_utilization(build_utilization_report(spark, source_dir))


def top_extended_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 vehicles most often active more than 12 hours in a day."""
    return utilization.top_extended_vehicles(build_utilization_report(spark, source_dir))


def utilization_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-vehicle roll-up of the utilisation report over 2013-2023."""
    return utilization.utilization_rollup(build_utilization_report(spark, source_dir))


# Reference SQL (DuckDB dialect) ----------------------------------------------
# Independent statements of what the jobs above return, written as plain SQL
# over the input tables registered as views under their own names.  The test
# suite runs them in DuckDB and compares the results with the Spark jobs.

_RAW_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in [
    "trip_start_timestamp", "trip_end_timestamp", "taxi_id", "trip_seconds", "trip_miles", "fare", "tips",
    "tolls", "extras", "trip_total", "payment_type", "company", "pickup_census_tract", "dropoff_census_tract",
    "pickup_community_area", "dropoff_community_area", "pickup_latitude", "pickup_longitude", "pickup_location",
    "dropoff_latitude", "dropoff_longitude", "dropoff_location"])

SILVER_TRIPS_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY {_RAW_ORDER}) AS rn FROM taxi_trips
),
kept AS (
  SELECT * EXCLUDE (rn) REPLACE (coalesce(company, 'Unknown') AS company) FROM ranked
  WHERE rn = 1 AND trip_start_timestamp IS NOT NULL AND trip_end_timestamp IS NOT NULL
    AND trip_seconds IS NOT NULL AND trip_end_timestamp >= trip_start_timestamp
),
labels AS (
  SELECT company AS l_company, taxi_id AS l_taxi_id,
         CASE WHEN taxi_id IS NULL THEN 'Unknown Taxi'
              ELSE company || ' - Taxi ' || left(lpad(CAST(dense_rank() OVER (
                     PARTITION BY company ORDER BY taxi_id ASC NULLS FIRST) AS VARCHAR), 4, '0'), 4) END AS taxi_label
  FROM (SELECT DISTINCT company, taxi_id FROM kept)
),
localized AS (
  SELECT k.*, l.taxi_label,
         timezone('America/Chicago', k.trip_start_timestamp) AS trip_start_datetime,
         timezone('America/Chicago', k.trip_end_timestamp) AS trip_end_datetime
  FROM kept k JOIN labels l ON k.company = l.l_company AND k.taxi_id IS NOT DISTINCT FROM l.l_taxi_id
),
silver AS (
  SELECT unique_key, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_start_datetime, trip_end_datetime,
         trip_start_datetime + to_seconds(trip_seconds) AS trip_end_datetime_exact,
         CAST(trip_start_datetime AS DATE) AS trip_date,
         year(trip_start_datetime)::BIGINT AS trip_year, month(trip_start_datetime)::BIGINT AS trip_month,
         day(trip_start_datetime)::BIGINT AS trip_day, (dayofweek(trip_start_datetime) + 1)::BIGINT AS trip_day_of_week,
         hour(trip_start_datetime)::BIGINT AS trip_hour,
         trip_seconds, trip_miles, fare, tips, tolls, extras, trip_total, payment_type, company, taxi_label,
         fare_reason IS NOT NULL AS fare_anomaly_flag, fare_reason AS fare_anomaly_reason,
         coalesce(duration_reason = 'IMPLAUSIBLE_SPEED', false) AS duration_plausibility_flag,
         duration_reason AS duration_plausibility_reason,
         pickup_census_tract, dropoff_census_tract, pickup_community_area, dropoff_community_area,
         pickup_latitude, pickup_longitude, pickup_location, dropoff_latitude, dropoff_longitude, dropoff_location
  FROM (
    SELECT *,
      CASE WHEN fare IS NULL THEN 'MISSING_FARE'
           WHEN fare >= 1000 AND trip_miles < 1 AND trip_seconds < 1800 THEN 'HIGH_FARE_SHORT_TRIP'
           WHEN fare >= 5000 AND trip_miles < 5 THEN 'EXTREME_FARE_SHORT_DISTANCE' END AS fare_reason,
      CASE WHEN trip_seconds >= 7200 AND trip_miles / (trip_seconds / 3600.0::DOUBLE) < 3 THEN 'IMPLAUSIBLE_SPEED'
           WHEN trip_seconds = 0 THEN 'ZERO_DURATION'
           WHEN trip_seconds > 43200 THEN 'LONG_TRIP' END AS duration_reason
    FROM localized)
),
fact AS (
  SELECT unique_key, taxi_id, taxi_label, trip_date, trip_seconds, trip_miles, fare, tips, tolls, extras,
         trip_total, payment_type, company, pickup_community_area, dropoff_community_area
  FROM silver WHERE NOT fare_anomaly_flag AND NOT duration_plausibility_flag
)"""

WEATHER_CTE = """
weather_rows AS (
  SELECT payload_id, fetched_at, d FROM (
    SELECT payload_id, fetched_at, try_cast(body AS JSON) -> '$.daily' AS d FROM weather_payloads)
  WHERE d IS NOT NULL
    AND json_array_length(d -> '$.time') IS NOT NULL
    AND json_array_length(d -> '$.time') = json_array_length(d -> '$.temperature_2m_max')
    AND json_array_length(d -> '$.time') = json_array_length(d -> '$.temperature_2m_min')
    AND json_array_length(d -> '$.time') = json_array_length(d -> '$.temperature_2m_mean')
    AND json_array_length(d -> '$.time') = json_array_length(d -> '$.precipitation_sum')
    AND json_array_length(d -> '$.time') = json_array_length(d -> '$.snowfall_sum')
    AND json_array_length(d -> '$.time') = json_array_length(d -> '$.wind_speed_10m_max')
),
weather_items AS (
  SELECT payload_id, fetched_at,
         json_extract_string(d, '$.time[' || i || ']') AS weather_date,
         CAST(json_extract(d, '$.temperature_2m_max[' || i || ']') AS DOUBLE) AS temperature_max,
         CAST(json_extract(d, '$.temperature_2m_min[' || i || ']') AS DOUBLE) AS temperature_min,
         CAST(json_extract(d, '$.temperature_2m_mean[' || i || ']') AS DOUBLE) AS temperature_mean,
         CAST(json_extract(d, '$.precipitation_sum[' || i || ']') AS DOUBLE) AS precipitation_mm,
         CAST(json_extract(d, '$.snowfall_sum[' || i || ']') AS DOUBLE) AS snowfall_cm,
         CAST(json_extract(d, '$.wind_speed_10m_max[' || i || ']') AS DOUBLE) AS wind_speed_kmh
  FROM weather_rows, range(CAST(json_array_length(d -> '$.time') AS BIGINT)) AS t(i)
),
raw_weather AS (
  SELECT * EXCLUDE (payload_id, fetched_at, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY weather_date ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM weather_items) WHERE rn = 1
),
weather AS (
  SELECT try_cast(weather_date AS DATE) AS weather_date, temperature_max, temperature_min, temperature_mean,
         precipitation_mm, snowfall_cm, wind_speed_kmh,
         precipitation_mm > 0 AS is_raining, snowfall_cm > 0 AS is_snowing,
         CASE WHEN snowfall_cm > 0 THEN 'Snow' WHEN precipitation_mm > 0 THEN 'Rain' ELSE 'Clear' END AS weather_type
  FROM raw_weather
)"""

HOLIDAY_CTE = """
raw_holidays AS (
  SELECT json_extract_string(e, '$.date') AS holiday_date, json_extract_string(e, '$.localName') AS holiday_name,
         json_extract_string(e, '$.countryCode') AS country
  FROM (SELECT unnest(CAST(try_cast(body AS JSON) AS JSON[])) AS e FROM holiday_payloads
        WHERE json_type(try_cast(body AS JSON)) = 'ARRAY')
),
holidays AS (
  SELECT DISTINCT try_cast(holiday_date AS DATE) AS holiday_date, holiday_name, country, true AS is_holiday
  FROM raw_holidays
),
holiday_days AS (
  SELECT holiday_date AS h_date, true AS h_is_holiday, string_agg(DISTINCT holiday_name, ' / ' ORDER BY holiday_name) AS h_name
  FROM holidays WHERE holiday_date IS NOT NULL GROUP BY holiday_date
)"""

DAILY_CTE = """
daily AS (
  SELECT trip_date, count(*)::BIGINT AS total_trips, sum(trip_total) AS revenue,
         avg(trip_seconds) AS avg_trip_seconds, avg(trip_miles) AS avg_trip_miles, avg(fare) AS avg_fare,
         avg(tips) AS avg_tip
  FROM fact GROUP BY trip_date
)"""

DAILY_DEMAND_CTE = DAILY_CTE + """,
daily_demand AS (
  SELECT d.*, w.temperature_max, w.temperature_min, w.temperature_mean, w.precipitation_mm, w.snowfall_cm,
         w.wind_speed_kmh, w.is_raining, w.is_snowing, w.weather_type,
         coalesce(h.h_is_holiday, false) AS is_holiday, h.h_name AS holiday_name
  FROM daily d LEFT JOIN weather w ON d.trip_date = w.weather_date LEFT JOIN holiday_days h ON d.trip_date = h.h_date
)"""


def with_ctes(*ctes: str, select: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + select


LAND_RAW_TRIPS_SQL = "SELECT * FROM taxi_trips"
BUILD_AREA_DIMENSION_SQL = "SELECT community_area_id, community_area_name FROM community_areas"
LAND_WEATHER_SQL = with_ctes(WEATHER_CTE, select="SELECT * FROM raw_weather")
BUILD_WEATHER_DIMENSION_SQL = with_ctes(WEATHER_CTE, select="SELECT * FROM weather")
LAND_HOLIDAYS_SQL = with_ctes(HOLIDAY_CTE, select="SELECT * FROM raw_holidays")
BUILD_HOLIDAY_DIMENSION_SQL = with_ctes(HOLIDAY_CTE, select="SELECT * FROM holidays")
BUILD_SILVER_TRIPS_SQL = with_ctes(SILVER_TRIPS_CTE, select="SELECT * FROM silver")
FLAG_TRIP_ANOMALIES_SQL = with_ctes(SILVER_TRIPS_CTE, select=(
    "SELECT unique_key, fare_anomaly_flag, fare_anomaly_reason, duration_plausibility_flag, "
    "duration_plausibility_reason FROM silver"))
LABEL_VEHICLES_SQL = with_ctes(SILVER_TRIPS_CTE, select=(
    "SELECT l_company AS company, l_taxi_id AS taxi_id, taxi_label FROM labels"))
BUILD_TRIP_FACT_SQL = with_ctes(SILVER_TRIPS_CTE, select="SELECT * FROM fact")
BUILD_FORECAST_FEATURES_SQL = with_ctes(SILVER_TRIPS_CTE, DAILY_CTE, select="SELECT * FROM daily")
BUILD_DAILY_KPIS_SQL = with_ctes(SILVER_TRIPS_CTE, select="""
SELECT trip_date, count(*)::BIGINT AS total_trips, sum(trip_total) AS total_revenue,
       sum(trip_seconds)::BIGINT AS total_trip_seconds, sum(trip_miles) AS total_trip_miles
FROM fact GROUP BY trip_date""")
BUILD_COMPANY_DAILY_SQL = with_ctes(SILVER_TRIPS_CTE, select="""
SELECT trip_date, company, count(*)::BIGINT AS total_trips, sum(trip_total) AS total_revenue,
       sum(fare) AS total_fare, sum(tips) AS total_tips
FROM fact WHERE company IS NOT NULL GROUP BY trip_date, company""")
BUILD_VEHICLE_TIPS_DAILY_SQL = with_ctes(SILVER_TRIPS_CTE, select="""
SELECT trip_date, taxi_id, taxi_label, company, sum(tips) AS total_tips, sum(trip_total) AS total_revenue,
       sum(fare) AS total_fare, sum(trip_miles) AS total_trip_miles, count(*)::BIGINT AS trip_count
FROM fact WHERE taxi_id IS NOT NULL GROUP BY trip_date, taxi_id, taxi_label, company""")
BUILD_DAILY_DEMAND_SQL = with_ctes(SILVER_TRIPS_CTE, WEATHER_CTE, HOLIDAY_CTE, DAILY_DEMAND_CTE,
                                   select="SELECT * FROM daily_demand")
BUILD_DEMAND_FACTORS_SQL = with_ctes(SILVER_TRIPS_CTE, WEATHER_CTE, HOLIDAY_CTE, DAILY_DEMAND_CTE, select="""
SELECT *, dayofweek(trip_date) IN (0, 6) AS is_weekend, (dayofweek(trip_date) + 1)::BIGINT AS day_of_week
FROM daily_demand""")
BUILD_EXECUTIVE_TABLE_SQL = with_ctes(SILVER_TRIPS_CTE, WEATHER_CTE, HOLIDAY_CTE, select="""
SELECT f.unique_key, f.taxi_id, f.trip_date, dayofweek(f.trip_date) IN (0, 6) AS is_weekend,
       (dayofweek(f.trip_date) + 1)::BIGINT AS day_of_week_number, dayname(f.trip_date) AS day_of_week,
       coalesce(f.company, 'Unknown') AS company, coalesce(f.payment_type, 'Unknown') AS payment_type,
       f.pickup_community_area, coalesce(a.community_area_name, 'Unknown') AS pickup_community_area_name,
       f.dropoff_community_area, coalesce(w.weather_type, 'Clear') AS weather_type,
       coalesce(w.is_raining, false) AS is_raining, coalesce(w.is_snowing, false) AS is_snowing,
       w.temperature_mean, coalesce(h.h_is_holiday, false) AS is_holiday, coalesce(h.h_name, 'None') AS holiday_name,
       f.fare, f.tips, f.tolls, f.extras, f.trip_total, f.trip_miles, f.trip_seconds
FROM fact f LEFT JOIN weather w ON f.trip_date = w.weather_date LEFT JOIN holiday_days h ON f.trip_date = h.h_date
LEFT JOIN community_areas a ON f.pickup_community_area = a.community_area_id""")
BUILD_PICKUP_GEOSPATIAL_SQL = with_ctes(SILVER_TRIPS_CTE, WEATHER_CTE, HOLIDAY_CTE, select=r"""
SELECT t.trip_date,
       CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN {'longitude': lon, 'latitude': lat} END AS pickup_geography,
       t.pickup_location, lat AS latitude, lon AS longitude, t.pickup_community_area,
       a.community_area_name AS pickup_community_area_name,
       coalesce(h.h_is_holiday, false) AS is_holiday, h.h_name AS holiday_name,
       dayofweek(t.trip_date) IN (0, 6) AS is_weekend, w.weather_type,
       coalesce(w.is_raining, false) AS is_raining, coalesce(w.is_snowing, false) AS is_snowing,
       t.total_trips, t.total_revenue, t.total_tips, t.total_fare, t.total_trip_miles, t.total_trip_seconds
FROM (
  SELECT trip_date, pickup_location, pickup_community_area, count(*)::BIGINT AS total_trips,
         sum(trip_total) AS total_revenue, sum(tips) AS total_tips, sum(fare) AS total_fare,
         sum(trip_miles) AS total_trip_miles, sum(trip_seconds)::BIGINT AS total_trip_seconds,
         CASE WHEN regexp_full_match(pickup_location, 'POINT \((-?[0-9]+(\.[0-9]+)?) (-?[0-9]+(\.[0-9]+)?)\)')
              THEN CAST(regexp_extract(pickup_location, 'POINT \((-?[0-9]+(\.[0-9]+)?) ', 1) AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(pickup_location, 'POINT \((-?[0-9]+(\.[0-9]+)?) (-?[0-9]+(\.[0-9]+)?)\)')
              THEN CAST(regexp_extract(pickup_location, ' (-?[0-9]+(\.[0-9]+)?)\)$', 1) AS DOUBLE) END AS lat
  FROM silver WHERE pickup_location IS NOT NULL GROUP BY trip_date, pickup_location, pickup_community_area
) t
LEFT JOIN holiday_days h ON t.trip_date = h.h_date LEFT JOIN weather w ON t.trip_date = w.weather_date
LEFT JOIN community_areas a ON t.pickup_community_area = a.community_area_id""")

BLOCKS_CTE = """
blocks AS (
SELECT taxi_id, block_start, block_end, (epoch(block_end) - epoch(block_start)) / 3600.0 AS block_hours,
       trip_count,
       CASE WHEN (epoch(block_end) - epoch(block_start)) / 3600.0 < 12 THEN 'under_12h'
            WHEN (epoch(block_end) - epoch(block_start)) / 3600.0 <= 24 THEN '12h_to_24h' ELSE 'over_24h' END
         AS block_class
FROM (
  SELECT taxi_id, block_start, max(e) AS block_end, sum(n)::BIGINT AS trip_count
  FROM (
    SELECT *, max(CASE WHEN prev_end IS NULL OR s >= prev_end + INTERVAL 8 HOUR THEN s END)
                OVER (PARTITION BY taxi_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS block_start
    FROM (
      SELECT *, max(e) OVER (PARTITION BY taxi_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM (SELECT taxi_id, trip_start_datetime AS s, max(trip_end_datetime) AS e, count(*) AS n
            FROM silver WHERE taxi_id IS NOT NULL GROUP BY taxi_id, trip_start_datetime)))
  GROUP BY taxi_id, block_start)
)"""

OPERATING_BLOCKS_SQL = with_ctes(SILVER_TRIPS_CTE, BLOCKS_CTE, select="SELECT * FROM blocks")

TOP_LONG_BLOCK_VEHICLES_SQL = with_ctes(SILVER_TRIPS_CTE, BLOCKS_CTE, select="""
SELECT row_number() OVER (ORDER BY long_blocks DESC, longest_block_hours DESC, taxi_id ASC)::BIGINT AS rank, *
FROM (SELECT taxi_id, count(*)::BIGINT AS long_blocks, max(block_hours) AS longest_block_hours,
             avg(block_hours) AS avg_long_block_hours, sum(trip_count)::BIGINT AS trips_in_long_blocks
      FROM blocks WHERE block_hours > 12 GROUP BY taxi_id)
QUALIFY rank <= 100""")
