"""Jobs of the dashboard reports over the daily and per-vehicle marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import reports
from fleetgauge.plans import trips


def top_tip_earners(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 vehicles with the most tips over the last three months."""
    return reports.top_tip_earners(trips.build_vehicle_tips_daily(spark, source_dir))


def holiday_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday, weekend and weekday demand per year against weekdays."""
    return reports.holiday_impact(trips.build_daily_demand(spark, source_dir))


def weather_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily demand per weather type."""
    return reports.weather_impact(trips.build_daily_demand(spark, source_dir))


def seasonal_spike(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, 10-20 October demand against the other October days."""
    return reports.seasonal_spike(trips.build_daily_demand(spark, source_dir))


def reconcile_report_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where trips and revenue go between delivery and each report, month by month."""
    return reports.reconcile_totals(trips.land_raw_trips(spark, source_dir))


# Reference SQL (DuckDB dialect) over the input tables; see plans/trips.py.

_DAILY = (trips.SILVER_TRIPS_CTE, trips.WEATHER_CTE, trips.HOLIDAY_CTE, trips.DAILY_DEMAND_CTE)

HOLIDAY_IMPACT_SQL = trips.with_ctes(*_DAILY, select="""
SELECT year, day_type, days, avg_daily_trips, avg_daily_revenue,
       CASE WHEN base_trips <> 0 THEN 100.0 * (avg_daily_trips - base_trips) / base_trips END AS pct_change_trips,
       CASE WHEN base_rev <> 0 THEN 100.0 * (avg_daily_revenue - base_rev) / base_rev END AS pct_change_revenue
FROM (
  SELECT *, max(CASE WHEN day_type = 'weekday' THEN avg_daily_trips END) OVER (PARTITION BY year) AS base_trips,
            max(CASE WHEN day_type = 'weekday' THEN avg_daily_revenue END) OVER (PARTITION BY year) AS base_rev
  FROM (
    SELECT year(trip_date)::BIGINT AS year,
           CASE WHEN is_holiday THEN 'holiday' WHEN dayofweek(trip_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END
             AS day_type,
           count(*)::BIGINT AS days, avg(total_trips) AS avg_daily_trips, avg(revenue) AS avg_daily_revenue
    FROM daily_demand GROUP BY 1, 2))""")

WEATHER_IMPACT_SQL = trips.with_ctes(*_DAILY, select="""
SELECT weather_type, count(*)::BIGINT AS days, avg(total_trips) AS avg_daily_trips, avg(revenue) AS avg_daily_revenue,
       avg(avg_trip_miles) AS avg_trip_miles, avg(temperature_mean) AS avg_temperature_mean
FROM daily_demand GROUP BY weather_type""")

SEASONAL_SPIKE_SQL = trips.with_ctes(*_DAILY, select="""
SELECT year, spike_days, avg_spike_trips, avg_spike_revenue, other_days, avg_other_trips, avg_other_revenue,
       CASE WHEN avg_other_trips <> 0 THEN 100.0 * (avg_spike_trips - avg_other_trips) / avg_other_trips END
         AS pct_difference_trips
FROM (
  SELECT year(trip_date)::BIGINT AS year,
         count_if(day(trip_date) BETWEEN 10 AND 20)::BIGINT AS spike_days,
         avg(CASE WHEN day(trip_date) BETWEEN 10 AND 20 THEN total_trips END) AS avg_spike_trips,
         avg(CASE WHEN day(trip_date) BETWEEN 10 AND 20 THEN revenue END) AS avg_spike_revenue,
         count_if(NOT day(trip_date) BETWEEN 10 AND 20)::BIGINT AS other_days,
         avg(CASE WHEN NOT day(trip_date) BETWEEN 10 AND 20 THEN total_trips END) AS avg_other_trips,
         avg(CASE WHEN NOT day(trip_date) BETWEEN 10 AND 20 THEN revenue END) AS avg_other_revenue
  FROM daily_demand WHERE month(trip_date) = 10 GROUP BY 1)""")

TOP_TIP_EARNERS_SQL = trips.with_ctes(trips.SILVER_TRIPS_CTE, select="""
SELECT row_number() OVER (ORDER BY total_tips DESC NULLS LAST, taxi_id ASC)::BIGINT AS rank, *
FROM (
  SELECT taxi_id, sum(tips) AS total_tips, sum(trip_total) AS total_revenue, count(*)::BIGINT AS trip_count
  FROM fact
  WHERE taxi_id IS NOT NULL
    AND trip_date > (SELECT max(trip_date) FROM fact WHERE taxi_id IS NOT NULL) - INTERVAL 3 MONTH
    AND trip_date <= (SELECT max(trip_date) FROM fact WHERE taxi_id IS NOT NULL)
  GROUP BY taxi_id)
QUALIFY rank <= 100""")
