"""Gold marts over the trusted trip fact and the silver trips.

Aggregations run before dimension joins, so a daily mart joins a few thousand
daily rows to the weather and holiday dimensions instead of every trip.  The
trip-grain wide table does join every trip; Spark broadcasts the dimensions
there while they stay below its own threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetgauge.functions import geo, timecols
from fleetgauge.operators import dimensions
from fleetgauge.operators.cleaning import fill_defaults

# Display defaults of the executive table for values a trip or its day lacks.
EXECUTIVE_DEFAULTS = {
    "company": "Unknown", "payment_type": "Unknown", "_area_name": "Unknown", "weather_type": "Clear",
    "is_raining": False, "is_snowing": False, "is_holiday": False, "holiday_name": "None",
}

DAILY_METRIC_COLUMNS = ["trip_date", "total_trips", "revenue", "avg_trip_seconds",
                        "avg_trip_miles", "avg_fare", "avg_tip"]
DAILY_DEMAND_COLUMNS = DAILY_METRIC_COLUMNS + [
    "temperature_max", "temperature_min", "temperature_mean", "precipitation_mm",
    "snowfall_cm", "wind_speed_kmh", "is_raining", "is_snowing", "weather_type",
    "is_holiday", "holiday_name",
]


def daily_metrics(fact: DataFrame) -> DataFrame:
    """Per trip date: trips, revenue and mean duration, distance, fare and tip."""
    return fact.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("trip_total").alias("revenue"),
        F.avg("trip_seconds").alias("avg_trip_seconds"),
        F.avg("trip_miles").alias("avg_trip_miles"),
        F.avg("fare").alias("avg_fare"),
        F.avg("tips").alias("avg_tip"),
    )


def daily_kpis(fact: DataFrame) -> DataFrame:
    """Per trip date: trips and totals of revenue, seconds and miles."""
    return fact.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("trip_total").alias("total_revenue"),
        F.sum("trip_seconds").alias("total_trip_seconds"),
        F.sum("trip_miles").alias("total_trip_miles"),
    )


def company_daily(fact: DataFrame) -> DataFrame:
    """Per trip date and company: trips, revenue, fares and tips."""
    return fact.where(F.col("company").isNotNull()).groupBy("trip_date", "company").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("trip_total").alias("total_revenue"),
        F.sum("fare").alias("total_fare"),
        F.sum("tips").alias("total_tips"),
    )


def vehicle_tips_daily(fact: DataFrame) -> DataFrame:
    """Per trip date, vehicle, label and company: tips, revenue, fares, miles, trips."""
    return (
        fact.where(F.col("taxi_id").isNotNull())
        .groupBy("trip_date", "taxi_id", "taxi_label", "company").agg(
            F.sum("tips").alias("total_tips"),
            F.sum("trip_total").alias("total_revenue"),
            F.sum("fare").alias("total_fare"),
            F.sum("trip_miles").alias("total_trip_miles"),
            F.count(F.lit(1)).alias("trip_count"),
        )
    )


def daily_demand(fact: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Daily metrics with that day's weather and holidays; days without trips
    have no row, days without weather have NULL weather columns."""
    w = weather.select(*dimensions.WEATHER_COLUMNS)
    h = dimensions.holidays_by_date(holidays)
    joined = (
        daily_metrics(fact)
        .join(w, F.col("trip_date") == F.col("weather_date"), "left")
        .join(h, F.col("trip_date") == F.col("holiday_date"), "left")
    )
    return joined.withColumn("is_holiday", F.coalesce("is_holiday", F.lit(False))).select(*DAILY_DEMAND_COLUMNS)


def demand_factors(daily: DataFrame) -> DataFrame:
    """Daily demand plus weekend flag and weekday number (Sunday 1)."""
    return daily.withColumns({
        "is_weekend": timecols.is_weekend("trip_date"),
        "day_of_week": timecols.weekday_number("trip_date"),
    })


def pickup_geospatial(silver: DataFrame, weather: DataFrame, holidays: DataFrame,
                      areas: DataFrame) -> DataFrame:
    """All silver trips (flagged ones too) pre-aggregated per day and pickup
    point for a map, with coordinates, area name, holiday, weekend and
    weather attributes.

    The point text is parsed once per aggregated row, not once per trip.
    """
    agg = (
        silver.where(F.col("pickup_location").isNotNull())
        .groupBy("trip_date", "pickup_location", "pickup_community_area").agg(
            F.count(F.lit(1)).alias("total_trips"),
            F.sum("trip_total").alias("total_revenue"),
            F.sum("tips").alias("total_tips"),
            F.sum("fare").alias("total_fare"),
            F.sum("trip_miles").alias("total_trip_miles"),
            F.sum("trip_seconds").alias("total_trip_seconds"),
        )
    )
    lon, lat = geo.point_coordinates("pickup_location")
    h = dimensions.holidays_by_date(holidays)
    w = weather.select("weather_date", "weather_type", "is_raining", "is_snowing")
    a = areas.select(F.col("community_area_id").alias("_area_id"),
                     F.col("community_area_name").alias("pickup_community_area_name"))
    joined = (
        agg.withColumns({"longitude": lon, "latitude": lat})
        .join(h, F.col("trip_date") == F.col("holiday_date"), "left")
        .join(w, F.col("trip_date") == F.col("weather_date"), "left")
        .join(a, F.col("pickup_community_area") == F.col("_area_id"), "left")
    )
    return joined.select(
        "trip_date",
        geo.point_struct(F.col("longitude"), F.col("latitude")).alias("pickup_geography"),
        "pickup_location", "latitude", "longitude",
        "pickup_community_area", "pickup_community_area_name",
        F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"), "holiday_name",
        timecols.is_weekend("trip_date").alias("is_weekend"),
        "weather_type",
        F.coalesce("is_raining", F.lit(False)).alias("is_raining"),
        F.coalesce("is_snowing", F.lit(False)).alias("is_snowing"),
        "total_trips", "total_revenue", "total_tips", "total_fare", "total_trip_miles", "total_trip_seconds",
    )


def executive_table(fact: DataFrame, weather: DataFrame, holidays: DataFrame, areas: DataFrame) -> DataFrame:
    """Trip-grain wide table with weather, holiday and area attributes and
    display defaults (``Unknown``, ``Clear``, ``None``, false)."""
    h = dimensions.holidays_by_date(holidays)
    w = weather.select("weather_date", "weather_type", "is_raining", "is_snowing", "temperature_mean")
    a = areas.select(F.col("community_area_id").alias("_area_id"),
                     F.col("community_area_name").alias("_area_name"))
    joined = fill_defaults(
        fact
        .join(w, F.col("trip_date") == F.col("weather_date"), "left")
        .join(h, F.col("trip_date") == F.col("holiday_date"), "left")
        .join(a, F.col("pickup_community_area") == F.col("_area_id"), "left"),
        EXECUTIVE_DEFAULTS)
    return joined.select(
        "unique_key", "taxi_id", "trip_date",
        timecols.is_weekend("trip_date").alias("is_weekend"),
        timecols.weekday_number("trip_date").alias("day_of_week_number"),
        timecols.weekday_name("trip_date").alias("day_of_week"),
        "company", "payment_type", "pickup_community_area",
        F.col("_area_name").alias("pickup_community_area_name"),
        "dropoff_community_area", "weather_type", "is_raining", "is_snowing", "temperature_mean",
        "is_holiday", "holiday_name",
        "fare", "tips", "tolls", "extras", "trip_total", "trip_miles", "trip_seconds",
    )
