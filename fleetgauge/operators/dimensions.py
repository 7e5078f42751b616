"""Silver/gold dimensions: weather and holidays by date, community areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

WEATHER_COLUMNS = [
    "weather_date", "temperature_max", "temperature_min", "temperature_mean",
    "precipitation_mm", "snowfall_cm", "wind_speed_kmh", "is_raining", "is_snowing", "weather_type",
]


def clean_weather(raw_weather: DataFrame) -> DataFrame:
    """Daily weather dimension: typed date, measures, rain/snow flags and type.

    Flags are NULL when their measure is NULL; the type falls back to
    ``Clear`` in that case.  Date text that is not a date becomes NULL (and
    is reported by the not-NULL check) instead of failing the job.
    """
    p, s = F.col("precipitation_mm"), F.col("snowfall_cm")
    return raw_weather.select(
        F.col("weather_date").try_cast("date").alias("weather_date"),
        "temperature_max", "temperature_min", "temperature_mean",
        "precipitation_mm", "snowfall_cm", "wind_speed_kmh",
        (p > 0).alias("is_raining"), (s > 0).alias("is_snowing"),
        F.when(s > 0, "Snow").when(p > 0, "Rain").otherwise("Clear").alias("weather_type"),
    )


def clean_holidays(raw_holidays: DataFrame) -> DataFrame:
    """Holiday dimension: one row per distinct (date, name, country)."""
    return raw_holidays.select(
        F.col("holiday_date").try_cast("date").alias("holiday_date"),
        "holiday_name", "country",
    ).distinct().withColumn("is_holiday", F.lit(True))


def holidays_by_date(holidays: DataFrame) -> DataFrame:
    """One row per holiday date: ``is_holiday`` and the date's distinct names
    sorted and joined with `` / ``, so a date with two holidays never
    duplicates the rows it is joined to."""
    return (
        holidays.where(F.col("holiday_date").isNotNull())
        .groupBy("holiday_date")
        .agg(F.array_join(F.array_sort(F.collect_set("holiday_name")), " / ").alias("holiday_name"))
        .withColumn("is_holiday", F.lit(True))
    )
