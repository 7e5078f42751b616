"""Data-quality checks and the gate that guards the gold layer.

Each check returns the rows (or keys) that violate it, so an empty result
means it passes and a non-empty one can be inspected as is.  A comparison with
NULL is never a violation; the checks that reject negatives accept zero.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from fleetgauge.operators.utilization import VEHICLE_DAY_COLUMNS

TWENTY_FIVE_HOURS_MICROS = 25 * 3600 * 1_000_000


# Shared building blocks -----------------------------------------------------

def violating_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is true (NULL counts as not violated)."""
    return df.where(F.coalesce(condition, F.lit(False)))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values on more than one row, NULLs grouping together, with counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("duplicate_count"))
            .where(F.col("duplicate_count") > 1))


def rows_with_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Full rows whose key group has more than one row (NULLs grouping together).

    Counted with an aggregate and matched back with a null-safe semi join, so
    a key with many copies is combined map-side instead of ranked in one task.
    """
    dups = duplicate_keys(df, keys).select(*[F.col(k).alias(f"_d_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_d_{k}")) for k in keys])
    return df.join(dups, cond, "left_semi")


# Trip checks ----------------------------------------------------------------

def check_trip_key_unique(silver: DataFrame) -> DataFrame:
    return duplicate_keys(silver, ["unique_key"])


def check_trip_key_not_null(silver: DataFrame) -> DataFrame:
    return violating_rows(silver, F.col("unique_key").isNull())


def check_trip_miles(silver: DataFrame) -> DataFrame:
    return violating_rows(silver, F.col("trip_miles") < 0)


def check_trip_seconds(silver: DataFrame) -> DataFrame:
    return violating_rows(silver, F.col("trip_seconds") < 0)


def check_trip_total(silver: DataFrame) -> DataFrame:
    return violating_rows(silver, F.col("trip_total") < 0)


def trip_timestamp_violation() -> Column:
    """Missing or inverted times, or an unflagged span of 25 hours or more
    (more than 24 whole hours), measured between instants."""
    s, e = F.col("trip_start_timestamp"), F.col("trip_end_timestamp")
    span = F.unix_micros(e) - F.unix_micros(s)
    return (s.isNull() | e.isNull() | (e < s) | F.col("trip_seconds").isNull()
            | (F.col("duration_plausibility_reason").isNull() & (span >= TWENTY_FIVE_HOURS_MICROS)))


def check_trip_timestamps(silver: DataFrame) -> DataFrame:
    return violating_rows(silver, trip_timestamp_violation())


# Vehicle-day check ----------------------------------------------------------

def vehicle_day_invariant_violation() -> Column:
    m = F.col("active_minutes")
    return ((m < 0) | (m > 1440) | (m > F.col("elapsed_first_to_last_minutes"))
            | F.col("capacity_classification").isNull() | F.col("taxi_id").isNull()
            | F.col("activity_date").isNull())


def check_vehicle_days(days: DataFrame) -> DataFrame:
    """Rows breaking an invariant, followed by rows breaking the grain; a row
    doing both appears twice."""
    days = days.select(*VEHICLE_DAY_COLUMNS)
    return violating_rows(days, vehicle_day_invariant_violation()).unionByName(
        rows_with_duplicate_keys(days, ["taxi_id", "activity_date"]))


# Weather and holiday checks -------------------------------------------------

def check_weather_date_unique(weather: DataFrame) -> DataFrame:
    return duplicate_keys(weather, ["weather_date"])


def check_weather_date_not_null(weather: DataFrame) -> DataFrame:
    return violating_rows(weather, F.col("weather_date").isNull())


def check_precipitation(weather: DataFrame) -> DataFrame:
    return violating_rows(weather, F.col("precipitation_mm") < 0)


def check_snowfall(weather: DataFrame) -> DataFrame:
    return violating_rows(weather, F.col("snowfall_cm") < 0)


def check_temperature(weather: DataFrame) -> DataFrame:
    return violating_rows(weather, F.col("temperature_max").isNull() | F.col("temperature_min").isNull()
                          | F.col("temperature_mean").isNull())


def check_holiday_unique(holidays: DataFrame) -> DataFrame:
    return duplicate_keys(holidays, ["holiday_date", "holiday_name"])


def check_holiday_date_not_null(holidays: DataFrame) -> DataFrame:
    return violating_rows(holidays, F.col("holiday_date").isNull())


# Gate -----------------------------------------------------------------------

CHECK_NAMES = [
    "check_trip_key_unique", "check_trip_key_not_null", "check_trip_miles", "check_trip_seconds",
    "check_trip_total", "check_trip_timestamps", "check_vehicle_days", "check_weather_date_unique",
    "check_weather_date_not_null", "check_precipitation", "check_snowfall", "check_temperature",
    "check_holiday_unique", "check_holiday_date_not_null",
]


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _stack(row: DataFrame, names: list[str]) -> DataFrame:
    """One-row frame of counts → (check_name, violations) rows."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) as (check_name, violations)")


def quality_results(silver: DataFrame, days: DataFrame, weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Violation count and pass flag of all fourteen checks.

    Row checks on one table share a single aggregate (one scan per table);
    the uniqueness checks count their duplicate keys with one grouping each.
    """
    trip_rows = silver.agg(
        _count_if(F.col("unique_key").isNull()).alias("check_trip_key_not_null"),
        _count_if(F.col("trip_miles") < 0).alias("check_trip_miles"),
        _count_if(F.col("trip_seconds") < 0).alias("check_trip_seconds"),
        _count_if(F.col("trip_total") < 0).alias("check_trip_total"),
        _count_if(trip_timestamp_violation()).alias("check_trip_timestamps"),
    )
    weather_rows = weather.agg(
        _count_if(F.col("weather_date").isNull()).alias("check_weather_date_not_null"),
        _count_if(F.col("precipitation_mm") < 0).alias("check_precipitation"),
        _count_if(F.col("snowfall_cm") < 0).alias("check_snowfall"),
        _count_if(F.col("temperature_max").isNull() | F.col("temperature_min").isNull()
                  | F.col("temperature_mean").isNull()).alias("check_temperature"),
    )
    holiday_rows = holidays.agg(_count_if(F.col("holiday_date").isNull()).alias("check_holiday_date_not_null"))
    day_groups = days.groupBy("taxi_id", "activity_date").agg(
        F.count(F.lit(1)).alias("n"), _count_if(vehicle_day_invariant_violation()).alias("bad"))
    vehicle_rows = day_groups.agg(
        (F.coalesce(F.sum("bad"), F.lit(0))
         + F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))).alias("check_vehicle_days"))

    def dup_count(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return duplicate_keys(df, keys).agg(F.count(F.lit(1)).alias(name))

    parts = [
        _stack(trip_rows, ["check_trip_key_not_null", "check_trip_miles", "check_trip_seconds",
                           "check_trip_total", "check_trip_timestamps"]),
        _stack(dup_count(silver, ["unique_key"], "check_trip_key_unique"), ["check_trip_key_unique"]),
        _stack(vehicle_rows, ["check_vehicle_days"]),
        _stack(dup_count(weather, ["weather_date"], "check_weather_date_unique"), ["check_weather_date_unique"]),
        _stack(weather_rows, ["check_weather_date_not_null", "check_precipitation", "check_snowfall",
                              "check_temperature"]),
        _stack(dup_count(holidays, ["holiday_date", "holiday_name"], "check_holiday_unique"),
               ["check_holiday_unique"]),
        _stack(holiday_rows, ["check_holiday_date_not_null"]),
    ]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.select(
        "check_name", F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"))
