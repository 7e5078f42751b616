"""Vehicle utilisation: active time per vehicle and local day, and its reports.

``taxi_id`` names a vehicle (a medallion), which several drivers may share, so
activity is the union of the vehicle's trip intervals: overlapping trips are
counted once, and a day above 12 active hours cannot tell overwork from a
shared vehicle; it is classified as such.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window, functions as F

from fleetgauge.functions import timecols
from fleetgauge.operators import intervals

EXCEEDS_CAPACITY = "Exceeds single-driver legal capacity (multi-driver and/or overwork — indeterminate)"
WITHIN_CAPACITY = "Within single-driver capacity"

VEHICLE_DAY_COLUMNS = [
    "taxi_id", "taxi_label", "company", "activity_date", "active_minutes", "active_hours",
    "trip_count", "trip_miles", "longest_single_trip_minutes", "max_concurrent_trips",
    "implausible_records_excluded", "elapsed_first_to_last_minutes",
    "capacity_classification", "day_night_flag",
]

REPORT_COLUMNS = [
    "activity_date", "taxi_id", "taxi_label", "company", "days_exceeding_single_driver_capacity",
    "total_active_hours", "max_daily_active_hours", "avg_daily_active_hours", "total_trip_miles",
    "trip_count", "longest_single_trip_minutes", "max_concurrent_trips",
    "implausible_records_excluded", "capacity_classification", "day_night_flag",
]


def trusted_vehicle_trips(silver: DataFrame) -> DataFrame:
    """Trips that count toward activity: a known vehicle and a plausible duration."""
    return silver.where(F.col("taxi_id").isNotNull() & ~F.col("duration_plausibility_flag"))


def vehicle_segments(silver: DataFrame) -> DataFrame:
    """Each vehicle's disjoint activity segments over trusted trip intervals
    ``[trip_start_datetime, trip_end_datetime_exact)``, not split at midnight."""
    covers = trusted_vehicle_trips(silver).select("taxi_id", "trip_start_datetime", "trip_end_datetime_exact")
    return intervals.active_segments(covers, "taxi_id", "trip_start_datetime", "trip_end_datetime_exact")


def vehicle_activity_day(silver: DataFrame, capacity_seconds: int = 43200,
                         day_window: tuple[int, int] = (5, 17)) -> DataFrame:
    """One row per vehicle and local date with covered time or a trip start.

    Covered time comes from the sweep; trusted-trip totals, exclusions and
    label candidates come from one aggregate by start date.  The two are
    combined with one union and one aggregation rather than a key spine and
    several joins, and silver is read by two branches only.
    """
    pieces = intervals.split_at_midnight(vehicle_segments(silver))
    activity = intervals.day_activity(pieces, "taxi_id", day_window).select(
        "taxi_id", F.col("piece_date").alias("activity_date"),
        "covered_seconds", "window_seconds", "peak_concurrency",
        timecols.seconds_between("first_active", "last_active").alias("elapsed_seconds"))

    # Trips, exclusions and the label candidates of each vehicle-day in one
    # aggregate over the vehicle's silver rows.
    flagged = F.col("duration_plausibility_flag")
    trips = silver.where(F.col("taxi_id").isNotNull()).groupBy(
        "taxi_id", F.col("trip_date").alias("activity_date")).agg(
        F.count_if(~flagged).alias("trip_count"),
        F.sum(F.when(~flagged, F.col("trip_miles"))).alias("trip_miles"),
        F.max(F.when(~flagged, F.col("trip_seconds"))).alias("longest_seconds"),
        F.count_if(flagged).alias("excluded"),
        F.min(F.struct("company", "taxi_label")).alias("label"),
    )

    combined = (
        activity.unionByName(trips, allowMissingColumns=True)
        .groupBy("taxi_id", "activity_date").agg(
            F.coalesce(F.max("covered_seconds"), F.lit(0)).alias("covered"),
            F.coalesce(F.max("window_seconds"), F.lit(0)).alias("window_covered"),
            F.coalesce(F.max("peak_concurrency"), F.lit(0)).alias("peak"),
            F.coalesce(F.max("elapsed_seconds"), F.lit(0)).alias("elapsed"),
            F.coalesce(F.max("trip_count"), F.lit(0)).alias("trip_count"),
            F.coalesce(F.max("trip_miles"), F.lit(0.0)).alias("trip_miles"),
            F.coalesce(F.max("longest_seconds"), F.lit(0)).alias("longest"),
            F.coalesce(F.max("excluded"), F.lit(0)).alias("excluded"),
            F.min("label").alias("label"),
        )
    )
    # The vehicle's smallest (company, label) pair over all its days: a
    # window over one row per vehicle-day, never over trips.  Every vehicle
    # has a trip-start day, so every vehicle gets its label.
    vehicle_label = F.min("label").over(Window.partitionBy("taxi_id"))
    days = combined.withColumn("label", vehicle_label).select(
        "*", F.col("label.company").alias("company"), F.col("label.taxi_label").alias("taxi_label"))

    covered = F.col("covered")
    return days.select(
        "taxi_id", "taxi_label", "company", "activity_date",
        F.round(covered / 60.0, 2).alias("active_minutes"),
        F.round(covered / 3600.0, 4).alias("active_hours"),
        F.col("trip_count").cast("bigint").alias("trip_count"),
        F.round("trip_miles", 2).alias("trip_miles"),
        F.round(F.col("longest") / 60.0, 2).alias("longest_single_trip_minutes"),
        F.col("peak").cast("bigint").alias("max_concurrent_trips"),
        F.col("excluded").cast("bigint").alias("implausible_records_excluded"),
        F.round(F.col("elapsed") / 60.0, 2).alias("elapsed_first_to_last_minutes"),
        F.when(covered > capacity_seconds, F.lit(EXCEEDS_CAPACITY))
        .otherwise(F.lit(WITHIN_CAPACITY)).alias("capacity_classification"),
        F.when(covered == 0, F.lit(None).cast("string"))
        .when(F.col("window_covered") * 2 >= covered, F.lit("Day"))
        .otherwise(F.lit("Night")).alias("day_night_flag"),
    )


def utilization_report(days: DataFrame) -> DataFrame:
    """Per vehicle-day rows shaped for dashboard roll-ups: a 0/1 exceeding
    count that sums to days, and the day's hours repeated under the names the
    roll-up aggregates (sum, max, mean)."""
    hours = F.col("active_hours")
    return days.select(
        "activity_date", "taxi_id", "taxi_label", "company",
        F.when(F.col("capacity_classification") == EXCEEDS_CAPACITY, 1).otherwise(0)
        .cast("bigint").alias("days_exceeding_single_driver_capacity"),
        hours.alias("total_active_hours"), hours.alias("max_daily_active_hours"),
        hours.alias("avg_daily_active_hours"),
        F.col("trip_miles").alias("total_trip_miles"),
        "trip_count", "longest_single_trip_minutes", "max_concurrent_trips",
        "implausible_records_excluded", "capacity_classification", "day_night_flag",
    )


def top_extended_vehicles(report: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` vehicles with the most days above capacity, with the peak and
    mean active hours of those days."""
    per_vehicle = (
        report.where(F.col("days_exceeding_single_driver_capacity") == 1)
        .groupBy("taxi_id").agg(
            F.count(F.lit(1)).alias("days_exceeding"),
            F.max("total_active_hours").alias("max_daily_active_hours"),
            F.avg("total_active_hours").alias("avg_daily_active_hours"),
            F.min(F.struct("taxi_label", "company")).alias("_l"),
        )
    )
    order = [F.col("days_exceeding").desc(), F.col("max_daily_active_hours").desc(),
             F.col("avg_daily_active_hours").desc(), F.col("taxi_id").asc()]
    top = per_vehicle.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "taxi_id", F.col("_l.taxi_label").alias("taxi_label"), F.col("_l.company").alias("company"),
        "days_exceeding", "max_daily_active_hours", "avg_daily_active_hours",
    )


def utilization_rollup(report: DataFrame, start_date=_dt.date(2013, 1, 1),
                       end_date=_dt.date(2023, 12, 31)) -> DataFrame:
    """Per vehicle over an inclusive date range, as the dashboard rolls it up."""
    in_range = report.where(F.col("activity_date").between(F.lit(start_date), F.lit(end_date)))
    return in_range.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("vehicle_days"),
        F.sum("days_exceeding_single_driver_capacity").cast("bigint").alias("days_exceeding"),
        F.sum("total_active_hours").alias("total_active_hours"),
        F.max("max_daily_active_hours").alias("max_daily_active_hours"),
        F.avg("avg_daily_active_hours").alias("avg_daily_active_hours"),
        F.sum("total_trip_miles").alias("total_trip_miles"),
        F.sum("trip_count").cast("bigint").alias("trip_count"),
    )


def operating_blocks(silver: DataFrame, gap_hours: float = 8.0) -> DataFrame:
    """Split each vehicle's trips into blocks separated by rests of at least
    ``gap_hours`` and classify each block's length.

    A trip opens a block when it starts at least ``gap_hours`` after the latest
    end of every earlier-starting trip of the vehicle.  Trips that start within
    half of ``gap_hours`` of each other can never be parted, so they are first
    combined per vehicle and such slot (earliest start, latest end, number),
    which Spark does before it shuffles.  Only slots, at most a few a day
    however many trips a vehicle has, are then put in order per vehicle.

    The half leaves room for trips that end an hour "before" they start when
    clocks go back; ``gap_hours`` must therefore be 2 or more.
    """
    if gap_hours < 2:
        raise ValueError(f"gap_hours must be 2 or more, not {gap_hours}")
    slot = F.floor(timecols.wall_micros("trip_start_datetime") / F.lit(gap_hours * 1.8e9))
    slots = silver.where(F.col("taxi_id").isNotNull()).groupBy("taxi_id", slot.alias("slot")).agg(
        F.min("trip_start_datetime").alias("s"), F.max("trip_end_datetime").alias("e"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("taxi_id").orderBy("s")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    gap = F.make_dt_interval(secs=F.lit(gap_hours * 3600.0))
    opens = F.max("e").over(earlier).isNull() | (F.col("s") >= F.max("e").over(earlier) + gap)
    opened = slots.withColumn("opener", F.when(opens, F.col("s"))).withColumn("block_start", F.max("opener").over(in_order))
    blocks = opened.groupBy("taxi_id", "block_start").agg(
        F.max("e").alias("block_end"), F.sum("n").cast("bigint").alias("trip_count"))
    hours = timecols.seconds_between("block_start", "block_end") / 3600.0
    return blocks.select(
        "taxi_id", "block_start", "block_end", hours.alias("block_hours"), "trip_count",
    ).withColumn(
        "block_class",
        F.when(F.col("block_hours") < 12, "under_12h")
        .when(F.col("block_hours") <= 24, "12h_to_24h").otherwise("over_24h"),
    )


def top_long_block_vehicles(blocks: DataFrame, min_hours: float = 12.0, k: int = 100) -> DataFrame:
    """The ``k`` vehicles with the most operating blocks (runs of trips with
    no rest of ``gap_hours``) longer than ``min_hours``, with the longest
    block and the mean length of those blocks.  Ties go to more hours, then
    to the vehicle id."""
    long = blocks.where(F.col("block_hours") > min_hours)
    per_vehicle = long.groupBy("taxi_id").agg(
        F.count(F.lit(1)).alias("long_blocks"),
        F.max("block_hours").alias("longest_block_hours"),
        F.avg("block_hours").alias("avg_long_block_hours"),
        F.sum("trip_count").cast("bigint").alias("trips_in_long_blocks"),
    )
    order = [F.col("long_blocks").desc(), F.col("longest_block_hours").desc(), F.col("taxi_id").asc()]
    top = per_vehicle.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "taxi_id", "long_blocks", "longest_block_hours", "avg_long_block_hours",
                      "trips_in_long_blocks")


def company_utilization(report: DataFrame) -> DataFrame:
    """Per company and month: active vehicles, vehicle-days, mean active
    hours per vehicle-day, days above single-driver capacity and their share."""
    month = F.date_trunc("month", "activity_date").cast("date")
    agg = report.groupBy("company", month.alias("month")).agg(
        F.count_distinct("taxi_id").alias("vehicles"),
        F.count(F.lit(1)).alias("vehicle_days"),
        F.avg("total_active_hours").alias("avg_active_hours"),
        F.sum("days_exceeding_single_driver_capacity").cast("bigint").alias("days_exceeding"),
    )
    return agg.withColumn("pct_days_exceeding", F.col("days_exceeding") * 100.0 / F.col("vehicle_days"))
