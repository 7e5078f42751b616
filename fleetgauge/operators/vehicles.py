"""Vehicles over time: company history, driving within any 24 hours, and supply by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetgauge.functions import timecols
from fleetgauge.operators import cleaning, intervals, utilization
from fleetgauge.session import spread

MICROS_AN_HOUR = 3_600_000_000


def vehicle_history(silver: DataFrame) -> DataFrame:
    """Which company each vehicle belonged to, from when to when.

    Names that differ only in case or outer spaces are one company; trips
    without a known company say nothing.  A vehicle's company on a date is that of
    most of its trips then (the smallest name on a tie), and consecutive dates with
    the same company form one period, up to the day before the next one.  Going
    back to an earlier company opens a new period.

    Trips are counted per vehicle, date and company first, so the windows hold
    one row per vehicle-day at most.
    """
    company = F.upper(F.trim("company"))
    known = silver.where(F.col("taxi_id").isNotNull() & F.col("trip_date").isNotNull()).select(
        "taxi_id", "trip_date", company.alias("company")).where(
        ~F.col("company").isin("", cleaning.UNKNOWN.upper()))
    counts = known.groupBy("taxi_id", "trip_date", "company").agg(F.count(F.lit(1)).alias("trips"))
    days = counts.groupBy("taxi_id", "trip_date").agg(
        F.min(F.struct((-F.col("trips")).alias("rank"), "company")).alias("most")).select(
        "taxi_id", "trip_date", F.col("most.company").alias("company"))
    in_order = Window.partitionBy("taxi_id").orderBy("trip_date")
    changes = days.withColumn("before", F.lag("company").over(in_order)).where(
        F.col("before").isNull() | (F.col("before") != F.col("company")))
    valid_to = F.date_sub(F.lead("trip_date").over(in_order), 1)
    return changes.select("taxi_id", "company", F.col("trip_date").alias("valid_from"), valid_to.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def rolling_day_activity(silver: DataFrame, window_hours: int = 24, limit_hours: float = 12.0) -> DataFrame:
    """Each vehicle's busiest ``window_hours`` (24 at most), wherever they start.

    The busiest window can always be moved, without loss, to start where an
    unbroken stretch of covered time starts, so only those starts are measured.
    Covered time is summed in time order; a window's activity is the sum up to its
    end less the sum up to its start.

    Sums run per vehicle and day over the pieces of that day and the next, which
    hold every window that starts on the day.  So no task needs a vehicle's
    whole history, whatever its share of all trips, and each piece is sent twice.
    Both sums of a window grow with the start time, so one sort serves them all.

    Returns ``taxi_id, max_active_hours, window_start`` (the earliest such window) and
    ``days_over_limit``: dates on which a window of more than ``limit_hours`` starts.
    """
    if not 0 < window_hours <= 24:
        raise ValueError(f"window_hours must be above 0 and at most 24, not {window_hours}")
    pieces = intervals.split_at_midnight(utilization.vehicle_segments(silver))
    # A piece that ends at midnight is also sent to the day that begins there: a
    # piece starting at that midnight continues it and opens no stretch.
    days = F.sequence(F.date_sub("piece_date", 1), F.to_date("piece_end"))
    sent = pieces.select("taxi_id", F.explode(days).alias("day"), "piece_date",
                         timecols.wall_micros("piece_start").alias("start"), timecols.wall_micros("piece_end").alias("end"))
    sent = spread(sent, "taxi_id", "day")
    length = int(window_hours * MICROS_AN_HOUR)
    in_order = Window.partitionBy("taxi_id", "day").orderBy("start")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    until_end = in_order.rangeBetween(Window.unboundedPreceding, length - 1)
    # Covered time up to the window's end: all pieces begun before it, less what the last of them still has to run.
    done = F.sum(F.col("end") - F.col("start")).over(until_end) - F.greatest(
        F.max("end").over(until_end) - F.col("start") - F.lit(length), F.lit(0))
    windows = sent.select(
        "taxi_id", "day", "piece_date", "start", F.max("end").over(before).alias("last_end"),
        (done - F.coalesce(F.sum(F.col("end") - F.col("start")).over(before), F.lit(0))).alias("active")).where(
        (F.col("piece_date") == F.col("day")) & F.coalesce(F.col("last_end") < F.col("start"), F.lit(True)))
    limit = F.lit(limit_hours * MICROS_AN_HOUR)
    busiest = windows.groupBy("taxi_id", "day").agg(
        F.min(F.struct((-F.col("active")).alias("less"), "start")).alias("best"))
    return busiest.groupBy("taxi_id").agg(
        F.min("best").alias("best"), F.count_if(-F.col("best.less") > limit).alias("days_over_limit")).select(
        "taxi_id", (-F.col("best.less") / F.lit(MICROS_AN_HOUR)).alias("max_active_hours"),
        timecols.wall_clock_at(F.col("best.start")).alias("window_start"), "days_over_limit")


def fleet_supply_by_hour(silver: DataFrame) -> DataFrame:
    """How many vehicles were carrying passengers in every clock hour.

    One sweep over all vehicles, cut at full hours: a vehicle still out when an hour
    begins is counted in at its first instant, so each hour is summed on its own and no
    running total crosses tasks.  Instants are combined before the shuffle, which
    leaves at most 3,601 per hour (at a resolution of seconds) however large the fleet.

    Hours without covered time or a trusted trip start have no row.
    """
    def hour_of(micros):
        return F.floor(micros / F.lit(MICROS_AN_HOUR))

    segments = utilization.vehicle_segments(silver).select(
        "taxi_id", timecols.wall_micros("segment_start").alias("from"), timecols.wall_micros("segment_end").alias("to"))
    cut = segments.withColumn("hour_no", F.explode(F.sequence(hour_of(F.col("from")), hour_of(F.col("to") - 1))))
    begins = F.col("hour_no") * MICROS_AN_HOUR
    pieces = cut.select("taxi_id", "hour_no", F.greatest(F.col("from"), begins).alias("start"),
                        F.least(F.col("to"), begins + MICROS_AN_HOUR).alias("end"))

    busy = pieces.groupBy("hour_no", "taxi_id").agg(F.sum(F.col("end") - F.col("start")).alias("covered")).groupBy(
        "hour_no").agg(F.count(F.lit(1)).alias("active_vehicles"), F.sum("covered").alias("covered"))
    points = pieces.select("hour_no", F.inline(F.array(
        F.struct(F.col("start").alias("instant"), F.lit(1).alias("delta")),
        F.struct(F.col("end").alias("instant"), F.lit(-1).alias("delta")))))
    running = F.sum("delta").over(Window.partitionBy("hour_no").orderBy("instant"))
    peaks = points.groupBy("hour_no", "instant").agg(F.sum("delta").alias("delta")).select(
        "hour_no", running.alias("vehicles")).groupBy("hour_no").agg(F.max("vehicles").alias("peak_vehicles"))
    started = utilization.trusted_vehicle_trips(silver).groupBy(
        hour_of(timecols.wall_micros("trip_start_datetime")).alias("hour_no")).agg(F.count(F.lit(1)).alias("trips_started"))

    hours = busy.unionByName(peaks, allowMissingColumns=True).unionByName(started, allowMissingColumns=True)
    counts = ["active_vehicles", "peak_vehicles", "trips_started"]
    return hours.groupBy("hour_no").agg(
        (F.coalesce(F.max("covered"), F.lit(0)) / F.lit(MICROS_AN_HOUR)).alias("busy_vehicle_hours"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    ).select(F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour_no") / 24).cast("int")).alias("activity_date"),
             F.pmod("hour_no", F.lit(24)).cast("bigint").alias("hour"),
             "active_vehicles", "busy_vehicle_hours", "peak_vehicles", "trips_started")
