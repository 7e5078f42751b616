"""Shifts: when shared vehicles change drivers, and how each vehicle works per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetgauge.functions import timecols
from fleetgauge.operators import intervals, utilization


def shift_changeovers(silver: DataFrame, gap_hours: float = 8.0) -> DataFrame:
    """At which hours vehicles change drivers, per year.

    An operating block of 12 to 24 hours may have been shared by two drivers.  The longest
    pause within it, the earliest of equally long ones, is taken as its changeover; a
    pause runs from the latest end of all earlier trips to the next start.

    Trips with the same vehicle and start are combined before the shuffle.  As starts are
    rounded to a quarter of an hour, a vehicle has at most 96 rows a day in the
    window, however many trips it has.
    """
    starts = silver.where(F.col("taxi_id").isNotNull()).groupBy("taxi_id", F.col("trip_start_datetime").alias("start")).agg(
        F.max("trip_end_datetime").alias("end"))
    in_order = Window.partitionBy("taxi_id").orderBy("start")
    # A block opens at least ``gap_hours`` after every earlier end, so the latest end of
    # all earlier trips is also that of the block's own.
    paused = starts.withColumn("idle_from", F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "pause", timecols.seconds_between("idle_from", "start"))
    opens = F.coalesce(F.col("pause") >= gap_hours * 3600, F.lit(True))
    in_blocks = paused.withColumn("opens", opens).withColumn(
        "block_start", F.max(F.when(F.col("opens"), F.col("start"))).over(in_order))
    longest = F.min(F.when(~F.col("opens") & (F.col("pause") > 0), F.struct((-F.col("pause")).alias("less"), F.col("idle_from").alias("at"))))
    blocks = in_blocks.groupBy("taxi_id", "block_start").agg(F.max("end").alias("block_end"), longest.alias("changeover"))
    shared = timecols.seconds_between("block_start", "block_end").between(12 * 3600, 24 * 3600) & F.col("changeover").isNotNull()
    at = F.col("changeover.at")
    hours = blocks.where(shared).groupBy(F.year(at).cast("bigint").alias("year"), F.hour(at).cast("bigint").alias("hour")).agg(
        F.count(F.lit(1)).alias("changeovers"), F.count_distinct("taxi_id").alias("vehicles"),
        (F.avg(-F.col("changeover.less")) / 3600.0).alias("mean_pause_hours"))
    share = F.col("changeovers") / F.sum("changeovers").over(Window.partitionBy("year"))
    return hours.select("year", "hour", "changeovers", "vehicles", share.alias("share"), "mean_pause_hours")


def vehicle_months(silver: DataFrame, day_window: tuple[int, int] = (5, 17)) -> DataFrame:
    """Days worked, operating blocks and share of night activity per vehicle and month.

    A month counts once the vehicle has a trip start or covered time in it.  A block
    belongs to the month it starts in; time past midnight belongs to the date it falls on.
    """
    def month(day):
        return F.trunc(day, "month").alias("month")

    pieces = intervals.split_at_midnight(utilization.vehicle_segments(silver))
    activity = intervals.day_activity(pieces, "taxi_id", day_window).groupBy("taxi_id", month("piece_date")).agg(
        F.count_if(F.col("covered_seconds") > 0).alias("days_worked"), F.sum("covered_seconds").alias("covered"),
        F.sum("window_seconds").alias("by_day"))
    # Every block starts with a trip, so the blocks name all months with trip starts but
    # those that lie wholly inside a longer block.
    starts = silver.where(F.col("taxi_id").isNotNull()).select("taxi_id", month("trip_date")).distinct()
    blocks = utilization.operating_blocks(silver).groupBy("taxi_id", month(F.to_date("block_start"))).agg(
        F.count(F.lit(1)).alias("blocks"), F.avg("block_hours").alias("mean_block_hours"), F.max("block_hours").alias("longest_block_hours"))
    parts = activity.unionByName(starts, allowMissingColumns=True).unionByName(blocks, allowMissingColumns=True)
    return parts.groupBy("taxi_id", "month").agg(
        F.coalesce(F.max("days_worked"), F.lit(0)).cast("bigint").alias("days_worked"),
        F.coalesce(F.max("blocks"), F.lit(0)).cast("bigint").alias("blocks"),
        F.max("mean_block_hours").alias("mean_block_hours"), F.max("longest_block_hours").alias("longest_block_hours"),
        F.when(F.max("covered") > 0, (F.max("covered") - F.max("by_day")) / F.max("covered")).alias("night_share"))
