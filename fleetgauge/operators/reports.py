"""Dashboard report queries over the daily and per-vehicle marts."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window, functions as F

from fleetgauge.functions import timecols
from fleetgauge.operators import cleaning


def top_tip_earners(tips_daily: DataFrame, months: int = 3, k: int = 100) -> DataFrame:
    """The ``k`` vehicles with the highest tips over the last ``months``
    calendar months before the latest trip date (exclusive lower bound)."""
    latest = tips_daily.select(F.max("trip_date")).scalar()
    windowed = tips_daily.where(
        (F.col("trip_date") > F.add_months(latest, -months)) & (F.col("trip_date") <= latest))
    per_vehicle = windowed.groupBy("taxi_id").agg(
        F.sum("total_tips").alias("total_tips"),
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("trip_count").cast("bigint").alias("trip_count"),
    )
    order = [F.col("total_tips").desc_nulls_last(), F.col("taxi_id").asc()]
    top = per_vehicle.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "taxi_id", "total_tips", "total_revenue", "trip_count")


def holiday_impact(daily: DataFrame) -> DataFrame:
    """Mean daily trips and revenue per year and day type (holiday outranks
    weekend), with percent change against the same year's weekdays."""
    typed = daily.withColumns({
        "year": F.year("trip_date").cast("bigint"),
        "day_type": F.when(F.col("is_holiday"), "holiday")
        .when(timecols.is_weekend("trip_date"), "weekend").otherwise("weekday"),
    })
    per_type = typed.groupBy("year", "day_type").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("total_trips").alias("avg_daily_trips"),
        F.avg("revenue").alias("avg_daily_revenue"),
    )
    by_year = Window.partitionBy("year")
    base_trips = F.max(F.when(F.col("day_type") == "weekday", F.col("avg_daily_trips"))).over(by_year)
    base_rev = F.max(F.when(F.col("day_type") == "weekday", F.col("avg_daily_revenue"))).over(by_year)

    def pct(value, base):
        return F.when(base != 0, (value - base) * 100.0 / base)

    return per_type.select(
        "year", "day_type", "days", "avg_daily_trips", "avg_daily_revenue",
        pct(F.col("avg_daily_trips"), base_trips).alias("pct_change_trips"),
        pct(F.col("avg_daily_revenue"), base_rev).alias("pct_change_revenue"),
    )


def weather_impact(daily: DataFrame) -> DataFrame:
    """Daily demand per weather type (days without weather form their own group)."""
    return daily.groupBy("weather_type").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("total_trips").alias("avg_daily_trips"),
        F.avg("revenue").alias("avg_daily_revenue"),
        F.avg("avg_trip_miles").alias("avg_trip_miles"),
        F.avg("temperature_mean").alias("avg_temperature_mean"),
    )


def seasonal_spike(daily: DataFrame, month: int = 10, first_day: int = 10, last_day: int = 20) -> DataFrame:
    """Per year, demand on days ``first_day``–``last_day`` of ``month`` against
    the month's other days."""
    in_month = daily.where(F.month("trip_date") == month)
    spike = F.dayofmonth("trip_date").between(first_day, last_day)
    agg = in_month.groupBy(F.year("trip_date").cast("bigint").alias("year")).agg(
        F.count_if(spike).alias("spike_days"),
        F.avg(F.when(spike, F.col("total_trips"))).alias("avg_spike_trips"),
        F.avg(F.when(spike, F.col("revenue"))).alias("avg_spike_revenue"),
        F.count_if(~spike).alias("other_days"),
        F.avg(F.when(~spike, F.col("total_trips"))).alias("avg_other_trips"),
        F.avg(F.when(~spike, F.col("revenue"))).alias("avg_other_revenue"),
    )
    other = F.col("avg_other_trips")
    return agg.withColumn(
        "pct_difference_trips",
        F.when(other != 0, (F.col("avg_spike_trips") - other) * 100.0 / other))


def reconcile_totals(raw: DataFrame, zone: str = timecols.DEFAULT_ZONE) -> DataFrame:
    """Trips and revenue per month from delivery to each report, one row per stage.

    ``delivered`` counts all rows, ``unique`` the kept copy of each key, ``silver`` the valid ones
    of these; ``map``, ``utilization`` and ``fact`` are the silver trips that the pickup map, the
    vehicle-days and the trusted fact count.  A month is that of the row's own start in
    ``zone``.  All stages behind ``delivered`` come from one aggregate over the kept copies.
    """
    month = F.trunc(timecols.local_wall_clock("trip_start_timestamp", zone).cast("date"), "month").alias("month")
    silver = cleaning.reject_reason().isNull()
    plausible = silver & ~F.col("duration_plausibility_flag")
    stages = {
        "delivered": F.lit(False), "unique": F.lit(True), "silver": silver, "map": silver & F.col("pickup_location").isNotNull(),
        "utilization": plausible & F.col("taxi_id").isNotNull(), "fact": plausible & ~F.col("fare_anomaly_flag")}

    def totals(rows: DataFrame, conditions: dict) -> DataFrame:
        return rows.groupBy(month).agg(*chain.from_iterable(
            (F.count_if(c).alias(f"{s}_trips"), F.coalesce(F.sum(F.when(c, F.col("trip_total"))), F.lit(0.0)).alias(f"{s}_revenue"))
            for s, c in conditions.items()))

    delivered = totals(raw, {s: F.lit(s == "delivered") for s in stages})
    kept = totals(cleaning.flag_anomalies(cleaning.dedupe_first(raw)), stages)
    months = delivered.unionByName(kept).groupBy("month").agg(*[F.sum(c).alias(c) for c in delivered.columns[1:]])
    return months.select("month", F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(f"{s}_trips").alias("trips"), F.col(f"{s}_revenue").alias("revenue")) for s in stages])))
