"""Community areas: where vehicles pile up, and how long trips between areas take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def fleet_balance(silver: DataFrame, areas: DataFrame) -> DataFrame:
    """Departures and arrivals per area, year, day of week and hour.

    A trip leaves its pickup area at its start and reaches its drop-off area at its
    exact end, each side counted in its own hour.  A side without an area is left out.
    Trips of implausible duration are left out altogether.
    """
    def side(area: str, at: str, leaves: bool) -> Column:
        return F.struct(F.col(area).alias("community_area"), F.col(at).alias("at"), F.lit(leaves).alias("leaves"))

    sides = silver.where(~F.col("duration_plausibility_flag")).select(F.inline(F.array(
        side("pickup_community_area", "trip_start_datetime", True), side("dropoff_community_area", "trip_end_datetime_exact", False))))
    departures, arrivals = F.count_if("leaves"), F.count_if(~F.col("leaves"))
    hours = sides.where(F.col("community_area").isNotNull()).groupBy(
        "community_area", F.year("at").cast("bigint").alias("year"), F.dayofweek("at").cast("bigint").alias("day_of_week"),
        F.hour("at").cast("bigint").alias("hour")).agg(departures.alias("departures"), arrivals.alias("arrivals"))
    names = areas.select(F.col("community_area_id").alias("community_area"), F.col("community_area_name").alias("area_name"))
    return hours.join(names, "community_area", "left").select(
        "community_area", "area_name", "year", "day_of_week", "hour", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_arrivals"))


def travel_times(silver: DataFrame) -> DataFrame:
    """Typical duration, distance and fare of trusted trips between two areas by hour.

    A percentile is the smallest value that at least that percentage of the
    values do not exceed, so it is always a value that occurred.  Equal values are
    counted before the shuffle, and the counts are summed in order of value: a
    pair of areas with a third of all trips sends only its distinct seconds,
    miles and fares, and no task holds its trips.
    """
    route = ["pickup_community_area", "dropoff_community_area", "hour"]
    trips = silver.where(
        ~F.col("fare_anomaly_flag") & ~F.col("duration_plausibility_flag") & (F.col("trip_seconds") > 0)
        & F.col("pickup_community_area").isNotNull() & F.col("dropoff_community_area").isNotNull())
    measures = {"seconds": F.col("trip_seconds").cast("double"), "miles": F.when(F.col("trip_miles") > 0, F.col("trip_miles")),
                "fare": F.col("fare")}
    values = trips.select(*route[:2], F.col("trip_hour").alias("hour"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()]))).where(F.col("value").isNotNull())
    counts = values.groupBy(*route, "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    one = Window.partitionBy(*route, "measure")
    placed = counts.withColumns({"up_to": F.sum("n").over(one.orderBy("value")), "all": F.sum("n").over(one)})

    def percentile(measure: str, percent: int) -> Column:
        reached = (F.col("measure") == measure) & (F.col("up_to") * 100 >= F.col("all") * percent)
        return F.min(F.when(reached, F.col("value")))

    return placed.groupBy(*route).agg(
        F.sum(F.when(F.col("measure") == "seconds", F.col("n"))).alias("trips"),
        percentile("seconds", 50).cast("bigint").alias("median_seconds"),
        percentile("seconds", 90).cast("bigint").alias("p90_seconds"),
        percentile("miles", 50).alias("median_miles"), percentile("fare", 50).alias("median_fare"))
