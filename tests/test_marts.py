"""Daily and map marts on a few made-up trips, with the expected rows written out."""

import datetime as dt

from pyspark.sql import functions as F

from fleetgauge.operators import cleaning, dimensions, marts
from tests.builders import raw_frame, raw_trip

MAY_1, MAY_2 = dt.date(2023, 5, 1), dt.date(2023, 5, 2)


def dimension_tables(spark):
    """Weather for the first day only, and two holidays on it."""
    weather = dimensions.clean_weather(spark.createDataFrame(
        [("2023-05-01", 9.0, 1.0, 5.0, 2.5, 0.0, 10.0), ("no date", None, None, None, None, None, None)],
        "weather_date string, temperature_max double, temperature_min double, temperature_mean double, "
        "precipitation_mm double, snowfall_cm double, wind_speed_kmh double"))
    holidays = dimensions.clean_holidays(spark.createDataFrame(
        [("2023-05-01", "Spring Day", "US"), ("2023-05-01", "Labour Day", "US"), ("2023-05-01", "Labour Day", "US")],
        "holiday_date string, holiday_name string, country string"))
    return weather, holidays


def test_daily_demand(spark):
    silver = cleaning.clean_trips(raw_frame(spark, [
        raw_trip("a"), raw_trip("b", fare=20.0, miles=4.0), raw_trip("b", fare=99.0, start="2023-05-01 11:00"),
        raw_trip("c", start="2023-05-02 09:00"), raw_trip("no fare", fare=None)]))
    weather, holidays = dimension_tables(spark)
    assert holidays.count() == 2
    rows = {r.trip_date: r for r in marts.daily_demand(cleaning.trusted_trip_fact(silver), weather, holidays).collect()}
    assert set(rows) == {MAY_1, MAY_2}
    first, second = rows[MAY_1], rows[MAY_2]
    assert (first.total_trips, first.revenue, first.avg_fare) == (2, 32.0, 15.0)
    assert (first.weather_type, first.is_raining, first.is_snowing) == ("Rain", True, False)
    assert (first.is_holiday, first.holiday_name) == (True, "Labour Day / Spring Day")
    assert (second.total_trips, second.weather_type, second.temperature_max) == (1, None, None)
    assert (second.is_holiday, second.holiday_name) == (False, None)


def test_pickup_map(spark):
    point = "POINT (-87.5 41.25)"
    silver = cleaning.clean_trips(raw_frame(spark, [
        raw_trip("a", pickup_location=point, pickup_community_area=8), raw_trip("b", fare=None, pickup_location=point,
                                                                               pickup_community_area=8),
        raw_trip("c", pickup_location="POINT (x 1)"), raw_trip("d")]))
    areas = spark.createDataFrame([(8, "Near North Side")], "community_area_id bigint, community_area_name string")
    rows = {r.pickup_location: r for r in marts.pickup_geospatial(silver, *dimension_tables(spark), areas).collect()}
    assert set(rows) == {point, "POINT (x 1)"}
    assert (rows[point].longitude, rows[point].latitude, rows[point].total_trips) == (-87.5, 41.25, 2)
    assert rows[point].pickup_community_area_name == "Near North Side" and rows[point].is_holiday
    odd = rows["POINT (x 1)"]
    assert (odd.longitude, odd.latitude, odd.pickup_community_area_name) == (None, None, None)


def test_marts_without_labels_plan_no_label_join(spark):
    raw = raw_frame(spark, [raw_trip("a")])
    silver = cleaning.clean_trips(raw, labels=False)
    joins = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    # Deduplication joins the bitmap of repeated keys; labels would add joins to that.
    assert "taxi_label" not in silver.columns and joins(silver) == joins(cleaning.kept_trips(raw)) < joins(cleaning.clean_trips(raw))
    assert marts.daily_kpis(cleaning.trusted_trip_fact(silver)).select(F.col("total_trips")).first()[0] == 1
