"""Marts, reports and profiles over a few made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from fleetgauge.operators import cleaning, marts, profiling, reports, utilization
from fleetgauge.sources import landing
from tests.builders import local_instant, raw_frame, raw_trip, wide_rows_shuffled


def day(text):
    return dt.date.fromisoformat(text)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def fact(spark):
    return cleaning.trusted_trip_fact(cleaning.clean_trips(raw_frame(spark, [
        raw_trip("a", "V1", "2023-05-01 10:00", 600, 2.0, 10.0, "Co A", pickup_community_area=8, payment_type=None),
        raw_trip("b", "V1", "2023-05-01 11:00", 1200, 4.0, 20.0, "Co A"),
        raw_trip("c", "V2", "2023-05-01 12:00", 600, 1.0, 5.0, None),
        raw_trip("d", "V1", "2023-05-06 23:30", 600, None, 7.0, "Co A", trip_miles=None, pickup_community_area=99),
        raw_trip("no fare", "V1", "2023-05-01 13:00", 600, 2.0, None, "Co A"),
        raw_trip("no vehicle", None, "2023-05-01 14:00", 600, 2.0, 3.0, "Co A"),
    ])))


def test_daily_kpis(fact):
    assert rows_of(marts.daily_kpis(fact)) == [
        (day("2023-05-01"), 4, 42.0, 3000, 9.0), (day("2023-05-06"), 1, 8.0, 600, None)]


def test_company_daily(fact):
    assert rows_of(marts.company_daily(fact)) == [
        (day("2023-05-01"), "Co A", 3, 36.0, 33.0, 3.0), (day("2023-05-01"), "Unknown", 1, 6.0, 5.0, 1.0),
        (day("2023-05-06"), "Co A", 1, 8.0, 7.0, 1.0)]


def test_vehicle_tips_daily(fact):
    # The row without a vehicle takes number 1 of its company and is left out here.
    assert rows_of(marts.vehicle_tips_daily(fact)) == [
        (day("2023-05-01"), "V1", "Co A - Taxi 0002", "Co A", 2.0, 32.0, 30.0, 6.0, 2),
        (day("2023-05-01"), "V2", "Unknown - Taxi 0001", "Unknown", 1.0, 6.0, 5.0, 1.0, 1),
        (day("2023-05-06"), "V1", "Co A - Taxi 0002", "Co A", 1.0, 8.0, 7.0, None, 1)]


def test_executive_table(spark, fact):
    weather = spark.createDataFrame([(day("2023-05-01"), 9.0, 1.0, 5.0, 2.0, 0.0, 8.0, True, False, "Rain")],
                                    "weather_date date, temperature_max double, temperature_min double, temperature_mean double, precipitation_mm double, "
                                    "snowfall_cm double, wind_speed_kmh double, is_raining boolean, is_snowing boolean, weather_type string")
    holidays = spark.createDataFrame([(day("2023-05-01"), "May Day", "US", True), (day("2023-05-01"), "Another", "US", True)],
                                     "holiday_date date, holiday_name string, country string, is_holiday boolean")
    areas = spark.createDataFrame([(8, "Near North")], "community_area_id long, community_area_name string")
    table = {r.unique_key: r for r in marts.executive_table(fact, weather, holidays, areas).collect()}
    assert set(table) == {"a", "b", "c", "d", "no vehicle"}
    shown = lambda r: (r.is_weekend, r.day_of_week_number, r.day_of_week, r.payment_type, r.pickup_community_area_name, r.weather_type,
                       r.is_raining, r.temperature_mean, r.is_holiday, r.holiday_name)
    assert shown(table["a"]) == (False, 2, "Monday", "Unknown", "Near North", "Rain", True, 5.0, True, "Another / May Day")
    assert shown(table["d"]) == (True, 7, "Saturday", "Cash", "Unknown", "Clear", False, None, False, "None")
    factors = marts.demand_factors(marts.daily_demand(fact, weather, holidays)).collect()
    assert sorted((r.trip_date.day, r.total_trips, r.is_weekend, r.day_of_week) for r in factors) == [(1, 4, False, 2), (6, 1, True, 7)]


DAILY = [  # date, trips, revenue, holiday, weather, miles, temperature
    ("2022-10-08", 10, 100.0, False, None, 1.0, None), ("2023-10-09", 50, 500.0, True, "Rain", 1.0, 4.0),
    ("2023-10-10", 100, 1000.0, False, "Rain", 3.0, 6.0), ("2023-10-11", 200, 3000.0, False, "Clear", 2.0, None),
    ("2023-10-14", 300, 1000.0, False, "Clear", 2.0, 8.0), ("2023-10-15", 150, 1500.0, True, "Clear", 2.0, 10.0),
    ("2023-10-20", 150, 2000.0, False, "Clear", 2.0, 12.0), ("2023-10-21", 50, 500.0, False, "Clear", 2.0, 10.0)]


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame([(day(d), *rest) for d, *rest in DAILY], "trip_date date, total_trips long, revenue double, is_holiday boolean, "
                                 "weather_type string, avg_trip_miles double, temperature_mean double")


def test_holiday_impact(daily):
    got = {(r.year, r.day_type): tuple(r)[2:] for r in reports.holiday_impact(daily).collect()}
    assert got == {
        (2022, "weekend"): (1, 10.0, 100.0, None, None), (2023, "weekday"): (3, 150.0, 2000.0, 0.0, 0.0),
        (2023, "weekend"): (2, 175.0, 750.0, pytest.approx(100 / 6), -62.5), (2023, "holiday"): (2, 100.0, 1000.0, pytest.approx(-100 / 3), -50.0)}


def test_weather_impact(daily):
    assert {r.weather_type: tuple(r)[1:] for r in reports.weather_impact(daily).collect()} == {
        None: (1, 10.0, 100.0, 1.0, None), "Rain": (2, 75.0, 750.0, 2.0, 5.0), "Clear": (5, 170.0, 1600.0, 2.0, 10.0)}


def test_seasonal_spike(daily):
    assert rows_of(reports.seasonal_spike(daily)) == [
        (2022, 0, None, None, 1, 10.0, 100.0, None), (2023, 5, 180.0, 1700.0, 2, 50.0, 500.0, 260.0)]


def test_top_tip_earners_of_three_months(spark):
    rows = [("A", "2023-02-28", 1000.0), ("A", "2023-03-01", 5.0), ("B", "2023-05-31", 2.0), ("B", "2023-05-30", 3.0), ("C", "2023-04-01", 7.0),
            ("D", "2023-04-01", None)]
    tips = spark.createDataFrame([(v, day(d), t, 9.0, 2) for v, d, t in rows],
                                 "taxi_id string, trip_date date, total_tips double, total_revenue double, trip_count long")
    assert [tuple(r) for r in reports.top_tip_earners(tips).orderBy("rank").collect()] == [
        (1, "C", 7.0, 9.0, 2), (2, "A", 5.0, 9.0, 2), (3, "B", 5.0, 18.0, 4), (4, "D", None, 9.0, 2)]
    assert reports.top_tip_earners(tips, k=2).count() == 2


def test_company_utilization(spark):
    rows = [("Acme", "V1", "2023-05-01", 13.0, 1), ("Acme", "V1", "2023-05-31", 3.0, 0), ("Acme", "V2", "2023-05-02", 8.0, 0),
            ("Acme", "V1", "2023-06-01", 2.0, 0), ("Beta", "V1", "2023-05-01", 0.0, 0)]
    report = spark.createDataFrame([(c, v, day(d), h, n) for c, v, d, h, n in rows], "company string, taxi_id string, activity_date date, "
                                   "total_active_hours double, days_exceeding_single_driver_capacity long")
    assert rows_of(utilization.company_utilization(report)) == [
        ("Acme", day("2023-05-01"), 2, 3, 8.0, 1, pytest.approx(100 / 3)), ("Acme", day("2023-06-01"), 1, 1, 2.0, 0, 0.0),
        ("Beta", day("2023-05-01"), 1, 1, 0.0, 0, 0.0)]


@pytest.fixture(scope="module")
def raw(spark):
    def trip(key, start, seconds, miles, fare, total, **extra):
        return raw_trip(key, start=f"2023-05-01 {start}", seconds=seconds, trip_miles=miles, fare=fare, trip_total=total, **extra)
    return raw_frame(spark, [
        trip("k1", "10:00", 600, 2.0, 10.0, 11.0), trip("k2", "09:00", 0, 0.0, 0.0, 0.0, tips=None),
        trip("k3", "12:00", 14401, 150.0, 5000.0, 5001.0), trip("k1", "11:00", None, None, None, None, company=None),
        trip(None, "10:30", 60, 0.5, 1500.0, -1.0), trip(None, "10:30", 43260, 1.0, 20.0, 20.0)])


def measures(df, *names):
    return tuple(df.first()[n] for n in names)


def test_raw_profiles(raw):
    overview = profiling.profile_overview(raw).first()
    assert tuple(overview)[:2] == (6, 3)
    first, last = (local_instant(f"2023-05-01 {h}").replace(tzinfo=None) for h in ("09:00", "12:00"))
    assert (overview.first_trip, overview.last_trip) == (first, last)
    assert tuple(profiling.profile_nulls(raw).first()) == (2, 0, 0, 1, 1, 1, 1, 1, 1, 0, 1)
    assert measures(profiling.profile_statistics(raw), "min_trip_seconds", "max_trip_miles", "avg_fare", "min_trip_total", "avg_tips") == (
        0, 150.0, 1306.0, -1.0, 1.0)
    assert tuple(profiling.profile_outliers(raw).first()) == (1, 1, 1, 1, 1, 2, 1, 2)
    assert measures(profiling.profile_validity(raw), "total_rows", "null_fare", "max_fare", "negative_trip_total", "negative_fare",
                    "zero_mile_trips", "zero_second_trips") == (6, 1, 5000.0, 1, 0, 1, 1)
    assert tuple(profiling.profile_rule_hits(raw).first()) == (1, 0, 1, 1, 2, pytest.approx(100 / 3))
    assert measures(profiling.profile_thresholds(raw, [20, 1500], [5001, 5002]), "fare_ge_20", "fare_ge_1500", "total_ge_5001", "total_ge_5002") == (3, 2, 1, 0)
    tail = profiling.profile_revenue_tail(raw, [1500, 9000])
    assert tuple(tail.first()) == (6530.0, 6500.0, 0.0, pytest.approx(650000 / 6530), 0.0)
    assert tuple(profiling.profile_long_trips(raw).first()) == (1, 100.0, 1.0)


def test_unit_rates_and_repeated_rows(raw):
    rates = [tuple(r)[-2:] for r in profiling.trip_unit_rates(raw).collect()]
    assert sorted(rates, key=repr) == sorted([(5.0, 1.0), (None, None), (5000 / 150, 5000 / (14401 / 60)), (None, None), (3000.0, 1500.0), (20.0, 20 / 721)], key=repr)
    assert [(r.unique_key, r.fare) for r in profiling.duplicate_trip_rows(raw).orderBy("fare").collect()] == [("k1", None), ("k1", 10.0)]


def test_only_rows_with_copies_are_shuffled_for_review(spark):
    rows = [raw_trip(f"u{i}") for i in range(300)] + [raw_trip("twice"), raw_trip("twice", fare=2.0), raw_trip(None), raw_trip(None)]
    found = profiling.duplicate_trip_rows(raw_frame(spark, rows))
    assert wide_rows_shuffled(found) <= 4   # both rows, for the join and for the order
    assert [(r.unique_key, r.fare) for r in found.orderBy("fare").collect()] == [("twice", 2.0), ("twice", 10.0)]


def test_landing_keeps_rows_and_drops_undeclared_columns(spark, raw):
    landed = landing.land_trips(raw.withColumn("undeclared", raw.fare))
    assert landed.columns == raw.columns and landed.exceptAll(raw).isEmpty() and landed.count() == 6
    areas = spark.createDataFrame([("x", 2, "Loop"), ("y", None, None)], "extra string, community_area_id long, community_area_name string")
    assert rows_of(landing.area_dimension(areas)) == [(2, "Loop"), (None, None)]
