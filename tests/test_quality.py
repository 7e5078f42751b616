import datetime as dt

from pyspark.sql import functions as F

from fleetgauge.operators import cleaning, quality, utilization
from tests.builders import local_instant, raw_frame, raw_trip


def _silver(spark, rows):
    return cleaning.clean_trips(raw_frame(spark, rows))


def test_trip_checks_fire_on_planted_rows(spark):
    good = [raw_trip("G1"), raw_trip("G2", start="2023-05-02 10:00")]
    silver = _silver(spark, good)
    for check in (quality.check_trip_key_unique, quality.check_trip_key_not_null, quality.check_trip_miles,
                  quality.check_trip_seconds, quality.check_trip_total, quality.check_trip_timestamps):
        assert check(silver).count() == 0, check.__name__

    g2 = silver.where("unique_key = 'G2'")
    bad = silver.unionByName(silver.where("unique_key = 'G1'"))                       # repeated key
    bad = bad.unionByName(g2.withColumn("unique_key", F.lit(None).cast("string")))     # NULL key
    bad = bad.unionByName(g2.withColumns({"unique_key": F.lit("M"), "trip_miles": F.lit(-1.0)}))
    bad = bad.unionByName(g2.withColumns({"unique_key": F.lit("S"), "trip_seconds": F.lit(-5).cast("bigint")}))
    bad = bad.unionByName(g2.withColumns({"unique_key": F.lit("T"), "trip_total": F.lit(-0.5)}))
    dups = quality.check_trip_key_unique(bad).collect()
    assert [(r.unique_key, r.duplicate_count) for r in dups] == [("G1", 2)]
    assert quality.check_trip_key_not_null(bad).count() == 1
    assert quality.check_trip_miles(bad).count() == 1
    assert quality.check_trip_seconds(bad).count() == 1
    assert quality.check_trip_total(bad).count() == 1


def test_timestamp_check_span_and_exemption(spark):
    start = local_instant("2023-05-01 00:00")
    rows = [
        # 25 h apart, no duration reason: a violation.
        raw_trip("SPAN", start="2023-05-01 00:00", seconds=600, trip_end_timestamp=start + dt.timedelta(hours=25)),
        # 24 h 45 min apart: only 24 whole hours, passes.
        raw_trip("OK", start="2023-05-01 00:00", seconds=600, trip_end_timestamp=start + dt.timedelta(hours=24, minutes=45)),
        # Flagged long trip is exempt from the span test.
        raw_trip("LONG", start="2023-05-01 00:00", seconds=90000, miles=300.0, trip_end_timestamp=start + dt.timedelta(hours=26)),
    ]
    got = {r.unique_key for r in quality.check_trip_timestamps(_silver(spark, rows)).collect()}
    assert got == {"SPAN"}


def test_vehicle_day_check_reports_both_kinds(spark):
    silver = _silver(spark, [raw_trip("A"), raw_trip("B", taxi="V2")])
    days = utilization.vehicle_activity_day(silver)
    assert quality.check_vehicle_days(days).count() == 0
    broken = days.unionByName(days.where("taxi_id = 'V1'")).unionByName(
        days.where("taxi_id = 'V2'").withColumn("active_minutes", F.lit(2000.0)))
    out = quality.check_vehicle_days(broken)
    # V1 twice from the grain part; the V2 row with 2000 minutes once as an
    # invariant breach and twice more (both V2 rows) from the grain part.
    assert out.where("taxi_id = 'V1'").count() == 2
    assert out.where("taxi_id = 'V2'").count() == 3


def test_weather_and_holiday_checks(spark):
    w = spark.createDataFrame(
        [(dt.date(2023, 1, 1), 1.0, 0.0, 0.5, 0.0, 0.0, 3.0), (dt.date(2023, 1, 1), 1.0, 0.0, None, -1.0, -2.0, 3.0),
         (None, 1.0, 0.0, 0.5, 0.0, 0.0, 3.0)],
        "weather_date date, temperature_max double, temperature_min double, temperature_mean double, "
        "precipitation_mm double, snowfall_cm double, wind_speed_kmh double")
    assert quality.check_weather_date_unique(w).first().duplicate_count == 2
    assert quality.check_weather_date_not_null(w).count() == 1
    assert quality.check_precipitation(w).count() == 1
    assert quality.check_snowfall(w).count() == 1
    assert quality.check_temperature(w).count() == 1
    h = spark.createDataFrame(
        [(dt.date(2023, 1, 1), "New Year", "US", True), (dt.date(2023, 1, 1), "New Year", "CA", True),
         (dt.date(2023, 1, 1), "Other", "US", True), (None, "X", "US", True)],
        "holiday_date date, holiday_name string, country string, is_holiday boolean")
    dup = quality.check_holiday_unique(h).collect()
    assert [(r.holiday_name, r.duplicate_count) for r in dup] == [("New Year", 2)]
    assert quality.check_holiday_date_not_null(h).count() == 1


def test_gate_counts_every_check(spark):
    silver = _silver(spark, [raw_trip("A"), raw_trip("B", taxi="V2")])
    days = utilization.vehicle_activity_day(silver)
    w = spark.createDataFrame([(dt.date(2023, 1, 1), None, 0.0, 0.5, -1.0, 0.0, 3.0, None, None, "Clear")],
                              "weather_date date, temperature_max double, temperature_min double, "
                              "temperature_mean double, precipitation_mm double, snowfall_cm double, "
                              "wind_speed_kmh double, is_raining boolean, is_snowing boolean, weather_type string")
    h = spark.createDataFrame([(dt.date(2023, 1, 1), "A", "US", True)],
                              "holiday_date date, holiday_name string, country string, is_holiday boolean")
    res = {r.check_name: (r.violations, r.passed) for r in quality.quality_results(silver, days, w, h).collect()}
    assert set(res) == set(quality.CHECK_NAMES)
    assert res["check_temperature"] == (1, False) and res["check_precipitation"] == (1, False)
    assert all(res[n] == (0, True) for n in quality.CHECK_NAMES if n not in ("check_temperature", "check_precipitation"))
