import datetime as dt
import json

import pytest

from fleetgauge.sources import landing, tables


def test_holiday_array_after_any_json_white_space(spark):
    # Made-up response bodies.
    bodies = ['\n\t [{"date": "2020-01-01", "localName": "New Year", "countryCode": "US"}]', '{"date": "2020-01-02"}', "", None]
    rows = landing.land_holidays(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    assert [r["holiday_name"] for r in rows] == ["New Year"]


def test_every_holiday_element_and_nothing_behind_the_array(spark):
    # Made-up response bodies.
    day = '{"date": "2020-01-01", "localName": "Fête \\"1\\" ", "countryCode": "US"}'
    bodies = [f"[{day}] trailing", f"[{day}][{day}]", f"[{day}, 5, null, {day}]", "[]", "[", f"[{day}"]
    rows = landing.land_holidays(spark.createDataFrame([(b,) for b in bodies], "body string")).collect()
    whole, empty = ("2020-01-01", 'Fête "1" ', "US"), (None, None, None)
    assert [tuple(r) for r in rows] == [whole, empty, empty, whole]


def weather_body(days, warmest, **changes):
    names = [name for name, _ in landing.WEATHER_ARRAYS[1:]]
    return json.dumps({"daily": {"time": days} | {name: [warmest] * len(days) for name in names} | changes})


def test_weather_of_accepted_responses(spark):
    # Made-up responses: the second is fetched later, the others are rejected.
    good = weather_body(["2020-01-01", "2020-01-02"], 1.0)
    bodies = [good, weather_body(["2020-01-02"], 2.0) + "\n", weather_body(["2020-01-03"], 3.0) + " more",
              weather_body(["2020-01-04"], 4.0, snowfall_sum=[]), "not json", "", None]
    rows = [(i, dt.datetime(2020, 2, 1 + i), body) for i, body in enumerate(bodies)]
    landed = landing.land_weather(spark.createDataFrame(rows, "payload_id bigint, fetched_at timestamp, body string"))
    assert {r.weather_date: r.temperature_max for r in landed.collect()} == {"2020-01-01": 1.0, "2020-01-02": 2.0}


def test_missing_column_is_named(spark, small_dir, tmp_folder):
    raw = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    raw.drop("trip_end_timestamp").write.parquet(f"{tmp_folder}/taxi_trips.parquet")
    with pytest.raises(ValueError, match="trip_end_timestamp"):
        tables.raw_trips(spark, tmp_folder)
