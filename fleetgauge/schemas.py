"""Declared schemas of every input and published table.

Inputs are always read under these schemas, never inferred: extra columns are
ignored, and a missing or retyped column is an error.
"""

from pyspark.sql import types as T

S, L, D, B, I = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.IntegerType()
TS, NTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 23 columns of a raw trip record, in delivery order.
RAW_TRIP_FIELDS = [
    ("unique_key", S), ("taxi_id", S),
    ("trip_start_timestamp", TS), ("trip_end_timestamp", TS),
    ("trip_seconds", L), ("trip_miles", D),
    ("fare", D), ("tips", D), ("tolls", D), ("extras", D), ("trip_total", D),
    ("payment_type", S), ("company", S),
    ("pickup_census_tract", L), ("dropoff_census_tract", L),
    ("pickup_community_area", L), ("dropoff_community_area", L),
    ("pickup_latitude", D), ("pickup_longitude", D), ("pickup_location", S),
    ("dropoff_latitude", D), ("dropoff_longitude", D), ("dropoff_location", S),
]
RAW_TRIPS = _schema(*RAW_TRIP_FIELDS)
RAW_TRIP_COLUMNS = [n for n, _ in RAW_TRIP_FIELDS]

WEATHER_PAYLOADS = _schema(
    ("payload_id", L), ("fetched_at", TS), ("start_date", S), ("end_date", S), ("body", S))
# Later responses of the same archive, for dates that it has since corrected.
WEATHER_REFETCH_PAYLOADS = WEATHER_PAYLOADS
HOLIDAY_PAYLOADS = _schema(
    ("payload_id", L), ("fetched_at", TS), ("year", L), ("country_code", S), ("body", S))
COMMUNITY_AREAS = _schema(("community_area_id", L), ("community_area_name", S))
SEARCH_RESULT_PAGES = _schema(
    ("result_page_id", L), ("run_id", L), ("query_seq", L), ("search_query", S),
    ("fetched_at", TS), ("html", S))
FETCHED_PAGES = _schema(
    ("page_id", L), ("run_id", L), ("url", S), ("final_url", S), ("http_status", I),
    ("cached", B), ("fetched_at", TS), ("html", S))

INPUTS = {
    "taxi_trips": RAW_TRIPS,
    "weather_payloads": WEATHER_PAYLOADS,
    "weather_refetch_payloads": WEATHER_REFETCH_PAYLOADS,
    "holiday_payloads": HOLIDAY_PAYLOADS,
    "community_areas": COMMUNITY_AREAS,
    "search_result_pages": SEARCH_RESULT_PAGES,
    "fetched_pages": FETCHED_PAGES,
}

# JSON payload bodies.  Only the keys the jobs use are declared; the rest of
# each response (units, metadata, extra holiday fields) is ignored on parse.
WEATHER_BODY = T.StructType([
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(S)),
        T.StructField("temperature_2m_max", T.ArrayType(D)),
        T.StructField("temperature_2m_min", T.ArrayType(D)),
        T.StructField("temperature_2m_mean", T.ArrayType(D)),
        T.StructField("precipitation_sum", T.ArrayType(D)),
        T.StructField("snowfall_sum", T.ArrayType(D)),
        T.StructField("wind_speed_10m_max", T.ArrayType(D)),
    ])),
])
HOLIDAY = _schema(("date", S), ("localName", S), ("countryCode", S))

RAW_WEATHER = _schema(
    ("weather_date", S), ("temperature_max", D), ("temperature_min", D), ("temperature_mean", D),
    ("precipitation_mm", D), ("snowfall_cm", D), ("wind_speed_kmh", D))
RAW_HOLIDAYS = _schema(("holiday_date", S), ("holiday_name", S), ("country", S))

# Feature table of the demand forecaster (also the scored predictions, with
# trip_date as ISO text after the CSV round trip and one prediction column).
FEATURE_COLUMNS = [
    "temperature_max", "temperature_min", "temperature_mean", "precipitation_mm",
    "snowfall_cm", "wind_speed_kmh", "is_raining", "is_snowing", "is_holiday",
    "is_weekend", "day_of_week", "month", "quarter", "day_of_year",
    "lag_1", "lag_7", "rolling_7d",
]
FORECAST_FIELDS = [
    ("trip_date", DATE),
    ("temperature_max", D), ("temperature_min", D), ("temperature_mean", D),
    ("precipitation_mm", D), ("snowfall_cm", D), ("wind_speed_kmh", D),
    ("is_raining", L), ("is_snowing", L), ("is_holiday", L), ("is_weekend", L),
    ("day_of_week", L), ("month", L), ("quarter", L), ("day_of_year", L),
    ("lag_1", L), ("lag_7", L), ("rolling_7d", D), ("total_trips", L),
]
FORECAST_FEATURES = _schema(*FORECAST_FIELDS)
PREDICTIONS = _schema(*([("trip_date", S)] + FORECAST_FIELDS[1:] + [("predicted_total_trips", D)]))
