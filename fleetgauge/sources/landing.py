"""Bronze landing: raw inputs into declared, row-shaped tables.

The weather and holiday services answer with JSON documents.  Their bodies are
kept as fetched in the payload tables and only parsed here, under declared
schemas, so a changed or broken response is rejected instead of widening the
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetgauge import schemas

# Arrays under the weather body's "daily" object and the landed column each
# one becomes, in landed column order.
WEATHER_ARRAYS = [
    ("time", "weather_date"),
    ("temperature_2m_max", "temperature_max"),
    ("temperature_2m_min", "temperature_min"),
    ("temperature_2m_mean", "temperature_mean"),
    ("precipitation_sum", "precipitation_mm"),
    ("snowfall_sum", "snowfall_cm"),
    ("wind_speed_10m_max", "wind_speed_kmh"),
]


def land_trips(trips: DataFrame) -> DataFrame:
    """Bronze trips: every delivered row, unchanged, in the 23 declared columns."""
    return trips.select(*schemas.RAW_TRIP_COLUMNS)


def is_json(text: Column) -> Column:
    """Whether the whole text is one JSON value.  Spark's parser stops after the
    first value; text behind it breaks either the list or the object around it."""
    listed, named = F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"value":'), text, F.lit("}"))
    return F.try_parse_json(listed).isNotNull() & F.try_parse_json(named).isNotNull()


def land_weather(payloads: DataFrame) -> DataFrame:
    """One row per weather date from the archive responses.

    A payload whose body is not JSON from end to end, lacks one of the seven daily arrays, or
    whose arrays differ in length is rejected whole; Spark would otherwise pad
    the short array with NULLs when zipping.  When several accepted payloads
    cover a date, the one fetched last (then the larger payload id) wins.
    """
    daily = F.from_json("body", schemas.WEATHER_BODY)["daily"]
    sizes = [F.size(daily[src]) for src, _ in WEATHER_ARRAYS]
    accepted = is_json(F.col("body"))
    for s in sizes:
        accepted = accepted & s.isNotNull() & (s == sizes[0])
    rows = (
        payloads.where(F.coalesce(accepted, F.lit(False)))
        .select("payload_id", "fetched_at", daily.alias("daily"))
        .select(
            "payload_id", "fetched_at",
            F.inline(F.arrays_zip(*[F.col("daily")[src].alias(dst) for src, dst in WEATHER_ARRAYS])),
        )
    )
    # Latest fetch per date, as an aggregate: map-side partial maxima keep a
    # date fetched many times from concentrating in one task.
    value_cols = [dst for _, dst in WEATHER_ARRAYS[1:]]
    latest = rows.groupBy("weather_date").agg(
        F.max(F.struct("fetched_at", "payload_id", *value_cols)).alias("w"))
    return latest.select("weather_date", *[F.col("w")[c].alias(c) for c in value_cols])


def land_holidays(payloads: DataFrame) -> DataFrame:
    """One row per element of every holiday response array.

    Repeated fetches of a year are all kept here and collapse later in the
    holiday dimension.  A body that is not a JSON array from end to end adds
    nothing.  Elements are parsed one by one, so one that is no object gives a
    row of NULLs and leaves its neighbours as they are.
    """
    is_array = F.col("body").rlike(r"\A[ \t\r\n]*\[") & is_json(F.col("body"))
    listed = payloads.where(is_array).select(F.explode(F.from_json("body", "array<string>")).alias("element"))
    return listed.select(F.from_json("element", schemas.HOLIDAY).alias("e")).select(
        F.col("e.date").alias("holiday_date"),
        F.col("e.localName").alias("holiday_name"),
        F.col("e.countryCode").alias("country"),
    )


def area_dimension(areas: DataFrame) -> DataFrame:
    """The community-area dimension, exactly as delivered."""
    return areas.select("community_area_id", "community_area_name")
