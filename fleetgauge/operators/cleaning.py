"""Silver trips: deduplicate, validate, localise, label and flag raw records.

The order of steps is part of the meaning: a key is deduplicated *before* the
validity filter, so a key whose earliest copy is invalid is lost even when a
later copy would have passed.  Anomalies are flagged and kept; the gold layer
decides which flags exclude a trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetgauge import schemas
from fleetgauge.functions import timecols
from fleetgauge.session import materialize

UNKNOWN = "Unknown"

# Reason codes of the fare and duration rules, as stored in silver.
MISSING_FARE = "MISSING_FARE"
HIGH_FARE_SHORT_TRIP = "HIGH_FARE_SHORT_TRIP"
EXTREME_FARE_SHORT_DISTANCE = "EXTREME_FARE_SHORT_DISTANCE"
IMPLAUSIBLE_SPEED = "IMPLAUSIBLE_SPEED"
ZERO_DURATION = "ZERO_DURATION"
LONG_TRIP = "LONG_TRIP"

# Why a delivered row does not reach silver.
DUPLICATE_KEY = "DUPLICATE_KEY"
MISSING_START = "MISSING_START"
MISSING_END = "MISSING_END"
MISSING_DURATION = "MISSING_DURATION"
END_BEFORE_START = "END_BEFORE_START"

SILVER_COLUMNS = [
    "unique_key", "taxi_id", "trip_start_timestamp", "trip_end_timestamp",
    "trip_start_datetime", "trip_end_datetime", "trip_end_datetime_exact",
    "trip_date", "trip_year", "trip_month", "trip_day", "trip_day_of_week", "trip_hour",
    "trip_seconds", "trip_miles", "fare", "tips", "tolls", "extras", "trip_total",
    "payment_type", "company", "taxi_label",
    "fare_anomaly_flag", "fare_anomaly_reason",
    "duration_plausibility_flag", "duration_plausibility_reason",
    "pickup_census_tract", "dropoff_census_tract",
    "pickup_community_area", "dropoff_community_area",
    "pickup_latitude", "pickup_longitude", "pickup_location",
    "dropoff_latitude", "dropoff_longitude", "dropoff_location",
]

FACT_COLUMNS = [
    "unique_key", "taxi_id", "taxi_label", "trip_date", "trip_seconds", "trip_miles",
    "fare", "tips", "tolls", "extras", "trip_total", "payment_type", "company",
    "pickup_community_area", "dropoff_community_area",
]


def _choice_order(raw: DataFrame, key: str) -> list[str]:
    """Columns that decide between copies of a key, the most important first."""
    first = ["trip_start_timestamp", "trip_end_timestamp"]
    return first + [c for c in raw.columns if c not in (key, *first)]


def first_copies(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """One row per key: earliest start, then earliest end, then the other
    columns in table order, ascending with NULLs first.

    Written as ``min(struct(...))`` per key rather than a ranked window: the
    aggregate combines copies map-side, so a key delivered millions of times
    still leaves each task with one candidate row, and the choice is total, so
    reruns and any input order pick the same copy.
    """
    order = _choice_order(raw, key)
    kept = raw.groupBy(key).agg(F.min(F.struct(*order)).alias("_kept"))
    return kept.select(key, *[F.col("_kept")[c].alias(c) for c in order]).select(*raw.columns)


def repeated_key_bits(raw: DataFrame, key: str = "unique_key", bits: int = 1 << 26) -> DataFrame:
    """A bitmap with one bit set for the hash of every key that occurs more than once.

    Returned as its words that are not 0, ``_word, _bits``: at most ``bits / 64``
    rows of two longs, however many keys the table has.
    """
    hashes = raw.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_copies"))
    slots = hashes.where("_copies > 1").select(F.pmod("_hash", F.lit(bits)).alias("_slot"))
    return slots.groupBy(F.shiftright("_slot", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_slot & 63 as int))")).alias("_bits"))


def split_repeats(raw: DataFrame, key: str = "unique_key", bits: int = 1 << 26) -> tuple[DataFrame, DataFrame]:
    """Rows whose key surely occurs once, and the rows that may have copies.

    All copies of a key fall on the same side.  The bitmap of repeated keys is
    broadcast, which its fixed size allows (1 M rows at the default ``bits``), so
    only key hashes are shuffled to make the split.  A unique key that shares
    a bit with a repeated one lands among the second rows: more of them cost
    time, never a row.  Choose ``bits`` well above the number of repeated keys.
    """
    marks = F.broadcast(repeated_key_bits(raw, key, bits))
    slot = F.pmod(F.xxhash64(key), F.lit(bits))
    marked = raw.withColumn("_slot", slot).join(marks, F.shiftright("_slot", 6) == F.col("_word"), "left")
    repeated = F.coalesce(F.getbit("_bits", (F.col("_slot") % 64).cast("int")), F.lit(0)) == 1
    return marked.where(~repeated).select(*raw.columns), marked.where(repeated).select(*raw.columns)


def dedupe_first(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """The result of ``first_copies`` for a stored table whose keys mostly occur once.

    Only rows that may have copies are shuffled and compared; the others pass
    straight from the scan.  ``raw`` is read more than once.
    """
    single, repeated = split_repeats(raw, key)
    return single.unionByName(first_copies(repeated, key))


def valid_trips(df: DataFrame) -> DataFrame:
    """Start, end and duration present, and the end not before the start."""
    return df.where(
        F.col("trip_start_timestamp").isNotNull()
        & F.col("trip_end_timestamp").isNotNull()
        & F.col("trip_seconds").isNotNull()
        & (F.col("trip_end_timestamp") >= F.col("trip_start_timestamp"))
    )


def kept_trips(raw: DataFrame) -> DataFrame:
    """Deduplicated, valid raw trips (the population every silver row comes from)."""
    return valid_trips(dedupe_first(raw))


def reject_reason() -> Column:
    """Why a kept copy is no valid trip: the first rule of ``valid_trips`` that it
    breaks, NULL for a valid one."""
    return (
        F.when(F.col("trip_start_timestamp").isNull(), F.lit(MISSING_START))
        .when(F.col("trip_end_timestamp").isNull(), F.lit(MISSING_END))
        .when(F.col("trip_seconds").isNull(), F.lit(MISSING_DURATION))
        .when(F.col("trip_end_timestamp") < F.col("trip_start_timestamp"), F.lit(END_BEFORE_START))
    )


def rejected_trips(raw: DataFrame, key: str = "unique_key") -> DataFrame:
    """Every delivered row that does not reach silver, unchanged, with ``reject_reason``.

    A key's copies are told apart by a row number, not by their values, so of
    several identical rows exactly one counts as the kept copy and the others are
    ``DUPLICATE_KEY``; together with silver these rows add up to the delivered
    ones.  Only the rows that may have copies are numbered.  They are written
    once, which keeps the numbers fixed, and no task has to hold all copies of
    one key: the kept one is an aggregate, and the rest follow from a join on the
    row number.
    """
    single, repeated = split_repeats(raw, key)
    copies = materialize(repeated.withColumn("_row", F.monotonically_increasing_id()), "repeated-trips")
    kept = first_copies(copies.select(*raw.columns, "_row"), key)
    others = copies.join(kept.select("_row"), "_row", "left_anti").withColumn("reject_reason", F.lit(DUPLICATE_KEY))
    dropped = single.unionByName(kept.drop("_row")).withColumn("reject_reason", reject_reason())
    return dropped.where(F.col("reject_reason").isNotNull()).unionByName(others.drop("_row"))


def localize(df: DataFrame, zone: str = timecols.DEFAULT_ZONE) -> DataFrame:
    """Wall-clock start, end and exact end plus the calendar parts of the start."""
    start = timecols.local_wall_clock("trip_start_timestamp", zone)
    out = df.withColumns({
        "trip_start_datetime": start,
        "trip_end_datetime": timecols.local_wall_clock("trip_end_timestamp", zone),
    })
    s = F.col("trip_start_datetime")
    return out.withColumns({
        "trip_end_datetime_exact": timecols.add_seconds(s, "trip_seconds"),
        "trip_date": F.to_date(s),
        "trip_year": F.year(s).cast("bigint"),
        "trip_month": F.month(s).cast("bigint"),
        "trip_day": F.dayofmonth(s).cast("bigint"),
        "trip_day_of_week": F.dayofweek(s).cast("bigint"),
        "trip_hour": F.hour(s).cast("bigint"),
    })


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace NULLs of the named columns by display defaults, such as
    ``{"company": "Unknown", "weather_type": "Clear", "is_raining": False}``."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def fill_company(df: DataFrame) -> DataFrame:
    return fill_defaults(df, {"company": UNKNOWN})


def fare_anomaly_reason(fare="fare", miles="trip_miles", seconds="trip_seconds",
                        high_fare=1000.0, short_miles=1.0, short_seconds=1800,
                        extreme_fare=5000.0, extreme_miles=5.0):
    """First matching fare rule; a comparison with NULL never matches."""
    f, m, s = F.col(fare), F.col(miles), F.col(seconds)
    return (
        F.when(f.isNull(), F.lit(MISSING_FARE))
        .when((f >= high_fare) & (m < short_miles) & (s < short_seconds), F.lit(HIGH_FARE_SHORT_TRIP))
        .when((f >= extreme_fare) & (m < extreme_miles), F.lit(EXTREME_FARE_SHORT_DISTANCE))
    )


def duration_reason(miles="trip_miles", seconds="trip_seconds", slow_seconds=7200,
                    min_mph=3.0, long_seconds=43200):
    """First matching duration rule; only the speed rule marks a trip implausible."""
    m, s = F.col(miles), F.col(seconds)
    mph = m / (s / F.lit(3600.0))
    return (
        F.when((s >= slow_seconds) & (mph < min_mph), F.lit(IMPLAUSIBLE_SPEED))
        .when(s == 0, F.lit(ZERO_DURATION))
        .when(s > long_seconds, F.lit(LONG_TRIP))
    )


def flag_anomalies(df: DataFrame) -> DataFrame:
    """Add both reasons and their never-NULL flags."""
    out = df.withColumns({
        "fare_anomaly_reason": fare_anomaly_reason(),
        "duration_plausibility_reason": duration_reason(),
    })
    return out.withColumns({
        "fare_anomaly_flag": F.col("fare_anomaly_reason").isNotNull(),
        "duration_plausibility_flag": F.coalesce(
            F.col("duration_plausibility_reason") == F.lit(IMPLAUSIBLE_SPEED), F.lit(False)),
    })


def label_vehicles(kept: DataFrame, raw: DataFrame | None = None, cuts: int = 64) -> DataFrame:
    """One label per distinct (company, taxi_id) among kept trips.

    Vehicles are numbered in the order of their ids within a company.  A
    company such as ``Unknown`` can have nearly all vehicles, so each task
    numbers one range of a company's ids and adds the number of vehicles in
    earlier ranges.  The ranges are cut at up to ``cuts`` ids, picked by hash from ``raw`` (by
    default from ``kept``), so a company with many vehicles has many cuts among its
    ids, whatever they look like.  A NULL id comes first, and the number is written
    with four characters (padded with zeros, cut when longer).
    """
    pairs = fill_company(kept).select("company", "taxi_id").distinct()
    drawn = F.xxhash64("taxi_id")
    picked = (kept if raw is None else raw).groupBy(F.pmod(drawn, F.lit(cuts))).agg(F.min_by("taxi_id", drawn).alias("_cut"))
    ranged = pairs.withColumn("_cuts", picked.select(F.collect_list("_cut")).scalar()).select(
        "company", "taxi_id", F.size(F.filter("_cuts", lambda cut: cut <= F.col("taxi_id"))).alias("_range"))
    within = F.row_number().over(Window.partitionBy("company", "_range").orderBy("taxi_id"))
    earlier = Window.partitionBy("company").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("company", "_range").agg(F.count(F.lit(1)).alias("_size")).select(
        F.col("company").alias("_in"), F.col("_range").alias("_at"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    number = (F.col("_before") + F.col("_within")).cast("string")
    # Compared NULL-safely, the join adds no filter to either side, and both share one deduplication.
    same = F.col("company").eqNullSafe(F.col("_in")) & F.col("_range").eqNullSafe(F.col("_at"))
    return ranged.withColumn("_within", within).join(offsets, same).select(
        "company", "taxi_id",
        F.when(F.col("taxi_id").isNull(), F.lit("Unknown Taxi"))
        .otherwise(F.concat(F.col("company"), F.lit(" - Taxi "), F.lpad(number, 4, "0")))
        .alias("taxi_label"),
    )


def attach_labels(trips: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join labels on (company, taxi_id), matching NULL ids to each other."""
    lab = labels.select(F.col("company").alias("_lc"), F.col("taxi_id").alias("_lt"), "taxi_label")
    cond = (F.col("company") == F.col("_lc")) & F.col("taxi_id").eqNullSafe(F.col("_lt"))
    return trips.join(lab, cond, "left").drop("_lc", "_lt")


def silver_from_kept(kept: DataFrame, zone: str = timecols.DEFAULT_ZONE, labels: bool = True,
                     raw: DataFrame | None = None) -> DataFrame:
    """Silver rows from deduplicated, valid trips (also used by the stream).

    Without ``labels`` the column ``taxi_label`` and the join behind it are
    left out, for results that do not show it.
    """
    trips = fill_company(kept)
    if labels:
        trips = attach_labels(trips, label_vehicles(kept, raw))
    columns = [c for c in SILVER_COLUMNS if labels or c != "taxi_label"]
    return flag_anomalies(localize(trips, zone)).select(*columns)


def clean_trips(raw: DataFrame, zone: str = timecols.DEFAULT_ZONE, labels: bool = True) -> DataFrame:
    """The 37-column silver trip table, one row per surviving key."""
    return silver_from_kept(kept_trips(raw.select(*schemas.RAW_TRIP_COLUMNS)), zone, labels, raw)


def trip_anomaly_flags(raw: DataFrame) -> DataFrame:
    """Key and the four flag columns for every deduplicated, valid trip."""
    return flag_anomalies(kept_trips(raw)).select(
        "unique_key", "fare_anomaly_flag", "fare_anomaly_reason",
        "duration_plausibility_flag", "duration_plausibility_reason")


def trusted_trip_fact(silver: DataFrame) -> DataFrame:
    """Gold trip fact: silver trips with neither a fare nor a duration flag
    (without ``taxi_label`` where silver has none)."""
    trusted = silver.where(~F.col("fare_anomaly_flag") & ~F.col("duration_plausibility_flag"))
    return trusted.select(*[c for c in FACT_COLUMNS if c in silver.columns])
