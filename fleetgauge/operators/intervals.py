"""Interval sweep: the union of many half-open intervals per entity.

Each interval ``[start, end)`` contributes +1 at its start and −1 at its end.
Summing those deltas per distinct instant and taking a running sum in time
order gives the number of intervals covering every stretch between two
consecutive instants; stretches with a positive count are the active
segments.  Their lengths add up to the covered time without ever pairing
intervals with each other, so the cost is linear in the number of intervals
however much they overlap.

A running sum over an entity's whole history would put one entity in one
task, and a single meter id can carry a large share of all trips.  The sweep
therefore runs per (entity, local day of the instant), where a day holds at
most 86,401 distinct second-resolution instants, and each day bucket starts
from a carried-in count: the sum of the deltas of the entity's earlier
buckets, computed by a small per-entity window over one summary row per
bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from fleetgauge.functions import timecols
from fleetgauge.session import spread


def interval_points(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Net delta per (key, instant) over intervals with ``end > start``, with the
    instant's day as ``_bucket`` and dealt out by key and day.

    Instants where one interval ends exactly as another begins keep a row with
    delta 0: they are still segment boundaries, and touching intervals do not
    count as overlapping.

    An interval travels once to the task of its day, or once to each of the two
    days that it starts and ends on, and becomes instants only there.
    """
    first, last = F.to_date(start), F.to_date(end)
    no_time = F.lit(None).cast("timestamp_ntz")

    def part(day, begins, ends):
        return F.struct(day.alias("_bucket"), begins.alias("_begins"), ends.alias("_ends"))

    parts = df.where(F.col(end) > F.col(start)).select(key, F.inline(
        F.when(first == last, F.array(part(first, F.col(start), F.col(end))))
        .otherwise(F.array(part(first, F.col(start), no_time), part(last, no_time, F.col(end))))))
    events = spread(parts, key, "_bucket").select(key, "_bucket", F.inline(F.array(
        F.struct(F.col("_begins").alias("instant"), F.lit(1).alias("delta")),
        F.struct(F.col("_ends").alias("instant"), F.lit(-1).alias("delta")),
    ))).where(F.col("instant").isNotNull())
    return events.groupBy(key, "_bucket", "instant").agg(F.sum("delta").alias("delta"))


def active_segments(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Disjoint segments with their concurrency, per ``key``.

    Returns ``key, segment_start, segment_end, concurrent_trips`` for every
    pair of consecutive boundary instants with a positive count.  The segments
    cover exactly the union of the intervals; neighbours may touch.
    """
    # Stating the non-NULL keys here, once, keeps both branches below
    # identical, so Spark computes the deltas once and reuses the shuffle.
    points = interval_points(df, key, start, end).where(F.col(key).isNotNull() & F.col("_bucket").isNotNull())

    in_bucket = Window.partitionBy(key, "_bucket").orderBy("instant")
    local = points.select(
        key, "_bucket", "instant",
        F.sum("delta").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_run"),
        F.lead("instant").over(in_bucket).alias("_next"),
    )

    # Day summaries come from the windowed rows, which are already
    # partitioned by (key, day): the day's net delta is the running sum at its
    # last instant, so this aggregate needs no further shuffle and the deltas
    # are computed only once.
    buckets = Window.partitionBy(key).orderBy("_bucket")
    summary = (
        local.groupBy(key, "_bucket")
        .agg(F.max_by("_run", "instant").alias("_bucket_delta"), F.min("instant").alias("_bucket_first"))
        .select(
            key, "_bucket",
            F.coalesce(F.sum("_bucket_delta").over(buckets.rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)).alias("_carry"),
            F.lead("_bucket_first").over(buckets).alias("_next_bucket_first"),
        )
    )

    segs = local.join(summary, [key, "_bucket"]).select(
        key,
        F.col("instant").alias("segment_start"),
        F.coalesce("_next", "_next_bucket_first").alias("segment_end"),
        (F.col("_carry") + F.col("_run")).cast("bigint").alias("concurrent_trips"),
    )
    return segs.where(F.col("concurrent_trips") > 0)


def split_at_midnight(segments: DataFrame, start: str = "segment_start", end: str = "segment_end") -> DataFrame:
    """One piece per calendar day a segment touches, clipped to that day.

    Adds ``piece_date``, ``piece_start``, ``piece_end``; pieces of zero length
    (a segment ending exactly at midnight) are dropped.
    """
    days = F.sequence(F.to_date(start), F.to_date(end))
    exploded = segments.withColumn("piece_date", F.explode(days))
    day0 = timecols.day_start("piece_date")
    day1 = timecols.day_start(F.date_add("piece_date", 1))
    clipped = exploded.withColumns({
        "piece_start": F.greatest(F.col(start), day0),
        "piece_end": F.least(F.col(end), day1),
    })
    return clipped.where(F.col("piece_end") > F.col("piece_start"))


def day_activity(pieces: DataFrame, key: str, window_hours: tuple[int, int] = (5, 17),
                 concurrency: str = "concurrent_trips") -> DataFrame:
    """Per (key, piece_date): covered seconds, first and last covered instant,
    peak concurrency and covered seconds inside the daytime window."""
    w0 = F.timestamp_add("HOUR", F.lit(window_hours[0]), timecols.day_start("piece_date"))
    w1 = F.timestamp_add("HOUR", F.lit(window_hours[1]), timecols.day_start("piece_date"))
    in_window = timecols.seconds_between(F.greatest("piece_start", w0), F.least("piece_end", w1))
    return pieces.groupBy(key, "piece_date").agg(
        F.sum(timecols.seconds_between("piece_start", "piece_end")).alias("covered_seconds"),
        F.min("piece_start").alias("first_active"),
        F.max("piece_end").alias("last_active"),
        F.max(concurrency).alias("peak_concurrency"),
        F.sum(F.greatest(in_window, F.lit(0))).alias("window_seconds"),
    )
