"""Profiles of the raw (bronze) trip table: every delivered row counts.

Each profile is one aggregate, so it scans the table once.  Rates and
thresholds are parameters with the values the anomaly rules were chosen from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetgauge.operators import cleaning, quality

QUANTILE_PROBS = (0.5, 0.9, 0.95, 0.99)
FARE_LADDER = (100, 500, 1000, 2000, 5000, 9000)
TOTAL_LADDER = (100, 500, 1000, 5000, 9000)
REVENUE_CUTS = (1000, 5000, 9000)


def _n(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def fare_per_mile(fare="fare", miles="trip_miles") -> Column:
    """Fare over distance; NULL on a zero or NULL distance or a NULL fare."""
    m = F.col(miles)
    return F.when(m != 0, F.col(fare) / m)


def fare_per_minute(fare="fare", seconds="trip_seconds") -> Column:
    """Fare over minutes; NULL on a zero or NULL duration or a NULL fare."""
    s = F.col(seconds)
    return F.when(s != 0, F.col(fare) / (s / F.lit(60.0)))


def trip_unit_rates(raw: DataFrame) -> DataFrame:
    """Per raw row: key, amounts and both unit rates."""
    return raw.select("unique_key", "fare", "trip_total", "trip_miles", "trip_seconds",
                      fare_per_mile().alias("fare_per_mile"), fare_per_minute().alias("fare_per_minute"))


def profile_overview(raw: DataFrame) -> DataFrame:
    """Row count, exact distinct keys, first and last start."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("unique_key").alias("unique_trip_ids"),
        F.min("trip_start_timestamp").alias("first_trip"),
        F.max("trip_start_timestamp").alias("last_trip"),
    )


def profile_overview_approx(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Like the overview but with HyperLogLog++ distinct estimates (keys and
    vehicles), which merge map-side and keep constant memory per task."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("trip_start_timestamp").alias("first_trip"),
        F.max("trip_start_timestamp").alias("last_trip"),
        F.approx_count_distinct("unique_key", rsd).alias("approx_unique_trip_ids"),
        F.approx_count_distinct("taxi_id", rsd).alias("approx_vehicles"),
    )


NULL_PROFILE = [
    ("unique_key_nulls", "unique_key"), ("taxi_id_nulls", "taxi_id"),
    ("trip_start_nulls", "trip_start_timestamp"), ("trip_end_nulls", "trip_end_timestamp"),
    ("trip_seconds_nulls", "trip_seconds"), ("trip_miles_nulls", "trip_miles"),
    ("fare_nulls", "fare"), ("tips_nulls", "tips"), ("trip_total_nulls", "trip_total"),
    ("payment_type_nulls", "payment_type"), ("company_nulls", "company"),
]


def profile_nulls(raw: DataFrame) -> DataFrame:
    return raw.agg(*[_n(F.col(c).isNull()).alias(name) for name, c in NULL_PROFILE])


def profile_statistics(raw: DataFrame) -> DataFrame:
    cols = ["trip_seconds", "trip_miles", "fare", "tips", "trip_total"]
    aggs = []
    for c in cols:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}"), F.avg(c).alias(f"avg_{c}")]
    return raw.agg(*aggs)


def profile_outliers(raw: DataFrame) -> DataFrame:
    s, m, f, t = F.col("trip_seconds"), F.col("trip_miles"), F.col("fare"), F.col("trip_total")
    return raw.agg(
        _n(s == 0).alias("zero_trip_seconds"), _n(m == 0).alias("zero_trip_miles"),
        _n(f == 0).alias("zero_fare"), _n(t == 0).alias("zero_trip_total"),
        _n(m > 100).alias("trips_over_100_miles"), _n(f > 1000).alias("fare_over_1000"),
        _n(t > 1000).alias("total_over_1000"), _n(s > 14400).alias("trips_over_4_hours"),
    )


class _Profile:
    """A profile as aggregate expressions plus the projection that finishes
    them, so several profiles can share one aggregate (one scan)."""

    def __init__(self, aggs: list[Column], finish: list[Column | str]):
        self.aggs, self.finish = aggs, finish

    def run(self, df: DataFrame) -> DataFrame:
        return df.agg(*self.aggs).select(*self.finish)


def _validity() -> _Profile:
    cols = ["fare", "trip_total", "trip_miles", "trip_seconds"]
    named = [("total_rows", F.count(F.lit(1)))]
    named += [(f"null_{c}", _n(F.col(c).isNull())) for c in cols]
    for c in cols:
        named += [(f"min_{c}", F.min(c)), (f"max_{c}", F.max(c))]
    named += [(f"negative_{c}", _n(F.col(c) < 0)) for c in cols]
    named += [("zero_mile_trips", _n(F.col("trip_miles") == 0)), ("zero_second_trips", _n(F.col("trip_seconds") == 0))]
    return _Profile([e.alias(n) for n, e in named], [n for n, _ in named])


QUANTILE_COLUMNS = [("fare", "fare"), ("trip_total", "trip_total"), ("miles", "trip_miles"),
                    ("seconds", "trip_seconds"), ("fare_per_mile", "fare_per_mile"),
                    ("fare_per_minute", "fare_per_minute")]


def _quantiles(probs=QUANTILE_PROBS, accuracy: int = 10_000) -> _Profile:
    aggs = [F.percentile_approx(c, list(probs), accuracy).alias(f"_q_{n}") for n, c in QUANTILE_COLUMNS]
    aggs += [F.max("fare_per_mile").alias("max_fare_per_mile"), F.max("fare_per_minute").alias("max_fare_per_minute")]
    finish = [F.col(f"_q_{n}")[i].alias(f"{n}_p{round(p * 100)}")
              for n, _ in QUANTILE_COLUMNS for i, p in enumerate(probs)]
    return _Profile(aggs, finish + ["max_fare_per_mile", "max_fare_per_minute"])


def _thresholds(fare_ladder=FARE_LADDER, total_ladder=TOTAL_LADDER) -> _Profile:
    names = [f"fare_ge_{t}" for t in fare_ladder] + [f"total_ge_{t}" for t in total_ladder]
    aggs = [_n(F.col("fare") >= t).alias(f"fare_ge_{t}") for t in fare_ladder]
    aggs += [_n(F.col("trip_total") >= t).alias(f"total_ge_{t}") for t in total_ladder]
    return _Profile(aggs, names)


def _rule_hits() -> _Profile:
    f, m, s = F.col("fare"), F.col("trip_miles"), F.col("trip_seconds")
    high = (f >= 1000) & (m < 1) & (s < 1800)
    extreme = (f >= 5000) & (m < 5)
    per_mile = (f > 0) & (m > 0) & (fare_per_mile() > 1000)
    per_minute = (f > 0) & (s > 0) & (fare_per_minute() > 100)
    any_adopted = f.isNull() | F.coalesce(high, F.lit(False)) | F.coalesce(extreme, F.lit(False))
    aggs = [_n(high).alias("high_fare_short_trip"), _n(extreme).alias("extreme_fare_short_distance"),
            _n(per_mile).alias("extreme_fare_per_mile"), _n(per_minute).alias("extreme_fare_per_minute"),
            _n(any_adopted).alias("unique_candidate_anomalies"), F.count(F.lit(1)).alias("_rule_rows")]
    finish = ["high_fare_short_trip", "extreme_fare_short_distance", "extreme_fare_per_mile",
              "extreme_fare_per_minute", "unique_candidate_anomalies",
              F.when(F.col("_rule_rows") > 0, F.col("unique_candidate_anomalies") * 100.0 / F.col("_rule_rows"))
              .alias("pct_candidate_anomalies")]
    return _Profile(aggs, finish)


def _revenue_tail(cuts=REVENUE_CUTS) -> _Profile:
    f = F.col("fare")
    aggs = [F.sum(f).alias("total_fare")]
    aggs += [F.sum(F.when(f >= c, f).otherwise(F.lit(0.0))).alias(f"_from_{c}") for c in cuts]
    total = F.col("total_fare")
    finish = ["total_fare"]
    finish += [F.coalesce(F.col(f"_from_{c}"), F.lit(0.0)).alias(f"fare_from_ge_{c}") for c in cuts]
    finish += [F.when(total != 0, F.coalesce(F.col(f"_from_{c}"), F.lit(0.0)) * 100.0 / total)
               .alias(f"pct_fare_from_ge_{c}") for c in cuts]
    return _Profile(aggs, finish)


def _with_rates(raw: DataFrame) -> DataFrame:
    return raw.withColumns({"fare_per_mile": fare_per_mile(), "fare_per_minute": fare_per_minute()})


def profile_validity(raw: DataFrame) -> DataFrame:
    return _validity().run(raw)


def profile_quantiles(raw: DataFrame, probs=QUANTILE_PROBS, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles from mergeable sketches (rank error at most
    ``n / accuracy``), plus exact maxima of the two rates, in one scan."""
    return _quantiles(probs, accuracy).run(_with_rates(raw))


def profile_thresholds(raw: DataFrame, fare_ladder=FARE_LADDER, total_ladder=TOTAL_LADDER) -> DataFrame:
    return _thresholds(fare_ladder, total_ladder).run(raw)


def profile_rule_hits(raw: DataFrame) -> DataFrame:
    """Overlapping hit counts of candidate fare rules and the share of rows
    hit by a missing fare or either adopted value rule."""
    return _rule_hits().run(raw)


def profile_revenue_tail(raw: DataFrame, cuts=REVENUE_CUTS) -> DataFrame:
    return _revenue_tail(cuts).run(raw)


def anomaly_profile(raw: DataFrame) -> DataFrame:
    """Validity, percentiles, threshold ladders, candidate rule hits and the
    revenue tail of the raw table in a single aggregate, so the whole anomaly
    study costs one scan of the table (69 measures in one row)."""
    parts = [_validity(), _quantiles(), _thresholds(), _rule_hits(), _revenue_tail()]
    return _Profile([a for p in parts for a in p.aggs], [c for p in parts for c in p.finish]).run(_with_rates(raw))


def exact_median(values: Column, df: DataFrame) -> DataFrame:
    """Exact median of a column (linear between the two middle values; NULL
    when there are none) without holding all values in one task.

    Values are counted per distinct value and per whole number.  The counts of
    the whole numbers tell which of them hold the middle ranks, and only the
    values that round to those are ranked.
    """
    v = df.select(values.cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = v.groupBy(F.rint("v").alias("whole"), "v").agg(F.count(F.lit(1)).alias("c"))
    upto = Window.orderBy("whole").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wholes = counts.groupBy("whole").agg(F.sum("c").alias("held")).select(
        "whole", (F.sum("held").over(upto) - F.col("held")).alias("before"), "held",
        F.sum("held").over(Window.partitionBy()).alias("n"))
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    middle = wholes.where((F.col("before") <= high) & (F.col("before") + F.col("held") > low))
    within = Window.partitionBy("whole").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(middle, "whole").withColumn("end", F.col("before") + F.sum("c").over(within))

    def at(rank):
        return F.max(F.when((F.col("end") - F.col("c") <= rank) & (rank < F.col("end")), F.col("v")))

    return ranked.agg(((at(low) + at(high)) / 2.0).alias("median"))


def profile_long_trips(raw: DataFrame, long_seconds: int = 43200, slow_mph: float = 3.0) -> DataFrame:
    """Trips over 12 hours: count, share below 3 mph, and the exact median
    of their distances (see ``exact_median``)."""
    s, m = F.col("trip_seconds"), F.col("trip_miles")
    long = raw.where(s > long_seconds)
    counts = long.agg(
        F.count(F.lit(1)).alias("long_trips"),
        _n(m.isNotNull() & (m / (s / F.lit(3600.0)) < slow_mph)).alias("_slow"),
    )
    median = exact_median(F.col("trip_miles"), long).select("median").scalar()
    return counts.select(
        "long_trips",
        F.when(F.col("long_trips") > 0, F.col("_slow") * 100.0 / F.col("long_trips")).alias("pct_below_3_mph"),
        median.alias("median_miles"),
    )


def duplicate_trip_keys(raw: DataFrame) -> DataFrame:
    """Raw keys delivered more than once, with their number of copies."""
    return quality.duplicate_keys(raw, ["unique_key"])


def duplicate_trip_rows(raw: DataFrame) -> DataFrame:
    """Every raw row whose non-NULL key was delivered more than once, by key.

    Only rows that may have copies are shuffled, joined and sorted; the others
    are left out in the scan (see ``cleaning.split_repeats``).
    """
    _, repeated = cleaning.split_repeats(raw.where(F.col("unique_key").isNotNull()))
    return repeated.join(duplicate_trip_keys(repeated).select("unique_key"), "unique_key", "left_semi").orderBy("unique_key")
