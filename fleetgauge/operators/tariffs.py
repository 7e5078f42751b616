"""The metered tariff of each year, worked out from the trips, and what was charged above it."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from fleetgauge.session import materialize


@dataclass
class _Fit:
    """One year's search: the rates being tried, and the best ones so far."""

    rates: list[float] = field(default_factory=lambda: [0.0] * 3)
    width: float = 1e9
    tried: list[float] = field(default_factory=lambda: [0.0] * 3)
    tried_width: float = 1e18
    best: list[float] = field(default_factory=lambda: [0.0] * 3)
    error: float = float("inf")
    bound: float = 0.0

    def advance(self, row) -> None:
        """Take in one pass's sums: error and bound of the rates tried, then the next rates."""
        if row["error"] < self.error:
            self.best, self.error = self.rates, row["error"]
        if row["steepest"]:
            self.bound = max(self.bound, row["pull"] / max(1.0, row["steepest"]))
        a = np.array([[row[f"x{min(i, j)}{max(i, j)}"] for j in range(3)] for i in range(3)])
        size = np.sqrt(np.diag(a))
        solved = np.linalg.lstsq(a / np.outer(size, size), np.array([row[f"y{i}"] for i in range(3)]) / size, rcond=1e-12)[0] / size
        self.tried, self.tried_width = self.rates, self.width
        self.rates, self.width = [float(v) for v in solved], max(0.03 * row["error"], 0.003)


def _by_year(values: dict[int, list[float]]) -> Column:
    return F.element_at(F.create_map(*chain.from_iterable((F.lit(y), F.lit(v)) for y, v in values.items())), F.col("year"))


def _expected(rates: Column, first: int = 0) -> Column:
    return rates[first] + rates[first + 1] * F.col("miles") + rates[first + 2] * F.col("minutes")


def fit_tariffs(trips: DataFrame, tolerance: float = 0.01, least: float = 0.001, passes: int = 100) -> dict[int, list[float]]:
    """Base fare and fares per mile and per minute with the smallest mean absolute error, per year.

    ``trips`` has ``year, fare, miles, minutes`` and should be a stored table, as each pass
    reads it once and sends 14 sums per year to the driver.  Each pass solves a least-squares problem in which a trip
    weighs the less the further it was off before.  The same sums give a lower bound of the
    smallest possible error: the weighted differences of a solved problem are at right angles to
    all three terms, and such differences, scaled to at most 1, bound the error from below.
    A year is done when its error exceeds that bound by at most ``tolerance`` of it, or by
    ``least``; usually after 10 to 25 passes.  A year still open after ``passes`` keeps its best rates.
    """
    fits = {r["year"]: _Fit() for r in trips.select("year").distinct().collect()}
    for _ in range(passes):
        open_years = {y: f for y, f in fits.items() if f.error - f.bound > max(tolerance * f.bound, least)}
        if not open_years:
            break
        state = _by_year({y: [*f.rates, f.width, *f.tried, f.tried_width] for y, f in open_years.items()})
        off = trips.where(F.col("year").isin(*open_years)).withColumn("s", state).select(
            "year", "fare", F.array(F.lit(1.0), "miles", "minutes").alias("x"), F.col("s")[3].alias("width"),
            (F.col("fare") - _expected(F.col("s"))).alias("off"),
            F.greatest(F.abs(F.col("fare") - _expected(F.col("s"), 4)), F.col("s")[7]).alias("was_off"))
        weight, lean, x = 1 / F.greatest(F.abs("off"), "width"), F.col("off") / F.col("was_off"), F.col("x")
        sums = off.groupBy("year").agg(
            F.avg(F.abs("off")).alias("error"), F.avg(lean * F.col("off")).alias("pull"), F.max(F.abs(lean)).alias("steepest"),
            *[F.avg(weight * x[i] * x[j]).alias(f"x{i}{j}") for i in range(3) for j in range(i, 3)],
            *[F.avg(weight * x[i] * F.col("fare")).alias(f"y{i}") for i in range(3)])
        for row in sums.collect():
            fits[row["year"]].advance(row)
    return {year: fit.best for year, fit in fits.items()}


def metered_fare_audit(silver: DataFrame, factor: float = 2.0) -> DataFrame:
    """Each year's tariff, and the trips charged at least ``factor`` times what it gives.

    Trips without seconds, miles or a fare above 0 are left out; flagged ones count.  The
    tariff minimises absolute, not squared, differences, so wild fares hardly move it.
    """
    metered = silver.where((F.col("trip_seconds") > 0) & (F.col("trip_miles") > 0) & (F.col("fare") > 0))
    trips = materialize(metered.select(F.col("trip_year").alias("year"), "fare", F.col("trip_miles").alias("miles"),
                                       (F.col("trip_seconds") / 60.0).alias("minutes")), "metered-trips")
    tariffs = fit_tariffs(trips)
    rates = _by_year(tariffs) if tariffs else F.lit(None).cast("array<double>")
    over = F.col("fare") - F.col("expected")
    charged = F.col("fare") >= factor * F.col("expected")
    return trips.withColumn("rates", rates).withColumn("expected", _expected(F.col("rates"))).groupBy("year", "rates").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(F.abs(over)).alias("mean_abs_error"), F.count_if(charged).alias("overcharged_trips"),
        F.coalesce(F.sum(F.when(charged, over)), F.lit(0.0)).alias("overcharge")).select(
        "year", "trips", F.col("rates")[0].alias("base_fare"), F.col("rates")[1].alias("fare_per_mile"),
        F.col("rates")[2].alias("fare_per_minute"), "mean_abs_error", "overcharged_trips", "overcharge")
