import numpy as np
from pyspark.sql import functions as F

from fleetgauge.operators import profiling
from fleetgauge.plans import profiles


def test_quantiles_are_within_rank_tolerance(spark, query_dir):
    raw = profiles.land_raw_trips(spark, query_dir)
    got = profiling.profile_quantiles(raw).first().asDict()
    rated = profiling.trip_unit_rates(raw).toPandas()
    for name, col in [("fare", "fare"), ("trip_total", "trip_total"), ("miles", "trip_miles"),
                      ("seconds", "trip_seconds"), ("fare_per_mile", "fare_per_mile"),
                      ("fare_per_minute", "fare_per_minute")]:
        values = np.sort(rated[col].dropna().to_numpy(dtype=float))
        n = len(values)
        for p in (0.5, 0.9, 0.95, 0.99):
            v = got[f"{name}_p{round(p * 100)}"]
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert hi > lo, (name, p)                       # a value of the column
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (name, p)
    assert got["max_fare_per_mile"] == rated["fare_per_mile"].max()


def test_approximate_distincts_within_five_percent(spark, query_dir):
    raw = profiles.land_raw_trips(spark, query_dir)
    approx = profiling.profile_overview_approx(raw).first()
    exact = raw.agg(F.count_distinct("unique_key").alias("k"), F.count_distinct("taxi_id").alias("v")).first()
    assert abs(approx.approx_unique_trip_ids - exact.k) <= 0.05 * exact.k
    assert abs(approx.approx_vehicles - exact.v) <= 0.05 * exact.v
    assert approx.total_rows == raw.count()


def test_exact_median_matches_numpy_with_hot_values(spark):
    import random
    from fleetgauge.operators.profiling import exact_median
    rng = random.Random(11)
    for n in (0, 1, 2, 7, 5000, 20001):
        # A third of the values share one value; the rest are spread, with NULLs mixed in.
        vals = [3.5 if i % 3 == 0 else round(rng.uniform(0, 50), 2) for i in range(n)]
        rows = [(v,) for v in vals] + [(None,)] * 5
        df = spark.createDataFrame(rows, "x double")
        got = exact_median(F.col("x"), df).first().median
        if n == 0:
            assert got is None
        else:
            assert got == float(np.median(np.array(vals))), n
