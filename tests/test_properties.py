"""Properties: results do not depend on row order or partitioning, and the
vehicle-day measures always equal a second-by-second count."""

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from fleetgauge.operators import cleaning, quality, utilization
from fleetgauge.plans import trips
from tests.test_utilization import brute_force_days, silver_frame


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_silver_and_vehicle_days_ignore_order_and_partitioning(spark, small_dir):
    raw = trips.land_raw_trips(spark, small_dir)
    shuffled = raw.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    a, b = cleaning.clean_trips(raw), cleaning.clean_trips(shuffled)
    assert _same(a, b)
    assert _same(utilization.vehicle_activity_day(a), utilization.vehicle_activity_day(b.coalesce(1)))


def test_vehicle_day_check_is_empty_on_computed_days(spark, small_dir):
    days = utilization.vehicle_activity_day(trips.build_silver_trips(spark, small_dir))
    assert quality.check_vehicle_days(days).count() == 0


BASE = dt.datetime(2023, 6, 1)
interval = st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 2 * 96 - 1).map(lambda q: q * 900),
                     st.sampled_from([0, 1, 59, 900, 3600, 20000, 86399, 86400, 100000]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(interval, min_size=1, max_size=12))
def test_vehicle_days_equal_second_by_second_count(spark, items):
    intervals = [(f"k{i}", v, BASE + dt.timedelta(seconds=off), s) for i, (v, off, s) in enumerate(items)]
    days, trip_counts = brute_force_days(intervals)
    got = {(r.taxi_id, r.activity_date): r
           for r in utilization.vehicle_activity_day(silver_frame(spark, intervals)).collect()}
    assert set(got) == set(days) | set(trip_counts)
    for key, r in got.items():
        d = days.get(key)
        assert r.active_minutes == round((d["covered"] if d else 0) / 60, 2)
        assert r.max_concurrent_trips == (d["peak"] if d else 0)


# Made-up URL parts for the test.
_hosts = st.sampled_from(["Example.COM", "a.example", "user:pw@Host.example", "h.example:8080", "h.example:0",
                          "h.example:99999", "h.example:x1"])
_names = st.sampled_from(["a", "B", "utm_source", "UTM_Medium", "fbclid", "gclidx", "q", "x y", "%C3%A9", "k%3D"])
_values = st.sampled_from(["", "1", "a+b", "%20", "caf%C3%A9", "~*", "x=y", "%zz"])
_fields = st.lists(st.tuples(_names, _values, st.booleans()), max_size=4).map(
    lambda fs: "&".join(f"{n}={v}" if eq else n for n, v, eq in fs))
_urls = st.builds(lambda scheme, host, path, query, frag: f"{scheme}://{host}{path}" + (f"?{query}" if query else "")
                  + (f"#{frag}" if frag else ""),
                  st.sampled_from(["http", "HTTPS", "Http"]), _hosts, st.sampled_from(["", "/", "/p/Q", "/a%20b"]),
                  _fields, st.sampled_from(["", "top"]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_urls, min_size=20, max_size=40))
def test_canonical_urls_are_stable_and_free_of_tracking(spark, batch):
    from fleetgauge.functions import urls
    rows = spark.createDataFrame([(u,) for u in batch], "u string").select(
        "u", urls.normalize_url("u").alias("n")).select("u", "n", urls.normalize_url("n").alias("nn")).collect()
    for r in rows:
        assert r.nn == r.n, r.u
        bad_port = ":99999" in r.u or ":x1" in r.u
        assert (r.n is None) == bad_port, r.u
        if r.n:
            assert "#" not in r.n and "pw@" not in r.n and "utm_" not in r.n.lower() and "clid" not in r.n, r.u
