import datetime as dt
import random
from collections import defaultdict

import pytest

from fleetgauge.operators import cleaning, intervals, utilization
from tests.builders import raw_frame, raw_trip, wide_rows_shuffled

# Hand-made vehicle-day shapes: trips as (local start, seconds[, miles]) and
# the expected (date, active minutes, elapsed minutes, peak, trip count,
# day/night flag) rows of that one vehicle.
SHAPES = {
    "partial_overlap": ([("2023-05-01 10:00", 3600), ("2023-05-01 10:30", 3600)],
                        [("2023-05-01", 90, 90, 2, 2, "Day")]),
    "nested": ([("2023-05-01 10:00", 7200), ("2023-05-01 10:30", 600)],
               [("2023-05-01", 120, 120, 2, 2, "Day")]),
    "adjacent": ([("2023-05-01 10:00", 1800), ("2023-05-01 10:30", 1800)],
                 [("2023-05-01", 60, 60, 1, 2, "Day")]),
    "gap": ([("2023-05-01 10:00", 1800), ("2023-05-01 20:00", 3600)],
            [("2023-05-01", 90, 660, 1, 2, "Night")]),
    "same_times": ([("2023-05-01 10:00", 900), ("2023-05-01 10:00", 900)],
                   [("2023-05-01", 15, 15, 2, 2, "Day")]),
    "same_end": ([("2023-05-01 10:00", 2700), ("2023-05-01 10:15", 1800), ("2023-05-01 10:30", 900)],
                 [("2023-05-01", 45, 45, 3, 3, "Day")]),
    "crosses_midnight": ([("2023-05-01 23:30", 3600)],
                         [("2023-05-01", 30, 30, 1, 1, "Night"), ("2023-05-02", 30, 30, 1, 0, "Night")]),
    "ends_at_midnight": ([("2023-05-01 23:30", 1800)], [("2023-05-01", 30, 30, 1, 1, "Night")]),
    "exactly_12h": ([("2023-05-01 05:00", 43200)], [("2023-05-01", 720, 720, 1, 1, "Day")]),
    "one_second_more": ([("2023-05-01 05:00", 43201)], [("2023-05-01", 720.02, 720.02, 1, 1, "Day")]),
    "day_night_tie": ([("2023-05-01 16:30", 3600)], [("2023-05-01", 60, 60, 1, 1, "Day")]),
    "zero_duration": ([("2023-05-01 10:00", 0)], [("2023-05-01", 0, 0, 0, 1, None)]),
    "implausible_only": ([("2023-05-01 10:00", 7200, 1.0)], [("2023-05-01", 0, 0, 0, 0, None)]),
    "spring_dst": ([("2023-03-12 01:30", 3600)], [("2023-03-12", 60, 60, 1, 1, "Night")]),
}


@pytest.fixture(scope="module")
def shape_days(spark):
    rows = []
    for name, (trips, _) in SHAPES.items():
        for i, t in enumerate(trips):
            start, seconds = t[0], t[1]
            miles = t[2] if len(t) > 2 else round(seconds / 3600 * 10 + 1, 2)
            rows.append(raw_trip(f"{name}-{i}", taxi=name, start=start, seconds=seconds, miles=miles))
    silver = cleaning.clean_trips(raw_frame(spark, rows))
    return {(r.taxi_id, r.activity_date): r for r in utilization.vehicle_activity_day(silver).collect()}


@pytest.mark.parametrize("name", sorted(SHAPES))
def test_vehicle_day_shapes(shape_days, name):
    _, expected = SHAPES[name]
    got = {d: r for (v, d), r in shape_days.items() if v == name}
    assert len(got) == len(expected)
    for date, active, elapsed, peak, trips, flag in expected:
        r = got[dt.date.fromisoformat(date)]
        assert (r.active_minutes, r.elapsed_first_to_last_minutes, r.max_concurrent_trips, r.trip_count,
                r.day_night_flag) == (active, elapsed, peak, trips, flag)
        assert r.taxi_label == f"Company A - Taxi {sorted(SHAPES).index(name) + 1:04d}"


def test_capacity_classification_boundary(shape_days):
    assert shape_days[("exactly_12h", dt.date(2023, 5, 1))].capacity_classification == utilization.WITHIN_CAPACITY
    assert shape_days[("one_second_more", dt.date(2023, 5, 1))].capacity_classification == \
        utilization.EXCEEDS_CAPACITY
    assert shape_days[("implausible_only", dt.date(2023, 5, 1))].implausible_records_excluded == 1


# Brute force --------------------------------------------------------------

BASE = dt.datetime(2023, 6, 1)


def random_intervals(seed, vehicles=4, n=60):
    """Random wall-clock intervals, with odd rows: zero length, identical,
    touching, across one or two midnights."""
    rng = random.Random(seed)
    out = []
    for k in range(n):
        v = f"V{rng.randrange(vehicles)}"
        start = BASE + dt.timedelta(seconds=rng.randrange(0, 3 * 86400, 300))
        seconds = rng.choice([0, 60, 900, 1800, 3600, 7200, 20000, 90000, rng.randrange(1, 40000)])
        out.append((f"k{k}", v, start, seconds))
    # Touching and identical intervals for one vehicle.
    out += [("t1", "V0", BASE + dt.timedelta(hours=30), 600), ("t2", "V0", BASE + dt.timedelta(hours=30, minutes=10), 600),
            ("t3", "V0", BASE + dt.timedelta(hours=30), 600)]
    return out


def silver_frame(spark, intervals):
    rows = [(key, v, start, start + dt.timedelta(seconds=s), start.date(), s, 1.0, False, "C", f"C - {v}")
            for key, v, start, s in intervals]
    return spark.createDataFrame(rows, "unique_key string, taxi_id string, trip_start_datetime timestamp_ntz, "
                                       "trip_end_datetime_exact timestamp_ntz, trip_date date, trip_seconds bigint, "
                                       "trip_miles double, duration_plausibility_flag boolean, company string, "
                                       "taxi_label string")


def brute_force_days(intervals):
    """Second-by-second coverage per vehicle and date."""
    count = defaultdict(lambda: defaultdict(int))
    for _, v, start, s in intervals:
        for i in range(s):
            count[v][start + dt.timedelta(seconds=i)] += 1
    days = defaultdict(lambda: {"covered": 0, "peak": 0, "first": None, "last": None, "window": 0})
    for v, secs in count.items():
        for t, c in secs.items():
            d = days[(v, t.date())]
            d["covered"] += 1
            d["peak"] = max(d["peak"], c)
            d["first"] = t if d["first"] is None else min(d["first"], t)
            d["last"] = t if d["last"] is None else max(d["last"], t)
            if 5 <= t.hour < 17:
                d["window"] += 1
    trips = defaultdict(int)
    for _, v, start, _s in intervals:
        trips[(v, start.date())] += 1
    return days, trips


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_vehicle_days_equal_brute_force(spark, seed):
    intervals = random_intervals(seed)
    days, trips = brute_force_days(intervals)
    got = {(r.taxi_id, r.activity_date): r
           for r in utilization.vehicle_activity_day(silver_frame(spark, intervals)).collect()}
    assert set(got) == set(days) | set(trips)
    for key, r in got.items():
        d = days.get(key)
        covered = d["covered"] if d else 0
        assert r.active_minutes == round(covered / 60, 2), key
        assert r.max_concurrent_trips == (d["peak"] if d else 0), key
        assert r.trip_count == trips.get(key, 0), key
        if d:
            elapsed = (d["last"] - d["first"]).total_seconds() + 1
            assert r.elapsed_first_to_last_minutes == round(elapsed / 60, 2), key
            assert r.day_night_flag == ("Day" if 2 * d["window"] >= covered else "Night"), key
        else:
            assert r.day_night_flag is None


def brute_force_segments(intervals):
    out = set()
    by_vehicle = defaultdict(list)
    for _, v, start, s in intervals:
        if s > 0:
            by_vehicle[v].append((start, start + dt.timedelta(seconds=s)))
    for v, ivs in by_vehicle.items():
        points = sorted({p for iv in ivs for p in iv})
        for a, b in zip(points, points[1:]):
            n = sum(1 for s, e in ivs if s <= a and e >= b)
            if n > 0:
                out.add((v, a, b, n))
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_segments_equal_brute_force(spark, seed):
    intervals = random_intervals(seed)
    got = {(r.taxi_id, r.segment_start, r.segment_end, r.concurrent_trips)
           for r in utilization.vehicle_segments(silver_frame(spark, intervals)).collect()}
    assert got == brute_force_segments(intervals)


def brute_force_blocks(trips, gap=dt.timedelta(hours=8)):
    out = set()
    by_vehicle = defaultdict(list)
    for v, start, end in trips:
        by_vehicle[v].append((start, end))
    for v, ts in by_vehicle.items():
        ts.sort()
        blocks = []
        latest_end = None
        i = 0
        while i < len(ts):
            same = [t for t in ts if t[0] == ts[i][0]]
            if latest_end is None or ts[i][0] >= latest_end + gap:
                blocks.append([ts[i][0], max(e for _, e in same), 0])
            blk = blocks[-1]
            blk[1] = max(blk[1], max(e for _, e in same))
            blk[2] += len(same)
            latest_end = max(latest_end or same[0][1], max(e for _, e in same))
            i += len(same)
        for s, e, n in blocks:
            out.add((v, s, e, n))
    return out


def test_operating_blocks_equal_brute_force(spark):
    rng = random.Random(9)
    trips = []
    for k in range(80):
        v = f"V{rng.randrange(3)}"
        start = BASE + dt.timedelta(minutes=15 * rng.randrange(0, 4 * 96))
        end = start + dt.timedelta(minutes=15 * rng.choice([0, 1, 4, 40, 100]))
        trips.append((v, start, end))
    trips.append(("V0", trips[0][1], trips[0][2]))
    df = spark.createDataFrame([(v, s, e) for v, s, e in trips],
                               "taxi_id string, trip_start_datetime timestamp_ntz, trip_end_datetime timestamp_ntz")
    got = {(r.taxi_id, r.block_start, r.block_end, r.trip_count)
           for r in utilization.operating_blocks(df).collect()}
    assert got == brute_force_blocks(trips)


def test_reports_roll_up(spark, shape_days):
    rows = []
    for name, (trips, _) in SHAPES.items():
        for i, t in enumerate(trips):
            miles = t[2] if len(t) > 2 else round(t[1] / 3600 * 10 + 1, 2)
            rows.append(raw_trip(f"{name}-{i}", taxi=name, start=t[0], seconds=t[1], miles=miles))
    report = utilization.utilization_report(
        utilization.vehicle_activity_day(cleaning.clean_trips(raw_frame(spark, rows))))
    top = utilization.top_extended_vehicles(report).collect()
    assert [(r.rank, r.taxi_id, r.days_exceeding) for r in top] == [(1, "one_second_more", 1)]
    rollup = {r.taxi_id: r for r in utilization.utilization_rollup(report).collect()}
    assert rollup["crosses_midnight"].vehicle_days == 2
    assert rollup["crosses_midnight"].trip_count == 1


def test_an_interval_within_a_day_is_shuffled_once(spark):
    spans = [("A", BASE + dt.timedelta(minutes=10 * i), BASE + dt.timedelta(minutes=10 * i + 5)) for i in range(60)]
    points = intervals.interval_points(
        spark.createDataFrame(spans, "vehicle string, begins timestamp_ntz, ends timestamp_ntz"), "vehicle", "begins", "ends")
    assert wide_rows_shuffled(points, columns=2) == 60
    assert points.count() == 120
