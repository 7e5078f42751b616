"""Area balance, travel times, shifts, tariffs, stage totals and the area forecast, against plain counts over small random trips."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fleetgauge.operators import area_forecast, areas, cleaning, reports, shifts, tariffs, utilization
from fleetgauge.plans import forecasting
from tests.builders import local_instant, raw_frame, raw_trip

MINUTE, HOUR = dt.timedelta(minutes=1), dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def raw(spark):
    """Trips around a change of year; half of them by one vehicle, some flagged, repeated or invalid."""
    rng = random.Random(7)
    first, rows = local_instant("2022-12-27 00:00"), []
    for i in range(500):
        rows.append(raw_trip(
            f"k{i % 480}", taxi=rng.choice(["hot"] * 4 + ["a", "b", "c", None]), start=first + 15 * MINUTE * rng.randrange(9 * 96),
            seconds=rng.choice([None, 0, 600, 600, 1200, 3000, 5400, 9000]), miles=rng.choice([None, 0.0, 1.5, 2.0, 9.0, 20.0]),
            fare=rng.choice([None, 5.0, 7.25, 10.0, 3000.0]), pickup_community_area=rng.choice([None, 0, 1, 1, 2]),
            dropoff_community_area=rng.choice([None, 1, 2, 2]), pickup_location=rng.choice([None, "POINT (-87.6 41.9)"])))
    return raw_frame(spark, rows)


@pytest.fixture(scope="module")
def silver(raw):
    return cleaning.clean_trips(raw).cache()


@pytest.fixture(scope="module")
def named_areas(spark):
    return spark.createDataFrame([(1, "One"), (2, "Two"), (3, "Quiet")], "community_area_id bigint, community_area_name string")


def sunday_first(t):
    return t.isoweekday() % 7 + 1


def test_fleet_balance(silver, named_areas):
    out, back = Counter(), Counter()
    for t in silver.where("not duration_plausibility_flag").collect():
        for counts, area, at in [(out, t.pickup_community_area, t.trip_start_datetime), (back, t.dropoff_community_area, t.trip_end_datetime_exact)]:
            counts[(area, at.year, sunday_first(at), at.hour)] += area is not None
    names = {1: "One", 2: "Two"}
    want = {(k[0], names.get(k[0]), *k[1:], out[k], back[k], back[k] - out[k]) for k in out | back if k[0] is not None}
    got = [tuple(r) for r in areas.fleet_balance(silver, named_areas).collect()]
    assert len(got) == len(want) and set(got) == want


def test_travel_times(silver):
    groups = defaultdict(list)
    for t in silver.collect():
        if not (t.fare_anomaly_flag or t.duration_plausibility_flag) and t.trip_seconds > 0 and None not in (t.pickup_community_area, t.dropoff_community_area):
            groups[(t.pickup_community_area, t.dropoff_community_area, t.trip_hour)].append(t)

    def percentile(values, percent):
        values = sorted(v for v in values if v is not None)
        return values[math.ceil(len(values) * percent / 100) - 1] if values else None

    want = {(*k, len(g), percentile([t.trip_seconds for t in g], 50), percentile([t.trip_seconds for t in g], 90),
             percentile([t.trip_miles or None for t in g], 50), percentile([t.fare for t in g], 50)) for k, g in groups.items()}
    assert {tuple(r) for r in areas.travel_times(silver).collect()} == want


def blocks_of(silver):
    """(vehicle, trips in order of start) of every operating block."""
    by_vehicle = defaultdict(list)
    for t in silver.where("taxi_id is not null").orderBy("trip_start_datetime").collect():
        by_vehicle[t.taxi_id].append(t)
    for vehicle, trips in by_vehicle.items():
        block = []
        for t in trips:
            earlier = [e.trip_end_datetime for e in trips if e.trip_start_datetime < t.trip_start_datetime]
            if block and t.trip_start_datetime > block[-1].trip_start_datetime and t.trip_start_datetime >= max(earlier) + 8 * HOUR:
                yield vehicle, block
                block = []
            block.append(t)
        yield vehicle, block


def test_shift_changeovers(silver):
    found = defaultdict(list)
    for vehicle, block in blocks_of(silver):
        length = max(t.trip_end_datetime for t in block) - block[0].trip_start_datetime
        pauses = []
        for t in block:
            earlier = [e.trip_end_datetime for e in block if e.trip_start_datetime < t.trip_start_datetime]
            if earlier and t.trip_start_datetime > max(earlier):
                pauses.append((max(earlier) - t.trip_start_datetime, max(earlier)))
        if 12 * HOUR <= length <= 24 * HOUR and pauses:
            pause, at = min(pauses)
            found[(at.year, at.hour)].append((vehicle, -pause / HOUR))
    in_year = Counter(year for (year, _), ones in found.items() for _ in ones)
    got = {(r.year, r.hour): r for r in shifts.shift_changeovers(silver).collect()}
    assert found and set(got) == set(found)
    for (year, hour), ones in found.items():
        row = got[(year, hour)]
        assert (row.changeovers, row.vehicles) == (len(ones), len({v for v, _ in ones}))
        assert row.share == pytest.approx(len(ones) / in_year[year])
        assert row.mean_pause_hours == pytest.approx(sum(p for _, p in ones) / len(ones)) and row.mean_pause_hours < 8


def test_vehicle_months(silver):
    minutes, months = defaultdict(set), defaultdict(lambda: {"blocks": []})
    first_of = lambda day: dt.date(day.year, day.month, 1)
    for t in silver.where("taxi_id is not null").collect():
        months[(t.taxi_id, first_of(t.trip_date))]
        if not t.duration_plausibility_flag:
            minutes[t.taxi_id] |= {t.trip_start_datetime + i * MINUTE for i in range(t.trip_seconds // 60)}
    for vehicle, covered in minutes.items():
        for m in covered:
            months[(vehicle, first_of(m))].setdefault("minutes", []).append(m)
    for vehicle, block in blocks_of(silver):
        start = block[0].trip_start_datetime
        months[(vehicle, first_of(start))]["blocks"].append((max(t.trip_end_datetime for t in block) - start) / HOUR)
    got = {(r.taxi_id, r.month): r for r in shifts.vehicle_months(silver).collect()}
    assert set(got) == set(months)
    for key, month in months.items():
        covered, blocks, row = month.get("minutes", []), month["blocks"], got[key]
        assert (row.days_worked, row.blocks) == (len({m.date() for m in covered}), len(blocks))
        assert row.longest_block_hours == (max(blocks) if blocks else None)
        assert row.mean_block_hours == (pytest.approx(sum(blocks) / len(blocks)) if blocks else None)
        assert row.night_share == (pytest.approx(sum(not 5 <= m.hour < 17 for m in covered) / len(covered)) if covered else None)


def test_stage_totals(raw, silver):
    got = {(r.month, r.stage): r for r in reports.reconcile_totals(raw).collect()}
    assert {m for m, _ in got} == {dt.date(2022, 12, 1), dt.date(2023, 1, 1)} and len(got) == 12
    total = Counter()
    for (_, stage), row in got.items():
        total[stage] += row.trips
    days = utilization.vehicle_activity_day(silver).agg({"trip_count": "sum"}).first()[0]
    fact = cleaning.trusted_trip_fact(silver)
    assert total == {"delivered": 500, "unique": 480, "silver": silver.count(), "fact": fact.count(), "utilization": days,
                     "map": silver.where("pickup_location is not null").count()}
    january = [t.trip_total or 0 for t in fact.where("trip_date >= '2023-01-01'").collect()]
    row = got[(dt.date(2023, 1, 1), "fact")]
    assert (row.trips, row.revenue) == (len(january), pytest.approx(sum(january)))


def test_a_month_whose_trips_are_all_dropped_keeps_its_stages(spark):
    rows = [raw_trip("k1", start="2023-03-31 23:45"), raw_trip("k1", start="2023-04-01 00:00"), raw_trip("k2", start="2023-05-01 00:00", seconds=None)]
    got = {(r.month.month, r.stage): (r.trips, r.revenue) for r in reports.reconcile_totals(raw_frame(spark, rows)).collect()}
    assert len(got) == 18
    assert got[(4, "delivered")] == (1, 11.0) and got[(4, "unique")] == got[(4, "fact")] == (0, 0.0)
    assert got[(5, "unique")] == (1, 11.0) and got[(5, "silver")] == (0, 0.0) and got[(3, "fact")] == (1, 11.0)


def least_error(x, y):
    """Smallest mean absolute error of a linear fit, by many reweighted fits."""
    weight, best = np.ones(len(y)), np.inf
    for step in range(3000):
        root = np.sqrt(weight)
        off = np.abs(y - x @ np.linalg.lstsq(x * root[:, None], y * root, rcond=None)[0])
        best, weight = min(best, off.mean()), 1 / np.maximum(off, 1e-6)
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_tariffs_have_nearly_the_least_absolute_error(spark, seed):
    random_ = np.random.default_rng(seed)
    rows = []
    for year, n, noise in [(2020, 400, 0.1), (2021, 60, 2.0), (2022, 3, 1.0), (2023, 1, 0.0)]:
        miles, minutes = random_.gamma(2, 3, n), random_.gamma(3, 5, n)
        fare = 3 + seed * miles + 0.4 * minutes + noise * random_.standard_t(2, n)
        fare[::17] += 2000 * (n > 50)
        rows += [(year, *map(float, r)) for r in zip(np.abs(fare) + 0.01, miles, minutes)]
    trips = spark.createDataFrame(rows, "year bigint, fare double, miles double, minutes double")
    rates = tariffs.fit_tariffs(trips)
    for year in (2020, 2021, 2022, 2023):
        data = np.array([r[1:] for r in rows if r[0] == year])
        x, y = np.c_[np.ones(len(data)), data[:, 1:]], data[:, 0]
        least = least_error(x, y)
        assert np.abs(y - x @ rates[year]).mean() <= least + max(0.01 * least, 0.001) + 1e-9


def test_fare_audit(silver):
    got = tariffs.metered_fare_audit(silver).collect()
    for row in got:
        trips = silver.where(f"trip_year = {row.year} and trip_seconds > 0 and trip_miles > 0 and fare > 0").collect()
        over = [(t.fare, row.base_fare + row.fare_per_mile * t.trip_miles + row.fare_per_minute * t.trip_seconds / 60) for t in trips]
        assert (row.trips, row.overcharged_trips) == (len(trips), sum(f >= 2 * e for f, e in over)) and row.overcharged_trips > 0
        assert row.mean_abs_error == pytest.approx(sum(abs(f - e) for f, e in over) / len(over))
        assert row.overcharge == pytest.approx(sum(f - e for f, e in over if f >= 2 * e))
    assert {r.year for r in got} == {2022, 2023}
    assert tariffs.metered_fare_audit(silver.limit(0)).collect() == []


def test_area_features_never_see_their_own_day(spark, named_areas):
    start = dt.date(2022, 11, 1)
    fact = [(1, start + dt.timedelta(days=i)) for i in range(80) for _ in range(i % 7 + 1)] + [(None, start), (9, start)]
    weather = spark.createDataFrame([(start, True, None)], "weather_date date, is_raining boolean, is_snowing boolean")
    holidays = spark.createDataFrame([], "holiday_date date, holiday_name string")

    def features(rows):
        days = area_forecast.area_days(spark.createDataFrame(rows, "pickup_community_area bigint, trip_date date"), named_areas, 2023)
        return area_forecast.area_features(days, weather, holidays)

    both = [{(r.community_area_id, r.trip_date): r for r in features(rows).collect()} for rows in (fact, fact + [(1, start + dt.timedelta(days=79))] * 50)]
    assert len(both[0]) == 3 * 80
    last = (1, start + dt.timedelta(days=79))
    assert both[1][last].actual_trips == both[0][last].actual_trips + 50
    assert all(both[0][last][f] == both[1][last][f] for f in area_forecast.FEATURES)
    assert (both[0][last].lag_1, both[0][last].lag_7, both[0][last].mean_7) == (78 % 7 + 1, 72 % 7 + 1, 4.0)
    model = area_forecast.fit_area_model(features(fact), 2023)
    got = area_forecast.predict_areas(features(fact), model, 2023).collect()
    assert len(got) == 3 * 19 and all(r.predicted_trips >= 0 for r in got)
    assert area_forecast.fit_area_model(features(fact), 2022) is None


def test_area_forecast_beats_last_week(spark, query_dir):
    rows = {(r.community_area_id, r.trip_date): r for r in forecasting.forecast_area_demand(spark, query_dir).collect()}
    week_ago = [(r, rows[(a, d - dt.timedelta(days=7))].actual_trips) for (a, d), r in rows.items() if d >= dt.date(2023, 1, 8)]
    assert sum((r.predicted_trips - r.actual_trips) ** 2 for r, _ in week_ago) < sum((w - r.actual_trips) ** 2 for r, w in week_ago)
    assert sum(r.predicted_trips for r in rows.values()) >= sum(r.actual_trips for r in rows.values()) / 2
