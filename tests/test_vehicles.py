"""Company history, driving in any 24 hours and supply by hour, against counts of single seconds."""

import datetime as dt
import re
from collections import defaultdict

import numpy as np
import pytest

from fleetgauge.operators import cleaning, vehicles
from tests.builders import raw_frame, raw_trip
from tests.test_utilization import BASE, random_intervals, silver_frame

DAY = 86400


def covered_seconds(trips, days=8):
    """One flag per second and vehicle from ``BASE`` on."""
    seconds = defaultdict(lambda: np.zeros(days * DAY, bool))
    for _, vehicle, start, length in trips:
        if length:
            first = int((start - BASE).total_seconds())
            seconds[vehicle][first:first + length] = True
    return seconds


def trips_with_midnights(seed):
    midnight = BASE + dt.timedelta(days=2)
    return random_intervals(seed, n=25) + [
        ("m1", "M", midnight - dt.timedelta(hours=1), 3600), ("m2", "M", midnight, 7200),
        ("m3", "M", midnight + dt.timedelta(hours=20), 5 * 3600), ("m4", "M", midnight + dt.timedelta(hours=24), 3600),
        ("l1", "L", BASE + dt.timedelta(hours=1), 30 * 3600), ("z1", "Z", BASE, 0)]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_busiest_window_equals_a_count_of_seconds(spark, seed):
    trips = trips_with_midnights(seed)
    got = {r.taxi_id: r for r in vehicles.rolling_day_activity(silver_frame(spark, trips)).collect()}
    seconds = covered_seconds(trips)
    assert set(got) == set(seconds)
    for vehicle, flags in seconds.items():
        total = np.concatenate([[0], np.cumsum(np.concatenate([flags, np.zeros(DAY, bool)]))])
        anywhere = total[DAY:] - total[:-DAY]
        starts = np.flatnonzero(flags & ~np.concatenate([[False], flags[:-1]]))
        best = starts[np.argmax(anywhere[starts])]
        row = got[vehicle]
        assert row.max_active_hours == anywhere.max() / 3600, vehicle
        assert row.window_start == BASE + dt.timedelta(seconds=int(best)), vehicle
        assert row.days_over_limit == len({s // DAY for s in starts if anywhere[s] > 12 * 3600}), vehicle
    assert got["L"].max_active_hours == 24.0


def test_pieces_of_a_vehicle_day_are_sorted_once(spark):
    """Each sort of them holds a long vehicle id per piece in memory."""
    plan = vehicles.rolling_day_activity(silver_frame(spark, trips_with_midnights(1)))._jdf.queryExecution().sparkPlan().toString()
    by_day = [line for line in plan.splitlines() if re.search(r"\bWindow \[.*windowspecdefinition\(taxi_id#\d+, day#\d+", line)]
    assert len(by_day) == 1


def test_window_length_is_checked(spark):
    with pytest.raises(ValueError, match="window_hours"):
        vehicles.rolling_day_activity(silver_frame(spark, trips_with_midnights(1)), window_hours=25)


@pytest.mark.parametrize("seed", [5, 6])
def test_supply_equals_a_count_of_seconds(spark, seed):
    trips = trips_with_midnights(seed)
    got = {(r.activity_date, r.hour): r for r in vehicles.fleet_supply_by_hour(silver_frame(spark, trips)).collect()}
    flags = np.array(list(covered_seconds(trips).values())).reshape(-1, 8 * 24, 3600)
    started = defaultdict(int)
    for _, _, start, _ in trips:
        started[int((start - BASE).total_seconds()) // 3600] += 1
    want = {}
    for hour in range(8 * 24):
        out = flags[:, hour]
        if out.any() or started[hour]:
            at = BASE + dt.timedelta(hours=hour)
            want[(at.date(), at.hour)] = (out.any(axis=1).sum(), out.sum() / 3600, out.sum(axis=0).max(), started[hour])
    assert {k: (r.active_vehicles, r.busy_vehicle_hours, r.peak_vehicles, r.trips_started) for k, r in got.items()} == want


def test_company_periods(spark):
    def trips(vehicle, day, *companies):
        return [raw_trip(f"{vehicle}{day}{i}", taxi=vehicle, start=f"2023-05-{day:02d} {10 + i}:00", company=c)
                for i, c in enumerate(companies)]
    rows = (
        trips("back", 1, "Acme") + trips("back", 3, "Beta", "Beta", "Acme") + trips("back", 9, "acme ")
        + trips("same", 1, "Acme") + trips("same", 20, " ACME")
        + trips("tie", 1, "Beta", "Acme") + trips("tie", 2, "Beta", "Beta", "Acme", "Acme", "Aaa")
        + trips("gap", 1, "Acme") + trips("gap", 2, None, "unknown", " ", None) + trips("gap", 3, "Acme")
        + trips("none", 1, None) + trips(None, 1, "Acme"))
    periods = vehicles.vehicle_history(cleaning.clean_trips(raw_frame(spark, rows), labels=False)).collect()
    may = lambda day: day and dt.date(2023, 5, day)
    assert {tuple(p) for p in periods} == {(v, c, may(a), may(b), b is None) for v, c, a, b in [
        ("back", "ACME", 1, 2), ("back", "BETA", 3, 8), ("back", "ACME", 9, None), ("same", "ACME", 1, None),
        ("tie", "ACME", 1, None), ("gap", "ACME", 1, None)]}
