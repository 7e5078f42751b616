import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import cleaning
from tests.builders import local_instant, raw_frame, raw_trip

# (fare, miles, seconds, fare reason, duration reason, in the trusted fact)
FLAG_CASES = [
    (None, 2.0, 600, "MISSING_FARE", None, False),
    (1000.0, 0.9, 1799, "HIGH_FARE_SHORT_TRIP", None, False),
    (1000.0, 1.0, 1799, None, None, True),
    (1000.0, 0.9, 1800, None, None, True),
    (5000.0, 0.9, 600, "HIGH_FARE_SHORT_TRIP", None, False),
    (5000.0, 4.9, 600, "EXTREME_FARE_SHORT_DISTANCE", None, False),
    (5000.0, 5.0, 600, None, None, True),
    (5000.0, None, 7200, None, None, True),
    (10.0, 5.9, 7200, None, "IMPLAUSIBLE_SPEED", False),
    (10.0, 6.0, 7200, None, None, True),
    (10.0, 0.0, 7199, None, None, True),
    (10.0, 0.0, 0, None, "ZERO_DURATION", True),
    (10.0, 100.0, 43201, None, "LONG_TRIP", True),
    (10.0, 1.0, 43201, None, "IMPLAUSIBLE_SPEED", False),
]


def test_flag_rules_and_fact_membership(spark):
    rows = [raw_trip(f"K{i}", fare=f, miles=m, seconds=s) for i, (f, m, s, *_rest) in enumerate(FLAG_CASES)]
    silver = cleaning.clean_trips(raw_frame(spark, rows))
    got = {r.unique_key: r for r in silver.collect()}
    fact_keys = {r.unique_key for r in cleaning.trusted_trip_fact(silver).collect()}
    for i, (_, _, _, fare_reason, dur_reason, in_fact) in enumerate(FLAG_CASES):
        r = got[f"K{i}"]
        assert r.fare_anomaly_reason == fare_reason, i
        assert r.fare_anomaly_flag == (fare_reason is not None)
        assert r.duration_plausibility_reason == dur_reason, i
        assert r.duration_plausibility_flag == (dur_reason == "IMPLAUSIBLE_SPEED")
        assert (f"K{i}" in fact_keys) == in_fact, i


def test_dedup_runs_before_validity_and_breaks_ties(spark):
    rows = [
        # Earliest copy has no end, so the key is lost although a later copy is valid.
        raw_trip("LOST", start="2023-05-01 10:00", trip_end_timestamp=None),
        raw_trip("LOST", start="2023-05-01 10:15"),
        # Same start: the copy with the smaller fare wins after the end time ties.
        raw_trip("TIE", start="2023-05-01 11:00", fare=12.0),
        raw_trip("TIE", start="2023-05-01 11:00", fare=11.0),
        # Exact duplicate rows collapse into one.
        raw_trip("SAME", start="2023-05-01 12:00"),
        raw_trip("SAME", start="2023-05-01 12:00"),
        # End before start is invalid.
        raw_trip("BACKWARDS", start="2023-05-01 13:00", trip_end_timestamp=local_instant("2023-05-01 12:45")),
    ]
    silver = cleaning.clean_trips(raw_frame(spark, rows))
    got = {r.unique_key: r for r in silver.collect()}
    assert set(got) == {"TIE", "SAME"}
    assert got["TIE"].fare == 11.0
    assert silver.count() == 2


def test_localisation_and_calendar_parts(spark):
    rows = [raw_trip("DST", start="2023-03-12 01:30", seconds=3600),
            raw_trip("NYE", start="2022-12-31 23:30", seconds=3600)]
    got = {r.unique_key: r for r in cleaning.clean_trips(raw_frame(spark, rows)).collect()}
    dst = got["DST"]
    assert dst.trip_start_datetime == dt.datetime(2023, 3, 12, 1, 30)
    assert dst.trip_end_datetime_exact == dt.datetime(2023, 3, 12, 2, 30)
    assert dst.trip_day_of_week == 1 and dst.trip_hour == 1
    nye = got["NYE"]
    assert (nye.trip_date, nye.trip_year, nye.trip_month, nye.trip_day) == (dt.date(2022, 12, 31), 2022, 12, 31)


def test_labels_rank_within_company(spark):
    rows = [
        raw_trip("a", taxi="B", company="Acme"), raw_trip("b", taxi="A", company="Acme"),
        raw_trip("c", taxi=None, company="Acme"), raw_trip("d", taxi="A", company="Acme "),
        raw_trip("e", taxi="Z", company=None), raw_trip("f", taxi="A", company="Beta"),
    ]
    labels = {(r.company, r.taxi_id): r.taxi_label
              for r in cleaning.label_vehicles(cleaning.kept_trips(raw_frame(spark, rows))).collect()}
    assert labels[("Acme", None)] == "Unknown Taxi"
    assert labels[("Acme", "A")] == "Acme - Taxi 0002"
    assert labels[("Acme", "B")] == "Acme - Taxi 0003"
    assert labels[("Acme ", "A")] == "Acme  - Taxi 0001"
    assert labels[("Unknown", "Z")] == "Unknown - Taxi 0001"
    assert labels[("Beta", "A")] == "Beta - Taxi 0001"


def test_label_rank_is_cut_to_four_characters(spark):
    rows = [raw_trip(f"k{i}", taxi=f"T{i:05d}", company="Big") for i in range(10001)]
    labels = cleaning.label_vehicles(cleaning.kept_trips(raw_frame(spark, rows)))
    last = labels.where(F.col("taxi_id") == "T10000").first()
    assert last.taxi_label == "Big - Taxi 1000"


def test_silver_schema_matches_declared_columns(spark, small_dir):
    from fleetgauge.plans import trips
    silver = trips.build_silver_trips(spark, small_dir)
    assert silver.columns == cleaning.SILVER_COLUMNS
    types = dict(silver.dtypes)
    assert types["trip_start_datetime"] == "timestamp_ntz" and types["trip_year"] == "bigint"
    assert silver.groupBy("unique_key").count().where("count > 1").count() == 0


@pytest.mark.parametrize("session_zone", ["UTC", "America/Chicago", "Asia/Tokyo", "Europe/Berlin"])
def test_localisation_does_not_depend_on_session_zone(spark, session_zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        r = cleaning.clean_trips(raw_frame(spark, [raw_trip("Z", start="2023-07-04 21:15")])).first()
        assert r.trip_start_datetime == dt.datetime(2023, 7, 4, 21, 15)
        assert r.trip_date == dt.date(2023, 7, 4)
        # Two instants an hour apart, in the hour that Berlin's clocks show twice.
        rows = [raw_trip(str(h), start=dt.datetime(2023, 10, 29, h, 30, tzinfo=dt.timezone.utc)) for h in (0, 1)]
        autumn = cleaning.clean_trips(raw_frame(spark, rows)).orderBy("unique_key").collect()
        assert [r.trip_start_datetime.hour for r in autumn] == [19, 20]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_anomaly_profile_is_one_scan_of_the_parts(spark, query_dir, capsys):
    from fleetgauge.operators import profiling
    from fleetgauge.plans import profiles
    raw = profiles.land_raw_trips(spark, query_dir)
    combined = profiling.anomaly_profile(raw)
    row = combined.first().asDict()
    for part in (profiling.profile_validity, profiling.profile_quantiles, profiling.profile_thresholds,
                 profiling.profile_rule_hits, profiling.profile_revenue_tail):
        for k, v in part(raw).first().asDict().items():
            assert row[k] == v, k
    assert len(combined.columns) == 69
    capsys.readouterr()
    combined.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1


def test_fill_defaults_only_replaces_nulls(spark):
    df = spark.createDataFrame([(None, "Card", None), ("Co", None, True)], "company string, payment_type string, f boolean")
    got = cleaning.fill_defaults(df, {"company": "Unknown", "payment_type": "Unknown", "f": False}).collect()
    assert [tuple(r) for r in got] == [("Unknown", "Card", False), ("Co", "Unknown", True)]


def test_rejected_and_silver_rows_add_up_to_the_delivered_ones(spark, query_dir):
    early = local_instant("2023-05-01 09:45")
    rows = [
        raw_trip("GOOD"), raw_trip("SAME"), raw_trip("SAME"), raw_trip("SAME"),
        raw_trip("NO_END", trip_end_timestamp=None, trip_seconds=None), raw_trip("NO_LENGTH", trip_seconds=None),
        raw_trip("BACK", trip_end_timestamp=early), raw_trip("BACK", start="2023-05-01 11:00"),
        raw_trip("COPY", fare=1.0), raw_trip("COPY", fare=2.0, trip_end_timestamp=None),
        raw_trip("COPY", start="2023-05-01 12:00", trip_end_timestamp=None),
        raw_trip(None), raw_trip(None), raw_trip("FLAGGED", fare=None),
    ]
    rejected = cleaning.rejected_trips(raw_frame(spark, rows)).collect()
    assert sorted((str(r.unique_key), r.reject_reason) for r in rejected) == sorted([
        ("SAME", "DUPLICATE_KEY"), ("SAME", "DUPLICATE_KEY"), ("NO_END", "MISSING_END"), ("NO_LENGTH", "MISSING_DURATION"),
        ("BACK", "END_BEFORE_START"), ("BACK", "DUPLICATE_KEY"), ("COPY", "MISSING_END"), ("COPY", "DUPLICATE_KEY"),
        ("COPY", "DUPLICATE_KEY"), ("None", "DUPLICATE_KEY")])
    assert {r.fare for r in rejected if r.unique_key == "COPY" and r.reject_reason == "DUPLICATE_KEY"} == {1.0, 10.0}

    from fleetgauge.plans import trips
    for folder in (query_dir, query_dir.replace("sf0.01", "odd")):
        raw = trips.land_raw_trips(spark, folder)
        lost = trips.quarantine_rejected_trips(spark, folder)
        kept = trips.unlabelled_trips(spark, folder).count()
        assert lost.columns == [*raw.columns, "reject_reason"] and lost.count() + kept == raw.count()
        assert lost.drop("reject_reason").exceptAll(raw).isEmpty()


@pytest.mark.parametrize("bits", [64, 1 << 12, 1 << 26])
def test_deduplication_does_not_depend_on_the_bitmap(spark, query_dir, bits):
    from fleetgauge.plans import trips
    raw = trips.land_raw_trips(spark, query_dir)
    single, repeated = cleaning.split_repeats(raw, bits=bits)
    split = single.unionByName(cleaning.first_copies(repeated))
    whole = cleaning.first_copies(raw)
    assert split.exceptAll(whole).isEmpty() and split.count() == whole.count()
    if bits == 1 << 26:
        copies = raw.groupBy("unique_key").count().where("count > 1").agg(F.sum("count")).first()[0]
        assert copies <= repeated.count() < 1.1 * copies


def test_ids_with_one_beginning_are_numbered_in_many_ranges(spark, capsys):
    ids = [f"the-same-long-beginning-{i:06d}" for i in range(5000)]
    rows = [(None, None)] + [("Big", i) for i in ids] + [("Big", None), ("Small", "x")]
    labels = cleaning.label_vehicles(spark.createDataFrame(rows, "company string, taxi_id string")).collect()
    assert {r.taxi_id: r.taxi_label for r in labels if r.company == "Big"} == {None: "Unknown Taxi"} | {
        id_: f"Big - Taxi {str(n).zfill(4)[:4]}" for n, id_ in enumerate(ids, 2)}
    assert [r.taxi_label for r in labels if r.company == "Small"] == ["Small - Taxi 0001"]
