import json
import os

import pytest
from pyspark.sql import functions as F

from fleetgauge.plans import forecasting, trips, warehouse
from fleetgauge.sources import store

FEW_TREES = {**forecasting.MODEL_PARAMS, "num_trees": 2}


def _copy_inputs(spark, src, dst, weather_fix=False, bad_trip=False):
    for t in ["taxi_trips", "weather_payloads", "weather_refetch_payloads", "holiday_payloads", "community_areas",
              "search_result_pages", "fetched_pages"]:
        df = spark.read.parquet(os.path.join(src, f"{t}.parquet"))
        if t == "weather_payloads" and weather_fix:
            # Made-up weather for the test: every day of the range with complete values.
            days = [f"2013-01-{d:02d}" for d in range(1, 32)]
            body = json.dumps({"daily": {"time": days, "temperature_2m_max": [5.0] * 31,
                                         "temperature_2m_min": [1.0] * 31, "temperature_2m_mean": [3.0] * 31,
                                         "precipitation_sum": [0.0] * 31, "snowfall_sum": [0.0] * 31,
                                         "wind_speed_10m_max": [10.0] * 31}})
            df = df.limit(1).withColumn("body", F.lit(body))
        if t == "weather_refetch_payloads":
            df = df.limit(0)
        if t == "taxi_trips" and bad_trip:
            df = df.unionByName(df.limit(1).withColumn("unique_key", F.lit("NEGATIVE"))
                                .withColumn("trip_total", F.lit(-5.0)))
        df.write.parquet(os.path.join(dst, f"{t}.parquet"))


def test_gate_blocks_gold_and_keeps_previous_version(spark, small_dir, tmp_folder):
    good_src, bad_src, wh = (os.path.join(tmp_folder, n) for n in ("good", "bad", "warehouse"))
    _copy_inputs(spark, small_dir, good_src, weather_fix=True)
    _copy_inputs(spark, small_dir, bad_src, weather_fix=True, bad_trip=True)

    first = warehouse.build_warehouse(spark, good_src, wh, FEW_TREES)
    assert first.passed, first.checks
    assert set(warehouse.TABLE_JOBS) <= set(first.published)
    silver = store.read_published(spark, wh, "silver", "stg_taxi_trips")
    assert silver.dtypes == trips.build_silver_trips(spark, good_src).dtypes
    files = silver.select("trip_year", "trip_month", F.input_file_name()).distinct().groupBy(
        "trip_year", "trip_month").agg(F.count("*").alias("n"))
    assert files.agg(F.max("n")).first()[0] <= 2
    fact_v1 = store.current_version(spark, wh, "gold", "fact_taxi_trip")
    assert fact_v1 is not None and "gold/vehicle_activity_day" in first.published

    second = warehouse.build_warehouse(spark, bad_src, wh, FEW_TREES)
    assert not second.passed
    failed = {c["check_name"] for c in second.checks if not c["passed"]}
    assert failed == {"check_trip_total"}
    assert not any(k.startswith("gold/") for k in second.published)
    assert store.current_version(spark, wh, "gold", "fact_taxi_trip") == fact_v1
    # Silver was republished from the new input; readers see the newer version.
    silver = store.read_published(spark, wh, "silver", "stg_taxi_trips")
    assert silver.where("unique_key = 'NEGATIVE'").count() == 1


def test_unmarked_version_is_never_read(spark, tmp_folder):
    root = os.path.join(tmp_folder, "wh")
    store.publish_table(spark.range(3), root, "gold", "t", "20200101000000000000-aaaaaaaa")
    # A later version folder without a commit marker, as a stopped run leaves it.
    os.makedirs(os.path.join(store.table_path(root, "gold", "t"), "v=20300101000000000000-bbbbbbbb"))
    assert store.read_published(spark, root, "gold", "t").count() == 3


def test_stopped_build_leaves_every_earlier_gold_table_current(spark, small_dir, tmp_folder, monkeypatch):
    source, root = (os.path.join(tmp_folder, n) for n in ("source", "warehouse"))
    _copy_inputs(spark, small_dir, source, weather_fix=True)
    assert warehouse.build_warehouse(spark, source, root, FEW_TREES).passed
    before = store.current_versions(spark, root)

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr(warehouse.marts, "daily_kpis", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.build_warehouse(spark, source, root, FEW_TREES)
    after = store.current_versions(spark, root)
    # The stopped run had written several gold tables by then.
    assert len(os.listdir(os.path.join(root, "gold", "fact_taxi_trip"))) == 2
    assert {t for t in after if after[t] != before[t]} == {t for t in before if t.startswith(("bronze/", "silver/"))}


def test_releases_of_different_tables_do_not_undo_each_other(spark, tmp_folder):
    first = {f"gold/{n}": store.write_version(spark.range(1), tmp_folder, "gold", n) for n in "ab"}
    assert store.current_version(spark, tmp_folder, "gold", "a") is None
    store.release(spark, tmp_folder, first)
    newer = store.publish_table(spark.range(2), tmp_folder, "gold", "b")
    assert store.current_versions(spark, tmp_folder) == first | {"gold/b": newer}
    with pytest.raises(FileNotFoundError):
        store.read_published(spark, tmp_folder, "gold", "c")
