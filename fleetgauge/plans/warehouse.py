"""The whole warehouse build: bronze, silver, checks, gold and forecast, in layer order.

Each table is written before the next layer reads it back, so every gold job
reads parquet rather than recomputing deduplication, and a lost executor only
reruns the tasks of the current table.  Readers see two switches: bronze and silver
together once both are written, and all gold and forecast tables together at the end.
A build stopped between two tables leaves the earlier ones current.  All fourteen
data-quality checks run on the silver and dimension tables plus the
vehicle-day table before gold is written; if any fails, no gold or forecast table
is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import (areas as area_reports, cleaning, dimensions, forecast, marts, quality, reports,
                                  utilization, vehicles)
from fleetgauge.plans import forecasting
from fleetgauge.session import scratch_dir
from fleetgauge.sources import landing, store, tables

# Published tables and the job that returns the same rows.
TABLE_JOBS = {
    "bronze/raw_taxi_trips": "land_raw_trips",
    "bronze/raw_weather": "land_weather",
    "bronze/raw_holidays": "land_holidays",
    "silver/stg_taxi_trips": "build_silver_trips",
    "silver/stg_weather": "build_weather_dimension",
    "silver/stg_holidays": "build_holiday_dimension",
    "gold/dim_weather": "build_weather_dimension",
    "gold/dim_holiday": "build_holiday_dimension",
    "gold/dim_chicago_community_area": "build_area_dimension",
    "gold/fact_taxi_trip": "build_trip_fact",
    "gold/fact_daily_demand": "build_daily_demand",
    "gold/vehicle_activity_day": "build_vehicle_activity_day",
    "gold/overworkers": "build_utilization_report",
    "gold/pickup_geospatial": "build_pickup_geospatial",
    "gold/executive_dashboard": "build_executive_table",
    "gold/holiday_weather_impact": "build_demand_factors",
    "gold/forecast_features": "build_forecast_features",
    "gold/business_insight_1": "build_daily_kpis",
    "gold/business_insight_2": "build_company_daily",
    "gold/tip_earners": "build_vehicle_tips_daily",
    "gold/forecast_dashboard": "build_forecast_report",
    "ml/model_predictions": "score_demand_forecast",
}


@dataclass
class BuildResult:
    """What a build run did: its version id, the check results, and the
    tables it published (layer/name → path)."""
    version: str
    checks: list = field(default_factory=list)
    published: dict = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        return all(row["passed"] for row in self.checks)


class _Layers:
    """Tables that a run has written and not yet released."""

    def __init__(self, spark: SparkSession, root: str, result: BuildResult):
        self.spark, self.root, self.result, self.written = spark, root, result, {}

    def write(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        path = store.write_version(df, self.root, layer, name, self.result.version)
        self.written[f"{layer}/{name}"] = path
        return self.spark.read.parquet(path)

    def release(self) -> None:
        store.release(self.spark, self.root, self.written)
        self.result.published |= self.written
        self.written = {}


def build_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str,
                    model_params: dict = forecasting.MODEL_PARAMS) -> BuildResult:
    """Build every layer from the inputs under ``source_dir`` into
    ``warehouse_dir``; gold and the forecast are published only when every
    check passes."""
    result = BuildResult(version=store.new_version_id())
    tables_of = _Layers(spark, warehouse_dir, result)
    write = tables_of.write

    bronze_trips = write(landing.land_trips(tables.raw_trips(spark, source_dir)), "bronze", "raw_taxi_trips")
    responses = tables.weather_payloads(spark, source_dir).union(tables.weather_refetch_payloads(spark, source_dir))
    raw_weather = write(landing.land_weather(responses), "bronze", "raw_weather")
    raw_holidays = write(landing.land_holidays(tables.holiday_payloads(spark, source_dir)), "bronze", "raw_holidays")

    # Each file holds a range of dates, so date-bounded reads skip the others;
    # the key splits a busy day over several files.
    silver = write(cleaning.clean_trips(bronze_trips).repartitionByRange("trip_date", "unique_key"),
                   "silver", "stg_taxi_trips")
    write(cleaning.rejected_trips(bronze_trips), "silver", "rejected_taxi_trips")
    weather = write(dimensions.clean_weather(raw_weather), "silver", "stg_weather")
    holidays = write(dimensions.clean_holidays(raw_holidays), "silver", "stg_holidays")
    tables_of.release()
    areas = landing.area_dimension(tables.community_areas(spark, source_dir))

    # Written with gold, but checked before any of gold may be released.
    days = write(utilization.vehicle_activity_day(silver), "gold", "vehicle_activity_day")
    result.checks = [r.asDict() for r in quality.quality_results(silver, days, weather, holidays).collect()]
    if not result.passed:
        return result

    fact = write(cleaning.trusted_trip_fact(silver), "gold", "fact_taxi_trip")
    write(weather, "gold", "dim_weather")
    write(holidays, "gold", "dim_holiday")
    write(areas, "gold", "dim_chicago_community_area")
    write(vehicles.vehicle_history(silver), "gold", "dim_vehicle_history")
    daily = write(marts.daily_demand(fact, weather, holidays), "gold", "fact_daily_demand")
    write(utilization.utilization_report(days), "gold", "overworkers")
    write(marts.pickup_geospatial(silver, weather, holidays, areas), "gold", "pickup_geospatial")
    write(marts.executive_table(fact, weather, holidays, areas), "gold", "executive_dashboard")
    write(marts.demand_factors(daily), "gold", "holiday_weather_impact")
    write(marts.daily_metrics(fact), "gold", "forecast_features")
    write(marts.daily_kpis(fact), "gold", "business_insight_1")
    write(marts.company_daily(fact), "gold", "business_insight_2")
    write(marts.vehicle_tips_daily(fact), "gold", "tip_earners")
    write(reports.holiday_impact(daily), "gold", "holiday_impact")
    write(area_reports.travel_times(silver), "gold", "area_travel_times")

    predictions = write(forecasting.predict_holdout(forecast.forecast_dataset(daily), model_params, refit=True),
                        "ml", "model_predictions")
    write(forecast.forecast_report(daily, predictions), "gold", "forecast_dashboard")
    tables_of.release()
    return result


def warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse in a new folder and list its tables: the layer, the job
    that returns the same rows, the rows written, and whether it was published."""
    result = build_warehouse(spark, source_dir, scratch_dir(spark, "warehouse"))
    rows = []
    for table, job in TABLE_JOBS.items():
        path = result.published.get(table)
        rows.append((table.split("/")[0], job, spark.read.parquet(path).count() if path else 0, path is not None))
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, published boolean")
