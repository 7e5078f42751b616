"""Read the input tables of a source folder under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetgauge import schemas


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` with its declared schema.

    Parquet keeps column pruning and predicate pushdown, so a job that needs
    three trip columns reads three columns.  A table without one of its
    declared columns is an error; Spark alone would read NULLs in its place.
    """
    schema, path = schemas.INPUTS[name], f"{source_dir.rstrip('/')}/{name}.parquet"
    require_columns(spark, path, schema.names)
    return spark.read.schema(schema).parquet(path)


def require_columns(spark: SparkSession, path: str, names: list[str]) -> None:
    """Raise an error that names the columns missing from a parquet table."""
    missing = sorted(set(names) - set(spark.read.parquet(path).columns))
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def raw_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "taxi_trips")


def weather_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "weather_payloads")


def weather_refetch_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "weather_refetch_payloads")


def holiday_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "holiday_payloads")


def community_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "community_areas")


def search_result_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "search_result_pages")


def fetched_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "fetched_pages")
