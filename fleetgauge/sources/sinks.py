"""File sinks whose output is read back: CSV predictions and research exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetgauge import schemas


def predictions_csv_roundtrip(scored: DataFrame, path: str) -> DataFrame:
    """Write scored rows as CSV with a header (dates as ISO text) and read
    them back under the declared predictions schema."""
    out = scored.withColumn("trip_date", F.date_format("trip_date", "yyyy-MM-dd"))
    out.select(*schemas.PREDICTIONS.names).write.mode("errorifexists").option("header", True).csv(path)
    return scored.sparkSession.read.schema(schemas.PREDICTIONS).option("header", True).csv(path)


def export_sources(catalog: DataFrame, summary: DataFrame, out_dir: str) -> DataFrame:
    """Write ``sources_json`` (one record per catalogue row, lists kept),
    ``sources_csv`` (lists joined, with a header) and ``crawl_summary_json``
    under ``out_dir``.

    The catalogue is computed once, into the JSON files; the CSV and the
    returned rows are derived from those files, so all three agree.
    """
    from fleetgauge.operators.research import flatten_catalog

    spark = catalog.sparkSession
    catalog.write.mode("errorifexists").options(**TIMESTAMPS).json(f"{out_dir}/sources_json")
    written = read_exported_json(spark, f"{out_dir}/sources_json", catalog.schema)
    flat = flatten_catalog(written)
    flat.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(f"{out_dir}/sources_csv")
    summary.write.mode("errorifexists").json(f"{out_dir}/crawl_summary_json")
    return flat


# Timestamps are written in full, to the microsecond.
TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# CSV dialect of exported files: header row, RFC 4180 quote doubling, records
# that may span lines inside quotes, and NULL written as \N so that empty
# text and a missing value stay distinct when the file is read back.
CSV_WRITE_OPTIONS = {"header": True, "escape": '"', "nullValue": "\\N", **TIMESTAMPS}
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": True}


def read_exported_json(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**TIMESTAMPS).json(path)


def read_exported_csv(spark, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
