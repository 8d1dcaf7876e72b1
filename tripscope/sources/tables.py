"""Named input tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.sources.schemas import TABLE_SCHEMAS

TAXI_TRIPS = "taxi_trips"
TRIP_LINES = "trip_lines"
INSPECTIONS = "inspections"
INSPECTION_LINES = "inspection_lines"
GEOCODES = "geocodes"
HOTSPOT_CENTRES = "hotspot_centres"
USER_REQUESTS = "user_requests"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table with its declared schema; pruning and filters reach the scan."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(tables_dir, name))
