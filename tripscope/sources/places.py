"""Tables laid out by place, so that a study of a small area reads few files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.sources.sinks import write_parquet

_BITS = 24  # along each axis: steps of about two metres
FEWEST_FILES = 256
ROWS_PER_FILE = 2_000_000


def morton_key(lon: str, lat: str) -> Column:
    """One number from the alternating bits of both coordinates; close numbers are close places."""
    def steps(value: str, least: float, width: float) -> Column:
        step = F.floor((F.col(value) - least) / width * 2**_BITS).cast("bigint")
        return F.greatest(F.least(step, F.lit(2**_BITS - 1)), F.lit(0))

    def bit(steps: Column, i: int) -> Column:
        return F.shiftleft(F.shiftright(steps, i).bitwiseAND(F.lit(1)), 2 * i)

    x, y = steps(lon, -180.0, 360.0), steps(lat, -90.0, 180.0)
    return reduce(Column.bitwiseOR, [F.shiftleft(bit(x, i), 1).bitwiseOR(bit(y, i)) for i in range(_BITS)])


def write_by_place(rows: DataFrame, path: str, lon: str, lat: str, key: str) -> DataFrame:
    """Write ``rows`` as files of places close together, with a table of each file's box beside them.

    Ranges of places are cut where the rows are, so crowded places get more files; ``key``
    splits rows at one position. Returns the stored rows.
    """
    files = max(FEWEST_FILES, -(-rows.count() // ROWS_PER_FILE))
    stored = write_parquet(rows.repartitionByRange(files, morton_key(lon, lat), F.col(key)), f"{path}/rows")
    write_parquet(stored.groupBy(F.input_file_name().alias("file")).agg(
        F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"), F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat"),
        F.count(F.lit(1)).alias("rows")), f"{path}/boxes")
    return stored


def files_in_area(spark: SparkSession, path: str, area: tuple[float, float, float, float]) -> list[str]:
    """Files whose box meets the area (least lon, greatest lon, least lat, greatest lat)."""
    west, east, south, north = area
    boxes = spark.read.parquet(f"{path}/boxes").filter(
        (F.col("min_lon") <= east) & (F.col("max_lon") >= west) & (F.col("min_lat") <= north) & (F.col("max_lat") >= south))
    return [row.file for row in boxes.select("file").collect()]


def read_area(spark: SparkSession, path: str, lon: str, lat: str, area: tuple[float, float, float, float]) -> DataFrame:
    """Rows within the area, bounds included, read only from files that may hold some."""
    west, east, south, north = area
    files, schema = files_in_area(spark, path, area), spark.read.parquet(f"{path}/rows").schema
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    return rows.filter(F.col(lon).between(west, east) & F.col(lat).between(south, north))
