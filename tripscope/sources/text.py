"""Text exchange forms that older jobs, maps and the geocoder read and write.

Every reader scans a whole folder (all part files), declares its schema, and
parses with native expressions; malformed lines become NULLs or are filtered,
never exceptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripscope.functions.temporal import parse_trip_time

CLEAN_TEXT_COLUMNS = [
    "pickup_ts", "dropoff_ts", "passenger_count", "distance",
    "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "fare",
]
CATALOGUE_TEXT_COLUMNS = ["restaurant_id", "name", "address", "lat", "lon", "phone", "cuisine", "grade"]
FARE_REQUEST_COLUMNS = [
    "weekday", "slot_label", "pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon", "distance",
]
_TEXT_CSV = {
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _num(c: str) -> F.Column:
    """A number as text that parses back to the same double."""
    return F.col(c).cast("string")


def clean_trip_lines(clean: DataFrame, wrapped: bool = False) -> DataFrame:
    """Nine-field headerless CSV lines; ``wrapped`` puts each line in '(' and ')'."""
    # A zone-less timestamp cast to text is 'yyyy-MM-dd HH:mm:ss' with no zone involved.
    line = F.concat_ws(
        ",",
        F.col("pickup_ts").cast("string"), F.col("dropoff_ts").cast("string"),
        F.col("passenger_count").cast("string"),
        *[_num(c) for c in CLEAN_TEXT_COLUMNS[3:]],
    )
    if wrapped:
        line = F.concat(F.lit("("), line, F.lit(")"))
    return clean.select(line.alias("value"))


def write_clean_trips_text(clean: DataFrame, path: str, wrapped: bool = False) -> None:
    clean_trip_lines(clean, wrapped).write.text(path)


def read_clean_trips_text(spark: SparkSession, path: str) -> DataFrame:
    """Read nine-field trips, plain or in parentheses; one '(' and one ')' go only if present."""
    raw = spark.read.text(path)
    body = F.regexp_replace(F.regexp_replace(F.col("value"), r"^\(", ""), r"\)$", "")
    f = F.split(body, ",", -1)
    return raw.filter(F.size(f) == 9).select(
        parse_trip_time(f[0]).alias("pickup_ts"),
        parse_trip_time(f[1]).alias("dropoff_ts"),
        f[2].try_cast("int").alias("passenger_count"),
        *[f[i].try_cast("double").alias(c) for i, c in enumerate(CLEAN_TEXT_COLUMNS[3:], start=3)],
    )


# What stands for a character that would break a line or a field.
BREAKS = {"\\": "\\s", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def escape_breaks(text: F.Column) -> F.Column:
    """Keep a text on one line and in one field."""
    for raw, escaped in BREAKS.items():
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def unescape_breaks(text: F.Column) -> F.Column:
    for raw, escaped in reversed(BREAKS.items()):
        text = F.replace(text, F.lit(escaped), F.lit(raw))
    return text


def write_catalogue_text(catalogue: DataFrame, path: str, parts: int | None = None) -> None:
    """Eight-field headerless TSV; tabs, line breaks and backslashes within fields are escaped."""
    df = catalogue.select(*(escape_breaks(F.col(c)).alias(c) if kind == "string" else c
                            for c, kind in catalogue.select(*CATALOGUE_TEXT_COLUMNS).dtypes))
    if parts:
        df = df.repartition(parts)
    df.write.options(**_TEXT_CSV).option("sep", "\t").csv(path)


def read_catalogue_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every part file of a catalogue TSV folder into typed columns; a line that doesn't fit is an error."""
    schema = ("restaurant_id string, name string, address string, lat double, lon double, "
              "phone string, cuisine string, grade string")
    rows = spark.read.schema(schema).options(**_TEXT_CSV).option("sep", "\t").option("mode", "FAILFAST").csv(path)
    return rows.select(*(unescape_breaks(F.col(c)).alias(c) if kind == "string" else c for c, kind in rows.dtypes))


def cuisine_index_lines(index: DataFrame) -> DataFrame:
    """One line per cuisine: the cuisine, then tab-separated 'name,lat,lon' items."""
    items = F.transform(
        F.col("members"),
        lambda m: F.concat_ws(",", escape_breaks(m["name"]), m["lat"].cast("string"), m["lon"].cast("string")),
    )
    return index.select(F.concat_ws("\t", escape_breaks(F.col("cuisine")), F.array_join(items, "\t")).alias("value"))


def write_cuisine_index_text(index: DataFrame, path: str) -> None:
    cuisine_index_lines(index).write.text(path)


def read_cuisine_index_text(spark: SparkSession, path: str) -> DataFrame:
    """Member rows from cuisine index lines; lat and lon are each item's last two fields.

    Reading coordinates from the end keeps names that contain commas whole.
    """
    parts = F.split(F.col("value"), "\t", -1)
    lines = spark.read.text(path).select(
        unescape_breaks(parts[0]).alias("cuisine"), F.slice(parts, 2, F.size(parts) - 1).alias("items")
    )
    item = F.explode("items").alias("item")
    rows = lines.select("cuisine", item)
    f = F.split(F.col("item"), ",", -1)
    n = F.size(f)
    return rows.filter(n >= 3).select(
        "cuisine",
        unescape_breaks(F.array_join(F.slice(f, 1, n - 2), ",")).alias("name"),
        F.element_at(f, -2).try_cast("double").alias("lat"),
        F.element_at(f, -1).try_cast("double").alias("lon"),
    )


def hotspot_line() -> F.Column:
    """'[lon,lat]' text of a centre, longitude first."""
    return F.concat(F.lit("["), _num("lon"), F.lit(","), _num("lat"), F.lit("]"))


def hotspot_lines(centres: DataFrame) -> DataFrame:
    return centres.select(hotspot_line().alias("value"))


def write_hotspots_text(centres: DataFrame, path: str, parts: int | None = None,
                        by: list[str] | None = None) -> None:
    """'[lon,lat]' lines; with ``by`` one folder per group (for example per hour)."""
    lines = centres.select(*(by or []), hotspot_line().alias("value"))
    if parts:
        lines = lines.repartition(parts)
    writer = lines.write.partitionBy(*by) if by else lines.write
    writer.text(path)


def read_hotspots_text(spark: SparkSession, path: str) -> DataFrame:
    """Read '[lon,lat]' lines; brackets and surrounding spaces are removed."""
    body = F.regexp_replace(F.col("value"), r"[\[\]\s]", "")
    f = F.split(body, ",", -1)
    return spark.read.text(path).filter(F.size(f) == 2).select(
        f[0].try_cast("double").alias("lon"), f[1].try_cast("double").alias("lat")
    ).filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def fare_request_lines(requests: DataFrame) -> DataFrame:
    """Seven-field CSV lines: weekday, slot_label and five numbers."""
    return requests.select(
        F.concat_ws(",", "weekday", "slot_label", *[_num(c) for c in FARE_REQUEST_COLUMNS[2:]]).alias("value")
    )


def read_fare_requests_text(spark: SparkSession, path: str) -> DataFrame:
    """Keep only lines of exactly seven fields whose five numbers parse."""
    f = F.split(F.col("value"), ",", -1)
    nums = [f[i].try_cast("double") for i in range(2, 7)]
    ok = F.size(f) == 7
    for v in nums:
        ok = ok & v.isNotNull()
    return spark.read.text(path).filter(ok).select(
        f[0].alias("weekday"), f[1].alias("slot_label"),
        *[v.alias(c) for v, c in zip(nums, FARE_REQUEST_COLUMNS[2:])],
    )


def write_address_text(addresses: DataFrame, path: str) -> None:
    """Addresses for the geocoder, one per line."""
    addresses.select(F.col("address").alias("value")).write.text(path)


def read_geocodes_text(spark: SparkSession, path: str) -> DataFrame:
    """Geocoder answers from 'address,lat,lon' lines; the address may hold commas, a missing coordinate is NULL."""
    fields = F.split("value", ",", -1)
    n = F.size(fields)
    return spark.read.text(path, lineSep="\n").filter(n >= 3).select(
        F.array_join(F.slice(fields, 1, n - 2), ",").alias("address"),
        F.trim(F.element_at(fields, -2)).try_cast("double").alias("lat"),
        F.trim(F.element_at(fields, -1)).try_cast("double").alias("lon"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as (source_file, line_no, line) rows for the line classifiers.

    Only a line feed ends a line, so carriage returns stay. Lines are numbered from
    1 within their file, however the scan divides it: a first pass counts the lines
    of each piece of a file, and a piece starts after all lines of those before it.
    """
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(path, lineSep="\n").select(
        name.alias("source_file"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"), F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    pieces = lines.groupBy("file", "piece").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(
        "file", "piece", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(shifts, ["file", "piece"]).select(
        "source_file", (F.col("place") + F.col("shift")).alias("line_no"), "line")
