"""Delivery-file reports: how late trips reach the monthly files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.temporal import wall_clock_seconds

_MONTH = r"(\d{4})_(\d{2})"


def file_month_start(source_file: str = "source_file"):
    """First day of the month named 'yyyy_MM' in a delivery file name, as timestamp_ntz."""
    y = F.regexp_extract(F.col(source_file), _MONTH, 1)
    m = F.regexp_extract(F.col(source_file), _MONTH, 2)
    return F.try_make_timestamp_ntz(
        F.when(y != "", y.cast("int")), F.when(m != "", m.cast("int")), F.lit(1),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"),
    )


def delivery_files(raw: DataFrame) -> DataFrame:
    """Every delivery file with its ``file_no`` in name order; one row per file."""
    files = raw.select("source_file").distinct()
    return files.withColumn("file_no", F.row_number().over(Window.orderBy("source_file")))


def first_deliveries(raw: DataFrame, files: DataFrame, *columns: str) -> DataFrame:
    """One row per trip_id: the number of the first file that holds it, and ``columns``.

    A minimum of numbers is a hash aggregate that starts before the shuffle; one of
    file names would sort all trips. ``files`` comes from ``delivery_files``.
    """
    numbered = raw.select("trip_id", "source_file", *columns).join(F.broadcast(files), "source_file")
    return numbered.groupBy("trip_id").agg(F.min("file_no").alias("file_no"), *[F.min(c).alias(c) for c in columns])


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per source file: trips, late (picked up before the file's month), early, max lateness.

    Each distinct trip counts once, under the first file by name that holds it.
    """
    files = delivery_files(raw).withColumn("month_start", file_month_start()).withColumn(
        "next_month", F.col("month_start") + F.expr("INTERVAL 1 MONTH"))
    # From the left, so that a file of resent trips only has a row too.
    t = files.join(first_deliveries(raw, files.select("source_file", "file_no"), "pickup_ts"), "file_no", "left")
    late = F.col("pickup_ts") < F.col("month_start")
    early = F.col("pickup_ts") >= F.col("next_month")
    seconds_late = wall_clock_seconds("month_start") - wall_clock_seconds("pickup_ts")
    late_days = F.floor(seconds_late / F.lit(86400.0)).cast("bigint")
    return (
        t.groupBy("source_file")
        .agg(
            F.count("trip_id").alias("trips"),
            F.count(F.when(late, 1)).alias("late"),
            F.count(F.when(early, 1)).alias("early"),
            F.max(F.when(late, late_days)).alias("max_late_days"),
        )
        .orderBy("source_file")
    )


MONEY = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount"]


def refund_report(raw: DataFrame) -> DataFrame:
    """Per source file: trips, refunds and the refunds' total of each money column.

    A refund has a money column below zero and none above. Each distinct trip counts
    once, under the first file by name that holds it, so a resent trip changes nothing.
    """
    files = delivery_files(raw)
    refund = (F.least(*MONEY) < 0) & (F.greatest(*MONEY) <= 0)
    totals = first_deliveries(raw, files, *MONEY).groupBy("file_no").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(refund).alias("refunds"),
        *[F.sum(F.when(refund, F.col(c))).alias(c) for c in MONEY])
    return files.join(totals, "file_no", "left").select(
        "source_file", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("trips", "refunds")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in MONEY])


# Reference SQL (DuckDB) for the refunds of each delivery file.
REFUND_REPORT_SQL = f"""
WITH t AS (
  SELECT trip_id, min(source_file) AS source_file, {", ".join(f"any_value({c}) AS {c}" for c in MONEY)}
  FROM taxi_trips GROUP BY trip_id
), r AS (SELECT *, least({", ".join(MONEY)}) < 0 AND greatest({", ".join(MONEY)}) <= 0 AS refund FROM t)
SELECT f.source_file, CAST(count(r.trip_id) AS BIGINT) AS trips, CAST(count(*) FILTER (WHERE refund) AS BIGINT) AS refunds,
       {", ".join(f"coalesce(sum({c}) FILTER (WHERE refund), 0e0) AS {c}" for c in MONEY)}
FROM (SELECT DISTINCT source_file FROM taxi_trips) f LEFT JOIN r USING (source_file) GROUP BY f.source_file
"""

# Reference SQL (DuckDB) for the lateness report over taxi_trips.
LATE_ARRIVALS_SQL = """
WITH t AS (
  SELECT trip_id, min(source_file) AS source_file, min(pickup_ts) AS pickup_ts
  FROM taxi_trips GROUP BY trip_id
), m AS (
  SELECT *, make_timestamp(CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 1) AS INTEGER),
                           CAST(regexp_extract(source_file, '(\\d{4})_(\\d{2})', 2) AS INTEGER),
                           1, 0, 0, 0) AS month_start
  FROM (SELECT DISTINCT source_file FROM taxi_trips) LEFT JOIN t USING (source_file)
)
SELECT source_file, CAST(count(trip_id) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE pickup_ts < month_start) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE pickup_ts >= month_start + INTERVAL 1 MONTH) AS BIGINT) AS early,
       CAST(max(CASE WHEN pickup_ts < month_start
                THEN floor((epoch(month_start) - epoch(pickup_ts)) / 86400) END) AS BIGINT) AS max_late_days
FROM m GROUP BY source_file ORDER BY source_file
"""
