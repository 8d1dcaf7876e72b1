"""Raw meter records to clean trips.

All rules are narrow filters over one projection, so cleaning is one scan and
one pipelined stage. Rows sharing a trip_id are copies of one trip (a resent
batch); because copies get the same verdict, filtering runs before the
deduplication and only surviving rows of ten columns cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.config import CleaningRules

CLEAN_COLUMNS = [
    "trip_id", "pickup_ts", "dropoff_ts", "passenger_count", "distance",
    "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "fare",
]

REQUIRED_FIELDS = [
    "pickup_ts", "dropoff_ts", "passenger_count", "trip_distance",
    "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat",
    "tip_amount", "improvement_surcharge", "total_amount",
]

# Cleaning rules in the order they are applied, with their report position.
RULE_ORDER = [
    ("missing_field", 1),
    ("passengers", 2),
    ("distance", 3),
    ("bounding_box", 4),
    ("duration", 5),
    ("stationary", 6),
    ("min_fare", 7),
    ("kept", 8),
]


def _rule_checks(rules: CleaningRules) -> list[tuple[str, Column]]:
    """(rule, passes) pairs over raw columns; each assumes the earlier ones held."""
    b = rules.bbox
    distance = F.col("trip_distance") * F.lit(rules.distance_factor)
    fare = F.col("total_amount") - F.col("tip_amount")

    def inside(lon: str, lat: str) -> Column:
        return (
            (F.col(lon) > b.min_lon) & (F.col(lon) < b.max_lon)
            & (F.col(lat) > b.min_lat) & (F.col(lat) < b.max_lat)
        )

    present = None
    for name in REQUIRED_FIELDS:
        present = F.col(name).isNotNull() if present is None else present & F.col(name).isNotNull()
    return [
        ("missing_field", present),
        ("passengers", F.col("passenger_count") > 0),
        ("distance", (distance > rules.min_distance) & (distance < rules.max_distance)),
        ("bounding_box", inside("pickup_lon", "pickup_lat") & inside("dropoff_lon", "dropoff_lat")),
        ("duration", F.col("dropoff_ts") > F.col("pickup_ts")),
        ("stationary", ~((F.col("pickup_lon") == F.col("dropoff_lon"))
                         & (F.col("pickup_lat") == F.col("dropoff_lat")))),
        ("min_fare", (fare >= rules.min_fare) & (fare < float("inf"))),
    ]


def passes_cleaning(rules: CleaningRules = CleaningRules()) -> Column:
    """One conjunction over raw columns, for ``filter``: a NULL anywhere drops the row.

    Plain conjuncts (no wrapping function) let the NOT NULL tests and the
    bounds on raw columns reach the Parquet scan as pushed filters.
    """
    cond = None
    for _, check in _rule_checks(rules):
        cond = check if cond is None else cond & check
    return cond


def first_failed_rule(rules: CleaningRules = CleaningRules()) -> Column:
    """Position (1-7) of the first rule a raw row fails, or 8 when it is kept."""
    expr = None
    for (name, check), (_, pos) in zip(_rule_checks(rules), RULE_ORDER):
        failed = ~F.coalesce(check, F.lit(False))
        expr = F.when(failed, F.lit(pos)) if expr is None else expr.when(failed, F.lit(pos))
    return expr.otherwise(F.lit(8)).cast("int")


def derive_trip_measures(raw: DataFrame, rules: CleaningRules = CleaningRules(),
                         keys: tuple[str, ...] = ("trip_id",)) -> DataFrame:
    """Project the keys and nine trip columns: scaled distance and fare = total - tip."""
    return raw.select(
        *keys, "pickup_ts", "dropoff_ts", "passenger_count",
        (F.col("trip_distance") * F.lit(rules.distance_factor)).alias("distance"),
        "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat",
        (F.col("total_amount") - F.col("tip_amount")).alias("fare"),
    )


def clean_trips(raw: DataFrame, rules: CleaningRules = CleaningRules(), extra: tuple[str, ...] = ()) -> DataFrame:
    """Clean trips, one row per kept trip_id, with ``extra`` raw columns carried along.

    Filter, project, then drop repeated trip_ids; the deduplication is a hash
    aggregate with a map-side partial step, so resent batches collapse before
    the exchange.
    """
    kept = raw.filter(passes_cleaning(rules))
    return derive_trip_measures(kept, rules, ("trip_id", *extra)).dropDuplicates(["trip_id"])


def judge_trips(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Every distinct trip with the position of its first failed rule (8 = kept).

    One scan and one deduplication feed both the clean table and the rule
    report, for pipelines that need both.
    """
    return raw.select(
        "trip_id", first_failed_rule(rules).alias("position"),
        "pickup_ts", "dropoff_ts", "passenger_count",
        (F.col("trip_distance") * F.lit(rules.distance_factor)).alias("distance"),
        "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat",
        (F.col("total_amount") - F.col("tip_amount")).alias("fare"),
    ).dropDuplicates(["trip_id"])


def clean_from_judged(judged: DataFrame) -> DataFrame:
    return judged.filter(F.col("position") == 8).select(*CLEAN_COLUMNS)


def rejections_from_judged(judged: DataFrame) -> DataFrame:
    """Trips removed per rule (and kept), every rule listed, in rule order."""
    spark = judged.sparkSession
    counts = judged.groupBy("position").agg(F.count(F.lit(1)).alias("removed"))
    rule_list = spark.createDataFrame(RULE_ORDER, "rule string, position int")
    return (
        F.broadcast(rule_list)
        .join(counts, "position", "left")
        .select("rule", "position", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"))
        .orderBy("position")
    )


def trip_rejections(raw: DataFrame, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """How many distinct trips each rule removes, applied in order, plus 'kept'.

    One scan: each trip gets the position of its first failed rule; distinct
    trips are counted per position and joined to the fixed rule list so rules
    that remove nothing still appear.
    """
    per_trip = raw.select("trip_id", first_failed_rule(rules).alias("position")).dropDuplicates(
        ["trip_id"]
    )
    return rejections_from_judged(per_trip)


# Reference SQL (DuckDB) for the clean trips over a view named taxi_trips.
CLEAN_TRIPS_SQL = """
SELECT DISTINCT trip_id, pickup_ts, dropoff_ts, passenger_count,
       trip_distance * 1.160934e0 AS distance,
       pickup_lon, pickup_lat, dropoff_lon, dropoff_lat,
       total_amount - tip_amount AS fare
FROM taxi_trips
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND passenger_count IS NOT NULL
  AND trip_distance IS NOT NULL AND pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL
  AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL AND tip_amount IS NOT NULL
  AND improvement_surcharge IS NOT NULL AND total_amount IS NOT NULL
  AND passenger_count > 0
  AND trip_distance * 1.160934e0 > 0.5e0 AND trip_distance * 1.160934e0 < 100e0
  AND pickup_lon > -74.257159e0 AND pickup_lon < -73.699215e0
  AND pickup_lat > 40.495992e0 AND pickup_lat < 40.915568e0
  AND dropoff_lon > -74.257159e0 AND dropoff_lon < -73.699215e0
  AND dropoff_lat > 40.495992e0 AND dropoff_lat < 40.915568e0
  AND dropoff_ts > pickup_ts
  AND NOT (pickup_lon = dropoff_lon AND pickup_lat = dropoff_lat)
  AND total_amount - tip_amount >= 2.5e0
"""

# Reference SQL (DuckDB) for the per-rule rejection counts.
TRIP_REJECTIONS_SQL = """
WITH t AS (
  SELECT DISTINCT trip_id,
    CASE
      WHEN pickup_ts IS NULL OR dropoff_ts IS NULL OR passenger_count IS NULL
        OR trip_distance IS NULL OR pickup_lon IS NULL OR pickup_lat IS NULL
        OR dropoff_lon IS NULL OR dropoff_lat IS NULL OR tip_amount IS NULL
        OR improvement_surcharge IS NULL OR total_amount IS NULL THEN 1
      WHEN NOT passenger_count > 0 THEN 2
      WHEN NOT (trip_distance * 1.160934e0 > 0.5e0 AND trip_distance * 1.160934e0 < 100e0) THEN 3
      WHEN NOT (pickup_lon > -74.257159e0 AND pickup_lon < -73.699215e0
            AND pickup_lat > 40.495992e0 AND pickup_lat < 40.915568e0
            AND dropoff_lon > -74.257159e0 AND dropoff_lon < -73.699215e0
            AND dropoff_lat > 40.495992e0 AND dropoff_lat < 40.915568e0) THEN 4
      WHEN NOT dropoff_ts > pickup_ts THEN 5
      WHEN pickup_lon = dropoff_lon AND pickup_lat = dropoff_lat THEN 6
      WHEN NOT total_amount - tip_amount >= 2.5e0 THEN 7
      ELSE 8 END AS position
  FROM taxi_trips
), r(rule, position) AS (
  VALUES ('missing_field', 1), ('passengers', 2), ('distance', 3), ('bounding_box', 4),
         ('duration', 5), ('stationary', 6), ('min_fare', 7), ('kept', 8)
)
SELECT r.rule, CAST(r.position AS INTEGER) AS position,
       CAST(count(t.trip_id) AS BIGINT) AS removed
FROM r LEFT JOIN t ON r.position = t.position
GROUP BY r.rule, r.position
ORDER BY r.position
"""
