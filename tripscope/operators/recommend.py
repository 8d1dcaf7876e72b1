"""Density, busyness and quieter alternatives for restaurant requests.

Density is computed once for every catalogue restaurant, and all requests are
answered together in one lazy plan: there is no job per request or per
candidate. Candidate search uses the multi-level grid join of
``operators.spatial``, so a request only meets restaurants of its cuisine
near the user, never every pair in a cuisine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.config import CANDIDATE_SLOT, CANDIDATE_WEEKDAY, DensityRules
from tripscope.functions.geo import haversine_km
from tripscope.functions.temporal import slot_label
from tripscope.operators.spatial import count_within, within_variable_radius
from tripscope.operators.catalogue import CATALOGUE_SQL
from tripscope.sqltext import with_views


def busyness(density: str = "density", rules: DensityRules = DensityRules()) -> F.Column:
    d = F.col(density)
    return (
        F.when(d > rules.busy_above, F.lit("busy"))
        .when(d < rules.quiet_below, F.lit("quiet"))
        .otherwise(F.lit("neither"))
    )


def restaurant_density(catalogue: DataFrame, centres: DataFrame,
                       rules: DensityRules = DensityRules()) -> DataFrame:
    """Centres strictly within the radius of each restaurant, and its busyness."""
    with_density = count_within(
        catalogue.select("restaurant_id", "cuisine", "lat", "lon"),
        centres.select("lat", "lon"), rules.radius_km,
    )
    return with_density.select(
        "restaurant_id", "cuisine", "density", busyness("density", rules).alias("busyness")
    )


def density_by_hour(catalogue: DataFrame, hourly_centres: DataFrame,
                    rules: DensityRules = DensityRules()) -> DataFrame:
    """Per restaurant and hour: centres of that hour's hotspots within the radius, and busyness.

    ``hourly_centres`` carry hour, lat and lon. Each restaurant is paired
    with the hours that have centres (at most 24), so the point side grows
    by a bounded factor.
    """
    hours = hourly_centres.select("hour").distinct()
    points = (
        catalogue.select("restaurant_id", "lat", "lon",
                         F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
        .join(F.broadcast(hours), "hour", "left_semi")
    )
    counted = count_within(points, hourly_centres.select("hour", "lat", "lon"), rules.radius_km,
                           keys=("hour",))
    return counted.select("restaurant_id", "hour", "density", busyness("density", rules).alias("busyness"))


def cuisine_busyness(density: DataFrame) -> DataFrame:
    """Per cuisine: restaurants, busy, neither, quiet and mean density."""
    return density.groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.count(F.when(F.col("busyness") == "busy", 1)).alias("busy"),
        F.count(F.when(F.col("busyness") == "neither", 1)).alias("neither"),
        F.count(F.when(F.col("busyness") == "quiet", 1)).alias("quiet"),
        F.avg("density").alias("mean_density"),
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; repeated rows of a request are identical copies."""
    return requests.dropDuplicates(["request_id"])


def lookup_restaurants(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Resolve each request's exact name to the smallest restaurant_id carrying it.

    Names are compared exactly as written; NULL names never match. The name
    statistics are a partially aggregated group-by, so chain names shared by
    thousands of restaurants reduce map-side.
    """
    return _lookup(distinct_requests(requests), catalogue)


def _lookup(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    names = catalogue.groupBy("name").agg(
        F.min("restaurant_id").alias("restaurant_id"), F.count(F.lit(1)).alias("candidates")
    )
    req = requests.select("request_id", "restaurant_name")
    return req.join(names, req["restaurant_name"] == names["name"], "left").select(
        "request_id",
        "restaurant_id",
        F.col("restaurant_id").isNotNull().alias("matched"),
        F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"),
    )


def busy_targets(requests: DataFrame, catalogue: DataFrame, density: DataFrame,
                 rules: DensityRules = DensityRules()) -> DataFrame:
    """Requests whose resolved restaurant is busy, with the user-to-target distance."""
    unique = distinct_requests(requests)
    looked = _lookup(unique, catalogue).filter("matched")
    req = unique.select("request_id", "user_lat", "user_lon", F.col("grade").alias("wanted_grade"))
    target = catalogue.select(
        F.col("restaurant_id").alias("target_id"), F.col("cuisine"),
        F.col("lat").alias("target_lat"), F.col("lon").alias("target_lon"),
    ).join(density.select(F.col("restaurant_id").alias("target_id"), F.col("density").alias("target_density")),
           "target_id")
    return (
        looked.select("request_id", F.col("restaurant_id").alias("target_id"))
        .join(req, "request_id")
        .join(target, "target_id")
        .filter(F.col("user_lat").isNotNull() & F.col("user_lon").isNotNull()
                & (F.col("target_density") > rules.busy_above))
        .select(
            "request_id", "target_id", "cuisine", "wanted_grade",
            F.col("user_lat").alias("probe_lat"), F.col("user_lon").alias("probe_lon"),
            haversine_km("user_lat", "user_lon", "target_lat", "target_lon").alias("radius_km"),
        )
    )


def quiet_restaurants(catalogue: DataFrame, density: DataFrame,
                      rules: DensityRules = DensityRules()) -> DataFrame:
    """Catalogue restaurants below the quiet threshold; filtered before any pairing."""
    return catalogue.join(
        density.filter(F.col("density") < rules.quiet_below).select("restaurant_id", "density"),
        "restaurant_id",
    ).select("restaurant_id", "name", "cuisine", "lat", "lon", "grade", "density")


ALTERNATIVE_COLUMNS = [
    "request_id", "target_id", "restaurant_id", "name", "lat", "lon", "grade", "density", "distance_km",
]


def suggest_alternatives(requests: DataFrame, catalogue: DataFrame, density: DataFrame,
                         rules: DensityRules = DensityRules(), keep_user: bool = False) -> DataFrame:
    """Quieter same-cuisine restaurants no farther from the user than the busy target.

    ``keep_user`` also returns the user's position as user_lat and user_lon.
    """
    targets = busy_targets(requests, catalogue, density, rules)
    quiet = quiet_restaurants(catalogue, density, rules)
    pairs = within_variable_radius(targets, quiet, keys=["cuisine"])
    extra = [F.col("probe_lat").alias("user_lat"), F.col("probe_lon").alias("user_lon")] if keep_user else []
    return pairs.filter(
        (F.col("restaurant_id") != F.col("target_id"))
        & (F.col("wanted_grade").isNull() | (F.col("grade") == F.col("wanted_grade")))
    ).select(*ALTERNATIVE_COLUMNS, *extra)


def candidate_fare_requests(alternatives: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One fare-model input per alternative: user to candidate at the fixed Friday 0:00.

    ``alternatives`` come from ``suggest_alternatives(..., keep_user=True)``; ``extra``
    names further columns of them to carry along.
    Rows at zero distance are left out, as a zero-length trip has no fare.
    """
    return alternatives.filter(F.col("distance_km") > 0).select(
        "request_id", "restaurant_id",
        F.lit(CANDIDATE_WEEKDAY).alias("weekday"),
        F.lit(CANDIDATE_SLOT).cast("int").alias("slot"),
        slot_label(F.lit(CANDIDATE_SLOT)).alias("slot_label"),
        F.col("user_lat").alias("pickup_lat"), F.col("user_lon").alias("pickup_lon"),
        F.col("lat").alias("dropoff_lat"), F.col("lon").alias("dropoff_lon"),
        F.col("distance_km").alias("distance"), *extra,
    )


def rank_alternatives(alternatives: DataFrame, scored: DataFrame | None = None, k: int = 10,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """The k cheapest alternatives per request by predicted fare, ties by restaurant_id.

    ``scored`` holds the fares, unless ``alternatives`` carry their own ``predicted_fare``,
    which spares joining two tables of all candidates. ``extra`` names further columns of
    ``alternatives`` to return.

    ``row_number() <= k`` plans as a WindowGroupLimit, which keeps only the
    top k per request inside each task before the exchange.
    """
    joined = alternatives if scored is None else alternatives.join(scored, ["request_id", "restaurant_id"])
    w = Window.partitionBy("request_id").orderBy("predicted_fare", "restaurant_id")
    return (
        joined.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("request_id", F.col("rank").cast("int").alias("rank"), "restaurant_id", "name",
                "distance_km", "predicted_fare", *extra)
    )


def request_outcomes(requests: DataFrame, catalogue: DataFrame, density: DataFrame,
                     rules: DensityRules = DensityRules()) -> DataFrame:
    """Per request: the candidates that each filter of ``suggest_alternatives`` leaves, and the outcome."""
    unique = distinct_requests(requests)
    targets = busy_targets(requests, catalogue, density, rules)
    cuisines = catalogue.groupBy("cuisine").agg((F.count(F.lit(1)) - 1).alias("same_cuisine"))
    places = catalogue.join(density.select("restaurant_id", "density"), "restaurant_id").select(
        "restaurant_id", "cuisine", "lat", "lon", "grade", "density")
    quiet = F.col("density") < rules.quiet_below
    graded = F.col("wanted_grade").isNull() | (F.col("grade") == F.col("wanted_grade"))
    near = within_variable_radius(targets, places, keys=["cuisine"]).filter(
        F.col("restaurant_id") != F.col("target_id")
    ).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("within_reach"), F.count_if(quiet).alias("quiet"),
        F.count_if(quiet & graded).alias("right_grade"))
    searched = targets.select("request_id", "cuisine").join(cuisines, "cuisine").select("request_id", "same_cuisine")
    counts = ["same_cuisine", "within_reach", "quiet", "right_grade"]
    outcome = (
        F.when(~F.col("matched"), "unknown_restaurant")
        .when(F.col("user_lat").isNull() | F.col("user_lon").isNull(), "no_position")
        .when(F.col("same_cuisine").isNull(), "not_busy")
        .when(F.coalesce("right_grade", F.lit(0)) == 0, "no_alternative")
        .otherwise("answered")
    )
    return (
        unique.select("request_id", "user_lat", "user_lon")
        .join(_lookup(unique, catalogue).select("request_id", "matched"), "request_id")
        .join(searched, "request_id", "left").join(near, "request_id", "left")
        .select("request_id", outcome.alias("outcome"),
                *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


_HAV = ("2 * 6371e0 * atan2(sqrt(least(1e0, {a})), sqrt(1 - least(1e0, {a})))")


def _hav_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    return _HAV.format(a=a)


# Reference SQL (DuckDB) for density by brute force, given a CTE named catalogue.
_RESTAURANT_DENSITY_BODY = f"""
SELECT c.restaurant_id, c.cuisine, CAST(count(h.cluster_id) AS BIGINT) AS density,
       CASE WHEN count(h.cluster_id) > 3 THEN 'busy' WHEN count(h.cluster_id) < 3 THEN 'quiet'
            ELSE 'neither' END AS busyness
FROM catalogue c LEFT JOIN hotspot_centres h
  ON {_hav_sql('c.lat', 'c.lon', 'h.lat', 'h.lon')} < 0.5e0
GROUP BY c.restaurant_id, c.cuisine
"""

# Reference SQL (DuckDB) for per-cuisine busyness, given a CTE named density.
_CUISINE_BUSYNESS_BODY = """
SELECT cuisine, CAST(count(*) AS BIGINT) AS restaurants,
       CAST(count(*) FILTER (WHERE busyness = 'busy') AS BIGINT) AS busy,
       CAST(count(*) FILTER (WHERE busyness = 'neither') AS BIGINT) AS neither,
       CAST(count(*) FILTER (WHERE busyness = 'quiet') AS BIGINT) AS quiet,
       avg(density) AS mean_density
FROM density GROUP BY cuisine
"""

# Reference SQL (DuckDB) for request lookup, given a CTE named catalogue.
_LOOKUP_BODY = """
WITH r AS (SELECT DISTINCT request_id, restaurant_name FROM user_requests),
n AS (SELECT name, min(restaurant_id) AS restaurant_id, count(*) AS candidates FROM catalogue GROUP BY name)
SELECT r.request_id, n.restaurant_id, n.restaurant_id IS NOT NULL AS matched,
       CAST(coalesce(n.candidates, 0) AS BIGINT) AS candidates
FROM r LEFT JOIN n ON r.restaurant_name = n.name
"""

# Reference SQL (DuckDB) for alternatives by brute force, given catalogue, density, lookup.
_SUGGEST_BODY = f"""
WITH r AS (SELECT DISTINCT request_id, user_lat, user_lon, grade FROM user_requests),
t AS (
  SELECT r.request_id, l.restaurant_id AS target_id, c.cuisine, r.user_lat, r.user_lon, r.grade,
         {_hav_sql('r.user_lat', 'r.user_lon', 'c.lat', 'c.lon')} AS radius_km
  FROM r JOIN lookup l ON l.request_id = r.request_id AND l.matched
  JOIN catalogue c ON c.restaurant_id = l.restaurant_id
  JOIN density d ON d.restaurant_id = l.restaurant_id
  WHERE r.user_lat IS NOT NULL AND r.user_lon IS NOT NULL AND d.density > 3
), q AS (
  SELECT c.*, d.density FROM catalogue c JOIN density d USING (restaurant_id) WHERE d.density < 3
)
SELECT request_id, target_id, restaurant_id, name, lat, lon, grade, density, distance_km FROM (
  SELECT t.request_id, t.target_id, q.restaurant_id, q.name, q.lat, q.lon, q.grade, q.density,
         {_hav_sql('t.user_lat', 't.user_lon', 'q.lat', 'q.lon')} AS distance_km, t.radius_km,
         t.grade AS wanted
  FROM t JOIN q ON q.cuisine = t.cuisine AND q.restaurant_id <> t.target_id
) WHERE distance_km <= radius_km AND (wanted IS NULL OR grade = wanted)
"""

# Reference SQL (DuckDB) for request outcomes by brute force, given catalogue, density, lookup.
_OUTCOMES_BODY = f"""
WITH r AS (SELECT DISTINCT request_id, user_lat, user_lon, grade FROM user_requests),
t AS (
  SELECT r.*, l.matched, c.cuisine, l.restaurant_id AS target_id, d.density AS target_density,
         {_hav_sql('r.user_lat', 'r.user_lon', 'c.lat', 'c.lon')} AS radius_km
  FROM r JOIN lookup l USING (request_id) LEFT JOIN catalogue c ON c.restaurant_id = l.restaurant_id
  LEFT JOIN density d ON d.restaurant_id = l.restaurant_id
), p AS (
  SELECT t.request_id, q.density < 3 AS quiet, t.grade IS NULL OR q.grade = t.grade AS graded,
         {_hav_sql('t.user_lat', 't.user_lon', 'q.lat', 'q.lon')} <= t.radius_km AS near
  FROM t JOIN (SELECT c.*, d.density FROM catalogue c JOIN density d USING (restaurant_id)) q
    ON q.cuisine = t.cuisine AND q.restaurant_id <> t.target_id
  WHERE t.user_lat IS NOT NULL AND t.user_lon IS NOT NULL AND t.target_density > 3
), n AS (
  SELECT request_id, count(*) AS same_cuisine, count(*) FILTER (WHERE near) AS within_reach,
         count(*) FILTER (WHERE near AND quiet) AS quiet, count(*) FILTER (WHERE near AND quiet AND graded) AS right_grade
  FROM p GROUP BY request_id
)
SELECT t.request_id,
       CASE WHEN NOT matched THEN 'unknown_restaurant' WHEN user_lat IS NULL OR user_lon IS NULL THEN 'no_position'
            WHEN target_density <= 3 THEN 'not_busy' WHEN coalesce(right_grade, 0) = 0 THEN 'no_alternative'
            ELSE 'answered' END AS outcome,
       CAST(coalesce(same_cuisine, 0) AS BIGINT) AS same_cuisine, CAST(coalesce(within_reach, 0) AS BIGINT) AS within_reach,
       CAST(coalesce(quiet, 0) AS BIGINT) AS quiet, CAST(coalesce(right_grade, 0) AS BIGINT) AS right_grade
FROM t LEFT JOIN n USING (request_id)
"""

# Reference SQL (DuckDB) for candidate fare requests, given CTEs suggest and user_requests.
_CANDIDATE_REQUESTS_BODY = """
SELECT s.request_id, s.restaurant_id, 'FRIDAY' AS weekday, 0 AS slot, '0:0' AS slot_label,
       r.user_lat AS pickup_lat, r.user_lon AS pickup_lon, s.lat AS dropoff_lat, s.lon AS dropoff_lon,
       s.distance_km AS distance
FROM suggest s JOIN (SELECT DISTINCT request_id, user_lat, user_lon FROM user_requests) r USING (request_id)
WHERE s.distance_km > 0
"""

# Reference SQL (DuckDB) from the input tables, one self-contained text per job.
_VIEWS = {"catalogue": CATALOGUE_SQL}
RESTAURANT_DENSITY_SQL = with_views(_RESTAURANT_DENSITY_BODY, **_VIEWS)
CUISINE_BUSYNESS_SQL = with_views(_CUISINE_BUSYNESS_BODY, **_VIEWS, density=_RESTAURANT_DENSITY_BODY)
LOOKUP_SQL = with_views(_LOOKUP_BODY, **_VIEWS)
_SUGGEST_VIEWS = {**_VIEWS, "density": _RESTAURANT_DENSITY_BODY, "lookup": _LOOKUP_BODY}
REQUEST_OUTCOMES_SQL = with_views(_OUTCOMES_BODY, **_SUGGEST_VIEWS)
SUGGEST_SQL = with_views(_SUGGEST_BODY, **_SUGGEST_VIEWS)
CANDIDATE_REQUESTS_SQL = with_views(_CANDIDATE_REQUESTS_BODY, **_SUGGEST_VIEWS, suggest=_SUGGEST_BODY)
# The seven text fields of the candidate requests, as read back from CSV lines.
CANDIDATE_REQUEST_FIELDS_SQL = (
    "SELECT weekday, slot_label, pickup_lat, pickup_lon, dropoff_lat, dropoff_lon, distance "
    f"FROM ({CANDIDATE_REQUESTS_SQL})"
)
