"""Inspection register to a geocoded restaurant catalogue.

The register has many rows per restaurant. The current record of a
restaurant is the minimum of one preference key, so it is computed by a
hash aggregate of ``min(struct)`` with a map-side partial step: a chain or a
restaurant holding a third of all rows never lands whole in one task, and the
same ordering merges incremental batches (see ``merge_current_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.config import GradeImputation
from tripscope.sqltext import with_views
from tripscope.functions.text import (
    is_blank, normal_address, normalize_cuisine, register_address, seeded_bucket,
)

CATALOGUE_COLUMNS = [
    "restaurant_id", "name", "address", "lat", "lon", "phone", "cuisine",
    "grade", "grade_imputed", "score",
]

# Register fields kept in a current record, in tie-break order after the date.
RECORD_FIELDS = ["name", "street", "building", "borough", "zipcode", "phone", "cuisine", "grade", "score"]


def usable_inspections(inspections: DataFrame) -> DataFrame:
    """Rows with a non-blank phone and cuisine."""
    return inspections.filter(~is_blank("phone") & ~is_blank("cuisine"))


def preference_key() -> F.Column:
    """Smaller is preferred: graded rows, then the latest date, then the fields.

    Struct ordering compares field by field, NULL first and text by code
    point, which is exactly the tie-break the catalogue promises. Undated
    rows come after all dated ones.
    """
    return F.struct(
        F.when(is_blank("grade"), F.lit(1)).otherwise(F.lit(0)).alias("ungraded"),
        F.coalesce(-F.unix_date("inspection_date"), F.lit(2**31 - 1)).alias("newest"),
        *[F.col(c) for c in RECORD_FIELDS],
    )


def current_records(inspections: DataFrame) -> DataFrame:
    """One preferred register row per restaurant_id, as (restaurant_id, best struct)."""
    return usable_inspections(inspections).groupBy("restaurant_id").agg(
        F.min(preference_key()).alias("best")
    )


def merge_current_records(current: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Merge two sets of current records by restaurant_id; idempotent and order-free."""
    return current.unionByName(batch_records).groupBy("restaurant_id").agg(F.min("best").alias("best"))


def restaurant_rows(records: DataFrame, imputation: GradeImputation = GradeImputation()) -> DataFrame:
    """Flatten current records: address, imputed grade and normalised cuisine."""
    b = F.col("best")
    bucket = seeded_bucket(imputation.seed, "restaurant_id")
    imputed_grade = (
        F.when(bucket <= imputation.a_upto, F.lit("A"))
        .when(bucket <= imputation.b_upto, F.lit("B"))
        .otherwise(F.lit("C"))
    )
    missing = is_blank(b["grade"])
    return records.select(
        "restaurant_id",
        b["name"].alias("name"),
        register_address(b["building"], b["street"], b["borough"], b["zipcode"]).alias("address"),
        b["phone"].alias("phone"),
        normalize_cuisine(b["cuisine"]).alias("cuisine"),
        F.when(missing, imputed_grade).otherwise(b["grade"]).alias("grade"),
        missing.alias("grade_imputed"),
        b["score"].alias("score"),
    )


def best_geocodes(geocodes: DataFrame) -> DataFrame:
    """One answer per exact address: the smallest (lat, lon), NULL answers ignored."""
    return (
        geocodes.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy("address")
        .agg(F.min(F.struct("lat", "lon")).alias("p"))
        .select("address", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"))
    )


def attach_coordinates(restaurants: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Inner equi-join on the exact address; restaurants without an answer drop out."""
    return restaurants.join(best_geocodes(geocodes), "address", "inner").select(*CATALOGUE_COLUMNS)


def build_catalogue(inspections: DataFrame, geocodes: DataFrame,
                    imputation: GradeImputation = GradeImputation()) -> DataFrame:
    """The restaurant catalogue: one current, geocoded record per restaurant."""
    return attach_coordinates(restaurant_rows(current_records(inspections), imputation), geocodes)


def geocode_addresses(restaurants: DataFrame) -> DataFrame:
    """Distinct register addresses to send to the geocoder, with restaurants per address."""
    return restaurants.groupBy("address").agg(F.count(F.lit(1)).alias("restaurants"))


def match_addresses(addresses: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Match addresses to a gazetteer on a case- and space-insensitive normal form.

    Reports the smallest (lat, lon) among matches, the number of distinct
    answers, and whether any matched; misses keep NULL coordinates.
    """
    gaz = (
        geocodes.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .select(normal_address("address").alias("norm"), "lat", "lon")
        .groupBy("norm")
        .agg(
            F.min(F.struct("lat", "lon")).alias("p"),
            F.count_distinct("lat", "lon").alias("answers"),
        )
    )
    a = addresses.select("address").withColumn("norm", normal_address("address"))
    return a.join(gaz, "norm", "left").select(
        "address",
        F.col("p.lat").alias("lat"),
        F.col("p.lon").alias("lon"),
        F.coalesce("answers", F.lit(0)).cast("bigint").alias("answers"),
        F.coalesce(F.col("answers") > 0, F.lit(False)).alias("matched"),
    )


def catalogue_rejections(inspections: DataFrame, geocodes: DataFrame,
                         imputation: GradeImputation = GradeImputation()) -> DataFrame:
    """Restaurants lost per stage: no phone or cuisine, no geocode; kept and imputed."""
    spark = inspections.sparkSession
    ids = inspections.select("restaurant_id").distinct()
    restaurants = restaurant_rows(current_records(inspections), imputation)
    coded = restaurants.join(best_geocodes(geocodes), "address", "left").select(
        "restaurant_id", F.col("lat").isNotNull().alias("geocoded"), "grade_imputed"
    )
    stats = ids.join(coded, "restaurant_id", "left").agg(
        F.count(F.when(F.col("geocoded").isNull(), 1)).alias("no_phone_or_cuisine"),
        F.count(F.when(~F.col("geocoded"), 1)).alias("no_geocode"),
        F.count(F.when(F.col("geocoded"), 1)).alias("kept"),
        F.count(F.when(F.col("geocoded") & F.col("grade_imputed"), 1)).alias("imputed_grade"),
    )
    stages = ["no_phone_or_cuisine", "no_geocode", "kept", "imputed_grade"]
    return stats.select(
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("restaurants"))
            for s in stages
        ]))
    )


def cuisine_index(catalogue: DataFrame) -> DataFrame:
    """Per cuisine: member count and (name, lat, lon) members sorted by name, lat, lon."""
    return catalogue.groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("restaurant_count"),
        F.sort_array(F.collect_list(F.struct("name", "lat", "lon"))).alias("members"),
    )


def cuisine_name_lists(catalogue: DataFrame) -> DataFrame:
    """Per cuisine: member count and names sorted by code point, joined by ','."""
    return catalogue.groupBy("cuisine").agg(
        F.count(F.lit(1)).alias("restaurant_count"),
        F.array_join(F.sort_array(F.collect_list("name")), ",").alias("names"),
    )


_BLANK = "({c} IS NULL OR trim({c}) = '')"

# Reference SQL (DuckDB) for the current record per restaurant, before geocoding.
RESTAURANTS_SQL = f"""
SELECT restaurant_id, name,
       concat_ws(' ', coalesce(building, ''), coalesce(street, ''), coalesce(borough, ''),
                 coalesce(zipcode, '')) AS address,
       phone,
       CASE WHEN contains(cuisine, 'Latin') THEN 'Latin' ELSE replace(cuisine, ', ', '/') END AS cuisine,
       CASE WHEN {_BLANK.format(c='grade')} THEN
            CASE WHEN b <= 33 THEN 'A' WHEN b <= 66 THEN 'B' ELSE 'C' END ELSE grade END AS grade,
       {_BLANK.format(c='grade')} AS grade_imputed, score
FROM (
  SELECT *, CAST(('0x' || substr(md5('42:' || restaurant_id), 1, 8))::BIGINT % 100 AS INTEGER) AS b,
         row_number() OVER (PARTITION BY restaurant_id ORDER BY
           CASE WHEN {_BLANK.format(c='grade')} THEN 1 ELSE 0 END, inspection_date DESC,
           name ASC NULLS FIRST, street ASC NULLS FIRST, building ASC NULLS FIRST,
           borough ASC NULLS FIRST, zipcode ASC NULLS FIRST, phone ASC NULLS FIRST,
           cuisine ASC NULLS FIRST, grade ASC NULLS FIRST, score ASC NULLS FIRST) AS rn
  FROM inspections
  WHERE NOT {_BLANK.format(c='phone')} AND NOT {_BLANK.format(c='cuisine')}
) WHERE rn = 1
"""

# Reference SQL (DuckDB) for the best geocode per exact address.
BEST_GEOCODES_SQL = """
SELECT address, min_by(lat, (lat, lon)) AS lat, min_by(lon, (lat, lon)) AS lon
FROM geocodes WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY address
"""

# Reference SQL (DuckDB) for the geocoded catalogue.
CATALOGUE_SQL = f"""
SELECT r.restaurant_id, r.name, r.address, g.lat, g.lon, r.phone, r.cuisine, r.grade,
       r.grade_imputed, r.score
FROM ({RESTAURANTS_SQL}) r JOIN ({BEST_GEOCODES_SQL}) g ON r.address = g.address
"""

# Reference SQL (DuckDB) for the geocoder address list.
EXPORT_ADDRESSES_SQL = f"""
SELECT address, CAST(count(*) AS BIGINT) AS restaurants FROM ({RESTAURANTS_SQL}) GROUP BY address
"""

# Reference SQL (DuckDB) for normalised address matching.
GEOCODE_MATCH_SQL = f"""
WITH a AS (SELECT DISTINCT address FROM ({RESTAURANTS_SQL})),
g AS (
  SELECT trim(regexp_replace(upper(address), '\\s+', ' ', 'g')) AS norm,
         min_by(lat, (lat, lon)) AS lat, min_by(lon, (lat, lon)) AS lon,
         count(DISTINCT (lat, lon)) AS answers
  FROM geocodes WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1
)
SELECT a.address, g.lat, g.lon, CAST(coalesce(g.answers, 0) AS BIGINT) AS answers,
       coalesce(g.answers, 0) > 0 AS matched
FROM a LEFT JOIN g ON trim(regexp_replace(upper(a.address), '\\s+', ' ', 'g')) = g.norm
"""

# Reference SQL (DuckDB) for restaurants lost per catalogue stage.
CATALOGUE_REJECTIONS_SQL = f"""
WITH ids AS (SELECT DISTINCT restaurant_id FROM inspections),
r AS ({RESTAURANTS_SQL}),
c AS ({CATALOGUE_SQL})
SELECT * FROM (VALUES
  ('no_phone_or_cuisine', (SELECT CAST(count(*) AS BIGINT) FROM ids WHERE restaurant_id NOT IN (SELECT restaurant_id FROM r))),
  ('no_geocode', (SELECT CAST(count(*) AS BIGINT) FROM r WHERE restaurant_id NOT IN (SELECT restaurant_id FROM c))),
  ('kept', (SELECT CAST(count(*) AS BIGINT) FROM c)),
  ('imputed_grade', (SELECT CAST(count(*) AS BIGINT) FROM c WHERE grade_imputed))
) t(stage, restaurants)
"""

# Reference SQL (DuckDB) for cuisine name lists.
CUISINE_NAME_LISTS_SQL = f"""
SELECT cuisine, CAST(count(*) AS BIGINT) AS restaurant_count,
       string_agg(name, ',' ORDER BY name) AS names
FROM ({CATALOGUE_SQL}) GROUP BY cuisine
"""

# Reference SQL (DuckDB) for the eight text columns of the catalogue.
CATALOGUE_TEXT_SQL = f"""
SELECT restaurant_id, name, address, lat, lon, phone, cuisine, grade FROM ({CATALOGUE_SQL})
"""

# Reference SQL (DuckDB) for the cuisine index, given a CTE named catalogue.
_CUISINE_INDEX_BODY = """
SELECT cuisine, CAST(count(*) AS BIGINT) AS restaurant_count,
       list({'name': name, 'lat': lat, 'lon': lon} ORDER BY name, lat, lon) AS members
FROM catalogue GROUP BY cuisine
"""

# Reference SQL (DuckDB) for the cuisine index from the register and geocodes.
CUISINE_INDEX_SQL = with_views(_CUISINE_INDEX_BODY, catalogue=CATALOGUE_SQL)

# Reference SQL (DuckDB) for the cuisine index members read back from text.
CUISINE_MEMBERS_SQL = with_views("SELECT cuisine, name, lat, lon FROM catalogue", catalogue=CATALOGUE_SQL)
