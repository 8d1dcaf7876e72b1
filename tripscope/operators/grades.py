"""Grade history of restaurants: which grade held from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.functions.text import is_blank
from tripscope.operators.ingest import INGEST_INSPECTION_LINES_SQL, REPAIR_RAGGED_SQL
from tripscope.sqltext import with_views


def grade_history(inspections: DataFrame) -> DataFrame:
    """Periods of one grade per restaurant, each until the first date with another grade.

    Rows without grade, restaurant or date say nothing. The smallest of several grades of
    one date holds. Rows are reduced to one per restaurant and date before they are ordered.
    """
    dated = (
        inspections.filter(~is_blank("grade") & ~is_blank("restaurant_id") & F.col("inspection_date").isNotNull())
        .groupBy("restaurant_id", "inspection_date").agg(F.min("grade").alias("grade"))
    )
    by_date = Window.partitionBy("restaurant_id").orderBy("inspection_date")
    changed = F.coalesce((F.lag("grade").over(by_date) != F.col("grade")).cast("int"), F.lit(1))
    periods = (
        dated.withColumn("changed", changed).withColumn("period", F.sum("changed").over(by_date))
        .groupBy("restaurant_id", "period")
        .agg(F.min("inspection_date").alias("valid_from"), F.min("grade").alias("grade"), F.count(F.lit(1)).alias("inspections"))
    )
    following = Window.partitionBy("restaurant_id").orderBy("period")
    return periods.select("restaurant_id", "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "grade", "inspections")


# Reference SQL (DuckDB) for the grade history of the current and the older register.
_GRADE_HISTORY_BODY = """
WITH d AS (
  SELECT restaurant_id, inspection_date, min(grade) AS grade FROM (
    SELECT restaurant_id, inspection_date, grade FROM inspections
    UNION ALL SELECT restaurant_id, inspection_date, grade FROM older
    UNION ALL SELECT restaurant_id, inspection_date, grade FROM repaired)
  WHERE trim(grade) <> '' AND trim(restaurant_id) <> '' AND inspection_date IS NOT NULL GROUP BY 1, 2
), starts AS (
  SELECT * FROM (SELECT *, lag(grade) OVER (PARTITION BY restaurant_id ORDER BY inspection_date) AS before FROM d)
  WHERE before IS DISTINCT FROM grade
), periods AS (
  SELECT restaurant_id, inspection_date AS valid_from, grade,
         lead(inspection_date) OVER (PARTITION BY restaurant_id ORDER BY inspection_date) AS valid_to FROM starts
)
SELECT p.restaurant_id, valid_from, valid_to, p.grade, CAST(count(*) AS BIGINT) AS inspections
FROM periods p JOIN d ON d.restaurant_id = p.restaurant_id AND d.inspection_date >= valid_from
     AND (valid_to IS NULL OR d.inspection_date < valid_to) GROUP BY ALL
"""
GRADE_HISTORY_SQL = with_views(_GRADE_HISTORY_BODY, older=INGEST_INSPECTION_LINES_SQL, repaired=REPAIR_RAGGED_SQL)
