"""Quickest routes between hotspots over the one-way links that trips have shown.

Routes grow by one link a round, and only those that the last round made quicker grow
further. A link that a longer way beats is on no quickest route, so it drops out of
later rounds, which soon leaves only the short hops between neighbours.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.sources.sinks import write_parquet

_PAIR = ["from_cluster", "to_cluster"]


def quickest_routes(links: DataFrame, folder: str) -> DataFrame:
    """The quickest way between every two centres that ``links`` (``from_cluster, to_cluster, hours``) join.

    Returns ``from_cluster, to_cluster, travel_h, direct_h, path``. ``direct_h`` is null
    where a pair has no link of its own, and ``path`` lists the centres in order, both
    ends included. Of repeated links the quickest counts; links of a centre with itself,
    or without a duration, lead nowhere. Durations must not be negative. Every round is
    written below ``folder``, which cuts the lineage.
    """
    direct = links.filter("from_cluster <> to_cluster AND hours IS NOT NULL").groupBy(*_PAIR).agg(F.min("hours").alias("travel_h"))
    routes = direct.select(*_PAIR, "travel_h", F.col("travel_h").alias("direct_h"), F.array(*_PAIR).alias("path"),
                           F.lit(True).alias("improved"))
    for step in count():
        routes = write_parquet(routes, f"{folder}/round-{step}")
        if routes.filter("improved").isEmpty():
            return routes.drop("improved")
        hops = routes.filter(F.size("path") == 2).select(F.col("from_cluster").alias("via"), "to_cluster", F.col("travel_h").alias("hop_h"))
        longer = (
            routes.filter("improved").select("from_cluster", F.col("to_cluster").alias("via"), "travel_h")
            .join(hops, "via").filter("from_cluster <> to_cluster")
            .groupBy(*_PAIR).agg(F.min(F.struct((F.col("travel_h") + F.col("hop_h")).alias("hours"), "via")).alias("longer"))
        )
        quicker = F.col("longer").isNotNull() & (F.col("travel_h").isNull() | (F.col("longer.hours") < F.col("travel_h")))
        # A pair that found no quicker way looks up its own path again.
        chosen = routes.drop("path", "improved").join(longer, _PAIR, "full").select(
            *_PAIR, F.when(quicker, F.col("longer.hours")).otherwise(F.col("travel_h")).alias("travel_h"), "direct_h",
            F.when(quicker, F.col("longer.via")).otherwise(F.col("to_cluster")).alias("via"), F.coalesce(quicker, F.lit(False)).alias("improved"))
        known = routes.select("from_cluster", F.col("to_cluster").alias("via"), "path")
        routes = chosen.join(known, ["from_cluster", "via"]).select(
            *_PAIR, "travel_h", "direct_h",
            F.when(F.col("improved"), F.concat("path", F.array("to_cluster"))).otherwise(F.col("path")).alias("path"), "improved")
