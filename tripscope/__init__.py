"""tripscope: taxi-trip and restaurant analytics as Spark DataFrame jobs.

The package turns raw meter records into clean trips, profiles demand, fare
and speed over the day and week, finds traffic hotspots by clustering trip
endpoints, trains fare models with Spark ML, builds a geocoded restaurant
catalogue from an inspection register, and suggests quieter restaurants of
the same cuisine ranked by predicted fare.

Layout:

* ``functions``  - Column expressions (time keys, distances, text rules).
* ``sources``    - readers and writers for tables and text exchange forms.
* ``operators``  - DataFrame-to-DataFrame building blocks.
* ``plans``      - end-to-end jobs over named tables, including incremental ones.
* ``streaming``  - Structured Streaming versions of the ingest and profiles.
"""

__version__ = "0.1.0"
