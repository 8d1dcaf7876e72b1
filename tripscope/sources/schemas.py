"""Declared schemas of the input tables.

Reading with a declared schema skips footer-based inference on large
folders and fails fast when a delivery changes a column's type.
"""

from __future__ import annotations

TAXI_TRIPS_SCHEMA = (
    "trip_id bigint, vendor_id string, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
    "passenger_count int, trip_distance double, pickup_lon double, pickup_lat double, "
    "rate_code string, store_and_fwd string, dropoff_lon double, dropoff_lat double, "
    "payment_type string, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, improvement_surcharge double, total_amount double, "
    "pickup_zone int, dropoff_zone int, source_file string"
)

LINES_SCHEMA = "source_file string, line_no bigint, line string"

INSPECTIONS_SCHEMA = (
    "restaurant_id string, name string, borough string, building string, street string, "
    "zipcode string, phone string, cuisine string, inspection_date date, action string, "
    "violation_code string, violation_description string, critical_flag string, score int, "
    "grade string, grade_date date, record_date date, inspection_type string"
)

GEOCODES_SCHEMA = "address string, lat double, lon double"

HOTSPOT_CENTRES_SCHEMA = "cluster_id int, lon double, lat double"

USER_REQUESTS_SCHEMA = (
    "request_id bigint, restaurant_name string, user_lat double, user_lon double, "
    "grade string, requested_ts timestamp_ntz"
)

TABLE_SCHEMAS = {
    "taxi_trips": TAXI_TRIPS_SCHEMA,
    "trip_lines": LINES_SCHEMA,
    "inspections": INSPECTIONS_SCHEMA,
    "inspection_lines": LINES_SCHEMA,
    "geocodes": GEOCODES_SCHEMA,
    "hotspot_centres": HOTSPOT_CENTRES_SCHEMA,
    "user_requests": USER_REQUESTS_SCHEMA,
}
