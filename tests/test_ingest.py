"""Raw text ingest against reference SQL, and the line-count laws."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck_for, tables_dir
from tripscope.operators import ingest
from tripscope.plans import ingest as jobs

CASES = [
    (jobs.run_ingest_trip_lines, ingest.INGEST_TRIP_LINES_SQL),
    (jobs.run_trip_lines_audit, ingest.TRIP_LINES_AUDIT_SQL),
    (jobs.run_ingest_inspection_lines, ingest.INGEST_INSPECTION_LINES_SQL),
    (jobs.run_repair_ragged_inspections, ingest.REPAIR_RAGGED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_ingest_matches_sql(spark, scale, job, sql):
    got = job(spark, tables_dir(scale))
    ref = duck_for(scale).execute(sql).fetchall()
    assert_same_rows(rows_of_spark(got), ref)


def test_trip_line_counts_add_up(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet")
    audit = jobs.run_trip_lines_audit(spark, sf001).collect()
    for r in audit:
        assert r.blank + r.headers + r.accepted + r.rejected_short + r.rejected_parse == r.lines
    assert sum(r.lines for r in audit) == lines.count()
    assert sum(r.accepted for r in audit) == jobs.run_ingest_trip_lines(spark, sf001).count()


def test_made_up_lines_are_judged(spark):
    # Made-up feed lines covering each way a line can fail or pass.
    good = "2,2016-01-01 08:07:00,2016-01-01 08:22:00,1,2.0,-73.98,40.75,1,N,-73.96,40.77,1,11.0,0,0.5,2.0,0,0.3,13.8"
    rows = [
        ("f.csv", 1, "VendorID,pickup,dropoff"),
        ("f.csv", 2, "   "),
        ("f.csv", 3, good + "\r"),
        ("f.csv", 4, good.replace("2016-01-01 08:07:00", "(1/1/2016 8:07")),
        ("f.csv", 5, good.replace(",2.0,", ",N/A,")),
        ("f.csv", 6, "1,2,3"),
        ("f.csv", 7, good + ","),
        ("f.csv", 8, good.replace(",1,2.0,", ",,2.0,")),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {r.line_no: r for r in ingest.classify_trip_lines(lines).collect()}
    assert [got[i].status for i in range(1, 9)] == [
        "header", "blank", "accepted", "accepted", "parse", "short", "accepted", "accepted"]
    assert str(got[4].pickup_ts) == "2016-01-01 08:07:00"
    assert got[8].passenger_count is None
