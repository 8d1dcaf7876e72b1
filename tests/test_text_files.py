"""Jobs that start from text files: line numbers, headers and results equal to typed input."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import duck_for, tables_dir
from tripscope.plans import ingest as jobs
from tripscope.sources import text


def _files(folder, lines):
    """Write (source_file, line_no, line) rows as files."""
    os.mkdir(folder)
    for name, _, line in sorted(lines):
        with open(f"{folder}/{name}", "a", encoding="utf-8", newline="") as out:
            out.write(line + "\n")
    return str(folder)


def test_lines_are_numbered_however_files_are_divided(spark, tmp_path):
    # Made-up lines: blank ones, a lone carriage return, and names that a path escapes.
    rows = [(name, i, "" if i % 7 == 0 else f"{name}\r{i}" if i % 5 == 0 else f"{i} " * (i % 40))
            for name in ("a b+c%.csv", "é.csv") for i in range(1, 500)]
    folder = _files(tmp_path / "lines", rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("1000", before):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        lines = text.read_text_lines(spark, folder)
        assert sorted(map(tuple, lines.collect())) == sorted(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_trips_from_files(spark, scale, tmp_path):
    folder = _files(tmp_path / "trips", spark.read.parquet(f"{tables_dir(scale)}/trip_lines.parquet").collect())
    ref = duck_for(scale).execute(jobs.CLEAN_TRIP_FILES_SQL).fetchall()
    assert_same_rows(rows_of_spark(jobs.clean_trip_files(spark, folder)), ref)


def test_catalogue_from_files(spark, sf001, tmp_path):
    folder = _files(tmp_path / "registers", spark.read.parquet(f"{sf001}/inspection_lines.parquet").collect())
    answers = spark.read.parquet(f"{sf001}/geocodes.parquet").collect()
    _files(tmp_path / "answers", [("answers.txt", i, ",".join("" if v is None else str(v) for v in row))
                                  for i, row in enumerate(answers)])
    ref = duck_for("sf0.01").execute(jobs.CATALOGUE_FROM_FILES_SQL).fetchall()
    assert_same_rows(rows_of_spark(jobs.catalogue_from_files(spark, folder, str(tmp_path / "answers"))), ref)
