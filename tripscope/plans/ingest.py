"""Ingest jobs for the raw text feeds, each writing typed rows and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.config import CleaningRules
from tripscope.operators import catalogue as cat
from tripscope.operators import cleaning, ingest
from tripscope.operators.grades import grade_history
from tripscope.session import run_folder
from tripscope.sources import text
from tripscope.sources.sinks import write_parquet
from tripscope.sources.tables import INSPECTION_LINES, INSPECTIONS, TRIP_LINES, load_table
from tripscope.sqltext import with_views


def run_ingest_trip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw trips from the CSV feed; rejected lines go to a quarantine table."""
    out = run_folder(spark, "ingest_trip_lines")
    judged = write_parquet(
        ingest.classify_trip_lines(load_table(spark, tables_dir, TRIP_LINES)), f"{out}/judged"
    )
    write_parquet(ingest.rejected_lines(judged), f"{out}/quarantine")
    return write_parquet(ingest.accepted_trip_rows(judged), f"{out}/raw_trips")


def run_trip_lines_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    judged = ingest.classify_trip_lines(load_table(spark, tables_dir, TRIP_LINES))
    return ingest.trip_lines_audit(judged)


def run_ingest_inspection_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed inspections from the tab-separated export, with a quarantine of bad rows."""
    out = run_folder(spark, "ingest_inspection_lines")
    judged = write_parquet(
        ingest.classify_inspection_tsv(load_table(spark, tables_dir, INSPECTION_LINES)), f"{out}/judged"
    )
    write_parquet(ingest.rejected_inspection_lines(judged), f"{out}/quarantine")
    return write_parquet(ingest.accepted_inspection_rows(judged), f"{out}/inspections")


def run_repair_ragged_inspections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt rows of the comma-separated export, with a quarantine of bad rows."""
    out = run_folder(spark, "repair_ragged_inspections")
    judged = write_parquet(
        ingest.classify_ragged_csv(load_table(spark, tables_dir, INSPECTION_LINES)), f"{out}/judged"
    )
    write_parquet(ingest.rejected_inspection_lines(judged), f"{out}/quarantine")
    return ingest.accepted_inspection_rows(judged)


def run_restaurant_grade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades of every restaurant over time from the current and the older register, with a quarantine of bad lines."""
    out = run_folder(spark, "restaurant_grade_history")
    lines = load_table(spark, tables_dir, INSPECTION_LINES)
    judged = write_parquet(ingest.classify_inspection_tsv(lines).unionByName(ingest.classify_ragged_csv(lines)), f"{out}/judged")
    write_parquet(ingest.rejected_inspection_lines(judged), f"{out}/quarantine")
    columns = ["restaurant_id", "inspection_date", "grade"]
    pooled = load_table(spark, tables_dir, INSPECTIONS).select(*columns).unionByName(
        ingest.accepted_inspection_rows(judged).select(*columns))
    return grade_history(pooled)


def clean_trip_files(spark: SparkSession, files_dir: str, rules: CleaningRules = CleaningRules()) -> DataFrame:
    """Clean trips from CSV deliveries, keyed by file and line; also written as headerless CSV.

    Lines carry no trip id, so repeated lines are separate trips.
    """
    out = run_folder(spark, "clean_trip_files")
    judged = write_parquet(ingest.classify_trip_lines(text.read_text_lines(spark, files_dir)), f"{out}/judged")
    write_parquet(ingest.rejected_lines(judged), f"{out}/quarantine")
    kept = ingest.accepted_trip_rows(judged).filter(cleaning.passes_cleaning(rules))
    clean = write_parquet(cleaning.derive_trip_measures(kept, rules, ("source_file", "line_no")), f"{out}/clean_trips")
    text.write_clean_trips_text(clean, f"{out}/clean_trips_text")
    return clean


def catalogue_from_files(spark: SparkSession, registers_dir: str, geocodes_path: str) -> DataFrame:
    """The restaurant catalogue from '.tsv' and '.csv' registers and the geocoder's 'address,lat,lon' lines."""
    out = run_folder(spark, "catalogue_from_files")
    lines = write_parquet(text.read_text_lines(spark, registers_dir), f"{out}/lines")
    judged = write_parquet(ingest.classify_inspection_tsv(lines).unionByName(ingest.classify_ragged_csv(lines)),
                           f"{out}/judged")
    write_parquet(ingest.rejected_inspection_lines(judged), f"{out}/quarantine")
    catalogue = cat.build_catalogue(ingest.accepted_inspection_rows(judged), text.read_geocodes_text(spark, geocodes_path))
    return write_parquet(catalogue, f"{out}/catalogue")


# Reference SQL (DuckDB) for the clean trips of text deliveries; a line's place stands in for the trip id.
CLEAN_TRIP_FILES_SQL = with_views(
    "SELECT trip_id.source_file AS source_file, trip_id.line_no AS line_no, * EXCLUDE (trip_id) FROM clean",
    accepted=ingest.INGEST_TRIP_LINES_SQL,
    taxi_trips="SELECT *, {'source_file': source_file, 'line_no': line_no} AS trip_id FROM accepted",
    clean=cleaning.CLEAN_TRIPS_SQL)

# Reference SQL (DuckDB) for the catalogue of pooled registers.
CATALOGUE_FROM_FILES_SQL = with_views(
    cat.CATALOGUE_SQL,
    inspections=f"({ingest.INGEST_INSPECTION_LINES_SQL}) UNION ALL ({ingest.REPAIR_RAGGED_SQL})")
