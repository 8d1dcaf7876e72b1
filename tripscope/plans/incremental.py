"""Incremental jobs that resume after a stop and can be rerun safely.

Each unit of work writes into its own folder and is done exactly when Spark's
commit protocol has written that folder's ``_SUCCESS`` marker; a rerun skips
finished units and retries unfinished ones in a fresh attempt folder, so no
job ever deletes output, and readers see only committed attempts.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators import catalogue as cat
from tripscope.operators.cleaning import CLEAN_COLUMNS, clean_trips
from tripscope.operators.deliveries import delivery_files, first_deliveries
from tripscope.session import output_root
from tripscope.sources.tables import GEOCODES, INSPECTIONS, TAXI_TRIPS, load_table


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_attempt(spark: SparkSession, unit_dir: str) -> str | None:
    """The committed attempt folder of a unit of work, if any."""
    p, fs = _fs_path(spark, unit_dir)
    if not fs.exists(p):
        return None
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and fs.exists(child.suffix("/_SUCCESS")):
            return child.toString()
    return None


def _safe(name: str) -> str:
    """A folder name for any unit; different units never share one."""
    return re.sub(r"[^A-Za-z0-9.-]", lambda m: f"_{ord(m[0]):x}_", name)


def committed_units(spark: SparkSession, root: str, units: list[str]) -> dict[str, str]:
    done = {}
    for u in units:
        attempt = committed_attempt(spark, f"{root}/unit={_safe(u)}")
        if attempt:
            done[u] = attempt
    return done


def clean_file_by_file(spark: SparkSession, raw: DataFrame, state_dir: str,
                       stop_after: int | None = None) -> DataFrame:
    """Merge each delivery file's clean trips into the table, in file-name order.

    All new files are cleaned in one pass that puts each trip under the first of
    them that holds it and leaves out trips already in the table, so a resent trip
    is kept once and history is read once, not once a file. Then each file is
    committed by itself. ``stop_after`` processes at most that many new files,
    which is how an interrupted run looks; calling again resumes.
    """
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    table = f"{state_dir}/table"
    done = committed_units(spark, table, files)
    new_files = [f for f in files if f not in done][:stop_after]
    if new_files:
        new = raw.filter(F.col("source_file").isin(new_files))
        batch = clean_trips(new).join(first_deliveries(new, delivery_files(new)), "trip_id")
        if done:
            batch = batch.join(spark.read.parquet(*done.values()).select("trip_id"), "trip_id", "left_anti")
        staged = f"{state_dir}/staged/{uuid.uuid4().hex[:12]}"
        batch.write.partitionBy("file_no").parquet(staged)
        trips = spark.read.schema(batch.schema).parquet(staged)
        for file_no, f in enumerate(new_files, 1):
            attempt = f"{table}/unit={_safe(f)}/attempt={uuid.uuid4().hex[:12]}"
            trips.filter(F.col("file_no") == file_no).select(*CLEAN_COLUMNS).write.parquet(attempt)
            done[f] = attempt
    if not done:
        return clean_trips(raw.limit(0)).select(*CLEAN_COLUMNS)
    return spark.read.parquet(*done.values()).select(*CLEAN_COLUMNS)


def finished_files(spark: SparkSession, raw: DataFrame, state_dir: str) -> DataFrame:
    """The progress record: each delivery file with its committed folder, or NULL if not done."""
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    done = committed_units(spark, f"{state_dir}/table", files)
    return spark.createDataFrame([(f, done.get(f)) for f in files], "source_file string, committed_path string")


def run_clean_trips_incremental(spark: SparkSession, tables_dir: str,
                                state_dir: str | None = None) -> DataFrame:
    """Clean trips file by file into a resumable table; equals a one-shot clean."""
    state = state_dir or f"{output_root(spark)}/clean_trips_incremental/{uuid.uuid4().hex[:12]}"
    return clean_file_by_file(spark, load_table(spark, tables_dir, TAXI_TRIPS), state)


def committed_snapshots(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """Committed units below ``root`` with their attempt folders, in order of their names."""
    p, fs = _fs_path(spark, root)
    if not fs.exists(p):
        return []
    units = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
    found = [(u.removeprefix("unit="), committed_attempt(spark, f"{root}/{u}")) for u in units]
    return [(unit, attempt) for unit, attempt in found if attempt]


def upsert_by_year(spark: SparkSession, inspections: DataFrame, state_dir: str,
                   stop_after: int | None = None) -> DataFrame:
    """Merge inspection batches (one per inspection year) into current records.

    After each batch a full snapshot of current records is committed, named by its
    place, the year and a digest of the year's rows. A year that is new, or that has
    other rows than when it was merged, is merged into the latest snapshot. Rows without
    a date are a batch of their own. Merging is a min over one preference order, so it is
    idempotent and independent of the order of batches.
    """
    row = F.xxhash64(*inspections.columns).cast("decimal(38,0)")
    years = (inspections.groupBy(F.year("inspection_date").alias("y"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("digest")).orderBy("y").collect())
    snaps = f"{state_dir}/snapshots"
    done = committed_snapshots(spark, snaps)
    merged_before = {unit.split("-", 1)[1] for unit, _ in done}
    current = spark.read.parquet(done[-1][1]) if done else None
    place = int(done[-1][0].split("-", 1)[0]) if done else 0
    processed = 0
    for year in years:
        name = "undated" if year["y"] is None else f"{year['y']:04d}"
        unit = f"{name}.{year['n']}.{int(year['digest']) % 2**64:x}"
        if unit in merged_before:
            continue
        if stop_after is not None and processed >= stop_after:
            break
        date = F.col("inspection_date")
        if year["y"] is None:
            chosen = date.isNull()
        else:
            start, end = (F.lit(f"{y:04d}-01-01").cast("date") for y in (year["y"], year["y"] + 1))
            chosen = (date >= start) & (date < end)
        batch = cat.current_records(inspections.filter(chosen))
        merged = batch if current is None else cat.merge_current_records(current, batch)
        place += 1
        attempt = f"{snaps}/unit={place:08d}-{unit}/attempt={uuid.uuid4().hex[:12]}"
        merged.write.parquet(attempt)
        current = spark.read.parquet(attempt)
        processed += 1
    if current is None:
        return cat.current_records(inspections.limit(0))
    return current


def run_catalogue_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The catalogue kept current by merging yearly inspection batches, then published."""
    state = state_dir or f"{output_root(spark)}/catalogue_upsert/{uuid.uuid4().hex[:12]}"
    records = upsert_by_year(spark, load_table(spark, tables_dir, INSPECTIONS), state)
    catalogue = cat.attach_coordinates(cat.restaurant_rows(records), load_table(spark, tables_dir, GEOCODES))
    published = f"{state}/catalogue/run-{uuid.uuid4().hex[:12]}"
    catalogue.write.parquet(published)
    return spark.read.parquet(published)
