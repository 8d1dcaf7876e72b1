"""Structured Streaming jobs over delivery files landing in a folder.

Sources are file streams read one file per micro-batch, in arrival order.
Repeated trips and lines are dropped by streaming ``dropDuplicates`` on their
keys, whose state lives in the checkpoint, so a restart neither loses nor
repeats anything. Aggregates run in complete mode, and each micro-batch
commits a snapshot of the whole (small) result through ``foreachBatch``; the
latest committed snapshot is the current answer. Row outputs are appended by
the exactly-once file sink, or per batch through ``foreachBatch`` where one
batch feeds two tables, with readers dropping replayed copies by key.

No watermark bounds the deduplication state: trips can arrive months late
(and some carry a 2009 meter clock), and a watermark would silently drop
them. Use the RocksDB state store for large histories.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripscope.config import DEFAULT_CELL_DEG, DensityRules
from tripscope.functions import temporal
from tripscope.operators import cleaning, endpoints, ingest, profiles
from tripscope.operators import recommend as rec

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

# Most bytes of files that one micro-batch takes, unless a single file is larger.
BATCH_BYTES = 512 << 20


def use_rocksdb_state(spark: SparkSession) -> None:
    """Prefer the RocksDB state store, with changelog checkpoints, unless the session chose.

    Changelog checkpointing commits only the keys a micro-batch changed
    instead of uploading a store snapshot per partition per batch.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    if spark.conf.get(CHANGELOG_CONF, None) in (None, "false"):
        spark.conf.set(CHANGELOG_CONF, "true")


def file_stream(spark: SparkSession, source_dir: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files landing in ``source_dir``, oldest first, however old their time stamps.

    A micro-batch takes waiting files up to ``BATCH_BYTES``, so that its tasks stay small however
    much is waiting, or as many as ``files_per_batch`` says.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(source_dir)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def unique_clean_trips(stream: DataFrame) -> DataFrame:
    """Clean rows of a raw trip stream, each trip_id emitted once ever."""
    kept = stream.filter(cleaning.passes_cleaning())
    return cleaning.derive_trip_measures(kept).dropDuplicates(["trip_id"])


def stream_clean_trips(spark: SparkSession, source_dir: str, schema: StructType, table_dir: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each newly seen clean trip to a Parquet table (exactly-once file sink)."""
    use_rocksdb_state(spark)
    clean = unique_clean_trips(file_stream(spark, source_dir, schema))
    writer = clean.writeStream.format("parquet").option("path", table_dir).outputMode("append")
    return _run(writer, checkpoint, available_now)


def newest_attempts(spark: SparkSession, table: str) -> DataFrame:
    """Rows of the newest attempt of each batch; a batch replayed after a stop replaces its first attempt."""
    rows = spark.read.parquet(table)
    return rows.join(F.broadcast(rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))), ["batch", "attempt"])


def _snapshot_sink(out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{out_dir}/batch={batch_id}/attempt={time.time_ns()}")

    return write


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest snapshot. A batch that is replayed after a stop writes a new attempt, which replaces the first."""
    snaps = spark.read.parquet(out_dir)
    batch, attempt = snaps.agg(F.max(F.struct("batch", "attempt"))).first()[0]
    return snaps.filter((F.col("batch") == batch) & (F.col("attempt") == attempt)).drop("batch", "attempt")


def stream_aggregate(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                     checkpoint: str, aggregate: Callable[[DataFrame], DataFrame],
                     available_now: bool = True) -> StreamingQuery:
    """Keep ``aggregate(clean trips)`` current; every batch commits a full snapshot."""
    use_rocksdb_state(spark)
    clean = unique_clean_trips(file_stream(spark, source_dir, schema))
    writer = aggregate(clean).writeStream.outputMode("complete").foreachBatch(_snapshot_sink(out_dir))
    return _run(writer, checkpoint, available_now)


def time_profile_state(clean: DataFrame) -> DataFrame:
    """Streaming form of the quarter-hour profile (ordering is applied on read)."""
    t = profiles.with_speed(clean.select("pickup_ts", "dropoff_ts", "distance", "fare"))
    t = t.withColumn("slot", temporal.slot("pickup_ts"))
    return t.groupBy("slot").agg(
        F.avg("fare").alias("avg_fare"), F.avg("speed").alias("avg_speed"),
        F.count(F.lit(1)).alias("trip_count"),
    ).select("slot", temporal.slot_label("slot").alias("slot_label"),
             "avg_fare", "avg_speed", "trip_count")


def weekday_profile_state(clean: DataFrame) -> DataFrame:
    t = clean.select(
        temporal.weekday_name("pickup_ts").alias("weekday"),
        temporal.day_number("pickup_ts").alias("day_number"), "fare",
    )
    return t.groupBy("weekday", "day_number").agg(
        F.avg("fare").alias("avg_fare"), F.count(F.lit(1)).alias("trip_count")
    )


def quarter_hour_state(clean: DataFrame) -> DataFrame:
    """Calendar quarter-hours of pickup; late trips update windows already emitted."""
    return profiles.quarter_hour_demand(clean)


def heat_grid_state(clean: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    return endpoints.endpoint_heat_grid(endpoints.trip_endpoints(clean), cell_deg)


def stream_ingest_lines(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Judge trip lines as they land: typed rows and quarantine, one commit per batch."""
    use_rocksdb_state(spark)
    lines = file_stream(spark, source_dir, schema).dropDuplicates(["source_file", "line_no"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Two tables come from one batch; keep the judged lines so the batch is read once.
        judged = ingest.classify_trip_lines(batch).persist()
        ingest.accepted_trip_rows(judged).write.mode("append").parquet(f"{out_dir}/raw_trips/batch={batch_id}")
        ingest.rejected_lines(judged).write.mode("append").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        judged.unpersist()

    return _run(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    rows = spark.read.parquet(f"{out_dir}/raw_trips").drop("batch")
    return rows.dropDuplicates(["source_file", "line_no"]).select(*ingest.TRIP_LINE_COLUMNS)


def stream_answer_requests(spark: SparkSession, source_dir: str, schema: StructType,
                           catalogue: DataFrame, density: DataFrame, out_dir: str, checkpoint: str,
                           rules: DensityRules = DensityRules(), available_now: bool = True) -> StreamingQuery:
    """Answer requests as they land, each request_id once, against fixed catalogue tables."""
    use_rocksdb_state(spark)
    requests = file_stream(spark, source_dir, schema).dropDuplicates(["request_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # The plan reads the batch several times; keep it so the stream's state runs once.
        kept = batch.persist()
        answers = rec.suggest_alternatives(kept, catalogue, density, rules)
        answers.write.parquet(f"{out_dir}/batch={batch_id}/attempt={time.time_ns()}")
        kept.unpersist()

    return _run(requests.writeStream.foreachBatch(write), checkpoint, available_now)


def answered_alternatives(spark: SparkSession, out_dir: str) -> DataFrame:
    """Answers of all batches. Each request is answered in one batch only, so no rows need to be compared."""
    return newest_attempts(spark, out_dir).select(*rec.ALTERNATIVE_COLUMNS)
