"""Writers that return what they wrote, read back from storage.

Returning the stored copy means later steps reuse the written result instead
of recomputing the plan that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> DataFrame:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",",
              mode: str = "errorifexists") -> DataFrame:
    """Write a CSV folder and read it back with the frame's own schema."""
    schema: StructType = df.schema
    (df.write.mode(mode)
     .option("header", header).option("sep", sep)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
     .csv(path))
    return (df.sparkSession.read.schema(schema)
            .option("header", header).option("sep", sep)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path))


def write_text(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a single string column as text, one line per row."""
    lines.write.mode(mode).text(path)
