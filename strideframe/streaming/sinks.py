"""Batch-keyed output folders that make ``foreachBatch`` writes idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workspace import path_exists


def write_batch(df: DataFrame, table_path: str, batch_id: int, partition_by=()) -> None:
    """Write one micro-batch's rows to ``table_path/batch=<id>``, replacing a failed attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table_path}/batch={batch_id}")


def read_batches(spark: SparkSession, table_path: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All rows written so far, with their ``batch`` column; only batches before ``before`` if given."""
    if not path_exists(spark, table_path):
        return None
    reader = spark.read.option("basePath", table_path)
    if schema:
        reader = reader.schema(schema)
    df = reader.parquet(table_path)
    if before is not None:
        df = df.filter(F.col("batch") < F.lit(before))
    return df
