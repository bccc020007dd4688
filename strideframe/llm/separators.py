"""Token counts of the documents in flat token files, found by scanning for the end-of-document id.

The files hold nothing but ids of one width, without an index. They are read in
blocks of fixed size, each searched in one vector operation. A document may span
blocks: a prefix scan over one small row for each block carries the last end and
the number of ends so far into the next block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20

_SCANNED = "file string, block long, first_token long, block_tokens long, ends array<long>"


def file_uri(path: str) -> str:
    """A path as Spark writes it (``/a``, ``file:/a``, ``s3://...``) in the form that Arrow's file systems read."""
    return re.sub(r"^(file:)?/+", "file:///", path)


def scan_blocks(spark: SparkSession, path: str, end_id: int, width: int, block_bytes: int) -> DataFrame:
    """For each block of the files under ``path`` the places of ``end_id``, counted in tokens from the file's start."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.bin").load(path).select("path", "length")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(block_bytes).cast("long"))
    work = files.select("path", "length", F.posexplode(starts).alias("block", "start"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, name = fs.FileSystem.from_uri(file_uri(row["path"]))
                with store.open_input_file(name) as f:
                    ids = np.frombuffer(f.read_at(min(block_bytes, row["length"] - row["start"]), row["start"]), f"<u{width}")
                first = row["start"] // width
                yield pa.record_batch(
                    {
                        "file": [row["path"]],
                        "block": pa.array([row["block"]], pa.int64()),
                        "first_token": pa.array([first], pa.int64()),
                        "block_tokens": pa.array([len(ids)], pa.int64()),
                        "ends": pa.array([np.flatnonzero(ids == end_id) + first], pa.list_(pa.int64())),
                    }
                )

    return work.repartition(F.col("path"), F.col("block")).mapInArrow(scan, _SCANNED)


def count_tokens(spark: SparkSession, path: str, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document in the ``*.bin`` files of a folder, in file order.

    Returns ``file``, ``document`` (its number in the file, from 0), ``first_token``,
    ``n_tokens`` (without the end id) and ``ended``, false for tokens after a file's last
    end id. ``width`` is the bytes of an id, unsigned and little-endian. Two ends in a
    row make an empty document; an empty file has none. A file whose length is no
    multiple of ``width`` is an error.
    """
    if block_bytes % width:
        raise ValueError("block_bytes must be a multiple of width")
    scanned = scan_blocks(spark, path, end_id, width, block_bytes)
    so_far = Window.partitionBy("file").orderBy("block")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select(
        "file", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"), (F.col("first_token") + F.col("block_tokens")).alias("stop")
    ).select(
        "file",
        "block",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ends_before"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("end_before"),
        # Only the last block closes the file.
        F.when(F.lead("block").over(so_far).isNull(), F.col("stop")).alias("file_tokens"),
    )
    ends = F.when(
        F.col("file_tokens") > F.coalesce(F.array_max("ends"), F.col("end_before")) + 1, F.array_append("ends", F.col("file_tokens"))
    ).otherwise(F.col("ends"))
    return (
        scanned.join(carried, ["file", "block"])
        .select("file", "ends_before", "end_before", "file_tokens", ends.alias("ends"))
        .select("*", F.posexplode("ends").alias("k", "end"))
        .withColumn("first_token", F.when(F.col("k") > 0, F.get("ends", F.col("k") - 1)).otherwise(F.col("end_before")) + 1)
        .select(
            "file",
            (F.col("ends_before") + F.col("k")).alias("document"),
            "first_token",
            (F.col("end") - F.col("first_token")).alias("n_tokens"),
            F.coalesce(F.col("end") < F.col("file_tokens"), F.lit(True)).alias("ended"),
        )
    )
