"""Ingest jobs: raw upload lines to typed readings, with quarantine and rerun safety."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import label_folder
from ..sources import landing
from ..sources.tables import table
from ..workspace import new_dir, path_exists


def ingest_lines(lines: DataFrame, readings_path: str, quarantine_path: str, ledger_path: str) -> DataFrame:
    """Parse upload lines, add accepted rows to a readings table, quarantine the rest.

    Files already listed in the ledger at ``ledger_path`` are skipped, so a
    rerun ingests nothing twice. The readings table is partitioned by run and
    known label, with one folder for the rest (the text is a column of its own), and
    keeps ``file_name`` and ``line_no``. Returns the rows accepted in this run.
    """
    spark = lines.sparkSession
    if path_exists(spark, ledger_path):
        done = spark.read.parquet(ledger_path).select("file_name").distinct()
        lines = lines.join(done, "file_name", "left_anti")
    classified = landing.classify_lines(lines).persist()
    try:
        files = classified.select("file_name").distinct()
        # A run writes below a folder named after the files it ingests and records
        # them in the ledger last, so a run that died half way is redone in place.
        digest = files.agg(F.sum(F.xxhash64("file_name").cast("decimal(38,0)")), F.count(F.lit(1))).first()
        run = hashlib.sha1(f"{digest[0]}-{digest[1]}".encode()).hexdigest()[:16]
        accepted = classified.filter(F.col("status") == "accepted").select(*landing.INGEST_COLUMNS)
        accepted.withColumn("activity_part", label_folder(F.col("activity"))).write.mode("overwrite").partitionBy(
            "activity_part"
        ).parquet(f"{readings_path}/run={run}")
        classified.filter(F.col("status") == "rejected").select(
            "file_name", "line_no", "line", "reason"
        ).write.mode("overwrite").parquet(f"{quarantine_path}/run={run}")
        files.write.mode("append").parquet(ledger_path)
    finally:
        classified.unpersist()
    schema = ("file_name string, line_no long, user_id long, activity string, timestamp long, "
              "acc_x double, acc_y double, acc_z double, activity_part string")
    written = spark.read.schema(schema).parquet(f"{readings_path}/run={run}")
    return written.select(*landing.INGEST_COLUMNS)


def ingest_landing_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the ``landing_lines`` table: typed readings of every valid line."""
    base = out_dir or new_dir(spark, "ingest")
    return ingest_lines(table(spark, tables_dir, "landing_lines"), f"{base}/readings",
                        f"{base}/quarantine", f"{base}/ingested_files")


def parse_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of every valid landing line, without writing anything."""
    return landing.parse_landing_lines(table(spark, tables_dir, "landing_lines"))
