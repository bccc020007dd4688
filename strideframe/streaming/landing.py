"""Continuous ingest of upload lines with the same parsing and quarantine as the batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import label_folder
from ..sources import landing
from .sinks import read_batches, write_batch

LINE_SCHEMA = "file_name string, line_no long, line string"
READINGS_SCHEMA = (
    "file_name string, line_no long, user_id long, activity string, timestamp long, acc_x double, "
    "acc_y double, acc_z double, batch long, activity_part string"
)


def _ingest_batch(out_dir: str):
    def handle(lines: DataFrame, batch_id: int) -> None:
        classified = landing.classify_lines(lines).persist()
        try:
            accepted = classified.filter(F.col("status") == "accepted").select(*landing.INGEST_COLUMNS)
            write_batch(accepted.withColumn("activity_part", label_folder(F.col("activity"))), f"{out_dir}/readings",
                        batch_id, ("activity_part",))
            rejected = classified.filter(F.col("status") == "rejected").select(
                "file_name", "line_no", "line", "reason"
            )
            write_batch(rejected, f"{out_dir}/quarantine", batch_id)
        finally:
            classified.unpersist()

    return handle


def run_landing_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Start the ingest stream over Parquet files of upload lines arriving in ``source_dir``.

    Accepted rows go to ``out_dir/readings`` (partitioned by batch and
    activity), rejected lines with their reason to ``out_dir/quarantine``.
    With ``available_now`` the query stops once every present file is read.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    w = reader.parquet(source_dir).writeStream.foreachBatch(_ingest_batch(out_dir)).option(
        "checkpointLocation", checkpoint_dir
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def ingested_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every accepted line written by the ingest stream so far."""
    df = read_batches(spark, f"{out_dir}/readings", READINGS_SCHEMA)
    if df is None:
        return spark.createDataFrame([], READINGS_SCHEMA).select(*landing.INGEST_COLUMNS)
    return df.select(*landing.INGEST_COLUMNS)
