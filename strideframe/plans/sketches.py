"""Approximate summaries of the readings: sampling intervals, axis ranges, daily distinct readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning, sketches
from ..sources.tables import table
from .windows import timestamp_deltas


def approx_sampling_interval_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: approximate median, 95th and 99th percentile of the time between readings."""
    return sketches.interval_quantiles(timestamp_deltas(spark, tables_dir))


def approx_axis_quantiles_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity and axis: approximate 1st, 50th and 99th percentiles of clean readings."""
    return sketches.axis_quantiles(cleaning.validate_readings(table(spark, tables_dir, "readings")))


def approx_daily_distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day and activity text: rows and approximate distinct readings."""
    return sketches.daily_distinct(table(spark, tables_dir, "readings"))
