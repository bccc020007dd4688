"""Segmentation and windowing jobs over the readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import params
from ..functions.values import floor_div, int_div
from ..operators import segment as seg_ops
from ..operators.cleaning import SERIES, clean_readings_chunked, in_chunks, validate_readings
from ..sources.tables import table


def segmented_readings(spark: SparkSession, tables_dir: str, gap: int = params.GAP_NS,
                       chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Clean readings tagged with session id and bounds (see ``operators.segment.segment``)."""
    clean = clean_readings_chunked(table(spark, tables_dir, "readings"), chunk_ns)
    return seg_ops.segment(clean, SERIES, gap, chunk_ns)


def timestamp_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean reading's time, the previous time in its series, and their difference."""
    seg = segmented_readings(spark, tables_dir)
    return seg.filter(F.col("prev_ts").isNotNull()).select(
        "user_id", "activity", "timestamp", "prev_ts",
        (F.col("timestamp") - F.col("prev_ts")).alias("delta"),
    )


def detect_gaps(spark: SparkSession, tables_dir: str, gap: int = params.GAP_NS) -> DataFrame:
    """Pauses in each series: consecutive clean readings strictly more than ``gap`` apart."""
    seg = segmented_readings(spark, tables_dir, gap)
    return seg.filter((F.col("timestamp") - F.col("prev_ts")) > F.lit(gap)).select(
        "user_id", "activity", F.col("prev_ts").alias("gap_start"), F.col("timestamp").alias("gap_end")
    )


def sessionize(spark: SparkSession, tables_dir: str, gap: int = params.GAP_NS) -> DataFrame:
    """Every clean reading with the session it belongs to."""
    return segmented_readings(spark, tables_dir, gap).select(
        "user_id", "activity", "timestamp", "session_id"
    )


def session_intervals(spark: SparkSession, tables_dir: str, gap: int = params.GAP_NS,
                      window: int = params.WINDOW_NS, drop_empty: bool = False) -> DataFrame:
    """Every session's start, end, whole windows and readings; ``drop_empty`` leaves out those without a window."""
    sessions = seg_ops.sessions_from_segmented(segmented_readings(spark, tables_dir, gap), window)
    return sessions.filter(F.col("n_windows") > 0) if drop_empty else sessions


def generate_windows(spark: SparkSession, tables_dir: str, gap: int = params.GAP_NS,
                     window: int = params.WINDOW_NS) -> DataFrame:
    """Every window of every session under both anchorings, empty or not."""
    sessions = session_intervals(spark, tables_dir, gap, window)
    end = seg_ops.end_windows(sessions, window).withColumn("anchor", F.lit("end"))
    start = seg_ops.start_windows(sessions, window).withColumn("anchor", F.lit("start"))
    cols = ["anchor", "user_id", "activity", "session_id", "window_idx", "window_lo", "window_hi"]
    return end.select(*cols).unionByName(start.select(*cols))


def assign_windows(spark: SparkSession, tables_dir: str, gap: int = params.GAP_NS,
                   window: int = params.WINDOW_NS) -> DataFrame:
    """Readings matched to the windows containing them, both anchorings."""
    clean = validate_readings(table(spark, tables_dir, "readings"))
    seg = seg_ops.segment(in_chunks(clean), SERIES, gap)
    return seg_ops.assign_windows(seg, window, readings=clean).drop("window_lo")


def window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per non-empty window, both anchorings."""
    a = assign_windows(spark, tables_dir)
    return a.groupBy("anchor", "user_id", "activity", "session_id", "window_idx").agg(
        F.count(F.lit(1)).alias("n_readings")
    )


def session_summary(spark: SparkSession, tables_dir: str, gap: int = params.GAP_NS,
                    window: int = params.WINDOW_NS) -> DataFrame:
    """Span, size, mean sampling interval and usable windows of every session."""
    s = session_intervals(spark, tables_dir, gap, window)
    span = F.col("end_ts") - F.col("start_ts")
    return s.select(
        "user_id", "activity", "session_id", "start_ts", "end_ts", "n_readings",
        (span.cast("double") / F.lit(1e9)).alias("duration_s"),
        F.when(
            F.col("n_readings") > 1,
            span.cast("double") / (F.col("n_readings") - 1).cast("double") / F.lit(1e6),
        ).alias("mean_interval_ms"),
        int_div(span, window).cast("int").alias("n_windows"),
    )


def gap_length_histogram(spark: SparkSession, tables_dir: str, gap: int = params.GAP_NS) -> DataFrame:
    """Pause lengths between sessions binned per activity, with the series they come from."""
    g = detect_gaps(spark, tables_dir, gap)
    length = F.col("gap_end") - F.col("gap_start")
    bin_ = (
        F.when(length <= F.lit(1_000_000_000), F.lit("le_1s"))
        .when(length <= F.lit(60_000_000_000), F.lit("le_1m"))
        .when(length <= F.lit(3_600_000_000_000), F.lit("le_1h"))
        .when(length <= F.lit(86_400_000_000_000), F.lit("le_1d"))
        .otherwise(F.lit("gt_1d"))
    )
    return g.withColumn("bin", bin_).groupBy("activity", "bin").agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.countDistinct("user_id").alias("n_series"),
    )


def activity_time_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded time, sessions and usable windows per subject and activity."""
    s = session_intervals(spark, tables_dir)
    return s.groupBy("user_id", "activity").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum((F.col("end_ts") - F.col("start_ts")).cast("double") / F.lit(1e9)).alias("recorded_s"),
        F.sum("n_windows").cast("long").alias("n_windows"),
    )


def series_catalog(spark: SparkSession, tables_dir: str, min_samples: int = params.MIN_SAMPLES,
                   gap: int = params.GAP_NS, chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Every series with bounds, size, session count and whether training keeps it.

    Read from the per-chunk carry table only: one row per series and chunk.
    """
    clean = clean_readings_chunked(table(spark, tables_dir, "readings"), chunk_ns)
    _, chunks = seg_ops.chunk_summary(clean, SERIES, gap, chunk_ns)
    per_series = chunks.groupBy(*SERIES).agg(
        F.min("_c_min").alias("first_ts"),
        F.max("_c_max").alias("last_ts"),
        F.sum("_c_n").alias("n_readings"),
        (F.sum(F.col("_bgap") + F.col("_c_gaps")) + F.lit(1)).cast("long").alias("n_sessions"),
    )
    return per_series.select(
        *SERIES, "first_ts", "last_ts", "n_readings", "n_sessions",
        (F.col("n_readings") > F.lit(min_samples)).alias("kept"),
        ((F.col("last_ts") - F.col("first_ts")).cast("double") / F.lit(1e9)).alias("span_s"),
    )


def daily_activity_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded minutes per subject, UTC day and activity, from the session spans.

    A session is counted on the UTC day of its start; its span is end minus
    start. Sessions of one reading add no time but are counted.
    """
    s = session_intervals(spark, tables_dir)
    day = F.date_from_unix_date(floor_div(F.col("start_ts"), 86_400_000_000_000).cast("int"))
    return s.groupBy("user_id", day.alias("day"), "activity").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum((F.col("end_ts") - F.col("start_ts")).cast("double") / F.lit(6e10)).alias("minutes"),
    )
