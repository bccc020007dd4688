"""The eleven window features and the labelled feature table.

Features of a window, in model order: mean of each axis, sample variance of
each axis (0 for one reading), mean absolute deviation of each axis from its
window mean, mean magnitude of the acceleration vector, and the mean time
between peaks of the vertical axis.

Every window is small (its length times the sampling rate), so the readings
are shuffled once by window; window means and the largest y are then added
with window functions on that same layout, and one aggregate produces all
features. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import params
from ..functions.labels import encode_label
from ..functions.values import truncated
from ..sources.tables import FEATURE_COLUMNS

WINDOW_KEY = ("anchor", "user_id", "activity", "session_id", "window_idx")


def _magnitude() -> Column:
    x, y, z = F.col("acc_x"), F.col("acc_y"), F.col("acc_z")
    return F.sqrt(x * x + y * y + z * z)


def peak_flag(ratio: float = params.PEAK_RATIO, truncate: bool = True,
              y_max: Column | None = None, axis: str = "acc_y") -> Column:
    """True when the axis value (truncated toward zero by default) is above ``ratio`` times its window max.

    The peak axis is y unless another is named.
    """
    y_max = F.col("_y_max") if y_max is None else y_max
    y = F.col(axis)
    lhs = truncated(y) if truncate else y
    return lhs > F.lit(ratio) * y_max


def with_window_stats(assigned: DataFrame, group_cols, peak_axis: str = "acc_y") -> DataFrame:
    """Add the window means of the axes and the window's largest peak-axis value to every reading.

    Readings are taken in time order, so that sums don't differ in their last digits from run to run.
    """
    w = Window.partitionBy(*group_cols).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        assigned.withColumn("_m_x", F.avg("acc_x").over(w))
        .withColumn("_m_y", F.avg("acc_y").over(w))
        .withColumn("_m_z", F.avg("acc_z").over(w))
        .withColumn("_y_max", F.max(peak_axis).over(w))
    )


def detect_peaks(assigned: DataFrame, group_cols=WINDOW_KEY, ratio: float = params.PEAK_RATIO,
                 truncate: bool = True, axis: str = "acc_y") -> DataFrame:
    """Readings of each window whose truncated axis value exceeds ``ratio`` times the window's max."""
    group_cols = list(group_cols)
    d = assigned.select(*group_cols, "timestamp", axis).withColumn(
        "_y_max", F.max(axis).over(Window.partitionBy(*group_cols))
    )
    return d.filter(peak_flag(ratio, truncate, axis=axis)).select(*group_cols, "timestamp", axis)


def window_features(assigned: DataFrame, group_cols=WINDOW_KEY, ratio: float = params.PEAK_RATIO,
                    truncate: bool = True, extra_keys=("window_lo",), peak_axis: str = "acc_y") -> DataFrame:
    """One row per non-empty window with the eleven features and ``n_peaks``.

    ``assigned`` holds ``timestamp`` and the three axes per (window, reading).
    The peak interval is ``(last peak - first peak) / (peaks - 1)``, the mean of
    consecutive differences, taken in exact integer arithmetic first; 0.0 with
    fewer than two peaks.
    """
    group_cols = list(group_cols)
    d = with_window_stats(assigned, group_cols, peak_axis)
    peak_ts = F.when(peak_flag(ratio, truncate, axis=peak_axis), F.col("timestamp"))
    aggs = [
        F.avg("acc_x").alias("mean_x"),
        F.avg("acc_y").alias("mean_y"),
        F.avg("acc_z").alias("mean_z"),
        F.coalesce(F.var_samp("acc_x"), F.lit(0.0)).alias("var_x"),
        F.coalesce(F.var_samp("acc_y"), F.lit(0.0)).alias("var_y"),
        F.coalesce(F.var_samp("acc_z"), F.lit(0.0)).alias("var_z"),
        F.avg(F.abs(F.col("acc_x") - F.col("_m_x"))).alias("avg_abs_diff_x"),
        F.avg(F.abs(F.col("acc_y") - F.col("_m_y"))).alias("avg_abs_diff_y"),
        F.avg(F.abs(F.col("acc_z") - F.col("_m_z"))).alias("avg_abs_diff_z"),
        F.avg(_magnitude()).alias("resultant"),
        F.count(peak_ts).alias("n_peaks"),
        (F.max(peak_ts) - F.min(peak_ts)).alias("_peak_span"),
        F.max("acc_x").alias("max_x"),
        F.max("acc_y").alias("max_y"),
        F.max("acc_z").alias("max_z"),
        F.count(F.lit(1)).alias("n_readings"),
    ]
    keys = group_cols + [k for k in extra_keys if k in assigned.columns]
    out = d.groupBy(*keys).agg(*aggs)
    interval = F.when(
        F.col("n_peaks") > 1, F.col("_peak_span").cast("double") / (F.col("n_peaks") - 1).cast("double")
    ).otherwise(F.lit(0.0))
    return out.withColumn("avg_peak_interval", interval).drop("_peak_span")


def labelled(features: DataFrame) -> DataFrame:
    """Add ``label``, the fixed class code of the activity."""
    return features.withColumn("label", encode_label(F.col("activity")))


def assemble_features(features: DataFrame, key_cols=WINDOW_KEY) -> DataFrame:
    """Key columns, label and the eleven features packed as an ordered array."""
    return features.select(
        *key_cols, "label", F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features")
    )

