"""Per-series lookups, projections and orderings of clean readings.

Ranks within a series are computed per time chunk and offset by the sizes of
the earlier chunks, so a series is never sorted by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import params
from ..functions.values import AXES, floor_div, trunc_to_long
from ..sources.tables import READING_COLUMNS
from .cleaning import CHUNK, SERIES


def with_series_size(df: DataFrame, series=SERIES, chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Add ``series_readings``, the size of each row's whole series.

    Counted per ``(series, chunk)`` and summed over a series' chunks, then joined
    back on ``(series, chunk)``, so no task holds a whole series.
    """
    series = list(series)
    d = df if CHUNK in df.columns else df.withColumn(CHUNK, floor_div(F.col("timestamp"), chunk_ns))
    counts = d.groupBy(*series, CHUNK).agg(F.count(F.lit(1)).alias("_c_n"))
    counts = counts.withColumn("series_readings", F.sum("_c_n").over(Window.partitionBy(*series)))
    return d.join(counts.drop("_c_n"), [*series, CHUNK], "inner")


def filter_min_samples(clean: DataFrame, min_samples: int = params.MIN_SAMPLES,
                       series=SERIES) -> DataFrame:
    """Rows of series holding strictly more than ``min_samples`` rows."""
    d = with_series_size(clean, series)
    return d.filter(F.col("series_readings") > F.lit(min_samples)).select(*clean.columns)


def rank_in_series(df: DataFrame, series=SERIES, ascending: bool = True,
                   chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Add ``pos``, the 1-based rank of each row in its series by timestamp.

    Rows are ranked inside their time chunk and offset by the number of rows
    in earlier (or, descending, later) chunks of the same series.
    """
    series = list(series)
    d = df if CHUNK in df.columns else df.withColumn(CHUNK, floor_div(F.col("timestamp"), chunk_ns))
    order = F.col("timestamp").asc() if ascending else F.col("timestamp").desc()
    d = d.withColumn("_pos_in", F.row_number().over(Window.partitionBy(*series, CHUNK).orderBy(order)))
    counts = d.groupBy(*series, CHUNK).agg(F.count(F.lit(1)).alias("_c_n"))
    chunk_order = F.col(CHUNK).asc() if ascending else F.col(CHUNK).desc()
    before = Window.partitionBy(*series).orderBy(chunk_order).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_c_n").over(before), F.lit(0)))
    out = d.join(counts.select(*series, CHUNK, "_offset"), [*series, CHUNK], "inner")
    out = out.withColumn("pos", (F.col("_offset") + F.col("_pos_in")).cast("long"))
    return out.drop("_pos_in", "_offset", CHUNK)


def one_series(clean: DataFrame, user_id: int, activity: str) -> DataFrame:
    """Rows of one series; the activity matches exactly."""
    return clean.filter((F.col("user_id") == F.lit(user_id)) & (F.col("activity") == F.lit(activity)))


def series_lookup(clean: DataFrame, user_id: int, activity: str) -> DataFrame:
    """Timestamps of one series with their 1-based rank, earliest first."""
    s = one_series(clean, user_id, activity).select(*SERIES, "timestamp")
    return rank_in_series(s).select("timestamp", "pos")


def time_slice(clean: DataFrame, user_id: int, activity: str, lo, hi) -> DataFrame:
    """Rows of one series with ``lo < timestamp < hi``; both ends are excluded.

    ``lo`` and ``hi`` are numbers or columns (for bounds derived from data).
    """
    ts = F.col("timestamp")
    return one_series(clean, user_id, activity).filter((ts > lo) & (ts < hi))


def series_head(clean: DataFrame, user_id: int, activity: str, k: int = 10) -> DataFrame:
    """The ``k`` earliest rows of one series with ``pos`` 1..k (a top-k, not a full sort)."""
    s = one_series(clean, user_id, activity).orderBy("timestamp").limit(k)
    w = Window.partitionBy(*SERIES).orderBy("timestamp")
    return s.withColumn("pos", F.row_number().over(w).cast("long"))


def project_axes(clean: DataFrame, as_vector: bool = False) -> DataFrame:
    """Key columns and the three axes as one array ``[acc_x, acc_y, acc_z]``.

    With ``as_vector`` the axes are a dense ML vector instead, for ML stages.
    """
    axes = F.array(*[F.col(a) for a in AXES])
    if as_vector:
        from pyspark.ml.functions import array_to_vector

        axes = array_to_vector(axes)
    return clean.select(*SERIES, "timestamp", axes.alias("axes"))


def project_timed_axis(clean: DataFrame) -> DataFrame:
    """Key columns and y truncated toward zero to a whole number."""
    return clean.select(*SERIES, "timestamp", trunc_to_long(F.col("acc_y")).alias("y_trunc"))


def series_bounds(clean: DataFrame, series=SERIES) -> DataFrame:
    """First time, last time and size of every series (partial aggregation, no sort)."""
    return clean.groupBy(*series).agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("n_readings"),
    )


def select_cohort(clean: DataFrame, user_lo=None, user_hi=None) -> DataFrame:
    """Clean rows of subjects in ``[user_lo, user_hi]`` with one of the six labels."""
    from ..functions.labels import ACTIVITIES

    cond = F.col("activity").isin(*ACTIVITIES)
    if user_lo is not None:
        cond = cond & (F.col("user_id") >= F.lit(user_lo))
    if user_hi is not None:
        cond = cond & (F.col("user_id") <= F.lit(user_hi))
    return clean.filter(cond).select(*READING_COLUMNS)


def top_users(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` subjects with the most clean readings (ties: smaller id) with rank 1..k."""
    per = clean.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.countDistinct("activity").alias("n_activities")
    )
    top = per.orderBy(F.col("n_readings").desc(), F.col("user_id").asc()).limit(k)
    w = Window.orderBy(F.col("n_readings").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "n_readings",
                      "n_activities")
