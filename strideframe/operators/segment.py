"""Sessions and windows of time series, computed without one task per series.

A series is one ``(user_id, activity)``; live data uses ``user_id`` alone. A
session is a stretch of a series in time order whose consecutive readings are
at most ``gap`` nanoseconds apart. Sessions are cut into windows of ``window``
nanoseconds, anchored either at the session start (tiling the session) or at
the session end (the classic end-anchored layout, whose windows can reach
into later sessions).

Scale design: a window function partitioned by the series key would sort a
whole series in one task, and one subject may hold a large share of all
readings. Instead every series is split into fixed time chunks. Lags, gap
flags and running counts are computed inside ``(series, chunk)`` groups, whose
size is bounded because timestamps are unique within a series. A small table
with one row per ``(series, chunk)`` then carries the previous reading, the
session count and the open session's start and end across chunk edges, and is
joined back on ``(series, chunk)``, the layout the readings already have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import params
from ..functions.values import floor_div, int_div
from ..workspace import stored_bytes
from .cleaning import CHUNK, SERIES

STRETCH = "_stretch"
UNBOUNDED = Window.unboundedPreceding


def _with_chunk(df: DataFrame, series, chunk_ns: int) -> DataFrame:
    if CHUNK in df.columns:
        return df
    return df.withColumn(CHUNK, floor_div(F.col("timestamp"), chunk_ns))


def chunk_summary(df: DataFrame, series=SERIES, gap: int = params.GAP_NS,
                  chunk_ns: int = params.CHUNK_NS) -> tuple[DataFrame, DataFrame]:
    """Within-chunk gap flags per reading, and the per-chunk carry table.

    Returns ``(readings, chunks)``. ``readings`` gains ``_prev_in`` (previous
    time in the chunk), ``_brk`` (1 when more than ``gap`` after it) and
    ``_run`` (breaks so far in the chunk). ``chunks`` has one row per
    ``(series, chunk)`` with the values that cross chunk edges.
    """
    series = list(series)
    d = _with_chunk(df, series, chunk_ns)
    w_in = Window.partitionBy(*series, CHUNK).orderBy("timestamp")
    d = d.withColumn("_prev_in", F.lag("timestamp").over(w_in))
    d = d.withColumn(
        "_brk",
        F.coalesce((F.col("timestamp") - F.col("_prev_in")) > F.lit(gap), F.lit(False)).cast("int"),
    )
    d = d.withColumn("_run", F.sum("_brk").over(w_in.rowsBetween(UNBOUNDED, Window.currentRow)))

    brk = F.col("_brk") == 1
    s = d.groupBy(*series, CHUNK).agg(
        F.min("timestamp").alias("_c_min"),
        F.max("timestamp").alias("_c_max"),
        F.count(F.lit(1)).alias("_c_n"),
        F.sum("_brk").alias("_c_gaps"),
        F.max(F.when(brk, F.col("timestamp"))).alias("_c_last_start"),
        F.min(F.when(brk, F.col("_prev_in"))).alias("_c_first_break_prev"),
    )
    w_s = Window.partitionBy(*series).orderBy(CHUNK)
    w_before = w_s.rowsBetween(UNBOUNDED, -1)
    w_after = Window.partitionBy(*series).orderBy(F.col(CHUNK).desc()).rowsBetween(UNBOUNDED, -1)
    w_all = Window.partitionBy(*series)
    s = s.withColumn("_prev_max", F.lag("_c_max").over(w_s))
    s = s.withColumn(
        "_bgap",
        F.coalesce((F.col("_c_min") - F.col("_prev_max")) > F.lit(gap), F.lit(False)).cast("int"),
    )
    s = s.withColumn("_bstart", F.col("_prev_max").isNull() | (F.col("_bgap") == 1))
    s = s.withColumn(
        "_base",
        F.coalesce(F.sum(F.col("_bgap") + F.col("_c_gaps")).over(w_before), F.lit(0)) + F.col("_bgap"),
    )
    s = s.withColumn(
        "_explicit_start",
        F.coalesce(F.col("_c_last_start"), F.when(F.col("_bstart"), F.col("_c_min"))),
    )
    s = s.withColumn(
        "_start_at_begin",
        F.when(F.col("_bstart"), F.col("_c_min")).otherwise(
            F.last("_explicit_start", ignorenulls=True).over(w_before)
        ),
    )
    s = s.withColumn(
        "_end_cand",
        F.when(F.col("_bgap") == 1, F.col("_prev_max")).otherwise(F.col("_c_first_break_prev")),
    )
    s = s.withColumn(
        "_open_end",
        F.coalesce(F.last("_end_cand", ignorenulls=True).over(w_after), F.max("_c_max").over(w_all)),
    )
    s = s.withColumn("_series_n", F.sum("_c_n").over(w_all))
    return d, s


def segment(df: DataFrame, series=SERIES, gap: int = params.GAP_NS,
            chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Tag every reading with its session and the session's bounds.

    Input: readings with unique timestamps per series. Adds ``prev_ts`` (null
    for the first reading of a series), ``session_id`` (INT, from 0 in time
    order), ``session_start``, ``session_end`` and ``series_readings`` (the
    size of the whole series).
    """
    series = list(series)
    d, s = chunk_summary(df, series, gap, chunk_ns)
    w_seg = Window.partitionBy(*series, CHUNK, "_run")
    d = d.withColumn("_seg_min", F.min("timestamp").over(w_seg))
    d = d.withColumn("_seg_max", F.max("timestamp").over(w_seg))
    carry = s.select(*series, CHUNK, "_prev_max", "_base", "_start_at_begin", "_open_end",
                     "_c_gaps", "_series_n")
    j = d.join(carry, [*series, CHUNK], "inner")
    out = (
        j.withColumn("prev_ts", F.coalesce(F.col("_prev_in"), F.col("_prev_max")))
        .withColumn("session_id", (F.col("_base") + F.col("_run")).cast("int"))
        .withColumn(
            "session_start",
            F.when(F.col("_run") > 0, F.col("_seg_min")).otherwise(F.col("_start_at_begin")),
        )
        .withColumn(
            "session_end",
            F.when(F.col("_run") < F.col("_c_gaps"), F.col("_seg_max")).otherwise(F.col("_open_end")),
        )
        .withColumnRenamed("_series_n", "series_readings")
    )
    internal = [c for c in out.columns if c.startswith("_")]
    return out.drop(*internal)


def timestamp_deltas(clean: DataFrame, series=SERIES, chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Each reading's time with its predecessor in the series and the difference.

    A series of n readings gives n - 1 rows; input order never matters.
    """
    series = list(series)
    seg = segment(clean, series, params.GAP_NS, chunk_ns)
    return seg.filter(F.col("prev_ts").isNotNull()).select(
        *series, "timestamp", "prev_ts", (F.col("timestamp") - F.col("prev_ts")).alias("delta")
    )


def detect_gaps(clean: DataFrame, gap: int = params.GAP_NS, series=SERIES,
                chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Consecutive readings strictly more than ``gap`` apart, as ``(gap_start, gap_end)``."""
    series = list(series)
    seg = segment(clean, series, gap, chunk_ns)
    return seg.filter((F.col("timestamp") - F.col("prev_ts")) > F.lit(gap)).select(
        *series, F.col("prev_ts").alias("gap_start"), F.col("timestamp").alias("gap_end")
    )


def sessionize(clean: DataFrame, gap: int = params.GAP_NS, series=SERIES,
               chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Every reading with the 0-based id of the continuous recording it belongs to."""
    series = list(series)
    return segment(clean, series, gap, chunk_ns).select(*series, "timestamp", "session_id")


def sessions_from_segmented(seg: DataFrame, window: int = params.WINDOW_NS, series=SERIES) -> DataFrame:
    """One row per session of segmented readings: bounds, whole windows and size."""
    series = list(series)
    s = seg.groupBy(*series, "session_id").agg(
        F.min("timestamp").alias("start_ts"),
        F.max("timestamp").alias("end_ts"),
        F.count(F.lit(1)).alias("n_readings"),
    )
    return s.select(
        *series,
        "session_id",
        "start_ts",
        "end_ts",
        int_div(F.col("end_ts") - F.col("start_ts"), window).cast("int").alias("n_windows"),
        "n_readings",
    )


def session_intervals(clean: DataFrame, gap: int = params.GAP_NS, window: int = params.WINDOW_NS,
                      series=SERIES, chunk_ns: int = params.CHUNK_NS, drop_empty: bool = False) -> DataFrame:
    """Each session's start, end, number of whole windows and number of readings.

    A series without gaps gives one row and one with g gaps g + 1 rows; sessions
    shorter than a window have ``n_windows`` 0 and are left out with
    ``drop_empty``. Features are the same either way.
    """
    out = sessions_from_segmented(segment(clean, series, gap, chunk_ns), window, series)
    return out.filter(F.col("n_windows") > 0) if drop_empty else out


def end_windows(sessions: DataFrame, window: int = params.WINDOW_NS, series=SERIES) -> DataFrame:
    """Windows anchored at each session's end: j spans (end + (j-1)W, end + jW)."""
    series = list(series)
    w = F.lit(window)
    return (
        sessions.filter(F.col("n_windows") > 0)
        .select(*series, "session_id", "end_ts",
                F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1)).alias("window_idx"))
        .select(
            *series,
            "session_id",
            "window_idx",
            (F.col("end_ts") + (F.col("window_idx") - 1).cast("long") * w).alias("window_lo"),
            (F.col("end_ts") + F.col("window_idx").cast("long") * w).alias("window_hi"),
        )
    )


def start_windows(sessions: DataFrame, window: int = params.WINDOW_NS, series=SERIES) -> DataFrame:
    """Windows tiling each session from its start: j spans [start + jW, start + (j+1)W)."""
    series = list(series)
    w = F.lit(window)
    return (
        sessions.filter(F.col("n_windows") > 0)
        .select(*series, "session_id", "start_ts",
                F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1)).alias("window_idx"))
        .select(
            *series,
            "session_id",
            "window_idx",
            (F.col("start_ts") + F.col("window_idx").cast("long") * w).alias("window_lo"),
            (F.col("start_ts") + (F.col("window_idx") + 1).cast("long") * w).alias("window_hi"),
        )
    )


def generate_windows(clean: DataFrame, gap: int = params.GAP_NS, window: int = params.WINDOW_NS,
                     series=SERIES, chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Every window of every session under both anchorings, empty or not."""
    series = list(series)
    sessions = session_intervals(clean, gap, window, series, chunk_ns)
    end = end_windows(sessions, window, series).withColumn("anchor", F.lit("end"))
    start = start_windows(sessions, window, series).withColumn("anchor", F.lit("start"))
    cols = ["anchor", *series, "session_id", "window_idx", "window_lo", "window_hi"]
    return end.select(*cols).unionByName(start.select(*cols))


def in_stretches(readings: DataFrame, window: int = params.WINDOW_NS, series=SERIES,
                 extra=("acc_x", "acc_y", "acc_z")) -> DataFrame:
    """Readings laid out by ``(series, _stretch)`` so that every window has all its readings in one stretch.

    A window belongs to the stretch in which it begins. The readings of a stretch's first
    ``window`` nanoseconds are also listed in the stretch before, whose last window may reach them.
    """
    series = list(series)
    length = window * params.STRETCH_WINDOWS
    own = floor_div(F.col("timestamp"), length)
    at_edge = F.pmod(F.col("timestamp"), F.lit(length)) < F.lit(window)
    stretches = F.when(at_edge, F.array(own - F.lit(1), own)).otherwise(F.array(own))
    layout = [*series, STRETCH]
    size = stored_bytes(readings)
    if size > params.LARGE_INPUT_BYTES:  # tasks of as many readings as in ``in_chunks``, as these are sorted too
        usual = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        layout.insert(0, max(usual, size // params.TASK_INPUT_BYTES))
    return readings.select(*series, "timestamp", *extra, F.explode(stretches).alias(STRETCH)).repartition(*layout)


def _within(stretches: DataFrame, windows: DataFrame, window: int, series, extra, from_start: Column) -> DataFrame:
    """Join windows to the readings of their stretch; they stay laid out by stretch.

    Windows are far fewer than their readings, so each task looks them up in a table of its own and sorts nothing.
    """
    wins = windows.withColumn(STRETCH, floor_div(F.col("window_lo"), window * params.STRETCH_WINDOWS))
    j = stretches.join(wins.hint("shuffle_hash"), [*series, STRETCH], "inner").filter(from_start & (F.col("timestamp") < F.col("window_hi")))
    return j.select(*series, "session_id", "window_idx", "window_lo", "timestamp", *extra, STRETCH)


def assign_start(seg: DataFrame, window: int = params.WINDOW_NS, series=SERIES,
                 extra=("acc_x", "acc_y", "acc_z"), stretches: DataFrame | None = None) -> DataFrame:
    """Readings in their start-anchored window; readings after the last whole window drop out.

    Needs no join: the session's start and end are already on every reading. With
    ``stretches``, the rows behind ``seg`` as ``in_stretches`` lays them out, only times
    need to go through segmentation, and each window's readings come out in one place.
    """
    series = list(series)
    if stretches is not None:
        wins = start_windows(sessions_from_segmented(seg, window, series), window, series)
        return _within(stretches, wins, window, series, extra, F.col("timestamp") >= F.col("window_lo"))
    j = int_div(F.col("timestamp") - F.col("session_start"), window)
    n = int_div(F.col("session_end") - F.col("session_start"), window)
    return (
        seg.withColumn("window_idx", j.cast("int"))
        .filter(j < n)
        .select(
            *series,
            "session_id",
            "window_idx",
            (F.col("session_start") + F.col("window_idx").cast("long") * F.lit(window)).alias("window_lo"),
            "timestamp",
            *extra,
        )
    )


def assign_sliding(seg: DataFrame, window: int = params.WINDOW_NS, step: int = params.WINDOW_NS // 2, series=SERIES,
                   extra=("acc_x", "acc_y", "acc_z")) -> DataFrame:
    """Readings in every start-anchored window that holds them, windows starting ``step`` apart.

    Window j spans [start + j*step, start + j*step + window) and counts only if it ends within
    the session. A reading is listed ``ceil(window / step)`` times at most; no join is needed.
    """
    series = list(series)
    since = F.col("timestamp") - F.col("session_start")
    last = F.least(floor_div(since, step), floor_div(F.col("session_end") - F.col("session_start") - F.lit(window), step))
    rows = (
        seg.withColumn("_first", F.greatest(floor_div(since - F.lit(window), step) + 1, F.lit(0).cast("long")))
        .withColumn("_last", last)
        .filter(F.col("_first") <= F.col("_last"))
        .withColumn("_idx", F.explode(F.sequence("_first", "_last")))
    )
    lo = F.col("session_start") + F.col("_idx") * F.lit(step)
    return rows.select(
        *series, "session_id", F.col("_idx").cast("int").alias("window_idx"), lo.alias("window_lo"), "timestamp", *extra
    )


def assign_end(seg: DataFrame, window: int = params.WINDOW_NS, series=SERIES,
               extra=("acc_x", "acc_y", "acc_z"), readings: DataFrame | None = None,
               stretches: DataFrame | None = None) -> DataFrame:
    """Readings of the whole series inside the end-anchored windows (open bounds).

    A range join: each window of length W meets at most two cells of a W-wide
    grid, so windows are listed under those two cells and joined to readings
    on ``(series, cell)`` before the open-range test. A reading may fall in
    several windows, also of other sessions. ``readings`` are the rows that
    ``seg`` was made from: only windows need sessions, so giving them spares the
    readings the way through segmentation. ``stretches`` are the same rows as
    ``in_stretches`` lays them out; each window's readings then come out in one place.
    """
    series = list(series)
    sessions = sessions_from_segmented(seg, window, series)
    wins = end_windows(sessions, window, series)
    if stretches is not None:
        return _within(stretches, wins, window, series, extra, F.col("timestamp") > F.col("window_lo"))
    cell0 = floor_div(F.col("window_lo"), window)
    wins = wins.select(
        *series, "session_id", "window_idx", "window_lo", "window_hi",
        F.explode(F.array(cell0, cell0 + F.lit(1))).alias("_cell"),
    )
    # Never null, which keeps null tests on the cell out of the scan.
    cell = F.coalesce(floor_div(F.col("timestamp"), window), F.lit(0))
    reads = (seg if readings is None else readings).select(*series, "timestamp", *extra, cell.alias("_cell"))
    j = reads.join(wins, [*series, "_cell"], "inner").filter(
        (F.col("timestamp") > F.col("window_lo")) & (F.col("timestamp") < F.col("window_hi"))
    )
    return j.select(*series, "session_id", "window_idx", "window_lo", "timestamp", *extra)


def assign_windows(seg: DataFrame, window: int = params.WINDOW_NS, series=SERIES,
                   extra=("acc_x", "acc_y", "acc_z"), readings: DataFrame | None = None) -> DataFrame:
    """Readings in the windows that contain them, both anchorings, with an ``anchor`` column."""
    series = list(series)
    end = assign_end(seg, window, series, extra, readings).withColumn("anchor", F.lit("end"))
    start = assign_start(seg, window, series, extra).withColumn("anchor", F.lit("start"))
    cols = ["anchor", *series, "session_id", "window_idx", "window_lo", "timestamp", *extra]
    return end.select(*cols).unionByName(start.select(*cols))
