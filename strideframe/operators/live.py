"""Unlabelled live readings: first delivery per reading, sessions and windows per subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import params
from ..functions.labels import is_known_activity
from ..functions.values import AXES, floor_div, is_finite, timestamp_to_epoch_ns
from .cleaning import CHUNK, latest_by

LIVE_SERIES = ("user_id",)
LIVE_COLUMNS = ("user_id", "timestamp", "acc_x", "acc_y", "acc_z", "arrived_at")


def first_deliveries(live: DataFrame) -> DataFrame:
    """One row per ``(user_id, timestamp)``: the earliest delivery (ties: axes sorting last).

    An aggregate over ``(-arrival, axes)``, so retries combine map-side.
    """
    d = live.select(*LIVE_COLUMNS).withColumn("_neg_arrival", -F.unix_micros(F.col("arrived_at")))
    best = latest_by(d, ["user_id", "timestamp"], ["_neg_arrival", *AXES, "arrived_at"])
    return best.select(*LIVE_COLUMNS)


def first_deliveries_chunked(live: DataFrame, chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """First deliveries laid out by subject and time chunk for the session operators."""
    d = first_deliveries(live).withColumn(CHUNK, floor_div(F.col("timestamp"), chunk_ns))
    return d.repartition("user_id", CHUNK)


def clean_live_chunked(live: DataFrame, chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """First deliveries with three finite axes, keeping ``_chunk``."""
    cond = F.lit(True)
    for a in AXES:
        cond = cond & is_finite(F.col(a))
    return first_deliveries_chunked(live, chunk_ns).filter(cond)


def too_late(late_ns: int = params.LIVE_LATE_NS):
    """True when a row arrived more than ``late_ns`` after its sample time."""
    return timestamp_to_epoch_ns(F.col("arrived_at")) - F.col("timestamp") > F.lit(late_ns)


def episodes(scored_windows: DataFrame, window: int = params.WINDOW_NS) -> DataFrame:
    """Runs of consecutive windows of one session with the same prediction.

    Classic gaps-and-islands: within a session and prediction, window index
    minus its rank is constant along a run.
    """
    w = Window.partitionBy("user_id", "session_id", "prediction").orderBy("window_idx")
    d = scored_windows.withColumn("_grp", F.col("window_idx") - F.row_number().over(w))
    g = d.groupBy("user_id", "session_id", "prediction", "_grp").agg(
        F.min("window_idx").alias("first_window"),
        F.max("window_idx").alias("last_window"),
        F.min("window_lo").alias("start_ts"),
        F.max("window_lo").alias("_last_lo"),
        F.count(F.lit(1)).alias("n_windows"),
    )
    return g.select(
        "user_id", "session_id", "first_window", "last_window", "start_ts",
        (F.col("_last_lo") + F.lit(window)).alias("end_ts"), "n_windows", "prediction",
    )


def observed_activities(windows: DataFrame, notes: DataFrame, window: int = params.WINDOW_NS) -> DataFrame:
    """Windows with the ``activity`` that observers' notes name, where all notes covering one agree.

    A note ``(user_id, activity, start_ts, end_ts)`` covers a window of its subject that lies
    wholly inside it. Notes with other than the six labels or without an end don't count.

    The range join runs on a time grid as coarse as each note is long: a note meets at
    most two cells of its grid, and windows are listed once for each grid in use.
    """
    last = F.col("end_ts") - F.lit(window)
    notes = notes.filter(is_known_activity(F.col("activity")) & F.col("end_ts").isNotNull() & (F.col("start_ts") <= last))
    # A shift by n bits cuts time into cells of 2**n ns, more than the room that the note leaves for a window's start.
    room = last - F.col("start_ts")
    notes = notes.select("user_id", "activity", "start_ts", "end_ts", F.greatest(F.lit(36), F.length(F.bin(room))).alias("_grid"))
    cell = lambda ts: F.call_function("shiftright", ts, F.col("_grid"))
    ends = F.array_distinct(F.array(cell(F.col("start_ts")), cell(F.col("end_ts") - F.lit(window))))
    notes = notes.withColumn("_cell", F.explode(ends))
    grids = [r["_grid"] for r in notes.select("_grid").distinct().collect()]  # 28 at most
    listed = windows.withColumn("_grid", F.explode(F.lit(grids).cast("array<int>"))).withColumn("_cell", cell(F.col("window_lo")))
    covered = listed.join(notes, ["user_id", "_grid", "_cell"]).filter(
        (F.col("start_ts") <= F.col("window_lo")) & (F.col("window_lo") + F.lit(window) <= F.col("end_ts"))
    )
    named = covered.groupBy(*windows.columns).agg(F.min("activity").alias("activity"), F.max("activity").alias("_other"))
    return named.filter(F.col("activity") == F.col("_other")).drop("_other")
