"""Filling of samples that a phone dropped inside a recording, by linear interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import params
from ..functions.values import AXES, floor_div, int_div
from .cleaning import CHUNK, SERIES

#: Time between two samples of an undisturbed recording (20 Hz).
PERIOD_NS = 50_000_000


def with_previous(clean: DataFrame, gap: int = params.GAP_NS, chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Add ``before``, the time and axes of the previous reading of the series if at most ``gap`` earlier.

    Readings are laid out by time chunks, as for sessions. One that stands at most
    ``gap`` before a chunk's end goes to the next chunk as well, where it is only
    looked at.
    """
    ts = F.col("timestamp")
    own = F.coalesce(floor_div(ts, chunk_ns), F.lit(0))
    seen_from = F.array_distinct(F.array(own, F.coalesce(floor_div(ts + F.lit(gap), chunk_ns), F.lit(0))))
    rows = clean.select("*", own.alias("_own"), F.explode(seen_from).alias(CHUNK)).repartition(*SERIES, CHUNK)
    order = Window.partitionBy(*SERIES, CHUNK).orderBy("timestamp")
    rows = rows.withColumn("before", F.lag(F.struct("timestamp", *AXES)).over(order)).filter(F.col("_own") == F.col(CHUNK))
    near = ts - F.col("before.timestamp") <= F.lit(gap)
    return rows.withColumn("before", F.when(near, F.col("before"))).drop("_own")


def filled(rows: DataFrame, period: int = PERIOD_NS) -> DataFrame:
    """Add the samples missing between each row and its ``before``, with ``filled`` true; other columns are copied.

    Between readings d apart, d / ``period`` rounded, less one, are missing. They are spread
    evenly, each axis on the straight line between the two readings.
    """
    d = F.col("timestamp") - F.col("before.timestamp")
    missing = F.coalesce(int_div(d * 2 + F.lit(period), 2 * period) - 1, F.lit(0))
    own = F.struct("timestamp", *AXES, F.lit(False).alias("filled"))

    def sample(i):
        step = int_div(i * d, missing + 1)
        share = step.cast("double") / d.cast("double")
        line = [(F.col(f"before.{a}") + (F.col(a) - F.col(f"before.{a}")) * share).alias(a) for a in AXES]
        return F.struct((F.col("before.timestamp") + step).alias("timestamp"), *line, F.lit(True).alias("filled"))

    added = F.when(missing > 0, F.transform(F.sequence(F.lit(1), missing), sample)).otherwise(F.array().cast("array<struct<timestamp:bigint,acc_x:double,acc_y:double,acc_z:double,filled:boolean>>"))
    others = [c for c in rows.columns if c not in ("timestamp", "before", *AXES)]
    return rows.select(*others, F.explode(F.concat(F.array(own), added)).alias("s")).select(*others, "s.*")
