"""Approximate distributions and distinct counts with mergeable sketches.

``percentile_approx`` (a Greenwald-Khanna summary) and
``approx_count_distinct`` (HyperLogLog++) are partial aggregates: every task
summarises its rows and only the small summaries are shuffled, so a hot
group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import utc_date

# Relative rank error of the quantile sketches is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def interval_quantiles(deltas: DataFrame, series=("user_id", "activity"),
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per series: exact delta count and approximate p50, p95 and p99 of the deltas."""
    q = F.percentile_approx("delta", [0.5, 0.95, 0.99], accuracy)
    g = deltas.groupBy(*series).agg(F.count(F.lit(1)).alias("n_deltas"), q.alias("_q"))
    return g.select(*series, "n_deltas", *[F.col("_q")[i].cast("long").alias(n)
                                          for i, n in enumerate(("p50", "p95", "p99"))])


def axis_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per activity and axis: exact count and approximate 1st, 50th and 99th percentiles."""
    long = clean.selectExpr("activity", "stack(3, 'x', acc_x, 'y', acc_y, 'z', acc_z) as (axis, value)")
    q = F.percentile_approx("value", [0.01, 0.5, 0.99], accuracy)
    g = long.groupBy("activity", "axis").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("activity", "axis", "n", *[F.col("_q")[i].alias(n)
                                               for i, n in enumerate(("q01", "q50", "q99"))])


def daily_distinct(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC landing day and activity text: rows and estimated distinct readings."""
    reading = F.struct("user_id", "timestamp", "acc_x", "acc_y", "acc_z")
    g = readings.groupBy(utc_date(F.col("loaded_at")).alias("day"), "activity").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(reading, rsd).alias("_nd")
    )
    return g.select("day", "activity", "n_rows", F.least(F.col("_nd"), F.col("n_rows")).alias("n_distinct"))
