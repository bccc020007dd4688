"""How far feature windows lie from the activities that a model was trained on."""

from __future__ import annotations

import math
import sys
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import ACTIVITY_CODES, is_known_activity, label_name
from ..sources.tables import FEATURE_COLUMNS

_BUCKETS = 256


def activity_profiles(windows: DataFrame) -> dict[str, dict[str, tuple[float, float]]]:
    """Mean and sample deviation of each feature for each of the six activities, where it varies at all."""
    stats = [f(c).alias(f"{name}_{c}") for c in FEATURE_COLUMNS for name, f in (("m", F.avg), ("s", F.stddev_samp), ("lo", F.min), ("hi", F.max))]
    rows = windows.filter(is_known_activity(F.col("activity"))).groupBy("activity").agg(*stats).collect()  # six at most
    return {
        r["activity"]: {c: (r[f"m_{c}"], r[f"s_{c}"]) for c in FEATURE_COLUMNS if r[f"lo_{c}"] != r[f"hi_{c}"]} for r in rows
    }


def with_nearest(windows: DataFrame, profiles: dict[str, dict[str, tuple[float, float]]]) -> DataFrame:
    """Add ``nearest_activity`` and its ``distance``, both null if no activity has a feature that varies.

    The distance is the root mean square of a window's deviations from the activity's
    means, each in sample deviations. Ties go to the smallest class code.
    """
    options = []
    for name in sorted(profiles, key=ACTIVITY_CODES.get):
        squares = [F.pow((F.col(c) - F.lit(m)) / F.lit(s), F.lit(2.0)) for c, (m, s) in profiles[name].items()]
        if squares:
            distance = F.sqrt(sum(squares[1:], squares[0]) / len(squares))
            options.append(F.struct(distance.alias("distance"), F.lit(ACTIVITY_CODES[name]).alias("code")))
    if not options:
        return windows.select("*", F.lit(None).cast("string").alias("nearest_activity"), F.lit(None).cast("double").alias("distance"))
    near = windows.withColumn("_near", F.array_min(F.array(*options)))
    return near.select(*windows.columns, label_name(F.col("_near.code")).alias("nearest_activity"), F.col("_near.distance").alias("distance"))


def exact_quantile(rows: DataFrame, column: str, share: str) -> float | None:
    """The smallest value that at least ``share`` (a decimal like ``0.99``) of all values don't exceed; null without values.

    Values must not be negative. Each pass counts the values in 256 ranges and goes on with the one that holds the
    wanted rank, so no task sorts or holds them all. Infinite and NaN values count as
    the greatest finite one. ``rows`` are read several times and should be materialised.
    """
    value = F.least(F.col(column), F.lit(sys.float_info.max))
    rows = rows.filter(F.col(column).isNotNull()).select(value.alias("v"))
    n, low, high = rows.agg(F.count("v"), F.min("v"), F.max("v")).first()
    rank = math.ceil(Fraction(share) * n)
    while n and low < high:
        # Both ends fall into different ranges, so every pass narrows the search.
        place = F.least(F.floor((F.col("v") - F.lit(low)) / F.lit(high - low) * _BUCKETS), F.lit(_BUCKETS - 1))
        counts = rows.filter(F.col("v").between(low, high)).groupBy(place.alias("place")).agg(
            F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        for r in sorted(counts.collect(), key=lambda r: r["place"]):
            if rank <= r["n"]:
                low, high = r["low"], r["high"]
                break
            rank -= r["n"]
    return low


def flag_unfamiliar(windows: DataFrame, training: DataFrame, share: str = "0.99") -> DataFrame:
    """Add ``nearest_activity``, ``distance`` and ``unfamiliar``, true beyond the distance that ``share`` of ``training`` keeps to.

    All three are null when no activity can be compared with. ``training`` is read several times.
    """
    profiles = activity_profiles(training)
    limit = exact_quantile(with_nearest(training, profiles).select("distance").checkpoint(), "distance", share)
    return with_nearest(windows, profiles).withColumn("unfamiliar", F.col("distance") > F.lit(limit).cast("double"))
