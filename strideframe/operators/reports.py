"""Data-quality reports over raw readings, each computed with pre-aggregation.

Identical rows are first collapsed by a hash aggregate with map-side
combining, so a row copied many times costs one row after the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import folded_label, is_known_activity
from ..functions.values import AXES, is_finite, timestamp_to_epoch_ns
from .cleaning import KEY, SERIES

DAY_NS = 86_400_000_000_000


def duplicate_key_report(readings: DataFrame) -> DataFrame:
    """Reading keys stored more than once, with version counts and conflict flags.

    ``n_versions`` counts distinct ``(axes, loaded_at)``; ``conflicting`` is true
    for two or more distinct axis triples; ``same_instant`` when the greatest
    ``loaded_at`` of the key is held by two or more distinct triples. Only
    aggregates are used, so a key with very many rows is combined map-side.
    """
    versions = readings.groupBy(*KEY, *AXES, "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    triple = F.struct(*[F.col(a) for a in AXES])
    per_time = versions.groupBy(*KEY, "loaded_at").agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_trips"), F.min(triple).alias("_low"), F.max(triple).alias("_high")
    )
    per_key = per_time.groupBy(*KEY).agg(
        F.sum("_n").alias("n_rows"),
        F.sum("_trips").alias("n_versions"),
        (F.min("_low") < F.max("_high")).alias("conflicting"),
        (F.max_by("_trips", "loaded_at") >= 2).alias("same_instant"),
    )
    return per_key.filter(F.col("n_rows") >= 2)


def reading_quality_report(readings: DataFrame) -> DataFrame:
    """Per series (null activity its own series): rows and counts of each kind of defect."""
    bad_axis = F.lit(False)
    for a in AXES:
        bad_axis = bad_axis | ~is_finite(F.col(a))
    late = (F.col("timestamp") != 0) & (
        timestamp_to_epoch_ns(F.col("loaded_at")) - F.col("timestamp") > F.lit(DAY_NS)
    )
    rows = readings.groupBy(*KEY, *AXES, "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.select(
        *KEY,
        "_n",
        F.when(bad_axis, F.col("_n")).otherwise(0).alias("_bad"),
        F.when(F.col("timestamp") == 0, F.col("_n")).otherwise(0).alias("_zero"),
        F.when(late, F.col("_n")).otherwise(0).alias("_late"),
    )
    keys = rows.groupBy(*KEY).agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum("_bad").alias("_bad"),
        F.sum("_zero").alias("_zero"),
        F.sum("_late").alias("_late"),
    )
    per = keys.groupBy(*SERIES).agg(
        F.sum("_n").alias("n_rows"),
        F.sum("_distinct_rows").alias("_distinct_rows"),
        F.count(F.lit(1)).alias("_distinct_ts"),
        F.sum("_bad").alias("n_bad_axis"),
        F.sum("_zero").alias("n_zero_ts"),
        F.sum("_late").alias("n_late"),
    )
    return per.select(
        *SERIES,
        F.col("n_rows").cast("long"),
        (F.col("n_rows") - F.col("_distinct_rows")).cast("long").alias("n_exact_dups"),
        (F.col("n_rows") - F.col("_distinct_ts")).cast("long").alias("n_dup_keys"),
        F.col("n_bad_axis").cast("long"),
        F.col("n_zero_ts").cast("long"),
        is_known_activity(F.col("activity")).alias("known_label"),
        F.col("n_late").cast("long"),
    )


def label_variant_report(readings: DataFrame) -> DataFrame:
    """Activity texts that are not exact labels, with the label they match after folding."""
    r = readings.filter(~is_known_activity(F.col("activity")))
    per = r.groupBy("activity").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users")
    )
    return per.select("activity", "n_rows", "n_users", folded_label(F.col("activity")).alias("matches"))
