"""One current version per reading key, and the split into clean and rejected rows.

A reading key is ``(user_id, activity, timestamp)`` with the activity compared
exactly. The current version of a key is the row with the greatest
``loaded_at``; among rows landed at the same instant the one whose
``(acc_x, acc_y, acc_z)`` sorts last, null lowest and NaN above every number.

The choice is a ``max`` over a struct whose field order is the precedence
(Spark orders struct fields with null lowest and NaN above every number). It
is an aggregate, so every map task first keeps one version per key and a
reload repeated many times, with or without new ``loaded_at`` values, shrinks
before the shuffle instead of piling into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import params
from ..functions.labels import ACTIVITIES, is_known_activity
from ..functions.values import AXES, floor_div, is_finite
from ..sources.tables import READING_COLUMNS
from ..workspace import stored_bytes

KEY = ("user_id", "activity", "timestamp")
SERIES = ("user_id", "activity")
CHUNK = "_chunk"

# Reasons a deduplicated reading is set aside, in the order they are checked.
REJECT_REASONS = ("null_activity", "unknown_activity", "null_axis", "nan_axis", "infinite_axis")


def latest_by(df: DataFrame, key_cols, order_cols, payload_cols=()) -> DataFrame:
    """One row per key: the greatest ``order_cols`` tuple, with ``payload_cols`` of that row."""
    fields = list(order_cols) + [c for c in payload_cols if c not in order_cols]
    best = df.groupBy(*key_cols).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_v"))
    return best.select(*key_cols, *[F.col(f"_v.{c}").alias(c) for c in fields])


def upsert_readings(readings: DataFrame) -> DataFrame:
    """One row per reading key, the most recently landed version, values unchanged.

    Nulls, NaN and infinities are copied as they are; ``loaded_at`` of the kept
    row is kept. Applying it twice gives the same result.
    """
    cols = list(READING_COLUMNS) + ["loaded_at"]
    return latest_by(readings, KEY, ["loaded_at", *AXES]).select(*cols)


def reject_reason(activity: Column | None = None) -> Column:
    """Why a deduplicated reading is not clean, or null when it is clean."""
    activity = F.col("activity") if activity is None else activity
    axes = [F.col(a) for a in AXES]
    any_null = F.lit(False)
    any_nan = F.lit(False)
    any_inf = F.lit(False)
    for a in axes:
        any_null = any_null | a.isNull()
        any_nan = any_nan | F.coalesce(F.isnan(a), F.lit(False))
        any_inf = any_inf | F.coalesce(F.abs(a) == F.lit(float("inf")), F.lit(False))
    return (
        F.when(activity.isNull(), F.lit("null_activity"))
        .when(~is_known_activity(activity), F.lit("unknown_activity"))
        .when(any_null, F.lit("null_axis"))
        .when(any_nan, F.lit("nan_axis"))
        .when(any_inf, F.lit("infinite_axis"))
    )


def is_clean(activity: Column | None = None) -> Column:
    """True for a known label with three finite axes."""
    activity = F.col("activity") if activity is None else activity
    cond = activity.isin(*ACTIVITIES)
    for a in AXES:
        cond = cond & is_finite(F.col(a))
    return F.coalesce(cond, F.lit(False))


def current_readings(readings: DataFrame) -> DataFrame:
    """Current version of every reading that has a subject and a time, with ``loaded_at``.

    The tests for nulls in the key are stated here, so that every plan over
    the readings filters the scan alike and Spark can reuse its shuffle.
    """
    return upsert_readings(readings.filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull()))


def in_chunks(clean: DataFrame, chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Readings with a ``_chunk`` column, laid out by ``(user_id, activity, _chunk)`` for the session operators.

    A chunk holds a bounded stretch of one series (keys are unique by now), so a
    very large series is spread over many tasks. Times compress so well that tasks
    sized by shuffled bytes would hold millions of readings, which take far more
    memory once sorted. So large inputs get a number of tasks that grows with them.
    """
    # Times are never null here; saying so keeps null tests on the chunk out of the scan.
    chunk = F.coalesce(floor_div(F.col("timestamp"), chunk_ns), F.lit(0))
    size = stored_bytes(clean)
    layout = [*SERIES, CHUNK]
    if size > params.LARGE_INPUT_BYTES:
        # Fewer than Spark's usual number would make it shuffle the readings again for the next join.
        usual = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        layout.insert(0, max(usual, size // params.TASK_INPUT_BYTES))
    return clean.withColumn(CHUNK, chunk).repartition(*layout)


def validate_readings(readings: DataFrame) -> DataFrame:
    """Clean readings: the current version of each key, kept when valid.

    A kept row is rejected when its activity is not exactly one of the six
    labels (null included) or an axis is null, NaN or infinite. Timestamp 0 is
    accepted. Output keys are unique and ``loaded_at`` is dropped.

    The activity is part of the key, so every version of a key has the same
    label and the label test can run before the version choice, where Spark
    pushes it into the scan. The axis test needs the chosen version.
    """
    known = readings.filter(F.col("activity").isNotNull() & F.col("activity").isin(*ACTIVITIES))
    return current_readings(known).filter(is_clean()).select(*READING_COLUMNS)


def clean_readings_chunked(readings: DataFrame, chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Clean readings with the internal ``_chunk`` column, partitioned by series and chunk."""
    return in_chunks(validate_readings(readings), chunk_ns)


def write_judged(readings: DataFrame, path: str) -> DataFrame:
    """Write the current versions with their reject ``reason``, clean and rejected rows in separate folders; read them back.

    Jobs that need both kinds of rows read the result instead of choosing the versions twice.
    """
    judged = current_readings(readings).withColumn("reason", reject_reason())
    judged = judged.withColumn("rejected", F.col("reason").isNotNull())
    judged.write.partitionBy("rejected").parquet(path)
    return readings.sparkSession.read.schema(judged.schema).parquet(path)


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Current versions that fail validation, with the reason in ``reason``."""
    return current_readings(readings).withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())


def rejection_counts(readings: DataFrame) -> DataFrame:
    """Number of rejected current versions per reason."""
    return rejected_readings(readings).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def quarantine_rejected(readings: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the rejected rows with their reason to ``path``; return the per-reason counts."""
    rejected_readings(readings).write.mode(mode).parquet(path)
    spark = readings.sparkSession
    return spark.read.parquet(path).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
