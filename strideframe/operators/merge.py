"""Applying correction batches (upserts and deletes) to stored readings."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import AXES
from ..sources.tables import READING_COLUMNS
from .cleaning import KEY, latest_by

OPS = ("upsert", "delete")


def normalized_op(op=None):
    """The change operation trimmed of white space and lower-cased."""
    op = F.col("op") if op is None else op
    return F.lower(F.regexp_replace(op, r"^\s+|\s+$", ""))


def rejected_changes(updates: DataFrame) -> DataFrame:
    """Change rows whose operation is neither upsert nor delete, with a reason."""
    return updates.filter(~F.coalesce(normalized_op().isin(*OPS), F.lit(False))).withColumn(
        "reason", F.lit("unknown_op")
    )


def latest_changes(updates: DataFrame) -> DataFrame:
    """The winning change per reading key: latest ``loaded_at``, then batch, then axes.

    An aggregate (max over an ordered struct), so repeated changes of one key
    combine map-side.
    """
    valid = updates.withColumn("op", normalized_op()).filter(F.col("op").isin(*OPS))
    return latest_by(valid, KEY, ["loaded_at", "batch_id", *AXES, "op"])


def apply_changes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge changes into a table with one row per key (``upsert_readings`` output).

    A winning change applies when its ``loaded_at`` is not earlier than the
    stored row's: an upsert replaces or inserts the row with the change's axes
    and ``loaded_at``, a delete removes the key. Otherwise the stored row stays.
    Re-applying the same changes gives the same table.

    Only stored rows whose key has a change take part in the merge join; all
    other rows pass through an anti-join with the changed keys, which Spark
    can broadcast when the changes are small, so the stored table is not
    shuffled for a small correction batch. For a large one it is read and
    shuffled once: both joins compare keys null-safely, which keeps null tests
    for only one of them out of the scan. Keys with a null match none.
    """
    cols = list(READING_COLUMNS) + ["loaded_at"]
    latest = latest_changes(updates)
    stored = base.select(*cols)
    changed = latest.select(*[F.col(k).alias(f"_c_{k}") for k in KEY]).dropna()
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in KEY])
    untouched = stored.join(changed, same_key, "left_anti")
    b = stored.join(changed, same_key, "left_semi").withColumn("_has_base", F.lit(True))
    c = latest.select(
        *KEY, "op", *[F.col(a).alias(f"_c_{a}") for a in AXES], F.col("loaded_at").alias("_c_loaded_at")
    )
    j = b.join(c, list(KEY), "full_outer")
    applies = F.col("_c_loaded_at").isNotNull() & (
        F.col("_has_base").isNull() | (F.col("_c_loaded_at") >= F.col("loaded_at"))
    )
    j = j.withColumn("_applies", applies)
    keep = (F.col("_applies") & (F.col("op") == "upsert")) | (~F.col("_applies") & F.col("_has_base").isNotNull())
    out = j.filter(keep).select(
        *KEY,
        *[F.when(F.col("_applies"), F.col(f"_c_{a}")).otherwise(F.col(a)).alias(a) for a in AXES],
        F.when(F.col("_applies"), F.col("_c_loaded_at")).otherwise(F.col("loaded_at")).alias("loaded_at"),
    )
    return untouched.unionByName(out.select(*cols))


def touched_series(updates: DataFrame) -> DataFrame:
    """Distinct ``(user_id, activity)`` series that valid changes refer to."""
    valid = updates.filter(F.coalesce(normalized_op().isin(*OPS), F.lit(False)))
    return valid.select("user_id", "activity").distinct()
