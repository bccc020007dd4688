"""Activity labels and their fixed class codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed class code of each activity label.
ACTIVITY_CODES = {
    "Walking": 0.0,
    "Jogging": 1.0,
    "Standing": 2.0,
    "Sitting": 3.0,
    "Upstairs": 4.0,
    "Downstairs": 5.0,
}

# The six known activity labels.
ACTIVITIES = ("Walking", "Jogging", "Upstairs", "Downstairs", "Sitting", "Standing")


def encode_label(activity: Column) -> Column:
    """Fixed class code of an activity; any other text, including null, maps to 0.0.

    The match is exact and case-sensitive, so ``'walking'`` and ``'Walking '``
    are unknown labels. A fitted ``StringIndexer`` would assign other codes.
    """
    expr = F.lit(0.0)
    for name, code in reversed(list(ACTIVITY_CODES.items())):
        expr = F.when(activity == F.lit(name), F.lit(code)).otherwise(expr)
    return expr.cast("double")


def label_name(code: Column) -> Column:
    """Activity name of a class code; null for null or unknown codes."""
    expr = F.lit(None).cast("string")
    for name, value in ACTIVITY_CODES.items():
        expr = F.when(code == F.lit(value), F.lit(name)).otherwise(expr)
    return expr


def is_known_activity(activity: Column) -> Column:
    """True when the text is exactly one of the six labels; false for null."""
    return F.coalesce(activity.isin(*ACTIVITIES), F.lit(False))


def label_folder(activity: Column) -> Column:
    """A short name to partition files by: one of the six labels, or ``other`` for any other text or null."""
    return F.when(is_known_activity(activity), activity).otherwise(F.lit("other"))


def folded_label(activity: Column) -> Column:
    """The label a text matches after trimming spaces and tabs and ignoring case, else null."""
    trimmed = F.lower(F.regexp_replace(activity, r"^[ \t]+|[ \t]+$", ""))
    expr = F.lit(None).cast("string")
    for name in ACTIVITIES:
        expr = F.when(trimmed == F.lit(name.lower()), F.lit(name)).otherwise(expr)
    return expr
