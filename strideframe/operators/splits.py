"""Repeatable splits, folds and samples that do not depend on partitioning or row order.

Rows are put in a pseudo-random order by a seeded 64-bit hash of their key.
The global rank in that order is computed without a single-partition
window: rows are ranked inside hash buckets, and a table with one row per
bucket (a fixed, small number) supplies each bucket's offset. Exact ranks
give exact split sizes and balanced folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import params

DEFAULT_BUCKETS = 1024


def seeded_rank(df: DataFrame, key_cols, seed: int = params.SPLIT_SEED,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_rank`` (0-based position in a seeded pseudo-random order) and ``_total``."""
    key_cols = list(key_cols)
    h = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed))
    d = df.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(buckets)))
    w = Window.partitionBy("_b").orderBy("_h", *key_cols)
    d = d.withColumn("_r", F.row_number().over(w) - 1)
    sizes = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    # ``sizes`` has at most ``buckets`` rows, so one small window and a broadcast are bounded.
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_off", F.coalesce(F.sum("_bn").over(before), F.lit(0))).withColumn(
        "_total", F.sum("_bn").over(Window.partitionBy())
    )
    d = d.join(F.broadcast(sizes.select("_b", "_off", "_total")), "_b")
    return d.withColumn("_rank", F.col("_off") + F.col("_r")).drop("_h", "_b", "_r", "_off")


def _n_first(total, fraction: float):
    return F.round(total.cast("double") * F.lit(fraction)).cast("long")


def train_test_split(df: DataFrame, key_cols, fraction: float = params.TRAIN_FRACTION,
                     seed: int = params.SPLIT_SEED) -> DataFrame:
    """Add ``split``: 'train' for round(fraction * n) rows in seeded order, else 'test'."""
    r = seeded_rank(df, key_cols, seed)
    split = F.when(F.col("_rank") < _n_first(F.col("_total"), fraction), F.lit("train")).otherwise(F.lit("test"))
    return r.withColumn("split", split).drop("_rank", "_total")


def group_split(df: DataFrame, group_col: str = "user_id", fraction: float = params.TRAIN_FRACTION,
                seed: int = params.SPLIT_SEED) -> DataFrame:
    """Add ``split`` so that all rows of a group share a side; about ``fraction`` of groups train.

    With two or more groups both sides get at least one group.
    """
    groups = df.select(group_col).distinct()
    r = seeded_rank(groups, [group_col], seed)
    n_train = F.least(F.greatest(_n_first(F.col("_total"), fraction), F.lit(1)), F.col("_total") - 1)
    n_train = F.when(F.col("_total") < 2, F.col("_total")).otherwise(n_train)
    sides = r.select(group_col, F.when(F.col("_rank") < n_train, F.lit("train")).otherwise(F.lit("test"))
                     .alias("split"))
    return df.join(sides, group_col, "inner")


def assign_folds(df: DataFrame, key_cols, k: int = 3, seed: int = params.SPLIT_SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1; fold sizes differ by at most one row."""
    r = seeded_rank(df, key_cols, seed)
    return r.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank", "_total")


def sample_per_group(df: DataFrame, group_col: str, key_cols, m: int, seed: int = params.SPLIT_SEED,
                     salts: int = 64) -> DataFrame:
    """At most ``m`` rows per group, uniformly without replacement, repeatable for the seed.

    Rows are ordered by a seeded hash. Each group is first cut to its ``m``
    best rows inside ``salts`` hash buckets, so a very large group is spread
    over many tasks; the final pick ranks at most ``salts * m`` rows per group.
    """
    key_cols = list(key_cols)
    h = F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed))
    d = df.withColumn("_h", h).withColumn("_salt", F.pmod(F.col("_h"), F.lit(salts)))
    w1 = Window.partitionBy(group_col, "_salt").orderBy("_h", *key_cols)
    d = d.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= m)
    w2 = Window.partitionBy(group_col).orderBy("_h", *key_cols)
    d = d.withColumn("_r2", F.row_number().over(w2)).filter(F.col("_r2") <= m)
    return d.drop("_h", "_salt", "_r1", "_r2")
