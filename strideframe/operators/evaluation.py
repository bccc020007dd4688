"""Scores of classifiers: error, confusion counts, per-class metrics and a bootstrap interval."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import params



def _wrong():
    """1 for a row whose prediction differs from its label, else 0."""
    return (F.col("prediction") != F.col("label")).cast("long")


def test_error(scored: DataFrame) -> DataFrame:
    """One row: scored rows, wrong predictions and their share (null when there are no rows)."""
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum(_wrong()), F.lit(0)).cast("long").alias("n_wrong")
    ).select(
        "n_rows", "n_wrong",
        F.when(F.col("n_rows") > 0, F.col("n_wrong") / F.col("n_rows")).alias("test_error"),
    )


def error_rate(scored: DataFrame) -> DataFrame:
    """One row with ``error``, the share of wrong predictions, null for no rows."""
    return scored.agg(F.avg(_wrong().cast("double")).alias("error"))


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Counts of scored rows per (label, prediction) pair that occurs."""
    return scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def per_class_metrics(scored: DataFrame) -> DataFrame:
    """Support, predicted count, precision, recall and F1 per class seen as label or prediction."""
    by_label = scored.groupBy(F.col("label").alias("cls")).agg(
        F.count(F.lit(1)).alias("support"),
        F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("correct"),
    )
    by_pred = scored.groupBy(F.col("prediction").alias("cls")).agg(F.count(F.lit(1)).alias("predicted"))
    j = by_label.join(by_pred, "cls", "full_outer")
    support = F.coalesce(F.col("support"), F.lit(0)).cast("long")
    predicted = F.coalesce(F.col("predicted"), F.lit(0)).cast("long")
    correct = F.coalesce(F.col("correct"), F.lit(0)).cast("double")
    precision = F.when(predicted > 0, correct / predicted)
    recall = F.when(support > 0, correct / support)
    out = j.select(F.col("cls").alias("label"), support.alias("support"), predicted.alias("predicted"),
                   precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return out.withColumn("f1", f1)


def error_by_group(scored: DataFrame, group_col: str = "user_id") -> DataFrame:
    """Test rows, wrong predictions and error per group."""
    return scored.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_test"), F.sum(_wrong()).cast("long").alias("n_wrong")
    ).withColumn("error", F.col("n_wrong") / F.col("n_test"))


def _binomial_draws(n: int, share: float, seed: int):
    """A pandas UDF drawing, per resample id, the wrong count of n draws with replacement."""

    @F.pandas_udf("long")
    def draw(b: pd.Series) -> pd.Series:
        return pd.Series([int(np.random.default_rng([seed, int(i)]).binomial(n, share)) for i in b])

    return draw


def bootstrap_error_interval(scored: DataFrame, resamples: int = 200, seed: int = params.SPLIT_SEED,
                             level: float = 0.95) -> DataFrame:
    """Percentile interval of the test error over ``resamples`` draws of n rows with replacement.

    A resample's error depends only on how many of its n draws hit a wrong
    row, and that count follows Binomial(n, n_wrong / n) exactly. So the rows
    are counted once by a distributed aggregate, and each resample's count is
    drawn from its own seeded generator inside a pandas UDF over
    ``spark.range(resamples)``; the percentiles are an exact Spark aggregate.
    """
    spark: SparkSession = scored.sparkSession
    n, wrong = scored.agg(F.count(F.lit(1)), F.coalesce(F.sum(_wrong()), F.lit(0))).first()
    schema = "error double, lo double, hi double, B int"
    if n == 0:
        return spark.createDataFrame([(None, None, None, resamples)], schema)
    share = wrong / n
    draws = spark.range(0, resamples).select(
        (_binomial_draws(n, share, seed)(F.col("id")).cast("double") / F.lit(float(n))).alias("err")
    )
    tail = (1.0 - level) / 2.0
    return draws.agg(
        F.percentile("err", tail).alias("lo"), F.percentile("err", 1.0 - tail).alias("hi")
    ).select(F.lit(share).cast("double").alias("error"), "lo", "hi", F.lit(resamples).cast("int").alias("B"))
