"""Access to a folder of named Parquet tables and the fixed readings schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

READING_COLUMNS = ("user_id", "activity", "timestamp", "acc_x", "acc_y", "acc_z")

READING_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("activity", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("acc_x", T.DoubleType()),
        T.StructField("acc_y", T.DoubleType()),
        T.StructField("acc_z", T.DoubleType()),
    ]
)

FEATURE_COLUMNS = (
    "mean_x",
    "mean_y",
    "mean_z",
    "var_x",
    "var_y",
    "var_z",
    "avg_abs_diff_x",
    "avg_abs_diff_y",
    "avg_abs_diff_z",
    "resultant",
    "avg_peak_interval",
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def to_reading_schema(df: DataFrame, keep=()) -> DataFrame:
    """Project a frame to the six reading columns with their fixed types.

    A missing column is an error; values are cast, never cleaned.
    """
    missing = [c for c in READING_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"readings source lacks columns {missing}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in READING_SCHEMA.fields]
    return df.select(*cols, *keep)


def scan_readings(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read a named readings source of any installed format, cast to the fixed schema.

    Every row is returned unchanged: duplicates, nulls, NaN and untrimmed labels stay.
    """
    df = spark.read.format(fmt).options(**options).load(path)
    return to_reading_schema(df)
