"""CSV sources and sinks: bulk-loading readings, fixture text files and the feature archive.

Schemas are fixed and never inferred. White space inside fields is kept on
both write and read, so labels with spaces or tabs round-trip unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.labels import label_folder
from ..workspace import path_exists
from .tables import FEATURE_COLUMNS, READING_SCHEMA

_KEEP_SPACE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Fixed schemas of the three headerless fixture layouts.
DELIMITED_SCHEMAS = {
    "xyz": T.StructType([T.StructField(a, T.DoubleType()) for a in ("acc_x", "acc_y", "acc_z")]),
    "ty": T.StructType([T.StructField("timestamp", T.LongType()), T.StructField("acc_y", T.DoubleType())]),
    "t": T.StructType([T.StructField("timestamp", T.LongType())]),
}

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("activity", T.StringType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("window_idx", T.IntegerType()),
        T.StructField("window_lo", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS],
        T.StructField("label", T.DoubleType()),
    ]
)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed six-column readings CSV folder with the fixed schema; a bad line fails the read."""
    # With a null value that no field holds, a quoted empty label stays empty; an unquoted one is null.
    options = {"header": "true", "mode": "FAILFAST", "nullValue": "\0", **_KEEP_SPACE}
    df = spark.read.schema(READING_SCHEMA).options(**options).csv(path)
    return df.select(*READING_SCHEMA.fieldNames())


def load_csv_readings(spark: SparkSession, csv_path: str, out_path: str,
                      mode: str = "errorifexists") -> DataFrame:
    """Bulk-load a headed readings CSV into a Parquet table partitioned by known label.

    The label's text stays a column of its own, so that any text comes back unchanged.

    Returns the written table read back, in the six-column order.
    """
    rows = read_readings_csv(spark, csv_path).withColumn("activity_part", label_folder(F.col("activity")))
    rows.write.mode(mode).partitionBy("activity_part").parquet(out_path)
    schema = T.StructType([*READING_SCHEMA.fields, T.StructField("activity_part", T.StringType())])
    return spark.read.schema(schema).parquet(out_path).select(*READING_SCHEMA.fieldNames())


def write_readings_csv(df: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write readings as a headed CSV folder, one folder per value of ``split_by`` if given."""
    w = df.write.mode("errorifexists").options(header="true", **_KEEP_SPACE)
    if split_by:
        df.repartition(split_by).write.mode("errorifexists").options(header="true", **_KEEP_SPACE) \
            .partitionBy(split_by).csv(path)
    else:
        w.csv(path)


def read_delimited(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Read headerless numeric text in one fixture layout (``xyz``, ``ty`` or ``t``).

    Output columns are ``layout, timestamp, acc_x, acc_y, acc_z`` with nulls for
    the columns a layout lacks; a malformed line fails the read.
    """
    schema = DELIMITED_SCHEMAS[layout]
    df = spark.read.schema(schema).options(header="false", mode="FAILFAST").csv(path)
    cols = []
    for name, typ in (("timestamp", "long"), ("acc_x", "double"), ("acc_y", "double"), ("acc_z", "double")):
        cols.append(F.col(name) if name in schema.fieldNames() else F.lit(None).cast(typ).alias(name))
    return df.select(F.lit(layout).alias("layout"), *cols)


def write_feature_csv(features: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a feature table as a headed CSV folder partitioned by activity.

    Doubles are written by Spark's CSV writer in round-trip form, so reading
    them back with ``read_feature_csv`` gives the same values.
    """
    spark = features.sparkSession
    if path_exists(spark, path) and not overwrite:
        raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
    cols = [f.name for f in FEATURE_SCHEMA.fields]
    (
        features.select(*cols)
        .write.mode("overwrite" if overwrite else "errorifexists")
        .options(header="true", **_KEEP_SPACE)
        .partitionBy("activity")
        .csv(path)
    )


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature CSV folder written by ``write_feature_csv`` with its fixed schema."""
    data_schema = T.StructType([f for f in FEATURE_SCHEMA.fields if f.name != "activity"]
                               + [T.StructField("activity", T.StringType())])
    df = spark.read.schema(data_schema).options(header="true", mode="FAILFAST", **_KEEP_SPACE).csv(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in FEATURE_SCHEMA.fields])
