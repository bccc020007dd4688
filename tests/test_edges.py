"""Edge cases: series-size boundary, unknown labels, and a job with no training examples."""

import datetime as dt

from pyspark.sql import functions as F

from strideframe.functions.labels import encode_label
from strideframe.operators import series
from strideframe.plans.training import recognize_activity_job


def test_minimum_samples_is_exclusive(spark):
    rows = [(1, "Walking", t, 0.0, 0.0, 0.0) for t in range(100)] + \
           [(2, "Walking", t, 0.0, 0.0, 0.0) for t in range(101)]
    df = spark.createDataFrame(rows, "user_id long, activity string, timestamp long, acc_x double, "
                                     "acc_y double, acc_z double")
    kept = series.filter_min_samples(df, 100)
    assert {r.user_id for r in kept.select("user_id").distinct().collect()} == {2}
    assert kept.count() == 101


def test_unknown_labels_encode_to_zero(spark):
    df = spark.createDataFrame([("Cycling",), ("jogging",), (None,), ("Walking ",), ("Downstairs",)], "activity string")
    codes = {r.activity: r.label for r in df.select("activity", encode_label(F.col("activity")).alias("label")).collect()}
    assert codes == {"Cycling": 0.0, "jogging": 0.0, None: 0.0, "Walking ": 0.0, "Downstairs": 5.0}


def test_no_examples_fit_no_model(spark, tmp_path):
    # Made-up readings: two short recordings, each shorter than one window.
    t0 = 1_772_409_600_000_000_000
    rows = [(1, "Walking", t0 + i * 50_000_000, 0.0, 9.8, 0.0, dt.datetime(2026, 3, 2)) for i in range(90)]
    rows += [(1, "Walking", t0 + 10**12 + i * 50_000_000, 0.0, 9.8, 0.0, dt.datetime(2026, 3, 2)) for i in range(20)]
    df = spark.createDataFrame(rows, "user_id long, activity string, timestamp long, acc_x double, "
                                     "acc_y double, acc_z double, loaded_at timestamp")
    tables = tmp_path / "tables"
    df.write.parquet(str(tables / "readings.parquet"))
    out = recognize_activity_job(spark, str(tables), out_dir=str(tmp_path / "run"))
    assert out.count() == 0
    assert not (tmp_path / "run" / "tree").exists()


def test_axes_as_array_or_vector(spark):
    df = spark.createDataFrame([(1, "Walking", 5, 1.0, -2.0, 9.5)], "user_id long, activity string, "
                               "timestamp long, acc_x double, acc_y double, acc_z double")
    assert series.project_axes(df).first().axes == [1.0, -2.0, 9.5]
    assert series.project_axes(df, as_vector=True).first().axes.toArray().tolist() == [1.0, -2.0, 9.5]
