"""Jobs over a small readings table made up for the test, with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strideframe.functions.values import truncated
from strideframe.plans import features, readings, training, windows
from strideframe.sources.tables import FEATURE_COLUMNS

MS = 1_000_000
SEC = 1000 * MS
EARLY, LATE = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
SCHEMA = "user_id long, activity string, timestamp long, acc_x double, acc_y double, acc_z double, loaded_at timestamp"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Subject 1 walks for 10.1 s at 10 Hz; the rest are single readings, some of them dirty."""
    rows = [(1, "Walking", k * 100 * MS, float(k % 7), 1.5, -float(k), EARLY) for k in range(102)]
    rows += [rows[3], (1, "Walking", 300 * MS, 50.0, 1.5, -3.0, LATE), (1, "walking", 0, 1.0, 1.0, 1.0, EARLY)]
    rows += [(2, "Sitting", 500, 1.0, 1e30, 2.0, EARLY), (2, "Sitting", 400, 1.0, -2.9, 2.0, EARLY), (3, None, 1, 1.0, 1.0, 1.0, EARLY)]
    rows += [(4, "Jogging", 1, None, 1.0, 1.0, EARLY)]
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{root}/readings.parquet")
    return root


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_scan_keeps_every_row(spark, tables):
    df = readings.scan_readings(spark, tables)
    assert (df.count(), df.columns) == (109, SCHEMA.replace(",", "").split()[:12:2])
    assert df.filter("activity is null or acc_x is null").count() == 2


def test_series_lookups(spark, tables):
    found = readings.series_lookup(spark, tables, 1, "Walking")
    assert rows_of(found, "pos", "timestamp") == [(k + 1, k * 100 * MS) for k in range(102)]
    assert rows_of(readings.series_lookup(spark, tables, 2, "Sitting"), "pos", "timestamp") == [(1, 400), (2, 500)]
    head = readings.series_head(spark, tables, 1, "Walking", 4)
    assert rows_of(head, "pos", "timestamp", "acc_x") == [(1, 0, 0.0), (2, 100 * MS, 1.0), (3, 200 * MS, 2.0), (4, 300 * MS, 50.0)]
    assert readings.series_head(spark, tables, 9, "Walking", 4).collect() == []


def test_time_slice_leaves_out_both_ends(spark, tables):
    found = readings.time_slice(spark, tables, 1, "Walking", lo=200 * MS, hi=500 * MS)
    assert rows_of(found, "timestamp") == [(300 * MS,), (400 * MS,)]
    assert readings.time_slice(spark, tables, 1, "Walking").count() == 49  # 0 < t < 5 s


def test_cohort_order_and_bounds(spark, tables):
    assert rows_of(readings.select_cohort(spark, tables, 2, 4), "user_id", "timestamp") == [(2, 400), (2, 500)]
    assert readings.select_cohort(spark, tables).count() == 104
    order = readings.order_series(spark, tables)
    assert rows_of(order.filter("user_id = 2"), "timestamp", "pos") == [(400, 1), (500, 2)]
    assert rows_of(readings.order_series(spark, tables, ascending=False).filter("user_id = 2"), "timestamp", "pos") == [(400, 2), (500, 1)]
    bounds = rows_of(readings.series_bounds(spark, tables), "user_id", "activity", "first_ts", "last_ts", "n_readings")
    assert bounds == [(1, "Walking", 0, 10_100 * MS, 102), (2, "Sitting", 400, 500, 2)]


def test_window_counts_and_maxima(spark, tables):
    """From the start: [0, 5) and [5, 10) s. From the end, without the bounds: (5.1, 10.1) and (10.1, 15.1) s, the latter empty."""
    keys = ("anchor", "session_id", "window_idx")
    assert rows_of(windows.window_counts(spark, tables), *keys, "n_readings") == [("end", 0, 0, 49), ("start", 0, 0, 50), ("start", 0, 1, 50)]
    found = rows_of(features.axis_max(spark, tables), *keys, "max_x", "max_y", "max_z")
    assert found == [("end", 0, 0, 6.0, 1.5, -52.0), ("start", 0, 0, 50.0, 1.5, 0.0), ("start", 0, 1, 6.0, 1.5, -50.0)]


def test_huge_axis_values(spark, tables):
    """A value that no whole number can hold projects to null and counts as it is among peaks."""
    assert {r["timestamp"]: r["y_trunc"] for r in readings.project_timed_axis(spark, tables).filter("user_id = 2").collect()} == {400: -2, 500: None}
    values = spark.createDataFrame([(1e30,), (-1e30,), (1.9,), (-5.9,), (2.0**53 + 2,)], "v double")
    assert [r[0] for r in values.select(truncated(F.col("v"))).collect()] == [1e30, -1e30, 1.0, -5.0, 2.0**53 + 2]


def test_huge_values_in_features(spark, tmp_path):
    """A peak of 1e30 twice, 2 s apart, in a long enough series."""
    rows = [(1, "Walking", k * 100 * MS, 0.0, 1e30 if k in (10, 30) else 2.0, 0.0, EARLY) for k in range(102)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/readings.parquet")
    first = features.feature_table(spark, str(tmp_path)).filter("anchor = 'start' and window_idx = 0").first()
    assert (first["avg_peak_interval"], first["mean_y"]) == (2.0 * SEC, pytest.approx(4e28))
    assert features.detect_peaks(spark, str(tmp_path)).filter("anchor = 'start' and window_idx = 0").count() == 2
    assert features.assemble_features(spark, str(tmp_path)).count() == 3


def test_predictions_of_archived_windows(spark, tmp_path):
    """A tree that learned var_y alone; a window without a feature gets no prediction."""
    from strideframe.operators import models

    def window(k, var_y, interval=0.0):
        values = {c: 0.0 for c in FEATURE_COLUMNS} | {"var_y": var_y, "avg_peak_interval": interval}
        return (k, *values.values())

    names = ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    train = spark.createDataFrame([window(k, 1.0 + 30 * (k % 2)) for k in range(20)], f"k long, {names}")
    model = models.fit(models.tree_pipeline(), train.withColumn("label", F.when(F.col("var_y") > 9, 1.0).otherwise(3.0)))
    models.save_model(model, f"{tmp_path}/tree")
    archived = spark.createDataFrame([window(1, 40.0), window(2, 2.0), window(3, 40.0, None)], f"window_id long, {names}")
    archived.write.parquet(f"{tmp_path}/feature_rows.parquet")
    found = {r["window_id"]: (r["prediction"], r["predicted_activity"]) for r in training.predict_activity(spark, str(tmp_path), f"{tmp_path}/tree").collect()}
    assert found == {1: (1.0, "Jogging"), 2: (3.0, "Sitting"), 3: (None, None)}
