"""Window features on the fixture windows and their edge cases."""

import random

import pytest
from pyspark.sql import functions as F

from strideframe.operators import features as feat

KEY = ["w"]

X = [-5, -5, -5.4, -5.4, -5.3, -5.2, -5.1, -5.3, -5.3, -5.3]
Y = [8, 8, 8.1, 8.1, 8.3, 8.2, 8.1, 8.1, 8.1, 8.1]
Z = [1, 1.3, 1.3, 1.3, 1.1, 1.1, 1.2, 1.3, 1.3, 1.3]


def window(spark, xs, ys, zs, ts=None):
    ts = ts or list(range(1, len(xs) + 1))
    rows = [(0, t, float(x), float(y), float(z)) for t, x, y, z in zip(ts, xs, ys, zs)]
    return spark.createDataFrame(rows, "w int, timestamp long, acc_x double, acc_y double, acc_z double")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_statistics_of_one_window(spark):
    r = one(feat.window_features(window(spark, X, Y, Z), KEY))
    assert (r.mean_x, r.mean_y, r.mean_z) == pytest.approx((-5.23, 8.11, 1.22))
    assert (r.var_x, r.var_y, r.var_z) == pytest.approx((0.022333, 0.007667, 0.012889), abs=1e-6)
    assert (r.avg_abs_diff_x, r.avg_abs_diff_y, r.avg_abs_diff_z) == pytest.approx(
        (0.124, 0.056, 0.096), abs=1e-9)
    assert r.resultant == pytest.approx(9.728086, abs=1e-6)
    assert r.max_y == 8.3


def test_peak_interval_of_timed_samples(spark):
    ys = [8, 8, 8.1, 8.1, 8.3, 8.2, 8.1, 8.1, 8.1, 4.1]
    r = one(feat.window_features(window(spark, [0.0] * 10, ys, [0.0] * 10), KEY))
    assert r.n_peaks == 9
    assert r.avg_peak_interval == 1.0


def test_single_sample(spark):
    r = one(feat.window_features(window(spark, [3], [4], [0]), KEY))
    assert (r.var_x, r.var_y, r.var_z) == (0.0, 0.0, 0.0)
    assert (r.avg_abs_diff_x, r.avg_abs_diff_y, r.avg_abs_diff_z) == (0.0, 0.0, 0.0)
    assert r.resultant == 5.0
    assert r.avg_peak_interval == 0.0


@pytest.mark.parametrize(
    "ys, truncate, expected",
    [
        ([1.9, 1.9, 1.9], True, 0.0),
        ([1.9, 1.9, 1.9], False, 1.0),
        ([-5.9, -5.9, -5.9], True, 1.0),
        ([-5.9, -5.9, -5.9], False, 0.0),
    ],
)
def test_truncation_changes_peaks(spark, ys, truncate, expected):
    r = one(feat.window_features(window(spark, [0, 0, 0], ys, [0, 0, 0]), KEY, truncate=truncate))
    assert r.avg_peak_interval == expected


def test_strict_threshold_and_uneven_times(spark):
    r = one(feat.window_features(window(spark, [0, 0, 0], [10, 9, 10], [0, 0, 0], [1, 2, 5]), KEY))
    assert r.avg_peak_interval == 4.0


def test_epoch_nanoseconds_keep_their_digits(spark):
    base = 1_772_409_776_084_695_842
    ts = [base, base + 1, base + 3]
    r = one(feat.window_features(window(spark, [0, 0, 0], [10, 10, 10], [0, 0, 0], ts), KEY))
    assert r.avg_peak_interval == 1.5


def test_reading_order_and_partitioning_do_not_matter(spark):
    df = window(spark, X, Y, Z)
    a = one(feat.window_features(df, KEY))
    b = one(feat.window_features(df.orderBy(F.rand(7)).repartition(5), KEY))
    for c in ("mean_x", "var_y", "avg_abs_diff_z", "resultant", "avg_peak_interval"):
        assert a[c] == pytest.approx(b[c], rel=1e-12)


def test_detect_peaks_lists_peak_readings(spark):
    ys = [8, 8, 8.1, 8.1, 8.3, 8.2, 8.1, 8.1, 8.1, 4.1]
    peaks = feat.detect_peaks(window(spark, [0.0] * 10, ys, [0.0] * 10), KEY).collect()
    assert sorted(r.timestamp for r in peaks) == list(range(1, 10))


def test_assemble_keeps_feature_order(spark):
    from strideframe.sources.tables import FEATURE_COLUMNS

    row = {c: float(i) for i, c in enumerate(FEATURE_COLUMNS)}
    df = spark.createDataFrame([dict(w=1, label=2.0, **row)])
    out = one(feat.assemble_features(df, ["w"]))
    assert out.features == [float(i) for i in range(11)]


def test_sums_do_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(5)
    df = window(spark, *([rng.uniform(-20, 20) for _ in range(200)] for _ in range(3)))
    found = [one(feat.window_features(df.orderBy(F.rand(seed)).coalesce(1), KEY)) for seed in (1, 2, 3)]
    assert found[0] == found[1] == found[2]
