"""Splits, model settings, save and load, and learning on separable readings."""

import math

import pytest
from pyspark.sql import functions as F

from strideframe import params
from strideframe.functions.labels import ACTIVITY_CODES
from strideframe.operators import evaluation, models, splits
from strideframe.plans.features import compute_feature_table

KEY = ["user_id", "activity", "session_id", "window_idx"]


@pytest.fixture(scope="module")
def separable_readings(spark):
    """Six activities with their own offset, amplitude and period; flat for Sitting and Standing.

    One sample every 50 ms, several 60 s sessions per series, built with spark.range.
    These readings are made up for the test.
    """
    shapes = {
        "Walking": (0.0, 9.0, 4.0, 1.0), "Jogging": (2.0, 12.0, 9.0, 0.5),
        "Upstairs": (-2.0, 8.0, 3.0, 1.3), "Downstairs": (4.0, 10.0, 5.0, 0.8),
        "Sitting": (6.0, 1.0, 0.0, 1.0), "Standing": (-1.0, 9.8, 0.0, 1.0),
    }
    per_session = 1200
    sessions = 3
    rows = spark.range(0, 4 * len(shapes) * sessions * per_session)
    act = F.element_at(F.array(*[F.lit(a) for a in shapes]), (F.floor(F.col("id") / (sessions * per_session)) % 6 + 1).cast("int"))
    user = (F.floor(F.col("id") / (6 * sessions * per_session)) + 1).cast("long")
    idx = F.col("id") % (sessions * per_session)
    session = F.floor(idx / per_session)
    ts = F.lit(1_772_409_600_000_000_000) + session * F.lit(600_000_000_000) + (idx % per_session) * F.lit(50_000_000)
    df = rows.select(user.alias("user_id"), act.alias("activity"), ts.cast("long").alias("timestamp"), "id")
    m = F.create_map(*[x for a, s in shapes.items() for x in (F.lit(a), F.array(*[F.lit(v) for v in s]))])
    shape = m[F.col("activity")]
    phase = F.col("timestamp") / F.lit(1e9) / shape[3] * F.lit(2 * math.pi)
    noise = (F.pmod(F.xxhash64("id"), F.lit(1000)) / 1000.0 - 0.5) * 0.2
    df = df.select(
        "user_id", "activity", "timestamp",
        (shape[0] + noise).alias("acc_x"),
        (shape[1] + shape[2] * F.sin(phase) + noise).alias("acc_y"),
        (shape[0] / 2 + shape[2] / 3 * F.cos(phase) + noise).alias("acc_z"),
        F.lit("2026-03-03 00:00:00").cast("timestamp").alias("loaded_at"),
    )
    return df


@pytest.fixture(scope="module")
def windows(spark, separable_readings):
    return compute_feature_table(separable_readings, ("start",)).drop("anchor").checkpoint()


def test_split_is_exact_repeatable_and_order_free(windows):
    a = splits.train_test_split(windows, KEY, 0.6, 7)
    b = splits.train_test_split(windows.orderBy(F.rand(3)).repartition(7), KEY, 0.6, 7)
    sa = {tuple(r[k] for k in KEY): r.split for r in a.collect()}
    sb = {tuple(r[k] for k in KEY): r.split for r in b.collect()}
    assert sa == sb
    n = len(sa)
    assert sum(v == "train" for v in sa.values()) == round(0.6 * n)
    other = {tuple(r[k] for k in KEY): r.split for r in splits.train_test_split(windows, KEY, 0.6, 8).collect()}
    assert other != sa


def test_group_split_keeps_users_on_one_side(windows):
    s = splits.group_split(windows, "user_id", 0.6, 1).collect()
    sides = {}
    for r in s:
        sides.setdefault(r.user_id, set()).add(r.split)
    assert all(len(v) == 1 for v in sides.values())
    assert {next(iter(v)) for v in sides.values()} == {"train", "test"}


def test_folds_are_balanced(windows):
    f = splits.assign_folds(windows, KEY, 3, 5).groupBy("fold").count().collect()
    sizes = sorted(r["count"] for r in f)
    assert len(sizes) == 3 and sizes[-1] - sizes[0] <= 1


def test_sample_per_group_takes_at_most_m(windows):
    s = splits.sample_per_group(windows, "activity", KEY, 5, 3)
    counts = {r.activity: r["count"] for r in s.groupBy("activity").count().collect()}
    assert counts == {a: 5 for a in ACTIVITY_CODES}
    again = splits.sample_per_group(windows.repartition(4), "activity", KEY, 5, 3)
    assert sorted(map(tuple, s.select(*KEY).collect())) == sorted(map(tuple, again.select(*KEY).collect()))


def test_models_learn_separable_activities(spark, windows, scratch):
    split = splits.train_test_split(windows, KEY, params.TRAIN_FRACTION, 11)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    tree = models.fit(models.tree_pipeline(), train)
    dt = models.classifier(tree)
    assert (dt.getMaxDepth(), dt.getMaxBins(), dt.getImpurity(), dt.numClasses) == (9, 32, "gini", 6)
    forest = models.fit(models.forest_pipeline(), train)
    rf = models.classifier(forest)
    assert (rf.getNumTrees, rf.getSeed(), rf.getFeatureSubsetStrategy()) == (10, 12345, "auto")
    for m in (tree, forest):
        err = evaluation.error_rate(models.score(m, test)).first()["error"]
        assert err < 0.1
    path = f"{scratch}/tree"
    models.save_model(tree, path)
    with pytest.raises(Exception):
        models.save_model(tree, path)
    loaded = models.load_model(path)
    a = models.score(tree, test).select(*KEY, "prediction")
    b = models.score(loaded, test).select(*KEY, F.col("prediction").alias("p2"))
    assert a.join(b, KEY).filter(F.col("prediction") != F.col("p2")).count() == 0


def test_error_metrics(spark):
    scored = spark.createDataFrame(
        [(1, 0.0, 0.0), (1, 1.0, 0.0), (2, 1.0, 1.0), (2, 2.0, 1.0)], "user_id long, label double, prediction double"
    )
    assert tuple(evaluation.test_error(scored).first()) == (4, 2, 0.5)
    empty = scored.limit(0)
    assert tuple(evaluation.test_error(empty).first()) == (0, 0, None)
    per = {r.label: tuple(r)[1:] for r in evaluation.per_class_metrics(scored).collect()}
    assert per[0.0] == (1, 2, 0.5, 1.0, pytest.approx(2 / 3))
    assert per[1.0] == (2, 2, 0.5, 0.5, 0.5)
    assert per[2.0] == (1, 0, None, 0.0, None)
    by_user = {r.user_id: (r.n_test, r.n_wrong, r.error) for r in evaluation.error_by_group(scored).collect()}
    assert by_user == {1: (2, 1, 0.5), 2: (2, 1, 0.5)}
    b = evaluation.bootstrap_error_interval(scored, 200, 3).first()
    assert b.B == 200 and 0.0 <= b.lo <= b.hi <= 1.0 and b.error == 0.5


def test_bootstrap_matches_row_resampling(spark):
    import numpy as np

    wrong = [1] * 100 + [0] * 300
    scored = spark.createDataFrame([(float(w), 0.0) for w in wrong], "label double, prediction double")
    b = evaluation.bootstrap_error_interval(scored, 400, 9).first()
    rng = np.random.default_rng(1)
    errs = [rng.choice(wrong, size=len(wrong), replace=True).mean() for _ in range(4000)]
    lo, hi = np.percentile(errs, [2.5, 97.5])
    assert b.error == 0.25
    assert abs(b.lo - lo) < 0.012 and abs(b.hi - hi) < 0.012
