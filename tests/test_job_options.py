"""Options of the session and training jobs, on small made-up readings with known answers."""

import pytest

from strideframe.plans import features, training, windows

SECOND = 1_000_000_000
STEP = SECOND // 20


def _readings(spark, stretches):
    """Readings every 50 ms for each ``(user, activity, start second, seconds)``."""
    rows = [
        (user, activity, start * SECOND + k * STEP, float(k % 7), 9.0 + len(activity) * (k % 3), 1.0)
        for user, activity, start, seconds in stretches
        for k in range(seconds * 20)
    ]
    names = "user_id long, activity string, timestamp long, acc_x double, acc_y double, acc_z double"
    return spark.createDataFrame(rows, names).selectExpr("*", "timestamp'2026-03-02 00:00:00' as loaded_at")


@pytest.fixture()
def walkers(spark, scratch):
    stretches = [(user, activity, 100, 60) for user in (1, 2, 3) for activity in ("Walking", "Sitting")]
    _readings(spark, stretches).write.parquet(f"{scratch}/readings.parquet")
    return scratch


def test_sessions_without_windows_can_be_left_out(spark, scratch):
    stretches = [(1, "Walking", start, seconds) for start, seconds in ((100, 11), (200, 6), (300, 2), (400, 20), (500, 7))]
    _readings(spark, stretches).write.parquet(f"{scratch}/readings.parquet")
    starts = lambda df: sorted((r.start_ts // SECOND, r.n_windows) for r in df.collect())
    every = [(100, 2), (200, 1), (300, 0), (400, 3), (500, 1)]
    assert starts(windows.session_intervals(spark, scratch)) == every
    assert starts(windows.session_intervals(spark, scratch, drop_empty=True)) == [x for x in every if x[1]]


def test_training_takes_chosen_subjects_only(spark, walkers):
    out = f"{walkers}/run"
    row = training.recognize_activity_job(spark, walkers, out, anchor="start", user_lo=2, user_hi=3).first()
    # 59.95 seconds hold eleven windows; two subjects with two activities each.
    assert (row.sample_size, row.train_rows, row.test_rows) == (44, 26, 18)
    assert {r.user_id for r in spark.read.parquet(f"{out}/features").select("user_id").distinct().collect()} == {2, 3}


def test_training_reads_another_source(spark, walkers):
    rows = spark.read.parquet(f"{walkers}/readings.parquet").where("user_id = 1")
    row = training.recognize_activity_job(spark, "unused", f"{walkers}/run", "start", readings=rows, window=10 * SECOND).first()
    assert row.sample_size == 10
    none = training.recognize_activity_job(spark, walkers, f"{walkers}/none", min_samples=1200)
    assert none.count() == 0


def test_end_anchored_features_take_a_window_length(spark, walkers):
    found = features.window_features_end(spark, walkers, f"{walkers}/end", window=20 * SECOND)
    # Readings end at 159.95 s; only the window before the end holds any.
    assert [r.window_lo for r in found.collect()] == [13_995 * SECOND // 100] * 6
