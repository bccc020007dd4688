"""Overlapping windows, changes of the training windows and other segmentations, on readings made up for the test."""

import datetime as dt
import random

import pytest

from strideframe.operators import cleaning
from strideframe.plans import features, refresh, training
from strideframe.sources.tables import FEATURE_COLUMNS

SEC = 1_000_000_000
SCHEMA = "user_id long, activity string, timestamp long, acc_x double, acc_y double, acc_z double, loaded_at timestamp"
EARLY, LATE = dt.datetime(2026, 3, 1, tzinfo=dt.UTC), dt.datetime(2026, 4, 2, tzinfo=dt.UTC)


def recording(user, activity, start, seconds, seed, loaded_at=EARLY):
    """Readings every 90 ms from ``start`` (seconds) on."""
    rng = random.Random(seed)
    n = int(seconds / 0.09) + 1
    return [(user, activity, int(start * SEC) + k * 90_000_000, *(rng.uniform(-9, 9) for _ in range(3)), loaded_at) for k in range(n)]


@pytest.fixture(scope="module")
def rows():
    return [
        *recording(1, "Walking", -7, 21.3, 1),  # starts before time zero
        *recording(1, "Walking", 100, 4.9, 2),  # too short for a window
        *recording(1, "Jogging", 20, 30, 3),
        *recording(2, "Sitting", 0, 5, 4),  # too few readings to train on
    ]


def test_half_overlapping_windows(spark, rows):
    """Against all windows listed by hand; every other one is a plain window."""
    readings = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(5)
    found = {(r["activity"], r["session_id"], r["window_idx"]): r for r in features.overlapping_features(readings).collect()}
    expected = {}
    for activity, start in (("Walking", -7 * SEC), ("Jogging", 20 * SEC)):
        series = [r for r in rows if r[1] == activity and r[2] < 90 * SEC]
        end = max(r[2] for r in series)
        j = 0
        while start + j * 5 * SEC // 2 + 5 * SEC <= end:
            lo = start + j * 5 * SEC // 2
            held = [r[3] for r in series if lo <= r[2] < lo + 5 * SEC]
            expected[activity, 0, j] = (lo, sum(held) / len(held))
            j += 1
    assert {k: (r["window_lo"], pytest.approx(r["mean_x"])) for k, r in found.items()} == expected and len(expected) == 7 + 10
    plain = features.compute_feature_table(readings, ("start",)).collect()
    assert len(plain) == sum(k[2] % 2 == 0 for k in found)
    for r in plain:
        twice = found[r["activity"], r["session_id"], 2 * r["window_idx"]]
        assert [twice[c] for c in FEATURE_COLUMNS] == pytest.approx([r[c] for c in FEATURE_COLUMNS])
    assert features.overlapping_features(readings.limit(0)).count() == 0


def test_windows_three_steps_long(spark, rows):
    readings = spark.createDataFrame(rows, SCHEMA)
    found = features.overlapping_features(readings, window=6 * SEC, step=2 * SEC).filter("activity = 'Jogging'").collect()
    assert sorted(r["window_lo"] for r in found) == [(20 + 2 * j) * SEC for j in range(12)]


def test_added_lost_and_changed_windows(spark, rows, tmp_path):
    late = recording(3, "Standing", 0, 12, 5, LATE)  # a new series
    u, a, t, x, y, z, _ = next(r for r in rows if r[1] == "Jogging" and r[2] > 31 * SEC)
    late += [(u, a, t, x + 1, y, z, LATE)]  # a correction in the third window
    u, a, t, x, y, z, _ = next(r for r in rows if r[1] == "Jogging" and r[2] > 41 * SEC)
    late += [(u, a, t, float("nan"), y, z, LATE)]  # a reading of the fifth window becomes invalid: 180 ms without one
    late += [(1, "Walking", -7 * SEC - 50_000_000, 0.0, 0.0, 0.0, LATE)]  # the session now starts earlier
    readings = spark.createDataFrame(rows + late + late[:3], SCHEMA)
    readings.write.parquet(str(tmp_path / "readings.parquet"))
    at = lambda since: features.training_data_changes(spark, str(tmp_path), since)
    found = {(r["user_id"], r["activity"], r["window_lo"]): (r["n_old"], r["n_new"], r["change"]) for r in at("2026-04-01 00:00:00").collect()}
    jogging = {lo // SEC: v[2] for (_, a, lo), v in found.items() if a == "Jogging"}
    assert [jogging[k] for k in (20, 25, 30, 35)] == ["same", "same", "changed", "same"] and jogging[40] == "lost"
    assert {v[2] for (_, a, _), v in found.items() if a == "Standing"} == {"added"}
    walking = sorted((lo, v[2]) for (_, a, lo), v in found.items() if a == "Walking")
    assert [c for _, c in walking] == ["added", "lost"] * 4
    assert all((v[0] == 0) == (v[2] == "added") and (v[1] == 0) == (v[2] == "lost") for v in found.values())
    new = features.compute_feature_table(readings, ("start",)).count()
    assert sum(v[1] > 0 for v in found.values()) == new
    assert {r["change"] for r in at("2027-01-01 00:00:00").collect()} == {"same"}
    assert {r["change"] for r in at("2020-01-01 00:00:00").collect()} == {"added"}


def test_segmentations_change_the_number_of_windows(spark, tmp_path):
    """Two minutes with a pause of half a second in the middle; a longer gap makes one session of it."""
    rows = [r for u in (1, 2) for a, s in (("Walking", 1), ("Sitting", 2))
            for r in recording(u, a, 0, 60, s) + recording(u, a, 60.5, 60, s)]
    spark.createDataFrame(rows, SCHEMA).write.json(str(tmp_path / "stored"))
    spark.read.schema(SCHEMA).json(str(tmp_path / "stored")).write.orc(str(tmp_path / "stored.orc"))
    run = lambda gaps, windows, **options: {
        (r["gap_ns"], r["window_ns"]): r for r in training.compare_segmentations(
            spark, "unused", gaps, windows, source=str(tmp_path / "stored.orc"), fmt="orc", **options).collect()
    }
    found = run((SEC // 10, SEC), (7 * SEC, 200 * SEC))
    sizes = {k: (r["n_sessions"], r["n_windows"]) for k, r in found.items()}
    assert sizes == {(SEC // 10, 7 * SEC): (8, 64), (SEC, 7 * SEC): (4, 68), (SEC // 10, 200 * SEC): (0, 0), (SEC, 200 * SEC): (0, 0)}
    assert [found[k]["tree_error"] is None for k in sorted(found)] == [False, True, False, True]
    assert run([SEC], [7 * SEC], user_lo=2, user_hi=2)[SEC, 7 * SEC]["n_windows"] == 34


@pytest.mark.parametrize("lengths", [(2 * SEC, 3 * SEC, 5 * SEC), (7 * SEC, 1_000_000_007)])
def test_windows_of_several_lengths_at_once(spark, rows, lengths):
    """Each length gives the windows that it gives alone, whether or not the lengths share a short multiple."""
    readings = spark.createDataFrame(rows, SCHEMA)
    together = features.features_by_length(cleaning.validate_readings(readings), SEC // 10, lengths).collect()
    place = ("activity", "session_id", "window_idx", "window_lo", "label")
    for length in lengths:
        alone = {tuple(r[c] for c in place): [r[c] for c in FEATURE_COLUMNS]
                 for r in features.compute_feature_table(readings, ("start",), window=length).collect()}
        found = {tuple(r[c] for c in place): [r[c] for c in FEATURE_COLUMNS] for r in together if r["window_ns"] == length}
        assert found.keys() == alone.keys() and len(found) > 5
        assert all(found[k] == pytest.approx(alone[k]) for k in alone)


def test_features_before_corrections_come_from_the_refresh(spark, rows, tmp_path):
    """Also once readings landed after the first refresh, when its first features are out of date."""
    tables, state = str(tmp_path), str(tmp_path / "state")
    changes = "batch_id long, op string, " + SCHEMA
    gone = [(1, "delete", *r[:3], None, None, None, LATE) for r in rows if r[1] == "Jogging"]
    spark.createDataFrame(gone, changes).write.parquet(f"{tables}/reading_updates.parquet")
    for landed in (rows, recording(3, "Standing", 0, 20, 5)):
        spark.createDataFrame(landed, SCHEMA).write.mode("append").parquet(f"{tables}/readings.parquet")
        corrected = refresh.incremental_feature_refresh(spark, tables, state)
        before = refresh.uncorrected_features(spark, tables, state)
        windows = lambda f: sorted((r["user_id"], r["activity"], r["window_lo"], r["mean_x"]) for r in f.collect())
        expected = windows(features.compute_feature_table(spark.read.parquet(f"{tables}/readings.parquet"), ("start",)))
        assert [w[:3] for w in windows(before)] == [w[:3] for w in expected]
        assert [w[3] for w in windows(before)] == pytest.approx([w[3] for w in expected])
        assert {w[1] for w in expected} - {w[1] for w in windows(corrected)} == {"Jogging"}
