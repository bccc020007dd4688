"""The feature refresh gives the same table however batches are stepped or interrupted."""

import os

from strideframe.operators.cleaning import upsert_readings
from strideframe.plans.refresh import refresh_features
from strideframe.plans.features import compute_feature_table


def rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_refresh_is_order_and_restart_independent(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    updates = spark.read.parquet(f"{folder}/reading_updates.parquet")
    stepwise, merged = refresh_features(readings, updates, str(tmp_path / "a"), one_batch_per_step=True)
    at_once, _ = refresh_features(readings, updates, str(tmp_path / "b"), one_batch_per_step=False)
    refresh_features(readings, updates, str(tmp_path / "c"), one_batch_per_step=True, max_steps=1)
    resumed, _ = refresh_features(readings, updates, str(tmp_path / "c"), one_batch_per_step=True)
    again, _ = refresh_features(readings, updates, str(tmp_path / "c"))
    full = compute_feature_table(merged, ("start",)).drop("anchor")
    assert rows(stepwise) == rows(at_once) == rows(resumed) == rows(again) == rows(full)
    applied = spark.read.parquet(str(tmp_path / "c" / "applied"))
    assert applied.count() == updates.select("batch_id").distinct().count()


def test_without_batches_the_stored_readings_are_not_copied(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    readings = spark.read.parquet(f"{folder}/readings.parquet")
    updates = spark.read.parquet(f"{folder}/reading_updates.parquet")
    features, merged = refresh_features(readings, updates.limit(0), str(tmp_path))
    assert not os.path.exists(tmp_path / "readings")
    assert sorted(map(str, merged.collect())) == sorted(map(str, upsert_readings(readings).collect()))
    assert rows(features) == rows(compute_feature_table(readings, ("start",)).drop("anchor"))
    later, merged = refresh_features(readings, updates, str(tmp_path))
    assert rows(later) == rows(compute_feature_table(merged, ("start",)).drop("anchor"))
