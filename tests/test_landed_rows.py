"""Readings that land after the first run reach the merged table and the features; labels keep their text."""

from datetime import datetime

from strideframe.functions import csvline
from strideframe.plans.ingest import ingest_lines
from strideframe.plans.readings import merge_updates
from strideframe.plans.refresh import refresh_features
from strideframe.sources.csv_files import load_csv_readings

READING = "user_id long, activity string, timestamp long, acc_x double, acc_y double, acc_z double, loaded_at timestamp"
UPDATE = "batch_id long, op string, " + READING
DAY = datetime(2026, 3, 2)


def recording(user, n=120):
    return [(user, "Walking", k * 50_000_000, 1.0, 9.0 + k % 3, 2.0, DAY) for k in range(n)]


def rows(df):
    return sorted(map(str, df.collect()))


def test_merge_takes_in_landed_rows(spark, scratch):
    updates = spark.createDataFrame([(1, "delete", 1, "Walking", 0, None, None, None, DAY)], UPDATE)
    first = merge_updates(spark.createDataFrame(recording(1), READING), updates, scratch)
    assert first.count() == 119
    more = spark.createDataFrame([*recording(1), *recording(2)], READING)
    merged = merge_updates(more, updates, scratch)
    assert merged.count() == 239
    assert merge_updates(more, updates, scratch).inputFiles() == merged.inputFiles()


def test_refresh_takes_in_landed_rows(spark, scratch):
    updates = spark.createDataFrame([(1, "upsert", 1, "Walking", 0, 5.0, 5.0, 5.0, DAY)], UPDATE)
    refresh_features(spark.createDataFrame(recording(1), READING), updates, scratch + "/a")
    more = spark.createDataFrame([*recording(1, 240), *recording(2)], READING)
    features, merged = refresh_features(more, updates, scratch + "/a")
    fresh, _ = refresh_features(more, updates, scratch + "/b")
    assert {r.user_id for r in features.collect()} == {1, 2} and merged.count() == 360
    assert rows(features) == rows(fresh)
    assert rows(refresh_features(more, updates, scratch + "/a")[0]) == rows(features)


def test_only_one_line_end_is_stripped(spark):
    lines = spark.createDataFrame([("1\r",), ("1\r\r",), ("1\r;",), ("1;\r",)], "line string")
    clean = lines.select(csvline.stripped(lines.line).rlike(csvline.INT_PATTERN).alias("ok"))
    assert [r.ok for r in clean.collect()] == [True, False, False, True]


def test_long_and_number_like_labels_survive(spark, scratch):
    labels = ["x" * 300, "007", "Walking"]
    lines = [("f", k + 1, f"1,{label},5,1,2,3") for k, label in enumerate(labels)]
    got = ingest_lines(
        spark.createDataFrame(lines, "file_name string, line_no long, line string"), *(f"{scratch}/{x}" for x in ("r", "q", "l"))
    )
    assert {r.activity for r in got.collect()} == set(labels)
    with open(f"{scratch}/in.csv", "w") as f:
        f.write("user_id,activity,timestamp,acc_x,acc_y,acc_z\n" + "".join(f"1,{x},5,1,2,3\n" for x in [*labels, '""']))
    assert {r.activity for r in load_csv_readings(spark, f"{scratch}/in.csv", f"{scratch}/out").collect()} == {*labels, ""}
