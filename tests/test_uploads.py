"""The daily load of uploads; all lines and readings are made up for the test."""

import datetime as dt

from strideframe.plans.features import compute_feature_table
from strideframe.plans.uploads import load_uploads

MS = 1_000_000
READING = "user_id long, activity string, timestamp long, acc_x double, acc_y double, acc_z double, loaded_at timestamp"
LINE = "file_name string, line_no long, line string"


def upload(name, user, activity, start, n, y):
    return [(name, k + 1, f"{user},{activity},{start + k * 50 * MS},1.0,{y},3.0") for k in range(n)]


def expected(spark, stored, lines):
    """Features when each upload is a newer version of its readings, in the order of file and line."""
    versions = [(*r[:6], dt.datetime(2000, 1, 1)) for r in stored]
    good = [r for r in sorted(lines) if r[2].count(",") == 5]
    for k, (_, _, line) in enumerate(good):
        user, activity, ts, *axes = line.split(",")
        versions.append((int(user), activity, int(ts), *map(float, axes), dt.datetime(2020, 1, 1) + dt.timedelta(seconds=k)))
    return key_rows(compute_feature_table(spark.createDataFrame(versions, READING), ("start",)).drop("anchor"))


def key_rows(df):
    return sorted(tuple(r) for r in df.select(sorted(df.columns)).collect())


def test_loads_add_replace_and_repeat(spark, scratch):
    stored = [(u, "Walking", k * 50 * MS, 1.0, float(u), 2.0, dt.datetime(2026, 1, 1)) for u in (1, 2, 3) for k in range(250)]
    first = upload("a.csv", 1, "Walking", 0, 120, 7.5) + upload("a.csv", 9, "Jogging", 0, 220, 4.0) + [("a.csv", 999, "no reading")]
    # The second file overrides some of the first and brings a label that is none of the six.
    second = upload("b.csv", 9, "Jogging", 100 * MS, 110, 8.0) + upload("b.csv", 4, "walking", 0, 130, 1.0)
    landed = spark.createDataFrame(stored, READING)

    def load(lines, state):
        return key_rows(load_uploads(spark.createDataFrame(lines, LINE), landed, f"{scratch}/{state}", parts=4))

    assert load(first, "days") == expected(spark, stored, first)
    both = load(second, "days")
    assert both == expected(spark, stored, first + second)
    assert load(first + second, "days") == both  # nothing new
    assert load(first + second, "once") == both
    load(second, "swapped")
    assert load(first, "swapped") == both  # the file name decides, not the day
    rejected = spark.read.parquet(f"{scratch}/days/uploads/quarantine")
    assert [(r["file_name"], r["line_no"]) for r in rejected.collect()] == [("a.csv", 999)]


def test_a_load_that_died_is_made_up_for(spark, scratch, monkeypatch):
    from strideframe.plans import uploads

    lines = spark.createDataFrame(upload("a.csv", 1, "Walking", 0, 220, 7.5), LINE)
    stored = spark.createDataFrame([], READING)

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(uploads, "_features", fail)
        try:
            load_uploads(lines, stored, f"{scratch}/state", parts=2)
        except RuntimeError:
            pass
    assert load_uploads(lines, stored, f"{scratch}/state", parts=2).count() == 2
    assert load_uploads(lines.limit(0), stored, f"{scratch}/state").count() == 2
