"""Stream jobs started again in their output folder neither lose nor repeat rows."""

from strideframe.plans import streams
from strideframe.streaming import live


def test_stopped_stream_goes_on_in_its_folder(spark, scratch, monkeypatch):
    rows = [(1, k * 50_000_000, 1.0, 9.0, 1.0) for k in range(1, 241)]
    names = "user_id long, timestamp long, acc_x double, acc_y double, acc_z double"
    arrived = "timestamp_micros(timestamp div 1000 + 1000000) as arrived_at"
    spark.createDataFrame(rows, names).selectExpr("*", arrived).write.parquet(f"{scratch}/live_readings.parquet")
    out = f"{scratch}/run"

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(live, "finish_live", stop)
        try:
            streams.stream_live_sessions(spark, scratch, out)
        except InterruptedError:
            pass
    first = streams.stream_live_sessions(spark, scratch, out).collect()
    again = streams.stream_live_sessions(spark, scratch, out).collect()
    assert len(first) == 1 and first == again
    assert first == streams.stream_live_sessions(spark, scratch).collect()


READING = "user_id long, timestamp long, acc_x double, acc_y double, acc_z double, arrived_s long"


def _land(spark, folder, rows):
    """Let one more file of live readings arrive; ``arrived_s`` is in seconds."""
    frame = spark.createDataFrame(rows, READING).selectExpr("* except (arrived_s)", "timestamp_seconds(arrived_s) as arrived_at")
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/live_readings.parquet")


def test_finished_stream_repeats_nothing_when_only_late_rows_follow(spark, scratch):
    _land(spark, scratch, [(1, k * 50_000_000, 1.0, 9.0, 1.0, 20) for k in range(1, 241)])
    sessions, windows = f"{scratch}/sessions", f"{scratch}/windows"
    first = streams.stream_live_sessions(spark, scratch, sessions).collect()
    features = streams.stream_live_window_features(spark, scratch, windows).collect()
    assert [tuple(r) for r in first] == [(1, 50_000_000, 12_000_000_000, 240)] and len(features) == 2
    _land(spark, scratch, [(1, 12_050_000_000, 1.0, 9.0, 1.0, 90_000)])
    assert streams.stream_live_sessions(spark, scratch, sessions).collect() == first
    assert sorted(streams.stream_live_window_features(spark, scratch, windows).collect()) == sorted(features)


def test_rows_after_a_finish_extend_its_last_session(spark, scratch):
    _land(spark, scratch, [(1, k * 50_000_000, 1.0, 9.0, 1.0, 20) for k in range(1, 101)])
    out = f"{scratch}/run"
    streams.stream_live_sessions(spark, scratch, out).collect()
    _land(spark, scratch, [(1, k * 50_000_000, 1.0, 9.0, 1.0, 30) for k in range(101, 201)])
    assert [tuple(r) for r in streams.stream_live_sessions(spark, scratch, out).collect()] == [(1, 50_000_000, 10_000_000_000, 200)]


def test_tie_split_over_two_batches_keeps_the_axes_sorting_last(spark, scratch):
    _land(spark, scratch, [(1, 1_000_000_000, 1.0, 9.0, 1.0, 5), (2, 1_000_000_000, 7.0, 9.0, 1.0, 4)])
    out = f"{scratch}/run"
    assert streams.stream_dedupe_live(spark, scratch, out).count() == 2
    _land(spark, scratch, [(1, 1_000_000_000, 3.0, 9.0, 1.0, 5), (2, 1_000_000_000, 8.0, 9.0, 1.0, 5)])
    kept = streams.stream_dedupe_live(spark, scratch, out).select("user_id", "acc_x").collect()
    assert sorted(tuple(r) for r in kept) == [(1, 3.0), (2, 7.0)]
