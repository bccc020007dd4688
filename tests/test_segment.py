"""Sessions and windows: fixture series, edge cases and a brute-force comparison.

The brute force sorts each whole series in plain Python; the library splits
series into time chunks. Small chunk lengths force sessions across chunk
edges, so equality there checks the carry logic.
"""

import random

import pytest

from strideframe.operators import segment as seg

SERIES = ["user_id", "activity"]
F3 = [10, 20, 40, 50, 160, 170, 190, 300, 320, 330, 350, 360, 480, 490, 600, 620, 630, 640]


def readings(spark, ts, user=1, activity="Walking"):
    rows = [(user, activity, int(t), 0.0, float(i % 7), 0.0) for i, t in enumerate(ts)]
    return spark.createDataFrame(
        rows, "user_id long, activity string, timestamp long, acc_x double, acc_y double, acc_z double"
    )


@pytest.mark.parametrize("chunk", [7, 25, 100, 10_000])
def test_fixture_pairs_gaps_and_sessions(spark, chunk):
    df = readings(spark, F3)
    s = seg.segment(df, SERIES, gap=100, chunk_ns=chunk)
    pairs = sorted((r.timestamp, r.prev_ts) for r in s.collect() if r.prev_ts is not None)
    assert len(pairs) == 17
    assert pairs[:3] == [(20, 10), (40, 20), (50, 40)]
    gaps = sorted((r.gap_start, r.gap_end) for r in seg.detect_gaps(df, 100, SERIES, chunk).collect())
    assert gaps == [(50, 160), (190, 300), (360, 480), (490, 600)]
    sessions = sorted(
        (r.session_id, r.start_ts, r.end_ts, r.n_windows)
        for r in seg.sessions_from_segmented(s, 30).collect()
    )
    assert sessions == [(0, 10, 50, 1), (1, 160, 190, 1), (2, 300, 360, 2), (3, 480, 490, 0), (4, 600, 640, 1)]


def windows_of(assigned):
    out = {}
    for r in assigned.collect():
        out.setdefault((r.session_id, r.window_idx), []).append(r.timestamp)
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("chunk", [13, 10_000])
def test_fixture_windows_both_anchors(spark, chunk):
    s = seg.segment(readings(spark, F3), SERIES, gap=100, chunk_ns=chunk)
    assert windows_of(seg.assign_end(s, 30)) == {(0, 0): [40], (1, 0): [170], (2, 0): [350], (4, 0): [620, 630]}
    assert windows_of(seg.assign_start(s, 30)) == {
        (0, 0): [10, 20], (1, 0): [160, 170], (2, 0): [300, 320], (2, 1): [330, 350], (4, 0): [600, 620]
    }


def test_end_windows_overlap_and_reuse_readings(spark):
    ts = list(range(0, 601, 100)) + [750, 850, 950]
    s = seg.segment(readings(spark, ts), SERIES, gap=100, chunk_ns=250)
    assert windows_of(seg.assign_end(s, 200)) == {(0, 0): [500], (0, 1): [750], (0, 2): [850, 950], (1, 0): [850]}


def test_gap_of_exactly_the_threshold_does_not_split(spark):
    gaps = seg.detect_gaps(readings(spark, [0, 100, 201]), 100, SERIES, 1000).collect()
    assert [(r.gap_start, r.gap_end) for r in gaps] == [(100, 201)]


def test_series_without_gap_is_one_floored_session(spark):
    rows = seg.session_intervals(readings(spark, [0, 59]), 100, 30, SERIES, 1000).collect()
    assert [(r.start_ts, r.end_ts, r.n_windows, r.n_readings) for r in rows] == [(0, 59, 1, 2)]


def test_generate_windows_lists_empty_windows(spark):
    s = seg.sessions_from_segmented(seg.segment(readings(spark, F3), SERIES, 100, 50), 30)
    ends = sorted((r.session_id, r.window_idx, r.window_lo, r.window_hi) for r in seg.end_windows(s, 30).collect())
    assert (2, 1, 360, 390) in ends
    starts = sorted((r.session_id, r.window_idx, r.window_lo) for r in seg.start_windows(s, 30).collect())
    assert starts == [(0, 0, 10), (1, 0, 160), (2, 0, 300), (2, 1, 330), (4, 0, 600)]


def brute_segments(rows, gap):
    by = {}
    for u, a, t in rows:
        by.setdefault((u, a), []).append(t)
    out = {}
    for key, ts in by.items():
        ts.sort()
        sid, starts = 0, [ts[0]]
        ids = [0]
        for prev, t in zip(ts, ts[1:]):
            if t - prev > gap:
                sid += 1
                starts.append(t)
            ids.append(sid)
        ends = {}
        for t, i in zip(ts, ids):
            ends[i] = t
        for k, (t, i) in enumerate(zip(ts, ids)):
            out[(key, t)] = (ts[k - 1] if k else None, i, starts[i], ends[i], len(ts))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chunked_segments_equal_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for u in range(3):
        for a in ("Walking", "Sitting"):
            t = rnd.randint(-500, 500)
            for _ in range(rnd.randint(1, 80)):
                t += rnd.choice([1, 5, 10, 10, 10, 11, 40, 150])
                rows.append((u, a, t))
    df = spark.createDataFrame(
        [(u, a, t, 0.0, 0.0, 0.0) for u, a, t in rows],
        "user_id long, activity string, timestamp long, acc_x double, acc_y double, acc_z double",
    )
    expected = brute_segments(rows, gap=10)
    for chunk in (3, 17, 64, 1 << 40):
        got = {
            ((r.user_id, r.activity), r.timestamp): (
                r.prev_ts, r.session_id, r.session_start, r.session_end, r.series_readings
            )
            for r in seg.segment(df, SERIES, gap=10, chunk_ns=chunk).collect()
        }
        assert got == expected, f"chunk {chunk}"


def test_end_range_join_equals_brute_force(spark):
    rnd = random.Random(5)
    ts, t = [], 0
    for _ in range(300):
        t += rnd.choice([1, 2, 3, 3, 30])
        ts.append(t)
    s = seg.segment(readings(spark, ts), SERIES, gap=10, chunk_ns=40)
    got = windows_of(seg.assign_end(s, 12))
    sessions = seg.sessions_from_segmented(s, 12).collect()
    expected = {}
    for r in sessions:
        for j in range(r.n_windows):
            lo, hi = r.end_ts + (j - 1) * 12, r.end_ts + j * 12
            inside = sorted(x for x in ts if lo < x < hi)
            if inside:
                expected[(r.session_id, j)] = inside
    assert got == expected


def test_hot_series_spreads_over_partitions(spark):
    """One series with 90% of the rows is split by time chunk, not sent to one task."""
    from pyspark.sql import functions as F

    from strideframe.operators.cleaning import clean_readings_chunked

    hot = [(7, "Walking", t, 0.0, 1.0, 0.0) for t in range(9000)]
    rest = [(u, "Sitting", t, 0.0, 1.0, 0.0) for u in range(10) for t in range(100)]
    df = spark.createDataFrame(hot + rest, "user_id long, activity string, timestamp long, acc_x double, "
                                           "acc_y double, acc_z double").withColumn(
        "loaded_at", F.lit("2026-03-02 00:00:00").cast("timestamp"))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        clean = clean_readings_chunked(df, chunk_ns=100)
        sizes = [r["count"] for r in clean.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 10_000
        assert max(sizes) < 0.3 * 10_000
        got = {r.timestamp: r.session_id for r in seg.segment(clean, SERIES, gap=10, chunk_ns=100)
               .filter("user_id = 7").collect()}
        assert set(got.values()) == {0} and len(got) == 9000
    finally:
        spark.conf.set(key, before)


def test_stretches_give_every_window_the_same_readings(spark):
    rng = random.Random(5)
    ts = sorted(rng.sample(range(-3000, 3000), 900))
    df = readings(spark, ts).union(readings(spark, ts[::7], user=2)).union(readings(spark, [5], user=3)).cache()
    window = 30
    s = seg.segment(df, SERIES, gap=18, chunk_ns=100)
    stretches = seg.in_stretches(df, window)
    assert stretches.count() > df.count()  # windows reach across the edges of stretches
    for assign in (seg.assign_start, seg.assign_end):
        plain = sorted(assign(s, window).collect())
        laid_out = assign(s, window, stretches=stretches)
        assert plain and sorted(laid_out.drop(seg.STRETCH).collect()) == plain
        key = [*SERIES, "session_id", "window_idx"]
        assert laid_out.select(*key, seg.STRETCH).distinct().count() == laid_out.select(*key).distinct().count()
