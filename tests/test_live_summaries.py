"""Activity shares, steps, unfamiliar windows and learning from observed windows, on rows made up for the test."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from strideframe.operators import familiarity
from strideframe.plans import live
from strideframe.sources.tables import FEATURE_COLUMNS

SEC = 1_000_000_000
WINDOW = 5 * SEC
DAY = 86_400 * SEC


def feature_rows(spark, rows, schema="activity string"):
    """Rows of leading columns and the first two features; the others are 0."""
    rest = [0.0] * (len(FEATURE_COLUMNS) - 2)
    return spark.createDataFrame([(*r, *rest) for r in rows], schema + ", " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS))


def test_shares_of_a_session_past_midnight(spark):
    lo = DAY - 2 * WINDOW
    rows = [(1, 0, k, lo + k * WINDOW, p) for k, p in enumerate([0.0, 0.0, 3.0, 5.0])] + [(1, 1, 0, 3 * DAY, 4.0), (2, 0, 0, -1, 2.0)]
    scored = spark.createDataFrame(rows, "user_id long, session_id int, window_idx int, window_lo long, prediction double")
    found = {(r["user_id"], r["session_id"]): tuple(r)[2:] for r in live.activity_mix(scored).collect()}
    assert found == {
        (1, 0): (dt.date(1970, 1, 1), 4, 0.5, 0.0, 0.0, 0.25, 0.25, 0.0),
        (1, 1): (dt.date(1970, 1, 4), 1, 0.0, 0.0, 1.0, 0.0, 0.0, 0.0),
        (2, 0): (dt.date(1969, 12, 31), 1, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0),
    }


def brute_rate(samples):
    """The slowest rate in hertz whose power is all but the greatest, by the sums written out."""
    mean = sum(y for _, y in samples) / len(samples)
    power = {}
    for k in range(10, 41):
        c, s = (sum((y - mean) * f(2 * math.pi * k / 10 * t) for t, y in samples) for f in (math.cos, math.sin))
        power[k / 10] = c * c + s * s
    return min(f for f in power if power[f] >= 0.999999 * max(power.values()))


def test_steps_follow_the_rhythm(spark):
    rng = random.Random(3)
    rhythm = [(1.9, 0.0), (3.2, 1.0), (1.0, 4.0), (2.0, 3.0), (None, 0.0), (2.5, 5.0)]  # steps a second and prediction
    rows, scored, expected = [], [], {}
    for w, (rate, prediction) in enumerate(rhythm):
        lo = DAY * (w // 3) + w * WINDOW
        samples = [(k * 0.05, 10.0 if rate is None else 10 + 4 * math.sin(2 * math.pi * rate * k * 0.05) + rng.uniform(-1, 1)) for k in range(100)]
        rows += [(1, 0, w, lo, lo + round(t * SEC), y) for t, y in samples]
        scored.append((1, 0, w, lo, sum(y for _, y in samples) / 100, prediction))
        steps = 0.0 if rate is None or prediction == 3.0 else 5 * brute_rate(samples)
        expected.setdefault(w // 3, []).append((prediction != 3.0, steps))
        assert rate is None or brute_rate(samples) == rate
    scored.append((2, 0, 0, 0, 1.0, 2.0))
    readings = spark.createDataFrame(rows, "user_id long, session_id int, window_idx int, window_lo long, timestamp long, acc_y double")
    windows = spark.createDataFrame(scored, "user_id long, session_id int, window_idx int, window_lo long, mean_y double, prediction double")
    found = {(r["user_id"], r["day"].day - 1): tuple(r)[2:] for r in live.count_daily_steps(readings, windows).collect()}
    assert found.pop((2, 0)) == (1, 0, 0.0, None)
    for day, parts in expected.items():
        moving, steps = sum(m for m, _ in parts), sum(s for _, s in parts)
        assert found.pop((1, day)) == (3, moving, pytest.approx(steps), pytest.approx(steps / (5 * moving)))
    assert not found


def test_exact_quantile(spark):
    rng = random.Random(4)
    for values in ([rng.expovariate(1) ** 9 for _ in range(777)], [2.0] * 50 + [3.0], [0.0, 5e-324, 1e308], [7.5], [1.0, float("nan"), None]):
        rows = spark.createDataFrame([(v,) for v in values], "d double")
        ranked = sorted(v for v in values if v is not None and v == v)
        n = sum(v is not None for v in values)
        for share, rank in (("0.99", -(-99 * n // 100)), ("0.5", -(-n // 2)), ("0.001", 1)):
            if rank <= len(ranked):
                assert familiarity.exact_quantile(rows, "d", share) == ranked[rank - 1]
    assert familiarity.exact_quantile(rows.limit(0), "d", "0.99") is None


def test_unfamiliar_windows(spark):
    """Walking lies around (0, 0), sitting around (10, 10); one feature of sitting never varies and is left out."""
    train = [("Walking", float(k % 5 - 2), float(k % 3 - 1)) for k in range(150)] + [("Sitting", 10.0 + k % 2, 10.0) for k in range(50)]
    training = feature_rows(spark, train + [("Jogging", 500.0, 500.0)])  # a single window has no spread
    windows = feature_rows(spark, [(1, 0.0, 0.0), (2, 10.5, 99.0), (3, 5.0, 0.0), (4, -50.0, 0.0)], "k long")
    found = {r["k"]: (r["nearest_activity"], r["distance"], r["unfamiliar"]) for r in familiarity.flag_unfamiliar(windows, training).collect()}
    assert found[1] == ("Walking", pytest.approx(0, abs=1e-9), False)
    assert found[2] == ("Sitting", pytest.approx(0, abs=1e-9), False)
    assert found[3][0] == "Walking" and found[3][2] and found[4][2]
    deviation = math.sqrt(sum((k % 5 - 2) ** 2 for k in range(150)) / 149)
    assert found[3][1] == pytest.approx(5 / deviation / math.sqrt(2))
    alone = familiarity.flag_unfamiliar(windows, feature_rows(spark, [("Walking", 1.0, 1.0)])).collect()
    assert {(r["nearest_activity"], r["distance"], r["unfamiliar"]) for r in alone} == {(None, None, None)}


def test_observed_windows_teach_the_tree(spark, scratch):
    """The readings know no sitting; observers saw it in ten live sessions."""
    key = "user_id long, session_id int, label double"
    split = feature_rows(spark, [(1, 0, float(k % 2), float(k % 2), 0.0) for k in range(40)], key)
    observed = feature_rows(spark, [(u, s, 3.0, 9.0, 9.0) for u in (5, 6) for s in range(5) for _ in range(4)], key)
    run = lambda rows, side: live.learn_from_windows(rows.withColumn("split", F.lit(side)), observed, f"{scratch}/{side}").collect()
    current, extended = run(split, "train")
    assert (current["error"], extended["error"], current["train_rows"]) == (1.0, 0.0, 40)
    assert extended["train_rows"] - 40 == 24 and current["test_rows"] == extended["test_rows"] == 16
    assert run(split, "test") == []
    nobody = live.learn_from_windows(split.withColumn("split", F.lit("train")), observed.limit(0), f"{scratch}/none").collect()
    assert [tuple(r) for r in nobody] == [("current", 40, 0, None), ("extended", 40, 0, None)]
