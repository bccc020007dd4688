"""Filling of dropped samples against a plain loop; readings are made up for the test."""

import datetime as dt
import random

import pytest

from strideframe.plans.features import compute_feature_table, repaired_features
from strideframe.sources.tables import FEATURE_COLUMNS

MS = 1_000_000
PERIOD = 50 * MS
READING = "user_id long, activity string, timestamp long, acc_x double, acc_y double, acc_z double, loaded_at timestamp"


def plain_fill(rows):
    """Missing samples between neighbours at most 100 ms apart."""
    out = []
    for (t1, *a), (t2, *b) in zip(rows, rows[1:]):
        d = t2 - t1
        k = (2 * d + PERIOD) // (2 * PERIOD) - 1
        if d <= 100 * MS:
            for i in range(1, k + 1):
                t = t1 + i * d // (k + 1)
                out.append((t, *(x + (y - x) * (t - t1) / d for x, y in zip(a, b))))
    return out


@pytest.mark.parametrize("chunk_ns", [3_600_000 * MS, 1_300 * MS])
def test_repaired_windows(spark, chunk_ns):
    rng = random.Random(8)
    ts, rows = 0, []
    for _ in range(600):
        ts += rng.choice([50, 50, 50, 50, 74, 75, 99, 100, 101 if rng.random() < 0.05 else 50]) * MS
        rows.append((ts, rng.uniform(-9, 9), rng.uniform(-9, 9), rng.uniform(-9, 9)))
    as_readings = lambda rows: spark.createDataFrame([(1, "Walking", *r, dt.datetime(2026, 1, 1)) for r in rows], READING)
    found = repaired_features(as_readings(rows), chunk_ns=chunk_ns).collect()
    key = lambda r: (r["session_id"], r["window_idx"])
    recorded = {key(r): r for r in compute_feature_table(as_readings(rows), ("start",)).collect()}
    # Filled samples never stand at a session's edge, so they leave its windows as they are.
    full = {key(r): r for r in compute_feature_table(as_readings(sorted(rows + plain_fill(rows))), ("start",)).collect()}
    assert len(found) == 2 * len(recorded) and recorded.keys() == full.keys()
    for r in found:
        other = (full if r["repaired"] else recorded)[key(r)]
        assert [r[c] for c in FEATURE_COLUMNS] == pytest.approx([other[c] for c in FEATURE_COLUMNS])
        low = other["window_lo"]
        inside = sum(low <= t < low + 5000 * MS for t, *_ in plain_fill(rows))
        assert r["n_filled"] == (inside if r["repaired"] else 0)
    assert any(r["n_filled"] for r in found)
