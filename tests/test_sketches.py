"""Approximate summaries stay within their stated error bounds against exact answers."""

import os

import numpy as np
import pandas as pd
import pytest

from strideframe.operators import cleaning, sketches
from strideframe.plans import sketches as sketch_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def rank_ok(values, q, got, tol):
    v = np.sort(np.asarray(values))
    n = len(v)
    exact_rank = q * n
    lo = np.searchsorted(v, got, side="left")
    hi = np.searchsorted(v, got, side="right")
    assert hi > lo, "returned value must be an input value"
    return min(abs(r - exact_rank) for r in range(lo, hi + 1)) <= tol * n + 1


def test_interval_quantiles_are_within_one_percent(spark, folder):
    from strideframe.plans.windows import timestamp_deltas

    deltas = timestamp_deltas(spark, folder).toPandas()
    got = sketch_jobs.approx_sampling_interval_quantiles(spark, folder).toPandas()
    for _, r in got.iterrows():
        d = deltas[(deltas.user_id == r.user_id) & (deltas.activity == r.activity)].delta
        assert r.n_deltas == len(d)
        assert r.p50 <= r.p95 <= r.p99
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert rank_ok(d, q, r[col], 0.01)


def test_axis_quantiles_are_within_a_tenth_of_a_percent(spark, folder):
    clean = cleaning.validate_readings(spark.read.parquet(f"{folder}/readings.parquet")).toPandas()
    got = sketches.axis_quantiles(cleaning.validate_readings(spark.read.parquet(f"{folder}/readings.parquet")))
    for r in got.collect():
        v = clean[clean.activity == r.activity][f"acc_{r.axis}"]
        assert r.n == len(v) and r.q01 <= r.q50 <= r.q99
        for q, col in ((0.01, "q01"), (0.5, "q50"), (0.99, "q99")):
            assert rank_ok(v, q, r[col], 0.001)


def test_daily_distinct_estimates(spark, folder):
    raw = pd.read_parquet(f"{folder}/readings.parquet")
    raw["day"] = raw.loaded_at.dt.tz_convert("UTC").dt.date
    exact = raw.fillna({"activity": "<null>"}).groupby(["day", "activity"]).apply(
        lambda g: len(g[["user_id", "timestamp", "acc_x", "acc_y", "acc_z"]].astype(str).drop_duplicates()),
        include_groups=False,
    )
    got = sketch_jobs.approx_daily_distinct_readings(spark, folder).toPandas()
    got["activity"] = got.activity.fillna("<null>")
    good = 0
    for _, r in got.iterrows():
        e = exact[(r.day, r.activity)]
        assert r.n_distinct <= r.n_rows
        good += abs(r.n_distinct - e) <= 0.05 * e
    assert good >= 0.95 * len(got)
