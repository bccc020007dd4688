"""Streams give the same final tables whatever the micro-batches and restarts.

Live and upload rows are split into several files in arrival order; a stream
that reads one file per micro-batch, stopped and restarted half way, must end
with the same rows as one batch over everything.
"""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strideframe.streaming import landing as landing_stream
from strideframe.streaming import live as live_stream

ROUND = 9


def canon(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, ROUND) if isinstance(v, float) and v == v else v for v in r))
    return sorted(out, key=repr)


def split_files(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, named so they sort."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp{i:03d}")
        for name in os.listdir(f"{folder}/tmp{i:03d}"):
            if name.endswith(".parquet"):
                os.link(f"{folder}/tmp{i:03d}/{name}", f"{folder}/part{i:03d}.parquet")


@pytest.fixture(scope="module")
def live_rows(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "live_readings.parquet"))


def run_live(spark, src, base, cfg_kwargs, per_trigger=1):
    cfg = live_stream.LiveConfig(out_dir=f"{base}/out", **cfg_kwargs)
    q = live_stream.run_live_stream(spark, src, f"{base}/ckpt", cfg, file_glob="part*.parquet",
                                    max_files_per_trigger=per_trigger)
    q.awaitTermination()
    live_stream.finish_live(spark, cfg)
    return cfg


def test_live_streams_do_not_depend_on_batches(spark, live_rows, tmp_path):
    many, one = tmp_path / "many", tmp_path / "one"
    many.mkdir()
    one.mkdir()
    split_files(spark, live_rows, "arrived_at", 6, str(many))
    split_files(spark, live_rows, "arrived_at", 1, str(one))
    kwargs = dict(late_stats=True, windows=True, sessions=True)
    a = run_live(spark, str(many), str(tmp_path / "a"), kwargs)
    b = run_live(spark, str(one), str(tmp_path / "b"), kwargs, per_trigger=None)
    assert canon(live_stream.deduped_live(spark, a)) == canon(live_stream.deduped_live(spark, b))
    assert canon(live_stream.live_sessions(spark, a)) == canon(live_stream.live_sessions(spark, b))
    assert canon(live_stream.live_windows(spark, a)) == canon(live_stream.live_windows(spark, b))
    assert canon(live_stream.delay_stats(spark, a)) == canon(live_stream.delay_stats(spark, b))
    assert live_stream.live_windows(spark, a).count() > 0


def test_live_stream_survives_restart(spark, live_rows, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    staging = tmp_path / "staging"
    staging.mkdir()
    split_files(spark, live_rows, "arrived_at", 4, str(staging))
    names = sorted(n for n in os.listdir(staging) if n.endswith(".parquet"))
    for n in names[:2]:
        os.link(staging / n, src / n)
    cfg = live_stream.LiveConfig(out_dir=str(tmp_path / "out"), sessions=True, windows=True)
    q = live_stream.run_live_stream(spark, str(src), str(tmp_path / "ckpt"), cfg, file_glob="part*.parquet",
                                    max_files_per_trigger=1)
    q.awaitTermination()
    for n in names[2:]:
        os.link(staging / n, src / n)
    q = live_stream.run_live_stream(spark, str(src), str(tmp_path / "ckpt"), cfg, file_glob="part*.parquet",
                                    max_files_per_trigger=1)
    q.awaitTermination()
    live_stream.finish_live(spark, cfg)
    whole = tmp_path / "whole"
    whole.mkdir()
    split_files(spark, live_rows, "arrived_at", 1, str(whole))
    ref = run_live(spark, str(whole), str(tmp_path / "ref"), dict(sessions=True, windows=True), per_trigger=None)
    assert canon(live_stream.deduped_live(spark, cfg)) == canon(live_stream.deduped_live(spark, ref))
    assert canon(live_stream.live_windows(spark, cfg)) == canon(live_stream.live_windows(spark, ref))


def test_landing_stream_ingests_each_line_once(spark, data_root, tmp_path):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "landing_lines.parquet"))
    src = tmp_path / "src"
    src.mkdir()
    split_files(spark, lines, "file_name", 5, str(src))
    q = landing_stream.run_landing_stream(spark, str(src), str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                          file_glob="part*.parquet", max_files_per_trigger=2)
    q.awaitTermination()
    q = landing_stream.run_landing_stream(spark, str(src), str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                          file_glob="part*.parquet", max_files_per_trigger=2)
    q.awaitTermination()
    from strideframe.sources.landing import parse_landing_lines

    got = landing_stream.ingested_readings(spark, str(tmp_path / "out"))
    assert canon(got) == canon(parse_landing_lines(lines))


def test_stream_jobs_read_tables_stored_as_folders(spark, data_root, tmp_path):
    from strideframe.plans.streams import stream_dedupe_live

    tables = tmp_path / "tables"
    live = spark.read.parquet(os.path.join(data_root, "sf0.001", "live_readings.parquet"))
    live.repartition(3).write.parquet(str(tables / "live_readings.parquet"))
    assert stream_dedupe_live(spark, str(tables)).count() > 0


def test_stream_predictions_equal_batch_scoring(spark, data_root, live_rows, tmp_path):
    from strideframe.operators import models
    from strideframe.plans.training import fit_tree_to

    tree = fit_tree_to(spark, os.path.join(data_root, "sf0.001"), str(tmp_path / "tree"))
    src = tmp_path / "src"
    src.mkdir()
    split_files(spark, live_rows, "arrived_at", 3, str(src))
    cfg = run_live(spark, str(src), str(tmp_path / "run"), dict(windows=True, model_path=tree))
    streamed = live_stream.live_windows(spark, cfg)
    features = streamed.drop("prediction")
    batch = models.score(models.load_model(tree), features)
    assert canon(streamed.select("user_id", "window_lo", "prediction")) == \
        canon(batch.select("user_id", "window_lo", "prediction"))
    assert streamed.count() > 0
