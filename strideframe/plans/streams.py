"""Streaming jobs run to the end of their input, returning the final result tables.

Each job streams one table file of a folder (selected with a file glob) and
stops when everything present has been read; the same functions of
``strideframe.streaming`` serve folders where new files keep arriving. A job that was
stopped goes on where it was when it is started again with the same ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import FEATURE_COLUMNS
from ..streaming import landing as landing_stream
from ..streaming import live as live_stream
from ..workspace import is_dir, new_dir, path_exists
from .training import fit_tree_to


def table_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file glob that stream the named table, stored as one file or as a folder."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_dir(spark, path):
        return path, "*.parquet"
    return tables_dir, f"{name}.parquet"


def stream_ingest_landing(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest ``landing_lines`` as a stream; every accepted line once, rejected lines quarantined."""
    base = out_dir or new_dir(spark, "landing-stream")
    source, glob = table_source(spark, tables_dir, "landing_lines")
    q = landing_stream.run_landing_stream(spark, source, f"{base}/out", f"{base}/checkpoint", file_glob=glob)
    q.awaitTermination()
    return landing_stream.ingested_readings(spark, f"{base}/out")


def _run_live(spark: SparkSession, tables_dir: str, cfg: live_stream.LiveConfig, base: str) -> None:
    source, glob = table_source(spark, tables_dir, "live_readings")
    q = live_stream.run_live_stream(spark, source, f"{base}/checkpoint", cfg, file_glob=glob)
    q.awaitTermination()
    live_stream.finish_live(spark, cfg)


def stream_dedupe_live(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live readings with retries and too-late rows removed, each reading emitted once."""
    base = out_dir or new_dir(spark, "live-dedupe")
    cfg = live_stream.LiveConfig(out_dir=f"{base}/out")
    _run_live(spark, tables_dir, cfg, base)
    return live_stream.deduped_live(spark, cfg)


def stream_live_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each subject's recording sessions maintained from the live stream."""
    base = out_dir or new_dir(spark, "live-sessions")
    cfg = live_stream.LiveConfig(out_dir=f"{base}/out", sessions=True)
    _run_live(spark, tables_dir, cfg, base)
    return live_stream.live_sessions(spark, cfg)


def stream_live_window_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Window features of live sessions, each window emitted once it can no longer change."""
    base = out_dir or new_dir(spark, "live-windows")
    cfg = live_stream.LiveConfig(out_dir=f"{base}/out", windows=True)
    _run_live(spark, tables_dir, cfg, base)
    return live_stream.live_windows(spark, cfg).select("user_id", "window_lo", *FEATURE_COLUMNS)


def stream_live_predictions(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """The saved tree's prediction for each live window as the stream arrives; a tree in ``out_dir`` is used again."""
    base = out_dir or new_dir(spark, "live-predictions")
    path = model_path or f"{base}/tree"
    if model_path is None and not path_exists(spark, path):
        fit_tree_to(spark, tables_dir, path)
    cfg = live_stream.LiveConfig(out_dir=f"{base}/out", windows=True, model_path=path)
    _run_live(spark, tables_dir, cfg, base)
    return live_stream.live_windows(spark, cfg).select("user_id", "window_lo", "prediction")


def stream_late_arrivals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live rows, too-late rows, retries and largest delay per subject and arrival hour."""
    base = out_dir or new_dir(spark, "live-delays")
    cfg = live_stream.LiveConfig(out_dir=f"{base}/out", dedupe=False, late_stats=True)
    _run_live(spark, tables_dir, cfg, base)
    return live_stream.delay_stats(spark, cfg)
