"""Live readings as a stream: deduplication, sessions, window features, predictions, delays.

Every micro-batch is handled by ``foreachBatch``:

* Delay statistics per subject and arrival hour are written as partial
  aggregates per batch and summed when read. A row is a retry when its key
  already arrived at an earlier time; the first arrival of every key is kept
  in a ``firsts`` table partitioned by sample day, so a batch only reads the
  days it contains.
* Deduplication keeps, per ``(user_id, timestamp)``, the earliest in-time
  delivery (ties: axes sorting last) and emits it once; earlier output of the
  same days is the state. Rows that arrived at the latest instant seen so far
  are held back, as the next batch may bring others of the same instant.
* Sessions are recomputed only for each active subject's open tail: rows
  after the end of the subject's last final session. A session is final once
  ``max arrival - late limit`` has passed its end plus the gap, because no
  in-time row can then touch it. Final sessions are written once, and their
  windows, features and predictions are emitted once. ``finish_live`` emits
  what is held back and makes every remaining session final when the input has
  ended. Should the stream read more after all, that output no longer counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import params
from ..functions.values import AXES, floor_div, is_finite, timestamp_to_epoch_ns, utc_hour
from ..operators import features as feat
from ..operators import models
from ..operators import segment as seg_ops
from ..operators.live import first_deliveries, too_late
from ..sources.tables import FEATURE_COLUMNS
from .sinks import read_batches, write_batch

LIVE_SCHEMA = "user_id long, timestamp long, acc_x double, acc_y double, acc_z double, arrived_at timestamp"
LIVE_SCHEMA_COLS = ["user_id", "timestamp", "acc_x", "acc_y", "acc_z", "arrived_at"]
DAY_NS = 86_400_000_000_000
DEDUP_SCHEMA = LIVE_SCHEMA + ", batch long, day long"
#: Output of ``finish_live`` is kept under this number plus that of the last batch before it.
FLUSH_BATCH = 1 << 40


@dataclass
class LiveConfig:
    """Which results the live stream maintains, and its parameters."""

    out_dir: str
    dedupe: bool = True
    late_stats: bool = False
    sessions: bool = False
    windows: bool = False
    model_path: str | None = None
    late_ns: int = params.LIVE_LATE_NS
    gap: int = params.GAP_NS
    window: int = params.WINDOW_NS

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"


def _in_days(df: DataFrame, days: list[int]) -> DataFrame:
    return df.filter(F.col("day").isin(days))


def _delay_stats(b: DataFrame, batch_id: int, cfg: LiveConfig, days: list[int]) -> None:
    spark = b.sparkSession
    key = ["user_id", "timestamp"]
    batch_first = b.groupBy(*key).agg(F.min("arrived_at").alias("_bmin"))
    prior = read_batches(spark, cfg.path("firsts"), "user_id long, timestamp long, first_at timestamp, "
                         "batch long, day long", before=batch_id)
    firsts = batch_first
    if prior is not None:
        prior = _in_days(prior, days).select(*key, "first_at")
        firsts = batch_first.join(prior, key, "left")
    else:
        firsts = firsts.withColumn("first_at", F.lit(None).cast("timestamp"))
    firsts = firsts.withColumn("_kmin", F.least(F.col("_bmin"), F.coalesce(F.col("first_at"), F.col("_bmin"))))
    rows = b.join(firsts.select(*key, "_kmin"), key, "inner")
    delay_ns = timestamp_to_epoch_ns(F.col("arrived_at")) - F.col("timestamp")
    stats = rows.groupBy("user_id", utc_hour(F.col("arrived_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(too_late(cfg.late_ns), 1)).alias("n_too_late"),
        F.count(F.when(F.col("_kmin") < F.col("arrived_at"), 1)).alias("n_retries"),
        F.max(delay_ns.cast("double") / F.lit(1e9)).alias("max_delay_s"),
    )
    write_batch(stats, cfg.path("delays"), batch_id)
    new_keys = firsts.filter(F.col("first_at").isNull()).select(
        *key, F.col("_bmin").alias("first_at"), floor_div(F.col("timestamp"), DAY_NS).alias("day")
    )
    write_batch(new_keys, cfg.path("firsts"), batch_id, ("day",))


def _dedupe(spark: SparkSession, b: DataFrame | None, batch_id: int, cfg: LiveConfig, max_arrived_ns: int | None) -> None:
    """Emit first deliveries of the batch and of the rows held back before it.

    Rows that arrived at ``max_arrived_ns`` are held back; None emits all.
    """
    key = ["user_id", "timestamp"]
    rows = None if b is None else b.filter(~too_late(cfg.late_ns)).select(*LIVE_SCHEMA_COLS)
    _, last_batch = _latest_progress(spark, cfg, batch_id)
    held = read_batches(spark, cfg.path("held"), LIVE_SCHEMA + ", batch long")
    if held is not None and last_batch is not None:
        held = held.filter(F.col("batch") == F.lit(last_batch)).select(*LIVE_SCHEMA_COLS)
        rows = held if rows is None else rows.unionByName(held)
    if rows is None:
        return
    if max_arrived_ns is not None:
        newest = timestamp_to_epoch_ns(F.col("arrived_at")) >= F.lit(max_arrived_ns)
        write_batch(rows.filter(newest), cfg.path("held"), batch_id)
        rows = rows.filter(~newest)
    best = first_deliveries(rows).select(*LIVE_SCHEMA_COLS).withColumn("day", floor_div(F.col("timestamp"), DAY_NS))
    prior = read_batches(spark, cfg.path("dedup"), DEDUP_SCHEMA, before=min(batch_id, FLUSH_BATCH))
    if prior is not None:
        days = [r["day"] for r in best.select("day").distinct().collect()]
        best = best.join(_in_days(prior, days).select(*key), key, "left_anti").select(*best.columns)
    write_batch(best, cfg.path("dedup"), batch_id, ("day",))


def _new_users(spark: SparkSession, batch_id: int, cfg: LiveConfig) -> DataFrame | None:
    """Subjects with usable readings emitted in this batch, and the time of their first."""
    new = read_batches(spark, cfg.path("dedup"), DEDUP_SCHEMA)
    if new is None:
        return None
    usable = is_finite(F.col("acc_x")) & is_finite(F.col("acc_y")) & is_finite(F.col("acc_z"))
    return new.filter((F.col("batch") == F.lit(batch_id)) & usable).groupBy("user_id").agg(
        F.min("timestamp").alias("_first_ts")
    )


def _latest_progress(spark: SparkSession, cfg: LiveConfig, before: int) -> tuple[int | None, int | None]:
    """The latest arrival in all batches before ``before``, and the number of the last one."""
    p = read_batches(spark, cfg.path("progress"), "max_arrived_ns long, batch long", before=before)
    if p is None:
        return None, None
    row = p.agg(F.max("max_arrived_ns").alias("m"), F.max("batch").alias("b")).first()
    return row["m"], row["b"]


def _advance_sessions(spark: SparkSession, batch_id: int, cfg: LiveConfig, new_users: DataFrame | None,
                      watermark_ns: int | None) -> None:
    """Re-segment the open tails of active subjects and emit what became final."""
    _, last_batch = _latest_progress(spark, cfg, batch_id)
    pending = None
    # Every subject's rows after its last final session are in the previous
    # step's open tails or in this batch, so nothing earlier needs reading.
    bounds = []
    if last_batch is not None:
        pend = read_batches(spark, cfg.path("pending"), "user_id long, batch long")
        if pend is not None:
            pending = pend.filter(F.col("batch") == F.lit(last_batch)).select("user_id")
        tails = read_batches(spark, cfg.path("tails"), "user_id long, start_ts long, end_ts long, "
                             "n_readings long, batch long")
        if tails is not None:
            bounds.append(tails.filter(F.col("batch") == F.lit(last_batch)).agg(F.min("start_ts")).first()[0])
    if new_users is not None:
        bounds.append(new_users.agg(F.min("_first_ts")).first()[0])
        new_users = new_users.select("user_id")
    bounds = [b for b in bounds if b is not None]
    users = new_users
    if pending is not None:
        users = pending if users is None else users.unionByName(pending).distinct()
    if users is None or not bounds:
        return
    lower = min(bounds)
    finals = read_batches(spark, cfg.path("final_sessions"),
                          "user_id long, start_ts long, end_ts long, n_readings long, batch long",
                          before=min(batch_id, FLUSH_BATCH))
    dedup = read_batches(spark, cfg.path("dedup"), DEDUP_SCHEMA)
    if dedup is None:
        return
    dedup = dedup.filter((F.col("batch") < F.lit(min(batch_id, FLUSH_BATCH))) | (F.col("batch") == F.lit(batch_id)))
    dedup = dedup.filter((F.col("day") >= F.lit(lower // DAY_NS)) & (F.col("timestamp") >= F.lit(lower)))
    clean = dedup.filter(is_finite(F.col("acc_x")) & is_finite(F.col("acc_y")) & is_finite(F.col("acc_z")))
    active = users.select("user_id").distinct()
    if finals is not None:
        tail_start = finals.join(active, "user_id", "inner").groupBy("user_id").agg(
            F.max("end_ts").alias("_tail_after")
        )
        active = active.join(tail_start, "user_id", "left")
    else:
        active = active.withColumn("_tail_after", F.lit(None).cast("long"))
    rows = clean.join(active, "user_id", "inner").filter(
        F.col("_tail_after").isNull() | (F.col("timestamp") > F.col("_tail_after"))
    ).select("user_id", "timestamp", *AXES)
    seg = seg_ops.segment(rows, ("user_id",), cfg.gap).persist()
    try:
        sessions = seg.groupBy("user_id", "session_start", "session_end").agg(
            F.count(F.lit(1)).alias("n_readings")
        ).select("user_id", F.col("session_start").alias("start_ts"), F.col("session_end").alias("end_ts"),
                 "n_readings")
        if watermark_ns is None:
            is_final = F.lit(True)
        else:
            is_final = (F.col("end_ts") + F.lit(cfg.gap)) < F.lit(watermark_ns)
        final_now = sessions.filter(is_final)
        write_batch(final_now, cfg.path("final_sessions"), batch_id)
        write_batch(sessions.filter(~is_final), cfg.path("tails"), batch_id)
        write_batch(sessions.filter(~is_final).select("user_id").distinct(), cfg.path("pending"), batch_id)
        write_batch(users.select("user_id").distinct(), cfg.path("processed"), batch_id)
        if cfg.windows:
            final_rows = seg.filter(
                (F.col("session_end") + F.lit(cfg.gap)) < F.lit(watermark_ns) if watermark_ns is not None
                else F.lit(True)
            )
            assigned = seg_ops.assign_start(final_rows, cfg.window, ("user_id",))
            f = feat.window_features(assigned, ["user_id", "session_id", "window_idx"])
            f = f.select("user_id", "window_lo", *FEATURE_COLUMNS)
            if cfg.model_path:
                f = models.score(models.load_model(cfg.model_path), f)
            write_batch(f, cfg.path("windows"), batch_id)
    finally:
        seg.unpersist()


def _live_batch(cfg: LiveConfig):
    def handle(b: DataFrame, batch_id: int) -> None:
        spark = b.sparkSession
        b = b.persist()
        try:
            day_rows = b.select(floor_div(F.col("timestamp"), DAY_NS).alias("d")).distinct().collect()
            days = [r["d"] for r in day_rows]
            if not days:
                return
            if cfg.late_stats:
                _delay_stats(b, batch_id, cfg, days)
            if not (cfg.dedupe or cfg.sessions or cfg.windows):
                return
            prev_max, _ = _latest_progress(spark, cfg, batch_id)
            batch_max = b.agg(F.max(timestamp_to_epoch_ns(F.col("arrived_at")))).first()[0]
            arrivals = [x for x in (prev_max, batch_max) if x is not None]
            if not arrivals:  # without an arrival time no row is known to be in time
                return
            max_arr = max(arrivals)
            _dedupe(spark, b, batch_id, cfg, max_arr)
            if cfg.sessions or cfg.windows:
                _advance_sessions(spark, batch_id, cfg, _new_users(spark, batch_id, cfg), max_arr - cfg.late_ns)
            write_batch(spark.createDataFrame([(max_arr,)], "max_arrived_ns long"), cfg.path("progress"), batch_id)
        finally:
            b.unpersist()

    return handle


def run_live_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, cfg: LiveConfig,
                    file_glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                    available_now: bool = True):
    """Start the live stream over Parquet files of live readings arriving in ``source_dir``."""
    reader = spark.readStream.schema(LIVE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    w = reader.parquet(source_dir).writeStream.foreachBatch(_live_batch(cfg)).option(
        "checkpointLocation", checkpoint_dir
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def finish_live(spark: SparkSession, cfg: LiveConfig) -> None:
    """Input has ended: emit rows held back, make every open session final and emit its windows.

    It may be repeated, also after the stream was started again and has read more.
    """
    _, last_batch = _latest_progress(spark, cfg, FLUSH_BATCH)
    if last_batch is None:
        return
    batch_id = FLUSH_BATCH + last_batch
    _dedupe(spark, None, batch_id, cfg, None)
    if cfg.sessions or cfg.windows:
        _advance_sessions(spark, batch_id, cfg, _new_users(spark, batch_id, cfg), None)


def _results(spark: SparkSession, cfg: LiveConfig, name: str, schema: str | None = None) -> DataFrame | None:
    """An output table, without what ``finish_live`` wrote before the stream read more."""
    df = read_batches(spark, cfg.path(name), schema)
    if df is None:
        return None
    _, last_batch = _latest_progress(spark, cfg, FLUSH_BATCH)
    return df.filter((F.col("batch") < F.lit(FLUSH_BATCH)) | (F.col("batch") == F.lit(FLUSH_BATCH + (last_batch or 0))))


def deduped_live(spark: SparkSession, cfg: LiveConfig) -> DataFrame:
    """Readings emitted by the deduplicating stream, each once."""
    df = _results(spark, cfg, "dedup", DEDUP_SCHEMA)
    if df is None:
        return spark.createDataFrame([], LIVE_SCHEMA)
    return df.select(*LIVE_SCHEMA_COLS)


def live_sessions(spark: SparkSession, cfg: LiveConfig) -> DataFrame:
    """Final sessions plus each subject's latest open sessions."""
    schema = "user_id long, start_ts long, end_ts long, n_readings long, batch long"
    finals = _results(spark, cfg, "final_sessions", schema)
    out = finals.select("user_id", "start_ts", "end_ts", "n_readings") if finals is not None else \
        spark.createDataFrame([], "user_id long, start_ts long, end_ts long, n_readings long")
    tails = _results(spark, cfg, "tails", schema)
    processed = _results(spark, cfg, "processed", "user_id long, batch long")
    if tails is not None and processed is not None:
        latest = processed.groupBy("user_id").agg(F.max("batch").alias("batch"))
        out = out.unionByName(tails.join(latest, ["user_id", "batch"], "inner").select(*out.columns))
    return out


def live_windows(spark: SparkSession, cfg: LiveConfig) -> DataFrame:
    """Window features (and predictions, when a model is configured) emitted so far."""
    df = _results(spark, cfg, "windows")
    if df is None:
        cols = ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
        return spark.createDataFrame([], f"user_id long, window_lo long, {cols}")
    return df.drop("batch")


def delay_stats(spark: SparkSession, cfg: LiveConfig) -> DataFrame:
    """Rows, too-late rows, retries and largest delay per subject and arrival hour."""
    df = read_batches(spark, cfg.path("delays"))
    schema = "user_id long, hour timestamp, n_rows long, n_too_late long, n_retries long, max_delay_s double"
    if df is None:
        return spark.createDataFrame([], schema)
    return df.groupBy("user_id", "hour").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_too_late").cast("long").alias("n_too_late"),
        F.sum("n_retries").cast("long").alias("n_retries"),
        F.max("max_delay_s").alias("max_delay_s"),
    )
