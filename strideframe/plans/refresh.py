"""Refresh the start-anchored feature table after correction batches, touching only changed series.

State lives in one folder:

* ``base/v=<n>``: the stored readings, one current version per key, as of step n;
* ``series/v=<n>``: a digest of each series' stored rows, which tells where rows landed since;
* ``readings/v=<n>``: the merged readings after step n; before any batch, the base is the merged table;
* ``features/v=<n>``: the feature table after step n (``v=0`` before any batch);
* ``landings`` and ``applied``: the ledgers of steps that took in landed rows, and of
  applied batch ids with the step that applied them.

A call first takes in readings that landed since the last one, then pending batches.

A step merges every batch applied so far into ``base`` (so applying batches
at once, one by one or across restarts gives the same readings: the latest
change per key wins either way), recomputes features for the series its
batches touch, keeps all other series' rows from the previous step, and
records its batches in the ledger last. A stop before the ledger write
repeats the step, overwriting its half-written folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, merge
from ..sources.tables import table
from ..workspace import new_dir, path_exists
from .features import compute_feature_table

SERIES = ["user_id", "activity"]


def _start_features(readings: DataFrame) -> DataFrame:
    return compute_feature_table(readings, ("start",)).drop("anchor")


def _series_digests(readings: DataFrame) -> DataFrame:
    """Per series a row count and a digest of its stored rows; only sums, combined map-side."""
    digest = F.sum(F.xxhash64(*readings.columns).cast("decimal(38,0)")).alias("digest")
    return readings.groupBy(*SERIES).agg(F.count("*").alias("n"), digest)


def _changed_series(now: DataFrame, before: DataFrame) -> DataFrame:
    """Series that are new, gone or hold other rows than before."""
    alike = [F.col(f"now.{c}").eqNullSafe(F.col(f"old.{c}")) for c in SERIES]
    both = now.alias("now").join(before.alias("old"), alike, "full_outer")
    other = ~(F.col("now.n").eqNullSafe(F.col("old.n")) & F.col("now.digest").eqNullSafe(F.col("old.digest")))
    return both.where(other).select(*(F.coalesce(f"now.{c}", f"old.{c}").alias(c) for c in SERIES)).distinct()


def _take_landed(readings: DataFrame, updates: DataFrame, state_dir: str) -> tuple[int, int]:
    """Bring the state up to the readings as they are now; returns the latest version and the base's.

    When rows landed since the last call, the base is written anew, the batches
    applied so far are merged into it again, and only the changed series' features are
    computed. The ``landings`` ledger is written last.
    """
    spark = readings.sparkSession
    landings, ledger = _ledger(spark, state_dir, "landings"), _ledger(spark, state_dir)
    base_version = landings.agg(F.max("version")).first()[0] if landings is not None else None
    version = max([base_version or 0] + ([ledger.agg(F.max("version")).first()[0] or 0] if ledger is not None else []))
    v = 0 if base_version is None else version + 1
    digests = f"{state_dir}/series/v={v}"
    _series_digests(readings).write.mode("overwrite").parquet(digests)
    now = spark.read.parquet(digests)
    if base_version is not None:
        changed = _changed_series(now, spark.read.parquet(f"{state_dir}/series/v={base_version}"))
        if changed.isEmpty():
            return version, base_version
    cleaning.upsert_readings(readings).write.mode("overwrite").parquet(f"{state_dir}/base/v={v}")
    merged = spark.read.parquet(f"{state_dir}/base/v={v}")
    if ledger is not None:
        merged = merge.apply_changes(merged, updates.join(ledger.select("batch_id"), "batch_id", "left_semi"))
        merged.write.mode("overwrite").parquet(f"{state_dir}/readings/v={v}")
        merged = spark.read.parquet(f"{state_dir}/readings/v={v}")
    if base_version is None:
        features = _start_features(merged)
    else:
        kept = spark.read.parquet(f"{state_dir}/features/v={version}").join(changed, SERIES, "left_anti")
        features = kept.unionByName(_start_features(merged.join(changed, SERIES, "left_semi")))
    features.write.mode("overwrite").parquet(f"{state_dir}/features/v={v}")
    spark.createDataFrame([(v,)], "version int").coalesce(1).write.mode("append").parquet(f"{state_dir}/landings")
    return v, v


def _ledger(spark: SparkSession, state_dir: str, name: str = "applied") -> DataFrame | None:
    path = f"{state_dir}/{name}"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def refresh_features(readings: DataFrame, updates: DataFrame, state_dir: str, one_batch_per_step: bool = False,
                     max_steps: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply pending correction batches in ``loaded_at`` order; return (features, merged readings).

    By default all pending batches form one step; ``one_batch_per_step``
    applies them one at a time. ``max_steps`` stops early (as an interrupted
    run would); calling again resumes from the ledger.
    """
    spark = readings.sparkSession
    version, base_version = _take_landed(readings, updates, state_dir)
    base = spark.read.parquet(f"{state_dir}/base/v={base_version}")
    ledger = _ledger(spark, state_dir)
    pending = updates
    if ledger is not None:
        pending = updates.join(ledger.select("batch_id"), "batch_id", "left_anti")
    # One row per pending batch: the list is as long as the number of batches, not rows.
    order = pending.groupBy("batch_id").agg(F.min("loaded_at").alias("t")).orderBy("t", "batch_id").collect()
    batch_order = [r["batch_id"] for r in order]
    steps = [[b] for b in batch_order] if one_batch_per_step else ([batch_order] if batch_order else [])
    if max_steps is not None:
        steps = steps[:max_steps]
    applied = ledger.select("batch_id") if ledger is not None else None
    for step in steps:
        v = version + 1
        step_ids = spark.createDataFrame([(b,) for b in step], "batch_id long")
        so_far = step_ids if applied is None else applied.unionByName(step_ids)
        changes = updates.join(so_far, "batch_id", "left_semi")
        merged = merge.apply_changes(base, changes)
        merged.write.mode("overwrite").parquet(f"{state_dir}/readings/v={v}")
        merged = spark.read.parquet(f"{state_dir}/readings/v={v}")
        # Written, as Spark then knows how few series there are and need not shuffle the readings to find theirs.
        series_dir = new_dir(spark, "touched-series")
        merge.touched_series(updates.join(step_ids, "batch_id", "left_semi")).write.parquet(series_dir)
        touched = spark.read.parquet(series_dir)
        fresh = _start_features(merged.join(touched, SERIES, "left_semi"))
        kept = spark.read.parquet(f"{state_dir}/features/v={version}").join(touched, SERIES, "left_anti")
        kept.unionByName(fresh).write.mode("overwrite").parquet(f"{state_dir}/features/v={v}")
        step_ids.withColumn("version", F.lit(v)).write.mode("append").parquet(f"{state_dir}/applied")
        applied = so_far
        version = v
    feats = spark.read.parquet(f"{state_dir}/features/v={version}")
    return feats, base if applied is None else spark.read.parquet(f"{state_dir}/readings/v={version}")


def incremental_feature_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Feature table of the merged readings, refreshed batch by batch for touched series only."""
    state = state_dir or new_dir(spark, "feature-refresh")
    feats, _ = refresh_features(table(spark, tables_dir, "readings"), table(spark, tables_dir, "reading_updates"),
                                state)
    return feats


def uncorrected_features(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """Start-anchored features of the readings without any correction, after a refresh with this state.

    The refresh has computed them if no reading landed since its first step; else they are computed here.
    """
    if _ledger(spark, state_dir, "landings").agg(F.max("version")).first()[0] == 0:
        return spark.read.parquet(f"{state_dir}/features/v=0")
    return _start_features(table(spark, tables_dir, "readings"))
