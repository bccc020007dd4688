"""Jobs over the readings table: cleaning, merging corrections, reports and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import params
from ..operators import cleaning, merge, reports, series
from ..sources.tables import READING_COLUMNS, table, to_reading_schema
from ..workspace import new_dir, path_exists


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "readings")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.validate_readings(_readings(spark, tables_dir))


def scan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored reading cast to the fixed six-column schema, values unchanged."""
    return to_reading_schema(_readings(spark, tables_dir))


def upsert_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading key, the most recently landed version."""
    return cleaning.upsert_readings(_readings(spark, tables_dir))


def validate_readings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean readings every downstream job uses, with the rejected ones set aside.

    Writes the current versions below ``out_dir`` in one pass: clean rows to
    ``versions/rejected=false``, the others with their ``reason`` to
    ``versions/rejected=true``, and the rows per reason to ``rejection_counts``.
    """
    base = out_dir or new_dir(spark, "validated")
    judged = cleaning.write_judged(_readings(spark, tables_dir), f"{base}/versions")
    counts = judged.filter("rejected").groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
    counts.write.parquet(f"{base}/rejection_counts")
    return judged.filter(~F.col("rejected")).select(*READING_COLUMNS)


def validate_readings_job(spark: SparkSession, tables_dir: str, out_path: str,
                          quarantine_path: str, overwrite: bool = False) -> DataFrame:
    """Write clean readings and the quarantined rejects; return the per-reason counts."""
    mode = "overwrite" if overwrite else "errorifexists"
    readings = _readings(spark, tables_dir)
    cleaning.validate_readings(readings).write.mode(mode).partitionBy("activity").parquet(out_path)
    return cleaning.quarantine_rejected(readings, quarantine_path, mode)


def rejection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected current versions per reason."""
    return cleaning.rejection_counts(_readings(spark, tables_dir))


def merge_updates(readings: DataFrame, updates: DataFrame, state_dir: str) -> DataFrame:
    """Apply correction batches to readings; return the merged table written in ``state_dir``.

    ``state_dir`` holds ``readings/v=<n>`` (the merged table after each run), rejected
    changes per run, the ``applied`` ledger of batch ids and, written last, ``runs`` with
    a digest of the readings that each run saw. A run merges every batch into the
    current version of the readings as they are now, so rows that landed since the
    last run are in, and the latest change per key wins however batches were split
    over runs. A rerun with no new batch and unchanged readings returns the current
    table.
    """
    spark = readings.sparkSession
    # One scan without a shuffle; landed rows change it, their order does not.
    seen = readings.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*readings.columns).cast("decimal(38,0)")).alias("digest")).first()
    ledger_path, runs_path = f"{state_dir}/applied", f"{state_dir}/runs"
    version, pending, last = 0, updates, None
    if path_exists(spark, runs_path):
        last = spark.read.parquet(runs_path).orderBy(F.desc("version")).first()
        version = last["version"]
        done = spark.read.parquet(ledger_path).where(F.col("version") <= version).select("batch_id")
        pending = updates.join(done, "batch_id", "left_anti")
    new_ids = pending.select("batch_id").distinct()
    if last is not None and (last["n"], last["digest"]) == (seen["n"], seen["digest"]) and new_ids.isEmpty():
        return spark.read.parquet(f"{state_dir}/readings/v={version}")
    v = version + 1
    merge.rejected_changes(pending).write.mode("overwrite").parquet(f"{state_dir}/rejected/v={v}")
    merged = merge.apply_changes(cleaning.upsert_readings(readings), updates)
    merged.write.mode("overwrite").parquet(f"{state_dir}/readings/v={v}")
    new_ids.withColumn("version", F.lit(v)).write.mode("append").parquet(ledger_path)
    run = spark.createDataFrame([(v, seen["n"], seen["digest"])], "version int, n long, digest decimal(38,0)")
    run.coalesce(1).write.mode("append").parquet(runs_path)
    return spark.read.parquet(f"{state_dir}/readings/v={v}")


def merge_reading_updates(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the correction batches of ``reading_updates`` into ``readings``; write and return it."""
    state = state_dir or new_dir(spark, "merged-readings")
    return merge_updates(_readings(spark, tables_dir), table(spark, tables_dir, "reading_updates"), state)


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading keys stored more than once and whether their versions disagree."""
    return reports.duplicate_key_report(_readings(spark, tables_dir))


def reading_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: rows and each kind of defect."""
    return reports.reading_quality_report(_readings(spark, tables_dir))


def label_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity texts that are not exact labels, with the label they match after folding."""
    return reports.label_variant_report(_readings(spark, tables_dir))


def select_cohort(spark: SparkSession, tables_dir: str, user_lo: int | None = None,
                  user_hi: int | None = None) -> DataFrame:
    """Clean readings of subjects in ``[user_lo, user_hi]`` (default all) and the six labels."""
    return series.select_cohort(_clean(spark, tables_dir), user_lo, user_hi)


def series_lookup(spark: SparkSession, tables_dir: str, user_id: int, activity: str) -> DataFrame:
    """Timestamps of one series, earliest first, with their rank."""
    return series.series_lookup(_clean(spark, tables_dir), user_id, activity)


def time_slice(spark: SparkSession, tables_dir: str, user_id: int, activity: str,
               lo: int | None = None, hi: int | None = None,
               span: int = params.WINDOW_NS) -> DataFrame:
    """Readings of one series strictly between ``lo`` and ``hi``.

    Without ``lo`` the series' first timestamp is used, and without ``hi``
    ``lo + span``; the first timestamp comes from a one-row aggregate joined
    to the series, not from the driver.
    """
    clean = _clean(spark, tables_dir)
    s = series.one_series(clean, user_id, activity)
    if lo is not None:
        hi_v = hi if hi is not None else lo + span
        return series.time_slice(clean, user_id, activity, F.lit(lo), F.lit(hi_v)).select(*READING_COLUMNS)
    first = s.groupBy("user_id", "activity").agg(F.min("timestamp").alias("_lo"))
    # ``first`` holds one row (one series), so broadcasting it is bounded.
    j = s.join(F.broadcast(first), ["user_id", "activity"], "inner")
    hi_c = F.lit(hi) if hi is not None else F.col("_lo") + F.lit(span)
    return j.filter((F.col("timestamp") > F.col("_lo")) & (F.col("timestamp") < hi_c)).select(*READING_COLUMNS)


def series_head(spark: SparkSession, tables_dir: str, user_id: int, activity: str, k: int = 10) -> DataFrame:
    """The ``k`` earliest clean readings of one series."""
    return series.series_head(_clean(spark, tables_dir), user_id, activity, k)


def project_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean reading's key and its axes as an array."""
    return series.project_axes(_clean(spark, tables_dir))


def project_timed_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean reading's key and its y truncated toward zero."""
    return series.project_timed_axis(_clean(spark, tables_dir))


def order_series(spark: SparkSession, tables_dir: str, ascending: bool = True) -> DataFrame:
    """Every clean reading with its 1-based rank in its series by time."""
    return series.rank_in_series(cleaning.clean_readings_chunked(_readings(spark, tables_dir)), ascending=ascending)


def series_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First time, last time and size of every series."""
    return series.series_bounds(_clean(spark, tables_dir))


def filter_min_samples(spark: SparkSession, tables_dir: str,
                       min_samples: int = params.MIN_SAMPLES) -> DataFrame:
    """Clean readings of series with strictly more than ``min_samples`` of them."""
    clean = cleaning.clean_readings_chunked(_readings(spark, tables_dir))
    return series.filter_min_samples(clean, min_samples).drop(cleaning.CHUNK)


def top_users_by_samples(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` subjects with the most clean readings."""
    return series.top_users(_clean(spark, tables_dir), k)
