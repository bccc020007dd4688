"""Window feature jobs: per-feature tables, the labelled feature table and its reports."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import params
from ..functions import labels
from ..functions.labels import ACTIVITIES
from ..functions.values import AXES, int_div
from ..operators import cleaning
from ..operators import features as feat
from ..operators import repair
from ..operators import segment as seg_ops
from ..operators.cleaning import SERIES
from ..sources.tables import FEATURE_COLUMNS, READING_COLUMNS, table
from ..workspace import new_dir, path_exists

KEY = ["anchor", "user_id", "activity", "session_id", "window_idx"]
SERIES_WINDOW_KEY = ["user_id", "activity", "session_id", "window_idx"]


def assigned_from_clean(clean: DataFrame, anchors=("end", "start"), min_samples: int | None = None,
                        gap: int = params.GAP_NS, window: int = params.WINDOW_NS,
                        chunk_ns: int = params.CHUNK_NS, in_stretches: bool = False) -> DataFrame:
    """Clean readings in their windows, with ``anchor``; optionally only series above ``min_samples``.

    ``in_stretches`` adds ``_stretch`` and lays readings out by it: grouped by it as well, they aren't shuffled again.
    """
    stretches = seg_ops.in_stretches(clean, window) if in_stretches else None
    seg = seg_ops.segment(cleaning.in_chunks(clean, chunk_ns), SERIES, gap, chunk_ns)
    if min_samples is not None:
        seg = seg.filter(F.col("series_readings") > F.lit(min_samples))
    parts = []
    for anchor in anchors:
        if anchor == "end":
            a = seg_ops.assign_end(seg, window, readings=clean, stretches=stretches)
        elif anchor == "start":
            a = seg_ops.assign_start(seg, window, stretches=stretches)
        else:
            raise ValueError(f"unknown anchor {anchor!r}; use 'start' or 'end'")
        parts.append(a.withColumn("anchor", F.lit(anchor)))
    return reduce(DataFrame.unionByName, parts)


def assigned_readings(readings: DataFrame, anchors=("end", "start"), min_samples: int | None = None,
                      in_stretches: bool = False) -> DataFrame:
    """Raw readings, cleaned, in their windows."""
    return assigned_from_clean(cleaning.validate_readings(readings), anchors, min_samples, in_stretches=in_stretches)


def features_from_clean(clean: DataFrame, anchors=("end", "start"), min_samples: int = params.MIN_SAMPLES,
                        gap: int = params.GAP_NS, window: int = params.WINDOW_NS,
                        ratio: float = params.PEAK_RATIO, chunk_ns: int = params.CHUNK_NS,
                        truncate: bool = True, peak_axis: str = "acc_y") -> DataFrame:
    """One labelled row of eleven features per non-empty window of every trainable series.

    ``truncate`` and ``peak_axis`` keep the standard peak rule by default
    (truncated y); ``truncate=False`` compares unrounded values.
    """
    a = assigned_from_clean(clean, anchors, min_samples, gap, window, chunk_ns)
    f = feat.window_features(a, KEY, ratio, truncate, peak_axis=peak_axis)
    return feat.labelled(f).select(*KEY, "window_lo", *FEATURE_COLUMNS, "label")


def compute_feature_table(readings: DataFrame, anchors=("end", "start"), min_samples: int = params.MIN_SAMPLES,
                          gap: int = params.GAP_NS, window: int = params.WINDOW_NS, **options) -> DataFrame:
    """The labelled features of raw readings; further options as in ``features_from_clean``."""
    return features_from_clean(cleaning.validate_readings(readings), anchors, min_samples, gap, window, **options)


def _window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every non-empty window, from readings that are shuffled by stretch and not again by window."""
    a = assigned_readings(table(spark, tables_dir, "readings"), in_stretches=True)
    return feat.window_features(a, [*KEY, seg_ops.STRETCH])


def axis_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each axis in every non-empty window, both anchorings."""
    return _window_stats(spark, tables_dir).select(*KEY, "mean_x", "mean_y", "mean_z")


def axis_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample variance of each axis in every non-empty window (0.0 for one reading)."""
    return _window_stats(spark, tables_dir).select(*KEY, "var_x", "var_y", "var_z")


def axis_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest value of each axis in every non-empty window."""
    return _window_stats(spark, tables_dir).select(*KEY, "max_x", "max_y", "max_z")


def axis_avg_abs_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute deviation of each axis from its window mean."""
    return _window_stats(spark, tables_dir).select(
        *KEY, "avg_abs_diff_x", "avg_abs_diff_y", "avg_abs_diff_z"
    )


def avg_resultant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean magnitude of the acceleration vector in every non-empty window."""
    return _window_stats(spark, tables_dir).select(*KEY, "resultant")


def avg_peak_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peaks and mean time between consecutive peaks in every non-empty window."""
    return _window_stats(spark, tables_dir).select(*KEY, "n_peaks", "avg_peak_interval")


def detect_peaks(spark: SparkSession, tables_dir: str, ratio: float = params.PEAK_RATIO) -> DataFrame:
    """Readings whose truncated y exceeds ``ratio`` times their window's largest y."""
    a = assigned_readings(table(spark, tables_dir, "readings"))
    return feat.detect_peaks(a, KEY, ratio)


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct activity text of the readings, null included, with its class code."""
    r = table(spark, tables_dir, "readings").select("activity").distinct()
    return r.select("activity", labels.encode_label(F.col("activity")).alias("label"))


def feature_table(spark: SparkSession, tables_dir: str, min_samples: int = params.MIN_SAMPLES,
                  gap: int = params.GAP_NS, window: int = params.WINDOW_NS) -> DataFrame:
    """Labelled features of every non-empty window of every trainable series, both anchorings."""
    return compute_feature_table(table(spark, tables_dir, "readings"), ("end", "start"),
                                 min_samples, gap, window)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each window's label and its eleven features as one ordered array."""
    return feat.assemble_features(feature_table(spark, tables_dir), KEY)


def write_feature_job(readings: DataFrame, out_path: str, anchor: str, quarantine_path: str,
                      overwrite: bool = False, min_samples: int = params.MIN_SAMPLES,
                      gap: int = params.GAP_NS, window: int = params.WINDOW_NS) -> DataFrame:
    """Raw readings to a written feature table for one anchoring, rejected rows quarantined.

    Versions are chosen once; features and quarantine both read that table. The
    output is written only when absent, unless ``overwrite``; no examples give
    an empty table. The quarantine is written last: a job that stopped before
    it can be run again and adds what is missing. Returns the written features.
    """
    spark = readings.sparkSession
    present = path_exists(spark, out_path) and not overwrite
    if present and path_exists(spark, quarantine_path):
        raise FileExistsError(f"{out_path} exists; pass overwrite=True to replace it")
    mode = "overwrite" if overwrite else "errorifexists"
    judged = cleaning.write_judged(readings, new_dir(spark, "judged-readings"))
    if not present:
        clean = judged.filter(~F.col("rejected")).select(*READING_COLUMNS)
        features = features_from_clean(clean, (anchor,), min_samples, gap, window)
        features.drop("anchor").write.mode(mode).parquet(out_path)
    judged.filter("rejected").drop("rejected").write.mode(mode).parquet(quarantine_path)
    return spark.read.parquet(out_path)


def window_features_start(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                          overwrite: bool = False, min_samples: int = params.MIN_SAMPLES,
                          gap: int = params.GAP_NS, window: int = params.WINDOW_NS) -> DataFrame:
    """Whole feature job for start-anchored windows; writes and returns the feature table."""
    base = out_path or new_dir(spark, "features-start")
    return write_feature_job(table(spark, tables_dir, "readings"), base, "start",
                             base.rstrip("/") + "_rejected", overwrite, min_samples, gap, window)


def window_features_end(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                        overwrite: bool = False, min_samples: int = params.MIN_SAMPLES,
                        gap: int = params.GAP_NS, window: int = params.WINDOW_NS) -> DataFrame:
    """Feature job with end-anchored windows: j spans (end + (j-1)W, end + jW) over the whole series."""
    base = out_path or new_dir(spark, "features-end")
    return write_feature_job(table(spark, tables_dir, "readings"), base, "end",
                             base.rstrip("/") + "_rejected", overwrite, min_samples, gap, window)


def start_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-anchored labelled features, computed without writing."""
    return compute_feature_table(table(spark, tables_dir, "readings"), ("start",)).drop("anchor")


def repaired_features(readings: DataFrame, min_samples: int = params.MIN_SAMPLES, gap: int = params.GAP_NS,
                      window: int = params.WINDOW_NS, period: int = repair.PERIOD_NS,
                      chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Each start-anchored window's features twice: as recorded, and with dropped samples filled in.

    Sessions and windows come from the clean readings alone. ``n_filled`` counts the samples filled in.
    """
    rows = repair.with_previous(cleaning.validate_readings(readings), gap, chunk_ns)
    seg = seg_ops.segment(rows, SERIES, gap, chunk_ns).filter(F.col("series_readings") > F.lit(min_samples))
    assigned = seg_ops.assign_start(repair.filled(seg, period), window, extra=("acc_x", "acc_y", "acc_z", "filled"))
    variants = F.when(F.col("filled"), F.array(F.lit(True))).otherwise(F.array(F.lit(False), F.lit(True)))
    assigned = assigned.withColumn("repaired", F.explode(variants))
    f = feat.window_features(assigned, [*SERIES_WINDOW_KEY, "repaired"], extra_keys=())
    both = Window.partitionBy(*SERIES_WINDOW_KEY)
    f = f.withColumn("n_filled", F.col("n_readings") - F.min("n_readings").over(both))
    f = f.withColumn("_recorded", ~F.min("repaired").over(both)).filter("_recorded")
    return f.select(*SERIES_WINDOW_KEY, "repaired", "n_filled", *FEATURE_COLUMNS)


def series_gap_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-anchored window features with and without the samples that phones dropped."""
    return repaired_features(table(spark, tables_dir, "readings"))


def overlapping_features(readings: DataFrame, min_samples: int = params.MIN_SAMPLES, gap: int = params.GAP_NS,
                         window: int = params.WINDOW_NS, step: int | None = None,
                         chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Labelled features of start-anchored windows that begin ``step`` apart, half a window by default."""
    clean = cleaning.in_chunks(cleaning.validate_readings(readings), chunk_ns)
    seg = seg_ops.segment(clean, SERIES, gap, chunk_ns).filter(F.col("series_readings") > F.lit(min_samples))
    f = feat.window_features(seg_ops.assign_sliding(seg, window, step or window // 2), SERIES_WINDOW_KEY)
    return feat.labelled(f).select(*SERIES_WINDOW_KEY, "window_lo", *FEATURE_COLUMNS, "label")


def features_by_length(clean: DataFrame, gap: int, windows, min_samples: int = params.MIN_SAMPLES,
                       chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Labelled features of start-anchored windows of several lengths (ns), told apart by ``window_ns``.

    Readings are cut into sessions once. Stretches as long as the least common multiple of the
    lengths hold whole windows of each, so one shuffle by stretch serves all lengths. Lengths
    without a common multiple within a chunk are shuffled one by one, as stretches must stay small.
    """
    seg = seg_ops.segment(cleaning.in_chunks(clean, chunk_ns), SERIES, gap, chunk_ns)
    seg = seg.filter(F.col("series_readings") > F.lit(min_samples))
    windows = sorted(set(windows))
    groups = [windows] if math.lcm(*windows) <= chunk_ns else [[w] for w in windows]
    parts = []
    for lengths in groups:
        stretch = int_div(F.col("timestamp") - F.col("session_start"), math.lcm(*lengths))
        rows = seg.select(*SERIES, "session_id", "session_start", "session_end", "timestamp", *AXES, stretch.alias("_stretch"))
        rows = rows.repartition(*SERIES, "session_id", "_stretch")
        rows = rows.withColumn("window_ns", F.explode(F.array(*[F.lit(w).cast("long") for w in lengths])))
        own = ("_stretch", "window_ns")
        a = seg_ops.assign_start(rows, F.col("window_ns"), extra=(*AXES, *own))
        parts.append(feat.window_features(a, [*SERIES_WINDOW_KEY, *own]))
    f = feat.labelled(reduce(DataFrame.unionByName, parts))
    return f.select("window_ns", *SERIES_WINDOW_KEY, "window_lo", *FEATURE_COLUMNS, "label")


def window_overlap_features(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                            overwrite: bool = False) -> DataFrame:
    """Write and return the features of half-overlapping windows, about twice the training examples."""
    path = out_path or new_dir(spark, "features-overlapping")
    features = overlapping_features(table(spark, tables_dir, "readings"))
    features.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return spark.read.parquet(path)


def compare_windows(old: DataFrame, new: DataFrame, min_samples: int = params.MIN_SAMPLES) -> DataFrame:
    """Start-anchored training windows of two states of the readings: added, lost, changed or the same.

    A window is known by its series and start. ``n_old`` and ``n_new`` count its clean readings
    in each state. It is the same only if all timestamps and axes are; values are compared, not
    digests. Both steps of the comparison use one shuffle by window.
    """
    place = ["user_id", "activity", "window_lo"]
    reading = ["timestamp", "acc_x", "acc_y", "acc_z"]
    rows = lambda side, is_new: assigned_readings(side, ("start",), min_samples).select(*place, *reading, F.lit(is_new).alias("_new"))
    both = rows(old, False).unionByName(rows(new, True)).repartition(*place)
    held = both.groupBy(*place, *reading).agg(F.min("_new").alias("_only_new"), F.max("_new").alias("_in_new"))
    count = lambda c: F.count(F.when(c, 1))
    found = held.groupBy(*place).agg(
        count(~F.col("_only_new")).alias("n_old"),
        count(F.col("_in_new")).alias("n_new"),
        count(F.col("_in_new") & ~F.col("_only_new")).alias("_shared"),
    )
    same = (F.col("n_old") == F.col("_shared")) & (F.col("n_new") == F.col("_shared"))
    change = F.when(F.col("n_old") == 0, "added").when(F.col("n_new") == 0, "lost").when(same, "same").otherwise("changed")
    return found.withColumn("change", change).drop("_shared")


def training_data_changes(spark: SparkSession, tables_dir: str, since: str,
                          min_samples: int = params.MIN_SAMPLES) -> DataFrame:
    """Training windows added, lost or changed by the rows loaded from ``since`` on, a UTC time like ``2026-04-01 00:00:00``.

    Explains why a model retrained today behaves differently from one trained on what was stored then.
    """
    readings = table(spark, tables_dir, "readings")
    return compare_windows(readings.filter(F.col("loaded_at") < F.lit(f"{since}+00:00").cast("timestamp")), readings, min_samples)


def window_reuse_report(spark: SparkSession, tables_dir: str,
                        min_samples: int = params.MIN_SAMPLES) -> DataFrame:
    """Readings that two or more end-anchored windows use, with how many windows and sessions."""
    a = assigned_readings(table(spark, tables_dir, "readings"), ("end",), min_samples)
    return (
        a.groupBy("user_id", "activity", "timestamp")
        .agg(F.count(F.lit(1)).alias("n_windows"), F.countDistinct("session_id").alias("n_sessions"))
        .filter(F.col("n_windows") >= 2)
    )


def anchor_mode_comparison(spark: SparkSession, tables_dir: str,
                           min_samples: int = params.MIN_SAMPLES,
                           chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Per trainable series: windows and distinct readings used under each anchoring."""
    clean = cleaning.validate_readings(table(spark, tables_dir, "readings"))
    a = assigned_from_clean(clean, ("end", "start"), min_samples, chunk_ns=chunk_ns)
    # Readings and windows are listed below each other, so that windows are assigned only once.
    reading = F.struct("timestamp", F.lit(None).cast("int").alias("session_id"), F.lit(None).cast("int").alias("window_idx"))
    window = F.struct(F.lit(None).cast("long").alias("timestamp"), "session_id", "window_idx")
    used = a.select("anchor", *SERIES, F.inline(F.array(reading, window))).distinct()
    count = lambda column, anchor: F.count(F.when(F.col("anchor") == anchor, F.col(column)))
    used = used.groupBy(*SERIES).agg(
        count("window_idx", "end").alias("windows_end"),
        count("window_idx", "start").alias("windows_start"),
        count("timestamp", "end").alias("readings_end"),
        count("timestamp", "start").alias("readings_start"),
    )
    sizes = clean.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n_readings")).filter(
        F.col("n_readings") > F.lit(min_samples)
    )
    out = sizes.join(used, list(SERIES), "left")
    return out.select(
        *SERIES,
        F.coalesce("windows_end", F.lit(0)).cast("long").alias("windows_end"),
        F.coalesce("windows_start", F.lit(0)).cast("long").alias("windows_start"),
        F.coalesce("readings_end", F.lit(0)).cast("long").alias("readings_end"),
        F.coalesce("readings_start", F.lit(0)).cast("long").alias("readings_start"),
        "n_readings",
    )


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training windows per activity class, their share and the subjects contributing."""
    f = start_features(spark, tables_dir)
    per = f.groupBy("activity", "label").agg(
        F.count(F.lit(1)).alias("n_windows"), F.countDistinct("user_id").alias("n_users")
    )
    # At most one row per known label, so a global window over it is tiny.
    total = F.sum("n_windows").over(Window.partitionBy())
    return per.select("activity", "label", "n_windows",
                      (F.col("n_windows") / total).alias("share"), "n_users")


def user_activity_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, training windows of each activity side by side and their total."""
    f = start_features(spark, tables_dir)
    piv = f.groupBy("user_id").pivot("activity", list(ACTIVITIES)).count()
    cols = [F.coalesce(F.col(a), F.lit(0)).cast("long").alias(a.lower()) for a in ACTIVITIES]
    out = piv.select("user_id", *cols)
    total = sum((F.col(a.lower()) for a in ACTIVITIES), F.lit(0))
    order = ["walking", "jogging", "upstairs", "downstairs", "sitting", "standing"]
    return out.select("user_id", *order, total.cast("long").alias("total"))


def feature_stats_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of each archived feature per known activity."""
    fr = table(spark, tables_dir, "feature_rows").filter(F.col("activity").isin(*ACTIVITIES))
    pairs = ", ".join(f"'{c}', `{c}`" for c in FEATURE_COLUMNS)
    long = fr.selectExpr("activity", f"stack({len(FEATURE_COLUMNS)}, {pairs}) as (feature, value)")
    return long.groupBy("activity", "feature").agg(
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def export_feature_archive(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           overwrite: bool = False) -> DataFrame:
    """Write start-anchored features as a headed CSV folder partitioned by activity; read it back.

    Doubles are written in shortest round-trip form, so reading back gives
    the same values. An existing target is an error unless ``overwrite``.
    """
    from ..sources.csv_files import read_feature_csv, write_feature_csv

    path = out_path or new_dir(spark, "feature-archive")
    write_feature_csv(start_features(spark, tables_dir), path, overwrite)
    return read_feature_csv(spark, path)



def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the eleven features over the training windows.

    Highly correlated pairs carry the same information to the classifiers;
    the whole matrix is one aggregate (55 ``corr`` values) over all windows.
    """
    f = start_features(spark, tables_dir)
    pairs = [(a, b) for i, a in enumerate(FEATURE_COLUMNS) for b in FEATURE_COLUMNS[i + 1:]]
    row = f.agg(
        F.count(F.lit(1)).alias("n_windows"),
        *[F.corr(a, b).alias(f"{a}__{b}") for a, b in pairs],
    )
    stack = ", ".join(f"'{a}', '{b}', `{a}__{b}`" for a, b in pairs)
    return row.selectExpr("n_windows", f"stack({len(pairs)}, {stack}) as (feature_a, feature_b, correlation)") \
        .select("feature_a", "feature_b", "correlation", "n_windows")
