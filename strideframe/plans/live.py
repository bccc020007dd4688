"""Jobs that score unlabelled live readings with the saved decision tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import params
from ..functions.labels import ACTIVITY_CODES, encode_label
from ..functions.values import floor_div
from ..operators import evaluation, familiarity, live, models, splits, steps
from ..operators import features as feat
from ..operators import segment as seg_ops
from ..sources.tables import FEATURE_COLUMNS, table
from ..workspace import new_dir
from .training import fit_tree_to, labelled_windows, split_windows

LIVE_KEY = ["user_id", "session_id", "window_idx"]
DAY_NS = 86_400_000_000_000


def live_window_readings(live_rows: DataFrame, gap: int = params.GAP_NS, window: int = params.WINDOW_NS,
                         chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Every subject's live readings in their start-anchored windows."""
    clean = live.clean_live_chunked(live_rows, chunk_ns)
    seg = seg_ops.segment(clean, live.LIVE_SERIES, gap, chunk_ns)
    return seg_ops.assign_start(seg, window, live.LIVE_SERIES)


def live_window_features(live_rows: DataFrame, gap: int = params.GAP_NS, window: int = params.WINDOW_NS,
                         chunk_ns: int = params.CHUNK_NS) -> DataFrame:
    """Start-anchored windows and their eleven features for every subject's live readings."""
    f = feat.window_features(live_window_readings(live_rows, gap, window, chunk_ns), LIVE_KEY)
    return f.select(*LIVE_KEY, "window_lo", *FEATURE_COLUMNS)


def score_live_windows(live_rows: DataFrame, model_path: str, out_path: str | None = None) -> DataFrame:
    """Live windows with the saved tree's prediction; written to ``out_path`` when given."""
    f = live_window_features(live_rows)
    scored = models.score(models.load_model(model_path), f)
    scored = scored.select(*LIVE_KEY, "window_lo", *FEATURE_COLUMNS, "prediction")
    if out_path is None:
        return scored
    scored.write.mode("errorifexists").parquet(out_path)
    return live_rows.sparkSession.read.parquet(out_path)


def predict_live_windows(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                         out_path: str | None = None) -> DataFrame:
    """Cut live readings into windows per subject, compute features, predict with the saved tree.

    Without ``model_path`` the tree is first fitted on the labelled readings
    and saved.
    """
    base = new_dir(spark, "live-scored")
    path = model_path or f"{base}/tree"
    if model_path is None:
        fit_tree_to(spark, tables_dir, path)
    return score_live_windows(table(spark, tables_dir, "live_readings"), path, out_path or f"{base}/windows")


def activity_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive live windows with the same predicted activity merged into episodes."""
    return live.episodes(predict_live_windows(spark, tables_dir))


def accuracy_by_activity(scored: DataFrame, notes: DataFrame) -> DataFrame:
    """Per observed activity: scored live windows and how many the model named right."""
    known = live.observed_activities(scored.select("user_id", "session_id", "window_idx", "window_lo", "prediction"), notes)
    right = F.count(F.when(F.col("prediction") == encode_label(F.col("activity")), 1))
    found = known.groupBy("activity").agg(F.count(F.lit(1)).alias("n_windows"), right.alias("n_correct"))
    return found.withColumn("accuracy", F.col("n_correct") / F.col("n_windows"))


def live_prediction_accuracy(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """How often the saved tree is right on live windows, by observers' notes in ``live_labels``."""
    return accuracy_by_activity(predict_live_windows(spark, tables_dir, model_path), table(spark, tables_dir, "live_labels"))


def activity_mix(scored: DataFrame) -> DataFrame:
    """Per live session: the UTC day of its start, its windows and each activity's share of their predictions."""
    # The first window of a session always has readings, so the earliest one tells the session's start.
    day = F.date_from_unix_date(floor_div(F.min("window_lo"), DAY_NS).cast("int"))
    order = ("Walking", "Jogging", "Upstairs", "Downstairs", "Sitting", "Standing")
    share = lambda name: F.count(F.when(F.col("prediction") == ACTIVITY_CODES[name], 1)) / F.count(F.lit(1))
    return scored.groupBy("user_id", "session_id").agg(
        day.alias("day"), F.count(F.lit(1)).alias("n_windows"), *(share(a).alias(f"share_{a.lower()}") for a in order)
    )


def session_activity_mix(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Share of each predicted activity in every live session."""
    return activity_mix(predict_live_windows(spark, tables_dir, model_path))


def count_daily_steps(readings: DataFrame, scored: DataFrame, window: int = params.WINDOW_NS) -> DataFrame:
    """Steps per subject and UTC day from live ``readings`` in their windows and the ``scored`` windows.

    Only windows predicted as walking, jogging or stairs count steps. ``steps_per_s`` is
    null on days without any.
    """
    moving = F.col("prediction").isin(*(ACTIVITY_CODES[a] for a in ("Walking", "Jogging", "Upstairs", "Downstairs")))
    windows = scored.select(*LIVE_KEY, "window_lo", "mean_y", moving.alias("moving"))
    rates = steps.step_rates(readings.join(windows.filter("moving").select(*LIVE_KEY, "mean_y"), LIVE_KEY), LIVE_KEY)
    seconds = window / 1e9
    day = F.date_from_unix_date(floor_div(F.col("window_lo"), DAY_NS).cast("int"))
    found = windows.join(rates, LIVE_KEY, "left").groupBy("user_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_windows"),
        F.count(F.when(F.col("moving"), 1)).alias("n_moving"),
        # Tenths of a hertz are whole numbers, so the sum does not depend on the order of the windows.
        (F.coalesce(F.sum("rate_tenths"), F.lit(0)) * F.lit(seconds) / 10).alias("steps"),
    )
    return found.withColumn("steps_per_s", F.when(F.col("n_moving") > 0, F.col("steps") / (F.col("n_moving") * F.lit(seconds))))


def daily_step_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Steps that each subject takes per day, from the rhythm of the live readings."""
    scored = predict_live_windows(spark, tables_dir, model_path)
    return count_daily_steps(live_window_readings(table(spark, tables_dir, "live_readings")), scored)


def unfamiliar_live_windows(spark: SparkSession, tables_dir: str, share: str = "0.99") -> DataFrame:
    """Live windows that resemble none of the trained activities, such as cycling.

    A window is unfamiliar if it lies farther from every activity than ``share`` of the training windows do.
    """
    live_f = live_window_features(table(spark, tables_dir, "live_readings"))
    return familiarity.flag_unfamiliar(live_f, labelled_windows(spark, tables_dir), share).select(
        *LIVE_KEY, "nearest_activity", "distance", "unfamiliar"
    )


def learn_from_windows(split: DataFrame, observed: DataFrame, model_path: str, seed: int = params.SPLIT_SEED) -> DataFrame:
    """Whether observed live windows make the tree better on other live recordings; saves the extended tree.

    ``split`` has the labelled windows of the readings with their side, ``observed`` live windows
    with a ``label``. Whole live sessions go to one side. Both trees are scored on the observed
    test windows. Without train rows in ``split`` nothing is fitted and no row is returned.
    """
    spark = split.sparkSession
    schema = "model string, train_rows long, test_rows long, error double"
    columns = [*FEATURE_COLUMNS, "label"]
    train = split.filter(F.col("split") == "train").select(columns)
    if train.isEmpty():
        return spark.createDataFrame([], schema)
    sided = splits.group_split(observed.withColumn("_session", F.struct("user_id", "session_id")), "_session", seed=seed).checkpoint()
    more = train.unionByName(sided.filter(F.col("split") == "train").select(columns))
    test = sided.filter(F.col("split") == "test").select(columns)
    current, extended = (models.fit(models.tree_pipeline(), rows) for rows in (train, more))
    models.save_model(extended, model_path)
    tested = [evaluation.test_error(models.score(m, test)).first() for m in (current, extended)]
    rows = [(name, rows.count(), t["n_rows"], t["test_error"])
            for name, rows, t in zip(("current", "extended"), (train, more), tested, strict=True)]
    return spark.createDataFrame(rows, schema)


def learn_from_observed_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add live windows that observers labelled to the training examples and test the gain on other live sessions.

    Writes the labelled windows and the extended tree below ``out_dir``.
    """
    base = out_dir or new_dir(spark, "observed-windows")
    found = live_window_features(table(spark, tables_dir, "live_readings")).checkpoint()
    named = live.observed_activities(found.select(*LIVE_KEY, "window_lo"), table(spark, tables_dir, "live_labels"))
    observed = found.join(named.drop("window_lo"), LIVE_KEY).withColumn("label", encode_label(F.col("activity")))
    observed.write.parquet(f"{base}/windows")
    return learn_from_windows(split_windows(spark, tables_dir).checkpoint(), spark.read.parquet(f"{base}/windows"), f"{base}/tree")


def live_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature: training versus live mean and spread, and the mean shift in training deviations."""
    train = labelled_windows(spark, tables_dir).select(*FEATURE_COLUMNS).withColumn("_side", F.lit("train"))
    live_f = live_window_features(table(spark, tables_dir, "live_readings")).select(*FEATURE_COLUMNS)
    both = train.unionByName(live_f.withColumn("_side", F.lit("live")))
    pairs = ", ".join(f"'{c}', `{c}`" for c in FEATURE_COLUMNS)
    long = both.selectExpr("_side", f"stack({len(FEATURE_COLUMNS)}, {pairs}) as (feature, value)")
    is_train = F.col("_side") == "train"
    is_live = F.col("_side") == "live"
    stats = long.groupBy("feature").agg(
        F.count(F.when(is_train, F.col("value"))).alias("n_train"),
        F.count(F.when(is_live, F.col("value"))).alias("n_live"),
        F.avg(F.when(is_train, F.col("value"))).alias("train_mean"),
        F.stddev_samp(F.when(is_train, F.col("value"))).alias("train_std"),
        F.avg(F.when(is_live, F.col("value"))).alias("live_mean"),
        F.stddev_samp(F.when(is_live, F.col("value"))).alias("live_std"),
    )
    shift = F.when(
        F.col("train_std").isNotNull() & (F.col("train_std") != 0),
        (F.col("live_mean") - F.col("train_mean")) / F.col("train_std"),
    )
    return stats.select("feature", "n_train", "n_live", "train_mean", "train_std", "live_mean", "live_std",
                        shift.alias("shift"))
