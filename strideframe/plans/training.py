"""Training and evaluation jobs on the labelled start-anchored windows of the readings.

The feature table is materialised once per job with ``checkpoint()`` (into the
cluster's shared checkpoint folder) so that tree induction, which scans its
input many times, does not recompute the feature pipeline.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import params
from ..functions.labels import ACTIVITIES, encode_label, label_name
from ..operators import cleaning, evaluation, grouped_trees, models, splits
from ..sources.tables import FEATURE_COLUMNS, table, to_reading_schema
from ..workspace import new_dir, path_exists
from .features import compute_feature_table, features_by_length, write_feature_job
from .refresh import incremental_feature_refresh, uncorrected_features

KEY = ["user_id", "activity", "session_id", "window_idx"]


def labelled_windows(spark: SparkSession, tables_dir: str, anchor: str = "start") -> DataFrame:
    """Labelled feature rows of one anchoring, materialised for repeated scans."""
    readings = table(spark, tables_dir, "readings")
    return compute_feature_table(readings, (anchor,)).drop("anchor").checkpoint()


def split_windows(spark: SparkSession, tables_dir: str, fraction: float = params.TRAIN_FRACTION,
                  seed: int = params.SPLIT_SEED) -> DataFrame:
    """Labelled windows with ``split`` 'train' or 'test', about 60/40, repeatable."""
    return splits.train_test_split(labelled_windows(spark, tables_dir), KEY, fraction, seed)


def train_test_split(spark: SparkSession, tables_dir: str, fraction: float = params.TRAIN_FRACTION,
                     seed: int = params.SPLIT_SEED) -> DataFrame:
    """Window keys with their side of the 60/40 split."""
    return split_windows(spark, tables_dir, fraction, seed).select(*KEY, "split")


def group_split_by_user(spark: SparkSession, tables_dir: str, fraction: float = params.TRAIN_FRACTION,
                        seed: int = params.SPLIT_SEED) -> DataFrame:
    """Window keys split 60/40 by subject, so no subject is on both sides."""
    w = labelled_windows(spark, tables_dir)
    return splits.group_split(w, "user_id", fraction, seed).select(*KEY, "split")


def _fit_and_score(split: DataFrame, pipeline):
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model = models.fit(pipeline, train)
    return model, models.score(model, test)


def train_decision_tree_to(spark: SparkSession, tables_dir: str, model_path: str,
                           overwrite: bool = False, seed: int = params.SPLIT_SEED) -> DataFrame:
    """Fit the tree on the train windows, save it to ``model_path``, score the test windows."""
    model, scored = _fit_and_score(split_windows(spark, tables_dir, seed=seed), models.tree_pipeline())
    models.save_model(model, model_path, overwrite)
    return scored.select(*KEY, "label", "prediction")


def fit_tree_to(spark: SparkSession, tables_dir: str, model_path: str, overwrite: bool = False,
                seed: int = params.SPLIT_SEED) -> str:
    """Fit the decision tree on the train windows and save it; no scoring pass."""
    split = split_windows(spark, tables_dir, seed=seed)
    model = models.fit(models.tree_pipeline(), split.filter(F.col("split") == "train"))
    return models.save_model(model, model_path, overwrite)


def train_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test windows scored by a freshly fitted and saved decision tree."""
    return train_decision_tree_to(spark, tables_dir, new_dir(spark, "tree"))


def train_random_forest(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Test windows scored by a random forest fitted on the train windows."""
    model, scored = _fit_and_score(split_windows(spark, tables_dir), models.forest_pipeline())
    if model_path:
        models.save_model(model, model_path)
    return scored.select(*KEY, "label", "prediction")


def model_save_load(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Save the fitted tree, load it back, and score every window with both copies."""
    split = split_windows(spark, tables_dir)
    model = models.fit(models.tree_pipeline(), split.filter(F.col("split") == "train"))
    path = model_path or new_dir(spark, "tree")
    models.save_model(model, path, overwrite)
    loaded = models.load_model(path)
    rows = split.drop("split")
    a = models.score(model, rows).select(*KEY, "prediction")
    b = models.score(loaded, rows).select(*KEY, F.col("prediction").alias("prediction_loaded"))
    return a.join(b, KEY, "inner")


def test_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of a fixed rule-based prediction over the archived feature rows.

    The rule (1.0 if var_y > 25, else 0.0 if there are peaks, else 2.0)
    stands in for a model so the error formula can be checked exactly.
    """
    fr = table(spark, tables_dir, "feature_rows")
    pred = (
        F.when(F.col("var_y") > 25, F.lit(1.0))
        .when(F.col("avg_peak_interval") > 0, F.lit(0.0))
        .otherwise(F.lit(2.0))
    )
    scored = fr.select(pred.alias("prediction"), encode_label(F.col("activity")).alias("label"))
    return evaluation.test_error(scored)


def recognize_activity_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           anchor: str = "end", seed: int = params.SPLIT_SEED,
                           user_lo: int | None = None, user_hi: int | None = None,
                           min_samples: int = params.MIN_SAMPLES, gap: int = params.GAP_NS,
                           window: int = params.WINDOW_NS, readings: DataFrame | None = None) -> DataFrame:
    """The whole training job: features, 60/40 split, tree and forest, one report row.

    Writes the feature table and both fitted models below ``out_dir``. With no
    feature rows nothing is fitted and no row is returned. Only subjects from
    ``user_lo`` to ``user_hi`` take part, where given. ``readings`` replaces the
    folder's table, for instance with a frame from another Spark source.
    """
    base = out_dir or new_dir(spark, "recognize")
    rows = table(spark, tables_dir, "readings") if readings is None else readings
    if user_lo is not None:
        rows = rows.filter(F.col("user_id") >= user_lo)
    if user_hi is not None:
        rows = rows.filter(F.col("user_id") <= user_hi)
    feats = write_feature_job(rows, f"{base}/features", anchor, f"{base}/rejected",
                              min_samples=min_samples, gap=gap, window=window)
    split = splits.train_test_split(feats, KEY, params.TRAIN_FRACTION, seed).checkpoint()
    counts = split.agg(
        F.count(F.lit(1)).alias("sample_size"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
    ).first()
    schema = "sample_size long, train_rows long, test_rows long, tree_error double, forest_error double"
    if counts["sample_size"] == 0:
        return spark.createDataFrame([], schema)
    tree, tree_scored = _fit_and_score(split, models.tree_pipeline())
    models.save_model(tree, f"{base}/tree")
    forest, forest_scored = _fit_and_score(split, models.forest_pipeline())
    models.save_model(forest, f"{base}/forest")
    tree_err = evaluation.error_rate(tree_scored).first()["error"]
    forest_err = evaluation.error_rate(forest_scored).first()["error"]
    row = (counts["sample_size"], counts["train_rows"], counts["test_rows"], tree_err, forest_err)
    return spark.createDataFrame([row], schema)


def recognize_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The classic training job on the readings: end-anchored windows, 60/40 split, tree and forest."""
    return recognize_activity_job(spark, tables_dir)


def predict_archived(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Score the archived ``feature_rows`` with a saved tree; rows with a null feature get null."""
    fr = table(spark, tables_dir, "feature_rows")
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    model = models.load_model(model_path)
    scored = models.score(model, fr.filter(complete)).select("window_id", "prediction")
    missing = fr.filter(~complete).select("window_id", F.lit(None).cast("double").alias("prediction"))
    out = scored.unionByName(missing)
    return out.select("window_id", "prediction", label_name(F.col("prediction")).alias("predicted_activity"))


def predict_activity(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Archived feature windows scored by the tree fitted on readings-derived windows."""
    path = model_path or new_dir(spark, "tree")
    if model_path is None:
        fit_tree_to(spark, tables_dir, path)
    return predict_archived(spark, tables_dir, path)


def train_from_feature_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               seed: int = params.SPLIT_SEED) -> DataFrame:
    """Train both models on the archived labelled features and report their test errors."""
    base = out_dir or new_dir(spark, "archive-models")
    fr = table(spark, tables_dir, "feature_rows")
    usable = F.col("activity").isin(*ACTIVITIES)
    for c in FEATURE_COLUMNS:
        usable = usable & F.col(c).isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    rows = fr.filter(usable).withColumn("label", encode_label(F.col("activity")))
    split = splits.train_test_split(rows, ["window_id"], params.TRAIN_FRACTION, seed).checkpoint()
    counts = fr.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(usable, 1)).alias("used")).first()
    sides = split.agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "test", 1)).alias("test_rows"),
    ).first()
    tree_err = forest_err = None
    if counts["used"] > 0:
        tree, tree_scored = _fit_and_score(split, models.tree_pipeline())
        models.save_model(tree, f"{base}/tree")
        forest, forest_scored = _fit_and_score(split, models.forest_pipeline())
        models.save_model(forest, f"{base}/forest")
        tree_err = evaluation.error_rate(tree_scored).first()["error"]
        forest_err = evaluation.error_rate(forest_scored).first()["error"]
    schema = ("sample_size long, dropped long, train_rows long, test_rows long, "
              "tree_error double, forest_error double")
    row = (counts["used"], counts["n"] - counts["used"], sides["train_rows"], sides["test_rows"],
           tree_err, forest_err)
    return spark.createDataFrame([row], schema)


def _tree_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_decision_tree(spark, tables_dir).checkpoint()


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test windows per (true class, predicted class) of the decision tree."""
    return evaluation.confusion_matrix(_tree_scored(spark, tables_dir))


def error_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision-tree test error per subject."""
    return evaluation.error_by_group(_tree_scored(spark, tables_dir), "user_id")


def per_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of the decision tree per class."""
    return evaluation.per_class_metrics(_tree_scored(spark, tables_dir))


def bootstrap_error_interval(spark: SparkSession, tables_dir: str, resamples: int = 200,
                             seed: int = params.SPLIT_SEED) -> DataFrame:
    """Decision-tree test error with a 95% bootstrap percentile interval."""
    return evaluation.bootstrap_error_interval(_tree_scored(spark, tables_dir), resamples, seed)


def cross_validate_tree(spark: SparkSession, tables_dir: str, k: int = 3,
                        seed: int = params.SPLIT_SEED) -> DataFrame:
    """k-fold cross-validated error of the decision tree, one row per fold."""
    w = splits.assign_folds(labelled_windows(spark, tables_dir), KEY, k, seed).checkpoint()
    rows = []
    for fold in range(k):
        train = w.filter(F.col("fold") != fold)
        test = w.filter(F.col("fold") == fold)
        model = models.fit(models.tree_pipeline(), train)
        r = models.score(model, test).agg(
            F.count(F.lit(1)).alias("n"), F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("e")
        ).first()
        rows.append((fold, train.count(), r["n"], r["e"]))
    return spark.createDataFrame(rows, "fold int, train_rows long, test_rows long, error double")


def tune_forest_grid(spark: SparkSession, tables_dir: str, depths=(5, 9, 12), tree_counts=(10, 20),
                     seed: int = params.SPLIT_SEED) -> DataFrame:
    """Validation error of forest depth and size; the best point is refitted and tested.

    The train part of the 60/40 split is split again 75/25 into fit and
    validation rows. Ties prefer smaller depth, then fewer trees.
    """
    split = split_windows(spark, tables_dir, seed=seed).checkpoint()
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    inner = splits.train_test_split(train, KEY, 0.75, seed + 1).checkpoint()
    fit_rows = inner.filter(F.col("split") == "train")
    val_rows = inner.filter(F.col("split") == "test")
    results = []
    for depth in depths:
        for n_trees in tree_counts:
            m = models.fit(models.forest_pipeline(num_trees=n_trees, max_depth=depth), fit_rows)
            err = evaluation.error_rate(models.score(m, val_rows)).first()["error"]
            results.append((depth, n_trees, err))
    best = min(results, key=lambda r: (float("inf") if r[2] is None else r[2], r[0], r[1]))
    m = models.fit(models.forest_pipeline(num_trees=best[1], max_depth=best[0]), train)
    test_err = evaluation.error_rate(models.score(m, test)).first()["error"]
    rows = [(d, t, e, (d, t) == best[:2], test_err if (d, t) == best[:2] else None) for d, t, e in results]
    return spark.createDataFrame(
        rows, "max_depth int, num_trees int, validation_error double, chosen boolean, test_error double"
    )


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven features ranked by the fitted random forest's importance."""
    split = split_windows(spark, tables_dir)
    model = models.fit(models.forest_pipeline(), split.filter(F.col("split") == "train"))
    imp = models.classifier(model).featureImportances.toArray().tolist()
    order = sorted(range(len(FEATURE_COLUMNS)), key=lambda i: (-imp[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(FEATURE_COLUMNS[i], float(imp[i]), rank[i]) for i in range(len(FEATURE_COLUMNS))]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def sample_windows_per_activity(spark: SparkSession, tables_dir: str, m: int = 500,
                                seed: int = params.SPLIT_SEED) -> DataFrame:
    """A balanced sample: at most ``m`` labelled windows per activity, repeatable."""
    w = labelled_windows(spark, tables_dir)
    return splits.sample_per_group(w, "activity", KEY, m, seed)


def compare_personal_trees(split: DataFrame) -> DataFrame:
    """Per subject, the test error of the pooled tree and of a tree fitted on that subject's train windows.

    ``split`` has labelled feature rows with ``split``. Errors are null without test
    rows, and the personal one also without train rows.
    """
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    sizes = split.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_windows"))
    if train.isEmpty():
        scored = test.withColumns({"prediction": F.lit(None).cast("double"), "own": F.lit(None).cast("double")})
    else:
        scored = models.score(models.fit(models.tree_pipeline(), train), test)
        scored = grouped_trees.score_trees(grouped_trees.fit_trees(train, "user_id"), scored, "user_id", name="own")
    errors = scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("pooled_error"),
        F.avg((F.col("own") != F.col("label")).cast("double")).alias("personal_error"),
    )
    return sizes.join(errors, "user_id", "left").select(
        "user_id", "n_windows", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "pooled_error", "personal_error"
    )


def per_user_model_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether personal trees pay off: each subject's test error by the pooled and by an own tree."""
    return compare_personal_trees(split_windows(spark, tables_dir).checkpoint())


def judge_session_labels(windows: DataFrame, k: int = 3, seed: int = params.SPLIT_SEED) -> DataFrame:
    """Sessions with how many windows a tree that never saw the subject takes for another activity.

    Subjects are dealt into ``k`` folds; each fold is predicted by a tree fitted on the
    others. A session is suspect when more than half of its windows disagree with
    its label. With a single subject nothing can be fitted and the findings are null.
    """
    users = windows.select("user_id").distinct()
    k = min(k, users.count())
    session = ["user_id", "activity", "session_id"]
    if k < 2:
        unknown = {"n_disagree": "long", "predicted_activity": "string", "suspect": "boolean"}
        sizes = windows.groupBy(*session).agg(F.count(F.lit(1)).alias("n_windows"))
        return sizes.select("*", *(F.lit(None).cast(t).alias(c) for c, t in unknown.items()))
    rows = windows.join(splits.assign_folds(users, ["user_id"], k, seed), "user_id").checkpoint()
    scored = None
    for fold in range(k):
        model = models.fit(models.tree_pipeline(), rows.filter(F.col("fold") != fold))
        part = models.score(model, rows.filter(F.col("fold") == fold)).select(*session, "label", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    votes = scored.groupBy(*session, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    most = F.max(F.struct("n", (-F.col("prediction")).alias("code")))
    found = votes.groupBy(*session).agg(
        F.sum("n").alias("n_windows"),
        F.coalesce(F.sum(F.when(F.col("prediction") != F.col("label"), F.col("n"))), F.lit(0)).alias("n_disagree"),
        label_name(-most["code"]).alias("predicted_activity"),
    )
    return found.withColumn("suspect", F.col("n_disagree") * 2 > F.col("n_windows"))


def suspect_session_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recordings probably labelled with the wrong activity, by trees of other subjects."""
    return judge_session_labels(labelled_windows(spark, tables_dir))


def segmentation_outcome(rows: DataFrame, seed: int = params.SPLIT_SEED) -> tuple[int, int, float | None]:
    """Sessions with a whole window, windows, and a tree's test error for the labelled windows of one segmentation.

    The error is null if either side of the split is empty.
    """
    split = splits.train_test_split(rows, KEY, params.TRAIN_FRACTION, seed).checkpoint()
    n = split.agg(
        # A session with a whole window always has readings in its first one.
        F.count(F.when(F.col("window_idx") == 0, 1)).alias("sessions"),
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("split") == "train", 1)).alias("train"),
    ).first()
    if n["train"] in (0, n["windows"]):
        return n["sessions"], n["windows"], None
    _, scored = _fit_and_score(split, models.tree_pipeline())
    return n["sessions"], n["windows"], evaluation.error_rate(scored).first()["error"]


def compare_segmentations(spark: SparkSession, tables_dir: str, gaps=(params.GAP_NS, 10 * params.GAP_NS),
                          windows=(params.WINDOW_NS // 2, params.WINDOW_NS, 2 * params.WINDOW_NS),
                          user_lo: int | None = None, user_hi: int | None = None,
                          min_samples: int = params.MIN_SAMPLES, source: str | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """How session gap and window length (ns) change the number of training windows and the tree's error.

    Covers the subjects from ``user_lo`` to ``user_hi``, all by default. ``source`` names another
    table than the folder's readings, stored in any format that Spark has a reader for. The
    readings are cleaned once and written for all pairs, and cut into sessions once for each gap.
    """
    rows = spark.read.format(fmt).load(source or f"{tables_dir.rstrip('/')}/readings.parquet")
    rows = to_reading_schema(rows, keep=("loaded_at",))
    if user_lo is not None:
        rows = rows.filter(F.col("user_id") >= user_lo)
    if user_hi is not None:
        rows = rows.filter(F.col("user_id") <= user_hi)
    path = new_dir(spark, "clean-readings")
    cleaning.validate_readings(rows).write.parquet(path)
    clean = spark.read.parquet(path)
    found = []
    for gap in gaps:
        rows = features_by_length(clean, gap, windows, min_samples).checkpoint()
        found += [(gap, w, *segmentation_outcome(rows.filter(F.col("window_ns") == w).drop("window_ns"))) for w in windows]
    return spark.createDataFrame(found, "gap_ns long, window_ns long, n_sessions long, n_windows long, tree_error double")


def _model_in_use(spark: SparkSession, models_dir: str) -> tuple[int, str | None]:
    """Number and path of the model that was last put to use below a folder; 0 and none at first."""
    chosen = f"{models_dir}/chosen"
    last = spark.read.parquet(chosen).orderBy(F.desc("version")).first() if path_exists(spark, chosen) else None
    return (last["version"], last["path"]) if last else (0, None)


def _use_model(model, spark: SparkSession, models_dir: str, version: int) -> str:
    """Save a model in a folder of its own, then name it as the one in use."""
    path = models.save_model(model, f"{models_dir}/tree-{uuid.uuid4().hex[:12]}")
    row = spark.createDataFrame([(version, path)], "version int, path string")
    row.coalesce(1).write.mode("append").parquet(f"{models_dir}/chosen")
    return path


def retrain_if_better(old: DataFrame, new: DataFrame, models_dir: str, seed: int = params.SPLIT_SEED) -> DataFrame:
    """Fit a tree on corrected windows and put it to use if it beats the current one on the same test windows.

    ``old`` are the windows before the corrections with their ``split``, ``new`` those
    after. A window that was there before keeps its side, so the current model is
    never tested on what it learned from. The model in use is the last one that
    ``models_dir/chosen`` names; without any, one is fitted on the old train windows.
    Models are kept, none is overwritten. If either train side is empty nothing
    happens and no row is returned.
    """
    spark = new.sparkSession
    side = F.when(F.pmod(F.xxhash64(*KEY, F.lit(seed)), F.lit(1000)) < int(1000 * params.TRAIN_FRACTION), "train").otherwise("test")
    new = new.join(old.select(*KEY, "split"), KEY, "left").withColumn("split", F.coalesce("split", side)).checkpoint()
    old_train, train = (rows.filter(F.col("split") == "train") for rows in (old, new))
    schema = "model string, sample_size long, test_rows long, error double, chosen boolean"
    if old_train.isEmpty() or train.isEmpty():
        return spark.createDataFrame([], schema)
    version, path = _model_in_use(spark, models_dir)
    if path is None:
        version, path = 1, _use_model(models.fit(models.tree_pipeline(), old_train), spark, models_dir, 1)
    current = models.load_model(path)
    retrained = models.fit(models.tree_pipeline(), train)
    test = new.filter(F.col("split") == "test")
    tested = [evaluation.test_error(models.score(m, test)).first() for m in (current, retrained)]
    errors = [t["test_error"] for t in tested]
    better = errors[0] is not None and errors[1] < errors[0]
    if better:
        _use_model(retrained, spark, models_dir, version + 1)
    rows = [
        ("current", old.count(), tested[0]["n_rows"], errors[0], not better),
        ("retrained", new.count(), tested[1]["n_rows"], errors[1], better),
    ]
    return spark.createDataFrame(rows, schema)


def retrain_after_corrections(spark: SparkSession, tables_dir: str, models_dir: str | None = None,
                              state_dir: str | None = None) -> DataFrame:
    """Merge the correction batches, retrain the tree and keep the better of it and the current one."""
    state = state_dir or new_dir(spark, "feature-refresh")
    new = incremental_feature_refresh(spark, tables_dir, state)
    old = splits.train_test_split(uncorrected_features(spark, tables_dir, state), KEY).checkpoint()
    return retrain_if_better(old, new, models_dir or new_dir(spark, "models"))
