"""Personal trees, label checks, retraining and live accuracy on window features made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from strideframe.operators import grouped_trees, live
from strideframe.plans import training
from strideframe.plans.live import accuracy_by_activity
from strideframe.sources.tables import FEATURE_COLUMNS

SEC = 1_000_000_000
WINDOW = 5 * SEC
SCHEMA = "user_id long, activity string, session_id int, window_idx int, label double, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
CODES = {"Walking": 0.0, "Jogging": 1.0, "Sitting": 3.0}


def windows(spark, rows):
    """Rows ``(user_id, activity, session_id, window_idx, mean_x, mean_y)``; other features are 0."""
    rest = [0.0] * (len(FEATURE_COLUMNS) - 2)
    return spark.createDataFrame([(u, a, s, w, CODES[a], float(x), float(y), *rest) for u, a, s, w, x, y in rows], SCHEMA)


def test_a_tree_for_each_subject(spark):
    """Subject 1 needs two features, subject 2 means the opposite by the same values, subject 3 only sits."""
    rng = random.Random(6)
    rows = []
    for k in range(300):
        x, y = rng.uniform(-5, 5), rng.uniform(-5, 5)
        rows.append((1, "Sitting" if x > 1 and y > 0 else "Walking", 0, k, x, y))
        rows.append((2, "Walking" if x > 1 else "Jogging", 0, k, x, y))
    rows += [(3, "Sitting", 0, k, k, -k) for k in range(5)]
    train = windows(spark, rows)
    trees = grouped_trees.fit_trees(train, "user_id").checkpoint()
    scored = grouped_trees.score_trees(trees, train.unionByName(windows(spark, [(4, "Walking", 0, 0, 1, 1)])), "user_id")
    wrong = {r["user_id"]: r["e"] for r in scored.groupBy("user_id").agg(F.avg((F.col("prediction") != F.col("label")).cast("double")).alias("e")).collect()}
    assert wrong[3] == 0.0 and wrong[4] is None
    assert wrong[1] < 0.05 and wrong[2] < 0.05  # only what lies between two of the 31 thresholds


def test_one_tree_splits_where_impurity_falls_most(spark):
    """Eight rows; the best first split is y <= 2, and the left side is pure only after x <= 1."""
    rows = [(1, a, 0, k, x, y) for k, (a, x, y) in enumerate(
        [("Walking", 0, 1), ("Walking", 1, 2), ("Jogging", 2, 1), ("Jogging", 3, 2), *[("Sitting", x, 5) for x in range(4)]])]
    tree = grouped_trees.fit_trees(windows(spark, rows), "user_id").first()
    nodes = tree["tree"]
    assert [nodes[1]["split"]["feature"], nodes[2]["split"]["feature"]] == [1, 0]
    assert tree["cuts"][1][nodes[1]["split"]["bin"]] == 2.0 and tree["cuts"][0][nodes[2]["split"]["bin"]] == 1.0
    assert {n: nodes[n]["class"] for n in nodes if nodes[n]["split"] is None} == {3: 3, 4: 0, 5: 1}


def test_comparison_with_the_pooled_tree(spark):
    sides = [(k, "train" if k % 2 else "test") for k in range(40)]
    split = windows(spark, [(u, "Walking" if (k > 19) == (u == 1) else "Jogging", 0, k, k, 0) for u in (1, 2) for k in range(40)])
    split = split.join(spark.createDataFrame(sides, "window_idx int, split string"), "window_idx")
    lone = windows(spark, [(5, "Walking", 0, 0, 30, 0)])
    found = training.compare_personal_trees(split.unionByName(lone.withColumn("split", F.lit("test"))).unionByName(
        windows(spark, [(6, "Walking", 0, 0, 30, 0)]).withColumn("split", F.lit("train"))))
    rows = {r["user_id"]: r for r in found.collect()}
    assert [rows[u]["personal_error"] for u in (1, 2, 5, 6)] == [0.0, 0.0, None, None]
    assert [(rows[u]["n_windows"], rows[u]["n_test"]) for u in (1, 5, 6)] == [(40, 20), (1, 1), (1, 0)]
    assert rows[1]["pooled_error"] + rows[2]["pooled_error"] == pytest.approx(1.0) and rows[6]["pooled_error"] is None


def test_mislabelled_sessions_are_suspect(spark):
    rows = [(u, "Walking", 0, k, 1, k % 3) for u in range(6) for k in range(5)]
    rows += [(u, "Sitting", 0, k, 9, k % 3) for u in range(6) for k in range(5)]
    rows += [(2, "Sitting", 1, k, 1, 0) for k in range(3)]  # walked in truth
    found = {(r["user_id"], r["activity"], r["session_id"]): r for r in training.judge_session_labels(windows(spark, rows)).collect()}
    assert [k for k, r in found.items() if r["suspect"]] == [(2, "Sitting", 1)]
    wrong = found[(2, "Sitting", 1)]
    assert (wrong["n_windows"], wrong["n_disagree"], wrong["predicted_activity"]) == (3, 3, "Walking")
    alone = training.judge_session_labels(windows(spark, rows[:5])).collect()
    assert [tuple(r)[3:] for r in alone] == [(5, None, None, None)]
    assert training.judge_session_labels(windows(spark, [])).collect() == []


def test_the_better_tree_stays_in_use(spark, scratch):
    right = [(u, "Walking" if k % 2 else "Jogging", 0, k, k % 2, 0) for u in range(3) for k in range(20)]
    wrong = [(u, "Jogging" if a == "Walking" else "Walking", s, k, x, y) for u, a, s, k, x, y in right]
    sided = lambda rows: windows(spark, rows).withColumn("split", F.when(F.col("window_idx") < 12, "train").otherwise("test"))
    run = lambda old, new: {r["model"]: r for r in training.retrain_if_better(sided(old), windows(spark, new), f"{scratch}/models").collect()}
    first = run(wrong, right + [(9, "Walking", 5, k, 1, 0) for k in range(4)])
    assert (first["current"]["error"], first["retrained"]["error"]) == (1.0, 0.0)
    assert (first["current"]["sample_size"], first["retrained"]["sample_size"], first["retrained"]["chosen"]) == (60, 64, True)
    again = run(right, right)  # the tree in use is the corrected one now, and ties keep it
    assert (again["current"]["error"], again["current"]["chosen"], again["retrained"]["chosen"]) == (0.0, True, False)
    assert run([], right) == {}


def test_notes_that_cover_a_window(spark):
    """A brute-force comparison with notes from one window to ages in length."""
    rng = random.Random(7)
    lo = [(rng.choice([1, 2]), 0, k, rng.randint(-50, 400) * SEC, float(rng.choice([0, 1]))) for k in range(120)]
    notes = []
    for _ in range(60):
        start = rng.randint(-60, 400) * SEC
        notes.append((rng.choice([1, 2]), rng.choice(["Walking", "Jogging", "walking", None]), start, start + rng.choice([4, 5, 30, 31, 70]) * SEC))
    notes += [(1, "Sitting", 395 * SEC, 9 * 10**18), (2, "Sitting", -(2**62), -40 * SEC), (1, "Jogging", 0, None)]
    scored = spark.createDataFrame(lo, "user_id long, session_id int, window_idx int, window_lo long, prediction double")
    noted = spark.createDataFrame(notes, "user_id long, activity string, start_ts long, end_ts long")
    expected = {}
    for user, _, k, at, prediction in lo:
        names = {a for u, a, s, e in notes if u == user and a in CODES and e is not None and s <= at and at + WINDOW <= e}
        if len(names) == 1:
            expected[k] = (names.pop(), prediction)
    found = {r["window_idx"]: (r["activity"], r["prediction"]) for r in live.observed_activities(scored, noted).collect()}
    assert found == expected and len(expected) > 20
    table = {r["activity"]: (r["n_windows"], r["n_correct"]) for r in accuracy_by_activity(scored, noted).collect()}
    for name in CODES:
        right = [CODES[a] == p for a, p in expected.values() if a == name]
        assert table.get(name, (0, 0)) == (len(right), sum(right))
