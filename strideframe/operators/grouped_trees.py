"""One decision tree for each group of rows, all grown together level by level.

Fitting a model for each subject in turn would take one job each. Here a level of
all trees is one aggregation: for every open node and feature the classes are
counted by bin, and the split with the lowest Gini impurity is taken. Counts
combine before they are shuffled, so a group may be of any size. The trees follow the
settings of the pooled decision tree: at most 32 bins for each feature, depth 9.

A tree is a map from node to its ``split`` and majority class. Node n has the
children 2n (values up to the split's threshold) and 2n + 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import params
from ..sources.tables import FEATURE_COLUMNS

_LEAST_GAIN = 1e-9


def _bins(features) -> Column:
    """For each feature how many of its thresholds a value exceeds."""

    def exceeded(i: int, value: Column) -> Column:
        return F.size(F.filter(F.col("cuts")[i], lambda cut: cut < value))

    return F.array(*(exceeded(i, F.col(c)) for i, c in enumerate(features)))


def _node(depth: int) -> Column:
    """The node of its group's tree that a row with ``bins`` reaches after ``depth`` splits at most."""
    node = F.lit(1)
    if depth == 0:
        return node

    def down(at: Column, _: Column) -> Column:
        split = F.col("tree")[at]["split"]
        right = F.col("bins")[split["feature"]] > split["bin"]
        return F.when(split.isNotNull(), at * 2 + right.cast("int")).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), node, down)


def fit_trees(train: DataFrame, group: str, label: str = "label", features=FEATURE_COLUMNS, num_classes: int = params.NUM_CLASSES,
              max_depth: int = params.TREE_MAX_DEPTH, max_bins: int = params.TREE_MAX_BINS) -> DataFrame:
    """Fit a tree on each group's rows; returns ``group``, ``cuts`` (thresholds by feature) and ``tree``.

    A group whose rows share a class gets a tree of one node. Rows need complete features.
    """
    shares = F.lit([k / max_bins for k in range(1, max_bins)])
    cuts = [F.array_distinct(F.percentile_approx(c, shares, 10_000)) for c in features]
    trees = train.groupBy(group).agg(F.array(*cuts).alias("cuts")).checkpoint()
    rows = train.join(trees, group).select(group, F.col(label).cast("int").alias("label"), _bins(features).alias("bins")).checkpoint()
    trees = trees.withColumn("tree", F.lit(None).cast("map<int,struct<split:struct<feature:int,bin:int>,class:int>>"))
    of_class = [f"n{k}" for k in range(num_classes)]
    for depth in range(max_depth + 1):
        placed = rows.join(trees.select(group, "tree"), group).select(group, "label", "bins", _node(depth).alias("node"))
        # A node of an earlier level that was not split is a leaf.
        placed = placed.filter(F.col("node") >= 2**depth)
        counts = placed.select(group, "node", "label", F.posexplode("bins").alias("feature", "bin")).groupBy(group, "node", "feature", "bin")
        counts = counts.agg(*(F.count(F.when(F.col("label") == k, 1)).alias(c) for k, c in enumerate(of_class)))
        whole = Window.partitionBy(group, "node", "feature")
        up_to = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counts = counts.select(
            group, "node", "feature", "bin",
            F.array(*(F.sum(c).over(up_to) for c in of_class)).alias("left"),
            F.array(*(F.sum(c).over(whole) for c in of_class)).alias("all"),
        )
        right = F.zip_with("all", "left", lambda a, b: a - b)
        gain = _purity(F.col("left")) + _purity(right) - _purity(F.col("all"))
        may_split = (gain > _LEAST_GAIN) & F.lit(depth < max_depth)
        best = F.max(F.when(may_split, F.struct(gain.alias("gain"), (-F.col("feature")).alias("f"), (-F.col("bin")).alias("b")))).alias("best")
        level = counts.groupBy(group, "node").agg(best, F.first("all").alias("all"))
        split = F.when(F.col("best").isNotNull(), F.struct((-F.col("best.f")).alias("feature"), (-F.col("best.b")).alias("bin")))
        most = F.array_position("all", F.array_max("all")).cast("int") - 1
        level = level.select(group, F.struct("node", F.struct(split.alias("split"), most.alias("class")).alias("at")).alias("entry"))
        level = level.groupBy(group).agg(F.map_from_entries(F.collect_list("entry")).alias("new")).checkpoint()
        if level.isEmpty():
            break
        grown = F.when(F.col("new").isNull(), F.col("tree")).when(F.col("tree").isNull(), F.col("new")).otherwise(F.map_concat("tree", "new"))
        trees = trees.join(level, group, "left").select(group, "cuts", grown.alias("tree")).checkpoint()
    return trees


def _purity(counts: Column) -> Column:
    """Size of a node less its size times its Gini impurity; 0 for an empty one."""
    n = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x).cast("double")
    squares = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    return F.when(n > 0, squares / n).otherwise(F.lit(0.0))


def score_trees(trees: DataFrame, rows: DataFrame, group: str, features=FEATURE_COLUMNS, name: str = "prediction") -> DataFrame:
    """Add each row's class by its group's tree; null for a group without one."""
    placed = rows.join(trees, group, "left").withColumn("bins", F.when(F.col("tree").isNotNull(), _bins(features)))
    leaf = F.col("tree")[_node(params.TREE_MAX_DEPTH)]["class"]
    return placed.select(*rows.columns, leaf.cast("double").alias(name))
