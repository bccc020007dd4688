"""Decision-tree and random-forest pipelines with the method's standard settings."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import params
from ..sources.tables import FEATURE_COLUMNS


def with_class_metadata(df: DataFrame, label_col: str = "label",
                        num_classes: int = params.NUM_CLASSES) -> DataFrame:
    """Mark the label as nominal with a fixed number of classes, even if some are absent."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": num_classes, "name": label_col}}
    return df.withColumn(label_col, F.col(label_col).cast("double").alias(label_col, metadata=meta))


def assembler() -> VectorAssembler:
    """Packs the eleven features, in model order, into ``features``."""
    return VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")


def tree_pipeline(max_depth: int = params.TREE_MAX_DEPTH, max_bins: int = params.TREE_MAX_BINS,
                  seed: int = params.FOREST_SEED) -> Pipeline:
    """Assembler and decision tree: gini impurity, depth 9, 32 bins, continuous features."""
    dt = DecisionTreeClassifier(
        featuresCol="features", labelCol="label", impurity=params.TREE_IMPURITY,
        maxDepth=max_depth, maxBins=max_bins, seed=seed,
    )
    return Pipeline(stages=[assembler(), dt])


def forest_pipeline(num_trees: int = params.FOREST_NUM_TREES, max_depth: int = params.TREE_MAX_DEPTH,
                    max_bins: int = params.TREE_MAX_BINS, seed: int = params.FOREST_SEED) -> Pipeline:
    """Assembler and random forest: 10 trees, automatic feature subsets, gini, depth 9, 32 bins."""
    rf = RandomForestClassifier(
        featuresCol="features", labelCol="label", impurity=params.TREE_IMPURITY,
        maxDepth=max_depth, maxBins=max_bins, numTrees=num_trees,
        featureSubsetStrategy=params.FOREST_SUBSET_STRATEGY, seed=seed,
    )
    return Pipeline(stages=[assembler(), rf])


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a pipeline on labelled feature rows."""
    return pipeline.fit(with_class_metadata(train))


def score(model: PipelineModel, rows: DataFrame, keep=()) -> DataFrame:
    """Add ``prediction`` (class code as DOUBLE) to feature rows; other model columns are dropped."""
    out = model.transform(rows)
    return out.select(*rows.columns, "prediction", *keep)


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> str:
    """Write a fitted model; an existing path is an error unless ``overwrite``."""
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Read a model written by ``save_model``."""
    return PipelineModel.load(path)


def classifier(model: PipelineModel):
    """The fitted classifier stage of a pipeline model."""
    return model.stages[-1]
