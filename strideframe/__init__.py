"""strideframe: accelerometer activity recognition on Spark.

Readings of a three-axis accelerometer are cleaned, cut into recording
sessions and fixed-length windows, summarised into eleven features per
window, and used to train, evaluate and apply decision-tree and
random-forest classifiers. Every step is a DataFrame transformation or a
``pyspark.ml`` stage, so all subjects and series are processed in one
distributed plan.
"""

__all__ = ["params"]
