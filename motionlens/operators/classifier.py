"""A classifier of windows, learned from people's labels, in place of fixed bands."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.config import ACTIVITY_LABELS, DetectorSettings
from motionlens.operators.learning import finite
from motionlens.operators.windows import SESSION_KEYS

MEASURED = ("magnitude", "x", "y", "z")
FEATURES = tuple(f"{kind}_{c}" for c in MEASURED for kind in ("avg", "sd", "min", "max"))


def window_features(readings: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Per window, session and device: mean, spread and range of the magnitude and of each axis.

    Readings without a magnitude do not count; a spread that is undefined is 0."""
    spreads = {"avg": F.avg, "sd": F.stddev_samp, "min": F.min, "max": F.max}
    whole = readings.where(F.col("magnitude").isNotNull())
    grouped = whole.groupBy(F.window("event_time", settings.window, settings.slide).alias("window"), *SESSION_KEYS).agg(
        *(spreads[kind](c).alias(f"{kind}_{c}") for c in MEASURED for kind in spreads))
    return grouped.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *SESSION_KEYS,
        F.col("avg_magnitude").alias("mean"),
        *(F.when(finite(f), F.col(f)).otherwise(0.0).alias(f) for f in FEATURES)).where(finite("mean"))


def train_classifier(labelled: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel:
    """A random forest fitted across the cluster on windows with their ``label``."""
    kinds = {"ml_attr": {"type": "nominal", "vals": list(ACTIVITY_LABELS)}}
    numbers = F.array_position(F.array(*map(F.lit, ACTIVITY_LABELS)), F.col("label")) - 1
    known = labelled.withColumn("_class", numbers.cast("double").alias("_class", metadata=kinds))
    forest = RandomForestClassifier(labelCol="_class", featuresCol="_features", predictionCol="_predicted",
                                    probabilityCol="_shares", rawPredictionCol="_votes",
                                    numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="_features"), forest]).fit(known)


def classify_windows(windows: DataFrame, model: PipelineModel) -> DataFrame:
    """Windows with the model's ``activity`` and its ``confidence``, the share of votes for it."""
    scored = model.transform(windows)
    names = F.array(*map(F.lit, ACTIVITY_LABELS))
    return scored.select(*windows.columns, names[F.col("_predicted").cast("int")].alias("activity"),
                         F.array_max(vector_to_array("_shares")).alias("confidence"))
