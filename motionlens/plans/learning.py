"""Jobs that learn or check band limits against the data and people's labels."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.functions.bands import activity_label
from motionlens.operators import classifier as C
from motionlens.operators import learning as L
from motionlens.operators.windows import window_stats
from motionlens.plans import sql_fragments as sql
from motionlens.plans.detection import window_aggregate_sql, accelerometer_readings
from motionlens.session import new_run_dir, shared_root
from motionlens.sources.tables import read_table

# Starting centres of the four magnitude clusters (m/s^2).
START_CENTRES = [1.0, 5.0, 14.0, 30.0]


def _windows(spark: SparkSession, folder: str, settings: DetectorSettings,
             with_stddev: bool = False) -> DataFrame:
    return window_stats(accelerometer_readings(spark, folder, settings), settings,
                        with_stddev=with_stddev)


def _labelled(spark: SparkSession, folder: str, value: str, settings: DetectorSettings,
              with_stddev: bool = False) -> DataFrame:
    w = _windows(spark, folder, settings, with_stddev).where(L.finite(value)).select(
        "window_start", "window_end", "sessionId", "deviceId", value)
    return L.labelled_windows(w, read_table(spark, folder, "activity_labels"))


def activity_confusion(spark: SparkSession, folder: str,
                       settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Detected band against people's label, per labelled window."""
    return L.confusion(_labelled(spark, folder, "avg_magnitude", settings), settings)


def labelled_bands(spark: SparkSession, folder: str,
                   settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Each labelled window with the ``band`` that its mean falls in."""
    return _labelled(spark, folder, "avg_magnitude", settings).select(
        F.col("window_end").alias("event_timestamp"), "sessionId", "deviceId", "label",
        activity_label(F.col("avg_magnitude"), settings.bands).alias("band"))


def learn_activity_bands(spark: SparkSession, folder: str,
                         settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Best three limits on the 0.1 grid up to 60 for window mean magnitude."""
    labelled = _labelled(spark, folder, "avg_magnitude", settings)
    return L.best_limits(spark, labelled, "avg_magnitude", per_unit=10, grid_size=600)


def learn_stddev_bands(spark: SparkSession, folder: str,
                       settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Best three limits on the 0.05 grid up to 30 for the sample standard deviation."""
    labelled = _labelled(spark, folder, "stddev_magnitude", settings, with_stddev=True)
    return L.best_limits(spark, labelled, "stddev_magnitude", per_unit=20, grid_size=600)


def cluster_magnitude_bands(spark: SparkSession, folder: str,
                            settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Four magnitude clusters of window means by Lloyd's k-means.

    The window means are checkpointed once (to the shared checkpoint folder)
    so the rounds rescan a stored table instead of recomputing windows."""
    shared_root(spark)
    values = (_windows(spark, folder, settings).where(L.finite("avg_magnitude"))
              .select(F.col("avg_magnitude").alias("value")).checkpoint())
    centres, rounds = L.kmeans_1d(values, "value", START_CENTRES)
    return L.cluster_table(spark, values, "value", centres, rounds)


def label_coverage(spark: SparkSession, folder: str,
                   settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per device: sessions with detector windows, how many of them people
    labelled, and the share of windows lying inside an agreeing label - how
    far the labelled data reaches before band limits are learned from it."""
    w = _windows(spark, folder, settings).select(
        "window_start", "window_end", "sessionId", "deviceId")
    labels = read_table(spark, folder, "activity_labels")
    labelled = L.labelled_windows(w, labels).select(
        "window_start", "sessionId", "deviceId", F.lit(True).alias("_labelled"))
    marked = w.join(labelled, ["window_start", "sessionId", "deviceId"], "left")
    seg_sessions = L.clean_labels(labels).select("sessionId", "deviceId").distinct() \
        .withColumn("_has_label", F.lit(True))
    sessions = marked.groupBy("sessionId", "deviceId").agg(
        F.count(F.lit(1)).alias("_windows"),
        F.sum(F.coalesce(F.col("_labelled"), F.lit(False)).cast("long")).alias("_lw"))
    sessions = sessions.join(seg_sessions, ["sessionId", "deviceId"], "left")
    out = sessions.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.coalesce(F.col("_has_label"), F.lit(False)).cast("long")).alias("labelled_sessions"),
        F.sum("_windows").alias("windows"),
        F.sum("_lw").alias("labelled_windows"))
    return out.withColumn("labelled_share", F.col("labelled_windows") / F.col("windows"))


def train_activity_classifier(spark: SparkSession, folder: str, path: str | None = None,
                              settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Learns to label windows from people's labels and tests it on unseen sessions.

    A quarter of the sessions, chosen by a hash of their ids, is held out; returned are
    their labelled windows with the true and the predicted activity (NULL if there is
    nothing to learn from).  The model is saved below ``path``, by default a new folder."""
    features = C.window_features(accelerometer_readings(spark, folder, settings), settings)
    labelled = L.labelled_windows(features, read_table(spark, folder, "activity_labels"))
    held = new_run_dir(spark, "labelled-windows")
    labelled.withColumn("held_out", F.substring(F.sha1(F.col("sessionId").cast("binary")), 1, 1).isin(*"0123")) \
        .write.parquet(held)
    windows = spark.read.parquet(held)
    test, training = windows.where("held_out"), windows.where("not held_out")
    if training.isEmpty():
        judged = test.withColumn("activity", F.lit(None).cast("string"))
    else:
        path = path or new_run_dir(spark, "activity-classifier")
        C.train_classifier(training).write().overwrite().save(path)
        judged = C.classify_windows(test, PipelineModel.load(path))
    return judged.select(F.col("window_end").alias("event_timestamp"), "sessionId", "deviceId",
                         F.col("label").alias("true_activity"), F.col("activity").alias("predicted_activity"))


def classified_activity(spark: SparkSession, folder: str, model: str,
                        settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Activity of every window with a defined mean, by a saved classifier instead of bands."""
    features = C.window_features(accelerometer_readings(spark, folder, settings), settings)
    return C.classify_windows(features, PipelineModel.load(model)).select(
        F.col("window_end").alias("event_timestamp"), "sessionId", "deviceId", "activity", "confidence",
        F.col("mean").alias("avg_magnitude"))


# The results of the jobs above stated in SQL (DuckDB), for tests.

def _labelled_windows_sql(finite_only: bool) -> str:
    where = "WHERE isfinite(m)" if finite_only else ""
    return rf"""
WITH w AS (SELECT ws_us, sessionId, deviceId, m FROM ({window_aggregate_sql("sessionId, deviceId")}) {where}),
l AS (SELECT DISTINCT sessionId, deviceId, lower(regexp_replace(activity, '^\s+|\s+$', '', 'g')) AS label,
             epoch_us(start_time) AS s_us, epoch_us(end_time) AS e_us
      FROM activity_labels WHERE activity IS NOT NULL),
j AS (SELECT w.ws_us, w.sessionId, w.deviceId, w.m, l.label
      FROM w JOIN l ON w.sessionId = l.sessionId AND w.deviceId = l.deviceId
       AND l.s_us <= w.ws_us AND w.ws_us + 10000000 <= l.e_us
      WHERE l.label IN ('stationary', 'walking', 'running', 'sprinting'))
SELECT ws_us, sessionId, deviceId, any_value(m) AS m, min(label) AS label
FROM j GROUP BY ws_us, sessionId, deviceId HAVING min(label) = max(label)
"""


ACTIVITY_CONFUSION_SQL = f"""
SELECT true_activity, predicted_activity, count(*) AS windows,
       count(*) / sum(count(*)) OVER (PARTITION BY true_activity) AS share
FROM (SELECT label AS true_activity, {sql.band('m')} AS predicted_activity
      FROM ({_labelled_windows_sql(True)}))
GROUP BY true_activity, predicted_activity
"""

LABEL_COVERAGE_SQL = rf"""
WITH w AS (SELECT ws_us, sessionId, deviceId FROM ({window_aggregate_sql("sessionId, deviceId")})),
g AS ({_labelled_windows_sql(False)}),
seg AS (SELECT DISTINCT sessionId, deviceId FROM activity_labels
        WHERE activity IS NOT NULL
          AND lower(regexp_replace(activity, '^\s+|\s+$', '', 'g'))
              IN ('stationary', 'walking', 'running', 'sprinting')),
per_session AS (
  SELECT w.sessionId, w.deviceId, count(*) AS windows, count(g.ws_us) AS labelled_windows
  FROM w LEFT JOIN g ON w.ws_us = g.ws_us AND w.sessionId = g.sessionId AND w.deviceId = g.deviceId
  GROUP BY w.sessionId, w.deviceId)
SELECT p.deviceId, count(*) AS sessions, count(seg.sessionId) AS labelled_sessions,
       sum(p.windows) AS windows, sum(p.labelled_windows) AS labelled_windows,
       sum(p.labelled_windows) / sum(p.windows) AS labelled_share
FROM per_session p LEFT JOIN seg ON p.sessionId = seg.sessionId AND p.deviceId = seg.deviceId
GROUP BY p.deviceId
"""
