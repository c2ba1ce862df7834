"""Batch activity detection over the stored raw reading topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.operators.records import decode_records, kept_readings
from motionlens.plans import sql_fragments as sql
from motionlens.operators.windows import detect_activity, label_windows, window_stats
from motionlens.session import new_run_dir, use_utc
from motionlens.sources.sinks import write_partitioned
from motionlens.sources.tables import read_table


def accelerometer_readings(spark: SparkSession, folder: str,
                           settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Decoded raw readings of the detector's sensor type with a time, their
    event time and magnitude."""
    use_utc(spark)
    records = read_table(spark, folder, "sensor_records").select("value", "partition", "offset", "timestamp")
    return kept_readings(decode_records(records), settings)


def backfill_activity(spark: SparkSession, folder: str,
                      settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Activity of every window holding a reading, open ones and 1970 included."""
    return detect_activity(accelerometer_readings(spark, folder, settings), settings)


def write_activity_table(activity: DataFrame, path: str) -> None:
    """Store activity rows partitioned by UTC date of the window end; a rerun
    over the same input replaces the dates it covers."""
    write_partitioned(activity.withColumn("event_date", F.to_date("event_timestamp")),
                      path, ["event_date"])


def store_activity(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Writes the whole activity history as a table by date and returns it as stored.

    ``path`` is by default a new folder below ``spark.checkpoint.dir``.  A rerun
    over the same input replaces what it wrote before."""
    activity = backfill_activity(spark, folder)
    path = path or new_run_dir(spark, "activity")
    write_activity_table(activity, path)
    return spark.read.parquet(path).select(*activity.columns)


def window_mean(spark: SparkSession, folder: str,
                settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean magnitude and reading count per sliding window, without labels."""
    w = window_stats(accelerometer_readings(spark, folder, settings), settings)
    return w.select("window_start", "window_end", "sessionId", "deviceId",
                    "readings", "avg_magnitude")


def window_stddev(spark: SparkSession, folder: str,
                  settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Sample standard deviation of magnitude per sliding window."""
    w = window_stats(accelerometer_readings(spark, folder, settings), settings, with_stddev=True)
    return w.select("window_start", "window_end", "sessionId", "deviceId",
                    F.col("magnitudes").alias("readings"), "avg_magnitude", "stddev_magnitude")


def window_by_message(spark: SparkSession, folder: str,
                      settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Activity per window keyed by message id as well as session and device."""
    keys = ("messageId", "sessionId", "deviceId")
    w = window_stats(accelerometer_readings(spark, folder, settings), settings, keys)
    return label_windows(w, settings, keys)


def window_mean_tumbling(spark: SparkSession, folder: str,
                         settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Activity per non-overlapping window (slide equal to length)."""
    tumbling = settings.tumbling()
    return detect_activity(accelerometer_readings(spark, folder, tumbling), tumbling)


# The results of the jobs above stated in SQL (DuckDB), for tests.

def window_aggregate_sql(keys: str, length_s: int = 10, slide_s: int = 2) -> str:
    """DuckDB SQL of the window aggregate: start (microseconds), keys, counts,
    mean ``m`` and sample standard deviation ``sd``."""
    return f"""
SELECT ws_us, {keys}, count(*) AS readings, count(magnitude) AS magnitudes,
       avg(magnitude) AS m, stddev_samp(magnitude) AS sd
FROM ({sql.sliding(keys, length_s, slide_s)}) GROUP BY ALL
"""


def _activity_sql(keys: str, windows: str, length_s: int = 10) -> str:
    return f"""
SELECT make_timestamp(ws_us + {length_s * 1000000}) AS event_timestamp, {keys},
       {sql.band('m')} AS activity, {sql.confidence('m')} AS confidence, m AS avg_magnitude
FROM ({windows})
"""


BACKFILL_ACTIVITY_SQL = _activity_sql("sessionId, deviceId", window_aggregate_sql("sessionId, deviceId"))

WINDOW_MEAN_SQL = f"""
SELECT make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 10000000) AS window_end,
       sessionId, deviceId, readings, m AS avg_magnitude
FROM ({window_aggregate_sql("sessionId, deviceId")})
"""

WINDOW_STDDEV_SQL = f"""
SELECT make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 10000000) AS window_end,
       sessionId, deviceId, magnitudes AS readings, m AS avg_magnitude, sd AS stddev_magnitude
FROM ({window_aggregate_sql("sessionId, deviceId")})
"""

WINDOW_BY_MESSAGE_SQL = _activity_sql("messageId, sessionId, deviceId",
                                      window_aggregate_sql("messageId, sessionId, deviceId"))

WINDOW_MEAN_TUMBLING_SQL = _activity_sql("sessionId, deviceId",
                                         window_aggregate_sql("sessionId, deviceId", 10, 10))


def sparse_windows(spark: SparkSession, folder: str, min_readings: int = 5,
                   settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per device and UTC day of the window end: windows, windows holding fewer
    than ``min_readings`` readings with a magnitude, and their share - where a
    label rests on too little data."""
    w = window_stats(accelerometer_readings(spark, folder, settings), settings)
    per_day = w.groupBy("deviceId", F.to_date("window_end").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum((F.col("magnitudes") < min_readings).cast("long")).alias("sparse"))
    return per_day.withColumn("sparse_share", F.col("sparse") / F.col("windows"))


SPARSE_WINDOWS_SQL = f"""
SELECT deviceId, CAST(make_timestamp(ws_us + 10000000) AS DATE) AS day, count(*) AS windows,
       count(*) FILTER (WHERE magnitudes < 5) AS sparse,
       count(*) FILTER (WHERE magnitudes < 5) / count(*) AS sparse_share
FROM ({window_aggregate_sql("sessionId, deviceId")}) GROUP BY ALL
"""
