"""Jobs over the activity topic as stored (table ``activity_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.operators import reports as R
from motionlens.operators.activity_table import activity_table, decode_activity_records
from motionlens.operators.ordered import exact_median
from motionlens.plans import sql_fragments as sql
from motionlens.session import use_utc
from motionlens.sources.tables import read_table

PANELS = ("current_activity", "confidence_gauge", "magnitude_series", "activity_timeline",
          "activity_distribution", "recent_activity")


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "activity_records")


def _table(spark: SparkSession, folder: str) -> DataFrame:
    return activity_table(_records(spark, folder))


def upsert_activity(spark: SparkSession, folder: str) -> DataFrame:
    """One row per window, the copy with the greatest (partition, offset)."""
    return _table(spark, folder).drop("partition")


def current_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per device, the label and confidence of its latest window (state panel and gauge)."""
    return R.current_activity(_table(spark, folder))


def magnitude_series(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of window means per device and minute, for the magnitude chart."""
    return R.magnitude_series(_table(spark, folder))


def activity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive windows with one label per session and device."""
    return R.activity_timeline(_table(spark, folder))


def activity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Windows and share per label, for the pie chart."""
    return R.activity_distribution(_table(spark, folder))


def recent_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 newest windows, ranked, for the dashboard table."""
    return R.recent_activity(_table(spark, folder))


def recent_activity_by_device(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest windows of every device, ranked."""
    return R.recent_activity_by_device(_table(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per session and device: time range, windows per label and mean magnitude."""
    return R.session_summary(_table(spark, folder))


def device_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Windows per device, UTC day and label."""
    return R.device_daily_activity(_table(spark, folder))


def activity_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often one label follows another one slide later, with shares."""
    return R.activity_transitions(_table(spark, folder))


def activity_by_hour_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """Windows and share per UTC hour of day and label."""
    return R.activity_by_hour_of_day(_table(spark, folder))


def top_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The ten devices with the most walking, running or sprinting windows."""
    return R.top_active_devices(_table(spark, folder))


def longest_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty longest runs of one label, ranked by span."""
    return R.longest_segments(_table(spark, folder))


def magnitude_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Windows per 1 m/s^2 bin of the mean and per label."""
    return R.magnitude_histogram(_table(spark, folder))


def daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: distinct devices, sessions and windows."""
    return R.daily_active_devices(_table(spark, folder))


def approx_window_quantiles_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p10, p50, p90 of window means per label."""
    return R.window_quantiles_by_activity(_table(spark, folder))


def emission_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour: delay from window end to arrival, every copy counted."""
    d = decode_activity_records(_records(spark, folder)).where(F.col("event_timestamp").isNotNull())
    d = d.select(
        F.date_trunc("hour", "arrival_time").alias("hour"),
        ((F.unix_micros("arrival_time") - F.unix_micros("event_timestamp")) / F.lit(1e6)).alias("delay"))
    spread = d.groupBy("hour").agg(F.min("delay").alias("min_delay"), F.max("delay").alias("max_delay"))
    med = exact_median(d, ["hour"], "delay")
    return med.join(spread, "hour").select(
        "hour", F.col("n").alias("records"), "min_delay",
        F.col("median").alias("median_delay"), "max_delay")


def dashboard_panels(table: DataFrame) -> dict[str, DataFrame]:
    """The six panels: state, confidence gauge, magnitude chart, timeline,
    distribution pie and recent rows."""
    current = R.current_activity(table)
    return {
        "current_activity": current.select("deviceId", "event_timestamp", "sessionId", "activity"),
        "confidence_gauge": current.select("deviceId", "event_timestamp", "confidence"),
        "magnitude_series": R.magnitude_series(table),
        "activity_timeline": R.activity_timeline(table),
        "activity_distribution": R.activity_distribution(table),
        "recent_activity": R.recent_activity(table),
    }


def activity_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """All six panels in one long table: ``panel`` and each row as JSON.

    ``write_dashboard`` stores the panels as separate tables instead."""
    panels = dashboard_panels(_table(spark, folder))
    parts = [df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in panels.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_dashboard(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Refresh every panel table under ``out_dir`` (one Parquet table each)."""
    for name, df in dashboard_panels(_table(spark, folder)).items():
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


# The results of the jobs above stated in SQL (DuckDB), for tests.

_T = f"({sql.ACTIVITY_TABLE})"

UPSERT_ACTIVITY_SQL = f"""
SELECT event_timestamp, sessionId, deviceId, activity, confidence, avg_magnitude, "offset" FROM {_T}
"""

CURRENT_ACTIVITY_SQL = f"""
SELECT deviceId, event_timestamp, sessionId, activity, confidence, avg_magnitude FROM (
  SELECT *, row_number() OVER (PARTITION BY deviceId
      ORDER BY event_timestamp DESC, sessionId DESC NULLS LAST) AS rn FROM {_T})
WHERE rn = 1
"""

MAGNITUDE_SERIES_SQL = f"""
SELECT deviceId, date_trunc('minute', event_timestamp) AS bucket_start, count(*) AS windows,
       avg(avg_magnitude) AS avg_magnitude
FROM {_T} GROUP BY ALL
"""

_SEGMENTS = f"""
SELECT sessionId, deviceId, any_value(activity) AS activity, min(event_timestamp) AS first_end,
       max(event_timestamp) AS last_end, count(*) AS windows
FROM (SELECT *, sum(starts) OVER (PARTITION BY sessionId, deviceId ORDER BY event_timestamp
                                  ROWS UNBOUNDED PRECEDING) AS seg
      FROM (SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                             OR event_timestamp - lag(event_timestamp) OVER w > INTERVAL 2 SECOND
                             OR activity IS DISTINCT FROM lag(activity) OVER w THEN 1 ELSE 0 END AS starts
            FROM {_T} WINDOW w AS (PARTITION BY sessionId, deviceId ORDER BY event_timestamp)))
GROUP BY sessionId, deviceId, seg
"""

ACTIVITY_TIMELINE_SQL = _SEGMENTS

ACTIVITY_DISTRIBUTION_SQL = f"""
SELECT activity, count(*) AS windows, count(*) / sum(count(*)) OVER () AS share
FROM {_T} GROUP BY activity
"""

RECENT_ACTIVITY_SQL = f"""
SELECT event_timestamp, sessionId, deviceId, activity, confidence, avg_magnitude, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY event_timestamp DESC, deviceId ASC NULLS LAST,
                                     sessionId ASC NULLS LAST) AS INTEGER) AS rank FROM {_T})
WHERE rank <= 100
"""

RECENT_ACTIVITY_BY_DEVICE_SQL = f"""
SELECT event_timestamp, sessionId, deviceId, activity, confidence, avg_magnitude, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY deviceId
      ORDER BY event_timestamp DESC, sessionId ASC NULLS LAST) AS INTEGER) AS rank FROM {_T})
WHERE rank <= 5
"""

SESSION_SUMMARY_SQL = f"""
SELECT sessionId, deviceId, min(event_timestamp) AS first_end, max(event_timestamp) AS last_end,
       count(*) AS windows,
       count(*) FILTER (WHERE activity = 'stationary') AS stationary,
       count(*) FILTER (WHERE activity = 'walking') AS walking,
       count(*) FILTER (WHERE activity = 'running') AS running,
       count(*) FILTER (WHERE activity = 'sprinting') AS sprinting,
       avg(avg_magnitude) AS mean_magnitude
FROM {_T} GROUP BY ALL
"""

DEVICE_DAILY_ACTIVITY_SQL = f"""
SELECT deviceId, CAST(event_timestamp AS DATE) AS day, activity, count(*) AS windows
FROM {_T} GROUP BY ALL
"""

ACTIVITY_TRANSITIONS_SQL = f"""
SELECT from_activity, to_activity, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY from_activity) AS share
FROM (SELECT a.activity AS from_activity, b.activity AS to_activity
      FROM {_T} a JOIN {_T} b
        ON a.sessionId IS NOT DISTINCT FROM b.sessionId AND a.deviceId IS NOT DISTINCT FROM b.deviceId
       AND b.event_timestamp = a.event_timestamp + INTERVAL 2 SECOND)
GROUP BY from_activity, to_activity
"""

ACTIVITY_BY_HOUR_OF_DAY_SQL = f"""
SELECT hour, activity, count(*) AS windows,
       count(*) / sum(count(*)) OVER (PARTITION BY hour) AS share
FROM (SELECT CAST(hour(event_timestamp) AS INTEGER) AS hour, activity FROM {_T})
GROUP BY hour, activity
"""

TOP_ACTIVE_DEVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY active_windows DESC, deviceId ASC NULLS LAST) AS INTEGER) AS rank,
       deviceId, active_windows, windows
FROM (SELECT deviceId,
             count(*) FILTER (WHERE activity IN ('walking', 'running', 'sprinting')) AS active_windows,
             count(*) AS windows
      FROM {_T} GROUP BY ALL)
WHERE active_windows > 0
QUALIFY rank <= 10
"""

LONGEST_SEGMENTS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY span_seconds DESC, windows DESC, sessionId ASC NULLS LAST,
                                  deviceId ASC NULLS LAST, first_end ASC NULLS LAST) AS INTEGER) AS rank,
         sessionId, deviceId, activity, first_end, last_end, windows, span_seconds
  FROM (SELECT *, CAST(epoch(last_end) - epoch(first_end) AS BIGINT) AS span_seconds FROM ({_SEGMENTS})))
WHERE rank <= 20
"""

MAGNITUDE_HISTOGRAM_SQL = f"""
SELECT CASE WHEN isfinite(avg_magnitude) THEN CAST(floor(avg_magnitude) AS BIGINT) END AS bin,
       activity, count(*) AS windows
FROM {_T} GROUP BY ALL
"""

DAILY_ACTIVE_DEVICES_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS day, count(DISTINCT deviceId) AS devices,
       count(DISTINCT (sessionId, deviceId)) FILTER (WHERE sessionId IS NOT NULL AND deviceId IS NOT NULL) AS sessions,
       count(*) AS windows
FROM {_T} GROUP BY ALL
"""

EMISSION_LATENCY_SQL = f"""
SELECT date_trunc('hour', arrival_time) AS hour, count(*) AS records, min(d) AS min_delay,
       median(d) AS median_delay, max(d) AS max_delay
FROM (SELECT *, (epoch_us(arrival_time) - epoch_us(event_timestamp)) / 1e6 AS d
      FROM ({sql.DECODED_ACTIVITY}) WHERE event_timestamp IS NOT NULL)
GROUP BY ALL
"""


def activity_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival hour, activity records that repeat a window already sent."""
    return R.activity_copies(decode_activity_records(_records(spark, folder)))


ACTIVITY_COPIES_SQL = f"""
SELECT date_trunc('hour', arrival_time) AS hour, count(*) AS records,
       count(*) FILTER (WHERE rn > 1) AS copies, count(*) FILTER (WHERE rn > 1) / count(*) AS copy_share
FROM (SELECT *, row_number() OVER (PARTITION BY event_timestamp, sessionId, deviceId
                                   ORDER BY "partition", "offset") AS rn
      FROM ({sql.DECODED_ACTIVITY}))
GROUP BY ALL
"""
