"""Jobs over the raw reading topic as stored (table ``sensor_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.functions.readings import record_digest
from motionlens.operators import approx as A
from motionlens.operators import raw_reports as R
from motionlens.operators import records as rec
from motionlens.plans import sql_fragments as sql
from motionlens.session import new_run_dir, use_utc
from motionlens.sources.sinks import write_topic
from motionlens.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "sensor_records")


def inspect_records(spark: SparkSession, folder: str) -> DataFrame:
    """Key and value as text beside topic, partition, offset and timestamps."""
    return rec.inspect_records(_records(spark, folder))


def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every record decoded into typed reading fields and event time."""
    return rec.decoded_readings(_records(spark, folder))


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records detection would lose: malformed, no time, no sensor, bad axis."""
    return rec.quarantine_reasons(_records(spark, folder))


def publish_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded readings re-encoded as keyed JSON records."""
    return rec.publish_readings(_records(spark, folder))


def replay_readings(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publishes the re-encoded readings to a topic's folder and returns that topic's
    records with their source position.  ``path`` is by default a new folder."""
    path = path or new_run_dir(spark, "replayed-readings")
    write_topic(publish_readings(spark, folder), path, also=["partition", "offset"])
    return spark.read.parquet(path).select(
        "partition", "offset", *(F.col(c).cast("string").alias(c) for c in ("key", "value")))


def rebuild_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Upload envelopes rebuilt from readings."""
    return rec.rebuild_envelopes(_records(spark, folder))


def raw_sensor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and time ranges per device and sensor type."""
    return R.raw_sensor_summary(rec.decode_records(_records(spark, folder)))


def ingest_volume_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Records and bytes per arrival hour and sensor type."""
    records = _records(spark, folder).withColumn("value_bytes", F.octet_length("value"))
    return R.ingest_volume_hourly(rec.decode_records(records, carry=["value_bytes"]))


def resent_records(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent copies per device."""
    records = _records(spark, folder).withColumn("_digest", record_digest())
    return R.resent_records(rec.decode_records(records, carry=["_digest"]))


def missing_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps in each session's message counter."""
    return R.missing_messages(rec.decode_records(_records(spark, folder)))


def clock_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival minus reading time per device."""
    return R.clock_skew_report(rec.decode_records(_records(spark, folder)))


def sensor_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Median sampling interval and rate per session, device and sensor."""
    return R.sensor_rates(rec.decode_records(_records(spark, folder)))


def reading_gaps(spark: SparkSession, folder: str,
                 settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Accelerometer silences longer than one window."""
    kept = rec.kept_readings(rec.decode_records(_records(spark, folder)), settings)
    return R.reading_gaps(kept, settings)


def late_readings(spark: SparkSession, folder: str,
                  settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Readings behind the watermark per device, and the windows they miss."""
    kept = rec.kept_readings(rec.decode_records(_records(spark, folder)), settings)
    return R.late_readings(kept, settings)


def approx_magnitude_quantiles(spark: SparkSession, folder: str,
                               settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Approximate p50, p90, p99 of reading magnitude per device."""
    kept = rec.kept_readings(rec.decode_records(_records(spark, folder)), settings)
    return A.magnitude_quantiles(kept)


def approx_active_devices_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct devices per arrival hour."""
    return A.active_devices_hourly(rec.decode_records(_records(spark, folder)))


def approx_ingest_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50 and p99 of delivery lag per arrival hour."""
    return A.ingest_lag_quantiles(rec.decode_records(_records(spark, folder)))


# The results of the jobs above stated in SQL (DuckDB), for tests.

INSPECT_RECORDS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset",
       timezone('UTC', "timestamp") AS "timestamp", timestampType
FROM sensor_records
"""

DECODE_READINGS_SQL = f"""
SELECT "partition", "offset", arrival_time, messageId, sessionId, deviceId, sensorType,
       x, y, z, accuracy, "timestamp", make_timestamp("timestamp" // 1000) AS event_time
FROM ({sql.DECODED_READINGS})
"""

QUARANTINE_BAD_RECORDS_SQL = f"""
SELECT "partition", "offset", arrival_time,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN "timestamp" IS NULL THEN 'no_time'
            WHEN sensorType IS NULL THEN 'no_sensor'
            ELSE 'no_axis' END AS reason,
       decode(value) AS value
FROM ({sql.DECODED_READINGS})
WHERE NOT is_object OR "timestamp" IS NULL OR sensorType IS NULL
   OR x IS NULL OR y IS NULL OR z IS NULL OR isnan(x) OR isnan(y) OR isnan(z)
"""

RAW_SENSOR_SUMMARY_SQL = f"""
SELECT deviceId, sensorType, count(*) AS records, count("timestamp") AS timed,
       make_timestamp(min("timestamp" // 1000)) AS first_event,
       make_timestamp(max("timestamp" // 1000)) AS last_event,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM ({sql.DECODED_READINGS}) WHERE is_object GROUP BY ALL
"""

INGEST_VOLUME_HOURLY_SQL = f"""
SELECT date_trunc('hour', arrival_time) AS hour, sensorType, count(*) AS records,
       sum(octet_length(value)) AS value_bytes
FROM ({sql.DECODED_READINGS}) GROUP BY ALL
"""

RESENT_RECORDS_SQL = f"""
SELECT deviceId, count(*) AS records, count(*) FILTER (WHERE copy > 1) AS resent,
       count(*) FILTER (WHERE copy > 1) / count(*) AS resent_share
FROM (SELECT *, row_number() OVER (PARTITION BY key, value
                                   ORDER BY arrival_time, "partition", "offset") AS copy
      FROM ({sql.DECODED_READINGS}))
GROUP BY ALL
"""

MISSING_MESSAGES_SQL = f"""
SELECT sessionId, deviceId, min(messageId) AS min_message, max(messageId) AS max_message,
       count(DISTINCT messageId) AS distinct_messages,
       max(messageId) - min(messageId) + 1 - count(DISTINCT messageId) AS missing
FROM ({sql.DECODED_READINGS}) WHERE messageId IS NOT NULL GROUP BY ALL
"""

CLOCK_SKEW_REPORT_SQL = f"""
SELECT deviceId, count(*) AS readings, min(lag) AS min_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag < 0) AS ahead
FROM (SELECT deviceId, (epoch_us(arrival_time) - "timestamp" // 1000) / 1e6 AS lag
      FROM ({sql.DECODED_READINGS}) WHERE "timestamp" IS NOT NULL)
GROUP BY ALL
"""

SENSOR_RATES_SQL = f"""
WITH t AS (SELECT DISTINCT sessionId, deviceId, sensorType, "timestamp"
           FROM ({sql.DECODED_READINGS}) WHERE "timestamp" IS NOT NULL),
g AS (SELECT *, ("timestamp" - lag("timestamp") OVER (
          PARTITION BY sessionId, deviceId, sensorType ORDER BY "timestamp")) / 1e6 AS gap_ms FROM t)
SELECT sessionId, deviceId, sensorType, count(*) AS readings, median(gap_ms) AS median_gap_ms,
       1000 / median(gap_ms) AS rate_hz
FROM g GROUP BY ALL HAVING count(*) >= 2
"""

READING_GAPS_SQL = f"""
WITH t AS (SELECT DISTINCT sessionId, deviceId, t_us FROM ({sql.KEPT_READINGS})),
g AS (SELECT *, lag(t_us) OVER (PARTITION BY sessionId, deviceId ORDER BY t_us) AS prev FROM t)
SELECT sessionId, deviceId, make_timestamp(prev) AS gap_start, make_timestamp(t_us) AS gap_end,
       (t_us - prev) / 1e6 AS gap_seconds
FROM g WHERE t_us - prev > 10000000
"""

LATE_READINGS_SQL = f"""
WITH k AS (SELECT *, max(t_us) OVER (ORDER BY arrival_time, "partition", "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                     - 10000000 AS wm
           FROM ({sql.KEPT_READINGS})),
s AS (SELECT deviceId, t_us, wm,
             (SELECT count(*) FROM range(5) r(i)
              WHERE (t_us // 2000000 - i) * 2000000 + 10000000 <= wm) AS lost
      FROM k)
SELECT deviceId, count(*) AS readings, count(*) FILTER (WHERE t_us < wm) AS late,
       sum(coalesce(lost, 0)) AS lost_windows,
       max((wm - t_us) / 1e6) FILTER (WHERE t_us < wm) AS max_lateness_seconds
FROM s GROUP BY ALL
"""
