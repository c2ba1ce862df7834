"""Jobs that build clean tables from the topics and put stored ones right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.functions.readings import magnitude
from motionlens.operators.activity_table import WINDOW_KEY, activity_table, upgraded_activity_table
from motionlens.operators.alignment import latest_beside
from motionlens.operators.cleaning import (
    CLEAN_COLUMNS, clean_records, correct_clocks as with_corrected_clocks, judged_records, without_gravity)
from motionlens.operators.ingest import check_uploads
from motionlens.operators.records import set_aside
from motionlens.operators.summaries import add_summaries, merged_quantiles, stored_summaries
from motionlens.operators.upkeep import compare_activity, correct_activity, lost_readings, replace_old_layout
from motionlens.operators.windows import SESSION_KEYS, label_windows, window_stats
from motionlens.plans import sql_fragments as sql
from motionlens.plans.detection import BACKFILL_ACTIVITY_SQL, backfill_activity, write_activity_table
from motionlens.plans.uploads import FLATTEN_PAYLOAD_SQL
from motionlens.session import new_run_dir, use_utc
from motionlens.sources.sinks import path_exists, write_partitioned, write_topic
from motionlens.sources.tables import read_table
from motionlens.streaming.jobs import activity_log


def clean_readings(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Writes each usable reading of the raw topic once, with repaired time and sensor name,
    and returns that table.

    Below ``path`` (by default a new folder) lie ``readings``, by date, with ``records``,
    how often each was sent, and ``quarantine``, the unusable records with their reason.
    A rerun over the same input replaces both."""
    use_utc(spark)
    decoded = new_run_dir(spark, "decoded-records")
    judged_records(read_table(spark, folder, "sensor_records")).write.parquet(decoded)
    judged = spark.read.parquet(decoded)
    path = path or new_run_dir(spark, "clean-readings")
    write_partitioned(clean_records(judged), f"{path}/readings", ["event_date"])
    set_aside(judged).write.mode("overwrite").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/readings").select(*CLEAN_COLUMNS)


def align_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Every accelerometer reading beside the phone's latest gyroscope, gravity and
    magnetometer readings, from the clean readings."""
    return latest_beside(clean_readings(spark, folder))


def correct_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """The clean readings with the times of phones whose clocks run fast put right."""
    return with_corrected_clocks(clean_readings(spark, folder)).drop("event_date")


def rebuild_activity_history(spark: SparkSession, folder: str, path: str | None = None,
                             settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Writes the activity history with client faults repaired, and returns it as stored.

    Copies, wrong time units, fast clocks and gravity left in no longer count.  ``path`` is
    an activity table by date, by default a new one; a rerun over the same input replaces it."""
    readings = without_gravity(correct_clocks(spark, folder)).withColumn(
        "magnitude", magnitude(F.col("x"), F.col("y"), F.col("z")))
    keys = (*SESSION_KEYS, "gravity_removed")
    history = label_windows(window_stats(readings, settings, keys), settings, (*keys, "readings"))
    path = path or new_run_dir(spark, "activity-history")
    write_activity_table(history, path)
    return spark.read.parquet(path).select(*history.columns)


def magnitude_summaries(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of magnitude per device and day, and per device over
    all days, from stored hourly summaries.

    ``path`` holds the summaries, by default a new folder; a further run adds only the
    readings that came since."""
    path = path or new_run_dir(spark, "magnitude-summaries")
    add_summaries(clean_readings(spark, folder), path)
    return merged_quantiles(stored_summaries(spark, path))


def recover_lost_readings(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publishes readings that uploads brought but the raw topic lacks, and returns them.

    ``path`` is the topic's folder, by default a new one; each record keeps its upload
    and position there."""
    use_utc(spark)
    checked = check_uploads(read_table(spark, folder, "uploads"))
    path = path or new_run_dir(spark, "recovered-readings")
    lost = lost_readings(checked, read_table(spark, folder, "sensor_records"))
    write_topic(lost, path, also=["upload_id", "position"])
    return spark.read.parquet(path).select(
        "upload_id", "position", *(F.col(c).cast("string").alias(c) for c in ("key", "value")))


def upgrade_activity_layout(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Brings rows of the older activity layout into the present one, in the stored table too.

    ``path`` is the table that the activity topic is merged into; a missing one (by default
    a new folder) is first filled from the stored topic.  Returned are all windows."""
    use_utc(spark)
    records = read_table(spark, folder, "activity_records")
    log = activity_log(path or new_run_dir(spark, "activity"))
    if not path_exists(spark, log.path):
        log.write(activity_table(records), 0)
    upgraded = upgraded_activity_table(records)
    replace_old_layout(upgraded, log)
    return upgraded.drop("partition", "offset")


def reconcile_activity(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Compares the activity table with a recomputation from the raw topic and corrects it.

    ``path`` is the table that the activity topic is merged into; a missing one (by default
    a new folder) is first filled from the stored topic.  Returned is the state before the
    correction, one row per window.  Windows that cannot be recomputed stay."""
    use_utc(spark)
    log = activity_log(path or new_run_dir(spark, "activity"))
    if not path_exists(spark, log.path):
        log.write(activity_table(read_table(spark, folder, "activity_records")), 0)
    report = new_run_dir(spark, "reconciled")
    compare_activity(log.read(spark), backfill_activity(spark, folder)).write.parquet(report)
    compared = spark.read.parquet(report)
    correct_activity(compared, log)
    return compared.select(*WINDOW_KEY, "archived_activity", "archived_magnitude", "recomputed_activity",
                           "recomputed_magnitude", "status")


# The results of the jobs above stated in SQL (DuckDB), for tests.

CLEAN_READINGS_SQL = f"""
SELECT *, CAST(event_time AS DATE) AS event_date FROM (
  SELECT "partition", "offset", arrival_time, messageId, sessionId, deviceId, lower(sensorType) AS sensorType,
         x, y, z, accuracy, make_timestamp(CASE WHEN "timestamp" BETWEEN 0 AND 99999999999999
                                           THEN "timestamp" * 1000 ELSE "timestamp" // 1000 END) AS event_time,
         row_number() OVER (PARTITION BY key, value ORDER BY arrival_time, "partition", "offset") AS copy
  FROM ({sql.DECODED_READINGS})
  WHERE is_object AND "timestamp" IS NOT NULL AND sensorType IS NOT NULL
    AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND NOT isnan(x) AND NOT isnan(y) AND NOT isnan(z))
WHERE copy = 1
"""


def _latest_sql(sensor: str) -> str:
    parts = ", ".join(
        f"""last_value(CASE WHEN sensorType = '{sensor}' THEN {axis} END IGNORE NULLS) OVER w AS {sensor}_{axis}"""
        for axis in "xyz")
    return parts


# The matched readings' axes stand in columns of their own, such as gravity_x.
ALIGN_SENSORS_SQL = f"""
SELECT * FROM (
  SELECT "partition", "offset", sessionId, deviceId, event_time, x, y, z, sensorType,
         {", ".join(map(_latest_sql, ("gyroscope", "gravity", "magnetometer")))}
  FROM ({CLEAN_READINGS_SQL})
  WINDOW w AS (PARTITION BY sessionId, deviceId
               ORDER BY event_time, sensorType = 'accelerometer', "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE sensorType = 'accelerometer'
"""

CORRECT_CLOCKS_SQL = f"""
WITH clean AS MATERIALIZED (
  SELECT *, epoch_us(event_time) - epoch_us(arrival_time) AS lead_us FROM ({CLEAN_READINGS_SQL})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sessionId, deviceId ORDER BY lead_us DESC) AS nth,
                  count(*) OVER (PARTITION BY sessionId, deviceId) AS n FROM clean),
shifts AS (SELECT sessionId, deviceId, greatest(lead_us, 0) AS shift FROM ranked WHERE nth = (n + 9) // 10)
SELECT c.* EXCLUDE (event_time, event_date, lead_us), make_timestamp(epoch_us(event_time) - shift) AS event_time,
       shift / 1e6 AS shift_seconds
FROM clean c JOIN shifts s ON c.sessionId IS NOT DISTINCT FROM s.sessionId AND c.deviceId IS NOT DISTINCT FROM s.deviceId
"""

REBUILT_HISTORY_SQL = f"""
WITH rows AS MATERIALIZED (
  SELECT * FROM ({CORRECT_CLOCKS_SQL})
  WHERE sensorType = 'accelerometer' AND NOT isinf(x) AND NOT isinf(y) AND NOT isinf(z)),
means AS (SELECT *, avg(x) OVER s AS mx, avg(y) OVER s AS my, avg(z) OVER s AS mz FROM rows
          WINDOW s AS (PARTITION BY sessionId, deviceId)),
freed AS (SELECT *, sqrt(mx * mx + my * my + mz * mz) >= 4.9 AS gravity_removed FROM means),
lengths AS (
  SELECT *, CASE WHEN gravity_removed THEN sqrt((x - mx) ** 2 + (y - my) ** 2 + (z - mz) ** 2)
                 ELSE sqrt(x * x + y * y + z * z) END AS magnitude FROM freed),
windows AS (
  SELECT (epoch_us(event_time) // 2000000 - i) * 2000000 + 10000000 AS end_us, sessionId, deviceId, gravity_removed,
         avg(magnitude) AS m, count(*) AS readings
  FROM (SELECT *, unnest(range(5)) AS i FROM lengths) GROUP BY ALL)
SELECT make_timestamp(end_us) AS event_timestamp, sessionId, deviceId, gravity_removed, readings, m AS avg_magnitude,
       {sql.band('m')} AS activity, {sql.confidence('m')} AS confidence
FROM windows
"""

_READING = "messageId, sessionId, deviceId, sensorType, x, y, z, accuracy, \"timestamp\""

# Where the lost readings first stood; their keys and values are those of the ingest job.
LOST_PLACES_SQL = f"""
SELECT min(place).upload_id AS upload_id, min(place).position AS position FROM (
  SELECT {_READING}, {{'upload_id': upload_id, 'position': position}} AS place, 0 AS arrived
  FROM ({FLATTEN_PAYLOAD_SQL})
  UNION ALL SELECT {_READING}, NULL, 1 FROM ({sql.DECODED_READINGS}))
GROUP BY {_READING} HAVING max(arrived) = 0
"""

RECONCILE_ACTIVITY_SQL = f"""
SELECT coalesce(a.event_timestamp, r.event_timestamp) AS event_timestamp,
       coalesce(a.sessionId, r.sessionId) AS sessionId, coalesce(a.deviceId, r.deviceId) AS deviceId,
       a.activity AS archived_activity, a.avg_magnitude AS archived_magnitude,
       r.activity AS recomputed_activity, r.avg_magnitude AS recomputed_magnitude,
       CASE WHEN a.event_timestamp IS NULL THEN 'missing' WHEN r.event_timestamp IS NULL THEN 'extra'
            WHEN a.activity IS NOT DISTINCT FROM r.activity THEN 'same' ELSE 'different' END AS status
FROM ({sql.ACTIVITY_TABLE}) a FULL JOIN ({BACKFILL_ACTIVITY_SQL}) r
  ON a.event_timestamp = r.event_timestamp AND coalesce('+' || a.sessionId, '') = coalesce('+' || r.sessionId, '')
 AND coalesce('+' || a.deviceId, '') = coalesce('+' || r.deviceId, '')
"""

UPGRADED_ACTIVITY_SQL = f"""
WITH marked AS (
  SELECT "partition", "offset", json_type(j) = 'OBJECT' AND json_type(j, '$.messageId') IS NOT NULL
         AND json_type(j, '$.confidence') IS NULL AS old, {sql.typed('j', 'magnitude', 'double')} AS m
  FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j FROM activity_records))
SELECT event_timestamp, sessionId, deviceId, coalesce(old, false) AS upgraded,
       CASE WHEN old THEN {sql.band('m')} ELSE activity END AS activity,
       CASE WHEN old THEN {sql.confidence('m')} ELSE confidence END AS confidence,
       CASE WHEN old THEN m ELSE avg_magnitude END AS avg_magnitude
FROM ({sql.ACTIVITY_TABLE}) JOIN marked USING ("partition", "offset")
"""
