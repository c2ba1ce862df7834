"""Streaming jobs run to completion over the stored topics.

Each job streams a stored table as its source, runs until every record is
processed (``availableNow``), and returns the sink it wrote.  Checkpoints and
sinks go to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.functions.activity_values import ACTIVITY_COLUMNS
from motionlens.operators.reports import activity_distribution
from motionlens.plans import sql_fragments as sql
from motionlens.plans.detection import BACKFILL_ACTIVITY_SQL, WINDOW_MEAN_SQL
from motionlens.plans.reports import ACTIVITY_TIMELINE_SQL
from motionlens.plans.uploads import FLATTEN_PAYLOAD_SQL, UPLOADS_TO_ACTIVITY_SQL
from motionlens.session import new_run_dir, use_utc
from motionlens.sources.sinks import UpsertLog
from motionlens.sources.tables import TOPIC_RECORD_SCHEMA, UPLOAD_SCHEMA, read_table_stream
from motionlens.streaming import device_clocks, jobs, timeline


def _run(query) -> None:
    query.awaitTermination()


def _state_partitions(spark: SparkSession) -> int:
    """State-store partitions for a fresh run: two per task slot."""
    return 2 * spark.sparkContext.defaultParallelism


def detect_activity(spark: SparkSession, folder: str,
                    settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Closed windows of the raw topic, emitted once each by the streaming
    detector, then published as JSON records to an activity-topic folder by a
    second stream that reads the detector's table."""
    use_utc(spark)
    run = new_run_dir(spark, "detect_activity")
    src = read_table_stream(spark, folder, "sensor_records", TOPIC_RECORD_SCHEMA)
    _run(jobs.start_detection(src, f"{run}/activity", f"{run}/checkpoint", settings,
                                    state_partitions=_state_partitions(spark)))
    table = spark.readStream.schema(jobs.ACTIVITY_SINK_SCHEMA).parquet(f"{run}/activity")
    _run(jobs.start_activity_publisher(table, f"{run}/activity_topic", f"{run}/publish_checkpoint"))
    return jobs.read_activity_sink(spark, f"{run}/activity").select(*ACTIVITY_COLUMNS)


def provisional_windows(spark: SparkSession, folder: str,
                        settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Last emitted running mean of every window, open ones included."""
    use_utc(spark)
    run = new_run_dir(spark, "provisional_windows")
    src = read_table_stream(spark, folder, "sensor_records", TOPIC_RECORD_SCHEMA)
    _run(jobs.start_provisional_windows(src, f"{run}/windows", f"{run}/checkpoint", settings,
                                              state_partitions=_state_partitions(spark)))
    table = UpsertLog(f"{run}/windows", ["window_start", "sessionId", "deviceId"]).read(spark)
    return table.select("window_start", "window_end", "sessionId", "deviceId", "avg_magnitude")


def archive_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic appended, unfiltered and undecoded, to a raw table."""
    use_utc(spark)
    run = new_run_dir(spark, "archive_raw")
    src = read_table_stream(spark, folder, "sensor_records", TOPIC_RECORD_SCHEMA)
    _run(jobs.start_raw_archive(src, f"{run}/raw", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/raw").select(
        "topic", "partition", "offset", "arrival_time", "arrival_date", "key", "value")


def archive_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The activity topic appended, typed, to an activity table."""
    use_utc(spark)
    run = new_run_dir(spark, "archive_activity")
    src = read_table_stream(spark, folder, "activity_records", TOPIC_RECORD_SCHEMA)
    _run(jobs.start_activity_archive(src, f"{run}/activity", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/activity").select(
        "partition", "offset", "arrival_time", *ACTIVITY_COLUMNS, "event_date")


def merge_activity(spark: SparkSession, folder: str) -> DataFrame:
    """The activity topic merged into a table with one row per window."""
    use_utc(spark)
    run = new_run_dir(spark, "merge_activity")
    src = read_table_stream(spark, folder, "activity_records", TOPIC_RECORD_SCHEMA)
    _run(jobs.start_activity_upsert(src, f"{run}/activity", f"{run}/checkpoint",
                                    state_partitions=_state_partitions(spark)))
    return jobs.activity_log(f"{run}/activity").read(spark).select(*ACTIVITY_COLUMNS, "offset")


def _publish(spark: SparkSession, folder: str, run: str) -> None:
    src = read_table_stream(spark, folder, "uploads", UPLOAD_SCHEMA)
    _run(jobs.start_upload_ingest(src, f"{run}/published", f"{run}/publish_checkpoint"))


def publish_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Landed uploads published to the raw topic, with receipts and quarantine beside
    it; returns the records as published."""
    use_utc(spark)
    run = new_run_dir(spark, "publish_uploads")
    _publish(spark, folder, run)
    return spark.read.schema("upload_id long, position int, key string, value string").parquet(
        f"{run}/published/raw").select("upload_id", "position", "key", "value")


def current_activity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device current activity kept live from the activity topic."""
    use_utc(spark)
    run = new_run_dir(spark, "current_activity")
    src = read_table_stream(spark, folder, "activity_records", TOPIC_RECORD_SCHEMA)
    _run(jobs.start_current_activity(src, f"{run}/state", f"{run}/checkpoint",
                                           state_partitions=_state_partitions(spark)))
    return UpsertLog(f"{run}/state", ["deviceId"]).read(spark).select(
        "deviceId", "event_timestamp", "sessionId", "activity", "confidence", "avg_magnitude")


def activity_distribution_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Windows per label over the activity topic stream, each window once."""
    use_utc(spark)
    run = new_run_dir(spark, "activity_distribution")
    src = read_table_stream(spark, folder, "activity_records", TOPIC_RECORD_SCHEMA)
    _run(jobs.start_window_labels(src, f"{run}/windows", f"{run}/checkpoint",
                                        state_partitions=_state_partitions(spark)))
    seen = UpsertLog(f"{run}/windows", ["event_timestamp", "sessionId", "deviceId"]).read(spark)
    return activity_distribution(seen)


def uploads_to_activity_stream(spark: SparkSession, folder: str,
                               settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Closed activity windows from landed uploads read as a stream; the uploads are
    also published to the raw topic, with receipts."""
    use_utc(spark)
    run = new_run_dir(spark, "uploads_to_activity")
    _publish(spark, folder, run)
    src = read_table_stream(spark, folder, "uploads", UPLOAD_SCHEMA)
    _run(jobs.start_uploads_detection(src, f"{run}/activity", f"{run}/checkpoint", settings,
                                            state_partitions=_state_partitions(spark)))
    return jobs.read_activity_sink(spark, f"{run}/activity").select(*ACTIVITY_COLUMNS)


def detect_with_device_clocks(spark: SparkSession, folder: str,
                              settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Closed windows of the raw topic, lateness judged by each device's own clock."""
    use_utc(spark)
    run = new_run_dir(spark, "device_clocks")
    src = read_table_stream(spark, folder, "sensor_records", TOPIC_RECORD_SCHEMA)
    _run(device_clocks.start_device_clock_detection(src, f"{run}/detected", f"{run}/checkpoint", settings))
    return device_clocks.device_clock_activity(spark, f"{run}/detected")


def live_activity_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Segments of equal activity per session, kept current from the activity topic."""
    use_utc(spark)
    run = new_run_dir(spark, "timeline")
    src = read_table_stream(spark, folder, "activity_records", TOPIC_RECORD_SCHEMA)
    _run(timeline.start_timeline(src, f"{run}/timeline", f"{run}/checkpoint",
                                 state_partitions=_state_partitions(spark)))
    return timeline.live_timeline(spark, f"{run}/timeline")


# The results of the jobs above stated in SQL (DuckDB), for tests: what each sink holds once every
# record has been read.

DETECT_ACTIVITY_SQL = f"""
SELECT * FROM ({BACKFILL_ACTIVITY_SQL})
WHERE epoch_us(event_timestamp) <= (SELECT max(t_us) FROM ({sql.KEPT_READINGS})) - 10000000
"""

PROVISIONAL_WINDOWS_SQL = f"""
SELECT window_start, window_end, sessionId, deviceId, avg_magnitude FROM ({WINDOW_MEAN_SQL})
"""

ARCHIVE_RAW_SQL = """
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS arrival_time,
       CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_date, decode(key) AS key,
       decode(value) AS value
FROM sensor_records
"""

ARCHIVE_ACTIVITY_SQL = f"""
SELECT "partition", "offset", arrival_time, event_timestamp, sessionId, deviceId, activity,
       confidence, avg_magnitude, CAST(event_timestamp AS DATE) AS event_date
FROM ({sql.DECODED_ACTIVITY})
"""

ACTIVITY_DISTRIBUTION_STREAM_SQL = f"""
SELECT activity, count(*) AS windows, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY event_timestamp, sessionId, deviceId
                               ORDER BY "partition", "offset") AS rn
  FROM ({sql.DECODED_ACTIVITY}))
WHERE rn = 1 GROUP BY activity
"""

UPLOADS_TO_ACTIVITY_STREAM_SQL = f"""
SELECT * FROM ({UPLOADS_TO_ACTIVITY_SQL})
WHERE epoch_us(event_timestamp) <= (
  SELECT max("timestamp" // 1000) FROM ({FLATTEN_PAYLOAD_SQL})
  WHERE sensorType = 'accelerometer' AND "timestamp" IS NOT NULL) - 10000000
"""

# Each kept reading with the greatest event time that its device had sent before.
_OWN_CLOCKS = f"""
SELECT *, max(t_us) OVER (PARTITION BY deviceId ORDER BY arrival_time, "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock,
       max(t_us) OVER (PARTITION BY deviceId) AS final_clock
FROM ({sql.KEPT_READINGS})
"""

DEVICE_CLOCKS_SQL = f"""
SELECT make_timestamp(end_us) AS event_timestamp, sessionId, deviceId, {sql.band('m')} AS activity,
       {sql.confidence('m')} AS confidence, m AS avg_magnitude, readings
FROM (SELECT end_us, sessionId, deviceId, avg(magnitude) AS m, count(*) AS readings
      FROM (SELECT *, (t_us // 2000000 - unnest(range(5))) * 2000000 + 10000000 AS end_us FROM ({_OWN_CLOCKS}))
      WHERE (clock IS NULL OR end_us > clock - 10000000) AND end_us <= final_clock - 10000000
      GROUP BY ALL)
"""

LIVE_TIMELINE_SQL = f"""
SELECT *, last_end = max(last_end) OVER (PARTITION BY sessionId, deviceId)
          AND last_end >= max(last_end) OVER () - INTERVAL 10 SECOND AS open
FROM ({ACTIVITY_TIMELINE_SQL})
"""
