"""Jobs over landed uploads (table ``uploads``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.functions.readings import event_time, magnitude
from motionlens.operators import ingest as I
from motionlens.operators.windows import detect_activity
from motionlens.plans import sql_fragments as sql
from motionlens.session import new_run_dir, use_utc
from motionlens.sources.sinks import write_topic
from motionlens.sources.tables import read_table


def _checked(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return I.check_uploads(read_table(spark, folder, "uploads"))


def validate_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Status, first failed check, payload length and published count per upload."""
    return I.validate_envelopes(_checked(spark, folder))


def quarantine_uploads(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Judges every upload and adds the rejected ones, with reason and body, to a
    quarantine table; ``path`` is by default a new folder."""
    judged = validate_envelopes(spark, folder)
    rejected = judged.where("status = 'rejected'").select("upload_id", "reason")
    bodies = read_table(spark, folder, "uploads")
    (bodies.join(rejected, "upload_id").write.mode("append")
     .parquet(path or new_run_dir(spark, "quarantine")))
    return judged


def ingest_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """The upload route's receipt for each upload."""
    return I.ingest_receipts(_checked(spark, folder))


def flatten_payload(spark: SparkSession, folder: str) -> DataFrame:
    """One typed wire reading per published payload element."""
    return I.flatten_payload(I.published_elements(_checked(spark, folder)))


def ingest_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed raw records of every published reading."""
    return I.raw_records(I.published_elements(_checked(spark, folder)))


def rescue_documented_uploads(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publishes the readings of uploads in the documented layout, which the upload checks
    reject, and returns their records.  ``path`` is the topic's folder, by default a new one."""
    use_utc(spark)
    path = path or new_run_dir(spark, "rescued-uploads")
    write_topic(I.documented_records(read_table(spark, folder, "uploads")), path, also=["upload_id", "position"])
    return spark.read.parquet(path).select(
        "upload_id", "position", *(F.col(c).cast("string").alias(c) for c in ("key", "value")))


def rejected_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Payload elements lost behind an incomplete reading, with the reason."""
    return I.rejected_readings(_checked(spark, folder))


def retried_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads repeating an earlier upload's body exactly."""
    use_utc(spark)
    return I.retried_uploads(read_table(spark, folder, "uploads"))


def upload_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, rejected and retried uploads and published readings per device."""
    use_utc(spark)
    marked = I.mark_retries(read_table(spark, folder, "uploads"))
    return I.upload_quality_report(I.check_uploads(marked))


def upload_readings(checked: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Published readings of the detector's sensor type with event time and magnitude."""
    flat = I.flatten_payload(I.published_elements(checked))
    return (flat.where((F.col("sensorType") == settings.sensor_type)
                       & F.col("timestamp").isNotNull())
                .withColumn("event_time", event_time("timestamp"))
                .withColumn("magnitude", magnitude(F.col("x"), F.col("y"), F.col("z"))))


def uploads_to_activity(spark: SparkSession, folder: str,
                        settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Activity per sliding window straight from landed uploads (batch)."""
    return detect_activity(upload_readings(_checked(spark, folder), settings), settings)


# The results of the jobs above stated in SQL (DuckDB), for tests.

# Each upload with its checks: the body must be strict JSON (no bare NaN or
# Infinity), an object with the three ids and an array payload; elements
# are checked in order.
_CHECKED_UPLOADS_SQL = r"""
WITH u AS (
  SELECT upload_id, timezone('UTC', received_at) AS received_at, body,
         CASE WHEN json_valid(body)
               AND NOT regexp_matches(body, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]')
              THEN body END AS j
  FROM uploads),
o AS (
  SELECT *, j IS NOT NULL AND json_type(j) = 'OBJECT' AS obj FROM u),
h AS (
  SELECT *,
         CASE WHEN NOT obj THEN 'malformed'
              WHEN NOT json_exists(j, '$.messageId') THEN 'messageId'
              WHEN NOT json_exists(j, '$.sessionId') THEN 'sessionId'
              WHEN NOT json_exists(j, '$.deviceId') THEN 'deviceId'
              WHEN json_type(j, '$.payload') IS DISTINCT FROM 'ARRAY' THEN 'payload' END AS head_fail,
         CASE WHEN obj AND json_type(j, '$.payload') = 'ARRAY'
              THEN CAST(json_array_length(j, '$.payload') AS BIGINT) END AS n
  FROM o),
e AS (
  SELECT upload_id, i, json_extract(j, '$.payload[' || i || ']') AS el
  FROM (SELECT upload_id, j, unnest(range(coalesce(n, 0))) AS i FROM h WHERE head_fail IS NULL)),
c AS (
  SELECT upload_id, i, el,
         CASE WHEN json_type(el) <> 'OBJECT' THEN ''
              WHEN NOT json_exists(el, '$.name') THEN '.name'
              WHEN json_type(el, '$.values') IS DISTINCT FROM 'OBJECT' THEN '.values'
              WHEN NOT json_exists(el, '$.values.x') THEN '.values.x'
              WHEN NOT json_exists(el, '$.values.y') THEN '.values.y'
              WHEN NOT json_exists(el, '$.values.z') THEN '.values.z'
              WHEN NOT json_exists(el, '$.accuracy') THEN '.accuracy'
              WHEN NOT json_exists(el, '$.time') THEN '.time' END AS fail
  FROM e),
f AS (
  SELECT upload_id, min(i) AS first_fail FROM c WHERE fail IS NOT NULL GROUP BY upload_id)
SELECT h.upload_id, h.received_at, h.body, h.j, h.obj, h.n,
       coalesce(h.head_fail, 'payload[' || f.first_fail || ']' ||
                (SELECT fail FROM c WHERE c.upload_id = h.upload_id AND c.i = f.first_fail)) AS reason,
       CASE WHEN h.head_fail IS NOT NULL THEN 0 ELSE coalesce(f.first_fail, h.n) END AS published
FROM h LEFT JOIN f USING (upload_id)
"""

VALIDATE_ENVELOPES_SQL = f"""
SELECT upload_id, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
       reason, CAST(n AS INTEGER) AS payload_readings, CAST(published AS INTEGER) AS published
FROM ({_CHECKED_UPLOADS_SQL})
"""

_ELEMENTS_SQL = f"""
SELECT upload_id, CAST(i AS INTEGER) AS position, j,
       json_extract(j, '$.payload[' || i || ']') AS el
FROM (SELECT upload_id, j, unnest(range(CAST(published AS BIGINT))) AS i
      FROM ({_CHECKED_UPLOADS_SQL}))
"""

FLATTEN_PAYLOAD_SQL = f"""
SELECT upload_id, position,
       {sql.typed("j", "messageId", "long")} AS messageId,
       {sql.typed("j", "sessionId", "string")} AS sessionId,
       {sql.typed("j", "deviceId", "string")} AS deviceId,
       {sql.typed("el", "name", "string")} AS sensorType,
       {sql.typed("el", "values.x", "double")} AS x,
       {sql.typed("el", "values.y", "double")} AS y,
       {sql.typed("el", "values.z", "double")} AS z,
       {sql.typed("el", "accuracy", "int")} AS accuracy,
       {sql.typed("el", "time", "long")} AS "timestamp"
FROM ({_ELEMENTS_SQL})
"""

UPLOADS_TO_ACTIVITY_SQL = f"""
WITH k AS (SELECT sessionId, deviceId, "timestamp" // 1000 AS t_us, sqrt(x * x + y * y + z * z) AS magnitude
           FROM ({FLATTEN_PAYLOAD_SQL}) WHERE sensorType = 'accelerometer' AND "timestamp" IS NOT NULL),
w AS (SELECT (t_us // 2000000 - i) * 2000000 AS ws_us, sessionId, deviceId, avg(magnitude) AS m
      FROM (SELECT *, unnest(range(5)) AS i FROM k) GROUP BY ALL)
SELECT make_timestamp(ws_us + 10000000) AS event_timestamp, sessionId, deviceId,
       {sql.band('m')} AS activity, {sql.confidence('m')} AS confidence, m AS avg_magnitude
FROM w
"""

RETRIED_UPLOADS_SQL = """
SELECT upload_id, first_upload_id, CAST(copy_number AS INTEGER) AS copy_number, delay_seconds FROM (
  SELECT upload_id,
         first_value(upload_id) OVER w AS first_upload_id,
         row_number() OVER w - 1 AS copy_number,
         (epoch_us(received_at) - epoch_us(first_value(received_at) OVER w)) / 1e6 AS delay_seconds
  FROM (SELECT upload_id, timezone('UTC', received_at) AS received_at, body FROM uploads)
  WINDOW w AS (PARTITION BY body ORDER BY received_at, upload_id))
WHERE copy_number > 0
"""

UPLOAD_QUALITY_REPORT_SQL = f"""
SELECT deviceId, count(*) AS uploads, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE copy > 1) AS retries, sum(published) AS readings_published
FROM (SELECT *, CASE WHEN obj THEN {sql.typed("j", "deviceId", "string")} END AS deviceId,
             row_number() OVER (PARTITION BY body ORDER BY received_at, upload_id) AS copy
      FROM ({_CHECKED_UPLOADS_SQL}))
GROUP BY ALL
"""

INGEST_RECEIPTS_SQL = rf"""
SELECT upload_id,
       CASE WHEN obj THEN {sql.typed("j", "messageId", "long")} END AS messageId,
       CASE WHEN obj THEN {sql.typed("j", "sessionId", "string")} END AS sessionId,
       CASE WHEN obj THEN {sql.typed("j", "deviceId", "string")} END AS deviceId,
       CASE WHEN reason IS NULL THEN 'success' ELSE 'error' END AS status,
       CASE WHEN reason IS NULL THEN CAST(n AS INTEGER) END AS processed_readings,
       CASE WHEN reason IS NULL THEN NULL
            WHEN reason = 'malformed' THEN 'body is not a JSON object'
            WHEN reason IN ('messageId', 'sessionId', 'deviceId') THEN 'missing key ''' || reason || ''''
            WHEN reason = 'payload' THEN
                 CASE WHEN json_exists(j, '$.payload') THEN 'payload is not an array'
                      ELSE 'missing key ''payload''' END
            WHEN suffix = '' THEN elem_path || ' is not an object'
            WHEN suffix = '.values' AND json_exists(json_extract(j, '$.' || elem_path), '$.values')
                 THEN elem_path || '.values is not an object'
            WHEN suffix LIKE '.values.%' THEN
                 'missing key ''' || substr(suffix, 9) || ''' in ' || elem_path || '.values'
            ELSE 'missing key ''' || substr(suffix, 2) || ''' in ' || elem_path END AS message
FROM (SELECT *, regexp_extract(reason, '^(payload\[\d+\])', 1) AS elem_path,
             regexp_extract(reason, '^payload\[\d+\](.*)$', 1) AS suffix
      FROM ({_CHECKED_UPLOADS_SQL}))
"""
