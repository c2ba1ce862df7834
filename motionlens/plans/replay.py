"""Jobs that replay the raw topic by arrival minute, as a live stream saw it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.plans import sql_fragments as sql
from motionlens.session import new_run_dir, use_utc
from motionlens.sources.tables import TOPIC_RECORD_SCHEMA, read_table_stream
from motionlens.streaming import jobs


def _replayed(spark: SparkSession, folder: str, settings: DetectorSettings) -> str:
    """Replays the stored topic to its end; returns the folder of its tables."""
    use_utc(spark)
    run = new_run_dir(spark, "replay")
    records = read_table_stream(spark, folder, "sensor_records", TOPIC_RECORD_SCHEMA)
    jobs.start_replay(records, f"{run}/table", f"{run}/checkpoint", settings,
                      state_partitions=2 * spark.sparkContext.defaultParallelism).awaitTermination()
    return f"{run}/table"


def replay_activity_stream(spark: SparkSession, folder: str,
                           settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Activity rows a detector fed one arrival minute per micro-batch emits."""
    return jobs.replayed_activity(spark, _replayed(spark, folder, settings), settings)


def upsert_provisional_windows(spark: SparkSession, folder: str,
                               settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Final state of an update-mode window table fed one arrival minute per
    micro-batch: every window with a counted reading, open ones included."""
    return jobs.replayed_means(spark, _replayed(spark, folder, settings))


def _replay_sql() -> str:
    return f"""
WITH k AS (SELECT *, date_trunc('minute', arrival_time) AS batch FROM ({sql.KEPT_READINGS})),
b AS (SELECT batch, max(t_us) AS m FROM k GROUP BY batch),
c AS (SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    - 10000000 AS w_prev FROM b),
x AS (SELECT sessionId, deviceId, magnitude, w_prev, (t_us // 2000000 - i) * 2000000 AS ws_us
      FROM (SELECT k.sessionId, k.deviceId, k.magnitude, k.t_us, c.w_prev, unnest(range(5)) AS i
            FROM k JOIN c USING (batch)))
SELECT ws_us, sessionId, deviceId, count(*) AS readings, avg(magnitude) AS m,
       ws_us + 10000000 <= (SELECT max(t_us) FROM k) - 10000000 AS emitted
FROM x WHERE w_prev IS NULL OR ws_us + 10000000 > w_prev
GROUP BY ALL
"""


# The results of the jobs above stated in SQL (DuckDB), for tests.

REPLAY_ACTIVITY_STREAM_SQL = f"""
SELECT make_timestamp(ws_us + 10000000) AS event_timestamp, sessionId, deviceId,
       {sql.band('m')} AS activity, {sql.confidence('m')} AS confidence, m AS avg_magnitude
FROM ({_replay_sql()}) WHERE emitted
"""

UPSERT_PROVISIONAL_WINDOWS_SQL = f"""
SELECT make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 10000000) AS window_end,
       sessionId, deviceId, readings, m AS avg_magnitude
FROM ({_replay_sql()})
"""
