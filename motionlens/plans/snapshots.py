"""Daily snapshots of the activity table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.operators.activity_table import WINDOW_KEY, decode_activity_records
from motionlens.plans import sql_fragments as sql
from motionlens.session import new_run_dir, use_utc
from motionlens.sources.snapshots import SnapshotTable
from motionlens.sources.tables import read_table

SNAPSHOT_SCHEMA = ("event_timestamp timestamp, sessionId string, deviceId string, activity string, "
                   "confidence double, avg_magnitude double, partition int, offset long")


def activity_snapshot_table(spark: SparkSession, path: str) -> SnapshotTable:
    return SnapshotTable(spark, path, SNAPSHOT_SCHEMA, WINDOW_KEY, ["partition", "offset"],
                         ["activity", "confidence", "avg_magnitude"])


def activity_snapshots(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Brings the daily snapshots of the activity table up to date; returns all changes between them.

    A snapshot holds one row per window from all records that arrived by the end of its
    UTC day.  ``path`` is the table, by default a new one; a further run reads only records
    from its last day on.  ``activity_as_of`` reads a snapshot."""
    use_utc(spark)
    table = activity_snapshot_table(spark, path or new_run_dir(spark, "activity-snapshots"))
    records = read_table(spark, folder, "activity_records")
    decoded = decode_activity_records(records).where(F.col("event_timestamp").isNotNull())
    table.add(decoded, F.to_date("arrival_time"), records.select(F.to_date("timestamp").alias("day")))
    return table.changes().select("snapshot_date", *WINDOW_KEY, "change", "activity", "confidence", "avg_magnitude")


def activity_as_of(spark: SparkSession, path: str, day: date | None = None) -> DataFrame:
    """The whole activity table as it was at the end of ``day``, by default the newest."""
    return activity_snapshot_table(spark, path).read(day)


# The changes stated in SQL (DuckDB), for tests: each day's table is made from all records until then.
ACTIVITY_SNAPSHOTS_SQL = f"""
WITH decoded AS MATERIALIZED ({sql.DECODED_ACTIVITY}),
days AS (SELECT DISTINCT CAST(arrival_time AS DATE) AS snapshot_date FROM decoded),
tables AS (
  SELECT snapshot_date, event_timestamp, sessionId, deviceId,
         max_by({{'activity': activity, 'confidence': confidence, 'avg_magnitude': avg_magnitude}},
                {{'p': "partition", 'o': "offset"}}) AS now
  FROM decoded JOIN days ON CAST(arrival_time AS DATE) <= snapshot_date
  WHERE event_timestamp IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT *, lag(now) OVER w AS old, row_number() OVER w AS nth FROM tables
  WINDOW w AS (PARTITION BY event_timestamp, sessionId, deviceId ORDER BY snapshot_date))
SELECT snapshot_date, event_timestamp, sessionId, deviceId, now.activity AS activity, now.confidence AS confidence,
       now.avg_magnitude AS avg_magnitude, CASE WHEN nth = 1 THEN 'added' ELSE 'changed' END AS change
FROM steps WHERE nth = 1 OR now IS DISTINCT FROM old
"""
