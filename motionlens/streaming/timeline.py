"""The activity timeline of every session, kept current from the activity topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.operators.activity_table import WINDOW_KEY, decode_activity_records
from motionlens.sources.sinks import UpsertLog, latest_per_key
from motionlens.streaming.jobs import AVAILABLE_NOW, start_with_state_partitions

HOUR = ["sessionId", "deviceId", "hour"]


def _starts(order, settings: DetectorSettings):
    """Whether a run of equal labels begins here and does not go on from the row before."""
    gap = F.unix_micros("first_end") - F.unix_micros(F.lag("last_end").over(order))
    return (gap.isNull() | (gap > settings.slide_seconds * 1_000_000)
            | ~F.col("activity").eqNullSafe(F.lag("activity").over(order)))


def _joined(runs: DataFrame, keys: list[str], starts) -> DataFrame:
    """Neighbouring runs made one wherever the later one does not start anew."""
    order = Window.partitionBy(*keys).orderBy("first_end")
    numbered = runs.withColumn("_start", starts(order).cast("long")).withColumn(
        "_run", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_run").agg(
        F.max("activity").alias("activity"), F.min("first_end").alias("first_end"),
        F.max("last_end").alias("last_end"), F.sum("windows").alias("windows")).drop("_run")


def hour_runs(hours: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per session, device and hour with its ``runs`` of equal labels, in order,
    from ``copies``, all records of its windows."""
    windows = latest_per_key(hours.select(*HOUR, F.inline("copies")), [*HOUR, "event_timestamp"], ["partition", "offset"])
    single = windows.select(*HOUR, "activity", F.col("event_timestamp").alias("first_end"),
                            F.col("event_timestamp").alias("last_end"), F.lit(1).cast("long").alias("windows"))
    runs = _joined(single, HOUR, lambda order: _starts(order, settings))
    return runs.groupBy(*HOUR).agg(F.array_sort(F.collect_list(
        F.struct("first_end", "last_end", "activity", "windows"))).alias("runs"))


def start_timeline(records: DataFrame, table: str, checkpoint: str,
                   settings: DetectorSettings = DEFAULT_SETTINGS, trigger: dict | None = None,
                   state_partitions: int | None = None) -> StreamingQuery:
    """Keep the timeline in ``table``, one row per session, device and hour.

    The state holds the records of each such hour, since a late one may join, split or
    relabel segments that ended long ago.  Only hours that a trigger brings records for are
    worked out again, so neither a long history nor a busy session slows it down.  State
    grows with the number of records; use the RocksDB state store for long histories."""
    decoded = decode_activity_records(records).where(F.col("event_timestamp").isNotNull())
    hours = decoded.groupBy("sessionId", "deviceId", F.date_trunc("hour", "event_timestamp").alias("hour")).agg(
        F.collect_set(F.struct("event_timestamp", "partition", "offset", "activity")).alias("copies"))
    log = UpsertLog(table, HOUR)
    writer = (hours.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: log.write(hour_runs(batch, settings), batch_id))
              .trigger(**(trigger or AVAILABLE_NOW)))
    return start_with_state_partitions(writer, state_partitions, hours.sparkSession)


def live_timeline(spark: SparkSession, table: str, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The timeline as of now, with ``open`` for segments that may still go on.

    A segment is open if it is its session's last and event time, the newest window of
    any session, is no more than the lateness limit past it; so it closes without another record of
    its own session.  Only the first and last run of an hour can go on across its edge, so
    at most two rows an hour of a session are put in order."""
    runs = UpsertLog(table, HOUR).read(spark).select("sessionId", "deviceId", F.size("runs").alias("_n"),
                                                      F.posexplode("runs").alias("_at", "_run"))
    runs = runs.select("sessionId", "deviceId", "_run.*", (F.col("_at") == 0).alias("_first"),
                       (F.col("_at") == F.col("_n") - 1).alias("_last"))
    session = ["sessionId", "deviceId"]
    edges = _joined(runs.where("_first or _last"), session,
                    lambda order: ~F.col("_first") | _starts(order, settings))
    newest = runs.agg(F.max("last_end")).scalar()
    ends_last = F.col("last_end") == F.max("last_end").over(Window.partitionBy(*session))
    recent = F.col("last_end") >= newest - F.expr(f"interval {settings.watermark_seconds} seconds")
    columns = [*session, "activity", "first_end", "last_end", "windows"]
    return edges.select(*columns, (ends_last & recent).alias("open")).unionByName(
        runs.where("not (_first or _last)").select(*columns, F.lit(False).alias("open")))
