"""Activity detection with one event clock per device.

Spark's watermark is one clock for the whole stream, so a phone whose clock runs fast makes
the readings of all others late.  Here each micro-batch carries every device's own clock
and its open windows on from the batch before, in two small tables of which only the last
two editions are kept; what a batch costs follows its own rows and the open windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.operators.ordered import join_null_safe, join_spread
from motionlens.operators.records import decode_records, kept_readings
from motionlens.operators.windows import SESSION_KEYS
from motionlens.sources.sinks import UpsertLog
from motionlens.streaming.jobs import AVAILABLE_NOW, start_with_state_partitions
from motionlens.streaming.open_windows import (
    SUMS_SCHEMA, US, added_up, labelled, read_edition, window_ends, window_sums, write_edition)

CLOCKS_SCHEMA = "deviceId string, clock long"
OPEN_SCHEMA = f"{SUMS_SCHEMA}, sessionId string, deviceId string"
EMITTED_SCHEMA = ("event_timestamp timestamp, sessionId string, deviceId string, activity string, "
                  "confidence double, avg_magnitude double, readings long")
LATE_SCHEMA = ("partition int, offset long, sessionId string, deviceId string, event_time timestamp, "
               "missed array<timestamp>")


def with_device_clock(kept: DataFrame, clocks: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """Adds ``clock``: the greatest event time, in microseconds, of the device's readings that
    arrived earlier, those behind ``clocks`` included; NULL for its first reading.

    Readings are ordered within chunks of arrival time; between chunks only their maxima
    are carried, so a device that sends most readings is worked on by many tasks."""
    arrived = F.floor(F.unix_micros("arrival_time") / F.lit(chunk_seconds * US))
    rows = kept.withColumn("_t", F.unix_micros("event_time")).withColumn("_chunk", arrived)
    peaks = rows.groupBy("deviceId", "_chunk").agg(F.max("_t").alias("_peak")).unionByName(
        clocks.select("deviceId", F.lit(None).cast("long").alias("_chunk"), F.col("clock").alias("_peak")))
    earlier = Window.partitionBy("deviceId").orderBy(F.col("_chunk").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = peaks.select("deviceId", "_chunk", F.max("_peak").over(earlier).alias("_carried")).where(
        "_chunk is not null")
    before = Window.partitionBy("deviceId", "_chunk").orderBy("arrival_time", "partition", "offset").rowsBetween(
        Window.unboundedPreceding, -1)
    return (join_null_safe(rows.withColumn("_inner", F.max("_t").over(before)), carried, ["deviceId", "_chunk"])
            .withColumn("clock", F.greatest("_carried", "_inner")).drop("_chunk", "_carried", "_inner"))


def _sorted_windows(readings: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Adds the ends of a reading's windows, in microseconds: ``counted``, and ``missed`` ones
    that the device's clock had closed."""
    closed = F.col("clock") - F.lit(settings.watermark_seconds * US)
    return readings.withColumn("_ends", window_ends(F.col("_t"), settings)).select(
        "*", F.filter("_ends", lambda e: closed.isNull() | (e > closed)).alias("counted"),
        F.filter("_ends", lambda e: e <= closed).alias("missed")).drop("_ends")


def _with_closed(windows: DataFrame, clocks: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Adds ``closed``: whether the device's clock has passed the window."""
    return join_spread(windows, clocks, ["deviceId"], ["end", "sessionId"]).withColumn(
        "closed", F.col("end") <= F.col("clock") - F.lit(settings.watermark_seconds * US)).drop("clock")


def start_device_clock_detection(records: DataFrame, table: str, checkpoint: str,
                                 settings: DetectorSettings = DEFAULT_SETTINGS, trigger: dict | None = None,
                                 state_partitions: int | None = None) -> StreamingQuery:
    """Label each window once its device's own clock has passed it.

    Micro-batches have to follow the order of arrival.  Below ``table``, ``activity`` holds
    the emitted windows and ``late`` the readings that came too late for some of theirs, with
    the ends of those; ``clocks`` and ``open`` are what the next batch goes on from.  A batch
    that runs again after a stop starts from the same state and replaces its own output.
    The table belongs to the checkpoint: a new one needs a new table."""
    kept = kept_readings(decode_records(records), settings)
    activity, late = UpsertLog(f"{table}/activity", ()), UpsertLog(f"{table}/late", ())

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        old_clocks = read_edition(spark, f"{table}/clocks", CLOCKS_SCHEMA, batch_id - 1)
        old_open = read_edition(spark, f"{table}/open", OPEN_SCHEMA, batch_id - 1)
        readings = _sorted_windows(with_device_clock(batch, old_clocks), settings).persist()
        try:
            write_edition(old_clocks.unionByName(readings.select("deviceId", F.col("_t").alias("clock")))
                          .groupBy("deviceId").agg(F.max("clock").alias("clock")), f"{table}/clocks", batch_id)
            late.write(readings.where(F.size("missed") > 0).select(
                "partition", "offset", "sessionId", "deviceId", "event_time",
                F.transform("missed", F.timestamp_micros).alias("missed")), batch_id)
            parts = window_sums(readings, "counted", SESSION_KEYS)
            clocks = read_edition(spark, f"{table}/clocks", CLOCKS_SCHEMA, batch_id)
            windows = _with_closed(added_up(old_open.unionByName(parts), SESSION_KEYS), clocks, settings).persist()
            try:
                write_edition(windows.where("not closed").drop("closed"), f"{table}/open", batch_id)
                activity.write(labelled(windows.where("closed"), settings, SESSION_KEYS), batch_id)
            finally:
                windows.unpersist()
        finally:
            readings.unpersist()

    writer = (kept.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(add).trigger(**(trigger or AVAILABLE_NOW)))
    return start_with_state_partitions(writer, state_partitions, kept.sparkSession)


def device_clock_activity(spark: SparkSession, table: str) -> DataFrame:
    """The windows emitted into ``table``."""
    return UpsertLog(f"{table}/activity", ()).slices(spark, EMITTED_SCHEMA)


def device_clock_late(spark: SparkSession, table: str) -> DataFrame:
    """The readings that missed some of their windows, with the ends of those."""
    return UpsertLog(f"{table}/late", ()).slices(spark, LATE_SCHEMA)
