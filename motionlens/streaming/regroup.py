"""Changing what the running detector groups by, without losing its open windows.

Spark refuses to start a query from the checkpoint of one with other grouping keys, and
clearing the checkpoint drops every window that is still open.  Here the new detector reads the
old one's state and watermark from its checkpoint once and goes on from there."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.operators.records import decode_records, kept_readings
from motionlens.sources.sinks import UpsertLog
from motionlens.streaming.jobs import AVAILABLE_NOW, start_with_state_partitions
from motionlens.streaming.open_windows import (
    SUMS_SCHEMA, US, added_up, labelled, read_edition, window_ends, window_sums, write_edition)

WATERMARK_SCHEMA = "watermark long"


def detector_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The open windows in the checkpoint of a detector that counts readings: end in
    microseconds, session, device and sums."""
    spark.streams.active  # Starts what the state reader asks for the open stores.
    state = spark.read.format("statestore").load(checkpoint)
    if len(state.schema["value"].dataType) != 3:
        raise ValueError("the detector has to be started with count_readings")
    # A count of readings, then the mean's sum and count; both counts have the same name.
    sums = F.col("value").cast("struct<readings:bigint,total:double,magnitudes:bigint>")
    return state.select(F.unix_micros("key.window.end").alias("end"), "key.sessionId", "key.deviceId",
                        F.inline(F.array(sums)))


def detector_watermark(spark: SparkSession, checkpoint: str) -> int | None:
    """The watermark, in microseconds, of the last finished micro-batch; None if it never moved."""
    def batches(folder: str) -> DataFrame:
        return spark.read.text(f"{checkpoint}/{folder}").select(
            F.regexp_extract(F.input_file_name(), r"(\d+)$", 1).cast("long").alias("batch"), "value")

    last = batches("commits").agg(F.max("batch")).first()[0]
    found = batches("offsets").where(F.col("batch") == F.lit(last)).select(
        F.expr("try_cast(get_json_object(value, '$.batchWatermarkMs') as long)").alias("ms")).agg(F.max("ms")).first()[0]
    return found * 1000 if found else None


def start_regrouped_detection(records: DataFrame, old_checkpoint: str, table: str, checkpoint: str,
                              keys: Sequence[str] = ("deviceId",), settings: DetectorSettings = DEFAULT_SETTINGS,
                              trigger: dict | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Detect activity per window and ``keys``, going on from a stopped detector.

    ``records`` starts behind what that detector has read.  ``keys`` are some of its own
    keys; its open windows are added up over the others.  ``table`` holds the new detector's output
    (``regrouped_activity``) and its open windows, and belongs to ``checkpoint``.  The old checkpoint is
    read by the first micro-batch only, and stays as it is."""
    keys = list(keys)
    kept = kept_readings(decode_records(records), settings)
    open_schema = f"{SUMS_SCHEMA}, {', '.join(f'{k} string' for k in keys)}"
    activity = UpsertLog(f"{table}/activity", ())

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            before = detector_watermark(spark, old_checkpoint)
            carried = added_up(detector_windows(spark, old_checkpoint), keys)
        else:
            before = read_edition(spark, f"{table}/watermark", WATERMARK_SCHEMA, batch_id - 1).first()[0]
            carried = read_edition(spark, f"{table}/open", open_schema, batch_id - 1)
        micros = F.unix_micros("event_time")
        ends = F.filter(window_ends(micros, settings), lambda e: F.lit(before is None) | (e > F.lit(before)))
        batch = batch.withColumn("_ends", ends).persist()
        try:
            newest = batch.agg(F.max(micros)).first()[0]
            reached = [before] if before is not None else []
            if newest is not None:
                reached.append(newest - settings.watermark_seconds * US)
            now = max(reached, default=None)
            windows = added_up(carried.unionByName(window_sums(batch, "_ends", keys)), keys).persist()
            try:
                closed = F.lit(False) if now is None else F.col("end") <= F.lit(now)
                write_edition(windows.where(~closed), f"{table}/open", batch_id)
                write_edition(spark.createDataFrame([(now,)], WATERMARK_SCHEMA), f"{table}/watermark", batch_id)
                activity.write(labelled(windows.where(closed), settings, keys), batch_id)
            finally:
                windows.unpersist()
        finally:
            batch.unpersist()

    writer = (kept.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(add).trigger(**(trigger or AVAILABLE_NOW)))
    return start_with_state_partitions(writer, state_partitions, kept.sparkSession)


def regrouped_activity(spark: SparkSession, table: str, keys: Sequence[str] = ("deviceId",)) -> DataFrame:
    """The windows that the new detector has emitted into ``table``."""
    schema = (f"event_timestamp timestamp, {', '.join(f'{k} string' for k in keys)}, activity string, "
              "confidence double, avg_magnitude double, readings long")
    return UpsertLog(f"{table}/activity", ()).slices(spark, schema)
