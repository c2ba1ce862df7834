"""Readings of several sensors side by side, matched by time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlens.operators.windows import SESSION_KEYS

OTHER_SENSORS = ("gyroscope", "gravity", "magnetometer")


def latest_beside(readings: DataFrame, sensor: str = "accelerometer", others: Sequence[str] = OTHER_SENSORS,
                  chunk_seconds: int = 600) -> DataFrame:
    """Each reading of ``sensor`` with the latest of every other sensor, as structs of axes.

    The latest reading is the one of the same session and device with the greatest
    ``event_time`` not after the row's own, ties by partition and offset; NULL if there is
    none.  Readings are matched within chunks of time, so a session that holds most rows is
    worked on by many tasks.  The last readings before a chunk stand in a row of their own
    at its start, which has no ``sensorType``; so readings are moved and sorted only once."""
    keys = list(SESSION_KEYS)
    axes, moment = F.struct("x", "y", "z"), F.struct("event_time", "partition", "offset")
    chunk = F.floor(F.unix_micros("event_time") / F.lit(chunk_seconds * 1_000_000))
    rows = readings.where(F.col("sensorType").isin(sensor, *others)).select(
        *keys, "partition", "offset", "event_time", "sensorType", "x", "y", "z", chunk.alias("_chunk"))

    ends = rows.groupBy(*keys, "_chunk").agg(*(
        F.max_by(axes, F.when(F.col("sensorType") == other, moment)).alias(other) for other in others))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(*keys, "_chunk", *(
        F.last(other, ignorenulls=True).over(earlier).alias(other) for other in others))

    order = (Window.partitionBy(*keys, "_chunk")
             .orderBy(F.isnotnull("sensorType"), "event_time", F.col("sensorType") == sensor, "partition", "offset")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = rows.select("*", *(F.when(F.col("sensorType") == other, axes).alias(other) for other in others))
    return seen.unionByName(starts, allowMissingColumns=True).select(
        "partition", "offset", *keys, "event_time", "x", "y", "z", "sensorType",
        *(F.last(other, ignorenulls=True).over(order).alias(other) for other in others)
    ).where(F.col("sensorType") == sensor).drop("sensorType")
