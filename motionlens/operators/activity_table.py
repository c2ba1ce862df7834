"""The activity table: activity topic records decoded, one row per window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.functions import json_values as J
from motionlens.functions.activity_values import ACTIVITY_COLUMNS, decode_activity_fields
from motionlens.functions.bands import activity_confidence, activity_label
from motionlens.sources.sinks import latest_per_key

WINDOW_KEY = ("event_timestamp", "sessionId", "deviceId")


def decode_activity_records(records: DataFrame) -> DataFrame:
    """Every activity record with its decoded fields, copies kept:
    ``partition``, ``offset``, ``arrival_time`` and the six activity columns."""
    text = F.col("value").cast("string")
    staged = records.select(
        "partition", "offset", F.col("timestamp").alias("arrival_time"),
        J.parse_once(J.parse_lenient(text)).alias("_v"),
    )
    return staged.select("partition", "offset", "arrival_time",
                         *decode_activity_fields(F.col("_v")))


def activity_table(records: DataFrame) -> DataFrame:
    """One row per (event_timestamp, sessionId, deviceId), NULLs matching
    NULLs, from the copy with the greatest (partition, offset); rows without a
    window end are dropped.  Keeps ``partition`` and ``offset`` of the winner."""
    decoded = decode_activity_records(records).where(F.col("event_timestamp").isNotNull())
    table = latest_per_key(decoded.select(*ACTIVITY_COLUMNS, "partition", "offset"),
                           list(WINDOW_KEY), ["partition", "offset"])
    return table


def upgraded_activity_table(records: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """``activity_table`` with records of the older layout brought into the present one, and
    ``upgraded``, whether a window's record was such.

    The older layout has a ``messageId`` and no ``confidence``, and calls the mean
    ``magnitude``.  Its labels knew no sprinting, so label and confidence follow from the
    mean anew."""
    parsed = records.select("partition", "offset", J.parse_once(J.parse_lenient(F.col("value").cast("string"))).alias("_v"))
    v = F.col("_v")
    old = F.coalesce(J.has_field(v, "messageId") & ~J.has_field(v, "confidence"), F.lit(False))
    decoded = parsed.select("partition", "offset", *decode_activity_fields(v), old.alias("upgraded"),
                            J.get_double(v, "magnitude").alias("_mean")).where(F.col("event_timestamp").isNotNull())
    mean = F.col("_mean")
    renewed = {"activity": activity_label(mean, settings.bands, settings.undefined_label),
               "confidence": activity_confidence(mean, settings.bands, settings.undefined_label), "avg_magnitude": mean}
    present = decoded.withColumns({c: F.when(F.col("upgraded"), new).otherwise(F.col(c)) for c, new in renewed.items()})
    return latest_per_key(present.drop("_mean"), list(WINDOW_KEY), ["partition", "offset"])
