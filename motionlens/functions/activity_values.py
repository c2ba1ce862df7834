"""Activity records: the JSON of one labelled window, decoded and encoded."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionlens.functions import json_values as J

# Text layout of the window end in activity values.
ACTIVITY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

ACTIVITY_COLUMNS = (
    "event_timestamp", "sessionId", "deviceId", "activity", "confidence", "avg_magnitude",
)


def decode_activity_fields(parsed: Column) -> list[Column]:
    """Typed fields of a parsed activity value.

    ``timestamp`` is read as a UTC ``yyyy-MM-dd HH:mm:ss`` string into
    ``event_timestamp``; missing or mistyped fields are NULL, so rows of the
    older layout (``magnitude``, no ``confidence``) get NULL confidence and
    mean."""
    return [
        F.try_to_timestamp(J.get_string(parsed, "timestamp"),
                           F.lit(ACTIVITY_TIME_FORMAT)).alias("event_timestamp"),
        J.get_string(parsed, "sessionId").alias("sessionId"),
        J.get_string(parsed, "deviceId").alias("deviceId"),
        J.get_string(parsed, "activity").alias("activity"),
        J.get_double(parsed, "confidence").alias("confidence"),
        J.get_double(parsed, "avg_magnitude").alias("avg_magnitude"),
    ]


def encode_activity() -> Column:
    """JSON value of an activity row; the window end becomes the string field
    ``timestamp``, and NULL fields are left out."""
    return F.to_json(F.struct(
        F.date_format("event_timestamp", ACTIVITY_TIME_FORMAT).alias("timestamp"),
        "sessionId", "deviceId", "activity", "confidence", "avg_magnitude",
    ))
