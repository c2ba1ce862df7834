"""Raw reading topic: readable records, decoding, quarantine, re-encoding and
rebuilt envelopes.

All steps are narrow (no shuffle) except ``rebuild_envelopes``, which groups
by message, session and device.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.functions import json_values as J
from motionlens.functions.readings import (
    READING_COLUMNS, encode_reading, event_time, key_from_fields, magnitude,
    plain_reading, strict_reading, type_reading_fields,
)
from motionlens.config import DetectorSettings


def inspect_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text beside the topic metadata; nothing dropped."""
    return records.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp", "timestampType",
    )


def decode_records(records: DataFrame, keep_text: bool = False,
                   carry: Sequence[str] = ()) -> DataFrame:
    """One row per record with its decoded reading.

    Columns: ``partition``, ``offset``, ``arrival_time`` (the record
    timestamp), ``is_object`` (the value is a JSON object), the nine reading
    fields and ``event_time``.  ``keep_text`` also keeps ``value_text``;
    ``carry`` names further input columns to pass through."""
    text = F.col("value").cast("string")
    staged = records.select(
        "partition", "offset", F.col("timestamp").alias("arrival_time"),
        text.alias("value_text"), *carry,
    ).select("*", J.parse_once(plain_reading(F.col("value_text"))).alias("_plain")).select(
        "*", J.parse_once(F.when(F.col("_plain").isNull(), J.parse_lenient(F.col("value_text")))).alias("_v"))
    fields = staged.select(
        "partition", "offset", "arrival_time", "value_text", *carry, "_plain",
        (F.col("_plain").isNotNull() | J.is_object(F.col("value_text"), F.col("_v"))).alias("is_object"),
        F.when(F.col("_plain").isNull(), strict_reading(F.col("_v"))).alias("_strict"),
    )
    decoded = fields.select(
        "partition", "offset", "arrival_time", "value_text", *carry, "is_object",
        *type_reading_fields(),
    ).withColumn("event_time", event_time("timestamp"))
    return decoded if keep_text else decoded.drop("value_text")


def decoded_readings(records: DataFrame) -> DataFrame:
    """The public form of ``decode_records``: every record kept."""
    return decode_records(records).select(
        "partition", "offset", "arrival_time", *READING_COLUMNS, "event_time")


def kept_readings(decoded: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Readings of the detector's sensor type (exact, case-sensitive) with a
    time, and their magnitude."""
    return (decoded
            .where((F.col("sensorType") == settings.sensor_type)
                   & F.col("timestamp").isNotNull())
            .withColumn("magnitude", magnitude(F.col("x"), F.col("y"), F.col("z"))))


def fault() -> Column:
    """Why a decoded record cannot be used, the first reason that applies; NULL if it can."""
    axis_bad = None
    for a in ("x", "y", "z"):
        bad = F.col(a).isNull() | F.isnan(F.col(a))
        axis_bad = bad if axis_bad is None else axis_bad | bad
    return (F.when(~F.col("is_object"), "malformed")
            .when(F.col("timestamp").isNull(), "no_time")
            .when(F.col("sensorType").isNull(), "no_sensor")
            .when(axis_bad, "no_axis"))


def quarantine_reasons(records: DataFrame) -> DataFrame:
    """Records detection would lose or mislabel for reasons other than their
    sensor type, with the first reason that applies."""
    d = decode_records(records, keep_text=True)
    return set_aside(d.withColumn("reason", fault()))


def set_aside(judged: DataFrame) -> DataFrame:
    """The faulty ones of decoded records with their text and ``reason`` (see ``fault``)."""
    return (judged.select("partition", "offset", "arrival_time", "reason", F.col("value_text").alias("value"))
                  .where(F.col("reason").isNotNull()))


def publish_readings(records: DataFrame) -> DataFrame:
    """Decoded readings re-encoded as keyed JSON records for another topic.

    Records whose value is not a JSON object are left out; decoding the new
    value again gives the decoded fields."""
    d = decode_records(records).where("is_object")
    return d.select(
        "partition", "offset",
        key_from_fields(F.col("timestamp"), F.col("sensorType")).alias("key"),
        encode_reading().alias("value"),
    )


def rebuild_envelopes(records: DataFrame) -> DataFrame:
    """Upload envelopes rebuilt from readings grouped by message, session and
    device (NULLs form their own group).

    The payload is ordered by reading time (NULL last), ties by partition and
    offset.  A group is one upload's readings, except for readings whose
    message id is missing or mistyped: those share one group per session and
    device, and the payload array is the result itself, so it has to be whole."""
    d = decode_records(records).where("is_object")
    element = F.struct(
        F.col("sensorType").alias("name"),
        F.col("timestamp").alias("time"),
        F.col("accuracy").alias("accuracy"),
        F.struct("x", "y", "z").alias("values"),
    )
    order = F.struct(
        F.col("timestamp").isNull().alias("no_time"),
        F.col("timestamp").alias("time"),
        F.col("partition").alias("partition"),
        F.col("offset").alias("offset"),
    )
    grouped = d.groupBy("messageId", "sessionId", "deviceId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.array_sort(F.collect_list(F.struct(order.alias("o"), element.alias("e")))).alias("_p"),
    )
    return grouped.select(
        "messageId", "sessionId", "deviceId", "readings",
        F.transform("_p", lambda p: p["e"]).alias("payload"),
    )
