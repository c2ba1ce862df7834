"""Health reports over the raw reading topic: volumes, duplicates, lost
messages, clocks, sampling rates, silences and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.config import DetectorSettings
from motionlens.operators.ordered import exact_median, neighbour_gaps, running_max_before

_US = 1_000_000
_HOUR_NS = 3600 * 1_000_000_000
# Holds the difference of any two BIGINTs.
_WIDE = "decimal(20,0)"
_HOUR_US = 3600 * _US


def raw_sensor_summary(decoded: DataFrame) -> DataFrame:
    """Per (deviceId, sensorType) of object values: records, timed records,
    event time range and arrival time range."""
    d = decoded.where("is_object")
    return d.groupBy("deviceId", "sensorType").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("timestamp").alias("timed"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
    )


def ingest_volume_hourly(decoded: DataFrame) -> DataFrame:
    """Records and value bytes per arrival hour and decoded sensor type
    (input needs ``value_bytes``)."""
    return decoded.groupBy(
        F.date_trunc("hour", "arrival_time").alias("hour"), "sensorType"
    ).agg(F.count(F.lit(1)).alias("records"), F.sum("value_bytes").alias("value_bytes"))


def resent_records(decoded_with_bytes: DataFrame) -> DataFrame:
    """Per device: records, and records repeating an earlier record's key and
    value exactly (at-least-once re-sends).

    Records with the same key and value have the same device, and all of them
    but the first are re-sends.  So they are only counted, per SHA-256 digest
    of key and value and then per device: no record is looked up again, and one
    sent very many times is combined before the shuffle."""
    copies = decoded_with_bytes.groupBy("_digest", "deviceId").agg(F.count(F.lit(1)).alias("_sent"))
    return copies.groupBy("deviceId").agg(
        F.sum("_sent").alias("records"),
        F.sum(F.col("_sent") - 1).alias("resent"),
    ).withColumn("resent_share", F.col("resent") / F.col("records"))


def missing_messages(decoded: DataFrame) -> DataFrame:
    """Per (sessionId, deviceId): range and number of distinct message ids,
    and the counter values never seen inside the range (NULL if a BIGINT cannot
    hold that number)."""
    ids = decoded.where(F.col("messageId").isNotNull()) \
        .select("sessionId", "deviceId", "messageId").distinct()
    return ids.groupBy("sessionId", "deviceId").agg(
        F.min("messageId").alias("min_message"),
        F.max("messageId").alias("max_message"),
        F.count(F.lit(1)).alias("distinct_messages"),
    ).withColumn("missing", (F.col("max_message").cast(_WIDE) - F.col("min_message") + 1
                             - F.col("distinct_messages")).try_cast("long"))


def clock_skew_report(decoded: DataFrame) -> DataFrame:
    """Per device: arrival minus reading time, its range and how many readings
    claim to come from the future."""
    lag = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(float(_US))
    timed = decoded.where(F.col("timestamp").isNotNull()).withColumn("_lag", lag)
    return timed.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("_lag").alias("min_lag_seconds"),
        F.max("_lag").alias("max_lag_seconds"),
        F.sum(F.when(F.col("_lag") < 0, 1).otherwise(0)).cast("long").alias("ahead"),
    )


def sensor_rates(decoded: DataFrame) -> DataFrame:
    """Per (sessionId, deviceId, sensorType) with two or more distinct reading
    times: their number, the exact median gap in milliseconds and the rate."""
    keys = ["sessionId", "deviceId", "sensorType"]
    gaps = neighbour_gaps(decoded, keys, "timestamp", _HOUR_NS).withColumn(
        "_gap_ms", (F.col("timestamp").cast(_WIDE) - F.col("prev_value")).cast("double") / F.lit(1e6))
    med = exact_median(gaps, keys, "_gap_ms")
    return med.select(
        *keys,
        (F.col("n") + 1).alias("readings"),
        F.col("median").alias("median_gap_ms"),
        (F.lit(1000.0) / F.col("median")).alias("rate_hz"),
    )


def reading_gaps(kept: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Silences longer than one window between neighbouring distinct event
    times of a session and device."""
    keys = ["sessionId", "deviceId"]
    times = kept.withColumn("_t", F.unix_micros("event_time"))
    gaps = neighbour_gaps(times, keys, "_t", _HOUR_US)
    limit = settings.window_seconds * _US
    return gaps.where(F.col("_t") - F.col("prev_value") > limit).select(
        *keys,
        F.timestamp_micros("prev_value").alias("gap_start"),
        F.timestamp_micros("_t").alias("gap_end"),
        ((F.col("_t") - F.col("prev_value")) / F.lit(float(_US))).alias("gap_seconds"),
    )


def late_readings(kept: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Per device: readings behind the watermark in arrival order and the
    windows they miss.

    The watermark of a reading is the greatest event time of the readings
    that arrived before it, minus the delay; arrivals are ordered by
    (timestamp, partition, offset)."""
    t = kept.select(
        "deviceId", "arrival_time", "partition", "offset",
        F.unix_micros("event_time").alias("_t"),
        F.expr("unix_micros(arrival_time) div 1000000").alias("_second"),
    )
    marked = running_max_before(t, ["arrival_time", "partition", "offset"], "_t", "_second")
    slide = settings.slide_seconds * _US
    length = settings.window_seconds * _US
    per = settings.windows_per_reading
    wm = F.col("max_before") - F.lit(settings.watermark_seconds * _US)
    last_end = F.col("_t") - F.pmod(F.col("_t"), F.lit(slide)) + F.lit(length)
    # Windows containing t end at last_end - k * slide for k = 0 .. per - 1;
    # those ending at or before the watermark (k >= (last_end - wm) / slide)
    # are lost.
    lost = F.when(wm.isNull(), F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.least(F.lit(per),
                   F.lit(per) - F.ceil((last_end - wm) / F.lit(slide)))))
    late = wm.isNotNull() & (F.col("_t") < wm)
    scored = marked.select("deviceId", late.alias("_late"), lost.alias("_lost"),
                           F.when(late, (wm - F.col("_t")) / F.lit(float(_US))).alias("_behind"))
    return scored.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("_late").cast("long")).alias("late"),
        F.sum(F.col("_lost").cast("long")).alias("lost_windows"),
        F.max("_behind").alias("max_lateness_seconds"),
    )
