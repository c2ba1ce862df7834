"""Sliding event-time windows over readings, and activity labels per window.

``window_stats`` groups by (window, session, device), so a very active device
is spread over many reducers: its windows are distinct keys.  On streams (and
for standard deviations) Spark expands each reading into the windows that
contain it (five for 10 s windows every 2 s) and aggregates once; in batch the
readings are first summed per 2 s pane, which moves far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.config import DetectorSettings
from motionlens.functions.bands import activity_confidence, activity_label

SESSION_KEYS: tuple[str, ...] = ("sessionId", "deviceId")


def window_stats(readings: DataFrame, settings: DetectorSettings,
                 keys: Sequence[str] = SESSION_KEYS,
                 with_stddev: bool = False, method: str = "auto") -> DataFrame:
    """Per (window, *keys): ``readings`` (rows), ``magnitudes`` (non-NULL
    magnitudes), ``avg_magnitude`` and optionally ``stddev_magnitude``
    (sample).

    Input needs ``event_time`` and ``magnitude``.  Windows are half-open,
    aligned to the epoch; NULL keys form their own group and repeated readings
    count again.

    ``method`` picks the plan: ``expand`` groups by Spark's sliding window
    (each reading expanded into its windows, one shuffle; used on streams and
    for standard deviations); ``panes`` first sums readings per slide-long
    pane and then combines the panes of each window, which is about twice as
    fast on dense data; ``auto`` takes panes for batch means."""
    if method == "auto":
        overlapping = settings.slide_seconds < settings.window_seconds
        method = ("panes" if overlapping and not with_stddev and not readings.isStreaming
                  else "expand")
    if method == "panes":
        if with_stddev:
            raise ValueError("standard deviations use the expand plan")
        return _pane_stats(readings, settings, keys)
    aggs = [
        F.count(F.lit(1)).alias("readings"),
        F.count("magnitude").alias("magnitudes"),
        F.avg("magnitude").alias("avg_magnitude"),
    ]
    if with_stddev:
        aggs.append(F.stddev_samp("magnitude").alias("stddev_magnitude"))
    grouped = readings.groupBy(
        F.window("event_time", settings.window, settings.slide).alias("window"), *keys
    ).agg(*aggs)
    rest = [c for c in grouped.columns if c != "window"]
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def _pane_stats(readings: DataFrame, settings: DetectorSettings, keys: Sequence[str]) -> DataFrame:
    """Sliding-window counts and means from per-pane partial sums.

    A pane is one slide of time; a window is ``windows_per_reading``
    consecutive panes.  Readings are summed per (pane, keys) with map-side
    combining, then each pane is counted in the windows that contain it."""
    slide_us = settings.slide_seconds * 1_000_000
    length_us = settings.window_seconds * 1_000_000
    pane = F.floor(F.unix_micros("event_time") / F.lit(slide_us)).cast("long")
    panes = readings.where(F.col("event_time").isNotNull()).groupBy(
        pane.alias("_pane"), *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.count("magnitude").alias("_m"),
        F.sum("magnitude").alias("_s"))
    spread = panes.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(settings.windows_per_reading - 1))).alias("_k"))
    windows = spread.groupBy((F.col("_pane") - F.col("_k")).alias("_w"), *keys).agg(
        F.sum("_n").alias("readings"), F.sum("_m").alias("magnitudes"), F.sum("_s").alias("_sum"))
    start_us = F.col("_w") * F.lit(slide_us)
    return windows.select(
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + F.lit(length_us)).alias("window_end"),
        *keys, "readings", "magnitudes",
        F.when(F.col("magnitudes") > 0, F.col("_sum") / F.col("magnitudes")).alias("avg_magnitude"),
    )


def label_windows(windows: DataFrame, settings: DetectorSettings,
                  keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Activity rows: the window end as ``event_timestamp``, the keys, the
    band's label and confidence, and the mean."""
    mean = F.col("avg_magnitude")
    return windows.select(
        F.col("window_end").alias("event_timestamp"),
        *keys,
        activity_label(mean, settings.bands, settings.undefined_label).alias("activity"),
        activity_confidence(mean, settings.bands, settings.undefined_label).alias("confidence"),
        mean.alias("avg_magnitude"),
    )


def detect_activity(readings: DataFrame, settings: DetectorSettings,
                    keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Label every window holding a reading (batch), or every closed window
    (on a watermarked stream in append mode)."""
    return label_windows(window_stats(readings, settings, keys), settings, keys)
