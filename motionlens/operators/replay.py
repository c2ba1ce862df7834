"""What a live stream would have produced: the watermark replayed by arrival.

A stream that takes the raw topic one arrival minute per micro-batch drops
late readings window by window.  With M_k the greatest event time of kept
readings in batches 1..k and w_k = M_k - delay (w_0 = minus infinity), a
reading of batch k counts only in its windows that end after w_(k-1), and a
window is emitted once some w_k reaches its end.

This computes that outcome exactly with batch operators: one aggregate per
arrival minute gives each minute's carried watermark (a table whose size
follows the time span, carried in two levels, and joined back - broadcast by
adaptive execution when small), the final watermark is a scalar subquery, and
the usual window aggregate runs on the counted (reading, window) pairs.  It
lets a backfill reproduce, or audit, what the live detector emitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.config import DetectorSettings
from motionlens.operators.ordered import carried_max
from motionlens.operators.windows import SESSION_KEYS

_US = 1_000_000


def arrival_peaks(kept: DataFrame, batch_unit: str = "minute") -> DataFrame:
    """``arrival, peak``: the greatest event time of each arrival minute, in microseconds."""
    return kept.groupBy(F.unix_micros(F.date_trunc(batch_unit, "arrival_time")).alias("arrival")).agg(
        F.max(F.unix_micros("event_time")).alias("peak"))


def window_parts(kept: DataFrame, peaks: DataFrame, settings: DetectorSettings,
                 keys: Sequence[str] = SESSION_KEYS, batch_unit: str = "minute") -> DataFrame:
    """Counts and sums per (window, *keys) over the readings that were not late.

    ``peaks`` has one row for every arrival minute up to the last one in ``kept``.
    Parts of the same window from several sets of readings can be added up."""
    carried = carried_max(peaks, "arrival", "peak", fan=24 * 3600 * _US).select(
        "arrival", (F.col("_carry") - settings.watermark_seconds * _US).alias("_w_prev"))
    staged = (kept.withColumn("arrival", F.unix_micros(F.date_trunc(batch_unit, "arrival_time")))
              .join(carried, "arrival")
              .select(F.window("event_time", settings.window, settings.slide).alias("window"),
                      *keys, "magnitude", "_w_prev"))
    counted = staged.where(F.col("_w_prev").isNull()
                           | (F.unix_micros(F.col("window.end")) > F.col("_w_prev")))
    return counted.groupBy("window", *keys).agg(
        F.count(F.lit(1)).alias("readings"), F.count("magnitude").alias("magnitudes"),
        F.sum("magnitude").alias("total")).select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            *keys, "readings", "magnitudes", "total")


def added_up(parts: DataFrame, keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """One row per window from its parts, with ``readings`` and ``avg_magnitude``."""
    return parts.groupBy("window_start", "window_end", *keys).agg(
        F.sum("readings").alias("readings"),
        F.try_divide(F.sum("total"), F.sum("magnitudes")).alias("avg_magnitude"))


def replayed_windows(kept: DataFrame, settings: DetectorSettings,
                     keys: Sequence[str] = SESSION_KEYS, batch_unit: str = "minute") -> DataFrame:
    """Per (window, *keys) with a counted reading: ``window_start``,
    ``window_end``, ``readings`` (counted), ``avg_magnitude`` and ``emitted``
    (the final watermark reached the window's end).

    Input: kept readings with ``arrival_time``, ``event_time``, ``magnitude``
    and the keys."""
    peaks = arrival_peaks(kept, batch_unit)
    final_w = peaks.agg(F.max("peak") - settings.watermark_seconds * _US).scalar()
    windows = added_up(window_parts(kept, peaks, settings, keys, batch_unit), keys)
    return windows.withColumn("emitted", F.unix_micros("window_end") <= final_w)
