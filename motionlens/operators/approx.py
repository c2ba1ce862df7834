"""Approximate statistics with bounded memory: quantile sketches and
HyperLogLog distinct counts, all combined map-side before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_US = 1_000_000.0


def magnitude_quantiles(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per device: exact count and approximate p50, p90, p99 of finite
    reading magnitudes."""
    m = F.col("magnitude")
    vals = kept.where(m.isNotNull() & ~F.isnan(m))
    q = vals.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("magnitude", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("deviceId", "readings", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def active_devices_hourly(decoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per arrival hour: exact record count and estimated distinct devices."""
    return decoded.groupBy(F.date_trunc("hour", "arrival_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("deviceId", rsd).alias("devices"))


def ingest_lag_quantiles(decoded: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per arrival hour: readings with a time, and approximate p50 and p99 of
    delivery lag in seconds."""
    timed = decoded.where(F.col("timestamp").isNotNull()).withColumn(
        "_lag", (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(_US))
    q = timed.groupBy(F.date_trunc("hour", "arrival_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("_lag", [0.5, 0.99], accuracy).alias("_q"))
    return q.select("hour", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
