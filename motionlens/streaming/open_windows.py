"""Sliding windows that a micro-batch job keeps open in tables of its own.

A job that needs other lateness rules than Spark's watermark, or starts from state that another
job left, holds the sums of its open windows in a table.  Each micro-batch reads the edition of
the batch before and writes its own, so a batch that runs again starts from the same state;
only the last two editions are kept."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.config import DetectorSettings
from motionlens.operators.windows import label_windows

US = 1_000_000
SUMS = ("readings", "magnitudes", "total")
SUMS_SCHEMA = "end long, readings long, magnitudes long, total double"


def read_edition(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` left in ``table``; nothing before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/{batch_id % 2}")


def write_edition(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/{batch_id % 2}")


def window_ends(micros: Column, settings: DetectorSettings) -> Column:
    """The ends of all windows that hold a time, in microseconds."""
    slide = settings.slide_seconds * US
    newest = F.floor(micros / F.lit(slide)) * F.lit(slide) + F.lit(settings.window_seconds * US)
    return F.transform(F.sequence(F.lit(0), F.lit(settings.windows_per_reading - 1)), lambda k: newest - k * slide)


def window_sums(readings: DataFrame, ends: str, keys: Sequence[str]) -> DataFrame:
    """Sums per window and ``keys`` over readings, each counted in the windows listed in ``ends``."""
    return readings.select(F.explode(ends).alias("end"), *keys, "magnitude").groupBy("end", *keys).agg(
        F.count(F.lit(1)).alias("readings"), F.count("magnitude").alias("magnitudes"),
        F.sum("magnitude").alias("total"))


def added_up(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parts.groupBy("end", *keys).agg(*(F.sum(c).alias(c) for c in SUMS))


def labelled(sums: DataFrame, settings: DetectorSettings, keys: Sequence[str]) -> DataFrame:
    """Activity rows of finished windows, with their number of ``readings``."""
    means = sums.select(F.timestamp_micros("end").alias("window_end"), *keys, "readings",
                        F.try_divide("total", "magnitudes").alias("avg_magnitude"))
    return label_windows(means, settings, (*keys, "readings"))
