"""Motion-sensor analytics on Spark.

The library turns phone sensor uploads and raw reading topics into labelled
activity windows and dashboard reports.  Every step is a ``DataFrame ->
DataFrame`` transformation built from Spark's own operators, so the same code
serves batch backfills over stored history and Structured Streaming jobs.

Sub-packages:

* ``functions`` - column expressions: strict JSON decoding, event time,
  magnitude, record keys, activity bands.
* ``sources`` - readers and writers for landed uploads, topic records and
  tables (Kafka, or Parquet folders that stand in for a topic).
* ``operators`` - the analytic steps: ingest and validation, window
  aggregation, watermark replay, reports, approximate statistics, band
  learning.
* ``streaming`` - Structured Streaming jobs with checkpoints.
* ``plans`` - complete jobs that read named tables and return results.
"""

from motionlens.config import Band, DetectorSettings, DEFAULT_SETTINGS

__all__ = ["Band", "DetectorSettings", "DEFAULT_SETTINGS"]
