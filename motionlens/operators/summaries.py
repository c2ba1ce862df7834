"""Small stored summaries of reading magnitude, from which quantiles of any time span follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.functions.readings import magnitude
from motionlens.sources.sinks import UpsertLog, path_exists

# Size of a sketch: quantiles are off by less than half a percent of the ranks.
SKETCH_K = 1000
HOURS_SCHEMA = "deviceId string, hour timestamp, readings long, sketch binary"


def hourly_sketches(readings: DataFrame) -> DataFrame:
    """Per device and UTC hour, the number of finite accelerometer magnitudes and their
    quantile sketch.  Sketches are filled before the shuffle and merged after it."""
    length = readings.where("sensorType = 'accelerometer'").select(
        "deviceId", F.date_trunc("hour", "event_time").alias("hour"),
        magnitude(F.col("x"), F.col("y"), F.col("z")).alias("magnitude"))
    return length.where(F.col("magnitude") < float("inf")).groupBy("deviceId", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("magnitude", F.lit(SKETCH_K)).alias("sketch"))


def add_summaries(readings: DataFrame, path: str) -> None:
    """Add the readings that are new since the last run to the summaries at ``path``.

    ``readings`` are clean ones with their place in the topic.  Per topic partition the
    offset reached is stored after the summaries, and only then does a run count: one that
    was cut off is made again in full, and a run without new readings adds nothing."""
    spark = readings.sparkSession
    reached = UpsertLog(f"{path}/offsets", ["partition"])
    number = 0
    if path_exists(spark, reached.path):
        number = spark.read.parquet(reached.path).agg(F.max(UpsertLog.SLICE)).first()[0] + 1
        seen = reached.read(spark).withColumnRenamed("offset", "_reached")
        readings = readings.join(seen, "partition", "left").where(
            F.col("_reached").isNull() | (F.col("offset") > F.col("_reached")))
    ends = readings.groupBy("partition").agg(F.max("offset").alias("offset")).persist()
    try:
        if not ends.isEmpty():
            UpsertLog(f"{path}/hours", ()).write(hourly_sketches(readings), number)
            reached.write(ends, number)
    finally:
        ends.unpersist()


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries of all finished runs; an hour has one row for each run that added to it."""
    hours = UpsertLog(f"{path}/hours", ())
    if not path_exists(spark, f"{path}/offsets"):
        return spark.createDataFrame([], HOURS_SCHEMA)
    runs = spark.read.parquet(f"{path}/offsets").agg(F.max(UpsertLog.SLICE)).first()[0] + 1
    return hours.slices(spark, HOURS_SCHEMA, runs)


def merged_quantiles(summaries: DataFrame) -> DataFrame:
    """Readings and approximate quantiles per device and UTC date, and per device over all dates
    (``event_date`` NULL), from the summaries alone."""
    def merged(table: DataFrame, *keys) -> DataFrame:
        return table.groupBy(*keys).agg(F.sum("readings").alias("readings"),
                                        F.kll_merge_agg_double("sketch", F.lit(SKETCH_K)).alias("sketch"))

    daily = merged(summaries, "deviceId", F.to_date("hour").alias("event_date"))
    whole = merged(summaries, "deviceId").withColumn("event_date", F.lit(None).cast("date"))
    return daily.unionByName(whole).select("deviceId", "event_date", "readings", *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}") for q in (50, 90, 99)))
