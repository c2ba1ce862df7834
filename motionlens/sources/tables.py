"""Readers for the stored tables and topics.

A topic is read either from Kafka or from a Parquet folder holding the same
columns a Kafka source gives (``key``, ``value``, ``topic``, ``partition``,
``offset``, ``timestamp``, ``timestampType``).  Batch and streaming readers
return the same columns, so every operator works on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_TOPIC = "raw_sensor_data"
ACTIVITY_TOPIC = "processed_activity"

TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = True) -> DataFrame:
    """Batch read of table ``name``; see ``spread_input``."""
    df = spark.read.parquet(table_path(folder, name))
    return spread_input(df) if spread else df


def spread_input(df: DataFrame) -> DataFrame:
    """Spread a scan that has fewer splits than the cluster has task slots.

    Decoding JSON is CPU-bound, and a table stored as one unsplittable row
    group would otherwise be decoded by one task.  A table of many files
    already has more splits than slots and is left as it is, so large inputs
    pay no extra shuffle."""
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(slots) if splits < slots else df


def _hadoop_fs(spark: SparkSession, path: str):
    """Hadoop file system and path objects, or None where the session has no
    JVM of its own (a Spark Connect client)."""
    try:
        jvm = spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath
    except Exception:
        return None


def _is_file(spark: SparkSession, path: str) -> bool:
    found = _hadoop_fs(spark, path)
    if found is None:
        return path.rstrip("/").endswith(".parquet")
    fs, hpath = found
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def _file_count(spark: SparkSession, path: str) -> int | None:
    found = _hadoop_fs(spark, path)
    if found is None:
        return None
    fs, hpath = found
    if not fs.exists(hpath):
        return 0
    return sum(1 for st in fs.listStatus(hpath) if st.isFile())


def read_parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None,
                        spread: bool = True) -> DataFrame:
    """Stream the Parquet files at ``path``; new files become new micro-batches.

    ``path`` may be a folder or a single file (then its folder is watched for
    that file name only).  With ``spread``, a source with fewer files than
    task slots is spread across them before the CPU-heavy decoding; a folder
    of many files keeps its own splits."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    try:
        slots = spark.sparkContext.defaultParallelism
    except Exception:
        slots = None
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        df = reader.option("pathGlobFilter", name).parquet(folder or "/")
        files = 1
    else:
        df = reader.parquet(path)
        files = _file_count(spark, path)
    few = slots is not None and files is not None and files < slots
    return df.repartition(slots) if spread and few else df


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      schema: T.StructType) -> DataFrame:
    return read_parquet_stream(spark, table_path(folder, name), schema)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` from its earliest record, tolerating lost offsets.

    Needs the Spark Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def read_upload_lines(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Uploads landed as JSON lines, one ``{"upload_id", "received_at",
    "body"}`` object per line (``body`` holding the request text), as a batch
    or as a stream of new files."""
    reader = spark.readStream if stream else spark.read
    return (reader.schema(UPLOAD_SCHEMA)
                  .option("mode", "PERMISSIVE")
                  .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
                  .json(path))
