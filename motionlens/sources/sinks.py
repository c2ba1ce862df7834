"""Writers: partitioned tables, exactly-once appends and keyed upsert tables.

Without a transactional table format, two patterns give idempotent writes from
``foreachBatch``:

* ``append_new_rows`` appends only rows whose key is not yet in the table, so
  replaying a micro-batch, restarting from a checkpoint or running a job again
  on the same table adds nothing twice.
* ``UpsertLog`` keeps a keyed table as a log of micro-batch slices; each slice
  is rewritten whole if its batch is replayed, and readers keep the newest row
  per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlens.session import new_run_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system it lives on.

    Only a missing path gives False; a store that cannot be reached, or refuses,
    raises, so that no caller takes an existing table for a new one."""
    jvm = getattr(getattr(spark, "_sc", None), "_jvm", None)
    if jvm is not None:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
    try:
        return spark.read.parquet(path).schema is not None
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def stored(df: DataFrame, job: str) -> DataFrame:
    """The rows of a small result, written to a new folder of the cluster and read from there.

    Spark then knows their size before it plans a join with a large table, and need not
    move that table's rows about."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str],
                      mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet partitioned by ``partition_by``.

    In overwrite mode only the partitions present in ``df`` are replaced, so a
    rerun over the same input replaces its earlier output and leaves other
    dates alone."""
    (df.hint("rebalance", *partition_by).write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def append_new_rows(batch: DataFrame, path: str, key: Sequence[str],
                    partition_by: Sequence[str], range_col: str | None = None) -> None:
    """Append the rows of ``batch`` whose key the table at ``path`` lacks.

    Copies within the batch keep one row per key.  Of the table, only rows that can match
    are read (see ``rows_in_reach``); the cost follows the batch, not the table."""
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(list(key)).persist()
    try:
        if path_exists(spark, path):
            existing = rows_in_reach(spark.read.parquet(path), fresh, partition_by, range_col).select(*key)
            new_rows = fresh.join(existing, _null_safe(fresh, existing, key), "left_anti")
        else:
            new_rows = fresh
        (new_rows.hint("rebalance", *partition_by)
                 .write.mode("append").partitionBy(*partition_by).parquet(path))
    finally:
        fresh.unpersist()


def rows_in_reach(existing: DataFrame, fresh: DataFrame, partition_by: Sequence[str],
                  range_col: str | None = None) -> DataFrame:
    """The stored rows that may share a key with ``fresh``.

    Only partitions that ``fresh`` also has rows for are opened.  With ``range_col`` (a column
    that grows with arrival, such as a topic offset), Parquet statistics also skip row groups
    outside its range.  The partition values are collected: they are fewer than
    the table's folders, all of which a scan lists anyway."""
    values = [F.collect_set(c).alias(c) for c in partition_by]
    nulls = [F.coalesce(F.bool_or(F.col(c).isNull()), F.lit(False)).alias(f"_no_{c}") for c in partition_by]
    ends = [F.min(range_col).alias("_lo"), F.max(range_col).alias("_hi")] if range_col else []
    reach = fresh.agg(*values, *nulls, *ends).first()
    for c in partition_by:
        held = F.col(c).isin(reach[c]) if reach[c] else F.lit(False)
        existing = existing.where(held | F.col(c).isNull() if reach[f"_no_{c}"] else held)
    if range_col:
        outside = F.col(range_col).isNull()
        existing = existing.where(outside if reach["_lo"] is None
                                  else F.col(range_col).between(reach["_lo"], reach["_hi"]) | outside)
    return existing


def _null_safe(left: DataFrame, right: DataFrame, key: Sequence[str]):
    cond = None
    for k in key:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


class UpsertLog:
    """A keyed table kept as slices, one per micro-batch.

    ``write(batch, batch_id)`` stores the batch's rows in slice ``batch_id``
    (replacing that slice if the batch runs again); ``read()`` returns one row
    for every key: that of the highest slice or, with ``order``, the one greatest
    in those columns, whichever batch brought it.  Corrections are slices below all others
    (``next_correction``) and win ties."""

    SLICE = "_slice"

    def __init__(self, path: str, key: Sequence[str], order: Sequence[str] = ()):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.order = list(order) or [self.SLICE]

    ROWS_PER_FILE = 1_000_000

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store ``batch`` as slice ``batch_id``, in files of about
        ``ROWS_PER_FILE`` rows (micro-batches run without adaptive execution,
        so the file count is chosen here from the batch's size)."""
        batch = batch.persist()
        try:
            rows = batch.count()
            files = max(1, min(batch.sparkSession.sparkContext.defaultParallelism * 4,
                               -(-rows // self.ROWS_PER_FILE)))
            (batch.repartition(files).withColumn(self.SLICE, F.lit(int(batch_id)))
                  .write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic")
                  .partitionBy(self.SLICE)
                  .parquet(self.path))
        finally:
            batch.unpersist()

    def next_correction(self, spark: SparkSession) -> int:
        """The number of the next slice of corrections, below all others."""
        lowest = spark.read.parquet(self.path).agg(F.min(self.SLICE)).first()[0]
        return min(0, lowest or 0) - 1

    def read(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.path)
        cols = [c for c in log.columns if c != self.SLICE]
        latest = (log.groupBy(*self.key)
                     .agg(F.max_by(F.struct(*cols), F.struct(*self.order, -F.col(self.SLICE))).alias("_row")))
        return latest.select("_row.*")

    def slices(self, spark: SparkSession, schema: str, end: int | None = None) -> DataFrame:
        """All stored rows, or those of the slices before ``end``; maybe none."""
        log = spark.read.schema(f"{schema}, {self.SLICE} long").parquet(self.path)
        return (log if end is None else log.where(F.col(self.SLICE) < end)).drop(self.SLICE)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key (NULLs forming their own group): the one greatest in
    ``order``.  A hash aggregate with partial aggregation, so hot keys are
    combined before the shuffle."""
    cols = df.columns
    picked = df.groupBy(*key).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
    return picked.select("_row.*")


__all__ = ["write_partitioned", "append_new_rows", "UpsertLog", "latest_per_key",
           "path_exists", "stored", "write_topic"]


def write_topic(records: DataFrame, path: str | None = None, kafka_servers: str | None = None,
                topic: str | None = None, also: Sequence[str] = ()) -> None:
    """Write ``key``/``value`` records to a Kafka topic, or to a Parquet folder
    standing in for it (appended).  Keys and values may be strings or bytes.
    A folder keeps the columns named in ``also`` beside them."""
    out = records.select(*(F.col(c).cast("binary").alias(c) for c in ("key", "value")), *also)
    if kafka_servers:
        (out.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic).save())
    elif path:
        out.write.mode("append").parquet(path)
    else:
        raise ValueError("give a Kafka server list and topic, or a folder")
