"""Helpers of the corpus operators: reading tables, settled intermediate
results, and samples of a stated size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from motionlens.session import new_run_dir, remove_run_dir

#: Spark then removes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: The folders settled within the innermost ``settle_last`` that is at work.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(rows: DataFrame, job: str) -> DataFrame:
    """The rows, written once to the cluster's shared folder and read from there.

    Later steps neither repeat the work behind them nor depend on the executors
    that did it, so its shuffle files go at once."""
    spark = rows.sparkSession
    path = new_run_dir(spark, job)
    if (folders := _on_the_way.get()) is not None:
        folders.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)


def settle_last(make: Callable[[], DataFrame], job: str) -> DataFrame:
    """``settle`` for the rows that ``make`` returns.  What it settled on the way is removed,
    so that a long job holds only its results on disk."""
    outer = _on_the_way.set(folders := [])
    try:
        rows = make()
    finally:
        _on_the_way.reset(outer)
    found = settle(rows, job)
    for path in folders:
        remove_run_dir(rows.sparkSession, path)
    return found


def id_remainder(identifier: str, divisor: int) -> Column:
    """crc32 of an id's decimal text, modulo a divisor: a stable way to set rows apart."""
    return F.crc32(F.col(identifier).cast("string").cast("binary")) % divisor


def sample(rows: DataFrame, size: int, *identity: str) -> DataFrame:
    """About ``size`` rows, chosen by a hash of the given columns; all, if fewer.

    The same rows give the same sample however they are partitioned."""
    total = rows.count()
    if total <= size:
        return rows
    share = int(size / total * (1 << 40))
    return rows.where(F.pmod(F.xxhash64(*identity), F.lit(1 << 40)) < share)


def text_slices(texts: Iterable[str | None], characters: int = 400_000,
                rows: int = 256) -> Iterator[list[str]]:
    """The texts (null: empty) in order, cut into lists of bounded length and total size.

    A single text longer than the bound forms a list of its own."""
    part: list[str] = []
    held = 0
    for text in texts:
        text = text or ""
        if part and (held + len(text) > characters or len(part) >= rows):
            yield part
            part, held = [], 0
        part.append(text)
        held += len(text)
    if part:
        yield part


#: Rows travel to Python in batches of about this size.  A batch exists several times
#: over, in Spark's and in Python's memory, for every task that runs at once.
BATCH_BYTES = "4m"


def bound_batches(spark: SparkSession) -> None:
    """Cuts batches for Python by size, since a fixed count of long texts is no bound."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_texts(function: Callable[[list[str]], list | pa.Array], returns: str) -> Callable[..., Column]:
    """A column function over a text column, worked out a slice of texts at a time.

    ``function`` turns a list of texts (null: empty) into as many values, tuples for
    a struct.  Only one slice is held as Python strings, so memory does not follow
    the size of Spark's batches, which are bounded too."""

    bound_batches(SparkSession.active())
    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(texts: pa.Array) -> pa.Array:
        strings = (text.as_py() for text in texts)
        parts = [found if isinstance(found, pa.Array) else _array(found, kind)
                 for found in map(function, text_slices(strings))]
        return pa.concat_arrays([_array([], kind), *parts])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return arrow_udf(run, returns).asNondeterministic()


def _array(values: list, kind: pa.DataType) -> pa.Array:
    if pa.types.is_struct(kind):
        names = [field.name for field in kind]
        values = [dict(zip(names, value)) for value in values]
    return pa.array(values, kind)


FILTER_BITS = 1 << 25


def mark_likely(rows: DataFrame, column: str, ids: DataFrame, mark: str) -> DataFrame:
    """Adds ``mark``: whether a column's value may be in the one column of ``ids``; false is certain.

    Rows that are surely not wanted can so stay out of a join's shuffle.  The filter
    is a bitmap of fixed size (4 MB), whatever the number of ids; a very full one
    only lets more rows through.  Its words are joined to the rows inside Spark, so a task
    that goes on to work on texts needs no second Python process."""
    spot = lambda name: F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(FILTER_BITS))
    bit = lambda at: F.expr(f"shiftleft(1L, int({at} % 64))")
    words = settle(ids.select(spot(ids.columns[0]).alias("spot")).groupBy(
        F.shiftright("spot", 6).alias("_word")).agg(F.bit_or(bit("spot")).alias("_bits")), "filter")
    found = rows.withColumn("_spot", spot(column)).withColumn("_word", F.shiftright("_spot", 6)).join(
        F.broadcast(words), "_word", "left")
    held = F.coalesce(F.col("_bits").bitwiseAND(bit("_spot")) != 0, F.lit(False))
    return found.withColumn(mark, held).drop("_word", "_spot", "_bits")
