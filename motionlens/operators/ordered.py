"""Order-dependent statistics that stay distributed when one group is huge.

A plain ``Window.partitionBy(group)`` sends every row of a group to one task.
Readings of one busy session can be a large share of all data, so these
helpers split each group's time axis into chunks, work within chunks, and
stitch chunk edges together with a small per-chunk summary whose size follows
the time span, not the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionlens.sources.sinks import stored


def neighbour_gaps(df: DataFrame, group: Sequence[str], value: str,
                   chunk_width: int) -> DataFrame:
    """Pairs of neighbouring distinct values per group.

    ``value`` is a BIGINT column.  Returns ``group..., prev_value, value``
    for every distinct value that has a smaller one in its group.  Values are
    de-duplicated with a shuffle on (group, value), neighbours are found
    within chunks of ``chunk_width``, and the first value of each chunk is
    paired with the last value of the previous non-empty chunk."""
    group = list(group)
    distinct = df.select(*group, value).where(F.col(value).isNotNull()).distinct()
    chunked = distinct.withColumn("_chunk", F.floor(F.col(value) / F.lit(chunk_width)))
    inner_w = Window.partitionBy(*group, "_chunk").orderBy(value)
    inner = (chunked.withColumn("prev_value", F.lag(value).over(inner_w))
                    .where(F.col("prev_value").isNotNull())
                    .select(*group, "prev_value", value))
    edges = chunked.groupBy(*group, "_chunk").agg(
        F.min(value).alias("_first"), F.max(value).alias("_last"))
    edge_w = Window.partitionBy(*group).orderBy("_chunk")
    across = (edges.withColumn("prev_value", F.lag("_last").over(edge_w))
                   .where(F.col("prev_value").isNotNull())
                   .select(*group, "prev_value", F.col("_first").alias(value)))
    return inner.unionByName(across)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps the left keys."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_r_{k}" for k in keys]) if how not in ("left_semi", "left_anti") else out


def join_spread(rows: DataFrame, small: DataFrame, keys: Sequence[str], spread: Sequence[str],
                copies: int = 16) -> DataFrame:
    """``join_null_safe`` of many rows with one row per key.

    Each row of ``small`` is copied, and the rows of a key are dealt out over the copies by the
    columns ``spread``, so that a key with most of the rows is joined by several tasks."""
    dealt = rows.withColumn("_copy", F.pmod(F.hash(*spread), F.lit(copies)))
    copied = small.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    return join_null_safe(dealt, copied, [*keys, "_copy"]).drop("_copy")


def kth_greatest(df: DataFrame, group: Sequence[str], value: str, rank: Column, width: int) -> DataFrame:
    """Per group the ``rank``-th greatest of a BIGINT column, equal values counted singly.

    ``rank`` is worked out from ``n``, the group's number of values.  Values are counted by
    ranges of ``width`` first, and one by one only within the range that holds the rank, so
    no task orders a whole group and few values are moved.  Returns ``group..., value``."""
    group = list(group)
    ranged = df.where(F.col(value).isNotNull()).select(
        *group, value, F.floor(F.col(value) / F.lit(width)).alias("_range"))

    def holding(rows: DataFrame, column: str, wanted: Column) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(column))
        seen = rows.withColumn("n", F.sum("_rows").over(Window.partitionBy(*group))).withColumn(
            "_upto", F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        return seen.withColumn("_rank", wanted).where("_rank between _upto - _rows + 1 and _upto")

    ranges = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    found = stored(holding(ranges, "_range", rank).select(
        *group, "_range", (F.col("_rank") - F.col("_upto") + F.col("_rows")).alias("_left")), "ranges")
    inside = join_null_safe(ranged, found, [*group, "_range"]).groupBy(*group, value, "_left").agg(
        F.count(F.lit(1)).alias("_rows"))
    return holding(inside, value, F.col("_left")).select(*group, value)


def exact_median(df: DataFrame, group: Sequence[str], value: str,
                 accuracy: int = 100000) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even
    count), without sorting whole groups.

    A quantile sketch (``percentile_approx``, partial aggregation) brackets
    the middle ranks in a narrow value band.  Rows are counted per distinct
    value; values below the band only add to a sum, and those in the band are
    ranked, so a value that fills most of a group is one row.  A group whose
    band misses the middle (the sketch's error bound makes that not happen) is
    ranked whole so the result stays exact.  Returns ``group..., n, median``."""
    group = list(group)
    vals = df.select(*group, value).where(F.col(value).isNotNull())
    eps = 3.0 / accuracy
    bounds = vals.groupBy(*group).agg(
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)],
                            accuracy).alias("_q"),
    ).select(*group, F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    distinct = vals.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_rows"))
    tagged = join_null_safe(distinct, bounds, group)
    in_band = (F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))
    counts = tagged.groupBy(*group).agg(
        F.sum("_rows").alias("n"),
        F.sum(F.when(F.col(value) < F.col("_lo"), F.col("_rows")).otherwise(0)).alias("_below"),
        F.sum(F.when(in_band, F.col("_rows")).otherwise(0)).alias("_inband"),
    )
    middle = (F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))
    counts = counts.withColumn(
        "_ok", (F.col("_below") <= middle[0]) & (F.col("_below") + F.col("_inband") > middle[1]))
    band = join_null_safe(tagged, counts, group).where(~F.col("_ok") | in_band)
    base = F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0))
    rank_w = Window.partitionBy(*group, "_ok").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = band.withColumn("_end", F.sum("_rows").over(rank_w) + base)
    held = sum(((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_rows"))).cast("int") for rank in middle)
    return ranked.where(held > 0).groupBy(*group).agg(
        F.first("n").alias("n"), (F.sum(F.col(value) * held) / 2).alias("median"))


def carried_max(summary: DataFrame, key: str, value: str, fan: int = 3600) -> DataFrame:
    """For each row of ``summary`` (one row per BIGINT ``key``), ``_carry`` =
    the greatest ``value`` over rows with a smaller key.

    Two levels keep every window small: keys are grouped into blocks of
    ``fan`` consecutive values; block maxima are carried across blocks (one row
    per block), and within a block across its own keys."""
    blocks = summary.withColumn("_block", F.floor(F.col(key) / F.lit(fan)))
    per_block = blocks.groupBy("_block").agg(F.max(value).alias("_block_max"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_carry = per_block.select("_block", F.max("_block_max").over(earlier_blocks).alias("_bc"))
    earlier_keys = Window.partitionBy("_block").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    within = blocks.withColumn("_wc", F.max(value).over(earlier_keys))
    return (within.join(block_carry, "_block", "left")
                  .withColumn("_carry", F.greatest("_bc", "_wc"))
                  .drop("_block", "_bc", "_wc"))


def running_max_before(df: DataFrame, order: Sequence[str], value: str,
                       chunk: str) -> DataFrame:
    """Adds ``max_before``: the greatest ``value`` over all rows strictly
    earlier in ``order`` (NULL for the first row).

    ``chunk`` must be a BIGINT column that never decreases along ``order``
    (an arrival second, say).  Maxima of earlier chunks come from a per-chunk
    summary (``carried_max``); within a chunk a window over the chunk's rows
    adds the rest."""
    summary = df.groupBy(chunk).agg(F.max(value).alias("_chunk_max"))
    carry = carried_max(summary, chunk, "_chunk_max").select(chunk, "_carry")
    inner_w = Window.partitionBy(chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("_inner", F.max(value).over(inner_w))
    return (inner.join(carry, chunk, "left")
                 .withColumn("max_before", F.greatest("_carry", "_inner"))
                 .drop("_carry", "_inner"))


def rank_in_groups(df: DataFrame, group: Sequence[str], order: Sequence[str],
                   chunk: Column) -> DataFrame:
    """Adds ``rank``: 1-based row number within each group in ``order``
    (which must be unique within a group), without one task per group.

    ``chunk`` is worked out from the row itself and never decreases along
    ``order`` (an arrival hour, say).  Rows are numbered within (group, chunk)
    and each chunk adds the sizes of the group's earlier chunks."""
    group = list(group)
    sliced = df.withColumn("_slice", chunk)
    local_w = Window.partitionBy(*group, "_slice").orderBy(*order)
    local = sliced.withColumn("_local", F.row_number().over(local_w))
    sizes = sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_size"))
    prior_w = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(prior_w), F.lit(0))) \
                   .drop("_size")
    joined = join_null_safe(local, offsets, [*group, "_slice"])
    return joined.withColumn("rank", F.col("_local") + F.col("_offset")) \
                 .drop("_slice", "_local", "_offset")
