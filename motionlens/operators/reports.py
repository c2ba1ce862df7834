"""Dashboard and analysis reports over the activity table.

Inputs have one row per window with ``event_timestamp``, ``sessionId``,
``deviceId``, ``activity``, ``confidence`` and ``avg_magnitude``.  Most
reports are single hash aggregates; the segment reports work in hourly chunks
of each session, and per-device top-k is salted, so a busy session or device
is never handled by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionlens.config import ACTIVITY_LABELS, DEFAULT_SETTINGS, DetectorSettings
from motionlens.operators.ordered import join_null_safe

MOVING = ("walking", "running", "sprinting")


def current_activity(table: DataFrame) -> DataFrame:
    """Per device, its latest window (ties: greatest sessionId) with label,
    confidence and mean.  One partial aggregate per device: no sort."""
    latest = table.groupBy("deviceId").agg(F.max_by(
        F.struct("event_timestamp", "sessionId", "activity", "confidence", "avg_magnitude"),
        F.struct("event_timestamp", "sessionId")).alias("_r"))
    return latest.select("deviceId", "_r.*")


def magnitude_series(table: DataFrame, bucket: str = "minute") -> DataFrame:
    """Unweighted mean of window means per device and time bucket."""
    return table.groupBy("deviceId", F.date_trunc(bucket, "event_timestamp").alias("bucket_start")) \
        .agg(F.count(F.lit(1)).alias("windows"), F.avg("avg_magnitude").alias("avg_magnitude"))


_HOUR_US = 3600 * 1_000_000


def segments(table: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Runs of consecutive windows of a session and device with the same label
    (NULL equal to NULL), each at most one slide after the previous.

    Rows are ordered within hourly chunks of a session and device; the first
    row of a chunk is compared with the last row of the previous non-empty
    chunk, and segment numbers carry across chunks through a per-chunk
    summary.  No step orders a whole session in one task."""
    keys = ["sessionId", "deviceId"]
    t = table.select(*keys, "event_timestamp", "activity").withColumn(
        "_ts", F.unix_micros("event_timestamp")).withColumn(
        "_chunk", F.floor(F.col("_ts") / F.lit(_HOUR_US)))
    inner = Window.partitionBy(*keys, "_chunk").orderBy("_ts")
    t = (t.withColumn("_prev_ts", F.lag("_ts").over(inner))
          .withColumn("_prev_act", F.lag("activity").over(inner))
          .withColumn("_head", F.row_number().over(inner) == 1))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    tails = t.groupBy(*keys, "_chunk").agg(
        F.max("_ts").alias("_last_ts"), F.max_by("activity", "_ts").alias("_last_act"))
    edges = tails.select(*keys, "_chunk",
                         F.lag("_last_ts").over(across).alias("_edge_ts"),
                         F.lag("_last_act").over(across).alias("_edge_act"))
    t = join_null_safe(t, edges, [*keys, "_chunk"])
    prev_ts = F.when(F.col("_head"), F.col("_edge_ts")).otherwise(F.col("_prev_ts"))
    prev_act = F.when(F.col("_head"), F.col("_edge_act")).otherwise(F.col("_prev_act"))
    starts = (prev_ts.isNull() | (F.col("_ts") - prev_ts > settings.slide_seconds * 1_000_000)
              | ~F.col("activity").eqNullSafe(prev_act))
    t = t.withColumn("_start", starts.cast("long")).withColumn(
        "_inner_seg", F.sum("_start").over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    counts = t.groupBy(*keys, "_chunk").agg(F.sum("_start").alias("_n"))
    carry = counts.select(*keys, "_chunk", F.coalesce(
        F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_carry"))
    t = join_null_safe(t, carry, [*keys, "_chunk"]).withColumn(
        "_seg", F.col("_carry") + F.col("_inner_seg"))
    return t.groupBy(*keys, "_seg").agg(
        F.max("activity").alias("activity"),
        F.min("event_timestamp").alias("first_end"),
        F.max("event_timestamp").alias("last_end"),
        F.count(F.lit(1)).alias("windows"),
    ).drop("_seg")


def activity_timeline(table: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    return segments(table, settings).select(
        "sessionId", "deviceId", "activity", "first_end", "last_end", "windows")


def _with_share(counts: DataFrame, within: list[str], count_col: str, share: str = "share") -> DataFrame:
    total = Window.partitionBy(*within) if within else Window.partitionBy()
    return counts.withColumn(share, F.col(count_col) / F.sum(count_col).over(total))


def activity_distribution(table: DataFrame) -> DataFrame:
    """Windows and share per label; windows overlap, so these are not durations."""
    counts = table.groupBy("activity").agg(F.count(F.lit(1)).alias("windows"))
    return _with_share(counts, [], "windows")


def recent_activity(table: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest windows, ranked; ties by deviceId then sessionId."""
    order = [F.col("event_timestamp").desc(), F.col("deviceId").asc_nulls_last(),
             F.col("sessionId").asc_nulls_last()]
    top = table.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "event_timestamp", "sessionId", "deviceId", "activity", "confidence", "avg_magnitude", "rank")


def top_per_group(df: DataFrame, group: list[str], order: list, k: int,
                  spread: list[str], buckets: int = 32) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, ranked, computed in two
    steps so a large group is not sorted in one task: the top ``k`` within
    (group, hash bucket of ``spread``), then the top ``k`` of those candidates."""
    salted = df.withColumn("_bucket", F.pmod(F.hash(*spread), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    cands = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (cands.withColumn("rank", F.row_number().over(w2).cast("int"))
                 .where(F.col("rank") <= k).drop("_bucket", "_r"))


def recent_activity_by_device(table: DataFrame, k: int = 5) -> DataFrame:
    order = [F.col("event_timestamp").desc(), F.col("sessionId").asc_nulls_last()]
    top = top_per_group(table, ["deviceId"], order, k, ["event_timestamp", "sessionId"])
    return top.select("event_timestamp", "sessionId", "deviceId", "activity", "confidence",
                      "avg_magnitude", "rank")


def session_summary(table: DataFrame) -> DataFrame:
    """Per session and device: time range, windows per label and mean magnitude."""
    per_label = [F.sum((F.col("activity") == label).cast("long")).alias(label)
                 for label in ACTIVITY_LABELS]
    out = table.groupBy("sessionId", "deviceId").agg(
        F.min("event_timestamp").alias("first_end"),
        F.max("event_timestamp").alias("last_end"),
        F.count(F.lit(1)).alias("windows"),
        *per_label,
        F.avg("avg_magnitude").alias("mean_magnitude"),
    )
    return out.select("sessionId", "deviceId", "first_end", "last_end", "windows",
                      *[F.coalesce(F.col(l), F.lit(0)).alias(l) for l in ACTIVITY_LABELS],
                      "mean_magnitude")


def device_daily_activity(table: DataFrame) -> DataFrame:
    return table.groupBy("deviceId", F.to_date("event_timestamp").alias("day"), "activity") \
        .agg(F.count(F.lit(1)).alias("windows"))


def activity_transitions(table: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Counts of label pairs in windows exactly one slide apart, and the share
    among pairs leaving the same label.  An equi-join on (session, device,
    time), so no session is ordered in one task."""
    step = F.expr(f"INTERVAL {settings.slide_seconds} SECONDS")
    earlier = table.select("sessionId", "deviceId",
                           (F.col("event_timestamp") + step).alias("event_timestamp"),
                           F.col("activity").alias("from_activity"))
    later = table.select("sessionId", "deviceId", "event_timestamp",
                         F.col("activity").alias("to_activity"))
    pairs = join_null_safe(earlier, later, ["sessionId", "deviceId", "event_timestamp"])
    counts = pairs.groupBy("from_activity", "to_activity").agg(F.count(F.lit(1)).alias("pairs"))
    return _with_share(counts, ["from_activity"], "pairs")


def activity_by_hour_of_day(table: DataFrame) -> DataFrame:
    counts = table.groupBy(F.hour("event_timestamp").alias("hour"), "activity") \
        .agg(F.count(F.lit(1)).alias("windows"))
    return _with_share(counts, ["hour"], "windows")


def top_active_devices(table: DataFrame, n: int = 10) -> DataFrame:
    per = table.groupBy("deviceId").agg(
        F.sum(F.col("activity").isin(*MOVING).cast("long")).alias("active_windows"),
        F.count(F.lit(1)).alias("windows"))
    order = [F.col("active_windows").desc(), F.col("deviceId").asc_nulls_last()]
    top = per.where(F.col("active_windows") > 0).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "deviceId", "active_windows", "windows")


def longest_segments(table: DataFrame, n: int = 20,
                     settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    seg = segments(table, settings).withColumn(
        "span_seconds",
        ((F.unix_micros("last_end") - F.unix_micros("first_end")) / 1_000_000).cast("long"))
    order = [F.col("span_seconds").desc(), F.col("windows").desc(),
             F.col("sessionId").asc_nulls_last(), F.col("deviceId").asc_nulls_last(),
             F.col("first_end").asc_nulls_last()]
    top = seg.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "sessionId", "deviceId", "activity", "first_end", "last_end",
                      "windows", "span_seconds")


def magnitude_histogram(table: DataFrame, width: float = 1.0) -> DataFrame:
    m = F.col("avg_magnitude")
    finite = m.isNotNull() & ~F.isnan(m) & (F.abs(m) != F.lit(float("inf")))
    bin_ = F.when(finite, F.floor(m / F.lit(width))).cast("long")
    return table.groupBy(bin_.alias("bin"), "activity").agg(F.count(F.lit(1)).alias("windows"))


def daily_active_devices(table: DataFrame) -> DataFrame:
    return table.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.countDistinct("deviceId").alias("devices"),
        F.countDistinct("sessionId", "deviceId").alias("sessions"),
        F.count(F.lit(1)).alias("windows"),
    )


def window_quantiles_by_activity(table: DataFrame, accuracy: int = 10000) -> DataFrame:
    m = F.col("avg_magnitude")
    vals = table.where(m.isNotNull() & ~F.isnan(m))
    q = vals.groupBy("activity").agg(
        F.count(F.lit(1)).alias("windows"),
        F.percentile_approx("avg_magnitude", [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return q.select("activity", "windows", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def activity_copies(decoded: DataFrame) -> DataFrame:
    """Per arrival hour: activity records, and records repeating a window an
    earlier record (in partition, offset order) already carried - the copies
    left behind when the detector restarts.

    The first copy of each window comes from an aggregate on the window key,
    so a window sent many times is combined map-side."""
    key = ["event_timestamp", "sessionId", "deviceId"]
    order = F.struct("partition", "offset")
    firsts = decoded.groupBy(*key).agg(F.min(order).alias("_first"))
    tagged = join_null_safe(decoded, firsts, key).withColumn("_copy", order != F.col("_first"))
    per_hour = tagged.groupBy(F.date_trunc("hour", "arrival_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("_copy").cast("long")).alias("copies"))
    return per_hour.withColumn("copy_share", F.col("copies") / F.col("records"))
