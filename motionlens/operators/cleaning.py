"""The typed readings table: each reading once, client faults repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.functions.readings import record_digest
from motionlens.operators.ordered import join_spread, kth_greatest
from motionlens.operators.records import decode_records, fault
from motionlens.operators.windows import SESSION_KEYS
from motionlens.sources.sinks import stored

# Timestamps from 0 to below this are milliseconds: as nanoseconds they would lie in the
# first 28 hours of 1970, as milliseconds they reach the year 5138.
MILLISECONDS_BELOW = 10 ** 14

CLEAN_COLUMNS = ("partition", "offset", "arrival_time", "messageId", "sessionId", "deviceId", "sensorType",
                 "x", "y", "z", "accuracy", "event_time", "event_date")

# Half of the earth's gravity, in m/s²: a mean vector this long is no movement.
GRAVITY_LEFT_IN = 4.9


def repaired_time() -> Column:
    """Event time from the column ``timestamp``, whichever of the two units a phone used."""
    sent = F.col("timestamp")
    return F.timestamp_micros(F.when((sent >= 0) & (sent < MILLISECONDS_BELOW), sent * 1000)
                              .otherwise(F.expr("`timestamp` div 1000")))


def judged_records(records: DataFrame) -> DataFrame:
    """Every record decoded, with ``_digest``, equal for copies, and ``reason``, its fault if it has one.

    Only faulty records keep their text.  Decoding is most of the work of cleaning, and a
    filter would repeat it for the fields it reads; so store these rows before splitting them."""
    decoded = decode_records(records.withColumn("_digest", record_digest()), keep_text=True, carry=["_digest"])
    return decoded.withColumn("reason", fault()).withColumns({
        "_digest": F.unhex("_digest"), "value_text": F.when(F.col("reason").isNotNull(), F.col("value_text"))})


def clean_records(judged: DataFrame) -> DataFrame:
    """One row per usable reading: ``CLEAN_COLUMNS`` and ``records``, how often it was sent.

    Input are ``judged_records``.  Records whose key and value are equal are copies of one
    reading; the first to arrive stands for them.  Records with a fault are left out
    (``set_aside`` lists them), so ``records`` and the quarantine add up to all records.
    A reading sent very often is combined before the shuffle."""
    decoded = judged.where("reason is null")
    kept = ("partition", "offset", "arrival_time", "messageId", "sessionId", "deviceId",
            F.lower("sensorType").alias("sensorType"), "x", "y", "z", "accuracy", repaired_time().alias("event_time"))
    rows = decoded.select("_digest", F.struct("arrival_time", "partition", "offset").alias("_order"),
                          F.struct(*kept).alias("_row"))
    first = rows.groupBy("_digest").agg(
        F.min_by("_row", "_order").alias("_row"), F.count(F.lit(1)).alias("records"))
    return first.select("_row.*", F.to_date("_row.event_time").alias("event_date"), "records")


def correct_clocks(readings: DataFrame) -> DataFrame:
    """Clean readings with the times of fast clocks moved back, and ``shift_seconds``, by how much.

    No reading arrives before it is taken.  If a tenth of a session's readings do, its clock
    runs fast, and the lead which that tenth exceeds is taken off all of its times; so a
    few broken times cannot move a session.  A slow clock cannot be told from late delivery."""
    lead = F.unix_micros("event_time") - F.unix_micros("arrival_time")
    leads = stored(kth_greatest(readings.select(*SESSION_KEYS, lead.alias("_lead")), SESSION_KEYS, "_lead",
                                F.expr("(n + 9) div 10"), width=1_000_000), "clock-leads")
    shift = F.greatest("_lead", F.lit(0))
    moved = F.timestamp_micros(F.unix_micros("event_time") - shift)
    return join_spread(readings, leads, SESSION_KEYS, ["partition", "offset"]).withColumns({
        "event_time": moved, "shift_seconds": shift / F.lit(1e6)}).withColumn(
        "event_date", F.to_date("event_time")).drop("_lead")


def without_gravity(readings: DataFrame) -> DataFrame:
    """Accelerometer readings with gravity taken off where a phone left it in, and
    ``gravity_removed``.

    Movement evens out over a session and gravity does not, so a long mean vector is
    gravity.  Readings with an infinite axis are left out."""
    infinite = [float("inf"), float("-inf")]
    rows = readings.where((F.col("sensorType") == "accelerometer") & ~F.col("x").isin(infinite)
                          & ~F.col("y").isin(infinite) & ~F.col("z").isin(infinite))
    means = stored(rows.groupBy(*SESSION_KEYS).agg(*(F.avg(a).alias(f"_{a}") for a in "xyz")).withColumn(
        "gravity_removed", F.sqrt(sum(F.col(f"_{a}") * F.col(f"_{a}") for a in "xyz")) >= GRAVITY_LEFT_IN),
        "mean-vectors")
    return join_spread(rows, means, SESSION_KEYS, ["partition", "offset"]).withColumns({
        a: F.when(F.col("gravity_removed"), F.col(a) - F.col(f"_{a}")).otherwise(F.col(a)) for a in "xyz"
    }).drop("_x", "_y", "_z")
