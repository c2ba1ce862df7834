"""Comparing what was stored with what should be there, and putting it right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionlens.functions.readings import READING_COLUMNS
from motionlens.operators.activity_table import WINDOW_KEY
from motionlens.operators.ingest import flatten_payload, published_elements, raw_records
from motionlens.operators.records import decode_records
from motionlens.sources.sinks import UpsertLog

# Corrections stand behind every partition of the topic, so no record replaces them.
CORRECTIONS = 2 ** 31 - 1


def lost_readings(checked: DataFrame, records: DataFrame) -> DataFrame:
    """Published readings of checked uploads that no record of the raw topic carries.

    Readings are the same if all nine typed fields are, NULLs included.  A reading that
    several uploads repeat is returned once, for its first place, with the key and value
    to publish.  Both sides meet in one aggregate, so readings that were sent or arrived
    very often are combined before the shuffle; only lost ones are encoded again."""
    place = "struct<upload_id:bigint,position:int>"
    sent = flatten_payload(published_elements(checked)).select(
        *READING_COLUMNS, F.struct("upload_id", "position").cast(place).alias("place"), F.lit(False).alias("arrived"))
    arrived = decode_records(records).select(
        *READING_COLUMNS, F.lit(None).cast(place).alias("place"), F.lit(True).alias("arrived"))
    lost = (sent.union(arrived).groupBy(*READING_COLUMNS)
            .agg(F.min("place").alias("place"), F.max("arrived").alias("arrived"))
            .where("not arrived").select("place.*"))
    senders = checked.join(lost.select("upload_id").distinct(), "upload_id", "left_semi")
    return raw_records(published_elements(senders).join(lost, ["upload_id", "position"], "left_semi"))


def compare_activity(archived: DataFrame, recomputed: DataFrame) -> DataFrame:
    """One row per window of either table, with both sides' activity, confidence and mean.

    ``status`` is missing (not archived), extra (not recomputed), same or different,
    by the label alone.  NULL keys match each other."""
    fields = {"activity": "activity", "confidence": "confidence", "avg_magnitude": "magnitude"}

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*(F.col(k).alias(f"{name}_{k}") for k in WINDOW_KEY), F.lit(True).alias(f"in_{name}"),
                            *(F.col(c).alias(f"{name}_{short}") for c, short in fields.items()))

    old, new = side(archived, "archived"), side(recomputed, "recomputed")
    same = [old[f"archived_{k}"].eqNullSafe(new[f"recomputed_{k}"]) for k in WINDOW_KEY]
    status = (F.when(F.col("in_archived").isNull(), "missing").when(F.col("in_recomputed").isNull(), "extra")
              .when(F.col("archived_activity").eqNullSafe(F.col("recomputed_activity")), "same").otherwise("different"))
    return old.join(new, same, "full").select(
        *(F.coalesce(f"archived_{k}", f"recomputed_{k}").alias(k) for k in WINDOW_KEY),
        *(f"{name}_{short}" for name in ("archived", "recomputed") for short in fields.values()), status.alias("status"))


def correct_activity(compared: DataFrame, log: UpsertLog) -> None:
    """Adds the recomputed rows of missing and different windows to an activity log.

    They form a slice of their own, numbered below all others, and win over the topic's
    records.  Windows that only the log has stay as they are."""
    number = -log.next_correction(compared.sparkSession)
    wrong = compared.where(F.col("status").isin("missing", "different"))
    log.write(wrong.select(
        *WINDOW_KEY, F.col("recomputed_activity").alias("activity"),
        F.col("recomputed_confidence").alias("confidence"), F.col("recomputed_magnitude").alias("avg_magnitude"),
        F.lit(CORRECTIONS).alias("partition"), F.lit(number).cast("long").alias("offset")), -number)


def replace_old_layout(upgraded: DataFrame, log: UpsertLog) -> None:
    """Puts upgraded windows in the place of the rows that an activity log holds for the same records.

    A later record of the window still wins, and rows that are right already add nothing."""
    spark = upgraded.sparkSession
    rows = upgraded.where("upgraded").drop("upgraded")
    stored = log.read(spark).select(*rows.columns)
    place = ["partition", "offset"]
    same_record = rows.join(stored.select(*place), place, "left_semi")
    wrong = same_record.exceptAll(stored)
    log.write(wrong, log.next_correction(spark))
