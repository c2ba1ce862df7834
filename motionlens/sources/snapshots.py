"""A keyed table kept as one snapshot per day.

Below the table's folder lie ``changes`` (the rows that each day brought or replaced),
``whole`` (some snapshots in full, so that a reader never adds up more than a few days)
and ``versions``, where each row lists the folders that make up the table.  A version is
one small file, written last.  Readers take the newest version, so they see the table
before or after an update and never a mixture, and files of an update that was cut off
are not listed anywhere.  One job at a time may write.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from motionlens.sources.sinks import latest_per_key, path_exists

DAY = "snapshot_date"
VERSION_SCHEMA = ("version long, days array<struct<day:date,folder:string>>, "
                  "whole array<struct<day:date,folder:string>>")


class SnapshotTable:
    """Daily snapshots of a table with one row per ``key``, the greatest in ``order``.

    ``compared`` names the columns whose new values count as a change of the row."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str],
                 order: Sequence[str], compared: Sequence[str], days_per_whole: int = 7):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.order, self.compared = list(key), list(order), list(compared)
        self.days_per_whole = days_per_whole

    def version(self) -> Row:
        """The newest version; an empty one if nothing is stored yet."""
        if path_exists(self.spark, f"{self.path}/versions"):
            newest = (self.spark.read.schema(VERSION_SCHEMA).parquet(f"{self.path}/versions")
                      .orderBy(F.desc("version")).first())
            if newest:
                return newest
        return Row(version=0, days=[], whole=[])

    def read(self, day: date | None = None, version: Row | None = None) -> DataFrame:
        """The snapshot of ``day``, or of the last stored day before it; by default the newest."""
        version = version or self.version()
        whole = [w for w in version.whole if day is None or w.day <= day]
        start = max(whole, key=lambda w: w.day) if whole else None
        later = [d for d in version.days if (day is None or d.day <= day) and (start is None or d.day > start.day)]
        rows = self._changes(later).drop(DAY, "change")
        if start:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(start.folder))
        return latest_per_key(rows, self.key, self.order)

    def changes(self) -> DataFrame:
        """For each snapshot, the rows that are new (``added``) or differ in value (``changed``)
        from the snapshot before."""
        return self._changes(self.version().days).where("change != 'order'")

    def _changes(self, days: Sequence[Row]) -> DataFrame:
        """Stored changes of the given days.  A run may have written days that a later run
        wrote again, so each folder counts only for the days listed with it."""
        schema = f"{self.schema}, change string, {DAY} date"
        folders: dict[str, list[date]] = {}
        for d in days:
            folders.setdefault(d.folder, []).append(d.day)
        out = self.spark.createDataFrame([], schema)
        for folder, held in folders.items():
            out = out.unionByName(self.spark.read.schema(schema).parquet(folder).where(F.col(DAY).isin(held)))
        return out

    def add(self, rows: DataFrame, arrival: Column, arrived: DataFrame) -> None:
        """Bring the table up to date with ``rows``, which came on the day ``arrival``.

        ``arrived`` has the column ``day`` with all days on which anything came, each of which
        gets a snapshot.  The newest stored day may not have been over, so it is made again;
        rows of earlier days are not looked at.  All days are made in one pass."""
        version = self.version()
        redone = max((d.day for d in version.days), default=None)
        if redone:
            arrived, rows = arrived.where(F.col("day") >= F.lit(redone)), rows.where(arrival >= F.lit(redone))
        days = sorted(r.day for r in arrived.distinct().collect())
        if not days:
            return
        kept = [d for d in version.days if d.day < days[0]]
        before = Row(version=version.version, days=kept, whole=[w for w in version.whole if w.day < days[0]])

        folder = f"{self.path}/changes/{uuid.uuid4().hex}"
        daily = latest_per_key(rows.withColumn(DAY, arrival), [*self.key, DAY], self.order)
        (self._compare(daily, self.read(version=before)).hint("rebalance", DAY)
         .write.partitionBy(DAY).parquet(folder))
        new = Row(version=version.version + 1, days=kept + [Row(day=d, folder=folder) for d in days], whole=before.whole)
        self._publish(self._with_whole(new))

    def _compare(self, daily: DataFrame, before: DataFrame) -> DataFrame:
        """The rows of ``daily`` that replace the row their key had until then.

        A key has at most one row per day here, so its history is short."""
        values = [c for c in before.columns if c not in self.order]
        ranked = F.struct(*self.order, *values)
        both = before.withColumn(DAY, F.lit(None).cast("date")).unionByName(daily.select(*before.columns, DAY))
        history = Window.partitionBy(*self.key).orderBy(F.col(DAY).asc_nulls_first())
        earlier = F.max(ranked).over(history.rowsBetween(Window.unboundedPreceding, -1))
        staged = both.withColumn("_now", ranked).withColumn("_old", earlier).where(
            F.col(DAY).isNotNull() & (F.col("_old").isNull() | (F.col("_now") > F.col("_old"))))
        same = F.lit(True)
        for c in self.compared:
            same = same & F.col(c).eqNullSafe(F.col(f"_old.{c}"))
        return staged.withColumn("change", F.when(F.col("_old").isNull(), "added").when(same, "order")
                                 .otherwise("changed")).drop("_now", "_old")

    def _with_whole(self, version: Row) -> Row:
        """``version`` with its last finished day stored in full, if many days have passed since the last such day."""
        since = max((w.day for w in version.whole), default=date.min)
        finished = [d.day for d in version.days if d.day > since][:-1]
        if len(finished) < self.days_per_whole:
            return version
        folder = f"{self.path}/whole/{uuid.uuid4().hex}"
        self.read(finished[-1], version).write.parquet(folder)
        return Row(version=version.version, days=version.days,
                   whole=version.whole + [Row(day=finished[-1], folder=folder)])

    def _publish(self, version: Row) -> None:
        rows = self.spark.createDataFrame(
            [(version.version, [tuple(d) for d in version.days], [tuple(w) for w in version.whole])], VERSION_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
