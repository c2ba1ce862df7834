"""Daily snapshots: their changes, reading as of a day, updates that are cut off, stored whole days."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from motionlens.operators.activity_table import activity_table
from motionlens.plans import snapshots
from motionlens.sources.snapshots import SnapshotTable
from motionlens.sources.tables import read_table
from tests.test_sql_statements import compare, duck


def as_set(table):
    return sorted(map(repr, table.select(
        "event_timestamp", "sessionId", "deviceId", "activity", "confidence", "avg_magnitude", "partition",
        "offset").collect()))


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_changes_and_a_second_run(spark, data_dir, tmp_path, which):
    folder = os.path.join(data_dir, which)
    expected = duck(folder, snapshots.ACTIVITY_SNAPSHOTS_SQL)
    for _ in range(2):
        compare(snapshots.activity_snapshots(spark, folder, str(tmp_path)), *expected)
    records = read_table(spark, folder, "activity_records")
    day = sorted(r[0] for r in records.select(F.to_date("timestamp")).distinct().collect())[-3]
    assert as_set(snapshots.activity_as_of(spark, str(tmp_path), day)) == as_set(
        activity_table(records.where(F.to_date("timestamp") <= F.lit(day))))
    assert as_set(snapshots.activity_as_of(spark, str(tmp_path))) == as_set(activity_table(records))


def test_days_that_come_bit_by_bit_and_an_update_cut_off(spark, tmp_path, monkeypatch):
    def table():
        return SnapshotTable(spark, str(tmp_path), "k string, v double, offset long", ["k"], ["offset"], ["v"],
                             days_per_whole=2)

    # Made-up rows: key, value, offset and arrival day in March.
    rows = [("a", 1.0, 1, 1), (None, 1.0, 2, 1), ("a", 1.0, 3, 2), ("b", float("nan"), 4, 3), ("b", float("nan"), 5, 4),
            ("a", 2.0, 6, 4), ("a", 9.0, 0, 5), (None, None, 7, 6), ("c", 3.0, 8, 6)]

    def add(count):
        seen = spark.createDataFrame([(*r[:3], datetime(2026, 3, r[3])) for r in rows[:count]],
                                     "k string, v double, offset long, at timestamp")
        table().add(seen, F.to_date("at"), seen.select(F.to_date("at").alias("day")))

    def state(day=None):
        return {r.k: repr(r.v) for r in table().read(day).collect()}

    for count in (1, 2, 3, 5, 6, 7):
        add(count)
    before = state()
    assert before == {"a": "2.0", None: "1.0", "b": "nan"}
    with monkeypatch.context() as broken:
        broken.setattr(SnapshotTable, "_publish", lambda *_: (_ for _ in ()).throw(OSError("lost")))
        with pytest.raises(OSError):
            add(9)
    assert state() == before
    add(9)
    assert state() == {"a": "2.0", None: "None", "b": "nan", "c": "3.0"}
    assert state(date(2026, 3, 3)) == {"a": "1.0", None: "1.0", "b": "nan"}
    found = sorted(((r.snapshot_date.day, r.k, r.change) for r in table().changes().collect()), key=repr)
    assert found == sorted([(1, "a", "added"), (1, None, "added"), (3, "b", "added"), (4, "a", "changed"),
                            (6, None, "changed"), (6, "c", "added")], key=repr)
    assert len(table().version().whole) >= 2
