import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from motionlens.config import DEFAULT_SETTINGS
from motionlens.operators import reports as R
from motionlens.operators.activity_table import activity_table, decode_activity_records
from motionlens.operators.records import decode_records, kept_readings
from motionlens.operators.replay import replayed_windows
from motionlens.plans import detection, streams
from motionlens.sources.sinks import UpsertLog
from motionlens.sources.tables import TOPIC_RECORD_SCHEMA, read_parquet_stream, read_table
from motionlens.streaming import jobs

T0 = 1704067200  # 2024-01-01 00:00:00 UTC in seconds


def _record(device, second, magnitude, offset):
    # Made-up accelerometer reading along one axis.
    value = {"messageId": 1, "sessionId": "s", "deviceId": device, "sensorType": "accelerometer",
             "x": magnitude, "y": 0.0, "z": 0.0, "accuracy": 3,
             "timestamp": (T0 + second) * 1_000_000_000}
    return (None, bytearray(json.dumps(value).encode()), "raw_sensor_data", 0, offset,
            datetime(2024, 1, 1) + timedelta(seconds=second + 1), 0)


STEPS = [
    [("a", 1, 1.0), ("a", 3, 3.0)],
    [("b", 24, 9.0)],
    [("a", 1, 100.0), ("a", 9, 30.0)],
    [("z", 100, 0.0)],
]
EMITTED = [
    set(),
    {("a", 2, 1.0), ("a", 4, 2.0), ("a", 6, 2.0), ("a", 8, 2.0), ("a", 10, 2.0), ("a", 12, 3.0)},
    set(),
    {("a", 16, 30.0), ("a", 18, 30.0), ("b", 26, 9.0), ("b", 28, 9.0), ("b", 30, 9.0),
     ("b", 32, 9.0), ("b", 34, 9.0)},
]


def test_late_data_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src, sink, ck = f"{root}/in", f"{root}/out", f"{root}/ck"
    seen = set()
    offset = 0
    for step, rows in enumerate(STEPS):
        recs = []
        for device, second, mag in rows:
            recs.append(_record(device, second, mag, offset))
            offset += 1
        spark.createDataFrame(recs, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        stream = read_parquet_stream(spark, src, TOPIC_RECORD_SCHEMA)
        jobs.start_detection(stream, sink, ck).awaitTermination()
        out = jobs.read_activity_sink(spark, sink).collect()
        now = {(r.deviceId, int(r.event_timestamp.timestamp()) - T0 if r.event_timestamp.tzinfo
                else int((r.event_timestamp - datetime(2024, 1, 1)).total_seconds()),
                round(r.avg_magnitude, 9)) for r in out}
        assert len(now) == len(out)
        assert now - seen == EMITTED[step], step
        seen = now


def test_stream_equals_batch_on_closed_windows(spark, odd):
    got = streams.detect_activity(spark, odd)
    batch = detection.backfill_activity(spark, odd)
    kept = kept_readings(decode_records(read_table(spark, odd, "sensor_records")), DEFAULT_SETTINGS)
    limit = kept.agg(F.max("event_time")).first()[0] - timedelta(seconds=10)
    closed = batch.where(F.col("event_timestamp") <= F.lit(limit))
    cols = ["event_timestamp", "sessionId", "deviceId", "activity", "confidence"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, closed.select(*cols).collect()), key=repr)
    assert got.count() == closed.count() > 0


def _minute_files(spark, records, folder, minutes):
    by_minute = records.withColumn("_m", F.date_trunc("minute", "timestamp"))
    chosen = [r[0] for r in by_minute.select("_m").distinct().orderBy("_m").limit(minutes).collect()]
    for m in chosen:
        (by_minute.where(F.col("_m") == F.lit(m)).drop("_m").coalesce(1)
         .write.mode("append").parquet(folder))
    return records.where(F.date_trunc("minute", "timestamp") <= F.lit(chosen[-1]))


def test_replay_matches_minute_by_minute_stream(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_table(spark, odd, "sensor_records")
    subset = _minute_files(spark, records, f"{root}/in", 12)
    stream = read_parquet_stream(spark, f"{root}/in", TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    jobs.start_detection(stream, f"{root}/out", f"{root}/ck").awaitTermination()
    stream2 = read_parquet_stream(spark, f"{root}/in", TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    jobs.start_provisional_windows(stream2, f"{root}/win", f"{root}/ck2").awaitTermination()
    live = jobs.read_activity_sink(spark, f"{root}/out")
    kept = kept_readings(decode_records(subset), DEFAULT_SETTINGS)
    replay = replayed_windows(kept, DEFAULT_SETTINGS)
    emitted = replay.where("emitted")
    key = ["sessionId", "deviceId"]
    a = sorted((r.window_end, r.sessionId, r.deviceId, round(r.avg_magnitude, 9))
               for r in emitted.select("window_end", *key, "avg_magnitude").collect())
    b = sorted((r.event_timestamp, r.sessionId, r.deviceId, round(r.avg_magnitude, 9))
               for r in live.select("event_timestamp", *key, "avg_magnitude").collect())
    assert a == b and len(a) > 0
    table = UpsertLog(f"{root}/win", ["window_start", *key]).read(spark)
    c = sorted((r.window_start, r.sessionId, r.deviceId, r.readings, round(r.avg_magnitude, 9))
               for r in table.collect())
    d = sorted((r.window_start, r.sessionId, r.deviceId, r.readings, round(r.avg_magnitude, 9))
               for r in replay.collect())
    assert c == d


def _rounded(rows, *columns):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row)
                   for row in rows.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("unit", ["minute", "second"])
def test_replay_in_parts_with_a_stop_equals_the_whole(spark, odd, unit):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_table(spark, odd, "sensor_records")
    arrived = F.unix_micros(F.date_trunc(unit, "timestamp"))
    cuts = records.select(F.percentile_approx(arrived, [0.3, 0.6])).first()[0]
    low = F.lit(None)
    for cut in [*cuts, 1 << 62]:
        part = records.where((arrived <= cut) & F.coalesce(arrived > low, F.lit(True)))
        part.coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = read_parquet_stream(spark, f"{root}/in", TOPIC_RECORD_SCHEMA)
        jobs.start_replay(stream, f"{root}/out", f"{root}/ck").awaitTermination()
        low = F.lit(cut)
    # A batch whose commit was lost runs again.
    for name in os.listdir(f"{root}/ck/commits"):
        if name.strip(".").startswith("2"):
            os.remove(f"{root}/ck/commits/{name}")
    stream = read_parquet_stream(spark, f"{root}/in", TOPIC_RECORD_SCHEMA)
    jobs.start_replay(stream, f"{root}/out", f"{root}/ck").awaitTermination()
    whole = replayed_windows(kept_readings(decode_records(records), DEFAULT_SETTINGS), DEFAULT_SETTINGS)
    key = ["sessionId", "deviceId", "avg_magnitude"]
    means = _rounded(jobs.replayed_means(spark, f"{root}/out"), "window_start", "readings", *key)
    assert means == _rounded(whole, "window_start", "readings", *key)
    closed = _rounded(jobs.replayed_activity(spark, f"{root}/out"), "event_timestamp", *key)
    assert closed == _rounded(whole.where("emitted"), "window_end", *key) and closed


def test_a_replayed_minute_cut_in_two_loses_nothing(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [_record("a", 1, 1.0, 0), _record("b", 40, 1.0, 1), _record("a", 2, 5.0, 2)]
    arrivals = [datetime(2024, 1, 1, 0, 0, second) for second in (10, 20, 30)]
    rows = [(*row[:5], arrival, 0) for row, arrival in zip(rows, arrivals)]
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = read_parquet_stream(spark, f"{root}/in", TOPIC_RECORD_SCHEMA)
        jobs.start_replay(stream, f"{root}/out", f"{root}/ck").awaitTermination()
    found = jobs.replayed_activity(spark, f"{root}/out").where("deviceId = 'a'").collect()
    assert sorted((r.event_timestamp.second, r.avg_magnitude) for r in found) == [
        (2, 1.0), (4, 3.0), (6, 3.0), (8, 3.0), (10, 3.0), (12, 5.0)]


def test_activity_merged_in_any_order(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_table(spark, odd, "activity_records")
    for part in (2, 0, 1):
        records.where(F.pmod("offset", F.lit(3)) == part).coalesce(1).write.mode("append").parquet(f"{root}/in")
        stream = read_parquet_stream(spark, f"{root}/in", TOPIC_RECORD_SCHEMA)
        jobs.start_activity_upsert(stream, f"{root}/out", f"{root}/ck").awaitTermination()
    columns = ["event_timestamp", "sessionId", "deviceId", "activity", "avg_magnitude", "offset"]
    merged = _rounded(jobs.activity_log(f"{root}/out").read(spark), *columns)
    assert merged == _rounded(activity_table(records), *columns) and merged


def test_archives_never_add_a_row_twice(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for run in ("ck1", "ck1", "ck2"):
        src = read_parquet_stream(spark, f"{odd}/sensor_records.parquet", TOPIC_RECORD_SCHEMA)
        jobs.start_raw_archive(src, f"{root}/raw", f"{root}/{run}").awaitTermination()
    raw = spark.read.parquet(f"{root}/raw")
    n = read_table(spark, odd, "sensor_records").select("partition", "offset").distinct().count()
    assert raw.count() == n == raw.select("topic", "partition", "offset").distinct().count()
    for run in ("a1", "a2"):
        src = read_parquet_stream(spark, f"{odd}/activity_records.parquet", TOPIC_RECORD_SCHEMA)
        jobs.start_activity_archive(src, f"{root}/act", f"{root}/{run}").awaitTermination()
    act = spark.read.parquet(f"{root}/act")
    m = read_table(spark, odd, "activity_records").select("partition", "offset").distinct().count()
    assert act.count() == m


def test_live_state_tables_match_batch(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_table(spark, odd, "activity_records")
    for p in range(4):
        records.where(F.pmod("offset", F.lit(4)) == p).coalesce(1).write.mode("append").parquet(f"{root}/in")
    src = read_parquet_stream(spark, f"{root}/in", TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    jobs.start_current_activity(src, f"{root}/cur", f"{root}/ck1").awaitTermination()
    live = UpsertLog(f"{root}/cur", ["deviceId"]).read(spark)
    batch = R.current_activity(activity_table(records))
    cols = ["deviceId", "event_timestamp", "sessionId", "activity", "confidence"]
    assert sorted(map(tuple, live.select(*cols).collect()), key=repr) == \
        sorted(map(tuple, batch.select(*cols).collect()), key=repr)
    src = read_parquet_stream(spark, f"{root}/in", TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    jobs.start_window_labels(src, f"{root}/seen", f"{root}/ck2").awaitTermination()
    seen = UpsertLog(f"{root}/seen", ["event_timestamp", "sessionId", "deviceId"]).read(spark)
    got = {r.activity: r.windows for r in R.activity_distribution(seen).collect()}
    rows = sorted(decode_activity_records(records).collect(), key=lambda r: (r.partition, r.offset))
    first = {}
    for r in rows:
        first.setdefault((r.event_timestamp, r.sessionId, r.deviceId), r.activity)
    want = {}
    for a in first.values():
        want[a] = want.get(a, 0) + 1
    assert got == want


def test_window_labels_with_a_copy_horizon(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = read_table(spark, odd, "activity_records")
    for p in range(3):
        records.where(F.pmod("offset", F.lit(3)) == p).coalesce(1).write.mode("append").parquet(f"{root}/in")
    key = ["event_timestamp", "sessionId", "deviceId"]
    src = read_parquet_stream(spark, f"{root}/in", TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    jobs.start_window_labels(src, f"{root}/kept", f"{root}/ck1").awaitTermination()
    src = read_parquet_stream(spark, f"{root}/in", TOPIC_RECORD_SCHEMA, max_files_per_trigger=1)
    jobs.start_window_labels(src, f"{root}/bounded", f"{root}/ck2",
                             copy_horizon="3650 days").awaitTermination()
    full = UpsertLog(f"{root}/kept", key).read(spark).where(F.col("event_timestamp").isNotNull())
    bounded = UpsertLog(f"{root}/bounded", key).read(spark)
    a = sorted(map(tuple, full.select(*key, "activity").collect()), key=repr)
    b = sorted(map(tuple, bounded.select(*key, "activity").collect()), key=repr)
    assert a == b and len(a) > 0
