"""Detection by device clocks and the live timeline, cut into batches and stopped in between."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from motionlens.config import DEFAULT_SETTINGS
from motionlens.operators.records import decode_records, kept_readings
from motionlens.plans import streams
from motionlens.sources.tables import TOPIC_RECORD_SCHEMA, read_parquet_stream, read_table
from motionlens.streaming import device_clocks, jobs, regroup, timeline
from tests.test_sql_statements import compare, duck


def _in_parts(spark, records, folder, parts):
    """Yields a stream over ``folder`` after each further part of ``records``, in order of arrival."""
    bounds = records.select(F.unix_micros("timestamp").alias("t")).approxQuantile(
        "t", [k / parts for k in range(1, parts)], 0.0)
    at, low = F.unix_micros("timestamp"), None
    for high in [*bounds, None]:
        part = records.where((F.lit(low is None) | (at > F.lit(low))) & (F.lit(high is None) | (at <= F.lit(high))))
        part.coalesce(1).write.mode("append").parquet(folder)
        low = high
        yield read_parquet_stream(spark, folder, TOPIC_RECORD_SCHEMA)


def test_device_clocks_over_several_runs(spark, odd, tmp_path):
    records = read_table(spark, odd, "sensor_records")
    table = f"{tmp_path}/detected"
    for stream in _in_parts(spark, records, f"{tmp_path}/in", 4):
        device_clocks.start_device_clock_detection(stream, table, f"{tmp_path}/ck").awaitTermination()
    emitted = device_clocks.device_clock_activity(spark, table)
    compare(emitted, *duck(odd, streams.DEVICE_CLOCKS_SQL))
    counted = emitted.agg(F.sum("readings")).first()[0]
    still_open = spark.read.parquet(f"{table}/open/1").agg(F.sum("readings")).first()[0]
    missed = device_clocks.device_clock_late(spark, table).agg(F.sum(F.size("missed"))).first()[0]
    kept = kept_readings(decode_records(records), DEFAULT_SETTINGS).count()
    assert missed and counted + still_open + missed == 5 * kept


def test_timeline_over_several_runs_in_any_order(spark, odd, tmp_path):
    records = read_table(spark, odd, "activity_records")
    for part in (2, 0, 1):
        (records.where(F.pmod(F.hash("offset"), F.lit(3)) == part).coalesce(1)
         .write.mode("append").parquet(f"{tmp_path}/in"))
        stream = read_parquet_stream(spark, f"{tmp_path}/in", TOPIC_RECORD_SCHEMA)
        timeline.start_timeline(stream, f"{tmp_path}/timeline", f"{tmp_path}/ck").awaitTermination()
    found = timeline.live_timeline(spark, f"{tmp_path}/timeline")
    compare(found, *duck(odd, streams.LIVE_TIMELINE_SQL))
    assert found.where("open").count() > 0


def test_changed_grouping_keeps_open_windows(spark, tmp_path):
    # Made-up readings along one axis: session, device, second and magnitude (None: an axis is missing).
    runs = [[("s", "a", 1, 1.0), ("t", "a", 9, 4.0), (None, None, 12, 2.0), ("s", "a", 13, None)],
            [("u", "a", 2, 50.0), ("u", "a", 12, 7.0), ("u", "b", 22, 9.0)],
            [("u", "a", 3, 99.0), ("u", None, 13, 3.0), ("u", "b", 60, 0.0)]]
    offset = 0
    for number, rows in enumerate(runs):
        records = []
        for session, device, second, size in rows:
            value = {"sessionId": session, "deviceId": device, "sensorType": "accelerometer", "x": size, "y": 0.0,
                     "z": 0.0, "timestamp": (1_000_000 + second) * 10 ** 9}
            records.append((None, bytearray(json.dumps(value).encode()), "t", 0, offset, datetime(2026, 3, 2), 0))
            offset += 1
        folder = f"{tmp_path}/{'old' if number == 0 else 'new'}"
        spark.createDataFrame(records, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        stream = read_parquet_stream(spark, folder, TOPIC_RECORD_SCHEMA)
        if number == 0:
            jobs.start_detection(stream, f"{tmp_path}/out", f"{tmp_path}/ck", count_readings=True).awaitTermination()
        else:
            regroup.start_regrouped_detection(
                stream, f"{tmp_path}/ck", f"{tmp_path}/table", f"{tmp_path}/ck2").awaitTermination()

    held, mark, emitted = {}, None, {}
    for number, rows in enumerate(runs):
        for _, device, second, size in rows:
            for end in range(second // 2 * 2 + 2, second // 2 * 2 + 12, 2):
                if mark is None or end > mark:
                    held.setdefault((end, device), []).append(size)
        mark = max([r[2] - 10 for r in rows] + ([] if mark is None else [mark]))
        for key in [k for k in held if k[0] <= mark]:
            sizes = held.pop(key)
            known = [v for v in sizes if v is not None]
            if number:
                emitted[key] = (len(sizes), sum(known) / len(known) if known else None)
    found = regroup.regrouped_activity(spark, f"{tmp_path}/table").withColumn(
        "end", F.unix_seconds("event_timestamp") - 1_000_000).collect()
    assert len(found) == len(emitted)
    assert {(r.end, r.deviceId): (r.readings, r.avg_magnitude) for r in found} == emitted
