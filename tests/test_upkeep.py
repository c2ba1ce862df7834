"""Clean readings, aligned sensors, lost readings and the corrected activity table."""

import math
import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from motionlens.operators.alignment import latest_beside
from motionlens.operators.cleaning import clean_records, correct_clocks, judged_records, without_gravity
from motionlens.operators.records import set_aside
from motionlens.plans import learning, upkeep, uploads
from motionlens.sources.tables import read_table
from motionlens.streaming.jobs import activity_log
from tests.test_sql_statements import compare, duck

BOTH = pytest.mark.parametrize("which", ["odd", "sf0.01"])


@BOTH
def test_clean_readings_and_their_rerun(spark, data_dir, tmp_path, which):
    folder = os.path.join(data_dir, which)
    for _ in range(2):
        compare(upkeep.clean_readings(spark, folder, str(tmp_path)), *duck(folder, upkeep.CLEAN_READINGS_SQL))
    kept = spark.read.parquet(f"{tmp_path}/readings").agg(F.sum("records")).first()[0]
    assert kept + spark.read.parquet(f"{tmp_path}/quarantine").count() == read_table(
        spark, folder, "sensor_records").count()


def test_records_are_decoded_once_for_readings_and_quarantine(spark, odd, tmp_path):
    judged = judged_records(read_table(spark, odd, "sensor_records"))
    plan = lambda table: table._jdf.queryExecution().optimizedPlan().toString()
    assert plan(judged).count("parseJson") == 1 and "Filter" not in plan(judged)
    judged.write.parquet(f"{tmp_path}/judged")
    stored = spark.read.parquet(f"{tmp_path}/judged")
    assert "parseJson" not in plan(clean_records(stored)) + plan(set_aside(stored))
    assert stored.where("reason is null and value_text is not null").isEmpty()


@BOTH
def test_aligned_sensors(spark, data_dir, which):
    folder = os.path.join(data_dir, which)
    found = upkeep.align_sensors(spark, folder)
    flat = found.select("partition", "offset", "sessionId", "deviceId", "event_time", "x", "y", "z", *(
        F.col(f"{s}.{a}").alias(f"{s}_{a}") for s in ("gyroscope", "gravity", "magnetometer") for a in "xyz"))
    compare(flat, *duck(folder, upkeep.ALIGN_SENSORS_SQL))


def test_a_session_with_most_rows_is_matched_across_chunks(spark):
    draw = random.Random(2)
    start = datetime(2026, 3, 2)
    rows = [(k % 3, k, draw.choice(["s", "s", "s", None]), "d", start + timedelta(seconds=draw.randrange(400)),
             draw.choice(["accelerometer", "accelerometer", "gravity", "gyroscope", "other"]), float(k), 0.0, 1.0)
            for k in range(600)]
    table = spark.createDataFrame(rows, "partition int, offset long, sessionId string, deviceId string, "
                                        "event_time timestamp, sensorType string, x double, y double, z double")
    found = {r["offset"]: r for r in latest_beside(table, chunk_seconds=7).collect()}
    assert len(found) == sum(r[5] == "accelerometer" for r in rows)
    for row in rows:
        if row[5] == "accelerometer":
            for sensor in ("gyroscope", "gravity", "magnetometer"):
                before = [r for r in rows if r[5] == sensor and r[2] == row[2] and r[4] <= row[4]]
                expected = max(before, key=lambda r: (r[4], r[0], r[1]))[6] if before else None
                beside = found[row[1]][sensor]
                assert (beside and beside["x"]) == expected
    # A join would move and sort all readings once more.
    assert "Join" not in latest_beside(table)._jdf.queryExecution().executedPlan().toString()


@BOTH
def test_corrected_clocks_and_rebuilt_history(spark, data_dir, tmp_path, which):
    folder = os.path.join(data_dir, which)
    corrected = upkeep.correct_clocks(spark, folder)
    compare(corrected, *duck(folder, upkeep.CORRECT_CLOCKS_SQL))
    assert corrected.where("shift_seconds > 5000").count() > 0
    expected = duck(folder, upkeep.REBUILT_HISTORY_SQL)
    for _ in range(2):
        compare(upkeep.rebuild_activity_history(spark, folder, f"{tmp_path}/history"), *expected)


def test_readings_stay_where_they_are_while_clocks_are_corrected(spark, odd):
    readings = upkeep.clean_readings(spark, odd)
    plan = correct_clocks(readings)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_readings_stay_where_they_are_while_gravity_is_taken_off(spark, odd):
    readings = upkeep.clean_readings(spark, odd)
    plan = without_gravity(readings)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "Aggregate" not in plan


@BOTH
def test_merged_summaries_are_close_to_exact_quantiles(spark, data_dir, tmp_path, which):
    folder = os.path.join(data_dir, which)
    records = read_table(spark, folder, "sensor_records")
    half = records.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    records.where(F.unix_micros("timestamp") <= half).write.parquet(f"{tmp_path}/sensor_records.parquet")
    upkeep.magnitude_summaries(spark, str(tmp_path), f"{tmp_path}/sums")
    for _ in range(2):
        found = upkeep.magnitude_summaries(spark, folder, f"{tmp_path}/sums").collect()
    exact = {}
    for r in upkeep.clean_readings(spark, folder).where("sensorType = 'accelerometer'").collect():
        length = math.sqrt(r.x ** 2 + r.y ** 2 + r.z ** 2)
        if math.isfinite(length):
            for day in (r.event_time.date(), None):
                exact.setdefault((r.deviceId, day), []).append(length)
    assert {(r.deviceId, r.event_date): r.readings for r in found} == {k: len(v) for k, v in exact.items()}
    for r in found:
        values = exact[r.deviceId, r.event_date]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert sum(x < v for x in values) <= (q + 0.01) * len(values) + 1e-9
            assert sum(x <= v + 1e-12 for x in values) >= (q - 0.01) * len(values) - 1e-9


@BOTH
def test_lost_readings_are_published_once(spark, data_dir, tmp_path, which):
    folder = os.path.join(data_dir, which)
    lost = upkeep.recover_lost_readings(spark, folder, f"{tmp_path}/topic")
    compare(lost.select("upload_id", "position"), *duck(folder, upkeep.LOST_PLACES_SQL))
    sent = {(r.upload_id, r.position): (r.key, r.value) for r in uploads.ingest_uploads(spark, folder).collect()}
    rows = lost.collect()
    assert rows and all(sent[r.upload_id, r.position] == (r.key, r.value) for r in rows)

    topic = read_table(spark, folder, "sensor_records")
    added = lost.select(F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit(0).alias("partition"),
                        F.monotonically_increasing_id().alias("offset"),
                        F.lit(datetime(2026, 3, 20)).alias("timestamp"))
    topic.unionByName(added, allowMissingColumns=True).write.parquet(f"{tmp_path}/sensor_records.parquet")
    read_table(spark, folder, "uploads").write.parquet(f"{tmp_path}/uploads.parquet")
    assert upkeep.recover_lost_readings(spark, str(tmp_path)).count() == 0


@BOTH
def test_reconciled_activity_has_nothing_left_to_correct(spark, data_dir, tmp_path, which):
    folder, table = os.path.join(data_dir, which), f"{tmp_path}/activity"
    names, rows = duck(folder, upkeep.RECONCILE_ACTIVITY_SQL)
    compare(upkeep.reconcile_activity(spark, folder, table), names, rows)
    states = [r[names.index("status")] for r in rows]
    again = upkeep.reconcile_activity(spark, folder, table).groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in again} == {
        "extra": states.count("extra"), "same": len(states) - states.count("extra")}
    assert activity_log(table).read(spark).count() == len(states)


def test_old_layout_is_replaced_once(spark, odd, tmp_path):
    records, table = read_table(spark, odd, "activity_records"), f"{tmp_path}/activity"
    # Some stored values turned into the older layout, made up for the test.
    text = F.col("value").cast("string")
    older = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        text, r',"confidence":[0-9.]+', ""), "avg_magnitude", "magnitude"), r"^\{", '{"messageId":7,')
    records.withColumn("value", F.when(F.col("offset") % 5 == 0, older).otherwise(text).cast("binary")).toPandas().to_parquet(
        f"{tmp_path}/activity_records.parquet", coerce_timestamps="us")
    for name in ("sensor_records", "uploads", "activity_labels", "events"):
        os.symlink(f"{odd}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    names, rows = duck(str(tmp_path), upkeep.UPGRADED_ACTIVITY_SQL)
    for _ in range(2):
        compare(upkeep.upgrade_activity_layout(spark, str(tmp_path), table), names, rows)
        compare(activity_log(table).read(spark).drop("partition", "offset"), names, rows)
    assert spark.read.parquet(table).where("_slice < 0").count() == sum(r[names.index("upgraded")] for r in rows) > 0


def test_classifier_is_as_good_as_the_bands_on_unseen_sessions(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.1")
    judged = learning.train_activity_classifier(spark, folder, str(tmp_path)).toPandas()
    bands = learning.labelled_bands(spark, folder).toPandas()
    both = judged.merge(bands, on=["event_timestamp", "sessionId", "deviceId"], validate="1:1")
    assert len(both) == len(judged) >= 500
    assert set(judged["predicted_activity"]) <= {"stationary", "walking", "running", "sprinting"}
    right = (both["true_activity"] == both["predicted_activity"]).mean()
    assert right >= (both["true_activity"] == both["band"]).mean() - 0.03
    live = learning.classified_activity(spark, folder, str(tmp_path))
    assert live.where("activity is null or confidence not between 0.25 and 1").count() == 0


def test_nothing_is_predicted_without_labels(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    for name in ("sensor_records", "activity_labels"):
        rows = read_table(spark, folder, name)
        (rows if name == "sensor_records" else rows.limit(0)).write.parquet(f"{tmp_path}/{name}.parquet")
    assert learning.train_activity_classifier(spark, str(tmp_path)).count() == 0
