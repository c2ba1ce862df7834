import hashlib
import json
import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from motionlens.operators import ingest as I
from motionlens.plans import streams
from motionlens.plans import uploads as U
from motionlens.sources.tables import UPLOAD_SCHEMA, read_table
from tests.plain_rules import check_upload, loads

# Made-up upload bodies for the envelope cases.
HEAD = '"messageId":1,"sessionId":"s1","deviceId":"d1"'
G = ('{"name":"accelerometer","time":1704067201000000000,"accuracy":3,'
     '"values":{"x":3.0,"y":4.0,"z":0.0}}')
G_GYRO = G.replace("accelerometer", "gyroscope")
G_NO_ACC = G.replace('"accuracy":3,', "")
G_NULL_X = G.replace('"x":3.0', '"x":null')
LIGHT = '{"name":"light","time":1704067201000000000,"accuracy":3,"values":{"lux":5}}'
G_ARRAY = G.replace('{"x":3.0,"y":4.0,"z":0.0}', "[3,4,0]")
CASES = [
    ("{%s,\"payload\":[%s,%s]}" % (HEAD, G, G_GYRO), "success", 2),
    ("{%s,\"payload\":[]}" % HEAD, "success", 0),
    ('{"messageId":1,"sessionId":"s1","payload":[%s]}' % G, "error", 0),
    ("{%s,\"payload\":[%s,%s,%s]}" % (HEAD, G, G_NO_ACC, G), "error", 1),
    ("{%s,\"payload\":[%s]}" % (HEAD, G_NULL_X), "success", 1),
    ("{%s,\"payload\":[%s,%s]}" % (HEAD, LIGHT, G), "error", 0),
    ("{%s,\"payload\":[%s]}" % (HEAD, G_ARRAY), "error", 0),
    ('{%s,"sensorReadings":[{"name":"accelerometer","timestamp":1678886400000,"values":[1,2,3]}]}'
     % HEAD, "error", 0),
    ('{"messageId":"u-1","sessionId":"s1","deviceId":"d1","payload":[%s]}' % G, "success", 1),
    ("{%s,\"payload\":null}" % HEAD, "error", 0),
    ("{oops", "error", 0),
]


@pytest.fixture(scope="module")
def cases(spark):
    t0 = datetime(2026, 3, 2)
    rows = [(i, t0 + timedelta(seconds=i), body) for i, (body, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def test_envelope_cases(cases):
    receipts = {r.upload_id: r for r in I.ingest_receipts(I.check_uploads(cases)).collect()}
    published = {r.upload_id: r.published for r in I.check_uploads(cases).collect()}
    for i, (body, status, n) in enumerate(CASES):
        assert receipts[i].status == status, body
        assert published[i] == n, body
        if status == "error":
            assert receipts[i].message
    assert receipts[2].message == "missing key 'deviceId'"
    assert "accuracy" in receipts[3].message
    assert receipts[0].processed_readings == 2 and receipts[1].processed_readings == 0
    assert receipts[8].messageId is None and receipts[0].messageId == 1


def test_raw_records_key_and_value(cases):
    recs = I.raw_records(I.published_elements(I.check_uploads(cases))).collect()
    first = [r for r in recs if r.upload_id == 0 and r.position == 0][0]
    assert first.key == "525914caccff14ca86b5bfa95525762498df8719"
    assert json.loads(first.value) == {
        "messageId": 1, "sessionId": "s1", "deviceId": "d1", "sensorType": "accelerometer",
        "x": 3.0, "y": 4.0, "z": 0.0, "accuracy": 3, "timestamp": 1704067201000000000}
    null_x = [r for r in recs if r.upload_id == 4][0]
    assert json.loads(null_x.value)["x"] is None


def _expected_validation(body):
    return check_upload(body)


def test_validation_matches_plain_rules(spark, odd):
    up = read_table(spark, odd, "uploads")
    got = {r.upload_id: r for r in U.validate_envelopes(spark, odd).collect()}
    bodies = {r.upload_id: r.body for r in up.collect()}
    assert got.keys() == bodies.keys()
    for uid, body in bodies.items():
        status, reason, n, published = _expected_validation(body)
        r = got[uid]
        assert (r.status, r.reason, r.published) == (status, reason, published), body[:300]
        if reason not in ("malformed",):
            assert r.payload_readings == n, body[:300]


def test_flatten_and_publish_match_plain_rules(spark, odd):
    up = {r.upload_id: r.body for r in read_table(spark, odd, "uploads").collect()}
    flat = {(r.upload_id, r.position): r for r in U.flatten_payload(spark, odd).collect()}
    recs = {(r.upload_id, r.position): r for r in U.ingest_uploads(spark, odd).collect()}
    want = {}
    for uid, body in up.items():
        status, reason, n, published = check_upload(body)
        if published:
            obj = loads(body)
            for i, e in enumerate(obj["payload"][:published]):
                want[(uid, i)] = (obj, e)
    assert flat.keys() == want.keys() == recs.keys()
    for k, (obj, e) in want.items():
        f = flat[k]
        assert f.sensorType == (e["name"] if isinstance(e["name"], str) else None)
        t = e["time"]
        assert f.timestamp == (t if isinstance(t, int) and not isinstance(t, bool) else None)
        text = lambda v: "None" if v is None else (str(v) if isinstance(v, (str, int)) else None)
        expected_key = hashlib.sha1(f"{text(t)}-{text(e['name'])}".encode()).hexdigest()
        if text(t) is not None and text(e["name"]) is not None:
            assert recs[k].key == expected_key
        v = json.loads(recs[k].value)
        assert v["sensorType"] == e["name"] and v["timestamp"] == e["time"]
        assert v["x"] == e["values"]["x"] and v["deviceId"] == obj["deviceId"]


def test_rejected_readings(spark, odd):
    up = {r.upload_id: r.body for r in read_table(spark, odd, "uploads").collect()}
    got = {(r.upload_id, r.position): r for r in U.rejected_readings(spark, odd).collect()}
    want = {}
    for uid, body in up.items():
        status, reason, n, published = check_upload(body)
        if reason and reason.startswith("payload["):
            payload = loads(body)["payload"]
            tail = reason.split("]", 1)[1]
            first = {"": "reading"}.get(tail, tail.rsplit(".", 1)[-1])
            for i in range(published, len(payload)):
                want[(uid, i)] = (first if i == published else "skipped", payload[i])
    assert got.keys() == want.keys()
    for k, (reason, element) in want.items():
        assert got[k].reason == reason
        assert json.loads(got[k].reading) == element


def test_retries(spark, odd):
    rows = sorted(read_table(spark, odd, "uploads").collect(), key=lambda r: (r.received_at, r.upload_id))
    first, copies, want = {}, {}, {}
    for r in rows:
        if r.body in first:
            copies[r.body] += 1
            f = first[r.body]
            want[r.upload_id] = (f.upload_id, copies[r.body],
                                 (r.received_at - f.received_at).total_seconds())
        else:
            first[r.body], copies[r.body] = r, 0
    got = {r.upload_id: (r.first_upload_id, r.copy_number, r.delay_seconds)
           for r in U.retried_uploads(spark, odd).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2]
        assert abs(got[k][2] - want[k][2]) < 1e-6
    report = U.upload_quality_report(spark, odd).agg(
        F.sum("uploads"), F.sum("retries")).first()
    assert report[0] == len(rows) and report[1] == len(want)


def test_uploads_to_activity_counts(spark, odd):
    acts = U.uploads_to_activity(spark, odd)
    assert acts.where(F.col("activity").isNull()).count() == 0
    assert acts.count() == acts.select("event_timestamp", "sessionId", "deviceId").distinct().count()


def test_every_retry_of_a_frequent_body_is_found(spark):
    """A third of 1.5 million uploads share one body; all but the first are retries."""
    uploads = spark.range(1_500_000).select(
        F.col("id").alias("upload_id"), F.timestamp_seconds(1_772_409_600 + F.floor(F.col("id") / 5)).alias("received_at"),
        F.when(F.col("id") % 3 == 0, "{}").otherwise(F.col("id").cast("string")).alias("body"))
    found = I.retried_uploads(uploads).agg(
        F.count("*"), F.countDistinct("copy_number"), F.max("copy_number"),
        F.sum((F.col("copy_number") * 3 == F.col("upload_id")).cast("int"))).first()
    assert tuple(found) == (499_999,) * 4


def test_published_records_equal_the_batch_form(spark, odd):
    columns = ["upload_id", "position", "key", "value"]
    published = streams.publish_uploads(spark, odd).select(*columns).collect()
    assert sorted(published) == sorted(U.ingest_uploads(spark, odd).select(*columns).collect())
    assert published


def _documented_by_hand(body):
    """Records of one upload in the documented layout, by the json module."""
    def refuse(token):
        raise ValueError(token)

    try:
        sent = json.loads(body, parse_constant=refuse)
    except ValueError:
        return []
    if (not isinstance(sent, dict) or "payload" in sent or not {"messageId", "sessionId", "deviceId"} <= sent.keys()
            or not isinstance(sent.get("sensorReadings"), list)):
        return []
    out = []
    for reading in sent["sensorReadings"]:
        if not isinstance(reading, dict) or not isinstance(reading.get("name"), str):
            break
        millis, axes = reading.get("timestamp"), reading.get("values")
        if type(millis) is not int or not -2 ** 63 <= millis * 10 ** 6 < 2 ** 63:
            break
        if not isinstance(axes, list) or len(axes) != 3 or any(type(a) not in (int, float, type(None)) for a in axes):
            break
        key = hashlib.sha1(f"{millis * 10 ** 6}-{reading['name']}".encode()).hexdigest()
        out.append((len(out), key, {
            **{k: sent[k] for k in ("messageId", "sessionId", "deviceId")}, "sensorType": reading["name"],
            "x": axes[0], "y": axes[1], "z": axes[2], "accuracy": None, "timestamp": millis * 10 ** 6}))
    return out


def test_documented_layout_is_rescued(spark, data_dir, tmp_path):
    good = '{"name": "accelerometer", "timestamp": 1700000000000, "values": [1, null, 2.5]}'
    ids = '"messageId": null, "sessionId": "s\\u00e9", "deviceId": {"a": [1]}'
    # Made-up bodies: whole, cut short by a bad reading, and ones that do not count.
    bodies = [f'{{{ids}, "sensorReadings": [{good}, {good}]}}', f'{{{ids}, "sensorReadings": []}}',
              *(f'{{{ids}, "sensorReadings": [{good}, {bad}, {good}]}}' for bad in (
                  "1", "null", "{}", good.replace("1700000000000", "1.5"), good.replace("1700000000000", "9223372036855"),
                  good.replace("null, ", ""), good.replace("null", '"1"'), good.replace('"accelerometer"', "null"))),
              f'{{{ids}, "payload": null, "sensorReadings": [{good}]}}', f'{{{ids}, "sensorReadings": [{good}]}} x',
              f'{{{ids}, "sensorReadings": {good}}}', f'{{"messageId": 1, "sensorReadings": [{good}]}}', "[]", ""]
    made = spark.createDataFrame([(-k, b) for k, b in enumerate(bodies, 1)], "upload_id long, body string")
    stored = spark.read.parquet(os.path.join(data_dir, "sf0.01", "uploads.parquet"))
    uploads_table = stored.unionByName(made, allowMissingColumns=True)
    uploads_table.write.parquet(f"{tmp_path}/uploads.parquet")
    found = {(r.upload_id, r.position): (r.key, json.loads(r.value))
             for r in U.rescue_documented_uploads(spark, str(tmp_path)).collect()}
    expected = {(u.upload_id, at): (key, value) for u in uploads_table.collect()
                for at, key, value in _documented_by_hand(u.body)}
    assert found == expected and len([k for k in found if k[0] < 0]) == 10
