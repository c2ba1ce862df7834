import contextlib
import io
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from motionlens.functions.readings import READING_COLUMNS, plain_reading
from motionlens.operators import records as rec
from motionlens.operators.cleaning import judged_records
from motionlens.sources.tables import read_table
from tests.plain_rules import decode_reading, same_float

FIELDS = READING_COLUMNS


def _check_decoded(spark, folder):
    raw = read_table(spark, folder, "sensor_records")
    got = {(r["partition"], r["offset"]): r
           for r in rec.decoded_readings(raw).collect()}
    texts = {(r["partition"], r["offset"]): r["v"]
             for r in raw.select("partition", "offset", F.col("value").cast("string").alias("v")).collect()}
    assert len(got) == len(texts)
    for k, text in texts.items():
        want = decode_reading(text)
        row = got[k]
        for f in FIELDS:
            w = None if want is None else want[f]
            if f in ("x", "y", "z"):
                assert same_float(row[f], w), (text, f, row[f], w)
            else:
                assert row[f] == w, (text, f, row[f], w)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_decode_matches_python_json(spark, data_dir, which):
    _check_decoded(spark, os.path.join(data_dir, which))


def test_decode_edge_values(spark):
    # Made-up values covering each typing rule.
    rows = [
        ('{"messageId": "m-12", "sessionId": 5, "deviceId": true, "x": "1.5", '
         '"y": 2, "z": NaN, "accuracy": 7.0, "timestamp": "7", "sensorType": null}',),
        ('{"messageId": 1, "sessionId": "s", "deviceId": "d", "x": 0.06527717222681549, "y": 0.24',),
        ('[{"messageId": 1}]',), ("123",), ("{}",),
        ('{"x": Infinity, "y": -Infinity, "z": 1e3, "accuracy": 99999999999, '
         '"messageId": 99999999999999999999}',),
        ('{"sessionId": "\\u0000abc", "deviceId": NaN, "sensorType": "a: NaN, b"}',),
    ]
    df = spark.createDataFrame([(bytearray(r[0].encode()), 0, i) for i, r in enumerate(rows)],
                               "value binary, partition int, offset long") \
        .withColumn("timestamp", F.current_timestamp())
    out = {r["offset"]: r for r in rec.decode_records(df).collect()}
    a = out[0]
    assert (a.messageId, a.sessionId, a.deviceId, a.x, a.y, a.accuracy, a.timestamp) == \
        (None, None, None, None, 2.0, None, None)
    assert math.isnan(a.z) and a.is_object
    assert all(out[1][f] is None for f in FIELDS) and not out[1].is_object
    assert not out[2].is_object and not out[3].is_object and out[4].is_object
    e = out[5]
    assert e.x == float("inf") and e.y == float("-inf") and e.z == 1000.0
    assert e.accuracy is None and e.messageId is None
    s = out[6]
    assert s.sessionId == "\u0000abc" and s.deviceId is None and s.sensorType == "a: NaN, b"


def test_event_time_cases(spark):
    df = spark.createDataFrame([(1704067201999999900,), (1678886400000,), (None,)], "t long")
    from motionlens.functions.readings import event_time
    got = [r[0] for r in df.select(F.date_format(event_time("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
    assert got == ["2024-01-01 00:00:01.999999", "1970-01-01 00:27:58.886400", None]


def test_key_of_fixture_reading(spark):
    from motionlens.functions.readings import key_from_fields
    df = spark.createDataFrame([(1704067201000000000, "accelerometer"), (None, "accelerometer")],
                               "t long, s string")
    keys = [r[0] for r in df.select(key_from_fields(F.col("t"), F.col("s"))).collect()]
    import hashlib
    assert keys[0] == "525914caccff14ca86b5bfa95525762498df8719"
    assert keys[1] == hashlib.sha1(b"None-accelerometer").hexdigest()


def test_publish_round_trip(spark, odd):
    raw = read_table(spark, odd, "sensor_records")
    published = rec.publish_readings(raw)
    again = published.select("partition", "offset", F.col("value").cast("binary").alias("value"),
                             F.current_timestamp().alias("timestamp"))
    a = {(r["partition"], r["offset"]): r for r in rec.decode_records(again).collect()}
    b = {(r["partition"], r["offset"]): r for r in rec.decode_records(raw).where("is_object").collect()}
    assert a.keys() == b.keys()
    for k in a:
        for f in FIELDS:
            if f in ("x", "y", "z"):
                assert same_float(a[k][f], b[k][f])
            else:
                assert a[k][f] == b[k][f]
    for r in published.limit(50).collect():
        assert list(json.loads(r["value"]).keys()) == list(FIELDS)


def test_quarantine_reasons(spark, odd):
    raw = read_table(spark, odd, "sensor_records")
    got = {(r["partition"], r["offset"]): r["reason"] for r in rec.quarantine_reasons(raw).collect()}
    want = {}
    for r in raw.select("partition", "offset", F.col("value").cast("string").alias("v")).collect():
        d = decode_reading(r["v"])
        if d is None:
            reason = "malformed"
        elif d["timestamp"] is None:
            reason = "no_time"
        elif d["sensorType"] is None:
            reason = "no_sensor"
        elif any(d[a] is None or math.isnan(d[a]) for a in "xyz"):
            reason = "no_axis"
        else:
            continue
        want[(r["partition"], r["offset"])] = reason
    assert got == want


def test_rebuild_envelopes_flatten_back(spark, odd):
    raw = read_table(spark, odd, "sensor_records")
    env = rec.rebuild_envelopes(raw)
    flat = env.select(F.explode("payload").alias("e"))
    assert flat.count() == rec.decode_records(raw).where("is_object").count()
    assert env.agg(F.sum("readings")).first()[0] == flat.count()


def test_text_behind_an_object_and_repeated_keys(spark):
    """Made-up values: only a whole text that is one object counts; a repeated key's last value does."""
    values = ['{"timestamp": 1} x', '{"timestamp": 1}]', '{"timestamp": 1},{"timestamp": 2}', '{"timestamp": 1} ',
              '{"timestamp": 1, "timestamp": 5}', '{"timestamp": 1},"end of text"', ""]
    rows = spark.createDataFrame([(k, v.encode()) for k, v in enumerate(values)], "offset long, value binary")
    rows = rows.withColumns({"partition": F.lit(0), "timestamp": F.current_timestamp()})
    found = {r.offset: r.timestamp for r in rec.decode_records(rows).select("offset", "timestamp").collect()}
    assert found == {0: None, 1: None, 2: None, 3: 1, 4: 5, 5: None, 6: None}


def test_plain_readings_decode_like_any_other(spark):
    """Made-up readings: a further key sends a text through the strict parser, which has to agree."""
    texts = ['"x": -0.0, "y": -0, "z": 0.1234567890123456789012', '"x": 123456789012345.5, "y": 3, "z": null',
             '"timestamp": 8999999999999999999, "messageId": -999999999999999999, "accuracy": -999999999',
             '"timestamp": 9223372036854775807, "accuracy": 2147483648', '"messageId": 9, "messageId": 10',
             '"sessionId": "", "deviceId": " Ä 日本 😀", "sensorType": "a, b}: NaN"', '"x": 01', '"timestamp": 1.0',
             '"sessionId": "a\tb"', '"sessionId": "a\\u0041"', '"x": 1e-05', '"accuracy": "3"', '"x": 1.', '"x": true']
    values = [f"{{{text}{more}}}" for text in texts for more in ("", ', "more": 0')]
    rows = spark.createDataFrame([(k, v.encode()) for k, v in enumerate(values)], "offset long, value binary")
    rows = rows.withColumns({"partition": F.lit(0), "timestamp": F.lit(0).cast("timestamp")})
    found = [[str(r[c]) for c in (*FIELDS, "is_object")]
             for r in rec.decode_records(rows).orderBy("offset").collect()]
    assert found[::2] == found[1::2]
    plain = rows.orderBy("offset").select(plain_reading(F.col("value").cast("string")).isNotNull()).collect()
    assert [p[0] for p in plain] == [k % 2 == 0 and k // 2 in (0, 1, 2, 4, 5) for k in range(len(values))]


def test_most_records_are_plain_readings(spark, sf001):
    text = F.col("value").cast("string")
    records = read_table(spark, sf001, "sensor_records")
    assert records.where(plain_reading(text).isNotNull()).count() > 0.9 * records.count()


def test_decoding_is_short_enough_for_java_to_compile(spark, sf001):
    """Java leaves methods of more than 8000 bytes uncompiled, and each record then takes longer."""
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        judged_records(read_table(spark, sf001, "sensor_records", spread=False)).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue())]
    assert sizes and max(sizes) < 8000
