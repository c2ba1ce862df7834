import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from motionlens.config import DEFAULT_SETTINGS
from motionlens.functions.readings import READING_SCHEMA, encode_reading
from motionlens.operators import ingest as I
from motionlens.operators import records as rec
from motionlens.operators.windows import detect_activity, window_stats
from motionlens.plans import detection
from motionlens.sources.tables import read_table


def test_each_reading_lies_in_five_windows(spark, odd):
    kept = rec.kept_readings(rec.decode_records(read_table(spark, odd, "sensor_records")),
                             DEFAULT_SETTINGS)
    total = window_stats(kept, DEFAULT_SETTINGS).agg(F.sum("readings")).first()[0]
    assert total == 5 * kept.count()


def test_input_order_does_not_change_the_result(spark, odd):
    records = read_table(spark, odd, "sensor_records")
    kept = rec.kept_readings(rec.decode_records(records), DEFAULT_SETTINGS)
    shuffled = rec.kept_readings(rec.decode_records(records.orderBy(F.rand(5))), DEFAULT_SETTINGS)
    a = detect_activity(kept, DEFAULT_SETTINGS)
    b = detect_activity(shuffled.repartition(3), DEFAULT_SETTINGS)
    cols = ["event_timestamp", "sessionId", "deviceId", "activity"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert a.count() == b.count()


text = st.one_of(st.none(), st.text(max_size=12))
number = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True),
                   st.integers(-(2 ** 40), 2 ** 40).map(float))
long_ = st.one_of(st.none(), st.integers(-(2 ** 63), 2 ** 63 - 1))
int_ = st.one_of(st.none(), st.integers(-(2 ** 31), 2 ** 31 - 1))
reading = st.tuples(long_, text, text, text, number, number, number, int_, long_)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading, min_size=1, max_size=40))
def test_decoding_an_encoded_reading_returns_it(spark, rows):
    df = spark.createDataFrame(rows, READING_SCHEMA)
    encoded = df.select(F.monotonically_increasing_id().alias("offset"),
                        encode_reading().cast("binary").alias("value"), *df.columns)
    records = encoded.select("offset", "value", F.lit(0).alias("partition"),
                             F.current_timestamp().alias("timestamp"))
    out = rec.decode_records(records).collect()
    originals = {r.offset: r for r in encoded.collect()}
    for r in out:
        o = originals[r.offset]
        for c in df.columns:
            a, b = r[c], o[c]
            if isinstance(b, float) and math.isnan(b):
                assert a is not None and math.isnan(a)
            else:
                assert a == b, (c, a, b)


def test_accepted_plus_rejected_is_everything(spark, odd):
    uploads = read_table(spark, odd, "uploads")
    checked = I.validate_envelopes(I.check_uploads(uploads))
    counts = {r.status: r["count"] for r in checked.groupBy("status").count().collect()}
    assert sum(counts.values()) == uploads.count()
    assert set(counts) <= {"accepted", "rejected"}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, odd):
    records = read_table(spark, odd, "sensor_records", spread=False)
    uploads = read_table(spark, odd, "uploads", spread=False)
    kept = rec.kept_readings(rec.decode_records(records), DEFAULT_SETTINGS)
    windows = _plan(window_stats(kept, DEFAULT_SETTINGS, method="expand"))
    panes = _plan(window_stats(kept, DEFAULT_SETTINGS, method="panes"))
    ingest = _plan(I.flatten_payload(I.published_elements(I.check_uploads(uploads))))
    for plan in (windows, panes, ingest, _plan(detection.backfill_activity(spark, odd))):
        assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in ingest
    assert windows.count("Exchange") == 1
    assert panes.count("Exchange") == 2


def test_pane_and_expand_plans_agree(spark, odd):
    kept = rec.kept_readings(rec.decode_records(read_table(spark, odd, "sensor_records")),
                             DEFAULT_SETTINGS)
    a = {(r.window_start, r.sessionId, r.deviceId): r
         for r in window_stats(kept, DEFAULT_SETTINGS, method="expand").collect()}
    b = {(r.window_start, r.sessionId, r.deviceId): r
         for r in window_stats(kept, DEFAULT_SETTINGS, method="panes").collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k].readings, a[k].magnitudes, a[k].window_end) == \
            (b[k].readings, b[k].magnitudes, b[k].window_end)
        x, y = a[k].avg_magnitude, b[k].avg_magnitude
        assert (x is None and y is None) or (math.isnan(x) and math.isnan(y)) or \
            math.isclose(x, y, rel_tol=1e-12)


def _element():
    values = st.fixed_dictionaries({}, optional={
        "x": st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False)),
        "y": st.just(1.0), "z": st.just(2.0), "lux": st.just(5)})
    return st.one_of(
        st.fixed_dictionaries({}, optional={
            "name": st.one_of(st.none(), st.sampled_from(["accelerometer", "gyroscope"]), st.just(3)),
            "time": st.one_of(st.none(), st.integers(0, 2 ** 62), st.just("t")),
            "accuracy": st.integers(0, 3),
            "values": st.one_of(values, st.just([1, 2, 3]), st.none()),
        }),
        st.just(5), st.just("reading"))


def _body():
    import json
    envelope = st.fixed_dictionaries({}, optional={
        "messageId": st.one_of(st.none(), st.integers(-5, 5), st.just("m-1")),
        "sessionId": st.just("s"), "deviceId": st.one_of(st.just("d"), st.just(7)),
        "payload": st.one_of(st.lists(_element(), max_size=6), st.just({}), st.just(""), st.none()),
    })
    text = envelope.map(lambda e: json.dumps(e, separators=(",", ":")))
    # Made-up damaged bodies: cut short, or carrying a bare NaN.
    damaged = st.one_of(text.map(lambda t: t[: max(1, len(t) // 2)]),
                        text.map(lambda t: t.replace('"y":1.0', '"y":NaN')))
    return st.one_of(text, text, damaged, st.just("[1,2]"), st.just("null"))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_body(), min_size=5, max_size=60))
def test_upload_checks_match_plain_rules(spark, bodies):
    from datetime import datetime
    from motionlens.sources.tables import UPLOAD_SCHEMA
    from tests.plain_rules import check_upload
    df = spark.createDataFrame([(i, datetime(2026, 3, 2), b) for i, b in enumerate(bodies)],
                               UPLOAD_SCHEMA)
    got = {r.upload_id: r for r in I.validate_envelopes(I.check_uploads(df)).collect()}
    for i, body in enumerate(bodies):
        status, reason, n, published = check_upload(body)
        r = got[i]
        assert (r.status, r.reason, r.published) == (status, reason, published), body
        if reason != "malformed":
            assert r.payload_readings == n, body
