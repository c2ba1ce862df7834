import math
from collections import defaultdict
from datetime import datetime, timezone

import pytest

from motionlens.config import DetectorSettings
from motionlens.plans import detection
from motionlens.operators import records as rec
from motionlens.sources.tables import read_table

US = 1_000_000


def _div(a, b):
    q = abs(a) // b
    return q if a >= 0 else -q


def _kept(spark, folder):
    d = rec.decode_records(read_table(spark, folder, "sensor_records"))
    return [r for r in d.collect() if r.sensorType == "accelerometer" and r.timestamp is not None]


def brute_windows(rows, keys=("sessionId", "deviceId"), length=10, slide=2):
    groups = defaultdict(list)
    for r in rows:
        t = _div(r.timestamp, 1000)
        last = t - (t % (slide * US))
        mag = None if None in (r.x, r.y, r.z) else math.sqrt(r.x * r.x + r.y * r.y + r.z * r.z)
        for k in range(length // slide):
            start = last - k * slide * US
            groups[(start, *[r[k2] for k2 in keys])].append(mag)
    out = {}
    for key, mags in groups.items():
        vals = [m for m in mags if m is not None]
        mean = None if not vals else (float("nan") if any(math.isnan(v) for v in vals)
                                      else sum(vals) / len(vals))
        out[key] = (len(mags), len(vals), mean, vals)
    return out


def label(m):
    if m is not None and not math.isnan(m):
        if m < 2:
            return "stationary", 0.95
        if m < 8:
            return "walking", 0.85
        if m < 20:
            return "running", 0.75
    return "sprinting", 0.70


def _us(ts):
    return int(ts.replace(tzinfo=timezone.utc).timestamp() * US) if ts.tzinfo is None else \
        int(ts.timestamp() * US)


def _close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_backfill_matches_brute_force(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    want = brute_windows(_kept(spark, folder))
    got = detection.backfill_activity(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        start = _us(r.event_timestamp) - 10 * US
        n, nv, mean, _ = want[(start, r.sessionId, r.deviceId)]
        assert _close(r.avg_magnitude, mean)
        assert (r.activity, r.confidence) == label(mean)


def test_window_mean_stddev_tumbling(spark, odd):
    kept = _kept(spark, odd)
    want = brute_windows(kept)
    for r in detection.window_mean(spark, odd).collect():
        n, nv, mean, _ = want[(_us(r.window_start), r.sessionId, r.deviceId)]
        assert r.readings == n and _close(r.avg_magnitude, mean)
    for r in detection.window_stddev(spark, odd).collect():
        n, nv, mean, vals = want[(_us(r.window_start), r.sessionId, r.deviceId)]
        assert r.readings == nv
        if nv < 2:
            assert r.stddev_magnitude is None
        elif any(math.isnan(v) for v in vals):
            assert math.isnan(r.stddev_magnitude)
        else:
            var = sum((v - mean) ** 2 for v in vals) / (nv - 1)
            assert _close(r.stddev_magnitude, math.sqrt(var))
    tumbling = brute_windows(kept, length=10, slide=10)
    got = detection.window_mean_tumbling(spark, odd).collect()
    assert len(got) == len(tumbling)
    keyed = brute_windows(kept, keys=("messageId", "sessionId", "deviceId"))
    assert detection.window_by_message(spark, odd).count() == len(keyed)


def test_settings_are_parameters(spark, odd):
    s = DetectorSettings().with_limits(1.0, 5.0, 9.0)
    rows = detection.backfill_activity(spark, odd, s).collect()
    for r in rows:
        m = r.avg_magnitude
        expect = ("sprinting" if m is None or math.isnan(m) or m >= 9 else
                  "running" if m >= 5 else "walking" if m >= 1 else "stationary")
        assert r.activity == expect
    with pytest.raises(ValueError):
        DetectorSettings(window_seconds=10, slide_seconds=3)


def test_encode_activity_leaves_out_null_fields(spark):
    import json
    from motionlens.functions.activity_values import encode_activity
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1, 0, 0, 12), "s", "d", "sprinting", 0.7, None)],
        "event_timestamp timestamp, sessionId string, deviceId string, activity string, "
        "confidence double, avg_magnitude double")
    value = json.loads(df.select(encode_activity().alias("v")).first().v)
    assert value == {"timestamp": "2024-01-01 00:00:12", "sessionId": "s", "deviceId": "d",
                     "activity": "sprinting", "confidence": 0.7}
