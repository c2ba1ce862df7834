import math
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from motionlens.operators import raw_reports
from motionlens.operators import records as rec
from motionlens.operators.ordered import exact_median
from motionlens.plans import raw_topic as P
from motionlens.sources.tables import read_table

US = 1_000_000


def _us(ts):
    return int(ts.timestamp() * US) if ts is not None else None


@pytest.fixture(scope="module")
def decoded(spark, odd):
    raw = read_table(spark, odd, "sensor_records")
    d = rec.decode_records(raw, keep_text=True, carry=["key", "value"])
    return d.collect()


def _kept(decoded):
    return [r for r in decoded if r.sensorType == "accelerometer" and r.timestamp is not None]


def _ev(r):
    q = abs(r.timestamp) // 1000
    return q if r.timestamp >= 0 else -q


def test_clock_skew(spark, odd, decoded):
    got = {r.deviceId: r for r in P.clock_skew_report(spark, odd).collect()}
    groups = defaultdict(list)
    for r in decoded:
        if r.timestamp is not None:
            groups[r.deviceId].append((_us(r.arrival_time) - _ev(r)) / US)
    assert got.keys() == groups.keys()
    for dev, lags in groups.items():
        g = got[dev]
        assert g.readings == len(lags) and g.ahead == sum(1 for x in lags if x < 0)
        assert math.isclose(g.min_lag_seconds, min(lags)) and math.isclose(g.max_lag_seconds, max(lags))


def test_missing_messages(spark, odd, decoded):
    got = {(r.sessionId, r.deviceId): r for r in P.missing_messages(spark, odd).collect()}
    groups = defaultdict(set)
    for r in decoded:
        if r.messageId is not None:
            groups[(r.sessionId, r.deviceId)].add(r.messageId)
    assert got.keys() == groups.keys()
    for k, ids in groups.items():
        assert got[k].missing == max(ids) - min(ids) + 1 - len(ids)


def test_resent_records(spark, odd, decoded):
    got = {r.deviceId: (r.records, r.resent) for r in P.resent_records(spark, odd).collect()}
    seen, want = set(), defaultdict(lambda: [0, 0])
    for r in sorted(decoded, key=lambda r: (r.arrival_time, r.partition, r.offset)):
        k = (bytes(r.key) if r.key is not None else None, bytes(r.value))
        want[r.deviceId][0] += 1
        if k in seen:
            want[r.deviceId][1] += 1
        seen.add(k)
    assert got == {k: tuple(v) for k, v in want.items()}


def test_resent_records_are_counted_without_a_join(spark, odd):
    plan = P.resent_records(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "Join" not in plan


def test_sensor_rates(spark, odd, decoded):
    got = {(r.sessionId, r.deviceId, r.sensorType): r for r in P.sensor_rates(spark, odd).collect()}
    groups = defaultdict(set)
    for r in decoded:
        if r.timestamp is not None:
            groups[(r.sessionId, r.deviceId, r.sensorType)].add(r.timestamp)
    want = {}
    for k, ts in groups.items():
        s = sorted(ts)
        if len(s) >= 2:
            want[k] = (len(s), statistics.median([(b - a) / 1e6 for a, b in zip(s, s[1:])]))
    assert got.keys() == want.keys()
    for k, (n, med) in want.items():
        assert got[k].readings == n and math.isclose(got[k].median_gap_ms, med, rel_tol=1e-12)


def test_reading_gaps(spark, odd, decoded):
    got = sorted(((r.sessionId, r.deviceId, _us(r.gap_start), _us(r.gap_end))
                  for r in P.reading_gaps(spark, odd).collect()), key=repr)
    groups = defaultdict(set)
    for r in _kept(decoded):
        groups[(r.sessionId, r.deviceId)].add(_ev(r))
    want = []
    for (s, d), ts in groups.items():
        t = sorted(ts)
        want += [(s, d, a, b) for a, b in zip(t, t[1:]) if b - a > 10 * US]
    assert got == sorted(want, key=repr)


def test_late_readings(spark, odd, decoded):
    got = {r.deviceId: r for r in P.late_readings(spark, odd).collect()}
    best, want = None, defaultdict(lambda: [0, 0, 0, None])
    for r in sorted(_kept(decoded), key=lambda r: (r.arrival_time, r.partition, r.offset)):
        t = _ev(r)
        w = want[r.deviceId]
        w[0] += 1
        if best is not None:
            wm = best - 10 * US
            if t < wm:
                w[1] += 1
                w[3] = max(w[3] or 0, (wm - t) / US)
            last_start = t - t % (2 * US)
            w[2] += sum(1 for k in range(5) if last_start - k * 2 * US + 10 * US <= wm)
        best = t if best is None else max(best, t)
    assert got.keys() == want.keys()
    for dev, (n, late, lost, behind) in want.items():
        g = got[dev]
        assert (g.readings, g.late, g.lost_windows) == (n, late, lost)
        assert (g.max_lateness_seconds is None and behind is None) or \
            math.isclose(g.max_lateness_seconds, behind)


def test_summary_and_volume(spark, odd, decoded):
    summary = {(r.deviceId, r.sensorType): r for r in P.raw_sensor_summary(spark, odd).collect()}
    objs = [r for r in decoded if r.is_object]
    groups = defaultdict(list)
    for r in objs:
        groups[(r.deviceId, r.sensorType)].append(r)
    assert summary.keys() == groups.keys()
    for k, rs in groups.items():
        assert summary[k].records == len(rs)
        assert summary[k].timed == sum(1 for r in rs if r.timestamp is not None)
    vol = P.ingest_volume_hourly(spark, odd).agg(F.sum("records"), F.sum("value_bytes")).first()
    assert vol[0] == len(decoded) and vol[1] == sum(len(bytes(r.value)) for r in decoded)


def _within(values, v, q, tol=0.01):
    n = len(values)
    return sum(1 for x in values if x < v) / n <= q + tol and sum(1 for x in values if x <= v) / n >= q - tol


def test_approximate_statistics(spark, odd, decoded):
    mags = defaultdict(list)
    for r in _kept(decoded):
        if None not in (r.x, r.y, r.z):
            m = math.sqrt(r.x * r.x + r.y * r.y + r.z * r.z)
            if not math.isnan(m):
                mags[r.deviceId].append(m)
    for r in P.approx_magnitude_quantiles(spark, odd).collect():
        vals = mags[r.deviceId]
        assert r.readings == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within(vals, v, q)
    devices = defaultdict(set)
    for r in decoded:
        hour = r.arrival_time.replace(minute=0, second=0, microsecond=0)
        if r.deviceId is not None:
            devices[hour].add(r.deviceId)
    for r in P.approx_active_devices_hourly(spark, odd).collect():
        exact = len(devices[r.hour])
        assert abs(r.devices - exact) <= max(1, 0.05 * exact)


def test_reading_gaps_on_made_up_silences(spark):
    from datetime import datetime
    from motionlens.config import DEFAULT_SETTINGS
    from motionlens.operators import raw_reports as R
    # Made-up readings: silences of 30 s, 10 s (not longer than a window) and
    # one across 11:00, plus a repeated time.
    times = ["10:59:00", "10:59:30", "10:59:40", "10:59:40", "11:00:05", "11:00:06"]
    rows = [("s", "d", datetime.strptime(f"2026-03-02 {t}", "%Y-%m-%d %H:%M:%S")) for t in times]
    df = spark.createDataFrame(rows, "sessionId string, deviceId string, event_time timestamp")
    got = sorted((r.gap_start.strftime("%H:%M:%S"), r.gap_end.strftime("%H:%M:%S"), r.gap_seconds)
                 for r in R.reading_gaps(df, DEFAULT_SETTINGS).collect())
    assert got == [("10:59:00", "10:59:30", 30.0), ("10:59:40", "11:00:05", 25.0)]


def test_values_at_both_ends_of_the_range(spark):
    big = 9 * 10 ** 18
    rows = [("s", "d", "gravity", number, number) for number in (big, -big)] + [("t", "d", "gravity", 3, 5)]
    table = spark.createDataFrame(rows, "sessionId string, deviceId string, sensorType string, messageId long, "
                                        "timestamp long")
    gaps = {r.sessionId: r for r in raw_reports.missing_messages(table).collect()}
    assert gaps["s"].missing is None and gaps["t"].missing == 0
    rate = raw_reports.sensor_rates(table).first()
    assert (rate.readings, rate.median_gap_ms) == (2, 1.8e13)


def test_median_of_a_group_filled_by_one_value(spark):
    rows = [("g", 5)] * 4000 + [("g", k) for k in range(5)] + [("h", 1), ("h", 1), ("h", 4), ("h", 9), (None, 7)]
    found = exact_median(spark.createDataFrame(rows, "name string, value long"), ["name"], "value").collect()
    assert {r["name"]: (r["n"], r["median"]) for r in found} == {"g": (4005, 5.0), "h": (4, 2.5), None: (1, 7.0)}
