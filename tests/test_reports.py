import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from motionlens.plans import reports as P
from motionlens.sources.tables import read_table
from tests.plain_rules import loads

LABELS = ("stationary", "walking", "running", "sprinting")


def _decode(text):
    obj = loads(text)
    if not isinstance(obj, dict):
        return None
    s = lambda k: obj.get(k) if isinstance(obj.get(k), str) else None
    d = lambda k: (float(obj[k]) if isinstance(obj.get(k), (int, float))
                   and not isinstance(obj.get(k), bool) else None)
    ts = None
    if s("timestamp"):
        try:
            ts = datetime.strptime(s("timestamp"), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ts = None
    return dict(event_timestamp=ts, sessionId=s("sessionId"), deviceId=s("deviceId"),
                activity=s("activity"), confidence=d("confidence"), avg_magnitude=d("avg_magnitude"))


@pytest.fixture(scope="module")
def table(spark, odd):
    recs = read_table(spark, odd, "activity_records").select(
        "partition", "offset", "timestamp", F.col("value").cast("string").alias("v")).collect()
    best = {}
    for r in recs:
        d = _decode(r.v)
        if d is None or d["event_timestamp"] is None:
            continue
        key = (d["event_timestamp"], d["sessionId"], d["deviceId"])
        if key not in best or (r.partition, r.offset) > best[key][0]:
            best[key] = ((r.partition, r.offset), d)
    return [dict(v[1], offset=v[0][1]) for v in best.values()]


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


def test_activity_table(spark, odd, table):
    got = P.upsert_activity(spark, odd).collect()
    assert len(got) == len(table)
    want = {(t["event_timestamp"], t["sessionId"], t["deviceId"]): t for t in table}
    for r in got:
        t = want[(_naive(r.event_timestamp), r.sessionId, r.deviceId)]
        assert (r.activity, r.offset) == (t["activity"], t["offset"])


def test_current_activity(spark, odd, table):
    got = {r.deviceId: r for r in P.current_activity(spark, odd).collect()}
    per = {}
    for t in table:
        k = (t["event_timestamp"], t["sessionId"] or "")
        if t["deviceId"] not in per or k > per[t["deviceId"]][0]:
            per[t["deviceId"]] = (k, t)
    assert got.keys() == per.keys()
    for dev, (_, t) in per.items():
        assert (_naive(got[dev].event_timestamp), got[dev].sessionId, got[dev].activity) == \
            (t["event_timestamp"], t["sessionId"], t["activity"])


def test_distribution_and_hours(spark, odd, table):
    got = {r.activity: (r.windows, r.share) for r in P.activity_distribution(spark, odd).collect()}
    c = Counter(t["activity"] for t in table)
    assert {k: v[0] for k, v in got.items()} == dict(c)
    assert math.isclose(sum(v[1] for v in got.values()), 1.0)
    hours = {(r.hour, r.activity): r.windows for r in P.activity_by_hour_of_day(spark, odd).collect()}
    assert hours == dict(Counter((t["event_timestamp"].hour, t["activity"]) for t in table))


def _segments(table):
    groups = defaultdict(list)
    for t in table:
        groups[(t["sessionId"], t["deviceId"])].append(t)
    segs = []
    for (s, d), rows in groups.items():
        rows.sort(key=lambda t: t["event_timestamp"])
        cur = None
        for t in rows:
            if (cur and t["activity"] == cur["activity"]
                    and t["event_timestamp"] - cur["last_end"] <= timedelta(seconds=2)):
                cur["last_end"], cur["windows"] = t["event_timestamp"], cur["windows"] + 1
            else:
                cur = dict(sessionId=s, deviceId=d, activity=t["activity"],
                           first_end=t["event_timestamp"], last_end=t["event_timestamp"], windows=1)
                segs.append(cur)
    return segs


def test_timeline_and_longest(spark, odd, table):
    want = sorted(((s["sessionId"], s["deviceId"], s["activity"], s["first_end"], s["last_end"],
                    s["windows"]) for s in _segments(table)), key=repr)
    got = sorted(((r.sessionId, r.deviceId, r.activity, _naive(r.first_end), _naive(r.last_end),
                   r.windows) for r in P.activity_timeline(spark, odd).collect()), key=repr)
    assert got == want
    longest = P.longest_segments(spark, odd).collect()
    spans = sorted((int((s[4] - s[3]).total_seconds()) for s in want), reverse=True)[:20]
    assert [r.span_seconds for r in longest] == spans
    assert [r["rank"] for r in longest] == list(range(1, len(spans) + 1))


def test_transitions(spark, odd, table):
    idx = {(t["sessionId"], t["deviceId"], t["event_timestamp"]): t["activity"] for t in table}
    pairs = Counter()
    for (s, d, ts), a in idx.items():
        nxt = (s, d, ts + timedelta(seconds=2))
        if nxt in idx:
            pairs[(a, idx[nxt])] += 1
    got = {(r.from_activity, r.to_activity): r.pairs for r in P.activity_transitions(spark, odd).collect()}
    assert got == dict(pairs)


def test_recent_and_top(spark, odd, table):
    order = sorted(table, key=lambda t: (-t["event_timestamp"].timestamp(),
                                         (t["deviceId"] is None, t["deviceId"] or ""),
                                         (t["sessionId"] is None, t["sessionId"] or "")))
    got = P.recent_activity(spark, odd).orderBy("rank").collect()
    assert [(_naive(r.event_timestamp), r.deviceId, r.sessionId) for r in got] == \
        [(t["event_timestamp"], t["deviceId"], t["sessionId"]) for t in order[:100]]
    per_dev = defaultdict(list)
    for t in sorted(table, key=lambda t: (-t["event_timestamp"].timestamp(),
                                          (t["sessionId"] is None, t["sessionId"] or ""))):
        per_dev[t["deviceId"]].append(t)
    got5 = P.recent_activity_by_device(spark, odd).collect()
    assert len(got5) == sum(min(5, len(v)) for v in per_dev.values())
    for r in got5:
        t = per_dev[r.deviceId][r["rank"] - 1]
        assert (_naive(r.event_timestamp), r.sessionId) == (t["event_timestamp"], t["sessionId"])
    active = Counter(t["deviceId"] for t in table if t["activity"] in LABELS[1:])
    top = P.top_active_devices(spark, odd).orderBy("rank").collect()
    want = sorted(active.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:10]
    assert [(r.deviceId, r.active_windows) for r in top] == want


def test_summaries(spark, odd, table):
    ses = {(r.sessionId, r.deviceId): r for r in P.session_summary(spark, odd).collect()}
    groups = defaultdict(list)
    for t in table:
        groups[(t["sessionId"], t["deviceId"])].append(t)
    assert ses.keys() == groups.keys()
    for k, rows in groups.items():
        assert ses[k].windows == len(rows)
        assert ses[k].walking == sum(1 for t in rows if t["activity"] == "walking")
    daily = {r.day: r for r in P.daily_active_devices(spark, odd).collect()}
    days = defaultdict(list)
    for t in table:
        days[t["event_timestamp"].date()].append(t)
    for day, rows in days.items():
        assert daily[day].devices == len({t["deviceId"] for t in rows if t["deviceId"] is not None})
        assert daily[day].windows == len(rows)
    hist = {(r.bin, r.activity): r.windows for r in P.magnitude_histogram(spark, odd).collect()}
    def b(m):
        return None if m is None or math.isnan(m) or math.isinf(m) else math.floor(m)
    assert hist == dict(Counter((b(t["avg_magnitude"]), t["activity"]) for t in table))
    series = P.magnitude_series(spark, odd).agg(F.sum("windows")).first()[0]
    assert series == len(table)


def test_emission_latency(spark, odd):
    recs = read_table(spark, odd, "activity_records").select(
        "timestamp", F.col("value").cast("string").alias("v")).collect()
    hours = defaultdict(list)
    for r in recs:
        d = _decode(r.v)
        if d and d["event_timestamp"]:
            arr = _naive(r.timestamp)
            hours[arr.replace(minute=0, second=0, microsecond=0)].append(
                (arr - d["event_timestamp"]).total_seconds())
    got = {_naive(r.hour): r for r in P.emission_latency(spark, odd).collect()}
    assert got.keys() == hours.keys()
    import statistics
    for h, vals in hours.items():
        assert got[h].records == len(vals)
        assert math.isclose(got[h].median_delay, statistics.median(vals), abs_tol=1e-6)


def test_dashboard_has_all_panels(spark, odd):
    panels = {r.panel for r in P.activity_dashboard(spark, odd).select("panel").distinct().collect()}
    assert panels == set(P.PANELS)


def test_segments_across_hour_boundaries(spark):
    from motionlens.operators import reports as R
    t0 = datetime(2026, 3, 2, 10, 58, 0)
    rows = []
    # Made-up windows: runs that cross 11:00 and 12:00, a gap, NULL labels and a NULL session.
    for session in ("s1", None):
        for i in range(0, 3700, 2):
            if 300 <= i < 320:
                continue
            label = None if 1000 <= i < 1010 else ("walking" if (i // 400) % 2 else "running")
            rows.append(dict(event_timestamp=t0 + timedelta(seconds=i), sessionId=session,
                             deviceId="d", activity=label, confidence=None, avg_magnitude=1.0))
    df = spark.createDataFrame(rows, "event_timestamp timestamp, sessionId string, deviceId string, "
                                     "activity string, confidence double, avg_magnitude double")
    got = sorted(((r.sessionId, r.activity, r.first_end, r.last_end, r.windows)
                  for r in R.segments(df).collect()), key=repr)
    want = sorted(((s["sessionId"], s["activity"], s["first_end"], s["last_end"], s["windows"])
                   for s in _segments(rows)), key=repr)
    assert got == want
