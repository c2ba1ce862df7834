import itertools
import random

from pyspark.sql import functions as F

from motionlens.operators import learning as L
from motionlens.plans import learning as P

LABELS = ["stationary", "walking", "running", "sprinting"]


def _predict(v, a, b, c, per_unit):
    t1, t2, t3 = a / per_unit, b / per_unit, c / per_unit
    return LABELS[0] if v < t1 else LABELS[1] if v < t2 else LABELS[2] if v < t3 else LABELS[3]


def test_best_limits_equals_exhaustive_search(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(400):
        lab = rnd.randrange(4)
        rows.append((LABELS[lab], max(0.0, rnd.gauss([0.4, 1.1, 1.9, 2.6][lab], 0.35))))
    rows += [("walking", 0.3), ("running", 1.0), ("stationary", 3.0)]
    df = spark.createDataFrame(rows, "label string, v double")
    per_unit, grid = 10, 30
    got = L.best_limits(spark, df, "v", per_unit, grid).first()
    best = 0
    for a, b, c in itertools.combinations(range(1, grid + 1), 3):
        best = max(best, sum(_predict(v, a, b, c, per_unit) == lab for lab, v in rows))
    right = sum(_predict(v, round(got.t1 * per_unit), round(got.t2 * per_unit),
                         round(got.t3 * per_unit), per_unit) == lab for lab, v in rows)
    assert got.windows == len(rows)
    assert right == best
    assert abs(got.accuracy - best / len(rows)) < 1e-12
    assert got.t1 < got.t2 < got.t3


def _lloyd(values, centres, max_rounds=100):
    assign = None
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        new = [min(range(len(centres)), key=lambda k: (abs(v - centres[k]), k)) for v in values]
        if new == assign:
            break
        assign = new
        for k in range(len(centres)):
            members = [v for v, a in zip(values, assign) if a == k]
            if members:
                centres[k] = sum(members) / len(members)
    return centres, rounds


def test_kmeans_matches_plain_lloyd(spark):
    rnd = random.Random(11)
    values = [abs(rnd.gauss(m, s)) for m, s in ((1, 0.5), (5, 2), (14, 3), (28, 4)) for _ in range(150)]
    df = spark.createDataFrame([(v,) for v in values], "value double")
    centres, rounds = L.kmeans_1d(df, "value", [1.0, 5.0, 14.0, 30.0])
    want, want_rounds = _lloyd(values, [1.0, 5.0, 14.0, 30.0])
    assert rounds == want_rounds
    assert all(abs(a - b) < 1e-9 for a, b in zip(centres, want))
    table = L.cluster_table(spark, df, "value", centres, rounds).orderBy("cluster").collect()
    assert sum(r.windows for r in table) == len(values)
    assert table[-1].upper_boundary is None


def test_labelled_windows_and_confusion(spark, odd):
    conf = P.activity_confusion(spark, odd).collect()
    by_true = {}
    for r in conf:
        by_true.setdefault(r.true_activity, 0.0)
        by_true[r.true_activity] += r.share
    assert all(abs(s - 1.0) < 1e-9 for s in by_true.values())
    learned = P.learn_activity_bands(spark, odd).first()
    assert learned.windows == sum(r.windows for r in conf)
    fixed_right = sum(r.windows for r in conf if r.true_activity == r.predicted_activity)
    assert learned.accuracy >= fixed_right / learned.windows - 1e-12


def test_labelled_windows_rules(spark):
    from datetime import datetime
    # Made-up label segments: a duplicate, a case/space variant, a conflict and a null.
    labels = spark.createDataFrame([
        ("s", "d", " Walking ", datetime(2026, 3, 2, 0, 0, 0), datetime(2026, 3, 2, 0, 1, 0), None),
        ("s", "d", "walking", datetime(2026, 3, 2, 0, 0, 0), datetime(2026, 3, 2, 0, 1, 0), None),
        ("s", "d", "running", datetime(2026, 3, 2, 0, 0, 50), datetime(2026, 3, 2, 0, 2, 0), None),
        ("s", "d", None, datetime(2026, 3, 2, 0, 2, 0), datetime(2026, 3, 2, 0, 3, 0), None),
    ], "sessionId string, deviceId string, activity string, start_time timestamp, end_time timestamp, note string")
    windows = spark.createDataFrame([
        (datetime(2026, 3, 2, 0, 0, 10), datetime(2026, 3, 2, 0, 0, 20), "s", "d", 3.0),
        (datetime(2026, 3, 2, 0, 0, 50), datetime(2026, 3, 2, 0, 1, 0), "s", "d", 3.0),
        (datetime(2026, 3, 2, 0, 0, 56), datetime(2026, 3, 2, 0, 1, 6), "s", "d", 9.0),
        (datetime(2026, 3, 2, 0, 2, 10), datetime(2026, 3, 2, 0, 2, 20), "s", "d", 1.0),
    ], "window_start timestamp, window_end timestamp, sessionId string, deviceId string, avg_magnitude double")
    got = {r.window_start.second: r.label for r in L.labelled_windows(windows, labels).collect()}
    assert got == {10: "walking", 56: "running"}


def test_label_coverage_counts(spark, odd):
    cov = P.label_coverage(spark, odd).collect()
    conf = P.activity_confusion(spark, odd).collect()
    from motionlens.plans import detection
    windows = detection.window_mean(spark, odd).count()
    assert sum(r.windows for r in cov) == windows
    finite_labelled = sum(r.windows for r in conf)
    assert sum(r.labelled_windows for r in cov) >= finite_labelled
    assert all(0 <= r.labelled_sessions <= r.sessions for r in cov)


def test_best_limits_without_labels_and_with_huge_values(spark):
    none = spark.createDataFrame([], "label string, value double")
    empty = L.best_limits(spark, none, "value", 10, 20).first()
    assert empty.windows == 0 and empty.accuracy is None
    huge = spark.createDataFrame([("sprinting", 1e20), ("stationary", 0.05)], "label string, value double")
    assert L.best_limits(spark, huge, "value", 10, 20).first().accuracy == 1
