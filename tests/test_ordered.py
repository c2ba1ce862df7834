import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from motionlens.operators.ordered import (
    exact_median, kth_greatest, neighbour_gaps, rank_in_groups, running_max_before)


def _data(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    # A hot group holding a third of the rows, many small ones and a NULL group.
    rows = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"g{rnd.randrange(40)}")
        rows.append((g, i, rnd.randrange(-50, 5000), float(rnd.gauss(10, 3))))
    return spark.createDataFrame(rows, "g string, id long, t long, v double"), rows


def test_exact_median(spark):
    df, rows = _data(spark)
    got = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v", accuracy=50).collect()}
    groups = {}
    for g, _, _, v in rows:
        groups.setdefault(g, []).append(v)
    assert got.keys() == groups.keys()
    for g, vals in groups.items():
        assert got[g][0] == len(vals)
        assert abs(got[g][1] - statistics.median(vals)) < 1e-9


def test_kth_greatest(spark):
    df, rows = _data(spark)
    groups = {}
    for g, _, t, _ in rows:
        groups.setdefault(g, []).append(t // 7)
    small = df.withColumn("t", F.floor(F.col("t") / 7))
    for width in (1, 100, 10 ** 6):
        got = {r.g: r.t for r in kth_greatest(small, ["g"], "t", F.expr("(n + 9) div 10"), width).collect()}
        assert got == {g: sorted(v, reverse=True)[(len(v) + 9) // 10 - 1] for g, v in groups.items()}


def test_rank_in_groups(spark):
    df, rows = _data(spark)
    got = {r.id: r["rank"] for r in rank_in_groups(
        df, ["g"], ["t", "id"], F.floor(F.col("t") / 50)).collect()}
    w = Window.partitionBy("g").orderBy("t", "id")
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want


def test_neighbour_gaps(spark):
    df, rows = _data(spark)
    got = sorted(((r.g, r.prev_value, r.t) for r in neighbour_gaps(df, ["g"], "t", 97).collect()), key=repr)
    groups = {}
    for g, _, t, _ in rows:
        groups.setdefault(g, set()).add(t)
    want = []
    for g, ts in groups.items():
        s = sorted(ts)
        want += [(g, a, b) for a, b in zip(s, s[1:])]
    assert got == sorted(want, key=repr)


def test_running_max_before(spark):
    df, rows = _data(spark)
    df = df.withColumn("chunk", F.floor(F.col("id") / 250))
    got = {r.id: r.max_before for r in running_max_before(df, ["id"], "t", "chunk").collect()}
    best, want = None, {}
    for g, i, t, v in sorted(rows, key=lambda r: r[1]):
        want[i] = best
        best = t if best is None else max(best, t)
    assert got == want
