"""Learning band limits from data: 1-D k-means over window means, grid
search for the limits that best reproduce people's labels, and a confusion
table of the fixed bands.

Labelled windows come from a range join of windows to label segments.  The
join key includes the hour of the window start (segments are listed once per
hour they cover), so one long session is split across many tasks.  The grid
search reduces all windows to a histogram over grid cells, whose size follows
the grid, and finds the best three limits by prefix sums in O(grid).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlens.config import ACTIVITY_LABELS, DetectorSettings
from motionlens.functions.bands import activity_label

_HOUR_US = 3600 * 1_000_000


def clean_labels(labels: DataFrame) -> DataFrame:
    """Label segments with a recognised activity (trimmed, lower-cased),
    repeated rows once."""
    label = F.lower(F.regexp_replace("activity", r"^\s+|\s+$", ""))
    return (labels.where(F.col("activity").isNotNull())
                  .select("sessionId", "deviceId", label.alias("label"), "start_time", "end_time")
                  .where(F.col("label").isin(*ACTIVITY_LABELS))
                  .distinct())


def labelled_windows(windows: DataFrame, labels: DataFrame) -> DataFrame:
    """Windows fully inside a label segment of their session and device, with
    that label; windows whose segments disagree are dropped.

    Input windows need ``window_start``, ``window_end``, ``sessionId``,
    ``deviceId``; every other column is kept."""
    segs = clean_labels(labels).withColumn(
        "_hour", F.explode(F.sequence(
            F.floor(F.unix_micros("start_time") / _HOUR_US).cast("long"),
            F.floor(F.unix_micros("end_time") / _HOUR_US).cast("long"))))
    w = windows.withColumn("_hour", F.floor(F.unix_micros("window_start") / _HOUR_US).cast("long"))
    cond = ((w["sessionId"] == segs["sessionId"]) & (w["deviceId"] == segs["deviceId"])
            & (w["_hour"] == segs["_hour"])
            & (segs["start_time"] <= w["window_start"]) & (w["window_end"] <= segs["end_time"]))
    matched = w.join(segs, cond).select(w["*"], segs["label"])
    key = ["window_start", "sessionId", "deviceId"]
    rest = [c for c in windows.columns if c not in key]
    agg = matched.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in rest],
        F.min("label").alias("_lo"), F.max("label").alias("_hi"))
    return agg.where(F.col("_lo") == F.col("_hi")).withColumnRenamed("_lo", "label").drop("_hi")


def finite(c: str):
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def confusion(labelled: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Windows per (true label, predicted band) and the share of the true label."""
    pred = activity_label(F.col("avg_magnitude"), settings.bands)
    counts = labelled.groupBy(F.col("label").alias("true_activity"),
                              pred.alias("predicted_activity")).agg(
        F.count(F.lit(1)).alias("windows"))
    return counts.withColumn(
        "share", F.col("windows") / F.sum("windows").over(Window.partitionBy("true_activity")))


def best_limits(spark: SparkSession, labelled: DataFrame, value: str,
                per_unit: int, grid_size: int) -> DataFrame:
    """The three limits t1 < t2 < t3 on the grid j / per_unit (j = 1..grid_size)
    that classify the most labelled windows right, with windows and accuracy.

    Each value falls in cell c = number of grid limits <= value, so a window
    is predicted stationary iff c < a for t1 = a / per_unit, and so on."""
    v = F.greatest(F.lit(0.0), F.least(F.col(value), F.lit((grid_size + 1) / per_unit)))
    j = F.floor(v * per_unit).cast("long")
    cell = (j + F.when((j + 1) / F.lit(float(per_unit)) <= v, 1).otherwise(0)
            - F.when(j / F.lit(float(per_unit)) > v, 1).otherwise(0))
    cell = F.greatest(F.lit(0), F.least(F.lit(grid_size), cell))
    names = list(ACTIVITY_LABELS)
    hist = labelled.groupBy(cell.alias("cell")).agg(
        *[F.sum((F.col("label") == n).cast("long")).alias(n) for n in names])
    grid = spark.range(0, grid_size + 1).withColumnRenamed("id", "cell")
    dense = grid.join(hist, "cell", "left").fillna(0, subset=names)
    below = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    whole_grid = Window.partitionBy()
    s, w_, r, p = names
    # Every window here runs over the grid-sized table (grid_size + 1 rows).
    pref = dense.select(
        "cell", *[F.coalesce(F.sum(n).over(below), F.lit(0)).alias(n) for n in names],
        F.sum(p).over(whole_grid).alias("_sprinting"),
        F.sum(F.col(s) + F.col(w_) + F.col(r) + F.col(p)).over(whole_grid).alias("_windows"))
    scored = pref.select(
        F.col("cell").alias("idx"),
        (F.col(s) - F.col(w_)).alias("f1"),
        (F.col(w_) - F.col(r)).alias("f2"),
        (F.col(r) - F.col(p)).alias("f3"),
        "_sprinting", "_windows",
    )
    limits = scored.where((F.col("idx") >= 1) & (F.col("idx") <= grid_size))
    o = Window.orderBy("idx")
    best_a = F.max(F.struct(F.col("f1"), (-F.col("idx")).alias("neg"))).over(
        o.rowsBetween(Window.unboundedPreceding, -1))
    best_c = F.max(F.struct(F.col("f3"), (-F.col("idx")).alias("neg"))).over(
        o.rowsBetween(1, Window.unboundedFollowing))
    per_b = limits.select("idx", "f2", "_sprinting", "_windows",
                          best_a.alias("A"), best_c.alias("C")) \
        .where(F.col("A").isNotNull() & F.col("C").isNotNull())
    best = per_b.select(
        (F.col("A.f1") + F.col("f2") + F.col("C.f3")).alias("_gain"),
        (-F.col("A.neg")).alias("a"), F.col("idx").alias("b"), (-F.col("C.neg")).alias("c"),
        "_sprinting", "_windows",
    ).agg(F.max_by(F.struct("a", "b", "c", "_gain", "_sprinting", "_windows"),
                   F.col("_gain")).alias("_best"))
    return best.select(
        (F.col("_best.a") / F.lit(float(per_unit))).alias("t1"),
        (F.col("_best.b") / F.lit(float(per_unit))).alias("t2"),
        (F.col("_best.c") / F.lit(float(per_unit))).alias("t3"),
        F.col("_best._windows").alias("windows"),
        F.try_divide(F.col("_best._gain") + F.col("_best._sprinting"),
                     F.col("_best._windows")).alias("accuracy"),
    )


def kmeans_1d(values: DataFrame, value: str, centres: list[float],
              max_rounds: int = 100) -> tuple[list[float], int]:
    """Lloyd's k-means on one column: centres after convergence and rounds run.

    Each round is one aggregate over the values (assignment by nearest
    centre, ties to the lower) that also counts values whose assignment
    changed; only the k centre sums travel to the driver."""
    def assign(cs):
        d = [F.abs(F.col(value) - F.lit(c)) for c in cs]
        expr = F.lit(len(cs) - 1)
        for i in range(len(cs) - 2, -1, -1):
            better = None
            for k in range(i + 1, len(cs)):
                c = d[i] <= d[k]
                better = c if better is None else better & c
            for k in range(0, i):
                c = d[i] < d[k]
                better = c if better is None else better & c
            expr = F.when(better, F.lit(i)).otherwise(expr)
        return expr

    current, previous = list(centres), None
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        cur = assign(current)
        changed = (cur != assign(previous)) if previous is not None else F.lit(True)
        stats = values.groupBy(cur.alias("k")).agg(
            F.sum(value).alias("s"), F.count(F.lit(1)).alias("n"),
            F.sum(changed.cast("long")).alias("changed")).collect()
        if previous is not None and sum(r["changed"] for r in stats) == 0:
            break
        nxt = list(current)
        for r in stats:
            nxt[r["k"]] = r["s"] / r["n"]
        previous, current = current, nxt
    return current, rounds


def cluster_table(spark: SparkSession, values: DataFrame, value: str,
                  centres: list[float], rounds: int) -> DataFrame:
    """Per cluster 1..k in centre order: centre, windows, value range, the
    boundary to the next centre and the rounds run."""
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    rows = [(pos + 1, float(centres[i]),
             (centres[i] + centres[order[pos + 1]]) / 2 if pos + 1 < len(order) else None)
            for pos, i in enumerate(order)]
    frame = spark.createDataFrame(rows, "cluster INT, centre DOUBLE, upper_boundary DOUBLE")
    sorted_c = [centres[i] for i in order]
    d = [F.abs(F.col(value) - F.lit(c)) for c in sorted_c]
    nearest = F.lit(1)
    best = d[0]
    for i in range(1, len(sorted_c)):
        take = d[i] < best
        nearest = F.when(take, F.lit(i + 1)).otherwise(nearest)
        best = F.least(best, d[i])
    stats = values.groupBy(nearest.alias("cluster")).agg(
        F.count(F.lit(1)).alias("windows"), F.min(value).alias("min_value"),
        F.max(value).alias("max_value"))
    return frame.join(stats, "cluster", "left").select(
        "cluster", "centre", F.coalesce("windows", F.lit(0)).alias("windows"),
        "min_value", "max_value", "upper_boundary", F.lit(rounds).cast("int").alias("rounds"))
