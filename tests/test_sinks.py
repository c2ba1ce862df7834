import tempfile

from pyspark.sql import functions as F

from motionlens.operators import ingest as I
from motionlens.plans import detection, reports, uploads
from motionlens.sources.sinks import UpsertLog, append_new_rows, rows_in_reach, write_topic
from motionlens.sources.tables import UPLOAD_SCHEMA, read_parquet_stream, read_table
from motionlens.streaming import jobs


def test_backfill_rerun_replaces_its_days(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    activity = detection.backfill_activity(spark, odd)
    detection.write_activity_table(activity, f"{root}/activity")
    detection.write_activity_table(activity, f"{root}/activity")
    stored = spark.read.parquet(f"{root}/activity")
    assert stored.count() == activity.count()
    assert "event_date" in stored.columns


def test_upload_ingest_stream_restarts_without_repeats(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for ck in ("ck", "ck", "other"):
        src = read_parquet_stream(spark, f"{odd}/uploads.parquet", UPLOAD_SCHEMA)
        jobs.start_upload_ingest(src, f"{root}/out", f"{root}/{ck}").awaitTermination()
    raw = spark.read.parquet(f"{root}/out/raw")
    assert raw.count() == uploads.ingest_uploads(spark, odd).count()
    receipts = spark.read.parquet(f"{root}/out/receipts")
    assert receipts.count() == read_table(spark, odd, "uploads").count()
    rejected = spark.read.parquet(f"{root}/out/quarantine/uploads")
    assert rejected.count() == uploads.validate_envelopes(spark, odd).where("status = 'rejected'").count()
    lost = spark.read.parquet(f"{root}/out/quarantine/readings")
    assert lost.count() == uploads.rejected_readings(spark, odd).count()


def test_write_topic_round_trip(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    from motionlens.plans import raw_topic
    published = raw_topic.publish_readings(spark, odd)
    write_topic(published, f"{root}/topic")
    back = spark.read.parquet(f"{root}/topic")
    assert back.count() == published.count()
    assert dict(back.dtypes) == {"key": "binary", "value": "binary"}


def test_upsert_log_keeps_newest_slice(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = UpsertLog(f"{root}/t", ["k"])
    log.write(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k int, v string"), 0)
    log.write(spark.createDataFrame([(1, "c"), (None, "m")], "k int, v string"), 1)
    log.write(spark.createDataFrame([(1, "c"), (None, "m")], "k int, v string"), 1)
    got = sorted(((r.k, r.v) for r in log.read(spark).collect()), key=repr)
    assert got == sorted([(1, "c"), (2, "b"), (None, "m")], key=repr)


def test_append_new_rows_null_partitions(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1, None), (2, "2026-03-02")], "k int, d string")
    append_new_rows(df, f"{root}/t", ["k"], ["d"])
    append_new_rows(df, f"{root}/t", ["k"], ["d"])
    assert spark.read.parquet(f"{root}/t").count() == 2


def test_append_opens_only_partitions_of_the_batch(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    days = spark.range(40).select("id", F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") / 10).cast("int")).alias("d"))
    append_new_rows(days, f"{root}/t", ["id"], ["d"], "id")
    near = rows_in_reach(spark.read.parquet(f"{root}/t"), days.where("id between 12 and 15"), ["d"], "id")
    assert sorted(r.id for r in near.collect()) == [12, 13, 14, 15]
    assert len(near.inputFiles()) > 0
    scan = near._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(d" in scan and "GreaterThanOrEqual(id,12)" in scan
    append_new_rows(days, f"{root}/t", ["id"], ["d"], "id")
    assert spark.read.parquet(f"{root}/t").count() == 40


def test_dashboard_tables(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    reports.write_dashboard(spark, odd, f"{root}/dash")
    for panel in reports.PANELS:
        assert spark.read.parquet(f"{root}/dash/{panel}").count() > 0


def test_activity_publisher(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    detection.write_activity_table(detection.backfill_activity(spark, odd), f"{root}/activity")
    table = spark.readStream.schema(jobs.ACTIVITY_SINK_SCHEMA).parquet(f"{root}/activity")
    jobs.start_activity_publisher(table, f"{root}/topic", f"{root}/ck").awaitTermination()
    topic = spark.read.parquet(f"{root}/topic")
    assert topic.count() == spark.read.parquet(f"{root}/activity").count()
    sample = topic.select(F.col("value").cast("string").alias("v")).first().v
    assert '"timestamp":"' in sample


def test_upload_lines_round_trip(spark, odd):
    from motionlens.sources.tables import read_upload_lines
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    uploads = read_table(spark, odd, "uploads")
    uploads.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{root}/landed")
    back = read_upload_lines(spark, f"{root}/landed")
    assert back.exceptAll(uploads).count() == 0 and back.count() == uploads.count()
    stream = read_upload_lines(spark, f"{root}/landed", stream=True)
    assert stream.isStreaming


def test_spreading_only_for_under_split_inputs(spark):
    from motionlens.sources.tables import read_table as read
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.range(4000).withColumn("v", F.col("id") * 2)
    df.coalesce(1).write.parquet(f"{root}/one.parquet")
    df.repartition(3 * spark.sparkContext.defaultParallelism).write.parquet(f"{root}/many.parquet")
    plan = lambda d: d._jdf.queryExecution().executedPlan().toString()
    assert "RoundRobinPartitioning" in plan(read(spark, root, "one"))
    assert "RoundRobinPartitioning" not in plan(read(spark, root, "many"))
