"""Streaming jobs: detection, provisional windows, archives and live state tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from motionlens.config import DEFAULT_SETTINGS, DetectorSettings
from motionlens.functions.activity_values import encode_activity
from motionlens.operators.activity_table import WINDOW_KEY, activity_table, decode_activity_records
from motionlens.operators.records import decode_records, kept_readings
from motionlens.operators.replay import added_up, arrival_peaks, window_parts
from motionlens.operators.windows import SESSION_KEYS, label_windows, window_stats
from motionlens.sources.sinks import UpsertLog, append_new_rows, write_topic

AVAILABLE_NOW = {"availableNow": True}

# Layout of an activity table written by the detectors.
ACTIVITY_SINK_SCHEMA = (
    "event_timestamp TIMESTAMP, sessionId STRING, deviceId STRING, activity STRING, "
    "confidence DOUBLE, avg_magnitude DOUBLE, event_date DATE"
)


def start_with_state_partitions(writer, state_partitions: int | None,
                                spark=None) -> StreamingQuery:
    """Start ``writer`` with ``state_partitions`` shuffle partitions.

    A stateful query keeps the partition count of its first start in its
    checkpoint, so the session setting is changed only while the query
    starts and restored right after; restarts keep the recorded count."""
    if not state_partitions:
        return writer.start()
    if spark is None:
        from pyspark.sql import SparkSession
        spark = SparkSession.getActiveSession()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def read_activity_sink(spark, path: str) -> DataFrame:
    """The rows a detector committed to ``path`` (none yet is an empty table)."""
    return spark.read.schema(ACTIVITY_SINK_SCHEMA).parquet(path)


def watermarked_readings(records: DataFrame, settings: DetectorSettings) -> DataFrame:
    """Kept readings of a record stream with the event-time watermark.

    The sensor filter comes before the watermark, so only kept readings move it."""
    kept = kept_readings(decode_records(records), settings)
    return kept.withWatermark("event_time", settings.delay)


def activity_stream(records: DataFrame, settings: DetectorSettings = DEFAULT_SETTINGS,
                    count_readings: bool = False) -> DataFrame:
    """Labelled windows of a raw record stream; in append mode each window is
    emitted once, when the watermark passes its end."""
    windows = window_stats(watermarked_readings(records, settings), settings)
    return label_windows(windows, settings, (*SESSION_KEYS, "readings") if count_readings else SESSION_KEYS)


#: Tasks that share the output of one date in a micro-batch.
DATE_WRITERS = 8


def _by_date(activity: DataFrame) -> DataFrame:
    """Adds ``event_date`` and gathers each micro-batch's rows of one date in a
    few tasks, so a trigger writes up to ``DATE_WRITERS`` files per date rather
    than one per state partition and date.  The output (one row per window) is far smaller than
    the readings, so this shuffle is cheap; bound the first batch of a
    backfill with ``maxOffsetsPerTrigger`` or ``maxFilesPerTrigger``."""
    return activity.withColumn("event_date", F.to_date("event_timestamp")).repartition(
        "event_date", F.pmod(F.hash("sessionId", "deviceId"), F.lit(DATE_WRITERS)))


def start_detection(records: DataFrame, sink: str, checkpoint: str,
                    settings: DetectorSettings = DEFAULT_SETTINGS,
                    trigger: dict | None = None,
                    state_partitions: int | None = None, count_readings: bool = False) -> StreamingQuery:
    """Detect activity into a Parquet table partitioned by UTC date of the
    window end.  The file sink commits each micro-batch exactly once.

    ``count_readings`` also keeps the number of readings of each window, which a detector
    with another grouping needs to take over the open windows (``start_regrouped_detection``)."""
    out = _by_date(activity_stream(records, settings, count_readings))
    writer = (out.writeStream.format("parquet").outputMode("append")
                 .option("path", sink).option("checkpointLocation", checkpoint)
                 .partitionBy("event_date")
                 .trigger(**(trigger or AVAILABLE_NOW)))
    return start_with_state_partitions(writer, state_partitions, out.sparkSession)


def start_activity_publisher(activity: DataFrame, sink: str, checkpoint: str,
                             kafka_servers: str | None = None, topic: str = "processed_activity",
                             trigger: dict | None = None) -> StreamingQuery:
    """Publish activity rows as unkeyed JSON records: to Kafka when servers
    are given, else to a Parquet folder with the same ``key``/``value`` columns."""
    records = activity.select(F.lit(None).cast("binary").alias("key"),
                              encode_activity().cast("binary").alias("value"))
    writer = records.writeStream.option("checkpointLocation", checkpoint) \
        .trigger(**(trigger or AVAILABLE_NOW))
    if kafka_servers:
        return (writer.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
                      .option("topic", topic).start())
    return writer.format("parquet").option("path", sink).start()


def start_provisional_windows(records: DataFrame, table: str, checkpoint: str,
                              settings: DetectorSettings = DEFAULT_SETTINGS,
                              trigger: dict | None = None,
                              state_partitions: int | None = None) -> StreamingQuery:
    """Running means of windows still open, in update mode; each trigger's
    changed windows are merged into a table keyed by window."""
    windows = window_stats(watermarked_readings(records, settings), settings).select(
        "window_start", "window_end", "sessionId", "deviceId", "readings", "avg_magnitude")
    log = UpsertLog(table, ["window_start", "sessionId", "deviceId"])
    writer = (windows.writeStream.outputMode("update")
                     .option("checkpointLocation", checkpoint)
                     .foreachBatch(log.write)
                     .trigger(**(trigger or AVAILABLE_NOW)))
    return start_with_state_partitions(writer, state_partitions, windows.sparkSession)


PEAKS_SCHEMA = "arrival LONG, peak LONG"
PARTS_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, sessionId STRING, deviceId STRING, "
                "readings LONG, magnitudes LONG, total DOUBLE")
REPLAYED_SCHEMA = ("event_timestamp TIMESTAMP, sessionId STRING, deviceId STRING, activity STRING, "
                   "confidence DOUBLE, avg_magnitude DOUBLE")


def start_replay(records: DataFrame, table: str, checkpoint: str,
                 settings: DetectorSettings = DEFAULT_SETTINGS, trigger: dict | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Replay stored records as if each arrival minute had been a micro-batch of its own.

    One real micro-batch may hold many minutes or a part of one, as long as no minute
    comes after a later one.  Each adds a slice to three logs below ``table``: ``peaks`` (event time
    reached per arrival minute), ``windows`` (sums of the readings that were not
    late) and ``activity`` (the windows that closed, each once).  The last minute seen
    may still go on, so it closes no window before a later one begins; the readers below
    add what it closes if it is the end.  A batch that runs again after a stop replaces its own slices, so no reading counts twice."""
    kept = kept_readings(decode_records(records), settings)
    peaks, windows, activity = (UpsertLog(f"{table}/{name}", ()) for name in
                                ("peaks", "windows", "activity"))

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            peaks.write(arrival_peaks(batch), batch_id)
            known = peaks.slices(spark, PEAKS_SCHEMA, batch_id + 1).groupBy("arrival").agg(
                F.max("peak").alias("peak"))
            windows.write(window_parts(batch, known, settings), batch_id)
        finally:
            batch.unpersist()
        before, now = (_replay_watermark(peaks.slices(spark, PEAKS_SCHEMA, end), settings)
                       for end in (batch_id, batch_id + 1))
        parts = windows.slices(spark, PARTS_SCHEMA, batch_id + 1).where(_closed_between(before, now))
        activity.write(label_windows(added_up(parts), settings), batch_id)

    writer = (kept.writeStream.option("checkpointLocation", checkpoint)
                  .foreachBatch(add).trigger(**(trigger or AVAILABLE_NOW)))
    return start_with_state_partitions(writer, state_partitions, kept.sparkSession)


def _replay_watermark(peaks: DataFrame, settings: DetectorSettings, at_end: bool = False) -> int | None:
    """The watermark behind the finished arrival minutes, in microseconds; the last
    minute is finished only at the end."""
    if not at_end:
        last = peaks.agg(F.max("arrival")).first()[0]
        peaks = peaks.where(F.col("arrival") < F.lit(last))
    top = peaks.agg(F.max("peak")).first()[0]
    return None if top is None else top - settings.watermark_seconds * 1_000_000


def _closed_between(before: int | None, now: int | None) -> Column:
    """Whether a window closed as the watermark moved; None is before all times."""
    end = F.unix_micros("window_end")
    return F.lit(False) if now is None else (end <= now) & (F.lit(before is None) | (end > before))


def replayed_activity(spark, table: str, settings: DetectorSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The windows that a replay into ``table`` has closed, if no more records come."""
    peaks = UpsertLog(f"{table}/peaks", ()).slices(spark, PEAKS_SCHEMA)
    closed = _closed_between(*(_replay_watermark(peaks, settings, at_end) for at_end in (False, True)))
    last = UpsertLog(f"{table}/windows", ()).slices(spark, PARTS_SCHEMA).where(closed)
    stored = UpsertLog(f"{table}/activity", ()).slices(spark, REPLAYED_SCHEMA)
    return stored.unionByName(label_windows(added_up(last), settings))


def replayed_means(spark, table: str) -> DataFrame:
    """Every window that a replay into ``table`` has counted a reading in, open ones included."""
    return added_up(UpsertLog(f"{table}/windows", ()).slices(spark, PARTS_SCHEMA))


def activity_log(table: str) -> UpsertLog:
    """The keyed activity table at ``table``: the newest record of each window counts."""
    return UpsertLog(table, WINDOW_KEY, order=("partition", "offset"))


def start_activity_upsert(records: DataFrame, table: str, checkpoint: str,
                          trigger: dict | None = None,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Merge the activity topic into a table with one row per window.

    Later records replace earlier ones by (partition, offset), so the table does
    not depend on how the topic was cut into batches."""
    log = activity_log(table)
    writer = (records.writeStream.option("checkpointLocation", checkpoint)
                     .foreachBatch(lambda batch, batch_id: log.write(activity_table(batch), batch_id))
                     .trigger(**(trigger or AVAILABLE_NOW)))
    return start_with_state_partitions(writer, state_partitions, records.sparkSession)


def raw_archive_rows(records: DataFrame) -> DataFrame:
    """Raw records as stored for replay: nothing decoded or dropped."""
    return records.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("arrival_time"),
        F.to_date("timestamp").alias("arrival_date"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def start_raw_archive(records: DataFrame, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Append the raw topic to a table partitioned by arrival date; a record
    already in the table (same topic, partition, offset) is never added again."""
    rows = raw_archive_rows(records)

    def write(batch: DataFrame, _batch_id: int) -> None:
        append_new_rows(batch, table, ["topic", "partition", "offset"], ["arrival_date"],
                        range_col="offset")

    return (rows.writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(write).trigger(**(trigger or AVAILABLE_NOW)).start())


def activity_archive_rows(records: DataFrame) -> DataFrame:
    d = decode_activity_records(records)
    return d.withColumn("event_date", F.to_date("event_timestamp"))


def start_activity_archive(records: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Append the activity topic, typed, to a table partitioned by event date;
    restarts add no second row for one (partition, offset)."""
    rows = activity_archive_rows(records)

    def write(batch: DataFrame, _batch_id: int) -> None:
        append_new_rows(batch, table, ["partition", "offset"], ["event_date"], range_col="offset")

    return (rows.writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(write).trigger(**(trigger or AVAILABLE_NOW)).start())


def start_current_activity(records: DataFrame, table: str, checkpoint: str,
                           trigger: dict | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Live per-device state: the latest window (ties: greatest sessionId, then
    the newest copy).  State holds one row per device."""
    d = decode_activity_records(records).where(F.col("event_timestamp").isNotNull())
    state = d.groupBy("deviceId").agg(F.max_by(
        F.struct("event_timestamp", "sessionId", "activity", "confidence", "avg_magnitude"),
        F.struct("event_timestamp", "sessionId", "partition", "offset")).alias("_r"))
    rows = state.select("deviceId", "_r.*")
    log = UpsertLog(table, ["deviceId"])
    writer = (rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(log.write).trigger(**(trigger or AVAILABLE_NOW)))
    return start_with_state_partitions(writer, state_partitions, rows.sparkSession)


def start_window_labels(records: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None,
                        copy_horizon: str | None = None,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Seen window keys as state: for each (event_timestamp, sessionId,
    deviceId) the label of its first copy in (partition, offset) order,
    whatever the batch split.

    By default every key is kept, which is exact but lets state grow with the
    number of windows (choose the RocksDB state store for that).  With
    ``copy_horizon`` (say ``"2 hours"``), keys are forgotten once the
    watermark on the window end passes them: bounded state, exact as long as
    copies of a window arrive within the horizon, and rows without a window
    end are dropped."""
    d = decode_activity_records(records)
    if copy_horizon:
        d = d.withWatermark("event_timestamp", copy_horizon)
    state = d.groupBy(*WINDOW_KEY).agg(
        F.min_by("activity", F.struct("partition", "offset")).alias("activity"))
    log = UpsertLog(table, list(WINDOW_KEY))
    writer = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                   .foreachBatch(log.write).trigger(**(trigger or AVAILABLE_NOW)))
    return start_with_state_partitions(writer, state_partitions, state.sparkSession)


def start_uploads_detection(uploads: DataFrame, sink: str, checkpoint: str,
                            settings: DetectorSettings = DEFAULT_SETTINGS,
                            trigger: dict | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Landed uploads straight to closed activity windows, as a stream."""
    from motionlens.operators.ingest import check_uploads
    from motionlens.plans.uploads import upload_readings
    readings = upload_readings(check_uploads(uploads), settings) \
        .withWatermark("event_time", settings.delay)
    out = _by_date(label_windows(window_stats(readings, settings), settings))
    writer = (out.writeStream.format("parquet").outputMode("append")
                 .option("path", sink).option("checkpointLocation", checkpoint)
                 .partitionBy("event_date")
                 .trigger(**(trigger or AVAILABLE_NOW)))
    return start_with_state_partitions(writer, state_partitions, out.sparkSession)


def start_upload_ingest(uploads: DataFrame, out_dir: str, checkpoint: str,
                        trigger: dict | None = None, kafka_servers: str | None = None,
                        topic: str = "raw_sensor_data") -> StreamingQuery:
    """Landed uploads to the raw topic, as the upload route handles them.

    Each micro-batch writes, under ``out_dir``: ``raw`` (keyed records of the
    published readings, key upload_id and position), ``receipts`` (one per
    upload) and ``quarantine`` (rejected uploads with their reason, and the
    elements they lost).  Every write appends only keys the table lacks, so a
    replayed batch or a restart never publishes an upload twice.  With
    ``kafka_servers`` the records also go to that topic, before anything is stored;
    there, a batch that was cut off is sent again."""
    from motionlens.operators import ingest as I

    out = out_dir.rstrip("/")

    def write(batch: DataFrame, _batch_id: int) -> None:
        checked = I.check_uploads(batch).withColumn("landed_date", F.to_date("received_at"))
        checked.persist()
        try:
            raw = I.raw_records(I.published_elements(checked.drop("landed_date"))).join(
                checked.select("upload_id", "landed_date"), "upload_id")
            if kafka_servers:
                write_topic(raw, kafka_servers=kafka_servers, topic=topic)
            append_new_rows(raw, f"{out}/raw", ["upload_id", "position"], ["landed_date"], "upload_id")
            receipts = I.ingest_receipts(checked.drop("landed_date")).join(
                checked.select("upload_id", "landed_date"), "upload_id")
            append_new_rows(receipts, f"{out}/receipts", ["upload_id"], ["landed_date"], "upload_id")
            rejected = checked.where(F.col("status") == "rejected").select(
                "upload_id", "landed_date", "reason", "body")
            append_new_rows(rejected, f"{out}/quarantine/uploads", ["upload_id"], ["landed_date"], "upload_id")
            lost = I.rejected_readings(checked.drop("landed_date")).join(
                checked.select("upload_id", "landed_date"), "upload_id")
            append_new_rows(lost, f"{out}/quarantine/readings", ["upload_id", "position"],
                            ["landed_date"], "upload_id")
        finally:
            checked.unpersist()

    return (uploads.writeStream.option("checkpointLocation", checkpoint)
                   .foreachBatch(write).trigger(**(trigger or AVAILABLE_NOW)).start())
