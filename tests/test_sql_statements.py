"""Each job against its result stated in SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from motionlens.plans import detection, learning, raw_topic, replay, reports, streams, uploads

TABLES = ("sensor_records", "uploads", "activity_records", "activity_labels", "events")

PAIRS = [
    (detection.backfill_activity, detection.BACKFILL_ACTIVITY_SQL),
    (detection.window_mean, detection.WINDOW_MEAN_SQL),
    (detection.window_stddev, detection.WINDOW_STDDEV_SQL),
    (detection.window_by_message, detection.WINDOW_BY_MESSAGE_SQL),
    (detection.window_mean_tumbling, detection.WINDOW_MEAN_TUMBLING_SQL),
    (raw_topic.inspect_records, raw_topic.INSPECT_RECORDS_SQL),
    (raw_topic.decode_readings, raw_topic.DECODE_READINGS_SQL),
    (raw_topic.quarantine_bad_records, raw_topic.QUARANTINE_BAD_RECORDS_SQL),
    (raw_topic.raw_sensor_summary, raw_topic.RAW_SENSOR_SUMMARY_SQL),
    (raw_topic.ingest_volume_hourly, raw_topic.INGEST_VOLUME_HOURLY_SQL),
    (raw_topic.resent_records, raw_topic.RESENT_RECORDS_SQL),
    (raw_topic.missing_messages, raw_topic.MISSING_MESSAGES_SQL),
    (raw_topic.clock_skew_report, raw_topic.CLOCK_SKEW_REPORT_SQL),
    (raw_topic.sensor_rates, raw_topic.SENSOR_RATES_SQL),
    (raw_topic.reading_gaps, raw_topic.READING_GAPS_SQL),
    (raw_topic.late_readings, raw_topic.LATE_READINGS_SQL),
    (reports.upsert_activity, reports.UPSERT_ACTIVITY_SQL),
    (streams.merge_activity, reports.UPSERT_ACTIVITY_SQL),
    (reports.current_activity, reports.CURRENT_ACTIVITY_SQL),
    (reports.magnitude_series, reports.MAGNITUDE_SERIES_SQL),
    (reports.activity_timeline, reports.ACTIVITY_TIMELINE_SQL),
    (reports.activity_distribution, reports.ACTIVITY_DISTRIBUTION_SQL),
    (reports.recent_activity, reports.RECENT_ACTIVITY_SQL),
    (reports.recent_activity_by_device, reports.RECENT_ACTIVITY_BY_DEVICE_SQL),
    (reports.session_summary, reports.SESSION_SUMMARY_SQL),
    (reports.device_daily_activity, reports.DEVICE_DAILY_ACTIVITY_SQL),
    (reports.activity_transitions, reports.ACTIVITY_TRANSITIONS_SQL),
    (reports.activity_by_hour_of_day, reports.ACTIVITY_BY_HOUR_OF_DAY_SQL),
    (reports.top_active_devices, reports.TOP_ACTIVE_DEVICES_SQL),
    (reports.longest_segments, reports.LONGEST_SEGMENTS_SQL),
    (reports.magnitude_histogram, reports.MAGNITUDE_HISTOGRAM_SQL),
    (reports.daily_active_devices, reports.DAILY_ACTIVE_DEVICES_SQL),
    (reports.emission_latency, reports.EMISSION_LATENCY_SQL),
    (replay.replay_activity_stream, replay.REPLAY_ACTIVITY_STREAM_SQL),
    (replay.upsert_provisional_windows, replay.UPSERT_PROVISIONAL_WINDOWS_SQL),
    (streams.detect_activity, streams.DETECT_ACTIVITY_SQL),
    (streams.provisional_windows, streams.PROVISIONAL_WINDOWS_SQL),
    (streams.archive_raw, streams.ARCHIVE_RAW_SQL),
    (streams.archive_activity, streams.ARCHIVE_ACTIVITY_SQL),
    (streams.current_activity_stream, reports.CURRENT_ACTIVITY_SQL),
    (streams.activity_distribution_stream, streams.ACTIVITY_DISTRIBUTION_STREAM_SQL),
    (streams.detect_with_device_clocks, streams.DEVICE_CLOCKS_SQL),
    (streams.live_activity_timeline, streams.LIVE_TIMELINE_SQL),
    (uploads.validate_envelopes, uploads.VALIDATE_ENVELOPES_SQL),
    (uploads.flatten_payload, uploads.FLATTEN_PAYLOAD_SQL),
    (uploads.ingest_receipts, uploads.INGEST_RECEIPTS_SQL),
    (uploads.uploads_to_activity, uploads.UPLOADS_TO_ACTIVITY_SQL),
    (uploads.retried_uploads, uploads.RETRIED_UPLOADS_SQL),
    (uploads.upload_quality_report, uploads.UPLOAD_QUALITY_REPORT_SQL),
    (streams.uploads_to_activity_stream, streams.UPLOADS_TO_ACTIVITY_STREAM_SQL),
    (reports.activity_copies, reports.ACTIVITY_COPIES_SQL),
    (detection.sparse_windows, detection.SPARSE_WINDOWS_SQL),
    (learning.activity_confusion, learning.ACTIVITY_CONFUSION_SQL),
    (learning.label_coverage, learning.LABEL_COVERAGE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple(repr(round(x, 6)) if isinstance(x, float) else repr(x) for x in row)


def duck(folder, query):
    con = duckdb.connect()
    # A zone far from UTC: the statements must not depend on it.
    con.execute("SET TimeZone = 'Asia/Kolkata'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(query)
    names = [d[0] for d in res.description]
    return names, res.fetchall()


def compare(spark_df, names, rows):
    cols = spark_df.columns
    assert set(cols) <= set(names), (cols, names)
    idx = [names.index(c) for c in cols]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_key)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (c, g, w)
            else:
                assert a == b, (c, g, w)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,query", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_its_sql_statement(spark, data_dir, which, job, query):
    folder = os.path.join(data_dir, which)
    names, rows = duck(folder, query)
    compare(job(spark, folder), names, rows)
