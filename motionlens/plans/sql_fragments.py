"""Pieces of DuckDB SQL used by the SQL statements of the jobs.

Zoned timestamps are turned into UTC wall-clock TIMESTAMPs first, so the
results do not depend on the DuckDB session's time zone.  The SQL statements
state each job's result in plain SQL over the same
tables (registered as views under their names), independently of the Spark
plan, and the tests compare the two.  These helpers spell out the typing
rules once: a field is read only if its JSON type fits.
"""

from __future__ import annotations


def typed(j: str, path: str, kind: str) -> str:
    t = f"json_type({j}, '$.{path}')"
    s = f"json_extract_string({j}, '$.{path}')"
    if kind == "string":
        return f"(CASE WHEN {t} = 'VARCHAR' THEN {s} END)"
    if kind == "long":
        return f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS BIGINT) END)"
    if kind == "int":
        return f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({s} AS INTEGER) END)"
    if kind == "double":
        return f"(CASE WHEN {t} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST({s} AS DOUBLE) END)"
    raise ValueError(kind)


READING_KINDS = (("messageId", "long"), ("sessionId", "string"), ("deviceId", "string"),
                 ("sensorType", "string"), ("x", "double"), ("y", "double"), ("z", "double"),
                 ("accuracy", "int"), ("timestamp", "long"))

# Every raw record with its decoded reading (bare NaN and Infinity accepted).
DECODED_READINGS = f"""
SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrival_time, key, value,
       j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_object,
       {", ".join(f'{typed("j", n, k)} AS "{n}"' for n, k in READING_KINDS)}
FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
      FROM sensor_records)
"""

# Kept accelerometer readings with event time (microseconds) and magnitude.
KEPT_READINGS = f"""
SELECT *, "timestamp" // 1000 AS t_us, make_timestamp("timestamp" // 1000) AS event_time,
       sqrt(x * x + y * y + z * z) AS magnitude
FROM ({DECODED_READINGS})
WHERE sensorType = 'accelerometer' AND "timestamp" IS NOT NULL
"""


def sliding(keys: str, length_s: int = 10, slide_s: int = 2) -> str:
    """Readings expanded into the windows containing them: ``ws_us`` is the
    window start in microseconds."""
    n = length_s // slide_s
    return f"""
SELECT {keys}, magnitude, arrival_time, t_us,
       (t_us // {slide_s * 1000000} - i) * {slide_s * 1000000} AS ws_us
FROM (SELECT *, unnest(range({n})) AS i FROM ({KEPT_READINGS}))
"""


def band(m: str) -> str:
    return (f"CASE WHEN {m} < 2 THEN 'stationary' WHEN {m} < 8 THEN 'walking' "
            f"WHEN {m} < 20 THEN 'running' ELSE 'sprinting' END")


def confidence(m: str) -> str:
    return (f"CAST(CASE WHEN {m} < 2 THEN 0.95 WHEN {m} < 8 THEN 0.85 "
            f"WHEN {m} < 20 THEN 0.75 ELSE 0.70 END AS DOUBLE)")


ACTIVITY_KINDS = (("sessionId", "string"), ("deviceId", "string"), ("activity", "string"),
                  ("confidence", "double"), ("avg_magnitude", "double"))

# Every activity record decoded, copies kept.
DECODED_ACTIVITY = f"""
SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrival_time,
       TRY_STRPTIME({typed("j", "timestamp", "string")}, '%Y-%m-%d %H:%M:%S') AS event_timestamp,
       {", ".join(f'{typed("j", n, k)} AS "{n}"' for n, k in ACTIVITY_KINDS)}
FROM (SELECT *, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
      FROM activity_records)
"""

# One row per window, the copy with the greatest (partition, offset).
ACTIVITY_TABLE = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
      PARTITION BY event_timestamp, sessionId, deviceId
      ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM ({DECODED_ACTIVITY}) WHERE event_timestamp IS NOT NULL
) WHERE rn = 1
"""
