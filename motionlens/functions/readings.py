"""Sensor readings: decoding topic values, event time, magnitude, keys, encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from motionlens.functions import json_values as J

# Fields of one reading on the wire, in order, with their types.
READING_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("messageId", T.LongType()),
    ("sessionId", T.StringType()),
    ("deviceId", T.StringType()),
    ("sensorType", T.StringType()),
    ("x", T.DoubleType()),
    ("y", T.DoubleType()),
    ("z", T.DoubleType()),
    ("accuracy", T.IntegerType()),
    ("timestamp", T.LongType()),
)
READING_COLUMNS: tuple[str, ...] = tuple(name for name, _ in READING_FIELDS)
READING_SCHEMA = T.StructType([T.StructField(n, t) for n, t in READING_FIELDS])

_TYPERS = {
    T.LongType(): J.as_long,
    T.IntegerType(): J.as_int,
    T.DoubleType(): J.as_double,
    T.StringType(): J.as_string,
}


def _plain_pattern() -> str:
    space = r"[ \t\r\n]*+"
    values = {
        T.DoubleType(): r"-?(?:0|[1-9][0-9]{0,14}+)(?:\.[0-9]{1,22}+)?",
        T.StringType(): r'"[^"\\\x00-\x1F]*+"',
        T.LongType(): "-?(?:0|[1-8][0-9]{0,18}+|9[0-9]{0,17}+)",
        T.IntegerType(): "-?(?:0|[1-9][0-9]{0,8}+)",
    }
    fields = "|".join(
        f'(?:{"|".join(name for name, t in READING_FIELDS if t == kind)})"{space}:{space}(?:{value}|null)'
        for kind, value in values.items())
    pair = f'"(?:{fields}){space}'
    return rf"\A{space}\{{{space}{pair}(?:,{space}{pair}){{0,20}}+\}}{space}\z"


#: JSON objects of reading fields only, each of its own type or null, without escapes,
#: exponents or numbers near a type's limits.
PLAIN_READING = _plain_pattern()


def plain_reading(text: Column) -> Column:
    """The typed fields of a ``PLAIN_READING`` as a struct; NULL for any other text.

    On such texts Spark's lenient parser gives what the strict rules of ``json_values``
    give, in a fraction of the time."""
    return F.when(text.rlike(PLAIN_READING), F.from_json(text, READING_SCHEMA))


def strict_reading(parsed: Column) -> Column:
    """The typed fields of a parsed value as a struct; missing or mistyped ones are NULL, and
    for a value that is not an object all are.

    The nine rules stand in a function of their own (``transform``).  Written out as columns
    they would make the code that runs for every record too long for Java to compile."""
    found = F.struct(*(J.field(parsed, name).alias(name) for name in READING_COLUMNS))
    typed = lambda f: F.struct(*(_TYPERS[t](f[name]).alias(name) for name, t in READING_FIELDS))
    return F.transform(F.array(found), typed)[0]


def type_reading_fields() -> list[Column]:
    """Typed reading fields from the column ``_plain`` (see ``plain_reading``) or, where
    that is NULL, from ``_strict`` (see ``strict_reading``)."""
    def plain(name: str, kind: T.DataType) -> Column:
        # Adding zero turns -0.0 into 0.0, as which a decimal number is read.
        return F.col(f"_plain.{name}") + F.lit(0.0) if kind == T.DoubleType() else F.col(f"_plain.{name}")

    return [F.when(F.col("_plain").isNotNull(), plain(name, t)).otherwise(F.col(f"_strict.{name}")).alias(name)
            for name, t in READING_FIELDS]


def event_time(nanos_column: str) -> Column:
    """Event time from the epoch-nanosecond column of that name, by integer
    division to microseconds.

    Millisecond values read this way land in January 1970."""
    return F.timestamp_micros(F.expr(f"`{nanos_column}` div 1000"))


def magnitude(x: Column, y: Column, z: Column) -> Column:
    """Euclidean norm of the three axes; NULL if any axis is NULL."""
    return F.sqrt(x * x + y * y + z * z)


def reading_key(time_text: Column, sensor_text: Column) -> Column:
    """Record key: lower-case hex SHA-1 of ``"{time}-{sensor}"`` in UTF-8."""
    return F.sha1(F.concat_ws("-", time_text, sensor_text).cast("binary"))


def key_from_fields(timestamp: Column, sensor_type: Column) -> Column:
    """Record key of typed fields; a NULL field is written as ``None``."""
    return reading_key(
        F.coalesce(timestamp.cast("string"), F.lit("None")),
        F.coalesce(sensor_type, F.lit("None")),
    )


def encode_reading(cols: dict[str, Column] | None = None) -> Column:
    """JSON text of a reading with its nine fields in order, nulls written out."""
    cols = cols or {name: F.col(name) for name in READING_COLUMNS}
    text = F.to_json(
        F.struct(*[cols[name].alias(name) for name in READING_COLUMNS]),
        {"ignoreNullFields": "false"},
    )
    # to_json quotes non-finite doubles; write them as bare tokens so the
    # value decodes back to the same numbers.
    return F.regexp_replace(text, r'"(x|y|z)":"(NaN|Infinity|-Infinity)"', '"$1":$2')


def record_digest() -> Column:
    """SHA-256 over key length, key and value of a topic record: equal exactly when both are."""
    key = F.coalesce(F.col("key"), F.lit(b""))
    key_len = F.coalesce(F.octet_length("key"), F.lit(-1)).cast("string").cast("binary")
    return F.sha2(F.concat(key_len, F.lit(b":"), key, F.coalesce(F.col("value"), F.lit(b""))), 256)
