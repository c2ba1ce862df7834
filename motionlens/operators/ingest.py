"""Landed uploads: validation the way the upload route checks them, flattening
into wire readings, keyed raw records, receipts, quarantine and retries.

Each upload is checked alone with expressions over its parsed body, so
validation and flattening are narrow (no shuffle).  Presence counts, not
value: ``"x": null`` passes, a missing ``x`` does not.  The readings before the
first incomplete one are published; it and the rest are lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionlens.functions import json_values as J
from motionlens.functions.readings import reading_key
from motionlens.operators.ordered import rank_in_groups

ENVELOPE_KEYS = ("messageId", "sessionId", "deviceId")
# Keys every payload element needs, in the order they are checked.
READING_CHECKS = ("name", "values", "values.x", "values.y", "values.z", "accuracy", "time")
# Short name of each element check: code 1 is "not an object", then one per key.
CHECK_NAMES = ("reading", "name", "values", "x", "y", "z", "accuracy", "time")


def _element_failure(e: Column) -> Column:
    """0 when the element passes, else the code of its first failed check."""
    expr = F.when(~F.schema_of_variant(e).startswith("OBJECT"), F.lit(1))
    for code, path in enumerate(READING_CHECKS, start=2):
        test = ~J.is_json_object_value(e, path) if path == "values" else ~J.has_field(e, path)
        expr = expr.when(test, F.lit(code))
    return expr.otherwise(F.lit(0))


def check_uploads(uploads: DataFrame) -> DataFrame:
    """Adds the outcome of the upload checks to each upload.

    Added columns: ``_v`` (parsed body), ``_payload`` (array of elements or
    NULL), ``status`` (accepted/rejected), ``reason`` (NULL, ``malformed``, a
    missing envelope key, ``payload`` or ``payload[i]...``),
    ``payload_readings``, ``published``, ``fail_index`` (0-based index of the
    first failing element) and ``fail_check`` (its check code)."""
    parsed = uploads.select("*", J.parse_once(J.parse_strict(F.col("body"))).alias("_v"))
    v = F.col("_v")
    staged = parsed.select(
        "*",
        J.is_object(F.col("body"), v).alias("_obj"),
        F.try_variant_get(v, "$.payload", "array<variant>").alias("_payload"),
    )
    codes = F.transform("_payload", _element_failure)
    staged = staged.withColumn("_codes", codes).withColumn(
        "_first", F.array_position(F.transform("_codes", lambda c: c != 0), True))
    envelope_fail = None
    for key in ENVELOPE_KEYS:
        test = ~J.has_field(v, key)
        envelope_fail = (F.when(test, F.lit(key)) if envelope_fail is None
                         else envelope_fail.when(test, F.lit(key)))
    before_payload = ~F.col("_obj") | envelope_fail.isNotNull() | F.col("_payload").isNull()
    failed = ~before_payload & (F.col("_first") > 0)
    code = F.when(failed, F.element_at("_codes", F.col("_first").cast("int")))
    suffix = F.element_at(F.array(F.lit(""), *[F.lit("." + p) for p in READING_CHECKS]), code)
    reason = (F.when(~F.col("_obj"), "malformed")
              .when(envelope_fail.isNotNull(), envelope_fail)
              .when(F.col("_payload").isNull(), "payload")
              .when(failed, F.concat(F.lit("payload["), (F.col("_first") - 1).cast("string"),
                                     F.lit("]"), suffix)))
    size = F.size("_payload")
    return staged.select(
        *uploads.columns, "_v", "_payload",
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(F.col("_obj") & F.col("_payload").isNotNull(), size).cast("int")
         .alias("payload_readings"),
        F.when(before_payload, F.lit(0)).when(failed, F.col("_first") - 1)
         .otherwise(size).cast("int").alias("published"),
        F.when(failed, F.col("_first") - 1).cast("int").alias("fail_index"),
        code.cast("int").alias("fail_check"),
        F.col("_obj").alias("body_is_object"),
    )


def validate_envelopes(checked: DataFrame) -> DataFrame:
    return checked.select("upload_id", "status", "reason", "payload_readings", "published")


def ingest_receipts(checked: DataFrame) -> DataFrame:
    """The receipt the upload route answers: success with the payload length
    (all sensor types), or an error naming the first missing key."""
    v = F.col("_v")
    ok = F.col("status") == "accepted"
    at = F.concat(F.lit("payload["), F.col("fail_index").cast("string"), F.lit("]"))
    element = F.element_at("_payload", (F.col("fail_index") + 1).cast("int"))
    check = F.element_at(F.array(*[F.lit(n) for n in CHECK_NAMES]), F.col("fail_check"))

    def missing_in(key: Column, where: Column) -> Column:
        return F.concat(F.lit("missing key '"), key, F.lit("' in "), where)

    message = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("reason") == "malformed", F.lit("body is not a JSON object"))
        .when(F.col("reason").isin(*ENVELOPE_KEYS),
              F.concat(F.lit("missing key '"), F.col("reason"), F.lit("'")))
        .when(F.col("reason") == "payload",
              F.when(J.has_field(v, "payload"), F.lit("payload is not an array"))
               .otherwise(F.lit("missing key 'payload'")))
        .when(F.col("fail_check") == 1, F.concat(at, F.lit(" is not an object")))
        .when((F.col("fail_check") == 3) & J.has_field(element, "values"),
              F.concat(at, F.lit(".values is not an object")))
        .when(F.col("fail_check").between(4, 6),
              missing_in(check, F.concat(at, F.lit(".values"))))
        .otherwise(missing_in(check, at))
    )
    return checked.select(
        "upload_id",
        J.get_long(v, "messageId").alias("messageId"),
        J.get_string(v, "sessionId").alias("sessionId"),
        J.get_string(v, "deviceId").alias("deviceId"),
        F.when(ok, "success").otherwise("error").alias("status"),
        F.when(ok, F.col("payload_readings")).cast("int").alias("processed_readings"),
        message.alias("message"),
    )


def published_elements(checked: DataFrame) -> DataFrame:
    """One row per published payload element: ``upload_id``, ``position``,
    ``_v`` (the body) and ``_e`` (the element)."""
    return checked.where(F.col("published") > 0).select(
        "upload_id", "_v",
        F.posexplode(F.slice("_payload", 1, F.col("published"))).alias("position", "_e"),
    ).withColumn("position", F.col("position").cast("int"))


def flatten_payload(elements: DataFrame) -> DataFrame:
    """Typed wire readings of the published elements, with the envelope ids."""
    v, e = F.col("_v"), F.col("_e")
    return elements.select(
        "upload_id", "position",
        J.get_long(v, "messageId").alias("messageId"),
        J.get_string(v, "sessionId").alias("sessionId"),
        J.get_string(v, "deviceId").alias("deviceId"),
        J.get_string(e, "name").alias("sensorType"),
        J.get_double(e, "values.x").alias("x"),
        J.get_double(e, "values.y").alias("y"),
        J.get_double(e, "values.z").alias("z"),
        J.get_int(e, "accuracy").alias("accuracy"),
        J.get_long(e, "time").alias("timestamp"),
    )


def raw_records(elements: DataFrame) -> DataFrame:
    """Keyed raw records as the upload route publishes them: the value copies
    each field as sent (nulls written), the key hashes time and sensor name."""
    v, e = F.col("_v"), F.col("_e")

    def get(c: Column, p: str) -> Column:
        return F.variant_get(c, f"$.{p}", "variant")

    value = F.to_json(F.struct(
        get(v, "messageId").alias("messageId"),
        get(v, "sessionId").alias("sessionId"),
        get(v, "deviceId").alias("deviceId"),
        get(e, "name").alias("sensorType"),
        get(e, "values.x").alias("x"),
        get(e, "values.y").alias("y"),
        get(e, "values.z").alias("z"),
        get(e, "accuracy").alias("accuracy"),
        get(e, "time").alias("timestamp"),
    ))
    key = reading_key(J.as_text(e, "time"), J.as_text(e, "name"))
    return elements.select("upload_id", "position", key.alias("key"), value.alias("value"))


# The largest epoch milliseconds whose nanoseconds fit 64 bits.
_LAST_MILLIS = (2 ** 63 - 1) // 10 ** 6


def _documented_reading(e: Column) -> Column:
    """Whether an element has a name, integer milliseconds and an array of three numbers or nulls."""
    axes = F.try_variant_get(e, "$.values", "array<variant>")
    number = lambda a: F.coalesce(F.schema_of_variant(a), F.lit("VOID")).rlike("^(VOID|BIGINT|DOUBLE|DECIMAL.*)$")
    return F.coalesce(
        J.get_string(e, "name").isNotNull() & J.get_long(e, "timestamp").between(-_LAST_MILLIS, _LAST_MILLIS)
        & (F.size(axes) == 3) & F.forall(axes, number), F.lit(False))


def documented_records(uploads: DataFrame) -> DataFrame:
    """Keyed raw records of uploads that list ``sensorReadings`` instead of a ``payload``.

    That layout has times in milliseconds and axes as an array, and no accuracy; the upload
    checks reject it.  As there, readings from the first incomplete one on are left out."""
    v, e = F.col("_v"), F.col("_e")
    parsed = uploads.select("upload_id", "body", J.parse_once(J.parse_strict(F.col("body"))).alias("_v"))
    whole = J.is_object(F.col("body"), v) & ~J.has_field(v, "payload")
    for key in ENVELOPE_KEYS:
        whole = whole & J.has_field(v, key)
    listed = parsed.where(whole).select(
        "upload_id", "_v", F.try_variant_get(v, "$.sensorReadings", "array<variant>").alias("_all"))
    first_bad = F.array_position(F.transform("_all", _documented_reading), False)
    taken = F.when(first_bad > 0, first_bad - 1).otherwise(F.size("_all")).cast("int")
    rows = listed.where(F.col("_all").isNotNull()).select(
        "upload_id", "_v", F.posexplode(F.slice("_all", F.lit(1), taken)).alias("position", "_e"))
    nanos = J.get_long(e, "timestamp") * 1_000_000
    value = F.to_json(F.struct(
        *(J.field(v, key).alias(key) for key in ENVELOPE_KEYS), J.field(e, "name").alias("sensorType"),
        *(F.variant_get(e, f"$.values[{i}]", "variant").alias(axis) for i, axis in enumerate("xyz")),
        F.lit(None).cast("int").alias("accuracy"), nanos.alias("timestamp")), {"ignoreNullFields": "false"})
    return rows.select("upload_id", F.col("position").cast("int").alias("position"),
                       reading_key(nanos.cast("string"), J.get_string(e, "name")).alias("key"), value.alias("value"))


def rejected_readings(checked: DataFrame) -> DataFrame:
    """Elements an upload lost: the first failing one with its failed check,
    and every later one as ``skipped``."""
    lost = checked.where(F.col("fail_index").isNotNull()).select(
        "upload_id", "fail_index", "fail_check",
        F.posexplode("_payload").alias("position", "_e"),
    ).where(F.col("position") >= F.col("fail_index"))
    check = F.element_at(F.array(*[F.lit(n) for n in CHECK_NAMES]), F.col("fail_check"))
    return lost.select(
        "upload_id", F.col("position").cast("int").alias("position"),
        F.when(F.col("position") == F.col("fail_index"), check).otherwise("skipped").alias("reason"),
        F.to_json("_e").alias("reading"),
    )


def body_digest(body: Column) -> Column:
    """SHA-256 of the body text with its length: equal exactly when the bodies are."""
    return F.concat_ws(":", F.length(body).cast("string"), F.sha2(body, 256))


def mark_retries(uploads: DataFrame) -> DataFrame:
    """Adds ``first_upload_id``, ``first_received_at`` and ``is_retry``: an
    upload is a retry when an earlier one (by received_at, upload_id) had the
    same body text.

    The earliest copy comes from a hash aggregate on the body digest, so a
    body sent very many times is combined map-side; the join back is planned
    with adaptive skew handling."""
    d = uploads.withColumn("_digest", body_digest(F.col("body")))
    order = F.struct("received_at", "upload_id")
    firsts = d.groupBy("_digest").agg(F.min(order).alias("_first"))
    return (d.join(firsts, "_digest")
             .withColumn("first_upload_id", F.col("_first.upload_id"))
             .withColumn("first_received_at", F.col("_first.received_at"))
             .withColumn("is_retry", F.col("upload_id") != F.col("first_upload_id"))
             .drop("_first"))


def retried_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads repeating an earlier body, with the copy number and delay."""
    marked = mark_retries(uploads)
    ranked = rank_in_groups(marked, ["_digest"], ["received_at", "upload_id"],
                            F.date_trunc("hour", "received_at"))
    return ranked.where("is_retry").select(
        "upload_id", "first_upload_id",
        (F.col("rank") - 1).cast("int").alias("copy_number"),
        ((F.unix_micros("received_at") - F.unix_micros("first_received_at"))
         / F.lit(1e6)).alias("delay_seconds"),
    )


def upload_quality_report(checked_marked: DataFrame) -> DataFrame:
    """Per device: uploads, accepted, rejected, retries and readings published."""
    device = F.when(F.col("body_is_object"), J.get_string(F.col("_v"), "deviceId"))
    return checked_marked.groupBy(device.alias("deviceId")).agg(
        F.count(F.lit(1)).alias("uploads"),
        F.sum((F.col("status") == "accepted").cast("long")).alias("accepted"),
        F.sum((F.col("status") == "rejected").cast("long")).alias("rejected"),
        F.sum(F.col("is_retry").cast("long")).alias("retries"),
        F.sum(F.col("published").cast("long")).alias("readings_published"),
    )
