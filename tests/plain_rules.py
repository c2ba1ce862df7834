"""Plain-Python statements of the decoding and validation rules, used as
brute-force checks in tests."""

import json
import math

LONG = (-(2 ** 63), 2 ** 63)
INT = (-(2 ** 31), 2 ** 31)


def loads(text):
    try:
        return json.loads(text)
    except (ValueError, TypeError):
        return None


def _int(v, bounds):
    if isinstance(v, int) and not isinstance(v, bool) and bounds[0] <= v < bounds[1]:
        return v
    return None


def _double(v):
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return None


def _str(v):
    return v if isinstance(v, str) else None


def decode_reading(text):
    obj = loads(text) if text is not None else None
    if not isinstance(obj, dict):
        return None
    return {
        "messageId": _int(obj.get("messageId"), LONG),
        "sessionId": _str(obj.get("sessionId")),
        "deviceId": _str(obj.get("deviceId")),
        "sensorType": _str(obj.get("sensorType")),
        "x": _double(obj.get("x")),
        "y": _double(obj.get("y")),
        "z": _double(obj.get("z")),
        "accuracy": _int(obj.get("accuracy"), INT),
        "timestamp": _int(obj.get("timestamp"), LONG),
    }


def strict_loads(text):
    def reject(token):
        raise ValueError(token)
    try:
        return True, json.loads(text, parse_constant=reject)
    except (ValueError, TypeError):
        return False, None


def check_upload(body):
    """(status, reason, payload_readings, published) by the upload checks."""
    ok, obj = strict_loads(body)
    if not ok or not isinstance(obj, dict):
        return "rejected", "malformed", None, 0
    for k in ("messageId", "sessionId", "deviceId"):
        if k not in obj:
            payload = obj.get("payload")
            return "rejected", k, (len(payload) if isinstance(payload, list) else None), 0
    payload = obj.get("payload")
    if not isinstance(payload, list):
        return "rejected", "payload", None, 0
    for i, e in enumerate(payload):
        if not isinstance(e, dict):
            return "rejected", f"payload[{i}]", len(payload), i
        if "name" not in e:
            return "rejected", f"payload[{i}].name", len(payload), i
        if not isinstance(e.get("values"), dict):
            return "rejected", f"payload[{i}].values", len(payload), i
        for a in ("x", "y", "z"):
            if a not in e["values"]:
                return "rejected", f"payload[{i}].values.{a}", len(payload), i
        for k in ("accuracy", "time"):
            if k not in e:
                return "rejected", f"payload[{i}].{k}", len(payload), i
    return "accepted", None, len(payload), len(payload)


def same_float(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
