"""Plain-Python versions of the decoding rules, used only to check the Spark jobs.

They read one message at a time with the standard ``json`` module, so they are
independent of Spark's parser and slow; tests run them over small inputs.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

LOG_FIELDS = [
    ("timestamp", "bigint"),
    ("endpoint", "string"),
    ("method", "string"),
    ("status", "int"),
    ("responseTimeMs", "bigint"),
    ("queryParamCount", "int"),
    ("headerCount", "int"),
    ("responseSizeBytes", "int"),
    ("requestId", "string"),
]
NAMES = [n for n, _ in LOG_FIELDS]
RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


class Reject(Exception):
    pass


def _reject_constant(name):
    raise Reject(f"non-numeric constant {name}")


def _first_object(text: str):
    """Parse the JSON value at the start of text (after white space); keep pairs in order."""
    decoder = json.JSONDecoder(
        object_pairs_hook=lambda pairs: ("obj", pairs),
        parse_float=Decimal,
        parse_constant=_reject_constant,
    )
    stripped = text.lstrip(" \t\n\r")
    value, _ = decoder.raw_decode(stripped)
    return value


def _number(value, kind):
    if value is None:
        return 0
    if isinstance(value, bool):
        raise Reject("boolean")
    if isinstance(value, str):
        if value == "":
            return 0
        digits = value[1:] if value.startswith("-") else value
        if not digits.isdigit() or not digits.isascii():
            raise Reject("text")
        out = int(value)
    elif isinstance(value, int):
        out = value
    elif isinstance(value, Decimal):
        out = int(value)  # truncates toward zero
    else:
        raise Reject("container")
    lo, hi = RANGES[kind]
    if not lo <= out <= hi:
        raise Reject("range")
    return out


def _json_text(value):
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def _string(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, (tuple, list)):
        raise Reject("container")
    return _json_text(value)


def decode_text(text: str | None, raw_len: int | None = None):
    """Return ('valid', dict) / ('dropped', None) / ('rejected', problem)."""
    if text is None:
        return ("rejected", "tombstone")
    if raw_len == 0 or text == "":
        return ("rejected", "empty")
    if text.strip(" \t\n\r") == "null":
        return ("dropped", None)
    try:
        value = _first_object(text)
    except (ValueError, Reject):
        return ("rejected", "not_object")
    if not (isinstance(value, tuple) and value and value[0] == "obj"):
        return ("rejected", "not_object")
    pairs = value[1]
    if any(k not in NAMES for k, _ in pairs):
        return ("rejected", "unknown_key")
    fields = dict(pairs)  # last repeated key wins

    def unwrap(v):
        return v if not isinstance(v, tuple) else ("obj",)

    out = {}
    try:
        for name, kind in LOG_FIELDS:
            v = fields.get(name)
            if isinstance(v, tuple) or isinstance(v, list):
                raise Reject("container")
            out[name] = _string(unwrap(v)) if kind == "string" else _number(v, kind)
    except Reject:
        return ("rejected", "bad_value")
    return ("valid", out)


def decode_payload(payload: bytes | None):
    if payload is None:
        return decode_text(None)
    return decode_text(payload.decode("utf-8", errors="replace"), len(payload))


def decode_reply(status, body):
    """Return (error, flag) when a model reply decodes, else None."""
    if status is None or not 200 <= status <= 299 or body is None or body == "":
        return None
    try:
        value = _first_object(body)
    except (ValueError, Reject):
        return None
    if not (isinstance(value, tuple) and value and value[0] == "obj"):
        return None
    pairs = value[1]
    if any(k not in ("reconstruction_error", "is_anomaly") for k, _ in pairs):
        return None
    fields = dict(pairs)
    err = fields.get("reconstruction_error")
    flag = fields.get("is_anomaly")
    if err is None:
        e = 0.0
    elif isinstance(err, bool) or isinstance(err, (tuple, list)):
        return None
    elif isinstance(err, str):
        try:
            e = float(Decimal(err.strip()))
        except Exception:
            return None
    else:
        e = float(err)
    if not math.isfinite(e):
        return None
    if flag is None:
        f = False
    elif isinstance(flag, bool):
        f = flag
    elif isinstance(flag, str):
        if flag not in ("true", "false"):
            return None
        f = flag == "true"
    elif isinstance(flag, (int, Decimal)):
        f = flag != 0
    else:
        return None
    return (e, f)
