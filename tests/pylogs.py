"""Plain pandas/Python versions of the decoded-log reports, for checking the Spark jobs."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata

import pandas as pd
import pyarrow.parquet as pq

import brute

UTC = dt.timezone.utc


def messages(base: str, topic: str = "api-logs") -> list[dict]:
    """Messages of one topic, one per position (landed copies are identical)."""
    table = pq.read_table(os.path.join(base, "log_messages.parquet"))
    seen = {}
    for r in table.to_pylist():
        if r["topic"] != topic:
            continue
        seen.setdefault((r["kafka_partition"], r["kafka_offset"]), r)
    return list(seen.values())


def decoded(base: str, topic: str = "api-logs") -> list[dict]:
    out = []
    for m in messages(base, topic):
        outcome, value = brute.decode_payload(m["payload"])
        if outcome == "valid":
            row = dict(m)
            row.update(value)
            out.append(row)
    return out


def epoch_ms(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds) // 1000


def ms_ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def floor_to(ms: int, width: int) -> int:
    return ms - (ms % width)


def disc(values, num: int, den: int):
    """Smallest v with at least num/den of the values <= v."""
    vs = sorted(v for v in values if v is not None)
    if not vs:
        return None
    n = len(vs)
    for i, v in enumerate(vs, start=1):
        if i * den >= num * n:
            return v
    return vs[-1]


def group(rows, keyf):
    out: dict = {}
    for r in rows:
        out.setdefault(keyf(r), []).append(r)
    return out


def template(path: str) -> str:
    s = path.split("?", 1)[0]
    s = s.strip(" \t\n\r\x0b\x0c")
    s = unicodedata.normalize("NFC", s).lower()
    while "//" in s:
        s = s.replace("//", "/")
    if s != "/" and s.endswith("/"):
        s = s[:-1]
    parts = s.split("/")
    parts = ["{id}" if p and p.isascii() and p.isdigit() else p for p in parts]
    return "/".join(parts)


def pearson(xs, ys):
    n = len(xs)
    mx = sum(xs) / n
    my = sum(ys) / n
    sxx = sum((x - mx) ** 2 for x in xs)
    syy = sum((y - my) ** 2 for y in ys)
    if sxx == 0 or syy == 0:
        return None
    return sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / math.sqrt(sxx * syy)


def frame(rows: list[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows)
