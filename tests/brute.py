"""Plain-Python models of the job rules, used as brute-force checks.

They read rows with pyarrow and follow the rules one message at a time, in a
form deliberately different from the Spark plans.
"""

from __future__ import annotations

import bisect
import calendar
import datetime as dt
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
INT_RE = re.compile(r"[+-]?[0-9]+")
WORD_SPLIT = re.compile(r"[^A-Za-z0-9_]+")


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def messages(rows: list[dict]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault((r["partition"], r["offset"]), r)
    return list(seen.values())


def ms(ts: dt.datetime) -> int:
    return calendar.timegm(ts.utctimetuple()) * 1000 + ts.microsecond // 1000


def _reject_constant(name):
    raise ValueError(name)


def decode(value):
    """(reason, id, text, time_ms) following the payload rules."""
    if value is None:
        return "null_value", None, None, None
    if value.strip(" \t\n\r\x0b\x0c") == "":
        return "blank", None, None, None
    try:
        pairs = json.loads(value, object_pairs_hook=lambda p: p, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None, None, None
    if not isinstance(pairs, list):
        return "malformed", None, None, None
    obj = dict(pairs)
    if any(k not in ("id", "text", "time") for k, _ in pairs):
        return "unknown_field", None, None, None
    raw_id = obj.get("id")
    if raw_id is None:
        ident = None
    elif isinstance(raw_id, bool):
        return "bad_id", None, None, None
    elif isinstance(raw_id, int):
        ident = raw_id
    elif isinstance(raw_id, str):
        ident = int(raw_id) if INT_RE.fullmatch(raw_id) else None
        if ident is None:
            return "bad_id", None, None, None
    elif isinstance(raw_id, float):
        m = re.search(r'"id"\s*:\s*(-?[0-9]+)\.[0-9]+', value)
        if not m:
            return "bad_id", None, None, None
        ident = int(m.group(1))
    else:
        return "bad_id", None, None, None
    if ident is not None and not (-(2**63) <= ident < 2**63):
        return "bad_id", None, None, None
    raw_time = obj.get("time")
    time_ms = None
    if raw_time is not None:
        if not isinstance(raw_time, str) or not TIME_RE.fullmatch(raw_time):
            return "bad_time", None, None, None
        try:
            t = dt.datetime.strptime(raw_time, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return "bad_time", None, None, None
        time_ms = calendar.timegm(t.timetuple()) * 1000
    text = obj.get("text")
    if text is not None and not isinstance(text, str):
        text = _compact(text, pairs_value=[v for k, v in pairs if k == "text"][-1])
    if ident is None:
        return "null_id", None, text, time_ms
    return None, ident, text, time_ms


def _compact(_obj, pairs_value):
    def conv(x):
        if isinstance(x, list) and all(isinstance(e, tuple) and len(e) == 2 for e in x) and x:
            return {k: conv(v) for k, v in x}
        if isinstance(x, list):
            return [conv(e) for e in x]
        return x

    return json.dumps(conv(pairs_value), separators=(",", ":"), ensure_ascii=False)


def decoded(data_dir: str, table: str) -> list[dict]:
    out = []
    for r in messages(load(data_dir, table)):
        reason, ident, text, time_ms = decode(r["value"])
        out.append({**r, "reason": reason, "id": ident, "text": text, "time_ms": time_ms, "t": ms(r["timestamp"])})
    return out


def window_duplicates(rows: list[dict], window_ms: int, time_key: str = "t") -> set:
    """(partition, offset) of rows dropped by the windowed dedup rule."""
    left = window_ms // 2
    right = window_ms - left
    dropped = set()
    seen: dict = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["offset"], r["partition"])):
        if r["id"] is None:
            continue
        times = seen[r["id"]]
        t = r[time_key]
        i = bisect.bisect_left(times, t - left)
        if i < len(times) and times[i] <= t + right:
            dropped.add((r["partition"], r["offset"]))
        bisect.insort(times, t)
    return dropped


def java_split(line: str | None) -> list[str]:
    if line is None:
        return []
    if line == "":
        return [""]
    if not re.search(r"[A-Za-z0-9_]", line):
        return []
    parts = WORD_SPLIT.split(line)
    return [p for i, p in enumerate(parts) if p != "" or i == 0]


# ---- job models -------------------------------------------------------------

def ARRIVAL(r):
    return (r["offset"], r["partition"])


def good(data_dir: str, table: str) -> list[dict]:
    return [r for r in decoded(data_dir, table) if r["reason"] is None]


def valid(data_dir: str, table: str) -> list[dict]:
    return [r for r in decoded(data_dir, table) if r["reason"] in (None, "null_id")]


def keys_of(rows) -> set:
    return {(r["partition"], r["offset"]) for r in rows}


def late_dedup_drops(rows: list[dict], window_ms=300_000, retention_ms=600_000) -> set:
    left, right = window_ms // 2, window_ms - window_ms // 2
    dropped = set()
    seen: dict = defaultdict(list)
    newest: dict = {}
    for r in sorted(rows, key=ARRIVAL):
        i, t = r["id"], r["t"]
        times = seen[i]
        if times:
            floor_t = max(t - left, newest[i] - retention_ms)
            j = bisect.bisect_left(times, floor_t)
            if j < len(times) and times[j] <= t + right:
                dropped.add((r["partition"], r["offset"]))
        bisect.insort(times, t)
        newest[i] = max(newest.get(i, t), t)
    return dropped


def orphans_store_rule(main: list[dict], errors: list[dict]) -> set:
    first = {}
    for m in main:
        first[m["id"]] = min(first.get(m["id"], m["t"]), m["t"])
    return {(e["partition"], e["offset"]) for e in errors if e["id"] not in first or first[e["id"]] > e["t"]}


def orphans_grace_rule(main: list[dict], errors: list[dict], before=86_400_000, after=3_000) -> set:
    times: dict = defaultdict(list)
    for m in main:
        times[m["id"]].append(m["t"])
    for v in times.values():
        v.sort()
    out = set()
    for e in errors:
        v = times.get(e["id"], [])
        j = bisect.bisect_left(v, e["t"] - before)
        if not (j < len(v) and v[j] <= e["t"] + after):
            out.add((e["partition"], e["offset"]))
    return out


def prev_next(main: list[dict], errors: list[dict]) -> dict:
    times: dict = defaultdict(list)
    for m in main:
        times[m["id"]].append(m["t"])
    for v in times.values():
        v.sort()
    out = {}
    for e in errors:
        v = times.get(e["id"], [])
        j = bisect.bisect_right(v, e["t"])
        prev = e["t"] - v[j - 1] if j > 0 else None
        nxt = v[j] - e["t"] if j < len(v) else None
        out[(e["partition"], e["offset"])] = (prev, nxt)
    return out


def bursts(rows: list[dict], gap=150_000) -> set:
    per: dict = defaultdict(list)
    for r in rows:
        per[r["id"]].append(r["t"])
    out = set()
    for i, ts in per.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > gap:
                out.add((i, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.add((i, start, prev, n))
    return out


def word_tokens(lines: list[dict], lower: bool) -> list[tuple]:
    out = []
    for r in lines:
        v = r["value"]
        if v is None:
            continue
        for pos, w in enumerate(java_split(v.lower() if lower else v)):
            out.append((r["offset"], r["partition"], pos, w))
    return out


def live_series(rows: list[dict], step=300_000, ttl=86_400_000) -> dict:
    per: dict = defaultdict(list)
    for r in rows:
        per[r["id"]].append(r["t"])
    for v in per.values():
        v.sort()
    lo = min(r["t"] for r in rows)
    hi = max(r["t"] for r in rows)
    first = -(-lo // step)
    out = {}
    for b in range(first * step, hi + 1, step):
        n = 0
        for v in per.values():
            j = bisect.bisect_right(v, b)
            if j > 0 and v[j - 1] + ttl >= b:
                n += 1
        out[b] = n
    return out
