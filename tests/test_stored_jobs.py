"""Jobs with stored tables, repaired payloads and triage reports against plain-Python models."""

import datetime as dt
import json
import os
import re
import shutil
from collections import Counter, defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from tidemark.functions.hashing import keyed_partition
from tidemark.plans import dedup, events, orphans, publish, resume, store

DAY, GRACE = 86_400_000, 3_000


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def main(odd):
    return sorted(brute.good(odd, "feed_records"), key=brute.ARRIVAL)


@pytest.fixture(scope="module")
def errors(odd):
    return brute.good(odd, "feed_errors")


def millis(t):
    return None if t is None else round(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def by_id(rows):
    out = defaultdict(list)
    for r in rows:
        out[r["id"]].append(r)
    return out


def murmur2(data):
    """The hash of keyed producers, byte by byte."""
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = 0x9747B28C ^ len(data)
    for i in range(0, len(data) - 3, 4):
        k = int.from_bytes(data[i : i + 4], "little") * m & mask
        h = (h * m & mask) ^ ((k ^ k >> 24) * m & mask)
    rest = data[len(data) // 4 * 4 :]
    if rest:
        h = (h ^ int.from_bytes(rest, "little")) * m & mask
    h = (h ^ h >> 13) * m & mask
    return h ^ h >> 15


def test_keys_go_where_keyed_producers_send_them(spark):
    keys = ["21", "10", "1599999999987650001", "", "a", "ab", "abc", "é€😀", "-9223372036854775808"]
    rows = spark.createDataFrame([(k,) for k in keys], "key string").select("key", keyed_partition("key", 32).alias("p")).collect()
    assert {r["key"]: r["p"] for r in rows} == {k: (murmur2(k.encode()) & 0x7FFFFFFF) % 32 for k in keys}
    assert [r["p"] for r in rows[:3]] == [12, 30, 9]


def test_published_topic_has_no_gaps_and_a_rerun_adds_nothing(spark, odd, tmp_path):
    feed = dedup.dedup_job(spark, odd).persist()
    early = feed.where("offset < 3700000")
    path = str(tmp_path / "topic")
    publish.publish_keyed(early, path)
    topic = publish.publish_keyed(feed, path).collect()
    assert publish.publish_keyed(feed, path).count() == len(topic)
    want = {(r["partition"], r["offset"]): (r["key"], r["value"], r["timestamp"]) for r in feed.collect()}
    assert {(r["source_partition"], r["source_offset"]): (r["key"], r["value"], r["timestamp"]) for r in topic} == want
    offsets = defaultdict(list)
    for r in sorted(topic, key=lambda r: r["offset"]):
        assert r["partition"] == (murmur2(r["key"].encode()) & 0x7FFFFFFF) % 32
        offsets[r["partition"]].append(r)
    assert all([r["offset"] for r in rows] == list(range(len(rows))) for rows in offsets.values())
    once = publish.clean_topic_publish_job(spark, odd).collect()
    for rows in by_id([r.asDict() | {"id": r["partition"]} for r in once]).values():
        rows.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in rows] == list(range(len(rows)))
        assert rows == sorted(rows, key=lambda r: (r["source_offset"], r["source_partition"]))


def repaired(value):
    """A plain reading of the two repairs, for values that are JSON objects."""
    fields = {k: v for k, v in json.loads(value, parse_float=lambda s: "not whole:" + s).items() if k in ("id", "text", "time")}
    time = fields.get("time")
    if isinstance(time, int) and not isinstance(time, bool) and -62_135_596_800 <= time <= 253_402_300_799:
        fields["time"] = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=time)).strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(time, str) and re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", time):
        fields["time"] = time[:10] + " " + time[11:19]
    again = json.dumps(fields, ensure_ascii=False).replace('"not whole:', '"').replace("\u2028", "\\u2028")
    reason, event_id, _, time_ms = brute.decode(again)
    return None if reason else (event_id, time_ms)


def test_repaired_messages_are_good_events(spark, odd):
    rows = events.quarantine_repair_job(spark, odd)
    found = rows.collect()
    assert Counter(r["topic"] for r in found) == {
        topic: sum(r["reason"] is not None for r in brute.decoded(odd, table)) for topic, table in (("feed-main", "feed_records"), ("feed-errors", "feed_errors"))
    }
    for r in found:
        want = None if r["reason"] in ("null_value", "blank", "malformed") else repaired(r["value"])
        reason, event_id, _, time_ms = brute.decode(r["repaired"]) if r["repaired"] else (None,) * 4
        assert reason is None and (None if event_id is None else (event_id, time_ms)) == want, r
    assert sum(r["repaired"] is not None for r in found) > 50


def test_payload_shapes(spark, odd):
    names = {type(None): "null", bool: "boolean", int: "number", float: "number", str: "string", dict: "object", list: "array"}
    want = Counter()
    for topic, table in (("feed-main", "feed_records"), ("feed-errors", "feed_errors")):
        for r in brute.decoded(odd, table):
            shape = "none"
            if r["reason"] not in ("null_value", "blank", "malformed"):
                shape = "{" + ",".join(f"{k}:{names[type(v)]}" for k, v in sorted(json.loads(r["value"]).items())) + "}"
            want[topic, shape] += 1
    assert {(r["topic"], r["shape"]): r["messages"] for r in events.payload_shapes(spark, odd).collect()} == want


def test_shape_of_unusual_objects(spark):
    values = ['{}', '{"b":1,"a":null,"b":"x"}', '{"\\u0061!":[1],"a":{"c":2}}', '{"A":true,"a":1e5}']
    rows = spark.createDataFrame([(v,) for v in values], "value string").select(events.json_shape("value").alias("s")).collect()
    assert [r["s"] for r in rows] == ["{}", "{a:null,b:string}", "{a:object,a!:array}", "{A:boolean,a:number}"]


def test_backfill_turns_the_old_feed_into_the_new_one(spark, odd, main):
    changes = {(r["partition"], r["offset"]): r for r in dedup.repair_backfill_job(spark, odd).collect()}
    mended = [r.asDict() | {"t": millis(r["timestamp"])} for r in events.quarantine_repair_job(spark, odd).where("topic = 'feed-main' and repaired is not null").collect()]
    every = main + [r | {"id": brute.decode(r["repaired"])[1]} for r in mended]
    old = brute.keys_of(main) - brute.window_duplicates(main, 300_000)
    new = brute.keys_of(every) - brute.window_duplicates(every, 300_000)
    assert {k for k, r in changes.items() if r["action"] == "add"} == new - old
    assert {k for k, r in changes.items() if r["action"] == "withdraw"} == old - new
    values = {(r["partition"], r["offset"]): r["value"] for r in main} | {(r["partition"], r["offset"]): r["repaired"] for r in mended}
    assert all(r["value"] == values[k] for k, r in changes.items())


def test_errors_with_their_main_event(spark, odd, main, errors):
    of_id, found = by_id(main), {(r["partition"], r["offset"]): r for r in orphans.error_context_job(spark, odd).collect()}
    assert found.keys() == brute.keys_of(errors)
    for e in errors:
        near = [m for m in of_id[e["id"]] if e["t"] - DAY <= m["t"] <= e["t"] + GRACE]
        best = max(near, key=lambda m: (m["t"], m["offset"], m["partition"]), default=None)
        r = found[e["partition"], e["offset"]]
        want = (best["partition"], best["offset"], best["text"]) if best else (None,) * 3
        assert (r["main_partition"], r["main_offset"], r["main_text"]) == want and r["error_text"] == e["text"]


def test_causes_of_orphans(spark, odd, main, errors):
    mended = [r.asDict() | {"t": millis(r["timestamp"]), "id": brute.decode(r["repaired"])[1]} for r in events.quarantine_repair_job(spark, odd).where("topic = 'feed-main' and repaired is not null").collect()]
    of_id, orphan = by_id(main + mended), brute.orphans_grace_rule(main, errors)
    found = {(r["partition"], r["offset"]): (r["cause"], r["main_partition"], r["main_offset"], r["delay_ms"]) for r in orphans.orphan_cause_job(spark, odd).collect()}
    want = {}
    for e in errors:
        if (e["partition"], e["offset"]) not in orphan:
            continue
        delays = [(m["t"] - e["t"], m) for m in of_id[e["id"]]]
        for cause, fits in (("quarantined", lambda d: -DAY <= d <= GRACE), ("late", lambda d: d > GRACE), ("expired", lambda d: d < -DAY)):
            fitting = [(-abs(d), d, m["offset"], m["partition"]) for d, m in delays if fits(d)]
            if fitting:
                _, delay, offset, partition = max(fitting)
                want[e["partition"], e["offset"]] = cause, partition, offset, delay
                break
        else:
            want[e["partition"], e["offset"]] = "never_came", None, None, None
    assert found == want


def test_incidents_of_orphans(spark, odd, main, errors):
    of_id, orphan, want = by_id(main), brute.orphans_grace_rule(main, errors), []
    for event_id, rows in by_id(e for e in errors if (e["partition"], e["offset"]) in orphan).items():
        rows.sort(key=lambda e: (e["t"], e["offset"], e["partition"]))
        times = sorted(m["t"] for m in of_id[event_id])
        incidents = []
        for e in rows:
            if not incidents or any(incidents[-1][-1]["t"] < t < e["t"] for t in times):
                incidents.append([])
            incidents[-1].append(e)
        want += [(event_id, i[0]["t"], i[-1]["t"], len(i), i[-1]["text"], next((t for t in times if t > i[-1]["t"]), None)) for i in incidents]
    found = orphans.orphan_incident_job(spark, odd).collect()
    assert Counter((r["id"], millis(r["opened_at"]), millis(r["last_error_at"]), r["errors"], r["last_text"], millis(r["resolved_at"])) for r in found) == Counter(want)


def versions_of(main):
    want = {}
    for event_id, rows in by_id(main).items():
        versions = []
        for r in rows:
            payload = r["text"], r["time_ms"]
            if not versions or versions[-1]["payload"] != payload:
                if versions:
                    versions[-1]["to"] = r["t"]
                versions.append({"payload": payload, "at": (r["partition"], r["offset"]), "from": r["t"], "to": None, "n": 0})
            versions[-1]["n"] += 1
        want |= {(event_id, i): tuple(v.values()) for i, v in enumerate(versions, 1)}
    return want


def history_rows(df):
    return {(r["id"], r["version"]): ((r["text"], millis(r["time"])), (r["partition"], r["offset"]), millis(r["valid_from"]), millis(r["valid_to"]), r["messages"]) for r in df.collect()}


def test_restarted_orphan_job(spark, odd, main, errors, tmp_path):
    """Part of the input first, then all of it: together as one run over all, and nothing on a third run."""
    from tidemark.plans import topics

    starts = {(r["topic"], r["partition"]): r["start_offset"] for r in topics.topic_resume(spark, odd).where("group_id = 'orphan-app'").collect()}
    known = {r["key"] for r in store.changelog_restore(spark, odd).collect()}
    unread = lambda rows, topic: [r for r in rows if r["offset"] >= starts[topic, r["partition"]]]
    first = {}
    for m in unread(main, "feed-main"):
        first[m["id"]] = min(first.get(m["id"], m["t"]), m["t"])
    want = {(e["partition"], e["offset"]) for e in unread(errors, "feed-errors") if str(e["id"]) not in known and first.get(e["id"], e["t"] + 1) > e["t"]}
    app = resume.OrphanApp(spark, odd, str(tmp_path / "app"))
    assert app.run() == len(want) == len({(r["partition"], r["offset"]) for r in app.orphans().collect()} & want)
    writes = spark.read.parquet(str(tmp_path / "app" / "changelog")).collect()
    assert len(writes) == len(unread(main, "feed-main"))
    assert all(int.from_bytes(r["value"], "big") == millis(r["timestamp"]) + 86_400 for r in writes)
    assert app.run() == 0 and app.orphans().count() == len(want)
    assert resume.orphan_resume_job(spark, odd).count() == len(want)
    # Without its last step, a run counts as not made and is made again.
    shutil.rmtree(tmp_path / "app" / "commits")
    assert app.run() == len(want) and app.orphans().count() == len(want)
