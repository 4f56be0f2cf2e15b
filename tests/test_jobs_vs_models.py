"""Each job against a plain-Python model of its rule, on the shared tables
(the regular sample and the one with nulls, repeats and odd values)."""

from collections import Counter, defaultdict
from functools import lru_cache

import brute
import pytest

from tidemark.plans import dedup, events, orphans, store, topics


@lru_cache(maxsize=None)
def model_good(data_dir, table):
    return brute.good(data_dir, table)


@lru_cache(maxsize=None)
def model_decoded(data_dir, table):
    return brute.decoded(data_dir, table)


def pk(rows):
    return {(r.partition, r.offset) for r in rows}


def test_decode_reasons(spark, data_dir):
    from tidemark.plans.common import decoded

    got = {(r.partition, r.offset): (r.reason, r.id, r.text) for r in decoded(spark, data_dir, "feed_records").collect()}
    want = {(r["partition"], r["offset"]): (r["reason"], r["id"], r["text"]) for r in model_decoded(data_dir, "feed_records")}
    assert got == want


def test_dedup_job(spark, data_dir):
    g = model_good(data_dir, "feed_records")
    want = brute.keys_of(g) - brute.window_duplicates(g, 300_000)
    out = dedup.dedup_job(spark, data_dir).collect()
    assert pk(out) == want
    by_key = {(r["partition"], r["offset"]): r for r in g}
    for r in out:
        m = by_key[(r.partition, r.offset)]
        assert r.key == str(m["id"]) and r.value == m["value"]


def test_errors_dedup_job(spark, data_dir):
    g = model_good(data_dir, "feed_errors")
    want = brute.keys_of(g) - brute.window_duplicates(g, 300_000)
    assert pk(dedup.errors_dedup_job(spark, data_dir).collect()) == want


def test_dedup_verdicts_and_summary(spark, data_dir):
    g = model_good(data_dir, "feed_records")
    drops = brute.window_duplicates(g, 300_000)
    got = {(r.partition, r.offset): r.is_duplicate for r in dedup.dedup_verdicts(spark, data_dir).collect()}
    assert got == {k: k in drops for k in brute.keys_of(g)}
    d = model_decoded(data_dir, "feed_records")
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in d:
        row = want[r["partition"]]
        row[0] += 1
        if r["reason"] is not None:
            row[1] += 1
        elif (r["partition"], r["offset"]) in drops:
            row[3] += 1
        else:
            row[2] += 1
    got = {r.partition: [r.messages, r.quarantined, r.kept, r.dropped] for r in dedup.dedup_summary(spark, data_dir).collect()}
    assert got == dict(want)


def test_dedup_null_passthrough(spark, data_dir):
    v = [r for r in model_decoded(data_dir, "feed_records") if r["reason"] in (None, "null_id")]
    want = brute.keys_of(v) - brute.window_duplicates(v, 300_000)
    assert pk(dedup.dedup_null_passthrough(spark, data_dir).collect()) == want


def test_dedup_window_sweep(spark, data_dir):
    g = model_good(data_dir, "feed_records")
    got = {r.window_ms: (r.kept, r.dropped) for r in dedup.dedup_window_sweep(spark, data_dir).collect()}
    for w in dedup.SWEEP_WINDOWS_MS:
        n = len(brute.window_duplicates(g, w))
        assert got[w] == (len(g) - n, n)


def test_dedup_by_payload_time(spark, data_dir):
    g = [r for r in model_good(data_dir, "feed_records") if r["time_ms"] is not None]
    want = brute.keys_of(g) - brute.window_duplicates(g, 300_000, time_key="time_ms")
    assert pk(dedup.dedup_by_payload_time(spark, data_dir).collect()) == want


def test_dedup_late_data(spark, data_dir):
    g = model_good(data_dir, "feed_records")
    want = brute.keys_of(g) - brute.late_dedup_drops(g)
    assert pk(dedup.dedup_late_data(spark, data_dir).collect()) == want


def test_orphan_jobs(spark, data_dir):
    main = model_good(data_dir, "feed_records")
    errs = model_good(data_dir, "feed_errors")
    assert pk(orphans.orphan_errors_job(spark, data_dir).collect()) == brute.orphans_store_rule(main, errs)
    grace = brute.orphans_grace_rule(main, errs)
    assert pk(orphans.orphan_errors_grace_job(spark, data_dir).collect()) == grace
    hourly = Counter()
    for e in errs:
        h = e["t"] // 3_600_000
        hourly[(h, "e")] += 1
        if (e["partition"], e["offset"]) in grace:
            hourly[(h, "o")] += 1
    for r in orphans.orphan_rate_hourly(spark, data_dir).collect():
        h = brute.ms(r.hour) // 3_600_000
        assert (r.errors, r.orphans) == (hourly[(h, "e")], hourly[(h, "o")])
    kept_rows = [e for e in errs if (e["partition"], e["offset"]) in grace]
    want = brute.keys_of(kept_rows) - brute.window_duplicates(kept_rows, 300_000)
    assert pk(orphans.orphan_alerts_dedup(spark, data_dir).collect()) == want


def test_error_match_delay(spark, data_dir):
    main = model_good(data_dir, "feed_records")
    errs = model_good(data_dir, "feed_errors")
    want = brute.prev_next(main, errs)
    got = {(r.partition, r.offset): (r.prev_main_ms, r.next_main_ms) for r in orphans.error_match_delay(spark, data_dir).collect()}
    assert got == want


def test_session_bursts(spark, data_dir):
    g = model_good(data_dir, "feed_records")
    got = {(r.id, brute.ms(r.burst_start), brute.ms(r.burst_end), r.messages) for r in events.session_bursts(spark, data_dir).collect()}
    assert got == brute.bursts(g)


def test_first_latest_and_hot(spark, data_dir):
    g = sorted(model_good(data_dir, "feed_records"), key=brute.ARRIVAL)
    first, last, count = {}, {}, Counter()
    for r in g:
        first.setdefault(r["id"], r)
        last[r["id"]] = r
        count[r["id"]] += 1
    got = {r.id: (r.partition, r.offset, r.messages) for r in events.first_arrivals(spark, data_dir).collect()}
    assert got == {i: (r["partition"], r["offset"], count[i]) for i, r in first.items()}
    got = {r.id: (r.text, r.partition, r.offset, r.versions) for r in events.latest_event_by_id(spark, data_dir).collect()}
    assert got == {i: (r["text"], r["partition"], r["offset"], count[i]) for i, r in last.items()}
    top = sorted(count.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.rank, r.id, r.messages) for r in events.hot_ids(spark, data_dir).orderBy("rank").collect()]
    assert got == [(i + 1, k, v) for i, (k, v) in enumerate(top)]


def test_presence_jobs(spark, data_dir):
    g = sorted(model_good(data_dir, "feed_records"), key=brute.ARRIVAL)
    last = {}
    for r in g:
        last[str(r["id"])] = r["t"] + 86_400_000
    got = {r.key: brute.ms(r.expires_at) for r in store.presence_upsert(spark, data_dir).collect()}
    assert got == last
    now = max(r["t"] for r in g)
    got = {r.key for r in store.presence_expiry(spark, data_dir).collect()}
    assert got == {k for k, v in last.items() if v < now}
    series = brute.live_series(g)
    got = {brute.ms(r.boundary): r.live_keys for r in store.presence_active_series(spark, data_dir).collect()}
    assert got == series


def test_presence_delete(spark, data_dir):
    msgs = sorted(brute.messages(brute.load(data_dir, "feed_records")), key=brute.ARRIVAL)
    state = {}
    for r in msgs:
        if r["key"] is None:
            continue
        if r["value"] is None:
            state.pop(r["key"], None)
        else:
            state[r["key"]] = brute.ms(r["timestamp"]) + 86_400_000
    got = {r.key: brute.ms(r.expires_at) for r in store.presence_delete(spark, data_dir).collect()}
    assert got == state


def test_late_records(spark, data_dir):
    msgs = brute.messages(brute.load(data_dir, "feed_records"))
    want = {}
    by_part = defaultdict(list)
    for r in msgs:
        by_part[r["partition"]].append(r)
    for p, rows in by_part.items():
        top = None
        for r in sorted(rows, key=lambda r: r["offset"]):
            t = brute.ms(r["timestamp"])
            if top is not None and top - t > 600_000:
                want[(p, r["offset"])] = top - t
            top = t if top is None else max(top, t)
    got = {(r.partition, r.offset): r.lag_ms for r in topics.late_records(spark, data_dir).collect()}
    assert got == want


def test_offset_gaps(spark, data_dir):
    want = set()
    for topic, table in (("feed-main", "feed_records"), ("feed-errors", "feed_errors"), ("plain-lines", "line_records")):
        per = defaultdict(set)
        for r in brute.load(data_dir, table):
            per[r["partition"]].add(r["offset"])
        for p, offs in per.items():
            s = sorted(offs)
            for a, b in zip(s, s[1:]):
                if b - a > 1:
                    want.add((topic, p, a + 1, b - 1, b - a - 1))
    got = {(r.topic, r.partition, r.gap_start, r.gap_end, r.missing) for r in topics.offset_gap_report(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("job", ["pipe_job", "replayed_messages", "producer_resends"])
def test_simple_topic_jobs_run(spark, data_dir, job):
    assert getattr(topics, job)(spark, data_dir).count() >= 0
