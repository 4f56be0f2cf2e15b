"""More jobs against plain-Python models and stated error bounds."""

import struct
from collections import Counter, defaultdict
from functools import lru_cache

import brute

from tidemark.functions.events import decode_events
from tidemark.plans import events, store, summaries


@lru_cache(maxsize=None)
def model_decoded(data_dir, table):
    return brute.decoded(data_dir, table)


def good(data_dir, table):
    return [r for r in model_decoded(data_dir, table) if r["reason"] is None]


def test_json_decode_and_quarantine(spark, data_dir):
    d = model_decoded(data_dir, "feed_records")
    valid = {(r["partition"], r["offset"]): (r["id"], r["text"], r["time_ms"]) for r in d if r["reason"] in (None, "null_id")}
    got = {
        (r.partition, r.offset): (r.id, r.text, None if r.time is None else brute.ms(r.time))
        for r in events.json_decode(spark, data_dir).collect()
    }
    assert got == valid
    bad = {(r["partition"], r["offset"]): r["reason"] for r in d if r["reason"] is not None}
    got = {(r.partition, r.offset): r.reason for r in events.json_quarantine(spark, data_dir).collect()}
    assert got == bad


def test_json_error_summary(spark, data_dir):
    want = {}
    for topic, table in (("feed-main", "feed_records"), ("feed-errors", "feed_errors")):
        rows = model_decoded(data_dir, table)
        totals = Counter(r["partition"] for r in rows)
        for (p, reason), n in Counter((r["partition"], r["reason"]) for r in rows if r["reason"]).items():
            want[(topic, p, reason)] = (n, totals[p])
    got = {(r.topic, r.partition, r.reason): (r.messages, r.total) for r in events.json_error_summary(spark, data_dir).collect()}
    assert got == want


def test_publish_round_trip(spark, data_dir):
    g = sorted(good(data_dir, "feed_records"), key=brute.ARRIVAL)
    out = events.publish_events_job(spark, data_dir)
    back = decode_events(out).orderBy("seq").collect()
    assert [r.seq for r in back] == list(range(len(g)))
    for r, m in zip(back, g):
        assert r.partition == 0 and r.key == str(m["id"]) and r.reason is None
        assert (r.id, r.text) == (m["id"], m["text"])
        assert (None if r.time is None else brute.ms(r.time)) == m["time_ms"]
        assert ", " not in r.value[:30] and r.value.startswith('{"id":')


def test_rekey_and_skew(spark, data_dir):
    g = good(data_dir, "feed_records")
    want = {(r["partition"], r["offset"]) for r in g if r["key"] is None or r["key"] != str(r["id"])}
    got = {(r.partition, r.offset) for r in events.rekey_conflicts(spark, data_dir).collect()}
    assert got == want
    v = [r for r in model_decoded(data_dir, "feed_records") if r["reason"] in (None, "null_id") and r["time_ms"] is not None]
    want = {(r["partition"], r["offset"]): r["t"] - r["time_ms"] for r in v}
    got = {(r.partition, r.offset): r.skew_ms for r in events.payload_time_skew(spark, data_dir).collect()}
    assert got == want


def test_ids_across_partitions(spark, data_dir):
    want = {}
    for topic, table in (("feed-main", "feed_records"), ("feed-errors", "feed_errors")):
        parts, n = defaultdict(set), Counter()
        for r in good(data_dir, table):
            parts[r["id"]].add(r["partition"])
            n[r["id"]] += 1
        for i, ps in parts.items():
            if len(ps) >= 2:
                want[(topic, i)] = (len(ps), n[i])
    got = {(r.topic, r.id): (r.partitions, r.messages) for r in events.ids_across_partitions(spark, data_dir).collect()}
    assert got == want


def test_presence_merge(spark, data_dir):
    restored = {r.key: r.expiry_ms for r in store.changelog_restore(spark, data_dir).collect()}
    last = {}
    for r in sorted(good(data_dir, "feed_records"), key=brute.ARRIVAL):
        last[str(r["id"])] = r["t"] + 86_400_000
    want = {k: (v, "restored") for k, v in restored.items()}
    want.update({k: (v, "main") for k, v in last.items()})
    got = {r.key: (r.expiry_ms, r.source) for r in store.presence_merge(spark, data_dir).collect()}
    assert got == want


def _check_heavy(got, exact, n):
    for item, c in exact.items():
        if c >= 0.01 * n:
            assert item in got
        if c < 0.005 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - exact[item]) <= 0.001 * n


def test_approx_distinct_ids(spark, data_dir):
    want = defaultdict(set)
    for topic, table in (("feed-main", "feed_records"), ("feed-errors", "feed_errors")):
        for r in good(data_dir, table):
            want[(topic, r["t"] // 86_400_000)].add(r["id"])
    got = {}
    for r in summaries.approx_distinct_ids(spark, data_dir).collect():
        day = (r.day.toordinal() - 719163)
        got[(r.topic, day)] = r.distinct_ids
    assert set(got) == set(want)
    for k, ids in want.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_approx_delay_quantiles(spark, data_dir):
    main = good(data_dir, "feed_records")
    errs = good(data_dir, "feed_errors")
    values = {
        "skew_ms": [r["t"] - r["time_ms"] for r in model_decoded(data_dir, "feed_records") if r["reason"] in (None, "null_id") and r["time_ms"] is not None],
        "prev_main_ms": [p for p, _ in brute.prev_next(main, errs).values() if p is not None],
    }
    rows = summaries.approx_delay_quantiles(spark, data_dir).collect()
    assert {(r.metric, r.q) for r in rows} == {(m, q) for m in values if values[m] for q in (0.5, 0.9, 0.99)}
    for r in rows:
        vals = values[r.metric]
        rank = sum(1 for v in vals if v <= r.value)
        assert (r.q - 0.01) * len(vals) <= rank <= (r.q + 0.01) * len(vals) + 1


def test_hot_ids_share(spark, data_dir):
    g = good(data_dir, "feed_records")
    rows = events.hot_ids(spark, data_dir).orderBy("rank").collect()
    for r in rows:
        assert abs(r.share - r.messages / len(g)) < 1e-12
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))


def test_quarantine_hourly(spark, data_dir):
    want = Counter()
    for topic, table in (("feed-main", "feed_records"), ("feed-errors", "feed_errors")):
        for r in model_decoded(data_dir, table):
            if r["reason"] is not None:
                want[(topic, r["partition"], r["t"] // 3_600_000, r["reason"])] += 1
    got = {
        (r.topic, r.partition, brute.ms(r.hour) // 3_600_000, r.reason): r.messages
        for r in events.quarantine_hourly(spark, data_dir).collect()
    }
    assert got == dict(want)


def test_results_do_not_depend_on_session_time_zone(spark, data_dir):
    from tidemark.plans import orphans, topics

    def snapshot():
        hours = sorted((r.topic, r.partition, brute.ms(r.hour), r.messages) for r in topics.topic_throughput(spark, data_dir).collect())
        times = sorted((r.partition, r.offset, None if r.time is None else brute.ms(r.time)) for r in events.json_decode(spark, data_dir).collect())
        days = sorted((r.topic, str(r.day), r.distinct_ids) for r in summaries.approx_distinct_ids(spark, data_dir).collect())
        rate = sorted((brute.ms(r.hour), r.errors, r.orphans) for r in orphans.orphan_rate_hourly(spark, data_dir).collect())
        published = sorted(r.value for r in events.publish_events_job(spark, data_dir).collect())
        return hours, times, days, rate, published

    before = spark.conf.get("spark.sql.session.timeZone")
    utc = snapshot()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
