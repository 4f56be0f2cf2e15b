"""Operators on small rows built here, covering the edge cases of each rule."""

import datetime as dt

import brute
import pytest
from pyspark.sql import functions as F

from tidemark.functions.binary import bytes_to_long, long_to_bytes
from tidemark.functions.events import decode_events, encode_event
from tidemark.operators.presence import expired, live_key_series, presence
from tidemark.operators.sessions import bursts
from tidemark.operators.sketches import heavy_hitters, quantiles

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(ms):
    return EPOCH + dt.timedelta(milliseconds=ms)


def since_epoch(value):
    """Milliseconds from EPOCH of a collected (naive, UTC) timestamp."""
    return brute.ms(value) - brute.ms(EPOCH)


def events_df(spark, rows):
    """rows: (id, ms) in arrival order -> offset = position, partition 0."""
    data = [(i, idv, ts(ms)) for i, (idv, ms) in enumerate(rows)]
    return spark.createDataFrame(data, "offset long, id long, timestamp timestamp").withColumn(
        "partition", F.lit(0)
    )


def kept_times(df):
    return sorted((r.id, r.offset) for r in df.where(~F.col("is_duplicate")).collect())


def test_presence_rules(spark):
    def table(rows):
        data = [(i, "k", v, ts(ms)) for i, (ms, v) in enumerate(rows)]
        df = spark.createDataFrame(data, "offset long, key string, value string, timestamp timestamp")
        df = df.withColumn("partition", F.lit(0))
        out = presence(df, "key", ("offset", "partition"), ttl_ms=100_000, deleted=F.col("value").isNull())
        return {r.key: since_epoch(r.expires_at) for r in out.collect()}

    assert table([(0, "a"), (50_000, "a")]) == {"k": 150_000}
    assert table([(50_000, "a"), (0, "a")]) == {"k": 100_000}
    assert table([(0, "a"), (10_000, None)]) == {}
    assert table([(0, "a"), (10_000, None), (20_000, "a")]) == {"k": 120_000}
    df = spark.createDataFrame([(0, "k", ts(0))], "offset long, key string, timestamp timestamp").withColumn(
        "partition", F.lit(0)
    )
    p = presence(df, "key", ("offset", "partition"), ttl_ms=100_000)
    assert expired(p, F.lit(ts(100_000))).count() == 0
    assert expired(p, F.lit(ts(100_001))).count() == 1


def test_bursts_cross_buckets(spark):
    times = [0, 150_000, 300_001, 3_599_000, 3_601_000, 3_751_000, 9_000_000]
    df = spark.createDataFrame([(7, ts(t)) for t in times], "id long, timestamp timestamp")
    out = bursts(df, "id", gap_ms=150_000, bucket_ms=3_600_000)
    got = sorted((since_epoch(r.burst_start), r.messages) for r in out.collect())
    assert got == [(0, 2), (300_001, 1), (3_599_000, 3), (9_000_000, 1)]


def test_live_key_series(spark):
    df = spark.createDataFrame([("a", ts(0)), ("b", ts(299_999)), ("a", ts(600_000))], "id string, timestamp timestamp")
    out = live_key_series(df, "id", step_ms=300_000, ttl_ms=300_000)
    got = {since_epoch(r.boundary): r.live_keys for r in out.collect()}
    # At 600 000 b has expired (299 999 + 300 000 < 600 000); a is live again.
    assert got == {0: 1, 300_000: 2, 600_000: 1}


def test_json_round_trip(spark):
    df = spark.createDataFrame([(10, "10", dt.datetime(2024, 1, 1, 0, 0, 7, 999000, tzinfo=dt.timezone.utc))], "id long, text string, time timestamp")
    encoded = df.select(encode_event("id", "text", "time").alias("value"))
    assert encoded.first().value == '{"id":10,"text":"10","time":"2024-01-01 00:00:07"}'
    back = decode_events(encoded).first()
    assert (back.id, back.text, back.reason) == (10, "10", None)
    assert back.time == dt.datetime(2024, 1, 1, 0, 0, 7)


def test_json_encode_nulls_and_escapes(spark):
    df = spark.createDataFrame([(1, None, None), (2, 'a"b\\c\n\x01é', None)], "id long, text string, time timestamp")
    got = [r.v for r in df.orderBy("id").select(encode_event("id", "text", "time").alias("v")).collect()]
    assert got == ['{"id":1,"text":null,"time":null}', '{"id":2,"text":"a\\"b\\\\c\\n\\u0001é","time":null}']


# Payloads below are made up for the test: each exercises one decoding rule.
PAYLOADS = [
    (None, "null_value", None),
    ("", "blank", None),
    ("  \t", "blank", None),
    ('{"id":1', "malformed", None),
    ("[1]", "malformed", None),
    ('{"id":1} x', "malformed", None),
    ("{'id':1}", "malformed", None),
    ('{"id":1,"lang":"zz"}', "unknown_field", None),
    ('{"id":true}', "bad_id", None),
    ('{"id":"1.5"}', "bad_id", None),
    ('{"id":99999999999999999999}', "bad_id", None),
    ('{"id":7,"time":"2024-02-30 00:00:00"}', "bad_time", None),
    ('{"id":7,"time":"2024-03-01T00:00:00Z"}', "bad_time", None),
    ('{"id":7,"time":5}', "bad_time", None),
    ('{"text":"x"}', "null_id", None),
    ('{"id":null,"time":null}', "null_id", None),
    ('{"id":"7"}', None, 7),
    ('{"id":-7.9}', None, -7),
    ('{"id":1600000000005952478.0}', None, 1600000000005952478),
    ('{ "time": "2024-03-01 00:00:00", "id": 3, "text": {"body": "x"} }', None, 3),
]


def test_decode_reasons(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(PAYLOADS)], "n int, value string")
    got = {r.n: (r.reason, r.id) for r in decode_events(df).collect()}
    assert got == {i: (reason, ident) for i, (_, reason, ident) in enumerate(PAYLOADS)}
    text = decode_events(df.where(F.col("n") == len(PAYLOADS) - 1)).first().text
    assert text == '{"body":"x"}'


def test_long_bytes(spark):
    df = spark.createDataFrame([(258,), (-1,), (0,), (2**63 - 1,)], "n long")
    out = df.select("n", long_to_bytes("n").alias("b")).select("n", "b", bytes_to_long("b").alias("back")).collect()
    for r in out:
        assert len(r.b) == 8 and r.back == r.n
    assert [r.b.hex() for r in out][0] == "0000000000000102"


def test_heavy_hitters_bounds(spark):
    rows = [("hot",)] * 3000 + [("warm",)] * 150 + [("mild",)] * 40 + [(f"w{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "w string").repartition(8)
    n = len(rows)
    got = {r.w: r.estimate for r in heavy_hitters(df, "w").collect()}
    exact = {"hot": 3000, "warm": 150, "mild": 40}
    for w, c in exact.items():
        if c >= 0.01 * n:
            assert w in got and abs(got[w] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert w not in got


def test_quantiles_rank_error(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 1001)], "v long")
    got = {r.q: r.value for r in quantiles(df, "v").collect()}
    for q, v in got.items():
        assert (q - 0.01) * 1000 <= v <= (q + 0.01) * 1000 + 1
    assert quantiles(df.where("v < 0"), "v").count() == 0


def test_decode_fail_mode_and_rekey(spark):
    from tidemark.functions.events import rekey
    from tidemark.sources.records import partition_by_key

    good = spark.createDataFrame([("x", '{"id":5}'), ("y", '{"text":"no id"}')], "key string, value string")
    ok = decode_events(good, on_error="fail")
    assert sorted((r.id or 0, r.reason or "") for r in ok.collect()) == [(0, "null_id"), (5, "")]
    # A truncated payload, made up for the test.
    bad = spark.createDataFrame([("z", '{"id":')], "key string, value string")
    with pytest.raises(Exception):
        decode_events(bad, on_error="fail").collect()
    keyed = partition_by_key(rekey(decode_events(good), "id"), 4)
    assert sorted((r.key or "", r.value) for r in keyed.collect()) == [("", '{"text":"no id"}'), ("5", '{"id":5}')]
