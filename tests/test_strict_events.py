"""Payloads that only look valid, a live series without a boundary, and a consumer that starts at the log's end."""

import datetime as dt

import pytest

from tidemark.functions.events import decode_events
from tidemark.operators import presence
from tidemark.plans import topics

# Invented payloads: each breaks or stretches one rule of the event format.
CASES = [
    ('{"id":1,"time":"2024-03-01 00:00:59"}', None, 1),
    ('{"id":1,"time":"2024-03-01 00:00:60"}', "bad_time", None),
    ('{"id":1,"time":"2024-03-01 00:00:00\\n"}', "bad_time", None),
    ('{"id":"7\\n"}', "bad_id", None),
    ('{"id":1}{"id":2}', "malformed", None),
    ('{"id":1}}', "malformed", None),
    ('{"id":1} x }', "malformed", None),
    ('{"id":1},{"id":2}', "malformed", None),
    ('{"id":6.99999999999999999999}', None, 6),
    ('{"id":1599999999987650001.000000000000000000001}', None, 1599999999987650001),
    (' {"id":-3.5} \n', None, -3),
    ('{"text":{"id":6.5},"id":7.' + "9" * 45 + "}", None, 7),
    ('{"\\u0069d":7.' + "9" * 45 + "}", None, 7),
    ('{"id":1.5e3}', "bad_id", None),
]


@pytest.mark.parametrize("value, reason, event_id", CASES)
def test_only_exact_payloads_are_valid(spark, value, reason, event_id):
    row = decode_events(spark.createDataFrame([(value,)], "value string")).first()
    assert (row["reason"], row["id"]) == (reason, event_id)


def test_number_as_text_keeps_its_digits(spark):
    rows = spark.createDataFrame([('{"id":1,"text":1.50}',), ('{"id":1,"text":"1.50"}',)], "value string")
    assert [r["text"] for r in decode_events(rows).collect()] == ["1.50", "1.50"]


def test_first_run_from_the_end_commits_it(spark, tmp_path):
    log = lambda n: spark.createDataFrame([(0, i, f"m{i}") for i in range(n)], "partition int, offset long, value string")
    settings = spark.createDataFrame([("g", "t", "latest", None)], "group_id string, topic string, offset_reset string, output_topic string")
    run = lambda n: topics.run_consumer(spark, log(n), settings, str(tmp_path / "commits"), str(tmp_path / "out"), "g", "t")
    assert [run(3), run(6), run(6), run(9)] == [0, 3, 0, 3]
    assert sorted(r["offset"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [3, 4, 5, 6, 7, 8]


def test_series_within_one_step_is_empty(spark):
    times = [(1, dt.datetime(2024, 3, 1, 0, 1)), (2, dt.datetime(2024, 3, 1, 0, 4))]
    assert presence.live_key_series(spark.createDataFrame(times, "id long, timestamp timestamp"), "id").count() == 0
