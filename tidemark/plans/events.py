"""Event-table jobs over the main and error topics: decoding, quarantine,
publishing, rekeying checks and per-id summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.events import decode_events, encode_event, json_shape, repair_events
from tidemark.functions.timecols import utc_hour
from tidemark.operators.ordered import running_count
from tidemark.operators.presence import last_by_arrival
from tidemark.operators.sessions import bursts
from tidemark.plans.common import (
    DECODED_EVENTS_SQL,
    ERRORS_TABLE,
    MAIN_TABLE,
    decoded,
    good_events,
    quarantined,
    shared,
    valid_events,
)
from tidemark.sources.records import distinct_messages, read_table

ARRIVAL = ("offset", "partition")
# Partitions of the target topic when publishing (the producer writes to one).
PUBLISH_PARTITIONS = 1
HOT_ID_COUNT = 20
EVENT_TOPICS = (("feed-main", MAIN_TABLE), ("feed-errors", ERRORS_TABLE))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed events of the main topic, envelope columns kept; valid payloads only."""
    valid = valid_events(spark, data_dir, MAIN_TABLE, keep=["partition", "offset", "timestamp", "id", "text", "time"])
    return valid.select("partition", "offset", "timestamp", "id", "text", "time")


def json_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-topic messages that cannot enter the event jobs, with the first reason."""
    return quarantined(spark, data_dir, MAIN_TABLE)


def quarantine_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages of both event topics, repaired where it is clear what the event should be."""
    parts = [repair_events(quarantined(spark, data_dir, table)).withColumn("topic", F.lit(topic)) for topic, table in EVENT_TOPICS]
    return parts[0].unionByName(parts[1]).select("topic", "partition", "offset", "timestamp", "key", "value", "reason", "repaired")


def payload_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON shapes that producers send to both event topics, with first and last sighting.

    A new shape is the first sign of a changed producer.
    """
    parts = []
    for topic, table in EVENT_TOPICS:
        rows = decode_events(read_table(spark, data_dir, table).select("value", "partition", "offset", "timestamp"))
        no_object = F.col("reason").isin("null_value", "blank", "malformed")
        shape = F.when(F.coalesce(no_object, F.lit(False)), "none").otherwise(json_shape("value"))
        seen = distinct_messages(rows.select("partition", "offset", "timestamp", shape.alias("shape"), F.col("reason").isNull().alias("_good")))
        parts.append(seen.withColumn("topic", F.lit(topic)))
    return parts[0].unionByName(parts[1]).groupBy("topic", "shape").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("_good").alias("good"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )


def json_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages per topic partition and reason, with the partition total."""
    parts = []
    for topic, table in EVENT_TOPICS:
        d = decoded(spark, data_dir, table, ["value", "partition", "offset"], keep=["partition", "offset", "reason"])
        parts.append(d.select(F.lit(topic).alias("topic"), "partition", "reason"))
    every = parts[0].unionByName(parts[1])
    # One aggregate over the decoded messages; both outputs derive from its
    # (small) result, so each payload is decoded once.
    per_reason = every.groupBy("topic", "partition", "reason").agg(F.count(F.lit(1)).alias("messages"))
    totals = per_reason.groupBy("topic", "partition").agg(F.sum("messages").alias("total"))
    bad = per_reason.where(F.col("reason").isNotNull())
    return bad.join(totals, ["topic", "partition"]).select(
        "topic", "partition", "reason", "messages", F.col("total").cast("long").alias("total")
    )


def publish_events(events: DataFrame, partitions: int = PUBLISH_PARTITIONS) -> DataFrame:
    """Records to publish an event table: ``seq`` = 0-based position in arrival
    order, ``partition`` = seq mod N, key = id as text, value = JSON form."""
    if partitions < 1:
        raise ValueError("a topic has at least one partition")
    numbered = running_count(events, [], list(ARRIVAL), "_n")
    seq = (F.col("_n") - 1).cast("long")
    return numbered.select(
        seq.alias("seq"),
        F.pmod(seq, F.lit(partitions)).cast("int").alias("partition"),
        F.col("id").cast("string").alias("key"),
        encode_event("id", "text", "time").alias("value"),
    )


def publish_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the good main-topic events to a one-partition topic."""
    good = good_events(spark, data_dir, MAIN_TABLE, keep=["id", "text", "time", "offset", "partition"])
    return publish_events(good)


def rekey_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good main-topic messages whose key is not the decimal text of their id."""
    good = good_events(spark, data_dir, MAIN_TABLE, ["key", "value", "partition", "offset"], keep=["key", "id", "partition", "offset"])
    conflict = F.col("key").isNull() | (F.col("key") != F.col("id").cast("string"))
    return good.where(conflict).select("partition", "offset", "key", "id")


def payload_time_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record time minus payload time, in ms, per valid message with a time."""
    valid = valid_events(spark, data_dir, MAIN_TABLE, keep=["partition", "offset", "id", "timestamp", "time"])
    valid = valid.where(F.col("time").isNotNull())
    skew = F.unix_millis("timestamp") - F.unix_millis("time")
    return valid.select("partition", "offset", "id", skew.alias("skew_ms"))


def first_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: its first-arriving good message and how many good messages carry it."""
    good = good_events(spark, data_dir, MAIN_TABLE, keep=["id", "partition", "offset", "timestamp"])
    order = F.struct(*ARRIVAL)
    first = good.groupBy("id").agg(
        F.min_by(F.struct("partition", "offset", "timestamp"), order).alias("_f"),
        F.count(F.lit(1)).alias("messages"),
    )
    return first.select("id", "_f.partition", "_f.offset", "_f.timestamp", "messages")


def latest_event_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: the payload of its last-arriving good message, and its version count."""
    good = good_events(spark, data_dir, MAIN_TABLE, keep=["id", "text", "time", "partition", "offset", "timestamp"])
    fields = {c: F.col(c) for c in ("text", "time", "partition", "offset", "timestamp")}
    return last_by_arrival(good, "id", ARRIVAL, fields, count_as="versions")


def hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty ids with the most good main-topic messages, with their share."""
    good = shared(good_events(spark, data_dir, MAIN_TABLE, ["value", "partition", "offset"], keep=["id", "partition", "offset"]))
    total = good.select(F.count(F.lit(1))).scalar()
    counts = good.groupBy("id").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.desc("messages"), F.asc("id")).limit(HOT_ID_COUNT)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("messages"), F.asc("id"))).cast("int")
    )
    return ranked.select("rank", "id", "messages", (F.col("messages") / total).cast("double").alias("share"))


def ids_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose good messages sit in more than one partition of their topic."""
    parts = []
    for topic, table in EVENT_TOPICS:
        g = good_events(spark, data_dir, table, ["value", "partition", "offset"], keep=["id", "partition", "offset"])
        parts.append(g.select(F.lit(topic).alias("topic"), "id", "partition"))
    every = parts[0].unionByName(parts[1])
    per_partition = every.groupBy("topic", "id", "partition").agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_partition.groupBy("topic", "id").agg(
        F.count(F.lit(1)).cast("int").alias("partitions"), F.sum("_n").cast("long").alias("messages")
    )
    return per_id.where(F.col("partitions") >= 2)


def session_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: bursts of good main-topic messages no more than 150 s apart."""
    good = good_events(spark, data_dir, MAIN_TABLE, keep=["id", "partition", "offset", "timestamp"])
    return bursts(good, "id", "timestamp", gap_ms=150_000)


def quarantine_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined messages per event topic, partition, UTC hour and reason,
    to see when a producer started sending bad payloads."""
    parts = []
    for topic, table in EVENT_TOPICS:
        d = decoded(spark, data_dir, table, ["value", "partition", "offset", "timestamp"], keep=["partition", "offset", "timestamp", "reason"])
        parts.append(d.where(F.col("reason").isNotNull()).select(F.lit(topic).alias("topic"), "partition", "timestamp", "reason"))
    bad = parts[0].unionByName(parts[1])
    return bad.groupBy("topic", "partition", utc_hour("timestamp").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


# Reference SQL (DuckDB dialect) stating what each job returns.
JSON_QUARANTINE_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
SELECT partition, "offset", timestamp, key, value, reason FROM decoded_events WHERE reason IS NOT NULL
"""

REKEY_CONFLICTS_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
SELECT partition, "offset", key, id FROM good WHERE key IS NULL OR key <> CAST(id AS VARCHAR)
"""

FIRST_ARRIVALS_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
SELECT id, partition, "offset", timestamp, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset", partition) AS rn,
         count(*) OVER (PARTITION BY id) AS messages FROM good) WHERE rn = 1
"""

HOT_IDS_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
, c AS (SELECT id, count(*) AS messages FROM good GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, id) AS INTEGER) AS rank, id, messages,
       messages / (SELECT count(*) FROM good) AS share
FROM c ORDER BY messages DESC, id LIMIT 20
"""

JSON_ERROR_SUMMARY_SQL = (
    "WITH "
    + DECODED_EVENTS_SQL.format(table="feed_records", p="m_")
    + ", "
    + DECODED_EVENTS_SQL.format(table="feed_errors", p="e_")
    + """
, d AS (SELECT 'feed-main' AS topic, partition, reason FROM m_decoded_events
        UNION ALL SELECT 'feed-errors', partition, reason FROM e_decoded_events),
t AS (SELECT topic, partition, count(*) AS total FROM d GROUP BY topic, partition)
SELECT topic, partition, reason, count(*) AS messages, any_value(total) AS total
FROM d JOIN t USING (topic, partition) WHERE reason IS NOT NULL
GROUP BY topic, partition, reason
"""
)

IDS_ACROSS_PARTITIONS_SQL = (
    "WITH "
    + DECODED_EVENTS_SQL.format(table="feed_records", p="m_")
    + ", "
    + DECODED_EVENTS_SQL.format(table="feed_errors", p="e_")
    + """
, g AS (SELECT 'feed-main' AS topic, id, partition FROM m_good UNION ALL SELECT 'feed-errors', id, partition FROM e_good)
SELECT topic, id, CAST(count(DISTINCT partition) AS INTEGER) AS partitions, count(*) AS messages
FROM g GROUP BY topic, id HAVING count(DISTINCT partition) >= 2
"""
)

PAYLOAD_TIME_SKEW_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
SELECT partition, "offset", id, t - time_ms AS skew_ms
FROM decoded_events WHERE (reason IS NULL OR reason = 'null_id') AND time_ms IS NOT NULL
"""

SESSION_BURSTS_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
, s AS (SELECT id, t, CASE WHEN t - lag(t) OVER (PARTITION BY id ORDER BY t) <= 150000 THEN 0 ELSE 1 END AS new FROM good),
b AS (SELECT id, t, sum(new) OVER (PARTITION BY id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst FROM s)
SELECT id, to_timestamp(min(t) / 1000) AS burst_start, to_timestamp(max(t) / 1000) AS burst_end, count(*) AS messages
FROM b GROUP BY id, burst
"""

LATEST_EVENT_BY_ID_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
, g AS (SELECT *, CASE WHEN json_type(value, '$.text') = 'VARCHAR' THEN json_extract_string(value, '$.text')
                       WHEN json_type(value, '$.text') IS NULL OR json_type(value, '$.text') = 'NULL' THEN NULL
                       ELSE json_extract(value, '$.text')::VARCHAR END AS text
        FROM good)
SELECT id, text, make_timestamp(time_ms * 1000)::TIMESTAMPTZ AS time, partition, "offset", timestamp, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, partition DESC) AS rn,
         count(*) OVER (PARTITION BY id) AS versions FROM g) WHERE rn = 1
"""

JSON_DECODE_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
SELECT partition, "offset", timestamp, id,
       CASE WHEN json_type(value, '$.text') = 'VARCHAR' THEN json_extract_string(value, '$.text')
            WHEN json_type(value, '$.text') IS NULL OR json_type(value, '$.text') = 'NULL' THEN NULL
            ELSE json_extract(value, '$.text')::VARCHAR END AS text,
       make_timestamp(time_ms * 1000)::TIMESTAMPTZ AS time
FROM decoded_events WHERE reason IS NULL OR reason = 'null_id'
"""

QUARANTINE_HOURLY_SQL = (
    "WITH "
    + DECODED_EVENTS_SQL.format(table="feed_records", p="m_")
    + ", "
    + DECODED_EVENTS_SQL.format(table="feed_errors", p="e_")
    + """
, d AS (SELECT 'feed-main' AS topic, partition, t, reason FROM m_decoded_events
        UNION ALL SELECT 'feed-errors', partition, t, reason FROM e_decoded_events)
SELECT topic, partition, to_timestamp((t // 3600000) * 3600) AS hour, reason, count(*) AS messages
FROM d WHERE reason IS NOT NULL GROUP BY topic, partition, hour, reason
"""
)

PUBLISH_EVENTS_JOB_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
, g AS (SELECT *, CASE WHEN json_type(value, '$.text') = 'VARCHAR' THEN json_extract_string(value, '$.text')
                       WHEN json_type(value, '$.text') IS NULL OR json_type(value, '$.text') = 'NULL' THEN NULL
                       ELSE json_extract(value, '$.text')::VARCHAR END AS text
        FROM good)
SELECT row_number() OVER (ORDER BY "offset", partition) - 1 AS seq, 0 AS partition, CAST(id AS VARCHAR) AS key,
       CAST(to_json({'id': id, 'text': text,
                     'time': strftime(make_timestamp(time_ms * 1000), '%Y-%m-%d %H:%M:%S')}) AS VARCHAR) AS value
FROM g
"""
