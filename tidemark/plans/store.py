"""Presence store jobs: the id -> expiry table kept by the orphan job.

The store maps an event id (as decimal text) to an expiry time. Its
changelog topic records every write in partition/offset order; tombstones
(null values) delete. Values are 8-byte big-endian epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.binary import bytes_to_long
from tidemark.operators.presence import DAY_MS, expired, last_by_arrival, live_key_series, presence
from tidemark.plans.common import CHANGELOG_TABLE, DECODED_EVENTS_SQL, MAIN_TABLE, good_events, messages, shared

ARRIVAL = ("offset", "partition")
# The store adds this many ms to a record time (its own arithmetic: 86.4 s
# read as milliseconds on top of a 24 h intent, written as 86,400,000 ms).
STORE_EXPIRY_ADD_MS = 86_400_000
# Changelog retention of the compact,delete policy: 48 hours.
CHANGELOG_RETENTION_MS = 172_800_000


def _keyed_good(spark: SparkSession, data_dir: str) -> DataFrame:
    good = good_events(spark, data_dir, MAIN_TABLE, keep=["id", "partition", "offset", "timestamp"])
    return shared(good.withColumn("key", F.col("id").cast("string")))


def presence_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id seen on the main topic: last arrival's record time plus 24 h."""
    return presence(_keyed_good(spark, data_dir), "key", ARRIVAL, ttl_ms=DAY_MS)


def presence_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence over message keys as stored: a null value deletes, a later value restores."""
    msgs = messages(spark, data_dir, MAIN_TABLE, ["key", "value", "partition", "offset", "timestamp"])
    return presence(msgs, "key", ARRIVAL, ttl_ms=DAY_MS, deleted=F.col("value").isNull())


def presence_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose presence has expired as of the topic's latest good record time."""
    keyed = _keyed_good(spark, data_dir)
    now = keyed.select(F.max("timestamp")).scalar()
    return expired(presence(keyed, "key", ARRIVAL, ttl_ms=DAY_MS), now)


def presence_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live ids at every five-minute boundary of the main topic, 24 h time-to-live."""
    good = good_events(spark, data_dir, MAIN_TABLE, keep=["id", "partition", "offset", "timestamp"])
    return live_key_series(good.select("id", "timestamp"), "id", "timestamp", 300_000, DAY_MS)


def restore_store(changelog: DataFrame) -> DataFrame:
    """``key, expiry_ms, expires_at`` of the store rebuilt from its changelog.

    Per (key, partition) the write with the largest offset wins; a key found
    in several partitions takes the partition whose last write is latest
    (ties to the larger partition); a tombstone leaves the key absent.
    """
    per_partition = changelog.groupBy("key", "partition").agg(
        F.max_by(F.struct("value", "timestamp"), "offset").alias("_w")
    )
    per_key = per_partition.groupBy("key").agg(
        F.max_by(F.col("_w.value"), F.struct(F.col("_w.timestamp"), F.col("partition"))).alias("_v")
    )
    present = per_key.where(F.col("_v").isNotNull())
    ms = bytes_to_long("_v")
    return present.select("key", ms.alias("expiry_ms"), F.timestamp_millis(ms).alias("expires_at"))


def changelog_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the orphan job's id store from its changelog topic."""
    log = messages(spark, data_dir, CHANGELOG_TABLE, ["key", "value", "partition", "offset", "timestamp"])
    return restore_store(log)


def changelog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog: latest write per key and partition, then drop
    writes more than 48 h older than the partition's newest write."""
    log = messages(spark, data_dir, CHANGELOG_TABLE, ["key", "value", "partition", "offset", "timestamp"])
    newest = log.groupBy("partition").agg(F.max(F.unix_millis("timestamp")).alias("_newest"))
    latest = log.groupBy("partition", "key").agg(
        F.max_by(F.struct("value", "offset", "timestamp"), "offset").alias("_w")
    )
    kept = latest.join(newest, "partition").where(
        F.col("_newest") - F.unix_millis(F.col("_w.timestamp")) <= F.lit(CHANGELOG_RETENTION_MS)
    )
    return kept.select("key", F.col("_w.value").alias("value"), "partition", F.col("_w.offset").alias("offset"), F.col("_w.timestamp").alias("timestamp"))


def merge_into_store(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Next store state: ``updates`` (key, expiry_ms) overwrite, other keys stay.

    Adds ``source`` = 'main' for keys set by an update, else 'restored'.
    """
    u = updates.select("key", F.col("expiry_ms").alias("_new"))
    s = store.select("key", F.col("expiry_ms").alias("_old"))
    merged = s.join(u, "key", "full_outer")
    return merged.select(
        "key",
        F.coalesce("_new", "_old").alias("expiry_ms"),
        F.when(F.col("_new").isNotNull(), F.lit("main")).otherwise(F.lit("restored")).alias("source"),
    )


def presence_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert good main-topic messages into the store restored from its changelog."""
    store = changelog_restore(spark, data_dir)
    keyed = _keyed_good(spark, data_dir)
    last = last_by_arrival(keyed, "key", ARRIVAL, {"_t": F.col("timestamp")})
    updates = last.select("key", (F.unix_millis("_t") + F.lit(STORE_EXPIRY_ADD_MS)).alias("expiry_ms"))
    return merge_into_store(store, updates)


# Reference SQL (DuckDB dialect) stating what each job returns.
PRESENCE_DELETE_SQL = """
WITH m AS (SELECT DISTINCT key, value, partition, "offset", timestamp FROM feed_records WHERE key IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) AS rn
                     FROM m) WHERE rn = 1)
SELECT key, timestamp + INTERVAL 24 HOUR AS expires_at FROM l WHERE value IS NOT NULL
"""

CHANGELOG_RESTORE_SQL = """
WITH w AS (SELECT DISTINCT key, value, partition, "offset", timestamp FROM expiry_changelog),
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, partition ORDER BY "offset" DESC) AS rn
                      FROM w) WHERE rn = 1),
lk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC) AS rk
                      FROM lp) WHERE rk = 1)
SELECT key, CAST(('0x' || hex(value)) AS BIGINT) AS expiry_ms,
       to_timestamp(0) + to_milliseconds(CAST(('0x' || hex(value)) AS BIGINT)) AS expires_at
FROM lk WHERE value IS NOT NULL
"""

CHANGELOG_COMPACT_SQL = """
WITH w AS (SELECT DISTINCT key, value, partition, "offset", timestamp FROM expiry_changelog),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) AS rn
                     FROM w) WHERE rn = 1),
mx AS (SELECT partition, max(epoch_us(timestamp) // 1000) AS newest FROM w GROUP BY partition)
SELECT key, value, partition, "offset", timestamp
FROM l JOIN mx USING (partition) WHERE newest - epoch_us(timestamp) // 1000 <= 172800000
"""

PRESENCE_UPSERT_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
SELECT CAST(id AS VARCHAR) AS key, timestamp + INTERVAL 24 HOUR AS expires_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, partition DESC) AS rn FROM good) WHERE rn = 1
"""

PRESENCE_EXPIRY_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
SELECT CAST(id AS VARCHAR) AS key, timestamp + INTERVAL 24 HOUR AS expires_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, partition DESC) AS rn FROM good) WHERE rn = 1
  AND timestamp + INTERVAL 24 HOUR < (SELECT max(timestamp) FROM good)
"""

PRESENCE_MERGE_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
, w AS (SELECT DISTINCT key, value, partition, "offset", timestamp FROM expiry_changelog),
lp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key, partition ORDER BY "offset" DESC) AS rn
                      FROM w) WHERE rn = 1),
lk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY timestamp DESC, partition DESC) AS rk
                      FROM lp) WHERE rk = 1),
restored AS (SELECT key, CAST(('0x' || hex(value)) AS BIGINT) AS expiry_ms FROM lk WHERE value IS NOT NULL),
upd AS (SELECT CAST(id AS VARCHAR) AS key, t + 86400000 AS expiry_ms FROM (
          SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, partition DESC) AS rn FROM good) WHERE rn = 1)
SELECT coalesce(u.key, r.key) AS key, coalesce(u.expiry_ms, r.expiry_ms) AS expiry_ms,
       CASE WHEN u.key IS NOT NULL THEN 'main' ELSE 'restored' END AS source
FROM restored r FULL OUTER JOIN upd u ON r.key = u.key
"""

PRESENCE_ACTIVE_SERIES_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
, b AS (SELECT unnest(generate_series(CAST(ceil(min(t) / 300000) AS BIGINT), CAST(floor(max(t) / 300000) AS BIGINT))) * 300000 AS bt
        FROM good)
SELECT to_timestamp(b.bt / 1000) AS boundary,
       (SELECT count(DISTINCT g.id) FROM good g WHERE g.t BETWEEN b.bt - 86400000 AND b.bt) AS live_keys
FROM b
"""
