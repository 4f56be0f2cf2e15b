"""Loaders shared by the jobs: messages once each, decoded events, good events.

Table names of a landing folder: ``feed_records`` (main event topic),
``feed_errors`` (error topic), ``line_records`` (plain text lines),
``expiry_changelog`` (changelog of the orphan job's id store),
``offset_commits`` and ``group_settings`` (consumer bookkeeping).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.events import decode_events, repair_events
from tidemark.session import job_folder
from tidemark.sources.records import distinct_messages, read_table

MAIN_TABLE = "feed_records"
ERRORS_TABLE = "feed_errors"
LINES_TABLE = "line_records"
CHANGELOG_TABLE = "expiry_changelog"
COMMITS_TABLE = "offset_commits"
GROUPS_TABLE = "group_settings"

# Topic names and the landing table that holds each.
TOPIC_TABLES = {
    "feed-main": MAIN_TABLE,
    "feed-errors": ERRORS_TABLE,
    "plain-lines": LINES_TABLE,
}

RECORD_FIELDS = ["key", "value", "topic", "partition", "offset", "timestamp"]
# Columns the event jobs need by default; read only these before collapsing replays.
EVENT_INPUT = ["value", "partition", "offset", "timestamp"]


def messages(spark: SparkSession, data_dir: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Each message of a landing table once (replays collapsed)."""
    df = read_table(spark, data_dir, table)
    if columns is not None:
        df = df.select(*columns)
    return distinct_messages(df)


def decoded(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Messages with ``id``, ``text``, ``time`` and ``reason`` decoded from ``value``.

    With ``keep`` naming the output columns (without ``value``), payloads are
    decoded where they are read and replayed copies collapse on the narrow
    decoded rows, so the shuffle carries ids and keys instead of payloads.
    Copies decode to identical rows, and the hash aggregate still combines
    them map-side. Without ``keep`` the copies collapse first and the
    original value is kept for the output.
    """
    cols = columns or EVENT_INPUT
    if keep is not None:
        if "value" in keep:
            raise ValueError("keep must not include value; omit keep to keep it")
        raw = read_table(spark, data_dir, table).select(*cols)
        return distinct_messages(decode_events(raw).select(*keep))
    return decode_events(messages(spark, data_dir, table, cols))


def _with_reason(keep: list[str] | None) -> list[str] | None:
    return None if keep is None else [*keep, *(["reason"] if "reason" not in keep else [])]


def good_events(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Messages with a valid payload and a non-null id."""
    d = decoded(spark, data_dir, table, columns, _with_reason(keep))
    return d.where(F.col("reason").isNull()).drop("reason")


def quarantined(spark: SparkSession, data_dir: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Messages that cannot enter the event jobs, with their ``reason``.

    Messages are decoded where they are read, so only these are shuffled.
    """
    cols = columns or ["partition", "offset", "timestamp", "key", "value"]
    bad = decode_events(read_table(spark, data_dir, table).select(*cols)).where(F.col("reason").isNotNull())
    return distinct_messages(bad.select(*cols, "reason"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written to a folder of this run and read from there.

    For rows that are dear to work out and that several steps filter in different
    ways: Spark shares a shuffle only between steps that ask for the same rows.
    """
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def good_and_repaired(spark: SparkSession, data_dir: str, table: str) -> tuple[DataFrame, DataFrame]:
    """(good events, repaired messages) of a topic, its payloads decoded once for both.

    Good events have ``id, partition, offset, timestamp``; repaired messages, which
    are those that were quarantined and can be repaired, ``repaired`` as well.
    """
    slim = ["id", "partition", "offset", "timestamp"]
    rows = decode_events(read_table(spark, data_dir, table).select(*EVENT_INPUT))
    # Only quarantined messages still need their payload.
    rows = rows.select(*slim, "reason", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"))
    rows = stored(distinct_messages(rows), "decoded")
    mended = repair_events(rows.where(F.col("reason").isNotNull()).drop("id", "reason")).where(F.col("repaired").isNotNull())
    return rows.where(F.col("reason").isNull()).select(*slim), stored(decode_events(mended, "repaired").select(*slim, "repaired"), "repaired")


def valid_events(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Messages with a valid payload (the id may be null)."""
    d = decoded(spark, data_dir, table, columns, _with_reason(keep))
    return d.where(F.col("reason").isNull() | (F.col("reason") == "null_id")).drop("reason")


def as_output_record(df: DataFrame) -> DataFrame:
    """Output record of an event job: key = id as decimal text, original value."""
    return df.select(
        F.col("id").cast("string").alias("key"), "value", "partition", "offset", "timestamp"
    )


def shared(df: DataFrame, keys: tuple[str, ...] = ("offset", "partition")) -> DataFrame:
    """A reuse point for a DataFrame that feeds several branches of one job.

    Spark recomputes a DataFrame for every branch that reads it, but reuses
    an identical shuffle. Hash-partitioning the (narrow) decoded rows on the
    message key once means the payloads are decoded once; the message key
    spreads evenly, so no task takes a hot id. Joins on the message key
    downstream find the rows already partitioned.
    """
    return df.repartition(*keys)


# Reference SQL (DuckDB dialect): the payload rules as common table
# expressions. ``{table}`` is a landing table and ``{p}`` a prefix for the
# expression names; ``{p}decoded_events`` has one row per message with
# ``reason`` (null for a good event), the decoded ``id``, ``time_ms`` (the
# payload time) and ``t`` = record time in ms, and ``{p}good`` its good events.
DECODED_EVENTS_SQL = r"""
{p}raw AS (SELECT DISTINCT key, value, partition, "offset", timestamp FROM {table}),
{p}parsed AS (
  SELECT *, json_type(value) = 'OBJECT' AS is_obj
  FROM {p}raw WHERE value IS NOT NULL AND trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
             AND json_valid(value)
),
{p}fields AS (
  SELECT *, json_type(value, '$.id') AS it, json_extract_string(value, '$.id') AS id_s,
         json_type(value, '$.time') AS tt, json_extract_string(value, '$.time') AS t_s,
         list_filter(json_keys(value), lambda k: k NOT IN ('id', 'text', 'time')) AS unknown
  FROM {p}parsed WHERE is_obj
),
{p}typed AS (
  SELECT *,
    CASE WHEN it IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id_s AS BIGINT)
            WHEN it = 'VARCHAR' THEN CASE WHEN regexp_full_match(id_s, '[+-]?[0-9]+') THEN TRY_CAST(id_s AS BIGINT) END
            WHEN it = 'DOUBLE' THEN TRY_CAST(regexp_extract(value, '"id"\s*:\s*(-?[0-9]+)\.[0-9]+', 1) AS BIGINT)
    END AS id_v,
    CASE WHEN tt IS NULL OR tt = 'NULL' THEN true
         WHEN tt = 'VARCHAR' AND regexp_full_match(t_s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              AND try_strptime(t_s, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND CAST(substr(t_s, 1, 4) AS INTEGER) >= 1 THEN true
         ELSE false END AS time_ok,
    epoch_ms(try_strptime(t_s, '%Y-%m-%d %H:%M:%S')) AS time_v
  FROM {p}fields
),
{p}decided AS (
  SELECT r.key, r.value, r.partition, r."offset", r.timestamp, epoch_us(r.timestamp) // 1000 AS t,
    CASE WHEN r.value IS NULL THEN 'null_value'
         WHEN trim(r.value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'blank'
         WHEN y.partition IS NULL OR NOT rtrim(r.value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) LIKE '%}}' THEN 'malformed'
         WHEN len(y.unknown) > 0 THEN 'unknown_field'
         WHEN NOT (y.it IS NULL OR y.it = 'NULL' OR y.id_v IS NOT NULL) THEN 'bad_id'
         WHEN NOT y.time_ok THEN 'bad_time'
         WHEN y.id_v IS NULL THEN 'null_id'
    END AS reason,
    y.id_v AS id_v, y.time_v AS time_v
  FROM {p}raw r LEFT JOIN {p}typed y ON y.partition = r.partition AND y."offset" = r."offset"
),
{p}decoded_events AS (
  SELECT key, value, partition, "offset", timestamp, t, reason,
         CASE WHEN reason IS NULL OR reason = 'null_id' THEN id_v END AS id,
         CASE WHEN reason IS NULL OR reason = 'null_id' THEN time_v END AS time_ms
  FROM {p}decided
),
{p}good AS (SELECT * FROM {p}decoded_events WHERE reason IS NULL)
"""
