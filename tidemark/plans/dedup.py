"""Deduplication jobs over the event topics.

The production setting is a five-minute window (150 s back, 150 s ahead) on
the record timestamp, arrival order (offset, partition), keyed by event id.
Messages that fail decoding, or carry no id, never reach the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.events import decode_events
from tidemark.operators.dedup import (
    DEFAULT_RETENTION_MS,
    DEFAULT_WINDOW_MS,
    drop_duplicates_within,
    duplicate_flags,
    retention_duplicate_flags,
)
from tidemark.plans.common import (
    DECODED_EVENTS_SQL,
    ERRORS_TABLE,
    MAIN_TABLE,
    as_output_record,
    decoded,
    good_and_repaired,
    good_events,
    messages,
    shared,
    valid_events,
)

ARRIVAL = ("offset", "partition")
# Decoded columns the verdict-style jobs need: no payload travels.
SLIM = ["id", "partition", "offset", "timestamp"]
# Window lengths compared by the sweep report, in ms: 1 min, 5 min, 1 h, 6 h.
SWEEP_WINDOWS_MS = (60_000, 300_000, 3_600_000, 21_600_000)


def kept_records(
    spark: SparkSession,
    data_dir: str,
    table: str,
    window_ms: int = DEFAULT_WINDOW_MS,
    time_ms: Column | None = None,
    good_filter: Column | None = None,
) -> DataFrame:
    """Output records of the windowed dedup over a topic's good events.

    Flags are computed from the decoded events carrying only the id; kept
    flags then pick the raw messages (partition, offset), so each payload is
    decoded once and the original value string is passed through untouched.
    """
    cols = ["value", "partition", "offset", "timestamp"]
    # The join at the end asks for positions; asking here as well lets both readers share one shuffle.
    raw = messages(spark, data_dir, table, cols).where("partition is not null and offset is not null")
    good = decode_events(raw).where(F.col("reason").isNull())
    if good_filter is not None:
        good = good.where(good_filter)
    t = time_ms if time_ms is not None else F.unix_millis("timestamp")
    good = good.select("id", "partition", "offset", t.alias("_dedup_t"))
    flags = duplicate_flags(good, "id", "_dedup_t", ARRIVAL, window_ms, carry=["id"])
    kept = flags.where(~F.col("is_duplicate")).select("partition", "offset", "id")
    return as_output_record(raw.join(kept.hint("merge"), ["partition", "offset"]))


def dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main topic in; each event id passed at most once per five-minute window.

    Output records are keyed by the id and carry the original value unchanged.
    """
    return kept_records(spark, data_dir, MAIN_TABLE)


def errors_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-minute dedup applied to the error topic before alerting."""
    return kept_records(spark, data_dir, ERRORS_TABLE)


def dedup_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good main-topic message with whether the five-minute dedup drops it."""
    good = good_events(spark, data_dir, MAIN_TABLE, keep=SLIM).withColumn("_t", F.unix_millis("timestamp"))
    flags = duplicate_flags(good, "id", "_t", ARRIVAL, DEFAULT_WINDOW_MS, carry=["id", "timestamp"])
    return flags.select("partition", "offset", "id", "timestamp", "is_duplicate")


def dedup_null_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedup of valid events where a null id always passes and matches nothing."""
    valid = shared(valid_events(spark, data_dir, MAIN_TABLE, keep=SLIM))
    kept = drop_duplicates_within(valid, "id", order_cols=ARRIVAL, window_ms=DEFAULT_WINDOW_MS)
    return kept.select("partition", "offset", "id", "timestamp")


def dedup_by_payload_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute dedup on the payload's own time instead of the record time."""
    return kept_records(
        spark,
        data_dir,
        MAIN_TABLE,
        time_ms=F.unix_millis(F.col("time")),
        good_filter=F.col("time").isNotNull(),
    )


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition of the main topic: messages, quarantined, kept and dropped."""
    d = shared(decoded(spark, data_dir, MAIN_TABLE, keep=[*SLIM, "reason"]))
    totals = d.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )
    good = d.where(F.col("reason").isNull()).withColumn("_t", F.unix_millis("timestamp"))
    flags = duplicate_flags(good, "id", "_t", ARRIVAL, DEFAULT_WINDOW_MS)
    verdicts = flags.groupBy("partition").agg(
        F.count_if(~F.col("is_duplicate")).alias("kept"),
        F.count_if(F.col("is_duplicate")).alias("dropped"),
    )
    joined = totals.join(verdicts, "partition", "left")
    return joined.select(
        "partition",
        "messages",
        "quarantined",
        F.coalesce("kept", F.lit(0)).alias("kept"),
        F.coalesce("dropped", F.lit(0)).alias("dropped"),
    )


def repair_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to change in the published deduplicated feed once repaired messages count as good.

    A repaired message is added unless an earlier one covers it, and a published
    one is withdrawn if a repaired one now does. Only ids with repaired
    messages are looked at.
    """
    good, mended = (rows.withColumn("_t", F.unix_millis("timestamp")) for rows in good_and_repaired(spark, data_dir, MAIN_TABLE))
    touched = good.join(mended.select("id").distinct(), "id", "left_semi").select("id", "_t", *ARRIVAL, F.lit(False).alias("_mended"))
    every = touched.unionByName(mended.select("id", "_t", *ARRIVAL, F.lit(True).alias("_mended")))
    after = duplicate_flags(every, "id", "_t", ARRIVAL, DEFAULT_WINDOW_MS, carry=["id", "_mended"])
    before = duplicate_flags(touched, "id", "_t", ARRIVAL, DEFAULT_WINDOW_MS).where("not is_duplicate").drop("is_duplicate")
    key = F.col("id").cast("string").alias("key")
    added = after.where("_mended and not is_duplicate").select(*ARRIVAL).join(mended, [*ARRIVAL])
    withdrawn = after.where("not _mended and is_duplicate").join(before, [*ARRIVAL]).select(*ARRIVAL, "id")
    original = messages(spark, data_dir, MAIN_TABLE, ["value", "partition", "offset", "timestamp"])
    out = added.select("partition", "offset", F.lit("add").alias("action"), key, F.col("repaired").alias("value"), "timestamp")
    return out.unionByName(original.join(withdrawn, [*ARRIVAL]).select("partition", "offset", F.lit("withdraw").alias("action"), key, "value", "timestamp"))


def dedup_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and dropped good main-topic messages for several window lengths."""
    good = shared(good_events(spark, data_dir, MAIN_TABLE, keep=SLIM)).select(
        "id", "partition", "offset", F.unix_millis("timestamp").alias("_t")
    )
    per_window = []
    for w in SWEEP_WINDOWS_MS:
        flags = duplicate_flags(good, "id", "_t", ARRIVAL, w)
        per_window.append(
            flags.agg(
                F.count_if(~F.col("is_duplicate")).alias("kept"),
                F.count_if(F.col("is_duplicate")).alias("dropped"),
            ).select(F.lit(w).cast("long").alias("window_ms"), "kept", "dropped")
        )
    out = per_window[0]
    for more in per_window[1:]:
        out = out.unionByName(more)
    return out


def dedup_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute dedup whose memory of an id keeps only the last ten minutes
    behind the id's newest time, so very late repeats pass again."""
    raw = messages(spark, data_dir, MAIN_TABLE, ["value", "partition", "offset", "timestamp"])
    good = decode_events(raw).where(F.col("reason").isNull()).select("id", "partition", "offset", "timestamp")
    flags = retention_duplicate_flags(good, "id", DEFAULT_WINDOW_MS, DEFAULT_RETENTION_MS)
    kept = flags.where(~F.col("is_duplicate")).select("partition", "offset", "id")
    return as_output_record(raw.join(kept.hint("merge"), ["partition", "offset"]))


# Reference SQL (DuckDB dialect) stating what each job returns; the payload
# rules come from the shared decoding statement.
_EARLIER_IN_WINDOW = """
  SELECT 1 FROM good p WHERE p.id = r.id
    AND (p."offset" < r."offset" OR (p."offset" = r."offset" AND p.partition < r.partition))
    AND p.t BETWEEN r.t - 150000 AND r.t + 150000
"""

DEDUP_JOB_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + f"""
SELECT CAST(r.id AS VARCHAR) AS key, r.value, r.partition, r."offset", r.timestamp
FROM good r WHERE NOT EXISTS ({_EARLIER_IN_WINDOW})
"""

ERRORS_DEDUP_JOB_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_errors", p="") + f"""
SELECT CAST(r.id AS VARCHAR) AS key, r.value, r.partition, r."offset", r.timestamp
FROM good r WHERE NOT EXISTS ({_EARLIER_IN_WINDOW})
"""

DEDUP_VERDICTS_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + f"""
SELECT r.partition, r."offset", r.id, r.timestamp, EXISTS ({_EARLIER_IN_WINDOW}) AS is_duplicate
FROM good r
"""

DEDUP_NULL_PASSTHROUGH_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + f"""
SELECT r.partition, r."offset", r.id, r.timestamp
FROM decoded_events r
WHERE (r.reason IS NULL AND NOT EXISTS ({_EARLIER_IN_WINDOW})) OR r.reason = 'null_id'
"""

DEDUP_SUMMARY_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + f"""
, v AS (SELECT r.partition, EXISTS ({_EARLIER_IN_WINDOW}) AS dup FROM good r)
SELECT a.partition, a.messages, a.quarantined, coalesce(b.kept, 0) AS kept, coalesce(b.dropped, 0) AS dropped
FROM (SELECT partition, count(*) AS messages, count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
      FROM decoded_events GROUP BY partition) a
LEFT JOIN (SELECT partition, count(*) FILTER (WHERE NOT dup) AS kept, count(*) FILTER (WHERE dup) AS dropped
           FROM v GROUP BY partition) b USING (partition)
"""

DEDUP_WINDOW_SWEEP_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
, w(window_ms) AS (VALUES (60000), (300000), (3600000), (21600000)),
v AS (SELECT w.window_ms, EXISTS (
        SELECT 1 FROM good p WHERE p.id = r.id
          AND (p."offset" < r."offset" OR (p."offset" = r."offset" AND p.partition < r.partition))
          AND p.t BETWEEN r.t - w.window_ms // 2 AND r.t + (w.window_ms - w.window_ms // 2)) AS dup
      FROM good r, w)
SELECT CAST(window_ms AS BIGINT) AS window_ms, count(*) FILTER (WHERE NOT dup) AS kept,
       count(*) FILTER (WHERE dup) AS dropped
FROM v GROUP BY window_ms
"""

DEDUP_BY_PAYLOAD_TIME_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
, g AS (SELECT * FROM good WHERE time_ms IS NOT NULL)
SELECT CAST(r.id AS VARCHAR) AS key, r.value, r.partition, r."offset", r.timestamp
FROM g r WHERE NOT EXISTS (
  SELECT 1 FROM g p WHERE p.id = r.id
    AND (p."offset" < r."offset" OR (p."offset" = r."offset" AND p.partition < r.partition))
    AND p.time_ms BETWEEN r.time_ms - 150000 AND r.time_ms + 150000)
"""

DEDUP_LATE_DATA_SQL = "WITH " + DECODED_EVENTS_SQL.format(table="feed_records", p="") + """
, g AS (SELECT *, max(t) OVER (PARTITION BY id ORDER BY "offset", partition
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest FROM good)
SELECT CAST(r.id AS VARCHAR) AS key, r.value, r.partition, r."offset", r.timestamp
FROM g r WHERE NOT EXISTS (
  SELECT 1 FROM good p WHERE p.id = r.id
    AND (p."offset" < r."offset" OR (p."offset" = r."offset" AND p.partition < r.partition))
    AND p.t >= r.newest - 600000
    AND p.t BETWEEN r.t - 150000 AND r.t + 150000)
"""
