"""Orphan error jobs: error events with no counterpart on the main topic.

Two rules exist. The store-lookup rule (:func:`orphan_errors_job`) emits an
error when its id has not yet appeared on the main topic in the merged
arrival order (timestamp, main before error on ties, then offset and
partition); a match is never consumed and expiry plays no part. The grace
rule (:func:`orphan_errors_grace_job`) emits an error when no main event of
its id lies between 24 h before and 3 s after it, in record time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.events import decode_events
from tidemark.functions.timecols import from_epoch_ms, utc_hour
from tidemark.operators.dedup import DEFAULT_WINDOW_MS, duplicate_flags
from tidemark.operators.joins import matched_in_range, nearest_before_after, unseen, with_nearest_main
from tidemark.operators.ordered import neighbour, running_total
from tidemark.plans.common import (
    DECODED_EVENTS_SQL,
    ERRORS_TABLE,
    MAIN_TABLE,
    as_output_record,
    good_and_repaired,
    good_events,
    messages,
    shared,
)

ARRIVAL = ("offset", "partition")
SLIM = ["id", "partition", "offset", "timestamp"]
GRACE_MS = 3_000
TTL_MS = 86_400_000


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    main = good_events(spark, data_dir, MAIN_TABLE, keep=SLIM)
    errors = good_events(spark, data_dir, ERRORS_TABLE)
    return main, errors


def orphan_errors(main: DataFrame, errors: DataFrame) -> DataFrame:
    """Errors whose id has no main event earlier in the merged arrival order.

    The merged order is (timestamp, main before error, offset, partition),
    so a main event comes first exactly when its timestamp is not later:
    comparing the id's earliest main timestamp is enough, and that minimum is
    a plain hash aggregate.
    """
    return unseen(errors, main, "id", F.col("timestamp"), F.col("timestamp"))


def orphan_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error events whose id has not yet appeared on the main topic."""
    main, errors = _sides(spark, data_dir)
    return as_output_record(orphan_errors(main, errors))


def grace_flags(main: DataFrame, errors: DataFrame, grace_ms: int = GRACE_MS, ttl_ms: int = TTL_MS) -> DataFrame:
    """Errors with ``_matched``: a main event of the id in [t - ttl, t + grace]."""
    t = F.unix_millis("timestamp")
    return matched_in_range(
        errors.withColumn("_et", t), main.withColumn("_mt", t), "id", "_et", "_mt", ttl_ms, grace_ms
    ).drop("_et")


def orphan_errors_grace(main: DataFrame, errors: DataFrame, grace_ms: int = GRACE_MS, ttl_ms: int = TTL_MS) -> DataFrame:
    return grace_flags(main, errors, grace_ms, ttl_ms).where(~F.col("_matched")).drop("_matched")


def orphan_errors_grace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error events with no main event of the same id from 24 h before to 3 s after."""
    main, errors = _sides(spark, data_dir)
    return as_output_record(orphan_errors_grace(main, errors))


def orphan_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of error time: good errors and orphans under the grace rule."""
    main = good_events(spark, data_dir, MAIN_TABLE, keep=SLIM)
    errors = good_events(spark, data_dir, ERRORS_TABLE, keep=SLIM)
    flags = grace_flags(main, errors)
    return flags.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("errors"), F.count_if(~F.col("_matched")).alias("orphans")
    )


def orphan_alerts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grace-rule orphans with repeats of an id within five minutes suppressed.

    The rule runs on slim rows (id, partition, offset, time) and the kept
    orphans then pick their raw error messages, so no payload is decoded
    twice.
    """
    main = good_events(spark, data_dir, MAIN_TABLE, keep=SLIM)
    raw_errors = messages(spark, data_dir, ERRORS_TABLE, ["value", "partition", "offset", "timestamp"])
    errors = decode_events(raw_errors).where(F.col("reason").isNull()).select("id", "partition", "offset", "timestamp")
    orphans = orphan_errors_grace(main, errors).withColumn("_t", F.unix_millis("timestamp"))
    flags = duplicate_flags(orphans, "id", "_t", ARRIVAL, DEFAULT_WINDOW_MS, carry=["id"])
    kept = flags.where(~F.col("is_duplicate")).select("partition", "offset", "id")
    return as_output_record(raw_errors.join(kept.hint("merge"), ["partition", "offset"]))


def error_match_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per good error: ms back to the latest and forward to the next main event of its id."""
    main = good_events(spark, data_dir, MAIN_TABLE, keep=SLIM)
    errors = good_events(spark, data_dir, ERRORS_TABLE, keep=SLIM)
    t = F.unix_millis("timestamp")
    near = nearest_before_after(
        errors.withColumn("_t", t),
        main.withColumn("_t", t),
        "id",
        "_t",
        "_t",
        ["partition", "offset", "id", "_t"],
    )
    return near.select(
        "partition",
        "offset",
        "id",
        (F.col("_t") - F.col("prev_t")).alias("prev_main_ms"),
        (F.col("next_t") - F.col("_t")).alias("next_main_ms"),
    )


def with_main_event(errors: DataFrame, main: DataFrame, grace_ms: int = GRACE_MS, ttl_ms: int = TTL_MS) -> DataFrame:
    """Errors with ``main``: the time, offset and partition of their main event, null for an orphan.

    That is the latest main event of the id from ``ttl_ms`` before the error to
    ``grace_ms`` after it; of several at the same time, the last to arrive.
    """
    t = F.unix_millis("timestamp")
    slim = main.select("id", "offset", "partition", t.alias("_t"))
    near = with_nearest_main(errors.withColumn("_t", t), slim, "id", "_t", ARRIVAL, "_main", reach_ms=grace_ms)
    return near.withColumn("main", F.when(F.col("_main.t") >= F.col("_t") - ttl_ms, F.col("_main"))).drop("_t", "_main")


def error_context_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every good error event with the main event it belongs to, for triage; orphans have none."""
    main = shared(good_events(spark, data_dir, MAIN_TABLE, keep=[*SLIM, "text", "time"]))
    errors = good_events(spark, data_dir, ERRORS_TABLE, keep=[*SLIM, "text"])
    matched = with_main_event(errors, main).select(
        "partition", "offset", "timestamp", "id", F.col("text").alias("error_text"),
        F.col("main.partition").alias("main_partition"), F.col("main.offset").alias("main_offset"),
    )
    details = main.select(
        F.col("partition").alias("main_partition"), F.col("offset").alias("main_offset"), F.col("timestamp").alias("main_timestamp"),
        F.col("text").alias("main_text"), F.col("time").alias("main_time"),
    )
    joined = matched.join(details.hint("merge"), ["main_partition", "main_offset"], "left")
    return joined.select("partition", "offset", "timestamp", "id", "error_text", "main_partition", "main_offset", "main_timestamp", "main_text", "main_time")


def orphan_cause_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each orphan error has no main event, and the main event that nearly was one.

    Main messages that can be repaired count under their repaired id. The cause
    is ``quarantined`` if one of them would have matched; else ``late`` if a
    main event came after the grace period, ``expired`` if one had come before
    the time-to-live, and ``never_came``.
    """
    good, mended = good_and_repaired(spark, data_dir, MAIN_TABLE)
    errors = good_events(spark, data_dir, ERRORS_TABLE, keep=SLIM)
    t = F.unix_millis("timestamp").alias("_t")
    every = good.unionByName(mended.select(*SLIM)).select("id", "offset", "partition", t)
    found = orphan_errors_grace(good, errors).select("*", t)
    found = with_nearest_main(found, every, "id", "_t", ARRIVAL, "_before")
    found = with_nearest_main(found, every, "id", "_t", ARRIVAL, "_after", after=True)
    back, ahead = F.col("_t") - F.col("_before.t"), F.col("_after.t") - F.col("_t")
    near, soon = F.coalesce(back <= TTL_MS, F.lit(False)), F.coalesce(ahead <= GRACE_MS, F.lit(False))
    take_after = F.when(near & soon, ahead <= back).when(near, False).otherwise(ahead.isNotNull())
    cause = F.when(near | soon, "quarantined").when(ahead.isNotNull(), "late").when(back.isNotNull(), "expired").otherwise("never_came")
    main = F.when(take_after, F.col("_after")).otherwise(F.col("_before"))
    return found.select(
        "partition", "offset", "timestamp", "id", cause.alias("cause"),
        main["partition"].alias("main_partition"), main["offset"].alias("main_offset"), (main["t"] - F.col("_t")).alias("delay_ms"),
    )


def orphan_incidents(main: DataFrame, orphans: DataFrame) -> DataFrame:
    """Orphan errors (``id, text, partition, offset, timestamp``) as incidents.

    An id's orphans belong to one incident until a main event of the id
    arrives; the next orphan then opens another.
    """
    t = F.unix_millis("timestamp").alias("_t")
    slim = main.select("id", "offset", "partition", t)
    rows = with_nearest_main(orphans.select("*", t), slim, "id", "_t", ARRIVAL, "_before")
    rows = with_nearest_main(rows, slim, "id", "_t", ARRIVAL, "_after", after=True)
    order, hours = ["_t", *ARRIVAL], F.floor(F.col("_t") / 3_600_000).cast("long")
    rows = neighbour(rows, ["id"], order, ["_t"], "_previous", block=hours)
    opens = F.col("_previous").isNull() | (F.col("_before.t") > F.col("_previous._t"))
    rows = running_total(rows.withColumn("_opens", F.when(opens, 1).otherwise(0)), ["id"], order, "_opens", "_incident", block=hours)
    last = F.struct(*order)
    return rows.groupBy("id", "_incident").agg(
        F.min("timestamp").alias("opened_at"), F.max("timestamp").alias("last_error_at"), F.count(F.lit(1)).alias("errors"),
        F.max_by("text", last).alias("last_text"), from_epoch_ms(F.max_by("_after.t", last)).alias("resolved_at"),
    ).drop("_incident")


def orphan_incident_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert table of orphan errors: one incident per id from its first orphan until the main event arrives."""
    main = good_events(spark, data_dir, MAIN_TABLE, keep=SLIM)
    errors = good_events(spark, data_dir, ERRORS_TABLE, keep=[*SLIM, "text"])
    return orphan_incidents(main, orphan_errors_grace(main, errors))


# Reference SQL (DuckDB dialect) stating what each job returns.
_ERRORS_AND_MAIN = (
    "WITH "
    + DECODED_EVENTS_SQL.format(table="feed_errors", p="e_")
    + ", "
    + DECODED_EVENTS_SQL.format(table="feed_records", p="m_")
    + ", errs AS (SELECT * FROM e_good), mains AS (SELECT * FROM m_good)"
)

ORPHAN_ERRORS_JOB_SQL = _ERRORS_AND_MAIN + """
SELECT CAST(e.id AS VARCHAR) AS key, e.value, e.partition, e."offset", e.timestamp
FROM errs e WHERE NOT EXISTS (SELECT 1 FROM mains m WHERE m.id = e.id AND m.timestamp <= e.timestamp)
"""

ORPHAN_ERRORS_GRACE_JOB_SQL = _ERRORS_AND_MAIN + """
SELECT CAST(e.id AS VARCHAR) AS key, e.value, e.partition, e."offset", e.timestamp
FROM errs e WHERE NOT EXISTS (SELECT 1 FROM mains m WHERE m.id = e.id AND m.t BETWEEN e.t - 86400000 AND e.t + 3000)
"""

ORPHAN_RATE_HOURLY_SQL = _ERRORS_AND_MAIN + """
SELECT to_timestamp((e.t // 3600000) * 3600) AS hour, count(*) AS errors,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM mains m WHERE m.id = e.id
                                          AND m.t BETWEEN e.t - 86400000 AND e.t + 3000)) AS orphans
FROM errs e GROUP BY hour
"""

ORPHAN_ALERTS_DEDUP_SQL = _ERRORS_AND_MAIN + """
, o AS (SELECT * FROM errs e WHERE NOT EXISTS (
          SELECT 1 FROM mains m WHERE m.id = e.id AND m.t BETWEEN e.t - 86400000 AND e.t + 3000))
SELECT CAST(r.id AS VARCHAR) AS key, r.value, r.partition, r."offset", r.timestamp
FROM o r WHERE NOT EXISTS (
  SELECT 1 FROM o p WHERE p.id = r.id
    AND (p."offset" < r."offset" OR (p."offset" = r."offset" AND p.partition < r.partition))
    AND p.t BETWEEN r.t - 150000 AND r.t + 150000)
"""

ERROR_MATCH_DELAY_SQL = _ERRORS_AND_MAIN + """
SELECT e.partition, e."offset", e.id,
       e.t - (SELECT max(m.t) FROM mains m WHERE m.id = e.id AND m.t <= e.t) AS prev_main_ms,
       (SELECT min(m.t) FROM mains m WHERE m.id = e.id AND m.t > e.t) - e.t AS next_main_ms
FROM errs e
"""
