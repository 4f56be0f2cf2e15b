"""Topic and consumer bookkeeping jobs: copies, resume positions, lag, gaps,
late and replayed messages, producer resends and throughput."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_hour
from tidemark.operators.offsets import latest_commits, log_bounds, offset_gaps, resume_positions
from tidemark.operators.ordered import running_max_before
from tidemark.plans.common import (
    COMMITS_TABLE,
    GROUPS_TABLE,
    MAIN_TABLE,
    TOPIC_TABLES,
    messages,
)
from tidemark.sources.records import distinct_messages, read_table

# Late threshold: the dedup store's ten-minute retention.
LATE_AFTER_MS = 600_000
AUDIT_GROUP = "feed-audit-reader"


def pipe_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy every main-topic message unchanged (replays once)."""
    return messages(spark, data_dir, MAIN_TABLE, ["key", "value", "partition", "offset", "timestamp"])


def _topic_rows(spark: SparkSession, data_dir: str, cols: list[str | Column]) -> DataFrame:
    """Rows of all record topics, with the topic name, replayed copies included."""
    parts = [
        read_table(spark, data_dir, table).select(*cols).withColumn("topic", F.lit(topic))
        for topic, table in TOPIC_TABLES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _topic_messages(spark: SparkSession, data_dir: str, cols: list[str | Column]) -> DataFrame:
    """Messages of all record topics, with the topic name, replays once."""
    return distinct_messages(_topic_rows(spark, data_dir, cols))


def _bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    # Copies change neither the smallest nor the largest offset.
    return log_bounds(_topic_rows(spark, data_dir, ["partition", "offset"]), ["topic", "partition"])


def _commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COMMITS_TABLE).distinct()


def _settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GROUPS_TABLE).distinct()


def topic_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, topic and partition: the offset where the next run starts."""
    pos = resume_positions(_bounds(spark, data_dir), _settings(spark, data_dir), latest_commits(_commits(spark, data_dir)))
    return pos.select("group_id", "topic", "partition", "start_offset", "source")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, topic and partition: log end, latest commit and offsets not yet read."""
    pos = resume_positions(_bounds(spark, data_dir), _settings(spark, data_dir), latest_commits(_commits(spark, data_dir)))
    return pos.select(
        "group_id", "topic", "partition", "log_end", "committed", (F.col("log_end") - F.col("committed")).alias("lag")
    )


def unread_range(records: DataFrame, settings: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Per partition, where ``group`` goes on reading ``topic`` and where its log ends now.

    The start is the latest commit when it lies inside the log, else the
    group's reset policy (read as a scalar subquery).
    """
    bounds = log_bounds(records, ["partition"])
    mine = (F.col("group_id") == group) & (F.col("topic") == topic)
    policy = settings.where(mine).select(F.max("offset_reset")).scalar()
    latest = latest_commits(commits.where(mine)).select("partition", "committed")
    pos = bounds.join(latest, "partition", "left")
    valid = F.col("committed").between(F.col("log_start"), F.col("log_end"))
    reset = F.when(policy == F.lit("earliest"), F.col("log_start")).otherwise(F.col("log_end"))
    return pos.select("partition", F.when(valid, F.col("committed")).otherwise(reset).alias("start_offset"), "log_end")


def consume_resume(records: DataFrame, settings: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Messages of ``topic`` the consumer ``group`` has not read yet."""
    joined = records.join(unread_range(records, settings, commits, group, topic), "partition")
    return joined.where(F.col("offset") >= F.col("start_offset")).select(*records.columns)


def run_consumer(
    spark: SparkSession,
    records: DataFrame,
    settings: DataFrame,
    commits_path: str,
    sink: str,
    group: str,
    topic: str,
) -> int:
    """Read what ``group`` has not read yet, append it to ``sink`` and then
    commit the end of every partition to the table at ``commits_path``.

    The ends are fixed before reading, so messages that arrive meanwhile wait
    for the next run, and a first run from the log's end commits that end.
    Returns the number of records read.
    """
    schema = "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, metadata string"
    try:
        commits = spark.read.parquet(commits_path)
    except AnalysisException:
        # First run: no commit table yet.
        commits = spark.createDataFrame([], schema)
    positions = unread_range(records, settings, commits, group, topic).collect()
    ranges = spark.createDataFrame(positions, "partition int, start_offset long, log_end long")
    read = Observation()
    unread = records.join(F.broadcast(ranges), "partition").where("offset >= start_offset and offset < log_end").select(*records.columns)
    unread.observe(read, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(sink)
    ends = ranges.select(
        F.lit(group).alias("group_id"),
        F.lit(topic).alias("topic"),
        "partition",
        F.col("log_end").alias("committed_offset"),
        F.current_timestamp().alias("commit_time"),
        F.lit(None).cast("string").alias("metadata"),
    )
    ends.write.mode("append").parquet(commits_path)
    return read.get["n"]


def consume_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit reader's unread main-topic messages, from its committed positions."""
    records = messages(spark, data_dir, MAIN_TABLE, ["key", "value", "partition", "offset", "timestamp"])
    return consume_resume(records, _settings(spark, data_dir), _commits(spark, data_dir), AUDIT_GROUP, "feed-main")


def commit_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset commits that move a group's position backwards."""
    commits = _commits(spark, data_dir)
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("commit_time", "committed_offset")
    prev = commits.withColumn("previous_offset", F.lag("committed_offset").over(w))
    back = prev.where(F.col("committed_offset") < F.col("previous_offset"))
    return back.select(
        "group_id",
        "topic",
        "partition",
        "commit_time",
        "committed_offset",
        "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewound"),
    )


def offset_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing between each topic partition's first and last offset."""
    offsets = _topic_messages(spark, data_dir, ["partition", "offset"])
    return offset_gaps(offsets, ["topic", "partition"])


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-topic messages more than ten minutes behind earlier arrivals in their partition."""
    msgs = messages(spark, data_dir, MAIN_TABLE, ["partition", "offset", "timestamp"])
    with_t = msgs.withColumn("_t", F.unix_millis("timestamp"))
    prior = running_max_before(with_t, ["partition"], ["offset"], "_t", "_prior")
    lag = F.col("_prior") - F.col("_t")
    return prior.where(lag > LATE_AFTER_MS).select("partition", "offset", "timestamp", lag.alias("lag_ms"))


def replayed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the landing dumps delivered more than once."""
    parts = [
        read_table(spark, data_dir, table).select(F.lit(topic).alias("topic"), "partition", "offset")
        for topic, table in TOPIC_TABLES.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    copies = rows.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    return copies.where(F.col("copies") > 1)


def producer_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-topic messages repeating an earlier message of their partition exactly."""
    msgs = messages(spark, data_dir, MAIN_TABLE, ["key", "value", "partition", "offset", "timestamp"])
    msgs = msgs.where(F.col("value").isNotNull())
    firsts = msgs.groupBy("partition", "key", "value", "timestamp").agg(F.min("offset").alias("original_offset"))
    f = firsts.alias("f")
    m = msgs.alias("m")
    cond = [
        F.col("m.partition") == F.col("f.partition"),
        F.col("m.key").eqNullSafe(F.col("f.key")),
        F.col("m.value") == F.col("f.value"),
        F.col("m.timestamp") == F.col("f.timestamp"),
    ]
    joined = m.join(f, cond, "inner")
    return joined.where(F.col("m.offset") > F.col("f.original_offset")).select(
        F.col("m.partition").alias("partition"), F.col("m.offset").alias("offset"), "original_offset"
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, tombstones and value bytes per topic, partition and UTC hour.

    Values are measured where they are read; their hash tells copies apart.
    """
    size, content = F.octet_length("value").alias("size"), F.xxhash64("value").alias("content")
    msgs = _topic_messages(spark, data_dir, [size, content, "partition", "offset", "timestamp"])
    return msgs.groupBy("topic", "partition", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("size").isNull()).alias("tombstones"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("value_bytes"),
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each job returns, used to check the jobs.
_ALL_TOPIC_MESSAGES = """
    SELECT DISTINCT 'feed-main' AS topic, partition, "offset", value, timestamp FROM feed_records
    UNION ALL SELECT DISTINCT 'feed-errors', partition, "offset", value, timestamp FROM feed_errors
    UNION ALL SELECT DISTINCT 'plain-lines', partition, "offset", value, timestamp FROM line_records
"""

PIPE_JOB_SQL = """
SELECT DISTINCT key, value, partition, "offset", timestamp FROM feed_records
"""

REPLAYED_MESSAGES_SQL = """
SELECT topic, partition, "offset", count(*) AS copies
FROM (SELECT 'feed-main' AS topic, partition, "offset" FROM feed_records
      UNION ALL SELECT 'feed-errors', partition, "offset" FROM feed_errors
      UNION ALL SELECT 'plain-lines', partition, "offset" FROM line_records)
GROUP BY topic, partition, "offset" HAVING count(*) > 1
"""

PRODUCER_RESENDS_SQL = """
WITH m AS (SELECT DISTINCT key, value, partition, "offset", timestamp FROM feed_records WHERE value IS NOT NULL)
SELECT r.partition, r."offset", min(p."offset") AS original_offset
FROM m r JOIN m p
  ON r.partition = p.partition AND r.key IS NOT DISTINCT FROM p.key
 AND r.value = p.value AND r.timestamp = p.timestamp AND p."offset" < r."offset"
GROUP BY r.partition, r."offset"
"""

TOPIC_THROUGHPUT_SQL = f"""
SELECT topic, partition, to_timestamp((epoch_us(timestamp) // 3600000000) * 3600) AS hour,
       count(*) AS messages, count(*) FILTER (WHERE value IS NULL) AS tombstones,
       coalesce(sum(strlen(value)), 0) AS value_bytes
FROM ({_ALL_TOPIC_MESSAGES})
GROUP BY topic, partition, hour
"""

OFFSET_GAP_REPORT_SQL = f"""
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM ({_ALL_TOPIC_MESSAGES})),
n AS (SELECT topic, partition, "offset",
             lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM o)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1
"""

LATE_RECORDS_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", timestamp, epoch_us(timestamp) // 1000 AS t FROM feed_records),
p AS (SELECT *, max(t) OVER (PARTITION BY partition ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m)
SELECT partition, "offset", timestamp, prior - t AS lag_ms FROM p WHERE prior - t > 600000
"""

COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM offset_commits),
l AS (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, partition
                                            ORDER BY commit_time, committed_offset) AS prev FROM c)
SELECT group_id, topic, partition, commit_time, committed_offset, prev AS previous_offset,
       prev - committed_offset AS rewound
FROM l WHERE committed_offset < prev
"""

_RESUME_POSITIONS = f"""
WITH b AS (SELECT topic, partition, min("offset") AS log_start, max("offset") + 1 AS log_end
           FROM ({_ALL_TOPIC_MESSAGES}) GROUP BY topic, partition),
c AS (SELECT group_id, topic, partition, committed_offset AS committed
      FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                         ORDER BY commit_time DESC, committed_offset DESC) AS rn
            FROM offset_commits) WHERE rn = 1),
s AS (SELECT DISTINCT group_id, topic, offset_reset FROM group_settings),
r AS (SELECT s.group_id, s.topic, b.partition, b.log_start, b.log_end, c.committed,
             c.committed BETWEEN b.log_start AND b.log_end AS ok, s.offset_reset
      FROM s JOIN b ON s.topic = b.topic
      LEFT JOIN c ON c.group_id = s.group_id AND c.topic = s.topic AND c.partition = b.partition)
"""

TOPIC_RESUME_SQL = _RESUME_POSITIONS + """
SELECT group_id, topic, partition,
       CASE WHEN ok THEN committed WHEN offset_reset = 'earliest' THEN log_start ELSE log_end END AS start_offset,
       CASE WHEN ok THEN 'committed' ELSE 'reset' END AS source
FROM r
"""

CONSUMER_LAG_SQL = _RESUME_POSITIONS + """
SELECT group_id, topic, partition, log_end, committed, log_end - committed AS lag FROM r
"""

CONSUME_RESUME_JOB_SQL = _RESUME_POSITIONS + """
SELECT DISTINCT m.key, m.value, m.partition, m."offset", m.timestamp
FROM feed_records m JOIN r ON r.group_id = 'feed-audit-reader' AND r.topic = 'feed-main' AND r.partition = m.partition
WHERE m."offset" >= CASE WHEN ok THEN committed WHEN offset_reset = 'earliest' THEN log_start ELSE log_end END
"""
