"""The orphan-error job as an application that is stopped and started again.

Each run restores the id store from its changelog, reads both event topics on
from the committed positions, and then writes in this order: quarantined
messages, orphan errors, the store's writes to the changelog, and last the new
positions. A run that was cut short has committed nothing, so the next one reads
the same messages and replaces its outputs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.binary import long_to_bytes
from tidemark.functions.events import decode_events
from tidemark.operators.joins import unseen
from tidemark.operators.ordered import running_count
from tidemark.plans.common import CHANGELOG_TABLE, COMMITS_TABLE, ERRORS_TABLE, GROUPS_TABLE, MAIN_TABLE, messages
from tidemark.plans.store import restore_store
from tidemark.plans.topics import unread_range
from tidemark.session import job_folder
from tidemark.sources.records import distinct_messages, read_table

ORPHAN_GROUP = "orphan-app"
TOPICS = (("feed-main", MAIN_TABLE), ("feed-errors", ERRORS_TABLE))
#: What the store adds to a record time, in ms: the seconds of a day, taken for ms.
STORED_EXPIRY_ADD_MS = 86_400
CHANGELOG_SCHEMA = "key string, value binary, partition int, offset long, timestamp timestamp"
COMMIT_SCHEMA = "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, metadata string"
ORPHAN_SCHEMA = "key string, value string, partition int, offset long, timestamp timestamp"


def orphans_after_restart(store: DataFrame, main: DataFrame, errors: DataFrame) -> DataFrame:
    """Good errors whose id is neither in the restored ``store`` (keys) nor on the main topic up to their time."""
    known = store.select(F.col("key").alias("_key")).distinct()
    fresh = errors.join(known, errors["id"].cast("string") == known["_key"], "left_anti")
    return unseen(fresh, main, "id", F.col("timestamp"), F.col("timestamp"))


class OrphanApp:
    """Outputs of all runs lie below ``folder``; inputs are the landing tables in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str, group: str = ORPHAN_GROUP) -> None:
        self.spark, self.data_dir, self.folder, self.group = spark, data_dir, folder, group

    def stored(self, name: str, schema: str) -> DataFrame:
        """What all runs so far have written under a name."""
        try:
            return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").select(*[f.split()[0] for f in schema.split(", ")])
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def changelog(self, position: int | None = None) -> DataFrame:
        """The store's writes: those it had before, and those of all runs, or of runs that began before ``position``."""
        before = messages(self.spark, self.data_dir, CHANGELOG_TABLE, ["key", "value", "partition", "offset", "timestamp"])
        own = self.stored("changelog", CHANGELOG_SCHEMA + ", run long")
        return before.unionByName((own if position is None else own.where(F.col("run") < position)).drop("run"))

    def orphans(self) -> DataFrame:
        """The orphan errors that all runs have reported."""
        return self.stored("orphans", ORPHAN_SCHEMA)

    def run(self) -> int:
        """Handle what is unread in both topics; returns the number of orphan errors reported."""
        settings = read_table(self.spark, self.data_dir, GROUPS_TABLE).distinct()
        commits = read_table(self.spark, self.data_dir, COMMITS_TABLE).distinct().unionByName(self.stored("commits", COMMIT_SCHEMA))
        decoded, ends, position = {}, None, 0
        for topic, table in TOPICS:
            records = read_table(self.spark, self.data_dir, table).select("key", "value", "partition", "offset", "timestamp")
            # One row per partition: where this run begins and ends. Sent to
            # every task, so that no task gets a whole partition's log.
            found = unread_range(records, settings, commits, self.group, topic).collect()
            position += sum(r["start_offset"] for r in found)
            ranges = self.spark.createDataFrame(found, "partition int, start_offset long, log_end long")
            unread = records.join(F.broadcast(ranges), "partition").where("offset >= start_offset and offset < log_end").select(*records.columns)
            decoded[topic] = decode_events(distinct_messages(unread)).persist()
            new = ranges.select(F.lit(self.group).alias("group_id"), F.lit(topic).alias("topic"), "partition", F.col("log_end").alias("committed_offset"), F.current_timestamp().alias("commit_time"), F.lit(None).cast("string").alias("metadata"))
            ends = new if ends is None else ends.unionByName(new)

        # Starts only move on once positions are committed, so their sum names the run.
        write = lambda rows, name: rows.write.mode("overwrite").parquet(f"{self.folder}/{name}/run={position}")
        main, errors = (decoded[topic].where(F.col("reason").isNull()) for topic, _ in TOPICS)
        bad = [d.where(F.col("reason").isNotNull()).select(F.lit(topic).alias("topic"), "partition", "offset", "timestamp", "key", "value", "reason") for topic, d in decoded.items()]
        # A run cut short may have left store writes behind; they don't count.
        log = self.changelog(position)
        orphans = orphans_after_restart(restore_store(log), main, errors).select(F.col("id").cast("string").alias("key"), "value", "partition", "offset", "timestamp")
        log_ends = log.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
        writes = running_count(main.select("id", "partition", "offset", "timestamp"), ["partition"], ["offset"], "_n").join(F.broadcast(log_ends), "partition", "left")
        writes = writes.select(
            F.col("id").cast("string").alias("key"), long_to_bytes(F.unix_millis("timestamp") + STORED_EXPIRY_ADD_MS).alias("value"),
            "partition", (F.coalesce("_end", F.lit(0)) + F.col("_n") - 1).alias("offset"), "timestamp",
        )
        write(bad[0].unionByName(bad[1]), "quarantine")
        write(orphans, "orphans")
        reported = self.spark.read.parquet(f"{self.folder}/orphans/run={position}").count()
        write(writes, "changelog")
        write(ends, "commits")
        for d in decoded.values():
            d.unpersist()
        return reported


def orphan_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the orphan-error job from its changelog and committed positions; returns the new orphan errors."""
    app = OrphanApp(spark, data_dir, job_folder(spark, "orphans"))
    app.run()
    return app.orphans()
