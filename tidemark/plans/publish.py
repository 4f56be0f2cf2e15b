"""Publishing the deduplicated feed to a topic whose partitions follow from the keys."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.hashing import keyed_partition
from tidemark.operators.ordered import running_count
from tidemark.plans.common import shared
from tidemark.plans.dedup import dedup_job
from tidemark.session import job_folder
from tidemark.sources.records import write_records

#: Partitions of the topic for clean events.
CLEAN_PARTITIONS = 32
TOPIC_SCHEMA = "partition int, offset long, key string, value string, timestamp timestamp, source_partition int, source_offset long"


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """The records published to a topic folder so far."""
    try:
        return spark.read.schema(TOPIC_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], TOPIC_SCHEMA)


def publish_keyed(records: DataFrame, path: str, partitions: int = CLEAN_PARTITIONS) -> DataFrame:
    """Append records (key, value, partition, offset, timestamp) to the topic folder at ``path`` and return the topic.

    A key always goes to the partition that keyed producers would choose.
    Offsets continue each partition's log without gaps, in the order in which
    the records arrived at their source. Records that the topic already holds,
    told by their source position, are not written again.
    """
    spark = records.sparkSession
    topic = read_topic(spark, path)
    source = ["source_partition", "source_offset"]
    new = records.select("key", "value", "timestamp", F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))
    new = new.join(topic.select(*source), source, "left_anti")
    ends = topic.groupBy("partition").agg((F.max("offset") + 1).alias("_end"))
    # As a generator's output, the hash is worked out once per record and no filter repeats it further down.
    hashed = F.struct(keyed_partition("key", partitions).alias("partition"))
    placed = shared(new.select(*source, F.inline(F.array(hashed))), tuple(source))
    numbered = running_count(placed, ["partition"], ["source_offset", "source_partition"], "_n").join(ends, "partition", "left")
    numbered = numbered.select(*source, "partition", (F.coalesce("_end", F.lit(0)) + F.col("_n") - 1).alias("offset"))
    write_records(new.join(numbered.hint("merge"), source).select("partition", "offset", "key", "value", "timestamp", *source), path)
    return read_topic(spark, path)


def clean_topic_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deduplicated main feed to a new topic of 32 partitions and read it back."""
    return publish_keyed(dedup_job(spark, data_dir), job_folder(spark, "clean-topic"))
