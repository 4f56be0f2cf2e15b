"""Reading and writing topic records.

A record is one message of a topic: ``key STRING, value STRING, topic
STRING, partition INT, offset BIGINT, timestamp TIMESTAMP``. A message is
identified by (topic, partition, offset); landing dumps may replay a message,
and jobs count each message once.

Records come from Parquet folders (the landing dumps) or, on a cluster with
the connector installed, straight from Kafka; both give the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_SCHEMA = (
    "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
)
RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")
MESSAGE_KEY = ("partition", "offset")
ARRIVAL_ORDER = ("offset", "partition")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    streaming: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a topic as records, in batch or as a stream.

    ``fmt="parquet"`` reads a landing folder with the record schema.
    ``fmt="kafka"`` subscribes to the topic named by ``source`` (broker
    addresses and start positions go in ``options``) and casts key and value
    to strings.
    """
    opts = dict(options or {})
    reader = spark.readStream if streaming else spark.read
    if fmt == "kafka":
        opts.setdefault("subscribe", source)
        raw = reader.format("kafka").options(**opts).load()
        return raw.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    reader = reader.format(fmt).options(**opts)
    if streaming:
        reader = reader.schema(RECORD_SCHEMA)
    return reader.load(source)


def distinct_messages(records: DataFrame, keys: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
    """One row per message: replayed copies of a (partition, offset) collapse.

    Landing dumps replay a message as an identical row, so a plain
    ``distinct`` over the selected columns collapses the copies; it runs as a
    hash aggregate that combines copies map-side before the shuffle, so even
    a message replayed many times costs one row per task. ``keys`` names the
    columns that identify a message; they must be among the selected ones.
    """
    missing = [k for k in keys if k not in records.columns]
    if missing:
        raise ValueError(f"message key columns missing: {missing}")
    return records.distinct()


def write_records(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "append",
    options: dict[str, str] | None = None,
) -> None:
    """Write records to a folder, or to a Kafka topic with ``fmt="kafka"``.

    For Kafka, ``path`` is the topic; key and value are sent as strings or
    bytes and an integer ``partition`` column, when present, picks the
    target partition.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("topic", path)
        cols = [c for c in ("key", "value", "partition") if c in df.columns]
        df.select(*cols).write.format("kafka").options(**opts).save()
        return
    df.write.format(fmt).mode(mode).options(**opts).save(path)


def partition_by_key(df: DataFrame, partitions: int, key: str = "key") -> DataFrame:
    """Bring records with equal keys into one partition, for output layout.

    Jobs do not need this before their own keyed operators: Spark plans the
    shuffle those need.
    """
    return df.repartition(partitions, key)
