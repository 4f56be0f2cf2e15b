"""Bursts: per key, runs of records whose consecutive times are at most a gap apart.

Bursts are found first inside (key, time bucket) partitions, so a hot key is
spread over its buckets; the partial bursts are then stitched across bucket
edges with a window over each key's partial bursts. Bursts of a key are
separated by more than the gap, so a key has at most (time span / gap) + 1
of them plus one partial per bucket: the stitching step is bounded by time,
not by volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bursts(
    df: DataFrame,
    key: str,
    time: str = "timestamp",
    gap_ms: int = 150_000,
    bucket_ms: int = 300_000,
) -> DataFrame:
    """``key, burst_start, burst_end, messages`` per burst.

    A new burst starts at a key's first record and wherever the gap to the
    previous record (by time) exceeds ``gap_ms``; equal to ``gap_ms`` stays.
    """
    t = F.unix_millis(F.col(time))
    base = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), t.alias("_t"), F.floor(t / F.lit(bucket_ms)).cast("long").alias("_b")
    )
    w_in = Window.partitionBy("_key", "_b").orderBy("_t")
    prev = F.lag("_t").over(w_in)
    marked = base.withColumn("_new", F.when(prev.isNull() | (F.col("_t") - prev > gap_ms), 1).otherwise(0))
    numbered = marked.withColumn("_part", F.sum("_new").over(w_in.rowsBetween(Window.unboundedPreceding, 0)))
    partial = numbered.groupBy("_key", "_b", "_part").agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    w_key = Window.partitionBy("_key").orderBy("_s", "_b")
    prev_end = F.lag("_e").over(w_key)
    stitched = partial.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("_s") - prev_end > gap_ms), 1).otherwise(0)
    ).withColumn("_burst", F.sum("_new").over(w_key.rowsBetween(Window.unboundedPreceding, 0)))
    out = stitched.groupBy("_key", "_burst").agg(
        F.min("_s").alias("_s"), F.max("_e").alias("_e"), F.sum("_n").alias("_n")
    )
    return out.select(
        F.col("_key").alias(key),
        F.timestamp_millis("_s").alias("burst_start"),
        F.timestamp_millis("_e").alias("burst_end"),
        F.col("_n").cast("long").alias("messages"),
    )
