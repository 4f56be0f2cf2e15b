"""Approximate summaries of the event topics, in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timecols import utc_date
from tidemark.operators.sketches import heavy_hitters, quantiles
from tidemark.plans.common import MAIN_TABLE, good_events
from tidemark.plans.events import EVENT_TOPICS, payload_time_skew
from tidemark.plans.orphans import error_match_delay

DELAY_QUANTILES = (0.5, 0.9, 0.99)


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter event ids of the main topic, to detect skew on a stream."""
    good = good_events(spark, data_dir, MAIN_TABLE, ["value", "partition", "offset"], keep=["id", "partition", "offset"])
    return heavy_hitters(good.select("id"), "id")


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct event ids per UTC day on the main and error topics."""
    parts = []
    for topic, table in EVENT_TOPICS:
        g = good_events(spark, data_dir, table, keep=["id", "partition", "offset", "timestamp"])
        parts.append(g.select(F.lit(topic).alias("topic"), utc_date("timestamp").alias("day"), "id"))
    every = parts[0].unionByName(parts[1])
    return every.groupBy("topic", "day").agg(F.approx_count_distinct("id", 0.01).alias("distinct_ids"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of payload-time skew and error-to-previous-main delay."""
    skew = quantiles(payload_time_skew(spark, data_dir), "skew_ms", DELAY_QUANTILES)
    delay = quantiles(error_match_delay(spark, data_dir), "prev_main_ms", DELAY_QUANTILES)
    return skew.select(F.lit("skew_ms").alias("metric"), "q", F.col("value").cast("long").alias("value")).unionByName(
        delay.select(F.lit("prev_main_ms").alias("metric"), "q", F.col("value").cast("long").alias("value"))
    )

