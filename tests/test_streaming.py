"""Streaming jobs against their batch counterparts, across micro-batches and restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tidemark.plans import  orphans, topics


def split_table(src: str, folder: str, parts: int) -> list[str]:
    """Write a landing table as ``parts`` files in arrival order (offset, partition)."""
    table = pq.read_table(src).sort_by([("offset", "ascending"), ("partition", "ascending")])
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tidemark-stream-")


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def keys(df):
    return {(r.partition, r.offset) for r in df.select("partition", "offset").collect()}


def stage(spark_dir, name, folder, parts, order=None):
    """A landing table as files named so that a stream reads them in the given order."""
    os.makedirs(folder)
    staged = tempfile.mkdtemp(prefix="tidemark-staged-")
    for place, part in enumerate(order or range(parts)):
        path = split_table(os.path.join(spark_dir, f"{name}.parquet"), staged, parts)[part]
        target = os.path.join(folder, f"part-{place:03d}.parquet")
        os.link(path, target)
        os.utime(target, (1_700_000_000 + place, 1_700_000_000 + place))
    return folder


def no_repeats(df):
    return df.count() == df.select("partition", "offset").distinct().count()


def records_file(folder, name, rows):
    """Records made up for a test, as (key, value, offset, seconds)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "key": pa.array([r[0] for r in rows], pa.string()), "value": pa.array([r[1] for r in rows], pa.string()), "topic": ["t"] * len(rows),
            "partition": pa.array([0] * len(rows), pa.int32()), "offset": pa.array([r[2] for r in rows], pa.int64()),
            "timestamp": pa.array([(1_709_251_200 + r[3]) * 1_000_000 for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


def test_consumer_commits_and_second_run_reads_nothing(spark, sf, scratch):
    from tidemark.plans.common import MAIN_TABLE, messages
    from tidemark.sources.records import read_table

    records = messages(spark, sf, MAIN_TABLE, ["key", "value", "partition", "offset", "timestamp"])
    settings = read_table(spark, sf, "group_settings")
    commits_path, sink = os.path.join(scratch, "commits"), os.path.join(scratch, "out")
    first = topics.run_consumer(spark, records, settings, commits_path, sink, "feed-audit-reader", "feed-main")
    assert first == records.count()
    assert topics.run_consumer(spark, records, settings, commits_path, sink, "feed-audit-reader", "feed-main") == 0
    assert spark.read.parquet(sink).count() == first
