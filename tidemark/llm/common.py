"""Reading, saving and word handling shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Text bytes that a task turns into arrays at once, unless one text is longer.
CHUNK_BYTES = 4 << 20
#: Parts in which shares of a table are told: enough that a share of any table is never rounded to nothing.
SHARES = 1 << 53


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """Spark's folder for checkpoints in this session, below spark.checkpoint.dir.

    A local session without that setting gets a temporary folder; a cluster
    session without it is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="tidemark-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """Compute df once, keep it in the shared folder and cut its lineage there."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as a Parquet table in the shared folder and read it back."""
    path = f"{shared_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold at most limit bytes, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that all bits depend on all bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of characters other than ASCII white space: all words, and where each text's words begin (one more entry at the end)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    words, bounds = lists.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
    full = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))]).astype(np.int64)
    return words.filter(full), kept[bounds]


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; equal words have equal hashes in every task."""
    coded = words.dictionary_encode()
    if not len(coded.dictionary):
        return np.zeros(0, np.uint64)
    return pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)[coded.indices.to_numpy()]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of width consecutive word hashes; one for every start, those near the end of the array left out."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i, factor in enumerate(mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)):
        out += hashes[i : i + count] * factor
    return mix(out)


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from training: the checksum of its id as text decides."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About `most` rows, or all if there are fewer; a hash of the key decides, so a rerun picks the same ones."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(SHARES)) < int(share * SHARES))
