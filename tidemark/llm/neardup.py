"""Near-duplicate documents: signatures of word shingles, banding, exact confirmation and grouping."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import chunks, mix, saved, split_words, table, window_hashes, word_hashes
from tidemark.llm.components import components

WORDS = 5
#: Signature slots: a prime, so that slot = a * rank + b is a permutation for every element.
SLOTS = 127
#: Bands of BAND_ROWS slots. Texts of similarity 0.8 share no band once in 20,000 pairs, those of 0.85 once in two million.
BANDS, BAND_ROWS = 25, 5
#: Passes in which each text is compared with a few members of its largest open bucket, and how many.
SAMPLED, SAMPLE = 2, 4
#: Texts whose signatures one task compares with as many others, and how far below the limit, in standard
#: errors of a signature, a pair may seem and still be compared on its full sets.
BLOCK, MARGIN = 1024, 5.0
#: Bins in which a set's shingles are counted. Two sets share at most the sum of their bins' smaller counts.
BINS = 256


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Fewer than WORDS words make one shingle, no words none."""
    words, bounds = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes = word_hashes(words)
    runs = window_hashes(hashes, WORDS)
    out = []
    for start, stop in zip(bounds[:-1], bounds[1:], strict=True):
        if stop - start >= WORDS:
            out.append(np.unique(runs[start : stop - WORDS + 1]))
        elif stop > start:
            out.append(mix(window_hashes(hashes[start:stop], stop - start) + np.uint64(stop - start)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash: one row of SLOTS values for each set.

    Every element puts its rank 0, 1, 2, ... into the slots in the order of
    its own permutation, with random bits that break ties, and each slot
    keeps the least. Once all slots of a set hold lower ranks than the next
    one, its elements stop; large sets stop after a few ranks.
    """
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    least = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    step, first = mix(elements + np.uint64(1)) % np.uint64(SLOTS - 1) + np.uint64(1), mix(elements + np.uint64(2)) % np.uint64(SLOTS)
    for rank in range(SLOTS):
        if not len(elements):
            break
        slot = ((step * np.uint64(rank) + first) % np.uint64(SLOTS)).astype(np.int64)
        value = (np.uint64(rank) << np.uint64(48)) | (mix(elements ^ np.uint64((rank + 1) << 20)) >> np.uint64(16))
        np.minimum.at(least.reshape(-1), owner * SLOTS + slot, value)
        going = (least.max(axis=1) >= np.uint64(rank + 1) << np.uint64(48))[owner]
        if not going.all():
            elements, owner, step, first = elements[going], owner[going], step[going], first[going]
    return least


def bin_counts(elements: np.ndarray) -> np.ndarray:
    """How many elements fall in each bin, as bytes; 255 stands for any larger count."""
    counts = np.bincount((elements >> np.uint64(40)).astype(np.int64) % BINS, minlength=BINS)
    return np.minimum(counts, 255).astype(np.uint8)


def may_be_similar(one: np.ndarray, others: np.ndarray, least_percent: int) -> np.ndarray:
    """Which of the sets counted in others (a row each) can be similar enough to the set counted in one.

    Never wrong about a similar pair: the counts bound the intersection from
    above, and sets with a bin of 255 always pass.
    """
    most = np.minimum(others, one).sum(axis=1, dtype=np.int64)
    union = others.sum(axis=1, dtype=np.int64) + one.sum(dtype=np.int64) - most
    return (100 * most >= least_percent * union) | (others.max(axis=1) == 255) | (one.max() == 255)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        sets = shingles(part.column("text"))
        least = signatures(sets)
        short = (mix(least) >> np.uint64(56)).astype(np.uint8)
        least = least[:, : BANDS * BAND_ROWS].reshape(len(sets), BANDS, BAND_ROWS)
        keys = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(BAND_ROWS):
            keys = mix(keys ^ least[:, :, row])
        total, other = (np.array([x.sum(dtype=np.uint64) for x in each], np.uint64) for each in ((mix(s) for s in sets), (mix(s ^ np.uint64(0x5BD1E995)) for s in sets)))
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id").cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(total.view(np.int64)),
                pa.array(other.view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), pa.array(keys.reshape(-1).view(np.int64))),
                pa.array([row.tobytes() for row in short], pa.binary()),
                pa.array([bin_counts(s).tobytes() for s in sets], pa.binary()),
            ],
            names=["doc_id", "n_shingles", "sum_a", "sum_b", "bands", "signature", "counts"],
        )


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        sets = pa.array([s.tobytes() for s in shingles(part.column("text"))], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets], names=["doc_id", "shingles"])


def _similar(least_percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                one, two = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(one) + len(two) - len(np.union1d(one, two))
                keep.append(100 * both >= least_percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _promising(least_percent: int):
    """Pairs of two blocks of a bucket that are in different groups, whose signatures agree in nearly enough slots and whose counts allow it."""
    limit = least_percent / 100
    enough = SLOTS * (limit - MARGIN * np.sqrt(limit * (1 - limit) / SLOTS))

    def compare(_, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        a, b = [], []
        if len(left) and len(right):
            one, two = (np.frombuffer(b"".join(side["signature"]), np.uint8).reshape(-1, SLOTS) for side in (left, right))
            counted, counts = (np.frombuffer(b"".join(side["counts"]), np.uint8).reshape(-1, BINS) for side in (left, right))
            others, groups = right["doc"].to_numpy(), right["component"].to_numpy()
            for row, bins, doc, group in zip(one, counted, left["doc"], left["component"], strict=True):
                near = np.flatnonzero(((two == row).sum(axis=1) >= enough) & (groups != group))
                near = others[near[may_be_similar(bins, counts[near], least_percent)]]
                a.append(np.minimum(near, doc))
                b.append(np.maximum(near, doc))
        return pd.DataFrame({"a": np.concatenate(a) if a else [], "b": np.concatenate(b) if b else []}, dtype=np.int64)

    return compare


def _open_pairs(rest: DataFrame, classes: DataFrame, least_percent: int) -> DataFrame:
    """The promising pairs (a, b) of all buckets in rest (band, doc, component, size), compared block by block.

    The members of a bucket's largest group are linked already, so only the
    others look for partners, among all members. A bucket with one large group
    and a few others is sent once, not once per block.
    """
    largest = rest.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band").agg(F.max(F.struct("n", "component")).alias("largest"))
    members = rest.join(largest, "band").select(
        "band", "doc", "component", (F.col("component") != F.col("largest.component")).alias("seeks"),
        F.ceil((F.col("size") - F.col("largest.n")) / BLOCK).cast("int").alias("seeking"), F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"),
    )
    signed = classes.select(F.col("first_id").alias("doc"), "signature", "counts")

    def dealt(rows: DataFrame, left: Column, right: Column) -> DataFrame:
        sent = rows.select("band", "doc", "component", left.alias("l"), right.alias("r")).join(signed, "doc")
        return sent.select(*(F.col(c).alias(c) for c in sent.columns))

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("doc"), F.col(blocks)).cast("int")

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    left, right = dealt(members.where("seeks"), own("seeking"), every("blocks")), dealt(members, every("seeking"), own("blocks"))
    keys = ["band", "l", "r"]
    return saved(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(_promising(least_percent), "a long, b long").distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    return saved(
        pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .mapInArrow(_similar(least_percent), "a long, b long")
    )


def near_duplicates(docs: DataFrame, least_percent: int = 80) -> DataFrame:
    """Group documents whose sets of five-word shingles have a similarity of at least least_percent.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable by
    links) and kept (doc_id = component_id) for each row of docs; only its
    doc_id and text are read. Texts are lower-cased (A-Z) and cut at ASCII
    white space. Documents without words or with a null doc_id link with
    nothing. Rows that share a doc_id count as one document.

    Equal sets meet in one group first, so copies cost one row each. Texts
    that share a band become candidates. First each is compared with the
    smallest text it shares a bucket with, then with a few members of its
    largest bucket, which joins most of a large group. In buckets that still
    hold several groups all signatures and shingle counts are compared across
    groups, and pairs that may be similar enough are confirmed on their full sets.
    """
    docs = docs.select("doc_id", "text")
    signed = saved(docs.mapInArrow(_signed, "doc_id long, n_shingles long, sum_a long, sum_b long, bands array<long>, signature binary, counts binary"))
    same = ["n_shingles", "sum_a", "sum_b"]
    classes = saved(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature"), F.any_value("counts").alias("counts")))
    filled = classes.select(F.explode("bands").alias("band"), F.col("first_id").alias("doc"), "n_shingles")
    shared = filled.groupBy("band").agg(F.min("doc").alias("lead"), F.max("doc").alias("last"), F.count("*").alias("size")).where("lead != last")
    buckets = saved(filled.join(shared.drop("last"), "band"))
    # Only texts that share a bucket are shingled again, and once for all comparisons.
    sharing = buckets.select(F.col("doc").alias("doc_id")).distinct()
    sets = saved(docs.join(sharing, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_with_sets, "doc_id long, shingles binary"))

    other = F.col("other_shingles")
    alike_in_size = 100 * F.least("n_shingles", other) >= least_percent * F.greatest("n_shingles", other)
    sizes = buckets.where("doc = lead").select(F.col("lead").alias("a"), F.col("n_shingles").alias("other_shingles")).distinct()
    nearest = saved(buckets.where("doc != lead").groupBy(F.col("doc").alias("b"), "n_shingles").agg(F.min("lead").alias("a")))
    links = _confirmed(nearest.join(sizes, "a").where(alike_in_size).select("a", "b"), sets, least_percent)
    groups = components(links)
    settled = buckets.where("size = 2 and doc != lead").join(nearest.select(F.col("b").alias("doc"), F.col("a").alias("lead")), ["doc", "lead"]).select("band")
    rest, turn = buckets.join(settled, "band", "left_anti").select("band", "doc", "n_shingles", "size"), 0
    while True:
        labelled = rest.join(groups.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
        mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band")
        rest = saved(labelled.join(mixed, "band"))
        if turn < SAMPLED:
            asking = rest.groupBy("doc", "n_shingles", "component").agg(F.max_by("band", F.struct("size", F.xxhash64("band", F.lit(turn)))).alias("band"))
            asked = rest.withColumn("place", F.row_number().over(Window.partitionBy("band").orderBy(F.xxhash64("doc", F.lit(turn))))).where(F.col("place") <= SAMPLE)
            probe = asked.select("band", F.col("doc").alias("probe"), F.col("component").alias("its"), F.col("n_shingles").alias("other_shingles"))
            tried = asking.join(probe, "band").where("component != its").where(alike_in_size)
            tried = saved(tried.select(F.least("doc", "probe").alias("a"), F.greatest("doc", "probe").alias("b")).distinct())
        else:
            tried = _open_pairs(rest, classes, least_percent)
        links = groups.select(F.col("component").alias("a"), F.col("node").alias("b")).union(_confirmed(tried, sets, least_percent))
        groups = components(links)
        if turn == SAMPLED:
            break
        rest, turn = rest.select("band", "doc", "n_shingles", "size"), turn + 1

    owners = classes.select(*same, "first_id").join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component"))
    return signed.join(owners, same, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents at a similarity of 0.85."""
    return near_duplicates(table(spark, folder, "documents"), 85)
