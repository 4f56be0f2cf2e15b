"""Packing tokenised documents into training sequences with little padding."""

from __future__ import annotations

import base64
import bisect
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import chunks, saved, table

CAPACITY = 2048
#: How the byte-level vocabulary cuts text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Strings that the vocabulary holds as one token, which no merge reaches.
ADDED = {"<|endoftext|>": 50256}
#: White space as SPLIT_PATTERN knows it, for a character class.
SPACES = r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: Token that ends every document.
END = 0
#: Text bytes encoded together; in more text, fewer words are new.
TOKENISED_BYTES = 12 << 20
#: Pricing rounds, patterns taken from each, and how strongly prices follow the share of a length that is still unpacked.
ROUNDS, PATTERNS, GREED = 150, 128, 4.0
#: Parts in which the pieces of one length are numbered.
PARTS = 256


@lru_cache(maxsize=2)
def vocabulary(folder: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of the vocabulary file in folder, which every machine holds, and the bytes in each token."""
    with open(os.path.join(folder, VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=ADDED), sizes


def token_ids(texts: pa.Array, folder: str) -> Iterator[np.ndarray]:
    """The ids of each text, END included.

    A space with a word behind it always begins a token. So texts are cut at
    spaces and each different part is encoded once. Texts in which a space
    stands between or after other white space don't follow that rule and are
    encoded whole, and so are those that hold an added token.
    """
    encoder, sizes = vocabulary(folder)
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, f"[{SPACES}] ([{SPACES}]|\\z)").to_numpy(zero_copy_only=False)
    for added in ADDED:
        whole = whole | pc.match_substring(texts, added).to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    plain = pc.match_substring_regex(words, f"^[^{SPACES}]").to_numpy(zero_copy_only=False)

    joined = encoder.encode_to_numpy("".join([" " + w for w in words.filter(pa.array(plain)).to_pylist()])).astype(np.uint32)
    ends = np.cumsum(pc.binary_length(words).to_numpy()[plain].astype(np.int64) + 1)
    cuts = np.concatenate([[0], np.searchsorted(np.cumsum(sizes[joined]), ends) + 1]).astype(np.int64)
    firsts = codes[bounds[:-1]]
    single = [encoder.encode_ordinary(" " + w) for w in words.filter(pa.array(~plain)).to_pylist()] + [encoder.encode_ordinary(w) for w in words.take(pa.array(firsts)).to_pylist()] + [[END]]
    flat = np.concatenate([joined, *(np.array(x, np.uint32) for x in single)])
    counts = np.zeros(len(words) + len(firsts) + 1, np.int64)
    starts = np.zeros_like(counts)
    alone = np.concatenate([np.flatnonzero(~plain), np.arange(len(words), len(counts))])
    counts[np.flatnonzero(plain)], starts[np.flatnonzero(plain)] = np.diff(cuts), cuts[:-1]
    counts[alone] = [len(x) for x in single]
    starts[alone] = len(joined) + np.cumsum(counts[alone]) - counts[alone]

    codes[bounds[:-1]] = len(words) + np.arange(len(firsts))
    codes = np.insert(codes, bounds[1:], len(counts) - 1)
    each = counts[codes]
    before = np.concatenate([[0], np.cumsum(each)])
    source = np.repeat((starts[codes] - before[:-1]).astype(np.int32), each)
    source += np.arange(before[-1], dtype=np.int32)
    ids = flat[source]
    edges = before[bounds + np.arange(len(bounds))]
    for i, (start, stop) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        yield np.array([*encoder.encode(texts[i].as_py(), allowed_special="all"), END], np.uint32) if whole[i] else ids[start:stop]


def _pieces(folder: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=TOKENISED_BYTES):
            rows = []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(), token_ids(part.column("text"), folder), strict=True):
                stops = [*range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip([0, *stops], stops, strict=False)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop].astype("<u4").tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def _best_values(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack over all capacities: the best total price, and the length chosen last (0: leave one token empty)."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = prices[1 : room + 1] + best[room - 1 :: -1] if room > 1 else prices[1:2] + best[:1]
        length = int(np.argmax(options))
        best[room], choice[room] = (options[length], length + 1) if options[length] > best[room - 1] else (best[room - 1], 0)
    return best, choice


def patterns(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences), which together hold counts[s] pieces of each length s.

    Solves the linear program over all ways to fill a sequence by
    multiplicative weights: a length's price grows with the share of its
    pieces that is not yet packed, a knapsack over these prices yields the
    patterns worth most, and each is used a rounded-down number of times.
    What rounding leaves goes, longest first, to where it fits best.
    """
    left, out = counts.copy(), []
    lengths = np.arange(capacity + 1)
    for _ in range(ROUNDS):
        share = np.divide(left, counts, out=np.zeros(len(left)), where=counts > 0)
        if not left.any():
            break
        _, choice = _best_values(np.where(left > 0, lengths * np.exp(GREED * (share - share.max())), -np.inf), capacity)
        made = 0
        for length in np.argsort(-share * lengths, kind="stable")[:PATTERNS]:
            if not left[length]:
                continue
            taken, room = [int(length)], capacity - int(length)
            while room:
                taken, room = ([*taken, int(choice[room])], room - int(choice[room])) if choice[room] else (taken, room - 1)
            fits = min(left[s] // n for s, n in Counter(taken).items())
            if fits and sum(taken) == capacity:
                times = max(1, int(fits) // 4)
                out.append((tuple(sorted(taken, reverse=True)), times))
                for s in taken:
                    left[s] -= times
                made += times
        if not made:
            break

    open_rooms: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []

    def put(taken: tuple[int, ...], times: int) -> None:
        room = capacity - sum(taken)
        if not open_rooms[room]:
            bisect.insort(rooms, room)
        open_rooms[room].append((taken, times))

    for length in range(capacity, 0, -1):
        waiting = int(left[length])
        while waiting:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, waiting)
                put((length,) * each, waiting // each)
                waiting %= each
                continue
            taken, times = open_rooms[rooms[at]].pop()
            if not open_rooms[rooms[at]]:
                rooms.pop(at)
            used = min(times, waiting)
            if times > used:
                put(taken, times - used)
            put((*taken, length), used)
            waiting -= used
    return out + [x for room in rooms for x in open_rooms[room]]


def pack(docs: DataFrame, vocabulary_folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Place all documents (doc_id, text) in sequences of at most capacity tokens.

    A document is its token ids and END; a null text counts as empty. Longer
    documents are cut into full pieces with a shorter one in front. Returns
    per piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. Repeated rows and rows with a null doc_id are packed like others.

    Only the histogram of lengths goes to the driver; the sequence and offset
    of a piece follow from its number among the pieces of its length, which
    are numbered in parts so that a frequent length is spread over tasks.
    """
    pieces = saved(docs.select("doc_id", "text").mapInArrow(_pieces(vocabulary_folder, capacity), "doc_id long, piece int, start long, length long, ids_crc32 long"))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(PARTS)).cast("int"))
    sizes = saved(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n

    slots, sequence = defaultdict(list), 0
    for taken, times in patterns(counts, capacity):
        for length, offset in zip(taken, np.cumsum((0, *taken)), strict=False):
            slots[length].append((times, sequence, int(offset)))
        sequence += times
    slots = {length: np.array(rows, np.int64) for length, rows in slots.items()}
    firsts = {length: np.cumsum(rows[:, 0]) - rows[:, 0] for length, rows in slots.items()}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequences, offsets = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            number = batch["number"].to_numpy()
            for length, at in batch.groupby("length").indices.items():
                slot = np.searchsorted(firsts[length], number[at], side="right") - 1
                sequences[at] = slots[length][slot, 1] + number[at] - firsts[length][slot]
                offsets[at] = slots[length][slot, 2]
            yield batch.drop(columns="number").assign(sequence_id=sequences, offset=offsets)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("row", F.row_number().over(within)).join(offsets, ["length", "part"]).withColumn("number", F.col("earlier") + F.col("row") - 1)
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2,048 tokens, with the vocabulary in the folder that TOKENIZER_DIR names."""
    return pack(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
