"""Passages that earlier documents already hold, found with suffix automata and removed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import chunks, mix, saved, split_words, table, window_hashes, word_hashes

#: Words that must repeat in a row, and words in the runs that lead equal passages to the same shard.
WINDOW, ANCHOR = 13, 8
#: An anchor that stands among other words in more documents than this would fill a shard alone; its windows are
#: spread by their own hash. Copies don't count: equal passages are sent on once.
HOT = 2000
#: Words of a document whose anchors, where they stand there first, share a shard.
STRETCH = 64
#: Words in one automaton, unless one shard has more.
SHARD_WORDS = 20_000
#: An anchor is known by this many leading bits of its hash, the first BUCKET_BITS of which pick its bucket; the
#: other bits of a 64-bit number name its shard.
ANCHOR_BITS, BUCKET_BITS = 42, 10
SHARD_BITS = np.uint64(64 - ANCHOR_BITS)
#: Bits of the filter that keeps documents without repeats out of a join.
FILTER_BITS = 1 << 23


class SuffixAutomaton:
    """All substrings of the word sequences added to it, each with the smallest document that holds it."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [1 << 63]

    def _state(self, arcs: dict[int, int], link: int, length: int, first: int) -> int:
        self.next.append(arcs)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def add(self, words: list[int], document: int) -> None:
        arcs, link, length = self.next, self.link, self.length
        last = 0
        for word in words:
            known = arcs[last].get(word)
            if known is not None and length[known] == length[last] + 1:
                last = known
                self.first[last] = min(self.first[last], document)
                continue
            new = -1 if known is not None else self._state({}, 0, length[last] + 1, document)
            at = last
            while at >= 0 and word not in arcs[at]:
                arcs[at][word] = new
                at = link[at]
            if at >= 0:
                target = arcs[at][word]
                if length[target] > length[at] + 1:
                    copy = self._state(dict(arcs[target]), link[target], length[at] + 1, self.first[target])
                    while at >= 0 and arcs[at].get(word) == target:
                        arcs[at][word] = copy
                        at = link[at]
                    link[target] = copy
                    target = copy
                if new >= 0:
                    link[new] = target
                else:
                    new = target
                    self.first[new] = min(self.first[new], document)
            last = new

    def settle(self) -> None:
        """Hand every state's document on to the states of its suffixes; needed before match()."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            self.first[up] = min(self.first[up], self.first[state])

    def match(self, words: list[int], least: int) -> list[int]:
        """Matching statistics of the words: for each run of `least` words, the smallest document that holds it, or -1."""
        out, state, size = [], 0, 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            state = self.next[state].get(word, 0)
            size = size + 1 if state else 0
            while size >= least and self.length[self.link[state]] >= least:
                state = self.link[state]
                size = self.length[state]
            if i >= least - 1:
                out.append(self.first[state] if size >= least else -1)
        return out


def _leads(hashes: np.ndarray) -> np.ndarray:
    """For each window the least hash of its runs of ANCHOR words. Equal windows have equal ones, and neighbours mostly share theirs."""
    runs = window_hashes(hashes, ANCHOR)
    count = len(hashes) - WINDOW + 1
    return np.min([runs[i : i + count] for i in range(WINDOW - ANCHOR + 1)], axis=0) if count > 0 else np.zeros(0, np.uint64)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    for part in chunks(batches):
        words, bounds = split_words(part.column("text"))
        yield part, words, word_hashes(words), bounds


def _print(hashes: np.ndarray) -> int:
    """A hash of a whole word sequence; it tells rows apart that share a doc_id."""
    places = mix(np.arange(1, len(hashes) + 1, dtype=np.uint64)) | np.uint64(1)
    return int((hashes * places).sum(dtype=np.uint64).view(np.int64))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of many documents at once, by bucket: the rest of each hash, its document, the stretch it stands in and a byte that tells the words around it."""
    for part, _, hashes, bounds in _documents(batches):
        each = [np.unique(_leads(hashes[a:b]), return_index=True) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        anchors, stretches = np.concatenate([x for x, _ in each]), np.concatenate([(at // STRETCH).astype(np.uint8) for _, at in each])
        around = np.concatenate([window_hashes(hashes[a:b], WINDOW)[at] for (_, at), a, b in zip(each, bounds[:-1], bounds[1:], strict=True)]).astype(np.uint8)
        documents = np.repeat(part.column("doc_id").to_numpy(), [len(x) for x, _ in each])
        buckets = (anchors >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)
        order = np.argsort(buckets, kind="stable")
        rests = (anchors[order] >> SHARD_BITS).astype(np.uint32)
        numbers, firsts = np.unique(buckets[order], return_index=True)
        ends = [*firsts[1:].tolist(), len(order)]
        rows = [
            # Bytes of equal weight lie together, which packs better.
            (rests[a:b].tobytes(), documents[order[a:b]].view(np.uint8).reshape(-1, 8).T.tobytes(), stretches[order[a:b]].tobytes(), around[order[a:b]].tobytes())
            for a, b in zip(firsts.tolist(), ends, strict=True) if b > a
        ]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(numbers[: len(rows)].astype(np.int32)), *[pa.array(c, pa.binary()) for c in columns]], names=["bucket", "rests", "documents", "stretches", "around"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's anchors that others have too, every one with its shard: 0 if too many texts differ around it. Rows come sorted by bucket."""
    held: list[tuple[bytes, bytes, bytes, bytes]] = []

    def told(bucket: int) -> pa.RecordBatch:
        rests = np.concatenate([np.frombuffer(r, np.uint32) for r, *_ in held])
        documents = np.concatenate([np.ascontiguousarray(np.frombuffer(d, np.uint8).reshape(8, -1).T).view(np.int64)[:, 0] for _, d, *_ in held])
        stretches, around = (np.concatenate([np.frombuffer(row[i], np.uint8) for row in held]) for i in (2, 3))
        order = np.argsort(rests, kind="stable")
        rests, documents, stretches, around = rests[order], documents[order], stretches[order], around[order]
        firsts = np.flatnonzero(np.concatenate([[True], rests[1:] != rests[:-1]]))
        counts = np.diff(np.concatenate([firsts, [len(rests)]]))
        low, high = np.minimum.reduceat(documents, firsts), np.maximum.reduceat(documents, firsts)
        stretch = np.minimum.reduceat(np.where(documents == np.repeat(low, counts), stretches, 255), firsts)
        shards = np.maximum(mix(mix(low.view(np.uint64)) + stretch.astype(np.uint64)) >> np.uint64(ANCHOR_BITS), np.uint64(1))
        for i in np.flatnonzero(counts > HOT):
            if counts[i] - np.bincount(around[firsts[i] : firsts[i] + counts[i]]).max() > HOT:
                shards[i] = 0
        several = np.repeat(low < high, counts)
        anchors = (np.uint64(bucket) << np.uint64(ANCHOR_BITS - BUCKET_BITS) | rests[several].astype(np.uint64)) << SHARD_BITS
        return pa.RecordBatch.from_arrays([pa.array(documents[several]), pa.array((anchors | np.repeat(shards, counts)[several]).view(np.int64))], names=["doc_id", "anchor"])

    last = -1
    for batch in batches:
        for bucket, *row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "rests", "documents", "stretches", "around")), strict=True):
            if held and bucket != last:
                yield told(last)
                held = []
            last = bucket
            held.append(tuple(row))
    if held:
        yield told(last)


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that go to one shard: shard, hashes of the passage and of the whole text, document, first word and half of each word's hash."""
    for part, _, hashes, bounds in _documents(batches):
        rows = []
        step = np.uint64(0x9E3779B97F4A7C15)
        most = int(np.diff(bounds).max(initial=0))
        powers, inverses = (np.cumprod(np.full(most, x, np.uint64), dtype=np.uint64) for x in (step, np.uint64(pow(int(step), -1, 1 << 64))))
        for doc_id, anchors, a, b in zip(part.column("doc_id").to_pylist(), part.column("anchors"), bounds[:-1], bounds[1:], strict=True):
            own, known = hashes[a:b], np.sort(anchors.values.to_numpy().view(np.uint64))
            leads, windows = _leads(own) >> SHARD_BITS, window_hashes(own, WINDOW)
            at = np.minimum(np.searchsorted(known >> SHARD_BITS, leads), len(known) - 1)
            wanted = np.flatnonzero(known[at] >> SHARD_BITS == leads)
            if not len(wanted):
                continue
            shards = known[at] & np.uint64((1 << int(SHARD_BITS)) - 1)
            shards = np.where(shards == 0, windows, shards).view(np.int64)
            breaks = np.flatnonzero((np.diff(wanted) > 1) | (np.diff(shards[wanted]) != 0)) + 1
            firsts, lasts = wanted[np.concatenate([[0], breaks])], wanted[np.concatenate([breaks - 1, [len(wanted) - 1]])]
            totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(windows * powers[: len(windows)], dtype=np.uint64)])
            marks = mix((totals[lasts + 1] - totals[firsts]) * inverses[firsts]).view(np.int64)
            text, packed = _print(own), (own >> np.uint64(32)).astype(np.uint32).tobytes()
            rows += [(s, m, doc_id, text, i, packed[4 * i : 4 * (j + WINDOW)]) for s, m, i, j in zip(shards[firsts].tolist(), marks.tolist(), firsts.tolist(), lasts.tolist(), strict=True)]
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()), strict=True)], names=["shard", "mark", "doc_id", "print", "start", "words"])


def _stretches(firsts: list[int]) -> list[dict[str, int]]:
    """Neighbouring windows that the same document holds first, as one: that document, the first window and the last."""
    out: list[dict[str, int]] = []
    for i, first in enumerate(firsts):
        if first < 0:
            continue
        if out and out[-1]["first"] == first and out[-1]["stop"] == i - 1:
            out[-1]["stop"] = i
        else:
            out.append({"first": first, "start": i, "stop": i})
    return out


def _first_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build an automaton of each shard's passages, then stream the passages through it. Rows come sorted by shard."""
    held: list[tuple[int, int, int, list[int]]] = []

    def searched() -> pa.RecordBatch:
        automaton = SuffixAutomaton()
        for _, _, first, words in held:
            automaton.add(words, first)
        automaton.settle()
        found = [_stretches(automaton.match(words, WINDOW)) for *_, words in held]
        arrays = [pa.array([h[0] for h in held], pa.int64()), pa.array([h[1] for h in held], pa.int64()), pa.array(found, pa.list_(pa.struct({"first": pa.int64(), "start": pa.int32(), "stop": pa.int32()})))]
        return pa.RecordBatch.from_arrays(arrays, names=["shard", "mark", "found"])

    size = 0
    for batch in batches:
        for shard, mark, first, words in zip(*(batch.column(c).to_pylist() for c in ("shard", "mark", "first", "words")), strict=True):
            if size >= SHARD_WORDS and shard != held[-1][0]:
                yield searched()
                held, size = [], 0
            held.append((shard, mark, first, np.frombuffer(words, np.uint32).tolist()))
            size += len(held[-1][3])
    if held:
        yield searched()


def _joined(words: pa.Array, bounds: np.ndarray) -> list[str]:
    """The words between neighbouring bounds, joined by a space."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words), " ").to_pylist()


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, words, hashes, bounds in _documents(batches):
        prints = [_print(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        texts = [_digest(text) for text in _joined(words, bounds)]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints, pa.int64()), pa.array(np.diff(bounds)), pa.array(texts, pa.string())], names=["doc_id", "print", "n_words", "whole"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that their windows cover. Windows found in another text of the same doc_id are passed over."""
    for part, words, hashes, bounds in _documents(batches):
        rows = []
        for doc_id, found_in, spans, a, b in zip(part.column("doc_id").to_pylist(), part.column("print").to_pylist(), part.column("spans"), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if _print(hashes[a:b]) != found_in:
                continue
            edges = np.zeros(b - a + 1, np.int64)
            np.add.at(edges, spans.values.field("start").to_numpy(), 1)
            np.add.at(edges, spans.values.field("stop").to_numpy() + WINDOW, -1)
            keep = np.cumsum(edges[:-1]) == 0
            kept = _joined(words[a:b].filter(pa.array(keep)), np.array([0, keep.sum()]))[0]
            rows.append((doc_id, found_in, int((~keep).sum()), _digest(kept), kept))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)], names=["doc_id", "print", "n_removed", "kept", "kept_text"])


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id may be in ids: all that are and some others, told by a bitmap of fixed size."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).cast("int")
    bits = np.zeros(FILTER_BITS, bool)
    bits[ids.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    packed = np.packbits(bits)

    @F.pandas_udf("boolean")
    def marked(slots):
        at = slots.to_numpy(np.int64)
        return type(slots)((packed[at >> 3] >> (7 - (at & 7)) & 1).astype(bool))

    return docs.where(marked(slot))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, print, spans): the windows of WINDOW words of each text that also stand in a document with a smaller doc_id.

    A span has the first word of its first and of its last window. Anchors
    shared by several documents point out the passages that may repeat. An
    anchor's shard is the stretch of text where it stands first, so a copied
    passage mostly stays in one piece. Equal pieces are sent on once, to their
    shard, where a suffix automaton tells which document holds each window first.
    """
    anchors = docs.mapInArrow(_anchors, "bucket int, rests binary, documents binary, stretches binary, around binary")
    shared = anchors.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_shared, "doc_id long, anchor long")
    marked = saved(shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors")))
    passages = _likely(docs, marked).join(marked, "doc_id").mapInArrow(_passages, "shard long, mark long, doc_id long, print long, start int, words binary")
    different = passages.groupBy("shard", "mark").agg(F.min("doc_id").alias("first"), F.any_value("words").alias("words"))
    found = different.repartition("shard").sortWithinPartitions("shard").mapInArrow(_first_documents, "shard long, mark long, found array<struct<first: long, start: int, stop: int>>")
    earlier = F.filter("found", lambda x: x["first"] < F.col("doc_id"))
    spans = F.transform(earlier, lambda x: F.struct((F.col("start") + x["start"]).alias("start"), (F.col("start") + x["stop"]).alias("stop")))
    windows = passages.select("shard", "mark", "doc_id", "print", "start").join(found, ["shard", "mark"]).select("doc_id", "print", spans.alias("spans"))
    return windows.where(F.size("spans") > 0).groupBy("doc_id", "print").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each word of docs (doc_id, text) that a window repeated from a document with a smaller doc_id covers.

    Words are cut at ASCII white space and left unchanged. Returns doc_id,
    n_words, n_removed, kept_sha256 (of the kept words joined by a space) and
    kept_text, which is null where nothing was removed. Windows are judged on
    the input. Null and empty texts have no words. Every row of docs gives one
    row, also where a doc_id repeats; each of its texts is cut by what smaller
    doc_ids hold. Rows without a doc_id are left whole.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    repeated = saved(repeated_windows(known))
    cut = _likely(known, repeated).join(repeated, "doc_id").mapInArrow(_cut, "doc_id long, print long, n_removed long, kept string, kept_text string").dropDuplicates(["doc_id", "print"])
    whole = docs.mapInArrow(_whole, "doc_id long, print long, n_words long, whole string")
    return whole.join(cut, ["doc_id", "print"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("kept", "whole").alias("kept_sha256"), "kept_text"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of earlier ones are removed, as counts and a digest."""
    return remove_repeats(table(spark, folder, "documents")).drop("kept_text")
