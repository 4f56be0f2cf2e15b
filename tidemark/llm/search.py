"""Ranked lexical search with an index whose documents are grouped by length.

A term's part in a score depends on its occurrences tf in a document and on the
document's length, which enters as a whole number m. Documents with equal m form
a stratum. Within one, equal tf means an equal part, so parts are worked out once
per stratum and tf, and a term's largest tf there bounds what it can add. A query
visits strata from the highest bound down, until no stratum left can hold a
better document than those found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import chunks, split_words, table

BEST = 10
#: Text bytes under one index, and query text bytes searched in one pass over the documents.
INDEX_BYTES, QUERY_BYTES = 24 << 20, 16 << 20
#: Part of m that follows the document's length, in percent.
BY_LENGTH = 90
#: Strata that a query visits first; then four times as many, and so on.
FIRST_VISIT = 16
#: ASCII characters that are neither digits nor letters stand between terms.
_BETWEEN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased terms of all texts, and where each text's terms begin (one more entry at the end)."""
    lower = pc.ascii_lower(pc.fill_null(texts, ""))
    _, offsets, data = lower.buffers()
    spaced = pa.py_buffer((data.to_pybytes() if data else b"").translate(_BETWEEN))
    return split_words(pa.StringArray.from_buffers(len(lower), offsets, spaced, offset=lower.offset))


def _postings(part: pa.RecordBatch, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, and (text, place in terms, occurrences) for all texts and the given terms in them."""
    words, bounds = split_terms(part.column("text"))
    sizes = np.diff(bounds)
    at = pc.fill_null(pc.index_in(words, value_set=terms), -1).to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)
    pairs, times = np.unique((text * len(terms) + at)[at >= 0], return_counts=True)
    return sizes, pairs // max(1, len(terms)), pairs % max(1, len(terms)), times


class StratifiedIndex:
    """Postings of documents, grouped by term and stratum, most occurrences first."""

    def __init__(self, doc_ids: np.ndarray, lengths: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray) -> None:
        strata, stratum = np.unique(lengths, return_inverse=True)
        order = np.lexsort((-times, stratum[doc], term))
        self.doc_ids, self.doc, self.strata = doc_ids, doc[order], len(strata)
        places, term, times = stratum[self.doc], term[order], times[order]
        kinds, which = np.unique(places * (times.max(initial=0) + 1) + times, return_inverse=True)
        m, tf = strata[kinds // (times.max(initial=0) + 1)], kinds % (times.max(initial=0) + 1)
        self.part = ((1_000_000_000 * tf) // (1000 * tf + 8 * m))[which]
        new = np.ones(len(order), bool)
        new[1:] = (term[1:] != term[:-1]) | (places[1:] != places[:-1])
        self.begin = np.append(np.flatnonzero(new), len(order))
        self.group_term, self.group_stratum = term[self.begin[:-1]], places[self.begin[:-1]]

    def search(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray, found: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the documents that belong among the `most` best ones to the scores and ids found so far."""
        first, last = np.searchsorted(self.group_term, terms), np.searchsorted(self.group_term, terms, side="right")
        groups, weight = _ranges(first, last), np.repeat(weights, last - first)
        bounds = np.bincount(self.group_stratum[groups], weight * self.part[self.begin[groups]], self.strata)
        order, at, step = np.argsort(-bounds, kind="stable"), 0, FIRST_VISIT
        while at < len(order) and bounds[order[at]] > 0 and not (len(scores) == most and bounds[order[at]] < scores[-1]):
            visited = np.zeros(self.strata, bool)
            visited[order[at : at + step]] = True
            inside = visited[self.group_stratum[groups]]
            starts, stops = self.begin[groups[inside]], self.begin[groups[inside] + 1]
            postings = _ranges(starts, stops)
            # Sums stay far below 2**53, so they are exact in doubles.
            total = np.bincount(self.doc[postings], np.repeat(weight[inside], stops - starts) * self.part[postings]).astype(np.int64)
            good = np.flatnonzero(total >= (scores[-1] if len(scores) == most else 1))
            scores, found = np.concatenate([scores, total[good]]), np.concatenate([found, self.doc_ids[good]])
            best = np.lexsort((found, -scores))[:most]
            scores, found = scores[best], found[best]
            at, step = at + step, step * 4
        return scores, found


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers of the half-open ranges, one range after another."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _statistics(terms: pa.Array):
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for part in chunks(batches):
            sizes, _, term, _ = _postings(part, terms)
            holders += np.bincount(term, minlength=len(terms))
            documents, length = documents + int((sizes > 0).sum()), length + int(sizes.sum())
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *held.tolist()], pa.int64()), pa.array([documents, length, *holders[held].tolist()], pa.int64())], names=["term", "n"])

    return gathered


def _ranked(terms: pa.Array, queries: list[tuple[int | None, np.ndarray, np.ndarray]], documents: int, length: int, most: int):
    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        held: list[tuple[np.ndarray, ...]] = []

        def searched() -> None:
            rows = np.cumsum([0] + [len(h[0]) for h in held])
            doc_ids, sizes, doc, term, times = (np.concatenate(c) for c in zip(*((i, s, d + row, t, n) for (i, s, d, t, n), row in zip(held, rows, strict=False)), strict=True))
            m = 100 - BY_LENGTH + BY_LENGTH * sizes * documents // max(1, length)
            index = StratifiedIndex(doc_ids, m, doc, term, times)
            for i, (_, own, weights) in enumerate(queries):
                best[i] = index.search(own, weights, *best[i], most)

        size = 0
        for part in chunks(batches):
            part = part.filter(pc.is_valid(part.column("doc_id")))
            held.append((part.column("doc_id").to_numpy(), *_postings(part, terms)))
            size += part.nbytes
            if size >= INDEX_BYTES:
                searched()
                held, size = [], 0
        if held:
            searched()
        items = [item for (item, _, _), (scores, _) in zip(queries, best, strict=True) for _ in scores]
        arrays = [pa.array(items, pa.int64()), *(pa.array(np.concatenate([b[i] for b in best]) if best else [], pa.int64()) for i in (1, 0))]
        yield pa.RecordBatch.from_arrays(arrays, names=["item_id", "doc_id", "score"])

    return ranked


def _search_block(docs: DataFrame, items: list[tuple[int | None, str | None]], most: int) -> DataFrame:
    words, bounds = split_terms(pa.array([text for _, text in items], pa.string()))
    coded = words.dictionary_encode()
    terms, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    own: dict[int | None, list[np.ndarray]] = {}
    for (item, _), a, b in zip(items, bounds[:-1], bounds[1:], strict=True):
        own.setdefault(item, []).append(codes[a:b])

    counts = {r["term"]: r["n"] for r in docs.mapInArrow(_statistics(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, length = counts.get(-2, 0), counts.get(-1, 0)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    queries = [(item, used := np.unique(np.concatenate(parts)), weight[used]) for item, parts in own.items()]
    return docs.mapInArrow(_ranked(terms, queries, documents, length, most), "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """The `most` best documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id and score.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. Equal scores go by ascending doc_id, and documents without a
    term of the item are left out. Null and empty texts have no terms. Rows that
    share an item_id, or lack one, are one item with the terms of all. Repeated
    documents are ranked each for itself; those without a doc_id only count in
    the statistics.

    Items are searched in blocks of bounded size, each against all documents.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // QUERY_BYTES + 1
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect() if blocks > 1 else items.collect()
        part = _search_block(docs, [tuple(r) for r in own], most)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark passage."""
    return ranked_search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
