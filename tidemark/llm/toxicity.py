"""Toxic passages: maximum-scoring segments over the log-odds of words."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import bounded_sample, chunks, held_out, saved, table
from tidemark.llm.neardup import near_duplicates

#: Labelled documents used for training, at most; small enough to send their ids to every task.
LABELLED = 100_000
#: Words in the model, at most: those whose log-odds are most certain.
MODEL_WORDS = 50_000
#: Documents that the prior adds to each word, and how many standard errors log-odds must lie from zero.
PRIOR, CERTAINTY = 10.0, 2.0
#: What every word without certain log-odds takes from a segment.
DRIFT = 0.02
#: A segment is significant if clean text as long holds one like it less often than this.
SIGNIFICANT = 0.05
#: Letters that stand for all words beginning with them.
STEM = 5
WORD = re.compile(r"[^\W\d_]+")


def _word_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, toxic, documents): in how many documents of a batch each word occurs."""
    for part in chunks(batches):
        counts: dict[tuple[str, int], int] = {}
        for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
            words = set(WORD.findall((text or "").lower()))
            for word in words | {w[:STEM] + "*" for w in words if len(w) > STEM}:
                counts[word, toxic] = counts.get((word, toxic), 0) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in counts], pa.string()), pa.array([t for _, t in counts], pa.int32()), pa.array(counts.values(), pa.int64())], names=["word", "toxic", "documents"]
        )


def without_copies(marked: DataFrame) -> DataFrame:
    """One document of each group of near duplicates with the same label in marked (doc_id, text, toxic)."""
    groups = near_duplicates(marked).select("doc_id", "component_id").distinct()
    firsts = marked.select("doc_id", "toxic").join(groups, "doc_id").groupBy("component_id", "toxic").agg(F.min("doc_id").alias("doc_id"))
    firsts = saved(firsts.select("doc_id").distinct())
    kept = marked.join(F.broadcast(firsts), "doc_id", "left_semi")
    return kept if kept.count() == firsts.count() else kept.dropDuplicates(["doc_id", "text"])  # only repeated ids need their texts compared


def word_weights(marked: DataFrame) -> dict[str, float]:
    """Certain log-odds of words between toxic and clean documents (doc_id, text, toxic), under a Dirichlet prior.

    The prior adds PRIOR documents to each word, toxic and clean as in the
    whole sample. It pulls rare words towards zero, and what stays uncertain
    gets no weight. Near copies count once, else the words of one text
    that was copied often would pass for toxic.
    """
    marked = without_copies(marked)
    n_toxic, n_clean = marked.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    if not n_toxic or not n_clean:
        return {}
    part = n_toxic / (n_toxic + n_clean)
    toxic, clean = (F.sum(F.when(F.col("toxic") == label, F.col("documents")).otherwise(0)) for label in (1, 0))
    words = marked.mapInArrow(_word_documents, "word string, toxic int, documents long").groupBy("word").agg(toxic.alias("a"), clean.alias("b"))
    a, b = F.col("a") + PRIOR * part, F.col("b") + PRIOR * (1 - part)
    odds = F.log(a / n_toxic) - F.log(b / n_clean)
    certain = words.select("word", odds.alias("odds"), (F.abs(odds) / F.sqrt(1 / a + 1 / b)).alias("certainty")).where(F.col("certainty") >= CERTAINTY)
    return {w: float(x) for w, x, _ in certain.orderBy(F.desc("certainty"), "word").limit(MODEL_WORDS).collect()}


def segments(scores: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs (first place, last place, score), found in one scan.

    scores has the places with a weight in order; every place without one
    costs drift. Each positive place opens a run, which takes in earlier runs
    as long as the text from there on scores more than what it would leave.
    A run knows the nearest earlier one with a lower total before it, so no
    run is passed over twice.
    """
    runs: list[tuple[int, int, float, float, int]] = []  # first, last, total before the run, total at its end, nearest lower run
    total, at = 0.0, -1
    for place, score in scores:
        total -= drift * (place - at - 1)
        before, total, at = total, total + score, place
        if score <= 0:
            continue
        first, k = place, len(runs) - 1
        while True:
            while k >= 0 and runs[k][2] >= before:
                k = runs[k][4]
            if k < 0 or runs[k][3] >= total:
                break
            first, _, before, _, lower = runs[k]
            del runs[k:]
            k = lower
        runs.append((first, place, before, total, k))
    return [(first, last, end - before) for first, last, before, end, _ in runs]


def weighted_places(words: list[str], weights: dict[str, float]) -> list[tuple[int, float]]:
    """(place, weight) of the words that count.

    A word counts again as soon as the drift since it last did outweighs it.
    So repeating one word never adds up to a passage, but a passage counts in
    full whatever words the text had long before.
    """
    last: dict[str, int] = {}
    scored = []
    for i, word in enumerate(words):
        key = word if word in weights else word[:STEM] + "*"
        if key in weights and (key not in last or DRIFT * (i - last[key]) >= abs(weights[key])):
            last[key] = i
            scored.append((i, weights[key]))
    return scored


def significant(score: float, n_words: int) -> bool:
    """Whether clean text of n_words seldom holds a segment of this score."""
    return score - math.log1p(n_words) >= -math.log(-math.log1p(-SIGNIFICANT))


def toxic_passages(words: list[str], weights: dict[str, float]) -> tuple[float, list[tuple[int, int, float]]]:
    """The score of the best segment, and all significant ones in order.

    What lies between significant segments is scanned again on its own, as
    words that counted in one segment may make up another close by.
    """
    best, found, parts = 0.0, [], [(0, len(words))]
    while parts:
        start, stop = parts.pop()
        runs = [(start + a, start + b, score) for a, b, score in segments(weighted_places(words[start:stop], weights), DRIFT)]
        best = max([best, *(score for *_, score in runs)])
        if own := [run for run in runs if significant(run[2], len(words))]:
            found += own
            edges = [start, *(x for a, b, _ in own for x in (a, b + 1)), stop]
            parts += [(a, b) for a, b in zip(edges[::2], edges[1::2], strict=True) if a < b]
    return best, sorted(found)


def _passages(weights: dict[str, float]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            best, lengths, found = [], [], []
            for text in part.column("text").to_pylist():
                words = WORD.findall((text or "").lower())
                score, runs = toxic_passages(words, weights)
                best.append(score)
                lengths.append(len(words))
                found.append([{"first": a, "last": b, "score": s} for a, b, s in runs])
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(best, pa.float64()), pa.array(found, kind)], names=["doc_id", "n_words", "best", "runs"])

    return scan


def _logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small penalty over counted rows, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve(x.T @ (x * (counts * p * (1 - p))[:, None]) + 0.01 * np.eye(len(w)), x.T @ (counts * (p - y)) + 0.01 * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of docs (doc_id, text) by how likely its label in labels (doc_id, toxic) is 1.

    Learns only from labelled documents outside the held-out third. The best
    segment of a text is judged by its extreme value. As weights are
    log-odds, clean text of n words holds a segment of score s or more with
    probability 1 - exp(-n * exp(-s)) at most, so s - log(n) decides. Returns doc_id, held_out, score (0 to 1),
    predicted (1 from 0.7) and passages, the word ranges of significant
    segments. Empty and null texts have no segment and score low. Without
    labels of both kinds every score is 0.
    """
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).where(~held_out("doc_id", 3, 1))
    marked = saved(bounded_sample(marked, "doc_id", LABELLED))
    texts = docs.select("doc_id", "text")
    weights = word_weights(texts.join(F.broadcast(marked), "doc_id"))
    scanned = saved(texts.mapInArrow(_passages(weights), "doc_id long, n_words long, best double, runs array<struct<first: long, last: long, score: double>>"))
    value = F.col("best") - F.log1p("n_words")
    w = np.array([-30.0, 0.0, 0.0])
    if weights:
        cells = [F.round(value, 2).alias("value"), F.round(F.log1p("n_words"), 1).alias("size")]
        known = scanned.join(marked, "doc_id").groupBy("toxic", *cells).count().toPandas()
        rows = np.column_stack([np.ones(len(known)), known["value"], known["size"]])
        w = _logistic(rows, known["toxic"].to_numpy(float), known["count"].to_numpy(float))
    total = value * F.lit(float(w[1])) + F.log1p("n_words") * F.lit(float(w[2])) + F.lit(float(w[0]))
    return scanned.select(
        "doc_id",
        held_out("doc_id", 3, 1).alias("held_out"),
        (1 / (1 + F.exp(-total))).alias("score"),
        F.col("runs").alias("passages"),
    ).select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores and passages of all documents, learnt from the table of labels."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
