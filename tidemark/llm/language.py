"""Language of a text from its bytes: a small convolutional network."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import SHARES, chunks, held_out, table

#: Bytes in a window, filter widths and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: Training documents of each language, at most, and windows drawn from each.
DOCUMENTS, DRAWN = 1000, 4
EPOCHS, BATCH, RATE, SEED = 8, 64, 0.05, 4
UNKNOWN = "und"


def windows(text: pa.Scalar) -> np.ndarray:
    """The whole text as rows of WINDOW bytes; zeros fill the last one."""
    data = np.frombuffer(text.as_buffer(), np.uint8)
    rows = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), np.uint8)
    rows.reshape(-1)[: len(data)] = data
    return rows


class ByteNetwork:
    """Filters over neighbouring bytes, their maximum in a window, and a softmax over the languages.

    A filter over one-hot bytes is a table of 256 values for each place it
    covers, so applying it means looking values up and adding them.
    """

    def __init__(self, languages: list[str]):
        random = np.random.default_rng(SEED)
        self.languages = languages
        self.filters = [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        self.output = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def _responses(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width a table (place, window, filter)."""
        places = rows.T.astype(np.intp)
        for taps in self.filters:
            count = WINDOW - len(taps) + 1
            total = np.take(taps[0], places[:count], axis=0)
            for i in range(1, len(taps)):
                total += np.take(taps[i], places[i : i + count], axis=0)
            yield total

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """The probability of each language for each window."""
        out = []
        for start in range(0, len(rows), 64):
            pooled = np.concatenate([r.max(axis=0) for r in self._responses(rows[start : start + 64])], axis=1)
            out.append(np.maximum(pooled, 0) @ self.output + self.bias)
        logits = np.concatenate(out)
        powers = np.exp(logits - logits.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)

    def train(self, rows: np.ndarray, language: np.ndarray) -> None:
        """Gradient steps scaled by each weight's past gradients. Only the place of a maximum passes a gradient on to its filter."""
        random = np.random.default_rng(SEED)
        parameters = [*self.filters, self.output, self.bias]
        past = [np.full_like(p, 1e-6) for p in parameters]
        for _ in range(EPOCHS):
            order = random.permutation(len(rows))
            for start in range(0, len(order), BATCH):
                at = order[start : start + BATCH]
                x, best, pooled = rows[at], [], []
                for r in self._responses(x):
                    best.append(r.argmax(axis=0))
                    pooled.append(np.take_along_axis(r, best[-1][None], 0)[0])
                active = np.maximum(np.concatenate(pooled, axis=1), 0)
                logits = active @ self.output + self.bias
                error = np.exp(logits - logits.max(axis=1, keepdims=True))
                error /= error.sum(axis=1, keepdims=True)
                error[np.arange(len(at)), language[at]] -= 1
                error /= len(at)
                back = (error @ self.output.T) * (active > 0)
                gradients = []
                for k, taps in enumerate(self.filters):
                    gradient, own = np.zeros_like(taps), back[:, k * FILTERS : (k + 1) * FILTERS]
                    for i in range(len(taps)):
                        np.add.at(gradient[i], (np.take_along_axis(x, best[k] + i, 1), np.arange(FILTERS)[None, :]), own)
                    gradients.append(gradient)
                for parameter, seen, gradient in zip(parameters, past, [*gradients, active.T @ error, error.sum(axis=0)], strict=True):
                    seen += gradient**2
                    parameter -= RATE * gradient / np.sqrt(seen)


def _draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """DRAWN windows from anywhere in each text."""
    for part in chunks(batches):
        rows = [(lang, w.tobytes()) for lang, text in zip(part.column("lang").to_pylist(), part.column("text"), strict=True)
                for all_rows in [windows(text)] for w in all_rows[np.random.default_rng(len(all_rows)).permutation(len(all_rows))[:DRAWN]]]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.binary())], names=["lang", "bytes"])


def _predict(network: ByteNetwork):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = part.column("text").fill_null("")
            letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
            rows = [windows(t) for t in texts]
            sizes = np.array([len(r) for r in rows])
            score = np.add.reduceat(network(np.concatenate(rows)), np.cumsum(sizes) - sizes) / sizes[:, None]
            names = np.where(letters, np.array(network.languages, object)[score.argmax(axis=1)], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(letters, np.clip(score.max(axis=1), 0, 1), 0).astype(float))], names=["doc_id", "lang_pred", "score"]
            )

    return predict


def _without_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array([UNKNOWN] * len(part), pa.string()), pa.array([0.0] * len(part))], names=["doc_id", "lang_pred", "score"])


def identify_language(docs: DataFrame) -> DataFrame:
    """Predict the language of every text of docs (doc_id, text, lang).

    The network learns from windows of a bounded sample of texts outside the
    held-out quarter and with a known lang. A text's score is the mean over
    windows that cover all of it. Returns doc_id, held_out, lang_pred and
    score for each row. Texts that are null or have no letter get `und` with
    score 0; so do all texts if no lang is known.
    """
    usable = docs.select("doc_id", "text", "lang").where(F.col("lang").isNotNull() & ~held_out("doc_id", 4, 2) & F.col("doc_id").isNotNull())
    counts = {lang: n for lang, n in usable.groupBy("lang").count().collect()}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, int(SHARES * min(1, DOCUMENTS / n))))) if counts else None
    languages = sorted(counts)
    scorer = _without_languages
    if languages:
        sample = usable.where((F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)) < share[F.col("lang")]) & F.col("text").rlike(r"\p{L}"))
        drawn = sample.mapInArrow(_draw, "lang string, bytes binary").toPandas()
        network = ByteNetwork(languages)
        if len(drawn):
            network.train(np.frombuffer(b"".join(drawn["bytes"]), np.uint8).reshape(-1, WINDOW), drawn["lang"].map(languages.index).to_numpy())
            scorer = _predict(network)
    found = docs.select("doc_id", "text").mapInArrow(scorer, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of all documents."""
    return identify_language(table(spark, folder, "documents"))
