"""Document quality from text statistics: kernel ridge regression with calibrated scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import bounded_sample, chunks, held_out, saved, split_words, table

#: Labelled documents used for training, at most.
LABELLED = 1_000_000
#: Random Fourier features, kernel width in standard deviations of all statistics together, and ridge penalty per row.
FEATURES, WIDTH, PENALTY = 300, 1.0, 1e-4
SEED = 3
#: One training row in so many calibrates the scores instead of fitting the weights.
CALIBRATION = 4
#: Steps in which scores are counted for calibration.
STEPS = 500

#: Byte groups whose shares describe how a text is written.
BYTE_GROUPS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "line": b"\n\r",
    "sentence": b".,;:?'\"",
    "shout": b"!",
    "frame": b"|<>{}[]()\\/=_-",
    "symbol": b"#$%&*+@^`~",
    "other": bytes(range(128, 256)),
}
_GROUPS = np.zeros((256, len(BYTE_GROUPS)))
for _column, _members in enumerate(BYTE_GROUPS.values()):
    _GROUPS[list(_members), _column] = 1


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Statistics of each whole text; an empty or null one has zeros."""
    for part in chunks(batches):
        texts = part.column("text").fill_null("")
        words, bounds = split_words(texts)
        codes = words.dictionary_encode().indices.to_numpy()
        counts = np.stack([np.bincount(np.frombuffer(t.as_buffer(), np.uint8), minlength=256) for t in texts])
        size = np.maximum(1, counts.sum(axis=1))
        n_words = np.diff(bounds)
        different = np.array([len(np.unique(codes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
        shares = (counts @ _GROUPS) / size[:, None]
        rows = np.column_stack([np.sqrt(shares), np.log1p(n_words) / 4, np.log1p(size / np.maximum(1, n_words)), different / np.sqrt(np.maximum(1, n_words)) / 10])
        flat = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.reshape(-1)))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), flat], names=["doc_id", "stats"])


class Kernel:
    """Random cosine features whose inner products approximate a Gaussian kernel over standardised statistics."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray):
        random = np.random.default_rng(SEED)
        self.mean, self.deviation = mean, np.maximum(deviation, 1e-6)
        self.waves = random.standard_normal((len(mean), FEATURES)) / (WIDTH * np.sqrt(len(mean)))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, stats: pd.Series) -> np.ndarray:
        rows = np.clip((np.array(stats.tolist(), float).reshape(-1, len(self.mean)) - self.mean) / self.deviation, -10, 10)
        return np.column_stack([np.ones(len(rows)), np.cos(rows @ self.waves + self.phases) * np.sqrt(2 / FEATURES)])


def _equations(kernel: Kernel):
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = kernel(batch["stats"])
            total += z.T @ np.column_stack([z, batch["label"]])
        yield pd.DataFrame({"row": np.arange(len(total)), "sums": list(total)})

    return add_up


def isotonic(score: np.ndarray, good: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For steps in rising order of score, with good of rows positive: the share of positives as a rising function."""
    blocks: list[list[float]] = []
    for positive, count in zip(good, rows, strict=True):
        blocks.append([positive, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [x + y for x, y in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(steps), positive / count) for positive, count, steps in blocks]) if len(score) else np.zeros(0)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of docs (doc_id, text) by how likely its label in labels (doc_id, quality) is 1.

    Learns only from labelled documents outside the held-out third. Returns
    doc_id, held_out, score (0 to 1) and predicted (1 from 0.5) for each row;
    null and empty texts get the score of their zero statistics. With no
    usable label every score is 0.5. Rows with a null doc_id are scored but
    not learnt from.

    Each text is read once and leaves a few statistics. The normal equations
    of the ridge regression are sums over rows, built in every partition and
    added up by row of the matrix.
    """
    stats = saved(docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, stats array<double>"))
    marked = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label")).where(~held_out("doc_id", 3, 1))
    known = saved(stats.join(bounded_sample(marked, "doc_id", LABELLED), "doc_id"))
    result = lambda score: stats.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    width = len(BYTE_GROUPS) + 3
    moments = known.select(*(F.col("stats")[i].alias(f"x{i}") for i in range(width))).agg(*(f(f"x{i}") for f in (F.avg, F.stddev_pop) for i in range(width))).first()
    if moments[0] is None:
        return result(F.lit(0.5))
    kernel = Kernel(np.array(moments[:width]), np.array(moments[width:]))

    checks = F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) == 0
    sums = known.where(~checks).coalesce(64).mapInPandas(_equations(kernel), "row int, sums array<double>")
    added = sums.groupBy("row").agg(F.array(*(F.sum(F.col("sums")[i]) for i in range(FEATURES + 2))).alias("sums")).orderBy("row").toPandas()
    equations = np.array(added["sums"].tolist()).reshape(-1, FEATURES + 2)
    if not len(equations) or not equations[0, 0]:
        return result(F.lit(0.5))
    weights = np.linalg.solve(equations[:, :-1] + PENALTY * equations[0, 0] * np.eye(FEATURES + 1), equations[:, -1])

    @F.pandas_udf("double")
    def raw(stats: pd.Series) -> pd.Series:
        return pd.Series(kernel(stats) @ weights)

    step = F.floor(F.least(F.greatest(raw("stats"), F.lit(-0.5)), F.lit(1.5)) * STEPS)
    counted = known.where(checks).groupBy(step.alias("step")).agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("step").toPandas()
    if counted.empty:
        return result(F.least(F.greatest(raw("stats"), F.lit(0.0)), F.lit(1.0)))
    at = (counted["step"].to_numpy(float) + 0.5) / STEPS
    level = isotonic(at, counted["good"].to_numpy(float), counted["n"].to_numpy(float))

    @F.pandas_udf("double")
    def calibrated(stats: pd.Series) -> pd.Series:
        return pd.Series(np.interp(kernel(stats) @ weights, at, level))

    return result(calibrated("stats"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from the table of labels."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
