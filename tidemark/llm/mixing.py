"""Mixing document sources by temperature: small sources are repeated, none is cut."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved, table

#: Times that any source may be seen, and the share of the greatest possible entropy that is enough.
REPEATS, EVENNESS = 2.0, 0.995
#: Words in a block of the mixture.
BLOCK_WORDS = 1_000_000
#: Steps in which a source's shuffled documents are added up.
STEPS = 256
SEED = 7


def temperature(shares: list[float], repeats: float = REPEATS, evenness: float = EVENNESS) -> float:
    """The largest exponent at which shares ** exponent, normalised, is as even as asked, or the smallest that keeps to the repeat limit."""
    most = math.log(len(shares)) if shares else 0.0

    def enough(exponent: float) -> bool:
        powers = [s**exponent for s in shares]
        weights = [p / sum(powers) for p in powers]
        return -sum(w * math.log(w) for w in weights) >= evenness * most

    def allowed(exponent: float) -> bool:
        return (min(shares) / max(shares)) ** (exponent - 1) <= repeats

    if len(shares) < 2 or enough(1.0):
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        if allowed(middle) and not enough(middle):
            high = middle
        else:
            low = middle
    return high


def mix_sources(docs: DataFrame, repeats: float = REPEATS, evenness: float = EVENNESS) -> DataFrame:
    """Order docs (doc_id, text, source) into a mixture whose source weights are the word shares to the power of an exponent.

    The exponent is found by bisection. The largest source is used once and
    the others up to `repeats` times, so no document is lost. Every source is
    shuffled and spread evenly over blocks of about BLOCK_WORDS words, which
    therefore each hold the target weights; `place` shuffles a block.

    Returns doc_id, source, n_words, copy (from 0), block and place, one row
    for each use of a document. A null source is a source of its own; a text
    counts one word more than it has, so that empty and null texts count.
    """
    words = F.when(F.length(F.trim("text")) > 0, F.size(F.split(F.trim("text"), r"\s+"))).otherwise(0) + 1
    order = F.xxhash64(F.lit(SEED), "doc_id", "n_words")
    sized = saved(docs.select("doc_id", "source", words.cast("long").alias("n_words")).withColumn("order", order).withColumn("step", F.shiftrightunsigned("order", 56).cast("int")))
    steps = saved(sized.groupBy("source", "step").agg(F.sum("n_words").alias("words")))
    totals = steps.groupBy("source").agg(F.sum("words").alias("total")).collect()
    whole = sum(t for _, t in totals)
    exponent = temperature([t / whole for _, t in totals], repeats, evenness)
    largest = max((t for _, t in totals), default=1)
    uses = docs.sparkSession.createDataFrame([(s, t, float((t / largest) ** (exponent - 1))) for s, t in totals], "source string, total long, uses double")
    blocks = max(1, round(sum(t * (t / largest) ** (exponent - 1) for _, t in totals) / BLOCK_WORDS))

    earlier = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    starts = steps.select("source", "step", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("source", "step").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    placed = sized.withColumn("words", F.sum("n_words").over(within) - F.col("n_words"))
    placed = placed.join(starts, same(placed, starts, "source", "step")).select(placed["doc_id"], placed["source"], "n_words", "order", (F.col("words") + F.col("earlier")).alias("before"))
    placed = placed.join(F.broadcast(uses), same(placed, uses, "source")).select("doc_id", placed["source"], "n_words", "order", (F.col("before") / F.col("total")).alias("at"), "uses")
    copies = placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("uses") - F.col("at")) - 1, F.lit(0)).cast("int"))))
    return copies.select(
        "doc_id", "source", "n_words", "copy",
        F.least(F.floor((F.col("at") + F.col("copy")) / F.col("uses") * blocks), F.lit(blocks - 1)).alias("block"),
        F.xxhash64("order", "copy").alias("place"),
    )


def repeat_by_mixture(docs: DataFrame) -> DataFrame:
    """docs with each row repeated as often as the mixture uses it."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copy").alias("last"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(copies, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    return joined.select("row", F.explode(F.sequence(F.lit(0), F.col("last")))).select("row.*")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The mixture of all documents by source."""
    return mix_sources(table(spark, folder, "documents"))
