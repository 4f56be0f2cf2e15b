"""From raw documents to packed training sequences, in stages that are written and read again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, table
from tidemark.llm.mixing import repeat_by_mixture
from tidemark.llm.neardup import near_duplicates
from tidemark.llm.packing import pack
from tidemark.llm.pii import redact
from tidemark.llm.quality import score_quality


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    rejected = score_quality(docs, table(spark, sf_dir, "labels")).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates.

    Rows that share a doc_id are one document, of which one row stays. Rows
    without a doc_id all stay.
    """
    groups = near_duplicates(docs).groupBy("doc_id").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")).where("doc_id is not null")
    single = docs.join(groups.where("not kept or n > 1"), "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.join(groups.where("kept and n > 1"), "doc_id", "left_semi").select(*docs.columns)
    return single.union(repeated.dropDuplicates(["doc_id"]))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts; n_chars follows the new text."""
    hidden = redact(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources up to the mixture's weights."""
    return repeat_by_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_near_copies),
    ("personal_data", hide_personal_data),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir.

    Each stage's result is a table below the session's spark.checkpoint.dir,
    so a lost executor costs at most the stage that is running.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
