"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved, table

#: Components are turned into whole numbers of 1/1024.
SCALE = 1024
#: Groups of components; each gives a candidate one partial score.
LISTS = 4
#: Candidates and queries that one task multiplies at a time.
CANDIDATE_BLOCK, QUERY_BLOCK = 4096, 4096
#: Whole numbers up to here are exact as double.
EXACT = 2.0**53


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, parts): every component x as floor(SCALE * x); vectors that are null or hold null or non-finite components are left out."""
    x = F.col(vector_column)
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), F.lit(False)))
    return vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * SCALE).cast("long")).alias("parts")
    )


def _partial_scores(queries: pd.DataFrame, candidates: pd.DataFrame) -> np.ndarray:
    """Partial inner products, one table (query, candidate) for each list of components."""
    q, c = (np.array(x["parts"].tolist(), np.int64).reshape(len(x), -1) for x in (queries, candidates))
    cuts = np.linspace(0, q.shape[1], LISTS + 1).astype(int)
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(1, q.shape[1])
    kind = np.float64 if largest < EXACT else np.int64
    return np.stack([(q[:, a:b].astype(kind) @ c[:, a:b].astype(kind).T).astype(np.int64) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])


def _rows(query: np.ndarray, vector: np.ndarray, score: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"query_id": query, "vec_id": vector, "score": score})


def _first_scores(k: int):
    """Phase one: scores of the candidates that lead one of a query's lists, a floor for its k-th best."""

    def leaders(_, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return _rows(*np.zeros((3, 0), np.int64))
        partial = _partial_scores(queries, candidates)
        own = queries["id"].to_numpy()[:, None] == candidates["id"].to_numpy()
        masked = np.where(own, np.iinfo(np.int64).min, partial)
        take = min(k + 1, len(candidates))
        tops = np.concatenate(np.argpartition(-masked.astype(np.float64), take - 1, axis=2)[:, :, :take], axis=1)
        tops.sort(axis=1)
        fresh = np.concatenate([np.ones((len(tops), 1), bool), np.diff(tops, axis=1) > 0], axis=1) & ~np.take_along_axis(own, tops, 1)
        row, at = np.nonzero(fresh)
        found = _rows(queries["id"].to_numpy()[row], candidates["id"].to_numpy()[tops[row, at]], partial.sum(axis=0)[row, tops[row, at]])
        return found.sort_values("score", ascending=False).groupby("query_id").head(k)

    return leaders


def _sufficient(_, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
    """Phases two and three: candidates that reach an equal share of the cutoff in some list, then those whose whole score reaches it."""
    if queries.empty or candidates.empty:
        return _rows(*np.zeros((3, 0), np.int64))
    partial, cutoff = _partial_scores(queries, candidates), queries["cutoff"].to_numpy()
    row, at = np.nonzero((partial.max(axis=0) >= np.floor_divide(cutoff, LISTS)[:, None]) & (queries["id"].to_numpy()[:, None] != candidates["id"].to_numpy()))
    score = partial[:, row, at].sum(axis=0)
    enough = score >= cutoff[row]
    return _rows(queries["id"].to_numpy()[row[enough]], candidates["id"].to_numpy()[at[enough]], score[enough])


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """For each query (id, parts) its k candidates of highest inner product, ties to the smaller id; its own id doesn't count.

    Both sides are dealt into blocks, and a task multiplies one block of each.
    The components form lists, each with a partial score per candidate. First
    the leaders of every list are scored, and a query's k-th best of them is
    its cutoff. A candidate at or above the cutoff has at least an equal share
    of it in one list, so only such candidates are scored in full.

    Returns query_id, rank (from 1), vec_id and score. Vectors must be equally
    long, with scores that fit 64 bits. An id that occurs in several rows gives
    each of them a place. Without candidates a query has no rows.
    """
    candidates, queries = saved(candidates), saved(queries)
    n_candidates, n_queries = (max(1, -(-df.count() // size)) for df, size in ((candidates, CANDIDATE_BLOCK), (queries, QUERY_BLOCK)))
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = candidates.withColumn("c", block(n_candidates)).withColumn("q", every(n_queries)).groupBy("c", "q")

    def against(asked: DataFrame):
        own = asked.select([F.col(name).alias(name) for name in asked.columns])  # both sides may come from one table
        return own.withColumn("q", block(n_queries)).withColumn("c", every(n_candidates)).groupBy("c", "q").cogroup(dealt)

    schema = "query_id long, vec_id long, score long"
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = against(queries).applyInPandas(_first_scores(k), schema).withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
    lowest = F.lit(-(2**63)).cast("long")
    cut = queries.join(first.select(F.col("query_id").alias("id"), F.col("score").alias("cutoff")), "id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest))
    found = against(cut).applyInPandas(_sufficient, schema)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    vectors = whole_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding")
    return top_inner_products(vectors.where("id % 100 = 0"), vectors)
