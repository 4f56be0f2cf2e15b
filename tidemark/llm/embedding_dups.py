"""Near-duplicate embeddings, found by sorting along random projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved, table
from tidemark.llm.components import components

#: Sorting passes in a round, bits in each sort key and neighbours compared on either side.
#: How often a pass brings a pair into a window falls with the number of vectors and with how alike all
#: of them are, so rounds go on until one finds nothing new.
PASSES, BITS, NEIGHBOURS = 24, 62, 200
#: Rows of one task's stretch of a sorted pass, and of a block in the count of links.
STRETCH, BLOCK = 8192, 2048
SEED = 20


def _matrix(vectors: pd.Series, kind: str) -> np.ndarray:
    """The vectors as rows of length one, in double precision; scaled first so that no square over- or underflows."""
    rows = np.stack([np.frombuffer(v, kind) for v in vectors]).astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _packed(kind: str):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "vector": batch["embedding"].map(lambda v: np.asarray(v, kind).tobytes())})

    return pack


def _sums(kind: str):
    """The sum of a task's vectors at length one, and their number."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = 0.0, 0
        for batch in batches:
            for start in range(0, len(batch), 1000):
                rows = _matrix(batch["vector"].iloc[start : start + 1000], kind)
                total, n = total + rows.sum(axis=0), n + len(rows)
        if n:
            yield pd.DataFrame({"place": np.arange(len(total)), "total": total, "n": n})

    return add


def _keys(kind: str, mean: np.ndarray, turn: int):
    """A sort key per pass: the signs of BITS random projections of what sets a vector apart from the mean, the first one highest."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = np.random.default_rng([SEED, turn]).standard_normal((len(mean), PASSES * BITS))
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                rows = _matrix(part["vector"], kind) - mean
                keys = (rows @ planes > 0).reshape(len(rows), PASSES, BITS) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))
                yield pd.DataFrame({"id": part["id"], "keys": list(keys)})

    return project


def _windows(least: float, kind: str):
    """Links between the groups of neighbours."""

    def compare(stretch: pd.DataFrame) -> pd.DataFrame:
        stretch = stretch.sort_values("place")
        ids, rows = stretch["component"].to_numpy(), _matrix(stretch["vector"], kind)
        a, b = [], []
        for start in range(0, len(ids), NEIGHBOURS):
            near = rows[start : start + NEIGHBOURS] @ rows[start : start + 2 * NEIGHBOURS].T
            one, two = np.nonzero(near >= least)
            ahead = (two > one) & (two - one <= NEIGHBOURS) & (ids[start + one] != ids[start + two])
            a.append(ids[start + one[ahead]])
            b.append(ids[start + two[ahead]])
        a, b = np.concatenate(a), np.concatenate(b)
        return _spanning(np.minimum(a, b), np.maximum(a, b))

    return compare


def _spanning(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links that join the same rows as all of (a, b): a dense group leaves one for each row instead of one for each pair."""
    lead: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := lead.get(x, x)) != x:
            lead[x] = lead.get(up, up)
            x = up
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        one, two = find(x), find(y)
        if one != two:
            lead[max(one, two)] = min(one, two)
            kept.append((x, y))
    return pd.DataFrame(kept, columns=["a", "b"], dtype=np.int64)


def _links(least: float, kind: str):
    def count(_, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """How many rows each row of the left block links with in the right one, copies counted as often as they occur."""
        if left.empty or right.empty:
            return pd.DataFrame({"id": np.zeros(0, np.int64), "around": np.zeros(0, np.int64)})
        near = _matrix(left["vector"], kind) @ _matrix(right["vector"], kind).T >= least
        near |= left["node"].to_numpy()[:, None] == right["node"].to_numpy()
        return pd.DataFrame({"id": left["node"], "around": near @ right["copies"].to_numpy()})

    return count


def _joined(keyed: DataFrame, members: DataFrame, least: float, kind: str) -> DataFrame:
    """Links (a, b) between groups of members (id, vector, component) that the passes of keyed (id, keys) bring into a window."""
    ordered = saved(
        keyed.select("id", F.posexplode("keys").alias("pass", "key")).repartitionByRange("pass", "key", "id").sortWithinPartitions("pass", "key", "id")
        .select("id", "pass", F.monotonically_increasing_id().alias("at"))
    )
    part = F.shiftright("at", 33)
    counts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))  # a row for each partition of the sort
    starts = counts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("earlier"))
    place = F.col("earlier") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    stretch = F.floor(F.col("place") / STRETCH)
    placed = ordered.withColumn("part", part).join(F.broadcast(starts), "part").select("id", "pass", place.alias("place"))
    overlapping = placed.withColumn("stretch", F.explode(F.array_distinct(F.array(stretch, F.floor(F.greatest(F.col("place") - NEIGHBOURS, F.lit(0)) / STRETCH)))))
    return overlapping.join(members, "id").groupBy("stretch").applyInPandas(_windows(least, kind), "a long, b long")


def _groups(packed: DataFrame, least: float, kind: str) -> DataFrame:
    """(node, component) for each of packed (id, vector) that is linked with another.

    Vectors that all point much the same way differ little in the signs of
    their projections, so the mean is taken off before; links are confirmed
    on the vectors themselves. Each round sorts by new projections and joins
    the groups found so far, until a round joins none.
    """
    sums = packed.mapInPandas(_sums(kind), "place int, total double, n long").groupBy("place").agg((F.sum("total") / F.sum("n")).alias("mean"))
    mean = np.array([r["mean"] for r in sums.orderBy("place").collect()])
    groups, turn = packed.select("id", F.col("id").alias("component")), 0
    while len(mean):
        keyed = packed.mapInPandas(_keys(kind, mean, turn), "id long, keys array<long>")
        links = saved(_joined(keyed, packed.join(groups, "id"), least, kind))
        if links.isEmpty():
            break
        joined = components(links).select(F.col("node").alias("component"), F.col("component").alias("lower"))
        groups = saved(groups.join(joined, "component", "left").select("id", F.coalesce("lower", "component").alias("component")))
        turn += 1
    several = groups.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component")
    return saved(groups.join(several, "component").select(F.col("id").alias("node"), "component"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Link embeddings whose cosine is at least `least` and group what is linked.

    Takes vec_id and embedding; returns vec_id, n_links (other rows linked
    directly), component_id (smallest vec_id reachable) and kept (vec_id =
    component_id) for each row. Vectors that are null, zero or hold a null or
    non-finite component, and rows with a null vec_id, link with nothing.
    Vectors must be equally long; rows that share a vec_id count as separate rows.

    Equal vectors are compared once. In each pass the others are sorted by the
    signs of random projections and compared with their neighbours, in
    stretches that overlap by one window. Pairs confirmed in any pass join
    groups, and passes are added until they join no more. The links are then counted between all members of a group, block
    by block, so windows don't limit them.
    """
    x, kind = F.col("embedding"), "f4" if dict(vectors.dtypes)["embedding"] == "array<float>" else "f8"
    sound = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), F.lit(False))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.when(F.col("vec_id").isNotNull() & sound, x).alias("embedding"))
    different = rows.where("embedding is not null").groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    different = saved(different.withColumn("id", F.monotonically_increasing_id()))
    packed = saved(different.select("id", "embedding").mapInPandas(_packed(kind), "id long, vector binary"))
    groups = _groups(packed, least, kind)

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    first_ids = different.select(F.col("id").alias("node"), "first_id", "copies")
    members = saved(
        groups.join(first_ids, "node").join(packed.select(F.col("id").alias("node"), "vector"), "node").join(blocks, "component")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    )
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = members.select("component", F.col("own").alias("l"), every.alias("r"), "node", "vector")
    right = members.select(*(F.col(c).alias(c) for c in ("component", "node", "vector", "copies")), every.alias("l"), F.col("own").alias("r"))
    linked = left.groupBy("component", "l", "r").cogroup(right.groupBy("component", "l", "r")).applyInPandas(_links(least, kind), "id long, around long")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = groups.join(smallest, "component").join(linked.groupBy(F.col("id").alias("node")).agg(F.sum("around").alias("around")), "node")
    found = different.join(found, different["id"] == found["node"], "left").select(
        "embedding", F.coalesce("component_id", "first_id").alias("component_id"), F.coalesce("around", "copies").alias("around")
    )
    return rows.join(found, "embedding", "left").select(
        "vec_id",
        F.coalesce(F.col("around") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings at a cosine of 0.9."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
