"""Keyed presence tables with expiry.

A presence table remembers, per key, when it expires: the time of the key's
last-arriving record plus a time-to-live. The last arrival wins even when its
timestamp is older, so expiry can move backwards. A record with a null value
(a tombstone) deletes the key; a later value restores it.

All of it is per-key "last by arrival order", computed with ``max_by`` in a
hash aggregate: partial aggregation reduces a hot key to one row per task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timecols import col_of

DAY_MS = 86_400_000


def last_by_arrival(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    fields: dict[str, Column],
    count_as: str | None = None,
) -> DataFrame:
    """Per key: ``fields`` taken from its last row in ``order_cols`` order."""
    order = F.struct(*[F.col(c) for c in order_cols])
    aggs = [F.max_by(F.struct(*[c.alias(n) for n, c in fields.items()]), order).alias("_last")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)
    return out.select(key, "_last.*", *([count_as] if count_as else []))


def presence(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    ttl_ms: int = DAY_MS,
    time: str | Column = "timestamp",
    deleted: Column | None = None,
    keep_deleted: bool = False,
) -> DataFrame:
    """``key, expires_at`` per key from its last-arriving record.

    ``deleted`` marks tombstones; a key whose last record is one is absent
    (or, with ``keep_deleted``, present with a null ``expires_at``).
    """
    fields = {"_t": col_of(time), "_deleted": deleted if deleted is not None else F.lit(False)}
    last = last_by_arrival(df, key, order_cols, fields)
    expires = F.timestamp_millis(F.unix_millis(F.col("_t")) + F.lit(ttl_ms))
    out = last.select(key, F.when(~F.col("_deleted"), expires).alias("expires_at"), "_deleted")
    if not keep_deleted:
        out = out.where(~F.col("_deleted"))
    return out.drop("_deleted")


def expired(presence_df: DataFrame, as_of: Column) -> DataFrame:
    """Keys whose expiry is strictly before ``as_of`` (equal means still alive)."""
    return presence_df.where(F.col("expires_at") < as_of)


def live_key_series(
    df: DataFrame,
    key: str,
    time: str = "timestamp",
    step_ms: int = 300_000,
    ttl_ms: int = DAY_MS,
) -> DataFrame:
    """Number of live keys at every multiple of ``step_ms`` from the first to
    the last record time: a key is live at ``b`` iff it has a record with
    time in ``[b - ttl_ms, b]``.

    Each record makes its key live over a run of boundary indices; records
    of a key in one step collapse to one run (hash aggregate), runs of a key
    merge into islands with a window over the key's steps (bounded by the
    time span, not the volume), and islands become +1/-1 deltas summed per
    boundary. The final running sum is over boundaries only: one row per
    step of the covered time span.
    """
    if ttl_ms < step_ms:
        raise ValueError("the time-to-live must be at least one step")
    t = F.unix_millis(F.col(time))
    step = F.lit(step_ms)
    f = F.floor(t / step).cast("long")
    first_idx = F.when(t == f * step, f).otherwise(f + 1)
    last_idx = F.floor((t + F.lit(ttl_ms)) / step).cast("long")
    base = df.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), t.alias("_t"), f.alias("_f"), first_idx.alias("_lo"), last_idx.alias("_hi"))
    runs = base.groupBy("_key", "_f").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
    w = Window.partitionBy("_key").orderBy("_f")
    prior_hi = F.max("_hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.withColumn("_new", F.when(prior_hi.isNull() | (F.col("_lo") > prior_hi + 1), 1).otherwise(0))
    islands = starts.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = islands.groupBy("_key", "_island").agg(F.min("_lo").alias("_s"), F.max("_hi").alias("_e"))
    deltas = spans.select(
        F.explode(F.array(F.struct(F.col("_s").alias("idx"), F.lit(1).alias("d")), F.struct((F.col("_e") + 1).alias("idx"), F.lit(-1).alias("d")))).alias("_x")
    ).select("_x.*").groupBy("idx").agg(F.sum("d").alias("d"))
    ends = base.agg(F.ceil(F.min("_t") / step).cast("long").alias("_from"), F.floor(F.max("_t") / step).cast("long").alias("_to"))
    bounds = ends.where("_from <= _to").select(F.explode(F.sequence("_from", "_to")).alias("idx"))
    series = bounds.join(deltas, "idx", "left").withColumn("d", F.coalesce("d", F.lit(0)))
    # Deltas before the first boundary: islands can only start at or after it,
    # so the running sum starts from zero there.
    running = F.sum("d").over(Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0))
    return series.select(
        F.timestamp_millis(F.col("idx") * step).alias("boundary"), running.cast("long").alias("live_keys")
    )
