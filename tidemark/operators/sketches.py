"""Bounded-memory summaries: heavy hitters, distinct counts and quantiles.

All three are Spark's own mergeable sketch aggregates, so each task keeps a
fixed-size summary and the summaries merge after the shuffle:

* heavy hitters: ``approx_top_k`` (a frequent-items sketch). With
  ``max_items_tracked`` counters its count error is a small fraction of the
  total (about 3.5 / map size, below 0.03 % for the default);
* distinct counts: ``approx_count_distinct`` (HyperLogLog++);
* quantiles: ``percentile_approx`` (a Greenwald-Khanna summary).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ITEMS_TRACKED = 10_000


def heavy_hitters(
    df: DataFrame,
    item: str,
    report_share: float = 0.0075,
    max_items_tracked: int = DEFAULT_MAX_ITEMS_TRACKED,
) -> DataFrame:
    """``item, estimate`` for items whose estimated share of rows is at least
    ``report_share``.

    The default reports everything estimated at 0.75 % or more: with an
    estimate error far below 0.25 % of the rows, every item with at least
    1 % is listed and none with under 0.5 %.
    """
    if not 0 < report_share < 1:
        raise ValueError("report_share must lie between 0 and 1")
    k = int(1 / report_share) + 1
    top = F.expr(f"approx_top_k(`{item}`, {k}, {max_items_tracked})")
    summary = df.where(F.col(item).isNotNull()).agg(top.alias("_top"), F.count(F.lit(1)).alias("_n"))
    rows = summary.select("_n", F.explode("_top").alias("_e")).select(
        "_n", F.col("_e.item").alias(item), F.col("_e.count").cast("long").alias("estimate")
    )
    return rows.where(F.col("estimate") >= F.col("_n") * F.lit(report_share)).drop("_n")


def distinct_counts(df: DataFrame, group_cols: Sequence[str], item: str, rsd: float = 0.01) -> DataFrame:
    """``group_cols, distinct_<item>`` estimated with HyperLogLog++."""
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(item, rsd).alias(f"distinct_{item}"))


def quantiles(
    df: DataFrame,
    value: str,
    qs: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """``q, value`` rows; the rank error is at most ``1 / accuracy`` of the count.
    An empty input gives no rows."""
    agg = df.where(F.col(value).isNotNull()).agg(
        F.percentile_approx(value, list(qs), accuracy).alias("_v"), F.count(F.lit(1)).alias("_n")
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.where(F.col("_n") > 0).select(
        F.inline(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("value")))
    )
