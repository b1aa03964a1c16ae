"""Ranking operators: top-n per group, rank with ties, global top-k and shares.  All are window functions over already-aggregated
rows, so a group holds one row per distinct item rather than raw events;
Spark plans ``row_number() <= n`` as a WindowGroupLimit that trims each
partition before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    position: str = "position") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n in ``order`` (which must break ties)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= n)


def rank_at_most(df: DataFrame, group: list[str], measure: str, n: int,
                 rank: str = "rank") -> DataFrame:
    """Rows whose rank with gaps (by ``measure`` descending) is at most ``n``; ties are kept."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return df.withColumn(rank, F.rank().over(w)).where(F.col(rank) <= n)


def top_k(df: DataFrame, order: list[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows globally.  ``orderBy().limit()`` plans as a
    TakeOrderedAndProject (per-partition top-k, then a k-row merge); the
    position is numbered on those k rows only."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def share_of_group(df: DataFrame, group: list[str], measure: str, name: str = "share_pct") -> DataFrame:
    """Floored percentage of each row's measure within its group."""
    from clickscope.operators.aggregates import int_div
    total = F.sum(measure).over(Window.partitionBy(*group))
    return df.withColumn(name, int_div(F.col(measure) * F.lit(100), total))
