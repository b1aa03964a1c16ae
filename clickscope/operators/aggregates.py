"""Keyed aggregation operators.

Built-in aggregates are planned as partial (map-side) aggregation, one
exchange on the key and a final aggregation, so a key holding a third of all
rows costs one row per map task in the shuffle.  Operators whose result
depends on how rows are split take an explicit bucket column so the answer
is reproducible on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reduce_by_key(df: DataFrame, keys: list[str], value: str, name: str = "total") -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def group_values(df: DataFrame, keys: list[str], value: str, name: str = "values") -> DataFrame:
    """All values of each key as a sorted array (nulls kept by wrapping in a struct)."""
    wrapped = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"))))
    return df.groupBy(*keys).agg(F.transform(wrapped, lambda s: s["v"]).alias(name))


def max_per_bucket_then_sum(df: DataFrame, keys: list[str], bucket: str, value: str,
                            zero: int = 0, name: str = "total") -> DataFrame:
    """Per key: the maximum within each bucket (at least ``zero``), summed over buckets."""
    inner = df.groupBy(*keys, bucket).agg(F.greatest(F.max(value), F.lit(zero)).alias("_m"))
    return inner.groupBy(*keys).agg(F.sum("_m").alias(name))


def seeded_sum_by_key(df: DataFrame, keys: list[str], bucket: str, value: Column | None,
                      zero: int, name: str = "seeded_sum") -> DataFrame:
    """Per key: the sum plus ``zero`` once for every bucket holding the key."""
    v = F.count(F.lit(1)) if value is None else F.sum(value)
    return df.groupBy(*keys).agg((v + F.lit(zero) * F.count_distinct(bucket)).cast("bigint").alias(name))


def seeded_global_sum(df: DataFrame, value: Column | None, zero: int, n_buckets: int,
                      name: str = "total") -> DataFrame:
    """The sum plus ``zero`` once per bucket (empty buckets too) and once at the merge."""
    v = F.count(F.lit(1)) if value is None else F.coalesce(F.sum(value), F.lit(0))
    return df.agg((v + F.lit(zero * (n_buckets + 1))).cast("bigint").alias(name))


def int_div(a: Column, b: Column) -> Column:
    """Integer quotient truncated toward zero (SQL ``div``); null when ``b`` is 0.
    Computed in decimal so that large sums keep every digit, and without the
    remainder, because a decimal quotient is rounded."""
    whole, divisor = a.cast("decimal(38,0)"), F.when(b != 0, b).cast("decimal(38,0)")
    return ((whole - whole % divisor) / divisor).cast("bigint")


def integer_mean(value: Column | str) -> Column:
    """Aggregate: mean truncated toward zero, nulls skipped, null for no values."""
    v = F.col(value) if isinstance(value, str) else value
    return int_div(F.sum(v), F.count(v))


def count_by_value(df: DataFrame) -> DataFrame:
    """Occurrences of each distinct row (all columns form the value)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("count"))


def max_per_bucket(df: DataFrame, bucket: str, value: str, name: str = "max") -> DataFrame:
    """The maximum of each bucket; ``F.spark_partition_id()`` as the bucket gives
    the physical partition, any other column a reproducible one."""
    return df.groupBy(bucket).agg(F.max(value).alias(name))


def group_rows(df: DataFrame, key: Column, name: str = "rows") -> DataFrame:
    """Whole rows gathered per computed key (the rows of one key meet in one task)."""
    return df.groupBy(key.alias("key")).agg(F.collect_list(F.struct(*df.columns)).alias(name))
