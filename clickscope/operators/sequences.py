"""Ordered events of one entity (a user, a session, a client) without sorting them in one task.

An entity's events are cut into chunks of time. Windows work inside a chunk, so a
crawler with a large share of all rows spreads over many tasks. What passes from
one chunk to another is found on a summary with one row per entity and chunk.
Times given as text must sort chronologically, such as ``yyyy-MM-dd HH:mm:ss``;
their first ``chunk_chars`` characters name the chunk (13: the hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 13


def with_next(events: DataFrame, entity: str, time_text: str, value: str,
              next_name: str = "next_value", chunk_chars: int = HOUR) -> DataFrame:
    """Add the entity's next ``value`` in (time text, value ascending, nulls last) order; null after the last one.

    Rows whose time and value are equal are interchangeable, so the pairs are exact.
    """
    chunked = events.withColumn("_chunk", F.substring(time_text, 1, chunk_chars))
    first = F.min(F.struct(F.col(time_text).alias("t"), F.col(value).isNull().alias("n"), F.col(value).alias("v")))
    following = F.lead("first").over(Window.partitionBy(entity).orderBy("_chunk"))
    chunks = (chunked.groupBy(entity, "_chunk").agg(first.alias("first"))
              .select(entity, "_chunk", following["v"].alias("_after_chunk")))
    inside = Window.partitionBy(entity, "_chunk").orderBy(F.col(time_text).asc(), F.col(value).asc_nulls_last())
    upcoming = F.lead(F.struct(F.col(value).alias("v"))).over(inside)
    return (chunked.join(chunks, [entity, "_chunk"], "left").withColumn("_upcoming", upcoming)
            .withColumn(next_name, F.when(F.col("_upcoming").isNull(), F.col("_after_chunk")).otherwise(F.col("_upcoming.v")))
            .drop("_chunk", "_after_chunk", "_upcoming"))


def with_latest(events: DataFrame, entity: str, time_text: str, value: str,
                latest_name: str = "latest_value", chunk_chars: int = HOUR) -> DataFrame:
    """Add the entity's latest ``value`` that is not null, at or before each row (an as-of join of the table with itself).

    ``events`` has one row per entity and time.
    """
    chunked = events.withColumn("_chunk", F.substring(time_text, 1, chunk_chars))
    up_to_here = Window.partitionBy(entity, "_chunk").orderBy(time_text).rowsBetween(Window.unboundedPreceding, 0)
    earlier_chunks = Window.partitionBy(entity).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col(value).isNotNull(), F.col(time_text))
    chunks = (chunked.groupBy(entity, "_chunk").agg(F.max_by(value, known).alias("last"))
              .select(entity, "_chunk", F.last("last", ignorenulls=True).over(earlier_chunks).alias("_before_chunk")))
    return (chunked.join(chunks, [entity, "_chunk"], "left")
            .withColumn(latest_name, F.coalesce(F.last(value, ignorenulls=True).over(up_to_here), "_before_chunk"))
            .drop("_chunk", "_before_chunk"))


def visit_starts(moments: DataFrame, entity: str, time: str, pause_seconds: int,
                 start_name: str = "session_start") -> DataFrame:
    """Add to each moment the start of the stretch that it belongs to; a pause of more than ``pause_seconds`` ends one.

    ``moments`` has one row per entity and timestamp. Stretches are first found within
    each hour, where only a few fit in, and then joined across hours.
    """
    def begins(previous: F.Column, here: F.Column) -> F.Column:
        pause = F.unix_micros(here) - F.unix_micros(previous)
        return F.coalesce(pause > pause_seconds * 1_000_000, F.lit(True))

    hour = Window.partitionBy(entity, F.date_trunc("hour", time)).orderBy(time)
    marked = moments.withColumn("_begin", F.when(begins(F.lag(time).over(hour), F.col(time)), F.col(time)))
    local = marked.withColumn("_begin", F.max("_begin").over(hour))
    stretches = local.groupBy(entity, "_begin").agg(F.max(time).alias("end"))
    across = Window.partitionBy(entity).orderBy("_begin")
    start = F.when(begins(F.lag("end").over(across), F.col("_begin")), F.col("_begin"))
    joined = stretches.withColumn("start", start).select(entity, "_begin", F.max("start").over(across).alias(start_name))
    return local.join(joined, [entity, "_begin"]).drop("_begin")
