"""Join helpers. None forces a broadcast of a table: Spark chooses one by the size in bytes of a
side, before or while the query runs, and splits partitions of a hot key otherwise."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the largest filter that is sent to all tasks: 8 MB.
MOST_BITS = 1 << 26

def cogroup(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
            left_name: str = "left_values", right_name: str = "right_values") -> DataFrame:
    """One row per key of either side with each side's values, null first and then ascending.

    An absent side gives an empty array. One shuffle on the key (a tagged union)."""
    lefts = left.select(F.col(key), F.struct(F.col(left_value).alias("v")).alias("_left"))
    rights = right.select(F.col(key), F.struct(F.col(right_value).alias("v")).alias("_right"))
    values = lambda name: F.transform(F.sort_array(F.collect_list(name)), lambda s: s["v"])
    return (lefts.unionByName(rights, allowMissingColumns=True).groupBy(key)
            .agg(values("_left").alias(left_name), values("_right").alias(right_name)))


def align_counts(tables: list[DataFrame], keys: str | list[str]) -> DataFrame:
    """Full outer alignment of several tables of counts by ``keys``, with 0 for gaps,
    written as one union and one aggregation instead of chained outer joins."""
    keys = [keys] if isinstance(keys, str) else keys
    names = [c for t in tables for c in t.columns if c not in keys]
    parts = [t.select(*keys, *[(F.col(c) if c in t.columns else F.lit(0)).cast("bigint").alias(c) for c in names])
             for t in tables]
    return reduce(DataFrame.unionByName, parts).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in names])


def split_by_keys(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``column`` may be one of that column in ``keys``, and those where it is none.

    A join then needs to exchange the first ones only, which pays where rows are wide and
    few have a partner. All tasks get one bit for each hash of a key, 16 bits a key or fewer,
    so what is sent is bounded. ``keys`` is read twice and should be a written table.
    """
    bits = min(MOST_BITS, 16 * keys.count() + 1)
    place = F.pmod(F.xxhash64(column), F.lit(bits)) + 1
    held = keys.select(place.alias("_place")).groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    known = rows.join(F.broadcast(held), F.bitmap_bucket_number(place) == F.col("_bucket"), "left").withColumn(
        "_held", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)))
    return known.where("_held").select(*rows.columns), known.where("not _held").select(*rows.columns)
