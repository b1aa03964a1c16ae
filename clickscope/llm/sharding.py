"""A uniform random shuffle of a table into shards of exact size.

How many rows go from each source partition to each cell of the output is drawn
first, from the multivariate hypergeometric law that a uniform permutation
follows. Rows are then dealt out by a random permutation of those labels within
their partition, exchanged once, and permuted again within their cell. Every
permutation of the table is equally likely, and no step needs all rows together.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.storage import stored
from clickscope.sources.tables import read_table

#: ``monotonically_increasing_id`` puts the partition above this many bits.
ROW_BITS = 33
#: numpy draws hypergeometric numbers only for populations below this size.
LARGEST_DRAW = 10**9


def draw_split(rng: np.random.Generator, cells: np.ndarray, taken: int) -> np.ndarray:
    """How many of ``taken`` rows, drawn without replacement, fall into each cell."""
    total = int(cells.sum())
    if total < LARGEST_DRAW:
        return rng.multivariate_hypergeometric(cells, taken, method="marginals")
    # Take every row with the same chance. Given how many that makes, all choices are
    # equally likely. Those too many are drawn from them and put back, and those
    # missing are drawn from the rest: about the square root of ``taken``, and so on.
    drawn = rng.binomial(cells, taken / total)
    surplus = int(drawn.sum()) - taken
    if surplus > 0:
        return drawn - draw_split(rng, drawn, surplus)
    return drawn + draw_split(rng, cells - drawn, -surplus) if surplus else drawn


class Deal:
    """The communication matrix between source partitions and cells, a row at a time.

    A row comes from splitting the cells' sizes between halves of the partitions,
    with a generator seeded by the half, so that every task finds the same matrix
    and only the partitions' sizes are sent around.
    """

    def __init__(self, partition_rows: list[int], cell_rows: np.ndarray, seed: int):
        self.before = np.concatenate([[0], np.cumsum(partition_rows, dtype=np.int64)])
        self.cell_rows, self.seed = cell_rows, seed

    def row(self, partition: int) -> np.ndarray:
        low, high, cells = 0, len(self.before) - 1, self.cell_rows
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left = draw_split(rng, cells, int(self.before[middle] - self.before[low]))
            low, high, cells = (low, middle, left) if partition < middle else (middle, high, cells - left)
        return cells

    def labels(self, partition: int) -> np.ndarray:
        """The cell of every row of a partition: its row of the matrix in random order."""
        rng = np.random.default_rng([self.seed, partition])
        return rng.permutation(np.repeat(np.arange(len(self.cell_rows), dtype=np.int32), self.row(partition)))


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Put every row into one of ``shards`` shards, at a random place.

    Adds ``shard`` (from 0) and ``slot``, the row's place in its shard, without gaps
    from 0. Sizes of shards differ by one row at most. Columns of ``df`` with these
    names are replaced. Equal rows and nulls are rows like any other; an empty table
    gives an empty result.

    The table is written once to the shared folder, because its rows must keep their
    partition and place between counting and dealing, even when executors are lost.
    """
    spark = df.sparkSession
    own = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    kept = stored(df.select(F.struct(*own).alias("row"), F.monotonically_increasing_id().alias("at")), "sharding")
    counts = {r["source"]: r["rows"] for r in kept.groupBy(F.shiftright("at", ROW_BITS).alias("source"))
              .agg(F.count("*").alias("rows")).collect()}
    sources = [counts.get(p, 0) for p in range(max(counts, default=-1) + 1)]
    total = sum(sources)

    cells_each = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    ends = [total * s // shards for s in range(shards + 1)]
    starts = np.array([a + (b - a) * c // cells_each for a, b in zip(ends, ends[1:]) for c in range(cells_each)]
                      + [total], np.int64)
    deal = Deal(sources, np.diff(starts), seed)

    @F.pandas_udf("int")
    def cell_of(at: pd.Series) -> pd.Series:
        labels = _remembered(deal)
        where = at.to_numpy(np.int64)
        source, place = where >> ROW_BITS, where & ((1 << ROW_BITS) - 1)
        cells = np.empty(len(where), np.int32)
        for partition in np.unique(source):
            mine = source == partition
            cells[mine] = labels(int(partition))[place[mine]]
        return pd.Series(cells)

    order = Window.partitionBy("cell").orderBy(F.xxhash64("at", F.lit(seed)), "at")
    shard_rows = f"(({total}L * (shard + 1)) div {shards} - ({total}L * shard) div {shards})"
    first_slot = F.expr(f"({shard_rows} * (cell % {cells_each})) div {cells_each}")
    return (kept.withColumn("cell", cell_of("at"))
            .withColumn("place", F.row_number().over(order))
            .withColumn("shard", F.expr(f"cast(cell div {cells_each} as int)"))
            .select(*[F.col("row").getField(c).alias(c) for c in own],
                    "shard", (first_slot + F.col("place") - 1).cast("long").alias("slot")))


_last: list = [None, None]


def _remembered(deal: Deal):
    """The labels of ``deal``, keeping those of the latest partitions of one worker."""
    if _last[0] is not deal:
        _last[:] = [deal, lru_cache(maxsize=4)(deal.labels)]
    return _last[1]


def sharded_documents(spark: SparkSession, sf_dir: str, shards: int = 8) -> DataFrame:
    """All documents in random order in shards whose row counts differ by one at most.

    ``size`` is what a document takes in a shard file: its UTF-8 bytes and a line end.
    ``grown_shard`` is null, since a shuffle by row counts deals all rows anew when
    the number of shards changes.
    """
    placed = shuffle_into_shards(read_table(spark, sf_dir, "documents"), shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                         F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
