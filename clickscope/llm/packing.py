"""Packing of tokenized documents into sequences of a fixed size.

Only how many pieces have each length matters for a good packing, and there are
at most as many lengths as a sequence has tokens. The plan is therefore made from
that histogram, whose size does not depend on the data: it lists kinds of
sequences and how often each is used. Pieces then look up their places by
their rank among the pieces of the same length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.llm.kept import kept, release
from clickscope.llm.storage import stored
from clickscope.llm.token_ids import WordTokenizer
from clickscope.sources.tables import read_table

#: Pieces of one length that are ranked together in one sort.
RANKED_TOGETHER = 50_000

PIECES = "{id} {type}, piece int, start long, length int, ids binary"


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Tokenize whole texts, end each with id 0, and cut what is longer than ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept(WordTokenizer, tokenizer_path)
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                ids, texts = batch.slice(begin, 256).columns
                rows = [[], [], [], [], []]
                encoded = tokenizer.encode_batch([t or "" for t in texts.to_pylist()])
                for doc, tokens in zip(ids.to_pylist(), encoded):
                    tokens += b"\0\0\0\0"
                    for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        part = tokens[at:at + 4 * capacity]
                        for column, value in zip(rows, (doc, piece, at // 4, len(part) // 4, part)):
                            column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(rows, (ids.type, pa.int32(), pa.int64(), pa.int32(), pa.binary()))],
                    names=["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, PIECES.format(id="id", type=kind)).withColumnRenamed("id", id_col))


def exact_complement(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, preferring few and long ones."""
    if counts[gap]:
        return (gap,)

    def pair(total: int, spare: np.ndarray) -> tuple[int, int] | None:
        longer = np.arange(total - 1, (total - 1) // 2, -1)
        fits = np.flatnonzero((spare[longer] > 0) & (spare[total - longer] > 0)
                              & ((2 * longer != total) | (spare[longer] > 1)))
        return (int(longer[fits[0]]), int(total - longer[fits[0]])) if len(fits) else None

    if two := pair(gap, counts):
        return two
    for first in np.flatnonzero(counts[:gap])[::-1].tolist():
        counts[first] -= 1
        rest = pair(gap - first, counts)
        counts[first] += 1
        if rest:
            return (first, *rest)
    return None


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Kinds of sequences as (lengths in order, how many such sequences).

    From the longest length down, gaps are filled exactly by a single length or by
    the sum of two or three, as often as the available counts allow. What finds no
    exact complement goes, longest first, into the open sequence that it fills best.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    kinds: list[tuple[tuple[int, ...], int]] = []
    left_over: dict[int, int] = {}
    for length in range(capacity, 0, -1):
        while counts[length]:
            if length == capacity:
                filling: tuple[int, ...] | None = ()
            else:
                counts[length] -= 1
                filling = exact_complement(counts, capacity - length)
                counts[length] += 1
            if filling is None:
                left_over[length] = int(counts[length])
                counts[length] = 0
                break
            kind = (length, *filling)
            times = min(int(counts[x]) // kind.count(x) for x in set(kind))
            for x in kind:
                counts[x] -= times
            kinds.append((kind, times))

    open_kinds: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)  # by what still fits
    for length, count in left_over.items():
        while count:
            room = next((r for r in range(length, capacity) if open_kinds.get(r)), None)
            if room is None:
                each = min(capacity // length, count)
                times, room, kind = count // each, capacity - each * length, (length,) * each
                count -= times * each
            else:
                kind, times = open_kinds[room].pop()
                if times > count:
                    open_kinds[room].append((kind, times - count))
                    times = count
                kind, room, count = (*kind, length), room - length, count - times
            open_kinds[room].append((kind, times))
    return kinds + [k for same in open_kinds.values() for k in same]


def places(kinds: list[tuple[tuple[int, ...], int]], capacity: int) -> dict[str, np.ndarray]:
    """For every length, ranges of ranks and where the piece of the first rank goes.

    ``key`` is length * 2**40 + first rank, ascending, so that one binary search
    finds the range of a piece.
    """
    taken, rows, sequence = [0] * (capacity + 1), [], 0
    for kind, times in kinds:
        offset = 0
        for length in kind:
            rows.append((length << 40 | taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    rows.sort()
    key, first, offset = np.array(rows, np.int64).reshape(-1, 3).T
    return {"key": key, "sequence": first, "offset": offset}


def pack_pieces(pieces: DataFrame, capacity: int, id_col: str) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    A length that very many pieces share is ranked in parts of bounded size;
    the counts of the parts before it give each part its first rank.
    """
    total = pieces.count()
    parts = max(1, total // RANKED_TOGETHER)
    spread = pieces.withColumn("part", F.pmod(F.xxhash64(id_col, "piece"), F.lit(parts)).cast("int"))
    sizes = spread.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    histogram = {r["length"]: r["pieces"] for r in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    table = places(plan_sequences(histogram, capacity), capacity)

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first_rank"))
    inside = Window.partitionBy("length", "part").orderBy(id_col, "piece")
    ranked = (spread.withColumn("rank", F.row_number().over(inside)).join(first, ["length", "part"])
              .withColumn("rank", F.col("rank") - 1 + F.col("first_rank")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        release()   # the tokenizer, which is no longer needed
        wanted = (length.to_numpy(np.int64) << 40) | rank.to_numpy(np.int64)
        at = np.searchsorted(table["key"], wanted, side="right") - 1
        return pd.DataFrame({"sequence_id": table["sequence"][at] + wanted - table["key"][at],
                             "offset": table["offset"][at]})

    return (ranked.withColumn("place", place("length", "rank"))
            .select(id_col, "piece", "start", "length", "ids", "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, *,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its document, its number and start there, its length,
    its ids as little-endian 32-bit integers, and its sequence and offset. A null text
    is an empty one, which still has its end token. Equal rows are packed each for
    itself; their pieces are interchangeable. Further columns are left out. An empty
    table gives an empty result.
    """
    pieces = stored(cut_into_pieces(docs, tokenizer_path, capacity, id_col, text_col), "token-pieces")
    return pack_pieces(pieces, capacity, id_col)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packing of all documents, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, sf_dir, "documents"), path)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
