"""Exact removal of long byte strings that occur more than once in a corpus.

A string of ``least`` bytes always contains an anchor: the position of the smallest
hash in a window of half that length, which depends on the bytes alone. Two equal
strings therefore have their anchors at the same place, and it is enough to sort
the suffixes that begin at anchors, about one in ninety. Of these, only suffixes
that share their first half with another one can matter.

The suffixes are sorted where they are read, and exchanged as sorted runs in which
each stands as the length it shares with the one before and the rest. A loser tree
merges the runs; it knows how much every candidate shares with the last output, and
compares bytes only behind that. In the merged order the shared lengths say how far
equal text reaches to the right of an anchor, and a hash of the bytes before it how
far it reaches to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.kept import released_after
from clickscope.llm.storage import stored, temporary_tables
from clickscope.operators.joins import split_by_keys
from clickscope.sources.tables import read_table

GRAM = 16
FACTOR = 0x9E3779B97F4A7C15
PLACE_BITS = 31
#: Suffixes merged in one task.
MERGED_TOGETHER = 40_000

ANCHORS = "array<struct<key:long,at:int,first:int,last:int>>"
RUN = ("bucket int, shared array<int>, rest array<binary>, before array<binary>, id array<long>, at array<int>, "
       "first array<int>, last array<int>")


class Powers:
    """Hashes of all strings of 1, 2, 4, ... bytes of a text, each from two of the size before."""

    def __init__(self, text: bytes, longest: int):
        values = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        self.levels = [values * np.uint64(FACTOR) ^ values]
        for level in range(longest.bit_length() - 1):
            size, half = 1 << level, self.levels[-1]
            self.levels.append(half[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + half[size:])

    def at(self, places: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the strings of ``size`` bytes that begin at ``places``."""
        total = np.zeros(len(places), np.uint64)
        for level in range(size.bit_length() - 1, -1, -1):
            if size >> level & 1:
                total = total * np.uint64(pow(FACTOR, 1 << level, 1 << 64)) + self.levels[level][places]
                places = places + (1 << level)
        return total


def anchors(text: bytes, least: int) -> tuple[np.ndarray, ...]:
    """Anchors as (hash of the half string from there, place, first and last start that they serve)."""
    starts = len(text) - least + 1
    if starts <= 0:
        return (np.zeros(0, np.int64),) * 4
    half = least // 2
    hashes = Powers(text, half)
    grams = hashes.levels[GRAM.bit_length() - 1]
    mixed = (grams ^ grams >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    order = mixed >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    window = half - GRAM + 1
    blocks = np.full(-(-(starts + window) // window) * window, np.iinfo(np.uint64).max, np.uint64)
    used = min(len(order), len(blocks))
    blocks[:used] = order[:used]
    blocks = blocks.reshape(-1, window)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least_of = np.minimum(from_right[:starts], from_left[window - 1:window - 1 + starts])
    place = (least_of & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    at = place[first]
    return hashes.at(at, half).view(np.int64), at, first, np.append(first[1:], starts) - 1


def shared_length(a: bytes, b: bytes, known: int) -> int:
    """How many first bytes are equal, given that ``known`` are."""
    end = min(len(a), len(b))
    step = 16
    while known < end:
        upto = min(end, known + step)
        if a[known:upto] == b[known:upto]:
            known, step = upto, step * 2
        elif upto - known == 1:
            return known
        else:
            step = max(1, (upto - known) // 2)
    return known


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted suffixes as what each shares with the one before, and the rest."""
    shared, rest, before = [], [], b""
    for suffix in suffixes:
        same = shared_length(before, suffix, 0)
        shared.append(same)
        rest.append(suffix[same:])
        before = suffix
    return shared, rest


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded sorted runs: (run, place in it, length shared with the output before)."""
    size = 1 << max(1, (len(runs) - 1).bit_length())
    current: list[bytes | None] = [None] * size   # None: the run is used up
    shared, place = [0] * size, [-1] * size       # shared: with the last output

    def advance(run: int) -> None:
        place[run] += 1
        lengths, rest = runs[run] if run < len(runs) else ((), ())
        if place[run] < len(lengths):
            same = lengths[place[run]]
            current[run] = (current[run] or b"")[:same] + rest[place[run]]
            shared[run] = same
        else:
            current[run] = None

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser. The loser then knows what it shares with the winner."""
        x, y = current[a], current[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        same = shared_length(x, y, shared[a])
        winner, loser = (a, b) if x[same:same + 1] <= y[same:same + 1] else (b, a)
        shared[loser] = same
        return winner, loser

    losers = [0] * size

    def build(node: int) -> int:
        if node >= size:
            advance(node - size)
            return node - size
        winner, losers[node] = play(build(2 * node), build(2 * node + 1))
        return winner

    winner = build(1)
    while current[winner] is not None:
        yield winner, place[winner], shared[winner]
        advance(winner)
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def repeated_spans(runs: pd.DataFrame, least: int) -> pd.DataFrame:
    """Merge the runs of a bucket and return the repeated bytes around each anchor."""
    order = list(merge_runs([(s.tolist(), list(r)) for s, r in zip(runs["shared"], runs["rest"])]))
    begins = np.concatenate([[0], np.cumsum([len(s) for s in runs["shared"]])])
    index = np.array([begins[run] + place for run, place, _ in order])
    shared = np.array([same for _, _, same in order])
    column = lambda name: np.concatenate(runs[name].to_numpy())[index].astype(np.int64)
    ids, at, first, last = map(column, ("id", "at", "first", "last"))
    before = np.concatenate([np.array(list(b), object) for b in runs["before"]])[index]

    width = least // 2
    left = np.zeros((len(at), width), np.uint8)   # column j: the byte j + 1 places before the anchor
    for row, text in enumerate(before):
        left[row, :len(text)] = np.frombuffer(text, np.uint8)[::-1]
    nearest, farthest = np.full(len(at), width), np.full(len(at), -1)
    hashed = np.zeros(len(at), np.uint64)
    for offset in range(width):
        if offset:
            hashed = (hashed + left[:, offset - 1] + np.uint64(1)) * np.uint64(FACTOR)
            hashed ^= hashed >> np.uint64(29)
        rows = np.flatnonzero((at - last <= offset) & (offset <= at - first))
        if not len(rows):
            continue
        # equal to the right of the anchor as far as this start needs it: the same group
        group = np.cumsum(shared < least - offset).astype(np.uint64)
        keys = hashed[rows] ^ group[rows] * np.uint64(0xD6E8FEB86659FD93)
        _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = rows[counts[which] > 1]
        nearest[repeated] = np.minimum(nearest[repeated], offset)
        farthest[repeated] = offset
    found = farthest >= 0
    return pd.DataFrame({"id": ids[found], "begin": (at - farthest)[found], "end": (at - nearest)[found] + least})


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((begin, end))
    return merged


def find_repeats(docs: DataFrame, least: int, text: Column) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a ``digest`` of the text, and for each digest the repeated spans of its bytes."""
    keyed = docs.withColumn("digest", F.md5(text))

    @released_after
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, texts = batch.columns
            found = [anchors((t.as_py() or "").encode("utf-8", "surrogatepass"), least) for t in texts]
            flat = [np.concatenate(c) if found else np.zeros(0, np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
            fields = pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(flat, (pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                ["key", "at", "first", "last"])
            ends = np.concatenate([[0], np.cumsum([len(f[0]) for f in found])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([digests, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)],
                                             names=["digest", "anchors"])

    @released_after
    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries: list[tuple] = []
        size = 0
        schema = pa.schema([("bucket", pa.int32()), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())),
                            ("before", pa.list_(pa.binary())), ("id", pa.list_(pa.int64())), ("at", pa.list_(pa.int32())),
                            ("first", pa.list_(pa.int32())), ("last", pa.list_(pa.int32()))])

        def runs() -> Iterator[pa.RecordBatch]:
            entries.sort()
            begin = 0
            while begin < len(entries):
                end = begin
                while end < len(entries) and entries[end][0] == entries[begin][0]:
                    end += 1
                _, suffixes, before, ids, at, first, last = map(list, zip(*entries[begin:end]))
                row = [entries[begin][0], *front_coded(suffixes), before, ids, at, first, last]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)
                begin = end

        for batch in batches:
            for number, text, marks in zip(*batch.columns):
                raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
                for m in marks.as_py():
                    at, first, last = m["at"], m["first"], m["last"]
                    entries.append((m["key"] % buckets, raw[at:last + least], raw[first:at], number.as_py(), at, first, last))
                    size += last + least - first
            if size > 1 << 25:
                yield from runs()
                entries.clear()
                size = 0
        yield from runs()

    with temporary_tables(docs.sparkSession) as result:
        with temporary_tables(docs.sparkSession) as kept:
            scanned = stored(keyed.select("digest", text.alias("text")).mapInArrow(anchored, f"digest string, anchors {ANCHORS}"),
                             "text-anchors")
            # equal texts are searched once; a number stands for each of them
            texts = kept(scanned.groupBy("digest").agg(F.count("*").alias("copies"), F.first("anchors").alias("anchors"))
                         .withColumn("id", F.monotonically_increasing_id()), "distinct-texts")
        each = texts.select("id", F.explode("anchors").alias("anchor")).select("id", "anchor.*")
        shared = stored(each.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key"), "shared-keys")
        marked = (split_by_keys(each, shared, "key")[0].join(shared, "key")
                  .groupBy("id").agg(F.collect_list(F.struct("key", "at", "first", "last")).alias("anchors")))
        wanted = stored(marked.join(texts.select("id", "digest"), "id"), "shared-anchors")
        buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                      (wanted.agg(F.sum(F.size("anchors"))).first()[0] or 0) // MERGED_TOGETHER)
        one_text = (split_by_keys(keyed.select("digest", text.alias("text")), wanted, "digest")[0]
                    .join(wanted, "digest").dropDuplicates(["digest"]))
        found = (one_text.select("id", "text", "anchors").mapInArrow(sorted_runs, RUN)
                 .groupBy("bucket").applyInPandas(lambda runs: repeated_spans(runs, least), "id long, begin int, end int"))
        # Written before the texts are read once more, so that the suffixes need no room by then.
        spans = stored(found.groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "repeated-spans")
        return keyed, result(texts.select("id", "digest", "copies").join(spans, "id", "left")
                             .where("copies > 1 or spans is not null").select("digest", "copies", "spans"), "repeats")


def remove_repeats(docs: DataFrame, least: int = 400, *, text_col: str = "text", as_text: bool = False) -> DataFrame:
    """Remove every byte that lies in a string of ``least`` bytes which also starts anywhere else.

    Texts are taken as UTF-8 bytes and a null text as an empty one; strings do not
    cross documents, and every occurrence is removed, the first one too. Equal rows
    repeat each other. Adds ``removed``, the removed spans as byte offsets, and
    ``kept``, the other bytes; columns of ``docs`` with these names are replaced. With
    ``as_text``, ``kept`` is text, without the characters that a cut left incomplete.
    """
    own = [F.col(c) for c in docs.columns if c.lower() not in ("removed", "kept")]
    # The columns stay together in one, so that none can clash with those used here.
    text = F.coalesce(F.col(f"row.{text_col}"), F.lit(""))
    keyed, repeats = find_repeats(docs.select(F.struct(*own).alias("row")), least, text)

    kind = "string" if as_text else "binary"

    @F.pandas_udf(f"removed array<struct<begin:int,end:int>>, kept {kind}")
    def cut(texts: pd.Series, copies: pd.Series, spans: pd.Series) -> pd.DataFrame:
        removed, kept = [], []
        for value, times, found in zip(texts, copies, spans):
            raw = value.encode("utf-8", "surrogatepass")
            gone = [(0, len(raw))] if times > 1 and len(raw) >= least else \
                merge_spans([(s["begin"], s["end"]) for s in found]) if found is not None else []
            ends = [0, *[e for _, e in gone]]
            removed.append([{"begin": b, "end": e} for b, e in gone])
            left = b"".join(raw[a:b] for a, b in zip(ends, [*[b for b, _ in gone], len(raw)]))
            kept.append(left.decode("utf-8", "ignore") if as_text else left)
        return pd.DataFrame({"removed": removed, "kept": kept})

    # Spark would cut again, in one more Python worker for each task, for a filter on the result.
    # It does not repeat a function that is declared as nondeterministic.
    cut = cut.asNondeterministic()
    some, whole = split_by_keys(keyed, repeats, "digest")
    changed = some.join(repeats, "digest", "left").withColumn("cut", cut(text, F.coalesce("copies", F.lit(1)), "spans"))
    return changed.select("row.*", "cut.removed", "cut.kept").unionAll(whole.select(
        "row.*", F.array().cast("array<struct<begin:int,end:int>>").alias("removed"), text.cast(kind).alias("kept")))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the removal of repeated strings of 400 bytes leaves of every document."""
    cut = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
