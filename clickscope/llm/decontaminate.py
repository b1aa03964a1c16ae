"""Passages of benchmark texts in documents, found despite small edits.

If a passage of m characters occurs with at most k edits, the occurrence shares at
least m - q + 1 - k * q of its q-grams, all within k diagonals of each other. Shared
q-grams are therefore counted in bands of diagonals that overlap by that width. Only
bands that reach the bound are aligned, within the same band.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.sources.tables import read_table

Q = 12
TABLE_BITS = 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Characters of documents, and of benchmark passages, that are compared at once.
DOCUMENT_BLOCK = 1 << 20
BENCHMARK_BLOCK = 1 << 22


def comparable(text: str) -> np.ndarray:
    """The characters of a text in lower case, with every white space a blank; positions stay."""
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), "<u4").copy()
    codes[(codes >= 9) & (codes <= 13)] = 32
    return codes


def as_text(codes: np.ndarray) -> str:
    return codes.tobytes().decode("utf-32-le", "surrogatepass")


def qgrams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram that starts at each position."""
    grams = np.zeros(max(0, len(codes) - Q + 1), np.uint64)
    for i in range(Q):
        grams = grams * MULTIPLIER + codes[i:i + len(grams)]
    return grams ^ (grams >> np.uint64(29))


class Passages:
    """Benchmark passages with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]], passage_chars: int, edit_share: float):
        self.items, self.texts, self.at = [], [], []
        self.short: list[tuple[int, re.Pattern]] = []
        for item, text in items:
            codes = comparable(text)
            if len(codes) < Q:
                self.short.append((item, re.compile(rf"(?<!\w){re.escape(as_text(codes))}(?!\w)")))
                continue
            last = max(0, len(codes) - passage_chars)
            for begin in sorted({*range(0, last, passage_chars // 2), last}):
                self.items.append(item)
                self.at.append(begin)
                self.texts.append(codes[begin:begin + passage_chars])
        self.edits = [int(len(t) * edit_share) for t in self.texts]
        # a passage too short for the bound must occur with as few edits as leave one shared q-gram
        self.edits = [min(k, max(0, (len(t) - Q) // Q)) for t, k in zip(self.texts, self.edits)]
        self.bound = np.array([len(t) - Q + 1 - k * Q for t, k in zip(self.texts, self.edits)])
        self.width = max(self.edits, default=0) + 1
        self.longest = max(map(len, self.texts), default=0)
        grams = [qgrams(t) for t in self.texts]
        keys = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.passage = np.repeat(np.arange(len(grams)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(g)) for g in grams]])[order]
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.keys >> np.uint64(64 - TABLE_BITS)] = True

    def regions(self, codes: np.ndarray) -> list[tuple[int, int]]:
        """(passage, first diagonal of the band) wherever enough q-grams are shared."""
        grams = qgrams(codes)
        where = np.flatnonzero(self.table[grams >> np.uint64(64 - TABLE_BITS)])
        where = where[self._crowded(where)]
        if not len(where):
            return []
        first = np.searchsorted(self.keys, grams[where], "left")
        hits = np.searchsorted(self.keys, grams[where], "right") - first
        entry = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
        passage, position = self.passage[entry], np.repeat(where, hits)
        diagonal = position - self.place[entry] + (1 << 20)
        # Bands are twice as wide as an occurrence and start at every width: one holds it whole.
        # A position counts once for a passage and band, however often the passage repeats a q-gram.
        band = diagonal // self.width
        keys = np.concatenate([passage << 40 | band, passage << 40 | band - 1])
        places = np.tile(self.place[entry], 2)
        regions, counts = np.unique(np.unique(np.stack([keys, places], axis=1), axis=0)[:, 0], return_counts=True)
        enough = regions[counts >= self.bound[regions >> 40]]
        return [(int(r >> 40), int(r & ((1 << 40) - 1)) * self.width - (1 << 20)) for r in enough]

    def _crowded(self, where: np.ndarray) -> np.ndarray:
        """Which shared q-grams have as many others around them as the least bound asks,
        within the length of an occurrence."""
        if not self.texts:
            return np.zeros(len(where), bool)
        span = self.longest + self.width
        runs = np.searchsorted(where, where + span, "right") - np.arange(len(where)) >= self.bound.min()
        begins = where[runs]
        after = np.searchsorted(begins, where, "right") - 1
        return (after >= 0) & (where - begins[np.maximum(after, 0)] <= span) if len(begins) else runs

    def align(self, codes: np.ndarray, passage: int, diagonal: int) -> tuple[int, int, int] | None:
        """The fewest edits of an occurrence that begins in the band, with its begin and end."""
        text, most = self.texts[passage], self.edits[passage]
        for exact in range(max(0, diagonal), diagonal + 2 * self.width):
            if np.array_equal(codes[exact:exact + len(text)], text):
                return 0, exact, exact + len(text)
        # one row per character of the passage; column j stands for diagonal + j
        columns, infinite = 2 * self.width + 2 * most, most + 1
        start = diagonal - most
        row = [(0, start + j) if 0 <= start + j <= len(codes) else (infinite, 0) for j in range(columns)]
        for i, char in enumerate(text.tolist()):
            new: list[tuple[int, int]] = []
            for j in range(columns):
                at = start + i + j
                best = (row[j][0] + (codes[at] != char), row[j][1]) if 0 <= at < len(codes) else (infinite, 0)
                if j + 1 < columns:
                    best = min(best, (row[j + 1][0] + 1, row[j + 1][1]))
                if new and at <= len(codes):
                    best = min(best, (new[-1][0] + 1, new[-1][1]))
                new.append(best)
            row = new
            if min(row)[0] > most:
                return None
        (edits, begin), j = min((cell, j) for j, cell in enumerate(row))
        return (int(edits), begin, start + len(text) + j) if edits <= most else None

    def leaks(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item, begin, end, edits) for every item with a passage in the text."""
        codes, found = comparable(text), {}
        for item, pattern in self.short:
            for hit in pattern.finditer(as_text(codes)):
                found.setdefault(item, []).append((*hit.span(), 0))
        overlap = 2 * self.longest + 4 * self.width
        for block in range(0, max(1, len(codes) - overlap), DOCUMENT_BLOCK):
            part = codes[block:block + DOCUMENT_BLOCK + overlap]
            for passage, diagonal in self.regions(part):
                if hit := self.align(part, passage, diagonal):
                    edits, begin, end = hit
                    found.setdefault(self.items[passage], []).append((begin + block, end + block, edits))
        return [(item, min(h[0] for h in hits), max(h[1] for h in hits), min(h[2] for h in hits))
                for item, hits in found.items()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", passage_chars: int = 80, edit_share: float = 0.05) -> DataFrame:
    """One row per document and benchmark item of which the document holds a passage.

    Items are compared in passages of ``passage_chars`` characters that overlap by
    half, shorter items as a whole; each may differ in ``edit_share`` of its characters.
    Letter case and kinds of white space do not matter. Returns the document's id,
    ``item_id``, ``begin`` and ``end`` of what was found in its text, and ``edits``, the
    fewest in one passage. Items of fewer than twelve characters must occur exactly, as
    words of their own. Null texts and blank items match nothing. Equal documents are
    reported each for itself.

    The benchmark is a query set: it goes to the tasks in blocks of bounded size, and
    all documents are read for each block.
    """
    items = benchmark.where(F.col(text_col).rlike(r"\S")).select(F.col(item_col).cast("long").alias("item"), text_col).distinct()
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, item_id long, begin int, end int, edits int"
    found = docs.sparkSession.createDataFrame([], schema)

    def search(block: list[tuple[int, str]]):
        def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            passages = Passages(block, passage_chars, edit_share)
            for batch in batches:
                ids, texts = batch.columns
                rows = [(doc, *hit) for doc, text in zip(ids.to_pylist(), texts) if text.is_valid
                        for hit in passages.leaks(text.as_py())]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (ids.type, pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                    names=["id", "item_id", "begin", "end", "edits"])

        return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(leaks, schema)

    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1])
        if size >= BENCHMARK_BLOCK:
            found, block, size = found.unionAll(search(block)), [], 0
    if block:
        found = found.unionAll(search(block))
    return found.withColumnRenamed("id", id_col)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    return benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
