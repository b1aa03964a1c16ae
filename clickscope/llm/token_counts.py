"""Token counts by a finite-state transducer compiled from a byte-level BPE vocabulary.

A BPE encoding can be read from left to right: the last token of every prefix
of a piece is settled by the tokens that end inside a bounded window before it.
That window is the state of a deterministic transducer over bytes. Each
transition carries the number of tokens by which the count changes, so the count
of a piece is the sum along its path. States and transitions are compiled when
a text first needs them and are then looked up.

Long texts are cut into chunks. What a chunk does to the count, whatever stands
before and after it, is its state map: the text before its first certain
boundary, the count between, and the text after its last one. Maps compose
associatively, so a scan over the chunks gives the count of the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.kept import kept
from clickscope.llm.pretokenize import BYTE_LEVEL_PATTERN, has_unassigned
from clickscope.sources.tables import read_table

CHUNK_CHARS = 1 << 16
#: Words and states remembered by one Python worker before it starts afresh.
REMEMBERED_WORDS = 600_000
REMEMBERED_STATES = 400_000


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class TokenTransducer:
    """Counts the BPE tokens of one piece, byte by byte.

    A state is ``(tail, history)``: the longest end of the input that begins
    some token, and for each place in it from which a token may still begin, the
    token that ends there and how far the count there lies from the current one.
    """

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = {a + b for a, b in self.ranks} | {bytes([b]) for b in range(256)}
        self.tokens = {t for t in tokens if self.encode(t) == [t]}
        self.beginnings = {t[:n] for t in self.tokens for n in range(len(t))}
        self.joint: dict[tuple[bytes, bytes], bool] = {}
        self._restart()

    def _restart(self) -> None:
        self.keys = {id(start := {}): (b"", ((None, 0),))}
        self.states = {(b"", ((None, 0),)): start}
        self.start = start

    def encode(self, text: bytes) -> list[bytes]:
        """The plain BPE rule: join the pair of the lowest rank until none is left."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stand_side_by_side(self, left: bytes, right: bytes) -> bool:
        known = self.joint.get((left, right))
        if known is None:
            known = self.joint[left, right] = self.encode(left + right) == [left, right]
        return known

    def _compile(self, state: dict, byte: int) -> tuple[dict, int]:
        """Work out the transition of ``state`` on ``byte`` and keep it."""
        tail, history = self.keys[id(state)]
        grown = tail + bytes([byte])
        for begin, before in enumerate(history):
            if before is None or grown[begin:] not in self.tokens:
                continue
            last, count = before
            if last is None or self._stand_side_by_side(last, grown[begin:]):
                break
        else:
            raise ValueError("the merges do not form a byte-level BPE vocabulary")
        step = count + 1
        entries = [h and (h[0], h[1] - step) for h in history] + [(grown[begin:], 0)]
        cut = next(n for n in range(len(grown) + 1) if grown[n:] in self.beginnings)
        key = (grown[cut:], tuple(entries[n] if grown[n:] in self.beginnings else None
                                  for n in range(cut, len(grown) + 1)))
        following = self.states.get(key)
        if following is None:
            following = self.states[key] = {}
            self.keys[id(following)] = key
        state[byte] = following, step
        return following, step

    def count(self, piece: bytes) -> int:
        if len(self.states) > REMEMBERED_STATES:
            self._restart()
        state, total = self.start, 0
        for byte in piece:
            try:
                state, step = state[byte]
            except KeyError:
                state, step = self._compile(state, byte)
            total += step
        return total


class ChunkMap(NamedTuple):
    """What a chunk adds to the count: ``count`` tokens between two certain
    boundaries, with the text before the first and after the last still open.
    ``count`` is None for a chunk without such a boundary, which is all ``head``."""

    head: str
    count: int | None
    tail: str


class TokenCounter:
    """Token counts of whole texts, as the tokenizer library gives them for the
    file at ``path``, without special tokens added. Special strings that stand in
    a text count as one token each, as is the library's default."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_alphabet()
        spelled = lambda text: bytes(letters[c] for c in text)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.transducer = TokenTransducer((spelled(a), spelled(b)) for a, b in merges)
        self.pieces = regex.compile(BYTE_LEVEL_PATTERN).findall
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.inner_space = re.compile(r"\s (?:\s|$)")
        self.boundary = re.compile(r"(?<=\S)(?=\s)")
        self.memo: dict[str, int] = {}
        self.path = path

    def _between(self, text: str) -> int:
        """The count of a stretch that begins and ends at certain boundaries."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self._plain(part) for part in parts)

    def _plain(self, text: str) -> int:
        """The count of ordinary text. A space beside a character that is not
        white space begins a piece, so words are counted once and remembered."""
        if self.inner_space.search(text):
            return self._pieces(text)
        first, *words = text.split(" ")
        try:
            return self._pieces(first) + sum(map(self.memo.__getitem__, words))
        except KeyError:
            if len(self.memo) > REMEMBERED_WORDS:
                self.memo.clear()
            for word in set(words).difference(self.memo):
                self.memo[word] = self._pieces(" " + word)
            return self._pieces(first) + sum(map(self.memo.__getitem__, words))

    def _pieces(self, text: str) -> int:
        return sum(self.transducer.count(p.encode("utf-8", "surrogatepass")) for p in self.pieces(text))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = self.boundary.search(chunk)
        if first is None:
            return ChunkMap(chunk, None, "")
        begin, end = first.start(), len(chunk)
        while not (chunk[end - 1].isspace() and not chunk[end - 2].isspace()):
            end -= 1
        end -= 1
        return ChunkMap(chunk[:begin], self._between(chunk[begin:end]), chunk[end:])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks taken as one. Associative."""
        if left.count is None or right.count is None:
            joined = self.chunk_map((left.head if left.count is None else left.tail) + right.head)
            if left.count is None and right.count is None:
                return joined
            if left.count is None:
                if joined.count is None:
                    return ChunkMap(joined.head, right.count, right.tail)
                return ChunkMap(joined.head, joined.count + self._between(joined.tail) + right.count, right.tail)
            if joined.count is None:
                return ChunkMap(left.head, left.count, joined.head)
            return ChunkMap(left.head, left.count + self._between(joined.head) + joined.count, joined.tail)
        return ChunkMap(left.head, left.count + self._between(left.tail + right.head) + right.count, right.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        if has_unassigned(text):
            return self._by_library(text)
        if len(text) <= chunk_chars:
            return self._between(text)
        whole = reduce(self.compose, (self.chunk_map(text[i:i + chunk_chars])
                                      for i in range(0, len(text), chunk_chars)))
        return self._between(whole.head) + (whole.count or 0) + self._between(whole.tail)

    def _by_library(self, text: str) -> int:
        from tokenizers import Tokenizer

        return len(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """The number of tokens of each text; a null text counts as an empty one.

    ``tokenizer_path`` names a byte-level BPE file that every executor can read.
    """

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = kept(TokenCounter, tokenizer_path)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    return counted(text)


def document_token_counts(spark: SparkSession, sf_dir: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = F.coalesce("text", F.lit(""))
    counted = read_table(spark, sf_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
