"""Encoding and decoding with merge-type SentencePiece vocabularies.

A text starts as single characters. An agenda holds all neighbouring pairs that
together form a piece of the vocabulary, best score first and, among equal scores,
from the left. The first pair is joined, which puts the pairs with its new neighbours
on the agenda, until none is left. No piece has a space behind another character, so
the stretches that begin with spaces are encoded separately and remembered.

The sentencepiece library checks this: it encodes every new stretch once, and shows
for each whole text that it sees the same characters. Each row says whether both agree.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.kept import kept
from clickscope.sources.tables import read_table

SPACE = "▁"
REMEMBERED_STRETCHES = 800_000
#: Characters of a stretch whose agenda is a plain list, and the cost of a pair that is no piece.
SHORT, NEVER = 32, float("inf")
#: Texts that one call to the library encodes, unless they are longer than this many characters together.
TEXTS_TOGETHER, CHARS_TOGETHER = 256, 1 << 20


class PieceTokenizer:
    """Token ids as little-endian 32-bit integers, with the model's begin and end ids around them."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = library = SentencePieceProcessor(model_file=path)
        size = library.get_piece_size()
        ordinary = [i for i in range(size)
                    if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        self.ids = {library.id_to_piece(i): i for i in ordinary}
        self.costs = {piece: -library.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(not library.is_byte(i) for i in self.bytes):
            raise ValueError("the vocabulary has no pieces for single bytes")
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.costs):
            raise ValueError("the vocabulary has pieces that reach beyond a word")
        # A line feed that no longer piece holds stands by itself, too.
        feed = "" if any("\n" in piece for piece in self.costs) else "\n"
        self.stretches = re.compile(f"{SPACE}*[^{SPACE}{feed}]+|{SPACE}+" + ("|\n" if feed else "")).findall
        self.begin, self.end = (np.array([i], "<u4").tobytes() for i in (library.bos_id(), library.eos_id()))
        self.memo: dict[str, bytes] = {}
        #: Whether stretches can be checked one by one: as long as the library confirms them.
        self.by_stretch = bool(feed)

    def _join_short(self, stretch: str) -> list[str]:
        """The same pieces. For few characters, a plain list is the faster agenda."""
        symbols, cost = list(stretch), self.costs.get
        agenda = [cost(pair, NEVER) for pair in map(str.__add__, symbols, symbols[1:])]
        while agenda and (best := min(agenda)) != NEVER:
            left = agenda.index(best)
            piece = symbols[left] = symbols[left] + symbols.pop(left + 1)
            del agenda[left]
            if left < len(agenda):
                agenda[left] = cost(piece + symbols[left + 1], NEVER)
            if left:
                agenda[left - 1] = cost(symbols[left - 1] + piece, NEVER)
        return symbols

    def _join(self, stretch: str) -> list[str]:
        """The pieces that the agenda leaves of a stretch."""
        symbols: list[str] = list(stretch)
        last = len(symbols)
        before, after = list(range(-1, last - 1)), list(range(1, last + 1))
        costs = self.costs
        agenda = [(costs[pair], at, pair) for at, pair in enumerate(map(str.__add__, symbols, symbols[1:])) if pair in costs]
        heapify(agenda)
        while agenda:
            _, left, piece = heappop(agenda)
            right = after[left]
            # One of the two may have been joined to another symbol since.
            if not symbols[left] or right == last or symbols[left] + symbols[right] != piece:
                continue
            symbols[left], symbols[right] = piece, ""
            following = after[left] = after[right]
            if following < last:
                before[following] = left
                pair = piece + symbols[following]
                if pair in costs:
                    heappush(agenda, (costs[pair], left, pair))
            if before[left] >= 0:
                pair = symbols[before[left]] + piece
                if pair in costs:
                    heappush(agenda, (costs[pair], before[left], pair))
        return [s for s in symbols if s]

    def _encode_stretch(self, stretch: str) -> bytes:
        ids: list[int] = []
        for piece in self._join_short(stretch) if len(stretch) <= SHORT else self._join(stretch):
            known = self.ids.get(piece)
            if known is None:
                ids += [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")]
            else:
                ids.append(known)
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text. An empty one has only the begin and end ids."""
        stretches = self.stretches(SPACE + text.replace(" ", SPACE)) if text else []
        try:
            parts = list(map(self.memo.__getitem__, stretches))
        except KeyError:
            for stretch in set(stretches).difference(self.memo):
                self.memo[stretch] = self._encode_stretch(stretch)
            parts = list(map(self.memo.__getitem__, stretches))
        return b"".join([self.begin, *parts, self.end])

    def _confirmed(self, stretches: list[str]) -> bool:
        """Whether the library encodes these stretches the same way, each between two line feeds."""
        text = "\n".join(["", *stretches, ""]).replace(SPACE, " ")
        feed = self._encode_stretch("\n")
        ids = feed.join([self._encode_stretch(SPACE), *map(self.memo.__getitem__, stretches), b""])
        return np.array(self.library.encode(text), "<u4").tobytes() == ids

    def encode_checked(self, texts: list[str]) -> tuple[list[bytes], list[bool], list[str]]:
        """Ids of each text, whether the library gives the same, and the text decoded from them.

        Where the two differ, the ids are the library's. No piece reaches beyond a stretch, so
        a text whose stretches are confirmed needs no second encoding as a whole.
        """
        if len(self.memo) > REMEMBERED_STRETCHES:
            self.memo.clear()
        known = len(self.memo)
        encoded = [self.encode(text) for text in texts]
        fresh = list(islice(self.memo, known, None))
        self.by_stretch = self.by_stretch and (not fresh or self._confirmed(fresh))
        seen = self.library.normalize(texts) if self.by_stretch else texts
        agreed = [self.by_stretch and shown == (SPACE + text.replace(" ", SPACE) if text else "")
                  for text, shown in zip(texts, seen)]
        for at in [i for i, same in enumerate(agreed) if not same]:
            ids = np.array(self.library.encode(texts[at], add_bos=True, add_eos=True), "<u4").tobytes()
            agreed[at], encoded[at] = encoded[at] == ids, ids
        return encoded, agreed, self.library.decode([np.frombuffer(ids, "<u4").tolist() for ids in encoded], num_threads=1)


def portions(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts that are encoded together, so that long ones don't add up in memory."""
    begin = chars = 0
    for at, text in enumerate(texts):
        if at > begin and (at - begin == TEXTS_TOGETHER or chars + len(text) > CHARS_TOGETHER):
            yield texts[begin:at]
            begin, chars = at, 0
        chars += len(text)
    if begin < len(texts):
        yield texts[begin:]


def encode_documents(docs: DataFrame, model_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text with the vocabulary at ``model_path`` and decode it again.

    Returns ``id_col``, ``ids`` (little-endian 32-bit integers with begin and end),
    ``agreed`` (whether the agenda and the library gave the same ids) and ``decoded``.
    A null text is an empty one. Repeated rows stay, further columns are left out, and
    an empty table gives an empty result. Every executor must be able to read the file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = kept(PieceTokenizer, model_path)
        for batch in batches:
            ids, texts = batch.columns
            begin = 0
            for portion in portions([t or "" for t in texts.to_pylist()]):
                tokens, agreed, decoded = tokenizer.encode_checked(portion)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(begin, len(portion)), pa.array(tokens, pa.binary()), pa.array(agreed), pa.array(decoded, pa.string())],
                    names=["id", "ids", "agreed", "decoded"])
                begin += len(portion)

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"id {kind}, ids binary, agreed boolean, decoded string").withColumnRenamed("id", id_col))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of the ids of every document and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read_table(spark, sf_dir, "documents"), path)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
                          "agreed")
