"""Piece encoding against the library. All rows are made up."""

import os
import random

import numpy as np
import pytest

from clickscope.llm.piece_tokens import PieceTokenizer, encode_documents, portions

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer(MODEL)


def test_agenda_gives_the_ids_of_the_library(tokenizer):
    rng = random.Random(1)
    texts = ["", " ", "a  b", "\n\n a\t", "▁x ▁", "<s> </s> <0x41> <unk>", "\x00a", "é漢😀͸", "a" * 3000, " " * 100]
    texts += ["".join(rng.choices(" ab▁\n<s>e'1,.é漢theTHE", k=rng.randint(1, 40))) for _ in range(3000)]
    expected = tokenizer.library.encode(texts, add_bos=True, add_eos=True)
    assert [tokenizer.encode(t) for t in texts] == [np.array(ids, "<u4").tobytes() for ids in expected]


def test_short_and_long_agendas_agree(tokenizer):
    rng = random.Random(2)
    stretches = ["".join(rng.choices("▁theinraos,é漢", k=rng.randint(1, 40))) for _ in range(3000)]
    assert [tokenizer._join_short(s) for s in stretches] == [tokenizer._join(s) for s in stretches]


def test_the_library_has_the_last_word(tokenizer):
    """New stretches are checked once; from the first one that differs, every text is encoded by the library."""
    texts = ["the harbor\n", "", "a  b", "the harbor"]
    expected = [np.array(ids, "<u4").tobytes() for ids in tokenizer.library.encode(texts, add_bos=True, add_eos=True)]
    fresh = PieceTokenizer(MODEL)
    assert fresh.encode_checked(texts) == (expected, [True] * 4, texts) and fresh.by_stretch
    wrong = PieceTokenizer(MODEL)
    wrong.costs = {}
    assert wrong.encode_checked(texts) == (expected, [False, True, False, False], texts) and not wrong.by_stretch


def test_every_document_comes_back(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "two  words\n", "x"), (3, "two  words\n", "x"), (None, "é" * 70000, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    found = encode_documents(docs, MODEL).collect()
    assert sorted((str(r["doc_id"]), r["decoded"]) for r in found) == sorted((str(i), t or "") for i, t, _ in rows)
    assert all(r["agreed"] for r in found)
    assert encode_documents(docs.limit(0), MODEL).count() == 0


def test_portions_keep_all_texts_in_order():
    texts = ["a", "b" * (1 << 21), "", "c"] + ["d"] * 600
    parts = list(portions(texts))
    assert sum(parts, []) == texts and max(map(len, parts)) <= 256 and ["b" * (1 << 21), ""] not in parts
