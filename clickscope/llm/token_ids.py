"""Token ids of whole texts for vocabularies whose words end in a marked token."""

from __future__ import annotations

import json
import unicodedata
from itertools import chain

import numpy as np
import regex

from clickscope.llm.pretokenize import has_unassigned

REMEMBERED_WORDS = 1_000_000


class WordTokenizer:
    """Token ids as little-endian 32-bit integers, equal to what the tokenizer
    library gives for the file at ``path`` without special tokens added.

    The vocabulary drops white space and never joins what it parts, so what stands
    between two white spaces is encoded once and remembered, and so are the parts it
    is split into, since many words differ only in the punctuation around them. What is
    new in a batch of texts goes to the library in few calls.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split).findall
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.separators = regex.compile("[\x1c-\x1f]").search  # white space to Python, not to the library
        suffix = spec["model"]["end_of_word_suffix"]
        vocabulary = spec["model"]["vocab"]
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.memo: dict[str, bytes] = {}

    def _normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        if "Σ" in text:  # Python lowers a capital sigma by its place in the word
            return self.library.normalizer.normalize_str(text)
        return unicodedata.normalize("NFC", text).lower()

    def _learn(self, words: set[str]) -> None:
        """Encode the parts of words that are new, all in one text whose ids are cut after each token
        that ends a part, and put the words together from them."""
        parts = {word: self.words(word) for word in words}
        new = list(set(chain.from_iterable(parts.values())).difference(self.memo))
        for begin in range(0, len(new), 2000):
            some = new[begin:begin + 2000]
            ids = np.array(self.library.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) != len(some):
                raise ValueError("the vocabulary does not mark the end of every word")
            raw, at = ids.tobytes(), 0
            for part, end in zip(some, (4 * ends).tolist()):
                self.memo[part] = raw[at:end]
                at = end
        for word, its in parts.items():
            if word not in self.memo:
                self.memo[word] = b"".join([self.memo[part] for part in its])

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        split = [None if has_unassigned(t) or self.separators(t) or any(s in t for s in self.special)
                 else self._normal(t).split() for t in texts]
        if len(self.memo) > REMEMBERED_WORDS:
            self.memo.clear()
        self._learn(set(chain.from_iterable(filter(None, split))).difference(self.memo))
        return [np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes() if words is None
                else b"".join(map(self.memo.__getitem__, words)) for text, words in zip(texts, split)]
