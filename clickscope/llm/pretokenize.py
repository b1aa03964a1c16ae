"""Characters and patterns shared by the tokenizer modules."""

from __future__ import annotations

import unicodedata

#: The split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Characters already seen that this Python's Unicode tables know.
_assigned: set[str] = set()


def has_unassigned(text: str) -> bool:
    """Whether ``text`` holds a character unknown to this Python's Unicode tables.

    Libraries built on older or newer tables may class such a character
    differently, so these texts are left to the tokenizer library as a whole.
    """
    if text.isascii() or _assigned.issuperset(text):
        return False
    new = set(text) - _assigned
    if any(unicodedata.category(c) == "Cn" for c in new):
        return True
    _assigned.update(new)
    return False
