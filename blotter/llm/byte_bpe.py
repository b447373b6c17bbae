"""Exact byte-level BPE ids with a memo of already encoded words.

Byte-level BPE never merges across the split between a word and the space
before the next one, so a text's ids are the ids of its words in a row.  Natural
text repeats its words; encoding each only once per worker is many times faster
than encoding whole texts and gives the same ids.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0  -     　"
_WORDS = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
# Texts without these need no regular expression to be split at their spaces.
_UNUSUAL = ("  ", " \n", "\n ", "\n\n", "\t", "\v", "\f", "\r", "\x85", "\xa0", " ",
            *map(chr, range(0x2000, 0x200B)), " ", " ", " ", " ", "　")
# The split that byte-level BPE vocabularies of this family are trained with.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _symbol_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class _Memo(dict):
    """Word to its ids as little-endian 32-bit integers; emptied when full."""

    def __init__(self, encode, prefix: str, limit: int):
        super().__init__()
        self.encode, self.prefix, self.limit = encode, prefix, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        ids = np.array(self.encode(self.prefix + word), "<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids


class ByteBpe:
    """Encode texts as the ``tokenizers`` file at ``path`` does, without added
    special tokens; special tokens written in a text keep their own ids."""

    def __init__(self, path: str, memo_words: int = 300_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols = _symbol_bytes()
        ranks = {bytes(symbols[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
                 if all(c in symbols for c in piece)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text in special:
            ranks.pop(text.encode(), None)
        self._special = tuple(special)
        self._whole = Tokenizer.from_file(path)
        self._whole.no_truncation()
        self._whole.no_padding()
        words = tiktoken.Encoding("words", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._plain = _Memo(words.encode_ordinary, "", memo_words // 3)
        self._spaced = _Memo(words.encode_ordinary, " ", memo_words)
        size = max([*ranks.values(), *special.values()]) + 1
        self.piece_bytes = np.zeros(size, np.int64)
        for piece, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.piece_bytes[i] = len(piece)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if any(s in text for s in self._special):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if any(s in text for s in _UNUSUAL):
            return b"".join(map(self._plain.__getitem__, _WORDS.findall(text)))
        if not text:
            return b""
        first, *rest = text.split(" ")
        return (self._plain[first] if first else b"") + b"".join(map(self._spaced.__getitem__, rest))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per worker process."""
    return ByteBpe(path)
