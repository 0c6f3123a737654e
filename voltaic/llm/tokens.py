"""Byte-level BPE token ids at corpus speed.

The `tokenizers` library encodes about 1 MB a second and core, mostly words it
has encoded before. Here a text is cut in front of every single space that a
non-space follows: the split pattern never matches across such a point, so each
piece can be encoded alone and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import regex
from tokenizers import Tokenizer

# The split pattern of the byte-level pre-tokenizer.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Latin text, whose character classes have long been stable, so that `regex` and
# the tokenizer agree about them; other pieces are split by the tokenizer itself.
_LATIN = re.compile("[\t\n\r\x20-\x7e¡-ɏ‐-‧]*")
# A word of such letters alone is never split, nor are signs behind it without an apostrophe.
# A second word may stand on the next line.
_WORDS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@[-`{-~]*)(?:\n([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@[-`{-~]*))?")
_ODD_SPACE = re.compile(r" (?!\S)")
_CUT = re.compile(r"(?= \S)")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


class _Memo(dict):
    """Remembers up to `limit` results of a function, of keys that were asked for again soon:
    most words of a corpus are rare, and would fill the memory for nothing."""

    def __init__(self, function, limit: int):
        super().__init__()
        self.function, self.limit = function, limit
        self.once: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.once.pop(key, None)
        if value is None:
            value = self.function(key)
            if len(self.once) >= self.limit // 4:
                self.once.clear()
            self.once[key] = value
        elif len(self) < self.limit:
            self[key] = value
        return value


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as the tokenizer
    file's own `encode(text, add_special_tokens=False)` gives them."""

    def __init__(self, tokenizer_file: str, remembered: int = 250_000):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        letters, merge = _byte_letters(), self.tokenizer.model.tokenize

        def ids(shown: str) -> bytes:
            return array("I", [t.id for t in merge(shown)]).tobytes()

        def word_ids(word: str) -> bytes:
            return ids(word.encode().decode("latin-1").translate(letters))

        def spaced_ids(piece: str) -> bytes:
            """The ids of a space and the piece. Most pieces seen for the first time are plain
            words, or known ones with other signs behind them."""
            found = _WORDS.fullmatch(piece)
            if not found:
                return self._piece(" " + piece)
            word, signs, below, more = found.groups()
            if below:
                return b"".join((self._after_space(word), self._word(signs), self._word("\n"), self._word(below), self._word(more)))
            if signs:
                return self._after_space(word) + self._word(signs)
            return ids(letters[0x20] + piece) if piece.isascii() else word_ids(" " + piece)

        self._word = _Memo(word_ids, remembered).__getitem__
        self._after_space = _Memo(spaced_ids, remembered).__getitem__

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        if _LATIN.fullmatch(piece):
            return b"".join(map(self._word, SPLIT.findall(piece)))
        return self._whole(piece)

    def _parts(self, text: str | None) -> Iterable[bytes]:
        if not text:
            return ()
        if any(s in text for s in self.special):
            return (self._whole(text),)
        if _ODD_SPACE.search(text):
            return [self._piece(p) for p in _CUT.split(text) if p]
        first, *rest = text.split(" ")
        return chain((self._piece(first),), map(self._after_space, rest))

    def encode(self, text: str | None) -> bytes:
        """The text's ids; none for a null or empty text."""
        return b"".join(self._parts(text))

    def count(self, text: str | None) -> int:
        """How many ids the text has."""
        return sum(map(len, self._parts(text))) // 4


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """This process's encoder for a tokenizer file."""
    return TextEncoder(tokenizer_file)
