"""Plain Python statements of what the corpus operators return."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ids_crc(ids) -> int:
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def edited(texts: dict[int, str]) -> dict[int, str]:
    """Each text with its last third replaced by the start of the next lower id's text."""
    order = sorted(texts, reverse=True)
    out = {}
    for i, doc_id in enumerate(order):
        text, other = texts[doc_id], texts[order[(i + 1) % len(order)]]
        third = len(text) // 3
        out[doc_id] = text[:len(text) - third] + other[:third]
    return out


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def quality_counts(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def shingles(text: str, n: int = 5) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(texts: dict[int, str], percent: int = 85) -> dict[int, int]:
    """Smallest id reachable over links of at least the given Jaccard similarity."""
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def without_repeats(texts: dict[int, str], n: int = 50) -> dict[int, tuple[int, int, bytes]]:
    """Bytes and runs removed, and the bytes kept, when every n-byte string that starts in
    a document with a smaller id is taken out."""
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        b = texts[i].encode()
        for s in range(len(b) - n + 1):
            first.setdefault(b[s:s + n], i)
    out = {}
    for i, text in texts.items():
        b = text.encode()
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - n + 1):
            if first[b[s:s + n]] < i:
                gone[s:s + n] = True
        out[i] = (int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()),
                  bytes(np.frombuffer(b, np.uint8)[~gone[:len(b)]]))
    return out
