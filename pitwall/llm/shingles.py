"""Word and shingle hashes of many texts at once, as array arithmetic over their bytes."""

from __future__ import annotations

import re

import numpy as np

from pitwall.llm.scripts import UNSPACED

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
# A character of an unspaced script, or punctuation and spaces beyond ASCII.
_APART = re.compile(f"([{UNSPACED}])|[\x80-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xf7\u2000-\u206f\u3000-\u303f\uff00-\uff0f"
                    "\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]")
# Bytes of ASCII letters and digits, and all bytes of other characters, make words.
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_BLOCK = 1 << 20


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(_BLOCK, base, np.uint64))


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_STEP)
    return x ^ (x >> np.uint64(29))


def spaced(text: str) -> str:
    """The lower-cased text with each character of an unspaced script as a word, and spaces for punctuation beyond ASCII."""
    text = text.lower()
    return text if text.isascii() else _APART.sub(r" \1 ", text)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of a text that went through ``spaced``, in order.

    A word's hash is its polynomial over the bytes: differences of one running sum
    give all words of a block together. Blocks end between words, unless a single
    word fills a whole block; its sum is then carried into the next one.
    """
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    out = []
    at = 0
    carried, length = 0, 0
    while at < len(data):
        part = data[at:at + _BLOCK]
        inside = _IN_WORD[part]
        last = at + len(part) == len(data)
        if not last and inside[-1]:
            gaps = np.flatnonzero(~inside)
            if len(gaps):
                part, inside = part[:gaps[-1] + 1], inside[:gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _UP[:len(part)])])
        starts, ends = edges[::2], edges[1::2]
        words = (total[ends] - total[starts]) * _DOWN[starts]
        if length:
            if not inside[0]:
                words = np.concatenate([np.zeros(1, np.uint64), words])
            words[0] = (carried + int(words[0]) * pow(_BASE, length, 1 << 64)) & _MASK
        if inside.all() and not last:
            carried, length = int(words[0]), length + len(part)
        else:
            out.append(_mixed(words))
            length = 0
        at += len(part)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words (fewer words: none)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return _mixed(total)
