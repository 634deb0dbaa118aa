"""The language and quality models give each text the same result alone, in a batch and by plain loops."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
import xxhash

from pitwall.llm import languages, quality
from pitwall.llm.languages import BINS, LanguageModel
from pitwall.llm.quality import BLOCK, FILTERS, QualityModel
from pitwall.llm.simhash import fingerprint

R = random.Random(4)
LETTERS = "abcdefgh é\n.1"
TEXTS = ["x", "", "ab" * 40, "\0\0a\0", "zebra " * 400] + ["".join(R.choice(LETTERS) for _ in range(n)) for n in
                                                           (3, 28, 29, 30, 31, 32, 61, 64, 95, 97, 98, 99, 120, 124, 127, 128, 129, 250, 700)]


def language_model():
    log_prob = np.random.default_rng(1).normal(-9, 2, (BINS, 3)).astype(np.float32)
    log_prob[languages._BLANK] = 0
    return LanguageModel(["a", "b", "c"], log_prob)


def quality_model():
    random_ = np.random.default_rng(2)
    return QualityModel(random_.normal(0, 0.5, (quality.WIDTH, 512, FILTERS)).astype(np.float32),
                        random_.normal(0, 0.1, FILTERS).astype(np.float32), random_.normal(0, 0.3, 2 * FILTERS), 0.1)


@pytest.mark.parametrize("score", [lambda t: np.hstack(language_model().mixtures(t)), lambda t: quality_model().score(t)[:, None]])
def test_neighbours_do_not_matter(score):
    alone = np.vstack([score([t]) for t in TEXTS])
    assert np.allclose(score(TEXTS), alone, atol=1e-6)
    assert np.allclose(score(TEXTS[::-1])[::-1], alone, atol=1e-6)


def test_language_support_by_plain_loops():
    model = language_model()
    _, support = model.mixtures(TEXTS)
    for text, got in zip(TEXTS, support):
        data = [b if b >= 128 or chr(b).isalpha() else 32 for b in text.lower().encode()]
        segments = (len(data) + 2) // 32 + 1
        data += [32] * (segments * 32 + 3 - len(data))
        total = np.zeros(3)
        for s in range(segments):
            logs = np.zeros(3)
            for i in range(s * 32, s * 32 + 32):
                number = sum(b * f for b, f in zip(data[i:i + 4], (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)))
                logs += model.log_prob[number % (1 << 32) >> 16]
            likely = np.exp(np.maximum(logs - logs.max(), -60))
            total += likely / likely.sum()
        assert np.allclose(got, total / segments, atol=1e-4)


def test_quality_score_by_plain_loops():
    model = quality_model()
    for text, got in zip(TEXTS, model.score(TEXTS)):
        data = list(text.encode())
        blocks = (len(data) + 30) // BLOCK + 1
        symbols = [b + 256 * (b > 0 and any(i - 5 - gap >= 0 and data[i - 5:i + 1] == data[i - 5 - gap:i + 1 - gap]
                                            for gap in range(2, 25))) for i, b in enumerate(data)]
        symbols += [0] * (blocks * BLOCK + 3 - len(data))
        peaks = [[max(sum(float(model.table[k][symbols[i + k]][f]) for k in range(4)) for i in range(b * BLOCK, (b + 1) * BLOCK))
                  + float(model.bias[f]) for f in range(FILTERS)] for b in range(blocks)]
        chunks = [[max(0, *pair) for pair in zip(peaks[b], peaks[min(b + 1, blocks - 1)])] for b in range(blocks)]
        pooled = [sum(c) / blocks for c in zip(*chunks)] + [max(c) for c in zip(*chunks)]
        assert abs(got - 1 / (1 + math.exp(-sum(p * w for p, w in zip(pooled, model.weights)) - model.offset))) < 1e-4


def test_fingerprint_bits_by_plain_counts():
    for text in [*TEXTS, "a b c", "A\u00a0B  c\x0bd \x1c e", "one two three four " * 9, "É É é e f"]:
        words, word = [], ""
        for c in text + " ":
            if c in " \t\n\x0b\x0c\r":
                words, word = words + [word] * bool(word), ""
            else:
                word += c.lower() if c < "\x80" else c
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        assert fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
