"""Language identification for multilingual documents.

Languages are learned as byte n-gram frequencies. A document is a mixture of them:
expectation-maximisation estimates the proportions from the n-gram likelihoods of
its short segments, and the set of languages is chosen by penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1 << 16
SEGMENT = 32
_GRAM = 4
_BLOCK = 1 << 19
# Letters stay; digits and punctuation say nothing about a language and count as blanks.
_PLAIN = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
_BLANK = int(sum(32 * f for f in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F)) % (1 << 32) >> 16)

RESULT = "lang_pred string, score double, languages array<string>, proportions array<double>"
UNDETERMINED = "und"


def has_letter(text: str | None) -> bool:
    return text is not None and next(filter(str.isalpha, text), None) is not None


def _padded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text filled up with blanks to whole segments, and its number of segments."""
    data = [t.lower().encode("utf-8", "replace") for t in texts]
    sizes = np.array([(len(d) + _GRAM - 2) // SEGMENT + 1 for d in data])
    return _PLAIN[np.frombuffer(b"".join(d.ljust(n * SEGMENT) for d, n in zip(data, sizes.tolist())), np.uint8)], sizes


def _bins(data: np.ndarray, sizes: np.ndarray) -> Iterator[np.ndarray]:
    """The bin of the n-gram that starts at each byte, a block of whole segments at a time.

    N-grams that start in a text's last blanks would reach into the next text and count as blank.
    """
    tails = (np.cumsum(sizes)[:, None] * SEGMENT - np.arange(_GRAM - 1, 0, -1)).ravel()
    for at in range(0, len(data), _BLOCK):
        part = data[at:at + _BLOCK + _GRAM - 1].astype(np.uint32)
        part = np.pad(part, (0, max(0, min(_BLOCK, len(data) - at) + _GRAM - 1 - len(part))), constant_values=32)
        n = len(part) - _GRAM + 1
        bins = (part[:n] * np.uint32(0x9E3779B1) + part[1:n + 1] * np.uint32(0x85EBCA77)
                + part[2:n + 2] * np.uint32(0xC2B2AE3D) + part[3:n + 3] * np.uint32(0x27D4EB2F)) >> np.uint32(16)
        first, last = np.searchsorted(tails, [at, at + n])
        bins[tails[first:last] - at] = _BLANK
        yield bins


@dataclass
class LanguageModel:
    """Log-probability of each n-gram bin in each language: ``BINS`` rows of floats."""

    languages: list[str]
    log_prob: np.ndarray

    def _segment_likelihoods(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        logs = [self.log_prob[b].reshape(-1, SEGMENT, len(self.languages)).sum(axis=1) for b in _bins(data, sizes)]
        logs = np.concatenate(logs).astype(np.float64)
        return logs - logs.max(axis=1, keepdims=True)

    def mixtures(self, texts: list[str], rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
        """Per text: language proportions (0 outside the chosen set) and mean support of each language.

        Starting from all languages, the least present one is dropped until one is
        left; of these nested sets the one with the best likelihood, less half a
        log of the segment count per language, is chosen.
        """
        data, sizes = _padded(texts)
        logs = self._segment_likelihoods(data, sizes)
        likely = np.exp(np.maximum(logs, -60))
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        of = np.repeat(np.arange(len(texts)), sizes)
        support = np.add.reduceat(likely / likely.sum(axis=1, keepdims=True), starts) / sizes[:, None]
        allowed = np.ones_like(support, bool)
        best, best_value = np.zeros_like(support), np.full(len(texts), -np.inf)
        share = support
        for count in range(len(self.languages), 0, -1):
            share = np.where(allowed, share + 1e-9, 0)
            share /= share.sum(axis=1, keepdims=True)
            for _ in range(rounds):
                joint = likely * share[of]
                joint /= joint.sum(axis=1, keepdims=True)
                share = np.add.reduceat(joint, starts) / sizes[:, None]
            fit = np.add.reduceat(np.log((likely * share[of]).sum(axis=1)), starts)
            value = fit - 0.5 * (count - 1) * np.log(sizes + 1.0)
            better = value > best_value
            best[better], best_value[better] = share[better], value[better]
            least = np.where(allowed, share, np.inf).argmin(axis=1)
            allowed[np.arange(len(texts)), least] = False
        return best, support


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count the n-grams of every whole text by language and turn them into a model.

    Rows without a language or without a letter teach nothing. Tasks count their own
    rows first, so at most ``BINS`` rows per task and language are shuffled; the
    driver receives ``BINS`` counts per language and nothing else.
    """
    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                if has_letter(text):
                    own = counts.setdefault(lang, np.zeros(BINS, np.int64))
                    for bins in _bins(*_padded([text])):
                        np.add(own, np.bincount(bins, minlength=BINS), out=own) if len(bins) > BINS // 8 \
                            else np.add.at(own, bins, 1)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)),
                                              pa.array(own[seen])], ["lang", "bin", "n"])

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = rows.mapInArrow(count, "lang string, bin int, n bigint").groupBy("lang", "bin").agg(F.sum("n").alias("n")) \
        .toPandas()
    languages = sorted(totals["lang"].unique())
    counts = np.zeros((BINS, len(languages)))
    counts[totals["bin"], np.searchsorted(languages, totals["lang"])] = totals["n"]
    counts[_BLANK] = 0
    smoothed = counts + 0.05
    log_prob = np.log(smoothed / smoothed.sum(axis=0)) if languages else smoothed
    log_prob[_BLANK] = 0
    return LanguageModel(languages, log_prob.astype(np.float32))


def language_of(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct column with the main language of each whole text and the languages it mixes.

    ``score`` (0 to 1) is the share of the text's segments that speak for
    ``lang_pred``; ``languages`` and ``proportions`` list the chosen set, largest
    first. A null text, a text without a letter and a model without languages give
    ``und`` with score 0 and empty lists.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(RESULT)
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in texts:
            out = [(UNDETERMINED, 0.0, [], [])] * len(batch)
            todo = [i for i, text in enumerate(batch) if known.languages and has_letter(text)]
            while todo:
                size = take = 0
                while take < len(todo) and size < 4_000_000:
                    size += len(batch.iloc[todo[take]])
                    take += 1
                now, todo = todo[:take], todo[take:]
                shares, support = known.mixtures([batch.iloc[i] for i in now])
                for i, share, backed in zip(now, shares, support):
                    order = [k for k in np.argsort(-share, kind="stable").tolist() if share[k] > 0]
                    out[i] = (known.languages[order[0]], float(min(1.0, backed[order[0]])),
                              [known.languages[k] for k in order], share[order].tolist())
            yield pd.DataFrame(out, columns=["lang_pred", "score", "languages", "proportions"])

    return identify(F.col(text_col))
