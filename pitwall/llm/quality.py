"""Text quality from a byte-level convolutional network in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 128
WIDTH = 4
FILTERS = 8
# A byte is marked as repeated if it ends a run of RUN bytes that also stands up to REACH bytes earlier.
RUN, REACH = 6, 24
_SYMBOLS = 512


def _symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts (plus 256 where repeated), each text filled up with zeros to whole blocks; block counts.

    The zeros are more than ``REACH`` and ``RUN`` together, so no byte counts as a repetition of another text's.
    """
    data = [t.encode("utf-8", "replace") for t in texts]
    blocks = np.array([(len(d) + REACH + RUN) // BLOCK + 1 for d in data])
    joined = np.frombuffer(b"".join(d.ljust(n * BLOCK, b"\0") for d, n in zip(data, blocks.tolist())), np.uint8)
    repeated = np.zeros(len(joined), bool)
    for gap in range(2, min(REACH, len(joined) - 1) + 1):
        same = joined[gap:] == joined[:-gap]
        run = same[1:] & same[:-1]
        run = run[4:] & run[2:-2] & run[:-4]
        repeated[gap + RUN - 1:] |= run
    return joined + np.where(repeated & (joined > 0), 256, 0).astype(np.int32), blocks


@dataclass
class QualityModel:
    """Filters over windows of ``WIDTH`` bytes, and the weights that combine their peaks.

    A text is cut into chunks of two blocks, each overlapping the next by one block,
    so every window lies whole in some chunk. A filter's responses are max-pooled per
    chunk; their mean and their maximum over all chunks enter one logistic unit.
    """

    table: np.ndarray    # WIDTH x symbols x filters
    bias: np.ndarray     # filters
    weights: np.ndarray  # 2 * filters
    offset: float

    def _peaks(self, symbols: np.ndarray, blocks: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """The largest response of each filter in each block and, if asked, where it is.

        Windows that would reach into the next text are left out; they start in zeros, as others do.
        """
        peaks, where = [], []
        tails = (np.cumsum(blocks)[:, None] * BLOCK - np.arange(WIDTH - 1, 0, -1)).ravel()
        step = BLOCK * 2048
        for at in range(0, len(symbols), step):
            part = symbols[at:at + step + WIDTH - 1]
            n = min(step, len(symbols) - at)
            part = np.pad(part, (0, n + WIDTH - 1 - len(part)))
            response = self.table[0][part[:n]]
            for k in range(1, WIDTH):
                response += self.table[k][part[k:n + k]]
            first, last = np.searchsorted(tails, [at, at + n])
            response[tails[first:last] - at] = -np.inf
            response = response.reshape(-1, BLOCK, FILTERS)
            if places:
                where.append(response.argmax(axis=1) + np.arange(at, at + n, BLOCK)[:, None])
            peaks.append(response.max(axis=1))
        return np.concatenate(peaks) + self.bias, np.concatenate(where) if places else None

    def _pool(self, peaks: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chunk activations, the block each comes from, and each text's first chunk (as many chunks as blocks)."""
        starts = np.concatenate([[0], np.cumsum(blocks)[:-1]])
        following = np.arange(1, len(peaks) + 1)
        following[starts + blocks - 1] -= 1
        later = peaks[following] > peaks
        source = np.where(later, following[:, None], np.arange(len(peaks))[:, None])
        return np.maximum(np.where(later, peaks[following], peaks), 0), source, starts

    def score(self, texts: list[str]) -> np.ndarray:
        symbols, blocks = _symbols(texts)
        chunks, _, starts = self._pool(self._peaks(symbols, blocks)[0], blocks)
        pooled = np.hstack([np.add.reduceat(chunks, starts) / blocks[:, None], np.maximum.reduceat(chunks, starts)])
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30)))

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.02,
            seed: int = 7) -> QualityModel:
        """Train by Adam on log-loss; gradients reach a filter only where its response peaked."""
        random = np.random.default_rng(seed)
        model = cls(random.normal(0, 0.3, (WIDTH, _SYMBOLS, FILTERS)).astype(np.float32),
                    np.zeros(FILTERS, np.float32), random.normal(0, 0.3, 2 * FILTERS), 0.0)
        values = [model.table, model.bias, model.weights, np.zeros(1)]
        first, second = [np.zeros(v.shape) for v in values], [np.zeros(v.shape) for v in values]
        column = np.arange(FILTERS)
        step = 0
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for at in range(0, len(order), batch):
                pick = order[at:at + batch]
                symbols, blocks = _symbols([texts[i] for i in pick])
                peaks, places = model._peaks(symbols, blocks, places=True)
                chunks, source, starts = model._pool(peaks, blocks)
                top = np.maximum.reduceat(chunks, starts)
                pooled = np.hstack([np.add.reduceat(chunks, starts) / blocks[:, None], top])
                error = (1 / (1 + np.exp(-np.clip(pooled @ model.weights + values[3][0], -30, 30)))
                         - labels[pick]) / len(pick)
                of = np.repeat(np.arange(len(pick)), blocks)
                leads = chunks == top[of]
                leads = leads / np.maximum(np.add.reduceat(leads.astype(float), starts), 1)[of]
                back = error[of, None] * (model.weights[:FILTERS] / blocks[of, None] + model.weights[FILTERS:] * leads)
                back = np.where(chunks > 0, back, 0)
                at_place = places[source, column]
                table = np.zeros(model.table.shape)
                for k in range(WIDTH):
                    symbol = symbols[np.minimum(at_place + k, len(symbols) - 1)]
                    np.add.at(table[k], (symbol, np.broadcast_to(column, symbol.shape)), back)
                step += 1
                for i, slope in enumerate([table, back.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]):
                    first[i] += 0.1 * (slope - first[i])
                    second[i] += 0.01 * (slope ** 2 - second[i])
                    values[i] -= rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
        model.offset = float(values[3][0])
        return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", per_label: int = 1_500, characters: int = 20_000_000) -> QualityModel | float:
    """Fit a model on at most ``per_label`` texts of each label, with ``characters`` in all, in hash order of their ids.

    A text that would exceed ``characters`` is passed over for later ones; if none fits, the
    shortest is taken. This bounds what the driver receives, whatever the texts' length.
    Only the drawn ids are joined to the texts, so no text is shuffled. The offset is then
    set for the labels' shares among all labelled rows. An id with both labels counts as 0,
    one with several texts by the shortest. If only one label occurs, or none, there is
    nothing to learn: the result is the share of label 1 (0.5 without labels).
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("label in (0, 1) and id is not null").groupBy("id").agg(F.min("label").alias("label"))
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return float(next(iter(counts), 0.5))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sizes = texts.select("id", F.length("text").alias("size")).join(rows, "id") \
        .groupBy("id", "label").agg(F.min("size").alias("size"))
    drawn = []
    for label in (0, 1):
        left, fitting = characters, []
        found = sizes.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(per_label).collect()
        for row in found:
            if row["size"] <= left:
                left -= row["size"]
                fitting.append(row)
        drawn += fitting or sorted(found, key=lambda r: r["size"])[:1]
    if len({r["label"] for r in drawn}) < 2:
        return counts[1] / (counts[0] + counts[1])
    chosen = docs.sparkSession.createDataFrame([tuple(r) for r in drawn], sizes.schema)
    sample = {r["id"]: r for r in sorted(texts.join(F.broadcast(chosen), "id").where(F.length("text") == F.col("size"))
                                         .select("id", "text", "label").distinct().collect(), reverse=True)}
    picked = [sample[i] for i in sorted(sample)]
    target = np.array([r["label"] for r in picked], float)
    model = QualityModel.fit([r["text"] for r in picked], target)
    share = target.mean()
    model.offset += float(np.log(counts[1] / counts[0]) - np.log(share / (1 - share)))
    return model


def quality_of(docs: DataFrame, model: QualityModel | float, text_col: str = "text") -> Column:
    """A column with the probability (0 to 1) that each whole text has label 1; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        for batch in texts:
            if isinstance(known, float):
                yield pd.Series(known, index=batch.index)
                continue
            texts_now, out, size = [], [], 0
            for text in batch.fillna(""):
                texts_now.append(text)
                size += len(text)
                if size > 1_000_000:
                    out.append(known.score(texts_now))
                    texts_now, size = [], 0
            if texts_now:
                out.append(known.score(texts_now))
            yield pd.Series(np.concatenate(out) if out else [], dtype=float)

    return score(F.col(text_col))
