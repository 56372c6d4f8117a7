"""Quality classifier: a factorisation machine over hashed words and the structure of a text.

Each text is a sparse vector: the hashed counts of its words, and one
indicator for each structure statistic (lengths, shares of capitals, digits,
symbols, repeated words) that says in which range it lies.  Besides a weight,
every feature has a short vector; the inner products of these vectors weigh
all pairs of features.  Their sum is half of (the square of the sum minus the
sum of the squares), so a text is scored in time linear in its features.

Defined results: NULL and empty texts are scored by their structure alone;
without labelled rows of both kinds every score is their share (0.5 if there
are none); repeated rows get equal scores; other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.words import text_bytes, hash_words, text_slices

WORD_FEATURES, FACTORS = 1 << 13, 8
#: Bound of the labelled sample that is learned from.
TRAINING_ROWS = 8000
EPOCHS, BATCH_ROWS, RATE, DECAY = 6, 128, 0.05, 1e-5

#: Upper bounds of the ranges of each statistic.
RANGES = {
    "words": [0, 5, 10, 20, 50, 100, 300, 1000, 5000],
    "word_length": [1, 2, 3, 4, 5, 6, 7, 8, 10, 15],
    "capitals": [0.0, 0.01, 0.03, 0.06, 0.1, 0.2, 0.4, 0.7],
    "digits": [0.0, 0.01, 0.03, 0.1, 0.3],
    "symbols": [0.0, 0.005, 0.01, 0.03, 0.06, 0.1, 0.2, 0.4],
    "marks": [0.0, 0.01, 0.03, 0.06, 0.1, 0.2, 0.4],
    "distinct_words": [0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9],
    "same_as_previous": [0.0, 0.01, 0.03, 0.1, 0.3, 0.6],
}
_FIRST = dict(zip(RANGES, WORD_FEATURES + np.cumsum([0] + [len(r) + 1 for r in RANGES.values()])[:-1], strict=True))
FEATURES = WORD_FEATURES + sum(len(r) + 1 for r in RANGES.values())


def _byte_classes() -> dict[str, np.ndarray]:
    classes = {"capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": "0123456789", "symbols": "#$%&*+/<=>@\\^_`{|}~", "marks": "!\"'(),-.:;?[]"}
    return {name: np.isin(np.arange(256), [ord(c) for c in chars]) for name, chars in classes.items()}


_CLASSES = _byte_classes()


@dataclass(frozen=True)
class Model:
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sparse vectors of ``texts`` end to end: feature numbers, values, and where each text's begin."""
    words, (data, ends) = hash_words(texts), text_bytes(texts)
    count = len(texts)
    per_text = np.diff(words.bounds)
    owner = np.repeat(np.arange(count), per_text)
    keys, times = np.unique(owner * WORD_FEATURES + (words.hashes % np.uint64(WORD_FEATURES)).astype(np.int64), return_counts=True)
    doc, values = keys // WORD_FEATURES, np.sqrt(times)
    norm = np.sqrt(np.bincount(doc, times, minlength=count))
    values = values / np.maximum(norm, 1)[doc]

    def share(flags: np.ndarray, bounds: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(of, 1)

    size = np.diff(ends)
    again = np.zeros(len(words.hashes), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    distinct = np.array([len(np.unique(words.hashes[a:b])) for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)])
    stats = {"words": per_text, "word_length": size / np.maximum(per_text, 1), "distinct_words": distinct / np.maximum(per_text, 1),
             "same_as_previous": share(again, words.bounds, per_text)}
    stats |= {name: share(flags[data], ends, size) for name, flags in _CLASSES.items()}
    numbers = [keys % WORD_FEATURES] + [_FIRST[name] + np.searchsorted(RANGES[name], stats[name]) for name in RANGES]
    doc = np.concatenate([doc] + [np.arange(count)] * len(RANGES))
    values = np.concatenate([values] + [np.full(count, 0.5)] * len(RANGES))
    order = np.argsort(doc, kind="stable")
    return np.concatenate(numbers)[order].astype(np.int32), values[order].astype(np.float32), np.searchsorted(doc[order], np.arange(count))


def margins(model: Model, numbers: np.ndarray, values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The raw score of each text; pairs enter through the sum-of-squares identity."""
    linear = np.add.reduceat(model.weights[numbers] * values, first)
    weighted = model.factors[numbers] * values[:, None]
    pairs = np.add.reduceat(weighted, first) ** 2 - np.add.reduceat(weighted ** 2, first)
    return model.bias + linear + 0.5 * pairs.sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 7) -> Model:
    """Learn from sparse vectors (numbers, values) by stochastic gradients with per-feature step sizes."""
    random = np.random.default_rng(seed)
    weights, factors = np.zeros(FEATURES), random.normal(0, 0.01, (FEATURES, FACTORS))
    share = float(labels.mean()) if len(labels) else 0.5
    if not len(labels) or share in (0, 1):
        return Model(30.0 * (share > 0.5) - 30.0 * (share < 0.5), weights, factors * 0)
    bias = float(np.log(share / (1 - share)))
    seen_w, seen_f = np.full(FEATURES, 1e-2), np.full((FEATURES, FACTORS), 1e-2)
    for _ in range(EPOCHS):
        order = random.permutation(len(rows))
        for start in range(0, len(rows), BATCH_ROWS):
            chosen = order[start:start + BATCH_ROWS]
            numbers, values = (np.concatenate([rows[i][k] for i in chosen]) for k in (0, 1))
            sizes = np.array([len(rows[i][0]) for i in chosen])
            first, owner = np.concatenate(([0], np.cumsum(sizes)[:-1])), np.repeat(np.arange(len(chosen)), sizes)
            error = _sigmoid(margins(Model(bias, weights, factors), numbers, values, first)) - labels[chosen]
            weighted = factors[numbers] * values[:, None]
            total = np.add.reduceat(weighted, first)[owner]
            step = (error[owner] * values)[:, None]
            used, where = np.unique(numbers, return_inverse=True)
            slope_w = np.bincount(where, step[:, 0], minlength=len(used)) + DECAY * weights[used]
            slopes = step * (total - weighted)
            slope_f = np.stack([np.bincount(where, slopes[:, f], minlength=len(used)) for f in range(FACTORS)], axis=1) + DECAY * factors[used]
            seen_w[used] += slope_w ** 2
            seen_f[used] += slope_f ** 2
            weights[used] -= RATE * slope_w / np.sqrt(seen_w[used])
            factors[used] -= RATE * slope_f / np.sqrt(seen_f[used])
            bias -= RATE * float(error.mean())
    return Model(bias, weights, factors)


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> Model:
    """Learn from at most ``TRAINING_ROWS`` labelled documents, those with the smallest id hashes.

    ``learn_from`` is a condition on the id in ``labels``.  Features are
    computed where the texts are; only sparse vectors of the sample come to the driver.
    """
    chosen = (labels.where(learn_from & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(TRAINING_ROWS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                numbers, values, first = features(batch.column(1).slice(start, end - start))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start)] + [pa.array([part.tobytes() for part in np.split(x, first[1:])], pa.binary())
                                                                   for x in (numbers, values)], names=["label", "numbers", "values"])

    # At most TRAINING_ROWS small rows are broadcast.
    sample = (texts.join(F.broadcast(chosen), "id").select("label", "text")
              .mapInArrow(vectors, "label int, numbers binary, values binary").toPandas()
              .sort_values(["label", "numbers"], ignore_index=True))
    rows = [(np.frombuffer(n, np.int32), np.frombuffer(v, np.float32)) for n, v in zip(sample["numbers"], sample["values"], strict=True)]
    return fit(rows, sample["label"].to_numpy(dtype=float))


def quality_score(text: Column, model: Model) -> Column:
    """From 0 to 1, how likely a text is of good quality."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = pa.array(batch, pa.large_string(), from_pandas=True)
            parts = [margins(model, *features(texts.slice(a, b - a))) for a, b in text_slices(texts)]
            yield pd.Series(_sigmoid(np.concatenate(parts)) if parts else np.zeros(0))

    return F.pandas_udf(score, "double")(text)
