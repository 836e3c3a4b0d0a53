"""Score the quality of texts with a factorisation machine.

Features are hashed words and statistics of the text's structure. Every pair
of features interacts through the dot product of two short vectors; the sum
over all pairs is half of (square of the sum - sum of the squares), so a score
takes time in proportion to the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log2
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS, BINS = 1 << 14, 16
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
STOPS, SIGNS = b".,", bytes({*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)} - {*b".,"})


def structure(text: str, words: list[bytes], distinct: int) -> list[float]:
    """Shares between 0 and 1 that describe how a whole text is built."""
    raw = text.encode()
    size, count = max(len(raw), 1), max(len(words), 1)
    lines = text.split("\n")
    without = [len(raw.translate(None, chars)) for chars in (UPPER, DIGITS, STOPS, SIGNS)]
    return [
        *(1 - left / size for left in without),
        distinct / count,
        sum(map(eq, words, words[1:])) / count,
        len(set(lines)) / len(lines),
        min(1.0, count / size * 2),
        min(1.0, len(lines) / count),
        1 / count,
    ]


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values. Each share falls into one bin by its size and another by its distance from 1."""
    text = text or ""
    words = text.encode().lower().split()
    hashed = np.unique(np.fromiter(map(crc32, set(words)), np.int64) % WORDS)
    bins = []
    for i, share in enumerate(structure(text, words, len(set(words)))):
        for j, part in enumerate((share, 1 - share)):
            bins.append(WORDS + (2 * i + j) * BINS + min(BINS - 1, round(-1.5 * log2(max(part, 1e-6)))))
    values = np.concatenate([np.full(len(hashed), 1 / np.sqrt(max(len(hashed), 1))), np.full(len(bins), 0.5)])
    return np.concatenate([hashed, np.array(bins)]), values


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray  # by feature: its own weight and then its vector

    def margin(self, index: np.ndarray, value: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        rows = self.weights[index]
        scaled = rows[:, 1:] * value[:, None]
        total = scaled.sum(axis=0)
        return self.bias + float(rows[:, 0] @ value) + 0.5 * float(total @ total - (scaled * scaled).sum()), rows, total

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(*features(text))[0], -30, 30))))

    def column(self, text: Column) -> Column:
        """The chance, from 0 to 1, that a text is of good quality; null counts as empty."""

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(t) for t in texts], dtype="float64")

        return score(text)


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 8, epochs: int = 6, rate: float = 0.1) -> FactorisationMachine:
    """Fit by stochastic gradient descent with a step size for each weight. Without examples all scores are one half."""
    draw = np.random.default_rng(7)
    size = WORDS + 2 * BINS * len(structure("", [], 0))
    weights = np.zeros((size, rank + 1))
    weights[:, 1:] = draw.normal(0, 0.02, (size, rank))
    good = (sum(label for *_, label in examples) + 1) / (len(examples) + 2)
    model = FactorisationMachine(float(np.log(good / (1 - good))), weights)
    squares = np.full_like(weights, 1e-2)
    for _ in range(epochs):
        for at in draw.permutation(len(examples)):
            index, value, label = examples[at]
            margin, rows, total = model.margin(index, value)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label
            slope = np.empty_like(rows)
            slope[:, 0] = error * value
            slope[:, 1:] = error * (value[:, None] * total - rows[:, 1:] * (value * value)[:, None])
            slope += 1e-5 * rows
            squares[index] += slope * slope
            weights[index] = rows - rate * slope / np.sqrt(squares[index])
            model.bias -= 0.01 * error
    model.weights = weights.astype(np.float32)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, most_rows: int = 8000) -> FactorisationMachine:
    """Learn from ``labels`` (doc_id, quality 0 or 1) over the texts of ``docs``.

    At most ``most_rows`` labelled documents are used, chosen by a hash of
    doc_id. Labels without a doc_id or a quality of 0 or 1 are passed over;
    of several for one document the lower counts.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([x[i] for x in found], pa.list_(kind)) for i, kind in ((0, pa.int32()), (1, pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, batch.column("quality")], ["doc_id", "index", "value", "quality"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("quality").cast("int"))
    sample = texts.mapInArrow(describe, f"doc_id {kind}, index array<int>, value array<float>, quality int").toArrow().sort_by("doc_id")
    columns = (sample.column(name) for name in ("index", "value", "quality"))
    return fit([(i.values.to_numpy(), v.values.to_numpy().astype(float), q.as_py()) for i, v, q in zip(*columns, strict=True)])
