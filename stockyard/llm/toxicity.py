"""Toxicity of whole texts: logistic regression over hashed word n-grams and skip-grams.

The weights are learned by FTRL-Proximal (McMahan et al., "Ad click prediction: a
view from the trenches", KDD 2013): every coordinate has its own learning rate, and
the L1 term keeps most weights at exactly zero, so the model is a short list that is
sent to all executors. Features are words, their first 4, 5 and 6 bytes (word stems),
pairs of neighbouring words and pairs with one word between them; a text has each
feature once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockyard.llm.rows import with_row
from stockyard.llm.words import NOT_ALPHANUMERIC, Words, blocks, mix

BITS = 20
STEMS = (4, 5, 6)
#: Learning rate and its smoothing, L1 and L2 strength, passes over the sample.
ALPHA, BETA, L1, L2, PASSES = 0.3, 1.0, 3.0, 1.0, 4


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero ``weights`` of the feature numbers ``features``, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, and the text that each belongs to (repeats included)."""
    text = words.text_of_word()
    single = words.hashes(lower=True, prefixes=STEMS)
    found, texts = list(single), [text] * len(single)
    for gap in (1, 2):
        if len(text) > gap:
            pair = mix(single[0][:-gap] * np.uint64(2 * gap + 1) + single[0][gap:])
            same = text[:-gap] == text[gap:]
            found.append(pair[same])
            texts.append(text[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(texts)


def _unique(features: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique((texts.astype(np.int64) << BITS) | features)
    return keys & ((1 << BITS) - 1), keys >> BITS


def _ftrl(samples: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, float]:
    """Weights (sparse in a full-length array) and intercept after a few passes."""
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        strength = np.where(at == size, 0.0, L1)
        return np.where(np.abs(own) <= strength, 0.0, (np.sign(own) * strength - own)
                        / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(PASSES):
        for features, label in samples:
            at = np.append(features, size)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA
            z[at] += slope - rate * w
            n[at] += slope * slope
    final = weights(np.arange(size + 1))
    return final[:size], float(final[size])


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic: int = 3000,
                 clean: int = 6000) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks 0 or 1.

    At most ``toxic`` documents of label 1 and ``clean`` of label 0 are used, chosen
    and ordered by a hash of ``doc_id``. Rows with a null are ignored. With no usable
    row every score is 0.5.
    """

    def chosen(label: int, limit: int) -> DataFrame:
        return (labels.where("doc_id IS NOT NULL").where(F.col("toxic") == label)
                .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            features, texts = _unique(*_features(Words(part.column("text"), NOT_ALPHANUMERIC)))
            ends = np.searchsorted(texts, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic"),
                 pa.ListArray.from_arrays(ends, features.astype(np.int32))],
                ["doc_id", "toxic", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = []
        for batch in batches:
            samples += [(f.values.to_numpy(False).copy(), y) for f, y in zip(
                batch.column("features"), batch.column("toxic").to_pylist())]
        if samples:
            weights, intercept = _ftrl(samples)
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(used, -1)), pa.array(np.append(weights[used], intercept))],
                ["feature", "weight"])

    # The two limits bound both the broadcast and the one task that learns.
    sample = F.broadcast(chosen(1, toxic).unionByName(chosen(0, clean)).distinct())
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL").join(sample, "doc_id")
            .select("doc_id", "toxic", "text")
            .mapInArrow(extract, "doc_id long, toxic int, features array<int>")
            # Another hash than that of the choice, which may have cut one label shorter.
            .repartition(1).sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "doc_id", "toxic")
            .mapInArrow(learn, "feature long, weight double").toPandas())
    used = rows[rows["feature"] >= 0]
    return ToxicityModel(used["feature"].to_numpy(), used["weight"].to_numpy(),
                         float(rows.loc[rows["feature"] < 0, "weight"].sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``row, score`` for every row of ``docs`` (with a column ``text``).

    ``row`` is the input row as a struct, whatever its columns are called; ``score``
    is the probability of label 1. Null and empty texts get that of a text without
    features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.intercept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values, intercept = shared.value
        weights = np.zeros(1 << BITS, np.float32)
        weights[used] = values
        for part in blocks(batches):
            features, texts = _features(Words(part.column("text"), NOT_ALPHANUMERIC))
            known = weights[features] != 0
            features, texts = _unique(features[known], texts[known])
            total = intercept + np.bincount(texts, weights[features], part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))],
                ["row", "score"])

    rows, kind = with_row(docs, "text")
    return rows.mapInArrow(run, f"row {kind}, score double")
