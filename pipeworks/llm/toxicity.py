"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

A text's features are its distinct words, word pairs and pairs around one skipped word,
hashed to ``2**FEATURE_BITS`` slots. Training goes through the examples one by one with a
learning rate per slot. Every slot takes part, however few texts have it: the L1 penalty
leaves those that tell little at zero, so the fitted weights are a short list that travels
with the scoring tasks. Scoring reads whole texts.

A null or empty text has no features and scores the model's base rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipeworks.llm.words import BASE, distinct, mix, slices, word_hashes

FEATURE_BITS = 20
#: The model is fitted on about this many labelled texts at most, drawn by a hash of the
#: text; further labels would not change a model of this size.
TRAINING_TEXTS = 10_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 4.0, 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the slots that are not zero, and the weight of every text's constant."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << FEATURE_BITS, np.float32)
        out[self.slots] = self.weights
        return out


def text_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each piece of a text column: its number of texts, the feature slots, their texts."""
    for piece in slices(texts):
        words, bounds = word_hashes(piece)
        doc = np.repeat(np.arange(len(piece)), np.diff(bounds))
        hashes, docs = [words], [doc]
        for gap in (1, 2):
            together = doc[gap:] == doc[:-gap]
            pairs = words[:-gap] * np.uint64(BASE + 2 * gap) + words[gap:]
            hashes.append(pairs[together])
            docs.append(doc[gap:][together])
        slots = mix(np.concatenate(hashes)) >> np.uint64(64 - FEATURE_BITS)
        yield len(piece), slots.astype(np.int64), np.concatenate(docs)


def _fit(examples: list[tuple[np.ndarray, int]]) -> ToxicityModel:
    z, n = np.zeros(1 + (1 << FEATURE_BITS)), np.zeros(1 + (1 << FEATURE_BITS))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for slots, label in examples:
            w = weights(slots)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            root = np.sqrt(n[slots])
            n[slots] += gradient**2
            z[slots] += gradient - (np.sqrt(n[slots]) - root) / ALPHA * w
    fitted = weights(slice(None))
    slots = np.flatnonzero(fitted[:-1])
    return ToxicityModel(slots, fitted[slots].astype(np.float32), float(fitted[-1]))


def _fit_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features, labels = [], []
    for batch in batches:
        labels += batch.column("label").to_pylist()
        for n_texts, slots, doc in text_features(batch.column("text")):
            own = distinct(doc << FEATURE_BITS | slots)
            parts = np.split(own, np.searchsorted(own >> FEATURE_BITS, np.arange(1, n_texts)))
            constant = 1 << FEATURE_BITS
            features += [np.append(x & (constant - 1), constant).astype(np.int32) for x in parts]
    if not features:
        return
    model = _fit(list(zip(features, labels, strict=True)))
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(np.append(model.slots, -1)),
            pa.array(np.append(model.weights, model.bias).astype(np.float64)),
        ],
        ["slot", "weight"],
    )


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) mark.

    Rows with a null id or label teach nothing. A document marked both ways counts as toxic.
    Without any label the model scores every text 0.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
    known = known.agg(F.max(F.col("toxic").cast("int")).alias("label"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    drawn = known.where(draw < 1_000_000 * TRAINING_TEXTS / max(1, known.count()))
    fitted = (
        docs.select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("doc_id", F.lit(1)), "text")
        .select("text", "label")
        .mapInArrow(_fit_in_task, "slot LONG, weight DOUBLE")
        .toArrow()
    )
    slots, weights = fitted["slot"].to_numpy(), fitted["weight"].to_numpy()
    if not len(slots):
        return ToxicityModel(slots, weights, -35.0)
    return ToxicityModel(slots[:-1], weights[:-1].astype(np.float32), float(weights[-1]))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that a text is toxic."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        dense = model.dense()
        for texts in columns:
            sums = [np.zeros(0)]
            for n_texts, slots, doc in text_features(texts):
                telling = np.flatnonzero(dense[slots])
                once = distinct(doc[telling] << FEATURE_BITS | slots[telling])
                weights = dense[once & ((1 << FEATURE_BITS) - 1)]
                sums.append(np.bincount(once >> FEATURE_BITS, weights, n_texts))
            total = np.clip(np.concatenate(sums) + model.bias, -35, 35)
            yield pa.array(1 / (1 + np.exp(-total)))

    return score(text)
