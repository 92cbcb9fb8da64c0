"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Features are unigrams and bigrams of both the raw words and their word shapes. Shape features let the model detect
all-caps text, symbol sequences and repeated words, even for out-of-vocabulary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpanel.execution import scratch_tables
from jobpanel.llm.arrays import (
    WordSpans,
    find_words,
    iter_slices,
    mix64,
    hash_ngrams,
    lengths_to_offsets,
    find_run_starts,
)
from jobpanel.llm.frames import bounded_sample, stored

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS
_BIAS_INDEX = 0

# Byte-to-class lookup for word shapes: letters and digits map to their character class, and punctuation to itself.
_CHAR_CLASS_TABLE = np.arange(256, dtype=np.uint64)
_CHAR_CLASS_TABLE[ord("a") : ord("z") + 1] = _CHAR_CLASS_TABLE[128:] = ord("a")
_CHAR_CLASS_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_CHAR_CLASS_TABLE[ord("0") : ord("9") + 1] = ord("0")


def _hash_word_shapes(words: WordSpans, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last character class together with whether it repeats the previous word."""
    is_repeat = np.zeros(len(hashes) + 1, np.uint64)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[lengths_to_offsets(words.per_text)] = 0
    first = _CHAR_CLASS_TABLE[words.data[words.starts]]
    last = _CHAR_CLASS_TABLE[words.data[words.starts + words.lengths - 1]]
    return mix64(first + (last << 8) + ((is_repeat[:-1] + 1) << 16))


def extract_sparse_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one sparse row per text in CSR format: (row offsets, feature indices, values).

    Each value is sqrt(n-gram count / word count), which puts long and short texts on the same scale.
    Every row includes the bias feature.
    """
    words = find_words(texts)
    hashes = words.hashes()
    flat_indices = [np.arange(len(texts)) * N_FEATURES + _BIAS_INDEX]
    for tokens in (hashes, _hash_word_shapes(words, hashes)):
        for n in (1, 2):
            ngrams, text_indices = hash_ngrams(tokens, words.per_text, n)
            flat_indices.append(
                text_indices * N_FEATURES
                + np.maximum(ngrams >> (64 - FEATURE_BITS), _BIAS_INDEX + 1).view(
                    np.int64
                )
            )
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_indices = unique_indices >> FEATURE_BITS
    features = unique_indices & (N_FEATURES - 1)
    values = np.where(
        features == _BIAS_INDEX,
        1.0,
        np.sqrt(counts / np.maximum(words.per_text, 1)[text_indices]),
    )
    return np.append(find_run_starts(text_indices), len(text_indices)), features, values


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlOptimizer:
    """Follow-the-regularised-leader updates. The state is ``z`` and ``n``, the sum of squared gradients."""

    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        old_n = n[features]
        weights = self.weights(z[features], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[features] = new_n = old_n + gradient**2
        z[features] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


def _train_shard(
    shard: pa.Table, state: np.ndarray, learner: FtrlOptimizer
) -> pa.Table:
    """Run one pass of online updates over a shard and return the state deltas for the updated features."""
    z, n = state.copy()
    for batch in iter_slices(shard.sort_by("turn").to_batches()):
        offsets, features, values = extract_sparse_features(batch["text"])
        for start, end, label in zip(offsets, offsets[1:], batch["label"].to_numpy()):
            learner.update(z, n, features[start:end], values[start:end], label)
    updated = np.flatnonzero(n != state[1])
    return pa.table(
        {
            "feature": updated,
            "z": z[updated] - state[0, updated],
            "n": n[updated] - state[1, updated],
        }
    )


def _train_epoch(
    examples_df: DataFrame,
    n_shards: int,
    epoch: int,
    state: np.ndarray,
    learner: FtrlOptimizer,
) -> np.ndarray:
    """Reshuffle the examples into shards, train each shard from the same state, and average the resulting states."""
    broadcast_state = examples_df.sparkSession.sparkContext.broadcast(state)
    deltas = (
        examples_df.withColumn("turn", F.xxhash64(F.lit(epoch), "doc_id", "text"))
        .groupBy(F.pmod("turn", F.lit(n_shards)))
        .applyInArrow(
            lambda shard: _train_shard(shard, broadcast_state.value, learner),
            "feature BIGINT, z DOUBLE, n DOUBLE",
        )
        .groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.destroy()
    averaged_state = state.copy()
    averaged_state[:, deltas["feature"].to_numpy()] += (
        np.array([deltas["z"], deltas["n"]]) / n_shards
    )
    return averaged_state


@scratch_tables()
def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    rows_per_shard: int = 2_500,
    epochs: int = 3,
    learner: FtrlOptimizer = FtrlOptimizer(),
) -> np.ndarray:
    """Train on at most ``max_rows`` of the labelled ``docs`` and return the weight of each hashed feature.

    ``labels`` has columns ``doc_id`` and ``quality`` (0 or 1). Other values, nulls and null IDs are ignored, and
    conflicting labels for a document are averaged. If several texts share an ID, the first in sort order is used.
    With no labelled documents, all weights are 0 and every score is 0.5.
    """
    valid_labels_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    targets_df = valid_labels_df.groupBy("doc_id").agg(F.avg("quality").alias("label"))
    matched_df = targets_df.join(docs.select("doc_id").distinct(), "doc_id")
    sample_df = stored(
        bounded_sample(stored(matched_df), max_rows, ["doc_id"], per=F.lit(0))
    )
    texts_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    examples_df = stored(
        texts_df.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )
    n_shards = max(ceil(sample_df.count() / rows_per_shard), 1)
    state = np.zeros((2, N_FEATURES))
    for epoch in range(epochs):
        state = _train_epoch(examples_df, n_shards, epoch, state, learner)
    return learner.weights(*state)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``quality_score``, the predicted probability that the text is high quality.

    The score depends only on ``text``, which is never truncated, so duplicate rows get identical scores. A text that
    is null or has no words is scored on the bias alone. Empty input gives empty output. An existing ``quality_score``
    column is overwritten, and all others are preserved.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("DOUBLE")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            offsets, features, values = extract_sparse_features(texts)
            yield pa.array(
                _sigmoid(
                    np.add.reduceat(
                        broadcast_weights.value[features] * values, offsets[:-1]
                    )
                )
            )

    return docs.withColumn("quality_score", score("text"))
