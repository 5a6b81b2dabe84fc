"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

Training examples are partitioned into shards. In each epoch, every shard starts from the broadcast state and applies
one follow-the-regularized-leader update per example. The shard states are then averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.columns import named
from tickerpress.llm.ragged import Ragged, to_ragged_bytes, count_features, iter_slices
from tickerpress.llm.staging import stage, stage_with_metrics
from tickerpress.llm.tables import sanitize_text
from tickerpress.llm.tasks import map_slices, share, tree_aggregate
from tickerpress.llm.words import (
    ASCII_LOWER,
    ASCII_SPACE,
    hash_ngrams,
    find_runs,
    mix64,
    hash_spans,
)

_SHARD_EXAMPLES = 4000


@dataclass(frozen=True)
class FtrlConfig:
    """Feature and optimizer settings. N-grams of up to ``longest_gram`` words are hashed into ``2**bits`` buckets."""

    bits: int = 18
    longest_gram: int = 2
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.1

    def weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums ``z`` and the sums of squared gradients."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sums)) / self.alpha + self.l2
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained quality classifier. ``weights`` holds one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    settings: FtrlConfig


def _byte_shape(byte: int) -> int:
    character = chr(byte)
    if not character.isascii() or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_BYTE_SHAPES = np.array([_byte_shape(byte) for byte in range(256)], np.int64)


def _features(texts: pa.Array, settings: FtrlConfig) -> tuple[Ragged, np.ndarray]:
    """Build a sparse feature matrix of ``sqrt(n-gram count / word count)``, which normalizes for text length.

    Each word contributes its token and its word shape: the character classes of its first, middle and last characters,
    its bucketed length, and whether it repeats the previous word. Shape features let the model recognize all-caps text,
    repetition and symbol noise in unseen words.
    """
    text_bytes = to_ragged_bytes(texts)
    starts, ends, offsets = find_runs(text_bytes, ~ASCII_SPACE.take(text_bytes.values))
    words = Ragged(
        hash_spans(ASCII_LOWER.take(text_bytes.values), starts, ends), offsets
    )
    is_repeat = words.values == np.roll(words.values, 1)
    is_repeat[offsets[:-1][words.lengths > 0]] = False
    shape = 2 * np.minimum((ends - starts) // 4, 4) + is_repeat
    for position in (starts, (starts + ends - 1) // 2, ends - 1):
        shape = shape << 8 | _BYTE_SHAPES[text_bytes.values[position]]
    shapes = Ragged(mix64(shape.astype(np.uint64)), offsets)
    ngrams = [
        hash_ngrams(tokens, n)
        for tokens in (words, shapes)
        for n in range(1, settings.longest_gram + 1)
    ]
    hashed = [
        Ragged(part.values >> 64 - settings.bits, part.offsets) for part in ngrams
    ]
    buckets, counts = count_features(hashed, settings.bits)
    return buckets, np.sqrt(counts / np.repeat(words.lengths, buckets.lengths))


def _logistic(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _train_epoch(
    batches: Iterator[pa.RecordBatch], start: Broadcast, settings: FtrlConfig
) -> Iterator[tuple[np.ndarray, int]]:
    """Train on a shard for one epoch and yield ``(state * num_examples, num_examples)`` for weighted averaging."""
    state, num_examples = start.value.copy(), 0
    z, grad_sq_sums = state
    for batch in batches:
        labels = iter(batch["label"].to_pylist())
        num_examples += batch.num_rows
        for texts in iter_slices(batch["text"]):
            buckets, values = _features(texts, settings)
            for row_start, row_end in zip(buckets.offsets, buckets.offsets[1:]):
                indices = np.append(buckets.values[row_start:row_end], -1)
                x = np.append(values[row_start:row_end], 1.0)
                old_sq_sums = grad_sq_sums[indices]
                weights = settings.weights(z[indices], old_sq_sums)
                gradient = (_logistic(weights @ x) - next(labels)) * x
                grad_sq_sums[indices] = new_sq_sums = old_sq_sums + gradient**2
                z[indices] += (
                    gradient
                    - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums))
                    / settings.alpha
                    * weights
                )
    if num_examples:
        yield state * num_examples, num_examples


def _sample_labels(labels: DataFrame, max_examples: int) -> tuple[DataFrame, int]:
    """Return up to ``max_examples`` distinct labels with the lowest id hashes, along with the sample size."""
    distinct_labels, metrics = stage_with_metrics(
        labels.distinct(), labels=F.count("*")
    )
    if metrics["labels"] <= max_examples:
        return distinct_labels, metrics["labels"]
    # Prefilter so that the final top-N does not receive max_examples rows from every partition.
    uniform_hash = F.shiftrightunsigned(F.xxhash64("id"), 11) / 2**53
    candidates = distinct_labels.where(
        uniform_hash < (2 * max_examples + 100) / metrics["labels"]
    )
    return (
        candidates.orderBy(uniform_hash, "id", "label").limit(max_examples),
        max_examples,
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: FtrlConfig = FtrlConfig(),
    max_examples: int = 50_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the model on the full text of up to ``max_examples`` labelled documents, sampled by id hash.

    Capping the sample lets the labels be broadcast, so only the sampled texts are shuffled. The model does not depend
    on input order or partitioning. Labels other than 0 and 1, and labels with a null id or no matching document, are
    ignored. Duplicate labels count once, and conflicting labels count once each. If several texts share an id, the
    first in byte order is used; null is treated as empty. With no training examples, all weights are 0.
    """
    parsed_labels = labels.select(
        named(id_col).alias("id"), named(label_col).try_cast("double").alias("label")
    )
    sample, sample_size = _sample_labels(
        parsed_labels.where(F.col("id").isNotNull() & F.col("label").isin(0, 1)),
        max_examples,
    )
    texts = docs.select(
        named(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )
    num_shards = max(1, math.ceil(sample_size / _SHARD_EXAMPLES))
    shuffle_key = F.xxhash64("label", "id")
    examples = stage(
        texts.join(F.broadcast(sample), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
        .repartitionById(num_shards, F.pmod(shuffle_key, num_shards).cast("int"))
        .sortWithinPartitions(shuffle_key)
        .drop("id")
    )
    state = np.zeros((2, (1 << settings.bits) + 1))
    for _ in range(settings.epochs):
        broadcast_state = share(docs.sparkSession, state)
        train_shard = partial(_train_epoch, start=broadcast_state, settings=settings)
        state_sum, count = tree_aggregate(
            examples, train_shard, lambda a, b: (a[0] + b[0], a[1] + b[1])
        ) or (state, 1)
        state = state_sum / count
        broadcast_state.unpersist()
    return QualityModel(settings.weights(*state).astype(np.float32), settings)


def _predict_scores(texts: pa.Array, model: QualityModel) -> pa.Array:
    buckets, values = _features(texts, model.settings)
    return pa.array(
        _logistic(
            buckets.sums(model.weights[buckets.values] * values) + model.weights[-1]
        )
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add the predicted probability of label 1, from the sparse dot product of each full text's features and weights.

    Null and blank texts have no features and are scored by the intercept alone. All rows, including duplicates, and all
    columns are preserved, except that an existing ``score_col`` is replaced.
    """
    broadcast_model = share(docs.sparkSession, model)
    score = map_slices(
        lambda texts: _predict_scores(texts, broadcast_model.value),
        sanitize_text(text_col),
        "double",
    )
    return docs.withColumn(score_col, score)
