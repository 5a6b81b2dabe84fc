"""Test the quality classifier: the published FTRL update rule, held-out accuracy and edge cases."""

import math
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tickerpress.llm import quality
from tickerpress.llm.quality import FtrlConfig, score_quality, train_quality_model
from tickerpress.llm.tables import LABELS_SCHEMA


def make_example(doc_id: int) -> tuple[int, str, int]:
    """Return ``(doc_id, text, label)``, corrupting every third text with uppercase, symbols or repeated words."""
    rng = random.Random(doc_id)
    words = generate_text(rng, rng.randint(20, 80)).split()
    corrupt = rng.choice(
        [lambda word: f"{word.upper()}!!", lambda word: f"{word} |", lambda _: words[0]]
    )
    return (
        doc_id,
        " ".join(words if doc_id % 3 else map(corrupt, words)),
        int(doc_id % 3 > 0),
    )


EXAMPLES = [make_example(doc_id) for doc_id in range(400)]


@pytest.fixture(scope="module")
def tables(spark):
    docs = documents(
        spark,
        [row[:2] for row in EXAMPLES] + [EXAMPLES[0][:2], (None, "no id"), (500, None)],
    )
    label_rows = [(doc_id, label) for doc_id, _, label in EXAMPLES[:300]]
    labels = spark.createDataFrame(
        label_rows + [(1, 1), (2, 0), (4, None), (5, 7), (None, 1), (500, 0), (999, 1)],
        LABELS_SCHEMA,
    )
    return add_conflicting_columns(docs), labels


def test_shard_training_matches_per_coordinate_ftrl_update():
    config, (_, texts, labels) = FtrlConfig(bits=6), zip(*EXAMPLES[:40])
    buckets, values = quality._features(pa.array(texts), config)
    z, n = [0.0] * 65, [0.0] * 65
    for label, start, end in zip(labels, buckets.offsets, buckets.offsets[1:]):
        x = dict(zip(buckets.values[start:end], values[start:end])) | {64: 1.0}
        rates = {
            i: 1 / ((config.beta + math.sqrt(n[i])) / config.alpha + config.l2)
            for i in x
        }
        w = {
            i: (
                -(z[i] - math.copysign(config.l1, z[i])) * rates[i]
                if abs(z[i]) > config.l1
                else 0
            )
            for i in x
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i in x:
            z[i] += (
                error * x[i]
                - (math.sqrt(n[i] + (error * x[i]) ** 2) - math.sqrt(n[i]))
                / config.alpha
                * w[i]
            )
            n[i] += (error * x[i]) ** 2
    batch = pa.record_batch({"text": texts, "label": labels})
    ((state_sum, count),) = quality._train_epoch(
        iter([batch]), SimpleNamespace(value=np.zeros((2, 65))), config
    )
    assert np.allclose(state_sum / count, [z, n])


def test_sharded_training_on_sample_generalizes_and_is_partition_independent(
    tables, monkeypatch
):
    monkeypatch.setattr(quality, "_SHARD_EXAMPLES", 70)
    docs, labels = tables
    model = train_quality_model(docs, labels, max_examples=200)
    scores = dict(score_quality(docs, model).select("doc_id", "score").collect())
    assert all((scores[doc_id] > 0.5) == label for doc_id, _, label in EXAMPLES[300:])
    assert np.count_nonzero(model.weights) < 0.01 * len(model.weights)
    repartitioned_model = train_quality_model(
        docs.repartition(3), labels.repartition(5), max_examples=200
    )
    assert np.allclose(repartitioned_model.weights, model.weights, atol=1e-7)


def test_sample_size_equals_requested_limit(spark):
    labels = spark.range(5000).selectExpr("id", "1.0 AS label")
    sample, size = quality._sample_labels(labels, 30)
    assert sample.count() == size == 30


def test_edge_case_texts_get_valid_probabilities(spark, tables):
    model = train_quality_model(*tables, FtrlConfig(epochs=1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 200_000),
    ]
    docs = add_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score"
    )
    result = score_quality(docs.coalesce(1), model)
    scores = [row.score for row in result.collect()]
    assert (
        all(0 < score < 1 for score in scores)
        and scores[-1] > 0.5
        and conflicting_columns_preserved(result)
    )
    assert (
        scores[0] == scores[1] == scores[2]
        and scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) : -1]
    )
