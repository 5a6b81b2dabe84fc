"""Explaining an embedding feature by the articles published when it peaked."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.arrays import vectors_to_matrix
from tickerpress.functions.numbers import to_rounded_decimal, finite
from tickerpress.functions.sentiment import sentiment_class
from tickerpress.functions.text import tokenize_body
from tickerpress.functions.times import block_start
from tickerpress.functions.vectors import names_array_literal
from tickerpress.operators.joins import Lookup
from tickerpress.operators.panels import GRID_KEY
from tickerpress.operators.ranking import histogram, top_k_per_group
from tickerpress.operators.sentiment import class_counts
from tickerpress.operators.terms import remove_stop_words
from tickerpress.scratch import materialize
from tickerpress.session import compute_partitions

NUM_PEAKS = 5


def explode_activations(df: DataFrame, vector: Column) -> DataFrame:
    """Explode a short vector into one row per grid row and finite element, with its 0-based ``position``."""
    activations = df.select(
        *GRID_KEY, F.posexplode(vector).alias("position", "activation")
    )
    return activations.where(finite("activation").isNotNull())


def top_k_candidate_activations(
    df: DataFrame, vector: Column, k: int = NUM_PEAKS
) -> DataFrame:
    """Return the rows of :func:`explode_activations` that could be in a position's top ``k``, for wide vectors.

    Each Arrow batch emits only its local top ``k`` per position, including ties. This preserves every global peak
    without exploding the vectors into one row per element.
    """

    def select_batch_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = vectors_to_matrix(batch["vector"], missing=-np.inf)
            kth = max(len(batch) - k, 0)
            rows, positions = np.nonzero(
                (values >= np.partition(values, kth, axis=0)[kth]) & (values > -np.inf)
            )
            top_k = (
                batch.drop_columns("vector")
                .take(rows)
                .append_column("position", pa.array(positions, pa.int32()))
            )
            yield top_k.append_column("activation", pa.array(values[rows, positions]))

    schema = (
        "block_start timestamp_ntz, article_no bigint, position int, activation double"
    )
    return df.select(*GRID_KEY, vector.alias("vector")).mapInArrow(
        select_batch_top_k, schema
    )


def peak_rows(
    activations: DataFrame, names: Sequence[str], k: int = NUM_PEAKS
) -> DataFrame:
    """Return the top ``k`` grid rows by activation per position, labelled by ``names``. Ties go to the earliest row."""
    peaks = top_k_per_group(
        activations, ["position"], [F.desc("activation"), *GRID_KEY], k
    )
    return peaks.select(
        F.get(names_array_literal(names), F.col("position")).alias("feature"),
        "place",
        *GRID_KEY,
        "activation"
    )


class Triggers:
    """Matches numbered ``articles`` to the blocks that contain a feature's :func:`peak_rows`."""

    def __init__(self, articles: DataFrame, peaks: DataFrame):
        self._articles = articles.withColumn(
            "block_start", block_start("published_at")
        ).dropna(subset="block_start")
        self._blocks = Lookup(
            peaks.select("feature", "block_start").distinct(), ["block_start"]
        )

    def blocks(self) -> DataFrame:
        """Return the distinct peak blocks for each feature."""
        return self._blocks.table

    def articles(self) -> DataFrame:
        """Return the articles in each feature's peak blocks, one row per feature and article."""
        matched = self._blocks.join_to(self._articles)
        return matched.select(
            "feature",
            "article_no",
            "block_start",
            "title",
            "text",
            "sources",
            "sentiment",
        )

    def word_totals(self, stop_words: Lookup) -> DataFrame:
        """Count the occurrences (``n``) of each unstemmed word in each feature's articles, excluding stop words.

        Peaks are skewed toward the largest blocks, so the texts are repartitioned first. Each is tokenized only once.
        """
        texts = self._blocks.join_to(
            self._articles.select("block_start", "article_no", "text"), "left_semi"
        )
        repartitioned = texts.repartition(
            compute_partitions(texts.sparkSession), "article_no"
        )
        words = repartitioned.select(
            "block_start", F.explode(tokenize_body("text")).alias("word")
        )
        block_counts = materialize(
            words.groupBy("block_start", "word").agg(F.count("*").alias("n"))
        )
        feature_block_counts = self._blocks.join_to(
            remove_stop_words(block_counts, stop_words)
        )
        return feature_block_counts.groupBy("feature", "word").agg(
            F.sum("n").alias("n")
        )


def top_words(word_counts: DataFrame, min_count: int = 2, k: int = 100) -> DataFrame:
    """Return each feature's ``k`` most frequent words for a word cloud, breaking ties by word."""
    return top_k_per_group(
        word_counts.where(F.col("n") >= min_count),
        ["feature"],
        [F.desc("n"), "word"],
        k,
    )


def _trigger_class() -> Column:
    return sentiment_class(
        F.coalesce(to_rounded_decimal("sentiment"), "sentiment"), null_as="Neutral"
    )


def sentiment_histogram(triggers: DataFrame, width: float = 0.1) -> DataFrame:
    """Count each feature's articles by sentiment bin and class. Unscored articles are neutral and have no bin."""
    bins = histogram(
        triggers,
        "sentiment",
        width,
        by=["feature", _trigger_class().alias("sentiment_class")],
    )
    return bins.select(
        "feature", "bin_no", "sentiment_class", F.col("n").alias("n_articles")
    )


def count_by_sentiment_class(triggers: DataFrame) -> DataFrame:
    """Count each feature's articles, in total and by sentiment class. Unscored articles are neutral."""
    return triggers.groupBy("feature").agg(
        F.count("*").alias("n_articles"), *class_counts(_trigger_class())
    )
