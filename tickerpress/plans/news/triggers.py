"""What an embedding feature responds to: where it peaks, and the articles, words and sentiment found there."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.functions.vectors import EMBEDDING_WIDTH, feature_names
from tickerpress.operators import triggers
from tickerpress.operators.articles import dedup_articles
from tickerpress.operators.features import NewsSequence, stacked_embeddings
from tickerpress.operators.grid import block_grid
from tickerpress.operators.panels import GRID_KEY
from tickerpress.plans.news.embeddings import (
    BLOCK_LAGS,
    block_sequence,
    load_block_sequence,
)
from tickerpress.scratch import materialize
from tickerpress.sources.tables import load_table, stop_list

# Embedding features selected for further analysis in the 4-hour study.
CHOSEN_FEATURES = ("emb_70_lag1", "emb_13_lag1", "emb_59", "emb_48", "emb_71")


def top_activations(
    spark: SparkSession, data_dir: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Find the five grid rows with the highest activation for every current and lagged embedding feature.

    A dimension has no meaning by itself, so it is interpreted through its top-activating rows. Returns one row per
    feature and rank.
    """
    lagged = load_block_sequence(spark, data_dir).with_embeddings(GRID_KEY, BLOCK_LAGS)
    candidates = triggers.top_k_candidate_activations(
        lagged, stacked_embeddings(width, BLOCK_LAGS)
    )
    return triggers.peak_rows(candidates, feature_names(width, BLOCK_LAGS))


def find_triggers(
    articles: DataFrame, sequence: NewsSequence, features: Sequence[str]
) -> triggers.Triggers:
    """Find the articles in the blocks where each feature peaks. Intended for a small set of features."""
    activations = triggers.explode_activations(
        sequence.with_features(features), F.array(*features).cast("array<double>")
    )
    return triggers.Triggers(articles, triggers.peak_rows(activations, features))


def load_articles_in_sequence(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, NewsSequence]:
    """Load the deduplicated, numbered articles with all columns, and the 4-hour news sequence built from them."""
    encodings = load_table(spark, data_dir, "article_encodings")
    articles = materialize(
        dedup_articles(load_table(spark, data_dir, "scraped_articles"))
    )
    return articles, block_sequence(block_grid(articles), encodings)


def trigger_articles(
    spark: SparkSession, data_dir: str, features: Sequence[str] = CHOSEN_FEATURES
) -> DataFrame:
    """List every article published in the blocks where one of the selected features peaks.

    All articles in a block share its price move, so any of them may be the cause. Returns one row per feature and
    article.
    """
    return find_triggers(
        *load_articles_in_sequence(spark, data_dir), features
    ).articles()


def trigger_top_terms(
    spark: SparkSession, data_dir: str, features: Sequence[str] = CHOSEN_FEATURES
) -> DataFrame:
    """Find the 100 most frequent words in each selected feature's trigger articles.

    Used to build word clouds. Words are not stemmed, and must occur at least twice.
    """
    feature_triggers = find_triggers(
        *load_articles_in_sequence(spark, data_dir), features
    )
    return triggers.top_words(feature_triggers.word_totals(stop_list(spark, data_dir)))


def trigger_sentiment_histogram(
    spark: SparkSession, data_dir: str, features: Sequence[str] = CHOSEN_FEATURES
) -> DataFrame:
    """Count each selected feature's trigger articles by sentiment bin and class.

    Shows whether a feature responds to positive or negative news. Bins are 0.1 wide.
    """
    return triggers.sentiment_histogram(trigger_articles(spark, data_dir, features))
