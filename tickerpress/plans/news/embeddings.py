"""Compute article embeddings with a supplied encoder, and build lag features from precomputed embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.concurrency import run_concurrently
from tickerpress.functions.vectors import (
    EMBEDDING_WIDTH,
    feature_names,
    names_array_literal,
)
from tickerpress.models.inference import embed_text, model_output
from tickerpress.models.text_models import (
    STAND_IN_CLASSIFIER,
    STAND_IN_ENCODER,
    HashedWords,
    TextModel,
)
from tickerpress.operators.articles import dedup_articles, clean_articles
from tickerpress.operators.features import NewsSequence, feature_vectors
from tickerpress.operators.ordering import number_rows
from tickerpress.operators.panels import GRID_KEY, minute_news
from tickerpress.operators.reshape import vector_to_columns
from tickerpress.plans.news.corpus import load_grid
from tickerpress.sources.filesystem import qualify_path
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import load_table

# Lags, in rows, of the embeddings used as features (0 is the current row).
BLOCK_LAGS = (0, 1)
MINUTE_LAGS = (0, 5)

# Lags written to the 4-hour output table.
STORED_LAGS = (1, 5)


def _write_embeddings(
    outputs: Outputs, name: str, embedded: DataFrame, encoder: TextModel
) -> DataFrame:
    table = outputs.table(name, embedded)
    outputs.export(
        f"{name}_csv", vector_to_columns(table, "embedding", "emb_", encoder.width)
    )
    return table


def embedded_articles(scraped: DataFrame, encoder: TextModel) -> DataFrame:
    """Deduplicate articles, number them in time order and add their text embeddings."""
    articles = dedup_articles(
        scraped, ["published_at", "title", "text", "sentiment", "sources"]
    )
    return articles.withColumn("embedding", model_output("text", encoder))


def embed_unique_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextModel = STAND_IN_ENCODER,
) -> DataFrame:
    """Embed each distinct article once; write the table and a CSV with one column per dimension.

    The default encoder is an untrained placeholder.
    """
    embedded = embedded_articles(
        load_table(spark, data_dir, "scraped_articles"), encoder
    )
    return _write_embeddings(
        Outputs(spark, output_dir, data_dir), "embedded_articles", embedded, encoder
    )


def embed_all_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextModel = STAND_IN_ENCODER,
) -> DataFrame:
    """Add a text embedding to every scraped row; write the table and a CSV with one column per dimension.

    Null text is embedded as the empty string. The default encoder is an untrained placeholder.
    """
    embedded = embed_text(
        clean_articles(load_table(spark, data_dir, "scraped_articles")), "text", encoder
    )
    table = _write_embeddings(
        Outputs(spark, output_dir, data_dir), "embedded_copies", embedded, encoder
    )
    return table.select("scrape_id", "published_at", "text", "embedding")


def encode_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextModel = STAND_IN_ENCODER,
    classifier: TextModel = STAND_IN_CLASSIFIER,
) -> DataFrame:
    """Build the ``article_encodings`` input table with the supplied models, for use in downstream studies.

    Pass the input folder as ``output_dir`` to write the table in place. Rows without full text get null logits. The
    default models are untrained placeholders, and writing their output to the input folder raises ``ValueError``.
    """
    outputs = Outputs(spark, output_dir, data_dir)
    uses_placeholder_model = isinstance(encoder, HashedWords) or isinstance(
        classifier, HashedWords
    )
    if uses_placeholder_model and qualify_path(spark, outputs.folder) == qualify_path(
        spark, str(data_dir)
    ):
        raise ValueError(
            "A stand-in may not write into the input folder; supply both an encoder and a classifier."
        )
    scraped = clean_articles(load_table(spark, data_dir, "scraped_articles"))
    texts = scraped.select("scrape_id", "text")
    full_texts = scraped.select("scrape_id", "article_text").dropna()
    embeddings, logits = run_concurrently(
        spark,
        lambda: embed_text(texts, "text", encoder, keep_text=False),
        lambda: embed_text(
            full_texts, "article_text", classifier, "logits", keep_text=False
        ),
    )
    return outputs.table(
        "article_encodings.parquet", embeddings.join(logits, "scrape_id", "left")
    )


def block_sequence(grid: DataFrame, encodings: DataFrame) -> NewsSequence:
    """Build a news sequence from the grid, including placeholders. Embeddings are joined on ``first_scrape_id``."""
    return NewsSequence(
        grid.select("row_no", *GRID_KEY, "block_no", "first_scrape_id"),
        "first_scrape_id",
        encodings,
    )


def load_block_sequence(spark: SparkSession, data_dir: str) -> NewsSequence:
    """Load the news sequence for the 4-hour study."""
    encodings = load_table(spark, data_dir, "article_encodings")
    return block_sequence(load_grid(spark, data_dir, ["first_scrape_id"]), encodings)


def load_minute_sequence(spark: SparkSession, data_dir: str) -> NewsSequence:
    """Load the news sequence for the minute study: every scraped row with a timestamp."""
    encodings = load_table(spark, data_dir, "article_encodings")
    news = minute_news(load_table(spark, data_dir, "scraped_articles")).drop(
        "sentiment"
    )
    return NewsSequence(
        number_rows(news, ["published_at", "scrape_id"], "row_no"),
        "scrape_id",
        encodings,
    )


def lagged_embeddings_4h(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: Sequence[int] = STORED_LAGS,
) -> DataFrame:
    """Add current and lagged embeddings (lags 1 and 5 by default) to each row of the 4-hour grid.

    Lags let a model capture delayed price reactions. They are row offsets in a single global sequence, including
    placeholders, and cross date boundaries.
    """
    lagged = load_block_sequence(spark, data_dir).with_embeddings(GRID_KEY, lags)
    return Outputs(spark, output_dir, data_dir).table("lagged_embeddings_4h", lagged)


def lagged_embeddings_minute(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: Sequence[int] = MINUTE_LAGS,
) -> DataFrame:
    """Add current and lagged embeddings (lag 5 by default) to each scraped row with a timestamp.

    These are the features of the minute study. Rows are not deduplicated, and are ordered by time, then id.
    """
    lagged = load_minute_sequence(spark, data_dir).with_embeddings(
        ["scrape_id", "published_at"], lags
    )
    return Outputs(spark, output_dir, data_dir).table(
        "lagged_embeddings_minute", lagged
    )


def article_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Assemble each grid row's current and previous embedding into one zero-filled vector; write the feature names.

    These are the features of the 4-hour LASSO. ``n_filled`` is the number of missing values imputed in each row.
    """
    names = spark.range(1).select(
        F.posexplode(names_array_literal(feature_names(width, BLOCK_LAGS))).alias(
            "index", "feature"
        )
    )
    lagged = load_block_sequence(spark, data_dir).with_embeddings(GRID_KEY, BLOCK_LAGS)
    return Outputs(spark, output_dir, data_dir).with_details(
        "article_feature_vectors",
        feature_vectors(lagged, GRID_KEY, width, BLOCK_LAGS),
        names=names.select((F.col("index") + 1).alias("feature_no"), "feature"),
    )
