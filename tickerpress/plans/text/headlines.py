"""Ingest, search, tokenize and vectorize headlines from the search service."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.concurrency import run_concurrently
from tickerpress.functions.vectors import sparse_ml_vector
from tickerpress.operators import terms
from tickerpress.operators.ranking import top_k_per_group
from tickerpress.operators.terms import MIN_DOCUMENTS
from tickerpress.sources.news_responses import (
    HEADLINE_FIELDS,
    ingest_responses,
    number_headlines,
    parse_headlines,
)
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import load_table, stop_list

SEARCHED_FIELDS = ("title", "description", "content")


def load_headlines(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = HEADLINE_FIELDS
) -> DataFrame:
    """Load numbered headlines from all successful responses, pruned to the ``columns`` that the caller needs."""
    return number_headlines(
        parse_headlines(load_table(spark, data_dir, "news_responses")), columns
    )


def headline_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the landed responses into numbered headlines and export them as CSV; quarantine failed responses.

    Duplicate responses are counted once, but headlines are not deduplicated across different responses.
    """
    outputs = Outputs(spark, output_dir, data_dir)
    headlines, failed_responses = ingest_responses(
        load_table(spark, data_dir, "news_responses")
    )
    outputs.table("failed_responses", failed_responses)
    outputs.export("headlines_csv", headlines)
    return headlines


def headline_search(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = ("policy", "market"),
    limit: int = 100,
) -> DataFrame:
    """Find the latest ``limit`` headlines per language that match a phrase from every group.

    The default groups are trade-policy and market phrases. This reruns the search service's query on landed data, so
    the phrases can change without refetching.
    """
    phrases = terms.phrase_groups(load_table(spark, data_dir, "search_phrases"), groups)
    responses = load_table(spark, data_dir, "news_responses")
    joined = phrases.join_to(parse_headlines(responses), "left", sized_like=responses)
    # Assign an ID to every headline, but include titles in the sorted data only for matches.
    is_match = terms.mentions_all_groups(SEARCHED_FIELDS, F.col("groups"))
    match = F.when(is_match, F.struct("lang", "published_at", "title"))
    numbered = number_headlines(joined.withColumn("match", match), ["match"])
    matches = numbered.where(F.col("match").isNotNull()).select(
        "document_id", "match.*"
    )
    latest = top_k_per_group(
        matches, ["lang"], [F.desc_nulls_last("published_at"), "document_id"], limit
    )
    return latest.select("lang", "place", "document_id", "published_at", "title")


def _load_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.title_words(
        load_headlines(spark, data_dir, ["title"]), ["document_id"]
    )


def _load_unpruned_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    stemmed = terms.stem_tokens(
        _load_title_words(spark, data_dir), stop_list(spark, data_dir)
    )
    return terms.term_counts(stemmed, "document_id")


def headline_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and tokenize the headlines, and remove stop words.

    Returns one row per unstemmed token. ``pos`` is the token's position in the title before stop word removal.
    """
    return terms.remove_stop_words(
        _load_title_words(spark, data_dir), stop_list(spark, data_dir)
    )


def headline_document_frequency(
    spark: SparkSession, data_dir: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Compute each stem's document frequency across headlines, and flag the stems retained after pruning.

    Useful for tuning ``min_documents``. Returns one row per stem, including rare ones.
    """
    matrix = _load_unpruned_matrix(spark, data_dir)
    return terms.document_frequency(matrix).withColumn(
        "kept", F.col("doc_freq") >= min_documents
    )


def load_headline_matrix(
    spark: SparkSession, data_dir: str, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Load the headlines' pruned document-term matrix. The result is cheap to reuse."""
    return terms.prune_rare_terms(_load_unpruned_matrix(spark, data_dir), min_documents)


def headline_term_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Count stems per headline, keeping those in at least ``min_documents`` headlines; write each step's table.

    Returns the headlines' document-term matrix in long format, with zero counts omitted.
    """
    outputs = Outputs(spark, output_dir, data_dir)
    stop_words, headlines = run_concurrently(
        spark,
        lambda: stop_list(spark, data_dir),
        lambda: outputs.table("headlines", load_headlines(spark, data_dir)),
    )
    stemmed = terms.stem_tokens(
        terms.title_words(headlines, ["document_id"]), stop_words
    )
    occurrences = F.collect_list(F.struct("pos", "word")).alias("occurrences")
    matrix = stemmed.groupBy("document_id", "term").agg(
        F.count("*").alias("n"), occurrences
    )
    pruned = terms.prune_rare_terms(matrix, min_documents)
    output_tables = outputs.tables(
        headline_tokens_pruned=pruned.select(
            "document_id", F.inline("occurrences"), "term"
        ),
        headline_term_matrix=pruned.drop("occurrences"),
    )
    return output_tables["headline_term_matrix"]


def headline_sparse_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    for_mllib: bool = False,
) -> DataFrame:
    """Build a sparse vector of stem counts for each headline over a shared vocabulary, and write that vocabulary.

    ``for_mllib`` adds a ``features`` column with the same vector in the type that MLlib estimators expect.
    """
    matrix = load_headline_matrix(spark, data_dir)
    vocabulary = terms.build_vocabulary(matrix)
    vectors = terms.sparse_vectors(matrix, vocabulary, "document_id").select(
        "document_id",
        F.lit(vocabulary.count()).alias("vocabulary_size"),
        "term_indices",
        "term_counts",
    )
    if for_mllib:
        vectors = vectors.withColumn(
            "features",
            sparse_ml_vector("vocabulary_size", "term_indices", "term_counts"),
        )
    return Outputs(spark, output_dir, data_dir).with_details(
        "headline_sparse_vectors", vectors, vocabulary=vocabulary
    )
