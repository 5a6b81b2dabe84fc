"""Tokenization, stemming and document-term matrices for cleaned text, all in long format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.columns import ColumnOrName
from tickerpress.functions.stemming import english_stem
from tickerpress.functions.text import clean_headline, extract_words
from tickerpress.operators.joins import Lookup, join_lookup
from tickerpress.operators.ordering import number_rows
from tickerpress.scratch import materialize

MIN_DOCUMENTS = 3


def tokenize(
    documents: DataFrame, keys: Sequence[str], text: ColumnOrName
) -> DataFrame:
    """Explode cleaned text into one row per ``word``, with its 1-based position ``pos``."""
    words = documents.select(
        *keys, F.posexplode(extract_words(text)).alias("pos", "word")
    )
    return words.withColumn("pos", F.col("pos") + 1)


def remove_stop_words(tokens: DataFrame, stop_words: Lookup) -> DataFrame:
    """Drop rows whose ``word`` is a stop word."""
    return stop_words.join_to(tokens, "left_anti").select(*tokens.columns)


def title_words(headlines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Clean and tokenize each ``title``."""
    return tokenize(headlines, keys, clean_headline("title"))


def stem_tokens(
    tokens: DataFrame, stop_words: Lookup | None = None, stems: DataFrame | None = None
) -> DataFrame:
    """Remove stop words and add the stem of each remaining word as ``term``.

    The tokens are materialized once. Both steps run on the distinct words, and the result is applied in a single join.
    ``stems`` is an optional (``word``, ``stem``) table that replaces the stemmer; unmatched words are left unchanged.
    """
    tokens = materialize(tokens)
    words = tokens.select("word").distinct()
    if stop_words is not None:
        # A non-broadcast anti join must not be pushed below the aggregate, where it would shuffle every token.
        words = (words if stop_words.fits_broadcast else materialize(words)).join(
            stop_words.hinted, "word", "anti"
        )
    if stems is None:
        word_to_term = words.withColumn("term", english_stem("word"))
    else:
        word_to_term = words.join(stems, "word", "left").select(
            "word", F.coalesce("stem", "word").alias("term")
        )
    return join_lookup(tokens, word_to_term, ["word"]).select(*tokens.columns, "term")


def term_counts(tokens: DataFrame, doc_col: str) -> DataFrame:
    """Build a sparse document-term matrix with the count ``n`` of each term per document. Zero counts are omitted."""
    return tokens.groupBy(doc_col, "term").agg(F.count("*").alias("n"))


def document_frequency(matrix: DataFrame) -> DataFrame:
    """Return each term's document frequency (``doc_freq``) and total ``occurrences``."""
    return matrix.groupBy("term").agg(
        F.count("*").alias("doc_freq"), F.sum("n").alias("occurrences")
    )


def prune_rare_terms(
    matrix: DataFrame, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Keep the entries for terms found in at least ``min_documents`` documents. The input is materialized once."""
    matrix = materialize(matrix)
    frequent_terms = document_frequency(matrix).where(
        F.col("doc_freq") >= min_documents
    )
    return join_lookup(
        matrix, frequent_terms.select("term"), ["term"], "left_semi"
    ).select(*matrix.columns)


def build_vocabulary(matrix: DataFrame) -> DataFrame:
    """Assign each distinct ``term`` a 0-based ``term_index`` in code point order."""
    indexed_terms = number_rows(
        matrix.select("term").distinct(), ["term"], "term_index"
    )
    return indexed_terms.select(
        (F.col("term_index") - 1).cast("int").alias("term_index"), "term"
    )


def sparse_vectors(matrix: DataFrame, vocabulary: DataFrame, doc_col: str) -> DataFrame:
    """Build one sparse vector per document, as ascending ``term_indices`` and matching ``term_counts``."""
    entries = F.sort_array(F.collect_list(F.struct("term_index", "n")))
    vectors = (
        join_lookup(matrix, vocabulary, ["term"])
        .groupBy(doc_col)
        .agg(entries.alias("cells"))
    )
    return vectors.select(doc_col, "cells.term_index", "cells.n").toDF(
        doc_col, "term_indices", "term_counts"
    )


def phrase_groups(phrases: DataFrame, group_names: Sequence[str]) -> Lookup:
    """Build a lookup keyed by ``lang`` whose ``groups`` column holds one array of lowercase phrases per named group."""
    phrase_sets = (
        F.collect_set(F.when(F.col("phrase_group") == group, F.lower("phrase")))
        for group in group_names
    )
    groups_array = F.array(*phrase_sets).cast("array<array<string>>")
    return Lookup(phrases.groupBy("lang").agg(groups_array.alias("groups")), ["lang"])


def mentions_all_groups(fields: Sequence[str], groups: Column) -> Column:
    """Check whether each of a row's :func:`phrase_groups` has a phrase that occurs in at least one of ``fields``.

    Phrases are matched as case-insensitive literal substrings.
    """

    def update_matches(acc: Column, field: Column) -> Column:
        return F.zip_with(
            acc,
            groups,
            lambda matched, group: matched
            | F.exists(group, lambda p: field.contains(p)),
        )

    group_matches = F.aggregate(
        F.array(*map(F.lower, fields)), F.array().cast("array<boolean>"), update_matches
    )
    return F.coalesce(F.forall(group_matches, lambda matched: matched), F.lit(False))
