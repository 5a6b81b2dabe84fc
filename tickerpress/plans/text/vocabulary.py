"""Jobs that span headlines and speeches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.concurrency import map_concurrently
from tickerpress.functions.stemming import english_stem
from tickerpress.operators.reshape import union_tables
from tickerpress.operators.terms import title_words, tokenize
from tickerpress.plans.text.headlines import load_headline_matrix
from tickerpress.plans.text.speeches import load_clean_passages, load_speech_matrix
from tickerpress.scratch import materialize
from tickerpress.sources.news_responses import dedup_headlines, parse_headlines
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.tables import load_table, stop_list
from tickerpress.sources.wide_csv import write_wide_csv


def vocabulary_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word-to-stem mapping for headlines and speeches, with each word's count in both corpora.

    Used to trace a stem in either matrix back to its original words.
    """
    titles = dedup_headlines(
        parse_headlines(load_table(spark, data_dir, "news_responses")), ["title"]
    )
    tokens_by_corpus = {
        "headline": title_words(titles, []),
        "speech": tokenize(load_clean_passages(spark, data_dir), [], "text"),
    }
    count_exprs = (
        F.count_if(F.col("corpus") == corpus).alias(f"n_{corpus}")
        for corpus in tokens_by_corpus
    )
    word_counts = materialize(
        union_tables(tokens_by_corpus, "corpus").groupBy("word").agg(*count_exprs)
    )
    vocabulary = word_counts.join(
        stop_list(spark, data_dir).hinted, "word", "left_anti"
    )
    return vocabulary.select(
        "word", english_stem("word").alias("stem"), "n_headline", "n_speech"
    )


def term_matrix_wide_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write the headline and speech matrices as CSV with one zero-filled column per term.

    Returns the size of each written matrix. Pass ``compression="none"`` for uncompressed files.
    """
    outputs = Outputs(spark, output_dir, data_dir)
    matrices = {
        "headline": (load_headline_matrix, "document_id"),
        "speech": (load_speech_matrix, "doc_id"),
    }

    def export_matrix(name: str) -> DataFrame:
        load_matrix, id_column = matrices[name]
        return write_wide_csv(
            load_matrix(spark, data_dir),
            id_column,
            outputs.path(f"{name}_matrix_csv"),
            compression,
        )

    return union_tables(
        dict(zip(matrices, map_concurrently(spark, export_matrix, matrices))), "matrix"
    )
