"""Assemble, clean and stem the text of speech files."""

from pyspark.sql import DataFrame, SparkSession

from tickerpress.concurrency import run_concurrently
from tickerpress.operators import terms
from tickerpress.operators.joins import join_lookup
from tickerpress.operators.ordering import number_rows
from tickerpress.scratch import materialize
from tickerpress.sources.outputs import Outputs
from tickerpress.sources.speeches import (
    assemble_documents,
    clean_passages,
    build_passages,
    find_unreadable_files,
)
from tickerpress.sources.tables import load_table, stop_list


def load_clean_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned passages of all speech files."""
    return clean_passages(build_passages(load_table(spark, data_dir, "speech_rows")))


def _clean_documents(passages: DataFrame) -> DataFrame:
    return (
        assemble_documents(passages, separator=" ")
        .drop("n_rows")
        .withColumnRenamed("text", "clean_text")
    )


def _stemmed_tokens(
    spark: SparkSession, data_dir: str, passages: DataFrame
) -> DataFrame:
    stop_words, doc_ids = run_concurrently(
        spark,
        lambda: stop_list(spark, data_dir),
        lambda: number_rows(
            passages.select("file_path").distinct(), ["file_path"], "doc_id"
        ),
    )
    passages_with_ids = join_lookup(passages, doc_ids, ["file_path"])
    return terms.stem_tokens(
        terms.tokenize(passages_with_ids, ["doc_id", "passage_no"], "text"), stop_words
    )


def load_speech_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the speeches' document-term matrix directly from passages, without assembling full documents."""
    passages = materialize(load_clean_passages(spark, data_dir))
    return terms.term_counts(_stemmed_tokens(spark, data_dir, passages), "doc_id")


def speech_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Concatenate each speech file's rows or pages into one document and export as CSV; record unreadable files.

    Returns one row per file. The content is null if the file type is unsupported or the text column is missing.
    """
    outputs = Outputs(spark, output_dir, data_dir)
    assembled = assemble_documents(
        build_passages(load_table(spark, data_dir, "speech_rows"))
    )
    documents = assembled.withColumnRenamed("text", "content")
    outputs.table("unreadable_speech_files", find_unreadable_files(assembled))
    outputs.export("speech_documents_csv", documents)
    return documents


def speech_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup, numbers and punctuation from the full text of each speech.

    Returns one row per file, lowercased and with whitespace collapsed, ready for tokenization.
    """
    return _clean_documents(load_clean_passages(spark, data_dir))


def speech_term_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count stems per speech, including rare ones; write the cleaned texts, the tokens and the matrix.

    Returns the speeches' document-term matrix in long format, with zero counts omitted.
    """
    outputs = Outputs(spark, output_dir, data_dir)
    passages = materialize(load_clean_passages(spark, data_dir))

    def write_matrix() -> DataFrame:
        tokens = outputs.table(
            "speech_tokens", _stemmed_tokens(spark, data_dir, passages)
        )
        return outputs.table("speech_term_matrix", terms.term_counts(tokens, "doc_id"))

    return run_concurrently(
        spark,
        write_matrix,
        lambda: outputs.table("speech_clean_text", _clean_documents(passages)),
    )[0]
