"""Speech files, ingested as one row per CSV line or PDF page.

A file can be arbitrarily long, so its rows are first grouped into passages of bounded length. Cleaning and
tokenising run on passages in parallel; full documents are assembled only when the output requires them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.text import clean_transcript
from tickerpress.operators.ordering import number_rows

PASSAGE_ROWS = 256


def _concat_in_order(parts: Column, separator: str) -> Column:
    return F.array_join(F.sort_array(parts)["text"], separator)


def build_passages(
    rows_df: DataFrame, path_marker: str = "rollcall", text_column: str = "flex-auto"
) -> DataFrame:
    """Deduplicate each file's rows and group them into numbered passages, with one line per row.

    CSV files whose path contains ``path_marker`` (case-insensitive) take their text from ``text_column``. Other CSV
    and PDF files use all cells in a row. ``has_text`` is false for other file types or if that column is missing.
    """
    path = F.col("file_path")
    is_supported = path.endswith(".csv") | path.endswith(".pdf")
    uses_text_column = path.endswith(".csv") & F.lower(path).contains(
        path_marker.lower()
    )
    text_cell = F.get(
        "cells",
        (F.array_position(F.col("cells.col_name"), text_column) - 1).cast("int"),
    )
    line = F.when(uses_text_column, text_cell["cell_text"]).when(
        is_supported, F.array_join("cells.cell_text", " ")
    )
    lines_df = rows_df.select(
        "file_path",
        F.expr(f"row_no div {PASSAGE_ROWS}").alias("passage_no"),
        F.struct("row_no", F.coalesce(line, F.lit("")).alias("text")).alias("line"),
        F.when(uses_text_column, text_cell.isNotNull())
        .otherwise(is_supported)
        .alias("has_text"),
    )
    grouped_df = lines_df.groupBy("file_path", "passage_no").agg(
        F.collect_set("line").alias("lines"), F.max("has_text").alias("has_text")
    )
    return grouped_df.select(
        "file_path",
        "passage_no",
        "has_text",
        F.size("lines").alias("n_rows"),
        _concat_in_order(F.col("lines"), "\n").alias("text"),
    )


def clean_passages(passages_df: DataFrame) -> DataFrame:
    """Clean each passage independently. This is safe because no cleaning rule matches across a line break."""
    return passages_df.withColumn("text", F.nullif(clean_transcript("text"), F.lit("")))


def assemble_documents(passages_df: DataFrame, separator: str = "\n") -> DataFrame:
    """Return one row per file with ``doc_id`` (in path order), ``file_path``, ``n_rows`` and the full ``text``."""
    text = _concat_in_order(F.collect_list(F.struct("passage_no", "text")), separator)
    documents_df = passages_df.groupBy("file_path").agg(
        F.sum("n_rows").alias("n_rows"), F.when(F.max("has_text"), text).alias("text")
    )
    return number_rows(documents_df, ["file_path"], "doc_id").select(
        "doc_id", "file_path", "n_rows", "text"
    )


def find_unreadable_files(documents_df: DataFrame) -> DataFrame:
    """Return the files from :func:`assemble_documents` whose text could not be extracted, with the reason."""
    path, text = F.col("file_path"), F.col("text")
    reason = (
        F.when(path.endswith(".pdf") & (text == ""), "no extracted pages")
        .when(text.isNull() & path.endswith(".csv"), "no text column")
        .when(text.isNull(), "unsupported file type")
    )
    return documents_df.select("doc_id", "file_path", reason.alias("reason")).dropna(
        subset="reason"
    )
