"""Export a document-term matrix as CSV with one column per term, for tools that cannot read long format.

A vocabulary can have far more terms than a DataFrame can have columns, so each line is built as a string by the task
that writes it. Document lines are built from their non-zero cells, and the header from fragments of the vocabulary.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.concurrency import run_concurrently
from tickerpress.operators.joins import join_lookup
from tickerpress.operators.terms import build_vocabulary
from tickerpress.scratch import materialize_with_metrics
from tickerpress.session import compute_partitions
from tickerpress.sources.files import write_table

ROWS_PER_FILE = 10_000
_TERMS_PER_PIECE = 10_000
_COPIES_PER_ROW = 100


def _collect_sorted(position: str, text: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(position, text)))


def _build_header_fragments(
    vocabulary: DataFrame, doc_col: str, n_files: int
) -> DataFrame:
    """Build header fragments, replicated per file. Terms contain only letters and marks, so they need no quoting."""
    joined_terms = F.array_join(
        _collect_sorted("term_index", "term")["term"], ","
    ).alias("text")
    fragments_df = vocabulary.groupBy(
        F.floor(F.col("term_index") / _TERMS_PER_PIECE).alias("place")
    ).agg(joined_terms)
    doc_header_df = vocabulary.sparkSession.range(1, numPartitions=1).select(
        F.lit(-1), F.lit(doc_col)
    )
    # Explode in two steps to distribute the replication across tasks, even when there are few fragments.
    first_file_no = F.explode(
        F.sequence(F.lit(0), F.lit(n_files - 1), F.lit(_COPIES_PER_ROW))
    )
    last_file_no = F.least(F.col("file_no") + _COPIES_PER_ROW, F.lit(n_files)) - 1
    return (
        fragments_df.union(doc_header_df)
        .withColumn("file_no", first_file_no)
        .repartition(compute_partitions(vocabulary.sparkSession), "place", "file_no")
        .withColumn("file_no", F.explode(F.sequence("file_no", last_file_no)))
    )


def _build_dense_line(doc_col: str, n_terms: int) -> Column:
    def prepend_zeros(cell: Column, index: Column) -> Column:
        n_zeros = (
            cell["place"]
            - F.coalesce(F.get("cells", index - 1)["place"], F.lit(-1))
            - 1
        )
        return F.concat(F.repeat(F.lit(",0"), n_zeros), F.lit(","), cell["text"])

    trailing_zeros = F.repeat(
        F.lit(",0"), n_terms - 1 - F.element_at("cells", -1)["place"]
    )
    return F.concat(
        F.col(doc_col).cast("string"),
        F.array_join(F.transform("cells", prepend_zeros), ""),
        trailing_zeros,
    )


def write_wide_csv(
    matrix_df: DataFrame,
    doc_col: str,
    path: str,
    compression: str = "gzip",
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the matrix as CSV files with a header and one line per document, and return a one-row summary.

    Rows are zero-filled only after the last shuffle, and the zeros add very little to the compressed size.
    """
    spark = matrix_df.sparkSession
    matrix_df, metrics = materialize_with_metrics(
        matrix_df, nonzero=F.count("*"), total=F.sum("n")
    )
    vocabulary, n_documents = run_concurrently(
        spark,
        lambda: build_vocabulary(matrix_df),
        matrix_df.select(doc_col).distinct().count,
    )
    n_terms = vocabulary.count()
    n_files = max(1, -(-n_documents // rows_per_file))
    cells_df = join_lookup(matrix_df, vocabulary, ["term"]).select(
        F.pmod(F.hash(doc_col), n_files).alias("file_no"),
        doc_col,
        F.col("term_index").alias("place"),
        F.col("n").cast("string").alias("text"),
    )
    line = F.when(F.col(doc_col).isNull(), F.array_join("cells.text", ",")).otherwise(
        _build_dense_line(doc_col, n_terms)
    )
    lines_df = (
        cells_df.unionByName(
            _build_header_fragments(vocabulary, doc_col, n_files),
            allowMissingColumns=True,
        )
        .repartitionById(n_files, "file_no")
        .groupBy("file_no", doc_col)
        .agg(_collect_sorted("place", "text").alias("cells"))
        .sortWithinPartitions(F.asc_nulls_first(doc_col))
        .select(line)
    )
    write_table(lines_df, path, "text", compression=compression)
    summary = {
        "n_files": n_files,
        "n_documents": n_documents,
        "n_terms": n_terms,
        "n_nonzero": metrics["nonzero"],
        "n_occurrences": metrics["total"] or 0,
    }
    return spark.range(1).select(
        *(F.lit(value).cast("bigint").alias(name) for name, value in summary.items())
    )
