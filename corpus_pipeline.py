"""Build a tokenised training mix from raw documents: language filter, exact and near deduplication, mixing, encoding.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Columns outside the ``documents`` schema are dropped, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.llm.bpe import encode_and_verify
from tickerpress.llm.chosen_path import drop_near_duplicates
from tickerpress.llm.exact_dedup import drop_exact_duplicates
from tickerpress.llm.language import filter_by_language_score, train_language_model
from tickerpress.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    compute_sampling_rates,
    compute_source_sizes,
    count_words,
)
from tickerpress.llm.tables import as_documents, load_documents
from tickerpress.llm.vocabulary import Vocabulary
from tickerpress.scratch import new_scratch_path
from tickerpress.sources.outputs import Outputs


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on labelled rows; drop texts that are null, have no letters or match no language.

    Texts are scored without truncation. Rows with a null ``lang`` are excluded from training but still scored, as are
    duplicate rows and rows with other nulls. A text that ties between two languages is unidentified and is dropped.
    """
    docs = as_documents(docs)
    return filter_by_language_score(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id.

    Full texts are compared, and null is treated as empty. Null ids sort last, and only one row is kept when rows are
    identical or ids tie. Nulls in other columns are preserved.
    """
    return drop_exact_duplicates(as_documents(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Full texts are compared. Rows with a null id or a null or blank text never match and are always kept. Rows that
    share an id, including duplicate rows, are kept or dropped together. Nulls in other columns are preserved.
    """
    return drop_near_duplicates(as_documents(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match cyclic source weights of 1, 2, 3. Copies keep the original id.

    A null source forms its own group and sorts last. Null and blank texts have size zero but are sampled at their
    source's rate, and sources with no words are dropped. Sampling is keyed on the id, or on content if the id is null.
    """
    docs = as_documents(docs)
    return mix_sources(
        docs,
        compute_sampling_rates(
            assign_cyclic_weights(compute_source_sizes(docs, count_words()))
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, token count and a lossless round-trip flag.

    Nothing is truncated, and null and empty texts yield no tokens. All rows are kept, even duplicates or rows with nulls.
    """
    encoded = encode_and_verify(as_documents(docs), Vocabulary.load())
    n_tokens = F.array_size("token_ids").cast("bigint")
    return encoded.select(
        "doc_id", "lang", "source", n_tokens.alias("n_tokens"), "token_ids", "lossless"
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to ``<output_dir>/<stage>`` and read by the next stage.

    ``output_dir`` defaults to a new directory under the shared checkpoint directory.
    """
    outputs = Outputs(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = outputs.table(name, stage(spark, docs, sf_dir))
    return docs
