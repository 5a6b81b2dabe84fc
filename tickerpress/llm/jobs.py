"""Jobs that run each corpus operator on the full ``documents`` table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpress.llm import bpe
from tickerpress.llm.chosen_path import ChosenPathConfig, find_near_duplicates
from tickerpress.llm.exact_dedup import find_exact_duplicates
from tickerpress.llm.language import identify_language, train_language_model
from tickerpress.llm.licenses import scan_licenses, train_license_model
from tickerpress.llm.line_dedup import dedup_lines
from tickerpress.llm.mixing import (
    assign_cyclic_weights,
    mix_sources,
    compute_sampling_rates,
    source_key,
    compute_source_sizes,
    count_words,
)
from tickerpress.llm.quality import score_quality, train_quality_model
from tickerpress.llm.spot_signatures import find_matching_documents
from tickerpress.llm.staging import stage_lookup, stage
from tickerpress.llm.tables import load_documents, load_labels
from tickerpress.llm.token_counts import count_tokens, build_token_length_table
from tickerpress.llm.vocabulary import Vocabulary


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def spot_signature_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Group documents with the same main content but different boilerplate, using SpotSigs fingerprints."""
    return find_matching_documents(
        load_documents(spark, data_dir, "doc_id", "text"), threshold
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group documents with a shingle Jaccard similarity of at least 0.8, and mark each group's smallest id as kept."""
    return find_near_duplicates(
        load_documents(spark, data_dir, "doc_id", "text"),
        ChosenPathConfig(shingle_words),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared license and the paragraphs that declare it."""
    return scan_licenses(
        load_documents(spark, data_dir, "doc_id", "text"), train_license_model(spark)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every text, and return digests of both results for validation against another tokenizer."""
    vocabulary = Vocabulary.load(tokenizer_path)
    encoded = bpe.encode(
        load_documents(spark, data_dir, "doc_id", "text"), vocabulary, packed=True
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / bpe.PACKED_ID_DTYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out 25% from training to measure accuracy."""
    docs = load_documents(spark, data_dir, "doc_id", "text", "lang").withColumn(
        "held_out", _in_fold(2, 4)
    )
    model = train_language_model(docs.where(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with cyclic weights 1, 2, 3, and report the number of words sampled from each document."""
    docs = load_documents(spark, data_dir, "doc_id", "text", "source")
    doc_sizes = stage(docs.select("doc_id", "source", count_words().alias("size")))
    rates = compute_sampling_rates(
        assign_cyclic_weights(compute_source_sizes(doc_sizes, F.col("size")))
    )
    row_key = F.struct("doc_id", "source", "size").alias("row")
    mixed = mix_sources(doc_sizes, rates, copy_col="copy")
    copy_counts = stage_lookup(
        mixed.groupBy(row_key).agg(F.max("copy").alias("copies"))
    )
    targets = stage_lookup(
        rates.select(source_key(), "source_size", "target"), "source_key"
    )
    sampled_words = F.col("size") * F.coalesce("copies", F.lit(0))
    keyed = doc_sizes.select("*", row_key, source_key())
    report = targets.join_to(
        keyed.join(copy_counts.hinted, "row", "left"), sized_like=keyed
    )
    return report.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
    )


def token_count_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a context length of ``limit`` tokens."""
    docs = load_documents(spark, data_dir, "doc_id", "text")
    return count_tokens(
        docs, build_token_length_table(docs, Vocabulary.load(tokenizer_path))
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and mark each group's smallest id as kept."""
    return find_exact_duplicates(load_documents(spark, data_dir, "doc_id", "text"))


def texts_without_repeated_lines(
    spark: SparkSession, data_dir: str, max_edits: int = 1
) -> DataFrame:
    """Strip boilerplate by removing lines within ``max_edits`` edits of an earlier line in the corpus."""
    return dedup_lines(load_documents(spark, data_dir, "doc_id", "text"), max_edits)


def quality_predictions(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's quality from its text, holding out 20% from training to measure accuracy."""
    docs = load_documents(spark, data_dir, "doc_id", "text")
    held_out = _in_fold(0, 5)
    model = train_quality_model(docs, load_labels(spark, data_dir).where(~held_out))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )
