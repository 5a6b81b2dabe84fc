"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.columns import named
from tickerpress.llm.ragged import Ragged, to_ragged_bytes, count_features, iter_slices
from tickerpress.llm.staging import stage_with_metrics
from tickerpress.llm.tables import sanitize_text, unique_column_name
from tickerpress.llm.tasks import map_slices, share, expand_struct
from tickerpress.llm.words import LETTER, classify_bytes, decode_non_ascii

UNDETERMINED = "und"

# Limit on languages x buckets. Caps the model at 256 MB, since it is collected and broadcast.
_MAX_MODEL_CELLS = 1 << 26
_MAX_TASK_CELLS = 1 << 23
_SLICE_BYTES = 1 << 18
# Sentinel bucket that stores a language's document count alongside its n-gram counts.
_DOC_COUNT_BUCKET = -1
# 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Log-probabilities per language and hash bucket. Buckets not ``seen`` in training favour no language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    seen: np.ndarray
    longest_gram: int
    bits: int


def _normalize_to_code_points(texts: pa.Array) -> Ragged:
    """Return the code points of each text's lowercased letters, with a single space around each run of letters."""
    padded = to_ragged_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).cast(pa.string()), "", " ")
    )
    data = padded.values
    is_letter = classify_bytes(padded.values) == LETTER
    code_points = data.astype(np.uint32)
    starts, _, non_ascii = decode_non_ascii(data)
    code_points[starts] = non_ascii
    keep_mask = (is_letter | np.roll(is_letter, 1)) & (data & 0xC0 != 0x80)
    keep_mask[padded.offsets[:-1]] = True
    return Ragged(
        np.where(is_letter, code_points, np.uint32(ord(" "))), padded.offsets
    ).where(keep_mask)


def _hash_ngrams(chars: Ragged, longest_gram: int, bits: int) -> list[Ragged]:
    """Return the hash buckets of each text's n-grams, for each n up to ``longest_gram``."""
    hashes = np.zeros_like(chars.values)
    in_bounds = np.ones(len(chars.values), bool)
    ngram_buckets = []
    for step in range(longest_gram):
        hashes = (
            (hashes ^ hashes >> 15) + np.roll(chars.values, -step)
        ) * _HASH_MULTIPLIER
        offset_shifts = np.concatenate(
            ([0], np.cumsum(np.minimum(chars.lengths, step)))
        )
        ngram_buckets.append(
            Ragged(hashes[in_bounds] >> 32 - bits, chars.offsets - offset_shifts)
        )
        in_bounds[np.maximum(chars.offsets[1:] - step - 1, chars.offsets[:-1])] = False
    return ngram_buckets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], longest_gram: int, bits: int
) -> Iterator[pa.RecordBatch]:
    """Count n-grams and documents per language within one partition."""
    ngram_counts, doc_counts = {}, Counter()

    def flush() -> Iterator[pa.RecordBatch]:
        while ngram_counts:
            language, counts = ngram_counts.popitem()
            nonzero = np.flatnonzero(counts)
            buckets = np.append(nonzero, _DOC_COUNT_BUCKET)
            totals = np.append(counts[nonzero], doc_counts.pop(language))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(buckets)),
                    "bucket": buckets,
                    "n": totals,
                }
            )

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            doc_counts[language] += len(texts)
            counts = ngram_counts.setdefault(language, np.zeros(1 << bits, np.int64))
            for chunk in iter_slices(texts, _SLICE_BYTES):
                buckets = np.concatenate(
                    [
                        ngrams.values
                        for ngrams in _hash_ngrams(
                            _normalize_to_code_points(chunk), longest_gram, bits
                        )
                    ]
                )
                counts += np.bincount(buckets, minlength=1 << bits)
            if len(ngram_counts) << bits >= _MAX_TASK_CELLS:
                yield from flush()
    yield from flush()


def _limit_bucket_count(
    totals: DataFrame, languages: int, bits: int
) -> tuple[DataFrame, int]:
    """Merge buckets by hash prefix to fit the model size limit, and return the counts and resulting bit width."""
    max_bits = (_MAX_MODEL_CELLS // max(languages, 1)).bit_length() - 1
    if max_bits >= bits:
        return totals, bits
    if max_bits < 1:
        raise ValueError(
            f"The labels name {languages} languages, too many for even two buckets each."
        )
    merged_bucket = F.shiftright("bucket", bits - max_bits).alias("bucket")
    return totals.groupBy("lang", merged_bucket).agg(F.sum("n").alias("n")), max_bits


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest_gram: int = 4,
    bits: int = 18,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on labelled texts, hashing n-grams of 1 to ``longest_gram`` characters into ``2**bits`` buckets.

    Rows with no language label or no letters are ignored, and duplicate rows are counted each time. With no usable
    rows, the model has no languages. If there are more languages than the model size limit allows (256 by default),
    adjacent buckets are merged until the model fits, which is equivalent to training with fewer ``bits``.
    """
    labelled = docs.select(
        named(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    training_docs = labelled.where(
        (F.col("lang") != UNDETERMINED) & F.col("text").rlike(r"\p{L}")
    )
    count_partition = partial(_count_ngrams, longest_gram=longest_gram, bits=bits)
    partial_counts = training_docs.mapInArrow(
        count_partition, "lang string, bucket bigint, n bigint"
    )
    totals, metrics = stage_with_metrics(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")),
        languages=F.count_if(F.col("bucket") == _DOC_COUNT_BUCKET),
    )
    totals, bits = _limit_bucket_count(totals, metrics["languages"], bits)

    table = totals.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), (1 << bits) + 1))
    lang_indices = pc.index_in(table["lang"], pa.array(languages, table["lang"].type))
    counts[lang_indices.to_numpy(), table["bucket"].to_numpy()] = table["n"].to_numpy()
    ngram_counts = counts[:, :_DOC_COUNT_BUCKET]
    doc_counts = counts[:, _DOC_COUNT_BUCKET]
    seen = ngram_counts.any(axis=0)
    probabilities = (ngram_counts + smoothing) / (
        ngram_counts.sum(axis=1, keepdims=True) + smoothing * seen.sum()
    )
    log_probabilities = (np.log(probabilities) * seen).astype(np.float32)
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
        seen,
        longest_gram,
        bits,
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    chars = _normalize_to_code_points(texts)
    lang_indices = np.full(len(texts), len(model.languages))
    score = np.zeros(len(texts))
    if model.languages:
        buckets, counts = count_features(
            _hash_ngrams(chars, model.longest_gram, model.bits), model.bits
        )
        counts = counts.astype(np.float64)
        log_likelihood = np.stack(
            [
                buckets.sums(row.take(buckets.values) * counts)
                for row in model.log_probabilities
            ],
            1,
        )
        # Each character appears in n-grams of every length, so scale the log-likelihood to avoid overcounting.
        logits = model.log_priors + log_likelihood / model.longest_gram
        posterior = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        coverage = buckets.sums(
            model.seen.take(buckets.values) * counts
        ) / buckets.sums(counts)
        has_letters = chars.lengths > 1
        lang_indices = np.where(has_letters, logits.argmax(axis=1), lang_indices)
        score = posterior * coverage * has_letters
    labels = pa.array([*model.languages, UNDETERMINED]).take(lang_indices)
    return pa.StructArray.from_arrays([labels, pa.array(score)], ["lang_pred", "score"])


def _prediction_column(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    broadcast_model = share(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    return map_slices(
        lambda texts: _predict(texts, broadcast_model.value),
        sanitize_text(text_col),
        schema,
        _SLICE_BYTES,
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each full text, and a confidence ``score`` from 0 to 1.

    The score is the language's posterior probability times the fraction of the text's n-grams seen in training, so
    unknown scripts score low. Ties are broken alphabetically. Texts that are null or contain no letters get
    :data:`UNDETERMINED` and 0, as do all texts if the model has no languages. All rows are preserved, including
    duplicates. Existing ``lang_pred`` and ``score`` columns are replaced; other columns are unchanged.
    """
    return expand_struct(docs, _prediction_column(docs, model, text_col))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    text_col: str = "text",
) -> DataFrame:
    """Return the unchanged rows whose language is identified with a score of at least ``min_score``.

    A model with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(named(text_col).rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "prediction")
    is_confident = (F.col(pred_col).lang_pred != UNDETERMINED) & (
        F.col(pred_col).score >= min_score
    )
    return (
        docs.withColumn(pred_col, _prediction_column(docs, model, text_col))
        .where(is_confident)
        .drop(pred_col)
    )
