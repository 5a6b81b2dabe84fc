"""Document fingerprinting with SpotSigs (Theobald, Siddharth and Paepcke, 2008).

A signature is a common word, the anchor, plus the chain of content words that follows it. Anchors are frequent in
prose and rare in menus and banners, so a fingerprint captures a page's main content rather than its boilerplate.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpress.functions.columns import named
from tickerpress.llm.ragged import (
    Ragged,
    to_ragged_bytes,
    elements_of,
    lengths_to_offsets,
)
from tickerpress.llm.set_links import (
    assign_components,
    exact_fraction,
    link_similar_sets,
)
from tickerpress.llm.staging import stage_lookup, stage
from tickerpress.llm.tables import sanitize_text
from tickerpress.llm.tasks import map_slices
from tickerpress.llm.words import (
    GOLDEN_RATIO_64,
    NUMBER,
    classify_bytes,
    find_runs,
    mix64,
    hash_spans,
    hash_values,
)

# Articles and auxiliary verbs in English, German, French and Spanish, one line per language.
ANCHORS = """
    a an the is are was were be been has have had can will do does
    der die das den dem des ein eine einer ist sind war hat haben wird
    le la les un une du de est sont était ont
    el los las una del es son fue ha han
""".split()

# Conjunctions, prepositions and pronouns in the same languages. Like anchors, they are skipped within a chain.
STOP_WORDS = """
    and or but of to in on at by for from with as that this it its not he she they we you
    und oder aber von zu im auf mit für aus bei als auch dass nicht sich er sie wir
    et ou mais à au aux en dans sur par pour avec que qui ce ne pas se il elle nous
    y o pero al con por para sin como su lo no
""".split()


@dataclass(frozen=True)
class SpotSignatureConfig:
    """SpotSigs settings. A chain takes every ``distance``-th content word after an anchor, up to ``chain_length``."""

    anchors: tuple[str, ...] = tuple(ANCHORS)
    stop_words: tuple[str, ...] = tuple(STOP_WORDS)
    chain_length: int = 3
    distance: int = 1


def _in_word_list(hashes: np.ndarray, word_list: tuple[str, ...]) -> np.ndarray:
    word_list_hashes = hash_values(pc.utf8_lower(pa.array(word_list, pa.string())))
    return pc.is_in(pa.array(hashes), pa.array(word_list_hashes)).to_numpy(
        zero_copy_only=False
    )


def _hash_chains(
    words: Ragged,
    is_anchor: np.ndarray,
    is_content: np.ndarray,
    rules: SpotSignatureConfig,
) -> Ragged:
    anchors = words.where(is_anchor)
    content = words.where(is_content)
    chain_starts = np.cumsum(is_content)[is_anchor] + rules.distance - 1
    text_ends = np.repeat(content.offsets[1:], anchors.lengths)
    chain_hashes = anchors.values.copy()
    for step in range(rules.chain_length):
        positions = chain_starts + step * rules.distance
        in_bounds = positions < text_ends
        chain_hashes[in_bounds] = (
            chain_hashes[in_bounds] * GOLDEN_RATIO_64
            + content.values[positions[in_bounds]]
        )
    return Ragged(mix64(chain_hashes), anchors.offsets).where(chain_starts < text_ends)


def _signature_sets(texts: pa.Array, rules: SpotSignatureConfig) -> pa.Array:
    lowercased = to_ragged_bytes(pc.utf8_lower(texts))
    starts, ends, offsets = find_runs(
        lowercased, classify_bytes(lowercased.values) <= NUMBER
    )
    words = Ragged(hash_spans(lowercased.values, starts, ends), offsets)
    is_anchor = _in_word_list(words.values, rules.anchors)
    is_content = ~is_anchor & ~_in_word_list(words.values, rules.stop_words)
    signatures = _hash_chains(words, is_anchor, is_content, rules)

    needs_fallback = np.repeat(signatures.lengths == 0, words.lengths)
    if needs_fallback.any():
        signatures = _hash_chains(
            words, is_anchor | needs_fallback, is_content | needs_fallback, rules
        )

    empty_rows = np.flatnonzero(signatures.lengths == 0)
    values = np.insert(
        signatures.values,
        signatures.offsets[empty_rows],
        hash_values(texts.take(empty_rows)),
    )
    return (
        Ragged(
            values.view(np.int64), lengths_to_offsets(np.maximum(signatures.lengths, 1))
        )
        .distinct()
        .to_lists()
    )


def spot_signatures(
    text_col: str = "text", rules: SpotSignatureConfig = SpotSignatureConfig()
) -> Column:
    """Compute the fingerprint of a full text: its distinct signatures as a sorted array of 64-bit hashes.

    Words are lowercased runs of letters and numbers. Chains are truncated at the end of the text. If the configured
    anchors yield no chain, as in other languages, every word is treated as both anchor and content. A text too short
    even for that fallback, including the empty string, gets a single signature hashed from the whole text.
    Null is treated as empty. The result depends only on the text and is never null or empty.
    """
    return map_slices(
        partial(_signature_sets, rules=rules), sanitize_text(text_col), "array<bigint>"
    )


def fingerprint_digest(signatures: Column) -> Column:
    """Return a fingerprint's 32-character hex digest. Equal signature sets have equal digests."""
    return F.md5(signatures.cast("string"))


def length_bucket(size: Column, threshold: float) -> Column:
    """Bucket set sizes geometrically, so that only sets in the same or adjacent buckets can meet the threshold."""
    return F.floor(F.log(size) / (1e-6 - math.log(threshold)))


def thresholded_jaccard(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two fingerprints, 0 if it is below the threshold, or null if either is null.

    Pairs whose length buckets are too far apart to meet the threshold are pruned without comparing signatures.
    """
    sizes = F.array_size(left), F.array_size(right)
    intersection_size = F.array_size(F.array_intersect(left, right))
    jaccard = F.try_divide(intersection_size, sizes[0] + sizes[1] - intersection_size)
    if not threshold:
        return jaccard
    fails_length_filter = (
        F.abs(length_bucket(sizes[0], threshold) - length_bucket(sizes[1], threshold))
        > 1
    )
    return F.when(fails_length_filter | (jaccard < threshold), 0.0).otherwise(jaccard)


def _build_posting_lists(fingerprints: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index per length bucket and return its posting lists as candidate groups.

    Uses prefix filtering: a match shares at least ``threshold * size`` of a document's signatures, so its most frequent
    ones, up to one fewer than that number, cannot produce a match on their own and are pruned from the index.
    """
    min_similarity = exact_fraction(threshold)
    version = F.hash("digest").alias("version")
    postings = fingerprints.select(
        "id", version, "size", F.explode("item").alias("signature")
    )
    shared_signatures = stage_lookup(
        postings.groupBy("signature").count().where(F.col("count") > 1), "signature"
    )
    frequency_window = Window.partitionBy("id", "version").orderBy(
        F.desc("count"), "signature"
    )
    bucket = length_bucket(F.col("size"), threshold)
    prefix_postings = stage(
        shared_signatures.join_to(postings, count=F.col("count"))
        .withColumn("rank", F.row_number().over(frequency_window).cast("bigint"))
        .where(
            F.col("rank") * min_similarity.denominator
            >= F.col("size") * min_similarity.numerator
        )
        .select(
            "id",
            "size",
            "signature",
            F.explode(F.array(bucket, bucket + 1)).alias("partition"),
        )
    )
    groups = prefix_postings.groupBy("signature", "partition").agg(
        F.min("id").alias("anchor"), F.count("*").alias("members")
    )
    candidate_groups = stage_lookup(
        groups.where(F.col("members") > 1), "signature", "partition"
    )
    return candidate_groups.join_to(prefix_postings, count=F.col("members"))


def find_matching_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    rules: SpotSignatureConfig = SpotSignatureConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near duplicates, returning each input row's integer id, ``n_signatures``, ``component_id`` and ``kept``.

    Documents match if the :func:`thresholded_jaccard` of their fingerprints meets the threshold; no match is missed.
    ``component_id`` is the smallest id in a document's connected component, and only the document with that id is kept.

    Null and empty texts match each other. Rows with a null id match nothing and get a null component. Rows that
    share an id are treated as versions of one document and get the same outcome. Other columns are ignored, and empty
    input returns no rows.
    """
    signatures = docs.select(
        named(id_col).cast("bigint").alias("id"),
        spot_signatures(text_col, rules).alias("item"),
    )
    size = F.array_size("item").cast("bigint")
    digest = F.unhex(fingerprint_digest(F.col("item")))
    fingerprints = stage(signatures.withColumns({"size": size, "digest": digest}))
    roots = link_similar_sets(
        fingerprints,
        lambda deduplicated, _: _build_posting_lists(deduplicated, threshold),
        fingerprints.select("id", "item"),
        elements_of,
        threshold,
    )
    return assign_components(fingerprints, roots, id_col, "n_signatures")
