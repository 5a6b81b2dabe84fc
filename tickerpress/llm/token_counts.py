"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum of its pre-tokens' encoded lengths. Frequent pre-tokens are looked up in a compact
broadcast hash table. The rest go through a per-worker cache and are encoded on a cache miss. The corpus's
pre-tokens are never shuffled or joined.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerpress.llm.ragged import Ragged, to_ragged_bytes, iter_slices
from tickerpress.llm.tables import sanitize_text
from tickerpress.llm.tasks import map_slices, share, tree_aggregate
from tickerpress.llm.vocabulary import Vocabulary, split_into_pieces
from tickerpress.llm.words import hash_values

# Longer pre-tokens are always re-encoded. Together with the entry limits, this bounds the memory use of both tiers.
_MAX_STORED_BYTES = 64
_SLICE_BYTES = 1 << 22
_EMPTY_SLOT = -1


def _pretokenize(column: pa.Array, vocabulary: Vocabulary) -> tuple[pa.Array, Ragged]:
    texts = to_ragged_bytes(column)
    return split_into_pieces(texts, vocabulary.pretoken_cuts(texts))


def _encoded_lengths(pretokens: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    return pc.list_value_length(vocabulary.encode_pieces(pretokens)).to_numpy()


class TokenLengthTable:
    """A linear-probing hash table that maps distinct pre-tokens to encoded lengths, stored in three flat arrays."""

    def __init__(self, pretokens: pa.Array, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pretokens = pretokens.cast(pa.large_binary())
        self._lengths = _encoded_lengths(self.pretokens, vocabulary)
        self._slots = np.full(2 << len(pretokens).bit_length(), _EMPTY_SLOT, np.int32)
        pending = np.arange(len(pretokens))
        slot = self._home_slots(self.pretokens)
        while len(pending):
            is_free = self._slots[slot] == _EMPTY_SLOT
            self._slots[slot[is_free]] = pending[is_free]
            collided = self._slots[slot] != pending
            pending = pending[collided]
            slot = (slot[collided] + 1) % len(self._slots)

    def _home_slots(self, pretokens: pa.Array) -> np.ndarray:
        return (hash_values(pretokens) % len(self._slots)).astype(np.int64)

    def lengths(self, pretokens: pa.Array) -> np.ndarray:
        """Return each pre-token's encoded length, or 0 if it is not in the table. Hits are verified byte for byte."""
        lengths = np.zeros(len(pretokens), np.int64)
        pending = np.arange(len(pretokens))
        slot = self._home_slots(pretokens)
        while len(pending):
            is_occupied = self._slots[slot] != _EMPTY_SLOT
            pending = pending[is_occupied]
            slot = slot[is_occupied]
            entries = self._slots[slot]
            is_hit = pc.equal(
                self.pretokens.take(entries), pretokens.take(pending)
            ).to_numpy(zero_copy_only=False)
            lengths[pending[is_hit]] = self._lengths[entries[is_hit]]
            pending = pending[~is_hit]
            slot = (slot[~is_hit] + 1) % len(self._slots)
        return lengths


class _WorkerCache:
    """A per-worker cache of encoded pre-token lengths, cleared when full."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._known: dict[bytes, int] = {}

    def lengths(self, pretokens: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
        keys = pretokens.to_numpy(zero_copy_only=False)
        lengths = np.array([self._known.get(key, 0) for key in keys], np.int64)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = _encoded_lengths(pretokens.take(misses), vocabulary)
        to_cache = misses[
            to_ragged_bytes(pretokens).lengths[misses] <= _MAX_STORED_BYTES
        ][: self._capacity]
        if len(self._known) + len(to_cache) > self._capacity:
            self._known.clear()
        self._known.update(zip(keys[to_cache], lengths[to_cache].tolist()))
        return lengths


def build_token_length_table(
    docs: DataFrame,
    vocabulary: Vocabulary,
    entries: int = 100_000,
    text_col: str = "text",
) -> TokenLengthTable:
    """Build a lookup table of at most ``entries`` pre-tokens that are frequent across ``docs`` (about 3 MB by default).

    Each task keeps a running top-k list, and only those lists are merged. The selection affects the speed of
    :func:`count_tokens` but never its results, so one table can be reused across corpora.
    """

    def take_most_frequent(counts: pa.Table) -> pa.Table:
        return counts.take(
            np.argsort(-counts["count"].to_numpy(), kind="stable")[:entries]
        )

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for texts in iter_slices(batch["text"], _SLICE_BYTES):
                pretokens, indices = _pretokenize(texts, vocabulary)
                counts = pa.table(
                    {"pretoken": pretokens, "count": np.bincount(indices.values)}
                )
                yield take_most_frequent(
                    counts.filter(
                        to_ragged_bytes(pretokens).lengths <= _MAX_STORED_BYTES
                    )
                )

    def merge_counts(*partials: pa.Table) -> pa.Table:
        totals = (
            pa.concat_tables(partials)
            .group_by("pretoken", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return take_most_frequent(totals.rename_columns({"count_sum": "count"}))

    top_k = tree_aggregate(
        docs.select(sanitize_text(text_col).alias("text")),
        count_pretokens,
        merge_counts,
    )
    return TokenLengthTable(
        (
            pa.array([], pa.binary())
            if top_k is None
            else top_k["pretoken"].combine_chunks()
        ),
        vocabulary,
    )


def count_tokens(
    docs: DataFrame,
    length_table: TokenLengthTable,
    text_col: str = "text",
    count_col: str = "n_tokens",
    cache_entries: int = 300_000,
) -> DataFrame:
    """Add ``count_col``, the number of tokens in each full text when encoded with the table's vocabulary.

    A special token's string counts as one token. Null and empty texts have 0 tokens. All rows, including duplicates,
    and all columns are preserved, except that an existing ``count_col`` is overwritten.
    """
    broadcast_tiers = share(
        docs.sparkSession, (length_table, _WorkerCache(cache_entries))
    )

    def compute_token_counts(texts: pa.Array) -> pa.Array:
        lookup, cache = broadcast_tiers.value
        pretokens, indices = _pretokenize(texts, lookup.vocabulary)
        lengths = lookup.lengths(pretokens)
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = cache.lengths(pretokens.take(misses), lookup.vocabulary)
        return pa.array(indices.sums(lengths[indices.values]))

    return docs.withColumn(
        count_col,
        map_slices(
            compute_token_counts, sanitize_text(text_col), "bigint", _SLICE_BYTES
        ),
    )
