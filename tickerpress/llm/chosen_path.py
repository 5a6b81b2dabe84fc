"""Near-duplicate detection using a Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

All documents start at the root of a tree. Each node samples a few MinHash functions and splits its documents by
their MinHash tokens, so similar documents tend to land in the same child. Small nodes are compared pairwise.
Enough independent trees are built to reach the target recall for a pair at the threshold. Every link is verified
against the full shingle sets, so randomization can cause false negatives but never false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.columns import named
from tickerpress.llm.ragged import to_ragged_bytes, matrix_to_ragged
from tickerpress.llm.set_links import (
    assign_components,
    label_components,
    link_similar_sets,
    iter_member_lists,
    set_digests,
)
from tickerpress.llm.staging import (
    stage_lookup,
    split_by_key_filter,
    stage,
    stage_iteration,
)
from tickerpress.llm.tables import sanitize_text, unique_column_name
from tickerpress.llm.tasks import map_slices
from tickerpress.llm.words import GOLDEN_RATIO_64, mix64, shingle_sets
from tickerpress.operators.joins import Lookup

_TOKEN_DTYPE = np.dtype("<u2")
_TOKENS_PER_STEP = 3
# Expected number of child nodes shared by a pair at the threshold. Above 1, the pair can survive to any depth.
_GROWTH_FACTOR = 1.5
_MAX_TREES = 200
_COMPARISON_BATCH_ROWS = 64


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path similarity join.

    ``recall`` is the probability of finding a pair whose similarity equals ``threshold``, regardless of tree depth.
    Recall is much higher for more similar pairs and for pairs in shallow nodes. Nodes with at most ``leaf_size``
    documents are compared pairwise.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.99
    minhashes: int = 128
    leaf_size: int = 512
    seed: int = 0

    @property
    def branches(self) -> int:
        """The number of branches per node."""
        return math.ceil(_GROWTH_FACTOR / self.threshold**_TOKENS_PER_STEP)

    def _agreement_chances(self) -> np.ndarray:
        """The chance that a pair at the threshold agrees on 0, 1, ... of the MinHash functions."""
        return reduce(
            np.convolve,
            [[1 - self.threshold, self.threshold]] * self.minhashes,
            np.ones(1),
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens for a candidate pair. Uses 1% of the false negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 100
            )
        )

    @property
    def trees(self) -> int:
        """The minimum tree count for the target recall, modelling a pair's shared nodes as a branching process."""
        matches = np.arange(self.minhashes + 1)
        collision_prob = (
            np.where(matches >= self.least_agreement, matches / self.minhashes, 0)
            ** _TOKENS_PER_STEP
        )
        extinction_prob = np.zeros(len(collision_prob))
        for _ in range(1000):
            extinction_prob = (
                1 - collision_prob + collision_prob * extinction_prob
            ) ** self.branches
        miss_prob = (
            extinction_prob ** np.arange(1, _MAX_TREES + 1)[:, None]
            @ self._agreement_chances()
        )
        if miss_prob[-1] > 1 - self.recall:
            raise ValueError(
                f"A recall of {self.recall} needs more than {self.minhashes} MinHash functions."
            )
        return int(np.argmax(miss_prob <= 1 - self.recall)) + 1


def _compute_sketches(texts: pa.Array, settings: ChosenPathConfig) -> pa.Array:
    """Compute each text's shingle set size, set digest and one 16-bit token per MinHash function."""
    sets = shingle_sets(texts, settings.shingle_words)
    non_empty = sets.lengths > 0
    starts = sets.offsets[:-1][non_empty]
    elements = sets.values.astype(np.uint32)
    hash_seeds = np.arange(
        1, settings.minhashes + 1, dtype=np.uint64
    ) * GOLDEN_RATIO_64 + np.uint64(settings.seed)
    tokens = np.zeros((sets.rows, settings.minhashes), _TOKEN_DTYPE)
    permuted = np.empty_like(elements)
    minima = [
        np.minimum.reduceat(np.multiply(elements, multiplier, out=permuted), starts)
        for multiplier in mix64(hash_seeds).astype(np.uint32) | 1
    ]
    tokens[non_empty] = np.stack(minima, axis=1).astype(_TOKEN_DTYPE)
    fields = [
        pa.array(sets.lengths),
        set_digests(sets),
        matrix_to_ragged(tokens).to_binary(),
    ]
    return pa.StructArray.from_arrays(fields, ["size", "digest", "tokens"])


def _expand_nodes(members: DataFrame, settings: ChosenPathConfig) -> DataFrame:
    """Assign each node member to one child per branch, keyed by the MinHash tokens sampled for that branch."""

    def sample_token(step: int) -> Column:
        hash_index = F.pmod(
            F.xxhash64("node", "branch", F.lit(step)), settings.minhashes
        ).cast("int")
        return F.substring(
            "tokens", hash_index * _TOKEN_DTYPE.itemsize + 1, _TOKEN_DTYPE.itemsize
        )

    branched = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), F.lit(settings.branches)))
    )
    child_id = F.xxhash64("node", "branch", *map(sample_token, range(_TOKENS_PER_STEP)))
    return branched.select(
        child_id.alias("node"), "id", "size", F.col("population").alias("before")
    )


def _grow_trees(
    sketches: DataFrame, total: int, settings: ChosenPathConfig
) -> DataFrame:
    """Build the trees level by level on ids only, and return the members of leaves with multiple documents.

    A node is a leaf if it is small, or if it retains a larger fraction of its parent than sets at the threshold would.
    In the latter case it mostly contains duplicates, which further branching would replicate without separating.
    Every other node shrinks by a fixed factor, so the depth is logarithmic.
    """
    root_id = F.explode(
        F.array(
            *(
                F.xxhash64(F.lit(settings.seed), F.lit(tree))
                for tree in range(settings.trees)
            )
        )
    )
    members = sketches.select(
        "*", root_id.alias("node"), F.lit(total).alias("population")
    )
    is_shrinking = (
        F.col("population") < F.col("before") * settings.threshold**_TOKENS_PER_STEP
    )
    leaves_by_level = []
    tokens = sketches.select("id", "tokens")
    while True:
        children = _expand_nodes(members, settings)
        nodes = stage_lookup(
            children.groupBy("node")
            .agg(
                F.count("*").alias("population"),
                F.max("before").alias("before"),
                F.min("id").alias("anchor"),
            )
            .where(F.col("population") > 1)
            .withColumn(
                "open", (F.col("population") > settings.leaf_size) & is_shrinking
            )
            .drop("before"),
            "node",
            open=F.count_if("open"),
        )
        assignments = stage(
            nodes.join_to(children.drop("before"), count=F.col("population"))
        )
        leaves_by_level.append(assignments.where(~F.col("open")))
        if not nodes.measured["open"]:
            return reduce(DataFrame.unionByName, leaves_by_level)
        members = stage_iteration(
            assignments.where("open").join(tokens.hint("merge"), "id")
        )
        tokens = members.select("id", "tokens").distinct()


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], least_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare sketches pairwise within each leaf and yield the connected components of the candidate pairs."""
    for members, bounds in iter_member_lists(batches):
        ids = members.field("id").to_numpy()
        sizes = members.field("size").to_numpy()
        tokens = (
            to_ragged_bytes(members.field("tokens"))
            .values.view(_TOKEN_DTYPE)
            .reshape(len(ids), -1)
        )
        labels = np.empty(len(ids), np.int64)
        for start, end in bounds:
            leaf = tokens[start:end]
            match_counts = [
                (leaf[row : row + _COMPARISON_BATCH_ROWS, None] == leaf).sum(
                    axis=2, dtype=np.uint16
                )
                for row in range(0, len(leaf), _COMPARISON_BATCH_ROWS)
            ]
            labels[start:end] = start + label_components(
                np.concatenate(match_counts) >= least_agreement
            )
        has_match = np.bincount(labels)[labels] > 1
        yield pa.record_batch(
            {
                "anchor": ids[labels[has_match]],
                "id": ids[has_match],
                "size": sizes[has_match],
            }
        )


def _find_candidate_groups(
    sketches: DataFrame, total: int, settings: ChosenPathConfig
) -> DataFrame:
    leaf_members = _grow_trees(sketches, total, settings)
    is_small = F.col("population") <= settings.leaf_size
    small_leaves = (
        leaf_members.where(is_small)
        .join(sketches.select("id", "tokens").hint("merge"), "id")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("id", "size", "tokens"))).alias(
                "members"
            )
        )
    )
    compare = partial(_compare_leaves, least_agreement=settings.least_agreement)
    candidates = small_leaves.select("members").mapInArrow(
        compare, "anchor bigint, id bigint, size bigint"
    )
    return candidates.unionByName(
        leaf_members.where(~is_small).select(*candidates.columns)
    )


def _similarity_join(
    docs: DataFrame, settings: ChosenPathConfig, id_col: str, text_col: str
) -> tuple[DataFrame, Lookup]:
    texts = docs.select(
        named(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("item")
    )
    sketch = map_slices(
        partial(_compute_sketches, settings=settings),
        F.col("item"),
        "size bigint, digest binary, tokens binary",
    )
    sketches = stage(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    find_candidates = partial(_find_candidate_groups, settings=settings)
    to_sets = partial(shingle_sets, width=settings.shingle_words)
    return sketches, link_similar_sets(
        sketches, find_candidates, texts, to_sets, settings.threshold
    )


def find_near_duplicates(
    docs: DataFrame,
    settings: ChosenPathConfig = ChosenPathConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their word shingles is at least the threshold. ``component_id``
    is the smallest id in the connected component, and only that document is kept.

    Texts are never truncated. A text shorter than the shingle width has a single shingle. Null and blank texts have
    no shingles and are never linked. Rows with a null id are also never linked, and get a null component. Rows with
    the same id are treated as versions of one document: their links are combined and they get the same result. Other
    columns are ignored, and empty input returns no rows.
    """
    return assign_components(
        *_similarity_join(docs, settings, id_col, text_col), id_col, "n_shingles"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: ChosenPathConfig = ChosenPathConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, with all their columns.

    If the duplicate ids are too large to broadcast, only the rows that might match them are shuffled.
    """
    _, roots = _similarity_join(docs, settings, id_col, text_col)
    doc_id = named(id_col).cast("bigint")
    key_col = unique_column_name(docs, "dropped")
    candidates, passthrough = (
        (docs, docs.limit(0))
        if roots.fits_broadcast
        else split_by_key_filter(docs, doc_id, roots, "id")
    )
    duplicate_ids = roots.hinted.select(F.col("id").alias(key_col))
    return candidates.join(duplicate_ids, doc_id == F.col(key_col), "left_anti").union(
        passthrough
    )
