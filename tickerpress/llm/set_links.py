"""The verification phase of a set similarity join: turn candidate groups into near-duplicate clusters.

Candidate generation produces groups such that similar sets share a group. Each group is verified here on its full sets,
in tiles of bounded size, and a tile emits one edge per member instead of all pairs. A group of any size takes linear
work if its members are true duplicates. Members left outside its main cluster are compared with every member they could
still be linked to. If there are many, as with templated pages or a second large duplicate cluster, most pairs are first
pruned using the elements exclusive to each cluster.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.llm.components import connected_components
from tickerpress.llm.ragged import Ragged, matrix_to_ragged, iter_slices
from tickerpress.llm.staging import (
    semi_join_lookup,
    stage_lookup,
    stage,
    stage_with_metrics,
)
from tickerpress.llm.tasks import map_slices
from tickerpress.llm.words import mix64
from tickerpress.operators.joins import Lookup

ToSets = Callable[[pa.Array], Ragged]

# A tile combines at most two parts, each limited to roughly this many sets or elements.
PART_SETS = 128
_PART_ELEMENTS = 500_000
_CHUNK_CELLS = 1 << 22
# With up to this many parts outside the main cluster, brute force is cheaper than counting exclusive elements.
_SMALL_GROUP_MAX_PARTS = 4
_MAIN, _FRINGE, _OUTSIDE = range(3)


def exact_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to its exact decimal value, so that 4/5 meets a threshold of 0.8."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and at most at 1, not at {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def set_digests(sets: Ragged) -> pa.Array:
    """Compute an order-independent 128-bit digest for each set of hashes."""
    sums = [sets.sums(sets.values), sets.sums(mix64(sets.values))]
    return matrix_to_ragged(np.stack(sums, axis=1)).to_binary()


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        min_labels = np.minimum(labels, min_labels[min_labels])
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels


def iter_member_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, list[tuple[int, int]]]]:
    """Yield the flattened entries and per-list ``(start, end)`` offsets for each slice of the ``members`` column."""
    for batch in batches:
        for member_lists in iter_slices(batch["members"]):
            offsets = member_lists.offsets.to_numpy()
            bounds = (offsets - offsets[0]).tolist()
            yield member_lists.flatten(), list(zip(bounds, bounds[1:]))


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shared elements. Valid off the diagonal only."""
    order = np.argsort(sets.values)
    elements = sets.values[order]
    is_repeat = np.zeros(len(elements) + 1, bool)
    is_repeat[1:-1] = elements[1:] == elements[:-1]
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = sets.owners()[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1
    num_columns = columns.max(initial=-1) + 1
    chunk_width = max(1, _CHUNK_CELLS // sets.rows)
    overlaps = np.zeros((sets.rows, sets.rows), np.int64)
    for start in range(0, num_columns, chunk_width):
        cells = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros(
            (sets.rows, min(chunk_width, num_columns - start)), np.float32
        )
        incidence[rows[cells], columns[cells] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _tile_links(
    tiles: DataFrame, items: Lookup, to_sets: ToSets, threshold: Fraction
) -> DataFrame:
    """Compare the members of each tile and return edges between labels. ``label`` is a member's current cluster."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, bounds in iter_member_lists(batches):
            sets = to_sets(members.field("item"))
            labels = members.field("label").to_numpy()
            roots = labels.copy()
            for start, end in bounds:
                tile = sets.between(start, end)
                intersection_sizes = _intersection_sizes(tile)
                union_sizes = tile.lengths + tile.lengths[:, None] - intersection_sizes
                is_similar = (
                    intersection_sizes * threshold.denominator
                    >= union_sizes * threshold.numerator
                )
                roots[start:end] = labels[start + label_components(is_similar)]
            yield pa.record_batch(
                {"id": labels[labels != roots], "root": roots[labels != roots]}
            )

    members = F.sort_array(F.collect_list(F.struct("label", "id", "item"))).alias(
        "members"
    )
    tile_members = tiles.join(items.hinted, "id").groupBy("anchor", "tile").agg(members)
    return tile_members.select("members").mapInArrow(
        compare_tiles, "id bigint, root bigint"
    )


def _assign_part(num_parts: Column) -> Column:
    return F.pmod(F.xxhash64("anchor", "id"), num_parts)


def _build_diagonal_tiles(groups: DataFrame, large: Lookup) -> DataFrame:
    """Build one tile per part of a group, replicating the anchor to each tile to connect duplicates across parts."""
    sized_groups = large.join_to(groups, "left", count=F.col("members"))
    tiles = sized_groups.withColumn("tile", _assign_part(F.coalesce("parts", F.lit(1))))
    tile = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    anchors = large.table.select(
        "anchor", F.col("anchor").alias("id"), tile.alias("tile")
    )
    return (
        tiles.select(*anchors.columns)
        .unionByName(anchors)
        .withColumn("label", F.col("id"))
    )


def _find_multi_cluster_groups(
    groups: DataFrame, roots: Lookup
) -> tuple[DataFrame, int]:
    """Return the members of groups that span multiple clusters, and the maximum load ``outside`` a main cluster."""
    labelled = stage(
        groups.join(roots.hinted, "id", "left").withColumn(
            "label", F.coalesce("root", "id")
        )
    )
    cluster_loads = labelled.groupBy("anchor", "label").agg(F.sum("load").alias("load"))
    main_label = F.max(F.struct("load", "label")).label
    outside_load = F.sum("load") - F.max("load")
    main_clusters = cluster_loads.groupBy("anchor").agg(
        main_label.alias("main"), outside_load.alias("rest")
    )
    multi_cluster_groups = stage_lookup(
        main_clusters.where(F.col("rest") > 0), "anchor", most=F.max("rest")
    )
    members = multi_cluster_groups.join_to(labelled).withColumn(
        "outside", F.col("label") != F.col("main")
    )
    return members, multi_cluster_groups.measured["most"] or 0


def _compute_margins(
    items: DataFrame, to_sets: ToSets, threshold: Fraction
) -> DataFrame:
    """Compute a ``margin`` per id. Sets in different clusters can match only if their margins sum to at least 0.

    An exclusive element, found in no set with another ``label``, only enlarges the union. For threshold t, the
    margin is proportional to ``(1 - t) * shared - 2 * t * exclusive``, which is ``(1 + t) * shared - 2 * t * size``.
    """

    def extract_elements(column: pa.Array) -> pa.Array:
        values, offsets = to_sets(column)
        return Ragged(values.view(np.int64), offsets).to_lists()

    elements = map_slices(extract_elements, F.col("item"), "array<bigint>").alias(
        "elements"
    )
    sets = stage(
        items.select("id", "label", F.xxhash64("item").alias("version"), elements)
    )
    exploded = sets.select(
        "id", "label", "version", F.explode("elements").alias("element")
    )
    stats = exploded.groupBy("element").agg(
        (F.min("label") != F.max("label")).alias("shared"), F.count("*").alias("sets")
    )
    shared = semi_join_lookup(
        exploded,
        stage_lookup(stats.where("shared").drop("shared"), "element"),
        "element",
        F.col("sets"),
    )
    shared_weight = threshold.denominator + threshold.numerator
    size_weight = 2 * threshold.numerator
    terms = sets.select(
        "id",
        "version",
        (-size_weight * F.size("elements").cast("bigint")).alias("term"),
    )
    terms = terms.union(shared.select("id", "version", F.lit(shared_weight)))
    version_margins = terms.groupBy("id", "version").agg(F.sum("term").alias("margin"))
    return version_margins.groupBy("id").agg(F.max("margin").alias("margin"))


def _prune_by_margin(
    members: DataFrame, items: Lookup, to_sets: ToSets, threshold: Fraction
) -> DataFrame:
    """Keep members whose margin allows a new cross-cluster edge. Two ``fringe`` members can never form one."""
    labels = stage_lookup(members.select("id", "label").distinct())
    member_items = semi_join_lookup(items.table, labels, "id").join(labels.hinted, "id")
    members = stage(
        members.join(
            stage_lookup(_compute_margins(member_items, to_sets, threshold)).hinted,
            "id",
        )
    )
    margin = F.col("margin")
    is_outside = F.col("outside")
    margin_aggs = F.max(margin).alias("best"), F.max(F.when(is_outside, margin)).alias(
        "best_outside"
    )
    max_margins = members.groupBy("anchor").agg(*margin_aggs)
    can_match = (
        margin + F.when(is_outside, F.col("best")).otherwise(F.col("best_outside")) >= 0
    )
    return stage(
        stage_lookup(max_margins, "anchor")
        .join_to(members)
        .where(can_match)
        .withColumn("fringe", margin < 0)
    )


def _build_cross_cluster_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering every pair of members, unless both are in the main cluster or both are fringe members."""
    kind = (
        F.when(~F.col("outside"), _MAIN)
        .when(F.col("fringe"), _FRINGE)
        .otherwise(_OUTSIDE)
    )
    kinds = [_MAIN, _FRINGE, _OUTSIDE]
    part_counts = F.array(
        *(
            F.ceil(F.sum(F.when(kind == k, F.col("load"))) / _PART_ELEMENTS)
            for k in kinds
        )
    )
    parts = stage_lookup(
        members.groupBy("anchor").agg(part_counts.alias("parts")), "anchor"
    )
    left = _assign_part(F.get("parts", kind)) * len(kinds) + kind
    right = F.col("other") * len(kinds) + F.col("other_kind")
    return (
        parts.join_to(members)
        .withColumn("other_kind", F.explode(F.lit(kinds)))
        .where((kind == _OUTSIDE) | (kind != F.col("other_kind")))
        .withColumn(
            "other",
            F.explode(F.sequence(F.lit(0), F.get("parts", F.col("other_kind")) - 1)),
        )
        .select(
            "anchor",
            F.struct(F.least(left, right), F.greatest(left, right)).alias("tile"),
            "id",
            "label",
        )
    )


def link_similar_sets(
    sketches: DataFrame,
    generate_candidates: Callable[[DataFrame, int], DataFrame],
    items: DataFrame,
    to_sets: ToSets,
    threshold: float,
) -> Lookup:
    """Return edges ``(id, root)`` from each id to the smallest id in its connected component at this Jaccard threshold.

    ``sketches`` is a staged table with ``id``, the set's ``size`` and ``digest``, and any columns that candidate
    generation needs. ``generate_candidates`` receives one such row per distinct set, and the row count. It returns
    groups as ``(anchor, id, size)`` rows, where the anchor is the group's smallest id. ``items`` has ``id`` and the
    ``item`` that ``to_sets`` converts to the full set. Empty sets and null ids are never linked.
    """
    min_similarity = exact_fraction(threshold)
    sketches = sketches.where(F.col("id").isNotNull() & (F.col("size") > 0))
    passthrough_cols = [
        F.first(name).alias(name)
        for name in sketches.columns
        if name not in ("id", "digest")
    ]
    deduplicated, metrics = stage_with_metrics(
        sketches.groupBy("digest").agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), *passthrough_cols
        ),
        sets=F.count("*"),
    )
    canonical = deduplicated.where(F.col("copies") > 1).select(
        "digest", F.col("id").alias("root"), "copies"
    )
    exact_matches = stage_lookup(canonical, "digest").join_to(
        sketches.select("id", "digest"), count=F.col("copies")
    )
    duplicate_edges = exact_matches.where(F.col("id") > F.col("root")).select(
        "id", "root"
    )

    load = F.least(
        F.greatest("size", F.lit(_PART_ELEMENTS // PART_SETS)), F.lit(_PART_ELEMENTS)
    )
    groups = stage(
        generate_candidates(deduplicated, metrics["sets"])
        .select("anchor", "id", load.alias("load"))
        .distinct()
    )
    candidate_ids = stage_lookup(groups.select("id").distinct())
    items = stage_lookup(semi_join_lookup(items, candidate_ids, "id").distinct())
    size_aggs = F.ceil(F.sum("load") / _PART_ELEMENTS).alias("parts"), F.count(
        "*"
    ).alias("members")
    large = stage_lookup(
        groups.groupBy("anchor").agg(*size_aggs).where(F.col("parts") > 1), "anchor"
    )

    edges = _tile_links(
        _build_diagonal_tiles(groups, large), items, to_sets, min_similarity
    )
    roots = stage_lookup(connected_components(edges.unionByName(duplicate_edges)))
    if large.is_empty:
        return roots
    members, max_outside_load = _find_multi_cluster_groups(
        large.join_to(groups, "left_semi", count=F.col("members")), roots
    )
    if not max_outside_load:
        return roots
    if max_outside_load > _SMALL_GROUP_MAX_PARTS * _PART_ELEMENTS:
        members = _prune_by_margin(members, items, to_sets, min_similarity)
    else:
        members = members.withColumn("fringe", F.lit(False))
    new_edges = stage_lookup(
        _tile_links(_build_cross_cluster_tiles(members), items, to_sets, min_similarity)
    )
    return (
        roots
        if new_edges.is_empty
        else stage_lookup(
            connected_components(roots.table.unionByName(new_edges.table))
        )
    )


def assign_components(
    sketches: DataFrame, roots: Lookup, id_col: str, size_col: str
) -> DataFrame:
    """Return each sketch's id as ``id_col``, its set size as ``size_col``, its ``component_id`` and a ``kept`` flag."""
    return sketches.join(roots.hinted, "id", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias(size_col),
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )
