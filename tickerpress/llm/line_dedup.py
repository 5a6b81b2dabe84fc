"""Exact and near-duplicate line removal using a deletion-neighborhood join.

Two strings within edit distance ``k`` can be made equal by deleting at most ``k`` characters from each (Bocek, Hunt and
Stiller, 2007). Each line emits its deletion variants as hashed join keys, candidate pairs are verified by edit
distance, and the earliest line is kept. Only DataFrame operations are used.

Emitting every variant of every line would shuffle one row per character in the corpus. However, if a line is split into
``k + 1`` blocks, at least one is unedited and appears at a known shift (Li et al., 2011). Candidates are therefore
pruned block by block: each step hashes a block into the blocking key, and the remaining segment is processed only if
another line shares that key. This skips only variants that cannot have a match.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpress.functions.columns import named
from tickerpress.llm.staging import (
    semi_join_lookup,
    stage_lookup,
    stage,
    stage_iteration,
)
from tickerpress.llm.tables import constant, unique_column_name

# Deletion variants are generated once a segment has at most this many characters.
_SHORT_SEGMENT_LENGTH = 16
# Maximum fan-out per segment before segments that share no key with another line are pruned.
_SEGMENTS_PER_ROUND = 16


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts documents by id, nulls last, and distinguishes different texts with the same id."""
    doc_id = named(id_col)
    return F.struct(
        doc_id.isNull().alias("last"),
        doc_id.alias("id"),
        F.xxhash64(named(text_col)).alias("version"),
    )


def _block_alignments(length_diff: int, max_edits: int) -> list[dict[str, int]]:
    """List the possible shifts of each unedited block in a similar string that is ``length_diff`` characters longer."""
    return [
        {"block": block, "shift": shift}
        for block in range(max_edits + 1)
        for shift in range(-block, block + 1)
        if abs(length_diff - shift) <= max_edits - block
    ]


def _block_range(
    shorter_length: Column, block: Column, shift: Column, max_edits: int
) -> tuple[Column, Column]:
    """Return a block's position and width, given the shorter string's length. The last block includes the remainder."""
    width = F.floor(shorter_length / (max_edits + 1)).cast("int")
    return block * width + shift + 1, F.when(block < max_edits, width).otherwise(
        shorter_length - max_edits * width
    )


def _initial_blocking_keys(max_edits: int) -> Column:
    """Build blocking keys to match a full line against lines of equal length or up to ``max_edits`` shorter."""

    def build_key(length_diff: int, block: int, shift: int) -> Column:
        shorter_length = F.col("length") - length_diff
        position, width = _block_range(
            shorter_length, F.lit(block), F.lit(shift), max_edits
        )
        return F.xxhash64(
            shorter_length, F.lit(block), F.substring("line", position, width)
        )

    length_diffs = range(max_edits + 1)
    return F.array(
        *(
            build_key(diff, **alignment)
            for diff in length_diffs
            for alignment in _block_alignments(diff, max_edits)
        )
    )


def _extend_blocking_keys(segments: DataFrame, max_edits: int) -> DataFrame:
    """Explode each long segment into one row per block alignment, moving that block into the blocking key.

    ``route`` is a running hash of the blocks' shifts.
    """
    alignments = [
        _block_alignments(length_diff, max_edits)
        for length_diff in range(max_edits + 1)
    ]
    row_alignments = F.get(
        constant(alignments, "array<array<struct<block: int, shift: int>>>"),
        F.col("extra"),
    )
    exploded = segments.select(
        "*",
        F.inline_outer(
            F.when(F.col("shorter") > _SHORT_SEGMENT_LENGTH, row_alignments)
        ),
    )
    position, width = _block_range(
        F.col("shorter"), F.col("block"), F.col("shift"), max_edits
    )
    new_cols = {
        "key": F.xxhash64("key", "block", F.substring("piece", position, width)),
        "route": F.xxhash64("route", "shift"),
        "piece": F.overlay("piece", F.lit(""), position, width),
        "shorter": F.col("shorter") - width,
    }
    updates = {
        name: F.when(F.col("block").isNull(), F.col(name)).otherwise(value)
        for name, value in new_cols.items()
    }
    return exploded.withColumns(updates).drop("block", "shift")


def _find_short_segments(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Iteratively strip blocks shared with another line and return the short segments that remain."""
    shorter_length = F.length("line") - F.col("extra")
    segments = candidates.withColumn(
        "extra", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    ).select(
        "place",
        "extra",
        shorter_length.alias("shorter"),
        F.xxhash64(shorter_length).alias("key"),
        F.xxhash64("extra").alias("route"),
        F.col("line").alias("piece"),
    )
    steps_per_round = max(
        1, int(math.log(_SEGMENTS_PER_ROUND, len(_block_alignments(0, max_edits))))
    )
    line_id = F.xxhash64("place")
    while True:
        for _ in range(steps_per_round):
            segments = _extend_blocking_keys(segments, max_edits)
        key_stats = segments.groupBy("key").agg(
            (F.min(line_id) != F.max(line_id)).alias("shared"),
            F.count("*").alias("count"),
        )
        shared_keys = stage_lookup(key_stats.where("shared").drop("shared"), "key")
        segments = stage_iteration(
            shared_keys.join_to(segments, "left_semi", count=F.col("count"))
        )
        if (segments.agg(F.max("shorter")).first()[0] or 0) <= _SHORT_SEGMENT_LENGTH:
            return segments


def _generate_deletion_variants(segments: DataFrame, max_edits: int) -> DataFrame:
    """Generate all variants of each segment with up to ``max_edits`` deletions. Deleting past the end is a no-op."""
    variants = segments.withColumns({"variant": F.col("piece"), "position": F.lit(1)})
    for _ in range(max_edits):
        positions = F.sequence("position", F.length("variant") + 1)
        variants = variants.withColumn("position", F.explode(positions)).withColumns(
            {
                "variant": F.overlay("variant", F.lit(""), "position", 1),
                "route": F.xxhash64("route", "position"),
            }
        )
    return variants.select(
        F.xxhash64("key", "variant").alias("key"), "route", "place", "piece"
    )


def _find_near_duplicate_lines(
    lines: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the locations of distinct lines within ``max_edits`` of an earlier line. Locations may be repeated."""
    blocks = first_occurrences.select(
        "place", F.explode(F.array_distinct("keys")).alias("key")
    )
    shared_keys = stage_lookup(
        blocks.groupBy("key").count().where(F.col("count") > 1), "key"
    )
    locations = stage_lookup(
        semi_join_lookup(blocks, shared_keys, "key", F.col("count"))
        .select("place")
        .distinct()
    )
    candidates = stage_lookup(
        semi_join_lookup(lines, locations, "place").select("place", "line")
    )

    # Lines with the same variant and route (block shifts and deletion positions) differ only in the deleted characters,
    # so only the earliest is joined against. A variant has few routes however many lines share it, bounding the fan-out.
    variants = _generate_deletion_variants(
        _find_short_segments(candidates.table, max_edits), max_edits
    )
    agg_exprs = F.min(F.struct("place", "piece")).alias("earlier"), F.count("*").alias(
        "count"
    )
    earliest = stage_lookup(
        variants.groupBy("key", "route").agg(*agg_exprs).drop("route"), "key"
    )
    bounded_levenshtein = partial(F.levenshtein, threshold=max_edits)
    pairs = (
        earliest.join_to(variants, count=F.col("count"))
        .where(
            (F.col("earlier.place") < F.col("place"))
            & (bounded_levenshtein("piece", "earlier.piece") >= 0)
        )
        .select("place", F.col("earlier.place").alias("earlier"))
    )
    if max_edits > 1:
        # Verify on full lines: blocks were also removed mid-line, so segments may underestimate the edit distance.
        originals = candidates.hinted.select(
            F.col("place").alias("earlier"), F.col("line").alias("original")
        )
        line_pairs = (
            pairs.distinct().join(candidates.hinted, "place").join(originals, "earlier")
        )
        pairs = line_pairs.where(bounded_levenshtein("line", "original") >= 0)
    return pairs.select("place")


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_chars: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every line that is within ``max_edits`` character edits of an earlier line in the corpus.

    Texts are split on line feeds, and lines are compared in full after trimming whitespace. Lines are ordered by
    document id, then line number; an earlier line counts as a match even if it is itself removed. Blank lines are
    treated as formatting, so they are always kept and never matched. Exact duplicates of any other line are removed
    regardless of length.

    ``max_edits`` must be 0 to 3. Fuzzy matching applies to lines of at least ``min_chars`` characters. This defaults to
    ``max_edits + 1``, because any two shorter lines would match even with no characters in common.

    All rows and columns are preserved. ``n_lines`` and ``n_removed`` are added, replacing any columns with those names.
    A null text stays null and has no lines; a text with all its lines removed becomes empty. Null ids sort last, and
    different texts with the same id are ordered by hash. Duplicate rows count as one document and get the same result.
    """
    min_chars = max_edits + 1 if min_chars is None else min_chars
    if not 0 <= max_edits <= 3 or min_chars <= max_edits:
        raise ValueError("max_edits must be 0 to 3, and min_chars must be greater.")
    doc_key = _document_key(id_col, text_col)
    lines = (
        docs.select(
            doc_key.alias("document"), F.split(named(text_col), "\n").alias("lines")
        )
        .select("document", F.posexplode("lines").alias("number", "line"))
        .select(
            F.struct("document", "number").alias("place"),
            _trim_line(F.col("line")).alias("line"),
        )
        .withColumn("length", F.length("line"))
        .where(F.col("length") > 0)
    )
    blocking_keys = F.when(
        F.col("length") >= min_chars, _initial_blocking_keys(max_edits)
    )
    first_occurrences = stage(
        lines.select(
            "place", F.unhex(F.md5("line")).alias("digest"), blocking_keys.alias("keys")
        )
        .groupBy("digest")
        .agg(F.min("place").alias("place"), F.first("keys").alias("keys"))
        .drop("digest")
    )
    line_numbers = first_occurrences.select(
        "place.document", F.col("place.number").alias("first")
    )
    if max_edits:
        near_duplicates = _find_near_duplicate_lines(
            lines, first_occurrences, max_edits
        ).select("place.document", F.col("place.number").alias("near"))
        line_numbers = line_numbers.unionByName(
            near_duplicates, allowMissingColumns=True
        )
    retained_numbers = F.array_except(
        F.collect_list("first"), F.collect_set("near") if max_edits else F.array()
    )
    retained_lines = line_numbers.groupBy("document").agg(
        retained_numbers.alias("numbers")
    )
    return _rebuild_texts(docs, retained_lines, doc_key, text_col)


def _rebuild_texts(
    docs: DataFrame, retained_lines: DataFrame, doc_key: Column, text_col: str
) -> DataFrame:
    """Rebuild each text from its blank lines and the line ``numbers`` listed in ``retained_lines``."""
    lookup_col, lines_col, retained_col = (
        unique_column_name(docs, prefix) for prefix in ("survivors", "lines", "staying")
    )
    lookup = stage_lookup(
        retained_lines.select(F.struct("document", "numbers").alias(lookup_col))
    )
    lines = F.col(lines_col)
    blank_numbers = F.transform(
        lines, lambda line, i: F.when(_trim_line(line) == "", i)
    )
    retained_numbers = F.sort_array(
        F.concat(
            F.array_compact(blank_numbers),
            F.coalesce(F.col(lookup_col).numbers, F.array()),
        )
    )
    output_cols = {
        text_col: F.array_join(
            F.transform(retained_col, lambda i: F.get(lines, i)), "\n"
        ),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)),
        "n_removed": F.coalesce(
            F.array_size(lines) - F.array_size(retained_col), F.lit(0)
        ),
    }
    return (
        docs.join(lookup.hinted, doc_key == F.col(lookup_col).document, "left")
        .withColumn(lines_col, F.split(named(text_col), "\n"))
        .withColumn(retained_col, retained_numbers)
        .withColumns(output_cols)
        .drop(lookup_col, lines_col, retained_col)
    )
