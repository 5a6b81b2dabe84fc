"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    documents,
    sort_rows,
    generate_text,
    mutate_words,
    shingles,
    brute_force_similarity_clusters,
    add_conflicting_columns,
)
from tests.support import LARGE_SCALE_CONF, settings
from tickerpress.llm import set_links
from tickerpress.llm.chosen_path import (
    ChosenPathConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def expected_clusters(rows, width=5, threshold=0.8):
    return brute_force_similarity_clusters(
        [(doc_id, shingles(text, width)) for doc_id, text in rows], threshold
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Force small tiles and record the row count of each."""
    sizes = []
    original_tile_links = set_links._tile_links

    def tile_links_spy(tiles, *args):
        sizes.extend(
            row["count"] for row in tiles.groupBy("anchor", "tile").count().collect()
        )
        return original_tile_links(tiles, *args)

    monkeypatch.setattr(set_links, "PART_SETS", 16)
    monkeypatch.setattr(set_links, "_tile_links", tile_links_spy)
    return sizes


def test_handles_edge_cases_and_pairs_at_threshold_boundary(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(104)]
    long_text = generate_text(rng, 150_000)
    other_words = [f"v{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "É",
        "é",
        long_text,
        mutate_words(rng, long_text, 500),
    ]
    texts += [
        " ".join(tokens)
        for tokens in (words, words[:84], other_words, other_words[:83])
    ]
    rows = [
        *enumerate(texts, -5),
        (None, "two words"),
        (900, "two words"),
        (900, "É"),
        (901, "b"),
        (901, "b"),
    ]
    result = sort_rows(
        find_near_duplicates(add_conflicting_columns(documents(spark, rows))).collect()
    )
    assert result == expected_clusters(rows)
    assert (20, 80, 19, False) in result and (22, 79, 22, True) in result


def test_handles_dense_clusters_hubs_chains_and_shared_passages(spark, tile_sizes):
    rng = random.Random(2)
    original, hub, passage, chain_text = (generate_text(rng, 200) for _ in range(4))
    texts = [
        mutate_words(rng, original, rng.choice([1, 1, 1, 3, 6])) for _ in range(150)
    ]
    texts += [hub, *(mutate_words(rng, hub, 3) for _ in range(60))]
    texts += [f"{passage} {generate_text(rng, 60)}" for _ in range(80)] + [
        original
    ] * 100
    texts += [f"{passage} {generate_text(rng, n_words)}" for n_words in range(15, 45)]
    texts += [chain_text := mutate_words(rng, chain_text, 3) for _ in range(12)]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    with settings(spark, LARGE_SCALE_CONF):
        assert sort_rows(
            find_near_duplicates(
                documents(spark, rows), ChosenPathConfig(leaf_size=20)
            ).collect()
        ) == expected_clusters(rows)
    assert max(tile_sizes) < 60


def test_large_near_duplicate_cluster_scales_linearly(spark, tile_sizes):
    rng = random.Random(3)
    original = generate_text(rng, 300)
    rows = [(doc_id, mutate_words(rng, original, 1)) for doc_id in range(1500)]
    result = find_near_duplicates(
        documents(spark, rows), ChosenPathConfig(leaf_size=50)
    )
    assert {row.component_id for row in result.collect()} == {0}
    assert max(tile_sizes) < 60 and sum(tile_sizes) < 6 * len(rows)


@pytest.mark.parametrize("with_bare_template", [False, True])
def test_avoids_all_pairs_comparison_of_templated_pages(
    spark, tile_sizes, with_bare_template
):
    """Similarity is 0.75 between any two pages, and 0.86 between a page and the bare template."""
    rng = random.Random(4)
    template = generate_text(rng, 124)
    rows = [(doc_id, f"{template} {generate_text(rng, 20)}") for doc_id in range(1500)]
    rows += [(9999, template)] * with_bare_template
    result = find_near_duplicates(
        documents(spark, rows), ChosenPathConfig(leaf_size=50)
    )
    assert result.where("kept").count() == (1 if with_bare_template else 1500)
    assert sum(tile_sizes) < 50 * len(rows)


@pytest.mark.parametrize("bridged", [False, True])
def test_avoids_all_pairs_comparison_of_clusters_just_below_threshold(
    spark, tile_sizes, bridged
):
    """Similarity is 0.74 across clusters, and exactly 0.8 between the two truncated pages (one per cluster)."""
    rng = random.Random(5)
    template = generate_text(rng, 124)
    suffixes = [[f"{cluster}{pos}" for pos in range(20)] for cluster in "ab"]
    rows = [
        (doc_id, " ".join([template, *suffixes[doc_id % 2], str(doc_id)]))
        for doc_id in range(1500)
    ]
    rows += [
        (9000 + cluster, " ".join([template, *suffixes[cluster][:15]]))
        for cluster in (0, 1)
    ] * bridged
    result = find_near_duplicates(
        documents(spark, rows), ChosenPathConfig(leaf_size=50)
    )
    assert {row.component_id for row in result.collect()} == (
        {0} if bridged else {0, 1}
    )
    assert sum(tile_sizes) < 6 * len(rows)


def test_meets_target_recall_for_pairs_exactly_at_threshold(spark):
    def make_text(pair_id: int, n_words: int) -> str:
        return " ".join(f"{pair_id}-{pos}" for pos in range(n_words))

    rows = [
        (2 * pair_id + side, make_text(pair_id, n_words))
        for pair_id in range(2000)
        for side, n_words in enumerate((54, 44))
    ]
    assert (
        find_near_duplicates(documents(spark, rows)).where(~F.col("kept")).count()
        >= 0.99 * 2000
    )


def test_tree_count_grows_with_recall_and_unreachable_recall_raises():
    assert (
        ChosenPathConfig(recall=0.5).trees
        < ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig(recall=0.99).trees
    )
    with pytest.raises(ValueError, match="MinHash functions"):
        assert ChosenPathConfig(recall=0.9999, minhashes=8).trees


def test_drop_near_duplicates_preserves_all_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, [(2, "a b"), (1, "A b"), (None, "a b"), (3, None), (4, None)])
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns and conflicting_columns_preserved(deduped)
    assert {row.doc_id for row in deduped.collect()} == {1, None, 3, 4}
