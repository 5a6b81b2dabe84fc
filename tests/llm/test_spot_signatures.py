"""Test SpotSigs against a pure-Python reference that builds the chains word by word."""

import random

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    mutate_words,
    brute_force_similarity_clusters,
    add_conflicting_columns,
)
from tickerpress.llm.spot_signatures import (
    SpotSignatureConfig,
    fingerprint_digest,
    thresholded_jaccard,
    find_matching_documents,
    spot_signatures,
)


def reference_spot_signatures(
    text: str | None, rules: SpotSignatureConfig = SpotSignatureConfig()
) -> set:
    words = regex.findall(r"[\pL\pN]+", (text or "").replace("İ", "i").lower())
    signatures = set()
    skip_words = {*rules.anchors, *rules.stop_words}
    for pos, word in enumerate(words):
        if word in rules.anchors:
            content_words = [
                token for token in words[pos : pos + 100] if token not in skip_words
            ]
            if chain := content_words[rules.distance - 1 :: rules.distance][
                : rules.chain_length
            ]:
                signatures.add((word, *chain))
    if not signatures:
        spans = (
            words[pos : pos + 100 : rules.distance]
            for pos in range(len(words) - rules.distance)
        )
        signatures = {tuple(span[: rules.chain_length + 1]) for span in spans}
    return signatures or {text or ""}


@pytest.mark.parametrize(
    "rules",
    [
        SpotSignatureConfig(),
        SpotSignatureConfig(("the", "a"), ("of",), chain_length=2, distance=2),
    ],
)
def test_signature_overlap_matches_reference(spark, rules):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "the",
        "The end",
        "THE  end!",
        "the of a",
        generate_text(rng, 200_000),
    ]
    texts += [
        " ".join(rng.choices(["the", "a", "of", "Été", "y,", "z"], k=12))
        for _ in range(60)
    ]
    signatures_df = documents(spark, enumerate(texts)).select(
        "doc_id", spot_signatures(rules=rules)
    )
    hashed = [set(hashes) for _, hashes in sorted(signatures_df.collect())]
    reference = [reference_spot_signatures(text, rules) for text in texts]
    assert [[len(a & b) for a in hashed] for b in hashed] == [
        [len(a & b) for a in reference] for b in reference
    ]


def test_page_boilerplate_does_not_change_fingerprint(spark):
    article = (
        "The river rose after a storm and the town was closed for three long days."
    )
    texts = [
        article,
        f"Home | News | Sport\n{article}\nLogin Imprint",
        article.replace("river", "lake"),
    ]
    signatures_df = documents(spark, enumerate(texts)).select(
        "doc_id", spot_signatures().alias("signatures")
    )
    digests = [
        digest
        for _, digest in sorted(
            signatures_df.select(
                "doc_id", fingerprint_digest(signatures_df.signatures)
            ).collect()
        )
    ]
    assert digests[0] == digests[1] != digests[2]


def test_matches_near_duplicates_without_anchor_words(spark):
    # The Cyrillic words are synthetic test data.
    rng = random.Random(3)
    text, unrelated = (
        generate_text(rng, 300, "ба ко ри су не та ло ми").replace("the", "и")
        for _ in range(2)
    )
    half_overlap = text[: len(text) // 2] + unrelated[: len(text) // 2]
    docs = documents(
        spark, enumerate([text, mutate_words(rng, text, 2), half_overlap, unrelated])
    )
    similarity_expr = thresholded_jaccard(
        spot_signatures(), spot_signatures("original")
    )
    similarities = [
        value
        for _, value in sorted(
            docs.withColumn("original", F.lit(text))
            .select("doc_id", similarity_expr)
            .collect()
        )
    ]
    assert similarities == [
        1,
        pytest.approx(0.95, abs=0.03),
        pytest.approx(1 / 3, abs=0.03),
        0,
    ]
    assert [
        row.component_id for row in sorted(find_matching_documents(docs).collect())
    ] == [0, 0, 2, 3]


@pytest.mark.parametrize("threshold", [0.0, 0.44, 0.8, 1.0])
def test_length_partitions_never_prune_a_match(spark, threshold):
    sizes = spark.range(3600).select(
        (F.col("id") % 60 + 1).alias("a"), F.expr("id div 60 + 1").alias("b")
    )
    for a, b, actual in sizes.select(
        "*", thresholded_jaccard(*(F.sequence(F.lit(1), n) for n in "ab"), threshold)
    ).collect():
        jaccard = min(a, b) / max(a, b)
        assert actual == (jaccard if jaccard >= threshold else 0)


@pytest.mark.parametrize("threshold", [0.44, 0.8])
def test_clusters_match_brute_force_reference(spark, threshold):
    rng = random.Random(2)
    originals = [generate_text(rng, rng.randint(20, 150)) for _ in range(25)]
    texts = [
        mutate_words(rng, text, rng.randint(0, 8))[rng.randint(0, 90) :]
        for text in originals
        for _ in range(6)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
        (None, texts[0]),
        (0, texts[0]),
        (1, texts[40]),
    ]
    result = find_matching_documents(
        add_conflicting_columns(documents(spark, rows)), threshold
    )
    assert sort_rows(result.collect()) == brute_force_similarity_clusters(
        [(doc_id, reference_spot_signatures(text)) for doc_id, text in rows], threshold
    )
