"""Test connected components against a pure-Python set-merging reference."""

import random

from tests.llm.corpus import reference_connected_components
from tests.support import collect_tuples
from tickerpress.llm.components import connected_components


def test_matches_reference_on_chains_hubs_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, spoke) for spoke in range(100, 200) if spoke != 150),
    ]
    edges += [tuple(rng.sample(range(1000, 1200), 2)) for _ in range(120)] * 2
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "id bigint, root bigint"
    )
    expected = sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )
    assert collect_tuples(connected_components(edges_df)) == expected


def test_long_chain_converges_without_query_plan_blowup(spark):
    roots = connected_components(
        spark.range(1, 5000).selectExpr("id", "id - 1 AS root")
    )
    assert collect_tuples(roots) == [(node, 0) for node in range(1, 5000)]
